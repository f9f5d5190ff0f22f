"""Patterns for known licence sentences, and the sentence sequences that identify each licence or notice.

Patterns are matched against normalised sentences: lowercase, words and version numbers only, single spaces, and
`SPELLING_REPLACEMENTS` applied. For example, "Licenced under the GNU General Public License, Version 3.0" becomes
"licensed under the gnu general public license 3".
"""

from typing import NamedTuple

# Maps spelling variants to the canonical form used by the patterns.
SPELLING_REPLACEMENTS = {
    r"\blicenc": "licens",
    r"\b(non|no|share) (?=commercial|deriv|alike)": "$1",
    r"\b([al]?gpl|apache|mpl|epl)v?(?=\d)": "$1 ",
    r"\b(?:version|ver|v) ?(?=\d)": "",
    r"(?<=\d)\.0\b": "",
}

# Every known sentence contains one of these keywords, so they serve as a fast prefilter.
LICENSE_KEYWORDS = (
    "licen",
    "copyright",
    "©",
    "rights",
    "permission",
    "redistribut",
    "warrant",
    "liable",
    "endorse",
    "acknowledg",
    "misrepresent",
    "domain",
    "commons",
    "under",
    "governed",
    "terms",
)

_GRANT = (
    r"(?:(?:licensed|released|distributed|published|provided|available|shared|modify it) under|governed by"
    r"|subject to the terms of|^(?:spdx )?license(?: identifier)?) (?:\S+ ){0,8}?"
)
_GNU = r"(?:general public license|gpl)"
_GNU_VERSION = (
    r" (?:(?:[al]?gpl|as published by the free software foundation|either) ){0,3}"
)
_GPL = rf"(?<!lesser |library |affero ){_GNU}"
_LGPL = rf"(?:(?:lesser|library) {_GNU}|lgpl)"
_CC_BY = r"(?:cc by|creative commons (?:license )?(?:cc )?(?:attribution|by))"
_NC = "(?:nc|noncommercial)"
_ND = r"(?:nd|noderiv\w*)"
_SA = "(?:sa|sharealike)"

# Patterns for licence names in grant sentences, keyed by SPDX identifier where the name determines the version.
LICENSE_NAME_PATTERNS = {
    "AGPL-3.0": rf"(?:affero {_GNU}|agpl)",
    "Apache-2.0": r"apache (?:software )?(?:license )?2",
    "BSD-2-Clause": r"(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "BSD-3-Clause": r"(?:bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd)",
    "BSL-1.0": r"(?:boost software license|bsl 1)",
    "CC-BY": rf"{_CC_BY}(?! (?:{_NC}|{_ND}|{_SA})\b)",
    "CC-BY-NC": rf"{_CC_BY} {_NC}(?! (?:{_ND}|{_SA})\b)",
    "CC-BY-NC-ND": rf"{_CC_BY} {_NC} {_ND}",
    "CC-BY-NC-SA": rf"{_CC_BY} {_NC} {_SA}",
    "CC-BY-ND": rf"{_CC_BY} {_ND}",
    "CC-BY-SA": rf"{_CC_BY} {_SA}",
    "CC0-1.0": r"(?:cc0|creative commons zero)",
    "EPL-1.0": r"(?:eclipse public license|epl) 1",
    "EPL-2.0": r"(?:eclipse public license|epl) 2",
    "GFDL": r"(?:free documentation license|gfdl)",
    "GPL": rf"{_GPL}(?!{_GNU_VERSION}[23]\b)",
    "GPL-2.0": rf"{_GPL}{_GNU_VERSION}2",
    "GPL-3.0": rf"{_GPL}{_GNU_VERSION}3",
    "ISC": r"isc",
    "LGPL": rf"{_LGPL}(?!{_GNU_VERSION}(?:2\.1|3)\b)",
    "LGPL-2.1": rf"{_LGPL}{_GNU_VERSION}2\.1",
    "LGPL-3.0": rf"{_LGPL}{_GNU_VERSION}3",
    "MIT": r"(?:mit|expat)(?= (?:style )?license| or | and |$)",
    "MPL-2.0": r"(?:mozilla public license|mpl) 2",
    "Unlicense": r"unlicense",
    "Zlib": r"zlib",
}

# Maps sentence IDs to patterns. A sentence that matches several patterns gets all their IDs, in this order.
SENTENCE_PATTERNS = {
    "copyright": r"^(?:portions )?copyright (?:c |copyright )?\d{4}\b|^copyright (?:c|copyright)\b",
    "rights-reserved": r"\ball rights reserved\b",
    "public-domain": r"\b(?:released|placed|dedicated) (?:in|into|to) the public domain\b",
    **{
        f"grant:{name}": rf"(?<!not |never |no longer )\b{_GRANT}{pattern}\b"
        for name, pattern in LICENSE_NAME_PATTERNS.items()
    },
    "cc-3": rf"\b{_CC_BY}(?: {_NC}| {_ND}| {_SA}| license){{0,3}} 3\b",
    "cc-4": rf"\b{_CC_BY}(?: {_NC}| {_ND}| {_SA}| license){{0,3}} 4\b",
    "apache-compliance": r"\byou may not use this file except in compliance with the license\b",
    "apache-copy": r"\byou may obtain a copy of the license at\b",
    "mit-permission": r"\bpermission is hereby granted free of charge to any person obtaining a copy\b",
    "mit-notice": r"\bthe above copyright notice and this permission notice (?:\S+ ){0,4}shall be included in all\b",
    "boost-permission": r"\bpermission is hereby granted free of charge to any person or organization obtaining\b",
    "isc-permission": r"\bpermission to use copy modify and (?:or )?distribute this software for any purpose with or\b",
    "isc-notice": r"\bprovided that the above copyright notice and this permission notice appear in all copies\b",
    "bsd-permission": r"\bredistribution and use in source and binary forms with or without modification\b",
    "bsd-source": r"\bredistributions of source code must retain the (?:above )?copyright notice\b",
    "bsd-binary": r"\bredistributions in binary form must reproduce the (?:above )?copyright notice\b",
    "bsd-advertising": r"\ball advertising materials mentioning features or use of this software must display\b",
    "bsd-endorsement": r"\bbe used to endorse or promote products derived from this software\b",
    "zlib-permission": r"\bpermission is granted to anyone to use this software for any purpose including commercial\b",
    "zlib-origin": r"\bthe origin of this software must not be misrepresented\b",
    "unencumbered": r"\bthis is free and unencumbered software released into the public domain\b",
    "as-is": r"\b(?:software|program) is provided (?:\S+ ){0,12}?as is (?:\S+ ){0,8}?warrant",
    "no-warranty": r"\bdistributed in the hope that it will be useful but without any warranty\b",
    "no-liability": r"\bin no event (?:shall|will) (?:\S+ ){1,12}?liable\b",
}


class LicenseRule(NamedTuple):
    """A licence and the sequence of consecutive sentence IDs that identifies it."""

    license: str
    sentences: tuple[str, ...]


_BSD = ("bsd-permission", "bsd-source", "bsd-binary")

# Rules are applied in order and consume the sentences they match, so longer rules come first.
RULES = (
    LicenseRule("BSD-4-Clause", (*_BSD, "bsd-advertising", "bsd-endorsement")),
    LicenseRule("BSD-3-Clause", (*_BSD, "bsd-endorsement")),
    LicenseRule("BSD-2-Clause", _BSD),
    LicenseRule("MIT", ("mit-permission", "mit-notice")),
    LicenseRule("MIT-0", ("mit-permission", "as-is")),
    LicenseRule("ISC", ("isc-permission", "isc-notice")),
    LicenseRule("0BSD", ("isc-permission", "as-is")),
    LicenseRule("BSL-1.0", ("boost-permission", "as-is")),
    LicenseRule("Zlib", ("zlib-permission", "zlib-origin")),
    LicenseRule("Unlicense", ("public-domain", "unencumbered")),
    LicenseRule("Apache-2.0", ("grant:Apache-2.0", "apache-compliance", "apache-copy")),
    *(
        LicenseRule(f"{name}-{n}.0", (f"grant:{name}", f"cc-{n}"))
        for name in LICENSE_NAME_PATTERNS
        if name.startswith("CC-")
        for n in (3, 4)
    ),
    *(LicenseRule(name, (f"grant:{name}",)) for name in LICENSE_NAME_PATTERNS),
    LicenseRule("Public-Domain", ("public-domain",)),
)

# Many open licences begin with "All rights reserved", so this rule applies only when no other rule matches.
FALLBACK_RULE = LicenseRule("All-Rights-Reserved", ("rights-reserved",))

# Maps categories to licence name patterns, ordered from most to least restrictive.
CATEGORY_PATTERNS = {
    "proprietary": "^All-Rights-Reserved$",
    "non-commercial": "^CC-BY-NC",
    "no-derivatives": "^CC-BY-ND",
    "copyleft": "GPL|GFDL|^MPL|^EPL|^CC-BY-SA",
    "permissive": "^Apache|BSD|^BSL|^CC-BY|^ISC|^MIT|^Zlib",
    "public-domain": "^CC0|^Unlicense|^Public-Domain",
}
