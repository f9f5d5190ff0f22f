from larkspur.llm import queries
from larkspur.llm.license_rules import RULES, SENTENCE_PATTERNS
from larkspur.llm.licenses import find_licenses
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, read_table_rows
from tests.support import assert_rows, get_physical_plan

# The copyright holders and projects in these notices are fictional.
BSD_PREAMBLE = """ * Copyright (c) 2001 Example Works. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
SOURCE_CLAUSE = " * 1. Redistributions of source code must retain the above copyright\n *    notice.\n"
BINARY_CLAUSE = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
NON_ENDORSEMENT_CLAUSE = " * 3. The name of Example Inc. may not be used to endorse or promote products\n * derived from this software.\n"
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software.
The above copyright notice and this permission notice shall be included in all copies."""
GNU = """# This program is free software; you can redistribute it and/or
# modify it under the terms of the GNU {}General Public License as published by
# the Free Software Foundation; either version {} of the License."""

CASES = [
    (BSD_PREAMBLE + SOURCE_CLAUSE + BINARY_CLAUSE, ["BSD-2-Clause"], "permissive"),
    (
        BSD_PREAMBLE + SOURCE_CLAUSE + BINARY_CLAUSE + NON_ENDORSEMENT_CLAUSE,
        ["BSD-3-Clause"],
        "permissive",
    ),
    (
        BSD_PREAMBLE + BINARY_CLAUSE + SOURCE_CLAUSE,
        ["All-Rights-Reserved"],
        "proprietary",
    ),
    (MIT, ["MIT"], "permissive"),
    (GNU.format("", "2"), ["GPL-2.0"], "copyleft"),
    (GNU.format("Lesser ", "2.1") + "\n\n" + MIT, ["LGPL-2.1", "MIT"], "copyleft"),
    (GNU.format("Affero ", "3"), ["AGPL-3.0"], "copyleft"),
    ("Licenced under GPLv3", ["GPL-3.0"], "copyleft"),
    (
        "code();\n// SPDX-License-Identifier: MIT OR Apache-2.0",
        ["Apache-2.0", "MIT"],
        "permissive",
    ),
    ("# SPDX-License-Identifier: MIT\nimport os", ["MIT"], "permissive"),
    (
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    (
        f"{generate_text(1, 20_000)} Licensed under CC BY-NC 4.0.",
        ["CC-BY-NC-4.0"],
        "non-commercial",
    ),
    (
        "Available under a Creative Commons Attribution-ShareAlike 3.0 License",
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    (
        "This is free and unencumbered software released into the public domain.",
        ["Unlicense"],
        "public-domain",
    ),
    (
        "The MIT License is short. This is not licensed under the GPL. I lost my driving licence.",
        [],
        None,
    ),
]


def test_rules_reference_defined_sentence_patterns():
    assert {name for rule in RULES for name in rule.sentences} <= set(SENTENCE_PATTERNS)


def test_detects_licenses_and_handles_edge_case_rows(spark):
    actual = find_licenses(
        documents(
            spark, [*((i, case[0]) for i, case in enumerate(CASES)), *EDGE_CASE_ROWS]
        )
    )
    expected = [(i, *case[1:]) for i, case in enumerate(CASES)] + [
        (doc_id, [], None) for doc_id, _ in EDGE_CASE_ROWS
    ]
    assert_rows(actual.drop("sentence_ids"), expected)
    assert "Python" not in get_physical_plan(
        actual
    ) and "Arrow" not in get_physical_plan(actual)


def test_sentence_ids_preserve_text_order(spark):
    actual = find_licenses(documents(spark, [(1, CASES[2][0])])).first()
    assert actual.sentence_ids == [
        "copyright",
        "rights-reserved",
        "bsd-permission",
        "bsd-binary",
        "bsd-source",
    ]


def test_empty_input(spark):
    assert find_licenses(documents(spark, [])).isEmpty()


def test_document_licenses_report_matches_reference(spark, small_data):
    markers = {
        "Apache-2.0": "Apache License",
        "CC-BY-NC-4.0": "CC BY-NC",
        "GPL-3.0": "GNU General",
        "MIT": "MIT License",
    }
    expected = []
    for doc_id, text in read_table_rows(small_data, "documents", "doc_id", "text"):
        names = ",".join(
            name for name, marker in markers.items() if marker in (text or "")
        )
        expected.append(
            (
                doc_id,
                names
                or "All-Rights-Reserved" * ("All rights reserved" in (text or "")),
            )
        )
    assert_rows(
        queries.document_licenses(spark, small_data).select("doc_id", "licenses"),
        expected,
    )
