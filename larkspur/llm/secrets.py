"""Secret detection using regex patterns and a compression-based novelty score.

Three patterns match well-known credential formats. In addition, every long string that follows a sensitive keyword is
a candidate, scored by how many compressed bytes it adds to its context under Zstandard with a dictionary of common
identifiers. Names, paths and prose resemble the dictionary or context and compress well; random keys do not.
"""

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce

from larkspur.functions.quoting import named
from larkspur.llm.batches import Batches, map_arrow_partitions
from larkspur.llm.documents import select_id_and_text, as_text
from larkspur.plans.layout import spread

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "novel")

_ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_MIN_VALUE_LENGTH = 6
_ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

# Matches credential keywords, service-specific key prefixes, and the username part of a URL.
_SENSITIVE_KEYWORD_PATTERN = (
    r"(?i:pass(?:word|wd|phrase)|pwd|secret|token|key|credential|bearer|auth(?:\b|_|oriz|oris|entic)|signature|session)"
    r"|\b(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|sk[-_]|AIza|eyJ)|://[^\s/:@]+:"
)
_SENSITIVE_CONTEXT = re.compile(_SENSITIVE_KEYWORD_PATTERN, re.ASCII)
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{16,}(?:\.[A-Za-z0-9_-]{16,})*=*")
_PRIVATE_KEY_BLOCK = re.compile(
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----\s+([A-Za-z0-9+/=]{16,}(?:\r?\n[A-Za-z0-9+/=]+)*)"
)
_JOINED_WORDS = re.compile(r"(?:[_/-]?[A-Za-z][a-z]++)++")
_MAX_WORD_LENGTH = 23
_MIN_ALPHABET_SIZE = 16
_PREFILTER_PATTERN = "|".join(
    [_SENSITIVE_KEYWORD_PATTERN, _ACCESS_KEY.pattern, _HEX.pattern]
)

# Words that commonly appear in code identifiers and config keys.
IDENTIFIERS = tuple("""
    access account action address admin algorithm application argument attribute authentication authorization backend
    base bearer bucket buffer builder cache callback certificate change channel check class client cloud config
    configuration connection console container content context controller cookie count create credentials current
    custom data database default delete description development device directory document domain element email enabled
    encoded encryption endpoint engine environment error event example exception expiration expires external factory
    field file filter format from function generate generator global group handler header helper here host identifier
    identity index input insert instance interface internal invalid item keys length library lifetime limit list
    listener load local location login manager master maximum message method middleware minimum model module name
    network none null number object options output package parameter parser password path placeholder policy primary
    private process production profile project property provider proxy public query random read refresh region remote
    repository request required reset resolver resource response result rotation sample schema seconds secret security
    server service session settings share shared signature signing source status storage store string system table
    target template temporary test time timeout token type update user username utils validation validator value
    variable version with write your
    """.split())

# Gives the compressor typical letter frequencies when a candidate has little context.
_LETTER_SAMPLE = "_".join(IDENTIFIERS[::4])[::-1]


class Span(NamedTuple):
    """A secret at code points [`start`, `end`). Only "novel" spans have a `novelty`, in bytes per character."""

    kind: str
    start: int
    end: int
    novelty: float | None = None


@dataclass(frozen=True)
class SecretScanConfig:
    """Settings for compression-based secret detection.

    A candidate is reported if it adds at least `least_novelty` compressed bytes per character to its context
    (`surroundings` characters on each side) and a sensitive keyword occurs within `reach` characters before it on the
    same line. Long keys cannot score that high, since even random Base64 carries only 0.75 bytes per character, so
    above `short_key` characters the threshold decays towards the cost of a fixed-width code for the candidate's
    alphabet. Extend `identifiers` with names that a code base is known to use.
    """

    least_novelty: float = 0.8
    short_key: int = 30
    reach: int = 32
    surroundings: int = 1024
    identifiers: Sequence[str] = IDENTIFIERS

    def spans(self, texts: pa.Array) -> Iterator[tuple[int, str, list[Span]]]:
        """Yield the row index, text and sorted spans for each text that contains a secret."""
        compressor = self._primed_compressor()
        for row_index in pc.indices_nonzero(
            pc.match_substring_regex(texts, _PREFILTER_PATTERN)
        ).to_pylist():
            text = texts[row_index].as_py()
            spans = list(_find_pattern_spans(text))
            spans += list(self._novel_spans(text, spans, compressor))
            if spans:
                yield row_index, text, sorted(
                    spans, key=lambda span: (span.start, KINDS.index(span.kind))
                )

    def _novel_spans(
        self, text: str, known_spans: list[Span], compressor: zstandard.ZstdCompressor
    ) -> Iterator[Span]:
        covered = bytearray(len(text))
        for span in known_spans:
            covered[span.start : span.end] = b"\1" * (span.end - span.start)
        for start, end in self._candidates(text):
            if not all(covered[start:end]):
                novelty = self._marginal_bytes(text, start, end, compressor) / (
                    end - start
                )
                if novelty >= self._threshold(text[start:end]):
                    covered[start:end] = b"\1" * (end - start)
                    yield Span("novel", start, end, novelty)

    def _threshold(self, candidate: str) -> float:
        fixed_width_cost = min(
            math.log2(max(len(set(candidate)), _MIN_ALPHABET_SIZE)) / 8,
            self.least_novelty,
        )
        return (
            fixed_width_cost
            + (self.least_novelty - fixed_width_cost)
            * min(self.short_key / len(candidate), 1) ** 2
        )

    def _candidates(self, text: str) -> Iterator[tuple[int, int]]:
        yield from (block.span(1) for block in _PRIVATE_KEY_BLOCK.finditer(text))
        for match in _CANDIDATE.finditer(text):
            prefix = text[
                max(0, match.start() - self.reach) : match.start()
            ].rpartition("\n")[2]
            keyword_match = _SENSITIVE_CONTEXT.search(prefix + match[0][:16])
            is_single_case = match[0].isupper() or match[0][1:].islower()
            is_plain_word = (
                len(match[0]) <= _MAX_WORD_LENGTH
                and match[0].isalpha()
                and is_single_case
            )
            if (
                keyword_match
                and keyword_match.start() <= len(prefix)
                and not is_plain_word
            ):
                yield match.span()

    def _marginal_bytes(
        self, text: str, start: int, end: int, compressor: zstandard.ZstdCompressor
    ) -> int:
        candidate = text[start:end]
        # Strip other occurrences from the context, or a repeated secret would compress well and be missed.
        context_length = self.surroundings + len(candidate)
        before = text[max(0, start - context_length) : start].replace(candidate, "")[
            -self.surroundings :
        ]
        after = text[end : end + context_length].replace(candidate, "")[
            : self.surroundings
        ]
        context = f"{_LETTER_SAMPLE}\n{after}\n{before}".encode()
        # Uppercase is rare in most contexts and would inflate the score of constant and class names, so try lowercase.
        is_identifier_like = candidate.isupper() or _JOINED_WORDS.fullmatch(candidate)
        variants = {candidate, candidate.lower() if is_identifier_like else candidate}
        min_compressed_size = min(
            len(compressor.compress(context + variant.encode())) for variant in variants
        )
        return min_compressed_size - len(compressor.compress(context))

    def _primed_compressor(self) -> zstandard.ZstdCompressor:
        words = self.identifiers
        variants = [
            "_".join(words),
            "-".join(words),
            "_".join(words).upper(),
            "".join(map(str.capitalize, words)),
        ]
        zstd_dict = zstandard.ZstdCompressionDict(
            " ".join(variants).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        return zstandard.ZstdCompressor(
            level=15, dict_data=zstd_dict, write_content_size=False
        )


def find_secrets(
    docs: DataFrame,
    config: SecretScanConfig = SecretScanConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's `doc_id` and `secrets`, an array of `Span` sorted by start, then in `KINDS` order.

    Texts are scanned in full, without a shuffle. Null or empty text yields no secrets. Rows with a null or duplicate id
    are scanned like any other. Other columns are ignored.
    """

    def scan_partition(batches: Batches) -> Iterator[list]:
        for batch in batches:
            spans_by_row = {
                row_index: spans for row_index, _, spans in config.spans(batch["text"])
            }
            yield [
                batch["doc_id"],
                [spans_by_row.get(row_index, []) for row_index in range(len(batch))],
            ]

    schema = "doc_id long, secrets array<struct<kind: string, start: int, end: int, novelty: double>>"
    return map_arrow_partitions(
        spread(select_id_and_text(docs, id_column, text_column)), scan_partition, schema
    )


def redact_secrets(
    docs: DataFrame,
    config: SecretScanConfig = SecretScanConfig(),
    text_column: str = "text",
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Replace each run of overlapping secrets with `mask`, preserving all rows and columns.

    Texts without secrets, including nulls, are left unchanged.
    """

    @arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        redacted_by_row = {
            row_index: _mask_spans(text, spans, mask)
            for row_index, text, spans in config.spans(texts)
        }
        return pa.array(map(redacted_by_row.get, range(len(texts))), pa.string())

    return spread(docs).withColumn(
        text_column, coalesce(redact(as_text(text_column)), named(text_column))
    )


def _find_pattern_spans(text: str) -> Iterator[Span]:
    yield from (
        Span("assign", *m.span())
        for m in _ASSIGNMENT.finditer(text)
        if len(m[2]) >= _MIN_VALUE_LENGTH
    )
    yield from (Span("access", *m.span()) for m in _ACCESS_KEY.finditer(text))
    yield from (Span("hex", *m.span()) for m in _HEX.finditer(text))


def _mask_spans(text: str, spans: list[Span], mask: str) -> str:
    segments, position = [], 0
    for span in spans:
        if span.start >= position:
            segments.append(text[position : span.start])
        position = max(position, span.end)
    return mask.join([*segments, text[position:]])
