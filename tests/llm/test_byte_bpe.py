import hashlib
import os
import random
import sys
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken

from larkspur.llm import queries
from larkspur.llm.batches import to_bytes
from larkspur.llm.byte_bpe import Vocabulary, decode, encode, unpack
from larkspur.llm.pretokenizer import Pretokenizer
from larkspur.plans.bounded import inline_table
from larkspur.session import configured
from tests.llm.corpora import EDGE_CASE_ROWS, documents, read_table_rows
from tests.support import assert_rows

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TINY_VOCABULARY = Vocabulary.from_ranks(
    {**{bytes([i]): i for i in range(256)}, b"ab": 300, b"aa": 301, b"xyz": 302}
)

needs_rank_file = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set"
)


def packed(values) -> bytes:
    return np.array(values, "<u4").tobytes()


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], queries.RANK_FILE))


@pytest.fixture(scope="module")
def library(vocabulary) -> tiktoken.Encoding:
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    return tiktoken.Encoding(
        "given", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_pretokenizer_matches_regex_on_short_strings():
    texts = [
        "".join(chars) for n in range(6) for chars in product("é1! \n'srel", repeat=n)
    ]
    data, offsets = to_bytes(pa.array(texts))
    buffer = data.tobytes()
    actual = [
        buffer[start:stop].decode()
        for start, stop in pairwise(Pretokenizer.build().boundaries(data, offsets))
    ]
    assert actual == [piece for text in texts for piece in regex.findall(PATTERN, text)]


def test_merges_lowest_rank_first_and_does_not_split_in_vocabulary_pieces(spark):
    encoded = encode(
        documents(spark, [(1, "aab"), (2, "aaa"), (3, "xyz!xyzz"), (4, None)]),
        TINY_VOCABULARY,
    )
    assert_rows(
        encoded.select("doc_id", unpack("ids"), unpack("offsets")),
        [
            (1, [97, 300], [0, 1]),
            (2, [301, 97], [0, 2]),
            (3, [302, 33, 120, 121, 122, 122], [0, 3, 4, 5, 6, 7]),
            (4, [], []),
        ],
    )


def test_corrupt_rows_decode_to_null(spark):
    # Rows 2 to 4 are corrupted on purpose.
    rows = [
        (1, [300, 97], [0, 2]),
        (2, [300, 97], [0, 1]),
        (3, [299], [0]),
        (4, [97, 999], [0, 1]),
    ]
    packed_rows = [(i, packed(ids), packed(offsets)) for i, ids, offsets in rows] + [
        (5, None, None)
    ]
    decoded = decode(
        inline_table(
            spark, packed_rows, "doc_id long, ids binary, offsets binary"
        ).coalesce(1),
        TINY_VOCABULARY,
    )
    assert_rows(
        decoded.select("doc_id", "decoded"),
        [(1, b"aba"), (2, None), (3, None), (4, None), (5, b"")],
    )


def test_empty_input(spark):
    assert decode(
        encode(documents(spark, []), TINY_VOCABULARY), TINY_VOCABULARY
    ).isEmpty()


@needs_rank_file
def test_edge_cases_and_unicode_match_tiktoken_and_round_trip(
    spark, vocabulary, library
):
    rng = random.Random(0)
    code_points = [chr(i) for i in range(0x32400) if not 0xD800 <= i < 0xE000] + [
        chr(sys.maxunicode)
    ]
    texts = [
        "".join(f"{c}'s " for c in code_points[i : i + 5000])
        for i in range(0, len(code_points), 5000)
    ]
    texts += ["".join(rng.choices("etaoin", k=size)) for size in (47, 48, 49, 5000)] + [
        " " * 999,
        "<|endoftext|>",
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        actual = decode(encode(documents(spark, rows), vocabulary), vocabulary).select(
            "doc_id", "ids", "decoded"
        )
        expected = [
            (i, packed(library.encode_ordinary(text or "")), (text or "").encode())
            for i, text in rows
        ]
        assert_rows(actual, expected)


@needs_rank_file
def test_token_round_trip_report_matches_reference(spark, small_data, library):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        ids = library.encode_ordinary(text)
        return (
            doc_id,
            len(ids),
            hashlib.sha256(packed(ids)).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    rows = read_table_rows(small_data, "documents", "doc_id", "text")
    assert_rows(
        queries.token_round_trip(spark, small_data),
        [build_expected_row(i, text or "") for i, text in rows],
    )
