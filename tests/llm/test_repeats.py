import hashlib
import random

import pyarrow as pa
import pytest

from larkspur.llm import queries, repeats
from larkspur.llm.fragments import WindowSizes, cut
from larkspur.llm.repeats import RepeatIndex, remove_repeats
from tests.llm.by_hand import remove_repeated_spans
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    edited,
    generate_text,
    read_table_rows,
)
from tests.support import assert_rows, collect_rows


def make_overlapping_rows(n: int) -> list[tuple]:
    """Generate duplicated, edited and spliced versions of a few source texts, with shuffled IDs."""
    rng = random.Random(1)
    sources = [generate_text(seed, 80) for seed in range(5)]

    def splice_text(seed: int) -> str:
        start = rng.randrange(300)
        return (
            generate_text(seed, 12)
            + rng.choice(sources)[start : start + rng.randint(44, 70)]
            + generate_text(-seed, 12)
        )

    factories = [
        splice_text,
        splice_text,
        lambda seed: edited(sources[seed % 5], seed, 5),
        lambda seed: sources[seed % 5],
    ]
    return [
        (doc_id, rng.choice(factories)(100 + doc_id))
        for doc_id in rng.sample(range(n), n)
    ]


def test_removes_only_repeated_spans_of_at_least_50_bytes(spark):
    passage = generate_text(1)[:50]
    rows = [
        (3, f"<{passage}>"),
        (1, f"[{passage}]"),
        (2, f"({passage[:49]})"),
        (4, passage[:25]),
        (5, passage[25:]),
    ]
    results_by_id = {
        row[0]: row[2:] for row in collect_rows(remove_repeats(documents(spark, rows)))
    }
    assert results_by_id.pop(3) == ([1], [51], b"<>")
    assert all(not starts for starts, _, _ in results_by_id.values())


def test_fragments_cover_each_window_once_and_identical_windows_share_routing_key():
    texts = ["x" * shift + generate_text(1, 12_000) for shift in range(8)]
    batch = pa.record_batch({"doc_id": range(8), "origin": [0] * 8, "text": texts})
    positions, routes = [], set()
    for fragments in cut([batch], WindowSizes(50)):
        for doc_id, offset, n_windows, anchor, routing_key, text in zip(
            *(column.tolist() for column in fragments)
        ):
            positions += [(doc_id, offset + i) for i in range(n_windows)]
            routes |= {
                (text[i : i + 50], anchor - i, routing_key) for i in range(n_windows)
            }
    assert positions == [
        (doc_id, offset)
        for doc_id, text in enumerate(texts)
        for offset in range(len(text) - 49)
    ]
    assert len(routes) == len({window for window, _, _ in routes})


def test_handles_duplicated_edge_case_rows(spark):
    rows = EDGE_CASE_ROWS + [
        (2000 + i, text) for i, (_, text) in enumerate(EDGE_CASE_ROWS)
    ]
    rows += [
        (3000, EDGE_CASE_ROWS[8][1]),
        (3000, generate_text(2)),
        (3001, "\0" * 60 + "ab" * 40),
        (3002, "\0" * 49 + "ba" * 30),
    ]
    assert_rows(remove_repeats(documents(spark, rows)), remove_repeated_spans(rows))


@pytest.mark.parametrize("min_bytes", [24, 50, 101])
def test_matches_reference_with_low_fan_out_and_hot_anchors(
    spark, monkeypatch, min_bytes
):
    monkeypatch.setattr(repeats, "_FAN_OUT", 3)
    rows = [
        (i, f"{text}{i}{generate_text(-1, 30)}{i}{generate_text(-i, 3)}")
        for i, text in make_overlapping_rows(400)
    ]
    docs_df = documents(spark, rows)
    index = RepeatIndex.plan(docs_df, min_bytes, shard_bytes=8000)
    assert index.n_shards > 9 and len(index.hot_anchors)
    assert_rows(index.clean(docs_df), remove_repeated_spans(rows, min_bytes))


def test_incremental_index_compacts_equal_levels_and_matches_single_batch(spark):
    rows = sorted(make_overlapping_rows(120))
    index, actual, level_sizes = (
        RepeatIndex.plan(documents(spark, rows[:30]), growth=4),
        [],
        [],
    )
    for start in range(0, 120, 30):
        cleaned_df, index = index.add(documents(spark, rows[start : start + 30]))
        actual += collect_rows(cleaned_df)
        level_sizes.append([n_batches for n_batches, _ in index.levels])
    assert level_sizes == [[1], [2], [2, 1], [4]]
    assert_rows(actual, remove_repeated_spans(rows))


def test_saved_index_resumes_and_writes_each_level_once(spark, tmp_path):
    rows = sorted(make_overlapping_rows(120))
    path = str(tmp_path)
    actual = []
    RepeatIndex.plan(documents(spark, rows[:30]), growth=4).save(spark, path)
    for start in range(0, 90, 30):
        cleaned_df, index = RepeatIndex.load(spark, path).add(
            documents(spark, rows[start : start + 30])
        )
        actual += collect_rows(cleaned_df)
        index.save(spark, path)
    assert len(list((tmp_path / "levels").iterdir())) == 3
    # Simulate the empty manifest directory left by a save that fails at its final step.
    (tmp_path / "manifest" / "v00009").mkdir()
    actual += collect_rows(
        RepeatIndex.load(spark, path).clean(documents(spark, rows[90:]))
    )
    assert_rows(actual, remove_repeated_spans(rows))


def test_empty_input(spark):
    assert remove_repeats(documents(spark, [])).isEmpty()


def test_repeated_passages_query_matches_reference(spark, small_data):
    rows = read_table_rows(small_data, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(remaining),
            len(starts),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, n_bytes, starts, _, remaining in remove_repeated_spans(rows)
    ]
    assert_rows(queries.repeated_passages(spark, small_data), expected)
