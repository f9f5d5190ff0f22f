from collections import Counter

import pytest

from larkspur.llm import queries
from larkspur.llm.mixing import MixConfig, mix, build_schedule, count_sampled_words
from tests.llm.by_hand import words
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, read_table_rows
from tests.support import assert_rows


def expected_targets(source_sizes: Counter) -> dict:
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights, capped = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}, {}
    while True:
        words_per_weight = (source_sizes.total() - sum(capped.values())) / sum(
            weights[s] for s in sources if s not in capped
        )
        newly_capped = {
            s: 3.0 * source_sizes[s]
            for s in sources
            if s not in capped and words_per_weight * weights[s] > 3 * source_sizes[s]
        }
        if not newly_capped:
            return {
                source: words_per_weight * weights[source] for source in sources
            } | capped
        capped |= newly_capped


def assert_mix_matches_targets(report, rows: list[tuple]) -> None:
    source_sizes = Counter()
    sampled_words = Counter()
    actual = report.collect()
    for _, text, source in rows:
        source_sizes[source] += len(words(text))
    targets = expected_targets(source_sizes)
    assert_rows(
        [row[:4] for row in actual],
        [(i, len(words(text)), source_sizes[s], targets[s]) for i, text, s in rows],
    )
    for row in actual:
        assert row.taken in (0, row.size, 2 * row.size, 3 * row.size)
        sampled_words[row.source] += row.taken
    max_doc_size = max(row.size for row in actual)
    assert (
        source_sizes.total() - max_doc_size
        <= sampled_words.total()
        <= source_sizes.total()
    )
    assert all(
        abs(sampled_words[source] - target) <= max_doc_size
        for source, target in targets.items()
    )


def test_schedule_matches_target_proportions_in_every_window(spark, cluster_plans):
    rows = [(i, generate_text(i, 10), None, "abc"[i % 3]) for i in range(300)]
    scheduled = (
        build_schedule(documents(spark, rows), MixConfig({"a": 3, "b": 1}))
        .where("served")
        .orderBy("position")
        .collect()
    )
    assert [row.position for row in scheduled] == list(range(0, 3000, 10))
    assert {row.source for row in scheduled} == {"a", "b"}
    assert all(
        14 <= sum(row.source == "a" for row in scheduled[i : i + 20]) <= 16
        for i in range(280)
    )
    assert [row.epoch for row in scheduled if row.source == "a"] == [0] * 100 + [
        1
    ] * 100 + [2] * 25


def test_caps_small_sources_at_three_epochs_and_schedules_edge_case_rows(spark):
    rows = [
        (i, generate_text(i, 30), source)
        for i, source in enumerate(["B", "a", "a", "é", "￿", "😀"])
    ]
    rows += [(7, None, "empty"), *((i, text, None) for i, text in EDGE_CASE_ROWS)]
    docs = documents(spark, [(i, text, None, source) for i, text, source in rows])
    assert_mix_matches_targets(
        count_sampled_words(build_schedule(docs, queries.MIX_CONFIG)), rows
    )


def test_mix_repeats_documents_as_scheduled_regardless_of_partitioning(spark):
    docs = documents(
        spark,
        [(i, generate_text(i, 10 + i % 7), None, "ab"[i % 4 > 0]) for i in range(80)],
    )
    expected_counts = Counter(
        row.doc_id
        for row in build_schedule(docs, queries.MIX_CONFIG).where("served").collect()
    )
    mixed = mix(docs.repartition(5), queries.MIX_CONFIG)
    assert mixed.columns == docs.columns and max(expected_counts.values()) == 3
    assert Counter(row.doc_id for row in mixed.collect()) == expected_counts


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_empty_or_blank_input(spark, rows):
    report = count_sampled_words(
        build_schedule(documents(spark, rows), queries.MIX_CONFIG)
    )
    assert_rows(report, [(doc_id, 0, 0, 0.0, 0, None) for doc_id, _ in rows])


def test_source_mix_report_matches_targets(spark, small_data):
    rows = read_table_rows(small_data, "documents", "doc_id", "text", "source")
    assert_mix_matches_targets(queries.source_mix(spark, small_data), rows)
