import math
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, count_distinct, expr, when

from larkspur.llm import queries
from larkspur.llm.sharding import assign_shards, text_dimensions, write_shards
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, read_table_rows
from tests.support import assert_rows


def shard_bytes(assignments_df, rows: list[tuple]) -> Counter:
    """Assert that each row is assigned exactly once and slots are contiguous, then return the bytes per shard."""
    assignments = assignments_df.collect()
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    texts = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    assert_rows(
        [row[:3] for row in assignments],
        [(doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts],
    )
    for row in assignments:
        slots_by_shard[row.shard].append(row.slot)
        sizes[row.shard] += row.size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sizes


def test_partitions_grid_into_quadrants(spark):
    docs_df = documents(spark, [(i, f"{i:03}") for i in range(100)])
    assignments_df = assign_shards(
        docs_df, {"x": col("doc_id") % 10, "y": expr("doc_id div 10")}, target_bytes=100
    )
    quadrants = {
        (row.shard, row.doc_id % 10 < 5, row.doc_id < 50)
        for row in assignments_df.collect()
    }
    assert sorted(shard for shard, _, _ in quadrants) == [0, 1, 2, 3]


def test_splits_large_duplicate_group_to_balance_shards(spark, cluster_plans):
    rows = [
        (i, generate_text(i if i % 3 else 0, 20), None, "hot" if i % 2 else None)
        for i in range(450)
    ]
    sizes = shard_bytes(
        assign_shards(documents(spark, rows), {"source": col("source")}, n_shards=3),
        rows,
    )
    assert sorted(sizes) == [0, 1, 2] and max(sizes.values()) < 1.04 * min(
        sizes.values()
    )


def test_handles_edge_case_rows_and_non_finite_dimensions(spark):
    dimensions = text_dimensions() | {
        "odd": when(col("doc_id") > 1004, math.nan).otherwise(math.inf)
    }
    assert set(
        shard_bytes(
            assign_shards(documents(spark, EDGE_CASE_ROWS), dimensions, n_shards=2),
            EDGE_CASE_ROWS,
        )
    ) == {0, 1}


def test_writes_each_row_once_in_slot_order(spark, tmp_path):
    rows = [(i, generate_text(i, 40 * i)) for i in range(40)] + EDGE_CASE_ROWS
    docs_df = documents(spark, rows)
    assignments_df = assign_shards(docs_df, text_dimensions(), n_shards=2)
    written_df = write_shards(
        documents(spark, [*rows, (77, "came later")]), assignments_df, str(tmp_path)
    )
    assert sorted(written_df.columns) == sorted(docs_df.columns)
    assert_rows(written_df.where("shard IS NOT NULL").select("doc_id", "text"), rows)
    assert_rows(written_df.where("shard IS NULL").select("doc_id"), [(77,)])
    assignments = assignments_df.orderBy("slot").collect()
    for shard in range(2):
        (file,) = tmp_path.glob(f"*/shard={shard}/*.parquet")
        assert pq.ParquetFile(file).read()["doc_id"].to_pylist() == [
            row.doc_id for row in assignments if row.shard == shard
        ]


def test_accepts_empty_input_and_rejects_missing_target(spark, tmp_path):
    assignments_df = assign_shards(documents(spark, []), text_dimensions(), n_shards=8)
    assert (
        assignments_df.isEmpty()
        and write_shards(documents(spark, []), assignments_df, str(tmp_path)).isEmpty()
    )
    with pytest.raises(ValueError):
        assign_shards(documents(spark, []), text_dimensions())


def test_sharding_query_balances_shards_and_colocates_duplicates(spark, small_data):
    assignments_df = queries.balanced_shards(spark, small_data)
    sizes = shard_bytes(
        assignments_df, read_table_rows(small_data, "documents", "doc_id", "text")
    )
    assert sorted(sizes) == list(range(8)) and max(sizes.values()) < 1.1 * min(
        sizes.values()
    )
    assert (
        assignments_df.groupBy("text_crc32")
        .agg(count_distinct("shard").alias("n"))
        .where("n > 1")
        .isEmpty()
    )
