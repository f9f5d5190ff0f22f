import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from larkspur.plans.bounded import collect_bounded, inline_table
from larkspur.plans.groups import GroupsBySize
from larkspur.plans.layout import partition_count, repeat_rows
from larkspur.plans.lookup import join_lookup, fits_broadcast, profile_key_skew
from larkspur.plans.matrices import map_batches, sum_over_batches
from larkspur.plans.ordering import running_totals
from larkspur.plans.quantiles import order_statistics
from larkspur.plans.workspace import new_scratch_path, get_shared_dir
from larkspur.session import configured
from larkspur.settings import BROADCAST_BYTES, HEAVY_BYTES, HEAVY_KEYS
from tests.support import assert_rows, get_physical_plan

KEYS = ["hot"] * 150 + [None] * 60 + [f"k{i % 30}" for i in range(90)]
ROWS = [
    (key, step, (step * 7) % 11)
    for step, key in enumerate(np.random.default_rng(0).permutation(KEYS).tolist())
]


def expected_rows_with_sums() -> list[tuple]:
    return [
        (
            key,
            step,
            x,
            sum(r[2] for r in ROWS[: step + 1] if r[0] == key),
            sum(r[2] for r in ROWS if r[0] == key),
        )
        for key, step, x in ROWS
    ]


@pytest.fixture
def skewed(spark):
    return inline_table(spark, ROWS, "key string, step int, x int")


def test_running_totals_across_block_boundaries(skewed, any_size):
    assert_rows(
        running_totals(skewed, ["key"], ["step"], {"sum": col("x")}),
        expected_rows_with_sums(),
    )


def test_running_totals_on_empty_input(skewed, any_size):
    assert (
        running_totals(skewed.where("x < 0"), [], ["step"], {"sum": col("x")}).count()
        == 0
    )


def test_hot_key_is_split_across_partitions(skewed, cluster_plans):
    totals_df = running_totals(skewed, ["key"], ["step"], {"sum": col("x")}).withColumn(
        "task", spark_partition_id()
    )
    assert len({row.task for row in totals_df.collect() if row.key == "hot"}) > 1


@pytest.mark.parametrize("listed_keys", [1, 100])
def test_group_totals_are_independent_of_split_strategy(
    spark, skewed, cluster_plans, listed_keys
):
    with configured(spark, {HEAVY_KEYS.key: str(listed_keys)}):
        groups = GroupsBySize.split(skewed, ["key"])
        assert groups.large.count() == (300 if listed_keys == 1 else 210)
        groups_with_totals = groups.with_running_totals(
            ["step"], {"sum": col("x")}
        ).with_totals({"all": F.sum("x")})
        assert_rows(
            groups_with_totals.rows().drop("sum_total"), expected_rows_with_sums()
        )


def test_skew_profile_handles_non_nullable_keys_and_empty_input(spark, cluster_plans):
    df = spark.range(100).selectExpr("least(id, 30) AS key")
    hot_keys_df, n_hot_keys, non_skewed_size = profile_key_skew(df, ["key"])
    assert_rows(hot_keys_df, [(30,)])
    assert (n_hot_keys, non_skewed_size) == (1, 30)
    assert profile_key_skew(df.where("key < 0"), ["key"])[1:] == (0, 0)


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_join_lookup_matches_null_safe_join(spark, skewed, any_size, how):
    names = {"hot": "a", None: "b", "k3": "c", "unused": "d"}
    expected = {
        "left": [(*row, names.get(row[0])) for row in ROWS],
        "inner": [(*row, names[row[0]]) for row in ROWS if row[0] in names],
        "semi": [row for row in ROWS if row[0] in names],
        "anti": [row for row in ROWS if row[0] not in names],
    }
    lookup_df = inline_table(spark, names.items(), "key string, name string")
    assert_rows(join_lookup(skewed, lookup_df, ["key"], how), expected[how])


def test_lookup_is_broadcast_only_within_size_threshold(spark, skewed):
    small_df, large_df = (
        inline_table(spark, [("hot", "x" * size)], "key string, text string")
        for size in (1, 5000)
    )
    with configured(spark, {BROADCAST_BYTES.key: "1000"}):
        assert fits_broadcast(small_df)
        assert "Broadcast" not in get_physical_plan(
            join_lookup(skewed, large_df, ["key"])
        )


@pytest.mark.parametrize(("size", "is_broadcast"), [(10, True), (5000, False)])
def test_hot_keys_are_broadcast_only_within_size_threshold(
    spark, skewed, cluster_plans, size, is_broadcast
):
    lookup_df = inline_table(
        spark, [("hot", "x" * size), ("k3", "y" * 5000)], "key string, text string"
    )
    with configured(spark, {HEAVY_BYTES.key: "1000"}):
        joined_df = join_lookup(skewed, lookup_df, ["key"], "inner")
        assert ("Broadcast" in get_physical_plan(joined_df)) == is_broadcast
        assert_rows(
            joined_df.drop("text"), [row for row in ROWS if row[0] in ("hot", "k3")]
        )


@pytest.mark.parametrize(("n_kept", "expected"), [(100, 10), (35, 4), (0, 1)])
def test_partition_count_ignores_trailing_empty_partitions(spark, n_kept, expected):
    assert (
        partition_count(spark.range(100, numPartitions=10).where(col("id") < n_kept))
        == expected
    )


def test_order_statistics_match_pandas(skewed, any_size):
    groups = pd.DataFrame(ROWS).dropna().groupby(0)[2]
    expected = [
        (key, x.nunique(), *x.quantile([0.25, 0.5, 0.75]), int(x.mode().min()))
        for key, x in groups
    ]
    assert_rows(order_statistics(skewed.dropna(), ["key"], "x"), expected)


def test_repeat_rows_expands_large_counts_in_chunks(spark, cluster_plans):
    counts_df = inline_table(
        spark, [("a", 101), ("b", 0), ("c", 1)], "key string, n int"
    )
    assert_rows(
        repeat_rows(counts_df, "n").drop("n"),
        [("c", 1), *(("a", copy) for copy in range(1, 102))],
    )


def test_partial_sums_are_tree_aggregated(spark):
    vectors_df = spark.range(1000, numPartitions=40).selectExpr(
        "array(double(id), 1D) AS v"
    )
    (total,) = sum_over_batches(
        vectors_df, ["v"], lambda batch: [batch.sum(axis=0)], most_rows=7
    )
    assert total.tolist() == [499_500, 1000]
    assert (
        sum_over_batches(
            vectors_df.where("v[1] = 0").coalesce(1),
            ["v"],
            lambda batch: [batch.sum(axis=0)],
        )
        is None
    )


def test_map_batches_rejects_vectors_of_unequal_length(spark):
    ragged_df = inline_table(
        spark, [([1.0],), ([1.0, 2.0, 3.0],)], "v array<double>"
    ).repartition(1)
    with pytest.raises(Exception, match="same length"):
        ragged_df.select(map_batches(lambda batch: batch, "v")).collect()


def test_collect_bounded_raises_instead_of_truncating(skewed):
    with pytest.raises(ValueError, match="too many keys"):
        collect_bounded(skewed, 299, "keys")


def test_scratch_paths_are_unique_and_under_shared_dir(spark):
    first_path = new_scratch_path(spark, "job")
    second_path = new_scratch_path(spark, "job")
    assert first_path != second_path
    assert second_path.startswith(get_shared_dir(spark))
