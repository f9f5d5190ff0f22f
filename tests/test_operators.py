from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, desc

from larkspur.operators import (
    columns,
    filters,
    joins,
    profiling,
    ranking,
    reshape,
    sampling,
)
from larkspur.operators.aggregation import value_shares
from larkspur.operators.imputation import fit_fill_values
from larkspur.operators.scaling import SCALERS, Scaler, fit_power
from larkspur.plans.bounded import inline_table
from larkspur.reports import preparation_jobs, profiling_jobs
from larkspur.session import configured
from larkspur.settings import CATEGORIES
from larkspur.sources.tables import load_table, read_table
from tests.support import assert_rows, get_physical_plan, collect_rows


def test_clean_names_deduplicates_case_insensitively():
    names = ["Tenant", "tenant", "Tenant ", "Tenant!?", "Café staff", "tenant_2"]
    assert columns.clean_names(names) == [
        "Tenant",
        "tenant_2",
        "Tenant_",
        "Tenant__2",
        "Caf_staff",
        "tenant_2_2",
    ]


def test_rename_columns_rejects_name_collisions(spark):
    with pytest.raises(ValueError, match="repeat the names: b"):
        columns.rename_columns(inline_table(spark, [], "a int, b int"), {"a": "B"})


def test_filters_are_pushed_down(spark, tiny_data):
    spec = {
        "sk_id_curr": filters.Between(5, 9),
        "code_gender": filters.OneOf(["F", "M"]),
    }
    plan = get_physical_plan(
        filters.filter_by_spec(load_table(spark, tiny_data, "applications"), spec)
    )
    assert "GreaterThanOrEqual(sk_id_curr,5)" in plan.split("PushedFilters")[1]


def test_null_safe_join_is_opt_in(spark):
    left_df = inline_table(spark, [(1, "a"), (1, "b"), (None, "c")], "k int, v string")
    right_df = inline_table(
        spark, [(1, "x"), (1, "y"), (None, "z"), (2, "w")], "k int, v string"
    )
    assert joins.merge(left_df, right_df, ["k"]).count() == 4
    joined_df = joins.merge(left_df, right_df, ["k"], "full", match_nulls=True).where(
        "k IS DISTINCT FROM 1"
    )
    assert joined_df.columns == ["k", "v_x", "v_y"]
    assert_rows(joined_df, [(None, "c", "z"), (2, None, "w")])


def test_key_lookup_preserves_all_input_rows(spark):
    keys_df = inline_table(spark, zip([1, 1, 2, None]), "k int")
    lookup_df = inline_table(spark, [(1, None)], "k int, v int")
    assert_rows(
        joins.key_lookup(keys_df, lookup_df, ["k"]).drop("v"),
        [(1, True), (1, True), (2, False), (None, False)],
    )


@pytest.mark.parametrize(
    ("start", "stop"), [(0, 3), (4, 7), (2, -5), (-4, None), (-4, -1), (-40, 3), (8, 2)]
)
def test_slice_rows_matches_python_slicing(spark, start, stop):
    assert_rows(
        ranking.slice_rows(spark.range(10), ["id"], start, stop),
        [(i, i + 1) for i in range(10)[start:stop]],
    )


@pytest.mark.parametrize("n", [2, 1200])
def test_first_rows_per_group_for_small_and_large_n(spark, n):
    df = spark.range(4000).selectExpr("id", "id % 2 AS k")
    top_n_df = ranking.first_per_group(df, ["k"], ["id"], n)
    assert_rows(top_n_df.select("id"), zip(range(2 * n)))
    assert n > 1000 or "WindowGroupLimit" in get_physical_plan(top_n_df)


def test_pivot_infers_values_and_enforces_cardinality_limit(spark):
    df = inline_table(
        spark,
        [("r", "x y", 1), ("r", "x y", 3), ("s", "z", 5), (None, "z", 9)],
        "i string, c string, v int",
    )
    pivoted_df = reshape.pivot_table(df, ["i"], "c", {"mean": avg("v")})
    assert pivoted_df.columns == ["i", "mean_x_y", "mean_z"]
    assert_rows(pivoted_df, [("r", 2.0, None), ("s", None, 5.0)])
    with configured(spark, {CATEGORIES.key: "1"}), pytest.raises(
        ValueError, match="too many"
    ):
        reshape.pivot_table(df, ["i"], "c", {"mean": avg("v")})


def test_profiling_handles_empty_table(spark):
    empty_df = inline_table(spark, [], "x double, text string")
    assert_rows(profiling.table_profile(empty_df), [(0, 2, 0, None)])
    assert_rows(
        profiling.describe(empty_df),
        [("x", "number", 0, 0, *[None] * 9), ("text", "text", 0, 0, *[None] * 9)],
    )
    assert_rows(
        profiling.describe_approximate(empty_df, ["x"]), [("x", 0, 0, *[None] * 7)]
    )


def test_null_profile_can_exclude_complete_columns(spark):
    df = inline_table(
        spark, [(1, None, None), (1, 1, None), (1, 1, 1)], "a int, b int, c int"
    )
    assert_rows(
        profiling.null_profile(df, only_incomplete=True).select("column_name"),
        zip("*bc"),
    )
    assert_rows(
        profiling.null_profile(df, min_missing_pct=50).select("column_name"), zip("*c")
    )


def test_approximate_summary_is_within_error_bounds(spark, small_data):
    payments = load_table(spark, small_data, "installment_payments").toPandas()
    for row in profiling_jobs.describe_approximate(spark, small_data).collect():
        values = payments[row.column_name].dropna()
        assert (row.n, row.mean, row.std) == pytest.approx(
            (len(values), values.mean(), values.std())
        )
        assert row.n_distinct == pytest.approx(values.nunique(), rel=0.03)
        for probability, estimate in zip(
            (0.25, 0.5, 0.75), (row.q1, row.median, row.q3)
        ):
            assert (
                values.quantile(probability - 0.001)
                <= estimate
                <= values.quantile(probability + 0.001)
            )


def test_column_compaction_preserves_values(spark, tiny_data, tmp_path):
    report_df = profiling_jobs.column_compaction(spark, tiny_data, str(tmp_path))
    stored_df = load_table(spark, str(tmp_path), "applications")
    assert_rows(
        report_df.where("table_name = 'applications' AND verdict = 'kept'").select(
            "column_name", "new_type"
        ),
        stored_df.dtypes,
    )
    assert_rows(
        stored_df,
        collect_rows(
            load_table(spark, tiny_data, "applications").select(stored_df.columns)
        ),
    )


def test_samples_have_exact_sizes_and_are_uniform(spark, small_data):
    ids = load_table(spark, small_data, "previous_applications").toPandas().sk_id_prev
    samples = dict(
        list(
            preparation_jobs.sample_rows(spark, small_data).toPandas().groupby("method")
        )
    )
    for method, size in {
        "fraction": len(ids) // 10,
        "size": 1000,
        "replacement": len(ids) // 2,
    }.items():
        assert sorted(samples[method].draw) == list(range(1, size + 1))
        assert samples[method].sk_id_prev.is_unique == (method != "replacement")
        assert 0.43 < (samples[method].sk_id_prev <= ids.median()).mean() < 0.57
    assert 0.73 < samples["replacement"].sk_id_prev.nunique() / (len(ids) // 2) < 0.84


@pytest.mark.parametrize("with_replacement", [False, True])
def test_sample_depends_on_seed_not_partitioning(spark, with_replacement):
    def collect_sample(df, seed):
        return sorted(
            collect_rows(
                sampling.sample_rows(
                    df, ["id"], size=20, with_replacement=with_replacement, seed=seed
                )
            )
        )

    df = spark.range(2000)
    assert (
        collect_sample(df, 1)
        == collect_sample(df.orderBy(desc("id")).repartition(3), 1)
        != collect_sample(df, 2)
    )
    assert collect_sample(df.where("id < 0"), 1) == []


def test_stratified_split_has_exact_sizes_per_class(spark, small_data, any_size):
    for _, class_rows in (
        preparation_jobs.stratified_split(spark, small_data)
        .toPandas()
        .groupby("target")
    ):
        split_counts = Counter(class_rows.role)
        fold_counts = Counter(class_rows.fold.dropna())
        assert set(class_rows.class_size) == {len(class_rows)}
        assert (
            split_counts["test"] == split_counts["validation"] == len(class_rows) // 10
        )
        assert (class_rows.fold.notna() == (class_rows.role == "train")).all()
        assert sorted(fold_counts) == [0, 1, 2, 3, 4]
        assert max(fold_counts.values()) - min(fold_counts.values()) <= 1


@pytest.mark.parametrize("method", SCALERS)
def test_saved_scaler_round_trips_values(spark, tmp_path, method):
    rows = [(i, x, 0.1, None) for i, x in enumerate([-3.0, 0.0, 0.5, 2.0, 40.0, None])]
    df = inline_table(spark, rows, "id int, x double, constant double, empty double")
    SCALERS[method](df, df.columns[1:]).save(spark, str(tmp_path))
    scaler = Scaler.load(spark, str(tmp_path))
    assert {row.constant for row in scaler.transform(df).collect()} == {0.0}
    assert_rows(scaler.inverse(scaler.transform(df)), rows)


def test_power_scaler_fits_maximum_likelihood_exponent(spark):
    rng = np.random.default_rng(1)
    values = np.column_stack(
        [
            rng.lognormal(size=300),
            rng.normal(size=300) ** 3,
            50 - rng.lognormal(size=300),
        ]
    )
    df = inline_table(spark, values.round(1).tolist(), "a double, b double, c double")

    def log_likelihood(x, power):
        y = np.where(
            x >= 0,
            ((1 + abs(x)) ** power - 1) / power,
            -((1 + abs(x)) ** (2 - power) - 1) / (2 - power),
        )
        return (power - 1) * (np.sign(x) * np.log1p(abs(x))).sum() - len(
            x
        ) / 2 * np.log(y.var())

    scaler = fit_power(df, df.columns)
    for name, x in zip(df.columns, values.round(1).T):
        best_exponent = max(
            np.arange(-4.99975, 5, 0.0005), key=lambda power: log_likelihood(x, power)
        )
        assert scaler.scales[name].exponent == pytest.approx(best_exponent, abs=0.001)
    scaled = scaler.transform(df).toPandas()
    assert [*scaled.mean(), *scaled.std(ddof=0)] == pytest.approx(
        [0, 0, 0, 1, 1, 1], abs=1e-9
    )


def test_fill_values_use_smallest_mode_and_skip_all_null_columns(spark):
    df = inline_table(
        spark, [(x, None) for x in (9.0, 9.0, 1.0, 1.0, None)], "x double, empty double"
    )
    fill_values = fit_fill_values(df, df.columns)
    assert fill_values["most_frequent"] == {"x": 1.0, "empty": None}
    assert fill_values["median"] == fill_values["mean"] == {"x": 5.0, "empty": None}


def test_stored_one_hot_table_sets_one_indicator_per_labelled_row(
    spark, tiny_data, tmp_path
):
    preparation_jobs.category_encode(spark, tiny_data, str(tmp_path))
    encoded = (
        read_table(spark, str(tmp_path / "one_hot"))
        .where("target IS NOT NULL")
        .toPandas()
    )
    assert (encoded.filter(like="name_housing_type_").sum(axis=1) == 1).all()
