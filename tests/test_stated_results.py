"""Check that every job expressible in SQL matches its reference query."""

import pytest

from larkspur.catalog import exploration_jobs, exploration_sql, model_jobs, model_sql
from larkspur.credit import feature_jobs, feature_sql
from larkspur.reports import (
    column_jobs,
    column_sql,
    preparation_jobs,
    preparation_sql,
    profiling_jobs,
    profiling_sql,
    statistics_jobs,
    statistics_sql,
    table_jobs,
    table_sql,
)
from larkspur.series import jobs as series_jobs
from larkspur.series import sql as series_sql
from larkspur.text import jobs as text_jobs
from larkspur.text import sql as text_sql
from tests.support import assert_matches_sql, get_physical_plan, jobs_with_reference_sql

SQL_REFERENCE_CASES = [
    *jobs_with_reference_sql(feature_jobs, feature_sql),
    *jobs_with_reference_sql(exploration_jobs, exploration_sql),
    *jobs_with_reference_sql(model_jobs, model_sql),
    *jobs_with_reference_sql(series_jobs, series_sql),
    *jobs_with_reference_sql(text_jobs, text_sql),
    *jobs_with_reference_sql(profiling_jobs, profiling_sql),
    *jobs_with_reference_sql(statistics_jobs, statistics_sql),
    *jobs_with_reference_sql(preparation_jobs, preparation_sql),
    *jobs_with_reference_sql(table_jobs, table_sql),
    *jobs_with_reference_sql(column_jobs, column_sql),
]

# Jobs that use a different query plan when a group or lookup table is very large.
SIZE_DEPENDENT = """
    installment_features card_features nutrient_box_summary series_running_stats series_moving_average_bands
    series_delay_embedding series_seasonal_decompose series_holt series_forecast_backtest tweet_tfidf tweet_clean_text
    payment_lorenz_curve score_quality_summary category_encode duplicates_by_key left_join
    group_transform active_history""".split()


@pytest.mark.parametrize(("job", "sql"), SQL_REFERENCE_CASES)
def test_job_matches_reference_sql(spark, small_data, job, sql):
    result_df = job(spark, small_data)
    assert_matches_sql(result_df, sql, small_data)
    for unscalable_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert unscalable_operator not in get_physical_plan(result_df)


@pytest.mark.parametrize(
    ("job", "sql"), [case for case in SQL_REFERENCE_CASES if case.id in SIZE_DEPENDENT]
)
def test_large_group_plans_match_reference_sql(
    spark, tiny_data, cluster_plans, job, sql
):
    assert_matches_sql(job(spark, tiny_data), sql, tiny_data)
