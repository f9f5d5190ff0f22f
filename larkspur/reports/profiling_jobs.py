"""Data profiling and cleaning jobs."""

from pyspark.sql import DataFrame, SparkSession

from larkspur.credit.tables import APPLICANT_ID, LOAN_ID
from larkspur.operators import cleaning, filters, profiling
from larkspur.operators.columns import columns_of_type
from larkspur.operators.compaction import column_ranges, compact
from larkspur.operators.filters import Between, Matches, OneOf, filter_by_spec
from larkspur.operators.ranking import nulls_last, paginate
from larkspur.operators.sets import union_tagged
from larkspur.plans.bounded import inline_table
from larkspur.plans.concurrency import map_concurrently
from larkspur.plans.workspace import new_scratch_path
from larkspur.sources.tables import append_new_rows, load_table, write_table

WIDE_TABLES = ("applications", "previous_applications", "food_products")

MID_SIZED_TRADE_LOANS = {
    "code_gender": OneOf(["F", "M"]),
    "region_rating_client": OneOf([2, 3]),
    "amt_credit": Between(200_000, 1_500_000),
    "organization_type": Matches("trade|class [12]"),
}


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count, column count and percentage of missing values for each wide table."""
    profiles = {
        name: profiling.table_profile(load_table(spark, data_dir, name))
        for name in WIDE_TABLES
    }
    return union_tagged(profiles, "table_name")


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each wide table's columns by null count, highest first. See `rows_with_nulls` for the affected rows."""
    profiles = {
        name: profiling.null_profile(load_table(spark, data_dir, name))
        for name in WIDE_TABLES
    }
    return union_tagged(profiles, "table_name")


def rows_with_nulls(
    spark: SparkSession, data_dir: str, table: str = "previous_applications"
) -> DataFrame:
    """Return the rows of a table that contain at least one null."""
    return filters.rows_with_nulls(load_table(spark, data_dir, table))


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for each application column, based on its data type."""
    return profiling.describe(
        load_table(spark, data_dir, "applications").drop(APPLICANT_ID)
    )


def describe_approximate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the payments in a single scan, using approximate quartiles and distinct counts."""
    payments_df = load_table(spark, data_dir, "installment_payments")
    return profiling.describe_approximate(
        payments_df, columns_of_type(payments_df, exclude=(APPLICANT_ID, LOAN_ID))
    )


def duplicate_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return duplicate payments beyond the first copy, and append new rows to the deduplicated `payments` table."""
    payments_df = load_table(spark, data_dir, "installment_payments")
    append_new_rows(
        payments_df,
        f"{output or new_scratch_path(spark, 'distinct-payments')}/payments",
    )
    return cleaning.duplicate_rows(payments_df)


def column_compaction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write applications and products with all-null and constant columns dropped and integer columns downcast."""
    output = output or new_scratch_path(spark, "compacted")

    def compact_table(name: str) -> list[tuple]:
        df = load_table(spark, data_dir, name)
        ranges = column_ranges(df)
        compacted_df = compact(df, ranges)
        if compacted_df.columns:
            write_table(compacted_df, f"{output}/{name}.parquet")
        return [
            (
                name,
                column,
                stats.verdict,
                stats.narrow_type if stats.verdict == "kept" else None,
            )
            for column, stats in ranges.items()
        ]

    report_rows = [
        row
        for rows in map_concurrently(
            spark, compact_table, ["applications", "food_products"]
        )
        for row in rows
    ]
    return inline_table(
        spark,
        report_rows,
        "table_name string, column_name string, verdict string, new_type string",
    )


def filter_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the filter options for each application column: a list of values, a range or a pattern."""
    choices_df = filters.filter_choices(load_table(spark, data_dir, "applications"))
    return choices_df.selectExpr(
        "column_name", "kind", "choices", "double(low) AS low", "double(high) AS high"
    )


def applicant_filter(
    spark: SparkSession, data_dir: str, spec: dict[str, filters.Condition] | None = None
) -> DataFrame:
    """Filter applicants by `spec`, sort by `ext_source_1` descending and paginate at 100 rows per page."""
    spec = spec or MID_SIZED_TRADE_LOANS
    output_columns = dict.fromkeys([APPLICANT_ID, *spec, "ext_source_1"])
    filtered_df = filter_by_spec(
        load_table(spark, data_dir, "applications"), spec
    ).select(*output_columns)
    return paginate(
        filtered_df,
        nulls_last({"ext_source_1": "desc", APPLICANT_ID: "asc"}),
        page_size=100,
    )
