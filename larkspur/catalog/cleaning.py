"""Parse and clean the tab-separated catalogue export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from larkspur.catalog.products import CODE, EXPORT_SCHEMA, NUTRIENTS
from larkspur.functions.temporal import from_epoch_text
from larkspur.operators.cleaning import replace_values
from larkspur.operators.columns import columns_of_type, project
from larkspur.operators.filters import drop_nulls, range_filter
from larkspur.plans.bounded import inline_table, collect_aggregates
from larkspur.plans.workspace import materialize
from larkspur.sources.delimited import read_delimited
from larkspur.sources.tables import write_table

# Columns with a valid range of 0 to 100. Energy, carbon footprint and nutrition score may fall outside it.
RANGE_CHECKED_COLUMNS = (*NUTRIENTS, "sodium_100g", "ph_100g", "chlorophyl_100g")

# Contributors enter a pH of 0 for "neutral".
NEUTRAL_PH = 7.0


def clean_export(
    spark: SparkSession, export_path: str, output: str, multiline: bool | None = None
) -> DataFrame:
    """Clean an export and return the valid rows with all their columns.

    Writes two tables under `output`: `catalog` holds the valid rows, minus columns that are null in every row with a
    barcode, and `report` holds the input row count and the number of rows missing a barcode.
    """
    parsed_df = materialize(
        parse_export_rows(
            read_delimited(spark, export_path, EXPORT_SCHEMA, "\t", multiline)
        )
    )
    count_exprs = [
        f"count({name}) FILTER (WHERE {CODE} IS NOT NULL)" for name in parsed_df.columns
    ]
    n_lines, n_without_code, *counts = collect_aggregates(
        parsed_df, ["count(*)", f"count_if({CODE} IS NULL)", *count_exprs]
    )
    empty_columns = [
        name
        for name, count in zip(parsed_df.columns, counts)
        if not count and name != CODE
    ]

    valid_df = range_filter(
        drop_nulls(parsed_df, [CODE]), RANGE_CHECKED_COLUMNS, 0, 100, keep_nulls=True
    )
    write_table(project(valid_df, empty_columns, drop=True), f"{output}/catalog")
    report = inline_table(
        spark,
        [(n_lines, n_without_code, empty_columns)],
        "n_lines bigint, n_without_code bigint, empty_columns array<string>",
    )
    write_table(report, f"{output}/report")
    return valid_df


def parse_export_rows(raw_df: DataFrame) -> DataFrame:
    """Convert empty strings to null and pH 0 to neutral, and parse the epoch fields as `created` and `last_modified`.

    The `_datetime` columns duplicate the epoch fields and are dropped.
    """
    cleaned_df = replace_values(
        raw_df,
        {
            **dict.fromkeys(columns_of_type(raw_df, "text"), {"": None}),
            "ph_100g": {0.0: NEUTRAL_PH},
        },
    )
    parsed_df = cleaned_df.withColumns(
        {
            name: from_epoch_text(col(f"{name}_t"))
            for name in ("created", "last_modified")
        }
    )
    return project(
        parsed_df, ["created_t", "last_modified_t"], containing="_datetime", drop=True
    )
