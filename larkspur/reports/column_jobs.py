"""Jobs that derive new columns row by row, one for each family of column functions."""

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, ceil, col, datediff, lit, transform, year

from larkspur.catalog.products import GROUP, NUTRIENTS, ROW_ID, load_products
from larkspur.credit.tables import APPLICANT_ID, BUREAU_LOAN_ID
from larkspur.functions import arithmetic, arrays, strings, temporal
from larkspur.functions.bins import band
from larkspur.operators import custom, rowwise
from larkspur.plans.bounded import collect_aggregates
from larkspur.sources.tables import load_table

CREDIT_BAND_EDGES = (0, 100_000, 250_000, 500_000, 1_000_000, 5_000_000)

# Energy conversion factor for each macronutrient, in kilojoules per gram.
ENERGY_FACTORS = {"fat_100g": 37.0, "carbohydrates_100g": 17.0, "proteins_100g": 17.0}


def cast_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast product catalogue fields to numeric types. Non-numeric strings become null."""
    return load_products(spark, data_dir).select(
        ROW_ID,
        arithmetic.to_number("serving_size").alias("serving_grams"),
        arithmetic.to_number(col("additives_n") > 0, "int").alias("has_additives"),
    )


def math_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive debt and loan age features for each credit bureau loan."""
    return load_table(spark, data_dir, "bureau").select(
        BUREAU_LOAN_ID,
        arithmetic.safe_divide("amt_credit_sum_debt", "amt_credit_sum").alias(
            "debt_ratio"
        ),
        arithmetic.safe_sqrt("amt_credit_sum_debt").alias("root_debt"),
        arithmetic.round_half_even(col("amt_credit_sum") / 1000).alias(
            "credit_thousands"
        ),
        ceil(F.abs("days_credit") / 365).alias("year_of_loan"),
        arithmetic.floor_modulo("days_credit", 7).alias("weekday_offset"),
    )


def threshold_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive risk indicators for each credit bureau loan. Null inputs never set a flag."""
    return load_table(spark, data_dir, "bureau").select(
        BUREAU_LOAN_ID,
        arithmetic.flag("credit_day_overdue > 0").alias("overdue"),
        arithmetic.flag("days_credit_enddate BETWEEN 0 AND 90").alias("ends_soon"),
        arithmetic.positive_part("amt_credit_sum_debt").alias("debt"),
        arithmetic.selected_or_other("credit_active", ["Active", "Closed"]).alias(
            "state"
        ),
    )


def row_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row-wise statistics over each product's non-null nutrient values."""
    products_df = load_products(spark, data_dir).select(ROW_ID, *NUTRIENTS)
    return rowwise.row_statistics(products_df, NUTRIENTS, "nutrient").drop(*NUTRIENTS)


def bucketize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each application to a bucket by credit amount."""
    bucketed_df = load_table(spark, data_dir, "applications").select(
        APPLICANT_ID, band("amt_credit", CREDIT_BAND_EDGES).alias("band")
    )
    return bucketed_df.select(APPLICANT_ID, "band.*")


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each product's creation timestamp from both its Unix epoch and ISO 8601 fields."""
    return load_products(spark, data_dir).select(
        ROW_ID,
        temporal.from_epoch_text("created_t").alias("from_epoch"),
        temporal.from_iso_text("created_datetime").alias("from_iso"),
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each order's weekday, weekend and leap year flags, and age in days as of the latest order date."""
    orders_df = load_table(spark, data_dir, "orders").withColumn(
        "day", col("o_orderdate").cast("date")
    )
    (latest_date,) = collect_aggregates(orders_df, ["max(day)"])
    return orders_df.select(
        "o_orderkey",
        temporal.weekday_name("day").alias("weekday"),
        temporal.is_weekend("day").alias("weekend"),
        temporal.is_leap_year(year("day")).alias("leap_year"),
        datediff(lit(latest_date), "day").alias("age_days"),
    )


def string_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise product brands, split country tags into arrays and flag ingredient lists containing a percentage."""
    return load_products(spark, data_dir).select(
        ROW_ID,
        strings.normalise_label("brands").alias("brand_key"),
        strings.split_tags("countries_tags").alias("countries"),
        strings.matches("ingredients_text", "[0-9] ?%").alias("states_percentage"),
    )


def array_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the path length, largest step and sum of positive samples for each motion trace."""
    abs_diffs = transform(arrays.differences("samples"), lambda diff: F.abs(diff))
    return (
        load_table(spark, data_dir, "motion_traces")
        .withColumn("steps", abs_diffs)
        .select(
            "trace_id",
            arrays.array_sum("steps").alias("path_length"),
            array_max("steps").alias("largest_step"),
            arrays.array_sum(F.filter("samples", lambda sample: sample > 0)).alias(
                "area_above_zero"
            ),
        )
    )


def apply_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use Python UDFs to strip accents from product names and compute the energy implied by their nutrients."""

    def strip_accents(name: str) -> str:
        return "".join(
            char
            for char in unicodedata.normalize("NFD", name)
            if not unicodedata.combining(char)
        )

    def compute_implied_energy(nutrients_pdf: pd.DataFrame) -> pd.Series:
        return nutrients_pdf @ pd.Series(ENERGY_FACTORS)

    return load_products(spark, data_dir).select(
        ROW_ID,
        custom.apply_to_values(strip_accents, "product_name", "string").alias(
            "plain_name"
        ),
        custom.apply_to_rows(
            compute_implied_energy, list(ENERGY_FACTORS), "double"
        ).alias("implied_energy"),
    )


def custom_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean energy shortfall (implied minus reported, clipped at zero) per food group."""
    mean_shortfall = custom.mean_of(
        lambda reported, implied: (implied - reported).clip(lower=0)
    )
    metric = mean_shortfall(col("energy_100g"), arithmetic.weighted_sum(ENERGY_FACTORS))
    return (
        load_products(spark, data_dir)
        .groupBy(GROUP)
        .agg(metric.alias("mean_shortfall"))
    )
