"""Profiling, ranking and imputation jobs for the food catalogue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from larkspur.catalog.products import GRADE, GROUP, NUTRIENTS, ROW_ID, load_products
from larkspur.catalog.ranking import rank_by_level, score_products
from larkspur.functions.quoting import literal
from larkspur.learning.knn import apply_imputations, knn_imputations
from larkspur.operators.imputation import fill_missing, fit_fill_values
from larkspur.operators.reshape import unpivot
from larkspur.operators.rowwise import derive, null_count
from larkspur.operators.scaling import fit_power
from larkspur.operators.sets import union_tagged
from larkspur.plans.workspace import new_scratch_path
from larkspur.sources.tables import write_table
from larkspur.stats.categorical import eta_squared
from larkspur.stats.distributions import box_summary, histogram


def _load_nutrient_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the non-null nutrient values in long format: `food_group`, `nutrient` and `value`."""
    return unpivot(load_products(spark, data_dir), [GROUP], NUTRIENTS).toDF(
        "food_group", "nutrient", "value"
    )


def market_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 15 products, subgroups and brands by high protein, large serving size and low sugar."""
    return rank_by_level(score_products(load_products(spark, data_dir)))


def nutrient_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 10-bin histograms of each nutrient per food group, on linear and log scales."""
    stack_expr = "stack(2, 'linear', value, 'log', log10(value)) AS (scale, scaled)"
    values = (
        _load_nutrient_values(spark, data_dir)
        .fillna("(none)", ["food_group"])
        .selectExpr("*", stack_expr)
    )
    bins = histogram(
        values, ["nutrient", "scale"], "scaled", bins=10, by=["food_group"]
    )
    return derive(
        bins,
        {
            edge: f"IF(scale = 'log', pow(10, {edge}), {edge})"
            for edge in ("bin_low", "bin_high")
        },
    )


def nutrient_box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quartiles, whiskers and outlier counts of each nutrient per food group."""
    values = _load_nutrient_values(spark, data_dir).where("food_group IS NOT NULL")
    return box_summary(values, ["nutrient", "food_group"], "value")


def anova_eta_squared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the proportion of each nutrient's variance explained by food group and by nutrition grade."""
    effect_sizes = eta_squared(
        load_products(spark, data_dir), [GROUP, GRADE], NUTRIENTS
    )
    return effect_sizes.withColumnRenamed("column_name", "nutrient")


def power_scale(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Power-transform the nutrients to reduce skew and standardise them; save the fitted parameters to `scaler`."""
    products = load_products(spark, data_dir)
    scaler = fit_power(products, NUTRIENTS)
    scaler.save(spark, f"{output or new_scratch_path(spark, 'power-scale')}/scaler")
    stack_args = ", ".join(
        f"'{name}', {name}, {literal(scale.exponent)}, {scale.scaled(name)}"
        for name, scale in scaler.scales.items()
    )
    long_df = products.selectExpr(
        ROW_ID,
        f"stack({len(NUTRIENTS)}, {stack_args}) AS (nutrient, original, exponent, scaled)",
    )
    return long_df.where("original IS NOT NULL")


def simple_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing nutrients with each of four strategies: mean, median, mode and constant 0."""
    products = load_products(spark, data_dir).select(
        ROW_ID, *NUTRIENTS, null_count(NUTRIENTS).alias("n_missing")
    )
    imputed_dfs = {
        strategy: fill_missing(products, fill_values)
        for strategy, fill_values in fit_fill_values(products, NUTRIENTS).items()
    }
    return union_tagged(imputed_dfs, "strategy").select(
        ROW_ID, "strategy", *NUTRIENTS, "n_missing"
    )


def knn_impute(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Impute each missing nutrient from the 10 nearest neighbours that have it; write the full table to `completed`."""
    products = load_products(spark, data_dir)
    imputations = knn_imputations(products, ROW_ID, NUTRIENTS, k=10)
    imputed_df = apply_imputations(products, ROW_ID, NUTRIENTS, imputations)
    write_table(
        imputed_df, f"{output or new_scratch_path(spark, 'knn-impute')}/completed"
    )
    return imputations.select(
        ROW_ID, col("column_name").alias("nutrient"), "has_donor", "imputed"
    )
