"""Rank products, subgroups and brands by large serving size, high protein and low sugar."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from larkspur.catalog.products import CODE, ROW_ID, SUBGROUP
from larkspur.functions.arithmetic import parse_unsigned_decimal
from larkspur.operators.aggregation import aggregate, max_normalize
from larkspur.operators.cleaning import (
    check_unique,
    dedup_most_complete,
    drop_small_groups,
)
from larkspur.operators.filters import drop_nulls
from larkspur.operators.imputation import simple_impute
from larkspur.operators.ranking import top_k
from larkspur.operators.sets import union_tagged
from larkspur.plans.workspace import materialize

LEVELS = {"product": CODE, "subgroup": SUBGROUP, "brand": "brands"}


def score_products(products: DataFrame) -> DataFrame:
    """Compute a `score` of at most 1 for the most complete row per barcode, for brands with more than five products.

    The score is the mean of three criteria: max-normalised ratio of serving size to sugar fraction, max-normalised
    protein, and the non-sugar fraction. Missing values are imputed with the median. Sugar-free products are excluded
    because their score would not be finite.
    """
    deduped_df = dedup_most_complete(drop_nulls(products, [CODE]), [CODE], [ROW_ID])
    criteria = [
        parse_unsigned_decimal("serving_size").alias("portion"),
        expr("sugars_100g / 100 AS rate"),
        "proteins_100g",
    ]
    eligible_df = drop_small_groups(
        materialize(deduped_df.select(*LEVELS.values(), *criteria)),
        ["brands"],
        at_most=5,
    )
    check_unique(eligible_df, [CODE])
    with_sugar_df = simple_impute(eligible_df, ["rate"], "median").where("rate > 0")
    imputed_df = simple_impute(
        with_sugar_df, ["portion", "proteins_100g"], "median"
    ).withColumn("reach", expr("portion / rate"))
    scaled_df = max_normalize(imputed_df, ["reach", "proteins_100g"])
    return drop_nulls(
        scaled_df.withColumn("score", expr("(reach + proteins_100g + 1 - rate) / 3")),
        ["score"],
    )


def rank_by_level(scored_df: DataFrame, top_n: int = 15) -> DataFrame:
    """Return the `top_n` names per `level` by total score. Ties at nine decimal places are broken by name."""

    def rank_level(column: str) -> DataFrame:
        level_df = drop_nulls(scored_df, [column]).withColumn("name", col(column))
        totals = aggregate(
            level_df, ["name"], {"n_products": "count(*)", "score": "sum(score)"}
        )
        return top_k(totals, [F.round("score", 9).desc(), "name"], top_n).select(
            "place", "name", "n_products", "score"
        )

    return union_tagged(
        {level: rank_level(column) for level, column in LEVELS.items()}, "level"
    )
