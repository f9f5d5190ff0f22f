"""Catalogue column names and schema, product loading and nutrient validation."""

from pyspark.sql import DataFrame, SparkSession

from larkspur.operators.filters import range_filter
from larkspur.sources.tables import load_table

ROW_ID = "row_id"
CODE = "code"
GROUP = "pnns_groups_1"
SUBGROUP = "pnns_groups_2"
GRADE = "nutrition_grade_fr"
NUTRITION_SCORE = "nutrition_score_fr_100g"
ENERGY = "energy_100g"

# In grams per 100 g.
NUTRIENTS = (
    "fat_100g",
    "saturated_fat_100g",
    "carbohydrates_100g",
    "sugars_100g",
    "fiber_100g",
    "proteins_100g",
    "salt_100g",
)

# Barcodes have leading zeros and the epoch fields may contain non-numeric text, so both are read as strings.
EXPORT_SCHEMA = """
    row_id bigint, code string, created_t string, created_datetime string, last_modified_t string,
    last_modified_datetime string, product_name string, brands string, countries_tags string, ingredients_text string,
    serving_size string, pnns_groups_1 string, pnns_groups_2 string, nutrition_grade_fr string, no_nutriments double,
    additives_n double, energy_100g double, fat_100g double, saturated_fat_100g double, carbohydrates_100g double,
    sugars_100g double, fiber_100g double, proteins_100g double, salt_100g double, sodium_100g double, ph_100g double,
    chlorophyl_100g double, carbon_footprint_100g double, nutrition_score_fr_100g double"""


def load_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "food_products")


def filter_valid_nutrients(products: DataFrame) -> DataFrame:
    """Keep products whose `NUTRIENTS` are all non-null and between 0 and 100."""
    return range_filter(products, NUTRIENTS, 0, 100, keep_nulls=False)
