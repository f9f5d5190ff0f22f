"""Read and write JSON Lines records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, from_json
from pyspark.sql.types import StructType

from larkspur.functions.quoting import quote
from larkspur.sources.folders import next_version, resolve_read_path


def to_record(columns: Sequence[str]) -> Column:
    """Serialize the columns as a JSON object, keeping nulls to distinguish them from missing fields."""
    return expr(
        f"to_json(struct({', '.join(map(quote, columns))}), map('ignoreNullFields', 'false'))"
    )


def write_records(df: DataFrame, output_path: str) -> str:
    """Write JSON Lines as a new version of `output_path` and return the version folder."""
    folder = next_version(df.sparkSession, output_path)
    df.select(to_record(df.columns)).write.text(folder)
    return folder


def read_records(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Parse JSON Lines with `schema`, keeping each raw line as `record`. A malformed line raises an error."""
    lines = spark.read.text(resolve_read_path(spark, path))
    parsed = from_json("value", schema, {"mode": "FAILFAST"})
    return lines.select(col("value").alias("record"), parsed.alias("fields")).select(
        "record", "fields.*"
    )
