"""Read and write labelled vectors as text files with a header and lines of the form `label;[f1,f2,...]`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, to_json
from pyspark.sql.types import StringType, StructField, StructType

from larkspur.sources.delimited import read_delimited, write_delimited


def write_vectors(df: DataFrame, output_path: str, by_label: bool = False) -> str:
    """Write all columns, serializing the `features` array as JSON and optionally partitioning by `label`."""
    serialized_df = df.withColumn("features", to_json("features"))
    if not by_label:
        return write_delimited(serialized_df, output_path, ";")
    # Spark omits partition columns from the data files, so partition by a copy of the label.
    return write_delimited(
        serialized_df.withColumn("folder", col("label")),
        output_path,
        ";",
        partition_by=["folder"],
    )


def read_vectors(
    spark: SparkSession, path: str, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Read `label`, `features` and any extra string columns from unpartitioned or label-partitioned files."""
    schema = StructType(
        [
            StructField(name, StringType())
            for name in ("label", "features", *extra_columns)
        ]
    )
    raw_df = read_delimited(spark, path, schema, ";")
    return raw_df.withColumn(
        "features", from_json("features", "array<double>", {"mode": "FAILFAST"})
    )
