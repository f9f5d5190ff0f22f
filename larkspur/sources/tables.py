"""Read and write Parquet tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from larkspur.functions.quoting import quote
from larkspur.plans.lookup import join_null_safe
from larkspur.sources.folders import (
    list_child_names,
    latest_version,
    next_version,
    resolve_read_path,
)

# Writer options for thousands of numeric columns, where dictionary encoding costs more time and memory than it saves.
WIDE_TABLE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.size.statistics.enabled": "false",
    "compression": "zstd",
}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load the table stored at `<data_dir>/<name>.parquet`."""
    return read_table(spark, f"{data_dir}/{name}.parquet")


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or folder, or the latest committed version of a versioned output."""
    return spark.read.parquet(resolve_read_path(spark, path))


def write_table(
    df: DataFrame,
    output_path: str,
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write a new version of the table at `output_path` and read it back, so reuse avoids recomputation."""
    spark = df.sparkSession
    folder = next_version(spark, output_path)
    df.write.options(**options or {}).partitionBy(*partition_by).parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def append_rows(df: DataFrame, path: str) -> None:
    """Append rows to a table that retains every run, such as a metrics log."""
    df.write.mode("append").parquet(path)


def append_new_rows(df: DataFrame, path: str) -> None:
    """Deduplicate the rows and append those not already in the table at `path`, making the load idempotent."""
    spark = df.sparkSession
    new_df = df.distinct()
    if list_child_names(spark, path):
        new_df = join_null_safe(
            new_df, spark.read.schema(df.schema).parquet(path), df.columns, "anti"
        )
    append_rows(new_df, path)


def upsert_rows(df: DataFrame, output_path: str, keys: Sequence[str]) -> DataFrame:
    """Upsert rows by `keys`, keeping unmatched existing rows, and return the full table."""
    latest_path = latest_version(df.sparkSession, output_path)
    if latest_path is not None:
        unmatched_df = join_null_safe(
            df.sparkSession.read.parquet(latest_path),
            df.select(*map(quote, keys)),
            keys,
            "anti",
        )
        df = df.unionByName(unmatched_df)
    return write_table(df, output_path)
