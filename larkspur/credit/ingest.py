"""Ingest raw credit CSV files into tables and report data quality metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from larkspur.credit.tables import FOREIGN_KEYS, SCHEMAS, TARGET, CreditTables
from larkspur.operators.aggregation import aggregate
from larkspur.operators.rowwise import null_count
from larkspur.operators.sets import union_all, union_tagged
from larkspur.plans.concurrency import map_concurrently
from larkspur.sources.delimited import read_delimited
from larkspur.sources.tables import write_table

TRAIN_FILE = "applications_train"
TEST_FILE = "applications_test"


def read_raw_tables(
    spark: SparkSession, input_dir: str, line_breaks: bool | None = None
) -> dict[str, DataFrame]:
    """Read the seven credit tables from eight files (or directories) named `NAME.csv`.

    Applications are split into a train file and a test file that has no target column. A missing column raises
    an error here, before anything is written.
    """

    def read_csv(file_stem: str, schema: StructType) -> DataFrame:
        return read_delimited(
            spark, f"{input_dir}/{file_stem}.csv", schema, line_breaks=line_breaks
        )

    def read_table(name: str) -> DataFrame:
        schema = StructType.fromDDL(SCHEMAS[name])
        if name != "applications":
            return read_csv(name, schema)
        test_schema = StructType([field for field in schema if field.name != TARGET])
        return union_all(
            [read_csv(TRAIN_FILE, schema), read_csv(TEST_FILE, test_schema)]
        )

    return dict(zip(SCHEMAS, map_concurrently(spark, read_table, SCHEMAS)))


def ingest(
    spark: SparkSession, input_dir: str, output: str, line_breaks: bool | None = None
) -> DataFrame:
    """Write the raw tables to `output` as Parquet, overwriting existing tables, and return the ingestion report."""
    raw_dfs = read_raw_tables(spark, input_dir, line_breaks)
    written_dfs = map_concurrently(
        spark,
        lambda name: write_table(raw_dfs[name], f"{output}/{name}.parquet"),
        raw_dfs,
    )
    return build_ingestion_report(dict(zip(raw_dfs, written_dfs)))


def build_ingestion_report(tables: CreditTables) -> DataFrame:
    """Count the rows, null cells, duplicate rows, orphan rows and distinct orphan keys in each table."""
    stats_df = union_tagged(
        {name: _size(df) for name, df in tables.items()}, "table_name"
    )
    orphans = {
        name: _count_orphans(tables[name], tables[parent], key)
        for name, (parent, key) in FOREIGN_KEYS.items()
    }
    return stats_df.join(
        union_tagged(orphans, "table_name"), "table_name", "left"
    ).fillna(0)


def _size(df: DataFrame) -> DataFrame:
    row_counts_df = aggregate(df, df.columns, {"_copies": "count(*)"})
    return row_counts_df.agg(
        F.sum("_copies").alias("n_rows"),
        F.sum(col("_copies") * null_count(df.columns)).alias("n_null_cells"),
        F.sum(col("_copies") - 1).alias("n_repeats"),
    )


def _count_orphans(
    child_df: DataFrame, parent_df: DataFrame, join_key: str
) -> DataFrame:
    # Pre-aggregate by join key to keep the join small and avoid skew from hot keys.
    orphans_df = (
        child_df.groupBy(join_key)
        .count()
        .join(parent_df.select(join_key), join_key, "anti")
    )
    return orphans_df.agg(
        F.sum("count").alias("n_orphans"), count("*").alias("n_orphan_ids")
    )
