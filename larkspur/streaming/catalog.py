"""Streaming deduplication of catalogue records, keeping the most complete record for each barcode."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from larkspur.catalog.products import CODE, ROW_ID
from larkspur.operators.rowwise import null_count
from larkspur.streaming.tables import StreamTable


def build_catalog_tables(
    records: DataFrame, output_path: str
) -> tuple[StreamTable, StreamTable]:
    """Build the `catalog` table and a `quarantine` table for records without a barcode.

    For each barcode, the catalogue keeps the record with the fewest nulls, breaking ties by export order. `n_nulls`
    is its null count and `n_lines` is the number of records seen. Values from different records are never combined.
    """
    value_columns = [name for name in records.columns if name not in (CODE, ROW_ID)]
    candidate = struct(
        null_count(records.columns).alias("n_nulls"), ROW_ID, *value_columns
    )
    deduplicated = (
        records.where(col(CODE).isNotNull())
        .groupBy(CODE)
        .agg(F.min(candidate).alias("best"), count("*").alias("n_lines"))
    )
    catalog = StreamTable(
        deduplicated.select(CODE, "best.*", "n_lines"), f"{output_path}/catalog", [CODE]
    )
    return catalog, StreamTable(
        records.where(col(CODE).isNull()), f"{output_path}/quarantine"
    )
