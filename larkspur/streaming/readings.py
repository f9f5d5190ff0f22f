"""Hourly aggregation of meter readings, handling late and duplicate data."""

from pyspark.sql import DataFrame

from larkspur.functions.temporal import truncate_to_hour
from larkspur.operators.aggregation import aggregate
from larkspur.series.panel import SERIES, TIME
from larkspur.streaming.tables import StreamTable

READINGS_SCHEMA = "series_id bigint, ts timestamp_ntz, received_at timestamp_ntz, demand double, supply double, price double"


def aggregate_hourly_readings(readings: DataFrame, output_path: str) -> StreamTable:
    """Deduplicate readings and compute counts and demand statistics per meter and clock hour.

    `n_late` counts readings that arrived over an hour late. A reading updates its hour however late it is, so there
    is no watermark and the state retains every reading's key. Use the RocksDB state store, as `build_session` does.
    """
    deduplicated = readings.select(
        SERIES, TIME, "received_at", "demand"
    ).dropDuplicates([SERIES, TIME])
    aggregations = {
        "n_readings": "count(*)",
        "n_demand": "count(demand)",
        "demand_mean": "avg(demand)",
        "demand_min": "min(demand)",
        "demand_max": "max(demand)",
        "n_late": f"count_if(received_at > {TIME} + INTERVAL 1 HOUR)",
    }
    keys = [SERIES, "hour_start"]
    hourly_stats = aggregate(
        deduplicated.withColumn("hour_start", truncate_to_hour(TIME)),
        keys,
        aggregations,
    )
    return StreamTable(hourly_stats, f"{output_path}/hours", keys)
