import json
from dataclasses import replace
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from larkspur.plans.bounded import inline_table
from larkspur.session import configured
from larkspur.streaming.catalog import build_catalog_tables
from larkspur.streaming.credit import repayment_totals
from larkspur.streaming.readings import aggregate_hourly_readings
from larkspur.streaming.tables import (
    StreamTable,
    read_file_stream,
    process_available_files,
)
from tests.support import assert_rows


class StreamInputFolder:
    """A file stream source directory that tests append to one file at a time."""

    def __init__(self, spark, base_dir, schema, file_format="parquet"):
        self.spark = spark
        self.folder = base_dir / "inbox"
        self.schema = schema
        self.file_format = file_format
        self.folder.mkdir()

    def deliver(self, *rows):
        df = inline_table(self.spark, rows, self.schema).coalesce(1)
        df.write.mode("append").format(self.file_format).save(str(self.folder))

    def stream(self):
        return read_file_stream(
            self.spark,
            str(self.folder),
            self.schema,
            self.file_format,
            files_per_batch=1,
        )


class FailingAfterWrite(StreamTable):
    """Simulate a crash after a micro-batch is written but before it is committed."""

    def store(self, batch_df, batch_id):
        super().store(batch_df, batch_id)
        raise RuntimeError("made-up failure")


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with configured(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def test_totals_count_payments_exactly_once_across_crash_and_snapshot(spark, tmp_path):
    source = StreamInputFolder(
        spark,
        tmp_path,
        "sk_id_curr bigint, days_instalment int, days_entry_payment int, amt_payment double",
    )
    totals = replace(repayment_totals(source.stream(), str(tmp_path)), snapshot_every=2)
    assert totals.read().count() == 0
    source.deliver((1, -200, -80, 5.0), (1, -200, -80, 5.0), (2, -10, None, None))
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        process_available_files(
            FailingAfterWrite(totals.changes, totals.path, totals.keys)
        )
    source.deliver((3, -9, -8, 1.0))
    process_available_files(totals)
    source.deliver((1, -5, -7, 2.5))
    process_available_files(totals)
    expected = [
        (1, 3, 12.5, 2, 2, 120, 80.0, -7),
        (2, 1, 0.0, 0, 0, 0, 0.0, None),
        (3, 1, 1.0, 1, 0, 1, 1.0, -8),
    ]
    assert_rows(totals.read(), expected)
    assert (tmp_path / "repayment_totals" / "snapshots").is_dir()


@pytest.mark.parametrize("keys", [["key"], []])
def test_snapshots_compact_geometrically_and_failed_snapshot_is_ignored(
    spark, tmp_path, keys
):
    schema = "key int, batch int"
    batches = [[(None, batch_id), (batch_id % 5, batch_id)] for batch_id in range(7)]
    table = StreamTable(
        inline_table(spark, [], schema), str(tmp_path), keys, snapshot_every=2
    )
    for batch_id in [0, 1, 2, 3, 3, 4, 5, 6]:
        table.store(inline_table(spark, batches[batch_id], schema), batch_id)
    batch_ranges = sorted(
        tuple(map(int, folder.name.split("-")))
        for folder in (tmp_path / "snapshots").iterdir()
    )
    assert batch_ranges == [(0, 1), (0, 3), (4, 5)]
    (tmp_path / "snapshots" / "0-6" / "v00001").mkdir(parents=True)
    rows = [row for batch in batches for row in batch]
    assert_rows(table.read(), list(dict(rows).items()) if keys else rows)
    assert (
        keys
        or len({file.rpartition("/")[0] for file in table.read().inputFiles()}) == 3
    )


def test_hourly_aggregates_include_late_readings_and_ignore_duplicates(spark, tmp_path):
    hour = datetime(2024, 3, 10, 2)
    minute = timedelta(minutes=1)
    source = StreamInputFolder(
        spark,
        tmp_path,
        "series_id bigint, ts timestamp_ntz, received_at timestamp_ntz, demand double",
    )
    hourly_table = aggregate_hourly_readings(source.stream(), str(tmp_path))
    source.deliver(
        (1, hour, hour + 60 * minute, 1.0), (2, hour, hour + 10**5 * minute, None)
    )
    process_available_files(hourly_table)
    source.deliver(
        (1, hour, hour + 60 * minute, 1.0),
        (1, hour + 59 * minute, hour + 10**6 * minute, 3.0),
    )
    process_available_files(hourly_table)
    assert_rows(
        hourly_table.read(),
        [(1, hour, 2, 2, 2.0, 1.0, 3.0, 1), (2, hour, 1, 0, None, None, None, 1)],
    )


def test_catalog_record_is_replaced_only_by_more_complete_row(spark, tmp_path):
    source = StreamInputFolder(
        spark, tmp_path, "row_id bigint, code string, name string, fat double"
    )
    catalog, quarantine = build_catalog_tables(source.stream(), str(tmp_path))
    source.deliver(
        (5, "07", "first", None), (6, "7", "full", 1.0), (7, None, "no code", 1.0)
    )
    process_available_files(catalog, quarantine)
    source.deliver((1, "07", None, 2.0), (2, "7", None, None))
    process_available_files(catalog, quarantine)
    assert_rows(
        catalog.read(), [("07", 1, 1, None, 2.0, 2), ("7", 0, 6, "full", 1.0, 2)]
    )
    assert_rows(quarantine.read(), [(7, None, "no code", 1.0)])
