from datetime import datetime
from pathlib import Path

import pytest

from larkspur.plans.bounded import inline_table
from larkspur.sources.folders import next_version
from larkspur.sources.records import read_records, write_records
from larkspur.sources.tables import (
    append_new_rows,
    read_table,
    upsert_rows,
    write_table,
)
from larkspur.sources.vectors import read_vectors, write_vectors
from tests.support import assert_rows

# Synthetic strings covering quoting, escaping, whitespace and encoding edge cases.
TEXTS = [
    None,
    "",
    " ",
    " outer ",
    'say "hi"',
    '"',
    "a,b;c\td",
    "end\\",
    '\\"',
    "two\nlines",
    "cr\r\nlf\r",
    "#1",
    "é😀",
    "007",
]
SCHEMA = "text string, id bigint, amount double, at timestamp_ntz"
ROWS = [
    (text, i, [0.1 + 0.2, None, 1e-300][i % 3], datetime(2024, 3, 10, 2, 30, 0, i))
    for i, text in enumerate(TEXTS)
]


def test_json_records_round_trip_with_explicit_nulls(spark, tmp_path):
    schema = "text string, id bigint, amount double"
    rows = [row[:3] for row in ROWS]
    records_df = read_records(
        spark, write_records(inline_table(spark, rows, schema), str(tmp_path)), schema
    )
    assert_rows(records_df.drop("record"), rows, tolerance=0)
    assert records_df.where("id = 0").first().record.startswith('{"text":null,')


@pytest.mark.parametrize("by_label", [False, True])
def test_vector_files_round_trip_values_and_labels(spark, tmp_path, by_label):
    rows = [
        ("Pâle 2", [0.1, 255.0, 1 / 3]),
        ("semi;colon", [0.0, -1e-9, 7.0]),
        ("_007", [1.0, 2.0, 3.0]),
    ]
    folder = write_vectors(
        inline_table(spark, rows, "label string, features array<double>"),
        str(tmp_path),
        by_label,
    )
    assert_rows(read_vectors(spark, str(tmp_path)), rows, tolerance=0)
    assert "label;features\n_007;[1.0,2.0,3.0]\n" in [
        file.read_text() for file in Path(folder).rglob("*.csv")
    ]


def test_empty_vector_dataset_round_trips(spark, tmp_path):
    write_vectors(
        inline_table(spark, [], "label string, features array<double>"),
        str(tmp_path),
        by_label=True,
    )
    assert read_vectors(spark, str(tmp_path)).count() == 0


def test_rerun_overwrites_table_and_failed_write_is_ignored(spark, tmp_path):
    output_path = str(tmp_path)
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("keep me")
    write_table(spark.range(3), output_path)
    write_table(spark.range(5), output_path)
    Path(next_version(spark, output_path), "_temporary").mkdir(parents=True)
    assert read_table(spark, output_path).count() == 5
    write_table(spark.range(7), output_path)
    assert read_table(spark, output_path).count() == 7
    assert unrelated_file.exists()


def test_upsert_replaces_rows_by_key(spark, tmp_path):
    upsert_rows(
        inline_table(spark, [("a", 1), ("b", 1), (None, 1)], "k string, v int"),
        str(tmp_path),
        ["k"],
    )
    result_df = upsert_rows(
        inline_table(spark, [("b", 2), (None, 2)], "k string, v int"),
        str(tmp_path),
        ["k"],
    )
    assert_rows(result_df, [("a", 1), ("b", 2), (None, 2)])


def test_append_skips_existing_and_duplicate_rows(spark, tmp_path):
    path = str(tmp_path / "table")
    append_new_rows(inline_table(spark, ROWS[:5] * 2, SCHEMA), path)
    append_new_rows(inline_table(spark, ROWS, SCHEMA), path)
    assert_rows(read_table(spark, path), ROWS)
