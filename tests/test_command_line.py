import pytest

from larkspur.__main__ import main
from larkspur.sources.tables import read_table


def test_lists_jobs_with_descriptions(capsys):
    main([])
    assert "payment_gini: Measure how unequal" in capsys.readouterr().out


def test_job_writes_output_tables_and_result(spark, tiny_data, tmp_path):
    main(["duplicate_rows", tiny_data, "--output", str(tmp_path)])
    n_unique, n_duplicates = (
        read_table(spark, str(tmp_path / name)).count()
        for name in ("payments", "result")
    )
    assert (
        n_unique + n_duplicates
        == read_table(spark, f"{tiny_data}/installment_payments.parquet").count()
    )
