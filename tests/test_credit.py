import re

import numpy as np
import pytest
from larkspur.credit.records import export_applicants
from larkspur.credit.tables import APPLICANT_ID
from larkspur.plans.bounded import inline_table
from larkspur.sources.tables import load_table, read_table
from tests.support import assert_rows, collect_rows


@pytest.fixture(scope="module")
def applications(spark, large_data):
    return load_table(spark, large_data, "applications")


def test_export_applicants_excludes_target_column(spark, tiny_data, tmp_path):
    applications_df = load_table(spark, tiny_data, "applications")
    requests_df = applications_df.select(APPLICANT_ID).union(
        inline_table(spark, [[-1]], "sk_id_curr bigint")
    )
    result_df = export_applicants(requests_df, applications_df, str(tmp_path))
    expected_df = applications_df.drop("target")
    assert_rows(
        result_df.where("found").select(expected_df.columns),
        collect_rows(expected_df),
        tolerance=0,
    )
    assert_rows(
        result_df.select("found", "n_fields").distinct(),
        [(True, len(expected_df.columns)), (False, None)],
    )
