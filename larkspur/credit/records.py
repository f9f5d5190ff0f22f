"""Export applications as JSON records for downstream systems."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import json_object_keys, size

from larkspur.credit.tables import APPLICANT_ID, TARGET
from larkspur.operators.joins import key_lookup
from larkspur.sources.records import read_records, write_records


def export_applicants(
    requests: DataFrame, applications: DataFrame, output: str
) -> DataFrame:
    """Export the requested applications as JSON Lines, without the target, and look up each request in the export.

    Return each request with `found`, the JSON `record`, its `n_fields`, and the application columns parsed from it.
    """
    export_df = applications.drop(TARGET).join(
        requests.select(APPLICANT_ID).distinct(), APPLICANT_ID, "semi"
    )
    records_df = read_records(
        applications.sparkSession, write_records(export_df, output), export_df.schema
    )
    return key_lookup(
        requests,
        records_df.withColumn("n_fields", size(json_object_keys("record"))),
        [APPLICANT_ID],
    )
