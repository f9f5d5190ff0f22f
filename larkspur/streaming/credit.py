"""Streaming credit application scoring and repayment aggregation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, from_json, inline

from larkspur.credit.histories import DAYS_PAST_DUE, SEVERE_DELAY_DAYS
from larkspur.credit.tables import APPLICANT_ID
from larkspur.functions.quoting import sql_literals, quote
from larkspur.learning.scoring import ScoringModel
from larkspur.operators.aggregation import aggregate
from larkspur.streaming.tables import StreamTable


def score_applicants(
    json_lines: DataFrame, model_path: str, output_path: str
) -> tuple[StreamTable, StreamTable]:
    """Score a stream of JSON lines with a saved model and return the `scores` and `quarantine` tables.

    A feature may be null, but a record that omits one is quarantined with the first `missing_feature`. Records
    flagged as `malformed` are also quarantined.
    """
    model = ScoringModel.load(json_lines.sparkSession, model_path)
    schema = ", ".join(
        [
            f"{APPLICANT_ID} bigint",
            *(f"{quote(name)} double" for name in model.features),
            "_broken string",
        ]
    )
    missing_keys = (
        f"array_except(array({sql_literals(model.features)}), json_object_keys(value))"
    )
    parsed = from_json("value", schema, {"columnNameOfCorruptRecord": "_broken"})
    # Unpack with a generator so the optimizer does not repeat the JSON parsing for every field and filter.
    requests = json_lines.select(
        col("value").alias("record"),
        expr(f"get({missing_keys}, 0) AS missing_feature"),
        inline(array(parsed)),
    ).withColumn("malformed", expr(f"_broken IS NOT NULL OR {APPLICANT_ID} IS NULL"))
    is_valid = expr("missing_feature IS NULL AND NOT malformed")
    scores = model.score(requests.where(is_valid)).select(APPLICANT_ID, "score")
    rejected = requests.where(~is_valid).select(
        APPLICANT_ID, "missing_feature", "malformed", "record"
    )
    return StreamTable(scores, f"{output_path}/scores"), StreamTable(
        rejected, f"{output_path}/quarantine"
    )


def repayment_totals(payments: DataFrame, output_path: str) -> StreamTable:
    """Aggregate each applicant's payments to date into repayment features. The state is one row per applicant."""
    features = {
        "n_payments": "count(*)",
        "total_paid": "coalesce(sum(amt_payment), 0)",
        "n_late": f"count_if({DAYS_PAST_DUE} > 0)",
        "n_over120": f"count_if({DAYS_PAST_DUE} >= {SEVERE_DELAY_DAYS})",
        "dpd_max": f"int(max({DAYS_PAST_DUE}))",
        "dpd_mean": f"avg({DAYS_PAST_DUE})",
        "last_payment_day": "max(days_entry_payment)",
    }
    return StreamTable(
        aggregate(payments, [APPLICANT_ID], features),
        f"{output_path}/repayment_totals",
        [APPLICANT_ID],
    )
