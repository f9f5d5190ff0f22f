"""Weekday totals over multi-year periods."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, weekday

from larkspur.functions.arithmetic import is_finite
from larkspur.functions.quoting import named
from larkspur.functions.temporal import WEEKDAYS, date_from_parts
from larkspur.operators.aggregation import aggregate


def weekday_totals(
    df: DataFrame, amount_column: str, period_years: int = 10
) -> DataFrame:
    """Sum `amount_column` by the weekday derived from `year`, `month` and `day`.

    Returns one row per `period_end` (the last year of the period) with `n_records` and a column per weekday.
    Records with a missing or invalid date, or a null or non-finite amount, are excluded.
    """
    # Aggregate first so that dates are validated once per distinct day rather than once per record.
    grouped_by_day = df.where(is_finite(amount_column)).groupBy("year", "month", "day")
    daily_totals_df = grouped_by_day.agg(
        count("*").alias("n"), F.sum(named(amount_column)).alias("total")
    )
    with_weekday_df = daily_totals_df.withColumn(
        "weekday", weekday(date_from_parts("year", "month", "day"))
    )
    with_period_df = with_weekday_df.withColumn(
        "period_end", expr(f"int(ceil(year / {period_years}) * {period_years})")
    )
    weekday_exprs = {
        name: f"sum(total) FILTER (WHERE weekday = {index})"
        for index, name in enumerate(WEEKDAYS)
    }
    agg_exprs = {
        "n_records": "sum(n) FILTER (WHERE weekday IS NOT NULL)",
        **weekday_exprs,
    }
    return aggregate(with_period_df, ["period_end"], agg_exprs).where("n_records > 0")
