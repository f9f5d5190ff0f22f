"""Exploratory analysis jobs for applications, payments and account transactions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, pmod, stddev_pop, when

from larkspur.credit.applications import AGE_LIMITS, age_in_years
from larkspur.credit.models import defaulted, numeric_features
from larkspur.credit.tables import APPLICANT_ID, LOAN_ID, EXTERNAL_SCORES, TARGET
from larkspur.functions.bins import band
from larkspur.functions.temporal import is_weekend
from larkspur.learning.metrics import (
    POOLED,
    curve_summary,
    threshold_curve,
    with_pooled,
)
from larkspur.operators.aggregation import aggregate
from larkspur.operators.columns import columns_of_type
from larkspur.operators.reshape import class_balance, pivot_table, unpivot
from larkspur.operators.sets import union_tagged
from larkspur.plans.workspace import new_scratch_path
from larkspur.sources.tables import load_table, upsert_rows
from larkspur.stats import correlation
from larkspur.stats.categorical import chi_square
from larkspur.stats.concentration import gini, lorenz_curve
from larkspur.stats.distributions import histogram, kernel_density
from larkspur.stats.univariate import segment_report

AMOUNTS_AND_SCORES = (
    "amt_income_total",
    "amt_credit",
    "amt_annuity",
    "amt_goods_price",
    "ext_source_2",
    "ext_source_3",
)
REGION_RATINGS = (1, 2, 3)


def _load_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "applications")


def _load_external_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the external scores of labelled applicants, unpivoted into `source` and `score`."""
    labelled_df = _load_applications(spark, data_dir).where(col(TARGET).isNotNull())
    return unpivot(labelled_df, [APPLICANT_ID, TARGET], EXTERNAL_SCORES).toDF(
        APPLICANT_ID, TARGET, "source", "score"
    )


def _risk_curve(scores_df: DataFrame, keys: list[str]) -> DataFrame:
    return threshold_curve(
        scores_df.where(col(TARGET).isin(0, 1)),
        keys,
        defaulted(),
        "score",
        low_is_positive=True,
    )


def operations_univariate_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Summarise transaction amounts overall and by sign, type and weekend, and upsert into the `statistics` table."""
    dimensions = {
        "all": lit("all"),
        "sign": when(col("value") < 0, "debit").when(col("value") > 0, "credit"),
        "type": col("event_type"),
        "weekend": is_weekend("ts"),
    }
    report_df = segment_report(
        load_table(spark, data_dir, "events"), "value", dimensions
    )
    upsert_rows(
        report_df,
        f"{output or new_scratch_path(spark, 'operations')}/statistics",
        ["dimension", "segment"],
    )
    return report_df


def default_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency, repayment rate and default rate for each categorical value in the applications."""
    applications_df = _load_applications(spark, data_dir)
    balance_df = class_balance(
        applications_df,
        columns_of_type(applications_df, "text"),
        TARGET,
        {"repaid": 0, "defaulted": 1},
    )
    outcome_columns = ("n_repaid", "n_defaulted", "repaid_pct", "defaulted_pct")
    return balance_df.select(
        "column_name", "category", "n", "share_pct", "place", *outcome_columns
    )


def default_rate_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute labelled count, default rate and total credit by gender and age bucket, pivoted on region rating."""
    age_bucket = band(age_in_years(), (0, *AGE_LIMITS))
    bucketed_df = _load_applications(spark, data_dir).withColumns(
        {"age_low": age_bucket["low"], "age_high": age_bucket["high"]}
    )
    agg_exprs = {"n": count(TARGET), "rate": avg(TARGET), "credit": F.sum("amt_credit")}
    pivoted_df = pivot_table(
        bucketed_df,
        ["code_gender", "age_low", "age_high"],
        "region_rating_client",
        agg_exprs,
        REGION_RATINGS,
    )
    return pivoted_df.fillna(0, [f"n_{rating}" for rating in REGION_RATINGS])


def chi_square_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate each categorical application column with the target and run a chi-square independence test."""
    applications_df = _load_applications(spark, data_dir)
    return chi_square(applications_df, columns_of_type(applications_df, "text"), TARGET)


def payment_lorenz_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Lorenz curve of payment amounts."""
    curve_df = lorenz_curve(
        load_table(spark, data_dir, "installment_payments"), "amt_payment"
    )
    return curve_df.withColumnsRenamed(
        {"row_share": "payment_share", "amount_share": "money_share"}
    )


def payment_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Gini coefficients for individual payments, per-loan totals and per-applicant totals."""
    payments_df = load_table(spark, data_dir, "installment_payments").where(
        "amt_payment > 0"
    )
    key_by_scope = {"loan": LOAN_ID, "applicant": APPLICANT_ID}
    totals_by_scope = {
        scope: aggregate(payments_df, [key], {"amt_payment": "sum(amt_payment)"}).drop(
            key
        )
        for scope, key in key_by_scope.items()
    }
    return gini(
        union_tagged(
            {"payment": payments_df.select("amt_payment"), **totals_by_scope}, "scope"
        ),
        ["scope"],
        "amt_payment",
    )


def payment_delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of payment delays in days (negative if early) per product, with automatic binning."""
    payments_df = load_table(spark, data_dir, "installment_payments")
    delays_df = payments_df.selectExpr(
        "IF(num_instalment_version = 0, 'card', 'loan') AS product",
        "bigint(days_entry_payment) - days_instalment AS delay",
    )
    return histogram(delays_df, ["product"], "delay", bins=None)


def score_kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of each external score, separately for repaid and defaulted loans."""
    density_df = kernel_density(
        _load_external_scores(spark, data_dir), ["source", TARGET], ["score"]
    )
    return density_df.withColumnsRenamed(
        {"x_index": "grid_index", "x_bandwidth": "bandwidth"}
    )


def score_joint_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the joint density of the second (x) and third (y) external scores for each target class."""
    labelled_df = _load_applications(spark, data_dir).where(col(TARGET).isNotNull())
    return kernel_density(labelled_df, [TARGET], EXTERNAL_SCORES[1:], points=25)


def pairwise_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression to each pair of amount and score columns, overall and per contract type."""
    regressions_df = correlation.pairwise_regression(
        _load_applications(spark, data_dir), AMOUNTS_AND_SCORES, by="name_contract_type"
    )
    renamed_df = regressions_df.withColumnsRenamed(
        {"first_name": "x_name", "second_name": "y_name"}
    )
    return renamed_df.withColumn("p_value", F.round("p_value", 3))


def correlation_pruning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of numeric application features and flag highly correlated ones to drop."""
    applications_df = _load_applications(spark, data_dir)
    return correlation.mark_redundant(
        correlation.correlation_matrix(
            applications_df, numeric_features(applications_df)
        ),
        0.5,
    )


def score_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each external score's ROC and precision-recall curves at every threshold. Lower scores are riskier."""
    metric_columns = (
        "true_positives",
        "false_positives",
        "recall",
        "false_positive_rate",
        "precision_rate",
    )
    return _risk_curve(_load_external_scores(spark, data_dir), ["source"]).select(
        "source", "threshold", *metric_columns
    )


def score_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each external score as a predictor of default, on five ID-based folds and pooled.

    Pooled rows also report the standard deviation of AUC across folds.
    """
    folds_df = _load_external_scores(spark, data_dir).withColumn(
        "fold", pmod(col(APPLICANT_ID), lit(5)).cast("int")
    )
    summary_df = curve_summary(
        _risk_curve(with_pooled(folds_df, "fold"), ["source", "fold"]),
        ["source", "fold"],
    )
    is_pooled = col("fold") == POOLED
    auc_stddev = stddev_pop(when(~is_pooled, col("auc"))).over(
        Window.partitionBy("source")
    )
    return summary_df.withColumn("auc_spread", when(is_pooled, auc_stddev))
