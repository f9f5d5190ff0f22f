"""Jobs that build credit features from the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.credit import histories
from larkspur.credit.applications import FEATURE_NAMES, with_application_features
from larkspur.credit.mart import RISK_LIMIT_PCT, assemble_features, build_mart
from larkspur.credit.rollup import MeanRollup
from larkspur.credit.tables import APPLICANT_ID, TARGET, load_credit_tables
from larkspur.operators.risk_groups import RiskGroups
from larkspur.plans.bounded import collect_bounded
from larkspur.plans.workspace import new_scratch_path
from larkspur.sources.tables import load_table, write_table
from larkspur.stats import correlation

# Application columns treated as engineered features because cleaning modifies them.
CLEANED_COLUMNS = ("days_employed", "days_last_phone_change")

# Per-applicant control metrics reported by the mart job: the row count and one aggregate from each history table.
MART_CONTROL_COLUMNS = (
    "buro_count",
    "prev_count",
    "pos_count",
    "instal_count",
    "cc_count",
    "buro_n_months_sum",
    "buro_amt_credit_sum_debt_sum",
    "prev_amt_credit_mean",
    "pos_sk_dpd_max",
    "instal_amt_payment_sum",
    "cc_amt_balance_mean",
)


def application_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the applications and derive document counts, an age band, external score aggregates and ratios."""
    features = with_application_features(load_table(spark, data_dir, "applications"))
    return features.selectExpr(APPLICANT_ID, TARGET, *CLEANED_COLUMNS, *FEATURE_NAMES)


def bureau_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly credit bureau records to loan level and then to applicant level."""
    bureau, bureau_balance = (
        load_table(spark, data_dir, name) for name in ("bureau", "bureau_balance")
    )
    return histories.bureau_history(bureau, bureau_balance).long_form()


def prior_application_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requested amounts, granted amounts and interest across each applicant's previous applications."""
    return histories.prior_application_history(
        load_table(spark, data_dir, "previous_applications")
    ).long_form()


def loan_progress_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise delinquency and repayment progress for each applicant's point-of-sale and cash loans."""
    return histories.loan_progress(load_table(spark, data_dir, "pos_cash_balance"))


def installment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each applicant's payment timeliness and completeness, over the full history and the last year."""
    payments = load_table(spark, data_dir, "installment_payments")
    history = histories.payment_history(payments)

    def build_distinct_count_expr(column: str) -> str:
        cases = " ".join(
            f"WHEN '{scope}' THEN {scope}_{column}_distinct" for scope in history.scopes
        )
        return f"CASE scope {cases} END AS {column}_distinct"

    summary = history.long_form().join(
        histories.payment_variety(payments), APPLICANT_ID
    )
    distinct_count_exprs = map(
        build_distinct_count_expr, histories.PAYMENT_DISTINCT_COUNTS
    )
    return summary.selectExpr(
        APPLICANT_ID,
        "scope",
        "stat",
        "n_rows",
        *distinct_count_exprs,
        *history.measures,
    )


def card_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each applicant's credit card usage and latest balances."""
    cards = load_table(spark, data_dir, "card_balance")
    return (
        histories.card_history(cards)
        .long_form()
        .join(histories.latest_card_balances(cards), APPLICANT_ID)
    )


def credit_feature_mart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the model-ready feature table, write it to `mart`, and return per-applicant control metrics."""
    output = output or new_scratch_path(spark, "credit-mart")
    mart = build_mart(load_credit_tables(spark, data_dir), f"{output}/mart")
    control_df = mart.unpruned.selectExpr(APPLICANT_ID, TARGET, *MART_CONTROL_COLUMNS)
    return control_df.withColumn(
        "buro_n_months_sum", control_df["buro_n_months_sum"].cast("bigint")
    )


def credit_redundant_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    threshold: float = 0.5,
    squared: bool = True,
) -> DataFrame:
    """Return highly correlated pairs of engineered features; drop one of each pair and write the rest to `features`.

    The threshold applies to r squared if `squared` is true, and to absolute r otherwise.
    """
    tables = load_credit_tables(spark, data_dir)
    raw_columns = set(tables["applications"].columns) - {
        APPLICANT_ID,
        TARGET,
        *CLEANED_COLUMNS,
    }
    features_df = assemble_features(tables, encode=False).table().drop(*raw_columns)
    feature_columns = [
        name for name in features_df.columns if name not in (APPLICANT_ID, TARGET)
    ]
    matrix = correlation.correlation_matrix(
        features_df, feature_columns, least_variation=1e-4
    )
    pairs = correlation.list_redundant_pairs(
        correlation.strong_correlations(matrix, threshold, squared)
    )
    dropped_features = collect_bounded(
        pairs.select("dropped_name").distinct(), len(feature_columns), "features"
    )
    retained_columns = sorted(
        set(features_df.columns) - {name for (name,) in dropped_features},
        key=features_df.columns.index,
    )
    write_table(
        features_df.selectExpr(*retained_columns),
        f"{output or new_scratch_path(spark, 'credit-pruned')}/features",
    )
    return pairs.withColumns(
        {"r_squared": F.round("r_squared", 6), "p_value": F.round("p_value", 3)}
    )


def credit_mean_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute counts, means and category proportions per history table; write them to `features` in wide format."""
    output = output or new_scratch_path(spark, "credit-rollup")
    rollup = MeanRollup.build(load_credit_tables(spark, data_dir))
    write_table(rollup.wide_form(), f"{output}/features")
    return rollup.long_form()


def risk_group_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each application and low-cardinality column, flag whether its category has a high or low default rate."""
    applications = load_table(spark, data_dir, "applications")
    columns = [
        name for name in applications.columns if name not in (APPLICANT_ID, TARGET)
    ]
    risk_groups = RiskGroups.fit(
        applications, columns, TARGET, RISK_LIMIT_PCT, RISK_LIMIT_PCT
    )
    return risk_groups.encode_cells(applications, [APPLICANT_ID])
