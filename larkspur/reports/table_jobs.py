"""Common queries on the credit tables and the product catalogue, each built around one table operator."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc

from larkspur.catalog.products import (
    CODE,
    GRADE,
    GROUP,
    NUTRIENTS,
    ROW_ID,
    load_products,
)
from larkspur.credit.tables import (
    APPLICANT_ID,
    BUREAU_LOAN_ID,
    LOAN_ID,
    MISSING_DATE_SENTINEL,
    EXTERNAL_SCORES,
    TARGET,
)
from larkspur.operators import (
    aggregation,
    cleaning,
    columns,
    filters,
    joins,
    ranking,
    reshape,
    sets,
)
from larkspur.plans.bounded import inline_table
from larkspur.sources.tables import load_table

# Labels for the status codes in the monthly bureau balances.
STATUS_MEANINGS = {"0": "on time", **dict.fromkeys("12345", "late"), "C": "closed"}


def project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the applicant ID and the document flag columns, matched by substring."""
    return columns.project(
        load_table(spark, data_dir, "applications"),
        [APPLICANT_ID],
        containing="flag_document",
    )


def select_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the numeric columns of the bureau table."""
    return columns.select_by_type(load_table(spark, data_dir, "bureau"), "number")


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prefix the bureau balance columns to avoid name collisions in joins."""
    balances = load_table(spark, data_dir, "bureau_balance")
    return columns.clean_column_names(
        columns.rename_columns(balances, {BUREAU_LOAN_ID: "loan id"}, prefix="bureau: ")
    )


def filter_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bureau loans from the last two years that are not marked as closed."""
    spec = {
        "credit_active": filters.NoneOf(["Closed"]),
        "days_credit": filters.Between(-730, 0),
    }
    return filters.filter_by_spec(load_table(spark, data_dir, "bureau"), spec)


def drop_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return applicants whose target and three external scores are all non-null."""
    return filters.drop_nulls(
        load_table(spark, data_dir, "applications").select(
            APPLICANT_ID, TARGET, *EXTERNAL_SCORES
        )
    )


def range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products whose nutrient values are all null or between 0 and 100."""
    return filters.range_filter(
        load_products(spark, data_dir).select(ROW_ID, *NUTRIENTS),
        NUTRIENTS,
        0,
        100,
        keep_nulls=True,
    )


def replace_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace gender and employment sentinel values with null, and fill null occupations with 'Unknown'."""
    replacements = {
        "code_gender": {"XNA": None},
        "days_employed": {MISSING_DATE_SENTINEL: None},
        "occupation_type": {None: "Unknown"},
    }
    return cleaning.replace_values(
        load_table(spark, data_dir, "applications").select(APPLICANT_ID, *replacements),
        replacements,
    )


def duplicates_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product rows with a duplicate barcode, excluding the first occurrence."""
    products = filters.drop_nulls(
        load_products(spark, data_dir).select(ROW_ID, CODE, "product_name"), [CODE]
    )
    return cleaning.duplicates_by_key(products, [CODE], [ROW_ID])


def dedup_most_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate products by barcode, keeping the row with the most non-null values."""
    return cleaning.dedup_most_complete(
        filters.drop_nulls(load_products(spark, data_dir), [CODE]), [CODE], [ROW_ID]
    )


def drop_small_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product rows whose brand occurs more than five times."""
    return cleaning.drop_small_groups(
        load_products(spark, data_dir).select(ROW_ID, "brands"), ["brands"], at_most=5
    )


def inner_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join each previous application to the applicant's current application."""
    common_cols = [APPLICANT_ID, "name_contract_type", "amt_credit"]
    previous_apps = load_table(spark, data_dir, "previous_applications").select(
        LOAN_ID, *common_cols
    )
    current_apps = load_table(spark, data_dir, "applications").select(*common_cols)
    return joins.merge(
        previous_apps,
        current_apps,
        [APPLICANT_ID],
        suffixes=("_earlier", "_current"),
        unique_right=True,
    )


def left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join monthly POS and cash loan balances to their application decisions."""
    balances = load_table(spark, data_dir, "pos_cash_balance").select(
        LOAN_ID, "months_balance", "name_contract_status"
    )
    decisions = load_table(spark, data_dir, "previous_applications").select(
        LOAN_ID, "name_contract_status", "amt_credit"
    )
    return joins.merge(
        balances,
        decisions,
        [LOAN_ID],
        "left",
        suffixes=("", "_decided"),
        unique_right=True,
    )


def align_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join the per-applicant counts of bureau loans and previous applications."""
    count_cols = {
        "bureau": "n_bureau_loans",
        "previous_applications": "n_earlier_applications",
    }
    tables = [
        load_table(spark, data_dir, name)
        .groupBy(APPLICANT_ID)
        .agg(count("*").alias(alias))
        for name, alias in count_cols.items()
    ]
    return joins.outer_join_all(tables, [APPLICANT_ID])


def lookup_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a `meaning` column to the monthly bureau balances by looking up each status code."""
    status_lookup = inline_table(
        spark, STATUS_MEANINGS.items(), "status string, meaning string"
    )
    return joins.lookup_map(
        load_table(spark, data_dir, "bureau_balance"),
        "status",
        status_lookup,
        into="meaning",
    )


def active_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full balance history of cards that have a record in the last year."""
    balances = load_table(spark, data_dir, "card_balance").select(
        LOAN_ID, "months_balance", "amt_balance"
    )
    return joins.active_history(balances, [LOAN_ID], col("months_balance") >= -12)


def aggregate_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each applicant's target to aggregates of their payments on previous loans."""
    applicants = load_table(spark, data_dir, "applications").select(
        APPLICANT_ID, TARGET
    )
    payments = load_table(spark, data_dir, "installment_payments")
    return joins.aggregate_join(
        applicants,
        payments,
        [APPLICANT_ID],
        {"amt_payment": ["size", "sum", "max"]},
        "instal_",
    )


def max_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide each application's credit and annuity by the respective column maximum."""
    amount_cols = ["amt_credit", "amt_annuity"]
    return aggregation.max_normalize(
        load_table(spark, data_dir, "applications").select(APPLICANT_ID, *amount_cols),
        amount_cols,
    )


def group_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute eight payment statistics per loan."""
    spec = {
        "amt_payment": ["size", "count", "min", "max", "mean", "sum", "var"],
        "num_instalment_version": ["distinct"],
    }
    return aggregation.group_aggregate(
        load_table(spark, data_dir, "installment_payments"), [LOAN_ID], spec
    )


def conditional_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each applicant's previously approved and refused credit amounts separately."""
    conditions = {
        "approved": "name_contract_status = 'Approved'",
        "refused": "name_contract_status = 'Refused'",
    }
    previous_apps = load_table(spark, data_dir, "previous_applications")
    return aggregation.conditional_aggregate(
        previous_apps,
        [APPLICANT_ID],
        {"amt_credit": ["size", "sum", "mean"]},
        conditions,
    )


def category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each applicant's bureau loans in each status, in long format."""
    return aggregation.value_shares(
        load_table(spark, data_dir, "bureau"), [APPLICANT_ID], "credit_active"
    )


def first_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last non-null balance and credit limit for each card."""
    value_cols = ["amt_balance", "amt_credit_limit_actual"]
    return aggregation.first_last(
        load_table(spark, data_dir, "card_balance"),
        [LOAN_ID],
        value_cols,
        "months_balance",
    )


def group_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the applicant's total and mean payment amount to each payment row."""
    payments = load_table(spark, data_dir, "installment_payments").select(
        APPLICANT_ID, LOAN_ID, "amt_payment"
    )
    agg_exprs = {
        "applicant_total": F.sum("amt_payment"),
        "applicant_mean": avg("amt_payment"),
    }
    return aggregation.group_transform(payments, [APPLICANT_ID], agg_exprs)


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct values of each string column in the previous applications."""
    previous_apps = load_table(spark, data_dir, "previous_applications")
    return reshape.distinct_values(
        previous_apps, columns.columns_of_type(previous_apps, "text")
    )


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each brand and food group, ranked by ascending frequency."""
    return reshape.value_counts(
        load_products(spark, data_dir), ["brands", GROUP], rarest_first=True
    )


def crosstab_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products by food group and grade, including subtotals and the grand total."""
    return reshape.crosstab_margins(load_products(spark, data_dir), GROUP, GRADE)


def unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the product nutrient columns to long format, dropping nulls."""
    return reshape.unpivot(load_products(spark, data_dir), [ROW_ID], NUTRIENTS)


def latest_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each applicant's most recent bureau loan."""
    return ranking.latest_per_group(
        load_table(spark, data_dir, "bureau"),
        [APPLICANT_ID],
        ["days_credit", BUREAU_LOAN_ID],
    )


def last_n_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each applicant's three latest previous applications by decision date."""
    previous_apps = load_table(spark, data_dir, "previous_applications")
    return ranking.latest_per_group(
        previous_apps, [APPLICANT_ID], ["days_decision", LOAN_ID], n=3
    )


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank bureau loans by descending debt, with nulls last."""
    debts = load_table(spark, data_dir, "bureau").select(
        BUREAU_LOAN_ID, "amt_credit_sum_debt"
    )
    return ranking.sort_rows(
        debts,
        ranking.nulls_last({"amt_credit_sum_debt": "desc", BUREAU_LOAN_ID: "asc"}),
    )


def slice_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last 100 applications by ascending credit amount, i.e. the largest loans."""
    credits = filters.drop_nulls(
        load_table(spark, data_dir, "applications").select(APPLICANT_ID, "amt_credit")
    )
    return ranking.slice_rows(credits, ["amt_credit", APPLICANT_ID], start=-100)


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 applicants with the most late payments."""
    agg_exprs = {"n_late": "count_if(days_entry_payment > days_instalment)"}
    applicants = aggregation.aggregate(
        load_table(spark, data_dir, "installment_payments"), [APPLICANT_ID], agg_exprs
    )
    return ranking.top_k(applicants, [desc("n_late"), APPLICANT_ID], 15)


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the monthly loan and card balances, tagging each row with its `product`."""
    common_cols = [LOAN_ID, "months_balance", "sk_dpd"]
    loans = load_table(spark, data_dir, "pos_cash_balance").select(
        *common_cols, "cnt_instalment_future"
    )
    cards = load_table(spark, data_dir, "card_balance").select(
        "amt_balance", *common_cols
    )
    return sets.union_tagged({"loan": loans, "card": cards}, "product")


def union_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct applicant and loan ID pairs across this lender's three history tables."""
    history_tables = ("pos_cash_balance", "installment_payments", "card_balance")
    return sets.union_distinct(
        load_table(spark, data_dir, name).select(APPLICANT_ID, LOAN_ID)
        for name in history_tables
    )


def except_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs of loans that have payments but no matching application."""
    payment_loan_ids = load_table(spark, data_dir, "installment_payments").select(
        LOAN_ID
    )
    return sets.except_rows(
        payment_loan_ids, load_table(spark, data_dir, "previous_applications")
    )
