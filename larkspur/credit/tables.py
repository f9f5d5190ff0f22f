"""Schemas and foreign keys of the seven credit tables.

`days_*` and `months_balance` are offsets from the current application, so negative values are in the past.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from larkspur.plans.concurrency import map_concurrently
from larkspur.sources.tables import load_table

APPLICANT_ID = "sk_id_curr"
LOAN_ID = "sk_id_prev"
BUREAU_LOAN_ID = "sk_id_bureau"
TARGET = "target"

# Value the source systems use for a missing date in `days_*` columns.
MISSING_DATE_SENTINEL = 365243

EXTERNAL_SCORES = ("ext_source_1", "ext_source_2", "ext_source_3")
DOCUMENT_FLAGS = tuple(f"flag_document_{number}" for number in range(2, 22))

SCHEMAS = {
    "applications": f"""
        sk_id_curr bigint, target int, name_contract_type string, code_gender string, flag_own_car string,
        flag_own_realty string, name_income_type string, name_education_type string, name_family_status string,
        name_housing_type string, occupation_type string, organization_type string, amt_income_total double,
        amt_credit double, amt_annuity double, amt_goods_price double, region_population_relative double,
        ext_source_1 double, ext_source_2 double, ext_source_3 double, cnt_children int, cnt_fam_members int,
        days_birth int, days_employed int, days_id_publish int, days_last_phone_change int, own_car_age int,
        region_rating_client int, region_rating_client_w_city int, hour_appr_process_start int, flag_mobil int,
        {", ".join(f"{name} int" for name in DOCUMENT_FLAGS)}""",
    "bureau": """
        sk_id_bureau bigint, sk_id_curr bigint, credit_active string, credit_currency string, credit_type string,
        days_credit int, days_credit_enddate int, days_enddate_fact int, days_credit_update int,
        credit_day_overdue int, cnt_credit_prolong int, amt_credit_sum double, amt_credit_sum_debt double,
        amt_credit_sum_limit double, amt_credit_sum_overdue double, amt_credit_max_overdue double,
        amt_annuity double""",
    "bureau_balance": "sk_id_bureau bigint, months_balance int, status string",
    "previous_applications": """
        sk_id_prev bigint, sk_id_curr bigint, name_contract_type string, name_contract_status string,
        channel_type string, amt_application double, amt_credit double, amt_annuity double, amt_down_payment double,
        amt_goods_price double, rate_down_payment double, hour_appr_process_start int, cnt_payment int,
        days_decision int, days_first_drawing int, days_first_due int, days_last_due_1st_version int,
        days_last_due int, days_termination int""",
    "pos_cash_balance": """
        sk_id_prev bigint, sk_id_curr bigint, months_balance int, cnt_instalment int, cnt_instalment_future int,
        name_contract_status string, sk_dpd int, sk_dpd_def int""",
    "installment_payments": """
        sk_id_prev bigint, sk_id_curr bigint, num_instalment_version int, num_instalment_number int,
        days_instalment int, days_entry_payment int, amt_instalment double, amt_payment double""",
    "card_balance": """
        sk_id_prev bigint, sk_id_curr bigint, months_balance int, amt_balance double, amt_credit_limit_actual double,
        amt_drawings_atm_current double, amt_drawings_pos_current double, amt_drawings_current double,
        amt_inst_min_regularity double, amt_payment_current double, amt_payment_total_current double,
        amt_total_receivable double, cnt_drawings_atm_current int, cnt_drawings_pos_current int,
        cnt_drawings_current int, name_contract_status string, sk_dpd int, sk_dpd_def int""",
}

# Maps each history table to its (parent table, join key).
FOREIGN_KEYS = {
    "bureau": ("applications", APPLICANT_ID),
    "bureau_balance": ("bureau", BUREAU_LOAN_ID),
    "previous_applications": ("applications", APPLICANT_ID),
    "pos_cash_balance": ("previous_applications", LOAN_ID),
    "installment_payments": ("previous_applications", LOAN_ID),
    "card_balance": ("previous_applications", LOAN_ID),
}

CreditTables = Mapping[str, DataFrame]


def load_credit_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Load all seven credit tables from `data_dir`, keyed by table name."""
    return dict(
        zip(
            SCHEMAS,
            map_concurrently(
                spark, lambda name: load_table(spark, data_dir, name), SCHEMAS
            ),
        )
    )
