"""Reference DuckDB queries for the table jobs. Tests compare each job's output with its query's result."""

from larkspur.catalog.products import NUTRIENTS

_NUTRIENTS = ", ".join(NUTRIENTS)

PROJECT = "SELECT sk_id_curr, COLUMNS('flag_document') FROM applications"

SELECT_BY_TYPE = (
    "SELECT * EXCLUDE (credit_active, credit_currency, credit_type) FROM bureau"
)

RENAME_COLUMNS = """
SELECT sk_id_bureau AS loan_id, months_balance AS bureau_months_balance, status AS bureau_status FROM bureau_balance
"""

FILTER_ROWS = "FROM bureau WHERE credit_active IS DISTINCT FROM 'Closed' AND days_credit BETWEEN -730 AND 0"

DROP_NULLS = "FROM (SELECT sk_id_curr, target, COLUMNS('ext_source') FROM applications) WHERE COLUMNS(*) IS NOT NULL"

RANGE_FILTER = f"""
FROM (SELECT row_id, {_NUTRIENTS} FROM food_products) WHERE coalesce(COLUMNS('_100g') BETWEEN 0 AND 100, true)
"""

REPLACE_VALUES = """
SELECT sk_id_curr, nullif(code_gender, 'XNA') AS code_gender, nullif(days_employed, 365243) AS days_employed,
    coalesce(occupation_type, 'Unknown') AS occupation_type
FROM applications
"""

DUPLICATES_BY_KEY = """
SELECT row_id, code, product_name FROM food_products WHERE code IS NOT NULL
QUALIFY row_id > min(row_id) OVER (PARTITION BY code)
"""

DEDUP_MOST_COMPLETE = """
SELECT * EXCLUDE filled
FROM (SELECT *, list_count(list_value(UNPACK(COLUMNS(*)::VARCHAR))) AS filled FROM food_products)
WHERE code IS NOT NULL QUALIFY row_number() OVER (PARTITION BY code ORDER BY filled DESC, row_id) = 1
"""

DROP_SMALL_GROUPS = "SELECT row_id, brands FROM food_products QUALIFY count(brands) OVER (PARTITION BY brands) > 5"

INNER_JOIN = """
SELECT sk_id_curr, sk_id_prev, p.name_contract_type AS name_contract_type_earlier, p.amt_credit AS amt_credit_earlier,
    a.name_contract_type AS name_contract_type_current, a.amt_credit AS amt_credit_current
FROM previous_applications p JOIN applications a USING (sk_id_curr)
"""

LEFT_JOIN = """
SELECT sk_id_prev, months_balance, m.name_contract_status, p.name_contract_status AS name_contract_status_decided,
    amt_credit
FROM pos_cash_balance m LEFT JOIN previous_applications p USING (sk_id_prev)
"""

ALIGN_JOIN = """
FROM (SELECT sk_id_curr, count(*) AS n_bureau_loans FROM bureau GROUP BY ALL)
FULL JOIN (SELECT sk_id_curr, count(*) AS n_earlier_applications FROM previous_applications GROUP BY ALL)
USING (sk_id_curr)
"""

LOOKUP_MAP = """
SELECT *, CASE WHEN status = '0' THEN 'on time' WHEN status = 'C' THEN 'closed'
    WHEN status IN ('1', '2', '3', '4', '5') THEN 'late' END AS meaning
FROM bureau_balance
"""

ACTIVE_HISTORY = """
SELECT sk_id_prev, months_balance, amt_balance FROM card_balance
QUALIFY max(months_balance) OVER (PARTITION BY sk_id_prev) >= -12
"""

AGGREGATE_JOIN = """
SELECT sk_id_curr, target, nullif(count(sk_id_prev), 0) AS instal_amt_payment_size,
    if(count(sk_id_prev) > 0, coalesce(sum(amt_payment), 0), NULL) AS instal_amt_payment_sum,
    max(amt_payment) AS instal_amt_payment_max
FROM applications LEFT JOIN installment_payments USING (sk_id_curr) GROUP BY sk_id_curr, target
"""

MAX_NORMALIZE = """
SELECT sk_id_curr, amt_credit / max(amt_credit) OVER () AS amt_credit,
    amt_annuity / max(amt_annuity) OVER () AS amt_annuity
FROM applications
"""

GROUP_AGGREGATE = """
SELECT sk_id_prev, count(*) AS amt_payment_size, count(amt_payment) AS amt_payment_count,
    min(amt_payment) AS amt_payment_min, max(amt_payment) AS amt_payment_max, avg(amt_payment) AS amt_payment_mean,
    coalesce(sum(amt_payment), 0) AS amt_payment_sum, var_samp(amt_payment) AS amt_payment_var,
    count(DISTINCT num_instalment_version) AS num_instalment_version_distinct
FROM installment_payments GROUP BY sk_id_prev
"""


def _decided(status: str) -> str:
    prefix = f"{status.lower()}_amt_credit"
    return f"""(
    SELECT sk_id_curr, count(*) AS {prefix}_size, coalesce(sum(amt_credit), 0) AS {prefix}_sum,
        avg(amt_credit) AS {prefix}_mean
    FROM previous_applications WHERE name_contract_status = '{status}' GROUP BY sk_id_curr)"""


CONDITIONAL_AGGREGATE = f"""
FROM (SELECT DISTINCT sk_id_curr FROM previous_applications)
LEFT JOIN {_decided("Approved")} USING (sk_id_curr) LEFT JOIN {_decided("Refused")} USING (sk_id_curr)
"""

CATEGORY_SHARES = """
SELECT sk_id_curr, credit_active, count(*) / sum(count(*)) OVER (PARTITION BY sk_id_curr) AS share
FROM bureau GROUP BY sk_id_curr, credit_active
"""

_FIRST_LAST_AGGREGATES = ", ".join(
    f"any_value({name} ORDER BY months_balance {direction}) AS {name}_{suffix}"
    for name in ("amt_balance", "amt_credit_limit_actual")
    for suffix, direction in (("first", "ASC"), ("last", "DESC"))
)

FIRST_LAST = (
    f"SELECT sk_id_prev, {_FIRST_LAST_AGGREGATES} FROM card_balance GROUP BY sk_id_prev"
)

GROUP_TRANSFORM = """
SELECT sk_id_curr, sk_id_prev, amt_payment, sum(amt_payment) OVER w AS applicant_total,
    avg(amt_payment) OVER w AS applicant_mean
FROM installment_payments WINDOW w AS (PARTITION BY sk_id_curr)
"""

DISTINCT_VALUES = """
SELECT DISTINCT column_name, value
FROM previous_applications UNPIVOT (value FOR column_name IN (name_contract_type, name_contract_status, channel_type))
"""

VALUE_COUNTS = """
SELECT column_name, category, count(*) AS n, 100 * n / sum(n) OVER (PARTITION BY column_name) AS share_pct,
    row_number() OVER (PARTITION BY column_name ORDER BY n, category) AS place
FROM food_products UNPIVOT (category FOR column_name IN (brands, pnns_groups_1)) GROUP BY column_name, category
"""

CROSSTAB_MARGINS = """
SELECT pnns_groups_1, nutrition_grade_fr, count(*) AS n FROM food_products
WHERE pnns_groups_1 IS NOT NULL AND nutrition_grade_fr IS NOT NULL GROUP BY CUBE (pnns_groups_1, nutrition_grade_fr)
"""

UNPIVOT = f"SELECT row_id, column_name, value FROM food_products UNPIVOT (value FOR column_name IN ({_NUTRIENTS}))"

LATEST_PER_GROUP = """
FROM bureau QUALIFY row_number() OVER (PARTITION BY sk_id_curr ORDER BY days_credit DESC, sk_id_bureau DESC) = 1
"""

LAST_N_PER_GROUP = """
FROM previous_applications
QUALIFY row_number() OVER (PARTITION BY sk_id_curr ORDER BY days_decision DESC, sk_id_prev DESC) <= 3
"""

SORT_ROWS = """
SELECT sk_id_bureau, amt_credit_sum_debt, row_number() OVER (ORDER BY amt_credit_sum_debt DESC, sk_id_bureau) AS place
FROM bureau
"""

SLICE_ROWS = """
SELECT sk_id_curr, amt_credit, row_number() OVER (ORDER BY amt_credit, sk_id_curr) AS place
FROM applications WHERE amt_credit IS NOT NULL ORDER BY place DESC LIMIT 100
"""

TOP_K = """
SELECT sk_id_curr, count(*) FILTER (days_entry_payment > days_instalment) AS n_late,
    (row_number() OVER (ORDER BY n_late DESC, sk_id_curr))::INT AS place
FROM installment_payments GROUP BY sk_id_curr QUALIFY place <= 15
"""

UNION_ALL = """
SELECT 'loan' AS product, sk_id_prev, months_balance, sk_dpd, cnt_instalment_future FROM pos_cash_balance
UNION ALL BY NAME SELECT 'card' AS product, sk_id_prev, months_balance, sk_dpd, amt_balance FROM card_balance
"""

UNION_DISTINCT = """
SELECT sk_id_curr, sk_id_prev FROM pos_cash_balance UNION SELECT sk_id_curr, sk_id_prev FROM installment_payments
UNION SELECT sk_id_curr, sk_id_prev FROM card_balance
"""

EXCEPT_ROWS = "SELECT sk_id_prev FROM installment_payments EXCEPT SELECT sk_id_prev FROM previous_applications"
