"""DuckDB reference queries for the credit feature jobs. Tests compare each job's output with its query result."""

_VALID_APPLICATIONS = "applications WHERE code_gender IS DISTINCT FROM 'XNA' AND amt_income_total < 20000000"


def _build_summary_stats_sql(measures: str) -> str:
    """Build a query that aggregates the `scoped` table to one row per applicant, scope and statistic."""
    agg_templates = {
        "min": "min({})",
        "max": "max({})",
        "mean": "avg({})",
        "sum": "coalesce(sum({}), 0)",
        "var": "var_samp({})",
    }
    return " UNION ALL ".join(
        f"""SELECT sk_id_curr, scope, '{stat}' AS stat, count(*) AS n_rows,
            {", ".join(f"{template.format(name)}::DOUBLE AS {name}" for name in measures.split())}
        FROM scoped GROUP BY sk_id_curr, scope"""
        for stat, template in agg_templates.items()
    )


def _build_ratios_sql(numerator: str, denominators: str) -> str:
    return ", ".join(
        f"{numerator} / nullif({name}, 0) AS {numerator}_over_{name}"
        for name in denominators.split()
    )


APPLICATION_FEATURES = f"""
WITH kept AS (
    SELECT * REPLACE (nullif(days_employed, 365243) AS days_employed,
                      nullif(days_last_phone_change, 0) AS days_last_phone_change),
        list_value(*COLUMNS('flag_document_')) AS documents, [ext_source_1, ext_source_2, ext_source_3] AS scores
    FROM {_VALID_APPLICATIONS}
), timed AS (
    SELECT *, days_birth / 365.25 AS years_birth, days_employed / 365.25 AS years_employed, -days_birth / 365 AS age
    FROM kept
)
SELECT sk_id_curr, target, days_employed, days_last_phone_change,
    coalesce(list_sum(documents), 0)::INT AS document_count,
    CASE WHEN list_count(documents) < 4 THEN NULL WHEN list_min(documents) = list_max(documents) THEN 0
        ELSE list_kurtosis(documents) END AS document_kurtosis,
    CASE WHEN age < 27 THEN 1 WHEN age < 40 THEN 2 WHEN age < 50 THEN 3 WHEN age < 65 THEN 4 WHEN age < 99 THEN 5
        ELSE 0 END AS age_range,
    list_min(scores) AS ext_min, list_max(scores) AS ext_max, list_avg(scores) AS ext_mean,
    list_median(scores) AS ext_median, list_var_pop(scores) AS ext_var,
    coalesce(list_stddev_samp(scores), avg(list_stddev_samp(scores)) OVER ()) AS ext_std,
    2 * ext_source_1 + ext_source_2 + 3 * ext_source_3 AS ext_weighted,
    {_build_ratios_sql("days_employed", "days_birth")},
    {_build_ratios_sql("amt_income_total", "amt_credit cnt_fam_members")},
    {_build_ratios_sql("amt_annuity", "amt_income_total amt_credit")},
    {_build_ratios_sql("amt_credit", "amt_goods_price")},
    {_build_ratios_sql("amt_income_total", "days_employed days_birth")},
    {_build_ratios_sql("days_id_publish", "days_birth")},
    {_build_ratios_sql("own_car_age", "days_birth days_employed")},
    {_build_ratios_sql("days_last_phone_change", "days_birth days_employed")},
    {_build_ratios_sql("amt_goods_price", "amt_income_total")},
    {", ".join(_build_ratios_sql(f"ext_source_{number}", "years_birth") for number in (1, 2, 3))},
    {_build_ratios_sql("ext_source_1", "years_employed cnt_fam_members amt_goods_price amt_credit ext_source_2 ext_source_3")},
    {_build_ratios_sql("ext_source_2", "amt_credit region_rating_client region_rating_client_w_city")},
    {_build_ratios_sql("ext_source_2", "region_population_relative days_last_phone_change")},
    ext_source_1 * ext_source_2 AS ext_source_1_times_ext_source_2,
    ext_source_1 * ext_source_3 AS ext_source_1_times_ext_source_3,
    ext_source_2 * ext_source_3 AS ext_source_2_times_ext_source_3,
    ext_source_1 * days_employed AS ext_source_1_times_days_employed,
    ext_source_2 * days_employed AS ext_source_2_times_days_employed,
    ext_source_3 * days_employed AS ext_source_3_times_days_employed,
    ext_source_1 * ext_source_2 * ext_source_3 AS ext_source_1_times_ext_source_2_times_ext_source_3,
    ext_source_1 * ext_source_2 * days_birth AS ext_source_1_times_ext_source_2_times_days_birth,
    amt_income_total / 12 - amt_annuity AS monthly_income_minus_amt_annuity,
    (days_employed - days_birth)::DOUBLE AS days_employed_minus_days_birth
FROM timed
"""

_BUREAU_MEASURES = """
    days_credit days_credit_enddate days_credit_update credit_day_overdue amt_credit_max_overdue amt_credit_sum
    amt_credit_sum_debt amt_credit_sum_overdue amt_credit_sum_limit amt_annuity cnt_credit_prolong first_month
    last_month n_months days_enddate_fact end_gap fact_diff plan_diff debt_ratio repaid late late120
    status_0 status_1 status_2 status_3 status_4 status_5 status_c status_x"""

BUREAU_FEATURES = f"""
WITH months AS (
    SELECT sk_id_bureau, min(months_balance) AS first_month, max(months_balance) AS last_month, count(*) AS n_months,
        {", ".join(f"count(*) FILTER (status = '{s}') / count(*) AS status_{s.lower()}" for s in "012345CX")}
    FROM bureau_balance GROUP BY sk_id_bureau
), loans AS (
    SELECT *, days_credit_enddate - days_enddate_fact AS end_gap, days_credit - days_enddate_fact AS fact_diff,
        days_credit - days_credit_enddate AS plan_diff, amt_credit_sum_debt / nullif(amt_credit_sum, 0) AS debt_ratio,
        amt_credit_sum - amt_credit_sum_debt AS repaid,
        if(credit_day_overdue > 0, 1, 0) AS late, if(credit_day_overdue > 120, 1, 0) AS late120
    FROM bureau LEFT JOIN months USING (sk_id_bureau)
), scoped AS (
    SELECT 'buro' AS scope, * FROM loans
    UNION ALL SELECT lower(credit_active), * FROM loans WHERE credit_active IN ('Active', 'Closed')
)
{_build_summary_stats_sql(_BUREAU_MEASURES)}
"""

_PRIOR_MEASURES = """
    amt_annuity amt_application amt_credit asked_ratio amt_down_payment amt_goods_price hour_appr_process_start
    rate_down_payment days_decision cnt_payment days_termination annuity_ratio asked_diff down_ratio goods_diff
    goods_ratio due_diff interest"""

PRIOR_APPLICATION_FEATURES = f"""
WITH earlier AS (
    SELECT * REPLACE (nullif(days_termination, 365243) AS days_termination),
        amt_application / nullif(amt_credit, 0) AS asked_ratio, amt_application - amt_credit AS asked_diff,
        amt_credit / nullif(amt_annuity, 0) AS annuity_ratio, amt_down_payment / nullif(amt_credit, 0) AS down_ratio,
        amt_application - amt_goods_price AS goods_diff, amt_goods_price / nullif(amt_application, 0) AS goods_ratio,
        nullif(days_last_due_1st_version, 365243) - nullif(days_last_due, 365243) AS due_diff,
        (amt_annuity * cnt_payment / nullif(amt_credit, 0) - 1) / nullif(cnt_payment, 0) AS interest
    FROM previous_applications
), scoped AS (
    SELECT 'prev' AS scope, * FROM earlier
    UNION ALL SELECT lower(name_contract_status), * FROM earlier WHERE name_contract_status IN ('Approved', 'Refused')
)
{_build_summary_stats_sql(_PRIOR_MEASURES)}
"""

LOAN_PROGRESS_FEATURES = """
WITH months AS (
    SELECT *, if(sk_dpd > 0, 1, 0) AS late, if(sk_dpd BETWEEN 1 AND 119, 1, 0) AS under120,
        if(sk_dpd >= 120, 1, 0) AS over120
    FROM pos_cash_balance
), loans AS (
    SELECT sk_id_curr, count(*) FILTER (name_contract_status = 'Completed') / count(*) AS completed,
        list(cnt_instalment ORDER BY months_balance) FILTER (cnt_instalment IS NOT NULL) AS terms,
        list(cnt_instalment_future ORDER BY months_balance) FILTER (cnt_instalment_future IS NOT NULL) AS futures,
        sum(late) AS late_months,
        row_number() OVER (PARTITION BY sk_id_curr ORDER BY max(months_balance) DESC, sk_id_prev DESC) AS recency
    FROM months GROUP BY sk_id_curr, sk_id_prev
), by_loan AS (
    SELECT sk_id_curr, sum(completed) AS completed_share,
        count(*) FILTER (completed > 0 AND terms[1] > terms[-1]) AS completed_early,
        coalesce(sum(futures[-1]), 0)::BIGINT AS remaining,
        coalesce(sum(futures[-1] / nullif(terms[-1], 0)), 0) AS remaining_ratio,
        avg(late_months) FILTER (recency <= 3) AS recent_late_mean
    FROM loans GROUP BY sk_id_curr
), by_month AS (
    SELECT sk_id_curr, count(*) AS pos_count,
        min(months_balance) AS pos_months_balance_min, max(months_balance) AS pos_months_balance_max,
        avg(months_balance) AS pos_months_balance_mean,
        min(sk_dpd) AS pos_sk_dpd_min, max(sk_dpd) AS pos_sk_dpd_max, avg(sk_dpd) AS pos_sk_dpd_mean,
        coalesce(sum(sk_dpd), 0)::BIGINT AS pos_sk_dpd_sum, var_samp(sk_dpd) AS pos_sk_dpd_var,
        max(sk_dpd_def) AS pos_sk_dpd_def_max, avg(sk_dpd_def) AS pos_sk_dpd_def_mean,
        coalesce(sum(sk_dpd_def), 0)::BIGINT AS pos_sk_dpd_def_sum,
        count(DISTINCT sk_id_prev) AS pos_sk_id_prev_distinct,
        min(cnt_instalment) AS pos_cnt_instalment_min, max(cnt_instalment) AS pos_cnt_instalment_max,
        avg(cnt_instalment) AS pos_cnt_instalment_mean,
        coalesce(sum(cnt_instalment), 0)::BIGINT AS pos_cnt_instalment_sum,
        min(cnt_instalment_future) AS pos_cnt_instalment_future_min,
        max(cnt_instalment_future) AS pos_cnt_instalment_future_max,
        avg(cnt_instalment_future) AS pos_cnt_instalment_future_mean,
        coalesce(sum(cnt_instalment_future), 0)::BIGINT AS pos_cnt_instalment_future_sum,
        avg(late) AS pos_late_mean, sum(late)::BIGINT AS pos_late_sum,
        avg(under120) AS pos_under120_mean, sum(under120)::BIGINT AS pos_under120_sum,
        avg(over120) AS pos_over120_mean, sum(over120)::BIGINT AS pos_over120_sum
    FROM months GROUP BY sk_id_curr
)
SELECT * FROM by_month JOIN by_loan USING (sk_id_curr)
"""

_PAYMENT_MEASURES = """
    dpd dbd pay_ratio pay_diff amt_instalment amt_payment days_entry_payment total_diff total_ratio late significant
    late_ratio late7 late15 overpaid delay days_instalment under120 over120"""

INSTALLMENT_FEATURES = f"""
WITH totalled AS (
    SELECT *, days_entry_payment - days_instalment AS delay, amt_payment / nullif(amt_instalment, 0) AS pay_ratio,
        amt_instalment - amt_payment AS pay_diff,
        if(num_instalment_number IS NULL, NULL,
           coalesce(sum(amt_payment) OVER (PARTITION BY sk_id_prev, num_instalment_number), 0)) AS paid
    FROM installment_payments
), payments AS (
    SELECT *, amt_instalment - paid AS total_diff, amt_instalment / nullif(paid, 0) AS total_ratio,
        if(delay > 0, delay, 0) AS dpd, if(delay < 0, -delay, 0) AS dbd, if(pay_diff < 0, 1, 0) AS overpaid,
        if(delay > 0, 1, 0) AS late, if(delay >= 7, 1, 0) AS late7, if(delay >= 15, 1, 0) AS late15,
        if(delay >= 120, 1, 0) AS over120, if(delay BETWEEN 1 AND 119, 1, 0) AS under120,
        if(delay > 0, pay_ratio, 0) AS late_ratio, if(delay > 0 AND pay_ratio > 0.05, 1, 0) AS significant
    FROM totalled
), scoped AS (
    SELECT 'instal' AS scope, * FROM payments UNION ALL SELECT 'd365', * FROM payments WHERE days_entry_payment >= -365
), variety AS (
    SELECT sk_id_curr, scope, count(DISTINCT num_instalment_version) AS num_instalment_version_distinct,
        count(DISTINCT sk_id_prev) AS sk_id_prev_distinct
    FROM scoped GROUP BY ALL
)
SELECT sk_id_curr, scope, stat, n_rows, num_instalment_version_distinct, sk_id_prev_distinct,
    {", ".join(_PAYMENT_MEASURES.split())}
FROM ({_build_summary_stats_sql(_PAYMENT_MEASURES)}) JOIN variety USING (sk_id_curr, scope)
"""

_CARD_MEASURES = """
    months_balance amt_balance amt_credit_limit_actual amt_drawings_atm_current amt_drawings_pos_current
    amt_drawings_current amt_inst_min_regularity amt_payment_current amt_payment_total_current amt_total_receivable
    cnt_drawings_atm_current cnt_drawings_pos_current cnt_drawings_current sk_dpd sk_dpd_def limit_use payment_ratio
    drawing_ratio late under120 over120"""

CARD_FEATURES = f"""
WITH months AS (
    SELECT *, amt_balance / nullif(amt_credit_limit_actual, 0) AS limit_use,
        amt_payment_current / nullif(amt_inst_min_regularity, 0) AS payment_ratio,
        amt_drawings_atm_current / nullif(amt_credit_limit_actual, 0) AS drawing_ratio,
        if(sk_dpd > 0, 1, 0) AS late, if(sk_dpd BETWEEN 1 AND 119, 1, 0) AS under120,
        if(sk_dpd >= 120, 1, 0) AS over120,
        max(months_balance) OVER (PARTITION BY sk_id_curr, sk_id_prev) AS last_month
    FROM card_balance
), scoped AS (
    SELECT 'cc' AS scope, * FROM months
    UNION ALL SELECT 'm12', * FROM months WHERE last_month >= -12
    UNION ALL SELECT 'm24', * FROM months WHERE last_month >= -24
    UNION ALL SELECT 'm48', * FROM months WHERE last_month >= -48
), latest AS (
    SELECT sk_id_curr, avg(amt_balance) AS last_balance_mean, max(amt_balance) AS last_balance_max
    FROM (SELECT DISTINCT sk_id_curr, sk_id_prev, amt_balance FROM months WHERE months_balance = last_month)
    GROUP BY sk_id_curr
)
SELECT * FROM ({_build_summary_stats_sql(_CARD_MEASURES)}) JOIN latest USING (sk_id_curr)
"""

CREDIT_FEATURE_MART = f"""
WITH buro AS (
    SELECT sk_id_curr, count(*) AS buro_count, coalesce(sum(n_months), 0)::BIGINT AS buro_n_months_sum,
        coalesce(sum(amt_credit_sum_debt), 0) AS buro_amt_credit_sum_debt_sum
    FROM bureau
    LEFT JOIN (SELECT sk_id_bureau, count(*) AS n_months FROM bureau_balance GROUP BY ALL) USING (sk_id_bureau)
    GROUP BY ALL
), prev AS (
    SELECT sk_id_curr, count(*) AS prev_count, avg(amt_credit) AS prev_amt_credit_mean
    FROM previous_applications GROUP BY ALL
), pos AS (
    SELECT sk_id_curr, count(*) AS pos_count, max(sk_dpd) AS pos_sk_dpd_max FROM pos_cash_balance GROUP BY ALL
), instal AS (
    SELECT sk_id_curr, count(*) AS instal_count, coalesce(sum(amt_payment), 0) AS instal_amt_payment_sum
    FROM installment_payments GROUP BY ALL
), cc AS (
    SELECT sk_id_curr, count(*) AS cc_count, avg(amt_balance) AS cc_amt_balance_mean FROM card_balance GROUP BY ALL
)
SELECT sk_id_curr, target, buro_count, prev_count, pos_count, instal_count, cc_count, buro_n_months_sum,
    buro_amt_credit_sum_debt_sum, prev_amt_credit_mean, pos_sk_dpd_max, instal_amt_payment_sum, cc_amt_balance_mean
FROM (FROM {_VALID_APPLICATIONS})
LEFT JOIN buro USING (sk_id_curr) LEFT JOIN prev USING (sk_id_curr) LEFT JOIN pos USING (sk_id_curr)
LEFT JOIN instal USING (sk_id_curr) LEFT JOIN cc USING (sk_id_curr)
"""


def _build_rollup_sql(table: str, categorical_cols: str) -> str:
    """Build the long-format rollup query for a history table that contains the applicant ID."""
    numeric_cols = f"COLUMNS(lambda c: c NOT LIKE 'sk_id_%' AND c NOT IN {tuple([*categorical_cols.split(), '', ''])})"
    queries = [
        f"SELECT sk_id_curr, 'count' AS feature, count(*)::DOUBLE AS feature_value FROM {table} GROUP BY ALL",
        f"""FROM (SELECT sk_id_curr, avg({numeric_cols}) FROM {table} GROUP BY sk_id_curr)
            UNPIVOT (feature_value FOR feature IN (COLUMNS(* EXCLUDE sk_id_curr)))""",
        *(
            f"""SELECT sk_id_curr, '{name}=' || {name}, count(*) / sum(count(*)) OVER (PARTITION BY sk_id_curr)
            FROM {table} GROUP BY sk_id_curr, {name}"""
            for name in categorical_cols.split()
        ),
    ]
    return f"SELECT sk_id_curr, '{table}' AS source, feature, feature_value FROM ({' UNION ALL '.join(queries)})"


CREDIT_MEAN_ROLLUP = f"""
WITH loans AS (
    SELECT sk_id_curr, sk_id_bureau, count(*) AS n, avg(months_balance) AS mean_month,
        count(*) OVER (PARTITION BY sk_id_curr) AS n_loans
    FROM bureau_balance JOIN bureau USING (sk_id_bureau) GROUP BY sk_id_curr, sk_id_bureau
), features AS (
    {_build_rollup_sql("bureau", "credit_active credit_currency credit_type")}
    UNION ALL {_build_rollup_sql("previous_applications", "name_contract_type name_contract_status channel_type")}
    UNION ALL {_build_rollup_sql("pos_cash_balance", "name_contract_status")}
    UNION ALL {_build_rollup_sql("installment_payments", "")}
    UNION ALL {_build_rollup_sql("card_balance", "name_contract_status")}
    UNION ALL SELECT sk_id_curr, 'bureau_balance', 'count', avg(n) FROM loans GROUP BY sk_id_curr
    UNION ALL SELECT sk_id_curr, 'bureau_balance', 'months_balance', avg(mean_month) FROM loans GROUP BY sk_id_curr
    UNION ALL SELECT sk_id_curr, 'bureau_balance', 'status=' || status, sum(1 / n / n_loans)
        FROM bureau_balance JOIN loans USING (sk_id_bureau) GROUP BY sk_id_curr, status
)
SELECT * FROM features WHERE feature IS NOT NULL AND sk_id_curr IN (SELECT sk_id_curr FROM applications)
"""

RISK_GROUP_ENCODE = """
WITH cells AS (
    FROM (SELECT sk_id_curr, target, COLUMNS(* EXCLUDE (sk_id_curr, target))::VARCHAR FROM applications)
    UNPIVOT INCLUDE NULLS (category FOR column_name IN (COLUMNS(* EXCLUDE (sk_id_curr, target))))
), rates AS (
    SELECT column_name, category, count(*) FILTER (target = 1) AS positives,
        round_even(1000 * positives / nullif(count(target), 0), 0) / 10 AS rate_pct
    FROM cells GROUP BY column_name, category
)
SELECT sk_id_curr, column_name, rate_pct, if(positives > 0 AND rate_pct >= 8.1, 1, 0) AS high_risk,
    if(positives > 0 AND rate_pct <= 8.1, 1, 0) AS low_risk
FROM cells LEFT JOIN rates USING (column_name, category)
WHERE column_name IN (SELECT column_name FROM cells GROUP BY ALL HAVING count(DISTINCT category) BETWEEN 4 AND 19)
"""
