"""DuckDB reference queries for the column jobs. Tests compare each job's output with its query result."""

from larkspur.catalog.products import NUTRIENTS

_IMPLIED_ENERGY = "(37 * fat_100g + 17 * carbohydrates_100g + 17 * proteins_100g)"

CAST_NUMERIC = """
SELECT row_id, if(isfinite(TRY_CAST(serving_size AS DOUBLE)), TRY_CAST(serving_size AS DOUBLE), NULL) AS serving_grams,
    (additives_n > 0)::INT AS has_additives
FROM food_products
"""

MATH_FUNCTIONS = """
SELECT sk_id_bureau, amt_credit_sum_debt / nullif(amt_credit_sum, 0) AS debt_ratio,
    CASE WHEN amt_credit_sum_debt >= 0 THEN sqrt(amt_credit_sum_debt) END AS root_debt,
    round_even(amt_credit_sum / 1000, 0) AS credit_thousands, ceil(abs(days_credit) / 365)::BIGINT AS year_of_loan,
    (days_credit - 7 * floor(days_credit / 7))::INT AS weekday_offset
FROM bureau
"""

THRESHOLD_FLAGS = """
SELECT sk_id_bureau, if(credit_day_overdue > 0, 1, 0) AS overdue,
    if(days_credit_enddate BETWEEN 0 AND 90, 1, 0) AS ends_soon,
    if(amt_credit_sum_debt > 0, amt_credit_sum_debt, 0) AS debt,
    if(credit_active IN ('Active', 'Closed'), credit_active, 'other') AS state
FROM bureau
"""

ROW_STATISTICS = f"""
SELECT row_id, list_count(v)::INT AS nutrient_count, coalesce(list_sum(v), 0) AS nutrient_sum,
    list_min(v) AS nutrient_min, list_max(v) AS nutrient_max, list_avg(v) AS nutrient_mean,
    list_median(v) AS nutrient_median, list_var_pop(v) AS nutrient_var, list_stddev_samp(v) AS nutrient_std,
    CASE WHEN list_count(v) >= 4 THEN if(list_min(v) = list_max(v), 0, list_kurtosis(v)) END AS nutrient_kurtosis
FROM (SELECT row_id, [{", ".join(NUTRIENTS)}] AS v FROM food_products)
"""

BUCKETIZE = """
SELECT sk_id_curr, bands.*
FROM applications LEFT JOIN (
    VALUES (1, 0, 100000), (2, 100000, 250000), (3, 250000, 500000), (4, 500000, 1000000), (5, 1000000, 5000000)
) AS bands(number, low, high) ON amt_credit > low AND amt_credit <= high
"""

PARSE_TIMESTAMPS = """
SELECT row_id,
    if(regexp_full_match(created_t, '[0-9]{1,10}'), epoch_ms(1000 * TRY_CAST(created_t AS BIGINT)), NULL) AS from_epoch,
    TRY_CAST(created_datetime AS TIMESTAMP) AS from_iso
FROM food_products
"""

CALENDAR_FEATURES = """
SELECT o_orderkey, lower(dayname(o_orderdate)) AS weekday, isodow(o_orderdate) > 5 AS weekend,
    dayofyear(make_date(year(o_orderdate), 12, 31)) = 366 AS leap_year,
    (max(o_orderdate::DATE) OVER () - o_orderdate::DATE)::INT AS age_days
FROM orders
"""

STRING_FUNCTIONS = r"""
SELECT row_id, regexp_replace(regexp_replace(lower(brands), '^\s+|\s+$', '', 'g'), '\s+', '_', 'g') AS brand_key,
    [trim(tag) FOR tag IN string_split(countries_tags, ',') IF trim(tag) <> ''] AS countries,
    coalesce(regexp_matches(ingredients_text, '[0-9] ?%'), false) AS states_percentage
FROM food_products
"""

ARRAY_FUNCTIONS = """
SELECT trace_id, if(samples IS NULL, NULL, coalesce(list_sum(steps), 0)) AS path_length,
    list_max(steps) AS largest_step,
    if(samples IS NULL, NULL, coalesce(list_sum([x FOR x IN samples IF x > 0]), 0)) AS area_above_zero
FROM (SELECT *, [abs(samples[i + 1] - samples[i]) FOR i IN range(1, len(samples))] AS steps FROM motion_traces)
"""

APPLY_FUNCTION = f"""
SELECT row_id, strip_accents(product_name) AS plain_name, {_IMPLIED_ENERGY} AS implied_energy FROM food_products
"""

CUSTOM_METRIC = f"""
SELECT pnns_groups_1, avg(if(gap < 0, 0, gap)) AS mean_shortfall
FROM (SELECT pnns_groups_1, {_IMPLIED_ENERGY} - energy_100g AS gap FROM food_products) GROUP BY pnns_groups_1
"""
