"""Reference DuckDB queries for the statistics jobs. Tests compare each job's output with its query's result."""

from larkspur.reports.profiling_sql import unpivot_cells_sql

_APPLICATION_CELLS = unpivot_cells_sql("applications", "sk_id_curr", "target")

_SCORES_CTE = """scores AS (
    FROM (SELECT sk_id_curr, target, COLUMNS('ext_source') FROM applications WHERE target IS NOT NULL)
    UNPIVOT (score FOR source IN (ext_source_1, ext_source_2, ext_source_3))
)"""

OPERATIONS_UNIVARIATE_REPORT = """
WITH members AS (
    FROM (
        SELECT value AS x, 'all' AS "all", CASE WHEN value < 0 THEN 'debit' WHEN value > 0 THEN 'credit' END AS sign,
            event_type AS type, (isodow(ts) > 5)::VARCHAR AS weekend
        FROM events WHERE isfinite(value)
    ) UNPIVOT (segment FOR dimension IN ("all", sign, type, weekend))
)
SELECT dimension, segment, count(*) AS n, sum(x) AS total, min(x) AS minimum, max(x) AS maximum, avg(x) AS mean,
    median(x) AS median, first(x ORDER BY uses DESC, x) AS modal_value, var_pop(x) AS variance, stddev_pop(x) AS std,
    abs(100 * std / nullif(mean, 0)) AS cv,
    100 * n * std * cv / nullif(max(n * std * cv) OVER (PARTITION BY dimension), 0) AS spread_pct,
    CASE WHEN n >= 3 THEN if(minimum = maximum, 0, skewness(x)) END AS skewness,
    CASE WHEN n >= 4 THEN if(minimum = maximum, 0, kurtosis(x)) END AS kurtosis
FROM (SELECT *, count(*) OVER (PARTITION BY dimension, segment, x) AS uses FROM members) GROUP BY dimension, segment
"""

DEFAULT_RATE_BY_CATEGORY = f"""
SELECT column_name, text AS category, count(*) AS n, 100 * n / sum(n) OVER (PARTITION BY column_name) AS share_pct,
    row_number() OVER (PARTITION BY column_name ORDER BY n DESC, text) AS place,
    count(*) FILTER (kept_target = 0) AS n_repaid, count(*) FILTER (kept_target = 1) AS n_defaulted,
    100 * n_repaid / nullif(n_repaid + n_defaulted, 0) AS repaid_pct, 100 - repaid_pct AS defaulted_pct
FROM {_APPLICATION_CELLS} WHERE column_type = 'VARCHAR' AND text IS NOT NULL GROUP BY column_name, text
"""

_PIVOT_AGGREGATES = ", ".join(
    f"{formula} FILTER (region_rating_client = {rating}) AS {name}_{rating}"
    for name, formula in {
        "n": "count(target)",
        "rate": "avg(target)",
        "credit": "sum(amt_credit)",
    }.items()
    for rating in (1, 2, 3)
)

DEFAULT_RATE_PIVOT = f"""
SELECT code_gender, age_low, age_high, {_PIVOT_AGGREGATES}
FROM applications JOIN (VALUES (0, 27), (27, 40), (40, 50), (50, 65), (65, 99)) AS bands(age_low, age_high)
    ON -days_birth / 365 > age_low AND -days_birth / 365 <= age_high
WHERE code_gender IS NOT NULL AND region_rating_client IN (1, 2, 3) GROUP BY ALL
"""

PAYMENT_LORENZ_CURVE = """
WITH points AS (
    SELECT row_number() OVER w AS place, amt_payment AS amount, place / count(*) OVER () AS payment_share,
        sum(amt_payment) OVER w / sum(amt_payment) OVER () AS money_share
    FROM installment_payments WHERE amt_payment > 0 WINDOW w AS (ORDER BY amt_payment ROWS UNBOUNDED PRECEDING)
)
FROM points UNION ALL SELECT 0, NULL, 0, 0 FROM points WHERE place = 1
"""

PAYMENT_GINI = """
WITH paid AS (FROM installment_payments WHERE amt_payment > 0), amounts AS (
    SELECT 'payment' AS scope, amt_payment AS x FROM paid
    UNION ALL SELECT 'loan', sum(amt_payment) FROM paid GROUP BY sk_id_prev
    UNION ALL SELECT 'applicant', sum(amt_payment) FROM paid GROUP BY sk_id_curr
)
SELECT scope, count(*) AS n, sum(x) AS total, 1 - 2 * (sum(held) / total - 0.5) / n AS gini
FROM (SELECT *, sum(x) OVER (PARTITION BY scope ORDER BY x ROWS UNBOUNDED PRECEDING) AS held FROM amounts)
GROUP BY scope
"""

PAYMENT_DELAY_HISTOGRAM = """
WITH delays AS (
    SELECT if(num_instalment_version = 0, 'card', 'loan') AS product,
        (days_entry_payment - days_instalment)::DOUBLE AS x
    FROM installment_payments WHERE x IS NOT NULL
), ranges AS (
    SELECT product, min(x) AS low, max(x) - low AS span, quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr,
        ceil(greatest(log2(count(*)) + 1, span * cbrt(count(*)) / nullif(2 * iqr, 0))) AS bins
    FROM delays GROUP BY product
), binned AS (
    SELECT *, if(span = 0, 0, least(bins - 1, floor(bins * (x - low) / span + 1e-9)))::INT AS bin
    FROM delays JOIN ranges USING (product)
)
SELECT product, bin, low + span * bin / bins AS bin_low, low + span * (bin + 1) / bins AS bin_high, count(*) AS n
FROM binned GROUP BY ALL
"""

SCORE_KERNEL_DENSITY = f"""
WITH {_SCORES_CTE}, grid AS (
    SELECT *, low - 3 * bandwidth + (high - low + 6 * bandwidth) * i / 199 AS x
    FROM (
        SELECT source, target, count(*) AS n, min(score) AS low, max(score) AS high,
            stddev_samp(score) * count(*) ** -0.2 AS bandwidth
        FROM scores GROUP BY source, target HAVING low < high
    ), range(200) t(i)
)
SELECT source, target, i::INT AS grid_index, n, bandwidth, x,
    avg(exp(-(((x - score) / bandwidth) ** 2) / 2) / (bandwidth * sqrt(2 * pi()))) AS density
FROM grid JOIN scores USING (source, target) GROUP BY ALL
"""

CORRELATION_PRUNING = f"""
WITH numbers AS (
    SELECT kept_sk_id_curr AS id, column_name AS name, TRY_CAST(text AS DOUBLE) AS x FROM {_APPLICATION_CELLS}
    WHERE column_type <> 'VARCHAR' AND column_name NOT IN ('sk_id_curr', 'target')
), pairs AS (
    SELECT a.name AS first_name, b.name AS second_name, count(a.x + b.x) AS n,
        if(regr_sxx(a.x, b.x) > 0 AND regr_syy(a.x, b.x) > 0, corr(a.x, b.x), NULL) AS r,
        coalesce(r * r >= 0.5, false) AS partners, (sum(partners::INT) OVER (PARTITION BY a.name))::INT AS n_partners
    FROM numbers a JOIN numbers b USING (id) WHERE a.name <> b.name GROUP BY a.name, b.name
), places AS (
    SELECT first_name AS name, row_number() OVER (ORDER BY max(n_partners) DESC, first_name) AS place
    FROM pairs GROUP BY 1
)
SELECT pairs.*, bool_or(partners AND b.place > a.place) OVER (PARTITION BY first_name) AS first_dropped
FROM pairs JOIN places a ON a.name = first_name JOIN places b ON b.name = second_name
"""

SCORE_CURVES = f"""
WITH {_SCORES_CTE}
SELECT DISTINCT source, score AS threshold, count(*) FILTER (target = 1) OVER w AS true_positives,
    count(*) FILTER (target = 0) OVER w AS false_positives,
    true_positives / nullif(sum(target) OVER (PARTITION BY source), 0) AS recall,
    false_positives / nullif(sum(1 - target) OVER (PARTITION BY source), 0) AS false_positive_rate,
    avg(target) OVER w AS precision_rate
FROM scores WHERE target IN (0, 1) WINDOW w AS (PARTITION BY source ORDER BY score)
"""

SCORE_QUALITY_SUMMARY = f"""
WITH {_SCORES_CTE}, folded AS (
    SELECT *, unnest([((sk_id_curr % 5 + 5) % 5)::INT, -1]) AS fold FROM scores WHERE target IN (0, 1)
), ranked AS (
    SELECT *, sum(target) OVER w AS hits, count(*) OVER w AS flagged, (rank() OVER w + flagged) / 2 AS mid_rank,
        sum(target) OVER g AS positives, count(*) OVER g AS n, hits * n - flagged * positives AS lead
    FROM folded WINDOW g AS (PARTITION BY source, fold), w AS (PARTITION BY source, fold ORDER BY score)
), rated AS (
    SELECT source, fold, 1 - (avg(mid_rank) FILTER (target = 1) - (positives + 1) / 2) / (n - positives) AS auc,
        avg(hits / flagged) FILTER (target = 1) AS average_precision,
        first(score ORDER BY lead DESC, score) AS best_threshold,
        first((n - positives - flagged + 2 * hits) / n ORDER BY lead DESC, score) AS accuracy,
        first(2 * hits / (flagged + positives) ORDER BY lead DESC, score) AS f1
    FROM ranked WHERE positives NOT IN (0, n) GROUP BY source, fold, positives, n
)
SELECT *, if(fold = -1, stddev_pop(auc) FILTER (fold >= 0) OVER (PARTITION BY source), NULL) AS auc_spread
FROM (SELECT source, fold, count(*) AS n FROM folded GROUP BY ALL) LEFT JOIN rated USING (source, fold)
"""
