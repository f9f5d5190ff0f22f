"""DuckDB reference queries for the profiling jobs. Tests compare each job's output with its query result."""

_WIDE_TABLES = ("applications", "previous_applications", "food_products")


def unpivot_cells_sql(table: str, *id_columns: str) -> str:
    """Build a subquery that unpivots `table` into `column_name`, `column_type` and `text` (the value as a string).

    Each of `id_columns` is also passed through with a `kept_` prefix.
    """
    id_select_sql = "".join(f"{name} AS kept_{name}, " for name in id_columns)
    return f"""(
    FROM (FROM (SELECT {id_select_sql}COLUMNS(*)::VARCHAR FROM {table})
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(lambda c: c NOT LIKE 'kept_%'))))
    JOIN (SELECT column_name, column_type FROM (DESCRIBE {table})) USING (column_name))"""


def _null_profile_sql(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, coalesce(name, '*') AS column_name, n_missing, n_present,
    round_even(10000 * n_missing / (n_missing + n_present), 0) / 100 AS missing_pct,
    (row_number() OVER (ORDER BY name IS NULL DESC, n_missing DESC, name) - 1)::INT AS place,
    (SELECT count(*) FROM {table}) AS n_rows,
    (SELECT count(*) FROM {table}) - (SELECT count(*) FROM {table} WHERE COLUMNS(*) IS NOT NULL) AS n_incomplete_rows
FROM (
    SELECT column_name AS name, count(*) - count(text) AS n_missing, count(text) AS n_present
    FROM {unpivot_cells_sql(table)} GROUP BY ROLLUP (column_name)
)"""


NULL_PROFILE = " UNION ALL ".join(map(_null_profile_sql, _WIDE_TABLES))

TABLE_PROFILE = f"""
SELECT table_name, n_rows, max(place) OVER (PARTITION BY table_name) AS n_columns, n_missing, missing_pct
FROM ({NULL_PROFILE}) QUALIFY place = 0
"""

ROWS_WITH_NULLS = "FROM previous_applications EXCEPT ALL FROM previous_applications WHERE COLUMNS(*) IS NOT NULL"

DESCRIBE_COLUMNS = f"""
WITH typed AS (
    SELECT column_name, text, if(column_type = 'VARCHAR', 'text', 'number') AS kind,
        if(kind = 'number', TRY_CAST(text AS DOUBLE), NULL) AS x, if(kind = 'text', text, NULL) AS word
    FROM {unpivot_cells_sql("applications")} WHERE column_name <> 'sk_id_curr'
), counted AS (SELECT *, count(word) OVER (PARTITION BY column_name, word) AS uses FROM typed)
SELECT column_name, kind, count(text) AS n, count(DISTINCT word) + count(DISTINCT x) AS n_distinct,
    avg(x) AS mean, stddev_samp(x) AS std,
    min(x) AS minimum, quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3,
    max(x) AS maximum, first(word ORDER BY uses DESC, word) AS top_value, nullif(max(uses), 0) AS top_count
FROM counted GROUP BY column_name, kind
"""

DUPLICATE_ROWS = (
    "FROM installment_payments EXCEPT ALL SELECT DISTINCT * FROM installment_payments"
)

COLUMN_COMPACTION = " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, column_name, ['empty', 'constant', 'kept'][1 + least(n_values, 2)] AS verdict,
    CASE WHEN n_values < 2 THEN NULL WHEN column_type = 'VARCHAR' THEN 'string'
        WHEN column_type = 'DOUBLE' THEN 'double'
        WHEN low > -128 AND high < 127 THEN 'tinyint' WHEN low > -32768 AND high < 32767 THEN 'smallint'
        WHEN low > -2147483648 AND high < 2147483647 THEN 'int' ELSE 'bigint' END AS new_type
FROM (
    SELECT column_name, column_type, count(DISTINCT text) AS n_values, min(TRY_CAST(text AS BIGINT)) AS low,
        max(TRY_CAST(text AS BIGINT)) AS high
    FROM {unpivot_cells_sql(table)} GROUP BY ALL
)""" for table in ("applications", "food_products"))

FILTER_CHOICES = f"""
SELECT column_name,
    CASE WHEN count(DISTINCT text) < 10 THEN 'values' WHEN column_type = 'VARCHAR' THEN 'pattern'
        ELSE 'range' END AS kind,
    if(kind = 'values', coalesce(list(text ORDER BY x, text) FILTER (text IS NOT NULL), []), NULL) AS choices,
    if(kind = 'range', min(x), NULL) AS low, if(kind = 'range', max(x), NULL) AS high
FROM (
    SELECT DISTINCT *, if(column_type = 'VARCHAR', NULL, TRY_CAST(text AS DOUBLE)) AS x
    FROM {unpivot_cells_sql("applications")}
)
GROUP BY column_name, column_type
"""

APPLICANT_FILTER = """
SELECT sk_id_curr, code_gender, region_rating_client, amt_credit, organization_type, ext_source_1,
    row_number() OVER (ORDER BY ext_source_1 DESC NULLS LAST, sk_id_curr) AS place, ceil(place / 100)::BIGINT AS page
FROM applications
WHERE code_gender IN ('F', 'M') AND region_rating_client IN (2, 3) AND amt_credit BETWEEN 200000 AND 1500000
    AND regexp_matches(organization_type, 'trade|class [12]')
"""
