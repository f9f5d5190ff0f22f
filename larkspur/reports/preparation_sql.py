"""DuckDB reference queries for the preparation jobs. Tests compare each job's output with its query result."""

from larkspur.reports.profiling_sql import unpivot_cells_sql

_APPLICATION_CELLS = unpivot_cells_sql("applications", "sk_id_curr", "target")

SCALE_FEATURES = f"""
WITH cells AS (
    SELECT *, TRY_CAST(text AS DOUBLE) AS x FROM {_APPLICATION_CELLS}
    WHERE column_name IN ('amt_income_total', 'amt_credit', 'ext_source_1', 'days_birth', 'cnt_children', 'flag_mobil')
), fits AS (
    SELECT column_name, avg(x) AS mean, stddev_pop(x) AS std, min(x) AS low, max(x) - min(x) AS span,
        median(x) AS middle, quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr
    FROM cells WHERE kept_target IS NOT NULL GROUP BY column_name
)
SELECT kept_sk_id_curr AS sk_id_curr, column_name, x AS original, (x - mean) / if(std = 0, 1, std) AS standard,
    (x - low) / if(span = 0, 1, span) AS minmax, (x - middle) / if(iqr = 0, 1, iqr) AS robust,
    if(mean IS NULL, NULL, x) AS restored
FROM cells LEFT JOIN fits USING (column_name)
"""

CATEGORY_ENCODE = f"""
WITH cells AS (FROM {_APPLICATION_CELLS} WHERE column_type = 'VARCHAR'), codes AS (
    SELECT column_name, text, row_number() OVER (w ORDER BY min(kept_sk_id_curr)) AS by_appearance,
        dense_rank() OVER (w ORDER BY count(*)) AS by_rarity,
        row_number() OVER (w ORDER BY count(*) DESC, text) AS by_use
    FROM cells WHERE kept_target IS NOT NULL AND text IS NOT NULL
    GROUP BY column_name, text WINDOW w AS (PARTITION BY column_name)
)
SELECT kept_sk_id_curr AS sk_id_curr, column_name, text AS category,
    coalesce(by_appearance - 1, -1)::INT AS appearance_code, coalesce(by_rarity - 1, -1)::INT AS frequency_code,
    coalesce(by_use - 1, -1)::INT AS label_index,
    if(text IS NULL OR by_use IS NOT NULL, column_name || '_' || coalesce(text, 'nan'), NULL) AS indicator
FROM cells LEFT JOIN codes USING (column_name, text)
"""
