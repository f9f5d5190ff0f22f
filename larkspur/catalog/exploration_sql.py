"""DuckDB reference queries for the catalogue exploration jobs. Tests compare each job's output against its query."""

from larkspur.catalog.products import NUTRIENTS

_NUTRIENTS = ", ".join(NUTRIENTS)
_NUTRIENT_VALUES_CTE = (
    f"stated AS (FROM food_products UNPIVOT (grams FOR nutrient IN ({_NUTRIENTS})))"
)

_STRENGTH_CASE = """CASE WHEN size >= 0.8 THEN 'very strong' WHEN size >= 0.6 THEN 'strong' WHEN size >= 0.4 THEN 'medium'
    WHEN size >= 0.2 THEN 'weak' WHEN size >= 0 THEN 'none' END"""

MARKET_RANKING = """
WITH lines AS (
    SELECT *, 29 - list_count(list_value(UNPACK(COLUMNS(*)::VARCHAR))) AS n_nulls FROM food_products
), unique_codes AS (
    FROM lines WHERE code IS NOT NULL QUALIFY row_number() OVER (PARTITION BY code ORDER BY n_nulls, row_id) = 1
), listed AS (
    FROM unique_codes WHERE brands IS NOT NULL QUALIFY count(*) OVER (PARTITION BY brands) > 5
), rated AS (
    SELECT *,
        if(regexp_full_match(serving_size, '[0-9]+([.][0-9]+)?'), TRY_CAST(serving_size AS DOUBLE), NULL) AS portion,
        coalesce(sugars_100g / 100, median(sugars_100g / 100) OVER ()) AS rate
    FROM listed
), filled AS (
    SELECT *, coalesce(portion, median(portion) OVER ()) / rate AS reach,
        coalesce(proteins_100g, median(proteins_100g) OVER ()) AS protein
    FROM rated WHERE rate > 0
), scored AS (
    SELECT code AS product, pnns_groups_2 AS subgroup, brands AS brand,
        (reach / nullif(max(reach) OVER (), 0) + protein / nullif(max(protein) OVER (), 0) + 1 - rate) / 3 AS points
    FROM filled
)
SELECT level, (row_number() OVER (PARTITION BY level ORDER BY round(sum(points), 9) DESC, name))::INT AS place, name,
    count(*) AS n_products, sum(points) AS score
FROM scored UNPIVOT (name FOR level IN (product, subgroup, brand))
WHERE points IS NOT NULL GROUP BY level, name QUALIFY place <= 15
"""

NUTRIENT_HISTOGRAMS = f"""
WITH {_NUTRIENT_VALUES_CTE}, scaled AS (
    SELECT nutrient, pnns_groups_1, 'linear' AS scale, grams AS v FROM stated
    UNION ALL SELECT nutrient, pnns_groups_1, 'log', log10(grams) FROM stated WHERE grams > 0
), ranged AS (
    SELECT *, min(v) OVER w AS lo, max(v) OVER w AS hi FROM scaled WINDOW w AS (PARTITION BY nutrient, scale)
), binned AS (
    SELECT *, if(hi = lo, 0, least(9, floor(10 * (v - lo) / (hi - lo) + 1e-9)))::INT AS bin,
        lo + (hi - lo) * bin / 10 AS a, lo + (hi - lo) * (bin + 1) / 10 AS b
    FROM ranged
)
SELECT nutrient, scale, coalesce(pnns_groups_1, '(none)') AS food_group, bin,
    if(scale = 'log', 10 ** a, a) AS bin_low, if(scale = 'log', 10 ** b, b) AS bin_high, count(*) AS n
FROM binned GROUP BY ALL
"""

NUTRIENT_BOX_SUMMARY = f"""
WITH {_NUTRIENT_VALUES_CTE}, boxed AS (
    SELECT nutrient, pnns_groups_1 AS food_group, grams, quantile_cont(grams, [0.25, 0.5, 0.75]) OVER w AS q,
        q[1] - 1.5 * (q[3] - q[1]) - 1e-9 AS low, q[3] + 1.5 * (q[3] - q[1]) + 1e-9 AS high
    FROM stated WHERE pnns_groups_1 IS NOT NULL WINDOW w AS (PARTITION BY nutrient, pnns_groups_1)
)
SELECT nutrient, food_group, count(*) AS n, avg(grams) AS mean, q[1] AS q1, q[2] AS median, q[3] AS q3,
    min(grams) FILTER (grams >= low) AS whisker_low, max(grams) FILTER (grams <= high) AS whisker_high,
    count(*) FILTER (grams < low) AS n_below, count(*) FILTER (grams > high) AS n_above
FROM boxed GROUP BY ALL
"""

ANOVA_ETA_SQUARED = f"""
WITH {_NUTRIENT_VALUES_CTE}, classed AS (
    FROM stated UNPIVOT INCLUDE NULLS (category FOR factor IN (pnns_groups_1, nutrition_grade_fr))
), fitted AS (
    SELECT *, avg(grams) OVER (PARTITION BY factor, nutrient, category) AS category_mean,
        avg(grams) OVER (PARTITION BY factor, nutrient) AS overall
    FROM classed
), effects AS (
    SELECT factor, nutrient, if(min(grams) < max(grams),
        sum((category_mean - overall) ** 2) FILTER (category IS NOT NULL) / sum((grams - overall) ** 2), NULL) AS size
    FROM fitted GROUP BY factor, nutrient
)
SELECT factor, nutrient, category, count(*) AS n, avg(grams) AS category_mean, size AS eta_squared,
    {_STRENGTH_CASE} AS strength, mean_eta_squared
FROM classed
JOIN (SELECT *, avg(size) OVER (PARTITION BY factor) AS mean_eta_squared FROM effects) USING (factor, nutrient)
WHERE category IS NOT NULL GROUP BY ALL
"""


def _build_impute_sql(strategy: str, fill_template: str) -> str:
    columns = ", ".join(
        f"coalesce({name}, {fill_template.format(name)}) AS {name}"
        for name in NUTRIENTS
    )
    n_missing = f"({len(NUTRIENTS)} - list_count([{_NUTRIENTS}]))::INT"
    return f"SELECT row_id, '{strategy}' AS strategy, {columns}, {n_missing} AS n_missing FROM food_products"


SIMPLE_IMPUTE = " UNION ALL ".join(
    [
        _build_impute_sql("mean", "avg({0}) OVER ()"),
        _build_impute_sql("median", "median({0}) OVER ()"),
        _build_impute_sql(
            "most_frequent",
            "(SELECT {0} FROM food_products GROUP BY 1 ORDER BY count({0}) DESC, 1 LIMIT 1)",
        ),
        _build_impute_sql("constant", "0"),
    ]
)

# Inverse-distance weight of each neighbour in window `w`. If any `distance` is 0, only exact matches get weight.
INVERSE_DISTANCE = "if(min(distance) OVER w = 0, (distance = 0)::DOUBLE, 1 / distance)"

KNN_IMPUTE = f"""
WITH cells AS (
    FROM (SELECT row_id, [{_NUTRIENTS}] AS v, {_NUTRIENTS} FROM food_products)
    UNPIVOT INCLUDE NULLS (grams FOR nutrient IN ({_NUTRIENTS}))
), donors AS (
    SELECT gap.row_id, nutrient, donor.row_id AS donor_id, donor.grams,
        [{", ".join(f"(gap.v[{i}] - donor.v[{i}]) ** 2" for i in range(1, 8))}] AS squares,
        sqrt(7 * round(list_sum(squares), 6) / list_count(squares)) AS distance
    FROM (FROM cells WHERE grams IS NULL) gap JOIN (FROM cells WHERE grams IS NOT NULL) donor USING (nutrient)
), nearest AS (
    FROM donors WHERE distance IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY row_id, nutrient ORDER BY distance, donor_id) <= 10
), answers AS (
    SELECT row_id, nutrient, sum(weight * grams) / sum(weight) AS answer
    FROM (SELECT *, {INVERSE_DISTANCE} AS weight FROM nearest WINDOW w AS (PARTITION BY row_id, nutrient)) GROUP BY ALL
)
SELECT row_id, nutrient, answer IS NOT NULL AS has_donor,
    coalesce(answer, avg(grams) OVER (PARTITION BY nutrient)) AS imputed
FROM cells LEFT JOIN answers USING (row_id, nutrient) QUALIFY grams IS NULL
"""
