"""Brute-force DuckDB reference queries for some catalogue model jobs. Tests compare the job output against them."""

from larkspur.catalog.exploration_sql import INVERSE_DISTANCE
from larkspur.catalog.products import NUTRIENTS

_PRODUCTS_CTE = f"""products AS (
    SELECT *, [{", ".join(NUTRIENTS)}] AS v, nutrition_grade_fr AS grade, nutrition_score_fr_100g AS score
    FROM food_products WHERE {" AND ".join(f"{name} BETWEEN 0 AND 100" for name in NUTRIENTS)}
)"""

_DISTANCE = "sqrt(round(list_distance(a.v, b.v) ** 2, 6))"

KNN_PREDICT = f"""
WITH {_PRODUCTS_CTE}, unrated AS (FROM products WHERE grade IS NULL OR score IS NULL), nearest AS (
    SELECT a.row_id, b.grade, b.score, {_DISTANCE} AS distance
    FROM unrated a, products b WHERE b.grade IS NOT NULL AND b.score IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY a.row_id ORDER BY distance, b.row_id) <= 10
), votes AS (
    SELECT row_id, grade, sum(weight) AS support, sum(weight * score) AS points
    FROM (SELECT *, {INVERSE_DISTANCE} AS weight FROM nearest WINDOW w AS (PARTITION BY row_id)) GROUP BY ALL
)
SELECT row_id, first(votes.grade ORDER BY support DESC, votes.grade) AS predicted_grade,
    sum(points) / sum(support) AS predicted_score
FROM unrated LEFT JOIN votes USING (row_id) GROUP BY row_id
"""

KNN_SELECT_K = f"""
WITH {_PRODUCTS_CTE}, splits AS (
    SELECT row_id, v, grade, r, (row_id + r) % 10 < 2 AS tested FROM products, range(10) t(r) WHERE grade IS NOT NULL
), nearest AS (
    SELECT r, a.row_id, a.grade AS truth, b.grade, {_DISTANCE} AS distance,
        row_number() OVER (PARTITION BY r, a.row_id ORDER BY distance, b.row_id) AS place
    FROM splits a JOIN splits b USING (r) WHERE a.tested AND NOT b.tested QUALIFY place < 30
), votes AS (
    SELECT k, r, row_id, truth, grade, sum(weight ORDER BY place) AS support
    FROM (SELECT *, {INVERSE_DISTANCE} AS weight FROM nearest WINDOW w AS (PARTITION BY r, row_id))
    JOIN range(2, 30) t(k) ON place <= k GROUP BY ALL
), errors AS (
    SELECT k, r, 100 * count(*) FILTER (grade <> truth) / count(*) AS error
    FROM (FROM votes QUALIFY row_number() OVER (PARTITION BY k, r, row_id ORDER BY support DESC, grade) = 1)
    GROUP BY ALL
)
SELECT k::INT AS k, (SELECT count(grade) FROM products) AS n_rows, min(error) AS least_error_pct,
    avg(error) AS mean_error_pct, row_number() OVER (ORDER BY min(error), k) = 1 AS best
FROM errors GROUP BY k
"""

CLUSTER_QUALITY = f"""
WITH {_PRODUCTS_CTE}, members AS (
    FROM products UNPIVOT (cluster FOR labelling IN (pnns_groups_1, pnns_groups_2, nutrition_grade_fr))
), placed AS (
    SELECT labelling, cluster, v, [{", ".join(f"avg({name}) OVER own" for name in NUTRIENTS)}] AS centre,
        [{", ".join(f"avg({name}) OVER whole" for name in NUTRIENTS)}] AS middle
    FROM members WINDOW own AS (PARTITION BY labelling, cluster), whole AS (PARTITION BY labelling)
), ratios AS (
    SELECT labelling, count(*) AS n, count(DISTINCT cluster) AS k,
        sum(list_distance(centre, middle) ** 2) / nullif(k - 1, 0)
            / nullif(sum(list_distance(v, centre) ** 2) / nullif(n - k, 0), 0) AS calinski_harabasz
    FROM placed GROUP BY labelling
), clusters AS (
    SELECT labelling, cluster, first(centre) AS centre, avg(list_distance(v, centre)) AS radius FROM placed GROUP BY ALL
), worst AS (
    SELECT labelling, avg(overlap) AS davies_bouldin FROM (
        SELECT labelling, a.cluster, max((a.radius + b.radius) / list_distance(a.centre, b.centre)) AS overlap
        FROM clusters a JOIN clusters b USING (labelling) WHERE a.cluster <> b.cluster GROUP BY ALL
    ) GROUP BY labelling
), agreement AS (
    SELECT labelling, avg((a.cluster = b.cluster)::INT) AS p, avg((a.grade = b.grade)::INT) AS q,
        coalesce((avg((a.cluster = b.cluster AND a.grade = b.grade)::INT) - p * q) / nullif((p + q) / 2 - p * q, 0), 1)
            AS adjusted_rand
    FROM members a JOIN members b USING (labelling)
    WHERE a.row_id < b.row_id AND a.grade IS NOT NULL AND b.grade IS NOT NULL GROUP BY labelling
)
SELECT labelling, n, k, calinski_harabasz, davies_bouldin, adjusted_rand
FROM ratios LEFT JOIN worst USING (labelling) LEFT JOIN agreement USING (labelling)
"""
