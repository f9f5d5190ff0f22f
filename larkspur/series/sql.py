"""DuckDB reference queries for the time-series jobs. The tests compare each job's output with its query's result."""

DEMAND_POINTS = """points AS (
    SELECT series_id, ts, demand, row_number() OVER (PARTITION BY series_id ORDER BY ts) AS t,
        count(*) OVER (PARTITION BY series_id) AS n
    FROM (SELECT DISTINCT series_id, ts, demand FROM series_readings WHERE demand IS NOT NULL)
)"""

_HOURLY_CTES = f"""{DEMAND_POINTS}, means AS (
    SELECT series_id, date_trunc('hour', ts) AS hour_start, avg(demand) AS x FROM points GROUP BY ALL
), clock AS (
    SELECT series_id, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM means GROUP BY series_id
), hours AS (
    SELECT series_id, hour_start, x, row_number() OVER (PARTITION BY series_id ORDER BY hour_start) AS t,
        count(*) OVER (PARTITION BY series_id) AS n
    FROM clock ASOF JOIN means USING (series_id, hour_start) QUALIFY n >= 48
)"""

_SERIES_WINDOW = "WINDOW w AS (PARTITION BY series_id ORDER BY t)"

SERIES_RUNNING_STATS = f"""
WITH {DEMAND_POINTS}
SELECT series_id, ts, t, demand, lag(demand) OVER w AS previous_demand, lead(demand) OVER w AS next_demand,
    demand - lag(demand) OVER w AS diff_1, demand - lag(demand, 24) OVER w AS diff_24,
    sum(demand) OVER w AS running_sum, avg(demand) OVER w AS running_mean, stddev_samp(demand) OVER w AS running_std
FROM points {_SERIES_WINDOW}
"""

SERIES_MOVING_AVERAGE_BANDS = f"""
WITH {DEMAND_POINTS}, smoothed AS (
    SELECT *, if(t >= 24, avg(demand) OVER (w ROWS 23 PRECEDING), NULL) AS moving_mean FROM points {_SERIES_WINDOW}
), widths AS (
    SELECT series_id, avg(abs(demand - moving_mean)) + 1.96 * stddev_pop(demand - moving_mean) AS width
    FROM smoothed WHERE t >= 25 GROUP BY series_id
)
SELECT series_id, ts, demand, moving_mean, moving_mean - width AS lower_band, moving_mean + width AS upper_band
FROM smoothed LEFT JOIN widths USING (series_id)
"""

SERIES_DELAY_EMBEDDING = f"""
WITH {DEMAND_POINTS}
SELECT series_id, ts, {", ".join(f"lag(demand, {lag + 1}) OVER w AS lag_{lag}" for lag in range(5, -1, -1))},
    demand AS ahead_1, lead(demand) OVER w AS ahead_2
FROM points {_SERIES_WINDOW} QUALIFY t BETWEEN 7 AND n - 1
"""

SERIES_SEASONAL_DECOMPOSE = f"""
WITH {_HOURLY_CTES}, trended AS (
    SELECT *, min(x) OVER (PARTITION BY series_id) > 0 AS positive,
        if(t BETWEEN 13 AND n - 12, (avg(x) OVER (w ROWS BETWEEN 12 PRECEDING AND 11 FOLLOWING)
            + avg(x) OVER (w ROWS BETWEEN 11 PRECEDING AND 12 FOLLOWING)) / 2, NULL) AS trend
    FROM hours {_SERIES_WINDOW}
), detrended AS (
    SELECT *, hour(hour_start) AS phase, 'additive' AS model, x - trend AS rest FROM trended
    UNION ALL SELECT *, hour(hour_start), 'multiplicative', x / trend FROM trended WHERE positive
), phases AS (
    SELECT series_id, model, phase, avg(rest) AS raw, avg(avg(rest)) OVER (PARTITION BY series_id, model) AS middle,
        if(model = 'additive', raw - middle, raw / middle) AS seasonal
    FROM detrended GROUP BY series_id, model, phase
)
SELECT series_id, model, hour_start, x AS observed, trend, seasonal,
    if(model = 'additive', rest - seasonal, rest / seasonal) AS residual
FROM detrended JOIN phases USING (series_id, model, phase)
"""

SERIES_PAIR_ASSOCIATION = """
WITH readings AS (SELECT DISTINCT series_id, ts, demand, supply, price FROM series_readings), pairs AS (
    SELECT series_id, ts, 'demand' AS first_name, 'supply' AS second_name, demand AS x, supply AS y FROM readings
    UNION ALL SELECT series_id, ts, 'demand', 'price', demand, price FROM readings
    UNION ALL SELECT series_id, ts, 'supply', 'price', supply, price FROM readings
), ranked AS (
    SELECT *, (rank() OVER (g ORDER BY x) + count(*) OVER (g ORDER BY x)) / 2 AS x_rank,
        (rank() OVER (g ORDER BY y) + count(*) OVER (g ORDER BY y)) / 2 AS y_rank
    FROM pairs WHERE x IS NOT NULL AND y IS NOT NULL WINDOW g AS (PARTITION BY series_id, first_name, second_name)
), linear AS (
    SELECT series_id, first_name, second_name, corr(x, y) AS pearson, corr(x_rank, y_rank) AS spearman
    FROM ranked GROUP BY ALL HAVING min(x) < max(x) AND min(y) < max(y)
), ordinal AS (
    SELECT series_id, first_name, second_name, sum(sign(a.x - b.x) * sign(a.y - b.y))
        / nullif(sqrt(count(*) FILTER (a.x <> b.x)) * sqrt(count(*) FILTER (a.y <> b.y)), 0) AS kendall
    FROM ranked a JOIN ranked b USING (series_id, first_name, second_name) WHERE a.ts < b.ts GROUP BY ALL
)
SELECT * FROM (
    SELECT series_id, first_name, second_name, count(x + y) AS n, covar_samp(x, y) AS covariance FROM pairs GROUP BY ALL
) LEFT JOIN linear USING (series_id, first_name, second_name)
LEFT JOIN ordinal USING (series_id, first_name, second_name)
"""


def _trend_recurrence_ctes(models: str) -> str:
    """Build the `starts` and `steps` CTEs that smooth `source.x`. `models` is a VALUES list of (model, beta, f)."""
    return f"""starts AS (
    SELECT series_id, model, beta::DOUBLE AS beta, f::DOUBLE AS f, regr_intercept(x, t) FILTER (t <= 10) AS l,
        regr_slope(x, t) FILTER (t <= 10) AS slope,
        CASE model WHEN 'simple' THEN 0 WHEN 'growth' THEN 1 + slope / l ELSE slope END AS b
    FROM source, (VALUES {models}) AS models(model, beta, f) GROUP BY series_id, model, beta, f
    HAVING count(*) >= 10 AND (model <> 'growth' OR least(l, b, min(x)) > 0)
), steps AS (
    SELECT series_id, model, beta, f, 0::BIGINT AS t, NULL::DOUBLE AS estimate, l, b FROM starts
    UNION ALL
    SELECT s.series_id, model, beta, f, p.t, if(model = 'growth', l * b, l + f * b) AS expected,
        0.3 * x + 0.7 * expected AS next_l, beta * if(model = 'growth', next_l / l, next_l - l) + (1 - beta) * f * b
    FROM steps s JOIN source p ON p.series_id = s.series_id AND p.t = s.t + 1
)"""


def _fit_and_forecast_sql(models: str) -> str:
    return f"""
WITH RECURSIVE {DEMAND_POINTS}, source AS MATERIALIZED (SELECT *, demand AS x FROM points),
{_trend_recurrence_ctes(models)}, spacing AS (
    SELECT series_id, max(t) AS t, max(ts) AS last_ts, epoch_us(min(ts) FILTER (t = 2)) - epoch_us(min(ts)) AS gap
    FROM points GROUP BY series_id
)
SELECT series_id, model, ts, 'fit' AS kind, x AS actual, estimate FROM steps JOIN source USING (series_id, t)
UNION ALL
SELECT series_id, model, last_ts + to_microseconds(h * gap), 'forecast', NULL,
    if(model = 'growth', l * b ** h, l + b * list_sum([f ** i FOR i IN range(1, h + 1)]))
FROM steps JOIN spacing USING (series_id, t), range(1, 25) AS ahead(h)
"""


SERIES_SIMPLE_SMOOTHING = (
    "SELECT * EXCLUDE model FROM (" + _fit_and_forecast_sql("('simple', 0, 1)") + ")"
)

SERIES_HOLT = _fit_and_forecast_sql(
    "('linear', 0.1, 1), ('damped', 0.1, 0.9), ('growth', 0.1, 1)"
)

SERIES_FORECAST_BACKTEST = f"""
WITH RECURSIVE {_HOURLY_CTES}, parts AS MATERIALIZED (SELECT *, n - (3 * n + 9) // 10 AS k FROM hours),
source AS MATERIALIZED (FROM parts WHERE t <= k), {_trend_recurrence_ctes("('holt', 0.1, 1), ('simple', 0, 1)")},
forecasts AS (
    SELECT p.series_id, model, x, l + (p.t - k) * b AS forecast
    FROM parts p JOIN steps s ON s.series_id = p.series_id AND s.t = k WHERE p.t > k
    UNION ALL
    SELECT p.series_id, 'seasonal', p.x, s.x
    FROM parts p JOIN source s ON s.series_id = p.series_id AND s.t = p.k - 23 + (p.t - p.k - 1) % 24 WHERE p.t > p.k
), errors AS (
    SELECT series_id, model, count(*) AS n_test, avg(abs(x - forecast)) AS mae, avg((x - forecast) ** 2) AS mse,
        sqrt(mse) AS rmse, avg(abs(x - forecast) / nullif(abs(x), 0)) AS mape,
        round(avg(200 * abs(x - forecast) / nullif(abs(x) + abs(forecast), 0)), 2) AS smape
    FROM forecasts GROUP BY series_id, model
)
SELECT *, (SELECT 1 + count(*) FROM errors o WHERE o.series_id = e.series_id AND o.rmse < e.rmse - 1e-6)::INT AS place
FROM errors e
"""

SERIES_HOLDOUT_SPLIT = f"""
WITH {DEMAND_POINTS}
SELECT series_id, ts, t - 1 AS place, if(10 * (n - t) < 3 * n, 'test', 'train') AS role FROM points
"""

SERIES_BLOCKED_FOLDS = f"""
WITH {DEMAND_POINTS}, blocks AS (
    SELECT series_id, fold, min(t) AS first_t, max(t) AS last_t
    FROM (SELECT *, (ntile(5) OVER w - 1)::INT AS fold FROM points WHERE n >= 5 {_SERIES_WINDOW}) GROUP BY ALL
)
SELECT series_id, fold, ts, t - 1 AS place,
    CASE WHEN t BETWEEN first_t AND last_t THEN 'test' WHEN t BETWEEN first_t - 3 AND last_t + 3 THEN 'gap'
        ELSE 'train' END AS role
FROM points JOIN blocks USING (series_id)
"""

SERIES_SLIDING_FOLDS = f"""
WITH {DEMAND_POINTS}, origins AS (
    SELECT *, t - 1 AS place, n // 6 AS size, n - (5 - f) * size AS origin
    FROM points, range(5) AS folds(f) WHERE size > 0 AND n - 5 * size > 2
)
SELECT series_id, f::INT AS fold, ts, place, if(place >= origin, 'test', 'train') AS role
FROM origins WHERE place BETWEEN origin AND origin + size - 1 OR place BETWEEN origin - 2 - n // 5 AND origin - 3
"""
