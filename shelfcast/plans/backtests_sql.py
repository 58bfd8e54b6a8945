"""DuckDB reference queries for the jobs in ``backtests``."""

from shelfcast.plans.common_sql import HORIZONS, SCORE_AGGREGATES, SHOP_SERIES_CTES

MEAN_BASELINE = f"""
WITH {SHOP_SERIES_CTES},
cases AS (
    SELECT run, horizon, (SELECT max(calendar_date) FROM features) - back AS origin
    FROM (VALUES ('forecast', 2), ('holdout', 5)) runs(run, back), {HORIZONS}
),
labels AS (
    SELECT run, horizon, material_id, ln(1 + sales) AS label
    FROM cases JOIN features ON calendar_date < origin
    QUALIFY row_number() OVER (PARTITION BY run, horizon, material_id ORDER BY calendar_date) > horizon
),
own AS (SELECT run, horizon, material_id, avg(label) AS score, count(*) AS n_labels FROM labels GROUP BY ALL),
pooled AS (SELECT run, horizon, avg(label) AS score FROM labels GROUP BY ALL)
SELECT c.run, c.horizon, f.material_id, later.calendar_date,
       exp(coalesce(own.score, pooled.score, 0)) - 1 AS prediction, later.sales, coalesce(n_labels, 0) AS n_labels
FROM cases c
JOIN features f ON f.calendar_date = origin
JOIN features later ON later.material_id = f.material_id AND later.calendar_date = origin + c.horizon
LEFT JOIN own ON own.run = c.run AND own.horizon = c.horizon AND own.material_id = f.material_id
LEFT JOIN pooled ON pooled.run = c.run AND pooled.horizon = c.horizon
"""

NAIVE_SCORES = f"""
WITH {SHOP_SERIES_CTES},
cases AS (
    SELECT f.calendar_date AS origin_date, (later.calendar_date - f.calendar_date)::INT AS horizon, later.sales,
           f.lag_1 AS last_day, later.lag_7 AS last_week,
           (f.lag_1 + f.lag_2 + f.lag_3 + f.lag_4 + f.lag_5 + f.lag_6 + f.lag_7) / 7 AS week_mean
    FROM features f JOIN features later
      ON later.material_id = f.material_id AND later.calendar_date - f.calendar_date BETWEEN 0 AND 2
)
SELECT method, origin_date, horizon, {SCORE_AGGREGATES}
FROM cases UNPIVOT (pre_sales FOR method IN (last_day, last_week, week_mean))
GROUP BY method, origin_date, horizon
"""
