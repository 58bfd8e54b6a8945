"""Results of the jobs in ``forecasting``, as DuckDB SQL."""

from shelfcast.plans.common_sql import SHOP_SERIES_CTES

SMOOTHED_LEVELS = f"""
WITH RECURSIVE {SHOP_SERIES_CTES},
walk AS (
    SELECT material_id, unnest([0.05, 0.1, 0.2, 0.4, 0.8]::DOUBLE[]) AS alpha, calendar_date, 1 AS n_days,
           ln(1 + sales) AS level, 0::DOUBLE AS squared_error
    FROM (SELECT * FROM series QUALIFY calendar_date = min(calendar_date) OVER (PARTITION BY material_id))
    UNION ALL
    SELECT s.material_id, alpha, s.calendar_date, n_days + 1,
           level + alpha * (ln(1 + sales) - level), squared_error + pow(ln(1 + sales) - level, 2)
    FROM walk w JOIN series s ON s.material_id = w.material_id AND s.calendar_date = w.calendar_date + 1
),
fits AS (SELECT * FROM walk QUALIFY n_days = max(n_days) OVER (PARTITION BY material_id)),
best AS (SELECT * FROM fits QUALIFY squared_error <= min(squared_error) OVER (PARTITION BY material_id) + 1e-9)
SELECT material_id, n_days, alpha, sqrt(squared_error / nullif(n_days - 1, 0)) AS rmsle,
       calendar_date + 1 AS calendar_date, exp(level) - 1 AS pre_sales
FROM best QUALIFY alpha = min(alpha) OVER (PARTITION BY material_id)
"""
