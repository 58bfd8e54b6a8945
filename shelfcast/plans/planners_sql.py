"""Results of the jobs in ``planners``, as DuckDB SQL."""

from shelfcast.plans.common_sql import (
    CURRENT_FORECASTS_CTE,
    SCORE_AGGREGATES,
    SHOP_SERIES_CTES,
    rmsle_sql,
    material_mode_sql,
)

_COMPARISON_CTES = f"""{SHOP_SERIES_CTES}, {CURRENT_FORECASTS_CTE},
compared AS (SELECT * FROM in_force JOIN panel USING (material_id, calendar_date))"""

FORECASTS_VS_ACTUALS = f"""
WITH {_COMPARISON_CTES}
SELECT material_id, origin_date, horizon, calendar_date, pre_sales, sales, abs(sales - pre_sales) AS abs_error,
       1 - abs(sales - pre_sales) / nullif(pre_sales, 0) AS row_accuracy
FROM compared
"""

SCORECARD = f"""
WITH {SHOP_SERIES_CTES}, {CURRENT_FORECASTS_CTE}
SELECT origin_date, horizon, count(*) AS n_forecasts, {SCORE_AGGREGATES}
FROM in_force LEFT JOIN panel USING (material_id, calendar_date)
GROUP BY origin_date, horizon
"""

WORST_MATERIALS = f"""
WITH {_COMPARISON_CTES},
errors AS (
    SELECT material_id, count(*) AS n_compared, round(sum(abs(sales - pre_sales)), 4) AS abs_error,
           round(sum(pre_sales - sales), 4) AS net_error
    FROM compared GROUP BY material_id
)
SELECT material_id, category,
       (row_number() OVER (PARTITION BY category ORDER BY abs_error DESC, material_id))::INT AS error_rank,
       n_compared, abs_error, net_error
FROM errors LEFT JOIN {material_mode_sql("category")} USING (material_id)
QUALIFY error_rank <= 10
"""

VALUE_ADDED = f"""
WITH {_COMPARISON_CTES},
week_ago AS (SELECT material_id, calendar_date + 7 AS calendar_date, sales AS naive FROM panel)
SELECT material_id, count(*) AS n_compared,
       count(*) FILTER (abs(sales - naive) - abs(sales - pre_sales) > 1e-9) AS n_better,
       count(*) FILTER (abs(sales - pre_sales) - abs(sales - naive) > 1e-9) AS n_worse,
       {rmsle_sql("pre_sales")} AS planner_rmsle, {rmsle_sql("naive")} AS naive_rmsle
FROM compared JOIN week_ago USING (material_id, calendar_date)
GROUP BY material_id
"""

SHOP_ALLOCATIONS = f"""
WITH {SHOP_SERIES_CTES}, {CURRENT_FORECASTS_CTE},
recent AS (
    SELECT forecast_id, shop_name, sum(quantity) AS recent_sales
    FROM in_force f JOIN kept k
      ON k.material_id = f.material_id AND k.calendar_date BETWEEN origin_date - 30 AND origin_date - 1
    WHERE shop_name IS NOT NULL
    GROUP BY forecast_id, shop_name HAVING sum(quantity) > 0
),
shares AS (SELECT *, recent_sales / sum(recent_sales) OVER (PARTITION BY forecast_id) AS share FROM recent)
SELECT material_id, origin_date, horizon, shop_name, coalesce(recent_sales, 0) AS recent_sales,
       coalesce(share, 1) AS share, coalesce(share, 1) * pre_sales AS shop_forecast
FROM in_force LEFT JOIN shares USING (forecast_id)
"""
