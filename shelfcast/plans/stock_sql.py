"""DuckDB reference queries for the jobs in ``stock``."""

from shelfcast.plans.common_sql import (
    HORIZONS,
    LAGS,
    SHOP_SERIES_CTES,
    ROLLING_WINDOWS,
    series_ctes,
)

STOCK_OUT_AWARE_PANEL = f"""
WITH {SHOP_SERIES_CTES},
counts AS (
    SELECT material_id, stock_date AS calendar_date, shop_name, max(on_hand) AS on_hand FROM shop_stock
    WHERE shop_name IS NOT NULL AND isfinite(on_hand) GROUP BY ALL
),
days AS (
    SELECT material_id, calendar_date, sales AS recorded_sales, count(shop_name) AS n_shops,
           count(*) FILTER (on_hand <= 0) AS n_shops_out
    FROM panel LEFT JOIN counts USING (material_id, calendar_date) GROUP BY ALL
)
SELECT material_id, calendar_date,
       if(recorded_sales = 0 AND n_shops > 0 AND n_shops_out = n_shops, NULL, recorded_sales) AS sales,
       recorded_sales, n_shops, n_shops_out
FROM days
"""

_AGE = "(day.calendar_date - earlier.calendar_date)"
_NULL_FEATURES = [
    f"(count(earlier.sales) FILTER ({_AGE} = {lag}) = 0)::INT" for lag in LAGS
]
_NULL_FEATURES += [
    f"2 * (count(earlier.sales) FILTER ({_AGE} BETWEEN {w} AND {2 * w - 1}) < {w})::INT"
    for w in ROLLING_WINDOWS
]

# The stock-out-aware forecast output, with an ``is_scored`` flag in place of the predicted values.
STOCK_OUT_AWARE_CASES = f"""
WITH masked AS ({STOCK_OUT_AWARE_PANEL}),
judged AS (
    SELECT day.material_id, day.calendar_date, day.sales, {" + ".join(_NULL_FEATURES)} AS n_null_features
    FROM masked day LEFT JOIN masked earlier ON earlier.material_id = day.material_id AND {_AGE} BETWEEN 1 AND 119
    GROUP BY ALL
),
complete AS (SELECT material_id, calendar_date FROM judged WHERE sales IS NOT NULL AND n_null_features = 0),
periods AS (SELECT horizon, (SELECT max(calendar_date) - 2 FROM complete) AS origin FROM {HORIZONS})
SELECT horizon, judged.material_id, origin + horizon AS calendar_date,
       (SELECT count(*) FROM complete day JOIN complete earlier USING (material_id)
        WHERE {_AGE} = horizon AND day.calendar_date < origin) AS n_train,
       n_null_features, judged.sales IS NOT NULL AND n_null_features = 0 AS is_scored, actual.sales
FROM periods JOIN judged ON judged.calendar_date = origin
LEFT JOIN masked actual ON actual.material_id = judged.material_id AND actual.calendar_date = origin + horizon
"""

LOST_SALES = f"""
WITH {series_ctes(keys="shop_name, material_id")},
counts AS (
    SELECT material_id, shop_name, stock_date AS calendar_date, max(on_hand) > 0 AS is_stocked FROM shop_stock
    WHERE material_id IS NOT NULL AND shop_name IS NOT NULL AND stock_date IS NOT NULL AND isfinite(on_hand)
    GROUP BY ALL
),
days AS (
    SELECT counts.*, coalesce(sales, 0) AS sales
    FROM counts LEFT JOIN totals USING (material_id, shop_name, calendar_date)
),
empty_days AS (
    SELECT day.material_id, day.shop_name, day.calendar_date, avg(earlier.sales) - any_value(day.sales) AS shortfall
    FROM days day LEFT JOIN days earlier
      ON earlier.material_id = day.material_id AND earlier.shop_name = day.shop_name
     AND earlier.is_stocked AND {_AGE} BETWEEN 1 AND 30
    WHERE NOT day.is_stocked GROUP BY ALL
)
SELECT material_id, shop_name, count(*) AS n_empty_days, count(shortfall) AS n_estimated_days,
       sum(if(shortfall < 1e-9, 0, shortfall)) AS lost_sales
FROM empty_days GROUP BY ALL
"""
