"""DuckDB reference queries for the jobs in ``series``."""

from shelfcast.plans.common_sql import (
    CALENDAR_CTE,
    ORIGIN,
    SHOP_SERIES_CTES,
    date_spine_sql,
    series_ctes,
    material_mode_sql,
)

DAILY_TOTALS = f"WITH {SHOP_SERIES_CTES} SELECT * FROM totals"

DAILY_PANEL = f"WITH {SHOP_SERIES_CTES} SELECT * FROM panel"

FULL_HISTORY = f"WITH {SHOP_SERIES_CTES} SELECT * FROM series"

SERIES_PER_MATERIAL = f"""
WITH {SHOP_SERIES_CTES}
SELECT material_id, min(calendar_date) AS first_date, max(calendar_date) AS last_date, count(*)::INT AS n_days,
       sum(sales) AS total_sales, list(sales ORDER BY calendar_date) AS daily_sales
FROM series GROUP BY material_id
"""

SERIES_GAPS = f"""
WITH {SHOP_SERIES_CTES}
SELECT a.material_id, a.calendar_date + 1 AS gap_start, b.calendar_date - 1 AS gap_end,
       (b.calendar_date - a.calendar_date - 1)::INT AS n_days, a.sales AS sales_before, b.sales AS sales_after
FROM totals a ASOF JOIN totals b ON a.material_id = b.material_id AND a.calendar_date < b.calendar_date
WHERE b.calendar_date - a.calendar_date >= 2
"""

MATERIAL_FREQUENCY = f"""
WITH {SHOP_SERIES_CTES}
SELECT material_id, count(*) AS n_days, rank() OVER (ORDER BY count(*) DESC) AS frequency_rank
FROM totals GROUP BY material_id
"""

MATERIAL_DIRECTORY = f"""
SELECT material_id, material_name, business, category, n_lines, n_categories, n_shops
FROM (
    SELECT material_id, count(*) AS n_lines, count(DISTINCT category) AS n_categories,
           count(DISTINCT shop_name) AS n_shops
    FROM shop_sales WHERE material_id IS NOT NULL GROUP BY material_id
)
LEFT JOIN {material_mode_sql("material_name")} USING (material_id)
LEFT JOIN {material_mode_sql("business")} USING (material_id)
LEFT JOIN {material_mode_sql("category")} USING (material_id)
"""

FORECAST_COVERAGE = f"""
WITH {SHOP_SERIES_CTES},
facts AS (
    SELECT material_id,
           (SELECT min(calendar_date) FROM totals t WHERE t.material_id = m.material_id) AS first_date,
           (SELECT max(calendar_date) FROM totals t WHERE t.material_id = m.material_id) AS last_date,
           (SELECT count(*) FROM panel p WHERE p.material_id = m.material_id)::INT AS panel_days,
           (SELECT count(*) FROM features f WHERE f.material_id = m.material_id)::INT AS feature_days
    FROM (SELECT DISTINCT material_id FROM shop_sales WHERE material_id IS NOT NULL) m
)
SELECT *, CASE WHEN first_date IS NULL THEN 'no_kept_lines'
               WHEN panel_days = 0 THEN 'outside_lookback'
               WHEN last_date < {ORIGIN} THEN 'ended'
               WHEN material_id NOT IN (SELECT material_id FROM features WHERE calendar_date = {ORIGIN})
                   THEN 'too_short'
               ELSE 'forecast' END AS status
FROM facts
"""

RUN_TIMELINE = f"""
WITH {SHOP_SERIES_CTES}
SELECT calendar_date, count(*) AS n_series, count(lag_1) AS n_feature_rows, sum(panel.sales) AS sales,
       CASE WHEN count(lag_1) = 0 THEN 'warm_up'
            WHEN calendar_date >= {ORIGIN} THEN 'forecast'
            WHEN calendar_date >= {ORIGIN} - 3 THEN 'holdout'
            ELSE 'training' END AS period
FROM panel LEFT JOIN features USING (material_id, calendar_date)
GROUP BY calendar_date
"""

PANEL_BY_DATE = f"""
WITH {SHOP_SERIES_CTES}
SELECT *, strftime(calendar_date, '%Y-%m-%d 00:00:00') || material_id AS row_key,
       row_number() OVER (ORDER BY calendar_date, material_id) - 1 AS row_index
FROM panel
"""

STACKED_PANELS = f"""
WITH {SHOP_SERIES_CTES}, {series_ctes("outlet_sales", "material_code", "outlet_")},
stacked AS (
    SELECT 'shop' AS source, material_id::VARCHAR AS material, calendar_date, sales FROM series
    UNION ALL
    SELECT 'outlet', material_code, calendar_date, sales FROM outlet_series
)
SELECT * FROM stacked WHERE calendar_date >= (SELECT max(calendar_date) - 180 FROM stacked)
"""

PRODUCT_GROUP_SERIES = f"""
WITH {SHOP_SERIES_CTES},
group_totals AS (
    SELECT grain, business, category, calendar_date, sum(quantity) AS sales,
           count(DISTINCT material_id) AS n_materials
    FROM (
        SELECT 'category' AS grain, business, category, calendar_date, material_id, quantity FROM kept
        UNION ALL SELECT 'business', business, NULL, calendar_date, material_id, quantity FROM kept
        UNION ALL SELECT 'total', NULL, NULL, calendar_date, material_id, quantity FROM kept
    )
    GROUP BY ALL
)
SELECT d.*, coalesce(t.sales, 0) AS sales, coalesce(t.n_materials, 0) AS n_materials
FROM ({date_spine_sql("group_totals", "grain, business, category")}) d
LEFT JOIN group_totals t
  ON t.grain = d.grain AND t.calendar_date = d.calendar_date
 AND t.business IS NOT DISTINCT FROM d.business AND t.category IS NOT DISTINCT FROM d.category
WHERE d.calendar_date >= (SELECT max(calendar_date) - 180 FROM kept)
"""

FISCAL_WEEKS = f"""
WITH {SHOP_SERIES_CTES}, {CALENDAR_CTE}
SELECT material_id, fiscal_year, fiscal_week, min(calendar_date) AS first_date, count(*)::INT AS n_days,
       (count(*) FILTER (is_workday))::INT AS n_workdays, (count(*) FILTER (sales > 0))::INT AS n_selling_days,
       sum(sales) AS sales
FROM panel LEFT JOIN calendar USING (calendar_date)
GROUP BY material_id, fiscal_year, fiscal_week
"""
