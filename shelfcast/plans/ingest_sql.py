"""Results of the jobs in ``ingest``, as DuckDB SQL."""

from shelfcast.plans.common_sql import SHOP_SERIES_CTES, parse_date_sql

DROPPED_LINES = f"""
WITH outcomes AS (
    SELECT shop_name, quantity,
           CASE WHEN quantity < 0 THEN 'return'
                WHEN trim(calendar_date, ' ') = '0' THEN 'zero_date'
                WHEN {parse_date_sql("calendar_date")} IS NULL THEN 'bad_date'
                WHEN material_id IS NULL THEN 'no_material'
                WHEN quantity IS NULL OR NOT isfinite(quantity) THEN 'kept_as_zero'
                ELSE 'kept' END AS outcome,
           count(*) OVER (PARTITION BY shop_name) AS shop_lines
    FROM shop_sales
)
SELECT shop_name, outcome, count(*) AS n_lines, coalesce(sum(quantity) FILTER (isfinite(quantity)), 0) AS quantity,
       count(*) / max(shop_lines) AS share
FROM outcomes GROUP BY shop_name, outcome
"""

CLEANED_LINES = (
    f"WITH {SHOP_SERIES_CTES} SELECT calendar_date, material_id, quantity FROM kept"
)

DATE_VARIANTS = f"""
SELECT lines.calendar_date AS typed_date, {parse_date_sql("lines.calendar_date")} AS calendar_date, count(*) AS n_lines
FROM shop_sales lines GROUP BY lines.calendar_date
"""
