"""Results of the jobs in ``incremental``, as DuckDB SQL that rebuilds them from scratch."""

from shelfcast.plans.common_sql import (
    EXTRACT_AND_FEED,
    CURRENT_FORECASTS_CTE,
    SHOP_SERIES_CTES,
    series_ctes,
)

CURRENT_FORECASTS = f"WITH {CURRENT_FORECASTS_CTE} SELECT * FROM in_force"

MERGED_TOTALS = f"""
WITH {series_ctes(EXTRACT_AND_FEED)}
SELECT material_id, calendar_date, sum(quantity) AS sales, count(*) AS n_lines,
       sum(quantity) FILTER (line_id IS NULL) AS previous_sales,
       CASE count(line_id) WHEN count(*) THEN 'inserted' WHEN 0 THEN 'unchanged' ELSE 'updated' END AS status
FROM kept GROUP BY material_id, calendar_date
"""

REFRESHED_FEATURES = f"""
WITH {SHOP_SERIES_CTES}, {series_ctes(EXTRACT_AND_FEED, prefix="new_")}
SELECT new_features.*, warm.sales IS NULL AS is_new FROM new_features LEFT JOIN warm USING (material_id, calendar_date)
"""
