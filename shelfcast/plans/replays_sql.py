"""DuckDB batch reference queries for the final results of the jobs in ``replays``."""

from shelfcast.plans.common_sql import (
    EXTRACT_AND_FEED,
    DEDUPLICATED_FEED,
    CURRENT_FORECASTS_CTE,
    SCORE_AGGREGATES,
    history_features_sql,
    series_ctes,
)

FEED_TOTALS = f"""
WITH {series_ctes(DEDUPLICATED_FEED)}
SELECT material_id, calendar_date, sum(quantity) AS sales, count(*) AS n_lines, max(posted_at)::DATE AS last_posted_date
FROM kept GROUP BY material_id, calendar_date
"""

LATE_LINES = f"""
WITH {series_ctes(DEDUPLICATED_FEED)},
delivered AS (
    SELECT line_id, posted_at::DATE AS posted_date, shop_name, count(*) AS copies FROM sales_feed GROUP BY ALL
),
delays AS (SELECT line_id, (posted_at::DATE - calendar_date)::INT AS delay, quantity FROM kept)
SELECT posted_date, shop_name, sum(copies)::BIGINT AS n_deliveries, count(*) AS n_lines,
       count(*) FILTER (delay IS NULL) AS n_dropped, count(*) FILTER (delay > 0) AS n_late,
       coalesce(sum(quantity) FILTER (delay > 0), 0) AS late_quantity, max(delay) AS max_delay_days
FROM delivered LEFT JOIN delays USING (line_id)
GROUP BY posted_date, shop_name
"""

NEXT_DAY_FEATURES = f"""
WITH {series_ctes(EXTRACT_AND_FEED)},
next_days AS (
    SELECT material_id, max(calendar_date) + 1 AS calendar_date FROM kept GROUP BY material_id HAVING count(line_id) > 0
)
{history_features_sql("next_days", "series", "material_id")}
"""

LIVE_ACCURACY = f"""
WITH {series_ctes(EXTRACT_AND_FEED)}, {CURRENT_FORECASTS_CTE}
SELECT calendar_date, horizon, {SCORE_AGGREGATES}
FROM in_force JOIN totals USING (material_id, calendar_date)
GROUP BY calendar_date, horizon
"""
