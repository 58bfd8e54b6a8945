"""DuckDB reference queries for the jobs in ``diagnostics``."""

from shelfcast.plans.common_sql import (
    EXTRACT_AND_FEED,
    FEATURE_NAMES,
    HISTORY_FEATURE_NAMES,
    ORIGIN,
    SHOP_SERIES_CTES,
    TRAINING_SETS_CTES,
    pearson_sql,
    series_ctes,
)


def _moments_sql(prefix: str) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{name}' AS feature, count(*) AS n_{prefix}, avg({name}) AS {prefix}_mean,
                   CASE WHEN min({name}) = max({name}) THEN 0 ELSE stddev_pop({name}) END AS {prefix}_std
            FROM {prefix}_rows"""
        for name in HISTORY_FEATURE_NAMES
    )


LABEL_CORRELATIONS = f"WITH {SHOP_SERIES_CTES}, {TRAINING_SETS_CTES}" + " UNION ALL ".join(
    f"""
    SELECT horizon, '{name}' AS feature, count(*) AS n_rows, {pearson_sql(f"{name}::DOUBLE", "label")} AS correlation
    FROM training_sets GROUP BY horizon""" for name in ["material_id", *FEATURE_NAMES]
)

FEATURE_DRIFT = f"""
WITH {SHOP_SERIES_CTES}, {series_ctes(EXTRACT_AND_FEED, prefix="new_")},
old_rows AS (SELECT * FROM features WHERE calendar_date < {ORIGIN}),
new_rows AS (SELECT * FROM new_features WHERE calendar_date = (SELECT max(calendar_date) - 2 FROM new_features))
SELECT *, (new_mean - old_mean) / nullif(old_std, 0) AS drift
FROM ({_moments_sql("old")}) JOIN ({_moments_sql("new")}) USING (feature)
"""

AUTOCORRELATIONS = f"""
WITH {SHOP_SERIES_CTES},
shifted AS (SELECT *, unnest([1, 2, 3, 4, 5, 6, 7, 14, 30, 60]) AS lag_days FROM panel),
pairs AS (
    SELECT a.material_id, lag_days, b.sales AS earlier, CASE WHEN b.sales IS NOT NULL THEN a.sales END AS later
    FROM shifted a LEFT JOIN panel b ON b.material_id = a.material_id AND b.calendar_date = a.calendar_date - lag_days
)
SELECT material_id, lag_days, count(earlier)::INT AS n_pairs, {pearson_sql("earlier", "later")} AS correlation
FROM pairs GROUP BY material_id, lag_days
"""

POINT_IN_TIME_LAGS = f"""
WITH {series_ctes(EXTRACT_AND_FEED)},
week_lines AS (
    SELECT run_date, material_id, quantity, calendar_date = run_date - 1 AS is_last_day,
           posted_at IS NULL OR posted_at < run_date::TIMESTAMP AS is_known
    FROM (SELECT DISTINCT posted_at::DATE + 1 AS run_date FROM sales_feed)
    JOIN kept ON calendar_date BETWEEN run_date - 7 AND run_date - 1
)
SELECT run_date, material_id,
       coalesce(sum(quantity) FILTER (is_last_day AND is_known), 0) AS known_lag_1,
       coalesce(sum(quantity) FILTER (is_last_day), 0) AS final_lag_1,
       coalesce(sum(quantity) FILTER (is_known), 0) AS known_week,
       sum(quantity) AS final_week, count(*) FILTER (NOT is_known) AS n_unknown_lines
FROM week_lines GROUP BY run_date, material_id
"""
