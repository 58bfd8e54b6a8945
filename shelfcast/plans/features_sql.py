"""Results of the jobs in ``features``, as DuckDB SQL."""

from shelfcast.plans.common_sql import (
    CALENDAR_CTE,
    DATE_PARTS,
    FEATURE_COLUMNS,
    FEATURE_NAMES,
    FRAMES_CTE,
    ORIGIN,
    SHOP_SERIES_CTES,
    TRAINING_SETS_CTES,
    history_features_sql,
    series_ctes,
)

FEATURE_TABLE = f"WITH {SHOP_SERIES_CTES} SELECT * FROM features"

SHOP_MATERIAL_FEATURES = (
    f"WITH {series_ctes(keys='shop_name, material_id')} SELECT * FROM features"
)

FEATURE_HISTORY = f"""
WITH {SHOP_SERIES_CTES}
SELECT * EXCLUDE (is_filled), {DATE_PARTS},
       row_number() OVER (PARTITION BY material_id ORDER BY calendar_date) >= 120 AS is_complete
FROM ({history_features_sql("series", "series", "material_id")})
"""

HOLIDAY_FEATURES = f"""
WITH {SHOP_SERIES_CTES}, {CALENDAR_CTE},
holidays AS (SELECT calendar_date AS holiday FROM calendar WHERE holiday_name IS NOT NULL),
ordinary AS (SELECT * FROM panel WHERE calendar_date NOT IN (SELECT holiday FROM holidays))
SELECT p.material_id, p.calendar_date,
       isodow(p.calendar_date) = 6 AS is_saturday, isodow(p.calendar_date) = 7 AS is_sunday,
       isodow(p.calendar_date) >= 6 AS is_weekend, c.is_workday, c.holiday_name,
       (p.calendar_date - (SELECT max(holiday) FROM holidays WHERE holiday <= p.calendar_date))::INT
           AS days_since_holiday,
       ((SELECT min(holiday) FROM holidays WHERE holiday >= p.calendar_date) - p.calendar_date)::INT
           AS days_to_holiday,
       o.sales AS last_ordinary_sales
FROM panel p
LEFT JOIN calendar c ON c.calendar_date = p.calendar_date
ASOF LEFT JOIN ordinary o ON o.material_id = p.material_id AND o.calendar_date < p.calendar_date
"""

TRAIN_AND_SCORE_FRAMES = f"""
WITH {SHOP_SERIES_CTES},
dated AS (SELECT material_id, calendar_date, {ORIGIN} AS origin_date, sales, {FEATURE_COLUMNS} FROM features)
SELECT 'train' AS frame, * FROM dated WHERE calendar_date < origin_date
UNION ALL SELECT 'score', * REPLACE (NULL AS sales) FROM dated WHERE calendar_date = origin_date
UNION ALL SELECT 'actual', * FROM dated WHERE calendar_date >= origin_date
"""

HORIZON_TRAINING_SETS = f"""
WITH {SHOP_SERIES_CTES}, {TRAINING_SETS_CTES}
SELECT horizon, material_id, calendar_date, target, label, {FEATURE_COLUMNS} FROM training_sets
"""

TIME_VALIDATION_SPLIT = f"""
WITH {SHOP_SERIES_CTES}, {TRAINING_SETS_CTES}
SELECT horizon, material_id, calendar_date, label, max(calendar_date) OVER (PARTITION BY horizon) AS end_date,
       if(calendar_date >= end_date - 2, 'valid', 'fit') AS split_name
FROM training_sets
"""

FEATURE_VECTORS = f"""
WITH {SHOP_SERIES_CTES}, {FRAMES_CTE}
SELECT material_id, calendar_date, frame,
       [{", ".join(f"{name}::DOUBLE" for name in ["material_id", *FEATURE_NAMES])}] AS features,
       CASE WHEN frame = 'train' THEN ln(1 + sales) END AS label
FROM frames
"""
