"""DuckDB reference queries for the jobs in ``text_codes``."""

from shelfcast.plans.common_sql import FEATURE_COLUMNS, FRAMES_CTE, series_ctes

TEXT_CODE_FRAMES = f"""
WITH {series_ctes("outlet_sales", "material_code")}, {FRAMES_CTE}
SELECT material_code, calendar_date, frame, dense_rank() OVER (ORDER BY material_code) - 1 AS material_index,
       CASE WHEN frame = 'train' THEN sales END AS sales, {FEATURE_COLUMNS}
FROM frames
"""
