"""Results of the jobs in ``encoding``, as DuckDB SQL."""

from shelfcast.plans.common_sql import (
    FEATURE_NAMES,
    DEDUPLICATED_FEED,
    FRAMES_CTE,
    SHOP_SERIES_CTES,
    snap_to_zero_sql,
)

_TEXT_COLUMNS = ("material_name", "business", "category", "shop_name", "sfs_name")

_SPLIT_LINES_CTE = """
framed AS (
    SELECT *, if(calendar_date < (SELECT max(calendar_date) - 2 FROM kept), 'train', 'score') AS frame
    FROM kept WHERE calendar_date <= (SELECT max(calendar_date) - 2 FROM kept)
)"""


def _mode_sql(column: str) -> str:
    grouped_sql = (
        f"SELECT {column} FROM shop_sales WHERE {column} IS NOT NULL GROUP BY {column}"
    )
    return f"({grouped_sql} ORDER BY count(*) DESC, {column} LIMIT 1)"


def _z_score_sql(column: str) -> str:
    z_score = f"({column} - avg({column}) OVER ()) / stddev_pop({column}) OVER ()"
    return f"CASE WHEN min({column}) OVER () = max({column}) OVER () THEN 0 ELSE {snap_to_zero_sql(z_score)} END"


_FILL_VALUES = {name: _mode_sql(name) for name in _TEXT_COLUMNS}
_FILL_VALUES["quantity"] = (
    "(SELECT avg(quantity) FROM shop_sales WHERE isfinite(quantity))"
)

IMPUTED_LINES = f"""
SELECT calendar_date, material_id,
       {", ".join(f"coalesce(lines.{name}, {fill}) AS {name}" for name, fill in _FILL_VALUES.items())},
       {" + ".join(f"(lines.{name} IS NULL AND {fill} IS NOT NULL)::INT" for name, fill in _FILL_VALUES.items())} AS n_imputed
FROM (SELECT * REPLACE (if(isnan(quantity), NULL, quantity) AS quantity) FROM shop_sales) lines
"""

LABEL_VOCABULARY = f"""
WITH {SHOP_SERIES_CTES}, {_SPLIT_LINES_CTE}
SELECT column_name, text_value, row_number() OVER (PARTITION BY column_name ORDER BY text_value) - 1 AS code,
       count(*) FILTER (frame = 'train') AS n_train, count(*) FILTER (frame = 'score') AS n_score
FROM framed UNPIVOT (text_value FOR column_name IN ({", ".join(_TEXT_COLUMNS)}))
GROUP BY column_name, text_value
"""

ONE_HOT_LINES = f"""
WITH {SHOP_SERIES_CTES}, {_SPLIT_LINES_CTE},
indicators AS (
    SELECT *, (row_number() OVER (ORDER BY place, text_value) - 1)::INT AS code
    FROM (
        SELECT DISTINCT unnest([1, 2, 3]) AS place, unnest([business, category, sfs_name]) AS text_value
        FROM framed WHERE frame = 'train'
    )
    WHERE text_value IS NOT NULL
)
SELECT frame, material_id, calendar_date, quantity, (SELECT count(*) FROM indicators)::INT AS n_indicators,
       list_sort(list_distinct([b.code, c.code, s.code])) AS hot_indices
FROM framed
LEFT JOIN indicators b ON b.place = 1 AND b.text_value = business
LEFT JOIN indicators c ON c.place = 2 AND c.text_value = category
LEFT JOIN indicators s ON s.place = 3 AND s.text_value = sfs_name
"""

SCALED_FEATURES = f"""
WITH {SHOP_SERIES_CTES}, {FRAMES_CTE}
SELECT material_id, calendar_date, frame, {_z_score_sql("material_id")} AS material_z,
       {", ".join(f"{_z_score_sql(f'frames.{name}')} AS {name}" for name in FEATURE_NAMES if name != "weekend")}, weekend
FROM frames
"""

_PIPELINE_TEXT_COLUMNS = _TEXT_COLUMNS[1:]
_PIPELINE_FILL_VALUES = {
    name: _FILL_VALUES[name] for name in (*_PIPELINE_TEXT_COLUMNS, "quantity")
}


def _impute_sql(source: str) -> str:
    return f"""
    SELECT * REPLACE ({", ".join(f"coalesce(raw.{name}, {fill}) AS {name}" for name, fill in _PIPELINE_FILL_VALUES.items())}),
           {" + ".join(f"(raw.{name} IS NULL AND {fill} IS NOT NULL)::INT" for name, fill in _PIPELINE_FILL_VALUES.items())}
           AS n_imputed
    FROM (SELECT * REPLACE (if(isfinite(quantity), quantity, NULL) AS quantity) FROM {source}) raw"""


def _indicator_index_sql(place: int, column: str) -> str:
    return (
        f"(SELECT code FROM indicators WHERE place = {place} AND text_value = {column})"
    )


PREPARED_FEED_LINES = f"""
WITH history AS ({_impute_sql("shop_sales")}), feed AS ({_impute_sql(DEDUPLICATED_FEED)}),
moments AS (
    SELECT avg(quantity) AS mean, stddev_pop(quantity) AS deviation, min(quantity) = max(quantity) AS is_constant
    FROM history
),
indicators AS (
    SELECT *, (row_number() OVER (ORDER BY place, text_value) - 1)::INT AS code
    FROM (SELECT DISTINCT unnest(range(4)) AS place, unnest([{", ".join(_PIPELINE_TEXT_COLUMNS)}]) AS text_value FROM history)
    WHERE text_value IS NOT NULL
)
SELECT line_id, {", ".join(_PIPELINE_FILL_VALUES)},
       if(is_constant, 0, {snap_to_zero_sql("(quantity - mean) / deviation")}) AS quantity_z,
       n_imputed, (SELECT count(*) FROM indicators)::INT AS n_indicators,
       list_sort(list_distinct([{", ".join(map(_indicator_index_sql, range(4), _PIPELINE_TEXT_COLUMNS))}])) AS hot_indices
FROM feed, moments
"""
