"""Shared SQL fragments for the DuckDB reference queries.

They favor clarity over speed, using date spines and self-joins, and share no logic with the Spark implementation.
Each CTE fragment is a comma-separated list of common table expressions.
"""

LAGS = range(1, 8)
ROLLING_WINDOWS = (14, 30, 60)
HISTORY_FEATURE_NAMES = [f"lag_{k}" for k in LAGS] + [
    f"rolling_{stat}_{w}" for w in ROLLING_WINDOWS for stat in ("mean", "std")
]
FEATURE_NAMES = [*HISTORY_FEATURE_NAMES, "year", "month", "dow", "dom", "weekend"]
FEATURE_COLUMNS = ", ".join(FEATURE_NAMES)

DEDUPLICATED_FEED = "(SELECT DISTINCT ON (line_id) * FROM sales_feed)"
EXTRACT_AND_FEED = (
    f"(SELECT * FROM shop_sales UNION ALL BY NAME SELECT * FROM {DEDUPLICATED_FEED})"
)
HORIZONS = "(VALUES (0), (1), (2)) horizons(horizon)"


def parse_date_sql(expr: str) -> str:
    """Return SQL that parses a date string, or yields null if it is invalid."""
    pattern = "[0-9]{8}|[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}"
    trimmed = f"trim({expr}, ' ')"
    return (
        f"CASE WHEN regexp_full_match({trimmed}, '{pattern}') AND NOT starts_with({trimmed}, '0000') "
        f"THEN try_strptime(regexp_replace({trimmed}, '[-/]', '', 'g'), '%Y%m%d')::DATE END"
    )


def snap_to_zero_sql(expr: str) -> str:
    """Return SQL that replaces values within 1e-9 of zero with 0."""
    return f"CASE WHEN abs({expr}) <= 1e-9 THEN 0 ELSE {expr} END"


def pearson_sql(left: str, right: str) -> str:
    """Return a SQL aggregate for the Pearson correlation over non-null pairs; null if either side is constant."""
    has_variance = f"min({left}) < max({left}) AND min({right}) < max({right})"
    return f"CASE WHEN {has_variance} THEN {snap_to_zero_sql(f'corr({left}, {right})')} END"


def rmsle_sql(forecast_col: str) -> str:
    """Return a SQL aggregate for the RMSLE of a forecast against ``sales``."""
    return snap_to_zero_sql(
        f"sqrt(avg(pow(ln(1 + {forecast_col}) - ln(1 + sales), 2)))"
    )


SCORE_AGGREGATES = f"""
    count(sales) AS n_compared,
    count(sales) FILTER (pre_sales = 0) AS n_zero_pred,
    {snap_to_zero_sql("avg(1 - abs(sales - pre_sales) / nullif(pre_sales, 0))")} AS accuracy,
    {rmsle_sql("pre_sales")} AS rmsle"""


def history_features_sql(base_table: str, panel_table: str, keys: str) -> str:
    """Return a query that adds lag and rolling features to ``base_table`` from the gap-filled ``panel_table``."""
    lag_days = "(r.calendar_date - d.calendar_date)"
    columns = [f"max(d.sales) FILTER ({lag_days} = {k}) AS lag_{k}" for k in LAGS]
    for w in ROLLING_WINDOWS:
        window = f"FILTER ({lag_days} BETWEEN {w} AND {2 * w - 1})"
        std = f"CASE WHEN min(d.sales) {window} = max(d.sales) {window} THEN 0 ELSE stddev_samp(d.sales) {window} END"
        columns.append(
            f"CASE WHEN count(*) {window} = {w} THEN avg(d.sales) {window} END AS rolling_mean_{w}"
        )
        columns.append(
            f"CASE WHEN count(*) {window} = {w} THEN {std} END AS rolling_std_{w}"
        )
    join_condition = " AND ".join(f"r.{key} = d.{key}" for key in keys.split(", "))
    return f"""
    SELECT r.*, {", ".join(columns)}
    FROM {base_table} r LEFT JOIN {panel_table} d ON {join_condition} AND {lag_days} BETWEEN 1 AND 119
    GROUP BY ALL"""


DATE_PARTS = """
    year(calendar_date)::INT AS year, month(calendar_date)::INT AS month, (isodow(calendar_date) - 1)::INT AS dow,
    day(calendar_date)::INT AS dom, isodow(calendar_date) = 7 AS weekend"""


def series_ctes(
    source: str = "shop_sales", keys: str = "material_id", prefix: str = ""
) -> str:
    """Return a source's ``kept``, ``totals``, ``series``, ``panel`` and ``features`` CTEs, named with ``prefix``."""
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys.split(", "))
    return f"""
{prefix}kept AS (
    SELECT * REPLACE ({parse_date_sql("calendar_date")} AS calendar_date, if(isfinite(quantity), quantity, 0) AS quantity)
    FROM {source} lines
    WHERE {keys_not_null} AND {parse_date_sql("lines.calendar_date")} IS NOT NULL AND (lines.quantity < 0) IS NOT TRUE
),
{prefix}totals AS (
    SELECT {keys}, calendar_date, sum(quantity) AS sales, count(*) AS n_lines FROM {prefix}kept GROUP BY ALL
),
{prefix}series AS (
    SELECT {keys}, calendar_date, coalesce(sales, 0) AS sales, n_lines IS NULL AS is_filled
    FROM ({date_spine_sql(f"{prefix}totals", keys)}) LEFT JOIN {prefix}totals USING ({keys}, calendar_date)
),
{prefix}panel AS (
    SELECT {keys}, calendar_date, sales FROM {prefix}series
    WHERE calendar_date >= (SELECT max(calendar_date) - 180 FROM {prefix}totals)
),
{prefix}warm AS (
    SELECT * FROM {prefix}panel QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY calendar_date) >= 120
),
{prefix}features AS (SELECT *, {DATE_PARTS} FROM ({history_features_sql(f"{prefix}warm", f"{prefix}panel", keys)}))"""


def date_spine_sql(totals_table: str, keys: str) -> str:
    """Return a query that generates every date from each series' first to its last date."""
    return f"""
    SELECT {keys}, unnest(generate_series(first_date, last_date, INTERVAL 1 DAY))::DATE AS calendar_date
    FROM (
        SELECT {keys}, min(calendar_date) AS first_date, max(calendar_date) AS last_date FROM {totals_table} GROUP BY ALL
    )"""


SHOP_SERIES_CTES = series_ctes()
ORIGIN = "(SELECT max(calendar_date) - 2 FROM features)"

FRAMES_CTE = f"""
frames AS (
    SELECT *, if(calendar_date < {ORIGIN}, 'train', 'score') AS frame FROM features WHERE calendar_date <= {ORIGIN}
)"""

TRAINING_SETS_CTES = f"""
train AS (SELECT * FROM features WHERE calendar_date < {ORIGIN}),
training_sets AS (
    SELECT (later.calendar_date - train.calendar_date)::INT AS horizon, train.* EXCLUDE (sales),
           later.sales AS target, ln(1 + later.sales) AS label
    FROM train JOIN train later
      ON later.material_id = train.material_id AND later.calendar_date - train.calendar_date BETWEEN 0 AND 2
)"""

CALENDAR_CTE = f"""
calendar AS (
    SELECT * REPLACE ({parse_date_sql("calendar_date")} AS calendar_date) FROM calendar_days days
    WHERE length(days.calendar_date) = 8 AND {parse_date_sql("days.calendar_date")} IS NOT NULL
)"""

CURRENT_FORECASTS_CTE = """
in_force AS (
    SELECT material_id, origin_date, horizon, origin_date + horizon AS calendar_date,
           if(quantity > 0, quantity, 0) AS pre_sales, forecast_id
    FROM planner_forecasts
    WHERE material_id IS NOT NULL AND origin_date IS NOT NULL AND horizon IN (0, 1, 2) AND isfinite(quantity)
    QUALIFY row_number() OVER (
        PARTITION BY material_id, origin_date, horizon ORDER BY issued_at DESC, forecast_id DESC
    ) = 1
)"""


def material_mode_sql(column: str) -> str:
    """Return a subquery for each material's most frequent non-null value of a column."""
    return f"""(
    SELECT material_id, {column} FROM shop_sales WHERE {column} IS NOT NULL GROUP BY material_id, {column}
    QUALIFY row_number() OVER (PARTITION BY material_id ORDER BY count(*) DESC, {column}) = 1
)"""
