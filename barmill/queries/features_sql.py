"""DuckDB SQL reference implementations of :mod:`barmill.queries.features` over the input tables."""

from barmill.operators.features import FEATURE_NAMES
from barmill.queries.archive_sql import ARCHIVE, BAR_HISTORY_UPSERT, FINITE_MEASURES
from barmill.queries.features import AUDIT_MOMENTS, LAST_FULL_BUILD
from barmill.queries.ingest_sql import BAR, SERIES
from barmill.schemas import BAR_COLUMNS, MEASURES, SERIES_COLUMNS

FEATURE_LIST = ", ".join(FEATURE_NAMES)
HAS_FEATURES = " AND ".join(f"{name} IS NOT NULL" for name in FEATURE_NAMES)
NEWEST_FIRST = ", ".join(f"{name} DESC NULLS FIRST" for name in SERIES_COLUMNS)

_SERIES_WINDOW = f"WINDOW series AS (PARTITION BY ticker ORDER BY {SERIES})"


def _rolling_sql(agg_func: str, column: str, length: int) -> str:
    frame = f"OVER (series ROWS {length - 1} PRECEDING)"
    return f"CASE WHEN count({column}) {frame} = {length} THEN {agg_func}({column}) {frame} END"


def _intermediate_features_sql(bars: str, price: str = "filled_close") -> str:
    """Build SQL for the features, label and intermediate columns of distinct bars with a non-null date."""
    return f"""
WITH distinct_bars AS (
    SELECT DISTINCT ticker, date, {FINITE_MEASURES} FROM {bars} WHERE date IS NOT NULL
), levels AS (
    SELECT *, row_number() OVER series AS row_no,
           last_value(close IGNORE NULLS) OVER (series ROWS UNBOUNDED PRECEDING) AS filled_close,
           close - lag(close) OVER series AS close_diff,
           greatest(close_diff, 0) AS gain, greatest(0 - close_diff, 0) AS loss,
           {_rolling_sql("avg", "close", 5)} AS sma_5,
           {_rolling_sql("avg", "close", 21)} AS sma_21,
           {_rolling_sql("avg", "close", 50)} AS sma_50,
           {_rolling_sql("avg", "volume", 21)} AS volume_sma_21
    FROM distinct_bars {_SERIES_WINDOW}
), changes AS (
    SELECT *, {price} / nullif(lag({price}, 1) OVER series, 0) - 1 AS return_1d,
           {price} / nullif(lag({price}, 5) OVER series, 0) - 1 AS return_5d,
           {price} / nullif(lag({price}, 21) OVER series, 0) - 1 AS return_21d,
           lead({price}, 5) OVER series / nullif({price}, 0) - 1 AS target,
           {_rolling_sql("avg", "gain", 14)} AS avg_gain,
           {_rolling_sql("avg", "loss", 14)} AS avg_loss
    FROM levels {_SERIES_WINDOW}
)
SELECT *, {_rolling_sql("stddev_samp", "return_1d", 5)} AS volatility_5d,
       {_rolling_sql("stddev_samp", "return_1d", 21)} AS volatility_21d,
       (close - sma_5) / nullif(sma_5, 0) AS distance_sma5,
       (close - sma_21) / nullif(sma_21, 0) AS distance_sma21,
       100 * avg_gain / nullif(avg_gain + avg_loss, 0) AS rsi,
       volume / nullif(volume_sma_21, 0) AS volume_ratio,
       (high - low) / nullif(close, 0) AS hl_ratio,
       row_no - max(row_no) FILTER (close IS NOT NULL) OVER series AS bars_stale
FROM changes {_SERIES_WINDOW}
"""


def build_features_sql(bars: str) -> str:
    """Build SQL for the feature table of ``bars``, a table name or parenthesized subquery."""
    return f"SELECT {BAR}, {FEATURE_LIST}, target FROM ({_intermediate_features_sql(bars)})"


def build_latest_features_sql(bars: str) -> str:
    """Build SQL for each ticker's latest row of :func:`build_features_sql`, excluding the label."""
    return f"""
SELECT * EXCLUDE (target) FROM ({build_features_sql(bars)})
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY {NEWEST_FIRST}) = 1
"""


FEATURE_TABLE = build_features_sql("daily_bars")

FORWARD_FILL_CLOSE = f"SELECT {BAR}, filled_close, bars_stale FROM ({_intermediate_features_sql('daily_bars')})"

RSI_COMPONENTS = f"""
SELECT {BAR}, close_diff, gain, loss, avg_gain, avg_loss, rsi FROM ({_intermediate_features_sql("daily_bars")})
"""

RETURNS_WITHOUT_FILL = f"""
SELECT {BAR}, return_1d, return_5d, return_21d, volatility_5d, volatility_21d, target
FROM ({_intermediate_features_sql("daily_bars", price="close")})
"""

LATEST_FEATURE_SNAPSHOT = f"""
SELECT *, {HAS_FEATURES} AS scorable FROM ({build_latest_features_sql("daily_bars")})
"""

FEATURES_AS_KNOWN_AT = "UNION ALL".join(f"""
SELECT TIMESTAMPTZ '{as_of}' AS as_of, ticker, date, close, {FEATURE_LIST}
FROM ({build_latest_features_sql(f"(FROM daily_bars WHERE landed_at < TIMESTAMPTZ '{as_of}')")})
""" for as_of in AUDIT_MOMENTS)

MERGED_HISTORY_FEATURES = f"""
SELECT ticker, date::DATE AS trade_date, * EXCLUDE (ticker)
FROM ({build_features_sql(f"({BAR_HISTORY_UPSERT})")})
"""

INCREMENTAL_FEATURE_REFRESH = f"""
SELECT f.*, first_landed_at >= TIMESTAMPTZ '{LAST_FULL_BUILD}' AS is_new
FROM ({FEATURE_TABLE}) f
JOIN (SELECT {BAR}, min(landed_at) AS first_landed_at FROM {ARCHIVE} GROUP BY ALL) a
  ON {" AND ".join(f"f.{name} IS NOT DISTINCT FROM a.{name}" for name in BAR_COLUMNS)}
"""

COLUMN_RANGES = f"""
SELECT column_name, count(value) AS n_values, count(*) - count(value) AS n_missing,
       min(value) AS min_value, max(value) AS max_value
FROM ({FEATURE_TABLE})
UNPIVOT INCLUDE NULLS (value FOR column_name IN ({", ".join(MEASURES)}, {FEATURE_LIST}, target))
GROUP BY column_name
"""
