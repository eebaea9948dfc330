"""DuckDB SQL reference implementations of :mod:`barmill.queries.archive` over the input tables."""

from barmill.queries.archive import INDEX_FUND
from barmill.queries.ingest_sql import BAR, FETCHED_BARS, LISTED, PANEL_LOAD, SERIES
from barmill.schemas import MEASURES

FINITE_MEASURES = ", ".join(
    f"CASE WHEN isfinite({m}) THEN {m} END AS {m}" for m in MEASURES
)
ARCHIVE = f"(SELECT * REPLACE ({FINITE_MEASURES}) FROM daily_bars)"

_MEASURES = ", ".join(MEASURES)

TICKER_HISTORY = f"SELECT * FROM {ARCHIVE} WHERE ticker = '{INDEX_FUND}' ORDER BY date"

LATEST_DAYS_EXTRACT = f"""
SELECT DISTINCT {BAR}, (dense_rank() OVER (ORDER BY date::DATE DESC) - 1)::INT AS days_back
FROM {ARCHIVE} WHERE date IS NOT NULL QUALIFY days_back < 60
"""

ROWS_PER_TICKER = """
SELECT ticker, count(*) AS n_rows, count(DISTINCT date::DATE) AS n_days,
       min(date) AS first_date, max(date) AS last_date
FROM daily_bars GROUP BY ticker
"""

DEDUP_ROWS = f"SELECT DISTINCT {BAR} FROM {ARCHIVE}"

DROP_EMPTY_BARS = f"""
SELECT {BAR}, count(*) AS n_copies FROM {ARCHIVE}
WHERE coalesce({_MEASURES}) IS NOT NULL GROUP BY ALL
"""

TICKER_CSV_ROUND_TRIP = f"""
SELECT ticker, date_trunc('second', date) AS date, {_MEASURES} FROM {ARCHIVE}
"""

BAR_QUALITY_QUARANTINE = f"""
SELECT *, CASE
    WHEN date IS NULL THEN 'no_date'
    WHEN list_count([{_MEASURES}]) = 0 THEN 'empty'
    WHEN list_count([{_MEASURES}]) < 5 THEN 'partial'
    WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'bad_price'
    WHEN volume < 0 THEN 'bad_volume'
    WHEN open NOT BETWEEN low AND high OR close NOT BETWEEN low AND high THEN 'bad_range'
    END AS reason
FROM {ARCHIVE} WHERE reason IS NOT NULL
"""

CONFLICTING_BARS = f"""
SELECT ticker, date, count(DISTINCT ({_MEASURES})) AS n_versions, count(*) AS n_rows,
       min(close) AS min_close, max(close) AS max_close, max(landed_at) AS last_landed_at
FROM {ARCHIVE} WHERE date IS NOT NULL GROUP BY ticker, date HAVING n_versions > 1
"""

LAST_LANDED_BARS = f"""
SELECT ticker, date::DATE AS trade_date, {SERIES}, landed_at,
       count(DISTINCT ({SERIES})) OVER one_day AS n_versions, count(*) OVER one_day AS n_received
FROM {ARCHIVE} WHERE date IS NOT NULL
WINDOW one_day AS (PARTITION BY ticker, date::DATE)
QUALIFY row_number() OVER (one_day ORDER BY landed_at DESC, date DESC,
                           {", ".join(f"{name} DESC NULLS LAST" for name in MEASURES)}) = 1
"""

CURRENT_DAILY_BARS = f"SELECT * EXCLUDE (n_received) FROM ({LAST_LANDED_BARS})"

PRICE_JUMPS = f"""
SELECT *, close / previous_close AS ratio FROM (
    SELECT ticker, trade_date, lag(trade_date) OVER by_day AS previous_day,
           lag(close) OVER by_day AS previous_close, close
    FROM ({CURRENT_DAILY_BARS}) WHERE close > 0
    WINDOW by_day AS (PARTITION BY ticker ORDER BY trade_date))
WHERE close >= 2 * previous_close OR 2 * close <= previous_close
"""

SPLIT_ADJUSTED_BARS = f"""
WITH daily AS ({CURRENT_DAILY_BARS}), notices AS (
    SELECT ticker, effective_date, last(split_ratio ORDER BY announced_at, action_id) AS ratio
    FROM corporate_actions WHERE isfinite(split_ratio) AND split_ratio > 0 GROUP BY ALL
), moves AS (
    SELECT ticker, trade_date, lag(trade_date) OVER by_day AS earlier_day,
           ln(close / lag(close) OVER by_day) AS move
    FROM daily WHERE close > 0 WINDOW by_day AS (PARTITION BY ticker ORDER BY trade_date)
), steps AS (
    SELECT ticker, trade_date, product(ratio) AS step FROM moves JOIN notices USING (ticker)
    WHERE effective_date > earlier_day AND effective_date <= trade_date
    GROUP BY ticker, trade_date, move
    HAVING abs(move + ln(step)) <= greatest(ln(1.25), abs(move) / 2)
)
SELECT ticker, trade_date, coalesce(step, 1) AS split_ratio,
       1 / coalesce(product(step) OVER (PARTITION BY ticker ORDER BY trade_date
                    ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1) AS adjustment,
       open * adjustment AS adjusted_open, high * adjustment AS adjusted_high,
       low * adjustment AS adjusted_low, close * adjustment AS adjusted_close,
       volume / adjustment AS adjusted_volume
FROM daily LEFT JOIN steps USING (ticker, trade_date)
"""

MISSING_TRADING_DAYS = """
WITH present AS (
    SELECT DISTINCT ticker, date::DATE AS trade_date FROM daily_bars WHERE date IS NOT NULL
), steps AS (
    SELECT *, lag(trade_date) OVER (PARTITION BY ticker ORDER BY trade_date) AS previous_day
    FROM present
)
SELECT ticker, min(d.trade_date) AS first_day, max(d.trade_date) AS last_day, count(*) AS n_days
FROM steps s JOIN (SELECT DISTINCT trade_date FROM present) d
  ON d.trade_date > s.previous_day AND d.trade_date < s.trade_date
GROUP BY ticker, s.trade_date
"""

HALTED_STREAKS = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY trade_date DESC) AS age
    FROM ({CURRENT_DAILY_BARS})
), idle AS (
    SELECT *, age - row_number() OVER (PARTITION BY ticker ORDER BY age) AS streak
    FROM numbered WHERE volume IS NULL OR volume = 0
)
SELECT ticker, min(trade_date) AS first_day, max(trade_date) AS last_day, count(*) AS n_bars,
       count(*) FILTER (coalesce({_MEASURES}) IS NULL) AS n_empty, min(age) = 1 AS ongoing
FROM idle GROUP BY ticker, streak HAVING count(*) >= 2
"""

FOLDER_ARCHIVE_RECONCILE = f"""
WITH kept AS ({CURRENT_DAILY_BARS}), days AS (
    SELECT f.ticker, f.date::DATE AS trade_date, bool_or(k.ticker IS NOT NULL) AS in_archive,
           bool_and({" AND ".join(f"f.{m} IS NOT DISTINCT FROM k.{m}" for m in MEASURES)}) AS agrees
    FROM ({PANEL_LOAD}) f LEFT JOIN kept k ON k.ticker = f.ticker AND k.trade_date = f.date::DATE
    WHERE f.date IS NOT NULL GROUP BY ALL
), tickers AS (
    SELECT ticker, count(*) FILTER (in_archive AND agrees) AS n_equal,
           count(*) FILTER (in_archive AND NOT agrees) AS n_different,
           count(*) FILTER (NOT in_archive) AS n_folder_only,
           min(trade_date) AS first_day, max(trade_date) AS last_day
    FROM days GROUP BY ticker
)
SELECT * EXCLUDE (first_day, last_day),
       (SELECT count(*) FROM kept k
        WHERE k.ticker = t.ticker AND k.trade_date BETWEEN first_day AND last_day)
       - n_equal - n_different AS n_archive_only
FROM tickers t
"""

BAR_HISTORY_UPSERT = f"""
SELECT ticker, date::DATE AS trade_date, {SERIES}, as_of, response_id FROM (
    SELECT {BAR}, landed_at AS as_of FROM ({CURRENT_DAILY_BARS})
    UNION ALL BY NAME
    SELECT {BAR}, fetched_at AS as_of, response_id, bar_no FROM ({FETCHED_BARS})
    WHERE date IS NOT NULL AND ticker IN {LISTED})
QUALIFY row_number() OVER (
    PARTITION BY ticker, date::DATE
    ORDER BY as_of DESC, response_id DESC NULLS LAST, date DESC, bar_no DESC) = 1
"""
