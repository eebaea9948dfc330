"""DuckDB reference SQL for :mod:`barmill.queries.splits`, run against the input tables."""

from barmill.operators.features import FEATURE_NAMES
from barmill.queries.features_sql import FEATURE_LIST, FEATURE_TABLE
from barmill.queries.ingest_sql import BAR, SERIES
from barmill.schemas import MEASURES

CALENDAR_ROWS = f"""
WITH looking_ahead AS (
    SELECT *, list(date) OVER (PARTITION BY ticker ORDER BY {SERIES}
                               ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING) AS label_dates
    FROM ({FEATURE_TABLE})
), complete AS (
    SELECT *, date::DATE AS trade_date, (dense_rank() OVER (ORDER BY date::DATE))::INT AS date_idx
    FROM looking_ahead WHERE COLUMNS(* EXCLUDE (label_dates)) IS NOT NULL
)
SELECT *, CASE WHEN date_idx <= 100 THEN 'skip'
               WHEN date_idx > max(date_idx) OVER () - 60 THEN 'valid' ELSE 'train' END AS split,
       CASE WHEN split = 'train' THEN (date_idx - 101) % 5 END AS omitted_fold
FROM complete
"""

PREPARE_TRAINING_DATA = f"""
SELECT {BAR}, {FEATURE_LIST}, target, trade_date, split FROM ({CALENDAR_ROWS})
"""

CALENDAR_SPLIT = (
    f"SELECT DISTINCT trade_date, date_idx, split, omitted_fold FROM ({CALENDAR_ROWS})"
)

SPLIT_SUMMARY = f"""
SELECT split, min(trade_date) AS first_day, max(trade_date) AS last_day,
       count(DISTINCT trade_date) AS n_days, count(*) AS n_rows, count(DISTINCT ticker) AS n_tickers
FROM ({CALENDAR_ROWS}) GROUP BY split
"""

ROWS_BY_FOLD = f"SELECT unnest(range(5))::INT AS fold, * FROM ({CALENDAR_ROWS})"

INTERLEAVED_FOLDS = f"""
SELECT DISTINCT fold, trade_date FROM ({ROWS_BY_FOLD}) WHERE omitted_fold <> fold
"""

FOLD_SIZES = f"""
SELECT fold, count(DISTINCT trade_date) FILTER (omitted_fold <> fold) AS n_train_days,
       count(*) FILTER (omitted_fold <> fold) AS n_train,
       count(*) FILTER (omitted_fold = fold) AS n_omitted,
       count(*) FILTER (split = 'valid') AS n_valid
FROM ({ROWS_BY_FOLD}) GROUP BY fold
"""

FOLD_DESIGN_MATRIX = f"""
SELECT fold, split, {BAR}, {FEATURE_LIST}, target, 1::DOUBLE AS weight
FROM ({ROWS_BY_FOLD}) WHERE split = 'valid' OR omitted_fold <> fold
"""

DOWNCAST_NUMERIC = f"""
WITH ranges AS (
    SELECT column_name, min(value) AS min_value, max(value) AS max_value,
           column_name IN ('date_idx', 'volume')
           AND bool_and(value = floor(value) AND abs(value) < 2 ** 63) AS is_integer
    FROM (SELECT * REPLACE (date_idx::DOUBLE AS date_idx) FROM ({CALENDAR_ROWS}))
    UNPIVOT (value FOR column_name IN ({", ".join(MEASURES)}, {FEATURE_LIST}, target, date_idx))
    GROUP BY column_name
)
SELECT * EXCLUDE (is_integer), CASE
    WHEN is_integer AND min_value > -128 AND max_value < 127 THEN 'tinyint'
    WHEN is_integer AND min_value > -32768 AND max_value < 32767 THEN 'smallint'
    WHEN is_integer AND min_value > -2147483648 AND max_value < 2147483647 THEN 'int'
    WHEN is_integer THEN 'bigint'
    WHEN greatest(-min_value, max_value) < 3.4028234663852886e38 THEN 'float'
    ELSE 'double' END AS new_type
FROM ranges
"""

LABEL_OVERLAP_AUDIT = f"""
WITH marked AS (
    SELECT *, min(trade_date) FILTER (split = 'valid') OVER () AS first_valid_day
    FROM ({CALENDAR_ROWS})
)
SELECT {BAR}, label_dates[5] AS label_date,
       len(list_filter(label_dates, lambda later: later >= first_valid_day))::INT AS bars_inside
FROM marked WHERE split = 'train' AND label_dates[5] >= first_valid_day
"""

FEATURE_CORRELATIONS = f"""
WITH vectors AS (
    SELECT [{FEATURE_LIST}, target] AS vector FROM ({CALENDAR_ROWS}) WHERE split = 'train'
), pairs AS (
    SELECT *, unnest(range(a + 1, len(vector) + 1)) AS b
    FROM (SELECT vector, generate_subscripts(vector, 1) AS a FROM vectors)
)
SELECT {[*FEATURE_NAMES, "target"]}[a] AS column_a, {[*FEATURE_NAMES, "target"]}[b] AS column_b,
       count(*) AS n_rows, nullif(corr(vector[a], vector[b]), 'nan'::DOUBLE) AS correlation
FROM pairs GROUP BY a, b
"""

FEATURE_DRIFT = f"""
SELECT column_name,
       avg(value) FILTER (split = 'train') AS train_mean,
       stddev_samp(value) FILTER (split = 'train') AS train_std,
       avg(value) FILTER (split = 'valid') AS valid_mean,
       stddev_samp(value) FILTER (split = 'valid') AS valid_std,
       (valid_mean - train_mean) / nullif(train_std, 0) AS shift
FROM ({CALENDAR_ROWS}) UNPIVOT (value FOR column_name IN ({FEATURE_LIST}, target))
GROUP BY column_name
"""
