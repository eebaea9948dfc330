"""DuckDB reference SQL for :mod:`barmill.queries.scoring`, run against the input tables."""

from barmill.operators.features import FEATURE_NAMES
from barmill.queries.archive_sql import SPLIT_ADJUSTED_BARS
from barmill.queries.features_sql import (
    FEATURE_LIST,
    FEATURE_TABLE,
    HAS_FEATURES,
    MERGED_HISTORY_FEATURES,
    NEWEST_FIRST,
    build_latest_features_sql,
)
from barmill.queries.ingest_sql import BAR, LISTED, SNAPSHOT_REFRESH, WRITTEN_BARS
from barmill.queries.splits_sql import PREPARE_TRAINING_DATA
from barmill.schemas import SERIES_COLUMNS

_LAST_OF_DAY = f"QUALIFY row_number() OVER (PARTITION BY ticker, date::DATE ORDER BY {NEWEST_FIRST}) = 1"
_UNBOUNDED = ", ".join(
    f"'-inf'::DOUBLE AS above_{f}, 'inf'::DOUBLE AS up_to_{f}" for f in FEATURE_NAMES
)
_NARROWED = ", ".join(
    f"greatest(above_{f}, CASE WHEN feature = '{f}' AND NOT goes_left THEN threshold END), "
    f"least(up_to_{f}, CASE WHEN feature = '{f}' AND goes_left THEN threshold END)"
    for f in FEATURE_NAMES
)
_REACHES_LEAF = " AND ".join(
    f"{f} > above_{f} AND {f} <= up_to_{f}" for f in FEATURE_NAMES
)

# One row per leaf, with the per-feature bounds implied by its decision path.
LEAVES = f"""
WITH RECURSIVE trees AS (
    SELECT model_name, base_score, generate_subscripts(trees, 1)::INT AS round,
           unnest(trees) AS nodes
    FROM saved_models
), nodes AS (
    SELECT model_name, base_score, round, generate_subscripts(nodes, 1) - 1 AS place,
           unnest(nodes, recursive := true)
    FROM trees
), branches AS (
    SELECT *, unnest([true, false]) AS goes_left FROM nodes WHERE feature IS NOT NULL
), ranges AS (
    SELECT model_name, round, 0 AS place, {_UNBOUNDED} FROM trees
    UNION ALL
    SELECT model_name, round, CASE WHEN goes_left THEN left_node ELSE right_node END, {_NARROWED}
    FROM ranges JOIN branches USING (model_name, round, place)
)
SELECT *, leaf_value + CASE WHEN round = 1 THEN base_score ELSE 0 END AS step
FROM ranges JOIN nodes USING (model_name, round, place) WHERE feature IS NULL
"""


def scored(rows: str) -> str:
    """Build SQL that adds the ensemble's ``prediction`` column to the feature query ``rows``."""
    return f"""
WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_id FROM ({rows})),
predictions AS (
    SELECT row_id, sum(step) / (SELECT count(*) FROM saved_models) AS prediction
    FROM numbered JOIN ({LEAVES}) ON ({_REACHES_LEAF}) IS TRUE GROUP BY row_id
)
SELECT * EXCLUDE (row_id) FROM numbered LEFT JOIN predictions USING (row_id)
"""


VALIDATION_ROWS = f"SELECT * FROM ({PREPARE_TRAINING_DATA}) WHERE split = 'valid'"

# Each tree's contribution to each validation row's prediction.
VALIDATION_STEPS = f"""
SELECT row_id, target, model_name, round, step
FROM (SELECT row_number() OVER () AS row_id, {FEATURE_LIST}, target FROM ({VALIDATION_ROWS}))
JOIN ({LEAVES}) ON ({_REACHES_LEAF}) IS TRUE
"""

ENSEMBLE_PREDICT = f"SELECT {BAR}, prediction FROM ({scored(FEATURE_TABLE)})"

DAILY_FORECAST_RUN = f"""
SELECT ticker, date, close, prediction,
       ticker IN (SELECT ticker FROM ({WRITTEN_BARS})) AS refreshed
FROM ({scored(build_latest_features_sql(f"({SNAPSHOT_REFRESH})"))}) WHERE ticker IN {LISTED}
"""

SCORE_STORED_FEATURES = f"""
SELECT ticker, trade_date, date, close, prediction FROM ({scored(MERGED_HISTORY_FEATURES)})
"""

# A point-in-time snapshot of each ticker's full series per night, keyed by "<day><ticker>".
_SERIES_BY_NIGHT = """(
    WITH landed AS (SELECT *, timezone('UTC', landed_at)::DATE AS landing_day FROM daily_bars)
    SELECT b.* REPLACE (night::VARCHAR || b.ticker AS ticker)
    FROM (SELECT DISTINCT ticker, date::DATE AS night FROM landed WHERE landing_day <= night) n
    JOIN landed b ON b.ticker = n.ticker AND landing_day <= night AND date::DATE <= night)"""

FORECAST_TRACK_RECORD = f"""
SELECT f.date::DATE AS trade_date, t.ticker, f.date, f.close, prediction, target,
       prediction - target AS error
FROM ({scored(build_latest_features_sql(_SERIES_BY_NIGHT))}) f JOIN ({FEATURE_TABLE}) t
  ON t.ticker = f.ticker[11:]
 AND {" AND ".join(f"f.{name} IS NOT DISTINCT FROM t.{name}" for name in SERIES_COLUMNS)}
"""

MEMBER_VALIDATION_R2 = f"""
WITH members AS (
    SELECT model_name, row_id, target, sum(step) AS prediction FROM ({VALIDATION_STEPS})
    GROUP BY ALL
), models AS (
    FROM members
    UNION ALL
    SELECT 'ensemble', row_id, target, avg(prediction) FROM members GROUP BY row_id, target
)
SELECT model_name, count(*) AS n_valid, avg((prediction - target) ** 2) AS mse,
       1 - mse / (avg(target ** 2) + 1e-38) AS r2
FROM models GROUP BY model_name
"""

WEIGHTED_R2_BY_TICKER = f"""
SELECT ticker, count(*) AS n_rows, sum(weight) AS total_weight,
       1 - sum(weight * (prediction - target) ** 2) / nullif(total_weight, 0)
           / (sum(weight * target ** 2) / nullif(total_weight, 0) + 1e-38) AS r2
FROM (SELECT *, greatest(volume, 0) AS weight FROM ({scored(VALIDATION_ROWS)}))
GROUP BY ticker
"""

MEMBER_LOSS_CURVES = f"""
SELECT model_name, round, avg((prediction - target) ** 2) AS loss FROM (
    SELECT *, sum(step) OVER (PARTITION BY row_id, model_name ORDER BY round) AS prediction
    FROM ({VALIDATION_STEPS}))
GROUP BY model_name, round
"""

EARLY_STOP_ROUND = f"""
WITH lows AS (
    SELECT *, min(loss) OVER (PARTITION BY model_name ORDER BY round) AS best_loss
    FROM ({MEMBER_LOSS_CURVES})
), waits AS (
    SELECT *, min(round) OVER (PARTITION BY model_name, best_loss) AS best_round,
           round - best_round >= 50 AS stopped_early,
           round = max(round) OVER (PARTITION BY model_name) AS is_last
    FROM lows
)
SELECT model_name, best_round, best_loss, round AS stop_round, stopped_early
FROM waits WHERE stopped_early OR is_last
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY round) = 1
"""

DAILY_TOP_PREDICTIONS = f"""
SELECT date::DATE AS trade_date, (row_number() OVER (
           PARTITION BY date::DATE ORDER BY round(prediction, 9) DESC, ticker))::INT AS rank,
       ticker, prediction
FROM ({scored(f"FROM ({FEATURE_TABLE}) WHERE {HAS_FEATURES} {_LAST_OF_DAY}")})
QUALIFY rank <= 10
"""

SCORED_VALIDATION_DAYS = scored(f"{VALIDATION_ROWS} {_LAST_OF_DAY}")

DAILY_RANK_CORRELATION = f"""
SELECT trade_date, count(*) AS n_tickers,
       nullif(corr(prediction_rank, target_rank), 'nan'::DOUBLE) AS rank_correlation
FROM (
    SELECT trade_date,
           rank() OVER (PARTITION BY trade_date ORDER BY round(prediction, 9))
           + count(*) OVER (PARTITION BY trade_date, round(prediction, 9)) / 2 AS prediction_rank,
           rank() OVER (PARTITION BY trade_date ORDER BY round(target, 9))
           + count(*) OVER (PARTITION BY trade_date, round(target, 9)) / 2 AS target_rank
    FROM ({SCORED_VALIDATION_DAYS}))
GROUP BY trade_date
"""

PREDICTION_DECILE_RETURNS = f"""
SELECT (10 * place // n + 1)::INT AS decile, count(*) AS n_rows, avg(prediction) AS mean_prediction,
       avg(target) AS mean_target, avg((target > 0)::INT) AS share_up
FROM (
    SELECT *, count(*) OVER one_day AS n,
           row_number() OVER (one_day ORDER BY round(prediction, 9), ticker) - 1 AS place
    FROM ({SCORED_VALIDATION_DAYS}) WINDOW one_day AS (PARTITION BY trade_date))
GROUP BY decile
"""

SIGNALS = f"""
SELECT *, date::DATE AS trade_date, prediction / nullif(volatility_21d * sqrt(5), 0) AS conviction,
       CASE WHEN close <= 0 OR volume <= 0 THEN 'hold'
            WHEN prediction > 0.002 AND conviction >= 0.1 THEN 'buy'
            WHEN prediction < -0.002 AND conviction <= -0.1 THEN 'sell'
            ELSE 'hold' END AS signal
FROM ({scored(f"FROM ({FEATURE_TABLE}) {_LAST_OF_DAY}")})
"""

SIGNAL_GENERATION = f"""
SELECT ticker, trade_date, close, prediction, conviction, signal,
       signal <> lag(signal, 1, 'hold') OVER (PARTITION BY ticker ORDER BY trade_date) AS changed
FROM ({SIGNALS})
"""

RISK_MANAGEMENT = f"""
WITH sized AS (
    SELECT *, CASE WHEN signal = 'buy' THEN 1 ELSE -1 END AS side,
           0.001 * least(abs(conviction) / 0.5, 1) / volatility_21d AS by_risk,
           0.05 * greatest(volume_sma_21, 0) * close / 1e7 AS by_liquidity,
           least(by_risk, 0.05, by_liquidity) AS size
    FROM ({SIGNALS}) WHERE signal <> 'hold'
), exposed AS (
    SELECT *, sum(size) OVER (PARTITION BY trade_date) AS gross,
           sum(size) OVER (PARTITION BY trade_date, side) AS own_side
    FROM sized
), scaled AS (
    SELECT *, 1 / greatest(gross, 1) AS gross_scale,
           least(gross_scale,
                 ((gross - own_side) * gross_scale + 0.2) / nullif(own_side, 0)) AS scale
    FROM exposed
)
SELECT trade_date, ticker, signal, side * size * scale AS weight,
       trunc(round(weight * 1e7 / close, 6))::BIGINT AS shares, shares * close AS notional,
       abs(notional) * volatility_21d AS daily_risk,
       CASE WHEN scale < 1 THEN 'exposure' WHEN size = by_liquidity THEN 'liquidity'
            WHEN size = by_risk THEN 'risk' ELSE 'weight' END AS limited_by
FROM scaled
"""

STRATEGY_DAILY_RETURNS = f"""
WITH priced AS (
    SELECT ticker, trade_date, coalesce(weight, 0) AS weight,
           last_value(CASE WHEN adjusted_close > 0 THEN adjusted_close END IGNORE NULLS)
               OVER (PARTITION BY ticker ORDER BY trade_date) AS price
    FROM ({SPLIT_ADJUSTED_BARS}) LEFT JOIN ({RISK_MANAGEMENT}) USING (ticker, trade_date)
), traded AS (
    SELECT trade_date, weight, abs(weight - lag(weight, 1, 0) OVER by_day) AS change,
           price / lag(price) OVER by_day AS factor,
           lag(weight) OVER by_day * (factor - 1) AS earned,
           CASE WHEN factor BETWEEN 1 / 1.8 AND 1.8 THEN earned
                WHEN earned < 0 THEN greatest(earned, -abs(lag(weight) OVER by_day)) END AS booked,
           lead(trade_date) OVER by_day IS NULL AS is_last
    FROM priced WINDOW by_day AS (PARTITION BY ticker ORDER BY trade_date)
), closed AS (
    SELECT (SELECT min(trade_date) FROM priced WHERE trade_date > t.trade_date) AS trade_date,
           abs(weight) AS change
    FROM traded t WHERE is_last
), days AS (
    SELECT trade_date, count(*) FILTER (weight <> 0) AS n_positions, sum(change) AS turnover,
           coalesce(sum(booked), 0) AS gross_return,
           coalesce(sum(earned), 0) - gross_return AS unbooked_return,
           gross_return - 0.001 * turnover AS net_return,
           sum(net_return) OVER (ORDER BY trade_date) AS total_return
    FROM (FROM traded UNION ALL BY NAME FROM closed) WHERE trade_date IS NOT NULL
    GROUP BY trade_date
)
SELECT *, greatest(max(total_return) OVER (ORDER BY trade_date), 0) - total_return AS drawdown
FROM days
"""
