"""Cross-sectional ranking of tickers within each trading day.

All functions take one scored row per ticker and ``trade_date``. Each day covers the whole market,
so ranks come from a distributed sort rather than from sorting a day in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, avg, broadcast, col, count, expr

from barmill.functions.numeric import pearson_corr
from barmill.operators.rows import POSITION, top_n_per_group, with_global_position
from barmill.runtime import materialize

# Values equal to this many decimals are tied, so floating-point noise does not affect the ranking.
_DECIMALS = 9


def get_top_predictions(daily: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` predictions per day, breaking ties by ascending ticker."""
    sort_order = [_round_column("prediction").desc(), asc("ticker")]
    top = top_n_per_group(daily, ["trade_date"], sort_order, n, rank_column="rank")
    return top.select("trade_date", "rank", "ticker", "prediction")


def compute_rank_correlations(daily: DataFrame) -> DataFrame:
    """Compute the daily Spearman rank correlation between prediction and label."""
    value_columns = ["prediction", "target"]
    rounded = daily.select(
        "trade_date",
        "ticker",
        *[_round_column(name).alias(name) for name in value_columns],
    )
    pairs = materialize(rounded, "rank-pairs")
    tie_key = ["side", "trade_date", "value"]
    unpivoted = pairs.unpivot(["trade_date", "ticker"], value_columns, "side", "value")
    # Positions are not reset for each day, since correlation is invariant to a constant offset.
    mean_rank = ((F.min(POSITION) + F.max(POSITION)) / 2).alias("rank")
    ranks = (
        with_global_position(unpivoted, [*tie_key, "ticker"])
        .groupBy(*tie_key)
        .agg(mean_rank)
    )
    for name in value_columns:
        column_ranks = ranks.filter(col("side") == name).drop("side")
        pairs = pairs.join(
            column_ranks.toDF("trade_date", name, f"{name}_rank"), ["trade_date", name]
        )
    return pairs.groupBy("trade_date").agg(
        count("*").alias("n_tickers"),
        pearson_corr(col("prediction_rank"), col("target_rank")).alias(
            "rank_correlation"
        ),
    )


def compute_decile_returns(daily: DataFrame) -> DataFrame:
    """Compute mean predicted and realized returns by daily prediction decile (1 is the lowest)."""
    scored = materialize(
        daily.select("trade_date", "ticker", "prediction", "target"), "scored"
    )
    ranked = with_global_position(
        scored, ["trade_date", _round_column("prediction"), "ticker"]
    )
    day_stats = ranked.groupBy("trade_date").agg(
        F.min(POSITION).alias("first"), count("*").alias("n")
    )
    decile = expr(f"CAST(10 * ({POSITION} - first) DIV n + 1 AS INT)")
    # Safe to broadcast: one row per trading day, regardless of the number of tickers.
    deciles = ranked.join(broadcast(day_stats), "trade_date").groupBy(
        decile.alias("decile")
    )
    return deciles.agg(
        count("*").alias("n_rows"),
        avg("prediction").alias("mean_prediction"),
        avg("target").alias("mean_target"),
        avg((col("target") > 0).cast("double")).alias("share_up"),
    )


def _round_column(name: str) -> Column:
    return F.round(name, _DECIMALS)
