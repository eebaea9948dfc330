"""Generate signals from daily forecasts, size positions within risk limits and compute returns."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    greatest,
    lag,
    lead,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from barmill.functions.indicators import forward_fill, trailing_return
from barmill.runtime import materialize

BUY, HOLD, SELL = "buy", "hold", "sell"

# A one-day price move by this factor may be an unreported stock split.
PRICE_JUMP_THRESHOLD = 1.8


@dataclass(frozen=True)
class SignalConfig:
    """Thresholds for turning a forecast into a buy or sell signal.

    The absolute forecast must exceed ``min_return``, the round-trip trading cost, and be at least
    ``min_conviction`` times the ticker's volatility over the forecast ``horizon``, given in bars.
    """

    min_return: float = 0.002
    min_conviction: float = 0.1
    horizon: int = 5


@dataclass(frozen=True)
class RiskLimits:
    """Daily portfolio risk limits. Weights and exposures are fractions of ``capital``.

    A position at or above ``full_conviction`` is sized to move the portfolio by ``position_risk``
    on a typical day. Each position is capped at ``max_weight`` and at ``max_participation`` of its
    ticker's average volume. ``max_gross`` caps gross exposure (longs plus shorts), and ``max_net``
    caps net exposure (their difference).
    """

    capital: float = 10_000_000.0
    position_risk: float = 0.001
    full_conviction: float = 0.5
    max_weight: float = 0.05
    max_participation: float = 0.05
    max_gross: float = 1.0
    max_net: float = 0.2


DEFAULT_SIGNAL_CONFIG = SignalConfig()
DEFAULT_RISK_LIMITS = RiskLimits()


def generate_signals(
    daily_df: DataFrame, rule: SignalConfig = DEFAULT_SIGNAL_CONFIG
) -> DataFrame:
    """Add ``conviction``, ``signal`` and ``changed`` to scored data with one row per ticker and day.

    The signal is ``hold`` if the ticker has no forecast or did not trade. ``changed`` flags a
    signal that differs from the ticker's previous one and therefore requires an order.
    """
    prediction = col("prediction")
    conviction = col("conviction")
    horizon_volatility = col("volatility_21d") * math.sqrt(rule.horizon)
    is_tradable = (col("close") > 0) & (col("volume") > 0)
    meets_thresholds = (F.abs(prediction) > rule.min_return) & (
        F.abs(conviction) >= rule.min_conviction
    )
    side = when(prediction > 0, BUY).otherwise(SELL)
    ticker_window = Window.partitionBy("ticker").orderBy("trade_date")
    return (
        daily_df.withColumn("conviction", try_divide(prediction, horizon_volatility))
        .withColumn(
            "signal", when(is_tradable & meets_thresholds, side).otherwise(HOLD)
        )
        .withColumn(
            "changed", col("signal") != lag("signal", default=HOLD).over(ticker_window)
        )
    )


def size_positions(
    signals_df: DataFrame, limits: RiskLimits = DEFAULT_RISK_LIMITS
) -> DataFrame:
    """Return one position per buy or sell signal. Shorts have negative weights and shares.

    ``limited_by`` names the binding constraint: ``risk``, ``weight``, ``liquidity`` or, if the
    day's portfolio had to be scaled down, ``exposure``.
    """
    sized_df = signals_df.select(
        "trade_date",
        "ticker",
        "signal",
        "close",
        "volatility_21d",
        _position_size_limit(limits).alias("own"),
    )
    sized_df = materialize(sized_df, "sized-positions").filter(col("signal") != HOLD)
    is_long = col("signal") == BUY
    scale = when(is_long, col("long_scale")).otherwise(col("short_scale"))
    weight = when(is_long, 1).otherwise(-1) * col("own.size") * scale
    # Round before truncating so floating-point error cannot reduce a whole share count by one.
    shares = F.round(weight * limits.capital / col("close"), 6).try_cast("bigint")
    # The scales have one row per trading day, so they are safe to broadcast for any ticker count.
    return sized_df.join(
        broadcast(_compute_exposure_scales(sized_df, limits)), "trade_date"
    ).select(
        "trade_date",
        "ticker",
        "signal",
        weight.alias("weight"),
        shares.alias("shares"),
        (shares * col("close")).alias("notional"),
        (F.abs(shares) * col("close") * col("volatility_21d")).alias("daily_risk"),
        when(scale < 1, "exposure").otherwise(col("own.limit")).alias("limited_by"),
    )


def compute_daily_returns(
    positions_df: DataFrame, daily_df: DataFrame, cost: float = 0.001
) -> DataFrame:
    """Compute daily returns of :func:`size_positions` output, as fractions of constant capital.

    A position is opened at the day's close and earns the return up to the ticker's next bar in
    ``daily_df``, which should be split-adjusted. ``cost`` is charged per unit of turnover.
    If a ticker's bars end, its position is closed on the next trading day at its last price.
    ``drawdown`` is the decline of ``total_return`` from its running peak.

    An extreme move may be a crash, a bad tick or an unreported split, so it is booked
    conservatively: losses are capped at the position's value and gains are excluded. The
    remainder is reported as ``unbooked_return``.
    """
    ticker_window = Window.partitionBy("ticker").orderBy("trade_date")
    weight = col("weight")
    previous_weight = col("carried")
    bars_df = (
        daily_df.join(
            positions_df.select("ticker", "trade_date", weight),
            ["ticker", "trade_date"],
            "left",
        )
        .fillna({"weight": 0.0})
        .withColumn(
            "price", forward_fill(when(col("close") > 0, col("close")), ticker_window)
        )
        .withColumn(
            "move", coalesce(trailing_return(col("price"), ticker_window, 1), lit(0.0))
        )
        .withColumn("carried", lag(weight, default=0.0).over(ticker_window))
        .withColumn("is_last", lead("trade_date").over(ticker_window).isNull())
    )
    raw_return = previous_weight * col("move")
    is_normal_move = (1 + col("move")).between(
        1 / PRICE_JUMP_THRESHOLD, PRICE_JUMP_THRESHOLD
    )
    clamped_return = greatest(least(raw_return, lit(0.0)), -F.abs(previous_weight))
    booked_return = when(is_normal_move, raw_return).otherwise(clamped_return)
    portfolio_df = bars_df.groupBy("trade_date").agg(
        count_if(weight != 0).alias("n_positions"),
        F.sum(F.abs(weight - previous_weight)).alias("turnover"),
        F.sum(booked_return).alias("gross_return"),
        F.sum(raw_return - booked_return).alias("unbooked_return"),
        F.sum(when(col("is_last"), F.abs(weight)).otherwise(0.0)).alias("stranded"),
    )
    # Only one row per trading day remains, so an unpartitioned window is safe.
    cumulative_window = Window.orderBy("trade_date")
    total_return = col("total_return")
    return (
        portfolio_df.withColumn(
            "turnover",
            col("turnover") + lag("stranded", default=0.0).over(cumulative_window),
        )
        .withColumn("net_return", col("gross_return") - cost * col("turnover"))
        .withColumn("total_return", F.sum("net_return").over(cumulative_window))
        .withColumn(
            "drawdown",
            greatest(F.max(total_return).over(cumulative_window), lit(0.0))
            - total_return,
        )
        .drop("stranded")
    )


def _position_size_limit(limits: RiskLimits) -> Column:
    """Return the tightest per-position limit as a struct of ``size`` and ``limit``."""
    signal_strength = least(F.abs("conviction") / limits.full_conviction, lit(1.0))
    traded_value = greatest("volume_sma_21", lit(0.0)) * col("close")
    size_limits = {
        "risk": try_divide(limits.position_risk * signal_strength, "volatility_21d"),
        "weight": lit(limits.max_weight),
        "liquidity": limits.max_participation * traded_value / limits.capital,
    }
    return least(
        *[
            struct(size.alias("size"), lit(name).alias("limit"))
            for name, size in size_limits.items()
        ]
    )


def _compute_exposure_scales(sized_df: DataFrame, limits: RiskLimits) -> DataFrame:
    """Compute daily long and short scale factors that satisfy the gross and net exposure limits."""

    def sum_exposure(signal: str) -> Column:
        return F.sum(when(col("signal") == signal, col("own.size")).otherwise(0.0))

    def compute_scale(exposure: Column, opposite_exposure: Column) -> Column:
        gross_scale = least(
            lit(1.0), try_divide(lit(limits.max_gross), exposure + opposite_exposure)
        )
        return least(
            gross_scale,
            try_divide(opposite_exposure * gross_scale + limits.max_net, exposure),
        )

    long_exposure = sum_exposure(BUY)
    short_exposure = sum_exposure(SELL)
    return sized_df.groupBy("trade_date").agg(
        compute_scale(long_exposure, short_exposure).alias("long_scale"),
        compute_scale(short_exposure, long_exposure).alias("short_scale"),
    )
