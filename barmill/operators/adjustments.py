"""Back-adjust daily price history for announced stock splits."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc,
    greatest,
    last,
    lit,
    log,
    product,
    struct,
    try_divide,
    when,
)

from barmill.operators.rows import top_n_per_group, union_by_name

# Largest plausible price move on the day of a split, as a ratio, excluding the split itself.
MAX_ADJUSTED_PRICE_RATIO = 1.25


def get_latest_split_notices(actions: DataFrame) -> DataFrame:
    """Return the latest notice with a valid split ratio for each ticker and effective date."""
    ratio = col("split_ratio")
    valid_notices = actions.filter(
        col("effective_date").isNotNull() & (ratio > 0) & (ratio < math.inf)
    )
    newest_first = [desc("announced_at"), desc("action_id")]
    return top_n_per_group(valid_notices, ["ticker", "effective_date"], newest_first)


def adjust_for_splits(daily_bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Back-adjust bars (one per ticker and day) to the share basis of each ticker's last day.

    A notice takes effect at the first positive close on or after its effective date. It is applied
    only if prices confirm it: the adjusted move from the previous close must be within the normal
    range, or at most half the unadjusted move. A price jump without a notice is treated as real and
    never adjusted, so neither a bad tick nor a crash changes earlier bars.

    ``split_ratio`` is the number of new shares per old share applied on that day, or 1 if none.
    Prices are multiplied by ``adjustment`` and volumes divided by it, preserving traded value.
    """
    notices = get_latest_split_notices(actions).selectExpr(
        "ticker", "effective_date AS trade_date", "split_ratio AS _announced"
    )
    ticker_window = Window.partitionBy("ticker").orderBy(
        "trade_date", asc_nulls_last("_announced")
    )
    preceding_window = ticker_window.rowsBetween(Window.unboundedPreceding, -1)
    cumulative_ratio = coalesce(
        product("_announced").over(ticker_window), lit(1.0)
    ).alias("shares")
    events = (
        union_by_name([daily_bars, notices])
        .withColumn("_now", when(col("close") > 0, struct("close", cumulative_ratio)))
        .withColumn("_before", last("_now", ignorenulls=True).over(preceding_window))
    )
    announced_ratio = col("_now.shares") / col("_before.shares")
    log_return = log("_now.close") - log("_before.close")
    tolerance = greatest(lit(math.log(MAX_ADJUSTED_PRICE_RATIO)), F.abs(log_return) / 2)
    applied_ratio = when(
        F.abs(log_return + log(announced_ratio)) <= tolerance, announced_ratio
    ).otherwise(1.0)

    descending_window = Window.partitionBy("ticker").orderBy(desc("trade_date"))
    future_ratio = product("split_ratio").over(
        descending_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    adjusted_prices = {
        name: col(name) * col("adjustment") for name in ("open", "high", "low", "close")
    }
    return (
        events.filter(col("_announced").isNull())
        .select(*daily_bars.columns, applied_ratio.alias("split_ratio"))
        .withColumn("adjustment", 1 / coalesce(future_ratio, lit(1.0)))
        .withColumns({**adjusted_prices, "volume": try_divide("volume", "adjustment")})
    )
