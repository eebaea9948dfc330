"""Technical features and the forward-return label for each bar."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    explode,
    lead,
    lit,
    row_number,
    try_divide,
    when,
)

from barmill.functions import indicators
from barmill.functions.times import trade_date
from barmill.operators import moving
from barmill.operators.bars import select_dated_bars
from barmill.operators.moving import RollingStat
from barmill.operators.rows import POSITION, top_n_per_group, all_not_null
from barmill.operators.series import (
    WindowExtent,
    newest_first,
    oldest_first,
    apply_series_window,
    get_recent_bars,
    get_recent_bars_of_short_series,
)
from barmill.schemas import BAR_COLUMNS, BARS_SCHEMA


@dataclass(frozen=True)
class FeatureSpec:
    """Window lengths, in rows, for the features and the label.

    With ``fill_gaps``, returns and the label forward-fill the close across empty bars, so a halted
    ticker has zero returns. Moving averages and the RSI always use the unfilled close.

    ``batched`` produces the same values but computes rolling statistics on Arrow batches. This is
    faster when the full table is written, but Spark cannot prune columns or reuse the shuffle.
    """

    returns: tuple[int, ...] = (1, 5, 21)
    volatilities: tuple[int, ...] = (5, 21)
    averages: tuple[int, ...] = (5, 21, 50)
    distances: tuple[int, ...] = (5, 21)
    rsi: int = 14
    volume: int = 21
    horizon: int = 5
    fill_gaps: bool = True
    batched: bool = False

    def __post_init__(self) -> None:
        if not set(self.distances) <= set(self.averages):
            raise ValueError(
                "every distance needs the moving average of the same length"
            )

    @property
    def names(self) -> tuple[str, ...]:
        """The feature column names, in table order."""
        return (
            *[f"return_{n}d" for n in self.returns],
            *[f"volatility_{n}d" for n in self.volatilities],
            *[f"sma_{n}" for n in self.averages],
            *[f"distance_sma{n}" for n in self.distances],
            "rsi",
            f"volume_sma_{self.volume}",
            "volume_ratio",
            "hl_ratio",
        )

    @property
    def schema(self) -> str:
        """The schema of the feature table."""
        return ", ".join(
            [BARS_SCHEMA, *[f"{name} double" for name in (*self.names, "target")]]
        )

    @property
    def reach(self) -> WindowExtent:
        """The lookback and lookahead needed to compute a row's features and label."""
        change_lookback = max(*self.returns, *self.volatilities, self.rsi, 1)
        average_lookback = max(*self.averages, self.volume, 1) - 1
        return WindowExtent(
            max(change_lookback, average_lookback),
            self.horizon,
            "close" if self.fill_gaps else None,
        )

    def add_columns(self, bars: DataFrame, window: WindowSpec) -> DataFrame:
        """Append the features and ``target``. The three window steps share a single sort."""
        close = col("close")
        price = col("_price")
        change = col("_change")
        volume_sma_name = f"volume_sma_{self.volume}"
        base_columns = {
            "_price": (
                indicators.forward_fill(close, window) if self.fill_gaps else close
            ),
            "_change": indicators.difference(close, window),
            "_number": row_number().over(window),
        }
        return_columns = {
            **{
                f"return_{n}d": indicators.trailing_return(price, window, n)
                for n in sorted({1, *self.returns})
            },
            "target": indicators.forward_return(price, window, self.horizon),
        }
        gain_loss_columns = {
            "_gain": indicators.gain(change),
            "_loss": indicators.loss(change),
        }
        rolling_stats = {
            **{f"sma_{n}": RollingStat("close", n) for n in self.averages},
            **{
                f"volatility_{n}d": RollingStat("return_1d", n, is_deviation=True)
                for n in self.volatilities
            },
            volume_sma_name: RollingStat("volume", self.volume),
            "avg_gain": RollingStat("_gain", self.rsi),
            "avg_loss": RollingStat("_loss", self.rsi),
        }
        ratio_columns = {
            **{
                f"distance_sma{n}": indicators.relative_deviation(
                    close, col(f"sma_{n}")
                )
                for n in self.distances
            },
            "rsi": indicators.relative_strength_index(col("avg_gain"), col("avg_loss")),
            "volume_ratio": try_divide("volume", volume_sma_name),
            "hl_ratio": indicators.range_ratio(col("high"), col("low"), close),
        }
        prepared = (
            bars.withColumns(base_columns)
            .withColumns(return_columns)
            .withColumns(gain_loss_columns)
        )
        if self.batched:
            with_rolling = moving.add_rolling_with_arrow(
                prepared.drop("_price", "_change"), "_number", rolling_stats
            )
        else:
            with_rolling = moving.add_rolling_with_windows(
                prepared, window, rolling_stats
            )
        return with_rolling.withColumns(ratio_columns).select(
            *bars.columns, *self.names, "target"
        )


DEFAULT_FEATURE_SPEC = FeatureSpec()
FEATURE_NAMES = DEFAULT_FEATURE_SPEC.names


def feature_table(
    bars: DataFrame,
    spec: FeatureSpec = DEFAULT_FEATURE_SPEC,
    least: Sequence[str] = (),
    n_buckets: int | None = None,
) -> DataFrame:
    """Return one row per distinct dated bar, with its features and label.

    Warm-up rows (incomplete windows) and the latest rows (no label yet) are kept with nulls.
    For ``least`` and ``n_buckets``, see ``series.apply_series_window``.
    """
    dated_bars = select_dated_bars(bars, *least)
    return apply_series_window(
        dated_bars, spec.add_columns, spec.reach, least=least, n_buckets=n_buckets
    )


def feature_table_with_label_dates(
    bars: DataFrame, spec: FeatureSpec = DEFAULT_FEATURE_SPEC
) -> DataFrame:
    """Return the feature table plus ``label_dates``, the timestamps in each label's horizon."""

    def compute(df: DataFrame, window: WindowSpec) -> DataFrame:
        lead_dates = [lead("date", n).over(window) for n in range(1, spec.horizon + 1)]
        return spec.add_columns(df, window).withColumn(
            "label_dates", array(*lead_dates)
        )

    return apply_series_window(select_dated_bars(bars), compute, spec.reach)


def forward_filled_closes(bars: DataFrame) -> DataFrame:
    """Return each distinct dated bar with its forward-filled close and staleness in rows."""

    def compute(df: DataFrame, window: WindowSpec) -> DataFrame:
        close, position = col("close"), col(POSITION)
        last_close_position = indicators.forward_fill(
            when(close.isNotNull(), position), window
        )
        filled = indicators.forward_fill(close, window)
        return df.withColumns(
            {"filled_close": filled, "bars_stale": position - last_close_position}
        )

    return apply_series_window(
        select_dated_bars(bars), compute, WindowExtent(carried="close")
    )


def rsi_components(
    bars: DataFrame, length: int = DEFAULT_FEATURE_SPEC.rsi
) -> DataFrame:
    """Return each distinct dated bar with its relative strength index and intermediate values."""

    def compute(df: DataFrame, window: WindowSpec) -> DataFrame:
        change = col("close_diff")
        return (
            df.withColumn("close_diff", indicators.difference(col("close"), window))
            .withColumns(
                {"gain": indicators.gain(change), "loss": indicators.loss(change)}
            )
            .withColumns(_average_gain_and_loss(change, window, length))
            .withColumn(
                "rsi",
                indicators.relative_strength_index(col("avg_gain"), col("avg_loss")),
            )
        )

    return apply_series_window(
        select_dated_bars(bars), compute, WindowExtent(before=length)
    )


def select_lookback_bars(
    bars: DataFrame,
    spec: FeatureSpec = DEFAULT_FEATURE_SPEC,
    by: Sequence[str] = (),
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Select the bars :func:`compute_features_from_lookback` needs per ticker and ``by`` group.

    ``extra_columns`` are passed through and must be identical across duplicates of a bar.
    """
    return get_recent_bars(
        select_dated_bars(bars, *by, *extra_columns),
        spec.reach.before + 1,
        ["ticker", *by],
    )


def compute_features_from_lookback(
    lookback_bars: DataFrame,
    spec: FeatureSpec = DEFAULT_FEATURE_SPEC,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the last bar of each series from :func:`select_lookback_bars`, with its features."""
    window = Window.partitionBy("ticker", *by).orderBy(*oldest_first())
    flagged = lookback_bars.withColumn("_is_last", lead("date").over(window).isNull())
    return (
        spec.add_columns(flagged, window).filter("_is_last").drop("_is_last", "target")
    )


def compute_latest_features(
    bars: DataFrame, spec: FeatureSpec = DEFAULT_FEATURE_SPEC
) -> DataFrame:
    """Compute features for each ticker's latest bar only, rather than for its full history."""
    return compute_features_from_lookback(select_lookback_bars(bars, spec), spec)


def compute_point_in_time_features(
    archive: DataFrame,
    as_of_times: Sequence[datetime],
    spec: FeatureSpec = DEFAULT_FEATURE_SPEC,
) -> DataFrame:
    """Compute each ticker's latest features at each ``as_of`` time from rows that landed before it.

    Each row is first assigned to the earliest ``as_of`` time at which it is visible. Only the
    lookback bars of each group are replicated to later times, so the archive is shuffled once
    regardless of the number of ``as_of_times``.
    """
    cutoffs = array(*[lit(cutoff) for cutoff in sorted(set(as_of_times))]).cast(
        "array<timestamp>"
    )
    known_at = array_min(F.filter(cutoffs, lambda cutoff: col("landed_at") < cutoff))
    visible = archive.filter(col("landed_at") < array_max(cutoffs))
    candidates = select_lookback_bars(
        visible.withColumn("known_at", known_at), spec, ["known_at"]
    )
    visible_cutoffs = F.filter(cutoffs, lambda cutoff: cutoff >= col("known_at"))
    replicated = candidates.select(
        explode(visible_cutoffs).alias("as_of"), *BAR_COLUMNS
    )
    lookback_bars = get_recent_bars_of_short_series(
        replicated, spec.reach.before + 1, ["ticker", "as_of"]
    )
    return compute_features_from_lookback(lookback_bars, spec, ["as_of"])


def get_last_row_per_day(df: DataFrame) -> DataFrame:
    """Return the last row in series order per ticker and day, with its ``trade_date``."""
    dated = df.withColumn("trade_date", trade_date())
    return top_n_per_group(dated, ["ticker", "trade_date"], newest_first())


def get_latest_scorable_rows(
    features: DataFrame, feature_names: Sequence[str] = FEATURE_NAMES
) -> DataFrame:
    """Return each ticker's latest row with no null features, whether or not it has a label."""
    return top_n_per_group(
        features.filter(all_not_null(feature_names)), ["ticker"], newest_first()
    )


def _average_gain_and_loss(
    change: Column, window: WindowSpec, length: int
) -> dict[str, Column]:
    return {
        "avg_gain": indicators.moving_average(indicators.gain(change), window, length),
        "avg_loss": indicators.moving_average(indicators.loss(change), window, length),
    }
