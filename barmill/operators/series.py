"""Exact, skew-tolerant window functions over each ticker's time series.

Most tickers have a few hundred rows, but one that is polled all day can account for much of the
table. A plain ``partitionBy("ticker")`` would send all of its rows to one task. Here, short series
take a single shuffle, while long (skewed) series are split into segments that overlap by the window
extent. Both paths produce the same result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    dense_rank,
    desc,
    desc_nulls_first,
    explode,
    floor,
    last,
    max_by,
    rank,
    row_number,
    sequence,
    struct,
    when,
)

from barmill.operators.rows import (
    POSITION,
    top_n_per_group,
    repartition_for_sort,
    ticker_bucket,
    union_by_name,
    with_global_position,
)
from barmill.runtime import materialize, estimate_sort_partitions
from barmill.schemas import SERIES_COLUMNS

MAX_ROWS_SETTING = "spark.barmill.series.maxRows"
DEFAULT_MAX_ROWS = 100_000

# Keep segments well below the row limit, so a ticker just above it still spans several tasks.
_SEGMENTS_PER_LIMIT = 8
_MAX_NAMED_TICKERS = 1_000


@dataclass(frozen=True)
class WindowExtent:
    """The number of rows a window computation reads before and after the current row.

    ``carried`` names a forward-filled column, which needs its latest non-null value with unbounded
    lookback.
    """

    before: int = 0
    after: int = 0
    carried: str | None = None


@dataclass(frozen=True)
class _SkewSplit:
    """A table's rows, split into short and long (skewed) ticker series."""

    short: DataFrame
    n_short: int
    long: DataFrame | None = None
    segment_rows: int = 0
    n_tasks: int = 0


def oldest_first(columns: Sequence[str] = SERIES_COLUMNS) -> list[Column]:
    """Return the series sort order: ascending by time, then by measures, with nulls last."""
    return [asc_nulls_last(name) for name in columns]


def newest_first() -> list[Column]:
    """Return the reverse of the series sort order."""
    return [desc_nulls_first(name) for name in SERIES_COLUMNS]


def apply_series_window(
    rows: DataFrame,
    window_fn: Callable[[DataFrame, WindowSpec], DataFrame],
    extent: WindowExtent,
    order: Sequence[str] = SERIES_COLUMNS,
    least: Sequence[str] = (),
    n_buckets: int | None = None,
) -> DataFrame:
    """Apply ``window_fn(rows, window)`` to each ticker's rows, deduplicated on ``order``.

    ``window_fn`` adds columns and must preserve its input columns. These include ``position``, a
    consecutive row number within each ticker. Duplicates may differ in the ``least`` columns, for
    which the minimum is kept. With ``n_buckets``, all short series in a partition share one
    ``ticker_bucket``, so the result can be written to a matching bucketed table without a shuffle.
    """
    split = _split_skewed_tickers(rows)
    short_df, partition_keys = _repartition_short_series(split, n_buckets)
    series_window = Window.partitionBy(*partition_keys).orderBy(*oldest_first(order))
    duplicates_window = series_window.rangeBetween(Window.currentRow, Window.currentRow)
    # The sort makes duplicates adjacent, so dropping them here is cheaper than a distinct().
    window_columns = {
        **{name: F.min(name).over(duplicates_window) for name in least},
        POSITION: dense_rank().over(series_window).cast("bigint"),
        "_is_first_copy": row_number().over(series_window)
        == rank().over(series_window),
    }
    numbered_df = (
        short_df.withColumns(window_columns)
        .filter("_is_first_copy")
        .drop("_is_first_copy")
    )
    result_dfs = [window_fn(numbered_df, series_window).drop("_task")]
    if split.long is not None:
        numbered_df = with_global_position(
            _deduplicate(split.long, least), ["ticker", *oldest_first(order)]
        )
        segments_df = _explode_overlapping_segments(
            numbered_df, extent, split.segment_rows
        )
        # Assigning segments round-robin balances the partitions better than hash partitioning.
        segments_df = segments_df.repartitionById(split.n_tasks, "_segment")
        windowed_df = window_fn(
            segments_df, Window.partitionBy("_segment", "ticker").orderBy(POSITION)
        )
        is_primary_segment = col("_segment") == _segment_at(0, split.segment_rows)
        result_dfs.append(windowed_df.filter(is_primary_segment).drop("_segment"))
    return union_by_name(result_dfs).drop(POSITION)


def aggregate_series(
    rows: DataFrame,
    aggregate_fn: Callable[[DataFrame, Sequence[str]], DataFrame],
    n_buckets: int,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Aggregate each ticker with ``aggregate_fn(rows, keys)``, which must group within ``keys``.

    The result is partitioned as in :func:`apply_series_window`. Long series are partially aggregated
    before the shuffle, so no group has to fit in one task. If ``rows`` is expensive to compute, pass
    a cheaper table with at least as many rows per ticker as ``sized_by`` to size the partitions.
    """
    split = _split_skewed_tickers(rows, sized_by)
    result_dfs = [
        aggregate_fn(*_repartition_short_series(split, n_buckets)).drop("_task")
    ]
    if split.long is not None:
        result_dfs.append(aggregate_fn(split.long, ["ticker"]))
    return union_by_name(result_dfs)


def get_recent_bars(
    bars_df: DataFrame, length: int, series_keys: Sequence[str]
) -> DataFrame:
    """Return the distinct bars needed to compute features for the latest bar of each series.

    These are the last ``length`` bars with a close and the last ``length`` with a null close, which
    covers the actual end of the series and the close that is forward-filled into it. Reapplying
    this after appending bars gives the same result as applying it to the full history.
    """
    split = _split_skewed_tickers(bars_df)
    result_dfs = [
        get_recent_bars_of_short_series(split.short, length, series_keys, split.n_short)
    ]
    if split.long is not None:
        group_keys = [*series_keys, col("close").isNull()]
        result_dfs.append(
            top_n_per_group(split.long.distinct(), group_keys, newest_first(), length)
        )
    return union_by_name(result_dfs)


def get_recent_bars_of_short_series(
    bars_df: DataFrame, length: int, series_keys: Sequence[str], n_rows: int = 0
) -> DataFrame:
    """Variant of :func:`get_recent_bars` for series that are known to fit in one task."""
    window = Window.partitionBy(*series_keys, col("close").isNull()).orderBy(
        *newest_first()
    )
    n_partitions = estimate_sort_partitions(bars_df.sparkSession, n_rows)
    partitioned_df = (
        bars_df.repartition(n_partitions, "ticker")
        if n_partitions
        else bars_df.repartition(*series_keys)
    )
    ranked_df = partitioned_df.withColumn("_age", dense_rank().over(window))
    return ranked_df.filter(col("_age") <= length).drop("_age").distinct()


def _split_skewed_tickers(
    rows: DataFrame, sized_by: DataFrame | None = None
) -> _SkewSplit:
    """Count rows per ticker and separate out the tickers that are too large for one task."""
    spark = rows.sparkSession
    max_rows = int(spark.conf.get(MAX_ROWS_SETTING, str(DEFAULT_MAX_ROWS)))
    sizing_df = rows if sized_by is None else sized_by
    counts_df, exceeds_limit = (
        sizing_df.groupBy("ticker").count(),
        col("count") > max_rows,
    )
    # All short series are aggregated into a single row, which sorts first.
    totals = counts_df.groupBy(
        exceeds_limit.alias("is_over"), when(exceeds_limit, col("ticker"))
    )
    totals = totals.agg(F.sum("count").alias("n_rows")).orderBy(
        "is_over", desc("n_rows")
    )
    group_sizes = totals.take(_MAX_NAMED_TICKERS + 2)
    n_short = sum(n_rows for is_skewed, _, n_rows in group_sizes if not is_skewed)
    skewed_counts = {
        ticker: n_rows for is_skewed, ticker, n_rows in group_sizes if is_skewed
    }
    if not skewed_counts:
        return _SkewSplit(rows, n_short)
    if len(skewed_counts) <= _MAX_NAMED_TICKERS:
        is_long = col("ticker").isNotNull() & col("ticker").isin(
            [*skewed_counts.keys() - {None}]
        )
        short_df = rows.filter(~is_long)
        long_df = rows.filter(is_long)
        n_long = sum(skewed_counts.values())
    else:
        # Too many tickers for an IN filter. Materialize them so Spark can decide whether to broadcast.
        counts_df = materialize(counts_df.filter(exceeds_limit), "long-tickers")
        short_df, long_df = (
            rows.join(counts_df, "ticker", how) for how in ("left_anti", "left_semi")
        )
        n_long = counts_df.agg(F.sum("count")).first()[0]
    return _SkewSplit(
        short=short_df,
        n_short=n_short,
        long=long_df,
        # The square root keeps a ticker's segment count from outgrowing the segment size.
        segment_rows=max(
            max_rows // _SEGMENTS_PER_LIMIT, math.isqrt(max(skewed_counts.values()))
        ),
        n_tasks=estimate_sort_partitions(spark, n_long)
        or spark.sparkContext.defaultParallelism,
    )


def _repartition_short_series(
    split: _SkewSplit, n_buckets: int | None
) -> tuple[DataFrame, list[str]]:
    """Repartition short series to sort in memory, and return them with their partition keys."""
    if n_buckets is None:
        return repartition_for_sort(split.short, split.n_short, "ticker"), ["ticker"]
    spark = split.short.sparkSession
    min_partitions = (
        estimate_sort_partitions(spark, split.n_short)
        or spark.sparkContext.defaultParallelism
    )
    n_partitions = math.ceil(min_partitions / n_buckets) * n_buckets
    bucketed_df = split.short.withColumn("_task", ticker_bucket(n_partitions))
    return bucketed_df.repartitionById(n_partitions, "_task"), ["ticker", "_task"]


def _deduplicate(rows: DataFrame, least: Sequence[str]) -> DataFrame:
    if not least:
        return rows.distinct()
    grouped = rows.groupBy(*rows.drop(*least).columns)
    return grouped.agg(*[F.min(name).alias(name) for name in least])


def _segment_at(offset: int, segment_rows: int) -> Column:
    """Return the primary segment ID of the row at ``offset`` from the current row."""
    return floor((col(POSITION) + offset) / segment_rows).cast("int")


def _explode_overlapping_segments(
    numbered_df: DataFrame, extent: WindowExtent, segment_rows: int
) -> DataFrame:
    """Replicate each row into every segment whose window frames include it."""
    first_segment = _segment_at(-extent.after, segment_rows)
    last_segment = _segment_at(extent.before, segment_rows)
    segments_df = numbered_df.withColumn(
        "_segment", explode(sequence(first_segment, last_segment))
    )
    if extent.carried is None:
        return segments_df

    # Seed each segment with the latest row before its overlap that has a non-null carried value.
    # It sorts first, so it feeds the forward fill but is outside the frames of the segment's own rows.
    non_null_position = when(col(extent.carried).isNotNull(), col(POSITION))
    seed_candidates_df = numbered_df.groupBy(
        (last_segment + 1).alias("_segment"), "ticker"
    ).agg(max_by(struct(*numbered_df.columns), non_null_position).alias("row"))
    cumulative_window = Window.partitionBy("ticker").orderBy("_segment")
    seeds_df = seed_candidates_df.select(
        "_segment", last("row", ignorenulls=True).over(cumulative_window).alias("row")
    )
    return segments_df.unionByName(
        seeds_df.filter(col("row").isNotNull()).select("row.*", "_segment")
    )
