"""Split complete feature rows by trading day into skipped, training and validation sets."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    sequence,
    size,
    when,
)

from barmill.errors import FeatureMismatchError, InsufficientHistoryError
from barmill.functions.times import trade_date
from barmill.operators.rows import all_not_null
from barmill.runtime import create_local_df
from barmill.schemas import BAR_COLUMNS, MONTH, SKIP, TRAIN, VALID

_CALENDAR_SCHEMA = (
    "trade_date date, date_idx int, split string, omitted_fold int, n_rows bigint"
)
_HELPER_COLUMNS = (
    "trade_date",
    MONTH,
    "date_idx",
    "split",
    "omitted_fold",
    "fold",
    "weight",
    "label_dates",
    "added_in",
)


@dataclass(frozen=True)
class SplitConfig:
    """Settings for the chronological train/validation split.

    The first ``skip_days`` are skipped, the last ``valid_days`` are used for validation, and the
    rest for training. Folds are interleaved: each omits every ``n_folds``-th training day, so all
    folds span the full training period.
    """

    skip_days: int = 100
    valid_days: int = 60
    n_folds: int = 5

    def __post_init__(self) -> None:
        if self.skip_days < 0 or self.valid_days < 1 or self.n_folds < 2:
            raise ValueError("need skip_days >= 0, valid_days >= 1 and n_folds >= 2")

    @property
    def min_days(self) -> int:
        """Minimum trading days required. Two training days leave every fold with at least one."""
        return self.skip_days + self.valid_days + 2


DEFAULT_SPLIT_CONFIG = SplitConfig()


class TradingDay(NamedTuple):
    """One row of the trading calendar. ``date_idx`` is 1-based."""

    trade_date: date
    date_idx: int
    split: str
    omitted_fold: int | None
    n_rows: int


def drop_incomplete_rows(features: DataFrame) -> DataFrame:
    """Drop rows with any null, such as from warm-up, a gap in a window or a pending label."""
    return features.filter(all_not_null(features.columns))


def get_feature_columns(df: DataFrame) -> list[str]:
    """Return the model input columns, excluding the bar, label and helper columns."""
    excluded = {*BAR_COLUMNS, "target", *_HELPER_COLUMNS}
    return [name for name in df.columns if name not in excluded]


def require_features(available: Sequence[str], required: Sequence[str]) -> None:
    """Raise :class:`FeatureMismatchError` listing any required features that are missing."""
    if missing := [name for name in required if name not in available]:
        raise FeatureMismatchError(f"the feature table lacks: {', '.join(missing)}")


class TrainingData:
    """The complete rows of a stored feature table, with a trading calendar shared by all tickers.

    The calendar has one row per trading day, about 250 a year regardless of ticker count, so it is
    kept on the driver and broadcast. Raises :class:`InsufficientHistoryError` if it is too short.

    Set ``is_complete`` if the table has no nulls, to skip the null check that reads every column.
    """

    def __init__(
        self,
        features: DataFrame,
        rule: SplitConfig = DEFAULT_SPLIT_CONFIG,
        is_complete: bool = False,
    ) -> None:
        self.spark = features.sparkSession
        self.rule = rule
        self.features = get_feature_columns(features)
        self._complete = features if is_complete else drop_incomplete_rows(features)
        daily_counts = sorted(self._complete.groupBy(trade_date()).count().collect())
        if len(daily_counts) < rule.min_days:
            raise InsufficientHistoryError(
                f"found {len(daily_counts)} trading days with complete feature rows, "
                f"but skipping {rule.skip_days} and validating on {rule.valid_days} "
                f"takes at least {rule.min_days}"
            )
        train_range = range(rule.skip_days, len(daily_counts) - rule.valid_days)
        self.days = []
        for index, (day, n_rows) in enumerate(daily_counts):
            split = (
                TRAIN
                if index in train_range
                else SKIP if index < train_range.start else VALID
            )
            omitted_fold = (
                train_range.index(index) % rule.n_folds if split == TRAIN else None
            )
            self.days.append(TradingDay(day, index + 1, split, omitted_fold, n_rows))

    def calendar(self) -> DataFrame:
        """Return the trading calendar as a DataFrame; see :class:`TradingDay`."""
        return create_local_df(self.spark, self.days, _CALENDAR_SCHEMA)

    def dates(self, *splits: str) -> list[date]:
        """Return the trading days of the given splits in chronological order."""
        return [day.trade_date for day in self.days if day.split in splits]

    def rows(self, *splits: str) -> DataFrame:
        """Return the complete rows of the given splits (default: all) with calendar columns."""
        df = self._complete.withColumn("trade_date", trade_date())
        calendar_df = self.calendar()
        if splits:
            df = _filter_date_range(df, self.dates(*splits)[0], self.dates(*splits)[-1])
            calendar_df = calendar_df.filter(col("split").isin(*splits))
        joined_df = df.join(broadcast(calendar_df), "trade_date")
        return joined_df.select(*df.columns, "date_idx", "split", "omitted_fold").drop(
            MONTH
        )

    def design_matrix(self) -> DataFrame:
        """Return each ``fold``'s training and validation rows with features, label and unit weight."""
        fold_rows_df = self.rows(TRAIN, VALID).withColumn("fold", self._each_fold())
        return fold_rows_df.filter(~col("fold").eqNullSafe(col("omitted_fold"))).select(
            "fold",
            "split",
            *BAR_COLUMNS,
            *self.features,
            "target",
            lit(1.0).alias("weight"),
        )

    def split_summary(self) -> DataFrame:
        """Return the date range and the day, row and ticker counts of each split."""
        days_by_split = self.calendar().groupBy("split")
        ticker_counts_df = (
            self.rows()
            .groupBy("split")
            .agg(count_distinct("ticker").alias("n_tickers"))
        )
        return days_by_split.agg(
            F.min("trade_date").alias("first_day"),
            F.max("trade_date").alias("last_day"),
            count("*").alias("n_days"),
            F.sum("n_rows").alias("n_rows"),
        ).join(ticker_counts_df, "split")

    def fold_days(self) -> DataFrame:
        """Return the training days of each ``fold``."""
        days_df = self.calendar().withColumn("fold", self._each_fold())
        return days_df.filter(col("fold") != col("omitted_fold")).select(
            "fold", "trade_date"
        )

    def fold_sizes(self) -> DataFrame:
        """Count each fold's training days and its training, omitted and validation rows."""

        def count_rows_where(condition: Column) -> Column:
            return F.sum(when(condition, col("n_rows")).otherwise(0))

        is_omitted = col("fold") == col("omitted_fold")
        days_by_fold = (
            self.calendar().withColumn("fold", self._each_fold()).groupBy("fold")
        )
        return days_by_fold.agg(
            count_if(~is_omitted).alias("n_train_days"),
            count_rows_where(~is_omitted).alias("n_train"),
            count_rows_where(is_omitted).alias("n_omitted"),
            count_rows_where(col("split") == VALID).alias("n_valid"),
        )

    def _each_fold(self) -> Column:
        return explode(sequence(lit(0), lit(self.rule.n_folds - 1)))


def find_label_overlaps(data: TrainingData) -> DataFrame:
    """Return training rows whose label overlaps the validation period. Requires ``label_dates``."""
    valid_start = lit(data.dates(VALID)[0]).cast("timestamp_ntz")
    train_df = data.rows(TRAIN).select(
        *BAR_COLUMNS,
        array_max("label_dates").alias("label_date"),
        size(F.filter("label_dates", lambda ts: ts >= valid_start)).alias(
            "bars_inside"
        ),
    )
    return train_df.filter(col("label_date") >= valid_start)


def _filter_date_range(df: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Filter on literal date bounds, which allow partition pruning where a calendar join does not."""
    start, end = (
        lit(day).cast("timestamp_ntz") for day in (first_day, last_day + timedelta(1))
    )
    if MONTH in df.columns:
        df = df.filter(
            col(MONTH).between(first_day.replace(day=1), last_day.replace(day=1))
        )
    return df.filter((col("date") >= start) & (col("date") < end))
