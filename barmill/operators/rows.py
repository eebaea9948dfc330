"""General-purpose row operations that tolerate data skew."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from barmill.runtime import materialize, create_local_df, estimate_sort_partitions

POSITION = "position"

# 2**26 bits; 20 million keys set about a quarter of them.
_BLOOM_FILTER_WORDS = 2**20


def all_not_null(columns: Sequence[str]) -> Column:
    """Return a condition that is true when all ``columns`` are non-null."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return functools.reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs
    )


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of how it is used downstream.

    The optimizer inlines a regular column's expression into every filter that references it. It
    does not inline generator output, so the expression is wrapped in a one-element ``explode``.
    """
    return df.withColumn(name, explode(array(expr)))


def repartition_for_sort(df: DataFrame, n_rows: int, *key_columns: str) -> DataFrame:
    """Repartition by ``key_columns`` if the estimated ``n_rows`` is too large for one sort task."""
    n_partitions = estimate_sort_partitions(df.sparkSession, n_rows)
    return df.repartition(n_partitions, *key_columns) if n_partitions else df


def ticker_bucket(n_buckets: int) -> Column:
    """Hash the ticker to a bucket ID in ``[0, n_buckets)``."""
    return pmod(xxhash64("ticker"), lit(n_buckets)).cast("int")


def sift(
    df: DataFrame, lookup_df: DataFrame, key_columns: Sequence[str | Column]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be in ``lookup_df`` and rows whose key is definitely not.

    Keys are checked against a broadcast Bloom filter of bounded size, so ``df`` is not shuffled.
    The key columns must have the same types on both sides. Null keys match each other.
    """
    key_hash = xxhash64(*key_columns)
    word_index = pmod(shiftright(key_hash, 6), lit(_BLOOM_FILTER_WORDS))
    bit_index = key_hash.bitwiseAND(63).cast("int")
    mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index)
    bitmap_df = lookup_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    joined_df = df.withColumn("_word", word_index).join(
        broadcast(bitmap_df), "_word", "left"
    )
    is_set = bit_get("_bits", bit_index).eqNullSafe(1)
    return tuple(
        joined_df.filter(condition).select(*df.columns)
        for condition in (is_set, ~is_set)
    )


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str | Column],
    order_by: Sequence[Column],
    n: int = 1,
    rank_column: str | None = None,
) -> DataFrame:
    """Keep the first ``n`` rows of each group.

    Spark applies the rank limit in each task before the shuffle, so even a skewed group shuffles
    at most ``n`` rows per task.
    """
    rank_name = rank_column or "_rank"
    ranked_df = df.withColumn(
        rank_name, row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    )
    return ranked_df.filter(col(rank_name) <= n).drop("_rank")


def with_global_position(df: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
    """Add a zero-based global row number in the given order, without a single-partition sort.

    A distributed sort range-partitions the rows, and each partition is numbered independently. The
    result is materialized because rerunning the sort would pick different partition boundaries.
    Only one offset per partition is collected and broadcast to make the local numbers global.
    """
    local_id_columns = {
        "_range": spark_partition_id(),
        "_number": monotonically_increasing_id(),
    }
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(local_id_columns), "sorted"
    )
    partition_stats = (
        sorted_df.groupBy("_range").agg(F.min("_number"), count("*")).collect()
    )
    offsets, rows_before = [], 0
    for partition_id, min_local_id, n_rows in sorted(partition_stats):
        offsets.append((partition_id, rows_before - min_local_id))
        rows_before += n_rows
    offsets_df = create_local_df(df.sparkSession, offsets, "_range int, _offset bigint")
    position = col("_number") + col("_offset")
    return sorted_df.join(broadcast(offsets_df), "_range").select(
        *df.columns, position.alias(POSITION)
    )
