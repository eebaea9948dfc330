"""Size-balanced sharding by range partitioning, with split points from size-weighted samples.

Documents are ordered by text hash and then by id, which randomises the corpus order but keeps
identical texts adjacent. The key space is split into many small ranges, and each shard is a run of
consecutive ranges. No task has to hold a whole shard, and only DataFrame expressions are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    get,
    greatest,
    least,
    lit,
    octet_length,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from barmill.llm.frames import doc_id, pack_row, text_or_empty
from barmill.runtime import materialize

RECORD_OVERHEAD_BYTES = 16

# Beyond this count, ranges get larger instead of more numerous, which bounds every broadcast table.
_MAX_RANGES = 2**19
_FAN_OUT = 128
_SAMPLES_PER_RANGE = 32


def shard_documents(
    docs: DataFrame,
    n_shards: int,
    tolerance: float = 0.01,
    max_range_bytes: int = 2**27,
    seed: int = 42,
) -> DataFrame:
    """Add ``size``, ``shard`` (0-based) and ``slot`` (0-based row number in the shard) to each row.

    A row's size is the UTF-8 length of its text plus 16, so null and empty texts have size 16. Each
    shard differs from the mean size by at most ``tolerance`` times that mean plus the largest
    document. Identical texts share a shard unless balancing requires splitting them across adjacent
    shards. Duplicate rows get consecutive slots, and null ids sort first. Some shards are empty if
    there are too few documents. The result does not depend on input partitioning or row order.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    records_df = docs.select(
        pack_row(docs, "size", "shard", "slot"),
        struct(xxhash64(lit(seed), text_or_empty()).alias("content"), doc_id()).alias(
            "key"
        ),
        (octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD_BYTES).alias(
            "size"
        ),
    )
    key_sizes_df = records_df.groupBy("key").agg(
        F.sum("size").alias("size"), count("*").alias("rows")
    )
    keys_df = materialize(key_sizes_df, "shard-keys")
    total_bytes = keys_df.agg(F.sum("size")).first()[0] or 1
    size_limit = max(
        min(tolerance * total_bytes / n_shards, max_range_bytes),
        total_bytes / _MAX_RANGES,
    )

    levels, ranges_df = _split_oversized_ranges(keys_df, size_limit, seed)
    assigned_df = _assign_ranges(records_df, levels).join(
        broadcast(_assign_ranges_to_shards(ranges_df, n_shards, total_bytes)), "range"
    )
    row_number = F.row_number().over(Window.partitionBy("range").orderBy("key"))
    return assigned_df.select(
        "row.*", "size", "shard", (col("first_slot") + row_number - 1).alias("slot")
    )


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write Parquet to a new ``folder``, partitioned by shard, with each file sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )


def _split_oversized_ranges(
    keys_df: DataFrame, size_limit: float, seed: int
) -> tuple[list[DataFrame], DataFrame]:
    """Split ranges until none is oversized. Return the split points per level and the final ranges.

    Sampling is only used to choose split points. Range sizes are computed exactly from all rows.
    """
    levels: list[DataFrame] = []
    while True:
        assigned_df = _assign_ranges(keys_df, levels)
        range_stats_df = assigned_df.groupBy("range").agg(
            F.sum("size").alias("bytes"),
            F.sum("rows").alias("rows"),
            F.max("size").alias("most"),
        )
        ranges_df = materialize(range_stats_df, "shard-ranges")
        # A document cannot be split, so exclude each range's largest one from the size check.
        oversized_df = ranges_df.selectExpr("range", "bytes - most AS bytes").filter(
            col("bytes") > size_limit
        )
        if oversized_df.isEmpty():
            return levels, ranges_df
        keys_to_split_df = assigned_df.join(broadcast(oversized_df), "range")
        levels.append(
            materialize(
                _sample_split_points(keys_to_split_df, size_limit, seed + len(levels)),
                "splitters",
            )
        )


def _assign_ranges(df: DataFrame, levels: Sequence[DataFrame]) -> DataFrame:
    """Add ``range``, each key's path through the levels of split points. Paths keep key order."""
    df = df.withColumn("range", array(lit(0)))
    for split_points_df in levels:
        child_index = array_size(
            F.filter("splitters", lambda split_point: split_point <= col("key"))
        )
        child_range = array_append("range", coalesce(child_index, lit(0)))
        df = df.join(broadcast(split_points_df), "range", "left")
        df = df.withColumn("range", child_range).drop("splitters")
    return df


def _sample_split_points(keys_df: DataFrame, size_limit: float, seed: int) -> DataFrame:
    """Choose each range's split points from the quantiles of a size-weighted sample of its keys."""
    # Target half the limit to allow for sampling error, so that few ranges need another level.
    n_subranges = least(ceil(2 * col("bytes") / size_limit), lit(_FAN_OUT))
    stride = col("bytes") / (n_subranges * _SAMPLES_PER_RANGE)
    uniform = shiftrightunsigned(xxhash64(lit(seed), "key"), 11) / 2**53
    sample_df = keys_df.filter(uniform * stride < col("size"))

    weight = greatest("size", stride)
    ordered_window = Window.partitionBy("range").orderBy("key")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    midpoint = (F.sum(weight).over(ordered_window) - weight / 2) / F.sum(weight).over(
        full_window
    )
    ranked_df = sample_df.withColumn("quantile", floor(n_subranges * midpoint))
    bounds_df = ranked_df.groupBy("range", "quantile").agg(F.min("key").alias("key"))
    range_bounds_df = bounds_df.groupBy("range").agg(
        sort_array(collect_list("key")).alias("cuts")
    )
    split_points = F.slice(transform("cuts", _align_split_point), 2, _FAN_OUT)
    return range_bounds_df.select("range", split_points.alias("splitters"))


def _align_split_point(cut: Column, index: Column) -> Column:
    """Move the first split point in a run of identical texts to the start of that run.

    As a result, only runs large enough to contain several split points are split.
    """
    matches_previous = get("cuts", index - 1)["content"] == cut["content"]
    return cut.withField("doc_id", when(matches_previous, cut["doc_id"]))


def _assign_ranges_to_shards(
    ranges_df: DataFrame, n_shards: int, total_bytes: int
) -> DataFrame:
    """Assign each range to the shard containing its byte midpoint, and compute its first slot."""
    midpoint = F.sum("bytes").over(Window.orderBy("range")) - col("bytes") / 2
    assigned_df = ranges_df.withColumn(
        "shard", floor(midpoint / total_bytes * n_shards).cast("int")
    )
    cumulative_rows = F.sum("rows").over(Window.partitionBy("shard").orderBy("range"))
    return assigned_df.select(
        "range", "shard", (cumulative_rows - col("rows")).alias("first_slot")
    )
