"""Exact deduplication with Patricia tries: select one canonical document per distinct text.

1. Each scan task combines its local duplicates in a trie and emits one *partial group* per
   distinct text (identified by the ``claim`` column).
2. Partial groups are shuffled by length and content hash, without their member lists. Each text
   is therefore shuffled about once per scan task, regardless of how many duplicates it has.
3. Each partition inserts the full texts into a trie, whose terminal nodes determine the canonical
   documents. Hashes are only used for partitioning, so a collision never merges different texts.
4. For a per-row report, the merged groups are joined back to the members of each partial group.
   Dropping duplicates only needs the canonical rows, so it does not materialize partial groups.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, monotonically_increasing_id

from barmill.llm import tasks
from barmill.llm.frames import (
    RANK_SCHEMA,
    KeepPolicy,
    doc_id,
    id_sort_key,
    select_rows_by_rank,
    row_rank,
)
from barmill.llm.radix_trie import KeyStats, merge_with_spill, merge_in_memory
from barmill.runtime import materialize, new_scratch_path, scratch_scope
from barmill.sources import parquet

MAX_TRIE_BYTES = 2**26

_PARTIAL_GROUP_SCHEMA = (
    f"route binary, text binary, rank {RANK_SCHEMA}, copies long, members array<long>"
)
_MERGED_GROUP_SCHEMA = (
    f"claims array<long>, rank {RANK_SCHEMA}, group_size long, digest binary"
)

# A trie key is the partition key (hash and length in hexadecimal) followed by the text. The hash
# prefix balances the sizes of the subtrees, which are the units of spilling.
_PARTITION_KEY_LENGTH = 24


def find_exact_duplicates(
    docs: DataFrame,
    keep: KeepPolicy = "smallest",
    ignore_case: bool = False,
    max_trie_bytes: int = MAX_TRIE_BYTES,
) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept and the text's SHA-256 ``digest`` per input row.

    Texts are compared byte for byte, after lowercasing A-Z if ``ignore_case`` is set. Null text is
    treated as empty. The canonical row of a group has the smallest or largest id, depending on
    ``keep``. Every row counts towards ``group_size``, and repeats of the canonical row are all
    marked as kept. A null id is canonical only if its group has no other id. Each task's trie is
    limited to roughly ``max_trie_bytes``.
    """
    spark = docs.sparkSession
    partial_groups = _build_partial_groups(docs, keep, ignore_case, max_trie_bytes)
    keep_id = id_sort_key(col("rank.number"), keep)
    result_folder = new_scratch_path(spark, "owners")
    # The partial groups contain every distinct text, so delete them once the result is written.
    with scratch_scope(spark):
        partial_groups = materialize(
            partial_groups.withColumn("claim", monotonically_increasing_id()), "claims"
        )
        merged_groups = _merge_partial_groups(
            partial_groups, max_trie_bytes
        ).withColumn("claim", explode("claims"))
        members = partial_groups.select("claim", "members").join(
            merged_groups.drop("claims"), "claim"
        )
        report = members.withColumn("doc_id", explode("members")).select(
            "doc_id",
            keep_id.alias("keep_id"),
            "group_size",
            col("doc_id").eqNullSafe(keep_id).alias("kept"),
            "digest",
        )
        return parquet.overwrite_table(report, result_folder)


def drop_exact_duplicates(
    docs: DataFrame,
    keep: KeepPolicy = "smallest",
    ignore_case: bool = False,
    max_trie_bytes: int = MAX_TRIE_BYTES,
) -> DataFrame:
    """Return exactly one canonical row of ``docs`` per :func:`find_exact_duplicates` group.

    Rows with a duplicate or null id are each deduplicated by their own text.
    """
    partial_groups = _build_partial_groups(
        docs, keep, ignore_case, max_trie_bytes
    ).withColumn("claim", lit(0))
    return select_rows_by_rank(
        docs, _merge_partial_groups(partial_groups, max_trie_bytes), keep
    )


def _build_partial_groups(
    docs: DataFrame, keep: KeepPolicy, ignore_case: bool, max_bytes: int
) -> DataFrame:
    combine_fn = functools.partial(
        _combine_partition, ignore_case=ignore_case, max_bytes=max_bytes
    )
    return tasks.map_batches(
        docs.select(doc_id(), row_rank(keep), tasks.encode_utf8()),
        combine_fn,
        _PARTIAL_GROUP_SCHEMA,
    )


def _merge_partial_groups(partial_groups: DataFrame, max_bytes: int) -> DataFrame:
    spill_folder = new_scratch_path(partial_groups.sparkSession, "subtrees")
    reduce_fn = functools.partial(
        _reduce_partition, max_bytes=max_bytes, spill_folder=spill_folder
    )
    return tasks.map_batches(
        partial_groups.drop("members").repartition("route"),
        reduce_fn,
        _MERGED_GROUP_SCHEMA,
    )


def _combine_partition(
    batches: Iterator[pa.RecordBatch], ignore_case: bool, max_bytes: int
) -> Iterator:
    entries = (
        (
            _build_trie_key(text.lower() if ignore_case else text),
            KeyStats((*rank.values(),), 1, [member_id]),
        )
        for member_id, rank, text in tasks.iter_rows(batches)
    )
    for chunk in tasks.chunked(merge_in_memory(entries, max_bytes), _key_length):
        partial_groups = [
            (
                key[:_PARTITION_KEY_LENGTH],
                key[_PARTITION_KEY_LENGTH:],
                stats.smallest,
                stats.copies,
                stats.members,
            )
            for key, stats in chunk
        ]
        yield zip(*partial_groups, strict=True)


def _reduce_partition(
    batches: Iterator[pa.RecordBatch], max_bytes: int, spill_folder: str
) -> Iterator:
    entries = (
        (
            partition_key + text,
            KeyStats((*rank.values(),), n_copies, [partial_group_id]),
        )
        for partition_key, text, rank, n_copies, partial_group_id in tasks.iter_rows(
            batches
        )
    )
    for chunk in tasks.chunked(
        merge_with_spill(entries, max_bytes, spill_folder), _key_length
    ):
        merged_groups = [
            (stats.members, stats.smallest, stats.copies, _text_digest(key))
            for key, stats in chunk
        ]
        yield zip(*merged_groups, strict=True)


def _build_trie_key(text: bytes) -> bytes:
    return b"%016x%08x%b" % (xxhash.xxh3_64_intdigest(text), len(text), text)


def _key_length(entry: tuple[bytes, KeyStats]) -> int:
    return len(entry[0])


def _text_digest(key: bytes) -> bytes:
    return hashlib.sha256(memoryview(key)[_PARTITION_KEY_LENGTH:]).digest()
