"""Near-duplicate detection using SimHash with bit-sliced comparison.

Only distinct fingerprints are compared, so exact duplicates add no search cost. The bits are split
into ``radius + 1`` bands. Two fingerprints within the Hamming radius must match on at least one
band, and so share a bucket. Oversized buckets are split recursively on their remaining bits, which
bounds the bucket size without missing any match. Each bucket emits spanning tree edges instead of
all matching pairs, and the edges are merged into connected components.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, collect_list, lit, size

from barmill.llm import bit_slices, tasks
from barmill.llm.components import connected_components
from barmill.llm.frames import doc_id, select_rows_by_rank, row_rank
from barmill.operators.rows import union_by_name
from barmill.runtime import materialize, create_local_df

SHINGLE_SEED = 42
MAX_BUCKET_SIZE = 4096

_SHINGLE_BATCH_SIZE = 2**15
_FINGERPRINT_BATCH_SIZE = 2**14
_BUCKET_KEY_COLUMNS = ["mask", "masked"]


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """Compute the SimHash fingerprint of a UTF-8 text as a signed 64-bit integer.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set
    in the XXH64 hash of more than half of the shingles, counting duplicates. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shifted_words = [
        itertools.islice(words, offset, None)
        for offset in range(min(shingle_words, len(words)))
    ]
    shingles = map(b" ".join, zip(*shifted_words, strict=False))
    hashes = map(xxhash.xxh64_intdigest, shingles, itertools.repeat(SHINGLE_SEED))
    hashes = np.fromiter(hashes, np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = bit_slices.unpack_bits(hashes[start : start + _SHINGLE_BATCH_SIZE])
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    majority_bits = np.packbits(2 * bit_counts > len(hashes), bitorder="little")
    return int.from_bytes(majority_bits.tobytes(), "little", signed=True)


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of each input row.

    Documents are connected if their fingerprints differ in at most ``radius`` bits, and
    ``component_id`` is the smallest id in the connected component. Null, empty and blank texts all
    have fingerprint 0 and are matched like any other text. Duplicate rows are preserved. Rows with
    a null id are matched too, and a component with only such rows has a null ``component_id``.
    """
    fingerprints_df = docs.select(
        doc_id(), _simhash_column(docs.sparkSession, shingle_words)
    )
    return cluster_fingerprints(materialize(fingerprints_df, "simhashes"), radius)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Deduplicate ``docs`` to exactly one row per component, keeping the smallest id.

    Rows with duplicate or null ids are each matched on their own text. A row with a null id is kept
    only if every id in its component is null.
    """
    fingerprints_df = docs.select(
        row_rank(), _simhash_column(docs.sparkSession, shingle_words)
    )
    min_rank = F.min("rank").alias("rank")
    labelled_df = _with_components(
        fingerprints_df.groupBy("fingerprint").agg(min_rank), radius, MAX_BUCKET_SIZE
    )
    return select_rows_by_rank(docs, labelled_df.groupBy("component").agg(min_rank))


def cluster_fingerprints(
    fingerprints_df: DataFrame, radius: int = 3, bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Add ``component_id`` to a DataFrame of (doc_id, fingerprint).

    ``bucket_size`` caps the number of fingerprints per bucket. It does not affect the result.
    """
    distinct_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id")
    )
    labelled_df = materialize(
        _with_components(distinct_df, radius, bucket_size), "components"
    )
    component_ids_df = labelled_df.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    # Materialize first: Spark can only split a skewed join key if both sides are plain scans.
    mapping_df = labelled_df.join(
        materialize(component_ids_df, "component-names"), "component"
    )
    return fingerprints_df.join(mapping_df, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def _simhash_column(spark: SparkSession, shingle_words: int) -> Column:
    hash_text = functools.partial(simhash, shingle_words=shingle_words)
    return tasks.map_texts(spark, lambda texts: map(hash_text, texts), "long").alias(
        "fingerprint"
    )


def _with_components(
    distinct_df: DataFrame, radius: int, bucket_size: int
) -> DataFrame:
    """Add ``component``, the representative fingerprint of each row's connected component."""
    if not 0 <= radius < 64 or bucket_size < 2**radius:
        raise ValueError(
            "the radius must be from 0 to 63, and bucket_size at least 2**radius"
        )
    distinct_df = materialize(distinct_df, "distinct-simhashes")
    buckets_df = _build_candidate_buckets(
        distinct_df.select("fingerprint"), radius, bucket_size
    )
    find_edges = functools.partial(_find_spanning_edges, radius=radius)
    components_df = connected_components(
        tasks.map_batches(buckets_df, find_edges, "left long, right long")
    )
    labelled_df = distinct_df.join(
        components_df.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    return labelled_df.withColumn("component", coalesce("component", "fingerprint"))


def _build_candidate_buckets(
    fingerprints_df: DataFrame, radius: int, bucket_size: int
) -> DataFrame:
    """Group fingerprints into buckets of at most ``bucket_size`` members.

    Any two fingerprints within ``radius`` of each other share at least one bucket.
    """
    spark = fingerprints_df.sparkSession
    pending_df, masks, bucketed_dfs = (
        fingerprints_df.withColumn("mask", lit(0).cast("long")),
        [0],
        [],
    )
    while masks:
        # Masks depend only on the radius, not on the data: each parent has radius + 1 children.
        mask_pairs = [
            (mask, child_mask)
            for mask in masks
            for child_mask in _extend_mask(mask, radius)
        ]
        masks_df = create_local_df(spark, mask_pairs, "mask long, wider long")
        expanded_df = pending_df.join(broadcast(masks_df), "mask")
        entries_df = expanded_df.selectExpr(
            "fingerprint", "wider AS mask", "fingerprint & wider AS masked"
        )
        bucket_sizes_df = entries_df.groupBy(*_BUCKET_KEY_COLUMNS).count()
        oversized_df = materialize(
            bucket_sizes_df.filter(col("count") > bucket_size), "overfull-buckets"
        )
        bucketed_dfs.append(
            entries_df.join(oversized_df, _BUCKET_KEY_COLUMNS, "left_anti")
        )
        pending_df = entries_df.join(oversized_df, _BUCKET_KEY_COLUMNS, "left_semi")
        masks = [row.mask for row in oversized_df.select("mask").distinct().collect()]
    members = collect_list("fingerprint").alias("members")
    buckets_df = (
        union_by_name(bucketed_dfs)
        .repartition(*_BUCKET_KEY_COLUMNS)
        .groupBy(*_BUCKET_KEY_COLUMNS)
        .agg(members)
    )
    return buckets_df.filter(size("members") > 1).select("members")


def _extend_mask(mask: int, radius: int) -> list[int]:
    """Split the bits outside ``mask`` into ``radius + 1`` bands and return the mask plus each."""
    signed_bits = [*(1 << bit for bit in range(63)), -(1 << 63)]
    free_bits = [bit for bit in signed_bits if not mask & bit]
    return [mask + sum(free_bits[band :: radius + 1]) for band in range(radius + 1)]


def _find_spanning_edges(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator:
    for batch in batches:
        bucket_sizes = batch["members"].value_lengths().to_pylist()
        remaining = batch["members"].flatten().to_numpy()
        for chunk in tasks.chunked(bucket_sizes, int, _FINGERPRINT_BATCH_SIZE):
            bucket_ends = np.repeat(np.cumsum(chunk), chunk)
            fingerprints, remaining = np.split(remaining, [len(bucket_ends)])
            roots = bit_slices.find_component_roots(
                fingerprints.view(np.uint64), bucket_ends, radius
            )
            non_root_indices = np.flatnonzero(roots != np.arange(len(roots)))
            yield fingerprints[non_root_indices], fingerprints[roots[non_root_indices]]
