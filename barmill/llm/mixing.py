"""Weighted mixing of data sources, in blocks with a fixed number of words.

Each source's documents are concatenated and split into blocks. Every output shard samples how many
blocks to take from each source. A source's draws are numbered, a permutation maps each number to a
block index, and a join on that index fetches the block. Blocks are lists of word spans, so only
word counts are needed until the mixture is requested as blocks or as documents.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from barmill.llm import mix_plan, tasks
from barmill.llm.frames import doc_id, deduplicate_by_key, pack_row, text_or_empty
from barmill.runtime import materialize, create_local_df

MAX_SOURCES = 100_000
DOCUMENT_SEPARATOR = "\n\n"

_RUN_SCHEMA = (
    "shard int, shard_blocks long, first_slot long, n_draws long, first_draw long, "
    "source_index int, source_size long, source_taken long"
)
_SLOT_SCHEMA = (
    "shard int, slot long, source_index int, epoch long, block long, block_length long"
)
_SLOT_BATCH_SIZE = 2**16
# A document's position in its source. Unlike doc_id, this is unique among documents with words.
_POSITION_COLUMNS = ["source_index", "offset", "size"]


@dataclass(frozen=True)
class MixConfig:
    """Settings to sample ``budget`` times the corpus's words, each at most ``max_epochs`` times."""

    budget: float = 1.0
    max_epochs: int = 1
    block_words: int = 1024
    n_shards: int = 64
    seed: int = 42

    def __post_init__(self) -> None:
        if self.budget < 0 or min(self.max_epochs, self.block_words, self.n_shards) < 1:
            raise ValueError(
                f"{self} needs a budget of 0 or more and counts of 1 or more"
            )


def list_sources(docs: DataFrame) -> list[str | None]:
    """Return the distinct source names, sorted by code point with null last."""
    return [row.source for row in _collect_by_source(docs.select("source").distinct())]


class Mixture:
    """A mixture of ``docs`` in which ``weights`` sets each ``source``'s share of the words.

    Words are split on ASCII whitespace. Every source contributes exactly its target, rounded to a
    whole word, because its last block is truncated to fit. A null source is treated like any other,
    and a source without a weight contributes nothing. Null and empty texts have no words and are
    never sampled. Duplicate rows and rows with a null id each count as a separate document. The
    result depends on the rows and the seed, not on their partitioning or order.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Mapping[str | None, float],
        rule: MixConfig = MixConfig(),
    ) -> None:
        if not all(0 <= weight < np.inf for weight in weights.values()):
            raise ValueError("weights must be finite and not negative")
        self._docs = docs
        self._rule = rule
        self._spark = docs.sparkSession
        size = regexp_count(text_or_empty(), lit(r"\S+")).cast("long").alias("size")
        word_counts = materialize(
            docs.select(doc_id(), self._key(), "source", size), "word-counts"
        )

        totals = _collect_by_source(
            word_counts.groupBy("source").agg(F.sum("size").alias("size"))
        )
        self._sizes = np.array([row.size for row in totals], np.int64)
        source_weights = np.array([weights.get(row.source, 0) for row in totals], float)
        self._targets = mix_plan.allocate_source_quotas(
            self._sizes, source_weights, rule.budget, rule.max_epochs
        )
        sources = create_local_df(
            self._spark,
            [(*row, index, self._targets[index]) for index, row in enumerate(totals)],
            "name string, source_size long, source_index int, target double",
        )
        joined = word_counts.join(
            broadcast(sources), col("source").eqNullSafe(col("name"))
        )
        self._placed = materialize(
            _with_word_offsets(joined.drop("name"), word_counts.count()), "offsets"
        )

    def spans(self) -> DataFrame:
        """Return the word spans that make up the block in each ``shard`` and ``slot``.

        A span covers ``length`` words of ``doc_id`` from word ``start``, and begins ``block_offset``
        words into the block. ``epoch`` is the number of times these words were sampled before.
        """
        block_words = self._rule.block_words
        block_indices = expr(
            f"sequence(offset DIV {block_words}, (offset + size - 1) DIV {block_words})"
        )
        blocks = self._placed.filter("size > 0").withColumn(
            "block", explode(block_indices)
        )
        block_start = col("block") * block_words
        span_start = greatest("offset", block_start)
        span_end = least(col("offset") + col("size"), block_start + col("block_length"))
        # Force a sort-merge join: Spark sizes the slots from their small input and would broadcast them.
        return (
            blocks.join(self._slots().hint("merge"), ["source_index", "block"])
            .withColumns(
                {"start": span_start - col("offset"), "length": span_end - span_start}
            )
            .withColumn("block_offset", span_start - block_start)
            .filter("length > 0")
        )

    def usage(self) -> DataFrame:
        """Return doc_id, size, source_size, target, words ``taken`` and source per input row."""
        sampled_words = (
            self.spans().groupBy(*_POSITION_COLUMNS).agg(F.sum("length").alias("taken"))
        )
        usage = self._placed.join(sampled_words, _POSITION_COLUMNS, "left").fillna(
            0, ["taken"]
        )
        return usage.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def blocks(self) -> DataFrame:
        """Return training blocks: the ``text`` and ``source`` for each ``shard`` and ``slot``."""
        spans = self._with_text(self.spans(), "shard", "slot", "block_offset")
        span_texts = sort_array(collect_list(struct("block_offset", "row.text")))[
            "text"
        ]
        text = array_join(span_texts, DOCUMENT_SEPARATOR).alias("text")
        return spans.groupBy("shard", "slot", "row.source").agg(text)

    def documents(self) -> DataFrame:
        """Return one row of ``docs``, with its original id, for each time a document is sampled.

        If an epoch samples only part of a document, each contiguous range of words is its own row.
        """
        window = Window.partitionBy(*_POSITION_COLUMNS, "epoch").orderBy("start")
        skipped_words = col("start") + col("length") - F.sum("length").over(window)
        spans = (
            self.spans()
            .repartition(*_POSITION_COLUMNS)
            .withColumn("skipped", skipped_words)
        )
        merged_spans = spans.groupBy(*_POSITION_COLUMNS, "key", "epoch", "skipped").agg(
            F.min("start").alias("start"), F.sum("length").alias("length")
        )
        return self._with_text(merged_spans).select("row.*")

    def _with_text(self, spans: DataFrame, *extra_columns: str) -> DataFrame:
        """Return each span's document as ``row``, sliced to the span. Shuffles and splits texts once."""
        span_list = collect_list(struct("start", "length", *extra_columns)).alias(
            "spans"
        )
        keyed_docs = self._docs.select(self._key(), pack_row(self._docs))
        joined = deduplicate_by_key(keyed_docs, "key").join(
            spans.groupBy(*_POSITION_COLUMNS, "key").agg(span_list), "key"
        )

        has_partial_span = exists("spans", lambda span: span["length"] < col("size"))
        words = when(
            has_partial_span, regexp_extract_all("row.text", lit(r"\S+\s*"), 0)
        )
        exploded = joined.withColumn("words", words).select("*", inline("spans"))
        span_words = F.slice(
            "words", col("start").cast("int") + 1, col("length").cast("int")
        )
        text = when(col("length") < col("size"), array_join(span_words, ""))
        row = col("row").withField("text", coalesce(text, "row.text"))
        return exploded.select(*extra_columns, row.alias("row"))

    def _key(self) -> Column:
        """Return the document key. It starts with a seeded hash, so it sorts in pseudorandom order."""
        content_hash = xxhash64(lit(self._rule.seed), doc_id(), "source", "text")
        # Match the exact type of a materialized key so that joining on it does not reshuffle the texts.
        return (
            struct(content_hash, doc_id())
            .cast("struct<hash: long, doc_id: long>")
            .alias("key")
        )

    def _slots(self) -> DataFrame:
        """Expand one row per shard and source into one row per output block, on the executors."""
        runs = create_local_df(self._spark, self._runs(), _RUN_SCHEMA)
        batch_offset = explode(
            sequence(lit(0), col("n_draws") - 1, lit(_SLOT_BATCH_SIZE))
        )
        slot_batches = runs.withColumn("skip", batch_offset).repartition(
            self._spark.sparkContext.defaultParallelism, "shard", "source_index", "skip"
        )
        return tasks.map_batches(
            slot_batches, functools.partial(_fill_slots, rule=self._rule), _SLOT_SCHEMA
        )

    def _runs(self) -> Iterator[tuple]:
        rule, sizes = self._rule, self._sizes
        target_words = np.rint(self._targets).astype(np.int64)
        full_epochs, remainder = np.divmod(target_words, np.maximum(sizes, 1))
        quotas = full_epochs * _count_blocks(sizes, rule) + _count_blocks(
            remainder, rule
        )
        draw_offsets = np.zeros_like(quotas)
        for shard, counts in enumerate(
            mix_plan.sample_shard_counts(quotas, rule.n_shards, rule.seed)
        ):
            slot_ends = np.cumsum(counts)
            for source in np.flatnonzero(counts):
                shard_fields = (
                    shard,
                    slot_ends[-1],
                    slot_ends[source] - counts[source],
                    counts[source],
                )
                yield *shard_fields, draw_offsets[source], source, sizes[
                    source
                ], target_words[source]
            draw_offsets += counts


def _collect_by_source(source_df: DataFrame) -> list[Row]:
    """Collect one row per source, sorted. Sources are weighted by hand, so few are expected."""
    rows = source_df.orderBy(asc_nulls_last("source")).limit(MAX_SOURCES + 1).collect()
    if len(rows) > MAX_SOURCES:
        raise ValueError(
            f"cannot weigh more than {MAX_SOURCES:,} sources; group them first"
        )
    return rows


def _with_word_offsets(word_counts: DataFrame, n_rows: int) -> DataFrame:
    """Add ``offset``: the number of words preceding a document in its source, ordered by ``key``.

    The key's leading bits split each source into about ``sqrt(n_rows)`` buckets. Prefix sums are
    computed within each bucket and across bucket totals, so no task holds a whole large source.
    """
    n_bits = max(n_rows.bit_length() // 2, 1)
    bucketed = word_counts.withColumn("section", shiftright("key.hash", 64 - n_bits))
    bucket_totals = bucketed.groupBy("source_index", "section").agg(
        F.sum("size").alias("size")
    )

    def sum_preceding_words(window: WindowSpec) -> Column:
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col("size")

    bucket_offset = sum_preceding_words(
        Window.partitionBy("source_index").orderBy("section")
    )
    offset_in_bucket = sum_preceding_words(
        Window.partitionBy("source_index", "section").orderBy("key")
    )
    bucket_starts = bucket_totals.select(
        "source_index", "section", bucket_offset.alias("offset")
    )
    joined = bucketed.join(bucket_starts, ["source_index", "section"])
    return joined.withColumn("offset", col("offset") + offset_in_bucket).drop("section")


def _count_blocks(n_words: np.ndarray | int, rule: MixConfig) -> np.ndarray | int:
    return -(-n_words // rule.block_words)


def _fill_slots(batches: Iterator[pa.RecordBatch], rule: MixConfig) -> Iterator:
    block_words = rule.block_words
    for run in tasks.iter_rows(batches):
        (
            shard,
            shard_blocks,
            first_slot,
            n_draws,
            first_draw,
            source,
            size,
            target_words,
            batch_offset,
        ) = run
        run_offsets = np.arange(
            batch_offset, min(batch_offset + _SLOT_BATCH_SIZE, n_draws)
        )
        slots = mix_plan.permute(
            first_slot + run_offsets, shard_blocks, rule.seed, shard
        )
        epochs, epoch_offsets = np.divmod(
            first_draw + run_offsets, _count_blocks(size, rule)
        )
        # Permute only full blocks. With the partial block last, the number of words drawn before
        # any block follows from its offset in the epoch.
        blocks = np.empty_like(epoch_offsets)
        for epoch in np.unique(epochs).tolist():
            in_epoch = epochs == epoch
            blocks[in_epoch] = mix_plan.permute(
                epoch_offsets[in_epoch],
                size // block_words,
                rule.seed,
                source,
                epoch + 1,
            )
        lengths = np.minimum(
            np.minimum(size, target_words - epochs * size)
            - epoch_offsets * block_words,
            block_words,
        )
        shards, sources = (
            np.full(len(run_offsets), value, np.int32) for value in (shard, source)
        )
        yield shards, slots, sources, epochs, blocks, lengths
