"""Queries that run each corpus operator on a full table with its production settings.

Every query takes ``(spark, data_dir)`` and returns a compact report, with checksums in place of
texts and token ids. :mod:`barmill.llm.queries_sql` has DuckDB SQL equivalents for some of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    regexp_extract,
    sha2,
    size,
    transform,
)

from barmill.llm import settings, url_filter
from barmill.llm.exact_dedup import find_exact_duplicates
from barmill.llm.frames import text_or_empty
from barmill.llm.mixing import Mixture
from barmill.llm.packing import pack_documents, write_buckets
from barmill.llm.pii import detect_pii
from barmill.llm.quality import score_quality
from barmill.llm.settings import table
from barmill.llm.sharding import shard_documents
from barmill.llm.simhash import find_near_duplicates
from barmill.llm.toxic_lexicon import learn_lexicon
from barmill.llm.toxicity import Lexicon, score_toxicity
from barmill.runtime import new_scratch_path

BASE_PII_KINDS = ("email", "ip", "card", "phone")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 40 shards of nearly equal byte size."""
    return shard_documents(
        table(spark, data_dir, "documents"), settings.N_SHARDS
    ).select(
        "doc_id",
        "size",
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component.

    Documents are connected if their fingerprints are within a Hamming distance of 3.
    """
    docs = table(spark, data_dir, "documents")
    components_df = find_near_duplicates(
        docs, settings.SHINGLE_WORDS, settings.HAMMING_RADIUS
    )
    return components_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def exact_duplicate_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the largest id with the same text, ignoring ASCII case."""
    duplicates_df = find_exact_duplicates(
        table(spark, data_dir, "documents"), **settings.EXACT_DEDUP_OPTIONS
    )
    return duplicates_df.withColumn("text_sha256", lower(F.hex("digest"))).drop(
        "digest"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using the curated rules, falling back to mined rules.

    A page takes its label from the document whose id is at the end of its URL path. It is labelled
    ``unwanted`` if that document is toxic or low quality.
    """
    pages_df = table(spark, data_dir, "pages")
    labels_df = table(spark, data_dir, "labels")
    url_doc_id = regexp_extract(url_filter.url_path("url"), r"/([0-9]+)(\.html|/)?$", 1)
    labelled_df = pages_df.select(
        "url", url_doc_id.try_cast("long").alias("doc_id")
    ).join(
        labels_df.selectExpr("doc_id", "quality = 0 OR toxic = 1 AS unwanted"), "doc_id"
    )
    curated_rules = url_filter.build_curated_rules(spark, settings.URL_RULES)
    return url_filter.classify_urls(
        pages_df, curated_rules, url_filter.mine_rules(labelled_df)
    )


def source_mix_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a weighted mix sized at 150% of the corpus."""
    docs = table(spark, data_dir, "documents")
    return Mixture(
        docs, settings.assign_source_weights(docs), settings.MIX_CONFIG
    ).usage()


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split documents into sequences, write them bucketed by length, and return their metadata."""
    sequences_df = build_training_sequences(table(spark, data_dir, "documents"))
    return write_buckets(sequences_df, new_scratch_path(spark, "sequences")).drop("ids")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon trained on 75% of the labels."""
    scored_df = score_toxicity(
        table(spark, data_dir, "documents"), train_toxicity_lexicon(spark, data_dir)
    )
    return _select_predictions(scored_df, settings.is_toxicity_holdout())


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on the positives in 80% of the labels."""
    is_holdout = settings.is_quality_holdout()
    trusted_df = table(spark, data_dir, "labels").filter(
        ~is_holdout & (col("quality") == 1)
    )
    return _select_predictions(
        score_quality(table(spark, data_dir, "documents"), trusted_df), is_holdout
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the four base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    return detect_pii(table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_PII_KINDS
        ],
        sha2(format_spans(filter_spans(*BASE_PII_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def train_toxicity_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Train a toxicity lexicon on the labels outside the holdout set."""
    train_labels_df = table(spark, data_dir, "labels").filter(
        ~settings.is_toxicity_holdout()
    )
    return learn_lexicon(table(spark, data_dir, "documents"), train_labels_df)


def build_training_sequences(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into sequences and add a checksum of each sequence's token ids."""
    sequences_df = pack_documents(
        docs,
        settings.resolve_tokenizer_path(),
        settings.EOS_TOKEN_ID,
        settings.MAX_SEQUENCE_TOKENS,
    )
    return sequences_df.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        lit(0).cast("long").alias("offset"),
        "piece",
        "ids",
    )


def _select_predictions(scored_df: DataFrame, is_holdout: Column) -> DataFrame:
    predicted = (
        (col("score") >= settings.SCORE_THRESHOLD).cast("int").alias("predicted")
    )
    return scored_df.select("doc_id", is_holdout.alias("held_out"), "score", predicted)
