"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py --data tables --output sequences

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the folder with the ``documents``
and ``labels`` tables. All stages but the last preserve their input columns, regardless of name.
Every stage treats null text as an empty string and returns an empty table for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from barmill.llm import settings
from barmill.llm.exact_dedup import drop_exact_duplicates
from barmill.llm.mixing import Mixture
from barmill.llm.packing import write_buckets
from barmill.llm.queries import train_toxicity_lexicon, build_training_sequences
from barmill.llm.simhash import drop_near_duplicates
from barmill.llm.toxicity import drop_toxic
from barmill.runtime import build_session, new_scratch_path, scratch_scope
from barmill.sources import parquet


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with toxic text. Keep all others, including duplicates and rows with null IDs."""
    return drop_toxic(
        docs, train_toxicity_lexicon(spark, sf_dir), settings.SCORE_THRESHOLD
    )


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping the one row with the largest ID (nulls last)."""
    return drop_exact_duplicates(docs, **settings.EXACT_DEDUP_OPTIONS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster: the one with the smallest ID (nulls last)."""
    return drop_near_duplicates(docs, settings.SHINGLE_WORDS, settings.HAMMING_RADIUS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources, including the null source, to match their target weights.

    A document is emitted under its original ID each time it is sampled, either whole or as word
    spans. Texts with no words are dropped, and duplicate rows count as separate documents.
    """
    mixed_df = Mixture(
        docs, settings.assign_source_weights(docs), settings.MIX_CONFIG
    ).documents()
    if "n_chars" not in docs.columns:
        return mixed_df
    return mixed_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split every row, including duplicates, into sequences of token ``ids`` with no padding."""
    return build_training_sequences(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("simhash_near_dedup", remove_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir`` and return the sequences.

    Each result is written to shared scratch space and read back, so losing an executor never
    recomputes an earlier stage. A stage's intermediate tables are deleted as soon as its result is
    written. The sequences are stored in one bucket per length, under ``output`` if provided.
    """
    *preprocessing_stages, (final_name, final_stage) = STAGES
    docs = settings.table(spark, sf_dir, "documents")
    for name, stage in preprocessing_stages:
        folder = new_scratch_path(spark, name)
        with scratch_scope(spark):
            docs = parquet.overwrite_table(stage(spark, docs, sf_dir), folder)
    return write_buckets(
        final_stage(spark, docs, sf_dir), output or new_scratch_path(spark, final_name)
    )


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "--data", required=True, help="folder with the documents and labels tables"
    )
    parser.add_argument("--output", required=True, help="new folder for the sequences")
    args = parser.parse_args()
    run(build_session(), args.data, args.output)


if __name__ == "__main__":
    main()
