"""Production settings for the corpus operators, and helpers for reading their input tables."""

from __future__ import annotations

import itertools
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from barmill.llm.mixing import MixConfig, list_sources

N_SHARDS = 40
SHINGLE_WORDS = 3
HAMMING_RADIUS = 3
EXACT_DEDUP_OPTIONS = {"keep": "largest", "ignore_case": True}
MIX_CONFIG = MixConfig(budget=1.5, max_epochs=2)
MAX_SEQUENCE_TOKENS = 4096
EOS_TOKEN_ID = 2
SCORE_THRESHOLD = 0.3

URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels`` or ``pages``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(folder: str | None = None) -> str:
    """Return the path of the production tokenizer in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def assign_source_weights(docs: DataFrame) -> dict[str | None, float]:
    """Assign the weights 3, 1 and 2 round-robin to the sources, sorted by name."""
    return dict(zip(list_sources(docs), itertools.cycle([3.0, 1.0, 2.0])))


def is_toxicity_holdout() -> Column:
    """Return whether a document is in the 25% holdout set for toxicity evaluation."""
    return _id_checksum() % 4 == 2


def is_quality_holdout() -> Column:
    """Return whether a document is in the 20% holdout set for quality evaluation."""
    return _id_checksum() % 5 == 0


def _id_checksum() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary"))
