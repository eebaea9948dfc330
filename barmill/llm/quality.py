"""A quality classifier trained on trusted documents and unlabelled web text, with no negatives.

Language-agnostic features are extracted from each text and binned into a fixed grid. Spark counts
the trusted and total documents per cell. These counts give the exact risk over the whole corpus, so
training needs neither sampling nor a pass over the data per iteration.
"""

from __future__ import annotations

import itertools
import operator
import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, pmod, shiftleft, tanh, when, xxhash64

from barmill.llm import pu_learning, tasks
from barmill.llm.frames import doc_id
from barmill.runtime import materialize

# Bin thresholds per feature. The grid has 384,000 cells, which bounds what the driver collects.
FEATURE_THRESHOLDS = {
    "n_words": (10, 50, 2000),
    "letters_per_word": (2, 3.5, 7, 10),
    "words_per_line": (3, 8, 500),
    "capital_share": (0.005, 0.1, 0.25, 0.6),
    "digit_share": (0.05, 0.3),
    "punctuation_per_word": (0.03, 0.5, 1),
    "symbols_per_word": (0.03, 0.1, 0.25, 1),
    "stutter_share": (0.05, 0.15, 0.4),
    "repeated_pair_share": (0.15, 0.35, 0.7),
}

_THRESHOLD_PAIRS = [
    (name, threshold)
    for name, thresholds in FEATURE_THRESHOLDS.items()
    for threshold in thresholds
]
_MEASURES_SCHEMA = (
    f"struct<{', '.join(f'{name}: double' for name in FEATURE_THRESHOLDS)}>"
)
_CHAR_CLASSES = {
    "a": string.ascii_lowercase.encode() + bytes(range(0xC0, 0x100)),
    "A": string.ascii_uppercase.encode(),
    "0": string.digits.encode(),
    ".": b".,;:!?'\"()-",
    " ": string.whitespace.encode() + bytes(range(0x80, 0xC0)),
}
_BYTE_TO_CHAR_CLASS = bytes(
    ord(next((name for name, members in _CHAR_CLASSES.items() if byte in members), "#"))
    for byte in range(256)
)


@dataclass(frozen=True)
class QualityModel:
    """A linear model: the estimated class prior, a bias, and one weight per feature threshold."""

    prior: float
    bias: float
    weights: tuple[float, ...]

    def score(self, features: Column) -> Column:
        """Return the probability that a text is high quality. Texts with no words score 0."""
        terms = zip(_threshold_indicators(features), self.weights, strict=True)
        margin = sum((is_above * weight for is_above, weight in terms), lit(self.bias))
        return when(features["n_words"] > 0, (1 + tanh(margin / 2)) / 2).otherwise(0.0)


def score_quality(docs: DataFrame, trusted_df: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, its ``measures`` and a ``score`` based only on those features.

    Documents whose ``doc_id`` is in ``trusted_df`` are the positives, and the whole corpus is the
    unlabelled set. Null, empty and blank texts score 0, and identical texts get the same score.
    Duplicate rows count once per occurrence, and rows with a null id are unlabelled. If there are
    no trusted documents, every text that contains words scores 0.5.
    """
    features_df = materialize(compute_quality_features(docs), "text-measures")
    return features_df.withColumn(
        "score", fit_quality_model(features_df, trusted_df).score(col("measures"))
    )


def compute_quality_features(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and a ``measures`` struct of features from its full text."""
    features = tasks.map_texts(
        docs.sparkSession, lambda texts: map(measure, texts), _MEASURES_SCHEMA
    )
    return docs.select(doc_id(), features.alias("measures"))


def fit_quality_model(features_df: DataFrame, trusted_df: DataFrame) -> QualityModel:
    """Estimate the class prior, then minimise the non-negative risk over all of ``features_df``."""
    trusted_ids_df = (
        trusted_df.select(doc_id()).distinct().withColumn("trusted", lit(True))
    )
    indicators = enumerate(_threshold_indicators(col("measures")))
    cell = sum(
        shiftleft(is_above.cast("long"), bit) for bit, is_above in indicators
    ).alias("cell")
    # Hashing the features puts duplicates in the same fold, which keeps the two folds independent.
    fold = pmod(xxhash64("measures"), lit(2)).alias("half")
    counts = (
        features_df.select("doc_id", cell, fold)
        .join(trusted_ids_df, "doc_id", "left")
        .groupBy("cell", "half")
        .agg(count("trusted"), count("*"))
        .toArrow()
    )
    cell_ids, folds, n_trusted, n_docs = (
        column.to_numpy() for column in counts.columns
    )
    if not n_trusted.any():
        return QualityModel(0.5, 0.0, (0.0,) * len(_THRESHOLD_PAIRS))

    cells, cell_indices = np.unique(cell_ids, return_inverse=True)
    design = np.column_stack(
        [np.ones(len(cells)), cells[:, None] >> np.arange(len(_THRESHOLD_PAIRS)) & 1]
    )
    positives, unlabelled = np.zeros((2, 2, len(cells)))
    positives[folds, cell_indices], unlabelled[folds, cell_indices] = n_trusted, n_docs
    prior = pu_learning.estimate_prior(design, positives, unlabelled)
    weights = pu_learning.minimise_risk(
        design, positives.sum(0), unlabelled.sum(0), prior
    ).tolist()
    return QualityModel(prior, weights[0], tuple(weights[1:]))


def measure(text: bytes) -> dict[str, float]:
    """Compute the features of a UTF-8 text. Non-ASCII characters count as lowercase letters."""
    words = text.split()
    char_classes = text.translate(_BYTE_TO_CHAR_CLASS)
    n_lower, n_upper, n_digits, n_punctuation, n_symbols = (
        char_classes.count(code) for code in b"aA0.#"
    )
    n_words = max(len(words), 1)
    n_bigrams = max(len(words) - 1, 0)
    return {
        "n_words": len(words),
        "letters_per_word": (n_lower + n_upper) / n_words,
        "words_per_line": len(words) / (text.count(b"\n") + 1),
        "capital_share": n_upper / max(n_lower + n_upper, 1),
        "digit_share": n_digits / max(n_lower + n_upper + n_digits, 1),
        "punctuation_per_word": n_punctuation / n_words,
        "symbols_per_word": n_symbols / n_words,
        "stutter_share": sum(map(operator.eq, words, words[1:])) / n_words,
        "repeated_pair_share": (n_bigrams - len(set(itertools.pairwise(words))))
        / n_words,
    }


def _threshold_indicators(features: Column) -> list[Column]:
    return [
        (features[name] > threshold).cast("int") for name, threshold in _THRESHOLD_PAIRS
    ]
