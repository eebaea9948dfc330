"""I-Match document fingerprints with lexicon randomization.

The lexicon contains terms with mid-range inverse document frequency (IDF): common terms are not
discriminative, and rare ones are mostly typos and serial numbers. A signature is a hash of a
document's sorted, distinct lexicon terms, so it ignores word order, repetition and noise, but
changes if any one of those terms does. Additional signatures therefore use random subsets of the
lexicon, and survive an edit if their subset excludes the edited terms: large subsets detect near
duplicates, and small ones detect partial overlap. A text may have few or no terms in the IDF band,
so the same signatures are also computed under a secondary lexicon that contains all terms.
"""

from __future__ import annotations

import functools
import math
import string
from collections import OrderedDict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    coalesce,
    col,
    conv,
    least,
    lit,
    size,
    split,
    split_part,
    transform,
    try_divide,
    when,
    zip_with,
)

from barmill.llm import tasks
from barmill.runtime import materialize, scratch_scope, session_settings

_SIGNATURE_SEPARATOR = "-"
_PART_SEPARATOR = "/"
_MAX_WEIGHT = 255
_TEXT_CACHE_SIZE = 2**15
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class IMatchConfig:
    """Settings for lexicon selection and for the random subsets that are hashed.

    The IDF band ranges from ``min_idf`` to ``max_idf`` (natural logarithms). Terms that occur in
    only one document are also excluded, and the minimum document frequency is raised further only
    if the band exceeds ``max_terms`` terms. A text is compared on band terms alone if at least
    ``min_terms`` terms, and ``min_share`` of its terms, are in the band. Below that, weight shifts
    gradually to the secondary lexicon so that a few band terms cannot dominate the similarity.

    The first signature uses the full lexicon. Each of ``n_chains`` chains then randomly halves it
    ``n_halvings`` times and hashes each resulting subset.
    """

    min_idf: float = math.log(5)
    max_idf: float = math.log(50_000)
    max_terms: int = 2**22
    min_terms: int = 5
    n_chains: int = 16
    n_halvings: int = 12
    seed: int = 42
    min_share: float = 0.25


class IMatch:
    """Builds a lexicon from all of ``docs`` and computes I-Match fingerprints with it.

    Terms are lowercased and split on ASCII whitespace and punctuation. Each distinct text counts as
    one document, so duplicates cannot push its terms out of the IDF band. An empty corpus has an
    empty lexicon.
    """

    def __init__(self, docs: DataFrame, rule: IMatchConfig = IMatchConfig()) -> None:
        self._spark, self._rule = docs.sparkSession, rule
        self.lexicon = _select_terms_by_idf(docs, rule)
        self._signer = self._spark.sparkContext.broadcast(
            _CachedFingerprinter(self.lexicon, rule)
        )

    def fingerprint(self, text: Column | str = "text") -> Column:
        """Return the fingerprint of any text column as dash-separated hexadecimal signatures.

        The format is ``<band signatures>/<band weight>/<secondary signatures>``. A subset that
        contains none of the text's terms has an empty signature, so all signatures are empty for
        null texts and texts without terms. Identical texts always have identical fingerprints.
        """
        fingerprinter = self._signer
        return tasks.map_texts(
            self._spark, lambda texts: fingerprinter.value(texts), "string", text
        )

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the fraction of terms that two texts share from their fingerprints.

        The similarity is 1 for identical fingerprints and 0 if no signature matches. Each lexicon
        is compared separately: the band is weighted by the lower of the two texts' weights, and the
        secondary lexicon gets the remaining weight.
        """

        def extract_parts(part_number: int) -> list[Column]:
            separator = lit(_PART_SEPARATOR)
            return [
                split_part(side, separator, lit(part_number)) for side in (left, right)
            ]

        band_score = self._shared_terms(*extract_parts(1))
        secondary_score = self._shared_terms(*extract_parts(3))
        weight = least(*[conv(part, 16, 10).cast("int") for part in extract_parts(2)])
        weighted_score = (
            weight * band_score + (_MAX_WEIGHT - weight) * secondary_score
        ) / _MAX_WEIGHT
        return when(weight == _MAX_WEIGHT, band_score).otherwise(weighted_score)

    def _shared_terms(self, left: Column, right: Column) -> Column:
        """Estimate the fraction of shared terms from two texts' signatures under one lexicon.

        Each time the fraction of differing terms halves, one more signature per chain is expected
        to match. The estimate inverts this logarithmic relationship.
        """
        match_flags = zip_with(
            split(left, _SIGNATURE_SEPARATOR),
            split(right, _SIGNATURE_SEPARATOR),
            lambda a, b: when((a != "") | (b != ""), a == b),
        )

        def shared_fraction(signatures: Column) -> Column:
            return 1 - F.pow(2, -size(signatures) / max(self._rule.n_chains, 1))

        def estimate_similarity(comparisons: Column) -> Column:
            matches = array_remove(comparisons, False)
            return coalesce(
                try_divide(*map(shared_fraction, (matches, comparisons))), lit(1.0)
            )

        # Wrap the comparison in a one-element array so it is evaluated once despite being used twice.
        return transform(array(array_compact(match_flags)), estimate_similarity)[0]


def fingerprint_documents(
    docs: DataFrame, rule: IMatchConfig = IMatchConfig()
) -> DataFrame:
    """Add a ``fingerprint`` column, using a lexicon built from ``docs``."""
    return docs.withColumn("fingerprint", IMatch(docs, rule).fingerprint())


def hash_terms(text: bytes) -> np.ndarray:
    """Return the sorted 64-bit hashes of the distinct terms in a UTF-8 text."""
    lowercased = text.decode(errors="replace").lower().encode()
    terms = set(lowercased.translate(_PUNCTUATION_TO_SPACE).split())
    return np.sort(
        np.fromiter(map(xxhash.xxh3_64_intdigest, terms), np.uint64, len(terms))
    )


def _select_terms_by_idf(docs: DataFrame, rule: IMatchConfig) -> np.ndarray:
    spark = docs.sparkSession
    texts = docs.select(tasks.encode_utf8()).distinct()
    partial_counts = tasks.map_batches(texts, _count_terms, "term long, n_docs long")
    # The full vocabulary is only needed here, so clean up its table and shuffle files immediately.
    with scratch_scope(spark), session_settings(spark, _SHUFFLE_CLEANUP_CONF):
        doc_freqs = partial_counts.groupBy("term").agg(F.sum("n_docs").alias("n_docs"))
        doc_freqs = materialize(doc_freqs, "document-frequencies")
        n_docs = doc_freqs.filter("term IS NULL").agg(F.sum("n_docs")).first()[0] or 0
        min_docs = max(2, n_docs * math.exp(-rule.max_idf))
        max_docs = n_docs * math.exp(-rule.min_idf)
        band_terms = doc_freqs.filter(
            col("term").isNotNull() & col("n_docs").between(min_docs, max_docs)
        )
        band_terms = _drop_rarest_terms(band_terms, rule.max_terms)
        return np.sort(
            band_terms.select("term").toArrow()["term"].to_numpy().view(np.uint64)
        )


def _drop_rarest_terms(band_terms: DataFrame, max_terms: int) -> DataFrame:
    """Raise the minimum document frequency just enough to keep at most ``max_terms`` terms."""
    cumulative_terms = 0
    for n_docs, n_terms in sorted(
        band_terms.groupBy("n_docs").count().collect(), reverse=True
    ):
        cumulative_terms += n_terms
        if cumulative_terms > max_terms:
            return band_terms.filter(col("n_docs") > n_docs)
    return band_terms


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator:
    """Yield partial document frequencies per term. The null term holds the number of texts."""
    term_hashes = (hash_terms(text) for (text,) in tasks.iter_rows(batches))
    for chunk in tasks.chunked(
        term_hashes, lambda terms: 200 + terms.nbytes, limit=2**25
    ):
        terms, counts = np.unique(np.concatenate(chunk), return_counts=True)
        yield terms.view(np.int64), counts
        yield [None], [len(chunk)]


@dataclass
class _CachedFingerprinter:
    """Broadcast callable that computes fingerprints and caches recent ones per Python worker."""

    lexicon: np.ndarray
    rule: IMatchConfig
    recent: OrderedDict[bytes, str] = field(default_factory=OrderedDict)

    def __call__(self, texts: list[bytes]) -> list[str]:
        digests = list(map(xxhash.xxh3_128_digest, texts))
        if uncached := {
            key: text for key, text in zip(digests, texts) if key not in self.recent
        }:
            self.recent.update(
                zip(
                    uncached,
                    _compute_fingerprints(
                        list(uncached.values()), self.lexicon, self.rule
                    ),
                )
            )
        fingerprints = [self.recent[key] for key in digests]
        while len(self.recent) > _TEXT_CACHE_SIZE:
            self.recent.popitem(last=False)
        return fingerprints


def _compute_fingerprints(
    texts: list[bytes], lexicon: np.ndarray, rule: IMatchConfig
) -> Iterator[str]:
    terms_per_text = [hash_terms(text) for text in texts]
    terms = np.concatenate(terms_per_text)
    n_terms = np.array([len(text_terms) for text_terms in terms_per_text])
    text_indices = np.repeat(np.arange(len(texts)), n_terms)
    in_band = _is_in_lexicon(terms, lexicon)
    min_band_terms = np.maximum(rule.min_share * n_terms, max(rule.min_terms, 1))
    coverage = np.minimum(
        np.bincount(text_indices[in_band], minlength=len(texts)) / min_band_terms, 1
    )
    # Square the coverage so that a few band terms in a long text get negligible weight.
    weights = (_MAX_WEIGHT * coverage**2).astype(int)

    band_sigs = _build_signature_matrix(
        terms[in_band], text_indices[in_band], len(texts), rule
    )
    # Signatures are additive, so the band terms do not need to be hashed again.
    secondary_sigs = band_sigs + _build_signature_matrix(
        terms[~in_band], text_indices[~in_band], len(texts), rule
    )
    # The first signature must identify a text on its own, so use all terms if too few are in the band.
    band_sigs[0] = np.where(weights == _MAX_WEIGHT, band_sigs[0], secondary_sigs[0])
    parts = (
        _format_signatures(band_sigs),
        map("{:02x}".format, weights.tolist()),
        _format_signatures(secondary_sigs),
    )
    return map(_PART_SEPARATOR.join, zip(*parts, strict=True))


def _build_signature_matrix(
    terms: np.ndarray, owners: np.ndarray, n_texts: int, rule: IMatchConfig
) -> np.ndarray:
    """Return one column per text: the signature of all its ``terms``, then one per subset.

    ``owners`` holds the index of the text that each term belongs to.
    """
    signature_fn = functools.partial(_compute_signatures, n_texts=n_texts)
    full_sigs = signature_fn(terms, owners)
    subset_sigs = []
    for chain_key in np.random.SeedSequence(rule.seed).generate_state(
        rule.n_chains, np.uint64
    ):
        sampling_hashes = tasks.splitmix64(terms ^ chain_key)
        sampled_indices = np.arange(len(terms))
        for level in range(rule.n_halvings):
            sampled_indices = np.compress(
                sampling_hashes[sampled_indices] < 1 << (63 - level), sampled_indices
            )
            subset_sigs.append(
                signature_fn(terms[sampled_indices], owners[sampled_indices])
            )
    return np.array([full_sigs, *subset_sigs], np.uint64)


def _format_signatures(signatures: np.ndarray) -> Iterator[str]:
    """Format each column as hex. Subset signatures are only used in aggregate, so keep 32 bits."""
    truncated = signatures[1:].T.astype(">u4", order="C")
    for full_sig, subset_sigs in zip(signatures[0].tolist(), truncated, strict=True):
        subset_hex = (
            subset_sigs.tobytes()
            .hex(_SIGNATURE_SEPARATOR, subset_sigs.itemsize)
            .replace("00000000", "")
        )
        yield _SIGNATURE_SEPARATOR.join(
            [f"{full_sig:016x}" if full_sig else "", subset_hex]
        )


def _is_in_lexicon(terms: np.ndarray, lexicon: np.ndarray) -> np.ndarray:
    if not len(lexicon):
        return np.zeros(len(terms), bool)
    return lexicon.take(np.searchsorted(lexicon, terms), mode="clip") == terms


def _compute_signatures(
    terms: np.ndarray, owners: np.ndarray, n_texts: int
) -> np.ndarray:
    """Sum the hashes of each text's sorted terms, salted by rank. A text without terms gets 0."""
    offsets = np.searchsorted(owners, np.arange(n_texts + 1))
    ranks = (np.arange(len(terms)) - offsets[owners]).view(np.uint64)
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(tasks.splitmix64(terms + ranks))]
    )
    return np.diff(prefix_sums[offsets])
