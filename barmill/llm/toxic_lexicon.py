"""Learn a lexicon of abusive terms, in any language, from documents labelled toxic or clean."""

from __future__ import annotations

import functools
import math
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_union,
    bool_or,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    exp,
    explode,
    greatest,
    length,
    lit,
    size,
    sort_array,
    substring,
    when,
    xxhash64,
)

from barmill.llm import tasks
from barmill.llm.components import connected_components
from barmill.llm.frames import doc_id
from barmill.llm.toxicity import Lexicon, plain_spelling, tokens
from barmill.runtime import materialize, scratch_scope

# Priors for term weights: the fraction of words that are abusive, and the probability that a text
# containing such a word is still labelled clean.
_TOXIC_TERM_PRIOR = 0.002
_LABEL_NOISE_RATE = 0.03

# A term must occur mostly in toxic texts. Every word of a heavily duplicated toxic text would pass
# that check, so beyond a small allowance a term must also be rare in clean texts.
_MIN_PRECISION = 0.75
_CLEAN_TEXT_ALLOWANCE = 5
_MAX_CLEAN_TEXT_FRACTION = 0.003

_MIN_LOG_ODDS = -2.0
_STEM_LENGTH = 5
_MIN_FAMILY_WORDS = 3
_MAX_TERM_LENGTH = 64

# Among thousands of rare words, some appear in two or three toxic texts by chance.
_MIN_DISTINCT_TEXTS = 4

# Minimum Jaccard similarity of near-duplicate texts. Candidate pairs come from MinHash LSH.
_DUPLICATE_SIMILARITY_THRESHOLD = 0.7
_LSH_BANDS = 16
_HASHES_PER_BAND = 4


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_terms: int = 5_000,
    max_neighbours: int = 200_000,
) -> Lexicon:
    """Learn a lexicon from the documents that have a ``toxic`` label of 1 or 0 in ``labels``.

    At most ``max_examples`` labels are sampled by id hash. The lexicon has at most ``max_terms``
    terms and is calibrated on at most ``max_neighbours`` fuzzy matches, most frequent first.
    Null labels and ids are ignored, and an id with conflicting labels counts as toxic. Exact and
    near duplicates of a toxic text count once towards a term's support. The lexicon is empty if
    there are no toxic examples.
    """
    valid_labels = labels.select(doc_id(), col("toxic").cast("boolean")).dropna()
    sample = valid_labels.groupBy("doc_id").agg(bool_or("toxic").alias("toxic"))
    sample = sample.orderBy(xxhash64("doc_id")).limit(max_examples)
    words = tasks.map_texts(
        docs.sparkSession, _extract_distinct_words, "array<string>"
    ).alias("words")
    examples = docs.select(doc_id(), "text").join(broadcast(sample), "doc_id")

    with scratch_scope(docs.sparkSession):
        examples = materialize(examples.select("toxic", words), "examples")
        group_words = materialize(
            _words_by_duplicate_group(examples.filter("toxic")), "group-words"
        )
        postings = examples.withColumn("word", explode("words"))
        counts = postings.groupBy("word").agg(
            count_if("toxic").alias("n_toxic_rows"),
            count_if(~col("toxic")).alias("n_clean"),
        )
        group_counts = group_words.groupBy("word").agg(count("*").alias("n_toxic"))
        counts = materialize(
            counts.join(group_counts, "word", "left").fillna(0), "word-counts"
        )
        terms = _filter_supported_terms(
            group_words, counts, examples.filter("NOT toxic").count()
        )
        top_terms = terms.orderBy(desc("log_odds"), "word").take(max_terms)
        return _calibrate_fuzzy_matching(
            {row.word: row.weight for row in top_terms}, counts, max_neighbours
        )


def _extract_distinct_words(texts: list[bytes]) -> Iterator[list[str]]:
    for text in texts:
        words = set(map(plain_spelling, set(tokens(text))))
        yield [word for word in words if 1 < len(word) <= _MAX_TERM_LENGTH]


def _words_by_duplicate_group(texts: DataFrame) -> DataFrame:
    """Group near duplicates into distinct (group, word) rows. A unique text is its own group."""
    texts = texts.select(sort_array("words").alias("words")).distinct()
    texts = materialize(
        texts.select(xxhash64("words").alias("node"), "words"), "toxic-texts"
    )
    postings = texts.select("node", explode("words").alias("word"))
    minhashes = [
        F.min(xxhash64(lit(seed), "word"))
        for seed in range(_LSH_BANDS * _HASHES_PER_BAND)
    ]
    band_keys = array(
        *[xxhash64(*minhashes[band::_LSH_BANDS]) for band in range(_LSH_BANDS)]
    )
    bands = postings.groupBy("node").agg(band_keys.alias("keys"))
    bands = materialize(
        bands.selectExpr("node AS left", "explode(keys) AS key"), "text-bands"
    )
    # Compare each text only with its buckets' representatives to keep the pair count linear.
    representatives = bands.groupBy("key").agg(F.min("left").alias("right"))
    pairs = (
        bands.join(representatives, "key")
        .drop("key")
        .filter(col("left") != col("right"))
        .distinct()
    )
    pairs = pairs.join(texts.toDF("right", "b"), "right").join(
        texts.toDF("left", "a"), "left"
    )
    intersection_size = size(array_intersect("a", "b"))
    union_size = size(array_union("a", "b"))
    edges = pairs.filter(
        intersection_size >= _DUPLICATE_SIMILARITY_THRESHOLD * union_size
    ).select("left", "right")
    grouped = texts.join(connected_components(edges), "node", "left")
    group = coalesce("component", "node").alias("group")
    return grouped.select(group, explode("words").alias("word")).distinct()


def _find_candidate_terms(counts: DataFrame, n_clean_texts: int) -> DataFrame:
    """Return words overrepresented in toxic texts, with their ``log_odds`` of being abusive.

    Individual inflections may be too rare to score, so words that share a stem are pooled into a
    ``family`` when that gives higher odds. A short word is its own ``stem``.
    """
    n_toxic, n_clean = (
        n or 0 for n in counts.agg(F.sum("n_toxic"), F.sum("n_clean")).first()
    )
    base_rate = (n_toxic + 1) / (n_toxic + n_clean + 2)
    log_odds = (
        math.log(_TOXIC_TERM_PRIOR)
        + col("n_toxic") * math.log((1 - _LABEL_NOISE_RATE) / base_rate)
        + col("n_clean") * math.log(_LABEL_NOISE_RATE / (1 - base_rate))
    )
    precision = col("n_toxic") / (col("n_toxic") + col("n_clean"))
    max_clean_count = max(
        _CLEAN_TEXT_ALLOWANCE, _MAX_CLEAN_TEXT_FRACTION * n_clean_texts
    )
    is_discriminative = (precision >= _MIN_PRECISION) & (
        col("n_clean") <= max_clean_count
    )
    stem = concat(substring("word", 1, _STEM_LENGTH), lit("-"))
    stemmed = counts.withColumn("stem", when(length("word") > _STEM_LENGTH, stem))
    families = (
        stemmed.groupBy("stem")
        .agg(
            *[F.sum(name).alias(name) for name in ("n_toxic", "n_clean")],
            count("*").alias("n"),
        )
        .filter((col("n") >= _MIN_FAMILY_WORDS) & is_discriminative)
        .select("stem", log_odds.alias("pooled"))
    )
    family = when(col("pooled") > log_odds, col("stem")).otherwise(col("word"))
    weight = (precision / (1 + exp(-col("log_odds")))).alias("weight")
    return (
        stemmed.filter(is_discriminative)
        .join(families, "stem", "left")
        .withColumns({"log_odds": greatest(log_odds, "pooled"), "family": family})
        .filter(col("log_odds") > _MIN_LOG_ODDS)
        .select(
            "word", "family", coalesce("stem", "word").alias("stem"), "log_odds", weight
        )
    )


def _filter_supported_terms(
    group_words: DataFrame, counts: DataFrame, n_clean_texts: int
) -> DataFrame:
    """Keep candidates whose stem has a family supported by enough distinct toxic texts.

    By raw row counts, every rare word of a heavily duplicated toxic text is a candidate. These are
    kept only if the text has no supported term and they are still mostly toxic after deduplication.
    """
    candidates = materialize(
        _find_candidate_terms(counts, n_clean_texts), "candidate-terms"
    )
    support = (
        group_words.join(candidates, "word")
        .select("stem", "family", "group")
        .distinct()
    )
    stems = (
        support.groupBy("stem", "family")
        .count()
        .filter(col("count") >= _MIN_DISTINCT_TEXTS)
    )
    supported = materialize(
        candidates.join(stems, "stem", "left_semi"), "supported-terms"
    )
    covered_groups = group_words.join(supported, "word").select("group").distinct()
    fallback_words = (
        group_words.join(covered_groups, "group", "left_anti").select("word").distinct()
    )
    meets_min_precision = col("n_toxic") >= _MIN_PRECISION * (
        col("n_toxic") + col("n_clean")
    )
    fallback_words = counts.filter(meets_min_precision).join(
        fallback_words, "word", "left_semi"
    )
    raw_candidates = _find_candidate_terms(
        counts.withColumn("n_toxic", col("n_toxic_rows")), n_clean_texts
    )
    return supported.unionByName(
        raw_candidates.join(fallback_words, "word", "left_semi")
    )


def _calibrate_fuzzy_matching(
    weights: dict[str, float], counts: DataFrame, max_neighbours: int
) -> Lexicon:
    """Find harmless fuzzy matches and use their share to estimate each term's typo probability."""
    match_terms = functools.partial(_match_nearest_terms, lexicon=Lexicon(weights))
    counts = counts.select("word", "n_toxic", "n_clean")
    neighbours = tasks.map_batches(
        counts, match_terms, "word string, n_toxic long, n_clean long, term string"
    )
    neighbours = neighbours.orderBy(desc("n_clean"), desc("n_toxic"), "word").take(
        max_neighbours
    )
    harmless = frozenset(row.word for row in neighbours if row.n_clean > row.n_toxic)
    neighbour_counts = Counter(row.term for row in neighbours)
    typo_counts = Counter(row.term for row in neighbours if row.word not in harmless)
    typo_probabilities = {
        term: (typo_counts[term] + 1) / (n + 1) for term, n in neighbour_counts.items()
    }
    return Lexicon(weights, harmless, typo_probabilities)


def _match_nearest_terms(
    batches: Iterator[pa.RecordBatch], lexicon: Lexicon
) -> Iterator:
    matcher = lexicon.matcher()
    for batch in batches:
        matches = map(matcher.nearest, batch["word"].to_pylist())
        terms = [match[0] if match and match[1] else None for match in matches]
        yield batch.append_column(
            "term", pa.array(terms, pa.string())
        ).drop_null().columns
