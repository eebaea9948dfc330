"""Test I-Match fingerprints against a reference implementation based on term sets."""

from __future__ import annotations

import math
import re
import statistics
from collections import Counter

import pytest
import xxhash

from barmill.llm.fingerprints import IMatch, IMatchConfig, fingerprint_documents
from tests.llm import corpus

TEXTS = [corpus.generate_text(seed, 300) for seed in range(300)]
RULE = IMatchConfig(min_idf=math.log(4.9), max_idf=math.log(110))


def extract_terms(text):
    return set(re.findall(r"[a-z0-9]+", text.lower()))


DOC_FREQUENCIES = Counter(term for text in TEXTS for term in extract_terms(text))
IDF_BAND_TERMS = {
    term
    for term, n in DOC_FREQUENCIES.items()
    if RULE.min_idf <= math.log(300 / n) <= RULE.max_idf
}


@pytest.fixture(scope="module")
def matcher(spark):
    return IMatch(corpus.documents(spark, enumerate(TEXTS)).repartition(5), RULE)


def compute_similarities(spark, matcher, pairs):
    pairs_df = spark.createDataFrame(pairs, "a string, b string")
    fingerprints_df = pairs_df.select(
        matcher.fingerprint("a").alias("a"), matcher.fingerprint("b").alias("b")
    )
    return [
        row[0] for row in fingerprints_df.select(matcher.likeness("a", "b")).collect()
    ]


def test_lexicon_contains_only_terms_in_idf_band(matcher):
    assert matcher.lexicon.tolist() == sorted(
        xxhash.xxh3_64_intdigest(t.encode()) for t in IDF_BAND_TERMS
    )
    assert 0 < len(IDF_BAND_TERMS) < len(DOC_FREQUENCIES)


def test_lexicon_size_is_capped_at_max_terms(spark):
    docs = corpus.documents(spark, enumerate(TEXTS))
    assert 0 < len(IMatch(docs, IMatchConfig(min_idf=0, max_terms=500)).lexicon) <= 500


@pytest.mark.parametrize("n_over", [0, 1])
def test_max_terms_drops_rarest_terms_only_when_exceeded(spark, n_over):
    config = IMatchConfig(
        RULE.min_idf, RULE.max_idf, max_terms=len(IDF_BAND_TERMS) - n_over
    )
    min_doc_freq = min(DOC_FREQUENCIES[term] for term in IDF_BAND_TERMS) + n_over
    expected = [
        xxhash.xxh3_64_intdigest(term.encode())
        for term in IDF_BAND_TERMS
        if DOC_FREQUENCIES[term] >= min_doc_freq
    ]
    assert IMatch(
        corpus.documents(spark, enumerate(TEXTS)), config
    ).lexicon.tolist() == sorted(expected)


def test_fingerprint_depends_only_on_set_of_lexicon_terms(spark, matcher):
    text = TEXTS[0]
    most_common_term = DOC_FREQUENCIES.most_common(1)[0][0]
    variants = [
        " ".join(sorted(extract_terms(text) & IDF_BAND_TERMS)),
        f"{text.upper()}, {text} {most_common_term} serial48151623",
    ]
    assert compute_similarities(
        spark, matcher, [(text, variant) for variant in variants]
    ) == [1, 1]


@pytest.mark.parametrize("n_replaced", [2, 30, 150, 300])
def test_similarity_approximates_jaccard_of_lexicon_terms(spark, matcher, n_replaced):
    pairs = [
        (text, " ".join(other.split()[:n_replaced] + text.split()[n_replaced:]))
        for text, other in zip(TEXTS[:150], TEXTS[150:])
    ]
    term_sets = [
        (extract_terms(a) & IDF_BAND_TERMS, extract_terms(b) & IDF_BAND_TERMS)
        for a, b in pairs
    ]
    mean_jaccard = statistics.mean(len(a & b) / len(a | b) for a, b in term_sets)
    assert statistics.mean(
        compute_similarities(spark, matcher, pairs)
    ) == pytest.approx(mean_jaccard, abs=0.04)


def test_short_texts_without_lexicon_terms_do_not_collide(spark, matcher):
    pairs = [
        ("hello there", "bye now"),
        ("hello there", "There, hello!"),
        (None, ""),
        ("", "x"),
    ]
    assert compute_similarities(spark, matcher, pairs) == [0, 1, 1, 0]


def test_duplicate_texts_do_not_change_lexicon(spark, matcher):
    docs = corpus.documents(spark, enumerate(TEXTS + TEXTS[:1] * 150))
    assert IMatch(docs, RULE).lexicon.tolist() == matcher.lexicon.tolist()


@pytest.mark.parametrize("ending", ["", " serial{}"])
def test_heavily_duplicated_text_matches_its_near_duplicates(spark, ending):
    text = corpus.generate_text(300, 300)
    duplicates = [text + ending.format(i) for i in range(150)]
    skewed_matcher = IMatch(
        corpus.documents(spark, enumerate(TEXTS + duplicates)), RULE
    )
    new_terms = sorted(
        term
        for term in IDF_BAND_TERMS - extract_terms(text)
        if DOC_FREQUENCIES[term] >= 10
    )
    plus_four, plus_five, plus_eight = (
        " ".join([text, *words])
        for words in (new_terms[:4], new_terms[:5], new_terms[5:13])
    )
    half_replaced = " ".join(text.split()[:150] + TEXTS[0].split()[:150])
    pairs = [
        (text, plus_four),
        (text, plus_five),
        (plus_five, plus_eight),
        (text, half_replaced),
        (text, TEXTS[0]),
    ]
    *near_duplicate_scores, half_score, unrelated_score = compute_similarities(
        spark, skewed_matcher, pairs
    )
    assert min(near_duplicate_scores) > 0.8 > half_score > unrelated_score + 0.15


def test_fingerprints_edge_case_rows_and_empty_input(odd_docs, no_docs):
    rows = fingerprint_documents(odd_docs).collect()
    assert len(rows) == len(corpus.make_edge_case_rows()) and rows[0]["a.b"] == "extra"
    distinct_pairs = {
        ((row.text or "").lower().strip(), row.fingerprint) for row in rows
    }
    assert (
        len(distinct_pairs)
        == len(dict(distinct_pairs))
        == len({fingerprint for _, fingerprint in distinct_pairs})
    )
    assert fingerprint_documents(no_docs).isEmpty()
