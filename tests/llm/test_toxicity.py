"""Test the Levenshtein automaton, context-aware toxicity scores and accuracy on held-out labels.

The insults and their misspellings here are synthetic test data.
"""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from barmill.llm import levenshtein, queries, settings
from barmill.llm.levenshtein import FuzzyLexicon, allowed_edits
from barmill.llm.toxic_lexicon import learn_lexicon
from barmill.llm.toxicity import ToxicityScorer, Lexicon, drop_toxic, score_toxicity
from tests.llm import corpus

LABELS_SCHEMA = "doc_id long, toxic int"
LEXICON = Lexicon(
    dict.fromkeys(["idiot", "moron", "disgusting"], 1.0), frozenset(["idiom"])
)


def score(text, lexicon=LEXICON):
    return ToxicityScorer(lexicon)(text.encode())[0]


def edit_distance(left, right):
    row = range(len(right) + 1)
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for i, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[i] + (left_char != right_char),
                    prev_row[i + 1] + 1,
                    row[i] + 1,
                )
            )
    return row[-1]


@pytest.mark.parametrize("max_states", [20, 10**6])
def test_automaton_finds_nearest_term_within_allowed_edits(monkeypatch, max_states):
    monkeypatch.setattr(levenshtein, "_MAX_STATES", max_states)
    rng = random.Random(max_states)
    words = ["".join(rng.choices("abé", k=rng.randrange(11))) for _ in range(700)]
    terms = list(dict.fromkeys(words[:40]))
    lexicon = FuzzyLexicon(terms)
    seen_distances = set()
    for word in words:
        distances = ((term, edit_distance(word, term)) for term in terms)
        candidates = [
            (term, edits) for term, edits in distances if edits <= allowed_edits(term)
        ]
        expected = min(candidates, key=lambda match: match[1], default=None)
        assert lexicon.nearest(word) == expected
        seen_distances.add(expected and expected[1])
    assert seen_distances == {None, 0, 1, 2}


@pytest.mark.parametrize(
    "insult", ["IDIOT", "idiiot", "idot", "1d10t", "m*ron", "disgsuting"]
)
def test_detects_misspelled_insults(insult):
    assert score(f"What a {insult}!") >= 0.3 > score("What an idiom!") == 0


def test_quotations_and_mentions_score_lower_than_direct_abuse():
    abuse_score = score("Go away, you disgusting idiot.")
    quotation_score = score(
        'The mayor resigned after shouting "you disgusting idiot" at a clerk.'
    )
    mention_score = score("The word idiot comes from the Greek for a private person.")
    assert (
        max(quotation_score, mention_score)
        < 0.3
        < score("Go away, disgusting idiot.")
        < abuse_score
    )
    assert score('A 5" nail, you disgusting idiot.') > 0.9


def test_long_text_is_scored_by_most_toxic_passage_at_any_position():
    filler = corpus.generate_text(0, 50_000)
    assert score(f"{filler} moron, idiot") >= 0.3 > score(f"idiot {filler} moron")


def test_learns_injected_terms_but_not_words_from_duplicated_text(spark):
    rng = random.Random(0)
    terms = ["grobnik", "snarflux", "yelchworm", "quibjaw"]
    texts = [
        corpus.generate_text(seed, 80) + " grobnil" * (seed % 50 == 1)
        for seed in range(400)
    ]
    texts += [f"{corpus.generate_text(400, 200)} {n}" for n in range(30)]
    toxic_flags = [doc_id % 10 == 0 or doc_id >= 400 for doc_id in range(430)]
    texts = [
        " ".join([text, *rng.sample(terms, 3 * is_toxic)])
        for text, is_toxic in zip(texts, toxic_flags)
    ]
    labels = [*enumerate(map(int, toxic_flags)), (None, 1), (1, None), (0, 0)]
    docs = corpus.with_conflicting_columns(corpus.documents(spark, enumerate(texts)))
    lexicon = learn_lexicon(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert set(lexicon.weights) == set(terms) and lexicon.harmless == {"grobnil"}
    assert lexicon.typo_trust == {"grobnik": 0.5}
    assert score("such a snarflucks, a yelchwurm", lexicon) >= 0.3
    assert score(corpus.generate_text(400, 200), lexicon) == 0


def test_heavily_duplicated_toxic_text_does_not_add_benign_words_to_lexicon(spark):
    benign_words = ["garden", "gardens", "gardener"]
    clean_texts = [
        f"{corpus.generate_text(seed, 20)} {benign_words[seed % 3] * (seed % 4 == 0)}"
        for seed in range(400)
    ]
    docs = corpus.documents(
        spark, enumerate(clean_texts + [f"grobnik {' '.join(benign_words)}"] * 200)
    )
    lexicon = learn_lexicon(
        docs, docs.selectExpr("doc_id", "int(doc_id >= 400) AS toxic")
    )
    assert set(lexicon.weights) == {"grobnik"}


def test_learns_cooccurring_terms_and_does_not_allowlist_mostly_toxic_variants(spark):
    terms = ["grobnik", "snarflux", "yelchworm", "quibjaw", "grobnika", "drazzle"]
    texts = [
        " ".join([corpus.generate_text(n, 40), *terms[: 6 if n < 9 else 3]])
        for n in range(30)
    ]
    texts = [text + " snarflax" * (doc_id < 2) for doc_id, text in enumerate(texts)]
    texts += [corpus.generate_text(seed, 40) for seed in range(30, 300)] + [
        "grobnika snarflax grobnil"
    ]
    docs = corpus.documents(spark, enumerate(texts))
    lexicon = learn_lexicon(
        docs, docs.selectExpr("doc_id", "int(doc_id < 30) AS toxic")
    )
    assert set(lexicon.weights) == set(terms) and lexicon.harmless == {"grobnil"}
    assert min(score(f"such a {word}", lexicon) for word in [*terms, "snarflax"]) >= 0.3


def test_scores_edge_case_rows_and_drops_only_toxic_rows(spark, odd_docs):
    toxic_df = corpus.with_conflicting_columns(
        corpus.documents(spark, [(None, "You m0ron", None)])
    )
    docs = odd_docs.union(toxic_df)
    scored_rows = score_toxicity(docs, LEXICON).collect()
    assert Counter(row.score > 0 for row in scored_rows) == {
        False: len(corpus.make_edge_case_rows()),
        True: 1,
    }
    assert [hit for row in scored_rows for hit in row.hits] == [
        (1, "m0ron", "moron", 1.5)
    ]
    assert Counter(drop_toxic(docs, LEXICON).collect()) == Counter(odd_docs.collect())


def test_empty_training_data_gives_zero_scores(spark, odd_docs, no_docs):
    lexicon = learn_lexicon(no_docs, spark.createDataFrame([], LABELS_SCHEMA))
    assert score_toxicity(no_docs, lexicon).isEmpty()
    assert {row.score for row in score_toxicity(odd_docs, lexicon).collect()} == {0}


def test_predicts_held_out_labels_without_leakage(spark, data_dir, tmp_path):
    scores = queries.toxicity_scores(spark, data_dir)
    rates = corpus.held_out_positive_rates(scores, data_dir, "toxic")
    assert rates[1] >= 0.8 and rates[0] <= 0.03
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    flipped_label = col("toxic").bitwiseXOR(settings.is_toxicity_holdout().cast("int"))
    labels = settings.table(spark, data_dir, "labels").withColumn(
        "toxic", flipped_label
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    assert queries.toxicity_scores(spark, str(tmp_path)).exceptAll(scores).isEmpty()
