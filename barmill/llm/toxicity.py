"""Lexicon-based toxicity scoring with fuzzy matching and context weighting.

Each word is looked up with a Levenshtein automaton over the lexicon's trie. The context of a hit
distinguishes quotation from abuse, and a text is scored by its most toxic passage. Scoring needs no
shuffle. :mod:`barmill.llm.toxic_lexicon` learns the lexicon from labelled documents.
"""

from __future__ import annotations

import bisect
import functools
import itertools
import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from barmill.llm import tasks
from barmill.llm.frames import pack_row
from barmill.llm.levenshtein import FuzzyLexicon

_QUOTATION_MARKS = frozenset('"“”„«»')
_TOKEN_PATTERN = re.compile(r'\$?\w+(?:[*@$]+\w+)*|["“”„«»]')
_LEETSPEAK_TABLE = str.maketrans("013457@$", "oieastas")

# Cue words for reported or discussed speech and for second-person address, in four languages.
_REPORTED_SPEECH_CUES = frozenset(
    "said says wrote writes quoted quotes called calls word words term terms slur insult "
    "sagte schrieb nannte wort begriff écrit traité terme dijo escribió llamó palabra".split()
)
_SECOND_PERSON_CUES = frozenset(
    "you your yours yourself bist dich dein deine toi vous êtes tú eres usted".split()
)

_CUE_WINDOW_WORDS = 4
_MAX_QUOTATION_WORDS = 80
_PASSAGE_WINDOW_WORDS = 300

# Multipliers applied to a hit's weight, per edit and for each kind of context.
_PER_EDIT_FACTOR = 0.9
_QUOTED_FACTOR = 0.2
_REPORTED_SPEECH_FACTOR = 0.5
_SECOND_PERSON_FACTOR = 1.5
_REPEAT_FACTOR = 0.5

_TOXICITY_SCHEMA = (
    "struct<score: double, "
    "hits: array<struct<position: int, word: string, term: string, weight: double>>>"
)


class TermMatch(NamedTuple):
    """An exact or fuzzy match of a lexicon term, with its context-adjusted weight."""

    position: int
    word: str
    term: str
    weight: float


@dataclass(frozen=True)
class Lexicon:
    """Abusive terms, normalized by :func:`plain_spelling`, with ``weights`` from 0 to 1.

    ``harmless`` is an allowlist of ordinary words that fuzzy-match a term. ``typo_trust`` is the
    probability that any other fuzzy match is a real misspelling of the term, and defaults to 1.
    """

    weights: Mapping[str, float]
    harmless: frozenset[str] = frozenset()
    typo_trust: Mapping[str, float] = field(default_factory=dict)

    def matcher(self) -> FuzzyLexicon:
        """Build the fuzzy matcher. Ties in edit distance go to the term with the higher weight."""
        return FuzzyLexicon(
            sorted(self.weights, key=lambda term: (-self.weights[term], term))
        )


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and its ``hits``, based only on each row's text.

    Null, empty and clean texts score 0. A short text exceeds 0.3 with one high-confidence insult; a
    long text needs two within 300 words, or one aimed at the reader. Scores are deterministic.
    """
    scored = docs.select(
        pack_row(docs, "score", "hits"), _toxicity_column(docs, lexicon).alias("found")
    )
    return scored.select("row.*", "found.*")


def drop_toxic(docs: DataFrame, lexicon: Lexicon, threshold: float = 0.3) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, unchanged."""
    return docs.filter(_toxicity_column(docs, lexicon)["score"] < lit(threshold))


def tokens(text: bytes) -> list[str]:
    """Tokenize UTF-8 text into lowercase words and quotation marks."""
    return _TOKEN_PATTERN.findall(text.decode(errors="replace").lower())


def plain_spelling(word: str) -> str:
    """Normalize leetspeak by replacing digits and symbols with the letters they represent."""
    return (
        word if word.isalpha() or word.isdigit() else word.translate(_LEETSPEAK_TABLE)
    )


class ToxicityScorer:
    """Score individual texts, caching the lexicon lookup for each distinct word."""

    def __init__(self, lexicon: Lexicon) -> None:
        self._lexicon = lexicon
        self._matcher = lexicon.matcher()
        self._known_words = tasks.WordCache(self._look_up)

    def __call__(self, text: bytes) -> tuple[float, list[TermMatch]]:
        words = tokens(text)
        matches = list(map(self._known_words.__getitem__, words))
        if not any(matches):
            return 0.0, []
        hits = []
        last_seen = {}
        quotation_bounds = _find_quotation_bounds(words)
        for pos in itertools.compress(itertools.count(), matches):
            term, weight = matches[pos]
            if pos - last_seen.get(term, -math.inf) < _PASSAGE_WINDOW_WORDS:
                weight *= _REPEAT_FACTOR
            last_seen[term] = pos
            hits.append(
                TermMatch(
                    pos,
                    words[pos],
                    term,
                    weight * _context_multiplier(words, pos, quotation_bounds),
                )
            )
        # Normalize by passage length, since longer passages produce more false positives.
        scale = math.log2(min(len(words), _PASSAGE_WINDOW_WORDS) + 8) / 4
        return -math.expm1(-((_max_passage_weight(hits) / scale) ** 2)), hits

    def _look_up(self, word: str) -> tuple[str, float] | None:
        word = plain_spelling(word)
        if not (match := self._matcher.nearest(word)) or word in self._lexicon.harmless:
            return None
        term, edits = match
        confidence = (
            self._lexicon.typo_trust.get(term, 1.0) * _PER_EDIT_FACTOR**edits
            if edits
            else 1.0
        )
        return term, self._lexicon.weights[term] * confidence


@dataclass
class _LazyScorer:
    """Broadcast wrapper. Each Python worker builds its scorer once and reuses it across tasks."""

    lexicon: Lexicon

    @functools.cached_property
    def assessor(self) -> ToxicityScorer:
        return ToxicityScorer(self.lexicon)


def _toxicity_column(docs: DataFrame, lexicon: Lexicon) -> Column:
    spark = docs.sparkSession
    broadcast_scorer = spark.sparkContext.broadcast(_LazyScorer(lexicon))
    return tasks.map_texts(
        spark,
        lambda texts: map(broadcast_scorer.value.assessor, texts),
        _TOXICITY_SCHEMA,
    )


def _find_quotation_bounds(words: Sequence[str]) -> list[int]:
    """Return alternating open and close positions, ignoring quotes not closed within the limit."""
    bounds, open_pos = [], None
    for pos in itertools.compress(
        itertools.count(), map(_QUOTATION_MARKS.__contains__, words)
    ):
        if open_pos is not None and pos - open_pos <= _MAX_QUOTATION_WORDS:
            bounds += [open_pos, pos]
            open_pos = None
        else:
            open_pos = pos
    return bounds


def _context_multiplier(
    words: Sequence[str], pos: int, quotation_bounds: list[int]
) -> float:
    before = words[max(pos - _CUE_WINDOW_WORDS, 0) : pos]
    after = words[pos + 1 : pos + 1 + _CUE_WINDOW_WORDS]
    reported_factor = (
        1.0 if _REPORTED_SPEECH_CUES.isdisjoint(before) else _REPORTED_SPEECH_FACTOR
    )
    if bisect.bisect(quotation_bounds, pos) % 2:
        return reported_factor * _QUOTED_FACTOR
    return reported_factor * (
        1.0
        if _SECOND_PERSON_CUES.isdisjoint([*before, *after])
        else _SECOND_PERSON_FACTOR
    )


def _max_passage_weight(hits: Sequence[TermMatch]) -> float:
    """Return the maximum total hit weight over a sliding passage window."""
    positions = [hit.position for hit in hits]
    prefix_sums = [0.0, *itertools.accumulate(hit.weight for hit in hits)]
    window_ends = (
        bisect.bisect_left(positions, pos + _PASSAGE_WINDOW_WORDS) for pos in positions
    )
    return max(
        prefix_sums[end] - prefix_sums[start] for start, end in enumerate(window_ends)
    )
