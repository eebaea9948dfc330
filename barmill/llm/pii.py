"""Detection and masking of personally identifiable information (PII) by anchor expansion.

A single Aho-Corasick pass finds every anchor in a text: at signs, digits, URL schemes and keywords.
Parsers run only at those anchors, so ordinary prose is scanned once. No shuffle is required.
"""

from __future__ import annotations

import functools
import string
from collections.abc import Callable, Sequence
from typing import NamedTuple

import ahocorasick
from pyspark.sql import Column, DataFrame

from barmill.llm import pii_parsers as parsers
from barmill.llm import tasks

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"


class Span(NamedTuple):
    """A PII match from code point ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


class _Detector(NamedTuple):
    """A parser and its anchors: ``marks`` match anywhere, ``cues`` are whole-word keywords."""

    kind: str
    parse: Callable[[str, int, int, int], parsers.ParseResult]
    marks: Sequence[str] = ()
    cues: Sequence[str] = ()


_ACCOUNT_CUES = [
    f"{keyword}{suffix}"
    for keyword in ("account", "acct", "passport", "ssn", "social security")
    for suffix in ("", " no", " number", " id")
]
_DETECTORS = (
    _Detector("email", parsers.email, marks=["@"]),
    _Detector("ip", parsers.ipv4, marks=string.digits),
    _Detector("card", parsers.card, marks=string.digits),
    _Detector("phone", parsers.phone, marks=[f"+{digit}" for digit in string.digits]),
    _Detector(
        "veiled_email", parsers.email, marks=["[at]", "(at)", " [at] ", " (at) "]
    ),
    _Detector("ipv6", parsers.ipv6, marks=[":"]),
    _Detector("login", parsers.login, marks=["://"]),
    _Detector(
        "local_phone", parsers.local_phone, cues=["tel", "phone", "mobile", "fax"]
    ),
    _Detector("iban", parsers.iban, cues=["iban"]),
    _Detector("account", parsers.account, cues=_ACCOUNT_CUES),
    _Detector(
        "credential",
        parsers.credential,
        cues=["password", "passwd", "token", "api_key"],
    ),
    _Detector("street", parsers.street, cues=["street", "avenue", "road", "boulevard"]),
)

PII_KINDS = tuple(detector.kind for detector in _DETECTORS)


def detect_pii(docs: DataFrame) -> DataFrame:
    """Add a ``spans`` column of (kind, start, end), sorted in ``PII_KINDS`` order and then by start.

    Spans of the same kind never overlap, and the leftmost match wins. A candidate that fails
    validation, such as a card number with a wrong check digit, is not rescanned for a shorter
    match. Spans of different kinds may overlap. Null and empty texts have no spans, and document
    ids are not used.
    """
    return docs.withColumn("spans", _apply_text_udf(docs, find_spans, _SPANS_SCHEMA))


def mask_pii(docs: DataFrame) -> DataFrame:
    """Replace each PII span in ``text`` with its kind, e.g. ``<email>``. Null text becomes empty."""
    return docs.withColumn("text", _apply_text_udf(docs, mask_text, "string"))


def find_spans(text: str) -> list[Span]:
    """Return the PII spans in ``text``, in time linear in its length."""
    min_starts = [0] * len(_DETECTORS)
    matches = []
    for last_index, (
        length,
        is_keyword,
        detector_ids,
    ) in _build_anchor_automaton().iter(text):
        start, end = last_index + 1 - length, last_index + 1
        if is_keyword and not parsers.is_whole_word(text, start, end):
            continue
        for detector_id in detector_ids:
            if start >= min_starts[detector_id]:
                result = _DETECTORS[detector_id].parse(
                    text, start, end, min_starts[detector_id]
                )
                min_starts[detector_id] = (
                    result.end if result.valid or not is_keyword else start
                )
                if result.valid:
                    matches.append((detector_id, result.start, result.end))
    return [
        Span(PII_KINDS[detector_id], start, end)
        for detector_id, start, end in sorted(matches)
    ]


def mask_text(text: str) -> str:
    """Return ``text`` with its PII masked. Overlapping spans are merged into a single mask."""
    parts, cursor = [], 0
    for span in sorted(find_spans(text), key=lambda span: span.start):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind}>"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _apply_text_udf(
    docs: DataFrame, text_fn: Callable[[str], object], return_type: str
) -> Column:
    def process_chunk(texts: list[bytes]) -> list:
        return [text_fn(text.decode(errors="replace")) for text in texts]

    return tasks.map_texts(docs.sparkSession, process_chunk, return_type)


@functools.cache
def _build_anchor_automaton() -> ahocorasick.Automaton:
    """Map each anchor to its length, whether it is a keyword, and the detectors it triggers."""
    automaton = ahocorasick.Automaton()
    for detector_id, detector in enumerate(_DETECTORS):
        # Add the common case variants of each keyword, since lowercasing the text can shift offsets.
        case_fns = (str.lower, str.upper, str.title, str.capitalize)
        keywords = {
            case_fn(keyword) for keyword in detector.cues for case_fn in case_fns
        }
        for anchor in (*detector.marks, *keywords):
            _, _, existing_ids = automaton.get(anchor, (0, False, ()))
            automaton.add_word(
                anchor, (len(anchor), anchor in keywords, (*existing_ids, detector_id))
            )
    automaton.make_automaton()
    return automaton
