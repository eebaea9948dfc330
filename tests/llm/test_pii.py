"""Test the PII parsers against reference regexes. All addresses, numbers and secrets are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
import time
from collections import Counter

import pytest

from barmill.llm import queries
from barmill.llm.pii import detect_pii, find_spans, mask_pii, mask_text
from tests.llm import corpus


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def is_card(text):
    luhn_sum = sum(
        sum(divmod(d << i % 2, 10))
        for i, d in enumerate(reversed(extract_digits(text)))
    )
    return 16 <= len(extract_digits(text)) <= 19 and luhn_sum % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def find_pii_with_regex(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_base_pii_kinds_match_reference_regexes_on_random_text():
    rng, kind_counts = random.Random(0), Counter()
    fragments = [
        *"@@...++--  ()a_é😀٣\n1907",
        "255",
        "256",
        "0001",
        "1.2.3",
        "b.c",
        "tel",
        "://",
        "::",
    ]
    fragments += [
        "4111111111111111",
        "4111 1111-1111 1111",
        "+1 555",
        "5550100",
        "x@y.z",
        "[at]",
    ]
    for _ in range(30_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(14)))
        spans = [span for span in find_spans(text) if span.kind in PATTERNS]
        assert spans == find_pii_with_regex(text), text
        kind_counts.update(span.kind for span in spans)
    assert min(kind_counts[kind] for kind in PATTERNS) > 100


@pytest.mark.parametrize(
    ("text", "masked"),
    [
        ("😀 ann [at] mail.test!", "😀 <veiled_email>!"),
        ("from 2001:db8::8a2e:7334.", "from <ipv6>."),
        ("host:2001:db8:0:0:0:8a2e:370:7334, up", "host:<ipv6>, up"),
        ("source:2001:db8::1 and ::ffff:0:1", "source:<ipv6> and <ipv6>"),
        ("ftp://ann:s3cret@host/x", "ftp://<login>@host/x"),
        ("Tel: (030) 555-0100.", "Tel: <local_phone>."),
        ("IBAN: GB82 WEST 1234 5698 7654 32 BIC", "IBAN: <iban> BIC"),
        (
            "Account No. 12-345678, SSN 000-12-3456",
            "Account No. <account>, SSN <account>",
        ),
        ('access_token = "made-up-123" now', 'access_token = "<credential>" now'),
        ("at 221B Old Baker Street, Town", "at <street>, Town"),
        ("+1 555 0100 4@mail.test", "<phone>"),
    ],
)
def test_masks_pii_identified_by_context_keywords_and_schemes(text, masked):
    assert mask_text(text) == masked


@pytest.mark.parametrize(
    "text",
    [
        "hotel 5550100, a token of 12345678 thanks, password: forgotten, account 12",
        "IBAN GB82 WEST 1234 5698 7654 33, https://host.test/a@b, std::vector, 3 down the Street",
        "at 12:30:45, ratio 3:2, add: a cafe, 00:1a:2b:3c:4d:5e",
        "1.2.3.256 and 4111 1111 1111 1112 and " + "0" * 5_000 + "256.1.1.1",
    ],
)
def test_no_false_positives_on_pii_like_text(text):
    assert find_spans(text) == []


def test_adversarial_input_is_scanned_in_linear_time():
    start_time = time.process_time()
    for fragment in (
        "a",
        "a@",
        "1.",
        "1 ",
        "+1",
        "::",
        "://",
        "tel ",
        "token=",
        "A Street ",
        "SSN-",
    ):
        find_spans(fragment * 30_000)
    assert time.process_time() - start_time < 15


def test_edge_case_rows_are_scanned_without_truncation(spark, odd_docs, no_docs):
    long_text = corpus.generate_text(0, 100_000) + " 😀 10.0.0.1"
    long_doc_df = corpus.with_conflicting_columns(
        corpus.documents(spark, [(None, long_text)])
    )
    spans = [row.spans for row in detect_pii(odd_docs.union(long_doc_df)).collect()]
    assert spans == [[]] * len(corpus.make_edge_case_rows()) + [
        [("ip", len(long_text) - 8, len(long_text))]
    ]
    masked = [row.text for row in mask_pii(odd_docs.union(long_doc_df)).collect()]
    assert masked == [row[1] or "" for row in corpus.make_edge_case_rows()] + [
        long_text[:-8] + "<ip>"
    ]
    assert detect_pii(no_docs).isEmpty()


def test_sample_corpus_matches_reference_regexes(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    rows = queries.personal_data_spans(spark, data_dir).join(docs, "doc_id").collect()
    for row in rows:
        spans = find_pii_with_regex(row.text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in PATTERNS
        )
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row.spans.startswith(serialized_spans)
    assert len(rows) == docs.count() and all(
        any(row[i] for row in rows) for i in range(1, 5)
    )
