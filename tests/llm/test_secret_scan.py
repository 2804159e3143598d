"""Tests for secret scanning. All credentials here are fake, and most are randomly generated."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest

from kneepoint.llm import queries
from kneepoint.llm.secret_scan import (
    DEFAULT_ALLOWED_PATTERNS,
    DEFAULT_CHARACTER_CLASSES,
    CharacterClass,
    ScanConfig,
    find_secrets,
    redact_secrets,
)
from tests.llm.corpus import to_multiset, read_table_columns

BASE64_ALPHABET = string.ascii_letters + string.digits + "+/"
ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
SECRET_PATTERNS = {
    "assign": (re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 8),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile("[0-9a-f]+"), 0, 32),
}


def token(seed: object, length: int, alphabet: str = BASE64_ALPHABET) -> str:
    return "".join(random.Random(str(seed)).choices(alphabet, k=length))


EDGE_CASE_TEXTS = [
    None,
    "",
    '😀 é PassWord\' :  "hunter2.hunter2" 😀 API_KEY=short apikey=exactly8',
    'token=secret="swallowed-by-the-short-match" ſecret=12345678 toKen=12345678',
    f"AKIA{'A' * 11} AKIA{'B' * 12}\nxAKIAAKIA{token(1, 16, string.ascii_uppercase)}",
    f"{'a' * 31} {'b' * 32}\r\ntoken={token(2, 40, '0123456789abcdef')}",
    f"secret: AKIA{'0' * 40}",
    f"{'a' * 60}{token(3, 40)}{'z' * 60} {token(4, 24)}",
    " ".join(f"é passwd={token(n, 8 + n % 30)}" for n in range(3000)),
    token(5, 20_000),
]


def entropy(window: str) -> float:
    probabilities = [count / len(window) for count in Counter(window).values()]
    return -sum(p * math.log2(p) for p in probabilities)


def find_pattern_spans(text: str, whole_matches: bool = False) -> list[tuple]:
    return [
        (kind, *match.span(0 if whole_matches else group))
        for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[group]) >= min_length
    ]


def find_high_entropy_spans(
    text: str,
    char_classes=DEFAULT_CHARACTER_CLASSES,
    allowed_patterns=DEFAULT_ALLOWED_PATTERNS,
) -> list[tuple]:
    """Return high-entropy spans with their maximum entropy, computing each window from scratch."""
    spans = []
    for char_class in char_classes:
        for run in re.finditer(f"[{re.escape(char_class.alphabet)}]+", text):
            starts = range(run.start(), run.end() - char_class.window + 1)
            entropies = {i: entropy(text[i : i + char_class.window]) for i in starts}
            flagged_starts = [
                i for i in starts if entropies[i] >= char_class.min_bits - 1e-9
            ]
            if flagged_starts and not any(
                re.search(p.replace(r"\z", r"\Z"), run[0]) for p in allowed_patterns
            ):
                spans.append(
                    (
                        char_class.kind,
                        flagged_starts[0],
                        flagged_starts[-1] + char_class.window,
                        max(entropies.values()),
                    )
                )
    return spans


def format_spans(spans: list[tuple]) -> str:
    return ",".join(
        "{}:{}:{}".format(*span) for span in sorted(spans, key=lambda span: span[1])
    )


def collect_secrets(
    documents, texts: list[str], config: ScanConfig = ScanConfig()
) -> list[list]:
    scanned_df = find_secrets(documents(list(enumerate(texts))), config).orderBy(
        "doc_id"
    )
    return [row.secrets for row in scanned_df.select("secrets").collect()]


def test_query_matches_reference_scan(spark, corpus, lab):
    rows = read_table_columns(lab, "documents", "doc_id", "text") + list(
        enumerate(EDGE_CASE_TEXTS, 1000)
    )
    rows += [(None, EDGE_CASE_TEXTS[2]), (1002, EDGE_CASE_TEXTS[2])]
    expected = []
    for doc_id, text in rows:
        pattern_spans = find_pattern_spans(text or "", whole_matches=True)
        counts = Counter(span[0] for span in pattern_spans)
        digest = hashlib.sha256(format_spans(pattern_spans).encode()).hexdigest()
        spans = format_spans(pattern_spans + find_high_entropy_spans(text or ""))
        expected.append(
            (doc_id, *(counts[kind] for kind in SECRET_PATTERNS), digest, spans)
        )
    assert to_multiset(
        queries.secret_scan(spark, corpus(documents=rows))
    ) == to_multiset(expected)


def test_reported_assignment_span_starts_at_key_name(spark, corpus):
    rows = [(1, f"😀 Token = '{'a' * 32}' passwd=short")]
    [actual] = queries.secret_scan(spark, corpus(documents=rows)).collect()
    assert actual.spans == "assign:2:43,hex:11:43"
    assert actual.base_sha256 == hashlib.sha256(actual.spans.encode()).hexdigest()


def test_sliding_window_entropy_matches_brute_force(documents):
    char_classes = [
        CharacterClass("dna", "ACGT", 8, 1.9),
        CharacterClass("signs", "^]-\\é", 3, 1.5),
    ]
    texts = [token(n, n, "AAAACGT " if n % 2 else "^]-\\éé ") for n in range(200)]
    actual = collect_secrets(documents, texts, ScanConfig((), char_classes, ()))
    for text, spans in zip(texts, actual):
        expected = find_high_entropy_spans(text, char_classes, ())
        assert [span[:3] for span in spans] == [span[:3] for span in expected]
        assert [span.bits for span in spans] == pytest.approx(
            [span[3] for span in expected]
        )
    assert sum(map(len, actual)) > 500


@pytest.mark.parametrize(
    ("alphabet", "length"),
    [
        (BASE64_ALPHABET, 32),
        ("0123456789ABCDEF", 32),
        (string.ascii_uppercase + "234567", 26),
    ],
)
def test_detects_random_tokens_without_pattern_rules(documents, alphabet, length):
    texts = [f"Bearer {token(n, length, alphabet)}." for n in range(500)]
    assert (
        sum(map(bool, collect_secrets(documents, texts, ScanConfig(rules=())))) >= 490
    )


def test_prose_is_not_flagged_by_entropy_alone(spark, fleet):
    scanned_df = find_secrets(queries.read_corpus_table(spark, fleet, "documents"))
    flagged = [
        row.secrets
        for row in scanned_df.filter("size(secrets) > 0").select("secrets").collect()
    ]
    assert flagged
    assert all(any(span.bits is None for span in spans) for spans in flagged)


def test_allowlist_suppresses_entropy_candidates_but_not_rule_matches(documents):
    false_positives = [
        "QuickBrownFoxJumpsOverTheLazyDog",
        "com/blog/2024/why-pick-jumpy-frogs_v2",
        string.ascii_letters,
        f"sha384-{token(1, 64)}",
        f"{token(2, 30)}EXAMPLE",
    ]
    assert all(
        collect_secrets(documents, false_positives, ScanConfig(allowed_patterns=()))
    )
    assert not any(collect_secrets(documents, false_positives))

    allowed_token = token(3, 40)
    actual = collect_secrets(
        documents,
        [allowed_token, f"token={allowed_token}"],
        ScanConfig(allowed_values=[allowed_token]),
    )
    assert [[span.kind for span in spans] for spans in actual] == [[], ["assign"]]


def test_redaction_masks_exactly_the_detected_spans(documents):
    def reference_redact(text: str) -> str:
        chars = list(text)
        for _, start, end, *_ in find_pattern_spans(text) + find_high_entropy_spans(
            text
        ):
            chars[start:end] = "\0" * (end - start)
        return re.sub("\0+", "<SECRET>", "".join(chars))

    docs = documents(list(enumerate(EDGE_CASE_TEXTS))).withColumnsRenamed(
        {"key": "spans", "node": "m"}
    )
    redacted_df = redact_secrets(docs)
    assert redacted_df.columns == docs.columns
    expected = [
        (doc_id, text and reference_redact(text), "extra")
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert to_multiset(redacted_df.select("doc_id", "text", "spans")) == to_multiset(
        expected
    )
