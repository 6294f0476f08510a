"""All keys and passwords in these tests are synthetic."""

import math
import random
import re
import string
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedlens.llm.secrets import (
    SecretRules,
    redact_secrets,
    scan_secrets,
    window_entropies,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, collect_sorted

RANDOM_KEY = "q7Zp2LxV9mKd4TnB8sYc1RwH6gFj3Ue0"


def expected_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=50)
@given(st.text("abcd01", max_size=80), st.integers(1, 24))
def test_rolling_entropy_matches_brute_force(text, window_size):
    window_counts = (
        Counter(text[start : start + window_size]).values()
        for start in range(len(text) - window_size + 1)
    )
    expected = [
        -sum(count / window_size * math.log2(count / window_size) for count in counts)
        for counts in window_counts
    ]
    assert list(window_entropies(text, window_size)) == pytest.approx(
        expected, abs=1e-9
    )


@pytest.mark.parametrize(
    "alphabet", ["0123456789ABCDEF", string.ascii_letters + string.digits + "+/"]
)
def test_detects_full_span_of_random_keys(alphabet):
    rng = random.Random(0)
    findings = [
        SecretRules().find(f"use {''.join(rng.choices(alphabet, k=40))} here")
        for _ in range(300)
    ]
    assert (
        sum(
            any((span.start, span.end) == (4, 44) for span in spans)
            for spans in findings
        )
        >= 294
    )


@pytest.mark.parametrize(
    ("length", "recall"), [(20, 0.9), (23, 0.95), (24, 0.95), (32, 0.99), (40, 0.99)]
)
@pytest.mark.parametrize(
    "characters", ["a-z0-9", "A-Z0-9", "A-Za-z0-9", "A-Za-z0-9_-", "A-Za-z"]
)
def test_full_span_recall_by_alphabet_and_length(characters, length, recall):
    rng = random.Random(0)
    alphabet = re.findall(f"[{characters}]", string.printable)
    texts = pa.array(
        [f"use {''.join(rng.choices(alphabet, k=length))} here" for _ in range(1000)]
    )
    findings = SecretRules().find_all(texts)
    assert (
        sum(
            any((span.start, span.end) == (4, 4 + length) for span in spans)
            for spans in findings
        )
        >= recall * 1000
    )


@pytest.mark.parametrize("key", ["qzplxvmkdtnbsycrwhgfjue", "QZPLXVMKDTNBSYCRWHGFJUE"])
def test_detects_single_case_keys_without_digits(key):
    assert [(span.start, span.end) for span in SecretRules().find(key)] == [
        (0, len(key))
    ]


@pytest.mark.parametrize(
    "text",
    [
        "Donaudampfschifffahrtsgesellschaft2024 AbstractSingletonProxyFactoryBean 40260839775313324026",
        "a1" * 11 + " 3f2b8c1e-9d47-4a60-b5e3-7c1f0a9d2e68",
        f"sha256-{RANDOM_KEY} {RANDOM_KEY}EXAMPLE",
        "readUtf8StringFromBlock JOIN_TYPE_RIGHT_OUTER /usr/local/share/fonts/truetype",
        "rechtsschutzversicherungsgesellschaften comment-choisir-un-bon-fromage",
    ],
)
def test_ignores_words_patterns_and_allow_listed_strings(text):
    assert SecretRules().find(text) == []


def test_allow_list_suppresses_entropy_matches_but_not_known_patterns():
    rules = SecretRules(allow_list=["^q7Z"])
    assert [span.kind for span in rules.find(f"{RANDOM_KEY} token={RANDOM_KEY}")] == [
        "assign"
    ]


def test_known_pattern_spans_match_brute_force(spark):
    rng = random.Random(0)
    fragments = [
        "ToKen",
        "api_key",
        "paſſwd",
        "secret",
        " : ",
        "AKIA",
        "ABCD1234",
        "0a1b2c3d4e5f",
        *'="🙂 x',
    ]
    texts = (
        ["".join(rng.choices(fragments, k=150)) for _ in range(200)]
        + EDGE_CASE_TEXTS
        + ["token=token: abcdef"]
    )
    rows = collect_sorted(scan_secrets(documents(spark, texts)))
    actual = [
        [span[:3] for span in row.secrets if not span.kind.startswith("entropy")]
        for row in rows
    ]
    assert actual == [expected_spans(text or "") for text in texts]
    assert {span[0] for spans in actual for span in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_redaction_masks_each_secret_once_and_preserves_other_text(spark):
    cases = {
        f'🙂 token = "{"0a1b2c" * 5}" and {RANDOM_KEY}.': '🙂 token = "[SECRET]" and [SECRET].',
        "é" * 200_000 + " passwd:hunter22": "é" * 200_000 + " passwd:[SECRET]",
        RANDOM_KEY: "[SECRET]",
        "password: short": None,
        None: None,
    }
    assert [
        row.redacted for row in collect_sorted(redact_secrets(documents(spark, cases)))
    ] == list(cases.values())
