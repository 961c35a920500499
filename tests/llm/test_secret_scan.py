"""Tests for secret scanning. All keys, tokens and passwords in this file are fake."""

import base64
import math
import random
import tracemalloc
from collections import Counter

import pytest

from haulsight.llm.secret_scan import (
    SecretScanner,
    find_secrets,
    redact_secrets,
    window_entropies,
)
from tests.llm.corpora import documents, generate_text
from tests.support import assert_rows

# Fake credentials for testing.
KEY = "q7Zp2Lx9Vt4Rk8Wm1Nc6Hb3Jd5Fy0Gs"
HEX = "9f86d081884c7d659a2feaa0c55ad015"


@pytest.mark.parametrize(
    "text, wanted",
    [
        ("😀 API_key\" =  'hunter22", [("assign", 2, 23)]),
        ("passwd: hunter2", []),
        ("token=secret: aaaaaaaa", []),
        ("ſecret=aaaaaaaa to\u212aen=aaaaaaaa token\t=aaaaaaaa", []),
        ("AKIA" + "A" * 11 + " xAKIA" + "A" * 12, [("access", 17, 33)]),
        ("a" * 31 + "G" + "0" * 32, [("hex", 32, 64)]),
        (f"token={HEX}", [("assign", 0, 38), ("hex", 6, 38), ("entropy", 6, 38)]),
        (f"é {KEY}.", [("entropy", 2, 33)]),
        (HEX.upper(), [("entropy", 0, 32)]),
    ],
)
def test_findings_match_expected_spans(text, wanted):
    assert SecretScanner().findings(text) == wanted


@pytest.mark.parametrize(
    "harmless",
    [
        "31415926535897932384626433",
        "JumpingWizardsBoxQuicklyFactory",
        "/usr/lib/python-3/quick_brown/fox",
        f"sha384-{KEY}",
        "0123456789ABCDEFGHIJKLMNOP",
        f"{KEY}EXAMPLE",
    ],
)
def test_allow_list_suppresses_false_positives(harmless):
    assert SecretScanner(allow_list=()).findings(harmless)
    assert not SecretScanner().findings(harmless)


def test_incremental_entropy_matches_shannon_formula():
    text = "".join(random.Random(1).choices("aabcdefg", k=300))
    windows = [Counter(text[n : n + 20]).values() for n in range(281)]
    expected = [
        -sum(count / 20 * math.log2(count / 20) for count in counts)
        for counts in windows
    ]
    assert list(window_entropies(text, 20)) == pytest.approx(expected)


def test_sliding_window_detects_key_in_low_entropy_string():
    ((_, start, end),) = SecretScanner().findings("z" * 500 + KEY + "z" * 500)
    assert 490 < start <= 500 and 531 <= end < 541


def test_detects_random_keys():
    keys = [
        base64.b64encode(random.Random(n).randbytes(30)).decode() for n in range(500)
    ]
    assert sum(bool(SecretScanner().findings(key)) for key in keys) >= 495


def test_edge_case_rows(spark):
    long_text = generate_text(200_000, 1)
    rows = [
        (1, None),
        (2, ""),
        (None, KEY),
        (3, f"{long_text} {KEY}"),
        (3, f"{long_text} {KEY}"),
    ]
    trailing_findings = [("entropy", len(long_text) + 1, len(long_text) + 32)]
    assert_rows(
        find_secrets(documents(spark, rows)).select("doc_id", "secrets"),
        [
            (1, []),
            (2, []),
            (None, [("entropy", 0, 31)]),
            (3, trailing_findings),
            (3, trailing_findings),
        ],
    )
    assert find_secrets(documents(spark, [])).collect() == []


def test_redaction_masks_only_secrets(spark):
    docs = documents(spark, [(1, None), (2, "plain"), (3, f"é token={HEX} and {KEY}!")])
    redacted_df = redact_secrets(docs)
    assert redacted_df.columns == docs.columns
    assert_rows(
        redacted_df.select("doc_id", "text"),
        [(1, None), (2, "plain"), (3, "é [REDACTED] and [REDACTED]!")],
    )


def test_scanning_base64_file_has_low_peak_memory():
    encoded = base64.b64encode(random.Random(1).randbytes(60_000)).decode()
    tracemalloc.start()
    findings = SecretScanner().findings(encoded)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert sum(end - start for _, start, end in findings) > 0.99 * len(encoded)
    assert peak < 5 * len(encoded)
