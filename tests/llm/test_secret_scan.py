import math
import random
import string
from collections import Counter

import numpy as np
import pytest

from tallymill.llm.secret_scan import scan_secrets, window_entropies
from tests.llm.corpora import EDGE_CASE_DOCS, documents, numbered, generate_text

# All keys, tokens and passwords here are fake test values.
HEX = "9f86d081884c7d659a2feaa0c55ad015"
BASE64 = "q7Zp+Kd2/Xv9LmT4sB8wYc1RhN6gJe3U"
ACCESS_KEY = "AKIA" + "Q" * 14

CASES = {
    "PassWord : 'abcdefghijkl'": [("assign", "abcdefghijkl")],
    "password=abcdefghijk and api_key=\tabcdefghijkl": [],
    "token=secret:abcdefghijklmnop": [],
    "to\u212aen=abcdefghijkl": [],
    f"😀é {ACCESS_KEY}! {ACCESS_KEY[:-1]}": [("access", ACCESS_KEY)],
    f"x{'a' * 16}x {'b' * 15}": [("hex", "a" * 16)],
    f'apikey="{HEX}"': [("assign", HEX), ("hex", HEX), ("entropy_hex", HEX)],
    f"see {HEX.upper()}.": [("entropy_hex", HEX.upper())],
    f"bearer {BASE64}==": [("entropy_base64", BASE64)],
    f"{'z' * 500}{BASE64}{'z' * 500}": [
        ("entropy_base64", f"{'z' * 500}{BASE64}{'z' * 500}")
    ],
    f"sha512-{BASE64} EXAMPLE{BASE64} ABCDEFGHIJKLMNOPQRSTUVWXYZ234567": [],
    "QuickBrownFoxJumpsOverLazyDog /usr/lib/python3/site-packages/quick_brown-fox": [],
    "token=example0123456789": [("assign", "example0123456789")],
    f"{generate_text(0, 40_000)} {ACCESS_KEY}": [("access", ACCESS_KEY)],
}


@pytest.fixture(scope="module")
def scanned(spark):
    return scan_secrets(documents(spark, numbered(CASES) + EDGE_CASE_DOCS)).collect()


@pytest.mark.parametrize("width", [1, 2, 20, 300])
def test_incremental_entropy_matches_brute_force(width):
    rng = random.Random(width)
    text = "".join(rng.choices("aab0/Z", k=300))
    windows = [Counter(text[start : start + width]) for start in range(301 - width)]
    expected = [
        -sum(n / width * math.log2(n / width) for n in w.values()) for w in windows
    ]
    entropies = window_entropies(np.frombuffer(text.encode(), np.uint8), width)
    assert entropies == pytest.approx(expected, abs=1e-8)


def test_spans_match_expected_secrets_exactly(scanned):
    spans_by_doc = {row.doc_id: row.secrets for row in scanned}
    for doc_id, (text, expected) in enumerate(CASES.items()):
        assert [
            (span.kind, text[span.start : span.end]) for span in spans_by_doc[doc_id]
        ] == expected


def test_overlapping_spans_are_redacted_once(scanned):
    redacted = {row.doc_id: row.redacted for row in scanned}
    assert redacted[4] == f"😀é [SECRET]! {ACCESS_KEY[:-1]}"
    assert redacted[6] == 'apikey="[SECRET]"'


def test_edge_case_rows_are_unchanged(scanned):
    edge_case_rows = [row for row in scanned if row.doc_id not in range(len(CASES))]
    assert Counter(row[::2] for row in edge_case_rows) == Counter(
        row[:2] for row in EDGE_CASE_DOCS
    )
    assert not any(row.secrets for row in edge_case_rows)


@pytest.mark.parametrize("length", [20, 22, 24, 32, 40])
@pytest.mark.parametrize(
    "letters", [string.ascii_letters + "+/", string.ascii_lowercase]
)
def test_short_and_lowercase_keys_are_redacted(spark, letters, length):
    # Randomly generated fake keys.
    rng = random.Random(length)
    keys = [
        "".join(rng.choices(letters + string.digits, k=length)) for _ in range(1000)
    ]
    scanned_df = scan_secrets(
        documents(spark, numbered([f"use {key}." for key in keys]))
    )
    assert scanned_df.filter(scanned_df.redacted == "use [SECRET].").count() >= 980


def test_fully_redacts_hex_prefixed_key_and_preserves_identifiers(spark):
    # The key is a fake test value.
    texts = [
        f"{HEX[:20]}zqxw",
        "_getActiveSQLSession indexOfLastEstimator uncharacteristically",
    ]
    scanned_df = scan_secrets(documents(spark, numbered(texts))).orderBy("doc_id")
    assert [row.redacted for row in scanned_df.collect()] == ["[SECRET]", texts[1]]
