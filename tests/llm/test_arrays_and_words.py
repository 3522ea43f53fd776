import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.llm.arrays import find_component_roots, stable_argsort, mask_to_spans
from tallymill.llm.words import (
    LOWERCASE_ALNUM_TABLE,
    Words,
    split_batches,
    window_hashes,
)
from tests.llm.corpora import split

TEXTS = st.lists(st.none() | st.text("aB1 \t\n-é\u00a0😀\x00", max_size=30), max_size=6)
no_deadline = settings(deadline=None)


@no_deadline
@given(
    st.lists(
        st.sampled_from([0, 1, 2, 2**63, 2**63 + 1, 2**64 - 1])
        | st.integers(0, 2**64 - 1)
    )
)
def test_stable_argsort_matches_numpy(values):
    keys = np.array(values, np.uint64)
    assert stable_argsort(keys).tolist() == np.argsort(keys, kind="stable").tolist()


@no_deadline
@given(TEXTS)
def test_words_split_on_ascii_whitespace_only(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    assert words.counts.tolist() == [len(split(text)) for text in texts]
    all_words_mask = np.ones(len(words.starts), bool)
    assert words.joined(all_words_mask).to_pylist() == [
        " ".join(split(text)) for text in texts
    ]


@no_deadline
@given(TEXTS)
def test_normalized_words_ignore_ascii_case_and_punctuation(texts):
    actual = (
        Words.of(pa.array(texts, pa.string()), LOWERCASE_ALNUM_TABLE)
        .strings()
        .to_pylist()
    )
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    lowercase_text = " ".join(text or "" for text in texts).replace("B", "b")
    assert actual == [f"{word} " for word in re.findall(pattern, lowercase_text)]


def test_word_hashes_match_iff_words_are_equal_at_any_length():
    distinct = [
        "a" * n + suffix for n in (0, 6, 7, 8, 15, 62, 63, 64, 500) for suffix in "ab\0"
    ]
    hashes = (
        Words.of(pa.array([" ".join(distinct), "\n".join(distinct)]))
        .hashes()
        .reshape(2, -1)
    )
    assert hashes[0].tolist() == hashes[1].tolist()
    assert len(set(hashes[0])) == len(distinct)


def test_window_hashes_depend_only_on_words_and_order():
    letters = np.random.default_rng(0).choice(list("ab"), 400)
    hashes = Words.of(pa.array([" ".join(letters)])).hashes()
    for width in (1, 2, 5, 8, 19, 400, 401):
        windows = [
            tuple(letters[start : start + width]) for start in range(401 - width)
        ]
        pairs = set(zip(windows, window_hashes(hashes, width), strict=True))
        assert len(pairs) == len(set(windows)) == len({value for _, value in pairs})


def test_split_batches_keeps_rows_intact():
    batch = pa.record_batch({"text": ["aaaa", None, "b" * 50, "", "cc", "dd"]})
    parts = [
        part["text"].to_pylist() for part in split_batches([batch], "text", max_bytes=8)
    ]
    assert parts == [["aaaa", None, "b" * 50], ["", "cc"], ["dd"]]


def test_mask_to_spans_splits_at_segment_boundaries():
    mask = np.array([1, 1, 0, 1, 1, 1], bool)
    actual = mask_to_spans(mask, np.array([0, 4, 4, 6])).to_pylist()
    pairs = [[tuple(span.values()) for span in spans] for spans in actual]
    assert pairs == [[(0, 2), (3, 4)], [], [(0, 2)]]


def test_finds_connected_components_of_shuffled_chain():
    chain = np.random.default_rng(0).permutation(np.arange(1, 200))
    assert find_component_roots(chain[1:], chain[:-1], 201).tolist() == [0] + [
        1
    ] * 199 + [200]
