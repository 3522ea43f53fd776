"""Heuristic labelling functions that vote on whether a text is prose, and hashed text features."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallymill.llm.arrays import combine, runs, stable_argsort
from tallymill.llm.words import Words, window_hashes

BAD, ABSTAIN, GOOD = -1, 0, 1

# Character class bit flags. Every non-ASCII byte is treated as a caseless letter.
_LOWER, _UPPER, _CASELESS, _DIGIT, _STOP, _MARK, _SYMBOL = (
    1 << bit for bit in range(7)
)
_LETTER = _LOWER | _UPPER | _CASELESS

# Added to the word count when normalizing feature counts, to down-weight very short texts.
_SMOOTHING_WORDS = 30


def _classify_character(character: str) -> int:
    conditions = {
        _CASELESS: not character.isascii(),
        _LOWER: character.islower(),
        _UPPER: character.isupper(),
        _DIGIT: character.isdigit(),
        _STOP: character in ".!?",
        _MARK: character in ",;:'\"()-",
        _SYMBOL: character != " ",
    }
    return next(
        (char_class for char_class, is_match in conditions.items() if is_match), 0
    )


_CHAR_CLASS_TABLE = bytes(_classify_character(chr(byte)) for byte in range(256))


class TextBatch:
    """A batch of texts with the per-word attributes used for labelling and feature extraction."""

    def __init__(self, texts: pa.Array):
        self.words = words = Words.of(texts)
        self.owners = words.owners()
        self.hashes = words.hashes()
        self.lengths = words.ends - words.starts
        char_classes = np.frombuffer(
            words.data.tobytes().translate(_CHAR_CLASS_TABLE), np.uint8
        )
        self.kinds = np.bitwise_or.reduceat(char_classes, words.starts)
        self.last_kind = char_classes[words.ends - 1]
        last_char_repeats = words.data[words.ends - 1] == words.data[words.ends - 2]
        self.ends_doubled = last_char_repeats & (
            self.last_kind & (_LETTER | _DIGIT) == 0
        )

        text_word_keys = combine(self.hashes, self.owners)
        self.stutters = np.diff(text_word_keys, prepend=np.uint64(0)) == 0
        self.n_earlier = _find_previous_occurrences(text_word_keys)
        self.repeats_3, self.repeats_8 = (
            _repeated_ngram_mask(text_word_keys, n) for n in (3, 8)
        )

    def has(self, char_classes: int) -> np.ndarray:
        """Return a mask of the words that contain a character from any of `char_classes`."""
        return self.kinds & char_classes > 0


def _find_previous_occurrences(keys: np.ndarray) -> np.ndarray:
    order = stable_argsort(keys)
    n_previous = np.empty(len(keys), np.int64)
    n_previous[order] = np.arange(len(keys)) - np.repeat(*runs(keys[order]))
    return n_previous


def _repeated_ngram_mask(hashes: np.ndarray, n: int) -> np.ndarray:
    """Return a mask of the words that start a previously seen n-gram."""
    is_repeat = _find_previous_occurrences(window_hashes(hashes, n)) > 0
    return np.pad(is_repeat, (0, len(hashes) - len(is_repeat)))


class LabellingFunction(NamedTuple):
    """A heuristic that labels a text by its fraction of `suspect` words.

    It abstains between the two thresholds and on texts shorter than `min_words`.
    """

    name: str
    suspect: Callable[[TextBatch], np.ndarray]
    good_below: float
    bad_above: float
    min_words: int = 12


LABELLING_FUNCTIONS = (
    LabellingFunction("no letters", lambda b: ~b.has(_LETTER), 0.08, 0.25),
    LabellingFunction("bare signs", lambda b: ~b.has(_LETTER | _DIGIT), 0.05, 0.15),
    LabellingFunction("symbols", lambda b: b.has(_SYMBOL), 0.06, 0.2),
    LabellingFunction("symbol endings", lambda b: b.last_kind == _SYMBOL, 0.04, 0.15),
    LabellingFunction("doubled signs", lambda b: b.ends_doubled, 0.04, 0.15),
    LabellingFunction("shouting", lambda b: b.has(_UPPER) & ~b.has(_LOWER), 0.12, 0.35),
    LabellingFunction("capitals", lambda b: b.has(_UPPER), 0.4, 0.65),
    LabellingFunction("choppy", lambda b: b.last_kind == _STOP, 0.25, 0.5),
    LabellingFunction(
        "no sentences", lambda b: ~b.has(_STOP | _CASELESS), 0.98, 0.995, min_words=100
    ),
    LabellingFunction(
        "no short words", lambda b: (b.lengths > 4) & ~b.has(_CASELESS), 0.8, 0.95, 30
    ),
    LabellingFunction("stutter", lambda b: b.stutters, 0.05, 0.2),
    LabellingFunction(
        "overused words",
        lambda b: 8 * b.n_earlier > b.words.counts[b.owners],
        0.05,
        0.2,
        24,
    ),
    LabellingFunction("repeated phrases", lambda b: b.repeats_3, 0.3, 0.55),
    LabellingFunction("repeated passages", lambda b: b.repeats_8, 0.2, 0.5),
)


def votes(
    batch: TextBatch,
    labelling_functions: tuple[LabellingFunction, ...] = LABELLING_FUNCTIONS,
) -> np.ndarray:
    """Return the label matrix, with one row per text and one column per labelling function."""
    word_counts = batch.words.counts

    def apply_lf(lf: LabellingFunction) -> np.ndarray:
        suspect_fraction = batch.words.totals(lf.suspect(batch)) / np.maximum(
            word_counts, 1
        )
        conditions = [
            word_counts < lf.min_words,
            suspect_fraction > lf.bad_above,
            suspect_fraction < lf.good_below,
        ]
        return np.select(conditions, [ABSTAIN, BAD, GOOD], ABSTAIN)

    return np.stack([apply_lf(lf) for lf in labelling_functions], axis=1).astype(
        np.int8
    )


def extract_hashed_features(
    batch: TextBatch, n_bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse features as (text index, feature index, value) arrays, sorted by text index.

    Each word contributes three features: the word itself, its shape and its repetition pattern.
    Values are square roots of smoothed relative frequencies, so text length has little effect.
    """
    shapes = (
        batch.kinds.astype(np.int64) << 8 | batch.last_kind
    ) << 1 | batch.ends_doubled
    repetition = batch.stutters + 2 * batch.repeats_3 + 4 * batch.repeats_8
    feature_hashes = [
        batch.hashes,
        combine(np.uint64(1), shapes),
        combine(np.uint64(2), repetition),
    ]
    buckets = [
        (hashes >> np.uint64(64 - n_bits)).view(np.int64) for hashes in feature_hashes
    ]
    keys = np.sort(
        np.concatenate([batch.owners << n_bits | bucket for bucket in buckets])
    )
    starts, counts = runs(keys)
    text_idx = keys[starts] >> n_bits
    feature_idx = keys[starts] & ((1 << n_bits) - 1)
    values = np.sqrt(counts / (batch.words.counts[text_idx] + _SMOOTHING_WORDS))
    return text_idx, feature_idx.astype(np.int32), values.astype(np.float32)
