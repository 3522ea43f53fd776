"""Vectorized word tokenization and hashing of text batches, with no Python object per word."""

from collections.abc import Iterable, Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallymill.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    combine,
    from_bytes,
    concat_ranges,
    get_bytes_and_offsets,
    runs,
    mix64,
    to_contiguous_array,
)

# Intermediate arrays use about 20 times as much memory as the input text.
BATCH_BYTES = 2 << 20

_SPACE = ord(" ")
_LONG_WORD_BYTES = 64
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

# Byte translation tables for UTF-8 text that map word delimiters to spaces.
# The first splits on whitespace. The second lowercases A-Z and splits on every non-alphanumeric
# ASCII character.
WHITESPACE_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
LOWERCASE_ALNUM_TABLE = bytes(
    b if b > 0x7F or chr(b).isalnum() else _SPACE for b in range(256)
).lower()


def split_batches(
    batches: Iterable[pa.RecordBatch], *text_columns: str, max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most `max_bytes` of text, excluding each slice's last row."""
    for batch in batches:
        row_offsets = sum(
            get_bytes_and_offsets(batch[name])[1][:-1] for name in text_columns
        )
        for start, length in zip(*runs(row_offsets // max_bytes)):
            yield batch.slice(start, length)


class Words(NamedTuple):
    """A batch of tokenized texts, stored as offsets into a byte buffer.

    Word `i` is `data[starts[i]:ends[i]]`; text `t` has words `bounds[t]` to `bounds[t + 1]`.
    Each text in `data` is followed by a space.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array | pa.ChunkedArray,
        translation_table: bytes = WHITESPACE_TABLE,
    ) -> "Words":
        """Tokenize texts into words. Nulls are treated as empty strings."""
        raw, offsets = get_bytes_and_offsets(
            pc.binary_join_element_wise(_as_strings(texts), "", " ")
        )
        # Pad with seven spaces so that an 8-byte read from the start of any word stays in bounds.
        data = np.frombuffer(
            raw.tobytes().translate(translation_table) + b" " * 7, np.uint8
        )
        boundaries = np.flatnonzero(np.diff(data != _SPACE, prepend=False))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(data, starts, ends, np.searchsorted(starts, offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values for each text."""
        return np.diff(lengths_to_offsets(values)[self.bounds])

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, in 8-byte chunks."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = combine(
            uint64_view[self.starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)],
            lengths,
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            chunk = (
                uint64_view[self.starts[pending] + offset]
                & _PREFIX_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            pending = pending[remaining_bytes > 8]
        for word_idx in pending:
            digest = blake2b(
                self.data[self.starts[word_idx] : self.ends[word_idx]], digest_size=8
            )
            hashes[word_idx] = int.from_bytes(digest.digest(), "little")
        return hashes

    def padded(
        self, values: np.ndarray, pad_width: int, pad_value: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return per-word values with padding around every text, and each text's start offset."""
        text_starts = self.bounds[:-1] + pad_width * np.arange(1, len(self.bounds))
        sequence = np.full(
            len(values) + pad_width * len(self.bounds), pad_value, values.dtype
        )
        sequence[concat_ranges(text_starts, self.counts)] = values
        return sequence, text_starts

    def strings(self) -> pa.Array:
        """Return each word as a string with one trailing space."""
        in_word = self.data != _SPACE
        packed = self.data[in_word | np.roll(in_word, 1)]
        return from_bytes(
            packed, lengths_to_offsets(self.ends - self.starts + 1), pa.string()
        )

    def joined(self, mask: np.ndarray) -> pa.Array:
        """For each text, join the words selected by `mask` with single spaces."""
        data, word_offsets = get_bytes_and_offsets(self.strings().filter(mask))
        texts = from_bytes(
            data, word_offsets[lengths_to_offsets(self.totals(mask))], pa.string()
        )
        return pc.ascii_rtrim(texts, " ")


def _as_strings(texts: pa.Array | pa.ChunkedArray) -> pa.Array:
    return to_contiguous_array(texts).cast(pa.string()).fill_null("")


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a rolling hash over each window of `width` consecutive hashes."""
    return (
        mix64(_polynomial_hashes(hashes, width)) if len(hashes) >= width else hashes[:0]
    )


def _polynomial_hashes(values: np.ndarray, width: int) -> np.ndarray:
    if width == 1:
        return values
    if width % 2:
        return (
            _polynomial_hashes(values[:-1], width - 1) * GOLDEN_GAMMA
            + values[width - 1 :]
        )
    half = width // 2
    half_hashes = _polynomial_hashes(values, half)
    return (
        half_hashes[:-half] * np.uint64(pow(int(GOLDEN_GAMMA), half, 1 << 64))
        + half_hashes[half:]
    )
