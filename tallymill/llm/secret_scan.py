"""Find secrets in texts: strings of known shapes, and stretches of high Shannon entropy."""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.arrays import bounds_of, ranges, sort_order
from tallymill.llm.words import small_batches


class Shape(NamedTuple):
    """A known kind of secret: a `group` of `pattern` that has at least `min_length` characters."""

    kind: str
    pattern: str
    min_length: int
    group: int = 0


class CharacterClass(NamedTuple):
    """A run of `characters` is a secret if some `window` of them has `min_bits` of entropy.

    If a `telltale` pattern is given, the run must also hold a match of it.
    """

    kind: str
    characters: str
    window: int
    min_bits: float
    telltale: str = ""

    @property
    def pattern(self) -> str:
        """What candidates match."""
        return f"[{self.characters}]{{{self.window},}}"


SHAPES = (
    Shape(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=12,
        group=2,
    ),
    Shape("access", "AKIA[A-Z0-9]{14,}", min_length=18),
    Shape("hex", "[0-9a-f]{16,}", min_length=16),
)

# Twenty characters of a name like `_getActiveSQLSession` are as varied as those of a key. But few
# names and nearly all keys hold a digit, a plus, or a lone lower-case letter that ends no word.
_UNLIKE_A_NAME = (
    "[0-9+]|(?<![a-z])[a-z](?![a-z])(?<!As|At|By|Id|If|In|Is|Of|On|Or|To|Up)"
)

CHARACTER_CLASSES = (
    # Widest first. About nine in ten random windows of each class reach its threshold.
    CharacterClass("entropy_base64", "A-Za-z0-9+/_-", window=24, min_bits=4.05),
    CharacterClass("entropy_base32", "A-Z2-7", window=20, min_bits=3.55),
    CharacterClass("entropy_hex", "0-9A-Fa-f", window=20, min_bits=3.05),
    # For short and for lower-case keys; about 99 in 100 random windows reach these thresholds. Many
    # base32 and hex keys reach them too, so these classes come last.
    CharacterClass(
        "entropy_base64",
        "A-Za-z0-9+/_-",
        window=20,
        min_bits=3.65,
        telltale=_UNLIKE_A_NAME,
    ),
    CharacterClass("entropy_base36", "a-z0-9", window=20, min_bits=3.4),
)

# Strings that look random and are harmless. A candidate that holds a match is not reported.
ALLOW_LIST = (
    r"(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}",  # UUIDs
    r"^sha(1|256|384|512)-",  # integrity digests of packages
    r"(?i)example|placeholder|changeme|dummy|xxxxxx",
    r"(?i)abcdefgh|01234567|qwertyui",  # alphabets
    r"^(?![a-fA-F]+$)([A-Z]+|([A-Z]?[a-z]{2,}(?![a-z]))+)$",  # words, also in camel case
    r"^[/_-]*(([A-Z]?[a-z]+|[A-Z]+|[0-9])[0-9]*([/_-]+|$)){2,}$",  # paths made of words
)

_SPAN = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "match_start": pa.int64(),
    }
)
_SPANS_TYPE = (
    "array<struct<kind: string, start: bigint, end: bigint, match_start: bigint>>"
)
_FIXED_POINT = 1 << 32

Span = tuple[str, int, int, int]


def window_entropies(characters: np.ndarray, width: int) -> np.ndarray:
    """The Shannon entropy in bits of every `width` consecutive bytes.

    It is `log2(width) - sum(n * log2(n)) / width` over the counts `n` of the window's characters.
    A step changes only the counts of the character that enters and of the one that leaves, so the
    sum is a running total of those changes. It is kept in fixed point, so that it never drifts.
    """
    size = len(characters)
    order = sort_order(characters)
    spots = characters[order].astype(np.int64) * (size + width) + order
    on_entering, on_leaving = np.empty((2, size), np.int64)
    on_entering[order] = np.arange(1, size + 1) - np.searchsorted(
        spots, spots - width, "right"
    )
    on_leaving[order] = np.searchsorted(spots, spots + width) - np.arange(size)

    counts = np.arange(width + 1)
    terms = np.rint(counts * np.log2(np.maximum(counts, 1)) * _FIXED_POINT).astype(
        np.int64
    )
    growth = np.diff(terms, prepend=0)
    changes = growth[on_entering]
    changes[width:] -= growth[on_leaving[:-width]]
    return np.log2(width) - np.cumsum(changes)[width - 1 :] / (width * _FIXED_POINT)


def _peak_entropies(candidates: Sequence[str], width: int) -> np.ndarray:
    lengths = np.array([len(candidate) for candidate in candidates])
    entropies = window_entropies(
        np.frombuffer("".join(candidates).encode("ascii"), np.uint8), width
    )
    n_windows = lengths - width + 1
    inside = entropies[ranges(bounds_of(lengths)[:-1], n_windows)]
    return np.maximum.reduceat(inside, bounds_of(n_windows)[:-1])


def _matches(texts: pa.Array, pattern: str) -> Iterator[tuple[int, re.Match]]:
    """Every match with its row. Arrow picks the rows, so most texts never become Python strings."""
    compiled = re.compile(pattern, re.ASCII)
    for row in pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist():
        for match in compiled.finditer(texts[row].as_py()):
            yield row, match


def _random_strings(
    texts: pa.Array, classes: Sequence[CharacterClass], allow_list: Sequence[str]
) -> Iterator[tuple[int, Span]]:
    settled: dict[int, bytearray] = {}
    for rule in classes:
        found = list(_matches(texts, rule.pattern))
        peaks = (
            _peak_entropies([match[0] for _, match in found], rule.window)
            if found
            else []
        )
        for (row, match), peak in zip(found, peaks):
            if peak < rule.min_bits or not re.search(rule.telltale, match[0]):
                continue
            if row not in settled:
                settled[row] = bytearray(len(match.string))
            start, end = match.span()
            is_open = 0 in settled[row][start:end]
            if is_open and not any(re.search(p, match[0]) for p in allow_list):
                yield row, (rule.kind, start, end, start)
            settled[row][start:end] = b"\1" * (end - start)


def secret_spans(
    text: Column,
    shapes: Sequence[Shape] = SHAPES,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> Column:
    """The secrets of a whole text as `kind`, `start` and `end`, in code points from 0.

    `match_start` is where the whole match begins: for an assignment, at the name before the secret.

    Matches of `shapes` are leftmost and do not overlap within a kind; the allow-list never hides
    them. A run of one of the `classes` is reported whole, under the first class in which it looks
    random, unless the allow-list excuses it. Spans are ordered by start, then as their kinds are
    listed. A null or empty text has none.
    """

    def scan(texts: pa.Array) -> list[list[Span]]:
        spans: list[list[Span]] = [[] for _ in range(len(texts))]
        for shape in shapes:
            for row, match in _matches(texts, shape.pattern):
                if len(match[shape.group]) >= shape.min_length:
                    spans[row].append(
                        (shape.kind, *match.span(shape.group), match.start())
                    )
        for row, span in _random_strings(texts, classes, allow_list):
            spans[row].append(span)
        return [sorted(found, key=lambda span: span[1]) for found in spans]

    def scan_all(texts: pa.Array) -> pa.Array:
        parts = small_batches([pa.record_batch({"text": texts})], "text")
        return pa.array(
            [found for part in parts for found in scan(part["text"])], pa.list_(_SPAN)
        )

    return F.arrow_udf(scan_all, _SPANS_TYPE)(text)


def redacted(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """The text with a mask in place of each stretch that its ordered spans cover."""

    def redact(whole: str, found: list[dict]) -> str:
        pieces, done = [], 0
        for span in found:
            if span["start"] >= done:
                pieces += [whole[done : span["start"]], mask]
            done = max(done, span["end"])
        return "".join(pieces) + whole[done:]

    def redact_all(texts: pa.Array, lists: pa.Array) -> pa.Array:
        affected = pc.greater(pc.list_value_length(lists), 0)
        rows = zip(
            texts.filter(affected).to_pylist(), lists.filter(affected).to_pylist()
        )
        masked = pa.array([redact(*row) for row in rows], texts.type)
        return pc.replace_with_mask(texts, affected, masked)

    return F.arrow_udf(redact_all, "string")(text, spans)


def scan_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Each row's `doc_id`, its `secrets` as `secret_spans` finds them, and its `redacted` text.

    Nothing is shuffled. Rows are judged one by one, so repeated rows and rows without an id are
    all returned. A null text has no secrets and stays null.
    """
    text = F.make_valid_utf8(F.col("text").cast("string"))
    secrets = secret_spans(text, SHAPES, classes, allow_list).alias("secrets")
    scanned = docs.select("doc_id", "text", secrets)
    return scanned.select(
        "doc_id", "secrets", redacted(text, F.col("secrets")).alias("redacted")
    )
