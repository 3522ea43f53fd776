"""Tokenizers. They are not interchangeable: each report's results depend on the one it uses."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token patterns. Whitespace and letters are ASCII only, so accented letters act as separators.
NON_WHITESPACE_TOKEN = r"\S+"
WORD_TOKEN = "[a-z0-9_]+"
ALNUM_TOKEN = "[a-z0-9]+"
ALNUM_SEPARATOR = "[^a-z0-9]+"
OPENING_PUNCTUATION = r"(?<=[ \t\n\r\f])[^a-z0-9 \t\n\r\f]++(?=[a-z0-9])"


def split_lines(text: Column) -> Column:
    """Split text into lines at every LF and CR."""
    return F.split(F.replace(text, F.lit("\r"), F.lit("\n")), "\n")


def starts_with_empty_token(line: Column) -> Column:
    """Check for an empty or indented line, whose naive whitespace split has an empty first token."""
    return (line == "") | line.rlike(r"\A\s++\S")


def whitespace_tokens(line: Column, keep_empty: bool = False) -> Column:
    """Tokenize on whitespace, preserving case and punctuation.

    `keep_empty` prepends an empty token for empty and indented lines.
    """
    tokens = F.regexp_extract_all(line, F.lit(NON_WHITESPACE_TOKEN), 0)
    if not keep_empty:
        return tokens
    return F.when(starts_with_empty_token(line), F.array_prepend(tokens, "")).otherwise(
        tokens
    )


def word_tokens(line: Column) -> Column:
    """Extract lowercased tokens of letters, digits and underscores: `Snake_case` is one token."""
    return F.regexp_extract_all(F.lower(line), F.lit(WORD_TOKEN), 0)


def alnum_tokens(line: Column) -> Column:
    """Extract lowercased alphanumeric tokens: `Snake_case` is two tokens."""
    return F.regexp_extract_all(F.lower(line), F.lit(ALNUM_TOKEN), 0)


def alnum_tokens_with_breaks(line: Column) -> Column:
    """Tokenize like `alnum_tokens`, adding an empty token where a word has leading punctuation.

    `say (hello world)` gives `say`, an empty token, `hello` and `world`.
    """
    return F.regexp_extract_all(
        F.lower(line), F.lit(f"({ALNUM_TOKEN})|{OPENING_PUNCTUATION}"), 1
    )


def alnum_text(line: Column) -> Column:
    """Normalize a line to its `alnum_tokens` joined by single spaces."""
    return F.trim(F.regexp_replace(F.lower(line), ALNUM_SEPARATOR, " "))


def token_ngrams(tokens: Column, field_names: Sequence[str]) -> Column:
    """Return all n-grams of `len(field_names)` tokens as an array of structs with those fields."""
    n_ngrams = F.greatest(F.size(tokens) - (len(field_names) - 1), F.lit(0))
    shifted = [
        F.slice(tokens, start, n_ngrams).alias(name)
        for start, name in enumerate(field_names, 1)
    ]
    return F.arrays_zip(*shifted)
