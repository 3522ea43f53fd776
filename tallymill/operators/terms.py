"""Tokenize lines into words and n-grams. These transforms are stateless and support streaming."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.text import (
    alnum_tokens,
    alnum_tokens_with_breaks,
    token_ngrams,
    word_tokens,
)


def explode_ngrams(
    lines: DataFrame,
    tokens: Column,
    output_cols: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one row per n-gram in `output_cols`, dropping n-grams that contain an empty token."""
    ngrams = lines.select(*keep, tokens.alias("tokens")).select(
        *keep, F.inline(token_ngrams(F.col("tokens"), output_cols))
    )
    for name in output_cols:
        ngrams = ngrams.filter(F.col(name) != "")
    return ngrams


def words(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one row per lowercase `word`, without splitting on underscores."""
    return lines.select(*keep, F.explode(word_tokens(F.col("line"))).alias("word"))


def word_pairs(
    lines: DataFrame, keep: Sequence[str] = (), breaks: bool = False
) -> DataFrame:
    """Return one row per pair of consecutive words in a line, as `word1` and `word2`.

    With `breaks`, a word that starts with punctuation is not paired with the preceding word.
    """
    tokenize = alnum_tokens_with_breaks if breaks else alnum_tokens
    return explode_ngrams(lines, tokenize(F.col("line")), ["word1", "word2"], keep)


def bigrams(
    lines: DataFrame, keep: Sequence[str] = (), breaks: bool = False
) -> DataFrame:
    """Return `word_pairs` with both words in one space-separated `bigram` column."""
    pairs = word_pairs(lines, keep, breaks)
    return pairs.select(*keep, F.concat_ws(" ", "word1", "word2").alias("bigram"))
