"""Per-book statistics for a text corpus."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.text import (
    alnum_tokens,
    starts_with_empty_token,
    whitespace_tokens,
    word_tokens,
)
from tallymill.operators.aggregates import count_by
from tallymill.operators.joins import join_dimension
from tallymill.operators.ranking import top_k_per_group
from tallymill.operators.terms import words
from tallymill.sources.workspace import materialize


def count_tokens_per_book(lines: DataFrame) -> DataFrame:
    """Return each book's line count, token count per tokenizer and vocabulary size."""
    line = F.col("line")
    totals = lines.groupBy("book_id").agg(
        F.count("*").alias("n_lines"),
        F.sum(F.size(whitespace_tokens(line))).alias("n_plain"),
        F.count_if(starts_with_empty_token(line)).alias("n_empty"),
        F.sum(F.size(word_tokens(line))).alias("n_word"),
    )
    tokens = lines.select("book_id", F.explode(alnum_tokens(line)).alias("token"))
    alnum_counts = tokens.groupBy("book_id").agg(
        F.count("*").alias("n_alnum"),
        F.count_distinct("token").alias("n_distinct_alnum"),
    )
    return totals.join(alnum_counts, "book_id", "left").fillna(
        0, ["n_alnum", "n_distinct_alnum"]
    )


def count_words_per_book(lines: DataFrame) -> DataFrame:
    """Materialize per-book word counts as `book_id`, `word` and `n`."""
    return materialize(
        count_by(words(lines, keep=["book_id"]), "book_id", "word"), "book-words"
    )


def extract_keywords(lines: DataFrame, k: int = 10) -> DataFrame:
    """Return each book's top `k` words by TF-IDF `score`, `n * ln(books / books with word)`.

    Scores are rounded to six decimals for ranking, so floating-point noise does not break ties.
    """
    word_counts = count_words_per_book(lines)
    n_books = lines.select(F.count_distinct("book_id")).scalar()
    scored = join_dimension(
        word_counts, count_by(word_counts, "word", name="n_holders"), "word"
    ).select(
        "book_id",
        "word",
        "n",
        (F.col("n") * F.ln(n_books / F.col("n_holders"))).alias("score"),
    )
    return top_k_per_group(scored, ["book_id"], k, F.rint(F.col("score") * 1e6), "word")
