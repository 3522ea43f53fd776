"""Word and bigram frequencies for a text corpus."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.text import whitespace_tokens
from tallymill.operators.aggregates import count_by, sum_by
from tallymill.operators.ranking import ranking_order
from tallymill.operators.running import running_sum, with_running_aggregates
from tallymill.operators.sorting import with_row_numbers
from tallymill.operators.terms import bigrams, words
from tallymill.sources.merged_table import MergedTable
from tallymill.sources.workspace import materialize_with_metric

RANK_BLOCK_BITS = 16


def count_words(lines: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Count whitespace-delimited tokens as `word` and `n`, preserving case and punctuation.

    `keep_empty` also counts an empty token for every empty or indented line.
    """
    tokens = whitespace_tokens(F.col("line"), keep_empty)
    return count_by(lines.select(F.explode(tokens).alias("word")), "word")


def count_bigrams(lines: DataFrame) -> DataFrame:
    """Count bigrams as `bigram` and `n`, skipping any whose second word starts with punctuation."""
    return count_by(bigrams(lines, breaks=True), "bigram")


def count_bigrams_and_books(lines: DataFrame) -> DataFrame:
    """Count occurrences (`n`) and books (`n_books`) per `bigram`, regardless of word separators."""
    per_book_counts = count_by(bigrams(lines, keep=["book_id"]), "bigram", "book_id")
    return per_book_counts.groupBy("bigram").agg(
        F.sum("n").alias("n"), F.count("*").alias("n_books")
    )


def bigram_table(spark: SparkSession, path: str) -> MergedTable:
    """Return a table that sums `count_bigrams_and_books` across batches of complete books."""
    schema = "bigram string, n bigint, n_books bigint"
    return MergedTable(spark, path, schema, lambda df: sum_by(df, "bigram"))


def compute_rank_coverage(lines: DataFrame) -> DataFrame:
    """Return each word's frequency rank and the cumulative corpus coverage at that rank."""
    sorted_counts = count_by(words(lines), "word").orderBy(*ranking_order("n", "word"))
    vocabulary, total_count = materialize_with_metric(
        sorted_counts, "vocabulary", F.sum("n")
    )
    ranked = with_running_aggregates(
        with_row_numbers(vocabulary),
        [],
        "place",
        RANK_BLOCK_BITS,
        {"n_before": running_sum("n")},
    )
    cumulative_count = F.col("n_before") + F.col("n")
    coverage = cumulative_count / F.lit(total_count).cast("bigint")
    return ranked.select(
        "word",
        "n",
        "place",
        cumulative_count.alias("n_so_far"),
        coverage.alias("coverage"),
    )
