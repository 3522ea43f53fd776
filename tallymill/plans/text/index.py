"""An inverted index mapping words to the books and lines that contain them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.terms import words

INDEX_SCHEMA = (
    "word string, book_id bigint, page bigint, n bigint, line_nos array<bigint>"
)
PAGE_BITS = 16


def build_index_pages(lines: DataFrame) -> DataFrame:
    """Build the index in its storage format: one row per word, book and page of 65,536 lines.

    Paging bounds the row size for frequent words in large books. Rows are sorted by word so that
    searches can skip irrelevant files using min/max statistics.
    """
    page = F.shiftright("line_no", PAGE_BITS).alias("page")
    return (
        words(lines, keep=["book_id", "line_no"])
        .groupBy("word", "book_id", page)
        .agg(
            F.count("*").alias("n"),
            F.sort_array(F.collect_set("line_no")).alias("line_nos"),
        )
        .orderBy("word", "book_id", "page")
    )


def merge_posting_pages(pages: DataFrame) -> DataFrame:
    """Merge index pages into one posting list (`line_nos`) per word and book."""
    sorted_pages = F.sort_array(F.collect_list(F.struct("page", "line_nos")))
    return pages.groupBy("word", "book_id").agg(
        F.sum("n").alias("n"), F.flatten(sorted_pages["line_nos"]).alias("line_nos")
    )


def search(
    spark: SparkSession, index_dir: str, search_terms: Sequence[str]
) -> DataFrame:
    """Return the pages matching `search_terms` case-insensitively, reading only the index."""
    pages = spark.read.schema(INDEX_SCHEMA).parquet(index_dir)
    return pages.filter(F.col("word").isin([term.lower() for term in search_terms]))
