"""N-grams that span line breaks in wrapped text.

A paragraph can be as long as a book, so paragraphs are never fully assembled. Trigrams are counted
within each line, and only its boundary tokens (the first and last two) pass to the next level.
Concatenating the boundaries of adjacent lines gives a chunk that contains exactly the trigrams
spanning their line breaks. Each chunk is then counted and reduced to its own boundaries, until one
chunk per book remains.

Within a chunk, tokens are separated by single spaces and an empty token marks a paragraph break.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.text import alnum_text
from tallymill.operators.aggregates import count_by
from tallymill.operators.terms import explode_ngrams

# The first two levels merge up to 2 ** 14 chunks per group; the last merges a book's remaining
# chunks, one per 2 ** 28 lines.
CHUNK_BITS = 14


def _boundary_text(text: Column) -> Column:
    head = F.substring_index(text, " ", 2)
    tail = F.substring_index(text, " ", -2)
    return F.when(head == text, text).otherwise(F.concat(head, F.lit("  "), tail))


def _merge_chunk_boundaries(chunks: DataFrame, next_position: Column) -> DataFrame:
    boundaries = chunks.select(
        "book_id",
        next_position.alias("group"),
        "position",
        _boundary_text(F.col("text")).alias("text"),
    )
    sorted_boundaries = F.sort_array(F.collect_list(F.struct("position", "text")))
    merged = boundaries.groupBy("book_id", "group").agg(
        F.array_join(sorted_boundaries["text"], " ")
    )
    return merged.toDF("book_id", "position", "text")


def count_trigrams(lines: DataFrame) -> DataFrame:
    """Count trigrams within paragraphs as (`trigram`, `n`). Lines with no words end a paragraph."""
    text = alnum_text(F.col("line")).alias("text")
    chunks = lines.select("book_id", F.col("line_no").alias("position"), text)
    texts = chunks.select("text")
    parent_position = F.shiftright("position", CHUNK_BITS)
    for next_position in (parent_position, parent_position, F.lit(0)):
        chunks = _merge_chunk_boundaries(chunks, next_position)
        texts = texts.union(chunks.select("text"))
    word_cols = ["word1", "word2", "word3"]
    trigrams = explode_ngrams(texts, F.split("text", " "), word_cols)
    return count_by(trigrams, F.concat_ws(" ", *word_cols).alias("trigram"))
