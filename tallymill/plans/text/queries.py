"""Text queries over a directory of tables. Jobs write output to the shared scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans.text import (
    books,
    counts,
    index,
    jobs,
    languages,
    paragraphs,
    phrases,
)
from tallymill.sources.datasets import CORPUS_LINES, DOCUMENTS
from tallymill.sources.replay import split_into_batches
from tallymill.sources.workspace import new_scratch_path


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each whitespace-delimited word."""
    return jobs.word_count(
        spark, CORPUS_LINES.path(data_dir), new_scratch_path(spark, "word-count")
    )


def word_count_with_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words as a naive split would, with an empty token for each empty or indented line."""
    return counts.count_words(CORPUS_LINES.load(spark, data_dir), keep_empty=True)


def bigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each bigram."""
    return jobs.bigram_counts(
        spark, [CORPUS_LINES.path(data_dir)], new_scratch_path(spark, "bigrams")
    )


def top_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent bigrams."""
    scratch_dir = new_scratch_path(spark, "top-bigrams")
    return jobs.top_bigrams(
        spark,
        CORPUS_LINES.path(data_dir),
        f"{scratch_dir}/counts",
        f"{scratch_dir}/top",
    )


def merge_bigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the corpus in batches of complete books and return the merged bigram table."""
    batch_paths = split_into_batches(spark, CORPUS_LINES, data_dir, together="book_id")
    return jobs.merge_bigram_counts(
        spark, batch_paths, new_scratch_path(spark, "bigram-table")
    )


def word_rank_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all words by frequency and compute cumulative corpus coverage."""
    return counts.compute_rank_coverage(CORPUS_LINES.load(spark, data_dir))


def book_token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each book with each tokenizer."""
    return books.count_tokens_per_book(CORPUS_LINES.load(spark, data_dir))


def book_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten keywords per book by TF-IDF."""
    return books.extract_keywords(CORPUS_LINES.load(spark, data_dir))


def bigram_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent word pairs scored by lift."""
    return phrases.find_collocations(CORPUS_LINES.load(spark, data_dir))


def next_word_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most probable next words for each word."""
    model_dir = new_scratch_path(spark, "next-word-model")
    return jobs.next_word_model(spark, CORPUS_LINES.path(data_dir), model_dir)


def paragraph_trigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trigrams within paragraphs, including those that span line breaks."""
    return paragraphs.count_trigrams(CORPUS_LINES.load(spark, data_dir))


def word_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inverted index of line numbers by word and book."""
    pages = jobs.word_index(
        spark, CORPUS_LINES.path(data_dir), new_scratch_path(spark, "word-index")
    )
    return index.merge_posting_pages(pages)


def top_bigrams_by_lang(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent bigrams per document language."""
    return languages.get_top_bigrams_per_language(DOCUMENTS.load(spark, data_dir))


def approx_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct word and bigram counts per document language."""
    return languages.estimate_vocabulary(DOCUMENTS.load(spark, data_dir))


def word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's five nearest neighbors using co-occurrence embeddings."""
    return jobs.word_vectors(
        spark, CORPUS_LINES.path(data_dir), new_scratch_path(spark, "vectors")
    )


def book_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's distribution over eight fitted topics, with each topic's top words."""
    return jobs.book_topics(
        spark, CORPUS_LINES.path(data_dir), new_scratch_path(spark, "topics")
    )
