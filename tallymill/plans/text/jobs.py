"""Job entry points for text corpora."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.functions.fields import TUPLE_FORMAT
from tallymill.operators.joins import join_dimension
from tallymill.operators.nearest import estimate_recall, find_nearest_neighbors
from tallymill.operators.ranking import ranking_order, top_k
from tallymill.plans.text import counts, index, phrases, topics, vectors
from tallymill.sources.datasets import CORPUS_LINES, read_delimited
from tallymill.sources.files import validate_output_paths, write_json
from tallymill.sources.sinks import write_lines, write_ranking, write_table
from tallymill.sources.workspace import materialize

BIGRAM_COUNT_FIELDS = {"bigram": "string", "n": "bigint"}


def word_count(
    spark: SparkSession, text_path: str, output_dir: str, *, keep_empty: bool = False
) -> DataFrame:
    """Count whitespace-delimited words and write `(n,word)` lines, most frequent first.

    `keep_empty` also counts an empty token for every empty or indented line.
    """
    validate_output_paths(spark, output_dir)
    lines = CORPUS_LINES.read(spark, text_path)
    word_counts = materialize(counts.count_words(lines, keep_empty), "word-counts")
    write_lines(
        word_counts.select("n", "word").orderBy(ranking_order("n", "word")),
        output_dir,
        TUPLE_FORMAT,
    )
    return word_counts


def bigram_counts(
    spark: SparkSession, text_paths: list[str], output_dir: str
) -> DataFrame:
    """Count all bigrams and write them as `bigram TAB n` lines."""
    validate_output_paths(spark, output_dir)
    write_lines(counts.count_bigrams(CORPUS_LINES.read(spark, text_paths)), output_dir)
    return read_delimited(spark, output_dir, BIGRAM_COUNT_FIELDS)


def rank_bigrams(
    spark: SparkSession, counts_dir: str, output_dir: str, *, k: int = 10
) -> DataFrame:
    """Read saved counts and write the top `k` bigrams as `bigram TAB n` lines, in rank order."""
    validate_output_paths(spark, output_dir)
    counts_df = read_delimited(spark, counts_dir, BIGRAM_COUNT_FIELDS)
    ranking = materialize(top_k(counts_df, k, "n", "bigram"), "top-bigrams")
    write_ranking(ranking, output_dir)
    return ranking


def top_bigrams(
    spark: SparkSession,
    text_path: str,
    counts_dir: str,
    output_dir: str,
    *,
    k: int = 10,
) -> DataFrame:
    """Count all bigrams, save the counts, and write the `k` most frequent ones."""
    validate_output_paths(spark, counts_dir, output_dir)
    bigram_counts(spark, [text_path], counts_dir)
    return rank_bigrams(spark, counts_dir, output_dir, k=k)


def merge_bigram_counts(
    spark: SparkSession, batch_paths: list[str], table_dir: str
) -> DataFrame:
    """Incrementally merge bigram counts from new batches into a persisted table.

    Each batch is a table of complete books. It is identified by its path and processed only once.
    """
    table = counts.bigram_table(spark, table_dir)
    for batch in table.pending(batch_paths):
        lines = CORPUS_LINES.read(spark, batch.source)
        table.merge(counts.count_bigrams_and_books(lines), batch)
    return table.read()


def word_index(spark: SparkSession, corpus_table: str, index_dir: str) -> DataFrame:
    """Build and save an inverted index from each word to its books and lines."""
    validate_output_paths(spark, index_dir)
    return write_table(
        index.build_index_pages(CORPUS_LINES.read(spark, corpus_table)), index_dir
    )


def search_index(
    spark: SparkSession, index_dir: str, words: list[str], output_dir: str
) -> DataFrame:
    """Look up words in a saved index and write the books and lines that contain them."""
    validate_output_paths(spark, output_dir)
    return write_table(index.search(spark, index_dir, words), output_dir)


def next_word_model(
    spark: SparkSession, text_path: str, model_dir: str, *, k: int = 3
) -> DataFrame:
    """Fit and save a bigram model of each word's `k` most probable next words."""
    validate_output_paths(spark, model_dir)
    return write_table(
        phrases.fit_next_words(CORPUS_LINES.read(spark, text_path), k), model_dir
    )


def suggest_next_words(
    spark: SparkSession, model_dir: str, text_path: str, output_dir: str
) -> DataFrame:
    """Write next-word predictions for each input line using a saved model."""
    validate_output_paths(spark, output_dir)
    model = phrases.load_next_words(spark, model_dir)
    lines = CORPUS_LINES.read(spark, text_path)
    return write_table(phrases.predict_next_words(lines, model), output_dir)


def word_vectors(
    spark: SparkSession,
    text_path: str,
    model_dir: str,
    *,
    size: int = 64,
    k: int = 5,
    min_recall: float = 0.95,
) -> DataFrame:
    """Fit word embeddings and save them with each word's `k` nearest neighbors.

    The approximate nearest neighbor search is tuned to reach `min_recall`. The recall measured on
    a fresh sample is written to `recall.json`.
    """
    validate_output_paths(spark, model_dir)
    embeddings = vectors.fit_word_vectors(CORPUS_LINES.read(spark, text_path), size)
    saved_embeddings = write_table(embeddings, f"{model_dir}/vectors").toDF(
        "name", "vector"
    )
    neighbors = find_nearest_neighbors(
        saved_embeddings, k, min_recall
    ).withColumnRenamed("name", "word")
    neighbors = write_table(neighbors, f"{model_dir}/neighbors")
    recall = estimate_recall(
        saved_embeddings, neighbors.withColumnRenamed("word", "name"), k
    )
    write_json(
        spark, f"{model_dir}/recall.json", {"wanted": min_recall, "measured": recall}
    )
    return neighbors


def book_topics(
    spark: SparkSession, corpus_table: str, model_dir: str, *, n_topics: int = 8
) -> DataFrame:
    """Fit a topic model and save each topic's top words and each book's topic mixture."""
    validate_output_paths(spark, model_dir)
    top_words, mixtures = topics.fit_topics(
        CORPUS_LINES.read(spark, corpus_table), n_topics
    )
    top_words = write_table(top_words, f"{model_dir}/topics")
    mixtures = write_table(mixtures, f"{model_dir}/mixtures")
    return join_dimension(mixtures, top_words, "topic").select(
        *mixtures.columns, "leading_words"
    )
