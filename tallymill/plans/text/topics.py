"""Topic modeling by expectation-maximization (EM) over per-book word counts.

Implements probabilistic latent semantic analysis (Hofmann, 1999). Each iteration distributes every
count across topics according to the book-topic and word-topic weights, then aggregates the results
into new weights. Both sets of weights remain DataFrames, so the fit includes every book and word
regardless of corpus size. Counts stay partitioned into tiles by book, so an iteration shuffles only
the weights for each tile's books and words.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.operators.aggregates import sum_by
from tallymill.operators.iteration import tiled
from tallymill.operators.joins import join_dimension
from tallymill.operators.ranking import top_k, top_k_per_group
from tallymill.plans.text.books import count_words_per_book
from tallymill.session import choose_num_partitions
from tallymill.sources.workspace import (
    IterationState,
    materialize,
    materialize_with_count,
)

MIN_WORD_WEIGHT = 0.001
N_LEADING_WORDS = 10
COUNTS_PER_TILE = 2_000_000

# Topics are seeded with dissimilar books, chosen by comparing the hashed feature vectors of
# this many candidates per topic.
CANDIDATES_PER_TOPIC = 16
PROFILE_SIZE = 2048

TOPIC_SCHEMA = "topic int, leading_words array<string>"
MIXTURE_SCHEMA = "book_id bigint, topic int, share double"

_FLOOR = 1e-9


def fit_topics(
    lines: DataFrame, n_topics: int = 8, n_steps: int = 15
) -> tuple[DataFrame, DataFrame]:
    """Fit a topic model and return each topic's `leading_words` and each book's `share` per topic.

    A book with no words gets a uniform distribution. A corpus with no words yields no topics.
    """
    spark = lines.sparkSession
    counts = count_words_per_book(lines)
    lengths = sum_by(counts.select("book_id", F.col("n").alias("length")), "book_id")
    lengths, n_books = materialize_with_count(lengths, "book-lengths")
    if not n_books:
        return spark.createDataFrame([], TOPIC_SCHEMA), spark.createDataFrame(
            [], MIXTURE_SCHEMA
        )
    counts_with_weights = join_dimension(
        counts,
        materialize(_compute_word_weights(counts, lengths, n_books), "weights"),
        "word",
    )
    n_cores = min(spark.sparkContext.defaultParallelism, choose_num_partitions(counts))
    n_tiles = max(n_cores, counts.count() // COUNTS_PER_TILE + 1)
    weighted_count = (F.col("n") * F.col("weight")).alias("amount")
    weighted_df = join_dimension(
        counts_with_weights, lengths, "book_id", sample_from=counts
    )
    weighted_df = materialize(
        weighted_df.select(_tile_id(n_tiles), "book_id", "word", weighted_count),
        "amounts",
    )
    book_topics, word_topics = _fit_topic_weights(
        weighted_df, n_tiles, n_books, n_topics, n_steps
    )

    word_scores = word_topics.select(
        "word", F.posexplode("in_word").alias("topic", "amount")
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
    top_words = top_k_per_group(
        word_scores, ["topic"], N_LEADING_WORDS, "amount", "word"
    )
    mixtures = lines.select("book_id").distinct().join(book_topics, "book_id", "left")
    proportions = _normalize(
        [F.coalesce(F.col("in_book")[topic], F.lit(1.0)) for topic in range(n_topics)]
    )
    mixtures = mixtures.select(
        "book_id", F.posexplode(F.array(*proportions)).alias("topic", "share")
    )
    return top_words.groupBy("topic").agg(sorted_words.alias("leading_words")), mixtures


def _tile_id(n_tiles: int) -> Column:
    """Assign tiles by book hash, salting by word if the book's `length` exceeds the tile size."""
    salt = F.pmod(F.xxhash64("word"), F.ceil(F.col("length") / COUNTS_PER_TILE))
    return F.pmod(F.xxhash64("book_id", salt), F.lit(n_tiles)).cast("int").alias("tile")


def _normalize(weights: list[Column]) -> list[Column]:
    total = sum(weights[1:], weights[0])
    return [weight / total for weight in weights]


def _fit_topic_weights(
    weighted_df: DataFrame, n_tiles: int, n_books: int, n_topics: int, n_steps: int
) -> tuple[DataFrame, DataFrame]:
    """Run EM and return the book-topic (`in_book`) and word-topic (`in_word`) weights."""
    topics = range(n_topics)
    state = IterationState("topics")
    sums = F.array(*(F.sum(f"part_{topic}") for topic in topics)).alias("sums")
    totals_expr = F.array(
        *(F.sum(F.when(F.isnull("word"), F.col("sums")[t])) for t in topics)
    )

    def run_m_step(
        df: DataFrame, topic_weights: list[Column]
    ) -> tuple[DataFrame, DataFrame, list[float]]:
        expected_counts = df.withColumns(
            {f"part_{t}": F.col("amount") * topic_weights[t] for t in topics}
        )
        marginals = expected_counts.groupingSets(
            [["book_id"], ["word"]], "book_id", "word"
        ).agg(sums)
        marginals, totals = state.save(marginals, totals_expr)
        book_topics = marginals.filter(F.isnull("word")).select(
            "book_id", F.col("sums").alias("in_book")
        )
        return (
            book_topics,
            marginals.select("word", F.col("sums").alias("in_word")).dropna(),
            totals,
        )

    # Initialize each topic from its seed book plus a small pseudorandom weight for every book.
    noise = [
        (F.pmod(F.xxhash64("book_id", F.lit(t)), 100) + 100) / 200 / n_books
        for t in topics
    ]
    is_seed = [
        (F.col("book_id") == book_id).cast("int")
        for book_id in _select_seed_books(weighted_df, n_topics)
    ]
    affinities = [
        (F.col("in_book")[t] + _FLOOR) * (F.col("in_word")[t] + _FLOOR) for t in topics
    ]
    posteriors = _normalize([F.col(f"odds_{t}") for t in topics])
    with tiled(weighted_df, n_tiles, "book_id", "word") as table:
        book_topics, word_topics, totals = run_m_step(
            table.rows, [is_seed[t] + noise[t] for t in topics]
        )
        for _ in range(n_steps):
            joined = table.join(book_id=book_topics, word=word_topics)
            scored = joined.withColumns(
                {f"odds_{t}": affinities[t] / totals[t] for t in topics}
            )
            book_topics, word_topics, totals = run_m_step(scored, posteriors)
    return book_topics, word_topics


def _select_seed_books(weighted_df: DataFrame, n_topics: int) -> list[int]:
    """Select one seed book per topic by farthest-first traversal of the highest-weight books."""
    book_totals = sum_by(weighted_df.select("book_id", "amount"), "book_id")
    candidates = top_k(
        book_totals, CANDIDATES_PER_TOPIC * n_topics, "amount", "book_id"
    ).collect()
    row_by_book = {book.book_id: book.place - 1 for book in candidates}
    bucket = F.pmod(F.hash("word"), F.lit(PROFILE_SIZE))
    entries = (
        weighted_df.filter(F.col("book_id").isin(*row_by_book))
        .groupBy("book_id", bucket)
        .sum("amount")
    )
    features = np.zeros((len(row_by_book), PROFILE_SIZE))
    for book_id, column, weighted_count in entries.collect():
        features[row_by_book[book_id], column] = weighted_count**0.5
    features -= features.mean(axis=1, keepdims=True)
    features /= np.linalg.norm(features, axis=1, keepdims=True)
    seed_rows = [0]
    while len(seed_rows) < n_topics:
        seed_rows.append(int((features @ features[seed_rows].T).max(axis=1).argmin()))
    return [sorted(row_by_book, key=row_by_book.get)[row] for row in seed_rows]


def _compute_word_weights(
    counts: DataFrame, lengths: DataFrame, n_books: int
) -> DataFrame:
    """Compute a `weight` for each `word` that measures how well it discriminates between books.

    The weight is the word's overdispersion: its chi-square statistic against book lengths, minus
    the value expected by chance, normalized by frequency and capped at 1. Evenly distributed words
    and words too rare to assess get very low weights.
    """
    corpus_length = lengths.select(F.sum("length")).scalar()
    n = F.col("n")
    word_stats = (
        join_dimension(counts, lengths, "book_id")
        .groupBy("word")
        .agg(F.sum(n).alias("n"), F.sum(n / F.col("length") * n).alias("squares"))
    )
    chi_square = F.col("squares") * corpus_length / n - n
    overdispersion = (chi_square - (n_books - 1)) / (n + n_books)
    weight = F.greatest(F.least(overdispersion, F.lit(1.0)), F.lit(MIN_WORD_WEIGHT))
    return word_stats.select("word", weight.alias("weight"))
