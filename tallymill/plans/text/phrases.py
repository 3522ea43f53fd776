"""Collocation extraction and next-word prediction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.text import alnum_tokens
from tallymill.operators.aggregates import count_by
from tallymill.operators.joins import join_dimension
from tallymill.operators.ranking import top_k_per_group
from tallymill.operators.terms import word_pairs
from tallymill.sources.workspace import materialize

NEXT_WORD_SCHEMA = "word string, place int, next_word string, probability double"


def _count_word_pairs(lines: DataFrame) -> DataFrame:
    return materialize(count_by(word_pairs(lines), "word1", "word2"), "word-pairs")


def _totals(pair_counts: DataFrame, word_col: str) -> DataFrame:
    return pair_counts.groupBy(word_col).agg(
        F.sum("n").cast("double").alias(f"n_{word_col}")
    )


def find_collocations(lines: DataFrame, min_count: int = 5) -> DataFrame:
    """Return frequent word pairs with their `lift`, the ratio of observed to expected frequency."""
    pair_counts = _count_word_pairs(lines)
    frequent = pair_counts.filter(F.col("n") >= min_count)
    for word_col in ("word1", "word2"):
        frequent = join_dimension(
            frequent, _totals(pair_counts, word_col), word_col, sample_from=pair_counts
        )
    total = pair_counts.select(F.sum("n").cast("double")).scalar()
    lift = F.col("n") * total / (F.col("n_word1") * F.col("n_word2"))
    return frequent.select("word1", "word2", "n", lift.alias("lift"))


def fit_next_words(lines: DataFrame, k: int = 3) -> DataFrame:
    """Fit an unsmoothed bigram model of each word's top `k` next words and their probabilities."""
    pair_counts = _count_word_pairs(lines)
    top_pairs = top_k_per_group(pair_counts, ["word1"], k, "n", "word2")
    return top_pairs.join(_totals(pair_counts, "word1"), "word1").select(
        F.col("word1").alias("word"),
        "place",
        F.col("word2").alias("next_word"),
        (F.col("n") / F.col("n_word1")).alias("probability"),
    )


def load_next_words(spark: SparkSession, model_dir: str) -> DataFrame:
    """Load a saved model produced by `fit_next_words`."""
    return spark.read.schema(NEXT_WORD_SCHEMA).parquet(model_dir)


def predict_next_words(lines: DataFrame, model: DataFrame) -> DataFrame:
    """Join each line to the predictions for its last word, with nulls if there are none."""
    last_word = F.try_element_at(alnum_tokens(F.col("line")), F.lit(-1))
    predictions = join_dimension(
        lines.withColumn("word", last_word), model, "word", "left"
    )
    return predictions.select(*lines.columns, *model.columns)
