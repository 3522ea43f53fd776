"""Per-language statistics for multi-line documents (`lang`, `text`)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.text import alnum_tokens, split_lines
from tallymill.operators.aggregates import count_by, lane
from tallymill.operators.ranking import top_k_per_group
from tallymill.operators.terms import bigrams
from tallymill.session import fits_broadcast
from tallymill.sources.workspace import materialize

# HyperLogLog sketches with 2 ** 14 registers have a standard error of 0.8%.
SKETCH_BITS = 14

# Bigram hash buckets per language, and candidate buckets to search per top-k result.
# These settings affect performance only, not the results.
N_BUCKETS = 1 << 14
BUCKETS_PER_PLACE = 10


def _explode_lines(documents: DataFrame) -> DataFrame:
    return documents.select(
        "lang", F.explode_outer(split_lines(F.col("text"))).alias("line")
    )


def _extract_bucketed_bigrams(documents: DataFrame) -> DataFrame:
    bucket = F.xxhash64("lang", F.pmod(F.xxhash64("bigram"), F.lit(N_BUCKETS)))
    return bigrams(_explode_lines(documents), keep=["lang"]).withColumn(
        "bucket", bucket
    )


def _top_k_by_frequency(occurrences: DataFrame, key: str, k: int) -> DataFrame:
    return top_k_per_group(count_by(occurrences, "lang", key), ["lang"], k, "n", key)


def get_top_bigrams_per_language(documents: DataFrame, k: int = 10) -> DataFrame:
    """Return the exact top `k` bigrams per language. Bigrams do not span line breaks.

    Most bigrams are rare, and counting them all would exhaust task memory. The first pass counts
    hash buckets, and the second counts only bigrams in the top buckets. A bucket's count is an
    upper bound on its bigrams' counts. If that bound cannot prove a language's ranking exact,
    the language falls back to a full count.
    """
    occurrences = _extract_bucketed_bigrams(documents)
    n_top_buckets = k * BUCKETS_PER_PLACE
    top_buckets = materialize(
        _top_k_by_frequency(occurrences, "bucket", n_top_buckets), "fullest-buckets"
    )
    if not fits_broadcast(top_buckets):
        return _top_k_by_frequency(occurrences, "bigram", k)
    candidates = occurrences.join(F.broadcast(top_buckets), "bucket", "left_semi")
    ranking = materialize(_top_k_by_frequency(candidates, "bigram", k), "top-bigrams")

    cutoff_buckets = top_buckets.filter(F.col("place") == n_top_buckets)
    bounds = cutoff_buckets.select("lang", "n").toDF("bound_lang", "bound")
    same_lang = F.col("lang").eqNullSafe(F.col("bound_lang"))
    exceeds_bound = same_lang & (F.col("place") == k) & (F.col("n") > F.col("bound"))
    fallback_langs = bounds.join(ranking, exceeds_bound, "left_anti")
    if fallback_langs.isEmpty():
        return ranking
    exact_ranking = ranking.join(F.broadcast(fallback_langs), same_lang, "left_anti")
    fallback_docs = documents.join(F.broadcast(fallback_langs), same_lang, "left_semi")
    return exact_ranking.union(
        _top_k_by_frequency(_extract_bucketed_bigrams(fallback_docs), "bigram", k)
    )


def estimate_vocabulary(documents: DataFrame) -> DataFrame:
    """Return the word count and approximate distinct word and bigram counts per language.

    Scans the text once and shuffles only fixed-size sketches per language and task.
    """
    tokenized = _explode_lines(documents).select(
        "lang", alnum_tokens(F.col("line")).alias("word")
    )
    next_words = F.slice("word", 2, F.size("word")).alias("next_word")
    occurrences = tokenized.select(
        "lang", F.inline_outer(F.arrays_zip("word", next_words))
    )
    partial_aggs = occurrences.groupBy("lang", lane()).agg(
        F.count("word").alias("n_words"),
        F.hll_sketch_agg("word", SKETCH_BITS).alias("words"),
        F.hll_sketch_agg(F.concat("word", F.lit(" "), "next_word"), SKETCH_BITS).alias(
            "bigrams"
        ),
    )
    return partial_aggs.groupBy("lang").agg(
        F.sum("n_words").alias("n_words"),
        F.hll_sketch_estimate(F.hll_union_agg("words")).alias("est_words"),
        F.hll_sketch_estimate(F.hll_union_agg("bigrams")).alias("est_bigrams"),
    )
