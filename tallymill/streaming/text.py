"""Running word and bigram counts over a stream of lines."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.operators.aggregates import count_by, sum_by
from tallymill.operators.ranking import ranking_order, top_k
from tallymill.operators.terms import bigrams, words
from tallymill.sources.merged_table import BatchId, MergedTable
from tallymill.streaming.runtime import (
    StreamingView,
    merge_latest_by_key,
    leaders,
    with_batch_number,
)

COUNTERS_PER_HEAVY_TERM = 4


class WordTotals(StreamingView):
    """Running counts per word. Each micro-batch upserts only the counts that changed."""

    @cached_property
    def _totals(self) -> MergedTable:
        return self._table(
            "totals", "word string, n bigint, batch bigint", merge_latest_by_key("word")
        )

    def consume(self, lines: DataFrame) -> DataFrame:
        """Process the available lines and return the updated word counts."""
        self._apply_batches(count_by(words(lines), "word"), self._store, self._totals)
        return self.read()

    def read(self) -> DataFrame:
        """Return the current counts as `word` and `n`."""
        return self._totals.read().drop("batch")

    def _store(self, updates: DataFrame, batch_id: BatchId) -> None:
        self._totals.merge(with_batch_number(updates, batch_id), batch_id)


@dataclass(frozen=True)
class TopTerms(StreamingView):
    """The `k` most frequent values in the column named by `term`, based on running counts."""

    term: str
    k: int

    @cached_property
    def _leaders(self) -> MergedTable:
        schema = f"{self.term} string, n bigint"
        return self._table("leaders", schema, leaders(self.term, "n", self.k))

    def consume(self, terms: DataFrame) -> DataFrame:
        """Process the available terms and return the updated ranking."""
        self._apply_batches(
            count_by(terms, self.term), self._leaders.rewrite, self._leaders
        )
        return self.read()

    def read(self) -> DataFrame:
        """Return the current ranking as `place`, the term column and `n`."""
        return top_k(self._leaders.read(), self.k, "n", self.term)


@dataclass(frozen=True)
class HeavyBigrams(StreamingView):
    """Heavy-hitter bigrams, tracked with state that stays bounded as the vocabulary grows.

    Every bigram with a frequency of at least 1/`one_in` is reported, and none below half that
    threshold. The state is a mergeable Misra-Gries summary (Agarwal et al., "Mergeable Summaries",
    2012): with `c` counters, each count is underestimated by less than 1/`c` of the total.
    The total is stored in the same table, in the row where `bigram` is null.
    """

    one_in: int = 1000

    @cached_property
    def _summary(self) -> MergedTable:
        return self._table("summary", "bigram string, n bigint", self._shrink)

    def consume(self, lines: DataFrame) -> DataFrame:
        """Process the available lines and return the updated heavy hitters."""
        bigram_and_total_keys = F.explode(F.array("bigram", F.lit(None))).alias(
            "bigram"
        )
        occurrences = bigrams(lines).select(bigram_and_total_keys, F.lit(1).alias("n"))
        self._apply_batches(occurrences, self._summary.rewrite, self._summary)
        return self.read()

    def read(self) -> DataFrame:
        """Return each heavy-hitter `bigram` with its estimated count `est_n`."""
        counters = self._summary.read()
        total = counters.select(F.max("n")).scalar()
        heavy_hitters = counters.dropna().filter(F.col("n") * 2 * self.one_in >= total)
        return heavy_hitters.withColumnRenamed("n", "est_n")

    def _shrink(self, counts: DataFrame) -> DataFrame:
        """Keep the largest bigram counts, decrementing each by the largest evicted count."""
        max_rows = 1 + COUNTERS_PER_HEAVY_TERM * self.one_in
        top_counts = (
            sum_by(counts, "bigram")
            .orderBy(ranking_order("n", "bigram"))
            .limit(max_rows + 1)
        )
        global_window = Window.partitionBy()
        is_over_capacity = F.count("*").over(global_window) > max_rows
        decrement = F.when(
            is_over_capacity & F.isnotnull("bigram"), F.min("n").over(global_window)
        ).otherwise(0)
        return top_counts.withColumn("n", F.col("n") - decrement).filter(F.col("n") > 0)
