"""Mix sources to target weights with a low-discrepancy schedule, using only Spark expressions.

Each source is treated as a stream of words, with its documents reshuffled for every epoch. The
streams are split into blocks with a fixed word count. The mix is a sequence of slots, and a
golden-ratio sequence selects the source whose next block fills each slot, so any contiguous range
of the mix has approximately the overall source proportions.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.corpus import (
    prepare_documents,
    join_on_doc_id,
    with_cumulative_offsets,
)
from tallymill.operators.joins import join_dimension
from tallymill.operators.running import running_sum, with_running_aggregates
from tallymill.operators.sorting import with_row_numbers
from tallymill.sources.workspace import materialize, materialize_with_metric

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_GOLDEN_SECTION = (math.sqrt(5) - 1) / 2
_POINTS_PER_CELL = 4096
_RANK_BLOCK_BITS = 16


class MixPlan(NamedTuple):
    """The document spans sampled for a mix, and their order.

    `documents` has one row per document: `doc_id`, `source`, its `size` in words, the `source_size`
    and `target` of its source, and the number of words `taken` from it, including repeats. `pieces`
    describes the mix itself: each row places `n_words` words of `doc_id`, starting at `first_word`,
    at `slot_offset` within `slot`.
    """

    documents: DataFrame
    pieces: DataFrame


def cyclic_weights(pattern: Sequence[float]) -> Column:
    """Return weights that cycle through `pattern` over sources in code-point order, nulls last."""
    return F.get(
        F.array(*map(F.lit, pattern)), ((F.col("place") - 1) % len(pattern)).cast("int")
    )


def named_weights(weights: Mapping[str | None, float]) -> Column:
    """Return weights looked up by source name, defaulting to 0 for unlisted sources."""
    cases = [
        F.when(F.col("source").eqNullSafe(name), weight)
        for name, weight in weights.items()
    ]
    return F.coalesce(*cases, F.lit(0.0))


def mix_sources(
    docs: DataFrame,
    weight: Column,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Sample `share` times the corpus word count from the sources in proportion to their weights.

    `weight` is an expression over `source`, `source_size` and `place`, the source's rank by name.
    Each source is capped at `max_epochs` times its size, and any shortfall is redistributed to the
    others by weight. Targets are rounded to the nearest word, so a source's last block may be
    partial.

    Null is treated as a regular source, and a null or negative weight as 0. Null or empty text has
    size 0 and is never sampled. Rows with a null `doc_id` are dropped, and the rest are deduplicated
    by `doc_id`. The result depends on the rows and the seed, not on row order or partitioning.
    """
    if share < 0 or max_epochs < 1 or block_words < 1:
        raise ValueError(
            "share must not be negative; max_epochs and block_words must be positive"
        )
    source = F.col("source").cast("string")
    # Build a non-null join key that preserves the source sort order, with nulls last.
    join_key = F.coalesce(F.concat(F.lit("0"), source), F.lit("1")).alias("key")
    size = F.regexp_count("text", F.lit(WORD_PATTERN)).cast("bigint").alias("size")
    doc_sizes = materialize(
        prepare_documents(docs, "source").select("doc_id", source, join_key, size),
        "sizes",
    )

    targets = _allocate_targets(
        _with_source_weights(doc_sizes, weight), share, max_epochs
    )
    quota = F.round("target").cast("bigint")
    targets = targets.withColumns(
        {"quota": quota, "n_slots": _ceil_div(quota, F.lit(block_words))}
    )
    targets = with_running_aggregates(
        targets, [], "place", _RANK_BLOCK_BITS, {"low": running_sum("n_slots")}
    )
    targets, n_slots = materialize_with_metric(
        targets, "targets", F.zeroifnull(F.sum("n_slots"))
    )

    docs_with_targets = join_dimension(
        doc_sizes,
        targets.select("key", "place", "source_size", "target", "quota"),
        "key",
    )
    blocks = materialize(
        _split_into_blocks(docs_with_targets, block_words, seed), "blocks"
    )
    spans = blocks.join(_build_schedule(targets, n_slots), ["place", "block"])
    spans = spans.select(
        "slot", "slot_offset", "doc_id", "epoch", "first_word", "n_words"
    )
    sampled_counts = spans.groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
    documents = docs_with_targets.join(sampled_counts, "doc_id", "left").withColumn(
        "taken", F.zeroifnull("taken")
    )
    return MixPlan(
        documents.select("doc_id", "source", "size", "source_size", "target", "taken"),
        spans,
    )


def apply_mix(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Repeat each row of `docs` as often as the plan samples it, rounding partial copies half up.

    IDs must be unique; see `deduplicate_by_id`.
    """
    n_copies = F.round(F.try_divide("taken", "size")).cast("int")
    repeated_ids = plan.documents.select(
        F.explode(F.array_repeat("doc_id", n_copies)).alias("doc_id")
    )
    return join_on_doc_id(docs, repeated_ids, "inner")


def _div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _ceil_div(dividend: Column, divisor: Column) -> Column:
    return _div(dividend + divisor - 1, divisor)


def _with_source_weights(doc_sizes: DataFrame, weight: Column) -> DataFrame:
    source_sizes = doc_sizes.groupBy("key", "source").agg(
        F.sum("size").alias("source_size")
    )
    ranked = with_row_numbers(materialize(source_sizes.orderBy("key"), "sources"))
    clamped_weight = F.greatest(F.nanvl(weight.cast("double"), F.lit(0.0)), F.lit(0.0))
    return materialize(ranked.withColumn("weight", clamped_weight), "weights")


def _allocate_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Allocate word targets by water-filling, redistributing the shortfall of capped sources."""
    weight = F.col("weight")
    capacity = F.col("source_size") * float(max_epochs)
    scale = 0.0
    while True:
        is_capped = capacity <= weight * scale
        remaining = F.sum("source_size") * share - F.sum(
            F.when(is_capped, capacity).otherwise(0)
        )
        (next_scale,) = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~is_capped, weight)))
        ).first()
        if next_scale is None or next_scale <= scale:
            return sources.withColumn("target", F.least(capacity, weight * scale))
        scale = next_scale


def golden_stride(n_slots: int) -> int:
    """Return a low-discrepancy stride that is coprime to `n_slots` and near its golden section.

    Smaller continued fraction terms for `stride / n_slots` give more evenly spaced points.
    """

    def sum_partial_quotients(stride: int) -> float:
        dividend, divisor, total = n_slots, stride, 0
        while divisor:
            total += dividend // divisor
            dividend, divisor = divisor, dividend % divisor
        return total if dividend == 1 else math.inf

    ideal = round(n_slots * _GOLDEN_SECTION)
    candidates = range(max(1, ideal - 100), ideal + 100)
    return min(
        candidates,
        key=lambda stride: (sum_partial_quotients(stride), abs(stride - ideal)),
    )


def _build_schedule(targets: DataFrame, n_slots: int) -> DataFrame:
    """Assign each `slot` a source, identified by `place`, and a `block` of that source.

    The golden-ratio points are rounded to a lattice with one point per slot, so each source's range
    of the cumulative weights contains exactly as many points as it was allocated slots.
    """
    slots = targets.sparkSession.range(n_slots).toDF("slot")
    point = (
        F.col("slot").cast("decimal(19, 0)") * golden_stride(n_slots) % n_slots
    ).cast("bigint")
    points = slots.withColumns({"point": point, "cell": _div(point, _POINTS_PER_CELL)})

    low = F.col("low")
    high = F.col("low") + F.col("n_slots") - 1
    cell = F.explode(
        F.sequence(_div(low, _POINTS_PER_CELL), _div(high, _POINTS_PER_CELL))
    )
    source_ranges = targets.filter(low <= high).select(
        "place", "low", "n_slots", cell.alias("cell")
    )
    assignments = points.join(source_ranges, "cell").filter(
        F.col("point").between(low, high)
    )
    assignments = materialize(
        assignments.select("slot", "place", F.lit(1).alias("one")), "slots"
    )
    ranked = with_running_aggregates(
        assignments, ["place"], "slot", _RANK_BLOCK_BITS, {"block": running_sum("one")}
    )
    return ranked.select("slot", "place", "block")


def _split_into_blocks(
    docs_with_targets: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Return the document spans that make up each `block` of each source, up to its quota."""
    size = F.col("size")
    quota = F.col("quota")
    source_size = F.col("source_size")
    epochs = F.explode(F.sequence(F.lit(0), _ceil_div(quota, source_size) - 1)).alias(
        "epoch"
    )
    doc_epochs = docs_with_targets.filter(F.least(size, quota) > 0)
    doc_epochs = doc_epochs.select("place", "doc_id", size, quota, source_size, epochs)
    doc_epochs = with_cumulative_offsets(
        doc_epochs, ["place", "epoch"], F.xxhash64(F.lit(seed), "epoch", "doc_id"), size
    )

    doc_start = F.col("epoch") * source_size + F.col("offset")
    doc_end = F.least(doc_start + size, quota)
    block_ids = F.sequence(_div(doc_start, block_words), _div(doc_end - 1, block_words))
    block_start = F.col("block") * block_words
    span_start = F.greatest(doc_start, block_start)
    span_end = F.least(doc_end, block_start + block_words)
    spans = doc_epochs.filter(doc_start < doc_end).withColumn(
        "block", F.explode(block_ids)
    )
    return spans.select(
        "place",
        "block",
        (span_start - block_start).alias("slot_offset"),
        "doc_id",
        "epoch",
        (span_start - doc_start).alias("first_word"),
        (span_end - span_start).alias("n_words"),
    )
