"""An exact set similarity join that avoids generating pairs from frequent items.

This is prefix filtering (Bayardo, Ma and Srikant, "Scaling Up All Pairs Similarity Search", 2007).
A set that must share `t` items with any match can skip its `t - 1` most frequent items (the suffix)
and still find every match through the rest (the prefix). Only the few candidate pairs that could
still reach the threshold are then verified against the suffix items.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.operators.aggregates import count_by, sum_by
from tallymill.operators.joins import join_dimension, join_many_to_many
from tallymill.session import choose_num_partitions
from tallymill.sources.workspace import materialize, materialize_with_metric

# For an item in at most this many sets, direct counting is cheaper than moving it to the suffix.
MAX_PLAIN_HOLDERS = 32
LEVELS_PER_DOUBLING = 4
ABOVE_ALL_LEVELS = 64 * LEVELS_PER_DOUBLING
HOLDERS_PER_TILE = 256
MEETINGS_PER_PARTITION = 1_000_000

_PAIR = ["a", "b", "size_a", "size_b"]


def find_overlapping_sets(
    members: DataFrame,
    min_size: int,
    min_overlap: Callable[[Column], Column],
    required_overlap: Callable[[Column, Column], Column],
) -> DataFrame:
    """Return all set pairs `a < b` with enough overlap, with `size_a`, `size_b` and `n_common`.

    `members` is a materialized table of distinct (`set_id`, `item`) rows. Sets with fewer than
    `min_size` items are excluded. `required_overlap` gives the threshold for two set sizes, and
    `min_overlap` gives its lower bound for a single set size; both must be at least 1.
    """
    item_levels = _with_frequency_level(members)
    profiles = _build_set_profiles(item_levels, min_overlap).filter(
        F.col("size") >= min_size
    )
    profiles = materialize(profiles, "set-profiles")
    items = materialize(
        join_dimension(item_levels, profiles, "set_id", sample_from=members),
        "profiled-items",
    )
    is_suffix = F.col("level") >= F.col("cutoff")
    prefix_items = items.filter(~is_suffix & F.isnotnull("item"))
    partial_overlaps = materialize(
        _count_partial_overlaps(prefix_items, min_overlap), "met-sets"
    )
    candidates = materialize(
        _filter_candidate_pairs(partial_overlaps, profiles, required_overlap),
        "set-pairs",
    )

    suffix_items = items.filter(is_suffix).select(
        F.col("set_id").alias("asker"), "item"
    )
    frequent = items.filter(F.col("level") > 0).select(
        F.col("set_id").alias("asked"), "item"
    )
    probes = candidates.select(
        *_PAIR,
        F.when(F.col("a_asks"), F.col("a")).otherwise(F.col("b")).alias("asker"),
        F.when(F.col("a_asks"), F.col("b")).otherwise(F.col("a")).alias("asked"),
    )
    suffix_matches = join_many_to_many(probes, suffix_items, "asker").join(
        frequent, ["asked", "item"], "left_semi"
    )

    overlap_counts = candidates.select(*_PAIR, "n_common").union(
        suffix_matches.select(*_PAIR, F.lit(1))
    )
    threshold = required_overlap(F.col("size_a"), F.col("size_b"))
    return sum_by(overlap_counts, *_PAIR).filter(F.col("n_common") >= threshold)


def jaccard() -> Column:
    """Return the Jaccard similarity for a row of `find_overlapping_sets`."""
    return F.col("n_common") / (F.col("size_a") + F.col("size_b") - F.col("n_common"))


def _with_frequency_level(members: DataFrame) -> DataFrame:
    """Add each item's `level`: 0 for an infrequent item, otherwise a log-scale frequency bucket."""
    level = F.ceil(F.log2("n") * LEVELS_PER_DOUBLING).cast("int").alias("level")
    frequent = (
        count_by(members, "item")
        .filter(F.col("n") > MAX_PLAIN_HOLDERS)
        .select("item", level)
    )
    item_levels = join_dimension(
        members, materialize(frequent, "popular-items"), "item", "left"
    )
    return item_levels.fillna({"level": 0})


def _build_set_profiles(
    item_levels: DataFrame, min_overlap: Callable[[Column], Column]
) -> DataFrame:
    """Compute each set's `size`, first suffix level (`cutoff`), and suffix and frequent item counts.

    The window runs over a set's counts per level, not over its items.
    """
    set_window = Window.partitionBy("set_id")
    level_window = set_window.orderBy(F.desc("level"))
    level_counts = count_by(item_levels, "set_id", "level").withColumns(
        {"n_so_far": F.sum("n").over(level_window), "size": F.sum("n").over(set_window)}
    )
    is_frequent = F.col("level") > 0
    is_suffix = is_frequent & (F.col("n_so_far") < min_overlap(F.col("size")))
    return level_counts.groupBy("set_id", "size").agg(
        F.min(F.when(is_suffix, F.col("level")).otherwise(ABOVE_ALL_LEVELS)).alias(
            "cutoff"
        ),
        F.sum(F.when(is_suffix, F.col("n")).otherwise(0)).alias("n_aside"),
        F.sum(F.when(is_frequent, F.col("n")).otherwise(0)).alias("n_popular"),
    )


def _count_partial_overlaps(
    prefix_items: DataFrame, min_overlap: Callable[[Column], Column]
) -> DataFrame:
    """Count the shared prefix items of each pair `a < b` as `n_common`.

    Pairs are dropped if frequent items could not bring them up to the minimum overlap.

    For each of its items, a set gets one array of the larger sets that also contain it. The arrays
    are exploded and counted within the set's partition, so the many incidental pairs are never
    shuffled as individual rows.
    """
    n = F.col("n")
    item_counts, n_cooccurrences = materialize_with_metric(
        count_by(prefix_items, "item"), "holders", F.zeroifnull(F.sum(n / 2 * (n - 1)))
    )
    n_partitions = max(
        choose_num_partitions(prefix_items),
        int(n_cooccurrences) // MEETINGS_PER_PARTITION,
    )

    # Items that remain in many prefixes are salted into tiles to spread their pairs across tasks.
    n_tiles = F.ceil(n / HOLDERS_PER_TILE).cast("int").alias("n_tiles")
    tile_counts = materialize(
        item_counts.filter(n > HOLDERS_PER_TILE).select("item", n_tiles), "tiles"
    )
    tiled = join_dimension(prefix_items, tile_counts, "item", "left").fillna(
        {"n_tiles": 1}
    )
    tile_ids = F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1))
    is_assigned_tile = F.col("tile") == F.pmod(F.hash("set_id"), F.col("n_tiles"))
    larger_sets_window = (
        Window.partitionBy("item", "tile")
        .orderBy(F.desc("size"), "set_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_needed = min_overlap(F.col("size")) - F.col("n_popular")
    replicated = tiled.withColumn("tile", tile_ids).select(
        "item",
        "tile",
        "set_id",
        "size",
        n_needed.alias("n_needed"),
        is_assigned_tile.alias("is_own"),
    )
    other_set_ids = F.collect_list(F.when(F.col("is_own"), F.col("set_id"))).over(
        larger_sets_window
    )
    cooccurrences = (
        replicated.repartition(n_partitions, "item", "tile")
        .select("set_id", "n_needed", other_set_ids.alias("others"))
        .repartition(n_partitions, "set_id")
        .select("set_id", "n_needed", F.explode("others").alias("other"))
    )
    overlap_counts = count_by(
        cooccurrences, "set_id", "other", "n_needed", name="n_common"
    )
    return overlap_counts.filter(F.col("n_common") >= F.col("n_needed")).select(
        F.least("set_id", "other").alias("a"),
        F.greatest("set_id", "other").alias("b"),
        "n_common",
    )


def _filter_candidate_pairs(
    partial_overlaps: DataFrame,
    profiles: DataFrame,
    required_overlap: Callable[[Column, Column], Column],
) -> DataFrame:
    """Keep pairs that share prefix items and could reach their threshold with suffix items.

    Any other item that a pair shares is in the suffix of the set with the lower cutoff;
    `a_asks` is true if that set is `a`.
    """
    profile = F.struct("size", "cutoff", "n_aside", "n_popular")
    pairs = partial_overlaps
    for join_key, profile_col in ("a", "x"), ("b", "y"):
        side_profiles = profiles.select(
            F.col("set_id").alias(join_key), profile.alias(profile_col)
        )
        pairs = join_dimension(
            pairs, side_profiles, join_key, sample_from=partial_overlaps
        )

    profile_a, profile_b = F.col("x"), F.col("y")
    threshold = required_overlap(profile_a["size"], profile_b["size"])
    use_suffix_a = profile_a.cutoff <= profile_b.cutoff
    max_suffix_overlap = F.when(
        use_suffix_a, F.least(profile_a.n_aside, profile_b.n_popular)
    ).otherwise(F.least(profile_b.n_aside, profile_a.n_popular))
    max_overlap = F.least(
        profile_a["size"], profile_b["size"], F.col("n_common") + max_suffix_overlap
    )
    return pairs.filter(threshold <= max_overlap).select(
        "a",
        "b",
        profile_a["size"].alias("size_a"),
        profile_b["size"].alias("size_b"),
        use_suffix_a.alias("a_asks"),
        "n_common",
    )
