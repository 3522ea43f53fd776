"""Cluster near-duplicate documents using LSH banding of BagMinHash signatures.

Documents that match in a band share a bucket, and every link is verified against the full texts.
Buckets are never capped or exploded into all their pairs:

1. Documents with identical bags of shingles are deduplicated.
2. Each bucket member is compared with the most central one (the pivot), which resolves most buckets.
3. Members that share too few shingles with other clusters to link to any are filtered out.
4. The rest of each bucket is split into tiles of bounded size. Each tile outside the bucket's
   largest cluster is compared with every other tile in a task that emits at most one link per member.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.matrices import matrix_to_lists
from tallymill.llm.arrays import find_component_roots, from_bytes, mix64
from tallymill.llm.bag_minhash import (
    Bags,
    compute_band_keys,
    similarity_matrix,
    paired_similarities,
    compute_signatures,
)
from tallymill.llm.chunks import Chunks, is_multivalued, find_multivalued_keys
from tallymill.llm.corpus import prepare_documents, join_on_doc_id, merged_classes
from tallymill.llm.words import split_batches
from tallymill.operators.aggregates import arg_max, count_by
from tallymill.operators.edges import join_vertex_attributes
from tallymill.operators.joins import join_dimension
from tallymill.sources.workspace import materialize, materialize_with_count

# Approximate tile size, in shingles or, for short documents, in documents.
TILE_SHINGLES = 250_000
TILE_DOCUMENTS = 500


def cluster_near_duplicates(
    docs: DataFrame,
    *,
    threshold: float = 0.8,
    shingle_words: int = 5,
    n_bands: int = 25,
    band_rows: int = 5,
) -> DataFrame:
    """Return each `doc_id` with its cluster (`class_id`), a `kept` flag, and `n_shingles`.

    Two documents are linked if the weighted Jaccard similarity of their word shingles is at least
    `threshold`. Clusters are the connected components of these links. The smallest `doc_id` in each
    is the cluster ID and is marked as kept. A pair with similarity `s` shares no band with
    probability `(1 - s ** band_rows) ** n_bands`, by default one in 20,000 at 0.8 and one in five
    billion at 0.9.

    Text is split on ASCII whitespace without normalisation. Text shorter than a shingle forms a
    single shingle; null or blank text is never linked. Rows with a null `doc_id` are dropped, and
    the rest are deduplicated by `doc_id`.
    """
    texts = prepare_documents(docs)
    sketches = materialize(
        _compute_sketches(texts, shingle_words, n_bands, band_rows), "sketches"
    )
    non_empty = sketches.filter(F.col("n_shingles") > 0)
    exact_duplicates = _find_exact_duplicates(non_empty.select("doc_id", "fingerprint"))
    deduplicated = join_dimension(non_empty, exact_duplicates, "doc_id", "left_anti")
    members = _assign_bucket_pivots(
        deduplicated.select("doc_id", F.explode("bands").alias("bucket"))
    )

    candidate_pairs = materialize(
        members.select("doc_id", "pivot").distinct(), "candidates"
    )
    candidate_ids = candidate_pairs.select(
        F.explode(F.array("doc_id", "pivot")).alias("doc_id")
    ).distinct()
    texts = materialize(
        join_on_doc_id(texts, candidate_ids, "left_semi"), "candidate-texts"
    )
    cluster_id = F.coalesce("first_id", "doc_id").alias("class_id")
    clusters = sketches.join(exact_duplicates, "doc_id", "left").select(
        "doc_id", cluster_id, "n_shingles"
    )
    clusters = merged_classes(
        clusters,
        "class_id",
        _verify_pairs(candidate_pairs, texts, shingle_words, threshold),
    )

    members = members.select("bucket", "doc_id").join(clusters, "doc_id")
    members, n_unresolved = _find_unresolved_members(materialize(members, "members"))
    if n_unresolved:
        texts = texts.join(members.select("doc_id", "class_id").distinct(), "doc_id")
        texts = materialize(texts, "open-texts")
        members, n_unresolved = _find_unresolved_members(
            _filter_linkable_members(members, texts, shingle_words, threshold)
        )
    if n_unresolved:
        members = members.join(texts.drop("class_id"), "doc_id")
        links = _tile_links(members, shingle_words, threshold)
        clusters = merged_classes(clusters, "class_id", links)
    is_representative = (F.col("doc_id") == F.col("class_id")).alias("kept")
    return clusters.select("doc_id", "class_id", is_representative, "n_shingles")


def _compute_sketches(
    texts: DataFrame, width: int, n_bands: int, band_rows: int
) -> DataFrame:
    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            bags = Bags.of(batch["text"], width)
            fingerprints = bags.fingerprints().ravel().view(np.uint8)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": bags.sizes,
                    "fingerprint": from_bytes(
                        fingerprints, np.arange(len(batch) + 1) * 16, pa.binary()
                    ),
                    "bands": matrix_to_lists(
                        compute_band_keys(
                            compute_signatures(bags, n_bands * band_rows), n_bands
                        )
                    ),
                }
            )

    schema = "doc_id bigint, n_shingles bigint, fingerprint binary, bands array<bigint>"
    return texts.mapInArrow(sketch_partition, schema)


def _find_exact_duplicates(fingerprints: DataFrame) -> DataFrame:
    """Map each duplicate `doc_id` to `first_id`, the smallest ID with the same fingerprint."""
    groups = fingerprints.groupBy("fingerprint").agg(F.min("doc_id"), F.count("*"))
    groups = materialize(
        groups.toDF("fingerprint", "first_id", "n").filter("n > 1"), "copied"
    )
    duplicates = join_dimension(fingerprints, groups, "fingerprint").filter(
        "doc_id != first_id"
    )
    return materialize(duplicates.select("doc_id", "first_id"), "copies")


def _assign_bucket_pivots(doc_buckets: DataFrame) -> DataFrame:
    """Return the non-pivot members of multi-document buckets, each with its bucket's `pivot`.

    The pivot is the member whose buckets have the largest total size. Among edited copies, this is
    the original or a close variant, which most of the others link to. Such a group fills a bucket
    in every band, so buckets with the same pivot are merged when that reduces the number of pairs.
    """
    shared_buckets = materialize(
        count_by(doc_buckets, "bucket").filter("n > 1"), "shared-buckets"
    )
    members = materialize(
        join_dimension(doc_buckets, shared_buckets, "bucket"), "bucket-members"
    )
    with_centrality = members.withColumn(
        "company", F.sum("n").over(Window.partitionBy("doc_id"))
    )
    pivots = with_centrality.groupBy("bucket").agg(
        arg_max(F.col("doc_id"), F.col("company")).alias("pivot")
    )
    non_pivots = join_dimension(
        members, materialize(pivots, "pivots"), "bucket"
    ).filter("doc_id != pivot")
    should_merge = F.count_distinct("doc_id") ** 2 <= F.sum(F.col("n") - 1.0)
    merge_flags = materialize(
        non_pivots.groupBy("pivot").agg(should_merge.alias("as_one")), "plans"
    )
    bucket = F.when(F.col("as_one"), F.xxhash64("pivot")).otherwise(F.col("bucket"))
    rebucketed = join_dimension(non_pivots, merge_flags, "pivot").select(
        bucket.alias("bucket"), "doc_id", "pivot"
    )
    return materialize(rebucketed.distinct(), "followers")


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Return the ID pairs whose text similarity is at least `threshold`."""

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "v1_text", "v2_text"):
            left = Bags.of(batch["v1_text"], width)
            right = Bags.of(batch["v2_text"], width)
            yield batch.select(["v1", "v2"]).filter(
                paired_similarities(left, right) >= threshold
            )

    with_texts = join_vertex_attributes(
        pairs.toDF("v1", "v2"), texts.withColumnRenamed("doc_id", "vertex")
    )
    return with_texts.mapInArrow(verify_partition, "v1 bigint, v2 bigint")


def _find_unresolved_members(members: DataFrame) -> tuple[DataFrame, int]:
    """Return the members of multi-cluster buckets, each assigned a `tile`, and their row count.

    The first `n_outer` of a bucket's `n_tiles` hold every cluster except the largest. `shortest` is
    the minimum shingle count in the bucket.
    """
    members = members.select("bucket", "doc_id", "class_id", "n_shingles")
    doc_cost = F.greatest("n_shingles", F.lit(TILE_SHINGLES // TILE_DOCUMENTS))
    cluster_costs = members.groupBy("bucket", "class_id").agg(
        F.sum(doc_cost).alias("load"), F.min("n_shingles").alias("shortest")
    )
    bucket_stats = cluster_costs.groupBy("bucket").agg(
        arg_max(F.col("class_id"), F.col("load")).alias("largest"),
        F.ceil((F.sum("load") - F.max("load")) / TILE_SHINGLES).alias("n_outer"),
        F.ceil(F.max("load") / TILE_SHINGLES).alias("n_inner"),
        F.min("shortest").alias("shortest"),
    )
    n_outer = F.col("n_outer")
    n_inner = F.col("n_inner")
    doc_hash = F.xxhash64("doc_id")
    tile = F.when(
        F.col("class_id") == F.col("largest"), n_outer + F.pmod(doc_hash, n_inner)
    )
    tiled = join_dimension(
        members, materialize(bucket_stats.filter(n_outer > 0), "open-buckets"), "bucket"
    )
    tiled = tiled.withColumns(
        {
            "tile": tile.otherwise(F.pmod(doc_hash, n_outer)),
            "n_tiles": n_outer + n_inner,
        }
    )
    return materialize_with_count(tiled.drop("largest", "n_inner"), "open-members")


def _filter_linkable_members(
    members: DataFrame, texts: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Keep only the members that could link to another cluster in their bucket.

    The similarity upper bound assumes that the shortest member contains every shingle a document
    shares with other clusters. This avoids comparing the many documents that only have a passage or
    a template in common.
    """
    chunks = Chunks.of(texts)
    n_buckets = chunks.n_buckets

    def extract_shingle_cluster_pairs(chunk: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        bags = Bags.of(chunk["text"], width)
        return (
            bags.shingles,
            mix64(chunk["class_id"].to_numpy().view(np.uint64))[bags.owners],
        )

    def count_shared_shingles(chunk: pa.Table, shared_shingles: pa.Table) -> pa.Table:
        bags = Bags.of(chunk["text"], width)
        counts = bags.counts * is_multivalued(bags.shingles, shared_shingles, n_buckets)
        return pa.table(
            {"doc_id": chunk["doc_id"], "n": np.bincount(bags.owners, counts)}
        )

    shared_shingles = find_multivalued_keys(chunks, extract_shingle_cluster_pairs)
    shared_counts = materialize(
        chunks.join(shared_shingles, count_shared_shingles, "doc_id bigint, n double"),
        "shared",
    )
    min_union_size = F.col("n_shingles") + F.greatest(
        F.col("shortest") - F.col("n"), F.lit(0)
    )
    return members.join(shared_counts, "doc_id").filter(
        F.col("n") / min_union_size >= threshold
    )


def _tile_links(members: DataFrame, width: int, threshold: float) -> DataFrame:
    """Return enough cluster pairs to preserve the connected components of within-bucket links."""

    def link_clusters(docs: pa.Table) -> pa.Table:
        adjacency = similarity_matrix(Bags.of(docs["text"], width)) >= threshold
        cluster_ids = docs["class_id"].to_numpy()
        root_ids = cluster_ids[find_component_roots(*np.nonzero(adjacency), len(docs))]
        return pa.table({"v1": cluster_ids, "v2": root_ids}).filter(
            cluster_ids != root_ids
        )

    tile, other_tile = F.col("tile"), F.col("other")
    n_candidate_tiles = F.when(tile < F.col("n_outer"), F.col("n_tiles")).otherwise(
        F.col("n_outer")
    )
    tile_pairs = members.withColumn(
        "other", F.explode(F.sequence(F.lit(0), n_candidate_tiles - 1))
    )
    tile_pairs = tile_pairs.filter(other_tile != tile).select(
        "bucket",
        F.least(tile, other_tile).alias("low"),
        F.greatest(tile, other_tile).alias("high"),
        "class_id",
        "text",
    )
    return tile_pairs.groupBy("bucket", "low", "high").applyInArrow(
        link_clusters, "v1 bigint, v2 bigint"
    )
