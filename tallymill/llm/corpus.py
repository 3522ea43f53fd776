"""Shared Spark helpers for document IDs, cluster merging and hash-ordered running sums."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.operators.aggregates import count_by
from tallymill.operators.components import connected_components
from tallymill.operators.joins import join_dimension
from tallymill.operators.running import running_sum, with_running_aggregates
from tallymill.sources.workspace import materialize, materialize_with_count

# Dropping the low 52 bits of a 64-bit hash maps it to one of 4,096 blocks.
_HASH_BLOCK_BITS = 52


def deduplicate_by_id(df: DataFrame, id_col: str) -> DataFrame:
    """Drop null IDs and keep one row per ID: the greatest when columns are compared as strings.

    Duplicates are rare, so only the ID column is shuffled to check for them.
    """
    df = df.filter(F.isnotnull(id_col))
    duplicate_ids = (
        count_by(df.select(id_col), id_col).filter(F.col("n") > 1).select(id_col)
    )
    duplicate_ids, n_duplicate_ids = materialize_with_count(
        duplicate_ids, "repeated-ids"
    )
    if not n_duplicate_ids:
        return df
    packed = df.select(id_col, F.struct("*").alias("row"))
    sort_key = F.array(*(F.col("row")[name].cast("string") for name in df.columns))
    duplicate_rows = join_dimension(packed, duplicate_ids, id_col, "left_semi")
    deduplicated = duplicate_rows.groupBy(id_col).agg(
        F.max_by("row", sort_key).alias("row")
    )
    return deduplicated.union(
        join_dimension(packed, duplicate_ids, id_col, "left_anti")
    ).select("row.*")


def prepare_documents(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per `doc_id` with `text` and `extra_cols`. Null text becomes an empty string."""
    doc_id = F.col("doc_id").cast("bigint")
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    return deduplicate_by_id(docs.select(doc_id, text, *extra_cols), "doc_id")


def join_on_doc_id(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Join documents to a table of `doc_id`s and return only the document columns.

    The ID table grows with the corpus, so it is never broadcast. A shuffle hash join avoids sorting
    the document text.
    """
    joined = docs.join(ids.select("doc_id").hint("shuffle_hash"), "doc_id", how)
    return joined.to(docs.schema.toNullable())


def merged_classes(df: DataFrame, cluster_col: str, edges: DataFrame) -> DataFrame:
    """Replace each cluster ID with the smallest ID connected to it in a two-column edge list."""
    components = connected_components(edges.toDF("src", "dst")).select(
        "vertex", "component"
    )
    id_mapping = materialize(components.toDF(cluster_col, "_merged"), "merged-classes")
    merged = join_dimension(df, id_mapping, cluster_col, "left").withColumn(
        cluster_col, F.coalesce("_merged", cluster_col)
    )
    return materialize(merged.select(*df.columns), "classes")


def hash_to_uniform(*columns: str | Column) -> Column:
    """Hash the column values to a deterministic pseudorandom number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def with_cumulative_offsets(
    df: DataFrame,
    keys: Sequence[str],
    sort_hash: Column,
    weight: Column,
    output_col: str = "offset",
) -> DataFrame:
    """Add the cumulative weight of the rows with the same keys and a smaller `sort_hash`.

    `sort_hash` is a 64-bit hash, so even a heavily skewed key is spread over thousands of window
    partitions. `xxhash64` is injective in its last column if that is a bigint, so IDs never tie.
    """
    hashed = df.withColumns({"_ticket": sort_hash, "_weight": weight})
    aggregates = {output_col: running_sum("_weight")}
    with_offsets = with_running_aggregates(
        hashed, keys, "_ticket", _HASH_BLOCK_BITS, aggregates
    )
    return with_offsets.drop("_ticket", "_weight")
