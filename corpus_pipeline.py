"""Build a sharded training set from a table of raw documents.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT

Each stage takes the Spark session, the previous stage's output and the table directory. Every stage
except the last preserves its input columns, whatever their names, and returns an empty DataFrame
for empty input. Each result is materialized before the next stage reads it, so executor loss only
requires recomputing the current stage.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm.corpus import join_on_doc_id, deduplicate_by_id
from tallymill.llm.decontamination import find_contamination
from tallymill.llm.mixing import cyclic_weights, mix_sources, apply_mix
from tallymill.llm.near_duplicates import cluster_near_duplicates
from tallymill.llm.quality import MIN_SCORE, fit_quality_model
from tallymill.llm.queries import N_SHARDS, SOURCE_WEIGHTS
from tallymill.llm.sharding import shard_documents, write_shards
from tallymill.session import build_session
from tallymill.sources.files import validate_output_paths
from tallymill.sources.workspace import materialize, scratch_scope

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out rows rejected by the quality classifier, including null and blank texts."""
    return docs.filter(fit_quality_model(docs).score(F.col("text")) >= MIN_SCORE)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop null and duplicate IDs, then keep the smallest ID in each near-duplicate cluster."""
    docs = deduplicate_by_id(docs, "doc_id")
    return join_on_doc_id(
        docs, cluster_near_duplicates(docs).filter("NOT kept"), "left_anti"
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in benchmark passages. Null texts are kept."""
    docs = deduplicate_by_id(docs, "doc_id")
    contamination = find_contamination(
        docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    )
    return join_on_doc_id(docs, contamination.filter("contaminated"), "left_anti")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents, up to three times per ID, to match the target source weights.

    Null is treated as its own source. Documents with no words are never sampled.
    """
    docs = deduplicate_by_id(docs, "doc_id")
    return apply_mix(docs, mix_sources(docs, cyclic_weights(SOURCE_WEIGHTS)))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row, including duplicates, a shard and slot, balancing shards by byte size."""
    return shard_documents(docs, N_SHARDS)


STAGES: list[Stage] = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def _run_stages(spark: SparkSession, sf_dir: str) -> Sequence[DataFrame]:
    """Run all stages and return the input documents followed by each stage's output."""
    results = [spark.read.parquet(f"{sf_dir}/documents.parquet")]
    for name, stage in STAGES:
        results.append(materialize(stage(spark, results[-1], sf_dir), name))
    return results


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline and return the shard and slot of every training document."""
    return _run_stages(spark, sf_dir)[-1]


def main(argv: Sequence[str] | None = None) -> None:
    """Run the stages and write the training set's texts, one folder per shard."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the shards")
    args = parser.parse_args(argv)
    spark = build_session("corpus-pipeline")
    validate_output_paths(spark, args.output)
    with scratch_scope(spark):
        *_, mixed_docs, shard_assignments = _run_stages(spark, args.tables)
        write_shards(mixed_docs, shard_assignments, args.output)


if __name__ == "__main__":
    main()
