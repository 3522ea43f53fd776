"""Queries that run each operator on a full Parquet table from a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm.decontamination import find_contamination
from tallymill.llm.embedding_duplicates import cluster_embeddings
from tallymill.llm.likelihood import score_documents, train_language_model
from tallymill.llm.mixing import cyclic_weights, mix_sources
from tallymill.llm.near_duplicates import cluster_near_duplicates
from tallymill.llm.quality import classify_quality, fit_quality_model
from tallymill.llm.repeated_spans import remove_repeats
from tallymill.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from tallymill.llm.sharding import shard_documents
from tallymill.llm.url_filter import (
    ALLOW,
    BLOCK,
    HostRule,
    judge_urls,
    mine_block_rules,
    with_host_rules,
)

N_SHARDS = 16
SOURCE_WEIGHTS = (5, 2, 1)
HOST_RULES = (
    HostRule(ALLOW, "org", "/"),
    HostRule(BLOCK, "example.org", "/es/"),
    HostRule(BLOCK, "example.org", "/en/1"),
    HostRule(ALLOW, "com", "/fr/"),
    HostRule(BLOCK, "com", "/de/"),
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label near-duplicate links, component and the audited recall."""
    clusters = cluster_embeddings(_table(spark, data_dir, "embeddings"))
    return clusters.vectors.withColumn(
        "audited_recall", F.lit(clusters.recall).cast("double")
    )


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the copy to keep."""
    return cluster_near_duplicates(_table(spark, data_dir, "documents")).drop(
        "n_shingles"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by host rules, falling back to rules mined from their matches."""
    pages = _table(spark, data_dir, "pages")
    labelled = with_host_rules(pages, HOST_RULES).withColumn(
        "blocked", F.col("verdict") == BLOCK
    )
    return judge_urls(pages, HOST_RULES, mine_block_rules(labelled))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to slots in 16 byte-balanced shards, co-locating exact duplicates."""
    assignments = shard_documents(
        _table(spark, data_dir, "documents"), N_SHARDS, law="bytes"
    )
    balance_mode = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", balance_mode, "shard", "slot", grown_shard
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a classifier trained only on heuristic labels."""
    docs = _table(spark, data_dir, "documents")
    return classify_quality(docs, fit_quality_model(docs))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of known-pattern matches.

    Spans cover the full match, so an assignment's span includes the variable name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def to_full_match(span: Column, index: Column) -> Column:
        fields = {
            "start": span.match_start,
            "index": index,
            "kind": span.kind,
            "end": span.end,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def format_spans(spans: Column) -> Column:
        matches = F.sort_array(F.transform(spans, to_full_match))
        entries = F.transform(
            matches, lambda m: F.concat_ws(":", m.kind, m.start, m.end)
        )
        return F.array_join(entries, ",")

    known_kinds = [rule.kind for rule in SECRET_PATTERNS]
    return scan_secrets(_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*known_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages and return each document's word counts and cleaned-text digest."""
    cleaned = remove_repeats(_table(spark, data_dir, "documents"))
    digest = F.sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled per document, with source weights cycling through 5, 2, 1."""
    mix = mix_sources(
        _table(spark, data_dir, "documents"), cyclic_weights(SOURCE_WEIGHTS)
    )
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's pseudo-likelihood under a bidirectional model of the full corpus."""
    docs = _table(spark, data_dir, "documents")
    return score_documents(docs, train_language_model(docs))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark and summarize the matched items."""
    docs, benchmark = (
        _table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )
