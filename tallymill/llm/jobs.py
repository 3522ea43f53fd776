"""Job entry points that read Parquet tables, apply an operator and write the results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm import (
    decontamination,
    embedding_duplicates,
    likelihood,
    mixing,
    near_duplicates,
    quality,
    repeated_spans,
    secret_scan,
    sharding,
    url_filter,
)
from tallymill.llm.corpus import prepare_documents
from tallymill.sources.datasets import read_lines
from tallymill.sources.files import validate_output_paths, write_json
from tallymill.sources.sinks import write_table


def group_embeddings(
    spark: SparkSession,
    embeddings_table: str,
    output_dir: str,
    *,
    threshold: float = 0.98,
) -> DataFrame:
    """Write each vector's near-duplicate cluster, and save the audited recall to `_recall.json`."""
    validate_output_paths(spark, output_dir)
    embeddings = spark.read.parquet(embeddings_table)
    result = embedding_duplicates.cluster_embeddings(embeddings, threshold=threshold)
    output = write_table(result.vectors, output_dir)
    write_json(spark, f"{output_dir}/_recall.json", result.recall)
    return output


def group_texts(
    spark: SparkSession, docs_table: str, output_dir: str, *, threshold: float = 0.8
) -> DataFrame:
    """Write each document's near-duplicate cluster, and whether it is the representative to keep."""
    validate_output_paths(spark, output_dir)
    docs = spark.read.parquet(docs_table)
    return write_table(
        near_duplicates.cluster_near_duplicates(docs, threshold=threshold), output_dir
    )


def mine_url_rules(
    spark: SparkSession,
    labelled_table: str,
    rules_dir: str,
    *,
    min_support: float = url_filter.MIN_SUPPORT,
    min_confidence: float = url_filter.MIN_CONFIDENCE,
) -> DataFrame:
    """Mine token combinations that predict blocking from a table of `url` and `blocked`."""
    validate_output_paths(spark, rules_dir)
    thresholds = {"min_support": min_support, "min_confidence": min_confidence}
    rules = url_filter.mine_block_rules(
        spark.read.parquet(labelled_table), **thresholds
    )
    return write_table(rules, rules_dir)


def judge_urls(
    spark: SparkSession,
    rules_dir: str,
    pages_table: str,
    output_dir: str,
    *,
    host_rules: str = "",
) -> DataFrame:
    """Write the URL filter decision for each page.

    `host_rules` is an optional path to a file with lines like `block example.org/`.
    """
    validate_output_paths(spark, output_dir)
    lines = (
        [row.line for row in read_lines(spark, host_rules).collect()]
        if host_rules
        else []
    )
    parsed_host_rules = [
        url_filter.HostRule.parse(line) for line in lines if line.strip()
    ]
    pages = spark.read.parquet(pages_table)
    mined_rules = spark.read.parquet(rules_dir)
    return write_table(
        url_filter.judge_urls(pages, parsed_host_rules, mined_rules), output_dir
    )


def write_shards(
    spark: SparkSession,
    docs_table: str,
    output_dir: str,
    *,
    n_shards: int = 16,
    law: str = "bytes",
    links_table: str = "",
) -> DataFrame:
    """Write documents to balanced shards, co-locating identical texts and any linked ids."""
    validate_output_paths(spark, output_dir)
    docs = spark.read.parquet(docs_table)
    links = spark.read.parquet(links_table) if links_table else None
    assignments = sharding.shard_documents(docs, n_shards, law=law, links=links)
    return sharding.write_shards(docs, assignments, output_dir)


def fit_quality(spark: SparkSession, docs_table: str, model_file: str) -> DataFrame:
    """Fit the quality classifier without labels, and save it with labelling function accuracies."""
    validate_output_paths(spark, model_file)
    docs = spark.read.parquet(docs_table)
    model = quality.fit_quality_model(docs)
    model.save(spark, model_file)
    return quality.classify_quality(docs, model)


def score_quality(
    spark: SparkSession, model_file: str, docs_table: str, output_dir: str
) -> DataFrame:
    """Write each document's quality score, using a saved classifier."""
    validate_output_paths(spark, output_dir)
    model = quality.QualityModel.load(spark, model_file)
    return write_table(
        quality.classify_quality(spark.read.parquet(docs_table), model), output_dir
    )


def redact_secrets(spark: SparkSession, docs_table: str, output_dir: str) -> DataFrame:
    """Write each document's detected secret spans and its redacted text."""
    validate_output_paths(spark, output_dir)
    return write_table(
        secret_scan.scan_secrets(spark.read.parquet(docs_table)), output_dir
    )


def remove_repeats(
    spark: SparkSession,
    docs_table: str,
    output_dir: str,
    *,
    window: int = repeated_spans.WINDOW_WORDS,
) -> DataFrame:
    """Write each document's words, removing previously seen spans of `window` words."""
    validate_output_paths(spark, output_dir)
    cleaned = repeated_spans.remove_repeats(spark.read.parquet(docs_table), window)
    return write_table(cleaned, output_dir)


def mix_sources(
    spark: SparkSession,
    docs_table: str,
    output_dir: str,
    weights: list[str],
    *,
    share: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Write a data mixture's document-to-slot schedule, given weights like `web=5 books=2`."""
    validate_output_paths(spark, output_dir)
    source_weights = {
        name: float(weight)
        for name, _, weight in (pair.rpartition("=") for pair in weights)
    }
    docs = spark.read.parquet(docs_table)
    mixture = mixing.mix_sources(
        docs, mixing.named_weights(source_weights), share=share, seed=seed
    )
    return write_table(mixture.pieces, output_dir)


def train_language_model(
    spark: SparkSession, docs_table: str, model_dir: str, *, n_epochs: int = 1
) -> DataFrame:
    """Train the masked language model on all documents and save it."""
    validate_output_paths(spark, model_dir)
    model = likelihood.train_language_model(
        spark.read.parquet(docs_table), n_epochs=n_epochs
    )
    model.save(model_dir)
    return model.vocabulary


def score_likelihood(
    spark: SparkSession, model_dir: str, docs_table: str, output_dir: str
) -> DataFrame:
    """Write each document's pseudo-likelihood, using a saved language model."""
    validate_output_paths(spark, output_dir)
    docs = spark.read.parquet(docs_table)
    model = likelihood.LanguageModel.load(spark, model_dir)
    return write_table(likelihood.score_documents(docs, model), output_dir)


def index_corpus(spark: SparkSession, docs_table: str, index_dir: str) -> DataFrame:
    """Write an FM-index of the documents that can be reused across benchmarks."""
    validate_output_paths(spark, index_dir)
    return decontamination.write_index(spark.read.parquet(docs_table), index_dir)


def decontaminate(
    spark: SparkSession,
    docs_table: str,
    benchmark_table: str,
    output_dir: str,
    *,
    index_dir: str = "",
) -> DataFrame:
    """Write each document's benchmark overlap, and its text with the matching spans removed."""
    validate_output_paths(spark, output_dir)
    docs = spark.read.parquet(docs_table)
    benchmark = spark.read.parquet(benchmark_table)
    if index_dir:
        matches = decontamination.search_index(spark.read.parquet(index_dir), benchmark)
    else:
        matches = decontamination.find_contamination(docs, benchmark)
    cleaned_text = decontamination.remove_spans(F.col("text"), F.col("spans"))
    return write_table(
        matches.join(prepare_documents(docs), "doc_id").withColumn(
            "text", cleaned_text
        ),
        output_dir,
    )
