"""Query tests on the provided tables and on empty ones, plus end-to-end pipeline tests."""

import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallymill.catalog import get_public_functions
from tallymill.llm import queries, sql
from tallymill.sources.workspace import materialize
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    documents,
    apply_random_edits,
    generate_text,
)
from tests.support import (
    assert_matches_sql,
    assert_rows,
    read_parquet_in_order,
    write_parquet,
)

QUERIES = get_public_functions(queries) | {"pipeline": corpus_pipeline.run}

TABLES = {
    "documents": DOCS_SCHEMA,
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
}

# Secrets with a known format: kind -> (regex, group holding the secret, minimum group length).
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}


@pytest.mark.parametrize("name", ["repeat_removal", "benchmark_overlap"])
def test_query_matches_sql(spark, data_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, data_dir), data_dir, getattr(sql, name.upper())
    )


def test_secret_findings_match_reference_regexes(spark, data_dir):
    expected = []
    for doc in pq.read_table(f"{data_dir}/documents.parquet").to_pylist():
        spans = sorted(
            (match.start(), kind_index, f"{kind}:{match.start()}:{match.end()}")
            for kind_index, (kind, (pattern, group, min_length)) in enumerate(
                SECRET_PATTERNS.items()
            )
            for match in re.finditer(pattern, doc["text"] or "")
            if len(match[group]) >= min_length
        )
        counts = Counter(span[1] for span in spans)
        serialized = ",".join(span[2] for span in spans)
        expected.append(
            (
                doc["doc_id"],
                counts[0],
                counts[1],
                counts[2],
                sha256(serialized.encode()).hexdigest(),
            )
        )
    assert_rows(queries.secret_findings(spark, data_dir).drop("spans"), expected)


def test_assignment_span_starts_at_variable_name(spark, tmp_path):
    # The keys are fake. In the second text, the variable name starts inside an access key.
    texts = [
        "😀 token = '" + "a" * 16 + "'",
        "AKIA" + "Q" * 9 + "TOKEN:" + "z" * 12,
        None,
    ]
    write_parquet(
        tmp_path / "documents.parquet", enumerate(texts), "doc_id bigint, text string"
    )
    findings = [
        (1, 0, 1, "assign:2:27,hex:11:27"),
        (1, 1, 0, "access:0:18,assign:13:31"),
    ]
    expected = [
        (doc_id, *counts, sha256(spans.encode()).hexdigest(), spans)
        for doc_id, (*counts, spans) in enumerate([*findings, (0, 0, 0, "")])
    ]
    assert_rows(queries.secret_findings(spark, str(tmp_path)), expected)


def test_quality_predictions_agree_with_held_out_labels(spark, data_dir):
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    scored_df = queries.quality_scores(spark, data_dir).join(labels_df, "doc_id")
    confusion_matrix = Counter(scored_df.select("quality", "kept").collect())
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.25 * confusion_matrix[0, False]


def test_empty_tables_return_no_rows(spark, tmp_path):
    def collect_rows(query):
        return query(spark.newSession(), str(tmp_path)).collect()

    for table, schema in TABLES.items():
        write_parquet(tmp_path / f"{table}.parquet", [], schema)
    with ThreadPoolExecutor(max_workers=4) as pool:
        results = dict(zip(QUERIES, pool.map(collect_rows, QUERIES.values())))
    assert results == dict.fromkeys(QUERIES, [])


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    clean_rows = [
        (n, generate_text(n, 120), ["web", "books", None][n % 3]) for n in range(90)
    ]
    # Synthetic low-quality text, near and exact duplicates, and a benchmark passage.
    bad_rows = [
        (100 + n, generate_text(100 + n, 80).upper().replace(" ", "$$ "), "web")
        for n in range(10)
    ]
    bad_rows += [
        (200, clean_rows[1][1], "web"),
        (201, apply_random_edits(clean_rows[2][1], 0, 1), "web"),
    ]
    bad_rows += [(300, f"{generate_text(300, 100)} {generate_text(301, 30)}", "web")]
    write_parquet(
        tmp_path / "benchmark.parquet",
        [(1, generate_text(301, 30))],
        TABLES["benchmark"],
    )
    docs_df = documents(spark, clean_rows + bad_rows + EDGE_CASE_DOCS[:-2])

    id_counts = [Counter(row.doc_id for row in docs_df.collect())]
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)), name)
        id_counts.append(Counter(row.doc_id for row in docs_df.collect()))
    raw, filtered, deduplicated, decontaminated, mixed, sharded = id_counts
    assert set(raw - filtered) == {*range(100, 110), 901, 902, 903}
    assert filtered - deduplicated == Counter([200, 201, None, 905, 906])
    assert deduplicated - decontaminated == Counter([300])
    n_sampled = [sum(mixed[n] for n in range(offset, 90, 3)) for offset in (1, 0, 2)]
    assert n_sampled == pytest.approx([90 * 5 / 8, 90 * 2 / 8, 90 / 8], abs=1)
    assert sharded == mixed


def test_cli_writes_training_set_texts(spark, tmp_path):
    rows = [(n, generate_text(n % 40, 60), "web") for n in range(50)]
    write_parquet(tmp_path / "documents.parquet", rows, DOCS_SCHEMA)
    write_parquet(tmp_path / "benchmark.parquet", [], TABLES["benchmark"])
    corpus_pipeline.main([str(tmp_path), str(tmp_path / "out")])
    written = read_parquet_in_order(tmp_path / "out")
    assert sorted(row[1:3] for row in written) == [row[:2] for row in rows[:40]]
    assert len(list((tmp_path / "out").glob("shard=*"))) == 16
