"""End-to-end tests for the CLI jobs, from input tables on disk to their outputs."""

import pytest

from tallymill.cli import run_jobs
from tallymill.llm import jobs
from tests.llm.corpora import DOCS_SCHEMA, numbered, generate_text
from tests.support import read_parquet_in_order, write_parquet, write_text

# The password is a dummy test value.
TEXTS = [
    generate_text(0, 40),
    generate_text(0, 40),
    f"{generate_text(1, 30)} password=not-a-real-one",
]


@pytest.fixture
def docs(tmp_path):
    return write_parquet(tmp_path / "docs.parquet", numbered(TEXTS), DOCS_SCHEMA)


@pytest.fixture
def output_of(spark, tmp_path):
    def run(*args, options=()):
        output_dir = tmp_path / args[0]
        assert (
            run_jobs(jobs, [*map(str, args), str(output_dir), *map(str, options)]) == 0
        )
        return sorted(read_parquet_in_order(output_dir))

    return run


def test_redacts_secrets_and_removes_repeated_text(output_of, docs):
    assert (
        output_of("redact_secrets", docs)[2][-1]
        == f"{generate_text(1, 30)} password=[SECRET]"
    )
    assert [row[-1] for row in output_of("remove_repeats", docs)] == [
        TEXTS[0],
        "",
        TEXTS[2],
    ]


@pytest.mark.parametrize("stored", [True, False])
def test_removes_benchmark_text_with_saved_or_new_index(
    output_of, docs, tmp_path, stored
):
    items = write_parquet(
        tmp_path / "items.parquet",
        [(1, generate_text(1, 30))],
        "item_id int, text string",
    )
    options = []
    if stored:
        output_of("index_corpus", docs)
        options = ["--index-dir", tmp_path / "index_corpus"]
    cleaned = output_of("decontaminate", docs, items, options=options)
    assert [row[-1] for row in cleaned] == [*TEXTS[:2], " password=not-a-real-one"]


def test_scores_documents_with_saved_models(output_of, docs, tmp_path):
    output_of("fit_quality", docs)
    scored = output_of("score_quality", tmp_path / "fit_quality", docs)
    assert [passes_filter for _, _, passes_filter in scored] == [True] * 3
    output_of("train_language_model", docs)
    original, duplicate, unique = output_of(
        "score_likelihood", tmp_path / "train_language_model", docs
    )
    assert original[-1] == pytest.approx(duplicate[-1]) and original[-1] < unique[-1]


def test_classifies_urls_with_explicit_and_mined_rules(output_of, tmp_path):
    rows = [
        (n, f"http://{name}.test/a/", name == "bets")
        for n, name in enumerate(["bets", "x", "y"] * 5)
    ]
    pages = write_parquet(
        tmp_path / "pages.parquet", rows, "page_id int, url string, blocked boolean"
    )
    output_of("mine_url_rules", pages)
    options = [
        "--host-rules",
        write_text(tmp_path / "rules.txt", ["block y.test/a", ""]),
    ]
    classified = output_of(
        "judge_urls", tmp_path / "mine_url_rules", pages, options=options
    )
    assert [row[3:5] for row in classified[:3]] == [
        (None, "block"),
        (None, "allow"),
        ("y.test/a", "block"),
    ]


def test_groups_duplicates_mixes_sources_and_writes_shards(output_of, docs, tmp_path):
    assert [row[1] for row in output_of("group_texts", docs)] == [0, 0, 2]
    segments = output_of("mix_sources", docs, options=["web=1", "--share", 2])
    assert sum(segment[-1] for segment in segments) == 2 * (40 + 40 + 31)
    assert sorted(row[1:3] for row in output_of("write_shards", docs)) == list(
        enumerate(TEXTS)
    )
    rows = [(n, [n, 1.0], 0) for n in (0, 8, 9)]
    schema = "vec_id int, embedding array<float>, label int"
    vectors = write_parquet(tmp_path / "vectors.parquet", rows, schema)
    assert [row[2] for row in output_of("group_embeddings", vectors)] == [0, 8, 8]
