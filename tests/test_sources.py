import gzip
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tallymill.operators.aggregates import sum_by
from tallymill.session import settings
from tallymill.sources import datasets, files, replay, sinks, workspace
from tallymill.sources.merged_table import FOLDERS_PER_TIER, BatchId, MergedTable
from tests.support import (
    assert_rows,
    make_dataframe,
    collect_sorted_rows,
    write_parquet,
    write_text,
)

COUNTS_SCHEMA = "key string, n bigint"


def test_read_delimited_ignores_quoting_and_nulls_invalid_fields(spark, tmp_path):
    path = write_text(tmp_path / "in.txt", ['"a|1|x|extra', "|one", "", "b"])
    schema = {"name": "string", "n": "int", "note": "string"}
    expected = [
        ('"a', 1, "x"),
        (None, None, None),
        (None, None, None),
        ("b", None, None),
    ]
    assert_rows(datasets.read_delimited(spark, path, schema, "|"), expected)


def test_read_records_splits_on_first_tab(spark, tmp_path):
    path = write_text(tmp_path / "in.txt", ["k\tv\tw", "alone", "\tv"])
    assert_rows(
        datasets.read_records(spark, path), [("k", "v\tw"), ("alone", ""), ("", "v")]
    )


def test_read_edges_handles_indentation_and_missing_or_extra_fields(spark, tmp_path):
    path = write_text(tmp_path / "in.txt", ["  1\t2", "", "3", "4 5 6"])
    assert_rows(datasets.read_edges(spark, path), [("1", "2"), ("4", "5")])


def test_read_combines_directories_and_compressed_files(spark, tmp_path):
    write_text(tmp_path / "folder" / "a.txt", ["a"])
    (tmp_path / "b.gz").write_bytes(gzip.compress(b"b\r\nc"))
    lines_df = datasets.CORPUS_LINES.read(
        spark, [str(tmp_path / "folder"), str(tmp_path / "b.gz")]
    )
    assert_rows(lines_df, [("a",), ("b",), ("c",)])


def test_read_rejects_mixed_or_unsupported_formats(spark, tmp_path):
    text_path = write_text(tmp_path / "in.txt", ["a"])
    with pytest.raises(ValueError, match="tables and text together"):
        datasets.CORPUS_LINES.read(spark, [text_path, "other.parquet"])
    with pytest.raises(ValueError, match="must end in .parquet"):
        datasets.FILE_BLOCKS.read(spark, text_path)


def test_writers_never_overwrite(spark, tmp_path):
    existing_path = write_text(tmp_path / "out" / "kept.txt", ["kept"])
    for write in (sinks.write_lines, sinks.write_table):
        with pytest.raises(AnalysisException):
            write(spark.range(1), str(tmp_path / "out"))
    assert Path(existing_path).read_text() == "kept\n"


def test_duplicate_output_paths_are_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="different folders"):
        files.validate_output_paths(spark, f"{tmp_path}/out", f"{tmp_path}/out/")


def test_materialize_uses_configured_checkpoint_dir(spark, tmp_path):
    conf_overrides = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with settings(spark, conf_overrides), settings(
        spark, {"spark.checkpoint.dir": str(tmp_path)}
    ):
        materialized_df = workspace.materialize(spark.range(3), "numbers")
    assert all(str(tmp_path) in path for path in materialized_df.inputFiles())


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.ensure_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = workspace.materialize(spark.range(3), "outside")
    with workspace.scratch_scope(spark):
        scoped_file = workspace.materialize(outer_df, "inside").inputFiles()[0]
        assert files.find_last_matching_path(spark, scoped_file)
    assert files.find_last_matching_path(spark, scoped_file) is None
    assert outer_df.count() == 3


def test_iteration_state_retains_only_latest_checkpoint(spark):
    state = workspace.IterationState("numbers")
    first_df, _ = state.save(spark.range(3), F.count("*"))
    first_file = first_df.inputFiles()[0]
    second_df, total = state.save(
        first_df.select((first_df.id + 1).alias("id")), F.sum("id")
    )
    assert (total, collect_sorted_rows(second_df)) == (6, [(1,), (2,), (3,)])
    assert files.find_last_matching_path(spark, first_file) is None


@pytest.fixture
def totals(spark, tmp_path):
    return MergedTable(
        spark, str(tmp_path / "table"), COUNTS_SCHEMA, lambda df: sum_by(df, "key")
    )


def test_merged_table_starts_empty_and_merges_idempotently(spark, totals):
    assert collect_sorted_rows(totals.read()) == []
    for name in ("monday", "tuesday", "monday"):
        totals.merge(
            make_dataframe(spark, [("all", 1), (name, 1)], COUNTS_SCHEMA), BatchId(name)
        )
    assert_rows(totals.read(), [("all", 2), ("monday", 1), ("tuesday", 1)])


def test_merged_table_compacts_full_tiers_and_preserves_snapshots(spark, totals):
    n_batches = FOLDERS_PER_TIER + 2
    snapshots = []
    for batch_index in range(n_batches):
        totals.merge(
            make_dataframe(spark, [("all", 1)], COUNTS_SCHEMA),
            BatchId("stream", batch_index),
        )
        snapshots.append(totals.read())
    assert len(totals.folders()) == 3
    assert_rows(totals.read(), [("all", n_batches)])
    assert_rows(snapshots[2], [("all", 3)])


def test_merged_table_expires_only_versions_from_current_run(
    spark, totals, monkeypatch
):
    monkeypatch.setattr("tallymill.sources.merged_table.KEPT_VERSIONS", 2)
    batch_df = make_dataframe(spark, [("all", 1)], COUNTS_SCHEMA)
    MergedTable(spark, totals.path, COUNTS_SCHEMA, totals.fold).rewrite(
        batch_df, BatchId("an earlier run")
    )
    for batch_index in range(5):
        totals.rewrite(batch_df, BatchId("stream", batch_index))
    assert_rows(totals.read(), [("all", 6)])
    assert len(list(Path(totals.path).glob("data-*"))) == 1 + 2
    versions = Path(totals.path).glob("_versions/*.json")
    assert sorted(int(file.stem) for file in versions) == [1, 5, 6]


@pytest.mark.parametrize("update", [MergedTable.merge, MergedTable.rewrite])
def test_interrupted_update_is_atomic_and_retryable(spark, totals, monkeypatch, update):
    def fail_write(*args):
        raise InterruptedError

    batch_df = make_dataframe(spark, [("all", 1)], COUNTS_SCHEMA)
    update(totals, batch_df, BatchId("first"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("tallymill.sources.merged_table.write_json", fail_write)
        update(totals, batch_df, BatchId("second"))
    assert_rows(totals.read(), [("all", 1)])
    update(totals, batch_df, BatchId("second"))
    assert_rows(totals.read(), [("all", 2)])


def test_split_into_batches_preserves_rows_and_colocates_books(spark, tmp_path):
    corpus = datasets.CORPUS_LINES
    rows = [(book, line, "text") for book in range(20) for line in range(3)]
    write_parquet(corpus.path(tmp_path), rows, corpus.schema)
    paths = replay.split_into_batches(spark, corpus, str(tmp_path), together="book_id")
    assert len(paths) == replay.N_REPLAY_BATCHES
    assert_rows(corpus.read(spark, paths), rows)
    assert (
        sum(
            len({row[0] for row in collect_sorted_rows(corpus.read(spark, path))})
            for path in paths
        )
        == 20
    )


def test_multi_file_table_is_streamed_in_place(spark, tmp_path):
    records = datasets.RECORD_LINES
    for part_index in range(7):
        write_parquet(
            f"{records.path(tmp_path)}/part-{part_index}.parquet", ["a"], records.schema
        )
    assert replay.prepare_stream_source(spark, records, str(tmp_path)) == (
        records.path(tmp_path),
        2,
    )
