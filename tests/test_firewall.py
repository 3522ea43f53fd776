import json
import random
from collections import defaultdict
from statistics import mean

import pytest

from tallymill.plans.firewall import jobs
from tallymill.sources.datasets import CONN_TRACE, FIREWALL_DECISIONS
from tests.support import (
    assert_rows,
    read_text,
    collect_sorted_rows,
    write_parquet,
    write_text,
)

# All addresses and log lines in this file are synthetic test data.
TRACE = [
    "10:00:01 10 10.0.0.1.5000 > 10.0.0.9.80: tcp 0",
    "10:00:02 9 10.0.0.1.53 > 10.0.0.8.53: UDP, length 40",
    "10:00:03 11 10.0.0.2 > 10.0.0.9: ICMP echo request",
    "10:00:04 12 10.0.0.3.5000 > 10.0.0.9.80: tcp 0",
    "10:00:05 13 10.0.0.4.5000 > 10.0.0.9.80: tcp 0",
    " 14 10.0.0.5.5000",
]
DECISIONS = [
    "9 Blocked",
    "10 Blocked",
    "11 Blocked",
    "12 Allowed",
    "013 Blocked",
    "14 Blocked",
    "",
]


@pytest.fixture
def inputs(tmp_path):
    return write_text(tmp_path / "trace", TRACE), write_text(
        tmp_path / "decisions", DECISIONS
    )


def test_log_and_ranking_with_protocol_aware_hosts(spark, tmp_path, inputs):
    jobs.blocked_sources(spark, *inputs, f"{tmp_path}/log", f"{tmp_path}/ranking")
    assert sorted(read_text(tmp_path / "log")) == [
        "\t14\t\t\tBlocked",
        "10:00:01\t10\t10.0.0.1\t10.0.0.9\tBlocked",
        "10:00:02\t9\t10.0.0.1\t10.0.0.8\tBlocked",
        "10:00:03\t11\t10.0.0.2\t10.0.0.9\tBlocked",
    ]
    assert read_text(tmp_path / "ranking") == ["2\t10.0.0.1", "1\t10.0.0.2", "0\t"]


def test_log_and_ranking_with_suffix_stripped_hosts(spark, tmp_path, inputs):
    jobs.blocked_sources_by_suffix(
        spark, *inputs, f"{tmp_path}/log", f"{tmp_path}/ranking"
    )
    assert read_text(tmp_path / "log") == [
        "10:00:02 9 10.0.0.1 10.0.0.8 Blocked",
        "10:00:01 10 10.0.0.1 10.0.0.9 Blocked",
        "10:00:03 11 10.0.0 10.0.0 Blocked",
        " 14 10.0.0.5  Blocked",
    ]
    assert read_text(tmp_path / "ranking") == [
        "(2,10.0.0.1)",
        "(1,10.0.0)",
        "(1,10.0.0.5)",
    ]


@pytest.mark.usefixtures("many_part_files")
def test_part_files_concatenate_in_numeric_id_order(spark, tmp_path):
    ids = ["007", *map(str, range(8, 300)), str(2**40), str(2**70), "1e3", "x1"]
    shuffled = random.Random(0).sample(ids, len(ids))
    trace = write_text(
        tmp_path / "trace", [f"t {conn_id} a.1 > b.2: tcp" for conn_id in shuffled]
    )
    decisions = write_text(
        tmp_path / "decisions", [f"{conn_id} Blocked" for conn_id in ids]
    )
    jobs.firewall_log_by_id(spark, trace, decisions, f"{tmp_path}/log")
    assert len(list(tmp_path.glob("log/part-*"))) > 1
    assert [line.split()[1] for line in read_text(tmp_path / "log")] == ids


def test_duplicate_join_keys_on_both_sides_multiply_rows(spark, tmp_path):
    trace = write_text(tmp_path / "trace", TRACE[:1] * 2)
    decisions = write_text(tmp_path / "decisions", ["10 Blocked"] * 3 + ["10 Allowed"])
    jobs.firewall_log(spark, trace, decisions, f"{tmp_path}/log")
    assert len(read_text(tmp_path / "log")) == 6


def test_nothing_is_written_if_either_output_exists(spark, tmp_path, inputs):
    (tmp_path / "ranking").mkdir()
    with pytest.raises(FileExistsError):
        jobs.blocked_sources(spark, *inputs, f"{tmp_path}/log", f"{tmp_path}/ranking")
    assert not (tmp_path / "log").exists()


def test_trace_export_round_trip(spark, tmp_path, data_dir):
    jobs.export_trace_lines(spark, CONN_TRACE.path(data_dir), f"{tmp_path}/out")
    original = collect_sorted_rows(CONN_TRACE.load(spark, data_dir))
    assert_rows(CONN_TRACE.read(spark, f"{tmp_path}/out/space"), original)
    for line_format in ("tab", "tuple"):
        assert len(read_text(tmp_path / "out" / line_format)) == len(original)


def test_late_or_duplicate_batch_does_not_overwrite_newer_verdict(spark, tmp_path):
    rows = [
        (1, "7", "Blocked"),
        (2, "07", "Blocked"),
        (5, "7", "Allowed"),
        (6, "7", None),
    ]
    old = write_parquet(tmp_path / "old.parquet", rows[:2], FIREWALL_DECISIONS.schema)
    new = write_parquet(tmp_path / "new.parquet", rows[2:], FIREWALL_DECISIONS.schema)
    jobs.upsert_latest_verdicts(spark, [new], f"{tmp_path}/table")
    latest_df = jobs.upsert_latest_verdicts(
        spark, [old, f"file:{new}"], f"{tmp_path}/table"
    )
    assert_rows(latest_df, [("7", "Allowed", 5, 2), ("07", "Blocked", 2, 1)])


def test_classifier_matches_or_beats_port_baseline_on_test_fold(
    spark, tmp_path, data_dir
):
    trace = CONN_TRACE.path(data_dir)
    decisions = FIREWALL_DECISIONS.path(data_dir)
    rows = jobs.fit_block_classifier(
        spark, trace, decisions, f"{tmp_path}/model"
    ).collect()
    assert len(rows) == CONN_TRACE.read(spark, trace).count()
    assert all((row.fold == "undecided") == (row.blocked is None) for row in rows)

    def get_port(row):
        return row.dst.rpartition(".")[2] if "." in (row.dst or "") else None

    train, test = (
        [row for row in rows if row.fold == fold] for fold in ("train", "test")
    )
    labels_by_port = defaultdict(list)
    for row in train:
        labels_by_port[get_port(row)].append(row.blocked)
    rates = {port: mean(labels) for port, labels in labels_by_port.items()}
    base_rate = mean(row.blocked for row in train)
    baseline_mse = mean(
        (rates.get(get_port(row), base_rate) - row.blocked) ** 2 for row in test
    )
    model_mse = mean((row.p_blocked - row.blocked) ** 2 for row in test)
    assert {row.conn_id[-1] for row in test} == {"0", "5"}
    assert model_mse <= baseline_mse
    metrics = json.loads((tmp_path / "model" / "test_error.json").read_text())
    assert metrics["mean_squared_error"] == pytest.approx(model_mse)


def test_saved_classifier_scores_new_rows_without_test_fold_leakage(spark, tmp_path):
    lines = [f"t {n} a.1 > b.{'23' if n % 5 == 0 else '80'}: tcp" for n in range(200)]
    verdicts = [f"{n} {'Blocked' if n % 5 == 0 else 'Allowed'}" for n in range(200)]
    inputs = write_text(tmp_path / "trace", lines), write_text(
        tmp_path / "decisions", verdicts
    )
    jobs.fit_block_classifier(spark, *inputs, f"{tmp_path}/model")
    new_trace = write_text(tmp_path / "new", ["t 1 a.1 > b.23: tcp", "cut"])
    scored_df = jobs.score_connections(
        spark, f"{tmp_path}/model", new_trace, f"{tmp_path}/out"
    )
    probabilities = dict(
        collect_sorted_rows(scored_df.select("time_text", "p_blocked"))
    )
    assert probabilities["t"] < 0.2
    assert 0 < probabilities["cut"] < 1
