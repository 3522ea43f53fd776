"""Streams give the same result after a stop, a replayed batch and late rows."""

import os
import random
import time
from collections import Counter
from functools import partial
from itertools import combinations, count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallymill.session import settings
from tallymill.sources import datasets
from tallymill.sources.merged_table import MergedTable
from tallymill.streaming import firewall, jobs, sql, text
from tallymill.streaming.runtime import STATE_SETTINGS
from tests.awkward_tables import write_tables
from tests.support import (
    assert_matches_sql,
    assert_rows,
    read_text,
    collect_sorted_rows,
    write_parquet,
    write_text,
)


@pytest.fixture(scope="module")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), seed=1)


def remove_last_commit(state_dir):
    """Leave the state as a crash would just before Spark notes that the last batch is done."""
    for commits in Path(state_dir).rglob("commits"):
        last = max(int(path.name) for path in commits.glob("[0-9]*"))
        for path in (commits / str(last), commits / f".{last}.crc"):
            path.unlink(missing_ok=True)


def write_input_batch(awkward_dir, dataset, folder, half):
    """Put every second row of a table into a folder that is being streamed."""
    table = pq.read_table(dataset.path(awkward_dir))
    feed = Path(dataset.path(folder))
    feed.mkdir(exist_ok=True)
    pq.write_table(
        table.take(list(range(half, table.num_rows, 2))), feed / f"{half}.parquet"
    )
    return str(feed)


@pytest.mark.parametrize(
    "job, inputs",
    [
        (jobs.stream_word_counts, [datasets.CORPUS_LINES]),
        (jobs.stream_firewall_log, [datasets.CONN_TRACE, datasets.FIREWALL_DECISIONS]),
        (jobs.stream_blocked_sources, [datasets.FIREWALL_DECISIONS]),
        (jobs.stream_trace_ingest, [datasets.PACKET_TRACE]),
        (jobs.stream_fanout_alerts, [datasets.PACKET_TRACE]),
        (jobs.stream_traffic_windows, [datasets.PACKET_TRACE]),
        (jobs.stream_host_sessions, [datasets.PACKET_TRACE]),
        (jobs.stream_triangle_counts, [datasets.CITATION_LINES]),
        (jobs.stream_file_checksums, [datasets.FILE_BLOCKS]),
    ],
)
def test_a_stream_resumes_after_a_crash(spark, tmp_path, awkward_dir, job, inputs):
    state_dir = f"{tmp_path}/state"
    stored = (
        [datasets.CONN_TRACE.path(awkward_dir)]
        if job is jobs.stream_blocked_sources
        else []
    )

    def run_with(half):
        feeds = [
            write_input_batch(awkward_dir, dataset, tmp_path, half)
            for dataset in inputs
        ]
        return job(spark, *stored, *feeds, state_dir, files_per_batch=1)

    run_with(half=0)
    remove_last_commit(state_dir)
    assert_matches_sql(
        run_with(half=1), awkward_dir, getattr(sql, job.__name__.upper())
    )


def test_a_word_from_outside_the_ranking_can_overtake_its_leaders(spark, tmp_path):
    feed = f"{tmp_path}/feed"
    state_dir = f"{tmp_path}/state"
    write_text(f"{feed}/1.txt", ["a A a b b b", "my_var my_var"])
    jobs.stream_top_words(spark, feed, state_dir, f"{tmp_path}/first", k=2)
    assert read_text(tmp_path / "first") == ["(a,3)", "(b,3)"]
    remove_last_commit(state_dir)
    write_text(f"{feed}/2.txt", ["My_var my_var b b"])
    jobs.stream_top_words(spark, feed, state_dir, f"{tmp_path}/second", k=2)
    assert read_text(tmp_path / "second") == ["(b,5)", "(my_var,4)"]
    with pytest.raises(ValueError, match="cannot go on"):
        jobs.stream_top_words(spark, feed, state_dir, f"{tmp_path}/third", k=3)


def test_streamed_bigrams_pair_across_punctuation(spark, tmp_path):
    write_text(tmp_path / "feed" / "1.txt", ["say (hello world)"])
    write_text(tmp_path / "feed" / "2.txt", ["Say hello"])
    folders = (f"{tmp_path}/{name}" for name in ("feed", "state", "out"))
    jobs.stream_top_bigrams(spark, *folders, files_per_batch=1)
    assert read_text(tmp_path / "out") == ["(say hello,2)", "(hello world,1)"]


def test_a_batch_stores_only_the_totals_that_it_changed(spark, tmp_path):
    for number, line in enumerate(["a b a once", "b a c"]):
        write_text(tmp_path / "feed" / f"{number}.txt", [line])
        jobs.stream_word_counts(spark, f"{tmp_path}/feed", f"{tmp_path}/state")
    totals = text.WordTotals(spark, f"{tmp_path}/state").read()
    assert_rows(totals, [("a", 3), ("b", 2), ("c", 1), ("once", 1)])
    log = spark.read.parquet(*totals.inputFiles())
    assert_rows(log.filter("batch = 1").drop("batch"), [("a", 3), ("b", 2), ("c", 1)])


def test_a_file_with_an_old_date_is_not_skipped(spark, tmp_path):
    folders = f"{tmp_path}/feed", f"{tmp_path}/state"
    write_text(tmp_path / "feed" / "new.txt", ["a"])
    jobs.stream_word_counts(spark, *folders)
    a_year_ago = time.time() - 365 * 86_400
    os.utime(
        write_text(tmp_path / "feed" / "restored.txt", ["a"]), (a_year_ago, a_year_ago)
    )
    assert_rows(jobs.stream_word_counts(spark, *folders), [("a", 2)])


def test_heavy_bigrams_meet_their_bounds_with_bounded_state(spark, tmp_path):
    rng, one_in = random.Random(0), 20
    popularity = [1 / rank for rank in range(1, 2001)]
    files = [
        [f"x w{n}" for n in rng.choices(range(2000), popularity, k=3000)]
        for _ in range(3)
    ]
    files[0] += ["only early"] * 600
    files[2] += ["only late"] * 600
    folders = f"{tmp_path}/feed", f"{tmp_path}/state"
    for number, lines in enumerate(files):
        write_text(tmp_path / "feed" / f"{number}.txt", lines)
        heavy = jobs.stream_heavy_bigrams(spark, *folders, one_in=one_in)
        remove_last_commit(tmp_path / "state")
        n_stored = spark.read.parquet(*heavy.inputFiles()).count()
        assert n_stored <= 1 + text.COUNTERS_PER_HEAVY_TERM * one_in

    true_counts = Counter(line for lines in files for line in lines)
    half_share = true_counts.total() / one_in / 2
    estimates = dict(collect_sorted_rows(heavy))
    assert {bigram for bigram, n in true_counts.items() if n >= 2 * half_share} <= set(
        estimates
    )
    for bigram, estimate in estimates.items():
        assert true_counts[bigram] >= half_share >= abs(estimate - true_counts[bigram])


def packet_line(minute, dst="server"):
    """A packet made up for the tests."""
    return f"00:{minute:02}:00.000000 IP client.1 > {dst}.80: tcp 0"


def test_a_late_packet_joins_two_sessions(spark, tmp_path):
    folders = f"{tmp_path}/feed", f"{tmp_path}/state"
    write_text(tmp_path / "feed" / "1.txt", [packet_line(0), packet_line(10)])
    assert jobs.stream_host_sessions(spark, *folders).count() == 2
    write_text(tmp_path / "feed" / "2.txt", [packet_line(5)])
    joined = ("client", "00:00:00.000000", "00:10:00.000000", 3)
    assert_rows(jobs.stream_host_sessions(spark, *folders), [joined])


def test_late_packets_move_an_alert_earlier_without_adding_destinations(
    spark, tmp_path
):
    folders = f"{tmp_path}/feed", f"{tmp_path}/state"
    write_text(tmp_path / "feed" / "1.txt", map(packet_line, (10, 20, 30), "abc"))
    alerts = jobs.stream_fanout_alerts(spark, *folders, threshold=2)
    assert_rows(alerts, [("client", 3, "00:20:00.000000")])
    write_text(tmp_path / "feed" / "2.txt", map(packet_line, (1, 15), "ac"))
    alerts = jobs.stream_fanout_alerts(spark, *folders, threshold=2)
    assert_rows(alerts, [("client", 3, "00:15:00.000000")])


def test_a_crash_between_storing_counts_and_edges_counts_no_triangle_twice(
    spark, tmp_path, monkeypatch
):
    folders = f"{tmp_path}/feed", f"{tmp_path}/state"
    write_text(tmp_path / "feed" / "1.txt", ["a b", "b c", "c a"])
    merge, calls = MergedTable.merge, count(1)

    def merge_only_once(table, changes, delivery):
        if next(calls) > 1:
            raise InterruptedError
        merge(table, changes, delivery)

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="InterruptedError"
    ):
        patch.setattr(MergedTable, "merge", merge_only_once)
        jobs.stream_triangle_counts(spark, *folders)
    write_text(tmp_path / "feed" / "2.txt", ["b a", "d a", "d b"])
    assert_rows(jobs.stream_triangle_counts(spark, *folders), zip("abcd", (2, 2, 1, 1)))


def test_an_id_that_turns_hot_after_an_empty_start_is_spread_and_logged_once(
    spark, tmp_path
):
    folders = [f"{tmp_path}/{name}" for name in ("trace", "decisions", "state")]
    for folder in folders:
        Path(folder).mkdir()
    assert jobs.stream_firewall_log(spark, *folders).count() == 0
    ids = [n if n % 3 else 0 for n in range(600)]
    write_text(
        f"{folders[0]}/1.txt", [f"t{n} {ids[n]} a.1 > b.2: tcp" for n in range(600)]
    )
    write_text(f"{folders[1]}/1.txt", ["0 Blocked", "0 Blocked", "1 Blocked"])
    log = jobs.stream_firewall_log(spark, *folders).select("time_text")
    assert_rows(log, [(f"t{n}",) for n in [1, *range(0, 600, 3), *range(0, 600, 3)]])

    state = spark.read.format("statestore").option("joinSide", "left")
    with settings(spark, STATE_SETTINGS):
        waiting = state.load(f"{folders[2]}/checkpoint/log").filter("key.field0 = '0'")
        per_partition = [
            n for _, n in waiting.groupBy("partition_id").count().collect()
        ]
    assert sum(per_partition) == 200 and max(per_partition) <= 100


def run_firewall_batch(spark, folder, connections, blocked_ids):
    """Deliver made-up connections as `(time, id)` and decisions to block; the log in that form."""
    trace = [
        (time_text, id_, "a.1", ">", "b.2:", "tcp", "0")
        for time_text, id_ in connections
    ]
    decisions = [(number, id_, "Blocked") for number, id_ in enumerate(blocked_ids)]
    feeds = []
    for dataset, rows in (datasets.CONN_TRACE, trace), (
        datasets.FIREWALL_DECISIONS,
        decisions,
    ):
        feeds.append(feed := dataset.path(folder))
        write_parquet(
            f"{feed}/{len(list(Path(feed).glob('*')))}.parquet", rows, dataset.schema
        )
    return jobs.stream_firewall_log(spark, *feeds, f"{folder}/state").select(
        "time_text", "conn_id"
    )


def read_join_state(spark, folder, side):
    """The rows that one side of the log's join keeps for later partners."""
    state = spark.read.format("statestore").option("joinSide", side)
    with settings(spark, STATE_SETTINGS):
        return state.load(f"{folder}/state/checkpoint/log").select("value.*").collect()


def test_a_decision_is_copied_only_once_its_id_turns_hot(spark, tmp_path):
    early = [
        ("early", "7"),
        (None, "007"),
        (None, "007"),
        ("no id", None),
        ("waits", ""),
    ]
    pairs = [("early", "7"), (None, "007")] * 2
    assert_rows(
        run_firewall_batch(spark, tmp_path, early, ["7", "7", "007", None]), pairs
    )
    copies = Counter(row.conn_id for row in read_join_state(spark, tmp_path, "right"))
    assert copies == {"7": 2, "007": 1}

    flood = [(f"t{n}", "7") for n in range(200)]
    assert_rows(
        run_firewall_batch(spark, tmp_path, flood + [("no id", None)] * 200, []),
        pairs + flood * 2,
    )
    remove_last_commit(tmp_path / "state")
    pairs += [("early", "7"), ("waits", "")]
    assert_rows(run_firewall_batch(spark, tmp_path, [], ["7", ""]), pairs + flood * 3)
    copies = Counter(row.conn_id for row in read_join_state(spark, tmp_path, "right"))
    assert copies == {"7": 3 * firewall.FirewallLog.n_salts, "007": 1, "": 1}


def test_spread_connections_are_paired_also_if_their_batch_has_no_decision_on_them(
    spark, tmp_path
):
    folders = [f"{tmp_path}/{name}" for name in ("trace", "decisions", "state")]
    for id_ in "78":
        write_text(
            f"{folders[0]}/{id_}.txt", [f"t{n} 7 a.1 > b.2: tcp" for n in range(200)]
        )
        write_text(f"{folders[1]}/{id_}.txt", [f"{id_} Blocked"])
    log = jobs.stream_firewall_log(spark, *folders, files_per_batch=1).select(
        "time_text"
    )
    assert_rows(log, [(f"t{n}",) for n in range(200)] * 2)


def test_a_replayed_batch_keeps_its_salts_when_an_id_has_turned_hot_since(
    spark, tmp_path
):
    early = [(f"early{n}", "7") for n in range(20)]
    flood = [(f"t{n}", "7") for n in range(200)]
    run_firewall_batch(spark, tmp_path, early, ["7"])
    remove_last_commit(tmp_path / "state")
    for published in tmp_path.glob("state/log/_spark_metadata/*"):
        published.unlink()
    assert_rows(run_firewall_batch(spark, tmp_path, flood, ["7"]), (early + flood) * 2)
    salts = {
        row.time_text: row.salt for row in read_join_state(spark, tmp_path, "left")
    }
    assert {salts[time_text] for time_text, _ in early} == {0}
    assert len(set(salts.values())) == firewall.FirewallLog.n_salts


def test_an_id_that_turns_hot_again_is_still_logged_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(firewall, "MAX_SPREAD_IDS", 1)
    first, other, again = ([(f"t{n}", id_) for n in range(100)] for id_ in "121")
    run_firewall_batch(spark, tmp_path, first, ["1"])
    run_firewall_batch(spark, tmp_path, other, ["1"])
    assert_rows(
        run_firewall_batch(spark, tmp_path, again, ["2"]), (first + again) * 2 + other
    )


def test_a_log_that_began_with_every_id_spread_goes_on_that_way(
    spark, tmp_path, monkeypatch
):
    early, late = ([(f"t{n}", id_) for n in range(20)] for id_ in "12")
    with monkeypatch.context() as patch:
        patch.setattr(firewall.FirewallLog, "_spreads_every_id", lambda log: True)
        run_firewall_batch(spark, tmp_path, early, ["2"])
    assert_rows(run_firewall_batch(spark, tmp_path, late, ["1"]), early + late)


def count_scanned_rows(table):
    """How many rows the files hold that are read to compute a table."""
    with settings(table.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        rows = table.select(F.lit(1))
        rows.collect()
    leaves = rows._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaves.apply(n)
        for n in range(leaves.size())
        if "Scan" in leaves.apply(n).nodeName()
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


@pytest.mark.parametrize(
    "job, line, last_line, expected",
    [
        (
            jobs.stream_triangle_counts,
            "hub v{}",
            "v1 v2",
            [("hub", 1), ("v1", 1), ("v2", 1)],
        ),
        (
            partial(jobs.stream_blocked_sources, k=1),
            "{} Blocked",
            "7 Blocked",
            [(1, "h7", 2)],
        ),
        (
            partial(jobs.stream_fanout_alerts, threshold=2),
            packet_line(0).replace("client", "h{}"),
            packet_line(1, "other").replace("client", "h7"),
            [("h7", 2, "00:01:00.000000")],
        ),
    ],
)
def test_a_tiny_batch_reads_little_of_a_large_state(
    spark, tmp_path, monkeypatch, job, line, last_line, expected
):
    monkeypatch.setattr("tallymill.sources.merged_table.ROWS_PER_BUCKET", 200)
    trace = write_text(
        tmp_path / "trace", [f"t {n} h{n}.1 > b.2: tcp" for n in range(2000)]
    )
    paths = [trace] * ("Blocked" in line) + [f"{tmp_path}/feed", f"{tmp_path}/state"]
    write_text(tmp_path / "feed" / "1.txt", map(line.format, range(2000)))
    job(spark, *paths)

    read_keys, n_read = MergedTable.read_keys, []

    def counting_read_keys(table, wanted):
        n_read.append(count_scanned_rows(rows := read_keys(table, wanted)))
        return rows

    monkeypatch.setattr(MergedTable, "read_keys", counting_read_keys)
    write_text(tmp_path / "feed" / "2.txt", [last_line])
    assert_rows(job(spark, *paths), expected)
    assert 0 < max(n_read) < 350


def test_a_wedge_of_two_new_edges_is_looked_up_once(spark, tmp_path, shuffles):
    write_text(
        tmp_path / "feed" / "1.txt", [f"{a} {b}" for a, b in combinations(range(30), 2)]
    )
    counts = jobs.stream_triangle_counts(spark, f"{tmp_path}/feed", f"{tmp_path}/state")
    assert_rows(counts, [(str(n), 29 * 28 // 2) for n in range(30)])
    assert (
        max(size for sizes in shuffles.written for size in sizes) == 30 * 29 * 28 // 6
    )


def test_one_new_edge_reads_few_buckets_of_degrees_arcs_and_edges(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tallymill.sources.merged_table.ROWS_PER_BUCKET", 200)
    folders = f"{tmp_path}/feed", f"{tmp_path}/state"
    write_text(tmp_path / "feed" / "1.txt", [f"hub v{n}" for n in range(2000)])
    jobs.stream_triangle_counts(spark, *folders)

    read_buckets = MergedTable.read_buckets
    n_read = []

    def counting_read_buckets(table, wanted):
        n_read.append(count_scanned_rows(rows := read_buckets(table, wanted)))
        return rows

    monkeypatch.setattr(MergedTable, "read_buckets", counting_read_buckets)
    write_text(tmp_path / "feed" / "2.txt", ["v1 v2"])
    assert_rows(
        jobs.stream_triangle_counts(spark, *folders), [("hub", 1), ("v1", 1), ("v2", 1)]
    )
    assert len(n_read) == 3 and 0 < max(n_read) < 350
