"""One small, hand-computed edge case per query. All rows are synthetic."""

import math

import pytest
from tallymill.sources import datasets
from tallymill.streaming import jobs
from tests.support import read_parquet_in_order, write_parquet


def format_time(minute, second=0, microsecond=0):
    return f"{minute // 60:02}:{minute % 60:02}:{second:02}.{microsecond:06}"


def make_packet(
    time=format_time(0), src="a.1", dst="b.2:", size="0", protocol="tcp", ip="IP"
):
    return time, ip, src, ">", dst, protocol, size, None


def packets(*lines):
    return {
        "packet_trace": [
            (1, line_number, *line) for line_number, line in enumerate(lines)
        ]
    }


def make_connection_attempt(
    conn_id, time=format_time(0), src="a.1", dst="b.2:", protocol="tcp"
):
    return time, conn_id, src, ">", dst, protocol, "0"


def firewall(*attempts):
    """Return the connection attempts with a fixed set of firewall decisions.

    Connection ID `a` is allowed, `b` is blocked twice, `c` is both allowed and blocked,
    and `o` has an unrecognized verdict.
    """
    verdicts = ["Blocked", "Blocked", "Allowed", "Allowed", "Blocked", "blocked"]
    return {
        "conn_trace": attempts,
        "firewall_decisions": list(zip(range(6), "bbacco", verdicts)),
    }


def books(*texts):
    """Build corpus rows with one book per text and non-consecutive line numbers."""
    corpus = [(book_id, text.split("\n")) for book_id, text in enumerate(texts)]
    return {
        "corpus_lines": [
            (book_id, 10 * n, line)
            for book_id, lines in corpus
            for n, line in enumerate(lines)
        ]
    }


def repos(*records):
    return {
        "repo_lines": [
            f"{name},{language}{',' * 11}{stars}" for name, language, stars in records
        ]
    }


def citations(text):
    return {"citation_lines": text.split(",")}


CAPTURE = [
    (1, 1, *make_packet(format_time(60))),
    (1, 1, *make_packet(format_time(60))),
    (1, 2, *make_packet("24:00:00.000000", ip=None)),
    (1, 5, *make_packet(format_time(59, 59, 999_999))),
    (1, 6, *make_packet(format_time(60), ip="ARP,")),
    (1, 7, *make_packet(format_time(59), ip="ARP,", dst=None)),
]


def test_ingest_deduplicates_partitions_by_hour_and_quarantines_invalid_rows(
    spark, tmp_path
):
    write_parquet(
        tmp_path / "trace.parquet" / "1.parquet", CAPTURE, datasets.PACKET_TRACE.schema
    )
    jobs.stream_trace_ingest(spark, f"{tmp_path}/trace.parquet", f"{tmp_path}/state")
    line_numbers_by_dir = {
        "packets/hour_of_day=0": [5],
        "packets/hour_of_day=1": [1],
        "quarantine": [2, 6, 7],
    }
    for output_dir, expected in line_numbers_by_dir.items():
        stored_rows = read_parquet_in_order(tmp_path / "state" / output_dir)
        assert sorted(row[1] for row in stored_rows) == expected
