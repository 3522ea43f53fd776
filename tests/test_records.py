import random
from collections import Counter, defaultdict

import pytest

from tallymill.plans.records import jobs, ordering
from tallymill.plans.records.verification import VerificationError
from tests.support import (
    assert_rows,
    read_parquet_in_order,
    read_text,
    collect_sorted_rows,
    write_text,
)

pytestmark = pytest.mark.usefixtures("many_part_files")

VALUE = "v" * 40


def generate_record_lines(n_lines, seed=0):
    """Generate valid record lines, skewed so that a third share the same key."""
    rng = random.Random(seed)
    keys = ["".join(rng.choices("09ADEIJaz é\uffff😀", k=15)) for _ in range(n_lines)]
    return [f"{'E' * 15 if n % 3 == 0 else key}\t{VALUE}" for n, key in enumerate(keys)]


def test_sort_writes_records_to_fixed_buckets_unchanged(spark, tmp_path):
    lines_by_bucket = {
        0: [f"{'0' * 15}\t{VALUE}", f"A\t{VALUE}"],
        1: [f"{'A' * 15}\tshort"],
        3: [f"D \t{VALUE}"],
        4: [f"{'D' * 15}\ta;b\tc "],
        9: [f"{'I' * 15}\t{VALUE}", f"J\t{VALUE}", f"{'z' * 15}\t{VALUE}"],
    }
    lines = [line for lines in lines_by_bucket.values() for line in lines]
    path = write_text(tmp_path / "in", ["bad\tbad", *reversed(lines)])
    jobs.sort_records(spark, path, f"{tmp_path}/out")
    assert read_text(tmp_path / "out") == lines
    for bucket, expected in lines_by_bucket.items():
        assert read_text(tmp_path / "out" / f"bucket={bucket}") == expected


@pytest.mark.parametrize("job", [jobs.sort_records, jobs.sort_records_balanced])
def test_part_files_concatenate_in_key_order(spark, tmp_path, job):
    lines = generate_record_lines(3000)
    job(spark, write_text(tmp_path / "in", lines), f"{tmp_path}/out")
    assert read_text(tmp_path / "out") == sorted(lines)


@pytest.mark.parametrize("n_ranges", [1, 25])
def test_output_is_sorted_for_any_range_count(spark, tmp_path, n_ranges):
    lines = generate_record_lines(500)
    path = write_text(tmp_path / "in", lines)
    jobs.sort_records_balanced(spark, path, f"{tmp_path}/out", n_ranges=n_ranges)
    assert read_text(tmp_path / "out") == sorted(lines)


@pytest.mark.parametrize("n_lines", [3, 17, 40_000])
def test_balanced_sort_bounds_bucket_size(spark, tmp_path, n_lines):
    path = write_text(tmp_path / "in", generate_record_lines(n_lines))
    buckets = defaultdict(Counter)
    for bucket, key, _ in collect_sorted_rows(
        jobs.sort_records_balanced(spark, path, f"{tmp_path}/out")
    ):
        buckets[bucket][key] += 1
    assert set(buckets) <= set(range(10))
    assert sum(counts.total() for counts in buckets.values()) == n_lines
    assert all(
        counts.total() <= n_lines / 8 + max(counts.values())
        for counts in buckets.values()
    )
    ordered_keys = [
        key for bucket in sorted(buckets) for key in sorted(buckets[bucket])
    ]
    assert ordered_keys == sorted(set(ordered_keys))


@pytest.mark.parametrize(
    "parts, problem",
    [
        (["ab", "c"], None),
        (["ba", "c"], "out of order"),
        (["ac", "b"], "out of order"),
        (["a", "c"], "differs from the input"),
        (["ab", "d"], "differs from the input"),
    ],
)
def test_verification_detects_corrupt_output(spark, tmp_path, parts, problem):
    def make_lines(letters):
        return [f"{letter * 15}\t{VALUE}" for letter in letters]

    # Write synthetic output files, with one record per letter.
    for part_index, letters in enumerate(parts):
        write_text(
            tmp_path / "out" / "bucket=9" / f"part-0000{part_index}-x.c000.txt",
            make_lines(letters),
        )
    paths = write_text(tmp_path / "in", make_lines("cab")), f"{tmp_path}/out"
    if problem is None:
        assert_rows(
            jobs.verify_sorted_output(spark, *paths), [(9, 3, "a" * 15, "c" * 15, 96)]
        )
    else:
        with pytest.raises(VerificationError, match=problem):
            jobs.verify_sorted_output(spark, *paths)


def test_strict_validation_quarantines_lines_unchanged(spark, tmp_path):
    valid_line = f"{'k' * 15}\t{VALUE}"
    invalid_lines = {"bad_key": f"k\t{VALUE}", "bad_value": "k" * 15, "bad_both": ""}
    path = write_text(tmp_path / "in", [valid_line, *invalid_lines.values()])
    jobs.validate_records(spark, path, f"{tmp_path}/ok", f"{tmp_path}/bad")
    assert read_text(tmp_path / "ok") == [valid_line]
    for status, line in invalid_lines.items():
        assert read_text(tmp_path / "bad" / f"status={status}") == [line]


def test_table_files_stay_sorted_after_each_merge(spark, tmp_path):
    table_dir, input_records, paths = f"{tmp_path}/table", [], []
    for batch_index in range(3):
        lines = generate_record_lines(400, seed=batch_index)
        input_records += [tuple(line.split("\t")) for line in lines]
        paths.append(write_text(tmp_path / f"delivery{batch_index}", lines))
        merged_df = jobs.merge_sorted_records(spark, paths, table_dir)
        write_text(paths[-1], ["an earlier delivery is never read again"])

        (data_dir,) = ordering.sorted_table(spark, table_dir).folders()
        assert read_parquet_in_order(data_dir) == sorted(input_records)
    assert_rows(
        merged_df,
        [
            (position, *record)
            for position, record in enumerate(sorted(input_records), 1)
        ],
    )


def test_pending_batches_are_merged_in_one_rewrite(spark, tmp_path):
    paths = [
        write_text(tmp_path / f"delivery{n}", generate_record_lines(100, seed=n))
        for n in range(4)
    ]
    assert (
        jobs.merge_sorted_records(
            spark, [*paths, paths[0]], f"{tmp_path}/table"
        ).count()
        == 400
    )
    assert len(read_parquet_in_order(tmp_path / "table")) == 400
