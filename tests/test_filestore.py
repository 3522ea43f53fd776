import random
from functools import reduce
from operator import xor

import pytest

from tallymill.plans.filestore import checksums, jobs, reads
from tallymill.sources.datasets import BYTE_RANGES, FILE_BLOCKS
from tests.support import (
    assert_rows,
    make_dataframe,
    read_text,
    collect_sorted_rows,
    write_parquet,
)

BILLION = 10**9
BLOCKS = [
    ("plain.bin", BILLION - 1, bytes.fromhex("FF0102")),
    ("plain.bin", BILLION + 998, bytes.fromhex("0408FF")),
    ("sub dir/é 100%.bin", BILLION, bytes.fromhex("8001")),
    ("sub dir/é 100%.bin", 5 * BILLION, b"end"),
    ("short.bin", 0, b"abc"),
    ("empty.bin", 0, b""),
]


def signed_xor(content):
    return reduce(xor, memoryview(content).cast("b"), 0)


@pytest.fixture(params=["blocks", "files"])
def store(spark, request, tmp_path):
    """Write the test store as a block table or as sparse files too large to load into memory."""
    if request.param == "blocks":
        return write_parquet(tmp_path / "store.parquet", BLOCKS, FILE_BLOCKS.schema)
    for name, offset, payload in BLOCKS:
        path = tmp_path / "store" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.touch()
        with path.open("r+b") as file:
            file.seek(offset)
            file.write(payload)
    return str(tmp_path / "store")


def test_range_checksums(spark, tmp_path, store):
    expected = {
        "plain.bin": 15,
        "sub dir/é 100%.bin": -127,
        "short.bin": 0,
        "empty.bin": 0,
    }
    assert_rows(jobs.xor_checksum(spark, store, f"{tmp_path}/out"), expected.items())


def test_pair_xors(spark, tmp_path, store):
    pairs_df = jobs.pair_xors(spark, store, f"{tmp_path}/out")
    assert pairs_df.count() == 2 * 500
    expected = [
        ("plain.bin", 0, 3),
        ("plain.bin", 499, 12),
        ("sub dir/é 100%.bin", 0, -127),
    ]
    assert_rows(pairs_df.filter("pair_xor != 0"), expected)


def test_invalid_requests_do_not_fail_valid_requests(spark, tmp_path, store):
    cases = [
        (("plain.bin", BILLION - 2, 5), ("ok", "00FF010200")),
        (("sub dir/é 100%.bin", 5 * BILLION + 1, 9), ("short", "6E64")),
        (("short.bin", 1, 0), ("ok", "")),
        (("short.bin", 2**63 - 1, 2**31 - 1), ("short", "")),
        (("sub dir/é 100%.bin", 0, 2**31 - 1), ("too_large", None)),
        (("empty.bin", 0, 1), ("short", "")),
        (("missing.bin", 0, 1), ("no_file", None)),
        (("sub dir", 0, 1), ("no_file", None)),
        (("short.bin/below", 0, 1), ("no_file", None)),
        (("nul\0.bin", 0, 1), ("no_file", None)),
        (("long" * 100, 0, 1), ("no_file", None)),
        (("missing.bin", -1, 1), ("invalid", None)),
        (("short.bin", 0, None), ("invalid", None)),
        ((None, 0, 1), ("invalid", None)),
    ]
    rows = [(request_id, *request) for request_id, (request, _) in enumerate(cases)]
    requests_path = write_parquet(
        tmp_path / "requests.parquet", rows, BYTE_RANGES.schema
    )
    result_df = jobs.read_byte_ranges(spark, requests_path, store, f"{tmp_path}/out")
    assert_rows(
        result_df,
        [(request_id, *result) for request_id, (_, result) in enumerate(cases)],
    )


def test_rejects_path_traversal(spark, tmp_path):
    (tmp_path / "store").mkdir()
    (tmp_path / "outside.bin").write_bytes(b"x")
    rows = [(1, "../outside.bin", 0, 1)]
    requests_path = write_parquet(
        tmp_path / "requests.parquet", rows, BYTE_RANGES.schema
    )
    result_df = jobs.read_byte_ranges(
        spark, requests_path, f"{tmp_path}/store", f"{tmp_path}/out"
    )
    assert_rows(result_df, [(1, "invalid", None)])


def test_reads_long_range_in_chunks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tallymill.sources.binary_files.BYTES_PER_BLOCK", 64)
    monkeypatch.setattr("tallymill.sources.binary_files.BYTES_PER_BATCH", 100)
    content = random.Random(0).randbytes(5000)
    (tmp_path / "file.bin").write_bytes(content)
    paths = f"{tmp_path}/file.bin", f"{tmp_path}/out"
    result_df = jobs.xor_checksum(spark, *paths, offset=7, length=4001)
    assert_rows(result_df, [("file.bin", signed_xor(content[7:4008]))])


def test_writes_oversized_result_in_chunks(spark, tmp_path, store, monkeypatch):
    monkeypatch.setattr(reads, "MAX_ANSWER_BYTES", 2)
    monkeypatch.setattr(reads, "BYTES_PER_PIECE", 2)
    rows = [(1, "short.bin", 0, 9), (2, "short.bin", 1, 9)]
    requests_path = write_parquet(
        tmp_path / "requests.parquet", rows, BYTE_RANGES.schema
    )
    paths = (requests_path, store, f"{tmp_path}/out")
    chunks_dir = f"{tmp_path}/pieces"
    result_df = jobs.read_byte_ranges(spark, *paths, pieces_dir=chunks_dir)
    assert_rows(result_df, [(1, "too_large", None), (2, "short", "6263")])
    assert_rows(spark.read.parquet(chunks_dir), [(1, 0, "6162"), (1, 2, "63")])


def test_report_lines_are_prefixed_with_file_path(spark, tmp_path):
    blocks = [
        ("a", BILLION, bytes.fromhex("FF")),
        ("a", BILLION + 1, bytes.fromhex("0F01")),
    ]
    store = write_parquet(
        tmp_path / "store.parquet", [*blocks, ("_b", 0, b"")], FILE_BLOCKS.schema
    )
    reports = dict(
        collect_sorted_rows(jobs.checksum_report(spark, store, f"{tmp_path}/out"))
    )
    assert reports["a"] == "-16\n1\n" + "0\n" * 498 + "Final Checksum\n-15"
    assert reports["_b"] == "0\n" * 500 + "Final Checksum\n0"
    a, b = (
        [f"{name}\t{line}" for line in text.split("\n")]
        for name, text in reports.items()
    )
    assert read_text(tmp_path / "out") in (a + b, b + a)


def write_files(directory, names):
    for name in names:
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(b"x")
    return str(directory)


HIDDEN_NAMES = ["a.bin", "_b.bin", ".c.bin", "_old/d.bin", "e[1].txt"]


@pytest.mark.parametrize(
    "path, expected",
    [
        ("_b.bin", ["_b.bin"]),
        ("e[1].txt", ["e[1].txt"]),
        ("*.bin", HIDDEN_NAMES[:3]),
        ("*/?.bin", ["_old/d.bin"]),
        ("_*", ["_b.bin", "_old/d.bin"]),
    ],
)
def test_paths_and_globs_match_hidden_files(spark, tmp_path, path, expected):
    store = write_files(tmp_path / "store", HIDDEN_NAMES)
    checksums_df = jobs.xor_checksum(
        spark, f"{store}/{path}", f"{tmp_path}/out", offset=0
    )
    assert_rows(checksums_df, [(name, ord("x")) for name in expected])


@pytest.mark.parametrize("path", ["missing", "*.missing", "*/*/*"])
def test_unmatched_path_raises_file_not_found(spark, tmp_path, path):
    store = write_files(tmp_path / "store", HIDDEN_NAMES)
    with pytest.raises(FileNotFoundError):
        jobs.file_checksums(spark, f"{store}/{path}", f"{tmp_path}/out")


def test_verify_mirror_reports_missing_hidden_files(spark, tmp_path):
    store = write_files(tmp_path / "store", HIDDEN_NAMES)
    stores = store, write_files(tmp_path / "mirror", ["a.bin"])
    status_df = jobs.verify_mirror(spark, *stores, f"{tmp_path}/out").select(
        "file_path", "status"
    )
    assert_rows(status_df, zip(HIDDEN_NAMES, ["same"] + ["missing"] * 4))


def reconstruct_files(blocks):
    """Return file sizes keyed by name and non-zero bytes keyed by (name, offset)."""
    sizes, content = {}, {}
    for name, offset, payload in blocks:
        sizes[name] = max(sizes.get(name, 0), offset + len(payload))
        assert not any((name, offset + n) in content for n in range(len(payload)))
        content |= {(name, offset + n): byte for n, byte in enumerate(payload) if byte}
    return sizes, content


def test_patch_contains_only_diffs_and_repairs_mirror_without_source(spark, tmp_path):
    store = [
        ("swapped", 0, b"abcd"),
        ("holes", 0, b"\0\0x"),
        ("long", 2000, b"\1" * 5000),
    ]
    mirror = [
        ("swapped", 0, b"db"),
        ("swapped", 2, b"ca"),
        ("holes", 2, b"x"),
        ("long", 6999, b"\1"),
    ]
    store += [
        ("new", 0, b""),
        ("cut", 0, b"ab"),
        ("cut", 5 * BILLION, b"z"),
        ("grown", 3, b"a"),
    ]
    mirror += [("extra", 4, b"x"), ("cut", 0, b"x"), ("grown", 1, b"x\0abc")]
    paths = [
        write_parquet(tmp_path / f"{name}.parquet", blocks, FILE_BLOCKS.schema)
        for name, blocks in (("store", store), ("mirror", mirror))
    ]
    expected = [("swapped", 0, 1, "overwrite"), ("swapped", 3, 1, "overwrite")]
    expected += [
        ("long", 2000, 4999, "overwrite"),
        ("new", 0, 0, "create"),
        ("extra", 0, 5, "delete"),
    ]
    expected += [("cut", 0, 1, "overwrite"), ("cut", 1, 5 * BILLION, "append")]
    expected += [("grown", 1, 1, "overwrite"), ("grown", 4, 2, "truncate")]
    assert_rows(jobs.repair_mirror(spark, *paths, f"{tmp_path}/patch"), expected)
    patch_blocks = collect_sorted_rows(spark.read.parquet(f"{tmp_path}/patch/blocks"))
    assert sum(len(payload) for _, _, payload in patch_blocks) == 2 + 4999 + 3
    repaired_df = jobs.apply_patch(
        spark, f"{tmp_path}/patch", paths[1], f"{tmp_path}/repaired"
    )
    assert reconstruct_files(collect_sorted_rows(repaired_df)) == reconstruct_files(
        store
    )


def test_verify_mirror_compares_files_with_block_table(spark, tmp_path):
    blocks = [
        ("same", 2, b"ab"),
        ("flipped", 0, b"\x01"),
        ("lost", 0, b"x"),
        ("empty", 0, b""),
    ]
    store = write_parquet(tmp_path / "store.parquet", blocks, FILE_BLOCKS.schema)
    mirror = tmp_path / "my mirror #1"
    mirror.mkdir()
    for name, content in {
        "same": b"\0\0ab",
        "flipped": b"\x03",
        "empty": b"",
        "new": b"",
    }.items():
        (mirror / name).write_bytes(content)
    status_df = jobs.verify_mirror(spark, store, str(mirror), f"{tmp_path}/out")
    assert dict(collect_sorted_rows(status_df.select("file_path", "status"))) == {
        "same": "same",
        "empty": "same",
        "flipped": "checksum_differs",
        "lost": "missing",
        "new": "extra",
    }


def test_byte_pairs_of_odd_length_range_span_blocks_holes_and_pages(spark):
    rng = random.Random(0)
    chunks = {0: rng.randbytes(600), 600: rng.randbytes(501), 3500: rng.randbytes(900)}
    content = bytearray(4400)
    for offset, payload in chunks.items():
        content[offset : offset + len(payload)] = payload
    segment = content[3:4004]
    expected = [
        ("f", n // 2, signed_xor(segment[n : n + 2])) for n in range(0, len(segment), 2)
    ]
    blocks_df = make_dataframe(
        spark, [("f", *chunk) for chunk in chunks.items()], FILE_BLOCKS.schema
    )
    assert_rows(checksums.xor_byte_pairs(blocks_df, offset=3, length=4001), expected)


def test_rejects_negative_offset(spark):
    with pytest.raises(ValueError, match="negative"):
        checksums.range_checksums(
            make_dataframe(spark, BLOCKS, FILE_BLOCKS.schema), offset=-1
        )
