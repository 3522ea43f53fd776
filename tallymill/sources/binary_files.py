"""Byte-range file reads on executors. Spark's `binaryFile` source can only load whole files."""

import errno
import re
from collections.abc import Iterator
from fnmatch import fnmatchcase
from functools import partial, reduce
from itertools import chain, groupby, repeat
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from tallymill.session import get_shuffle_partitions
from tallymill.sources.files import qualify_path
from tallymill.sources.workspace import materialize_with_metric

BYTES_PER_BLOCK = 4 << 20
BYTES_PER_BATCH = 32 << 20
TASKS_PER_CORE = 4

_READ_RESULT_TYPE = pa.struct({"payload": pa.binary(), "problem": pa.string()})
_READ_RESULT_FIELDS = [
    StructField("payload", BinaryType()),
    StructField("problem", StringType()),
]
_LISTING_SCHEMA = "file_path string, file_size bigint"
_WILDCARD = re.compile(r"[*?\[]")


def read_ranges(requests_df: DataFrame, base_dir: str, max_bytes: int) -> DataFrame:
    """Read `n_bytes` at `byte_offset` from each `file_path` into a new `payload` column.

    Paths are relative to `base_dir`, which can be on any file system that Arrow supports. Offsets
    and lengths must be non-negative. Payloads are truncated at EOF. `problem` is set to `no_file`
    for a missing file, `denied` for a permission error, or `too_large` if the payload would exceed
    `max_bytes`. Any other error fails the task so that Spark retries it.
    """
    spark = requests_df.sparkSession
    repartitioned_df = requests_df.repartition(
        _get_num_tasks(spark), *requests_df.columns
    )
    return repartitioned_df.sortWithinPartitions("file_path", "byte_offset").mapInArrow(
        partial(_read_batches, _to_uri(spark, base_dir), max_bytes),
        StructType([*requests_df.schema, *_READ_RESULT_FIELDS]),
    )


def read_as_blocks(
    spark: SparkSession, path: str, offset: int = 0, length: int | None = None
) -> DataFrame:
    """Recursively read a path or glob as blocks with `file_path`, `byte_offset` and `payload`.

    Only the given byte range is read, and large ranges are split across tasks. Every file yields
    at least one block, which may be empty. Unlike Spark's readers, this includes names that start
    with `.` or `_`.
    """
    base_dir, files_df = _list_files(spark, path)
    start = F.lit(offset).cast("bigint")
    range_end = F.lit(None if length is None else offset + length)
    end = F.greatest(start, F.least("file_size", range_end))
    block_offsets = F.sequence(
        start, F.greatest(start, end - 1), F.lit(BYTES_PER_BLOCK)
    )
    n_bytes = F.least(end - F.col("byte_offset"), F.lit(BYTES_PER_BLOCK)).alias(
        "n_bytes"
    )
    requests_df = files_df.withColumn("byte_offset", F.explode(block_offsets))
    blocks_df = read_ranges(
        requests_df.select("file_path", "byte_offset", n_bytes),
        base_dir,
        BYTES_PER_BLOCK,
    )
    read_error = F.raise_error(
        F.format_string("cannot read %s: %s", "file_path", "problem")
    )
    payload = F.coalesce("payload", read_error)
    return blocks_df.select("file_path", "byte_offset", payload.alias("payload"))


def _to_uri(spark: SparkSession, path: str) -> str:
    return quote(qualify_path(spark, path), safe=":/@")


def _get_num_tasks(spark: SparkSession) -> int:
    return min(
        get_shuffle_partitions(spark),
        TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
    )


def _list_files(spark: SparkSession, path: str) -> tuple[str, DataFrame]:
    """Return the base directory and each matching file's relative `file_path` and `file_size`.

    Directories are listed breadth-first on the executors. A null size marks a directory entry.
    """
    base_path = qualify_path(spark, path)
    patterns = []
    while (
        base_info := _get_file_info(_to_uri(spark, base_path))
    ).type == fs.FileType.NotFound:
        if not _WILDCARD.search(base_path):
            raise FileNotFoundError(f"nothing matches {path}")
        base_path, _, pattern = base_path.rpartition("/")
        patterns.insert(0, pattern)
    seed_df = spark.range(1, numPartitions=1)
    if base_info.is_file:
        base_path, _, name = base_path.rpartition("/")
        return base_path, seed_df.select(F.lit(name), F.lit(base_info.size)).toDF(
            "file_path", "file_size"
        )

    dirs_df = seed_df.select(F.lit("").alias("file_path"))
    file_dfs = []
    counts = F.array(F.count("*"), F.count("file_size"))
    for depth, pattern in enumerate(chain(patterns, repeat("*")), 1):
        entries_df = dirs_df.mapInArrow(
            partial(_list_entries, _to_uri(spark, base_path), pattern), _LISTING_SCHEMA
        )
        entries_df, (n_entries, n_files) = materialize_with_metric(
            entries_df, "listing", counts
        )
        if depth <= len(patterns) and not n_entries:
            raise FileNotFoundError(f"nothing matches {path}")
        if depth >= len(patterns):
            file_dfs.append(entries_df.dropna())
            if n_files == n_entries:
                return base_path, reduce(DataFrame.union, file_dfs)
        dirs_df = entries_df.filter(F.isnull("file_size")).repartition(
            _get_num_tasks(spark), "file_path"
        )


def _get_file_info(uri: str) -> fs.FileInfo:
    file_system, path = fs.FileSystem.from_uri(uri)
    return file_system.get_file_info(path)


def _list_entries(
    root_uri: str, pattern: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the files and subdirectories matching `pattern` in each input directory."""
    file_system, root = fs.FileSystem.from_uri(root_uri)
    for directory in chain.from_iterable(
        batch["file_path"].to_pylist() for batch in batches
    ):
        sizes = {
            f"{directory}/{entry.base_name}".lstrip("/"): entry.size
            for entry in file_system.get_file_info(
                fs.FileSelector(f"{root}/{directory}")
            )
            if entry.type in (fs.FileType.File, fs.FileType.Directory)
            and fnmatchcase(entry.base_name, pattern)
        }
        columns = [
            pa.array(sizes.keys(), pa.string()),
            pa.array(sizes.values(), pa.int64()),
        ]
        yield pa.record_batch(columns, ["file_path", "file_size"])


def _try_open_file(
    file_system: fs.FileSystem, path: str
) -> tuple[pa.NativeFile | None, str | None]:
    try:
        if file_system.get_file_info(path).type == fs.FileType.File:
            return file_system.open_input_file(path), None
    except PermissionError:
        return None, "denied"
    except pa.ArrowInvalid:
        pass
    except OSError as error:
        if error.errno != errno.ENAMETOOLONG:
            raise
    return None, "no_file"


def _iter_read_results(
    folder_uri: str, max_bytes: int, batch: pa.RecordBatch
) -> Iterator[dict]:
    file_system, base_dir = fs.FileSystem.from_uri(folder_uri)
    requests = zip(
        *(batch[name].to_pylist() for name in ("file_path", "byte_offset", "n_bytes"))
    )
    for file_path, ranges in groupby(requests, key=lambda request: request[0]):
        file, error_code = _try_open_file(file_system, f"{base_dir}/{file_path}")
        if file is None:
            yield from ({"problem": error_code} for _ in ranges)
            continue
        with file:
            file_size = file.size()
            for _, offset, n_bytes in ranges:
                read_size = min(n_bytes, file_size - offset)
                if read_size > max_bytes:
                    yield {"problem": "too_large"}
                else:
                    yield {
                        "payload": (
                            file.read_at(read_size, offset) if read_size > 0 else b""
                        )
                    }


def _read_batches(
    folder_uri: str, max_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Process batches of read requests, flushing results at `BYTES_PER_BATCH` to bound memory."""
    for batch in batches:
        buffer, buffered_bytes = [], 0
        for n_processed, result in enumerate(
            _iter_read_results(folder_uri, max_bytes, batch), 1
        ):
            buffer.append(result)
            buffered_bytes += len(result.get("payload", b""))
            if buffered_bytes >= BYTES_PER_BATCH or n_processed == batch.num_rows:
                request_slice = batch.slice(n_processed - len(buffer), len(buffer))
                columns = (
                    request_slice.columns
                    + pa.array(buffer, _READ_RESULT_TYPE).flatten()
                )
                yield pa.record_batch(
                    columns, batch.schema.names + _READ_RESULT_TYPE.names
                )
                buffer, buffered_bytes = [], 0
