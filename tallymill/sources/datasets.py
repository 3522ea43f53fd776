"""Input datasets with explicit schemas, read from text files or Parquet tables.

A path ending in `.parquet` is read as a table; any other file, directory or glob is read as text.
Text inputs have only the columns parsed from each line, without the provenance columns.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tallymill.session import count_files, estimate_size_bytes
from tallymill.sources.lines import parse_delimited, parse_edges, parse_key_value

Paths = str | Sequence[str]

MIN_BYTES_TO_REPARTITION = 1 << 20
BYTES_PER_SPLIT = 128 << 20

# By default, a file stream silently skips new files over a week older than the latest file seen.
MAX_FILE_AGE = "36500d"


def is_table(path: str) -> bool:
    """Return whether the path refers to a Parquet table, based on its suffix."""
    return path.rstrip("/").endswith(".parquet")


def read_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read text files or directories into a single `line` column."""
    return spark.read.text(paths).select("value").toDF("line")


def read_delimited(
    spark: SparkSession, paths: Paths, schema: Mapping[str, str], separator: str = "\t"
) -> DataFrame:
    """Read headerless, unquoted delimited text as typed columns. Malformed fields become null."""
    return parse_delimited(read_lines(spark, paths), schema, separator)


def _repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if the input has fewer files and splits than cores.

    A gzip file is one split regardless of size, and a Parquet file has at most one per row group.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    if size_bytes < MIN_BYTES_TO_REPARTITION or count_files(df) >= n_cores:
        return df
    is_splittable = not any(name.endswith(".gz") for name in df.inputFiles())
    has_enough_splits = is_splittable and size_bytes >= n_cores * BYTES_PER_SPLIT
    return df if has_enough_splits else df.repartition(n_cores)


@dataclass(frozen=True)
class Dataset:
    """The schema and read options of an input dataset.

    `columns` are parsed by splitting each line on `separator`; without a separator, the line is
    the only column. `origin` lists provenance columns found only in the Parquet table. Prose costs
    far more to tokenize than to read, so `is_prose` inputs with few splits are first repartitioned
    across all cores.
    """

    name: str
    columns: Mapping[str, str]
    separator: str | None = None
    origin: Mapping[str, str] = field(default_factory=dict)
    is_prose: bool = False

    @property
    def schema(self) -> str:
        """The Parquet table's schema as a DDL string."""
        return ", ".join(
            f"{name} {data_type}"
            for name, data_type in {**self.origin, **self.columns}.items()
        )

    def path(self, data_dir: str) -> str:
        """Return the table's path under `data_dir`."""
        return f"{data_dir}/{self.name}.parquet"

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from `data_dir`."""
        return self.read(spark, self.path(data_dir))

    def read(self, spark: SparkSession, paths: Paths) -> DataFrame:
        """Read one or more paths, which must be either all Parquet or all text."""
        paths = [paths] if isinstance(paths, str) else list(paths)
        if all(map(is_table, paths)):
            df = spark.read.schema(self.schema).parquet(*paths)
        elif any(map(is_table, paths)):
            raise ValueError(
                f"cannot read tables and text together: {', '.join(paths)}"
            )
        else:
            df = self.parse(read_lines(spark, paths))
        return _repartition_if_needed(df) if self.is_prose else df

    def read_stream(
        self, spark: SparkSession, source_dir: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read a directory as a file stream, oldest files first."""
        reader = spark.readStream.option("maxFileAge", MAX_FILE_AGE)
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if is_table(source_dir):
            return reader.schema(self.schema).parquet(source_dir)
        return self.parse(reader.text(source_dir).select("value").toDF("line"))

    def parse(self, lines_df: DataFrame) -> DataFrame:
        """Replace the `line` column with the `columns` parsed from it."""
        if self.separator is not None:
            return parse_delimited(lines_df, self.columns, self.separator)
        if self.columns != _LINE_COLUMNS:
            raise ValueError(
                f"{self.name} has no text form; its path must end in .parquet"
            )
        return lines_df


def _string_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


_LINE_COLUMNS = _string_columns("line")
_BLOCK_COLUMNS = {"file_path": "string", "byte_offset": "bigint", "payload": "binary"}

CORPUS_LINES = Dataset(
    "corpus_lines",
    _LINE_COLUMNS,
    origin={"book_id": "bigint", "line_no": "bigint"},
    is_prose=True,
)
DOCUMENTS = Dataset("documents", _string_columns("text", "lang"), is_prose=True)
RECORD_LINES = Dataset("record_lines", _LINE_COLUMNS)
TRACT_LINES = Dataset("tract_lines", _LINE_COLUMNS)
REPO_LINES = Dataset("repo_lines", _LINE_COLUMNS)
CITATION_LINES = Dataset("citation_lines", _LINE_COLUMNS)
PACKET_TRACE = Dataset(
    "packet_trace",
    _string_columns("time_text", "ip", "src", "symbol", "dst", "protocol", "detail")
    | {"data_len": "int"},
    separator=" ",
    origin={"capture_id": "bigint", "line_no": "bigint"},
)
CONN_TRACE = Dataset(
    "conn_trace",
    _string_columns(
        "time_text", "conn_id", "src", "symbol", "dst", "protocol", "detail"
    ),
    separator=" ",
)
FIREWALL_DECISIONS = Dataset(
    "firewall_decisions",
    _string_columns("conn_id", "verdict"),
    separator=" ",
    origin={"line_id": "bigint"},
)
FILE_BLOCKS = Dataset("file_blocks", _BLOCK_COLUMNS)
MIRROR_BLOCKS = Dataset("mirror_blocks", _BLOCK_COLUMNS)
BYTE_RANGES = Dataset(
    "byte_ranges",
    {
        "range_id": "bigint",
        "file_path": "string",
        "byte_offset": "bigint",
        "n_bytes": "int",
    },
)

TEXT_DATASETS = (
    CORPUS_LINES,
    RECORD_LINES,
    TRACT_LINES,
    REPO_LINES,
    CITATION_LINES,
    PACKET_TRACE,
    CONN_TRACE,
    FIREWALL_DECISIONS,
)


def read_edges(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read an edge list as `src` and `dst`, skipping empty and single-token lines."""
    return parse_edges(CITATION_LINES.read(spark, paths))


def read_records(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read tab-separated key-value lines as `rec_key` and `rec_value`."""
    return parse_key_value(RECORD_LINES.read(spark, paths))
