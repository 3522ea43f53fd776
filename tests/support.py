"""Helpers for building small inputs and comparing results."""

import math
from importlib import import_module
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymill import catalog
from tallymill.session import settings

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def lower_hot_key_threshold(monkeypatch):
    """Treat every skewed key as hot, regardless of its absolute row count."""
    monkeypatch.setattr("tallymill.operators.joins.SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr("tallymill.operators.joins.MIN_ROWS_PER_SHARD", 1)


def get_sql_by_query():
    """Map each query name to the matching constant in its sibling `sql` module, if one exists."""
    sql_by_query = {}
    for name, query in catalog.queries().items():
        sql_module = import_module(query.__module__.replace(".queries", ".sql"))
        if hasattr(sql_module, name.upper()):
            sql_by_query[name] = getattr(sql_module, name.upper())
    return sql_by_query


def run_sql(data_dir, statement):
    """Run a DuckDB statement over a directory of Parquet tables and return an Arrow table."""
    with duckdb.connect() as conn:
        for table in Path(data_dir).glob("*.parquet"):
            files = f"{table}/*.parquet" if table.is_dir() else table
            conn.execute(f"CREATE VIEW {table.stem} AS SELECT * FROM '{files}'")
        return conn.sql(statement).to_arrow_table()


def make_arrow_table(rows, schema):
    """Build an Arrow table from tuples and a Spark DDL schema. Non-tuples are one-column rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    tuples = [row if isinstance(row, tuple) else (row,) for row in rows]
    records = [dict(zip(arrow_schema.names, row)) for row in tuples]
    return pa.Table.from_pylist(records, arrow_schema)


def make_dataframe(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema))


def write_parquet(path, rows, schema):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)
    return str(path)


def write_text(path, lines):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    Path(path).write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def read_text(directory):
    """Read the lines of a directory's part files, concatenated in path order."""
    parts = sorted(Path(directory).rglob("part-*"))
    return "".join(part.read_text(encoding="utf-8") for part in parts).split("\n")[:-1]


def read_parquet_in_order(directory):
    """Read the rows of a directory's Parquet part files, concatenated in path order."""
    parts = sorted(Path(directory).rglob("part-*"))
    return [
        tuple(row.values()) for part in parts for row in pq.read_table(part).to_pylist()
    ]


def _to_arrow_table(result):
    return result if isinstance(result, pa.Table) else result.toArrow()


def collect_sorted_rows(result):
    """Collect the rows of a DataFrame or Arrow table, sorted with nulls first."""
    return in_order(
        zip(*(column.to_pylist() for column in _to_arrow_table(result).columns))
    )


def in_order(rows):
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-15)
    return left == right


def assert_rows(result, expected):
    """Assert that the rows match in any order, comparing floats to nine significant digits."""
    actual = collect_sorted_rows(result)
    expected = in_order(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row)
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _column_types(table):
    return [
        (
            field.name,
            [field.type.value_type] if pa.types.is_list(field.type) else field.type,
        )
        for field in table.schema
    ]


def assert_matches_sql(result, data_dir, statement):
    actual = _to_arrow_table(result)
    expected = run_sql(data_dir, statement)
    assert _column_types(actual) == _column_types(expected)
    assert_rows(actual, collect_sorted_rows(expected))


def get_physical_plan(df):
    """Return the physical plan as text. After an action, this is the final adaptive plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_row_counts(df):
    """Execute the DataFrame and return the row count of each shuffle, excluding cached ones."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        nodes = [df.select("*")._jdf.queryExecution().executedPlan()]
        nodes[0].execute().count()
    for node in nodes:
        nodes += [node.children().apply(n) for n in range(node.children().size())]
    exchanges = [node for node in nodes if node.nodeName() == "Exchange"]
    return [node.metrics().apply("shuffleRecordsWritten").value() for node in exchanges]
