import os
from pathlib import Path
from types import SimpleNamespace

import pytest

from tallymill.operators.iteration import CheckpointManager
from tallymill.session import build_session, settings
from tests.support import NO_BROADCAST, lower_hot_key_threshold, get_shuffle_row_counts

# Tests are too short-lived to benefit from the JVM's optimizing JIT compiler.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "tallymill-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_JIT_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture
def many_part_files(spark, monkeypatch):
    """Disable coalescing of small shuffle partitions to exercise cross-partition behavior."""
    monkeypatch.setattr("tallymill.session.BYTES_PER_PARTITION", 1)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def no_broadcast(spark):
    with settings(spark, NO_BROADCAST):
        yield


@pytest.fixture
def salting(no_broadcast, monkeypatch):
    """Simulate large tables: disable broadcast joins and lower the hot-key salting threshold."""
    lower_hot_key_threshold(monkeypatch)


@pytest.fixture
def rows_per_step(monkeypatch):
    """Record the row count of each checkpoint saved by an iterative algorithm."""
    counts, original_save = [], CheckpointManager.save

    def counting_save(*args):
        checkpointed, metric = original_save(*args)
        counts.append(checkpointed.count())
        return checkpointed, metric

    monkeypatch.setattr(CheckpointManager, "save", counting_save)
    return counts


@pytest.fixture
def shuffles(spark, no_broadcast, monkeypatch):
    """Record `get_shuffle_row_counts` for each table write (`written`) and checkpoint (`saved`)."""
    df_class = type(spark.range(0))
    row_counts = SimpleNamespace(written=[], saved=[])

    def record_shuffles(action, records):
        def wrapper(df):
            # Skip streaming micro-batches, which have their own session and must not run twice.
            if df.sparkSession is spark:
                records.append(get_shuffle_row_counts(df))
            return action(df)

        return wrapper

    write = property(record_shuffles(df_class.write.fget, row_counts.written))
    monkeypatch.setattr(df_class, "write", write)
    monkeypatch.setattr(
        df_class, "checkpoint", record_shuffles(df_class.checkpoint, row_counts.saved)
    )
    return row_counts
