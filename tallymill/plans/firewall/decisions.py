"""Firewall decisions. Ids are compared as exact strings (`007` != `7`), and nulls never match."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.aggregates import sum_by
from tallymill.operators.joins import join_dimension
from tallymill.sources.merged_table import MergedTable

# Verdict values, exactly as the firewall emits them.
BLOCKED = "Blocked"
ALLOWED = "Allowed"


def blocks(decisions: DataFrame) -> DataFrame:
    """Return the `conn_id` and `verdict` of every block decision, including duplicates."""
    return (
        decisions.filter(F.col("verdict") == BLOCKED)
        .select("conn_id", "verdict")
        .dropna()
    )


def filter_blocked(trace: DataFrame, decisions: DataFrame) -> DataFrame:
    """Keep trace rows with at least one block decision. Multiple matches do not duplicate rows."""
    return join_dimension(
        trace, blocks(decisions).select("conn_id").distinct(), "conn_id", "left_semi"
    )


def with_outcome(trace: DataFrame, decisions: DataFrame) -> DataFrame:
    """Add `blocked` and `allowed`: true if any decision has that verdict, null if undecided."""
    verdict = F.col("verdict")
    outcomes = decisions.groupBy("conn_id").agg(
        F.bool_or(verdict.eqNullSafe(BLOCKED)).alias("blocked"),
        F.bool_or(verdict.eqNullSafe(ALLOWED)).alias("allowed"),
    )
    return join_dimension(trace, outcomes, "conn_id", "left")


def reconcile(trace: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return ids that do not appear exactly once in each input, with the reason in `finding`."""
    trace_rows = trace.select("conn_id", F.lit(None).cast("string"), F.lit(1), F.lit(0))
    decision_rows = decisions.select("conn_id", "verdict", F.lit(0), F.lit(1))
    combined = trace_rows.union(decision_rows).toDF(
        "conn_id", "verdict", "n_trace", "n_decisions"
    )
    counts_by_id = (
        sum_by(combined.dropna(subset="conn_id"), "conn_id", "verdict")
        .groupBy("conn_id")
        .agg(
            F.sum("n_trace").alias("n_trace"),
            F.sum("n_decisions").alias("n_decisions"),
            F.count("verdict").alias("n_verdicts"),
        )
    )
    finding = (
        F.when(F.col("n_trace") == 0, "no_trace")
        .when(F.col("n_decisions") == 0, "no_decision")
        .when(F.col("n_verdicts") > 1, "conflict")
        .when(F.greatest("n_trace", "n_decisions") > 1, "repeated")
    )
    return counts_by_id.withColumn("finding", finding).dropna(subset="finding")


def _aggregate_verdicts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("conn_id").agg(
        F.max_by("verdict", "line_id").alias("verdict"),
        F.max("line_id").alias("line_id"),
        F.sum("n_decisions").alias("n_decisions"),
    )


def get_latest_verdicts(decisions: DataFrame) -> DataFrame:
    """Return each id's latest verdict by `line_id` and its decision count, ignoring nulls."""
    valid_decisions = decisions.dropna(subset=["conn_id", "verdict"])
    return _aggregate_verdicts(valid_decisions.withColumn("n_decisions", F.lit(1)))


def verdict_table(spark: SparkSession, path: str) -> MergedTable:
    """Return the table that merges `get_latest_verdicts` across batches, in any arrival order."""
    schema = "conn_id string, verdict string, line_id bigint, n_decisions bigint"
    return MergedTable(spark, path, schema, _aggregate_verdicts)
