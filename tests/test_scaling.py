"""Test that query plans stay parallel under key skew and avoid unnecessary reads and shuffles."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from tallymill import catalog
from tallymill.operators import triangles
from tallymill.operators.aggregates import count_by
from tallymill.operators.iteration import placed
from tallymill.operators.joins import join_dimension, join_many_to_many
from tallymill.operators.ranking import top_k, top_k_per_group
from tallymill.operators.sorting import total_sort
from tallymill.plans.graph import groups, influence
from tallymill.session import settings
from tallymill.sources.workspace import materialize
from tests.support import (
    assert_rows,
    make_dataframe,
    get_physical_plan,
    collect_sorted_rows,
)

N_ROWS = 90_000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    return materialize(
        spark.range(N_ROWS, numPartitions=8).withColumn("key", key), "skewed"
    )


def get_largest_partition_share(df):
    sizes = [n for _, n in collect_sorted_rows(count_by(df, F.spark_partition_id()))]
    return max(sizes) / sum(sizes)


@pytest.mark.usefixtures("no_broadcast", "many_part_files")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_dimension_join_salts_hot_key_and_preserves_fact_rows(skewed, how):
    joined_df = join_dimension(skewed, count_by(skewed, "key"), "key", how)
    assert get_largest_partition_share(joined_df) < 0.25
    assert_rows(joined_df.agg(F.count("*"), F.count_distinct("id")), [(N_ROWS, N_ROWS)])


@pytest.mark.usefixtures("no_broadcast", "many_part_files")
def test_left_dimension_join_avoids_null_key_skew(skewed):
    fact_df = skewed.withColumn("key", F.nullifzero("key"))
    assert (
        get_largest_partition_share(
            join_dimension(fact_df, count_by(skewed, "key"), "key", "left")
        )
        < 0.25
    )


@pytest.mark.usefixtures("salting", "many_part_files")
def test_join_with_skew_on_both_sides_emits_each_pair_once(spark):
    left_df = spark.range(300).withColumn("key", F.least("id", F.lit(200)))
    joined_df = join_many_to_many(
        left_df, left_df.withColumnRenamed("id", "other"), "key"
    )
    assert get_largest_partition_share(joined_df) < 0.25
    assert_rows(
        joined_df.agg(F.count("*"), F.count_distinct("id", "other")), [(10_200, 10_200)]
    )


def test_salted_join_rejects_full_join_and_mismatched_key_types(skewed):
    with pytest.raises(ValueError, match="full join"):
        join_dimension(skewed, skewed.select("key"), "key", "full")
    with pytest.raises(TypeError, match="same type"):
        join_dimension(skewed, skewed.select(F.col("key").cast("int")), "key")


@pytest.mark.usefixtures("no_broadcast", "many_part_files")
def test_prepartitioned_table_salts_hot_key_and_joins_each_row_once(spark, skewed):
    state_df = spark.range(2).select(
        F.col("id").alias("key"), (F.col("id") + 10).alias("value")
    )
    with placed(skewed, "key") as table:
        assert len(table.salt.shards_by_hash) == 1
        assert get_largest_partition_share(table.rows) < 0.25
        assert_rows(
            count_by(table.join(state_df), "key", "value"),
            [(0, 10, N_ROWS // 3), (1, 11, 1)],
        )


@pytest.mark.parametrize(
    "job", [partial(influence.pagerank, n_steps=2), influence.generations]
)
def test_graph_iteration_shuffles_only_messages(spark, monkeypatch, job):
    edges_df = make_dataframe(spark, [("c", "b"), ("b", "a")], "src string, dst string")
    original_checkpoint = type(edges_df).checkpoint
    plans = []

    def checkpoint_spy(state_df):
        plans.append(get_physical_plan(state_df))
        return original_checkpoint(state_df)

    monkeypatch.setattr(type(edges_df), "checkpoint", checkpoint_spy)
    job(edges_df)
    assert plans[-1].count("ENSURE_REQUIREMENTS") == 1


def test_label_propagation_shuffles_each_vote_once_per_iteration(spark, shuffles):
    ring_df = make_dataframe(
        spark,
        [(str(n), str((n + 1) % 50)) for n in range(50)],
        "src string, dst string",
    )
    groups.communities(ring_df, n_steps=2)
    assert shuffles.saved[-1] == [3 * 50]


@pytest.mark.usefixtures("many_part_files")
def test_total_sort_splits_duplicate_keys_across_partitions(spark, skewed):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "true"}):
        sorted_df = materialize(total_sort(skewed.select("key"), "key"), "sorted")
    assert (
        max(
            n
            for _, n in collect_sorted_rows(count_by(sorted_df, "_metadata.file_name"))
        )
        < N_ROWS / 5
    )


def test_top_k_limits_rows_before_shuffle(skewed):
    assert "TakeOrderedAndProject" in get_physical_plan(top_k(skewed, 3, "id"))
    assert "3, Partial" in get_physical_plan(top_k_per_group(skewed, ["key"], 3, "id"))


def test_adjacency_lists_stay_small_for_high_degree_vertex(spark):
    rim_df = spark.range(1, 5000).select(
        F.col("id").alias("v1"), (F.col("id") + 1).alias("v2")
    )
    wheel_graph_df = rim_df.union(spark.range(1, 5001).select(F.lit(0), "id"))
    assert (
        triangles.higher_neighbors(wheel_graph_df)
        .agg(F.max(F.size("higher")))
        .first()[0]
        <= 3
    )
    assert_rows(triangles.count_triangles(wheel_graph_df), [(4999,)])


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, data_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(
            catalog.queries()["host_traffic_profile"](spark, data_dir)
        )
    assert "EqualTo(protocol,tcp)" in plan
    assert (
        "ReadSchema: struct<src:string,dst:string,protocol:string,detail:string>"
        in plan
    )


def test_line_is_split_once_when_filtering_multiple_fields(spark, data_dir):
    plan = get_physical_plan(
        catalog.queries()["top_repos_per_language"](spark, data_dir)
    )
    assert plan.count("split(") == 1
