"""Test that queries match the schema and rows of their reference SQL and handle empty tables.

Query planning dominates runtime on small tables, so the queries run concurrently in separate
sessions. Each test then checks the result of its own query.
"""

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

import pytest

from tallymill import catalog
from tallymill.session import settings
from tests.awkward_tables import write_tables
from tests.support import (
    NO_BROADCAST,
    assert_matches_sql,
    assert_rows,
    get_physical_plan,
    lower_hot_key_threshold,
    get_sql_by_query,
)

QUERIES = catalog.queries()
STATEMENTS = get_sql_by_query()
QUERY_NAME_KEY = "tests.query.name"


def submit_selected_queries(spark, request, data_dir, options=None):
    """Run the queries for selected tests that use this fixture and return futures by query name.

    Each future holds the rows and the physical plans of the result, writes and checkpoints.
    """
    dataframe_cls = type(spark.range(0))
    plans = defaultdict(list)
    original_write = dataframe_cls.write.fget
    original_checkpoint = dataframe_cls.checkpoint

    def record_plan(df):
        plans[df.sparkSession.conf.get(QUERY_NAME_KEY)].append(get_physical_plan(df))
        return df

    def run_query(session, name):
        with settings(session, {QUERY_NAME_KEY: name, **(options or {})}):
            return record_plan(QUERIES[name](session, data_dir)).toArrow(), "".join(
                plans[name]
            )

    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        max_workers=4
    ) as pool:
        patch.setattr(
            dataframe_cls, "write", property(lambda df: original_write(record_plan(df)))
        )
        patch.setattr(
            dataframe_cls, "checkpoint", lambda df: original_checkpoint(record_plan(df))
        )
        return {
            name: pool.submit(run_query, spark.newSession(), name) for name in names
        }


@pytest.fixture(scope="module")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="module")
def on_given_tables(spark, request, data_dir):
    return submit_selected_queries(spark, request, data_dir)


@pytest.fixture(scope="module")
def on_awkward_tables(spark, request, awkward_dir):
    with pytest.MonkeyPatch.context() as monkeypatch:
        lower_hot_key_threshold(monkeypatch)
        return submit_selected_queries(spark, request, awkward_dir, NO_BROADCAST)


@pytest.fixture(scope="module")
def on_empty_tables(spark, request, tmp_path_factory):
    return submit_selected_queries(
        spark, request, write_tables(tmp_path_factory.mktemp("empty"), empty=True)
    )


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql(on_given_tables, data_dir, name):
    rows, _ = on_given_tables[name].result()
    assert_matches_sql(rows, data_dir, STATEMENTS[name])


@pytest.mark.parametrize("name", QUERIES)
def test_query_plans_avoid_cartesian_joins_and_row_at_a_time_udfs(
    on_given_tables, name
):
    _, plans = on_given_tables[name].result()
    for slow_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert slow_operator not in plans


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql_on_edge_cases_with_salted_joins(
    on_awkward_tables, awkward_dir, name
):
    rows, _ = on_awkward_tables[name].result()
    assert_matches_sql(rows, awkward_dir, STATEMENTS[name])


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables_yield_no_rows_or_zero_totals(on_empty_tables, name):
    zero_totals = {"triangle_count": [(0,)], "approx_triangle_count": [(0, 0, 0, 0.0)]}
    rows, _ = on_empty_tables[name].result()
    assert_rows(rows, zero_totals.get(name, []))
