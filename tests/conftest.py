"""Shared fixtures for the Spark session, input tables and query results.

By default, tests use the smallest sample tables under ``TEST_DATA_DIR`` plus the edge-case rows
from ``awkward_tables``. Set ``TEST_TABLES`` to run against a different table directory.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from tests.awkward_tables import write_edge_case_tables
from tests.support import Tables, get_sample_dir
from trainyard.session import build_session

# Test runs are too short for the JVM's optimising JIT compiler to pay off.
_JVM_OPTIONS = (
    "-Xmx4g -XX:TieredStopAtLevel=1 -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"
)
_MAX_CONCURRENT_QUERIES = 5


def pytest_collection_modifyitems(items: list[pytest.Item]) -> None:
    """Order query tests last so other tests run while the queries execute in the background."""
    items.sort(key=lambda item: item.get_closest_marker("query") is not None)


@pytest.fixture(scope="session", autouse=True)
def start_queries_early(request: pytest.FixtureRequest) -> None:
    if any(item.get_closest_marker("query") for item in request.session.items):
        request.getfixturevalue("running_queries")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    os.environ.setdefault("_JAVA_OPTIONS", _JVM_OPTIONS)
    spark_conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.default.parallelism": "3",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the session time zone, so test with an unusual one.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("trainyard-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tables(tmp_path_factory: pytest.TempPathFactory) -> Tables:
    if "TEST_TABLES" in os.environ:
        return Tables(os.environ["TEST_TABLES"])
    table_dir = tmp_path_factory.mktemp("tables")
    write_edge_case_tables(get_sample_dir("sf0.001"), table_dir)
    return Tables(table_dir)


@pytest.fixture(scope="session")
def running_queries(
    request: pytest.FixtureRequest, spark: SparkSession, tables: Tables
) -> Iterator[dict[tuple, Future]]:
    """Submit the queries of all selected tests and yield their futures, keyed by marker arguments.

    Small queries spend most of their time waiting, so several run concurrently.
    """

    def run_query(query: Callable, scale: str | None) -> pa.Table:
        df = query(spark, str(get_sample_dir(scale)) if scale else tables.folder)
        plan = df._jdf.queryExecution().executedPlan().toString()
        return df.toArrow().replace_schema_metadata({"plan": plan})

    markers = (item.get_closest_marker("query") for item in request.session.items)
    unique_query_args = dict.fromkeys(marker.args for marker in markers if marker)
    pool = ThreadPoolExecutor(_MAX_CONCURRENT_QUERIES)
    yield {args: pool.submit(run_query, *args) for args in unique_query_args}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(
    request: pytest.FixtureRequest, running_queries: dict[tuple, Future]
) -> pa.Table:
    """Return the result for the test's ``query`` marker, with the physical plan as metadata."""
    return running_queries[request.node.get_closest_marker("query").args].result()


@pytest.fixture
def rows(result: pa.Table) -> list[dict]:
    """Return the query result as a list of dicts."""
    return result.to_pylist()
