"""Shared fixtures for the Spark session, data directories and catalog query results."""

import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from tallyline import catalog
from tallyline.session import build_session
from tallyline.sources.readers import from_rows
from tests import awkward_tables
from tests.support import Result, recording_plans


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # A zone with DST and a 45-minute offset exposes any result that depends on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("tests", "local[*]", spark_conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory):
    """Return the directories of the `realistic`, `awkward` (small, edge-case) and `empty` datasets."""
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    empty_dir = tmp_path_factory.mktemp("empty")
    awkward_tables.write(edge_case_dir, awkward_tables.build())
    awkward_tables.write(empty_dir, {})
    return _DataDirs(awkward=str(edge_case_dir), empty=str(empty_dir))


class _DataDirs(dict):
    def __missing__(self, name):
        """Resolve the realistic dataset lazily, so only tests that use it require `TEST_DATA_DIR`."""
        return os.path.join(os.environ["TEST_DATA_DIR"], {"realistic": "sf0.01"}[name])


@pytest.fixture(scope="module")
def results(request, spark, data_dirs):
    """Yield query result futures for the module's selected tests. These small queries finish sooner concurrently."""
    tests = [
        item
        for item in request.session.items
        if item.module is request.module and "result" in item.fixturenames
    ]
    required_keys = dict.fromkeys(
        (item.callspec.params["query"], item.callspec.params["tables"])
        for item in tests
    )
    queries = catalog.queries()
    futures = {}
    pool = ThreadPoolExecutor(6)

    def run_without_auto_broadcast(query, baseline_future):
        """Run the query on the edge-case tables with auto-broadcast disabled, to exercise large-table join plans.

        Reuse the baseline result if it had no broadcast, since the plan would not change.
        """
        if not any(
            "BroadcastExchange" in plan for plan in baseline_future.result().plans
        ):
            return baseline_future.result()
        session = spark.newSession()
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        return Result.of(query, session, data_dirs["awkward"])

    def submit_query(name, tables):
        if (name, tables) not in futures and tables == "unbroadcast":
            futures[name, tables] = pool.submit(
                run_without_auto_broadcast, queries[name], submit_query(name, "awkward")
            )
        elif (name, tables) not in futures:
            futures[name, tables] = pool.submit(
                lambda: Result.of(queries[name], spark, data_dirs[tables])
            )
        return futures[name, tables]

    with recording_plans(spark):
        yield {
            key: submit_query(*key)
            for key in sorted(required_keys, key=lambda key: key[1] == "unbroadcast")
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(results, query, tables):
    """Return the query result for the test's `query` and `tables` parameters."""
    return results[query, tables].result()


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from a schema and literal rows."""
    return lambda schema, rows: from_rows(spark, rows, schema)


@pytest.fixture
def settings(spark):
    """Return a context manager that temporarily overrides the Spark session configuration."""

    @contextmanager
    def override_conf(overrides):
        original_conf = {key: spark.conf.get(key) for key in overrides}
        try:
            for key, value in overrides.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_conf.items():
                spark.conf.set(key, value)

    return override_conf
