"""Tests that each deterministic job matches its brute-force implementation and, if it has one, its reference SQL."""

from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime

import duckdb
import pytest

from gistmill.cluster.joins import BROADCAST_BYTES_SETTING, MIN_ROWS_PER_SALT_SETTING
from gistmill.cluster.session import configured
from gistmill.plans import discover_jobs, corpus_sql, forum_sql
from gistmill.sources.schemas import TABLE_SCHEMAS
from tests.brute_force import corpus, forum, streams, texts
from tests.brute_force.data import ReferenceDataset
from tests.helpers import assert_rows_equal
from tests.odd_tables import write_table

JOBS = discover_jobs()
REFERENCE_IMPLEMENTATIONS = {
    name: getattr(module, name)
    for module in (texts, corpus, forum, streams)
    for name in JOBS
    if hasattr(module, name)
}
REFERENCE_SQL = {
    name: sql
    for module in (corpus_sql, forum_sql)
    for name in JOBS
    if (sql := vars(module).get(name.upper()))
}

# Run the edge-case dataset with broadcast joins disabled and a session time zone far from UTC.
SPARK_CONF_BY_DATASET = {
    "odd": {
        BROADCAST_BYTES_SETTING: "-1",
        MIN_ROWS_PER_SALT_SETTING: "1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
}
MAX_CONCURRENT_JOBS = 4


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in TABLE_SCHEMAS:
        write_table(data_dir, name, [])
    return ReferenceDataset(data_dir)


@pytest.fixture(scope="module")
def runs(request, spark):
    """Submit the jobs needed by the selected tests and yield their futures, keyed by job name and dataset.

    Query planning dominates the runtime of jobs this small, so several run concurrently.
    """

    def run_job(name, data_dir, conf):
        session = spark.newSession()
        with configured(session, conf):
            return JOBS[name](session, data_dir).toArrow()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    yield {
        (name, tables): pool.submit(
            run_job,
            name,
            request.getfixturevalue(tables).folder,
            SPARK_CONF_BY_DATASET.get(tables, {}),
        )
        for name, tables in dict.fromkeys(
            (params["name"], params["tables"]) for params in selected_params
        )
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(runs, name, tables):
    return runs[name, tables].result()


@pytest.fixture
def data(request, tables):
    return request.getfixturevalue(tables)


def run_duckdb_query(sql, data_dir):
    def localize_to_utc(value):
        return value.replace(tzinfo=UTC) if isinstance(value, datetime) else value

    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        relation = conn.sql(sql)
        return relation.columns, [
            tuple(map(localize_to_utc, row)) for row in relation.fetchall()
        ]


@pytest.mark.parametrize("tables", ["sample", "odd"])
@pytest.mark.parametrize("name", REFERENCE_IMPLEMENTATIONS)
def test_rows_match_brute_force(name, result, data):
    assert result.num_rows > 0
    assert_rows_equal(result, REFERENCE_IMPLEMENTATIONS[name](data))


@pytest.mark.parametrize("tables", ["sample"])
@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_rows_and_columns_match_reference_sql(name, result, data):
    expected_columns, expected_rows = run_duckdb_query(REFERENCE_SQL[name], data.folder)
    assert result.column_names == expected_columns
    assert_rows_equal(result, expected_rows)


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", JOBS)
def test_handles_empty_input_tables(name, result, data):
    assert_rows_equal(
        result,
        (
            REFERENCE_IMPLEMENTATIONS[name](data)
            if name in REFERENCE_IMPLEMENTATIONS
            else []
        ),
    )
