"""Compare job results with reference SQL or a sequential, row-by-row implementation."""

from __future__ import annotations

import inspect
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tablewarden.plans.staging import stage
from tablewarden.smarthome import JOBS, expected_sql
from tablewarden.sources.store import Store
from tests import sequential
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    load_inputs,
    write_inputs,
)

SQL = expected_sql()
SEQUENTIAL_REFERENCES = {
    "account_merge": sequential.account_merge,
    "account_sharing_components": sequential.account_sharing_components,
    "device_append_statements": sequential.device_append_statements,
    "model_repair": sequential.model_repair,
    "quota_admission_live": sequential.quota_admission_live,
    "stored_views_follow_writes": sequential.stored_views_follow_writes,
    "stream_joined_view_upkeep": sequential.stream_joined_view_upkeep,
    "stream_live_quota": sequential.quota_admission_live,
    "transaction_replay": sequential.transaction_replay,
}
# (dataset, broadcast threshold) pairs that trigger the query plans for small tables, small batches
# against large tables, and inputs that are all large.
PLANS = {"small": ("odd", "10m"), "mixed": ("sample", "150k"), "large": ("odd", "-1")}
# Streaming jobs, plus batch jobs whose runs are keyed by feed delivery.
FEED_JOBS = [
    name
    for name, job in JOBS.items()
    if re.search(
        r'inbox|Run\([^)]*(_change"|_request"|_import"|feed)', inspect.getsource(job)
    )
]


@pytest.fixture(scope="module")
def stores(tmp_path_factory):
    return tmp_path_factory.mktemp("stores")


@pytest.fixture(scope="module")
def runs(request, spark, stores):
    """Run the jobs for all selected tests six at a time, since one small job leaves cores idle."""

    def run_job(name: str, input_dir: str, threshold: str) -> tuple:
        session = spark.newSession()
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        output_args = [str(stores / threshold / name)] if name in FEED_JOBS else []
        return stage(JOBS[name](session, input_dir, *output_args)), input_dir

    pool, futures = ThreadPoolExecutor(6), {}
    for item in request.session.items:
        if item.parent is request.node:
            case = name, plans = (
                item.callspec.params["name"],
                item.callspec.params["plans"],
            )
            dataset, threshold = PLANS[plans]
            if case not in futures:
                input_dir = request.getfixturevalue(f"{dataset}_dir")
                futures[case] = pool.submit(run_job, name, input_dir, threshold)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("plans", PLANS)
@pytest.mark.parametrize("name", SQL)
def test_job_matches_sql(runs, plans, name):
    result, input_dir = runs[name, plans].result()
    assert_matches_sql(result, SQL[name], input_dir)


@pytest.mark.parametrize("plans", PLANS)
@pytest.mark.parametrize("name", SEQUENTIAL_REFERENCES)
def test_job_matches_sequential_reference(runs, plans, name):
    result, input_dir = runs[name, plans].result()
    assert_same_rows(result, SEQUENTIAL_REFERENCES[name](load_inputs(input_dir)))


@pytest.mark.parametrize("plans", ["large"])
@pytest.mark.parametrize(
    "name", sorted(JOBS.keys() - {*SQL, *SEQUENTIAL_REFERENCES, "full_write_replay"})
)
def test_job_without_reference_returns_rows_with_broadcast_disabled(runs, plans, name):
    result, _ = runs[name, plans].result()
    assert not result.isEmpty()


@pytest.mark.parametrize("plans", ["small"])
@pytest.mark.parametrize("name", FEED_JOBS)
def test_feed_redelivered_in_new_files_commits_nothing(
    spark, runs, stores, plans, name
):
    _, input_dir = runs[name, plans].result()
    out_dir = str(stores / PLANS[plans][1] / name)
    version = Store(spark, out_dir).version
    reordered = {table: rows[::-1] for table, rows in load_inputs(input_dir).items()}
    JOBS[name](spark, write_inputs(stores / "copies" / name, **reordered), out_dir)
    assert Store(spark, out_dir).version == version
