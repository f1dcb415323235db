"""Physical-plan checks: native jobs stay in the JVM, filters and projections reach the scan, and ordered
scans never put the whole input into one unpartitioned window."""

import re

import pytest

from eventflow.plans import calls
from tests.test_oracle import JOBS

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
# jobs that run a small per-partition Python function on purpose
PYTHON_JOBS = {"callee_failure_timer_alert"}


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(set(JOBS) - {"stream_word_count", "exactly_once_call_sink",
                                                     "hourly_call_file_archive", "rolling_call_file_sink"}))
def test_no_python_on_native_jobs(spark, sf0001, name):
    p = plan(JOBS[name](spark, sf0001))
    assert not any(n in p for n in PYTHON_NODES), name


def test_filter_and_projection_reach_the_scan(spark, sf0001):
    p = plan(calls.station_filter(spark, sf0001))
    assert "PushedFilters: [IsNotNull(sid), EqualTo(sid,BS-00017)]" in p
    p = plan(calls.station_call_time_projection(spark, sf0001))
    assert re.search(r"ReadSchema: struct<seq:bigint,sid:string,call_time:bigint>", p)


def _windows_without_keys(p: str) -> int:
    """Window operators whose plan line lists an order but no partition keys."""
    n = 0
    for line in p.split("\n"):
        if "Window [" in line and "windowspecdefinition" in line:
            tail = line.rsplit(") AS ", 1)[-1]
            if tail.count("], [") == 1:
                n += 1
    return n


def test_blocked_scans_have_no_global_window_over_rows(spark, sf0001):
    jobs = [
        calls.call_disorder_audit(spark, sf0001, block_width=1000),
        calls.longest_success_call(spark.read.parquet(f"{sf0001}/call_logs.parquet"), 10_000, 20, None,
                                   block_width=1000),
    ]
    for df in jobs:
        p = plan(df)
        # the only window without partition keys runs over the block table, fed by an aggregate
        assert _windows_without_keys(p) == 1
        assert "Exchange SinglePartition" in p
        idx = p.index("Exchange SinglePartition")
        assert "Aggregate" in p[idx: idx + 400]


@pytest.mark.parametrize("job,schema", [
    (calls.call_time_localize, "struct<seq:bigint,call_time:bigint>"),
    (calls.running_duration_sum, "struct<seq:bigint,sid:string,duration:bigint>"),
    (calls.station_call_count, "struct<seq:bigint,sid:string>"),
])
def test_only_needed_columns_are_read(spark, sf0001, job, schema):
    assert f"ReadSchema: {schema}" in plan(job(spark, sf0001))
