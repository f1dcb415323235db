"""Outputs delivered as their own folders, checkpoint requirements of streaming sinks, and the command line."""

import os
import subprocess
import sys
import tempfile

import pytest
from pyspark.sql import functions as F

from eventflow.operators.transforms import split_routes, write_routes
from eventflow.plans import calls
from eventflow.schemas import CALL_LOG
from eventflow.sinks.files import write_call_lines
from eventflow.sinks.queue import publish, token_messages


def test_side_outputs_are_separate_folders(spark, sf0001):
    routed = calls.call_side_output_routes(spark, sf0001)
    out = os.path.join(tempfile.mkdtemp(prefix="routes-"), "routes")
    write_routes(routed, out)
    assert sorted(d for d in os.listdir(out) if d.startswith("route=")) == ["route=fail", "route=success"]
    parts = split_routes(routed, ["success", "fail"])
    back = {r: spark.read.parquet(f"{out}/route={r}") for r in parts}
    for r, df in parts.items():
        assert back[r].count() == df.count() > 0
    assert routed.where(~F.col("route").isin("success", "fail")).count() == 0  # nothing on the main output


def test_stale_rows_as_their_own_output(spark, sf0001):
    routed = calls.ingest_freshness_check(spark, sf0001)
    parts = split_routes(routed, ["stale", "fresh"])
    assert parts["stale"].count() + parts["fresh"].count() == routed.count()
    assert parts["stale"].where(F.col("lag_ms") <= 5000).count() == 0


def test_streaming_sinks_require_a_checkpoint(spark, sf0001):
    stream = spark.readStream.schema(CALL_LOG).parquet(tempfile.mkdtemp())
    with pytest.raises(ValueError):
        write_call_lines(stream.select(*CALL_LOG.names), tempfile.mkdtemp())
    lines = spark.readStream.schema("value string").text(tempfile.mkdtemp())
    with pytest.raises(ValueError):
        publish(token_messages(lines), "tokens", "localhost:9092")


def test_command_line_runs_a_job(sf0001):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "out")
    env = {**os.environ, "PYTHONPATH": root}
    names = subprocess.run([sys.executable, "-m", "eventflow", "list"], capture_output=True, text=True, env=env,
                           cwd=root, timeout=120)
    listed = [line.split()[0] for line in names.stdout.splitlines() if line.strip()]
    assert "longest_success_call_tumbling" in listed
    r = subprocess.run([sys.executable, "-m", "eventflow", "run", "station_filter", "--input", sf0001,
                        "--output", out, "--master", "local[2]"], capture_output=True, text=True, env=env,
                       cwd=root, timeout=300)
    assert r.returncode == 0, r.stderr[-2000:]
    import pyarrow.parquet as pq
    assert pq.read_table(out).num_rows > 0


def test_lateness_outputs_written_separately(spark, sf0001):
    root = tempfile.mkdtemp(prefix="late-")
    n = calls.write_lateness_outputs(spark, sf0001, f"{root}/counts", f"{root}/dropped")
    from tests.compare import same_multiset
    assert same_multiset(spark.read.parquet(f"{root}/counts"), calls.allowed_lateness_success_count(spark, sf0001))
    assert same_multiset(spark.read.parquet(f"{root}/dropped"), calls.late_call_side_output(spark, sf0001))
    assert n["windows"] > 0 and n["dropped"] > 0


def test_jdbc_rows_are_six_text_columns(spark, odd):
    from eventflow.sinks.jdbc import VARCHAR_COLUMNS, as_text_columns
    from eventflow.sources.tables import call_deliveries
    calls_df = call_deliveries(spark, odd)
    rows = as_text_columns(calls_df)
    assert rows.dtypes == [(c, "string") for c in ["sid", "call_out", "call_in", "call_type", "call_time", "duration"]]
    assert VARCHAR_COLUMNS.count("varchar(255)") == 6
    assert rows.count() == calls_df.count()
    # numbers as plain decimal text, nulls kept as nulls
    assert rows.where(~F.col("call_time").rlike("^-?[0-9]+$")).count() == 0
    assert rows.where(F.col("call_out").isNull()).count() == calls_df.where(F.col("call_out").isNull()).count()


def test_library_imports_without_the_entry_module():
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    code = (
        "import importlib, pkgutil, sys\n"
        "class Block:\n"
        "    def find_spec(self, name, path=None, target=None):\n"
        "        if name.split('.')[0] in ('_checks', '__spark_entry__'):\n"
        "            raise ImportError(name)\n"
        "sys.meta_path.insert(0, Block())\n"
        "import eventflow\n"
        "for m in pkgutil.walk_packages(eventflow.__path__, 'eventflow.'):\n"
        "    if not m.name.endswith('__main__'):\n"
        "        importlib.import_module(m.name)\n"
        "print('ok')\n")
    r = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, cwd=root,
                       env={**os.environ, "PYTHONPATH": root}, timeout=120)
    assert r.returncode == 0 and r.stdout.strip() == "ok", r.stderr[-2000:]
