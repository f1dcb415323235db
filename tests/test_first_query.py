"""Jobs as the first query of a new session, where the optimizer numbers columns from the start."""

import subprocess
import sys

import pyarrow as pa
import pyarrow.parquet as pq

FIRST = """
import sys
from eventflow.plans.requests import visitor_session_activity
from eventflow.session import build_session
spark = build_session("local[12]", "first-query", {"spark.sql.shuffle.partitions": "4", "spark.sql.autoBroadcastJoinThreshold": "-1"})
print("sessions", sorted((r.visitor, r.requests) for r in visitor_session_activity(spark, sys.argv[1]).collect()))
"""


def test_sessions_as_first_query(tmp_path):
    """Requests a minute apart, over many blocks, with an hour of silence in the middle."""
    n = 400
    times = [1_772_409_600_000 + 60_000 * i + 3_600_000 * (i >= 300) for i in range(n)]
    pq.write_table(pa.table({"seq": pa.array(range(n), pa.int64()), "visitor": ["a"] * n, "ip": ["10.0.0.1"] * n, "api": ["/x"] * n,
                             "param": pa.nulls(n, pa.string()), "message": pa.nulls(n, pa.string()), "request_time": pa.array(times, pa.int64()),
                             "cost_time": pa.array([1] * n, pa.int32())}), tmp_path / "request_logs.parquet")
    done = subprocess.run([sys.executable, "-c", FIRST, str(tmp_path)], capture_output=True, text=True, timeout=300)
    assert "sessions [('a', 100), ('a', 300)]" in done.stdout, done.stderr[-2000:]
