"""Event-sequence patterns on a stream, exact when no event arrives later than a stated delay.

Per key, qualifying events are buffered in keyed state and released in (event time, order) order once the
stream's watermark (largest event time seen minus ``max_delay_ms``) has reached them: a later arrival cannot
come before them, so their order is final. Each released event is matched with the ``n - 1`` released before
it (relaxed contiguity, overlapping matches), the same rule as
``eventflow.operators.patterns.sequence_matches``; only those ``n - 1`` are kept afterwards. Events later than
``max_delay_ms`` would be dropped by the watermark, so choose the delay above the feed's worst lateness. To
release what is still buffered when the input ends, append one event with a time past every other
(``sentinel_key`` marks it; it matches nothing).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.streaming.state import GroupStateTimeout


def sequence_stream(events: DataFrame, key: str, time_col: str, order_col: str, qualifies: Column, n: int,
                    within_ms: int, fields: dict[str, str], max_delay_ms: int,
                    sentinel_key: str | None = None) -> DataFrame:
    """Matches as rows ``key`` plus, for each step ``i`` in 1..n, every field of ``fields`` (name -> Spark
    type, integers or strings) suffixed with ``i``. ``time_col`` holds epoch milliseconds and must be among
    ``fields`` when wanted in the output."""
    names = list(fields)
    schema = ", ".join([f"{key} string"] + [f"{f}{i} {fields[f]}" for i in range(1, n + 1) for f in names])
    columns = [key] + [f"{f}{i}" for i in range(1, n + 1) for f in names]

    def fold(k, batches, state):
        import json
        import pandas as pd
        pending, tail = (json.loads(state.get[0]), json.loads(state.get[1])) if state.exists else ([], [])
        if not state.hasTimedOut:
            for pdf in batches:
                for rec in pdf.to_dict("records"):
                    pending.append([int(rec["_t"]), int(rec["_o"]), [rec[f] for f in names]])
        wm = state.getCurrentWatermarkMs()
        pending.sort(key=lambda r: (r[0], r[1]))
        ready = [r for r in pending if r[0] <= wm]
        pending = [r for r in pending if r[0] > wm]
        out = []
        for r in ready:
            tail.append(r)
            if len(tail) >= n and tail[-1][0] - tail[-n][0] < within_ms:
                out.append([k[0]] + [v for step in tail[-n:] for v in step[2]])
            tail = tail[-(n - 1):]
        state.update((json.dumps(pending, default=int), json.dumps(tail, default=int)))
        if pending:
            state.setTimeoutTimestamp(pending[0][0])
        if k[0] == sentinel_key:
            out = []
        yield pd.DataFrame(out, columns=columns)

    timed = events.withColumn("_ts", F.timestamp_millis(time_col)).withWatermark("_ts", f"{max_delay_ms} milliseconds")
    q = (timed.where(qualifies & F.col(key).isNotNull())
              .select(key, F.col(time_col).alias("_t"), F.col(order_col).alias("_o"), *names, "_ts"))
    return q.groupBy(key).applyInPandasWithState(
        fold, schema, "pending string, tail string", "append", GroupStateTimeout.EventTimeTimeout)


def slow_request_stream(requests: DataFrame, slow_ms: int = 3000, within_ms: int = 60_000,
                        max_delay_ms: int = 600_000, sentinel_key: str | None = None) -> DataFrame:
    """Three requests slower than ``slow_ms`` per endpoint within ``within_ms``: api, seqs, times, costs."""
    m = sequence_stream(requests, "api", "request_time", "seq", F.col("cost_time") > slow_ms, 3, within_ms,
                        {"seq": "long", "request_time": "long", "cost_time": "int"}, max_delay_ms, sentinel_key)
    return m.select("api", "seq1", "seq2", "seq3",
                    *[F.col(f"request_time{i}").alias(f"time{i}") for i in (1, 2, 3)],
                    *[F.col(f"cost_time{i}").alias(f"cost{i}") for i in (1, 2, 3)])


def triple_fail_stream(calls: DataFrame, within_ms: int = 60_000, max_delay_ms: int = 7 * 3_600_000,
                       sentinel_key: str | None = None) -> DataFrame:
    """Three failed calls per callee within ``within_ms`` of event time: call_in, seqs, first and last time."""
    m = sequence_stream(calls, "call_in", "call_time", "seq", F.col("call_type") == "fail", 3, within_ms,
                        {"seq": "long", "call_time": "long"}, max_delay_ms, sentinel_key)
    return m.select("call_in", "seq1", "seq2", "seq3", F.col("call_time1").alias("time1"),
                    F.col("call_time3").alias("time3"))
