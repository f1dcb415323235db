"""The failure timer on a stream: keyed state with event-time timeouts on the recorded processing-time clock.

Per key, a ``fail`` arms a timer for clock + timeout when none runs; any other event before the deadline
cancels it; later fails change nothing. A key's rows of one micro-batch are folded in order; a deadline that
an event of the same key reaches fires first (the timer wins a tie). Otherwise the deadline is set as the
group's event-time timeout and fires once the stream's watermark (largest clock seen, with no delay) passes
it. Rows must arrive in clock order across micro-batches. To flush timers still pending when the input ends,
append one event with a clock past every deadline (``sentinel_key`` marks it; it emits nothing).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming.state import GroupStateTimeout


def failure_timer_stream(events: DataFrame, key: str, clock: str, order: str, is_fail: str,
                         timeout_ms: int, sentinel_key: str | None = None) -> DataFrame:
    """Alerts (key, alert_time) from a stream with columns ``key``, ``clock`` (timestamp), ``order`` and
    the boolean ``is_fail``."""
    timeout_us = timeout_ms * 1000
    out_schema = f"{key} string, alert_time timestamp"

    def fold(k, batches, state):
        import pandas as pd
        alerts = []
        if state.hasTimedOut:
            alerts.append(state.get[0])
            state.remove()
            deadline = None
        else:
            deadline = state.get[0] if state.exists else None
            pdf = pd.concat(list(batches), ignore_index=True).sort_values(order)
            for t, f in zip(pdf["_t"].tolist(), pdf[is_fail].tolist()):
                if deadline is not None and t >= deadline:
                    alerts.append(deadline)
                    deadline = None
                if f and deadline is None:
                    deadline = t + timeout_us
                elif not f and deadline is not None:
                    deadline = None
            if deadline is None:
                if state.exists:
                    state.remove()
            else:
                state.update((deadline,))
                state.setTimeoutTimestamp(deadline // 1000)
        rows = [] if k[0] == sentinel_key else [(k[0], pd.Timestamp(a, unit="us", tz="UTC")) for a in alerts]
        yield pd.DataFrame(rows, columns=[key, "alert_time"])

    prepared = (events.withWatermark(clock, "0 seconds")
                      .where(F.col(key).isNotNull())
                      .withColumn("_t", F.unix_micros(F.col(clock))))
    return prepared.groupBy(key).applyInPandasWithState(
        fold, out_schema, "deadline long", "append", GroupStateTimeout.EventTimeTimeout)
