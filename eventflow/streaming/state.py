"""Per-row keyed state on streams: running sums, retract changelogs, new maxima and count windows.

Spark's streaming aggregates emit one row per key per trigger; these operators emit per input row, as the
batch forms in ``eventflow.plans.calls`` do. Each uses ``groupBy(key).applyInPandasWithState``: a key's rows
of one micro-batch are sorted by the order column and folded from the key's saved state, which lives in the
checkpoint. Rows must reach the stream in order across micro-batches (files or offsets in order); within a
micro-batch any order is fine. A key's rows of one micro-batch are held together, so the trigger size
(``maxFilesPerTrigger`` / ``maxOffsetsPerTrigger``) bounds that memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupStateTimeout

KINDS = ("running_sum", "retract_count", "new_max", "count_window", "count_trigger")


def keyed_fold(stream: DataFrame, key: str, order: str | list[str], value: str, kind: str,
               size: int = 2) -> DataFrame:
    """Fold each key's rows in ``order`` (one column or several) with per-key state.

    * ``running_sum``: (key, order, total) after each row; a null value adds nothing.
    * ``retract_count``: the running count as a retract changelog (key, order, is_insert, count).
    * ``new_max``: (key, order, value) for rows whose value exceeds the key's earlier maximum.
    * ``count_window``: (key, window_no, avg) for every complete group of ``size`` consecutive rows.
    * ``count_trigger``: (key, window_no, total): the sum of ``value`` emitted and cleared whenever the
      ``size``-th row since the last emission arrives; an unfinished group emits nothing.

    Per-row outputs carry the first order column.
    """
    order_cols = [order] if isinstance(order, str) else list(order)
    order = order_cols[0]
    if kind not in KINDS:
        raise ValueError(f"kind must be one of {KINDS}")
    schemas = {
        "running_sum": f"{key} string, {order} long, total long",
        "retract_count": f"{key} string, {order} long, is_insert boolean, count long",
        "new_max": f"{key} string, {order} long, max_value long",
        "count_window": f"{key} string, window_no long, avg double",
        "count_trigger": f"{key} string, window_no long, total long",
    }
    state_schema = "a long, b long, c long"

    def fold(k, batches, state):
        import pandas as pd
        pdf = pd.concat(list(batches), ignore_index=True).sort_values(order_cols)
        a, b, c = state.get if state.exists else (0, 0, None)
        rows = []
        for o, v in zip(pdf[order].tolist(), pdf[value].tolist()):
            v = None if pd.isna(v) else int(v)
            if kind == "running_sum":
                a += v or 0
                rows.append((k[0], o, a))
            elif kind == "retract_count":
                if a > 0:
                    rows.append((k[0], o, False, a))
                a += 1
                rows.append((k[0], o, True, a))
            elif kind == "new_max":
                if v is not None and (c is None or v > c):
                    c = v
                    rows.append((k[0], o, v))
            elif kind == "count_window":
                a, b = a + 1, b + (v or 0)
                if a % size == 0:
                    rows.append((k[0], a // size, (b - (c or 0)) / size))
                    c = b
            else:
                a, b = a + 1, b + (v or 0)
                if a % size == 0:
                    rows.append((k[0], a // size, b))
                    b = 0
        state.update((a, b, c))
        cols = [f.split(" ")[0] for f in schemas[kind].split(", ")]
        yield pd.DataFrame(rows, columns=cols)

    return stream.groupBy(key).applyInPandasWithState(
        fold, schemas[kind], state_schema, "append", GroupStateTimeout.NoTimeout)
