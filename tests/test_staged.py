"""The staged append holds every delivery once, wherever it was stopped."""

from collections import Counter

import pytest

from eventflow.schemas import CALL_FIELDS, CALL_LOG
from eventflow.sinks.staged import StagedStore, start_staged_append
from eventflow.streaming.runner import await_done


class Stopped(Exception):
    pass


def call(seq: int, sid: str = "BS-1") -> tuple:
    return seq, sid, None, " 0139\t", "Success", 1_700_000_000_000 + seq, seq % 7, None


@pytest.fixture(scope="module")
def files(spark, tmp_path_factory):
    """Made-up calls in three files: replays within and across them, two fields that are too long, and a field at the limit."""
    root = tmp_path_factory.mktemp("calls")
    parts = [[call(0), call(1), call(1), call(2, "x" * 256)], [call(1), call(3, "y" * 255), call(2, "x" * 256)],
             [call(0), call(4), call(5, "é" * 256)]]
    for i, rows in enumerate(parts):
        spark.createDataFrame(rows, CALL_LOG).coalesce(1).write.mode("append").parquet(f"{root}/calls")
    return f"{root}/calls", {r[0]: r for part in parts for r in part}


def run(spark, store, files, load: str, checkpoint) -> None:
    stream = spark.readStream.schema(CALL_LOG).option("maxFilesPerTrigger", 1).parquet(files)
    await_done(start_staged_append(stream, store, load, str(checkpoint)))


def rows_of(spark, name: str) -> Counter:
    spark.catalog.refreshTable(name)
    return Counter(map(tuple, spark.table(name).collect()))


@pytest.mark.parametrize("step", range(9))
def test_a_stop_at_any_step_loses_and_repeats_nothing(spark, files, tmp_path, monkeypatch, step):
    """Each batch writes, may move rejects, moves rows, and is then noted in the checkpoint. The job stops before or after
    every move, and before it writes."""
    path, calls = files
    name, store, done = f"station_log_{step}", StagedStore(spark, str(tmp_path / "store")), []
    store.create_table(name)
    move, known = store._move, store.known

    def step_or_stop(action, *args):
        if len(done) == step:
            done.append("stopped")
            raise Stopped
        done.append(action)
        return action(*args)

    monkeypatch.setattr(store, "known", lambda *a: step_or_stop(known, *a) if a[0] == "target" else known(*a))
    monkeypatch.setattr(store, "_move", lambda *a: (step_or_stop(move, *a), step_or_stop(lambda: None)))
    for _ in range(3):
        try:
            run(spark, store, path, "nightly", tmp_path / "ckpt")
            break
        except Exception as error:
            assert "Stopped" in str(error)
    assert "stopped" in done and store.progress("nightly") == [0, 1, 2]
    want = Counter(tuple(None if v is None else str(v) for v in c[1:7]) for c in calls.values() if len(c[1]) <= 255)
    assert rows_of(spark, name) == want
    assert sorted(r.seq for r in store.known("rejects", 0, 100).collect()) == [2, 5]


def test_loads_have_their_own_progress(spark, files, tmp_path):
    """A second load has the same batch numbers: its new calls are added, its replays aren't."""
    path, _ = files
    store = StagedStore(spark, str(tmp_path / "store"))
    store.create_table("station_log_loads")
    assert spark.table("station_log_loads").columns == CALL_FIELDS
    assert {r.data_type for r in spark.sql("DESCRIBE station_log_loads").collect()} == {"varchar(255)"}
    run(spark, store, path, "first", tmp_path / "ckpt")
    before = rows_of(spark, "station_log_loads")
    assert store.append(spark.createDataFrame([call(1), call(70), call(70)], CALL_LOG), "second", 0)
    assert not store.append(spark.createDataFrame([call(71)], CALL_LOG), "second", 0)
    assert rows_of(spark, "station_log_loads") - before == Counter([tuple(None if v is None else str(v) for v in call(70)[1:7])])
    run(spark, store, path, "third", tmp_path / "ckpt-3")
    assert rows_of(spark, "station_log_loads").total() == before.total() + 1
