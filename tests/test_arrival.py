"""Streams over many part files in no order give the rows of their batch jobs."""

import os
import random

import pytest
from pyspark.sql import functions as F

from eventflow.plans import calls, streams
from eventflow.schemas import CALL_LOG
from eventflow.streaming.arrival import in_arrival_order
from eventflow.streaming.runner import ChangedGroups
from tests.compare import same_multiset


@pytest.fixture(scope="module")
def mixed_files(spark, sf0001, tmp_path_factory):
    """The tables as 130 part files each, every file a range of seq, written in shuffled order, with replays in other files."""
    root = tmp_path_factory.mktemp("mixed")
    for name in ("call_logs", "request_logs"):
        table = spark.read.parquet(f"{sf0001}/{name}.parquet")
        table.union(table.where("seq % 1700 = 0")).repartitionByRange(130, "seq", F.rand(1)).write.parquet(f"{root}/{name}.parquet")
        files = sorted(f for f in os.listdir(f"{root}/{name}.parquet") if f.startswith("part-"))
        random.Random(3).shuffle(files)
        for i, file in enumerate(files):
            os.utime(f"{root}/{name}.parquet/{file}", (1.7e9 + i, 1.7e9 + i))
    return str(root)


def test_ranges_rise_and_replays_add_nothing(spark, tmp_path):
    """Made-up calls in files that overlap; then the whole input is replayed in new files beside new calls."""
    folder = tmp_path / "call_logs.parquet"

    def write(name: str, seqs: list[int], age: int) -> None:
        rows = [(s, "s", None, None, "success", s, 1, None) for s in seqs]
        spark.createDataFrame(rows, CALL_LOG).coalesce(1).write.parquet(str(tmp_path / name))
        folder.mkdir(exist_ok=True)
        part = next((tmp_path / name).glob("part-*"))
        part.rename(folder / f"{name}.parquet")
        os.utime(folder / f"{name}.parquet", (1.7e9 + age, 1.7e9 + age))

    handed: list[tuple[int, list[int]]] = []

    def note(batch, batch_id: int) -> None:
        handed.append((batch_id, sorted(r.seq for r in batch.select("seq").collect())))

    def run() -> list[int]:
        handed.clear()
        in_arrival_order(spark, str(tmp_path), "call_logs", path=str(tmp_path / "order"), max_files=1).run(note, str(tmp_path / "ckpt"))
        seen = [s for _, part in handed for s in part]
        assert seen == sorted(set(seen))
        return seen

    for age, (name, seqs) in enumerate([("c", [700, 900, 700]), ("a", [0, 100, 100, 500]), ("d", [1000]), ("b", [200, 300, 700])]):
        write(name, seqs, age)
    assert run() == [0, 100, 200, 300, 500, 700, 900, 1000]
    assert [len(part) for _, part in handed] == [0, 2, 0, 6]
    write("e", [0, 300, 1000], 10)
    write("f", [1100, 900], 11)
    assert run() == [1100]
    write("g", [100, 900], 12)  # nothing but replays
    assert run() == []
    write("h", [1100, 1101], 13)
    assert run() == [1101]


def test_deliveries_are_cached_only_by_processes_that_read_them_again(spark, sf0001, tmp_path):
    cached = []
    in_arrival_order(spark, sf0001, "call_logs").run(lambda batch, _: cached.append(batch.storageLevel.useMemory), str(tmp_path))
    assert cached == [False]


def test_append_and_counting_streams_over_mixed_files(spark, mixed_files):
    """Nothing is lost or counted twice, and no query remembers single deliveries."""
    count = streams.station_call_count_stream(spark, mixed_files)
    assert same_multiset(count, calls.station_call_count(spark, mixed_files).select(count.columns))
    fails = streams.fail_calls_renamed_stream(spark, mixed_files)
    assert same_multiset(fails, calls.fail_calls_renamed(spark, mixed_files).select(fails.columns))


def test_a_batch_rewrites_only_the_buckets_of_changed_groups(spark, tmp_path):
    """Made-up maxima of a thousand groups, then batches that change one, none, and a null group."""
    groups = ChangedGroups(str(tmp_path), ["sid"], "top", buckets=16)
    batches = [[(f"s{i}", i) for i in range(1000)], [("s5", 7000), ("s6", 6)], [("s5", 7000)], [(None, 1), ("new", 2)]]
    for i, rows in enumerate(batches):
        groups.write(spark.createDataFrame(rows, "sid string, top long"), i)
    written = [sorted(p.name for p in (tmp_path / "latest" / f"batch_id={i}").glob("bucket=*")) for i in range(4)]
    assert [len(w) for w in written[:3]] == [16, 1, 0] and len(written[3]) in (1, 2)
    assert [groups.changes.read_all(spark).where(f"batch_id = {i}").count() for i in range(4)] == [1000, 1, 0, 2]
    want = dict(batches[0]) | dict(batches[1]) | dict(batches[3])
    assert dict(map(tuple, groups.read_latest(spark).select("sid", "top").collect())) == want
    held = {r.bucket: r.holder for r in groups.holders.read_all(spark).where("batch_id = 3").collect()}
    latest = groups._buckets(spark, held, spark.createDataFrame([], "sid string, top long"))
    assert dict(map(tuple, latest.collect())) == want
