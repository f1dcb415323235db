"""Running aggregates over a stream equal those over the table, whatever order its files are read in."""

import pytest
from pyspark.sql import functions as F

from eventflow.operators.scan import Running
from eventflow.plans import calls, streams
from eventflow.streaming.running import RunningTotals
from tests.compare import same_multiset


@pytest.fixture(scope="module")
def in_files(spark, sf0001, tmp_path_factory):
    """The calls in nine files, of which every two neighbours overlap in ``seq``."""
    folder = str(tmp_path_factory.mktemp("calls"))
    table = spark.read.parquet(f"{sf0001}/call_logs.parquet")
    width = table.agg(F.max("seq")).first()[0] // 8 + 1
    part = F.floor((F.col("seq") + F.pmod(F.xxhash64("seq"), F.lit(width // 2))) / width)
    table.repartitionByRange(9, part).write.parquet(f"{folder}/call_logs.parquet")
    return folder


@pytest.mark.parametrize("stream, table", [(streams.running_duration_sum_stream, calls.running_duration_sum),
                                           (streams.station_max_changelog_stream, calls.station_max_upsert_changelog)])
def test_stream_equals_table(spark, in_files, sf0001, stream, table):
    assert same_multiset(stream(spark, in_files, max_files=3), table(spark, sf0001))


def test_batches_that_run_again_and_odd_rows(spark, tmp_path):
    """A key with null values only, null keys, a key that pauses, and an empty batch."""
    batches = [[("a", 1, 5), ("a", 2, None), ("b", 3, None), (None, 4, 7)], [], [("b", 5, None), ("c", 6, 1)], [("a", 7, 2), ("b", 8, 4), ("a", None, 9)]]
    specs = [Running("total", "sum", "v"), Running("n", "count", F.lit(1)), Running("before", "max", "v", inclusive=False)]
    running = RunningTotals(str(tmp_path), ["k"], "at", specs)
    run = running.process()
    for number, rows in enumerate(batches):
        for _ in range(2):
            run(spark.createDataFrame(rows, "k string, at long, v long"), number)
    found = sorted((r.at, r.k, r.total, r.n, r.before) for r in running.output.read_all(spark).collect())
    assert found == [(1, "a", 5, 1, None), (2, "a", 5, 2, 5), (3, "b", None, 1, None), (5, "b", None, 2, None), (6, "c", 1, 1, None),
                     (7, "a", 7, 3, 5), (8, "b", 4, 3, None)]
