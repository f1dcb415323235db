"""Micro-batches in arrival order, each delivery once, whatever order a stream's files are read in.

A file stream hands over files by their age, not by the deliveries inside. ``ArrivalOrder`` sits between the stream and the
job: it holds deliveries back while a file that hasn't been read yet may hold an earlier one. What it lets go is a range of
the order column, larger than all before, in which no delivery is missing. All copies of a replayed delivery fall into one
range and collapse there, and what comes from below the last range is a replay of something handed on before. So no memory of
single deliveries is needed: the state is one row for each micro-batch.

``each_once`` runs that as a first stage and gives the deliveries as a stream again, for jobs that keep Spark's own state.

Held deliveries lie in files by micro-batch and are read again only when their range is due. With files in order hardly
anything is held; with fully mixed files, everything is until the last one has been read.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from eventflow.session import scratch_dir
from eventflow.sources.tables import is_directory, read_table, table_stream
from eventflow.streaming.runner import BatchTable, await_done

_FILE = "arrival_file"
_STATE = "released long, low long, high long"
Process = Callable[[DataFrame, int], None]


@dataclass
class ArrivalOrder:
    """``stream`` has the deliveries of files and the path of each row's file; ``lows`` has, for every file that is there when
    the stream starts, the smallest value of ``order``. ``keys`` identify a delivery. State and held rows go to ``path``."""

    stream: DataFrame
    lows: DataFrame
    order: str
    keys: list[str]
    path: str

    def wrap(self, process: Process) -> Process:
        """A function for ``foreachBatch`` that calls ``process`` with ranges of deliveries in order. It is called for every
        micro-batch, with an empty range if nothing is due yet. A micro-batch that runs again hands on the same rows.

        The rows aren't cached: a ``process`` that reads them several times persists what it needs of them."""
        held, files, state = (BatchTable(f"{self.path}/{name}") for name in ("held", "files", "state"))

        def ordered(batch: DataFrame, batch_id: int) -> None:
            spark = batch.sparkSession
            past = [] if batch_id == 0 else state.read_all(spark, f"{_STATE}, batch_id int").where(
                F.col("batch_id") < batch_id).orderBy("batch_id").collect()
            released = past[-1]["released"] if past else None
            batch = batch.persist()
            files.write(batch.groupBy(_FILE).agg(F.max(self.order).cast("long").alias("high")), batch_id)
            read = files.read_all(spark, f"{_FILE} string, high long, batch_id int").where(F.col("batch_id") <= batch_id)
            due = self.lows.join(read, _FILE, "left_anti").agg(F.min("low")).first()[0]
            rows, place = batch.drop(_FILE), F.col(self.order)
            new = F.lit(True) if released is None else place >= released
            waiting = rows.where(new & (F.lit(False) if due is None else place >= due))
            held.write(waiting, batch_id)
            low, high = waiting.agg(F.min(self.order), F.max(self.order)).first()
            earlier = [p["batch_id"] for p in past if p["low"] is not None and p["high"] >= (released or p["low"])
                       and (due is None or p["low"] < due)]
            if earlier:
                rows = rows.unionByName(spark.read.schema(rows.schema).parquet(*[f"{held.path}/batch_id={i}" for i in earlier]))
            ready = rows.where(new if due is None else new & (place < due)).dropDuplicates(self.keys)
            if due is None:  # all that was held is handed on, too
                highs = [read.where(F.col("batch_id") == batch_id).agg(F.max("high")).first()[0],
                         *[p["high"] for p in past if p["batch_id"] in earlier]]
                due = max([x + 1 for x in highs if x is not None] + [released] * (released is not None), default=None)
            elif released is not None:
                due = max(due, released)
            process(ready, batch_id)
            state.write(spark.createDataFrame([(due, low, high)], _STATE), batch_id)
            batch.unpersist()

        return ordered

    def run(self, process: Process, checkpoint: str) -> None:
        """Take all files that are there, in bounded micro-batches, and hand their deliveries to ``process`` in order."""
        await_done(self.stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(self.wrap(process))
                   .trigger(availableNow=True).start())


def in_arrival_order(spark: SparkSession, data_dir: str, name: str, order: str = "seq", keys: list[str] | None = None,
                     columns: list[str] | None = None, path: str | None = None, max_files: int = 64,
                     where: Column | None = None) -> ArrivalOrder:
    """A table of ``data_dir`` as a stream in arrival order: ``order`` rises with arrival, and rows equal in ``keys`` (default
    ``order``) are copies of one delivery. ``where`` leaves out rows. Keep ``path`` with the stream's checkpoint over
    restarts."""
    wanted = F.lit(True) if where is None else where
    file = F.col("_metadata.file_path").alias(_FILE)
    stream = table_stream(spark, data_dir, name, max_files).where(wanted)
    lows = read_table(spark, data_dir, name).where(wanted).select(order, file).groupBy(_FILE).agg(F.min(order).alias("low"))
    path = path or scratch_dir(spark, f"{name}-order")
    lows = saved_lows(lows, path)
    return ArrivalOrder(stream.select(*(columns or stream.columns), file), lows, order, keys or [order], path)


def each_once(spark: SparkSession, data_dir: str, name: str, order: str = "seq", keys: list[str] | None = None,
              columns: list[str] | None = None, path: str | None = None, max_files: int = 64,
              where: Column | None = None) -> DataFrame:
    """A table of ``data_dir`` as a stream that has every delivery once, in arrival order (arguments as for
    ``in_arrival_order``). All files that are there now are first copied without replays to ``path``; the stream reads the
    copy. After a stop, call this again before the stream goes on: an unfinished part of the copy is then written anew."""
    ordered = in_arrival_order(spark, data_dir, name, order, keys, columns, path, max_files, where)
    copy = BatchTable(f"{ordered.path}/once")
    ordered.run(copy.write, f"{ordered.path}/once-ckpt")
    rows = ordered.stream.drop(_FILE)
    return spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", max_files).parquet(copy.path).select(rows.columns)


def saved_lows(lows: DataFrame, path: str) -> DataFrame:
    """The files' smallest values, written down so that micro-batches don't read the table again for them."""
    spark = lows.sparkSession
    at = f"{path}/lows-0"
    while is_directory(spark, at):  # an earlier start has its own
        at = f"{path}/lows-{int(at.rsplit('-', 1)[1]) + 1}"
    lows.write.parquet(at)
    return spark.read.schema(lows.schema).parquet(at)
