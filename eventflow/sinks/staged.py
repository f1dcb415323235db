"""Appending call deliveries to a table of text columns, whole batches at a time, on any file system with atomic renames.

A store is a folder with four kinds of folders in it:

* ``target``: the rows. ``create_table`` declares it in the catalog with exactly six ``varchar(255)`` columns. The files also
  keep ``seq``, which tells deliveries apart; the table doesn't show it.
* ``target/<load>/<batch>``: the rows of one published batch. That the folder is there is also the batch's entry in the
  load's progress, so rows and progress appear together, in one rename, or not at all.
* ``rejects/<load>/<batch>``: deliveries with a field of more than 255 characters, whole. They are never cut.
* ``staging``: each attempt at a batch writes to a new folder here and moves it on when it is complete.

A job may stop at any point. Started again, it finds its last batch published and skips it, or writes it anew; at worst an
unused staging folder is left. Every load has its own progress, so a new load with the same batch numbers is written too. A
delivery that any load has brought already, in whichever batch, is left out. Loads on one store must follow one another.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from eventflow.schemas import CALL_FIELDS

MOST_CHARACTERS = 255


class StagedStore:
    """Deliveries appended under ``root``, once each."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        for name in ("target", "rejects", "staging"):
            self._fs().mkdirs(self._path(name))

    def _path(self, *names: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path("/".join([self.root, *names]))

    def _fs(self):
        return self._path().getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def create_table(self, name: str) -> None:
        """Declare the target as a catalog table if there is none of that name."""
        columns = ", ".join(f"{c} VARCHAR({MOST_CHARACTERS})" for c in CALL_FIELDS)
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
                       f"OPTIONS (recursiveFileLookup 'true') LOCATION '{self.root}/target'")

    def known(self, table: str, low: int, high: int) -> DataFrame:
        """``seq`` of the deliveries in ``target`` or ``rejects`` from ``low`` to ``high``."""
        rows = self.spark.read.schema("seq long").option("recursiveFileLookup", "true").parquet(f"{self.root}/{table}")
        return rows.where(F.col("seq").between(low, high))

    def progress(self, load: str) -> list[int]:
        """The published batches of a load."""
        folder = self._path("target", load)
        return sorted(int(s.getPath().getName()) for s in self._fs().listStatus(folder)) if self._fs().exists(folder) else []

    def append(self, calls: DataFrame, load: str, batch: int) -> bool:
        """Append a batch of ``calls`` (``seq`` and the call fields; copies of a delivery have equal ``seq``). Returns False if
        the load has published it already."""
        if not re.fullmatch(r"\w+", load):
            raise ValueError(f"load {load!r} has other characters than letters, digits and underscores")
        if self._fs().exists(self._path("target", load, str(batch))):
            return False
        staged = f"staging/{uuid.uuid4().hex}"
        text = calls.select("seq", *[F.col(c).cast("string").alias(c) for c in CALL_FIELDS]).dropDuplicates(["seq"])
        low, high = calls.agg(F.min("seq"), F.max("seq")).first()
        if low is not None:
            for table in ("target", "rejects"):
                text = text.join(self.known(table, low, high), "seq", "left_anti")
        too_long = F.greatest(*[F.coalesce(F.length(c), F.lit(0)) for c in CALL_FIELDS]) > MOST_CHARACTERS
        text.withColumn("rejected", too_long).write.partitionBy("rejected").parquet(f"{self.root}/{staged}")
        for rejected, table in (("true", "rejects"), ("false", "target")):  # the target last: it completes the batch
            made = self._path(staged, f"rejected={rejected}")
            if not self._fs().exists(made) and table == "target":
                self._fs().mkdirs(made)
            if self._fs().exists(made):
                self._move(made, self._path(table, load, str(batch)))
        return True

    def _move(self, made, place) -> None:
        self._fs().mkdirs(place.getParent())
        if self._fs().exists(place) or not self._fs().rename(made, place):
            raise OSError(f"{made} can't be moved to {place}")


def start_staged_append(calls: DataFrame, store: StagedStore, load: str, checkpoint: str) -> StreamingQuery:
    """Append a stream of deliveries to the store, a micro-batch at a time, to the end of its input. The load's name goes with
    the checkpoint: keep it over restarts, and take a new one with a new checkpoint."""
    return (calls.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(lambda batch, number: store.append(batch, load, number)).trigger(availableNow=True).start())
