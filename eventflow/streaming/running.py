"""Running aggregates over a stream, one result for every row, with hot keys spread over tasks.

Each micro-batch is scanned in blocks, as a table is (``eventflow.operators.scan``), so no task holds all rows that a busy key
has in it. Between micro-batches only the totals of each key are kept, in hash buckets of which a batch rewrites those it
touches. A micro-batch that runs again reads the totals from before it and writes the same files.

Rows must come in order across micro-batches, each once: from ordered offsets, or through ``eventflow.streaming.arrival``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, functions as F

from eventflow.operators.scan import Running, balanced_blocks, combined_totals, key_totals, running_aggregates
from eventflow.streaming.runner import BatchTable, ChangedGroups


class RunningTotals:
    """Running aggregates of each key along ``order``, an integer column. Rows with a null key or order value are left out."""

    def __init__(self, path: str, keys: list[str], order: str, specs: list[Running]):
        self.keys, self.order, self.specs = keys, order, specs
        self.totals = ChangedGroups(f"{path}/totals", keys, "totals")
        self.output = BatchTable(f"{path}/rows")

    def process(self, finish: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> Callable[[DataFrame, int], None]:
        """A function for ``foreachBatch``: it adds a column for each aggregate and writes what ``finish`` makes of the rows
        to ``output``."""
        names = [s.name for s in self.specs]

        def run(batch: DataFrame, batch_id: int) -> None:
            rows = batch.dropna(subset=[*self.keys, self.order]).persist()
            new = key_totals(rows, self.keys, self.specs).select(*self.keys, F.struct(*names).alias("totals")).persist()
            earlier = self.totals.earlier(new, batch_id).select(*self.keys, F.col("totals").alias("earlier"))
            scanned = running_aggregates(rows, self.keys, [self.order], balanced_blocks(rows, self.order), self.specs,
                                         carried=earlier.select(*self.keys, "earlier.*"))
            self.output.write(finish(scanned), batch_id)
            both = [combined_totals(s.kind, F.col(f"earlier.{s.name}"), F.col(f"totals.{s.name}")).alias(s.name) for s in self.specs]
            self.totals.write(new.join(earlier, self.keys, "left").select(*self.keys, F.struct(*both).alias("totals")), batch_id)
            new.unpersist()
            rows.unpersist()

        return run
