"""A key-value hash of word counts (one hash, ``field -> value``), as a Redis ``HSET`` target keeps it.

``merge_hash`` states the hash after a run: fields the run sets take their new value, all other fields keep
theirs. ``write_hash`` sends the entries to a store through a caller-supplied client, one batch per task;
``HSET`` of the same field and value is idempotent, so a replayed task leaves the same hash.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Protocol

from pyspark.sql import DataFrame, functions as F


class HashClient(Protocol):
    def hset(self, name: str, mapping: dict[str, str]) -> object: ...


def merge_hash(before: DataFrame, updates: DataFrame) -> DataFrame:
    """The hash after applying ``updates`` (field, value) to ``before`` (field, value); exact field match."""
    b = before.select(F.col("field"), F.col("value").alias("old"))
    u = updates.select(F.col("field"), F.col("value").alias("new"))
    return (b.join(u, on="field", how="full_outer")
             .select("field", F.coalesce(F.col("new"), F.col("old")).alias("value")))


def write_hash(updates: DataFrame, hash_name: str, client_factory: Callable[[], HashClient],
               batch_size: int = 1000) -> None:
    """Write (field, value) rows to the hash ``hash_name``; each task opens one client."""

    def send(rows):
        client = client_factory()
        batch: dict[str, str] = {}
        for r in rows:
            batch[r["field"]] = r["value"]
            if len(batch) >= batch_size:
                client.hset(hash_name, mapping=batch)
                batch = {}
        if batch:
            client.hset(hash_name, mapping=batch)
        close = getattr(client, "close", None)
        if close:
            close()

    updates.select("field", "value").foreachPartition(send)
