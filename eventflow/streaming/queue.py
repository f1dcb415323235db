"""Consuming queue records as a stream: call-log lines of a topic parsed into typed calls with a quarantine.

Records come from ``eventflow.sources.queue.kafka_records`` (earliest offsets) or from files of records in the
consumer layout. Redeliveries after a consumer restart repeat (partition, offset); keyed streaming state
(kept in the checkpoint) drops them, and each micro-batch writes its ok rows and rejected payloads to their
own folders idempotently, so a restart resumes without loss or duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming import StreamingQuery

from eventflow.functions.parsing import parse_call_lines
from eventflow.schemas import CALL_FIELDS
from eventflow.streaming.runner import BatchTable


def start_queue_ingest(records: DataFrame, output: str, checkpoint: str, topic: str = "station-calls",
                       available_now: bool = True, redelivered: bool = True) -> StreamingQuery:
    """Ok calls go to ``output/calls`` and rejected payloads (partition, offset, value) to
    ``output/quarantine``. ``redelivered`` says whether records may come again; each offset is then remembered."""
    ok, bad = BatchTable(f"{output}/calls"), BatchTable(f"{output}/quarantine")
    recs = (records.where(F.col("topic") == F.lit(topic))
            .select("partition", "offset", F.col("value").cast("string").alias("value")))
    if redelivered:
        recs = recs.dropDuplicates(["partition", "offset"])

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_call_lines(batch, keep=["partition", "offset", "value"]).persist()
        ok.write(parsed.where(F.col("status") == "ok").select("partition", "offset", *CALL_FIELDS), batch_id)
        bad.write(parsed.where(F.col("status") == "rejected").select("partition", "offset", "value"), batch_id)
        parsed.unpersist()

    w = recs.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="0 seconds")
    return w.start()
