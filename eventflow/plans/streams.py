"""Jobs that run as Structured Streaming queries to completion and return what their sink holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventflow.functions.tokens import lower_token_array
from eventflow.operators import changelog
from eventflow.operators.scan import Running
from eventflow.plans.calls import MAX_DURATION_SQL, TUMBLE_SUM_SQL, renamed_fails
from eventflow.schemas import CALL_FIELDS
from eventflow.session import scratch_dir, view_name
from eventflow.sinks.files import write_hourly_call_lines
from eventflow.sinks.queue import keyed_messages, token_messages
from eventflow.sinks.staged import StagedStore, start_staged_append
from eventflow.sources.csv_tables import CALL_TABLE_DDL, declare_csv_table, declare_csv_table_sql
from eventflow.sources.tables import table_stream
from eventflow.streaming import calls as call_streams
from eventflow.streaming import bounded_delay, lateness, longest, word_count
from eventflow.streaming.arrival import each_once, in_arrival_order
from eventflow.streaming.queue import start_queue_ingest
from eventflow.streaming.runner import BatchTable, ChangedGroups, await_done
from eventflow.streaming.running import RunningTotals


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running lower-cased word counts over the text lines read as a stream; the final count per word."""
    out, ckpt = scratch_dir(spark, "word-count"), scratch_dir(spark, "word-count-ckpt")
    q = word_count.start_word_count(table_stream(spark, data_dir, "text_lines"), out, ckpt)
    await_done(q)
    return word_count.final_counts(spark, out)


def exactly_once_call_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call deliveries appended to a target table from a stream, once per ``seq``; the target afterwards."""
    target, ckpt = scratch_dir(spark, "call-target"), scratch_dir(spark, "call-target-ckpt")
    q = call_streams.start_exactly_once_append(table_stream(spark, data_dir, "call_logs"), target, ckpt)
    await_done(q)
    return call_streams.read_target(spark, target)


def staged_call_append(spark: SparkSession, data_dir: str, load: str = "calls") -> DataFrame:
    """Call deliveries appended from a stream to a table of six text columns through a staging folder for each batch; the
    table afterwards. However often the job stops and starts again, a delivery is in it once."""
    store, name = StagedStore(spark, scratch_dir(spark, "station-log")), view_name("t_station_log")
    store.create_table(name)
    await_done(start_staged_append(table_stream(spark, data_dir, "call_logs"), store, load, scratch_dir(spark, "station-log-ckpt")))
    spark.catalog.refreshTable(name)
    return spark.table(name)


POSITIVE_DURATION_SQL = "SELECT * FROM {table} WHERE duration > 0"


def csv_positive_duration(spark: SparkSession, csv_path: str, table: str = "station") -> DataFrame:
    """Declare the headerless call CSV table in SQL DDL and select calls with a positive duration (batch)."""
    declare_csv_table_sql(spark, table, csv_path, CALL_TABLE_DDL)
    return spark.sql(POSITIVE_DURATION_SQL.format(table=table))


def csv_positive_duration_stream(spark: SparkSession, csv_path: str, table: str = "station_stream",
                                 max_files_per_trigger: int = 1) -> DataFrame:
    """The same query on the table declared from a schema object as a stream over new files; runs to the end
    and returns the rows it emitted."""
    declare_csv_table(spark, table, csv_path, streaming=True, max_files_per_trigger=max_files_per_trigger)
    out, ckpt = scratch_dir(spark, "csv-stream"), scratch_dir(spark, "csv-stream-ckpt")
    sink = BatchTable(out)
    q = (spark.sql(POSITIVE_DURATION_SQL.format(table=table)).writeStream.option("checkpointLocation", ckpt)
         .foreachBatch(sink.write).trigger(availableNow=True).start())
    await_done(q)
    return sink.read_all(spark).drop("batch_id")


STATION_COUNT_SQL = "SELECT sid AS id, count(sid) AS log_count FROM station_calls GROUP BY sid"


def _updating_sql(spark: SparkSession, data_dir: str, sql: str, keys: list[str], name: str) -> DataFrame:
    """Run a grouped SQL query over the call deliveries read as a stream (update mode, checkpointed) and
    return the latest row of every group."""
    out, ckpt = scratch_dir(spark, name), scratch_dir(spark, name + "-ckpt")
    calls = each_once(spark, data_dir, "call_logs", columns=["seq", "sid", "call_type", "call_time", "duration"])
    await_done(call_streams.start_windowed_sql(spark, calls, sql, keys, out, ckpt))
    return call_streams.latest_groups(spark, out, keys)


def station_call_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls of every type per station, continuously updated from the call stream; the final counts."""
    return _updating_sql(spark, data_dir, STATION_COUNT_SQL, ["id"], "station-count")


def max_duration_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest successful call per station by SQL on the call stream, a new row only when a station's maximum
    changes; the final maxima. Repeated deliveries can't change a maximum, so none are remembered."""
    out, ckpt = scratch_dir(spark, "max-duration"), scratch_dir(spark, "max-duration-ckpt")
    maxima = spark.sql(MAX_DURATION_SQL, calls=table_stream(spark, data_dir, "call_logs"))
    changed = ChangedGroups(out, ["sid"], "max_duration")
    await_done(maxima.writeStream.outputMode("update").option("checkpointLocation", ckpt)
               .foreachBatch(changed.write).trigger(availableNow=True).start())
    return changed.read_latest(spark)


def fail_calls_renamed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed calls with their fields renamed by position, emitted as an append-only stream; the rows it emitted."""
    out, ckpt = scratch_dir(spark, "failed-calls"), scratch_dir(spark, "failed-calls-ckpt")
    failed = renamed_fails(each_once(spark, data_dir, "call_logs", where=F.col("call_type") == "fail"))
    table = BatchTable(out)
    await_done(failed.writeStream.outputMode("append").option("checkpointLocation", ckpt)
               .foreachBatch(table.write).trigger(availableNow=True).start())
    return table.read_all(spark).drop("batch_id")


def positive_duration_view_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call-log lines parsed as a stream and registered as a view, and its calls with a positive duration selected by
    SQL. Rejected lines are counted beside the rows."""
    out, ckpt = scratch_dir(spark, "positive-duration"), scratch_dir(spark, "positive-duration-ckpt")
    call_streams.positive_duration_stream(table_stream(spark, data_dir, "call_log_lines"), out, ckpt)
    return BatchTable(f"{out}/rows").read_all(spark).drop("batch_id")


def token_publish_stream(spark: SparkSession, data_dir: str, topic: str = "tokens") -> DataFrame:
    """Raw tokens of the text lines published from a stream to a named topic as keyless messages; the topic's
    messages, with their value as text. The topic is kept as files by batch (``eventflow.sinks.queue.publish`` sends the
    same messages to Kafka)."""
    topics, ckpt = scratch_dir(spark, "topics"), scratch_dir(spark, "topics-ckpt")
    published = BatchTable(f"{topics}/{topic}")
    await_done(token_messages(table_stream(spark, data_dir, "text_lines")).writeStream
               .option("checkpointLocation", ckpt).foreachBatch(published.write).trigger(availableNow=True).start())
    return published.read_all(spark).select("key", F.col("value").cast("string").alias("value"))


def station_count_changes(calls: DataFrame) -> DataFrame:
    """From a stream of call deliveries, the changed counts of every micro-batch: one row for each station that gained a
    call in it."""
    spark = calls.sparkSession
    out, ckpt = scratch_dir(spark, "count-changes"), scratch_dir(spark, "count-changes-ckpt")
    await_done(call_streams.start_windowed_sql(spark, calls.dropDuplicates(["seq"]), STATION_COUNT_SQL, ["id"], out, ckpt))
    return BatchTable(out).read_all(spark).select(F.col("batch_id").cast("long").alias("batch_id"), "id", "log_count")


def longest_success_call_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest successful call per station and 20 s window as a stream emits it: closed windows while it runs, the rest in
    a final flush."""
    out, ckpt = scratch_dir(spark, "longest-calls"), scratch_dir(spark, "longest-calls-ckpt")
    in_arrival_order(spark, data_dir, "call_logs").run(longest.longest_process(spark, out), ckpt)
    return longest.results(spark, out).select("sid", "window_start", "window_end", *longest.TOP_FIELDS, "emitted")


def allowed_lateness_count_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every update of the successful-call counts with allowed lateness: a row for each call that counted, with its
    window's count so far."""
    out, ckpt = scratch_dir(spark, "late-counts"), scratch_dir(spark, "late-counts-ckpt")
    in_arrival_order(spark, data_dir, "call_logs").run(lateness.lateness_process(spark, out), ckpt)
    return BatchTable(f"{out}/counts").read_all(spark).select("seq", "sid", "window_start", "window_end", "route", "call_count")


def slow_request_sequence_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three slow requests to one endpoint within 60 s, from a stream whose requests may be up to 10 minutes late."""
    out, ckpt = scratch_dir(spark, "slow-sequences"), scratch_dir(spark, "slow-sequences-ckpt")
    requests = in_arrival_order(spark, data_dir, "request_logs", columns=["api", "seq", "request_time", "cost_time"])
    requests.run(bounded_delay.slow_sequence_process(spark, out), ckpt)
    return bounded_delay.results(spark, out)


def hourly_call_file_archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call deliveries from the call stream archived as text lines into hourly processing-time folders, with
    a checkpoint; the lines read back with their hour bucket."""
    out, ckpt = scratch_dir(spark, "call-archive"), scratch_dir(spark, "call-archive-ckpt")
    calls = each_once(spark, data_dir, "call_logs")
    await_done(write_hourly_call_lines(calls, out, checkpoint=ckpt, available_now=True))
    return spark.read.text(out).select("bucket", F.col("value").alias("line"))


def sql_tumble_success_duration_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """SQL sum of successful durations per station per 5 s event-time window over a registered streaming
    view, checkpointed; the final sum of every window."""
    return _updating_sql(spark, data_dir, TUMBLE_SUM_SQL, ["sid", "window_start"], "tumble-sum")


def topic_records(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    """One topic's records as a stream, without the redelivered ones."""
    return each_once(spark, data_dir, "queue_records", "offset", ["partition", "offset"],
                     ["topic", "partition", "offset", "value"], where=F.col("topic") == topic)


def queue_call_ingest_stream(spark: SparkSession, data_dir: str, topic: str = "station-calls") -> DataFrame:
    """Call-log lines of the calls topic consumed as a stream from the earliest offset, redeliveries dropped,
    ok rows and quarantined payloads written per batch; both read back, with a status."""
    out, ckpt = scratch_dir(spark, "queue-ingest"), scratch_dir(spark, "queue-ingest-ckpt")
    await_done(start_queue_ingest(topic_records(spark, data_dir, topic), out, ckpt, topic, redelivered=False))
    ok = BatchTable(f"{out}/calls").read_all(spark).drop("batch_id").withColumn("status", F.lit("ok"))
    bad = BatchTable(f"{out}/quarantine").read_all(spark).select(
        "partition", "offset", *[F.lit(None).cast(t).alias(c) for c, t in
                                 zip(CALL_FIELDS, ["string"] * 4 + ["bigint"] * 2)],
        F.lit("rejected").alias("status"))
    return ok.unionByName(bad)


def queue_value_source_stream(spark: SparkSession, data_dir: str, topic: str = "text-lines") -> DataFrame:
    """One topic's record values as text, consumed as a stream from the earliest offset with a checkpoint."""
    out, ckpt = scratch_dir(spark, "queue-values"), scratch_dir(spark, "queue-values-ckpt")
    recs = topic_records(spark, data_dir, topic).select("partition", "offset", F.col("value").cast("string").alias("value"))
    table = BatchTable(out)
    await_done(recs.writeStream.option("checkpointLocation", ckpt).foreachBatch(table.write)
               .trigger(availableNow=True).start())
    return table.read_all(spark).drop("batch_id")


def queue_word_count_publish_stream(spark: SparkSession, data_dir: str, topic: str = "text-lines") -> DataFrame:
    """Running lower-cased word counts of the text topic, consumed as a stream; every update is published
    keyed by word to a topic kept as per-batch files (``eventflow.sinks.queue.publish`` sends the same
    messages to Kafka). The result is the topic compacted to the last value per key."""
    out, ckpt = scratch_dir(spark, "word-topic"), scratch_dir(spark, "word-topic-ckpt")
    recs = topic_records(spark, data_dir, topic).where("value is not null")
    words = recs.select(F.explode(lower_token_array(F.col("value").cast("string"))).alias("word"))
    messages = keyed_messages(words.groupBy("word").agg(F.count("*").alias("n")), "word", "n")
    table = BatchTable(out)
    await_done(messages.writeStream.outputMode("update").option("checkpointLocation", ckpt)
               .foreachBatch(table.write).trigger(availableNow=True).start())
    return table.read_latest(spark, ["key"]).select(F.col("key").cast("string").alias("key"),
                                                    F.col("value").cast("string").alias("value"))


def running_duration_sum_stream(spark: SparkSession, data_dir: str, max_files: int = 64) -> DataFrame:
    """Per station, the running sum of duration up to each call, emitted for every call as it arrives."""
    running = RunningTotals(scratch_dir(spark, "running-duration"), ["sid"], "seq", [Running("running_duration", "sum", "duration")])
    calls = in_arrival_order(spark, data_dir, "call_logs", columns=["seq", "sid", "duration"], max_files=max_files)
    calls.run(running.process(lambda rows: rows.select("seq", "sid", "running_duration")), scratch_dir(spark, "running-duration-ckpt"))
    return running.output.read_all(spark).drop("batch_id")


def station_max_changelog_stream(spark: SparkSession, data_dir: str, max_files: int = 64) -> DataFrame:
    """A row for every successful call that is longer than all before it at its station, as the calls arrive."""
    running = RunningTotals(scratch_dir(spark, "station-max"), ["sid"], "seq", [Running("prior_max", "max", "duration", inclusive=False)])
    calls = in_arrival_order(spark, data_dir, "call_logs", columns=["seq", "sid", "duration"], max_files=max_files,
                             where=F.col("call_type") == "success")
    calls.run(running.process(lambda rows: changelog.new_maximum_rows(rows, "duration", "prior_max").select(
        "seq", "sid", F.col("duration").alias("max_duration"))), scratch_dir(spark, "station-max-ckpt"))
    return running.output.read_all(spark).drop("batch_id")
