"""Appending call deliveries to a relational table over JDBC, once per delivery batch.

The target ``t_station_log`` has six ``varchar(255)`` columns: ``sid, call_out, call_in, call_type, call_time,
duration`` (numbers as plain decimal text, nulls as NULL). Spark's JDBC writer is at-least-once (a retried
task re-inserts its rows), so each batch is written in two steps:

1. Spark writes the batch to its own staging table ``<table>_stage_<load>_<batch>`` (overwrite, so a retry
   rewrites it), in parallel from the executors;
2. one transaction on the database moves the staged rows into the target and records the load and batch id in
   ``<table>_batches``; a batch already recorded is skipped, so a replayed batch inserts nothing.

Only SQL statements pass through Spark's driver (over the JVM's ``java.sql.DriverManager``); rows go from
executors to the database and from table to table inside it. For a stream, ``foreachBatch`` supplies the
batch id; for a one-off batch pass any id that identifies the load.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, functions as F

from eventflow.schemas import CALL_FIELDS

VARCHAR_COLUMNS = ", ".join(f"{c} varchar(255)" for c in CALL_FIELDS)


def as_text_columns(calls: DataFrame) -> DataFrame:
    return calls.select(*[F.col(c).cast("string").alias(c) for c in CALL_FIELDS])


def _execute(spark, url: str, props: dict, statements: list[str], skip_if: str | None = None) -> bool:
    jvm = spark.sparkContext._jvm
    jprops = jvm.java.util.Properties()
    for k, v in props.items():
        jprops.setProperty(k, str(v))
    conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        if skip_if is not None:
            rs = stmt.executeQuery(skip_if)
            if rs.next():
                conn.rollback()
                return False
        for s in statements:
            stmt.executeUpdate(s)
        conn.commit()
        return True
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def ensure_tables(spark, url: str, table: str = "t_station_log", props: dict | None = None) -> None:
    """Create the target (six varchar(255) columns) and the batch log if they are missing."""
    props = props or {}
    for name, cols in ((table, VARCHAR_COLUMNS), (f"{table}_batches", "load_id varchar(255), batch_id bigint, primary key (load_id, batch_id)")):
        try:
            _execute(spark, url, props, [f"CREATE TABLE {name} ({cols})"])
        except Exception as e:  # already there
            if "exist" not in str(e).lower():
                raise


def append_batch(calls: DataFrame, load_id: str, batch_id: int, url: str, table: str = "t_station_log",
                 props: dict | None = None, num_partitions: int | None = None) -> bool:
    """Append one batch of the load ``load_id`` (letters, digits and underscores) exactly once; returns False when that
    load's batch is in the target already."""
    if not re.fullmatch(r"\w+", load_id):
        raise ValueError(f"load_id {load_id!r} has other characters than letters, digits and underscores")
    spark = calls.sparkSession
    props = props or {}
    ensure_tables(spark, url, table, props)
    stage = f"{table}_stage_{load_id}_{batch_id}"
    rows = as_text_columns(calls)
    if num_partitions:
        rows = rows.repartition(num_partitions)
    (rows.write.mode("overwrite").option("createTableColumnTypes", VARCHAR_COLUMNS)
         .jdbc(url, stage, properties=props))
    cols = ", ".join(CALL_FIELDS)
    done = _execute(spark, url, props,
                    [f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {stage}",
                     f"INSERT INTO {table}_batches (load_id, batch_id) VALUES ('{load_id}', {int(batch_id)})"],
                    skip_if=f"SELECT 1 FROM {table}_batches WHERE load_id = '{load_id}' AND batch_id = {int(batch_id)}")
    _execute(spark, url, props, [f"DROP TABLE {stage}"])
    return done


def stream_to_jdbc(calls: DataFrame, load_id: str, url: str, checkpoint: str, table: str = "t_station_log",
                   props: dict | None = None):
    """Append a stream of deliveries (replays removed by ``seq``) to the target, once per micro-batch. The
    ``load_id`` goes with the checkpoint: keep it over restarts and take a new one for a new stream."""
    deduped = calls.dropDuplicates(["seq"])
    return (deduped.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(lambda df, bid: append_batch(df, load_id, bid, url, table, props)).start())
