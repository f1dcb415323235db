"""Reading the job tables and collapsing replayed deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventflow.schemas import TABLE_SCHEMAS
from eventflow.session import ensure_utc


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of ``data_dir`` by name, with its declared schema when it has one.

    Column pruning and filters later in the plan are pushed into this scan by the optimizer. The session
    time zone is pinned to UTC (see ``eventflow.session.ensure_utc``).
    """
    ensure_utc(spark)
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int = 64) -> DataFrame:
    """Read a table as a stream of the files under it (a folder of part files, or one file), a bounded number of files in
    each micro-batch."""
    ensure_utc(spark)
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[1]).parquet(path.rsplit("/", 1)[0])


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def deliveries(df: DataFrame, keys: list[str], columns: list[str] | None = None) -> DataFrame:
    """One row per delivery, keeping ``columns`` (default all): rows repeating the delivery ``keys`` are
    replays of one record.

    Replays are whole-row copies, so the distinct rows of any projection that includes the keys are exactly
    the deliveries. ``distinct`` plans as a hash aggregate with map-side combine (replays collapse before the
    shuffle), and the projection is pushed into the scan, so only the needed columns are read and shuffled.
    """
    cols = list(columns) if columns else list(df.columns)
    cols = [k for k in keys if k not in cols] + cols
    return df.select(*cols).distinct()


def call_deliveries(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Call-log deliveries (one row per ``seq``) with the given columns (default all)."""
    return deliveries(read_table(spark, data_dir, "call_logs"), ["seq"], list(columns) or None)


def request_deliveries(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Request-log deliveries (one row per ``seq``) with the given columns (default all)."""
    return deliveries(read_table(spark, data_dir, "request_logs"), ["seq"], list(columns) or None)


def queue_deliveries(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Queue records (one row per topic, partition and offset) with the given columns (default all)."""
    return deliveries(read_table(spark, data_dir, "queue_records"), ["topic", "partition", "offset"],
                      list(columns) or None)
