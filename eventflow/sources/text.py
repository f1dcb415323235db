"""Text files as one string row per line, in UTF-8 or another charset.

Spark's text source splits files on line ends and keeps each line's bytes as they are. For an
ASCII-compatible multi-byte charset such as GBK, whose trail bytes never equal the newline byte, the lines are
therefore exact, and each is decoded from its raw bytes. Files stay splittable, and empty or blank lines are
kept (the CSV reader would skip them).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F


def text_scan(spark: SparkSession, path: str) -> DataFrame:
    """UTF-8 text files as rows ``value``."""
    return spark.read.text(path)


def text_scan_charset(spark: SparkSession, path: str, charset: str = "GBK", line_sep: str = "\n") -> DataFrame:
    """Text files in ``charset`` as rows ``value``, decoded from each line's bytes."""
    if charset.upper().replace("-", "") not in ("UTF8", "USASCII", "ISO88591"):
        spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    raw = spark.read.option("lineSep", line_sep).text(path)
    return raw.select(F.decode(F.col("value").cast("binary"), charset).alias("value"))
