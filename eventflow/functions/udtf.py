"""The word splitter as a named SQL table function.

``split_words(line)`` returns one ``(word, one)`` row per raw token of the line (split on U+0020, case and
inner empty tokens kept, trailing empty tokens removed). It is a SQL table function, so it runs inside the
JVM (planned as a ``Generate``), and is called with ``LATERAL`` from SQL.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULT_NAME = "split_words"

SPLIT_WORDS_BODY = (
    "SELECT w AS word, 1 AS one FROM (SELECT explode("
    "CASE WHEN line <> '' AND rtrim(line) = '' THEN array() ELSE split(rtrim(line), ' ', -1) END) AS w)")


def register_split_words(spark: SparkSession, name: str = DEFAULT_NAME) -> str:
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(line STRING) "
              f"RETURNS TABLE(word STRING, one INT) RETURN {SPLIT_WORDS_BODY}")
    return name
