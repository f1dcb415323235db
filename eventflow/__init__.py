"""eventflow: batch and streaming analytics over call logs, request logs and text feeds on Apache Spark.

The library is a set of plain functions over Spark DataFrames:

* ``eventflow.sources``   readers for tables, text files, CSV tables, message-queue records and catalogs
* ``eventflow.functions`` column expressions: tokenizers, the call-log line parser, the JVM string hash, time helpers
* ``eventflow.operators`` DataFrame -> DataFrame operators: routing, running aggregates, windows,
  watermarks and lateness, sequence patterns, timers and changelogs
* ``eventflow.sinks``     writers for text files, JDBC tables, key-value hashes, queues and idempotent tables
* ``eventflow.streaming`` Structured Streaming forms of the jobs, with checkpoints and restarts
* ``eventflow.plans``     the named jobs, each a function ``(spark, data_dir) -> DataFrame``
* ``eventflow.jobs``      the catalogue of job names used by the command line (``python -m eventflow``)
"""

__version__ = "0.1.0"
