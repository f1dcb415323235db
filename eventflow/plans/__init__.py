"""The named jobs. Each is a function ``(spark, data_dir, **params) -> DataFrame`` that reads the tables it
needs from ``data_dir`` (Parquet files named after the tables) and returns its result lazily."""
