"""Catalogs: attach a named catalog, choose a database, resolve tables by name, and list contents.

``attach_catalog`` sets ``spark.sql.catalog.<name>`` to a catalog plug-in class (for example an Iceberg
``SparkCatalog`` with its ``type`` and ``uri`` options). The session's built-in catalog ``spark_catalog`` is
always present and serves when no plug-in is installed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SESSION_CATALOG = "spark_catalog"


def attach_catalog(spark: SparkSession, name: str, impl: str, options: dict | None = None) -> None:
    spark.conf.set(f"spark.sql.catalog.{name}", impl)
    for k, v in (options or {}).items():
        spark.conf.set(f"spark.sql.catalog.{name}.{k}", v)


def register_external_table(spark: SparkSession, database: str, table: str, path: str, fmt: str = "parquet",
                            catalog: str = SESSION_CATALOG, replace: bool = False) -> str:
    """Create the database if missing and register the files at ``path`` as an external table in it. An existing
    entry of that name is an error, or is pointed at ``path`` with ``replace`` (no files are touched)."""
    name = f"`{catalog}`.`{database}`.`{table}`"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{catalog}`.`{database}`")
    if not spark.catalog.tableExists(f"{catalog}.{database}.{table}"):
        spark.sql(f"CREATE TABLE {name} USING {fmt} LOCATION '{path}'")
    elif replace:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.sql(f"REFRESH TABLE {name}")
    else:
        raise ValueError(f"{name} is registered already")
    return f"{catalog}.{database}.{table}"


def select_from_catalog(spark: SparkSession, catalog: str, database: str, table: str, *columns: str) -> DataFrame:
    """Switch to ``catalog`` and ``database``, select columns of ``table`` resolved by its bare name, and switch back."""
    before = spark.catalog.currentCatalog(), spark.catalog.currentDatabase()
    try:
        spark.catalog.setCurrentCatalog(catalog)
        spark.catalog.setCurrentDatabase(database)
        return spark.table(table).select(*columns)
    finally:
        spark.catalog.setCurrentCatalog(before[0])
        spark.catalog.setCurrentDatabase(before[1])


def list_catalog(spark: SparkSession, catalog: str, database: str, table: str) -> dict[str, DataFrame]:
    """Databases of the catalog, tables of one database and one table's schema, as DataFrames."""
    return {
        "databases": spark.sql(f"SHOW DATABASES IN `{catalog}`"),
        "tables": spark.sql(f"SHOW TABLES IN `{catalog}`.`{database}`"),
        "schema": spark.sql(f"DESCRIBE TABLE `{catalog}`.`{database}`.`{table}`"),
    }
