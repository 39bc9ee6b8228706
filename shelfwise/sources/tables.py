"""Stored tables: one Parquet dataset per table under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.schemas import TABLES
from shelfwise.session import new_work_dir
from shelfwise.sources.versions import RECORD, read_note, table_locations


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read stored table ``name`` under ``root`` with its fixed schema, wherever the folder's record says it lies."""
    paths = (read_note(spark, f"{root.rstrip('/')}/{RECORD}") or {}).get(name, [table_path(root, name)])
    return spark.read.schema(TABLES[name]).parquet(*paths)


def publish_tables(spark: SparkSession, root: str, views: dict[str, str], database: str = "shelfwise") -> list[str]:
    """Make the stored tables of ``root`` and some ``views`` on them (name: SQL statement) known by name, and return the names.

    They become views of the session's catalog, so every later session on the
    same catalog can query ``database.name``, and they always show the tables of
    the last folder published. The catalog lasts as long as its metastore."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{new_work_dir(spark, database)}'")
    statements = {}
    for name, paths in table_locations(spark, root).items():
        if name in TABLES or name == "inventory_transactions":
            columns = ", ".join(f"`{c}`" for c in spark.read.parquet(paths[0]).columns)
            statements[name] = " UNION ALL ".join(f"SELECT {columns} FROM parquet.`{p}`" for p in paths)
    for name, statement in statements.items():
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS {statement}")
    before = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database)
    try:
        for name, statement in views.items():
            spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS {statement}")
    finally:
        spark.catalog.setCurrentDatabase(before)
    return [*statements, *views]
