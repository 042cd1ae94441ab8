"""Readers for the landed tables, always with a declared schema.

A declared schema means no inference pass over the files and no surprise
types: the column list in the plan is fixed before any data is read, and
Catalyst prunes unused columns from the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from windvane.schema import ARCHIVE_DDL, LOCATIONS_DDL, RESPONSES_DDL, RUN_LOG_DDL

_TABLES = {
    "responses": RESPONSES_DDL,
    "locations": LOCATIONS_DDL,
    "archive_obs": ARCHIVE_DDL,
    "run_log": RUN_LOG_DDL,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of ``responses``, ``locations``, ``archive_obs``, ``run_log``."""
    return spark.read.schema(_TABLES[name]).parquet(table_path(tables_dir, name))


def read_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "responses")


def read_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "locations")


def read_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "archive_obs")


def read_run_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "run_log")
