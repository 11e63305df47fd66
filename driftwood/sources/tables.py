"""Reading the Parquet tables a job works on.

A *tables folder* holds one Parquet dataset per table, named
``<table>.parquet``. Every job in :mod:`driftwood.plans` takes such a folder
as its argument and reads only the columns it uses, so Parquet column pruning
and filter pushdown apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one table of a tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def table_schema(spark: SparkSession, tables_dir: str, name: str):
    """The schema of a table, read from the Parquet footers only."""
    return read_table(spark, tables_dir, name).schema
