"""Schemas of the Parquet files of an extract, read from their footers.

Files are rows of ``file_path`` and ``content``. Spark cuts the footer out of
each file, so the Python workers that parse it never hold a file's data.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from driftwood.functions.paths import day_folder, folders

MAGIC = b"PAR1"  # the four bytes that start and end a Parquet file


def day_files(files: DataFrame) -> DataFrame:
    """Files that a reader of ``yyyy/MM/dd`` folders takes, with the folders as ``path``."""
    name = F.element_at(F.split("file_path", "/"), -1)
    year, month, day = folders(F.col("file_path"))
    dated = year.rlike("^[0-9]{4}$") & month.rlike("^[0-9]{2}$") & day.rlike("^[0-9]{2}$")
    return (files.where(name.endswith(".parquet") & ~name.rlike("^[_.]") & dated)
            .withColumn("path", day_folder(F.col("file_path"))))


def parquet_footer(content: Column) -> Column:
    """The end of a Parquet file from its metadata on; NULL when the file does not end as one.

    The metadata's length stands in the four bytes before the last four, lowest byte first.
    """
    size = F.hex(F.substring(content, -8, 4))
    size = F.conv(F.concat(*[F.substring(size, i, 2) for i in (7, 5, 3, 1)]), 16, 10).cast("bigint")
    whole = (F.substring(content, -4, 4) == F.lit(MAGIC)) & (size + 12 <= F.octet_length(content))
    return F.when(whole, F.substr(content, (-size - 8).cast("int")))


def _spark_type(field: pa.Field, physical: str | None) -> str:
    # Timestamps of 96 bits have no zone flag; Spark reads them as instants.
    return "TIMESTAMP" if physical == "INT96" else from_arrow_type(field.type, prefer_timestamp_ntz=True).simpleString().upper()


def _read_schemas(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for path, file_path, footer in batch.itertuples(index=False):
            try:
                file = pq.ParquetFile(io.BytesIO(MAGIC + footer)) if footer else None
            except (pa.ArrowException, OSError):
                file = None
            if file is None:
                rows.append((path, file_path, False, None, None))
                continue
            leaves = [file.schema.column(i) for i in range(len(file.schema))]
            physical = {leaf.path: leaf.physical_type for leaf in leaves}
            rows.append((path, file_path, True, None, None))
            rows += [(path, file_path, True, f.name, _spark_type(f, physical.get(f.name))) for f in file.schema_arrow]
        yield pd.DataFrame(rows, columns=["path", "file_path", "readable", "column_name", "column_type"])


def file_columns(files: DataFrame) -> DataFrame:
    """One row per file with ``readable``, and one more per column of a readable file."""
    footers = day_files(files).select("path", "file_path", parquet_footer(F.col("content")).alias("footer"))
    return footers.mapInPandas(_read_schemas, "path string, file_path string, readable boolean, "
                                              "column_name string, column_type string")


def unreadable_files(columns: DataFrame) -> DataFrame:
    """The empty, truncated or otherwise broken files among those of :func:`file_columns`."""
    return columns.where(~F.col("readable")).select("path", "file_path")


def schema_drift(columns: DataFrame) -> DataFrame:
    """Per day folder, column and type: its files, the days that agree, and whether any file disagrees."""
    typed = ["column_name", "column_type"]
    days = (columns.where(F.col("column_name").isNotNull()).dropDuplicates(["path", "file_path", *typed])
            .groupBy("path", *typed).agg(F.count("*").alias("n_files")))
    types = days.groupBy(*typed).agg(F.count("*").alias("n_days"))
    conflicts = types.groupBy("column_name").agg((F.count("*") > 1).alias("conflicts"))
    return (days.join(types, typed).join(conflicts, "column_name")
            .select("path", *typed, "n_files", "n_days", "conflicts"))
