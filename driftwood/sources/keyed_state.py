"""Tables whose records are replaced by key, at the cost of the parts that change.

Records are dealt to parts by a hash of their key. A merge reads and rewrites
only the parts that its new rows fall into, into a new folder. ``_parts`` names
the folder of each part; a new version of it switches all of them in one step,
so a merge that stops halfway changes nothing, and whoever reads an earlier
version goes on reading it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.sources.lake import read_state, write_state
from driftwood.sources.work_tables import discard, written

# Parts of a new table. It keeps the number that it began with, so give large tables thousands.
PARTS = 16
PART = "part"

# From the records a table has under some keys (None: no table yet) and new rows to what it shall have.
Combine = Callable[[DataFrame | None, DataFrame], DataFrame]


def part_folders(spark: SparkSession, root: str) -> DataFrame | None:
    """``folder`` of each part, with what names the part and ``n_parts``; None before the first merge."""
    return read_state(spark, f"{root}/_parts")


def _read(spark: SparkSession, parts: DataFrame) -> DataFrame | None:
    folders = [r.folder for r in parts.select("folder").collect()]  # as many as there are parts
    return spark.read.parquet(*folders) if folders else None


def _folder_of(path: Column) -> Column:
    """The folder of a file that Spark names by its URL, as the readers take it."""
    return F.url_decode(F.replace(F.regexp_replace(path, "/[^/]*$", ""), F.lit("+"), F.lit("%2B")))


def read_keyed(spark: SparkSession, root: str) -> DataFrame | None:
    """All records of the table at ``root``."""
    parts = part_folders(spark, root)
    return None if parts is None else _read(spark, parts)


def merge_keyed(spark: SparkSession, root: str, rows: DataFrame, key: str, combine: Combine, apart: str | None = None,
                n_parts: int = PARTS) -> DataFrame | None:
    """Merge ``rows`` into the table at ``root``; returns the records of all parts that were rewritten.

    ``combine`` gets the stored records of these parts and the new rows, and returns
    records with the same columns. With ``apart``, records with different values in that
    column never share a part.
    """
    current = part_folders(spark, root)
    if current is not None:
        n_parts = current.select("n_parts").first()[0]
    names = [f"in_{apart}", PART] if apart else [PART]

    def placed(df: DataFrame) -> DataFrame:
        df = df.withColumn(f"in_{apart}", F.col(apart)) if apart else df
        return df.withColumn(PART, F.pmod(F.xxhash64(key), F.lit(n_parts)).cast("int"))

    rows = written(rows, "merged-rows")
    if rows.isEmpty():
        return None
    touched = placed(rows).select(*names).distinct()
    stored = None if current is None else _read(spark, current.join(touched, names, "left_semi"))
    folder = f"{root}/{uuid.uuid4().hex}"
    (placed(combine(stored, rows)).hint("rebalance", *names).write.partitionBy(*names).parquet(folder))
    files = spark.read.parquet(folder).select(*names, F.col("_metadata.file_path").alias("path")).distinct()
    fresh = files.select(*[F.col(n).cast("string" if n != PART else "int") for n in names],
                         _folder_of(F.col("path")).alias("folder"), F.lit(n_parts).alias("n_parts")).distinct()
    if current is not None:
        fresh = fresh.unionByName(current.join(touched, names, "left_anti"))
    write_state(spark, f"{root}/_parts", fresh.coalesce(1))
    discard(rows)
    return spark.read.parquet(folder).drop(*names)
