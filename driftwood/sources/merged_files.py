"""One date-foldered dataset merged from many small files, which can be added to.

The dataset is laid out as ``root/yyyy/MM/dd/*.parquet``. Rows are staged under
``root/_staged`` first and count once they are moved to their day. A run that
stops in between is finished by the next one, and files that were merged before
are passed over.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.functions.paths import folders
from driftwood.operators.extract_files import day_files
from driftwood.operators.lake import with_path_date
from driftwood.operators.unified_files import unified_rows
from driftwood.sources.objects import move_files
from driftwood.sources.streams import path_exists
from driftwood.sources.work_tables import discard, written

DAY = ["_year", "_month", "_day"]
SET_ASIDE = "file_path string, reason string"


def _publish(spark: SparkSession, root: str) -> None:
    """Move what complete runs have staged to its day folders; most often that is nothing."""
    staged = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/_staged")
    fs = staged.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for run in (fs.listStatus(staged) if fs.exists(staged) else []):
        folder = run.getPath().toString()
        if path_exists(spark, f"{folder}/_SUCCESS"):
            files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
                     .load(folder).select(F.col("path").alias("source")))
            day = "".join(f"/{name}=([^/]+)" for name in DAY)
            move_files(files.withColumn("target", F.regexp_replace("source", f"/_staged/([^/]+){day}/", "/$2/$3/$4/$1-")))


def read_merged(spark: SparkSession, root: str, columns: str) -> DataFrame:
    """All merged rows: ``file_path``, ``columns`` and ``extracted_at``."""
    schema = f"file_path string, {columns}, extracted_at string"
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(root)


def files_set_aside(spark: SparkSession, root: str) -> DataFrame:
    """The files that were not merged, with the reason."""
    path = f"{root}/_set_aside"
    return spark.read.schema(SET_ASIDE).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], SET_ASIDE)


def merge_files(spark: SparkSession, files: DataFrame, root: str, columns: str, exact_units: frozenset[str] = frozenset()) -> None:
    """Add the rows of ``files`` (``file_path, content``) in ``yyyy/MM/dd`` folders to the dataset in ``root``.

    See :func:`~driftwood.operators.unified_files.unified_rows` for ``columns``,
    ``exact_units`` and the files that are set aside. One run at a time may add to a dataset.
    """
    _publish(spark, root)
    known = read_merged(spark, root, columns).select("file_path").union(files_set_aside(spark, root).select("file_path"))
    rows = written(unified_rows(day_files(files).join(written(known.distinct(), "merged-files"), "file_path", "left_anti"),
                                columns, exact_units), "unified-rows")
    rows.where("reason IS NOT NULL").select("file_path", "reason").write.mode("append").parquet(f"{root}/_set_aside")
    merged = with_path_date(rows.where("reason IS NULL").drop("reason"))
    # Gathers the rows of a day in few files and still splits a large day.
    (merged.withColumns(dict(zip(DAY, folders(F.col("file_path"))))).hint("rebalance", *DAY)
     .write.partitionBy(*DAY).parquet(f"{root}/_staged/{uuid.uuid4().hex}"))
    discard(rows)
    _publish(spark, root)
