"""Date-foldered Parquet lakes: reading day folders, rewriting them, merging state.

A lake is laid out as ``root/yyyy/MM/dd/*.parquet``. Folder names are not
``key=value``, so Spark's partition discovery does not apply; the date is
taken from ``_metadata.file_path`` instead.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.functions.paths import day_folder
from driftwood.functions.paths import folder_date_text as folder_date_text_col
from driftwood.operators import lake as L
from driftwood.sources.objects import move_files


# Folder under a lake's root with the files that do not count, see backfill_path_date().
HIDDEN = "_hidden"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def day_glob(root: str, years: Sequence[str], months: Sequence[str], days: Sequence[str]) -> str:
    """One brace glob matching the Parquet files directly inside the chosen day folders."""
    return f"{root.rstrip('/')}/{{{','.join(years)}}}/{{{','.join(months)}}}/{{{','.join(days)}}}/*.parquet"


def read_date_tree(spark: SparkSession, root: str, years: Sequence[str], months: Sequence[str],
                   days: Sequence[str], schema=None) -> DataFrame | None:
    """Rows of the Parquet files directly inside the chosen day folders.

    Absent days add nothing. Columns that exist only on some days are merged
    (NULL elsewhere); conflicting types fail before anything is written.
    The source file is kept in ``_file`` (from ``_metadata.file_path``). Files that
    a backfill has hidden are passed over.
    Returns None when no chosen day exists.
    """
    reader = spark.read.option("mergeSchema", "true")
    if schema is not None:
        reader = reader.schema(schema)
    try:
        df = reader.parquet(day_glob(root, years, months, days)).withColumn("_file", F.col("_metadata.file_path"))
    except AnalysisException as missing:
        if missing.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    hidden = read_state(spark, f"{root.rstrip('/')}/{HIDDEN}")
    if hidden is None or hidden.isEmpty():
        return df
    return df.join(hidden, _in_lake(F.col("_file")) == F.col("file"), "left_anti")


# ------------------------------------------------------------ current-state table

VERSION_PREFIX = "v="


def _versions(spark: SparkSession, state: str) -> list[int]:
    p, fs = _fs(spark, state)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith(VERSION_PREFIX) and fs.exists(
                spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(name[len(VERSION_PREFIX):]))
    return sorted(out)


def read_state(spark: SparkSession, state: str) -> DataFrame | None:
    """The newest complete version of a current-state table, or None."""
    versions = _versions(spark, state)
    if not versions:
        return None
    return spark.read.parquet(f"{state}/{VERSION_PREFIX}{versions[-1]}")


def write_state(spark: SparkSession, state: str, rows: DataFrame, partition_by: Sequence[str] = ()) -> str:
    """Write ``rows`` as the next version of a current-state table; returns its folder.

    A version counts only once its ``_SUCCESS`` marker exists, so readers never
    see a half-written one and a failed run leaves the previous version current.
    What such a run left behind is overwritten.
    """
    folder = f"{state}/{VERSION_PREFIX}{max(_versions(spark, state), default=0) + 1}"
    rows.write.mode("overwrite").partitionBy(*partition_by).parquet(folder)
    return folder


# ------------------------------------------------------------ backfill

# Partition column of the staged rewrite (folder names starting with "_"
# would be hidden from Spark's readers).
DAY_KEY = "backfill_day"


class BackfillCountMismatch(RuntimeError):
    pass


def _in_lake(path: Column) -> Column:
    """``yyyy/MM/dd/<file>``, by which a file is known however its root is written."""
    return F.substring_index(path, "/", -4)


def _hide(spark: SparkSession, root: str, files: DataFrame) -> None:
    """From now on, and in one step, readers pass over ``files`` (``file``, as of :func:`_in_lake`) and no others."""
    write_state(spark, f"{root}/{HIDDEN}", files.select("file"))


def _set_apart_hidden(spark: SparkSession, root: str, backup: str) -> None:
    """Move hidden files out of the lake.

    These are the new files of a run that stopped before its switch, or the old ones of
    a run that stopped after it. Either way the lake then holds each row once.
    """
    hidden = read_state(spark, f"{root}/{HIDDEN}")
    if hidden is not None and not hidden.isEmpty():
        move_files(hidden.select(F.concat(F.lit(f"{root}/"), "file").alias("source"),
                                 F.concat(F.lit(f"{backup}/"), "file").alias("target")))
        _hide(spark, root, hidden.limit(0))


def backfill_path_date(spark: SparkSession, root: str, years: Sequence[str], months: Sequence[str],
                       days: Sequence[str], staging: str, name: str = "extracted_at") -> DataFrame:
    """Rewrite every chosen day folder with ``name`` taken from the folder date.

    One scan reads all chosen days (schemas merged, so a column missing on
    older days becomes NULL there); one projection replaces ``name``; one
    write stages every day at once, partitioned by day. Row counts per day
    of the source and of the staged files are compared before anything is
    replaced, and the job stops on a mismatch.

    Then tasks move the new files into the day folders, hidden from
    :func:`read_date_tree`. One switch shows them and hides the files that were
    read, and tasks move these to ``staging/<run>/backup``, for the operator to
    remove. A stop at any point leaves each row visible once, and the next run
    tidies up. Files of other kinds, and files that arrive meanwhile, stay where
    they are. Running the job twice gives the same data.

    Returns the report: one row per candidate day, ``present``, ``missing``
    or ``invalid_date``, with the rows rewritten.
    """
    root, run = root.rstrip("/"), f"{staging}/run-{uuid.uuid4().hex[:8]}"
    _set_apart_hidden(spark, root, f"{run}/earlier")
    grid = L.date_grid(spark, years, months, days)
    source = read_date_tree(spark, root, years, months, days)
    if source is None:
        return L.partition_coverage(spark.createDataFrame([], "file_path string"), grid)
    day = F.regexp_replace(day_folder(F.col("_file")), "/", "_")
    source.groupBy(_in_lake(F.col("_file")).alias("file"), day.alias("day")).agg(
        F.count("*").alias("n_rows")).write.parquet(f"{run}/old")
    old = spark.read.parquet(f"{run}/old")

    data_cols = [c for c in source.columns if c not in ("_file", name)]
    # Rows of a day are brought together, so that it gets few files; a large day is split.
    (source.select(*data_cols, folder_date_text_col("_file").alias(name), day.alias(DAY_KEY))
     .hint("rebalance", DAY_KEY).write.partitionBy(DAY_KEY).parquet(f"{run}/new"))
    path = F.col("_metadata.file_path")
    staged = spark.read.parquet(f"{run}/new").groupBy(path.alias("source"), F.col(DAY_KEY).cast("string").alias("day")).agg(
        F.count("*").alias("n_rows"))
    target = F.concat(F.translate("day", "_", "/"), F.lit(f"/{run.rpartition('/')[2]}-"), F.substring_index("source", "/", -1))
    staged.withColumn("file", target).write.parquet(f"{run}/moves")
    moves = spark.read.parquet(f"{run}/moves")

    def rows_of(files: DataFrame, count: str) -> DataFrame:
        return files.groupBy("day").agg(F.sum("n_rows").alias(count))

    different = rows_of(old, "n_read").join(rows_of(moves, "n_staged"), "day", "full").where("NOT n_read <=> n_staged")
    if not different.isEmpty():
        raise BackfillCountMismatch(f"staged row counts differ from the source, for example {different.first()}")

    _hide(spark, root, moves)
    move_files(moves.select("source", F.concat(F.lit(f"{root}/"), "file").alias("target")))
    _hide(spark, root, old)
    _set_apart_hidden(spark, root, f"{run}/backup")
    counts = rows_of(old, "n_rows").select(F.translate("day", "_", "/").alias("path"), "n_rows")
    status = (F.when(~F.col("valid"), "invalid_date")
              .when(F.coalesce("n_rows", F.lit(0)) > 0, "present").otherwise("missing"))
    return (grid.join(counts, "path", "left")
            .select("path", status.alias("status"), F.coalesce("n_rows", F.lit(0)).alias("n_rows")))
