"""Transformations over rows of a date-foldered extract.

The extract is laid out as ``root/yyyy/MM/dd/*.parquet``; the date exists
only in the folder names. Each row knows its file, either from a
``file_path`` column or from Spark's ``_metadata.file_path``.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftwood.functions.paths import day_folder, folder_date, folder_date_text, folder_date_timestamp, folders

YEARS_2019_2021 = ("2019", "2020", "2021")
# Zero-padded month and day folder names, as the extract writes them.
ALL_MONTHS = tuple(f"{m:02d}" for m in range(1, 13))
ALL_DAYS = tuple(f"{d:02d}" for d in range(1, 32))


def with_path_date(df: DataFrame, path_col: str = "file_path", name: str = "extracted_at",
                   as_timestamp: bool = False) -> DataFrame:
    """Give each row its folder's date; replaces an existing column of that name.

    Text ``yyyy-MM-dd 00:00:00`` by default, ``TIMESTAMP_NTZ`` with
    ``as_timestamp``; NULL when the folders are not a real date.
    """
    path = F.col(path_col)
    value = folder_date_timestamp(path) if as_timestamp else folder_date_text(path)
    return df.withColumn(name, value)


def date_grid(spark: SparkSession, years: Sequence[str], months: Sequence[str],
              days: Sequence[str]) -> DataFrame:
    """Every ``yyyy/MM/dd`` combination of the given folder names, impossible dates included.

    Columns ``path`` and ``valid`` (whether it is a real calendar date). The
    grid is as large as its parameters, never as large as the data.
    """
    rows = [(f"{y}/{m}/{d}",) for y, m, d in product(years, months, days)]
    grid = spark.createDataFrame(rows, "path string")
    date = F.try_to_date(F.regexp_replace("path", "/", "-"), "yyyy-MM-dd")
    return grid.withColumn("valid", date.isNotNull())


def in_date_tree(df: DataFrame, years: Sequence[str], months: Sequence[str], days: Sequence[str],
                 path_col: str = "file_path") -> DataFrame:
    """Rows whose three folders above the file are one chosen year, month and day (as text)."""
    y, m, d = folders(F.col(path_col))
    chosen = y.isin(list(years)) & m.isin(list(months)) & d.isin(list(days))
    return df.where(F.coalesce(chosen, F.lit(False)))


def partition_coverage(rows: DataFrame, grid: DataFrame, path_col: str = "file_path") -> DataFrame:
    """For each grid path: ``present``, ``missing`` or ``invalid_date``, with its row count."""
    counts = (rows.select(day_folder(F.col(path_col)).alias("path"))
              .groupBy("path").agg(F.count("*").alias("_n")))
    n_rows = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    status = (F.when(~F.col("valid"), "invalid_date")
              .when(n_rows > 0, "present").otherwise("missing"))
    return (grid.join(counts, "path", "left")
            .select("path", status.alias("status"), n_rows.alias("n_rows")))


def extracted_rows_per_day(rows: DataFrame, path_col: str = "file_path") -> DataFrame:
    """Rows and summed amounts per folder date and normalised status."""
    dated = with_path_date(rows.select(path_col, "status", "amount_cents"), path_col)
    return (dated.where(F.col("extracted_at").isNotNull())
            .withColumn("status", F.lower(F.regexp_replace("status", r"^\s+|\s+$", "")))
            .groupBy("extracted_at", "status")
            .agg(F.count("*").alias("n_rows"), F.sum("amount_cents").cast("bigint").alias("total_amount_cents")))


def duplicate_rows(rows: DataFrame) -> DataFrame:
    """Distinct full rows that occur more than once, with their number of copies."""
    return rows.groupBy(*rows.columns).agg(F.count("*").alias("copies")).where(F.col("copies") > 1)


RECORD_VALUE_COLUMNS = ("account_code", "status", "amount_cents", "updated_at", "channel", "note")


def latest_records(rows: DataFrame, key: str = "record_id", date_col: str = "extracted_at",
                   days_col: str = "days", values: Sequence[str] = RECORD_VALUE_COLUMNS) -> DataFrame:
    """Reduce versions of records to the latest one per ``key``.

    Input rows carry ``date_col`` and ``days_col`` (the folder dates the row
    stands for, an array). The winner is the row with the latest date, then
    the greatest ``updated_at`` (NULL lowest). ``days`` is the union of all
    dates seen. The reduction is associative and ignores repeats, so
    merging the same days again, or in another order, gives the same state.

    Both aggregates combine map-side: ``max_by`` keeps one candidate per key
    and ``collect_set`` at most one entry per distinct day, so a record with
    a huge number of copies never gathers its rows in one place.
    """
    ordering = F.struct(F.col(date_col), F.col("updated_at"))
    best = (rows.groupBy(key)
            .agg(F.max(date_col).alias(date_col),
                 F.max_by(F.struct(*[F.col(v) for v in values]), ordering).alias("_best")))
    seen = (rows.select(key, F.explode(days_col).alias("_day"))
            .groupBy(key).agg(F.array_sort(F.collect_set("_day")).alias(days_col)))
    return (best.join(seen, key)
            .select(key, date_col, days_col, *[F.col("_best")[v].alias(v) for v in values]))


def daily_statuses(rows: DataFrame, path_col: str = "file_path") -> DataFrame:
    """``(record_id, day, version)`` of rows in a valid day folder.

    ``version`` holds ``updated_at`` and the trimmed, lower-cased ``status``; the
    greatest version of a record's day is the one that counts.
    """
    status = F.lower(F.regexp_replace("status", r"^\s+|\s+$", "")).alias("status")
    return (rows.select("record_id", folder_date(F.col(path_col)).alias("day"), F.struct("updated_at", status).alias("version"))
            .where(F.col("day").isNotNull()))


def latest_of_day(statuses: DataFrame) -> DataFrame:
    return statuses.groupBy("record_id", "day").agg(F.max("version").alias("version"))


def status_periods(statuses: DataFrame) -> DataFrame:
    """From when until when each record had which status; the last period has no end.

    Takes one row per record and day, so a window holds at most a row per day.
    """
    in_order = Window.partitionBy("record_id").orderBy("day")
    status = F.col("version.status")
    changes = (statuses.select("record_id", "day", status.alias("status"), F.lag(status).over(in_order).alias("before"),
                               F.row_number().over(in_order).alias("n"))
               .where((F.col("n") == 1) | ~F.col("status").eqNullSafe(F.col("before"))))
    return changes.select("record_id", F.col("day").alias("valid_from"), F.lead("day").over(in_order).alias("valid_to"), "status")
