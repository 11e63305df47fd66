"""What is known of each record of a date-foldered extract: its latest version and its history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.operators import lake as L
from driftwood.sources.keyed_state import merge_keyed, read_keyed


def _with(stored: DataFrame | None, rows: DataFrame) -> DataFrame:
    return rows if stored is None else rows.unionByName(stored)


def apply_latest(spark: SparkSession, state: str, rows: DataFrame, path_col: str = "file_path") -> None:
    """Merge extract rows into the current-state table at ``state``.

    Rows without a valid folder date are ignored. Applying the same rows again,
    or days in any order, yields the same table.
    """
    dated = (L.with_path_date(rows, path_col).where(F.col("extracted_at").isNotNull())
             .withColumn("days", F.array("extracted_at"))
             .select("record_id", "extracted_at", "days", *L.RECORD_VALUE_COLUMNS))
    merge_keyed(spark, state, dated, "record_id", lambda stored, new: L.latest_records(_with(stored, new)))


def read_latest(spark: SparkSession, state: str) -> DataFrame:
    """The current-state table with ``n_days``, the number of folder dates holding each record."""
    return read_keyed(spark, state).select("record_id", "extracted_at", F.size("days").cast("bigint").alias("n_days"),
                                           *L.RECORD_VALUE_COLUMNS)


def apply_history(spark: SparkSession, state: str, rows: DataFrame) -> DataFrame:
    """Merge extract rows into the history table under ``state``; returns the whole table.

    The status of each record and day is kept beside the history, so days can be
    applied in any order, and applying one again changes nothing.
    """
    days = merge_keyed(spark, f"{state}/days", L.daily_statuses(rows), "record_id",
                       lambda stored, new: L.latest_of_day(_with(stored, new)))
    if days is not None:  # The periods of these records are made anew, and lie in the same parts.
        merge_keyed(spark, f"{state}/history", L.status_periods(days), "record_id", lambda _, periods: periods)
    return read_keyed(spark, f"{state}/history")
