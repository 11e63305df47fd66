"""Message tables in day partitions, of which old days are dropped without being read."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.functions.timeutil import utc_date
from driftwood.operators.messages import ENVELOPE_COLUMNS
from driftwood.session import quoted

DAY = "day"


def create_message_table(messages: DataFrame, name: str, folder: str) -> None:
    """Store ``messages`` as table ``name`` with its files under ``folder``, apart by the UTC day of their timestamp."""
    (messages.select(*ENVELOPE_COLUMNS, utc_date(F.col("timestamp")).alias(DAY)).hint("rebalance", DAY)
     .write.partitionBy(DAY).option("path", f"{folder}/first").saveAsTable(name))


def expire_table(spark: SparkSession, name: str, cutoff: dt.datetime, folder: str) -> list[dt.date]:
    """Take messages from before ``cutoff`` (with its time zone) out of a message table; returns the days that are gone.

    Earlier days are dropped from the catalog. Only if the cutoff lies within a day, that
    day's later messages are written to a new place under ``folder`` first. Files of
    dropped days stay in storage, for a lifecycle rule of the store to remove.
    """
    cutoff = cutoff.astimezone(dt.timezone.utc)
    days = [dt.date.fromisoformat(r.partition.partition("=")[2]) for r in spark.sql(f"SHOW PARTITIONS {name}").collect()
            if not r.partition.endswith("__HIVE_DEFAULT_PARTITION__")]
    if cutoff.date() in days and cutoff.time() != dt.time():
        kept = spark.table(name).where((F.col(DAY) == F.lit(cutoff.date())) & (F.col("timestamp") >= F.lit(cutoff)))
        place = f"{folder}/{cutoff.date()}-{uuid.uuid4().hex}"
        kept.drop(DAY).write.parquet(place)
        spark.sql(f"ALTER TABLE {name} PARTITION ({DAY} = DATE'{cutoff.date()}') SET LOCATION {quoted(place)}")
    gone = [day for day in days if day < cutoff.date()]
    if gone:
        spark.sql(f"ALTER TABLE {name} DROP " + ", ".join(f"PARTITION ({DAY} = DATE'{day}')" for day in gone))
    return gone
