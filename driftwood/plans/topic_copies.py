"""Jobs that copy topics of a message dump into new ones, changed on the way."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.operators.pseudonyms import mask_users
from driftwood.operators.messages import distinct_messages
from driftwood.operators.sequence import number_in_order
from driftwood.plans.message_reports import AVRO_CLICKS, CLICK_READER_SCHEMA_ID, JSON_CLICKS, PURCHASES, read_messages
from driftwood.session import new_work_dir
from driftwood.sources.tables import read_table

USER_FIELDS = {JSON_CLICKS: ("email", "user_email"), PURCHASES: ("username",)}
# Stands in for a real secret, which a caller keeps to itself.
DEMO_SECRET = "demo-secret"


def mask_message_users(spark: SparkSession, tables_dir: str, secret: str = DEMO_SECRET) -> DataFrame:
    """All topics as a new message table with a pseudonym for every user.

    Messages that cannot be read are kept out of it, in the folder
    ``readable=false`` beside it, each with its reason.
    """
    messages = distinct_messages(read_table(spark, tables_dir, "messages"))
    masked = mask_users(messages, secret, USER_FIELDS, AVRO_CLICKS, "email", read_table(spark, tables_dir, "schema_versions"),
                        CLICK_READER_SCHEMA_ID).withColumn("readable", F.col("reason").isNull())
    root = new_work_dir(spark, "masked_messages")
    masked.write.partitionBy("readable").parquet(root)
    return (spark.read.schema(masked.schema).parquet(root).where("readable")
            .select("topic", "partition", "offset", "timestamp", "key", "value"))


def repartition_topic(spark: SparkSession, tables_dir: str, topic: str = PURCHASES, partitions: int = 3) -> DataFrame:
    """A topic copied into a new one with ``partitions`` partitions, where all messages of a key follow each other in time.

    The partition comes from a hash of the key's bytes; a message without a key counts as one with an empty key.
    """
    digits = F.substring(F.md5(F.coalesce("key", F.lit(b""))), 1, 8)
    moved = read_messages(spark, tables_dir, topic).select(
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
        (F.conv(digits, 16, 10).cast("bigint") % partitions).cast("int").alias("partition"), "key", "value", "timestamp")
    numbered = number_in_order(moved, ["partition"], ["timestamp", "source_partition", "source_offset"], "offset")
    root = new_work_dir(spark, "repartitioned_topic")
    numbered.write.partitionBy("partition").parquet(root)
    return spark.read.schema(numbered.schema).parquet(root).select(
        "source_partition", "source_offset", "partition", "offset", "key", "value", "timestamp")


# ------------------------------------------------------------ reference SQL (DuckDB)

REPARTITION_TOPIC_SQL = """
WITH source AS (
    SELECT DISTINCT partition AS source_partition, "offset" AS source_offset, key, value, timestamp,
           CAST(('0x' || substr(md5(coalesce(key, ''::BLOB)), 1, 8)) AS BIGINT) % 3 AS new_partition
    FROM messages WHERE topic = 'purchases')
SELECT source_partition, source_offset, CAST(new_partition AS INT) AS partition,
       row_number() OVER (PARTITION BY new_partition ORDER BY timestamp, source_partition, source_offset) - 1 AS "offset",
       key, value, timestamp
FROM source
"""
