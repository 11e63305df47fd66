"""Batch jobs over a message dump and a consumer poll log.

Every job takes a tables folder holding ``messages.parquet`` (and, where
named, ``poll_log.parquet`` and ``schema_versions.parquet``) and returns a
DataFrame. A dump may hold a message twice; jobs that report per message
count each ``(topic, partition, offset)`` once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftwood.functions.timeutil import utc_date
from driftwood.operators import messages as M
from driftwood.operators import polls as P
from driftwood.operators.avro import decode_records, resolve_schemas, schema_compatibility
from driftwood.session import new_name, new_work_dir
from driftwood.sources.message_table import create_message_table, expire_table
from driftwood.sources.tables import read_table

JSON_CLICKS = "clicks.json"
AVRO_CLICKS = "clicks.avro"
PURCHASES = "purchases"
ITERATIONS = "iterations"

# Registered id of the click schema that adds ``referrer``; clicks are read
# under it whatever schema they were written with.
CLICK_READER_SCHEMA_ID = 2

CLICK_FIELDS = ("email", "timestamp", "uri")
# A renamed field and the older names it may still arrive under.
CLICK_ALIASES = {"email": ("user_email",)}


def _messages(spark: SparkSession, tables_dir: str, topic: str | None = None) -> DataFrame:
    df = read_table(spark, tables_dir, "messages")
    return M.of_topic(df, topic) if topic else df


def read_messages(spark: SparkSession, tables_dir: str, topic: str = JSON_CLICKS) -> DataFrame:
    """One topic as a bounded table: each message once, envelope unchanged."""
    return M.distinct_messages(_messages(spark, tables_dir, topic)).select(*M.ENVELOPE_COLUMNS)


def validate_required_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status and first missing required key of every JSON click message."""
    df = read_messages(spark, tables_dir, JSON_CLICKS)
    return M.validate_required_keys(df).select(*M.MESSAGE_KEY, "status", "missing_key")


def decode_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed fields of every JSON click message; ``email`` falls back to ``user_email``."""
    df = read_messages(spark, tables_dir, JSON_CLICKS)
    return M.decode_json_fields(df, CLICK_FIELDS, CLICK_ALIASES).select(*M.MESSAGE_KEY, *CLICK_FIELDS)


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the key sets of JSON click messages change over time."""
    return M.schema_drift_report(_messages(spark, tables_dir, JSON_CLICKS))


def resolve_schemas_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writer schema id, status, subject and version of every Avro click message."""
    df = read_messages(spark, tables_dir, AVRO_CLICKS)
    registry = read_table(spark, tables_dir, "schema_versions")
    return resolve_schemas(df, registry).select(*M.MESSAGE_KEY, "schema_id", "status", "subject", "version")


AVRO_CLICK_COLUMNS = ["schema_id", "email", "timestamp", "uri", "number", "attributes", "referrer"]


def decode_avro(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every Avro click message decoded under the latest click schema, with an error per bad one."""
    df = read_messages(spark, tables_dir, AVRO_CLICKS)
    registry = read_table(spark, tables_dir, "schema_versions")
    return (decode_records(df, registry, CLICK_READER_SCHEMA_ID)
            .select(*M.MESSAGE_KEY, *AVRO_CLICK_COLUMNS, "error"))


def triage_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every poll result classed as error, empty or ok."""
    polls = read_table(spark, tables_dir, "poll_log")
    return P.triage_messages(polls).select("poll_id", "group_id", "status")


# Retention example: keep the last week of March 2024.
EXPIRE_AS_OF = dt.datetime(2024, 3, 31, tzinfo=dt.timezone.utc)
EXPIRE_RETENTION = dt.timedelta(days=7)


def expire_messages(spark: SparkSession, tables_dir: str, as_of: dt.datetime = EXPIRE_AS_OF,
                    retention: dt.timedelta = EXPIRE_RETENTION) -> DataFrame:
    """The message dump as a table in day partitions, after messages older than the retention period were taken out."""
    name, folder = new_name("messages"), new_work_dir(spark, "messages")
    create_message_table(M.distinct_messages(_messages(spark, tables_dir)), name, folder)
    expire_table(spark, name, as_of - retention, folder)
    return spark.table(name).select(*M.ENVELOPE_COLUMNS)


def partition_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.partition_stats(_messages(spark, tables_dir))


def produce_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.produce_progress(_messages(spark, tables_dir), every=1000)


def offset_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.offset_gaps(_messages(spark, tables_dir))


def late_message_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.late_messages(_messages(spark, tables_dir))


def duplicate_message_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.duplicate_messages(_messages(spark, tables_dir).select(*M.MESSAGE_KEY))


def consumer_group_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    polls = read_table(spark, tables_dir, "poll_log")
    return P.consumer_group_lag(polls, _messages(spark, tables_dir))


def redelivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.redelivery_report(read_table(spark, tables_dir, "poll_log"))


def compare_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.compare_throughput(read_table(spark, tables_dir, "poll_log"), nth=100)


def consume_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.consume_progress(read_table(spark, tables_dir, "poll_log"), every=100)


def poll_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.poll_error_summary(read_table(spark, tables_dir, "poll_log"))


def delivery_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long messages take until a group first receives them, per group and topic."""
    deliveries = f"{new_work_dir(spark, 'delivery_latency')}/deliveries"  # read several times, so joined once
    P.first_deliveries(read_table(spark, tables_dir, "poll_log"), _messages(spark, tables_dir)).write.parquet(deliveries)
    return P.delivery_latency(spark.read.parquet(deliveries))


def missed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that a group passed over without receiving them."""
    return P.missed_messages(read_table(spark, tables_dir, "poll_log"), _messages(spark, tables_dir))


def avro_schema_compatibility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each registered schema version and the one before it can read each other's data."""
    return schema_compatibility(read_table(spark, tables_dir, "schema_history"))


# ------------------------------------------------------------ users and purchases

def _normalised_user(c):
    user = F.lower(M.trim_space(c))
    return F.when(F.length(user) > 0, user)


def click_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(topic, partition, offset, timestamp, user)`` for every click message with a user.

    Users come from decoded emails of both click topics, trimmed and
    lower-cased; messages without one are left out.
    """
    registry = read_table(spark, tables_dir, "schema_versions")
    # A click has a time of its own under the name of the envelope's.
    avro_clicks = decode_records(read_messages(spark, tables_dir, AVRO_CLICKS).withColumnRenamed("timestamp", "message_time"),
                                 registry, CLICK_READER_SCHEMA_ID).where(F.col("error").isNull())
    json_clicks = read_messages(spark, tables_dir, JSON_CLICKS).withColumnRenamed("timestamp", "message_time")
    json_clicks = M.decode_json_fields(json_clicks, ["email"], CLICK_ALIASES)
    cols = [*M.MESSAGE_KEY, F.col("message_time").alias("timestamp"), _normalised_user(F.col("email")).alias("user")]
    return (json_clicks.select(*cols).unionByName(avro_clicks.select(*cols))
            .where(F.col("user").isNotNull()))


def top_users_by_messages(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` users with the most click messages over both click topics.

    The per-user counts are aggregated map-side, and the top ``k`` is taken
    with ``orderBy(...).limit(k)``, which Spark runs as a per-partition top-k
    followed by a merge of at most ``k`` rows per partition.
    """
    counts = click_users(spark, tables_dir).groupBy("user").agg(F.count("*").alias("n_messages"))
    top = counts.orderBy(F.col("n_messages").desc(), F.col("user").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("n_messages").desc(), F.col("user").asc()))
    return top.select(rank.cast("int").alias("rank"), "user", "n_messages")


def click_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits of each user over both click topics, ended by half an hour without a click."""
    return M.click_sessions(click_users(spark, tables_dir))


def purchase_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = M.decode_json_fields(read_messages(spark, tables_dir, PURCHASES), ["username"])
    return (df.select(*M.MESSAGE_KEY, "timestamp", _normalised_user(F.col("username")).alias("user"))
            .where(F.col("user").isNotNull()))


def approx_distinct_users_per_topic_day(spark: SparkSession, tables_dir: str,
                                        rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per topic and UTC day.

    ``rsd`` is the relative standard deviation of the sketch; 1% keeps the
    estimate well inside 5% of the exact count.
    """
    users = click_users(spark, tables_dir).unionByName(purchase_users(spark, tables_dir))
    return (users.groupBy("topic", utc_date(F.col("timestamp")).alias("day"))
            .agg(F.approx_count_distinct("user", rsd).cast("double").alias("approx_users")))


def approx_message_size_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 95th and 99th percentile payload size per topic.

    ``percentile_approx`` merges quantile sketches map-side; with
    ``accuracy`` 10,000 the rank error is at most 0.01% of the count.
    """
    size = F.octet_length("value").cast("bigint").alias("size")
    sizes = M.distinct_messages(_messages(spark, tables_dir).select(*M.MESSAGE_KEY, size)).where(F.col("size").isNotNull())
    q = F.percentile_approx("size", [0.5, 0.95, 0.99], accuracy)
    return (sizes.groupBy("topic").agg(F.count("*").alias("n_messages"), q.alias("_q"))
            .select("topic", "n_messages", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
                    F.col("_q")[2].alias("p99")))


def accepted_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = M.validate_purchases(read_messages(spark, tables_dir, PURCHASES))
    return df.where(F.col("reason").isNull())


def purchase_totals_by_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted purchases and their summed amount per UTC day and currency."""
    return (accepted_purchases(spark, tables_dir)
            .groupBy(utc_date(F.col("timestamp")).alias("day"), "currency")
            .agg(F.count("*").alias("n_purchases"), F.sum("amount").cast("bigint").alias("total_amount")))


# ------------------------------------------------------------ reference SQL (DuckDB)
# Plain SQL restatements of some jobs above over the same tables, used by the
# tests to check the Spark plans.

READ_MESSAGES_SQL = """
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp"
FROM messages WHERE topic = 'clicks.json'
"""

PARTITION_STATS_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset", octet_length(value) AS len FROM messages)
SELECT topic, "partition", count(*) AS n_messages, count(*) FILTER (WHERE len IS NULL) AS n_null_values,
       CAST(coalesce(sum(len), 0) AS BIGINT) AS payload_bytes, min("offset") AS first_offset,
       max("offset") AS last_offset
FROM m GROUP BY topic, "partition"
"""

DUPLICATE_MESSAGE_REPORT_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies
FROM messages GROUP BY topic, "partition", "offset" HAVING count(*) > 1
"""

OFFSET_GAP_REPORT_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset" FROM messages),
     n AS (SELECT topic, "partition", "offset" AS after_offset,
                  lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS before_offset
           FROM d)
SELECT topic, "partition", after_offset, before_offset, before_offset - after_offset - 1 AS missing
FROM n WHERE before_offset - after_offset > 1
"""

PRODUCE_PROGRESS_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM messages),
     n AS (SELECT *, row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset") - 1 AS position,
                  first_value("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS t0
           FROM d)
SELECT topic, "partition", position, "offset",
       CAST(trunc((epoch_us("timestamp") - epoch_us(t0)) / 1000000.0) AS BIGINT) AS elapsed_seconds
FROM n WHERE position % 1000 = 0
"""

EXPIRE_MESSAGES_SQL = """
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp" FROM messages
WHERE "timestamp" >= TIMESTAMPTZ '2024-03-24 00:00:00+00'
"""

TRIAGE_MESSAGES_SQL = """
SELECT poll_id, group_id,
       CASE WHEN error IS NOT NULL THEN 'error' WHEN value IS NULL THEN 'empty' ELSE 'ok' END AS status
FROM poll_log
"""

POLL_ERROR_SUMMARY_SQL = """
SELECT group_id, error, count(*) AS n_errors, min(polled_at) AS first_at, max(polled_at) AS last_at
FROM poll_log WHERE error IS NOT NULL GROUP BY group_id, error
"""

REDELIVERY_REPORT_SQL = """
WITH r AS (SELECT * FROM poll_log WHERE error IS NULL AND "offset" IS NOT NULL)
SELECT group_id, count(*) AS n_received,
       count(DISTINCT (topic, "partition", "offset")) AS n_distinct,
       count(*) - count(DISTINCT (topic, "partition", "offset")) AS n_redelivered
FROM r GROUP BY group_id
"""

CONSUME_PROGRESS_SQL = """
WITH s AS (SELECT group_id, arg_min(polled_at, poll_id) AS start_at FROM poll_log GROUP BY group_id),
     r AS (SELECT group_id, poll_id, polled_at,
                  row_number() OVER (PARTITION BY group_id ORDER BY poll_id) AS n_consumed
           FROM poll_log WHERE error IS NULL AND value IS NOT NULL)
SELECT r.group_id, n_consumed, poll_id,
       CAST(trunc((epoch_us(polled_at) - epoch_us(start_at)) / 1000000.0) AS BIGINT) AS elapsed_seconds
FROM r JOIN s USING (group_id) WHERE n_consumed % 100 = 0
"""

CONSUMER_GROUP_LAG_SQL = """
WITH p AS (SELECT group_id, topic, "partition", max("offset") AS last_offset FROM poll_log
           WHERE "offset" IS NOT NULL GROUP BY ALL),
     d AS (SELECT DISTINCT topic, "partition", "offset" FROM messages),
     e AS (SELECT topic, "partition", max("offset") AS end_offset FROM d GROUP BY ALL)
SELECT p.group_id, p.topic, p."partition", p.last_offset, e.end_offset,
       (SELECT count(*) FROM d WHERE d.topic = p.topic AND d."partition" = p."partition"
                                 AND d."offset" > p.last_offset) AS lag
FROM p LEFT JOIN e ON p.topic = e.topic AND p."partition" = e."partition"
"""

DELIVERY_LATENCY_SQL = """
WITH deliveries AS (
    SELECT group_id, p.topic, epoch_us(min(polled_at)) - epoch_us(any_value(m.timestamp)) AS micros
    FROM poll_log p JOIN (SELECT DISTINCT topic, partition, "offset", timestamp FROM messages) m
      ON p.topic = m.topic AND p.partition = m.partition AND p."offset" = m."offset"
    WHERE error IS NULL GROUP BY group_id, p.topic, p.partition, p."offset"
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY group_id, topic ORDER BY micros) AS rank,
           count(*) OVER (PARTITION BY group_id, topic) AS n FROM deliveries
)
SELECT group_id, topic, count(*) AS n_messages, avg(micros) / 1e6 AS avg_seconds,
       max(micros) FILTER (rank = (n + 1) // 2) / 1e6 AS p50_seconds,
       max(micros) FILTER (rank = (95 * n + 99) // 100) / 1e6 AS p95_seconds, max(micros) / 1e6 AS max_seconds
FROM ranked GROUP BY group_id, topic
"""

MISSED_MESSAGES_SQL = """
WITH received AS (
    SELECT DISTINCT group_id, topic, partition, "offset" FROM poll_log
    WHERE error IS NULL AND topic IS NOT NULL AND partition IS NOT NULL AND "offset" IS NOT NULL
), spans AS (
    SELECT group_id, topic, partition, min("offset") AS lo, max("offset") AS hi FROM received GROUP BY ALL
)
SELECT DISTINCT s.group_id, m.topic, m.partition, m."offset", m.timestamp
FROM messages m JOIN spans s ON m.topic = s.topic AND m.partition = s.partition AND m."offset" BETWEEN lo AND hi
WHERE NOT EXISTS (FROM received r WHERE r.group_id = s.group_id AND r.topic = m.topic
                  AND r.partition = m.partition AND r."offset" = m."offset")
"""
