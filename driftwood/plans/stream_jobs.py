"""Streaming jobs over a tables folder.

Each job reads a table as a file stream, runs the consumer or publisher to
completion (``availableNow``) with its own checkpoint, and returns the sink
read back as a batch DataFrame. Checkpoints and sinks are kept in a new
folder under the session's checkpoint folder for every run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.functions.timeutil import utc_date
from driftwood.operators import messages as M
from driftwood.operators.avro import encode_records, registry_schemas
from driftwood.operators.payloads import ATTRIBUTE_MAP_TYPE, format_text_messages, nest_attributes
from driftwood.session import new_work_dir
from driftwood.sources.lake import read_state
from driftwood.sources.streams import read_sink, run_available, stream_table, write_batch
from driftwood.sources.tables import read_table
from driftwood.sources.topic_log import append_messages, run_to_end, stream_topic
from driftwood.streaming import consumers as C
from driftwood.streaming import rates
from driftwood.streaming.archive import archive_by_day, read_archive
from driftwood.streaming.publish import Topic, convert_purchases, publish, publish_quarantining

ENVELOPE_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"


def consume_json_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted JSON clicks written by the streaming consumer."""
    work = new_work_dir(spark, "consume_json_clicks")
    run_available(C.consume_json_clicks(stream_table(spark, tables_dir, "messages"),
                                        f"{work}/sink", f"{work}/checkpoint"))
    return read_sink(spark, f"{work}/sink/accepted",
                     "topic string, partition int, offset bigint, message_time timestamp, "
                     "email string, event_time string, uri string")


def consume_avro_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Avro clicks decoded by the streaming consumer through the schema registry."""
    work = new_work_dir(spark, "consume_avro_clicks")

    def registry() -> DataFrame:
        return read_table(spark, tables_dir, "schema_versions")

    run_available(C.consume_avro_clicks(stream_table(spark, tables_dir, "messages"), registry,
                                        f"{work}/sink", f"{work}/checkpoint"))
    return read_sink(spark, f"{work}/sink/accepted",
                     "topic string, partition int, offset bigint, schema_id int, email string, "
                     f"timestamp string, uri string, number int, attributes {ATTRIBUTE_MAP_TYPE}, "
                     "referrer string")


def consume_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid purchases written by the streaming consumer."""
    work = new_work_dir(spark, "consume_purchases")
    run_available(C.consume_purchases(stream_table(spark, tables_dir, "messages"),
                                      f"{work}/sink", f"{work}/checkpoint"))
    return read_sink(spark, f"{work}/sink/accepted",
                     "topic string, partition int, offset bigint, message_time timestamp, "
                     "username string, currency string, amount int")


def consume_text_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text payloads with their decoding status."""
    work = new_work_dir(spark, "consume_text_messages")
    run_available(C.consume_text_messages(stream_table(spark, tables_dir, "messages"),
                                          f"{work}/sink", f"{work}/checkpoint"))
    return read_sink(spark, f"{work}/sink", "topic string, partition int, offset bigint, "
                     "message_time timestamp, status string, text string")


MESSAGES_AT_ONCE = 1_000_000
BATCH_AFTER_BATCH = {"processingTime": "0 seconds"}


def _logged_topic(spark: SparkSession, tables_dir: str, topic: str, work: str) -> DataFrame:
    """A topic of the message dump, stored in order of its offsets and streamed from the first of them."""
    append_messages(M.of_topic(read_table(spark, tables_dir, "messages"), topic), f"{work}/log")
    return stream_topic(spark, f"{work}/log", topic, messages_at_once=MESSAGES_AT_ONCE)


REPLAY_COLUMNS = ["topic", "partition", "offset", "value"]


def replay_messages(spark: SparkSession, tables_dir: str, topic: str = "iterations") -> DataFrame:
    """Every retained message of a topic, read again from the start.

    A replay uses a fresh checkpoint, so it ignores what earlier runs of the
    consumer processed and starts at the earliest retained message of every
    partition - whatever offset that is.
    """
    work = new_work_dir(spark, "replay")
    run_to_end(C.consume_envelopes(_logged_topic(spark, tables_dir, topic, work), f"{work}/sink", f"{work}/checkpoint",
                                   columns=REPLAY_COLUMNS, trigger=BATCH_AFTER_BATCH, repeats=False))
    return read_sink(spark, f"{work}/sink", "topic string, partition int, offset bigint, value binary")


def resume_consumer_run(spark: SparkSession, source: DataFrame, group: str, root: str,
                        topic: str, trigger: dict | None = None) -> DataFrame:
    """Run consumer group ``group`` once; its progress lives in ``root/<group>``.

    Running it again continues after the last message the group processed.
    Returns everything the group has received over all runs.
    """
    base = f"{root}/{group}"
    run_available(C.consume_envelopes(source, f"{base}/sink", f"{base}/checkpoint", topic=topic,
                                      columns=REPLAY_COLUMNS, trigger=trigger))
    return read_sink(spark, f"{base}/sink", "topic string, partition int, offset bigint, value binary")


def resume_consumer(spark: SparkSession, tables_dir: str, group: str = "purchases-audit",
                    topic: str = "purchases") -> DataFrame:
    """The purchases topic as consumed by a named group."""
    root = new_work_dir(spark, "consumer_groups")
    return resume_consumer_run(spark, stream_table(spark, tables_dir, "messages"), group, root, topic)


def consume_in_batches(spark: SparkSession, tables_dir: str, topic: str = "clicks.json",
                       size: int = 10) -> DataFrame:
    """Every JSON click message with the id of the batch of at most ten that handled it."""
    work = new_work_dir(spark, "consume_in_batches")
    run_to_end(C.consume_in_batches(_logged_topic(spark, tables_dir, topic, work), f"{work}/sink", f"{work}/checkpoint",
                                    size=size, trigger=BATCH_AFTER_BATCH, repeats=False))
    return read_sink(spark, f"{work}/sink", "topic string, partition int, offset bigint, batch_id bigint")


def running_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages received per consumer group, counted by a streaming aggregation."""
    work = new_work_dir(spark, "running_counts")
    run_available(rates.running_counts(stream_table(spark, tables_dir, "poll_log"), f"{work}/sink", f"{work}/checkpoint"))
    return read_state(spark, f"{work}/sink")


def live_consumer_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages, empty polls and errors of each consumer group by hour, with its messages so far."""
    work = new_work_dir(spark, "consumer_rates")
    run_available(rates.hourly_rates(stream_table(spark, tables_dir, "poll_log"), f"{work}/sink", f"{work}/checkpoint"))
    return read_state(spark, f"{work}/sink")


LIVE_CONSUMER_RATES_SQL = """
WITH hours AS (
  SELECT group_id, date_trunc('hour', polled_at) AS hour,
         count(*) FILTER (error IS NULL AND value IS NOT NULL) AS n_messages,
         count(*) FILTER (error IS NULL AND value IS NULL) AS n_empty, count(error) AS n_errors
  FROM poll_log GROUP BY ALL)
SELECT *, CAST(sum(n_messages) OVER (PARTITION BY group_id ORDER BY hour) AS BIGINT) AS total_messages FROM hours
"""


def dedupe_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message dump with each message kept once."""
    work = new_work_dir(spark, "dedupe_messages")
    run_available(C.consume_envelopes(stream_table(spark, tables_dir, "messages"), f"{work}/sink",
                                      f"{work}/checkpoint"))
    return read_sink(spark, f"{work}/sink", ENVELOPE_SCHEMA)


def archive_messages_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message of all topics from a Parquet archive in ``<topic>/yyyy/MM/dd`` folders."""
    root = new_work_dir(spark, "message_archive")
    run_available(archive_by_day(stream_table(spark, tables_dir, "messages"), root))
    return read_archive(spark, root, ENVELOPE_SCHEMA)


def quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages in the quarantine tables of the three validating consumers, per topic, day and reason."""
    work = new_work_dir(spark, "quarantine")

    def registry() -> DataFrame:
        return read_table(spark, tables_dir, "schema_versions")

    def messages() -> DataFrame:
        return stream_table(spark, tables_dir, "messages")

    def places(name: str) -> tuple[str, str]:
        return f"{work}/{name}/sink", f"{work}/{name}/checkpoint"

    reasons = {"consume_json_clicks": "status", "consume_avro_clicks": "error", "consume_purchases": "reason"}
    running = [C.consume_json_clicks(messages(), *places("consume_json_clicks")),
               C.consume_avro_clicks(messages(), registry, *places("consume_avro_clicks")),
               C.consume_purchases(messages(), *places("consume_purchases"))]
    for query in running:
        run_available(query)
    rejected = None
    for name, reason in reasons.items():
        rows = read_sink(spark, f"{places(name)[0]}/quarantine", f"topic string, message_time timestamp, {reason} string")
        rows = rows.select(F.lit(name).alias("consumer"), "topic", utc_date(F.col("message_time")).alias("day"),
                           F.col(reason).alias("reason"))
        rejected = rows if rejected is None else rejected.unionByName(rows)
    return rejected.groupBy(*rejected.columns).agg(F.count("*").alias("n_messages"))


# ------------------------------------------------------------ publishing

def _published(spark: SparkSession, topic: Topic, id_col: str, as_text: bool = True) -> DataFrame:
    sent = read_sink(spark, topic.path, f"{id_col} bigint, key binary, value binary, topic string, "
                                        "partition int, timestamp timestamp")
    value = F.col("value").cast("string") if as_text else F.col("value")
    return sent.select(id_col, value.alias("value"))


def publish_click_events_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click records sent as JSON messages (keys uri, timestamp, email) to clicks.json."""
    work = new_work_dir(spark, "publish_clicks_json")
    topic = Topic("clicks.json", path=f"{work}/topic")
    clicks = stream_table(spark, tables_dir, "click_events")
    value = F.to_json(F.struct("uri", "timestamp", "email"), {"ignoreNullFields": "false"})
    run_available(publish(clicks, "click_id", value, topic, f"{work}/checkpoint"))
    return _published(spark, topic, "click_id")


def publish_purchases_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase records sent as lz4-compressed JSON messages to the purchases topic."""
    work = new_work_dir(spark, "publish_purchases")
    topic = Topic("purchases", path=f"{work}/topic", compression="lz4")
    purchases = stream_table(spark, tables_dir, "purchases")
    value = F.to_json(F.struct("username", "currency", "amount"), {"ignoreNullFields": "false"})
    run_available(publish(purchases, "purchase_id", value, topic, f"{work}/checkpoint"))
    return _published(spark, topic, "purchase_id")


CLICK_SCHEMA_ID = 1
CLICK_RECORD = ["email", "timestamp", "uri", "number", "attributes"]


def click_records(clicks: DataFrame, attribute_maps: DataFrame) -> DataFrame:
    """Click rows with their attribute map (an empty map when a click has none)."""
    empty = F.create_map().cast(ATTRIBUTE_MAP_TYPE)
    return (clicks.join(attribute_maps, "click_id", "left")
            .withColumn("attributes", F.coalesce("attributes", empty)))


def publish_clicks_avro(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks with attributes sent as registry-framed Avro (schema 1) to clicks.avro.

    The click stream is joined with the attribute maps as a stream-static
    join; records with a NULL required field go to a quarantine folder.
    """
    work = new_work_dir(spark, "publish_clicks_avro")
    topic = Topic("clicks.avro", path=f"{work}/topic")
    schema = registry_schemas(read_table(spark, tables_dir, "schema_versions"), [CLICK_SCHEMA_ID])[CLICK_SCHEMA_ID]
    maps = nest_attributes(read_table(spark, tables_dir, "click_attributes"))
    records = click_records(stream_table(spark, tables_dir, "click_events"), maps)
    encoded = encode_records(records, CLICK_RECORD, schema, CLICK_SCHEMA_ID)
    run_available(publish_quarantining(encoded, "click_id", F.col("payload"), F.col("error"), topic,
                                       f"{work}/quarantine", f"{work}/checkpoint"))
    return _published(spark, topic, "click_id", as_text=False)


def publish_text_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'Message <n> sent to topic' for every distinct click, numbered by click id."""
    work = new_work_dir(spark, "publish_text")
    numbered = format_text_messages(read_table(spark, tables_dir, "click_events"), "click_id",
                                    "Message {n} sent to topic")
    topic_rows = numbered.select("click_id", "n", F.lit(None).cast("binary").alias("key"), "value",
                                 F.lit("iterations").alias("topic"))
    # Each publication is a batch of its own, so a topic keeps what it had before.
    write_batch(topic_rows, f"{work}/topic", uuid.uuid4().int >> 65)
    return read_sink(spark, f"{work}/topic", "click_id bigint, n bigint, key binary, value binary, topic string") \
        .select("click_id", "n", "value")


PURCHASE_SCHEMA_ID = 3


def convert_purchases_to_avro(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The valid purchases of the JSON topic, published to purchases.avro under the registered schema."""
    work = new_work_dir(spark, "convert_purchases")
    topic = Topic("purchases.avro", path=f"{work}/topic")
    schema = registry_schemas(read_table(spark, tables_dir, "schema_versions"), [PURCHASE_SCHEMA_ID])[PURCHASE_SCHEMA_ID]
    run_available(convert_purchases(stream_table(spark, tables_dir, "messages"), "purchases", schema, PURCHASE_SCHEMA_ID,
                                    topic, f"{work}/quarantine", f"{work}/checkpoint"))
    columns = "source_partition int, source_offset bigint, key binary, value binary"
    return read_sink(spark, topic.path, columns).select("source_partition", "source_offset", "key", "value")
