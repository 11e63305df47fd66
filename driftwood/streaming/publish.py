"""Publishing records as messages to a topic.

A topic is either a Kafka topic (``format="kafka"``, options passed through,
for example ``kafka.bootstrap.servers`` and ``kafka.compression.type``) or a
folder of Parquet envelope files. Folder topics also keep the record id the
message was built from, so a topic can be audited against its source.

Publishing runs as a stream over the source table. Records are
de-duplicated on their id with streaming state, so each id is sent once -
also across a restart on the same checkpoint, and also when the source later
delivers the same record again. Folder topics are written per micro-batch
with overwrite (exactly-once); Kafka delivery is at-least-once, as Spark's
Kafka sink is.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from driftwood.operators.avro import encode_records
from driftwood.operators.messages import of_topic, validate_purchases
from driftwood.sources.streams import write_batch
from driftwood.streaming.consumers import dedupe_stream, start
from driftwood.streaming.deliveries import first_deliveries


@dataclass
class Topic:
    name: str
    path: str | None = None
    format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)
    compression: str | None = None


def envelopes(records: DataFrame, id_col: str, value: Column, topic: str,
              key: Column | None = None, partition: Column | None = None) -> DataFrame:
    """Messages built from records: ``id, key, value, topic, partition``."""
    return records.select(
        F.col(id_col),
        (key if key is not None else F.lit(None)).cast("binary").alias("key"),
        value.cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        (partition if partition is not None else F.lit(None)).cast("int").alias("partition"))


def write_messages(messages: DataFrame, topic: Topic, batch_id: int) -> None:
    """Append one batch of messages to a topic."""
    if topic.format == "kafka":
        writer = messages.select("key", "value", "topic", "partition").write.format("kafka")
        for k, v in topic.options.items():
            writer = writer.option(k, v)
        if topic.compression:
            writer = writer.option("kafka.compression.type", topic.compression)
        writer.save()
    else:
        write_batch(messages.withColumn("timestamp", F.current_timestamp()), topic.path, batch_id,
                    compression=topic.compression)


def publish(records: DataFrame, id_col: str, value: Column, topic: Topic, checkpoint: str,
            key: Column | None = None, partition: Column | None = None,
            trigger: dict | None = None) -> StreamingQuery:
    """Send one message per distinct ``id_col`` of a record stream to ``topic``."""
    messages = envelopes(first_deliveries(records, [], id_col), id_col, value, topic.name, key, partition)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_messages(batch, topic, batch_id)

    writer = messages.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def publish_quarantining(records: DataFrame, id_col: str, value: Column, reject: Column,
                         topic: Topic, quarantine: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Like :func:`publish`, but rows where ``reject`` is set go to ``quarantine``
    (with the reason) instead of the topic."""
    distinct = (first_deliveries(records, [], id_col)
                .withColumn("_value", value).withColumn("_reject", reject))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        good = batch.where(F.col("_reject").isNull())
        write_messages(envelopes(good, id_col, F.col("_value"), topic.name), topic, batch_id)
        write_batch(batch.where(F.col("_reject").isNotNull()).drop("_value")
                    .withColumnRenamed("_reject", "reason"), quarantine, batch_id)
        batch.unpersist()

    writer = distinct.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


PURCHASE_RECORD = ["username", "currency", "amount"]


def convert_purchases(stream: DataFrame, source: str, schema: dict, schema_id: int, topic: Topic,
                      quarantine: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Publish the valid JSON purchases of topic ``source`` again as registry-framed Avro.

    Each message keeps its key and is sent once, with the partition and offset it
    came from beside it in folder topics. Rejected messages go to ``quarantine``
    with the reason.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = validate_purchases(batch).persist()
        good = encode_records(checked.where(F.col("reason").isNull()), PURCHASE_RECORD, schema, schema_id)
        sent = good.select(F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"), "key",
                           F.col("payload").alias("value"), F.lit(topic.name).alias("topic"),
                           F.lit(None).cast("int").alias("partition"))
        write_messages(sent, topic, batch_id)
        write_batch(checked.where(F.col("reason").isNotNull()).select(*batch.columns, "reason"), quarantine, batch_id)
        checked.unpersist()

    return start(dedupe_stream(of_topic(stream, source)), handle, checkpoint, trigger)
