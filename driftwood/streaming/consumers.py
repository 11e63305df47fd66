"""Structured Streaming consumers of message envelopes.

Each consumer takes a streaming DataFrame of envelopes, a sink folder and a
checkpoint folder, and returns the started query. Progress (source offsets,
de-duplication state, aggregation state) lives in the checkpoint, so a
query restarted on the same checkpoint continues where it stopped: nothing
is lost and nothing is written twice (sinks write each micro-batch
idempotently, see :func:`driftwood.sources.streams.write_batch`).

Messages are de-duplicated on ``(topic, partition, offset)`` with streaming
state that grows with the gaps between offsets (see
:mod:`driftwood.streaming.deliveries`), so a copy is dropped however late it
arrives. Event time is never used for this, so late messages are kept.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from driftwood.functions import json as J
from driftwood.operators import messages as M
from driftwood.operators.avro import decode_records
from driftwood.sources.streams import write_batch
from driftwood.streaming.deliveries import first_deliveries

Handler = Callable[[DataFrame, int], None]
BatchHandler = Callable[[pd.DataFrame], None]

CLICK_ALIASES = {"email": ("user_email",)}


def dedupe_stream(stream: DataFrame) -> DataFrame:
    """Keep the first delivery of each ``(topic, partition, offset)``."""
    return first_deliveries(stream, M.PARTITION_KEY, "offset")


def start(stream: DataFrame, handler: Handler, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start ``foreachBatch(handler)`` on ``stream`` with a checkpoint.

    The default trigger processes everything available and stops.
    """
    # A started query keeps the settings of this moment, so those that JSON checks need are made before.
    J.accept_repeated_keys(stream.sparkSession)
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def split_writer(sink: str, classify: Callable[[DataFrame], DataFrame], accepted_cols: list,
                 rejected_cols: list, is_ok: Callable[[], object]) -> Handler:
    """A batch handler that classifies rows once and writes accepted rows to
    ``sink/accepted`` and the others to ``sink/quarantine``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = classify(batch).persist()
        write_batch(classified.where(is_ok()).select(*accepted_cols), f"{sink}/accepted", batch_id)
        write_batch(classified.where(~is_ok()).select(*rejected_cols), f"{sink}/quarantine", batch_id)
        classified.unpersist()
    return handle


# ------------------------------------------------------------ JSON clicks

def classify_json_clicks(batch: DataFrame) -> DataFrame:
    """Add ``status``, ``missing_key``, ``message_time``, ``email``, ``event_time``, ``uri``.

    Accepted (``ok``) when the payload is one JSON object with the keys
    ``timestamp`` and ``uri`` and either ``email`` or ``user_email`` (present
    even if null). Fields are the keys' string values; ``email`` falls back
    to ``user_email``.
    """
    keys = J.object_keys(J.parse_object(J.utf8_text(F.col("value"))))

    def has(k: str):
        return F.array_contains(F.col("_keys"), k)

    missing = F.coalesce(F.when(~(has("email") | has("user_email")), F.lit("email")),
                         F.when(~has("timestamp"), F.lit("timestamp")),
                         F.when(~has("uri"), F.lit("uri")))
    out = (batch.withColumn("message_time", F.col("timestamp"))
           .withColumn("_keys", keys)
           .withColumn("missing_key", F.when(F.col("_keys").isNotNull(), missing))
           .withColumn("status", F.when(F.col("_keys").isNull(), "malformed")
                       .when(F.col("missing_key").isNotNull(), "missing_key").otherwise("ok"))
           .drop("_keys", "timestamp"))
    decoded = M.decode_json_fields(out, ("email", "timestamp", "uri"), CLICK_ALIASES)
    return decoded.withColumnRenamed("timestamp", "event_time")


JSON_CLICK_COLUMNS = [*M.MESSAGE_KEY, "message_time", "email", "event_time", "uri"]
QUARANTINE_COLUMNS = ["key", "value", *M.MESSAGE_KEY, "message_time", "status"]


def consume_json_clicks(stream: DataFrame, sink: str, checkpoint: str, topic: str = "clicks.json",
                        trigger: dict | None = None) -> StreamingQuery:
    """Accepted JSON clicks to ``sink/accepted``; the rest, with status and missing
    key, to ``sink/quarantine``."""
    msgs = dedupe_stream(M.of_topic(stream, topic))
    handler = split_writer(sink, classify_json_clicks, JSON_CLICK_COLUMNS,
                           [*QUARANTINE_COLUMNS, "missing_key"], lambda: F.col("status") == "ok")
    return start(msgs, handler, checkpoint, trigger)


# ------------------------------------------------------------ Avro clicks

AVRO_CLICK_COLUMNS = [*M.MESSAGE_KEY, "schema_id", "email", "timestamp", "uri", "number",
                      "attributes", "referrer"]


def consume_avro_clicks(stream: DataFrame, registry: Callable[[], DataFrame], sink: str, checkpoint: str,
                        reader_id: int = 2, topic: str = "clicks.avro", trigger: dict | None = None) -> StreamingQuery:
    """Decoded Avro clicks to ``sink/accepted``; bad frames, unknown schema ids and
    undecodable data to ``sink/quarantine`` with the reason in ``error``.

    ``registry`` reads the schema registry. It is called for every batch, so
    schemas registered while the stream runs are picked up.
    """
    msgs = dedupe_stream(M.of_topic(stream, topic))

    def classify(batch: DataFrame) -> DataFrame:
        return (decode_records(batch.withColumn("message_time", F.col("timestamp")), registry(), reader_id))

    handler = split_writer(sink, classify, AVRO_CLICK_COLUMNS,
                           ["key", "value", *M.MESSAGE_KEY, "message_time", "schema_id", "error"],
                           lambda: F.col("error").isNull())
    return start(msgs, handler, checkpoint, trigger)


# ------------------------------------------------------------ purchases and text

PURCHASE_COLUMNS = [*M.MESSAGE_KEY, "message_time", "username", "currency", "amount"]


def classify_purchases(batch: DataFrame) -> DataFrame:
    return M.validate_purchases(batch.withColumn("message_time", F.col("timestamp")))


def consume_purchases(stream: DataFrame, sink: str, checkpoint: str, topic: str = "purchases",
                      trigger: dict | None = None) -> StreamingQuery:
    """Valid purchases to ``sink/accepted``; the rest, with a reason, to ``sink/quarantine``."""
    msgs = dedupe_stream(M.of_topic(stream, topic))
    handler = split_writer(sink, classify_purchases, PURCHASE_COLUMNS,
                           ["key", "value", *M.MESSAGE_KEY, "message_time", "reason"],
                           lambda: F.col("reason").isNull())
    return start(msgs, handler, checkpoint, trigger)


TEXT_COLUMNS = [*M.MESSAGE_KEY, "message_time", "status", "text"]


def consume_text_messages(stream: DataFrame, sink: str, checkpoint: str, topic: str = "iterations",
                          trigger: dict | None = None) -> StreamingQuery:
    """Text payloads decoded as UTF-8, each with ``status`` ok, empty or invalid_utf8."""
    msgs = dedupe_stream(M.of_topic(stream, topic))

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = M.text_payload_status(batch.withColumn("message_time", F.col("timestamp")))
        write_batch(rows.select(*TEXT_COLUMNS), sink, batch_id)

    return start(msgs, handle, checkpoint, trigger)


# ------------------------------------------------------------ raw envelopes

def consume_envelopes(stream: DataFrame, sink: str, checkpoint: str, topic: str | None = None,
                      columns: list[str] | None = None, trigger: dict | None = None,
                      repeats: bool = True) -> StreamingQuery:
    """Each new message once, with ``columns`` (all envelope columns by default).

    ``repeats`` says whether the stream may deliver a message again. A topic log does not,
    and then nothing has to be remembered.

    The building block of replaying, resuming and de-duplicating consumers:
    which messages a run sees is decided by its checkpoint - a fresh
    checkpoint starts from the earliest retained message, an existing one
    continues after the last processed message.
    """
    msgs = M.of_topic(stream, topic) if topic else stream
    msgs = (dedupe_stream(msgs) if repeats else msgs).select(*(columns or M.ENVELOPE_COLUMNS))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, sink, batch_id)

    return start(msgs, handle, checkpoint, trigger)


# ------------------------------------------------------------ batches of ten

# batch ids are ``epoch << EPOCH_SHIFT | chunk``: room for 2**40 chunks per
# micro-batch and 2**23 micro-batches.
EPOCH_SHIFT = 40


def label_chunks(batch: DataFrame, epoch_id: int, size: int = 10) -> DataFrame:
    """Add ``batch_id``: groups of at most ``size`` messages of one micro-batch.

    A chunk is ``size`` consecutive offset values of one topic partition
    (``offset div size``); offsets are unique within a partition, so a chunk
    never holds more than ``size`` messages. Chunks of a partition are
    numbered from its least offset, and each partition gets a base from a
    prefix sum over one summary row per topic partition. No ordering of the
    whole batch is needed, and the labels do not depend on how rows are
    spread over tasks, so a retried batch gets the same labels.
    """
    chunk = F.floor(F.col("offset") / size)
    spans = (batch.groupBy("topic", "partition")
             .agg(F.min(chunk).alias("_lo"), F.max(chunk).alias("_hi")))
    order = Window.orderBy("topic", "partition").rowsBetween(Window.unboundedPreceding, -1)
    bases = spans.select("topic", "partition", "_lo",
                         F.coalesce(F.sum(F.col("_hi") - F.col("_lo") + 1).over(order), F.lit(0)).alias("_base"))
    return (batch.join(bases, ["topic", "partition"])
            .withColumn("batch_id", (F.lit(epoch_id).cast("bigint") * F.lit(1 << EPOCH_SHIFT))
                        + F.col("_base") + chunk - F.col("_lo"))
            .drop("_lo", "_base"))


def consume_in_batches(stream: DataFrame, sink: str, checkpoint: str, size: int = 10,
                       handler: BatchHandler | None = None, topic: str | None = None,
                       trigger: dict | None = None, repeats: bool = True) -> StreamingQuery:
    """Call ``handler`` with batches of at most ``size`` messages, each message once.

    ``repeats`` is as in :func:`consume_envelopes`.

    ``handler(messages)`` runs on the executors and gets the messages of one
    ``batch_id``. When it has returned, ``(topic, partition, offset, batch_id)``
    of its messages is recorded in ``sink``. A micro-batch that is tried again
    forms the same batches under the same ids and replaces what it recorded, so
    a handler whose effects are keyed by ``batch_id`` takes effect once.
    """
    msgs = M.of_topic(stream, topic) if topic else stream
    msgs = dedupe_stream(msgs) if repeats else msgs

    def handled(messages: pd.DataFrame) -> pd.DataFrame:
        handler(messages)
        return messages[[*M.MESSAGE_KEY, "batch_id"]]

    def handle(batch: DataFrame, epoch_id: int) -> None:
        batches = label_chunks(batch, epoch_id, size)
        done = batches.select(*M.MESSAGE_KEY, "batch_id")
        write_batch(batches.groupBy("batch_id").applyInPandas(handled, done.schema) if handler else done, sink, epoch_id)

    return start(msgs, handle, checkpoint, trigger)
