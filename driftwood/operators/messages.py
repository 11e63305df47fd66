"""Transformations over message envelopes.

An *envelope* is the column set of Spark's Kafka source (less
``timestampType``)::

    key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP

``(topic, partition, offset)`` identifies a message. A dump of a topic may
hold a message more than once (re-deliveries); :func:`distinct_messages`
keeps one copy.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftwood.functions import json as J
from driftwood.functions.timeutil import seconds_between, whole_seconds_between
from driftwood.operators.sequence import key_gaps, number_rows, running_max_before

MESSAGE_KEY = ["topic", "partition", "offset"]
PARTITION_KEY = ["topic", "partition"]
ENVELOPE_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]


def distinct_messages(df: DataFrame) -> DataFrame:
    """One row per ``(topic, partition, offset)``; repeated deliveries are copies."""
    return df.dropDuplicates(MESSAGE_KEY)


def of_topic(df: DataFrame, topic: str) -> DataFrame:
    return df.where(F.col("topic") == topic)


def trim_space(c: Column) -> Column:
    """Strip leading and trailing white space (not only blanks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


# ------------------------------------------------------------ validation

def validate_required_keys(df: DataFrame, required: Sequence[str] = ("email", "timestamp", "uri"),
                           value_col: str = "value") -> DataFrame:
    """Add ``status`` and ``missing_key`` for JSON payloads.

    ``malformed`` when the payload is NULL, not UTF-8 or not exactly one JSON
    object; ``missing_key`` naming the first required key (in the order
    given, exact case) absent from the object's top-level keys; else ``ok``.
    A key whose value is null still counts as present.
    """
    keys = J.object_keys(J.parse_object(J.utf8_text(F.col(value_col))))
    first_missing = F.coalesce(*[F.when(~F.array_contains("_keys", k), F.lit(k)) for k in required])
    return (df.withColumn("_keys", keys)
            .withColumn("missing_key", F.when(F.col("_keys").isNotNull(), first_missing))
            .withColumn("status", F.when(F.col("_keys").isNull(), "malformed")
                        .when(F.col("missing_key").isNotNull(), "missing_key")
                        .otherwise("ok"))
            .drop("_keys"))


def decode_json_fields(df: DataFrame, fields: Sequence[str], aliases: dict[str, Sequence[str]] | None = None,
                       value_col: str = "value") -> DataFrame:
    """Add one STRING column per field: the key's value when it is a JSON string.

    ``aliases`` maps a field to other keys tried in order when the field's
    own key is absent, null or not a string (a renamed field). Payloads that
    are not exactly one JSON object give NULL for every field.
    """
    aliases = aliases or {}
    doc = J.parse_object(J.utf8_text(F.col(value_col)))
    out = df.withColumn("_doc", doc)
    for name in fields:
        candidates = [name, *aliases.get(name, ())]
        out = out.withColumn(name, F.coalesce(*[J.string_field(F.col("_doc"), k) for k in candidates]))
    return out.drop("_doc")


def key_set(value_col: str = "value") -> Column:
    """Sorted distinct top-level keys of a JSON object payload, joined with ','; NULL for any other payload."""
    keys = J.object_keys(J.parse_object(J.utf8_text(F.col(value_col))))
    return F.array_join(F.array_sort(F.array_distinct(keys)), ",")


def schema_drift_report(df: DataFrame) -> DataFrame:
    """Count and first and last time of each distinct key set of JSON objects."""
    return (distinct_messages(df.select(*MESSAGE_KEY, "timestamp", "value"))
            .withColumn("key_set", key_set())
            .where(F.col("key_set").isNotNull())
            .groupBy("key_set")
            .agg(F.count("*").alias("n_messages"), F.min("timestamp").alias("first_time"),
                 F.max("timestamp").alias("last_time")))


def validate_purchases(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``username``, ``currency``, ``amount`` and ``reason`` for purchase payloads.

    Accepted (``reason`` NULL) when the payload is one JSON object whose
    ``username`` is a non-empty string, whose ``currency`` is a string that
    is three letters A-Z once trimmed and upper-cased, and whose ``amount`` is
    a JSON integer from 100 to 200000. ``currency`` is returned trimmed and
    upper-cased.
    """
    doc = J.parse_object(J.utf8_text(F.col(value_col)))
    out = (df.withColumn("_doc", doc)
           .withColumn("username", J.string_field(F.col("_doc"), "username"))
           .withColumn("currency", F.upper(trim_space(J.string_field(F.col("_doc"), "currency"))))
           .withColumn("amount", J.integral_field(F.col("_doc"), "amount", "bigint")))
    reason = (F.when(F.col("_doc").isNull(), "malformed")
              .when(F.coalesce(F.length("username"), F.lit(0)) == 0, "bad_username")
              .when(~F.coalesce(F.col("currency").rlike("^[A-Z]{3}$"), F.lit(False)), "bad_currency")
              .when(~F.coalesce(F.col("amount").between(100, 200000), F.lit(False)), "bad_amount"))
    return (out.withColumn("reason", reason)
            .withColumn("amount", F.when(F.col("reason").isNull(), F.col("amount").cast("int")))
            .drop("_doc"))


def text_payload_status(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``status`` (empty / invalid_utf8 / ok) and ``text`` for text payloads."""
    text = F.col(value_col).cast("string")
    status = (F.when(F.col(value_col).isNull(), "empty")
              .when(~F.is_valid_utf8(text), "invalid_utf8").otherwise("ok"))
    return df.withColumn("status", status).withColumn("text", F.when(F.col("status") == "ok", text))


# ------------------------------------------------------------ routing and retention

def route_partitions(df: DataFrame, by: str, n: int, out: str = "partition") -> DataFrame:
    """Assign each row one of ``n`` partitions by a stable hash of column ``by``.

    The hash is the first 8 hex digits of the MD5 of the UTF-8 text, taken as
    an unsigned integer, modulo ``n``. It depends only on the value, so the
    same key always lands in the same partition.
    """
    digits = F.conv(F.substring(F.md5(F.col(by).cast("string")), 1, 8), 16, 10).cast("bigint")
    return df.withColumn(out, F.pmod(digits, F.lit(n)).cast("int"))


# ------------------------------------------------------------ partition reports

def partition_stats(df: DataFrame) -> DataFrame:
    """Message count, NULL payloads, payload bytes and offset range per topic partition."""
    slim = df.select(*MESSAGE_KEY, F.octet_length("value").alias("_len"))
    return (distinct_messages(slim)
            .groupBy(*PARTITION_KEY)
            .agg(F.count("*").alias("n_messages"),
                 F.count_if(F.col("_len").isNull()).alias("n_null_values"),
                 F.coalesce(F.sum("_len"), F.lit(0)).cast("bigint").alias("payload_bytes"),
                 F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset")))


def produce_progress(df: DataFrame, every: int = 1000) -> DataFrame:
    """Elapsed whole seconds at positions 0, ``every``, ``2 * every``... per topic partition.

    Positions number the distinct messages of a partition by ascending
    offset from 0; time is measured from the timestamp at position 0.
    """
    slim = df.select(*MESSAGE_KEY, "timestamp")
    numbered = number_rows(slim, PARTITION_KEY, "offset", out="position", start=0, distinct=True)
    marks = numbered.where(F.col("position") % every == 0)
    first = marks.where(F.col("position") == 0).select(*PARTITION_KEY, F.col("timestamp").alias("_t0"))
    return (marks.join(first, PARTITION_KEY)
            .select(*PARTITION_KEY, "position", "offset",
                    whole_seconds_between(F.col("_t0"), F.col("timestamp")).alias("elapsed_seconds")))


def offset_gaps(df: DataFrame) -> DataFrame:
    """Gaps between consecutive retained offsets of each topic partition."""
    return (key_gaps(df.select(*MESSAGE_KEY), PARTITION_KEY, "offset")
            .select(*PARTITION_KEY, F.col("after_key").alias("after_offset"),
                    F.col("before_key").alias("before_offset"),
                    (F.col("before_key") - F.col("after_key") - 1).alias("missing")))


def late_messages(df: DataFrame) -> DataFrame:
    """Messages timestamped earlier than some message at a lower offset of their partition."""
    slim = df.select(*MESSAGE_KEY, "timestamp")
    marked = running_max_before(slim, PARTITION_KEY, "offset", "timestamp", out="_peak", distinct=True)
    return (marked.where(F.col("timestamp") < F.col("_peak"))
            .select(*MESSAGE_KEY, "timestamp",
                    seconds_between(F.col("timestamp"), F.col("_peak")).alias("lateness_seconds")))


def duplicate_messages(df: DataFrame) -> DataFrame:
    """Messages that occur in more than one row, with their number of copies."""
    return (df.groupBy(*MESSAGE_KEY).agg(F.count("*").alias("copies"))
            .where(F.col("copies") > 1))


# ------------------------------------------------------------ visits

def click_sessions(clicks: DataFrame, gap: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """Visits of each ``user``: clicks that follow one another by at most ``gap``.

    Clicks in the same slot of length ``gap`` always belong together, so they are
    first reduced to one row per user and slot. What a user's window then sorts
    is bounded by the time covered, however many clicks the user has.
    """
    micros = gap // dt.timedelta(microseconds=1)
    slot = F.floor(F.unix_micros("timestamp") / micros)
    slots = (clicks.groupBy("user", slot.alias("slot"))
             .agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.count("*").alias("n")))
    in_order = Window.partitionBy("user").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    return (slots.withColumn("starts", F.coalesce(pause > micros, F.lit(True)).cast("int"))
            .withColumn("session", F.sum("starts").over(in_order))
            .groupBy("user", "session")
            .agg(F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("n").alias("n_clicks"))
            .drop("session"))
