"""Transformations over a consumer poll log.

A poll log has one row per poll result of a consumer group::

    poll_id BIGINT, group_id STRING, polled_at TIMESTAMP,
    topic STRING, partition INT, offset BIGINT, value BINARY, error STRING

A poll returns an error (``error`` set), nothing (an empty poll: every
message column NULL) or a message. ``poll_id`` orders the polls of a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftwood.functions.timeutil import seconds_between, whole_seconds_between
from driftwood.operators.messages import MESSAGE_KEY, PARTITION_KEY, distinct_messages
from driftwood.operators.sequence import exact_percentiles, number_rows


OFFSETS_PER_RANGE = 1 << 18


def _offset_range(offset: str) -> Column:
    return F.floor(F.col(offset) / OFFSETS_PER_RANGE)


def is_received(with_payload: bool = True) -> Column:
    """A poll that delivered a message: no error and a payload (or an offset)."""
    delivered = F.col("value").isNotNull() if with_payload else F.col("offset").isNotNull()
    return F.col("error").isNull() & delivered


def triage_messages(df: DataFrame) -> DataFrame:
    """Class each poll result: ``error`` if its error is set, else ``empty`` for a
    NULL payload, else ``ok`` (a zero-length payload is ``ok``)."""
    status = (F.when(F.col("error").isNotNull(), "error")
              .when(F.col("value").isNull(), "empty").otherwise("ok"))
    return df.withColumn("status", status)


def running_counts(df: DataFrame) -> DataFrame:
    """Received messages per group (0 for a group with only empty or failed polls).

    Works on a batch or a streaming DataFrame; repeated deliveries count.
    """
    return df.groupBy("group_id").agg(F.count_if(is_received()).alias("n_messages"))


def hourly_results(df: DataFrame) -> DataFrame:
    """Messages, empty polls and errors per group and UTC hour of ``polled_at``."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("polled_at") / 3600) * 3600)
    found = triage_messages(df)
    return found.groupBy("group_id", hour.alias("hour")).agg(
        *[F.count_if(F.col("status") == status).alias(name)
          for status, name in (("ok", "n_messages"), ("empty", "n_empty"), ("error", "n_errors"))])


def with_totals(hours: DataFrame) -> DataFrame:
    """Add ``total_messages`` of a group up to each hour. A group has one row an hour, so its window stays small."""
    so_far = Window.partitionBy("group_id").orderBy("hour")
    return hours.withColumn("total_messages", F.sum("n_messages").over(so_far))


def group_starts(df: DataFrame) -> DataFrame:
    """Per group, the ``polled_at`` of its first poll (least ``poll_id``)."""
    return df.groupBy("group_id").agg(F.min_by("polled_at", "poll_id").alias("start_at"))


def consume_progress(df: DataFrame, every: int = 100) -> DataFrame:
    """Elapsed whole seconds at every ``every``-th received message of each group.

    Received messages are numbered from 1 by ``poll_id``; time runs from the
    group's first poll, received or not.
    """
    received = df.where(is_received()).select("group_id", "poll_id", "polled_at")
    numbered = number_rows(received, ["group_id"], "poll_id", out="n_consumed", start=1)
    marks = numbered.where(F.col("n_consumed") % every == 0)
    return (marks.join(group_starts(df), "group_id")
            .select("group_id", "n_consumed", "poll_id",
                    whole_seconds_between(F.col("start_at"), F.col("polled_at")).alias("elapsed_seconds")))


def compare_throughput(df: DataFrame, nth: int = 100) -> DataFrame:
    """Per group (a consumer run): messages received, elapsed seconds, rate and time to the ``nth``.

    Elapsed time runs from the group's first poll to its last received
    message; the rate is NULL when nothing was received or no time passed.
    """
    received = df.where(is_received()).select("group_id", "poll_id", "polled_at")
    totals = (df.groupBy("group_id")
              .agg(F.min_by("polled_at", "poll_id").alias("start_at"),
                   F.count_if(is_received()).alias("n_messages"),
                   F.max_by(F.when(is_received(), F.col("polled_at")),
                            F.when(is_received(), F.col("poll_id"))).alias("last_at")))
    nth_rows = (number_rows(received, ["group_id"], "poll_id", out="_n", start=1)
                .where(F.col("_n") == nth).select("group_id", F.col("polled_at").alias("nth_at")))
    elapsed = seconds_between(F.col("start_at"), F.col("last_at"))
    return (totals.join(nth_rows, "group_id", "left")
            .select("group_id", "n_messages", elapsed.alias("elapsed_seconds"),
                    F.when((F.col("n_messages") > 0) & (elapsed != 0),
                           F.col("n_messages") / elapsed).alias("rate"),
                    seconds_between(F.col("start_at"), F.col("nth_at")).alias("seconds_to_100th")))


def poll_error_summary(df: DataFrame) -> DataFrame:
    """Errors per group and exact error text, with first and last time seen."""
    return (df.where(F.col("error").isNotNull())
            .groupBy("group_id", "error")
            .agg(F.count("*").alias("n_errors"), F.min("polled_at").alias("first_at"),
                 F.max("polled_at").alias("last_at")))


def redelivery_report(df: DataFrame) -> DataFrame:
    """Per group: received rows, distinct messages among them, and the difference."""
    received = df.where(F.col("error").isNull() & F.col("offset").isNotNull())
    return (received.groupBy("group_id")
            .agg(F.count("*").alias("n_received"),
                 F.count_distinct(F.struct("topic", "partition", "offset")).alias("n_distinct"))
            .withColumn("n_redelivered", F.col("n_received") - F.col("n_distinct")))


def consumer_group_lag(polls: DataFrame, messages: DataFrame) -> DataFrame:
    """How far each group's last received offset trails the end of each partition.

    ``lag`` counts the distinct messages of the partition above the group's
    last offset. Messages are counted once per range of ``OFFSETS_PER_RANGE``
    offsets, whatever the number of groups. A group adds up the ranges above its
    offset and looks at single messages only in the range that holds it.
    """
    partition = ["topic", "partition"]
    positions = (polls.where(F.col("offset").isNotNull()).groupBy("group_id", *partition)
                 .agg(F.max("offset").alias("last_offset")).withColumn("range", _offset_range("last_offset")))
    offsets = messages.select(*partition, _offset_range("offset").alias("range"), "offset").dropDuplicates()
    ranges = offsets.groupBy(*partition, "range").agg(F.count("*").alias("n"), F.max("offset").alias("end_offset"))
    ends = ranges.groupBy(*partition).agg(F.max("end_offset").alias("end_offset"))
    above = (positions.join(ranges.withColumnRenamed("range", "later_range"), partition)
             .where(F.col("later_range") > F.col("range")).select("group_id", *partition, "n"))
    beside = (positions.join(offsets, [*partition, "range"]).where(F.col("offset") > F.col("last_offset"))
              .select("group_id", *partition, F.lit(1).cast("bigint").alias("n")))
    lags = above.unionByName(beside).groupBy("group_id", *partition).agg(F.sum("n").alias("lag"))
    return (positions.join(ends, partition, "left").join(lags, ["group_id", *partition], "left")
            .select("group_id", *partition, "last_offset", "end_offset", F.coalesce("lag", F.lit(0)).alias("lag")))


def first_deliveries(polls: DataFrame, messages: DataFrame) -> DataFrame:
    """``(group_id, topic, micros)`` per group and message it received.

    ``micros`` runs from the message's timestamp to the group's first receipt
    of it; it is negative when the clocks disagree.
    """
    received = (polls.where(is_received(with_payload=False)).groupBy("group_id", *MESSAGE_KEY)
                .agg(F.min("polled_at").alias("polled_at")))
    sent = distinct_messages(messages.select(*MESSAGE_KEY, "timestamp"))
    return (received.join(sent, MESSAGE_KEY)
            .select("group_id", "topic", (F.unix_micros("polled_at") - F.unix_micros("timestamp")).alias("micros")))


def delivery_latency(deliveries: DataFrame) -> DataFrame:
    """Count, mean, exact median, 95th percentile and maximum of :func:`first_deliveries`, in seconds."""
    group = ["group_id", "topic"]
    totals = deliveries.groupBy(*group).agg(F.count("*").alias("n_messages"), F.avg("micros").alias("mean"),
                                            F.max("micros").alias("max"))
    ranked = exact_percentiles(deliveries, group, "micros", [50, 95])
    seconds = {"avg_seconds": "mean", "p50_seconds": "p50", "p95_seconds": "p95", "max_seconds": "max"}
    return totals.join(ranked, group).select(*group, "n_messages",
                                             *[(F.col(c) / 1e6).alias(name) for name, c in seconds.items()])


def missed_messages(polls: DataFrame, messages: DataFrame) -> DataFrame:
    """Messages between a group's first and last received offset of a partition that it never received.

    A message is compared only with groups that were reading past it, so what is
    joined is no more than what the groups received and missed together.
    """
    received = polls.where(is_received(with_payload=False)).select("group_id", *MESSAGE_KEY)
    spans = received.groupBy("group_id", *PARTITION_KEY).agg(F.min("offset").alias("least"), F.max("offset").alias("greatest"))
    passed = (distinct_messages(messages.select(*MESSAGE_KEY, "timestamp")).join(spans, PARTITION_KEY)
              .where(F.col("offset").between(F.col("least"), F.col("greatest"))))
    return (passed.join(received, ["group_id", *MESSAGE_KEY], "left_anti")
            .select("group_id", *MESSAGE_KEY, "timestamp"))
