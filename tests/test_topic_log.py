"""Reading topics from offsets in bounded batches, and remembering deliveries as intervals, on made-up messages."""

import os
import random

import numpy as np
from pyspark.sql import functions as F

from driftwood.sources.streams import read_sink, run_available, stream_parquet, write_batch
from driftwood.sources.topic_log import ENVELOPE_SCHEMA, append_messages, next_offsets, run_to_end, stream_topic
from driftwood.streaming import deliveries
from driftwood.streaming.consumers import consume_envelopes, consume_json_clicks, start

ENDLESS = {"processingTime": "0 seconds"}


def messages(spark, offsets, partition=0, topic="t"):
    rows = [(None if o % 3 else b"k", None if o % 5 == 0 else f"m{o}".encode(), topic, partition, o) for o in offsets]
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint").withColumn(
        "timestamp", F.timestamp_seconds(F.col("offset")))


def received(spark, sink):
    return sorted((r.partition, r.offset) for r in read_sink(spark, sink, "topic string, partition int, offset bigint").collect())


def test_a_stopped_reader_goes_on_where_it_was(spark, scratch):
    log, sizes = f"{scratch}/log", []
    stored = messages(spark, [*range(100, 160), *range(500, 520), *range(100, 120)]).unionByName(messages(spark, range(7, 40), 1))
    append_messages(stored.unionByName(messages(spark, range(50), 0, "other")), log)

    def handle(batch, batch_id):
        sizes.append(batch.count())
        write_batch(batch.select("topic", "partition", "offset"), f"{scratch}/sink", batch_id)

    def run(trigger):
        return start(stream_topic(spark, log, "t", messages_at_once=25), handle, f"{scratch}/progress", trigger)

    run_available(run({"availableNow": True}))  # stops after one batch
    assert 0 < len(received(spark, f"{scratch}/sink")) <= 25
    # New messages, a new partition, and old messages once more.
    append_messages(messages(spark, range(510, 530)).unionByName(messages(spark, range(3), 2)), log)
    run_to_end(run(ENDLESS))
    want = [(0, o) for o in [*range(100, 160), *range(500, 530)]] + [(1, o) for o in range(7, 40)] + [(2, o) for o in range(3)]
    assert received(spark, f"{scratch}/sink") == sorted(want)
    assert max(sizes) <= 25


def test_reading_starts_at_chosen_offsets(spark, scratch):
    append_messages(messages(spark, range(10, 50)).unionByName(messages(spark, range(5, 9), 1)), f"{scratch}/log")
    run_to_end(consume_envelopes(stream_topic(spark, f"{scratch}/log", "t", {0: 45}), f"{scratch}/sink", f"{scratch}/progress",
                                 trigger=ENDLESS, repeats=False))
    assert received(spark, f"{scratch}/sink") == [(0, o) for o in range(45, 50)] + [(1, o) for o in range(5, 9)]
    table = spark.read.format("topic_log").option("path", f"{scratch}/log").option("topic", "t").load()
    assert sorted(table.collect(), key=repr) == sorted(spark.read.schema(ENVELOPE_SCHEMA).parquet(
        f"{scratch}/log/[0-9a-f]*").collect(), key=repr)


def test_batches_are_shared_out_by_what_is_left():
    ranges = {"0": [(0, 1000, "a"), (5000, 6000, "b")], "1": [(0, 10, "a")]}
    assert next_offsets({}, ranges, 101) == {"0": 100, "1": 1}
    assert next_offsets({"0": 1000, "1": 10}, ranges, 50) == {"0": 5050, "1": 10}
    assert next_offsets({}, ranges, 0) == {"0": 6000, "1": 10}
    assert next_offsets({"0": 6000, "1": 10}, ranges, 50) == {"0": 6000, "1": 10}


def test_deliveries_are_remembered_as_intervals():
    rng = random.Random(5)
    first, last, seen = np.array([], np.int64), np.array([], np.int64), set()
    for _ in range(50):
        numbers = np.array(sorted({rng.randrange(300) for _ in range(20)}))
        known = deliveries.contained(first, last, numbers)
        assert known.tolist() == [n in seen for n in numbers]
        if not known.all():
            first, last = deliveries.extended(first, last, numbers[~known])
            seen.update(numbers.tolist())
        assert [n for a, b in zip(first, last) for n in range(a, b + 1)] == sorted(seen)
    assert len(first) == sum(n - 1 not in seen for n in seen)


def test_a_late_copy_is_dropped_and_a_late_message_is_kept(spark, scratch, monkeypatch):
    monkeypatch.setattr(deliveries, "BLOCK", 16)
    landing = os.path.join(scratch, "landing")

    def run():
        source = stream_parquet(spark, landing, spark.read.parquet(landing).schema)
        run_available(consume_envelopes(source, f"{scratch}/sink", f"{scratch}/progress"))

    messages(spark, [o for o in range(90) if o != 33]).write.parquet(landing)
    run()
    messages(spark, [*range(30, 40), *range(88, 95), 94]).write.mode("append").parquet(landing)
    run()
    assert received(spark, f"{scratch}/sink") == [(0, o) for o in range(95)]


def test_a_repeated_json_key_is_accepted_in_a_fresh_session(spark, scratch):
    fresh = spark.newSession()
    fresh.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    value = '{"email": "a@example.com", "email": "b@example.com", "timestamp": "", "uri": "/"}'
    fresh.createDataFrame([(None, value.encode(), "clicks.json", 0, 1, None)], ENVELOPE_SCHEMA).write.parquet(f"{scratch}/in")
    run_available(consume_json_clicks(stream_parquet(fresh, f"{scratch}/in", fresh.read.parquet(f"{scratch}/in").schema),
                                      f"{scratch}/sink", f"{scratch}/progress"))
    assert [r.email for r in read_sink(fresh, f"{scratch}/sink/accepted", "email string").collect()] == ["b@example.com"]
