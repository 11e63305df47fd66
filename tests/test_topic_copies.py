"""Copies of topics: pseudonyms for users, and new partitions by key."""

import hashlib
import json

from pyspark.sql import functions as F
from driftwood.operators.pseudonyms import mask_users
from driftwood.plans import topic_copies
from tests.oracle import assert_same

SCHEMA = {"type": "record", "name": "c", "fields": [{"name": "email", "type": "string"}, {"name": "n", "type": "int"}]}
TURNED = {"type": "record", "name": "c", "fields": SCHEMA["fields"][::-1]}


def name_of(user):
    return hashlib.sha256(b"s" + user.encode()).hexdigest()


def test_users_are_masked_wherever_they_appear(spark):
    # These users are made up for the test.
    long = "x" * 70 + "@example.com"
    frames = {i: bytes([0, 0, 0, 0, i]) for i in (1, 2, 9)}
    ann = b"\x1eAnn@example.com"
    long_length = len(long) * 2
    values = [("j", b'{"Email": " Ann@Example.com", "email": null, "USER": 5, "x": {"email": "a"}, "n": 1.50}'), ("j", b'{"email": "a"} x'),
              ("j", None), ("a", frames[1] + ann + b"\x04"), ("a", frames[9] + ann + b"\x04"), ("a", frames[2] + b"\x04" + ann),
              ("a", frames[1] + bytes([long_length & 127 | 128, long_length >> 7]) + long.encode() + b"\x04"), ("t", b"Ann@example.com"), ("t", None)]
    rows = [(b"ANN@example.com " if i % 2 else None, v, t, 0, i) for i, (t, v) in enumerate(values)] + [(b"\xff", b"text", "t", 0, 99)]
    messages = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long")
    registry = spark.createDataFrame([(1, "a", 1, json.dumps(SCHEMA)), (2, "a", 2, json.dumps(TURNED))],
                                     "schema_id int, subject string, version int, schema_json string")
    found = {r.offset: r for r in mask_users(messages, "s", {"j": ["email", "user"]}, "a", "email", registry, 1).collect()}
    assert {i: r.reason for i, r in found.items() if r.reason} == {
        1: "malformed", 2: "malformed", 4: "unknown_schema", 5: "user_not_first", 99: "key_not_utf8"}
    user = name_of("ann@example.com")
    assert json.loads(found[0].value) == {"Email": user, "email": None, "USER": None, "x": {"email": "a"}, "n": 1.5}
    assert found[0].key is None and found[3].key == user.encode()
    assert found[3].value == frames[1] + b"\x80\x01" + user.encode() + b"\x04"
    assert found[6].value == frames[1] + b"\x80\x01" + name_of(long).encode() + b"\x04"
    assert found[7].value == b"Ann@example.com" and found[8].value is None


def test_a_topic_in_new_partitions(spark, sf001):
    assert_same(topic_copies.repartition_topic(spark, sf001), sf001, topic_copies.REPARTITION_TOPIC_SQL)
    found = topic_copies.repartition_topic(spark, sf001)
    assert found.groupBy("key").agg(F.countDistinct("partition").alias("n")).where("n > 1").isEmpty()
