"""Edge cases of payload checks, encodings and decodings, on small rows built here."""

import json
import random

import pyarrow as pa
import pyspark.sql.functions as F

from driftwood.functions import avro as A
from driftwood.functions.json import is_json_object
from driftwood.operators import messages as M
from driftwood.operators.payloads import nest_attributes

CLICK_SCHEMA = {"type": "record", "name": "click_event", "fields": [
    {"name": "email", "type": "string"}, {"name": "timestamp", "type": "string"},
    {"name": "uri", "type": "string"}, {"name": "number", "type": "int"},
    {"name": "attributes", "type": {"type": "map", "values": {"type": "record", "name": "attribute", "fields": [
        {"name": "element", "type": "string"}, {"name": "content", "type": "string"}]}}}]}
CLICK_SCHEMA_2 = {**CLICK_SCHEMA, "fields": [*CLICK_SCHEMA["fields"],
                                             {"name": "referrer", "type": "string", "default": ""}]}


def test_exactly_one_json_object(spark):
    cases = {'{"a":1}': True, ' {"a":1}\n': True, '{}': True, '{"a":1} x': False, '{"a":1}}': False,
             '{"a":1}{"b":2}': False, '{"a":1}] x [{"b":2}': False, '[1]': False, 'null': False,
             "{'a':1}": False, '{"a":"\n"}': False, '{"a":1,"a":2}': True, '{"a":1},{"b":2}': False,
             '{bad': False, '"s"': False, '': False}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.ok for r in df.select("s", is_json_object(F.col("s")).alias("ok")).collect()}
    assert got == cases


def test_required_keys_edge_payloads(spark):
    # made-up click payloads for the test
    cases = [('{"email":null,"timestamp":"t","uri":"u"}', "ok", None),
             ('{"email":"e","timestamp":"t","uri":"u","x":1}', "ok", None),
             ('{"Email":"e","timestamp":"t","uri":"u"}', "missing_key", "email"),
             ('{"email":"e"}', "missing_key", "timestamp"),
             ('{}', "missing_key", "email"),
             ('[1]', "malformed", None), ('{bad', "malformed", None), (None, "malformed", None)]
    df = spark.createDataFrame([(i, None if v is None else v.encode()) for i, (v, _, _) in enumerate(cases)],
                               "i int, value binary")
    got = sorted(M.validate_required_keys(df).select("i", "status", "missing_key").collect())
    assert [(r.status, r.missing_key) for r in got] == [(s, k) for _, s, k in cases]


def test_decode_json_alias_and_types(spark):
    rows = [(0, b'{"user_email":"a@x","timestamp":"t","uri":"u"}'),
            (1, b'{"email":5,"user_email":"b@x","timestamp":1,"uri":"u"}'),
            (2, b'{"email":"  C@X ","timestamp":"t"}'), (3, b'not json'), (4, b'\xc3\x28')]
    df = spark.createDataFrame(rows, "i int, value binary")
    out = {r.i: (r.email, r.timestamp, r.uri) for r in
           M.decode_json_fields(df, ["email", "timestamp", "uri"], {"email": ["user_email"]}).collect()}
    assert out == {0: ("a@x", "t", "u"), 1: ("b@x", None, "u"), 2: ("  C@X ", "t", None),
                   3: (None, None, None), 4: (None, None, None)}


def plain_record(data):
    """One click record, read byte by byte; None where the data are wrong."""
    at = 0

    def number():
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at, value, shift = at + 1, value | (byte & 127) << shift, shift + 7
            if byte < 128:
                if value >= 1 << 64:
                    raise ValueError
                return value >> 1 ^ -(value & 1)

    def string():
        nonlocal at
        size = number()
        if not 0 <= size <= len(data) - at:
            raise ValueError
        at += size
        return data[at - size:at].decode()

    try:
        record = {"email": string(), "timestamp": string(), "uri": string(), "number": number(), "attributes": {}}
        if not -(1 << 31) <= record["number"] < 1 << 31:
            return None
        while count := number():
            if count < 0:
                number()
            for _ in range(abs(count)):
                key = string()
                record["attributes"][key] = {"element": string(), "content": string()}
        return record if at == len(data) else None
    except (IndexError, ValueError):
        return None


def test_avro_batches_decode_like_single_messages():
    # The data are made up, and many are deliberately corrupted.
    rng = random.Random(6)

    def text():
        return (lambda b: bytes([len(b) * 2]) + b)(rng.choice(["", "a", "é", "a longer text", "日本"]).encode())

    def entries():
        return b"".join(text() + text() + text() for _ in range(2))

    data = []
    for _ in range(3000):
        block = rng.choice([b"", b"\x04" + entries(), b"\x03" + bytes([rng.randrange(128)]) + entries(), (b"\x04" + entries()) * 3])
        datum = bytearray(text() + text() + text() + bytes([rng.randrange(128)]) + block + b"\0")
        for _ in range(rng.choice([0, 0, 1, 3])):
            datum[rng.randrange(len(datum))] = rng.randrange(256)
        data.append(bytes(datum[:rng.randrange(len(datum))] if rng.random() < 0.1 else datum))
    records, wrong = A.decode_data(pa.array(data + [b"", b"\xff" * 12]).slice(1), CLICK_SCHEMA, CLICK_SCHEMA)
    want = [plain_record(d) for d in data[1:]] + [None, None]
    got = [None if bad else {**r, "attributes": dict(r["attributes"])} for r, bad in zip(records.to_pylist(), wrong, strict=True)]
    assert got == want
    assert 500 < sum(w is None for w in want) < 2500


def test_nest_attributes_last_value_wins(spark):
    rows = [(1, 0, "p0", "div", "c0"), (1, 4, "p0", "a", "c4"), (1, 4, "p0", "a", "c4"),
            (1, 1, "p1", None, "c1"), (2, 0, "P0", "button", None)]
    df = spark.createDataFrame(rows, "click_id long, attr_seq int, page string, element string, content string")
    maps = {r.click_id: r.attributes for r in nest_attributes(df).collect()}
    assert maps[1]["p0"].content == "c4" and maps[1]["p1"].element is None
    assert set(maps[2]) == {"P0"} and maps[2]["P0"].content is None
