"""Avro binary encoding for registry-framed messages.

Spark's own ``to_avro`` / ``from_avro`` need the external Avro module, which
is not always deployed. This module covers the schemas the message jobs use -
records of strings, ints and maps - and rejects any other schema up front.

* Encoding is generated as Spark SQL expressions from the schema, so it runs
  in the JVM next to the scan: every value becomes upper-case hex text, the
  pieces are concatenated and ``unhex`` turns the result into bytes.
* Decoding takes a whole Arrow batch at a time: each field is read from all
  messages at once with array operations. The data are read with their writer
  schema and presented under a reader schema (fields missing from the writer
  take the reader's default).

Wire format (Avro 1.x specification): ints are zig-zag varints; strings are a
byte length followed by UTF-8 bytes; a map is a sequence of blocks, each an
entry count (negative when followed by the block's byte size) and the entries,
ended by a zero count; a record is its fields in order. Registry framing puts one zero byte and the schema id as
four big-endian bytes in front of the datum.
"""

from __future__ import annotations

import json
import sys
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

# The decoder runs in Python workers. Pickling this module by value ships the
# reader with the UDF, so executors need no copy of the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Avro type names this module can encode and decode.
SUPPORTED_TYPES = ("record", "string", "int", "map")

# Magic byte that starts every registry-framed message.
FRAME_MAGIC = 0
FRAME_HEADER_BYTES = 5


class UnsupportedSchema(ValueError):
    pass


def parse_schema(schema: str | dict) -> dict | str:
    """Parse an Avro schema and check that every type in it is supported."""
    parsed = json.loads(schema) if isinstance(schema, str) else schema
    _check(parsed)
    return parsed


def _type_name(schema: Any) -> str:
    if isinstance(schema, list):
        return "union"
    return schema if isinstance(schema, str) else schema.get("type")


def _check(schema: Any) -> None:
    name = _type_name(schema)
    if isinstance(schema, list) or name not in SUPPORTED_TYPES:
        raise UnsupportedSchema(f"unsupported Avro type: {json.dumps(schema)[:200]}")
    if name == "record":
        for f in schema["fields"]:
            _check(f["type"])
    elif name == "map":
        _check(schema["values"])


def spark_type(schema: Any) -> T.DataType:
    """The Spark type holding values of an Avro schema."""
    name = _type_name(schema)
    if name == "string":
        return T.StringType()
    if name == "int":
        return T.IntegerType()
    if name == "map":
        return T.MapType(T.StringType(), spark_type(schema["values"]))
    return T.StructType([T.StructField(f["name"], spark_type(f["type"])) for f in schema["fields"]])


# ---------------------------------------------------------------- encoding

def _varint_hex_sql(x: str) -> str:
    """SQL for the zig-zag varint of a long expression, as hex text."""
    z = f"(shiftleft(cast({x} as bigint), 1) ^ shiftright(cast({x} as bigint), 63))"
    groups = f"size(filter(sequence(0, 9), i -> i = 0 OR shiftrightunsigned({z}, 7 * i) != 0))"
    return (f"array_join(transform(sequence(0, {groups} - 1), i -> lpad(hex("
            f"(shiftrightunsigned({z}, 7 * i) & 127) | IF(i < {groups} - 1, 128, 0)), 2, '0')), '')")


def _string_hex_sql(x: str) -> str:
    return f"concat({_varint_hex_sql(f'octet_length({x})')}, hex({x}))"


def _block_hex_sql(items: str, item_hex: str) -> str:
    """One block holding every item of an array expression, then the end marker."""
    return (f"IF(size({items}) = 0, '00', concat({_varint_hex_sql(f'size({items})')}, "
            f"array_join(transform({items}, e -> {item_hex}), ''), '00'))")


def datum_hex_sql(x: str, schema: Any, depth: int = 0) -> str:
    """SQL that encodes the value of expression ``x`` under ``schema`` as hex text.

    Map entries are written in ascending byte order of their keys, all in one
    block.
    """
    name = _type_name(schema)
    if name == "string":
        return _string_hex_sql(x)
    if name == "int":
        return _varint_hex_sql(x)
    e = f"e{depth}"
    if name == "map":
        entry = (f"concat({_string_hex_sql(f'{e}.key')}, "
                 f"{datum_hex_sql(f'{e}.value', schema['values'], depth + 1)})")
        items = f"array_sort(map_entries({x}))"
        return _block_hex_sql(items, entry).replace("e ->", f"{e} ->")
    parts = [datum_hex_sql(f"{x}.`{f['name']}`", f["type"], depth) for f in schema["fields"]]
    return "concat(" + ", ".join(parts) + ")" if parts else "''"


def missing_required_sql(x: str, schema: Any, depth: int = 0) -> str:
    """SQL that is TRUE when a value Avro requires (every value here) is NULL."""
    name = _type_name(schema)
    if name == "record":
        checks = [missing_required_sql(f"{x}.`{f['name']}`", f["type"], depth) for f in schema["fields"]]
        return f"({x} IS NULL OR " + " OR ".join(checks) + ")" if checks else f"({x} IS NULL)"
    e = f"v{depth}"
    if name == "map":
        inner = missing_required_sql(e, schema["values"], depth + 1)
        return f"({x} IS NULL OR exists(map_values({x}), {e} -> {inner}))"
    return f"({x} IS NULL)"


def framed_payload(record_column: str, schema: Any, schema_id: int) -> Column:
    """Registry-framed Avro bytes of the struct column named ``record_column``.

    The bytes are the magic byte, the schema id as four big-endian bytes and
    the datum.
    """
    header = f"{FRAME_MAGIC:02X}{schema_id:08X}"
    datum = datum_hex_sql(f"`{record_column}`", schema)
    return F.expr(f"unhex(concat('{header}', {datum}))")


def missing_required(record_column: str, schema: Any) -> Column:
    """TRUE when the struct column named ``record_column`` has a NULL Avro needs."""
    return F.expr(missing_required_sql(f"`{record_column}`", schema))


def frame_schema_id(value: Column) -> Column:
    """Schema id of a registry frame: bytes 2-5 as a big-endian INT.

    NULL for a NULL value, fewer than five bytes or a first byte other than 0.
    """
    good = (F.octet_length(value) >= FRAME_HEADER_BYTES) & (F.substring(value, 1, 1) == F.unhex(F.lit("00")))
    unsigned = F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast("bigint")
    signed = F.when(unsigned >= 1 << 31, unsigned - (1 << 32)).otherwise(unsigned)
    return F.when(good, signed.cast("int"))


def frame_datum(value: Column) -> Column:
    """The bytes after the five-byte frame header."""
    return F.substring(value, FRAME_HEADER_BYTES + 1, (1 << 31) - 1)


# ---------------------------------------------------------------- decoding

class _Messages:
    """The data of many messages in one buffer, and how far each of them has been read.

    A message that turns out to be wrong is marked and counts as read to its end, so
    that whatever is read from it later is empty.
    """

    def __init__(self, buffer: np.ndarray, at: np.ndarray, end: np.ndarray):
        self.buffer, self.at, self.end = buffer, at, end
        self.bad = np.zeros(len(at), bool)

    def reject(self, rows: np.ndarray) -> None:
        self.bad[rows] = True
        self.at[rows] = self.end[rows]

    def numbers(self, rows: np.ndarray) -> np.ndarray:
        """The next zig-zag varint of each of ``rows``."""
        value, left = np.zeros(len(rows), np.uint64), np.arange(len(rows))
        for shift in range(0, 70, 7):
            over = self.at[rows[left]] >= self.end[rows[left]]
            self.reject(rows[left[over]])
            left = left[~over]
            byte = self.buffer[self.at[rows[left]]]
            self.at[rows[left]] += 1
            if shift == 63:  # 64 bits are full after the lowest bit of the tenth byte
                self.reject(rows[left[byte > 1]])
            value[left] |= (byte & 0x7F).astype(np.uint64) << np.uint64(shift)
            left = left[byte > 127]
            if not len(left):
                break
        return (value >> np.uint64(1)).astype(np.int64) ^ -(value & np.uint64(1)).astype(np.int64)

    def strings(self, rows: np.ndarray) -> pa.Array:
        size = self.numbers(rows)
        wrong = (size < 0) | (size > self.end[rows] - self.at[rows])
        self.reject(rows[wrong])
        size[wrong | self.bad[rows]] = 0
        offsets = np.concatenate([[0], size.cumsum()])
        taken = self.buffer[np.repeat(self.at[rows] - offsets[:-1], size) + np.arange(offsets[-1])]
        self.at[rows] += size
        for i in self._not_utf8(taken, offsets):
            self.reject(rows[i:i + 1])
            taken[offsets[i]:offsets[i + 1]] = 0
        return pa.Array.from_buffers(pa.large_string(), len(rows), [
            None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(taken)]).cast(pa.string())

    @staticmethod
    def _not_utf8(data: np.ndarray, offsets: np.ndarray) -> list[int]:
        """Numbers of the strings that are not UTF-8. They are looked at singly only if there are any."""
        first = data[offsets[:-1][offsets[:-1] < offsets[1:]]]
        try:
            data.tobytes().decode()
            if not ((first & 0xC0) == 0x80).any():  # no character is cut between two strings
                return []
        except UnicodeDecodeError:
            pass
        found = []
        for i in range(len(offsets) - 1):
            try:
                data[offsets[i]:offsets[i + 1]].tobytes().decode()
            except UnicodeDecodeError:
                found.append(i)
        return found

    def maps(self, rows: np.ndarray, writer: Any, reader: Any) -> pa.Array:
        """Entry after entry, each from all maps that have one more."""
        empty = np.zeros(0, np.int64)
        owners, keys = [empty], [self.strings(empty)]
        values, left, open_ = [self.read(empty, writer, reader)], np.zeros(len(rows), np.int64), np.arange(len(rows))
        while len(open_):
            fresh = open_[left[open_] == 0]
            count = self.numbers(rows[fresh])
            self.numbers(rows[fresh[count < 0]])  # the block's size in bytes, not needed to read it
            left[fresh] = np.abs(count)
            self.reject(rows[fresh[left[fresh] < 0]])  # the least number has no opposite
            open_ = open_[(left[open_] > 0) & ~self.bad[rows[open_]]]
            owners.append(open_)
            keys.append(self.strings(rows[open_]))
            values.append(self.read(rows[open_], writer, reader))
            left[open_] -= 1
        owner, keys, values = np.concatenate(owners), pa.concat_arrays(keys), pa.concat_arrays(values)
        # Of a key that repeats, the last value counts.
        code = keys.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
        _, last = np.unique((owner * (len(keys) + 1) + code)[::-1], return_index=True)
        kept = np.sort(len(keys) - 1 - last)
        kept = kept[owner[kept].argsort(kind="stable")]
        offsets = np.concatenate([[0], np.bincount(owner[kept], minlength=len(rows)).cumsum()])
        return pa.MapArray.from_arrays(pa.array(offsets, pa.int32()), keys.take(pa.array(kept)), values.take(pa.array(kept)))

    def read(self, rows: np.ndarray, writer: Any, reader: Any) -> pa.Array:
        """The next value of each of ``rows``, written with one schema and presented under the other."""
        name = _type_name(writer)
        if name != _type_name(reader):
            self.reject(rows)
            return pa.nulls(len(rows), to_arrow_type(spark_type(reader)))
        if name == "string":
            return self.strings(rows)
        if name == "int":
            value = self.numbers(rows)
            self.reject(rows[value != value.astype(np.int32)])
            return pa.array(value.astype(np.int32))
        if name == "map":
            return self.maps(rows, writer["values"], reader["values"])
        wanted = {f["name"]: f["type"] for f in reader["fields"]}
        found = {f["name"]: self.read(rows, f["type"], wanted.get(f["name"], f["type"])) for f in writer["fields"]}
        for f in reader["fields"]:
            if f["name"] not in found:
                if "default" not in f:
                    self.reject(rows)
                default = pa.array([_default(f["type"], f.get("default"))], to_arrow_type(spark_type(f["type"])))
                found[f["name"]] = default.take(pa.array(np.zeros(len(rows), np.int64)))
        return pa.StructArray.from_arrays([found[n] for n in wanted], list(wanted)) if wanted else pa.array([{}] * len(rows))


def _default(schema: Any, value: Any) -> Any:
    if _type_name(schema) == "record" and value is not None:
        return {f["name"]: _default(f["type"], value.get(f["name"], f.get("default"))) for f in schema["fields"]}
    return value


def decode_data(data: pa.Array, writer: Any, reader: Any) -> tuple[pa.Array, np.ndarray]:
    """Records from an array of data that were written with ``writer``, presented under ``reader``.

    The second result says which are wrong: the bytes end early, hold an invalid value
    or continue after the datum. Their records mean nothing.
    """
    data = data.cast(pa.large_binary())
    _, offsets, buffer = data.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(data) + 1, data.offset * 8) if len(data) else np.zeros(1, np.int64)
    messages = _Messages(np.frombuffer(buffer or b"", np.uint8), offsets[:-1].copy(), offsets[1:])
    records = messages.read(np.arange(len(data)), writer, reader)
    return records, messages.bad | (messages.at != messages.end)


def decoder(writers: dict[int, Any], reader: Any):
    """A UDF over Arrow batches, ``(schema_id INT, datum BINARY) -> STRUCT<record..., error>``.

    ``writers`` maps schema ids to parsed writer schemas. The struct holds the
    reader schema's fields plus ``error``: NULL on success, ``bad_datum`` when
    the bytes do not decode, ``unknown_schema`` for an id not in ``writers``.
    Without an id or a datum the fields and ``error`` are NULL.
    """
    for w in writers.values():
        _check(w)
    _check(reader)
    out_type = T.StructType([*spark_type(reader).fields, T.StructField("error", T.StringType())])
    names = [f["name"] for f in reader["fields"]]

    @F.arrow_udf(out_type)
    def decode(schema_id: pa.Array, datum: pa.Array) -> pa.Array:
        ids = schema_id.fill_null(-1).to_numpy(zero_copy_only=False)
        given = schema_id.is_valid().to_numpy(zero_copy_only=False) & datum.is_valid().to_numpy(zero_copy_only=False)
        nothing = pa.nulls(1, to_arrow_type(out_type))
        parts, places = [nothing], []
        for number in np.unique(ids[given]):
            rows = np.flatnonzero(given & (ids == number))
            places.append(rows)
            writer = writers.get(int(number))
            if writer is None:
                fields, error = [pa.nulls(len(rows), f.type) for f in list(nothing.type)[:-1]], np.full(len(rows), "unknown_schema")
            else:
                records, wrong = decode_data(datum.take(pa.array(rows)), writer, reader)
                right = pa.array(~wrong)
                fields = [pc.if_else(right, records.field(n), pa.scalar(None, records.field(n).type)) for n in names]
                error = np.where(wrong, "bad_datum", None)
            parts.append(pa.StructArray.from_arrays([*fields, pa.array(error, pa.string())], fields=list(nothing.type)))
        order = np.zeros(len(ids), np.int64)
        order[np.concatenate([np.zeros(0, np.int64), *places])] = np.arange(1, 1 + sum(map(len, places)))
        return pa.concat_arrays(parts).take(pa.array(order))

    return decode
