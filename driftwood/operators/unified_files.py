"""Rows of Parquet files whose columns and types differ, under one schema.

Files are rows of ``file_path`` and ``content``. A file gives all of its rows or,
if a value would change its meaning or precision, none and a reason.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Seconds of a text are followed by a zone, as in 05:06:07Z or 05:06:07+02:00.
ZONED = r":\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)$"
# Files, and bytes of their rows, after which a task passes rows on.
FILES_AT_ONCE = 200
BYTES_AT_ONCE = 4 << 20


class Unfit(ValueError):
    """Why a file is set aside."""


def _instants(values: pa.Array, target: pa.DataType) -> pa.Array:
    """Times without a zone are taken as UTC, dates as their midnight."""
    local = pa.timestamp("us")
    if pa.types.is_string(values.type):
        zoned = pc.match_substring_regex(values, ZONED)
        none = pa.scalar(None, pa.string())
        plain = pc.assume_timezone(pc.if_else(zoned, none, values).cast(local), "UTC")
        return pc.coalesce(plain.cast(target), pc.if_else(zoned, values, none).cast(target))
    if pa.types.is_timestamp(values.type) and values.type.tz:
        return values.cast(target)
    if pa.types.is_timestamp(values.type) or pa.types.is_date(values.type):
        return pc.assume_timezone(values.cast(local), "UTC").cast(target)
    raise Unfit("inexact_value")  # a number has no clear unit of time


def fitted(values: pa.Array, target: pa.DataType) -> pa.Array:
    """``values`` as ``target``; raises :class:`Unfit` or an Arrow error if one of them has no exact equal there."""
    source = values.type
    if source == target or pa.types.is_null(source):
        return values.cast(target)
    if pa.types.is_dictionary(source):
        return fitted(values.dictionary_decode(), target)
    if pa.types.is_large_string(source):
        return fitted(values.cast(pa.string()), target)
    if pa.types.is_timestamp(target):
        return _instants(values, target)
    if pa.types.is_integer(target) and pa.types.is_string(source):
        values = pc.utf8_trim_whitespace(values)
        if pc.all(pc.match_substring_regex(values, r"^[+-]?[0-9]+$")).as_py() is False:
            raise Unfit("inexact_value")
        return pc.replace_substring_regex(values, r"^\+", "").cast(target)
    if pa.types.is_decimal(target) and pa.types.is_integer(source):
        values = values.cast(pa.decimal128(38, target.scale))  # wide enough for the type, then for the values
    out = values.cast(target)
    if (pa.types.is_floating(source) or pa.types.is_boolean(target) and pa.types.is_integer(source)) and not out.cast(source).equals(values):
        raise Unfit("inexact_value")
    return out


def unified_table(content: bytes | None, schema: pa.Schema, exact_units: frozenset[str]) -> pa.Table:
    """The rows of one file under ``schema``; columns that it lacks are null.

    Raises :class:`Unfit` with ``unreadable``, ``unknown_column``,
    ``repeated_column``, ``unclear_unit`` (one of ``exact_units`` is stored as
    floating-point numbers) or ``inexact_value``.
    """
    try:
        table = pq.ParquetFile(io.BytesIO(content or b""), coerce_int96_timestamp_unit="us").read()
    except (pa.ArrowException, OSError) as broken:
        raise Unfit("unreadable") from broken
    names = table.column_names
    if not set(names) <= set(schema.names):
        raise Unfit("unknown_column")
    if len(set(names)) < len(names):
        raise Unfit("repeated_column")
    if any(name in exact_units and pa.types.is_floating(table.schema.field(name).type) for name in names):
        raise Unfit("unclear_unit")
    try:
        return pa.table([fitted(table[f.name].combine_chunks(), f.type) if f.name in names else pa.nulls(len(table), f.type)
                         for f in schema], schema)
    except pa.ArrowException as inexact:
        raise Unfit("inexact_value") from inexact


def read_files(batches: Iterator[pa.RecordBatch], schema: pa.Schema, exact_units: frozenset[str]) -> Iterator[pa.RecordBatch]:
    """``file_path``, ``reason`` and the columns of ``schema`` for the files of ``batches``, a few files at a time."""
    for batch in batches:
        tables, size = [], 0
        for at, (file_path, content) in enumerate(zip(batch.column("file_path"), batch.column("content"), strict=True), 1):
            try:
                table, reason = unified_table(content.as_py(), schema, exact_units), None
            except Unfit as unfit:
                table, reason = pa.table([pa.nulls(1, f.type) for f in schema], schema), str(unfit)
            for place, (name, text) in enumerate((("file_path", file_path.as_py()), ("reason", reason))):
                table = table.add_column(place, name, pa.array([text] * len(table), pa.string()))
            tables.append(table)
            size += table.nbytes
            if len(tables) == FILES_AT_ONCE or size >= BYTES_AT_ONCE or at == len(batch):
                yield from pa.concat_tables(tables).combine_chunks().to_batches()
                tables, size = [], 0


def unified_rows(files: DataFrame, columns: str, exact_units: frozenset[str] = frozenset()) -> DataFrame:
    """``file_path, reason`` and ``columns`` (names and Spark types) for every row of ``files``.

    A file that is set aside gives one row with a ``reason`` and nothing else.
    A task holds the contents of one Arrow batch and the rows of a few files at a time.
    """
    wanted = StructType.fromDDL(columns)
    schema = to_arrow_schema(wanted)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from read_files(batches, schema, exact_units)

    result = StructType.fromDDL("file_path string, reason string")
    return files.select("file_path", "content").mapInArrow(read, StructType([*result, *wanted]))
