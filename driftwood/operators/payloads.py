"""Building message payloads from records: text, JSON and attribute maps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwood.operators.sequence import number_values

ATTRIBUTE_MAP_TYPE = "map<string,struct<element:string,content:string>>"


def format_text(template: str, n: Column) -> Column:
    """UTF-8 bytes of ``template`` with ``{n}`` replaced by the decimal number."""
    head, _, tail = template.partition("{n}")
    return F.encode(F.concat(F.lit(head), n.cast("string"), F.lit(tail)), "UTF-8")


def format_text_messages(df: DataFrame, key: str, template: str) -> DataFrame:
    """One payload per distinct ``key``: ``template`` filled with the key's sequence number, from 0 in ascending order."""
    numbered = number_values(df, key, "n")
    return numbered.select(key, "n", format_text(template, F.col("n")).alias("value"))


def encode_json(df: DataFrame, fields: Sequence[str], out: str = "value") -> DataFrame:
    """One JSON object text per row with ``fields`` in the given order.

    NULL fields are written as JSON null rather than dropped; strings are
    kept exactly as stored.
    """
    return df.withColumn(out, F.to_json(F.struct(*[F.col(f) for f in fields]),
                                        {"ignoreNullFields": "false"}))


def nest_attributes(attrs: DataFrame, key: str = "click_id", map_key: str = "page",
                    order: str = "attr_seq", values: Sequence[str] = ("element", "content"),
                    out: str = "attributes") -> DataFrame:
    """One map per ``key`` from each ``map_key`` to the values of its last row by ``order``.

    The last row of each ``(key, map_key)`` is found first, so only what goes
    into a map is ever gathered. Repeated identical rows change nothing; NULL
    values stay NULL inside the struct. Rows without a ``map_key`` add nothing, so
    a ``key`` that has no others gets an empty map.
    """
    last = (attrs.groupBy(key, map_key)
            .agg(F.max(F.struct(F.col(order).alias("o"), F.struct(*values).alias("v"))).alias("_last")))
    named = F.when(F.col(map_key).isNotNull(), F.struct(F.col(map_key), F.col("_last.v")))
    entries = F.array_sort(F.collect_list(named))
    return last.groupBy(key).agg(F.map_from_entries(entries).alias(out))


def page_popularity(attrs: DataFrame) -> DataFrame:
    """How many clicks carry each (page, element) in their attribute map."""
    latest = (attrs.groupBy("click_id", "page")
              .agg(F.max_by("element", "attr_seq").alias("element")))
    return latest.groupBy("page", "element").agg(F.count("*").alias("n_clicks"))
