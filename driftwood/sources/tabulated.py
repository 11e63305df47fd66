"""Typed tables made from schemaless document collections, with columns found from all documents."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.functions import json as J
from driftwood.session import new_name
from driftwood.sources.work_tables import discard, written

FIELDS = "map<string,variant>"


@dataclass
class TableColumn:
    """A column, the places in a document where its values are, and its name in the table."""

    name: str
    type: str
    stored_as: str
    places: list[list[str]] = field(default_factory=list)


def whole_number(value: Column) -> Column:
    """A JSON number of whole value within 64 bits as BIGINT, such as 5, 5.0 and 5e3; else NULL."""
    number = F.try_variant_get(value, "$", "double")
    text = F.try_variant_get(value, "$", "string")
    of_double = F.when((number == F.rint(number)) & (F.abs(number) < 2.0 ** 63), number.cast("bigint"))
    of_digits = F.when(text.rlike(r"^-?[0-9]+(\.0*)?$"), F.substring_index(text, ".", 1).try_cast("bigint"))
    return F.when(J.json_kind(value) == "number", F.when(F.schema_of_variant(value).isin("DOUBLE", "FLOAT"), of_double).otherwise(of_digits))


def _places(docs: DataFrame) -> DataFrame:
    """``collection, place`` of all values but nulls and objects, and which types can hold them.

    A place lists the field names from the top of a document. One pass is made for
    each level of nesting, over the objects of that level.
    """
    level, found, objects = 0, [], docs.select("collection", F.array().cast("array<string>").alias("place"), F.col("doc").alias("value"))
    written_levels = []
    while level == 0 or not objects.isEmpty():
        fields = (objects.select("collection", "place", F.explode(F.try_variant_get("value", "$", FIELDS)))
                  .select("collection", F.concat("place", F.array("key")).alias("place"), "value")
                  .withColumn("kind", J.json_kind(F.col("value"))))
        found.append(written(fields.where(~F.col("kind").isin("null", "object")).groupBy("collection", "place").agg(
            F.bool_and(F.col("kind") == "boolean").alias("boolean"), F.bool_and(F.col("kind") == "number").alias("number"),
            F.bool_and(whole_number(F.col("value")).isNotNull()).alias("whole")), "places"))
        objects = written(fields.where("kind = 'object'").drop("kind"), "nested-objects")
        written_levels.append(objects)
        level += 1
    discard(*written_levels)
    return reduce(DataFrame.unionByName, found)


def find_columns(docs: DataFrame) -> dict[str, list[TableColumn]]:
    """The columns of each collection in ``docs`` (``collection, doc_id, doc``), by name.

    A column's name joins field names with '.'. Its type is BOOLEAN, BIGINT or
    DOUBLE if that holds all of its values, else STRING. Table columns are told
    apart without regard to case, so one that differs in case only is stored with
    a number behind its name.
    """
    by_name: dict[str, dict[str, list]] = {}
    for row in _places(docs).collect():
        by_name.setdefault(row.collection, {}).setdefault(".".join(row.place), []).append(row)
    columns: dict[str, list[TableColumn]] = {}
    for collection, names in by_name.items():
        taken = {"doc_id"}
        for name, rows in sorted(names.items()):
            kind = next((t for t, flag in (("boolean", "boolean"), ("bigint", "whole"), ("double", "number")) if all(r[flag] for r in rows)), "string")
            stored_as, n = name, 1
            while stored_as.lower() in taken:
                n += 1
                stored_as = f"{name}_{n}"
            taken.add(stored_as.lower())
            columns.setdefault(collection, []).append(TableColumn(name, kind, stored_as, sorted(r.place for r in rows)))
    return columns


def _value(doc: Column, column: TableColumn) -> Column:
    def at(place: list[str]) -> Column:
        value = reduce(lambda inner, name: F.try_variant_get(inner, "$", FIELDS)[name], place, doc)
        kind = J.json_kind(value)
        typed = {"bigint": whole_number(value), "string": F.when(kind == "string", F.try_variant_get(value, "$", "string"))
                 .otherwise(F.to_json(value))}.get(column.type, F.try_variant_get(value, "$", column.type))
        return F.when(~kind.isin("null", "object"), typed)

    return F.coalesce(*[at(place) for place in column.places]).alias(column.stored_as, metadata={"comment": column.name})


def tabulate(spark: SparkSession, tables: dict[str, str]) -> dict[str, str]:
    """Store each collection (name -> table of ``doc_id, doc``) as a typed table in a new database; returns their names.

    Each has ``doc_id`` and the columns of :func:`find_columns`, whose comments
    hold their exact names. Of two values at places that join to one name, such as
    ``a.b`` and ``b`` in ``a``, the one in the object counts.
    """
    docs = reduce(DataFrame.unionByName, [spark.table(t).select(F.lit(c).alias("collection"), "doc_id", "doc") for c, t in tables.items()])
    columns, database = find_columns(docs), new_name("tabulated")
    spark.sql(f"CREATE DATABASE {database}")
    made = {}
    for name, table in tables.items():
        made[name] = f"{database}.{table.rpartition('.')[2]}"
        spark.table(table).select("doc_id", *[_value(F.col("doc"), c) for c in columns.get(name, [])]).write.saveAsTable(made[name])
    return made


def unpivoted(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """All tables of :func:`tabulate` as one row per document and value, with the column's type and the value as text."""
    result = spark.createDataFrame([], "collection string, doc_id string, column_name string, column_type string, value string")
    for name, table in tables.items():
        stored = spark.table(table)
        cells = [F.struct(F.lit(f.metadata["comment"]).alias("column_name"), F.lit(f.dataType.simpleString().upper()).alias("column_type"),
                          F.col(f"`{f.name.replace('`', '``')}`").cast("string").alias("value")) for f in stored.schema if f.name != "doc_id"]
        if cells:
            result = result.unionByName(stored.select(F.lit(name).alias("collection"), "doc_id", F.inline(F.array(*cells))).where("value IS NOT NULL"))
    return result
