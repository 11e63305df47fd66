"""Document collections stored as catalog tables of ``(doc_id, doc VARIANT)``.

All collections share one store (see :mod:`driftwood.sources.keyed_state`), and
each is registered as its own catalog table over its parts. Loading is an upsert
by ``doc_id`` that rewrites only the parts of changed documents. Tables of earlier
loads stay as they were, a load that stops halfway changes nothing, and loading
the same export again gives the same documents.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.operators.documents import parse_documents
from driftwood.session import new_name, quoted
from driftwood.sources.keyed_state import PART, merge_keyed, part_folders
from driftwood.sources.lake import read_state, write_state

DOCUMENT_SCHEMA = "doc_id string, doc variant"


def _table_name(database: str, collection: str) -> str:
    return f"{database}.{re.sub(r'[^A-Za-z0-9_]', '_', collection)}"


def load_collections(spark: SparkSession, lines: DataFrame, root: str,
                     collections: Sequence[str]) -> dict[str, str]:
    """Load exported document lines into ``root`` and register one table per collection.

    A document replaces the one stored under its ``doc_id``. Lines that are not
    exactly one JSON object are kept in ``root/quarantine``, each once, with
    their ``doc_id`` and reason. Every collection with documents gets a table in a
    new database, and so does every one named in ``collections``, which may be
    empty. Returns collection -> table name.
    """
    parsed = parse_documents(lines)
    rejected = parsed.where(F.col("reason").isNotNull()).select("collection", "doc_id", "reason")
    earlier = read_state(spark, f"{root}/quarantine")
    write_state(spark, f"{root}/quarantine", (rejected if earlier is None else rejected.unionByName(earlier)).distinct())

    documents = (parsed.where(F.col("reason").isNull())
                 .dropDuplicates(["collection", "doc_id"]).select("doc_id", "doc", "collection"))
    merge_keyed(spark, f"{root}/documents", documents, "doc_id", _replaced, apart="collection")

    database = new_name("collections")
    spark.sql(f"CREATE DATABASE {database}")
    folders: dict[str, list] = {name: [] for name in collections}
    for row in (part_folders(spark, f"{root}/documents") or spark.createDataFrame([], "in_collection string")).collect():
        folders.setdefault(row.in_collection, []).append(row)
    tables = {}
    for name, parts in folders.items():
        tables[name] = _table_name(database, name)
        spark.sql(f"CREATE TABLE {tables[name]} ({DOCUMENT_SCHEMA}, {PART} int) USING parquet PARTITIONED BY ({PART}) "
                  f"LOCATION {quoted(f'{root}/tables/{tables[name]}')} COMMENT {quoted(name)}")
        if parts:
            places = " ".join(f"PARTITION ({PART} = {p[PART]}) LOCATION {quoted(p.folder)}" for p in parts)
            spark.sql(f"ALTER TABLE {tables[name]} ADD {places}")
    return tables


def _replaced(stored: DataFrame | None, documents: DataFrame) -> DataFrame:
    """The stored documents, but for those that come again."""
    if stored is None:
        return documents
    kept = stored.join(documents.select("collection", "doc_id"), ["collection", "doc_id"], "left_anti")
    return documents.unionByName(kept)


def list_collections(spark: SparkSession, database: str) -> dict[str, str]:
    """The collections stored in a database, with their tables."""
    return {t.description: f"{database}.{t.name}" for t in spark.catalog.listTables(database) if t.description}


def export_collections(spark: SparkSession, database: str, folder: str) -> dict[str, str]:
    """Write every collection of a database as JSON lines; returns the folder of each.

    A line holds ``doc_id`` and the document as ``doc``.
    """
    folders = {}
    for name, table in list_collections(spark, database).items():
        folders[name] = f"{folder}/{table.rpartition('.')[2]}"
        spark.table(table).select("doc_id", "doc").write.json(folders[name])
    return folders


def read_export(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """Exported lines as ``(collection, doc_id, body)``, the form that :func:`load_collections` takes."""
    lines = spark.createDataFrame([], "collection string, doc_id string, body string")
    for name, folder in folders.items():
        part = spark.read.schema(DOCUMENT_SCHEMA).json(folder)
        lines = lines.unionByName(part.select(F.lit(name).alias("collection"), "doc_id", F.to_json("doc").alias("body")))
    return lines


def read_collections(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """All loaded collections as ``(collection, doc_id, doc)``."""
    parts = [spark.table(t).select(F.lit(c).alias("collection"), "doc_id", "doc") for c, t in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
