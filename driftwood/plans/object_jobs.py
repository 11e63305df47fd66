"""Jobs over a bucket listing (``object_listing`` of a tables folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from driftwood.operators import objects as O
from driftwood.session import new_work_dir
from driftwood.sources.objects import delete_objects
from driftwood.sources.objects import list_objects as list_bucket
from driftwood.sources.tables import read_table

PREFIX = "logs"
CONTAINS = "_tmp"


def _listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "object_listing")


def list_objects(spark: SparkSession, tables_dir: str, prefix: str = PREFIX) -> DataFrame:
    """The manifest of every object whose key starts with the prefix."""
    return O.under_prefix(_listing(spark, tables_dir), prefix).select("key", "size", "modified_at")


def match_objects(spark: SparkSession, tables_dir: str, prefix: str = PREFIX,
                  contains: str = CONTAINS) -> DataFrame:
    return O.match_objects(_listing(spark, tables_dir), prefix, contains).select("key", "size")


def delete_objects_dry_run(spark: SparkSession, tables_dir: str, prefix: str = PREFIX,
                           contains: str = CONTAINS) -> DataFrame:
    """What deleting the matched objects would do; nothing is deleted.

    The manifest is saved first and the plan is written as an audit table.
    """
    work = new_work_dir(spark, "delete_objects")
    O.match_objects(_listing(spark, tables_dir), prefix, contains).select("key", "size") \
        .write.parquet(f"{work}/manifest")
    manifest = spark.read.parquet(f"{work}/manifest")
    O.plan_deletions(manifest).select("key", "action").write.parquet(f"{work}/audit")
    return spark.read.parquet(f"{work}/audit")


def prefix_storage_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.prefix_storage_usage(_listing(spark, tables_dir))


def purge_objects(spark: SparkSession, root: str, prefix: str, contains: str, work: str,
                  listing: DataFrame | None = None, dry_run: bool = True) -> DataFrame:
    """Delete every object under ``prefix`` whose key contains ``contains``; return the audit.

    Lists the bucket (or uses ``listing``), saves the match manifest to
    ``work/manifest``, then deletes from the saved manifest on executors and
    writes the audit to ``work/audit``. Dry run by default. An empty
    substring is rejected before anything is listed or deleted.
    """
    if not contains:
        raise ValueError("the substring to match must not be empty")
    objects = listing if listing is not None else list_bucket(spark, root, prefix)
    O.match_objects(objects, prefix, contains).select("key", "size").write.parquet(f"{work}/manifest")
    return delete_objects(spark, f"{work}/manifest", root, f"{work}/audit", dry_run=dry_run)


# ------------------------------------------------------------ reference SQL (DuckDB)

LIST_OBJECTS_SQL = "SELECT key, size, modified_at FROM object_listing WHERE starts_with(key, 'logs')"

MATCH_OBJECTS_SQL = """
SELECT key, size FROM object_listing WHERE starts_with(key, 'logs') AND contains(key, '_tmp')
"""

DELETE_OBJECTS_SQL = """
SELECT key, CASE WHEN list_contains(string_split(key, '/'), '..') THEN 'refuse' ELSE 'delete' END AS action
FROM object_listing WHERE starts_with(key, 'logs') AND contains(key, '_tmp')
"""

PREFIX_STORAGE_USAGE_SQL = """
SELECT split_part(key, '/', 1) AS top_prefix, storage_class, count(*) AS n_objects,
       CAST(sum(size) AS BIGINT) AS total_bytes, max(size) AS max_size
FROM object_listing GROUP BY ALL
"""
