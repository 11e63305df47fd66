"""Transformations over a bucket listing (a manifest of objects).

A listing has one row per object::

    key STRING, size BIGINT, modified_at TIMESTAMP, etag STRING, storage_class STRING
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def under_prefix(df: DataFrame, prefix: str) -> DataFrame:
    """Objects whose key starts with ``prefix`` as plain, case-sensitive text.

    A prefix is text, not a folder: ``logs`` also matches ``logs2/a``.
    """
    return df.where(F.col("key").startswith(prefix))


def match_objects(df: DataFrame, prefix: str, contains: str) -> DataFrame:
    """Objects under ``prefix`` whose full key contains ``contains`` literally.

    The substring is plain text (not a pattern), case-sensitive, and may
    match in a folder name. An empty substring would match everything and is
    rejected.
    """
    if not contains:
        raise ValueError("the substring to match must not be empty")
    return under_prefix(df, prefix).where(F.col("key").contains(contains))


def escapes_root(key: Column) -> Column:
    """TRUE when a key has a path segment that is exactly ``..``."""
    return F.array_contains(F.split(key, "/"), "..")


def plan_deletions(manifest: DataFrame) -> DataFrame:
    """What deleting each manifest entry would do: ``delete``, or ``refuse`` for a
    key that could escape the bucket root."""
    return manifest.withColumn("action", F.when(escapes_root(F.col("key")), "refuse").otherwise("delete"))


def prefix_storage_usage(df: DataFrame) -> DataFrame:
    """Object count, bytes and largest object per top-level prefix and storage class.

    The top-level prefix is the key up to its first '/', case kept.
    """
    return (df.withColumn("top_prefix", F.substring_index("key", "/", 1))
            .groupBy("top_prefix", "storage_class")
            .agg(F.count("*").alias("n_objects"), F.sum("size").cast("bigint").alias("total_bytes"),
                 F.max("size").alias("max_size")))
