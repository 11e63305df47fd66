"""Exact de-duplication against a persistent digest index.

The index is a catalog table of text digests, bucketed and sorted by digest.
New data is reduced to one row per digest, compared with the index by a
sort-merge anti-join that leaves the index in place, and what is new is
appended. Only digests and ids are shuffled, never texts.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.sources.work_tables import written
from driftwood.session import new_name
from driftwood.sources.tables import read_table

# Buckets of a new index. Each bucket is one sort-merge task, so a petabyte
# corpus of 10^11 digests wants thousands; an index keeps the number it began with.
INDEX_BUCKETS = 64


def ascii_lower(text: Column) -> Column:
    """``text`` with only A-Z lower-cased; null counts as empty.

    ``lower`` changes accented letters too, so it serves texts of single-byte
    characters only, where it is much faster than replacing letter by letter.
    """
    text = F.coalesce(text, F.lit(""))
    single_byte = F.octet_length(text) == F.char_length(text)
    return F.when(single_byte, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def text_digest(text: Column) -> Column:
    """SHA-256 of the normalised text, as 32 bytes."""
    return F.unhex(F.sha2(F.encode(ascii_lower(text), "UTF-8"), 256))


def create_index(spark: SparkSession, name: str, buckets: int = INDEX_BUCKETS) -> None:
    """An empty digest index: ``digest`` and the id of the row that was kept for it."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id BIGINT) USING parquet "
              f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS")


def deduplicate(docs: DataFrame, index: str, buckets: int = INDEX_BUCKETS) -> DataFrame:
    """Decide for each row of ``docs`` (``doc_id``, ``text``) whether it stays, and index what is new.

    Returns ``doc_id, digest, keep_id, group_size, kept``: the row that stays
    for this text, how many rows of ``docs`` have it, and whether it is this one.
    A text that the index knows already keeps its earlier row; among new equal
    texts the largest ``doc_id`` stays. Running the same data again changes
    neither the index nor the decisions.

    Null and empty texts are equal. A null ``doc_id`` stays only where no row
    of its group has an id. Rows that repeat an id with the same text are one
    record and share its decision. Other columns are ignored.
    """
    spark = docs.sparkSession
    digests = written(docs.select("doc_id", text_digest(F.col("text")).alias("digest")), "digests")
    groups = digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    groups = written(groups, "digest-groups")
    fresh = groups.join(spark.table(index).hint("merge"), "digest", "left_anti").select("digest", "keep_id")
    (written(fresh, "fresh-digests").repartition(buckets, "digest").write.format("parquet")
     .bucketBy(buckets, "digest").sortBy("digest").mode("append").saveAsTable(index))

    indexed = spark.table(index).withColumnRenamed("keep_id", "indexed_id")
    decided = groups.join(indexed, "digest").select("digest", F.col("indexed_id").alias("keep_id"), "group_size")
    # Read back from files, so that both sides of the last join are shuffled and
    # a text with very many copies can be split over tasks.
    return (digests.join(written(decided, "decisions"), "digest")
            .select("doc_id", "digest", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")))


def deduplicate_afresh(docs: DataFrame) -> DataFrame:
    """:func:`deduplicate` against a new, empty index."""
    index = new_name("digest_index")
    create_index(docs.sparkSession, index)
    return deduplicate(docs, index)


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return deduplicate_afresh(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


EXACT_DUPLICATES_SQL = """
WITH d AS (SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                           'abcdefghijklmnopqrstuvwxyz')) AS text_sha256 FROM documents)
SELECT doc_id, max(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       doc_id = max(doc_id) OVER g AS kept, text_sha256
FROM d WINDOW g AS (PARTITION BY text_sha256)
"""
