"""From raw documents to packed training sequences.

Each stage takes the documents that its predecessor kept and returns those that
it keeps, with their columns; the last returns the packed token sequences.
Between two stages the documents are written and read again, so a stage that
fails is the only one to be repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftwood.llm.decontamination import find_leaks, is_phrase
from driftwood.llm.exact_dedup import deduplicate_afresh, text_digest
from driftwood.llm.language import fit_languages, identified
from driftwood.llm.near_dedup import near_duplicates
from driftwood.llm.packing import packed_documents
from driftwood.sources.work_tables import written
from driftwood.sources.tables import read_table


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``_key`` that only rows of the same id and text share.

    It is the id, but where that is null or has several texts a hash of both,
    larger than any usual id: of two copies the one with an id of its own is the first.
    """
    content = F.xxhash64("doc_id", "text")
    several = written(docs.groupBy(F.col("doc_id").alias("_id")).agg(F.min(content).alias("a"), F.max(content).alias("b"))
                      .where("_id IS NOT NULL AND a < b").select("_id"), "ids-of-several-texts")
    own = F.col("doc_id").isNotNull() & F.col("_id").isNull()
    return (docs.join(several, F.col("doc_id") == F.col("_id"), "left")
            .withColumn("_key", F.when(own, F.col("doc_id")).otherwise(F.shiftrightunsigned(content, 2) + F.lit(1 << 62))).drop("_id"))


def _by_key(keyed: DataFrame) -> DataFrame:
    return keyed.select(F.col("_key").alias("doc_id"), "text")


def _without(keyed: DataFrame, found: DataFrame) -> DataFrame:
    """The rows whose key is not a ``doc_id`` of ``found``."""
    return keyed.join(found.select(F.col("doc_id").alias("_key")).distinct(), "_key", "left_anti").drop("_key")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that resemble no language of the labelled documents, or have no letter."""
    found = identified(fit_languages(docs), F.col("text"))["rejected"]
    return docs.withColumn("_rejected_language", found).where(~F.col("_rejected_language")).drop("_rejected_language")


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each text, with an id if any has one."""
    copies = deduplicate_afresh(docs).where(~F.col("kept")).select(F.col("doc_id").alias("_id"), F.col("digest").alias("_copied"))
    left = docs.withColumn("_digest", text_digest(F.col("text"))).join(
        copies, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_digest") == F.col("_copied")), "left_anti")
    same = Window.partitionBy("doc_id", "_digest").orderBy("text")
    return left.withColumn("_copy", F.row_number().over(same)).where(F.col("_copy") == 1).drop("_copy", "_digest")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    keyed = _keyed(docs)
    return _without(keyed, near_duplicates(_by_key(keyed)).where(~F.col("kept")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark, unless it is so short that it may be an ordinary phrase."""
    keyed = _keyed(docs)
    return _without(keyed, find_leaks(_by_key(keyed), read_table(spark, sf_dir, "benchmark")).where(~is_phrase()))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise what is left and pack it into sequences."""
    return packed_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a tables folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
