"""Sharding by weighted rendezvous hashing.

Each record draws one number per shard from a hash of its key and the shard's
number, and goes to the shard with the best draw. A draw depends on nothing
else, so a new shard takes only the records that it wins, and no record moves
between the old ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftwood.sources.tables import read_table

# Pieces into which each shard's rows are cut to number them in parallel.
NUMBERING_BLOCKS = 256
SHARDS = 40


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0 to ``len(weights) - 1``) that wins ``key``; its chance is its share of the weights.

    A null key is a key like any other. Of equal draws, the lower shard wins.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("each shard needs a weight above 0")
    shards = F.array(*[F.struct(F.lit(i).alias("shard"), F.lit(float(w)).alias("weight")) for i, w in enumerate(weights)])

    def draw(shard: Column) -> Column:
        # 52 bits of the hash as a number above 0 and below 1.
        uniform = (F.shiftrightunsigned(F.xxhash64(key, shard["shard"]), 12) + F.lit(0.5)) / F.lit(float(1 << 52))
        return F.struct((shard["weight"] / -F.ln(uniform)).alias("score"), (-shard["shard"]).alias("negated"))

    return -F.array_max(F.transform(shards, draw))["negated"]


def numbered_in_shard(df: DataFrame, key: str, shard: str = "shard", slot: str = "slot",
                      blocks: int | Column = NUMBERING_BLOCKS) -> DataFrame:
    """Number the rows of each shard from 0 without a gap.

    Rows are numbered inside blocks of a shard, cut by a hash of the key, and
    each block begins where the ones before it end; no task sees a whole shard.
    The table of block sizes, which every task gets, has ``blocks`` rows per
    shard at most; as a column, that number can differ between shards.
    """
    block = f"{slot}__block"
    df = df.withColumn(block, F.pmod(F.xxhash64(F.col(key), F.lit("block")), F.lit(blocks)))
    sizes = df.groupBy(shard, block).agg(F.count(F.lit(1)).alias("rows"))
    before = Window.partitionBy(shard).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(F.col(shard).alias("of_shard"), F.col(block).alias("of_block"),
                          F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("block_start"))
    within = Window.partitionBy(shard, block).orderBy(*[c for c in [key, *df.columns] if c not in (shard, block)])
    numbered = df.withColumn(slot, F.row_number().over(within) - 1)
    return (numbered.join(F.broadcast(starts), (F.col(shard) == F.col("of_shard")) & (F.col(block) == F.col("of_block")))
            .withColumn(slot, F.col(slot) + F.col("block_start"))
            .drop("of_shard", "of_block", "block_start", block))


def write_shards(df: DataFrame, key: str, weights: Sequence[float], path: str) -> None:
    """Write ``df`` as one folder ``shard=<n>`` per shard; a large shard gets several files."""
    df.withColumn("shard", rendezvous_shard(F.col(key), weights)).write.partitionBy("shard").parquet(path)


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard out of 40 equal ones, its place there, and its shard if there were 41."""
    text = F.encode(F.coalesce(F.col("text"), F.lit("")), "UTF-8")
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), rendezvous_shard(F.col("doc_id"), [1.0] * SHARDS).alias("shard"),
        rendezvous_shard(F.col("doc_id"), [1.0] * (SHARDS + 1)).alias("grown_shard"))
    return numbered_in_shard(docs, "doc_id").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
