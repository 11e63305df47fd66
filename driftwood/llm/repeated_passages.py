"""Removing passages that repeat anywhere in the corpus, byte for byte.

Every byte position begins a suffix, and two positions repeat each other if the
first ``PREFIX`` bytes of their suffixes are equal. Prefixes get names, hashes that
are made from triples of shorter names, and equal names are brought together by
grouping; suffixes are never put in order.

To group fewer of them, each prefix is represented by the position with the least
name in it. Equal prefixes have the same such position, wherever they begin, so only
where that position occurs again are prefixes looked at one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.sources.work_tables import discard, written
from driftwood.sources.tables import read_table

PREFIX = 100
# Sampled positions are told apart by this many bytes: enough to be rare by chance,
# and made up of two overlapping names of 27.
SAMPLE_BYTES = 45
POSITIONS_AT_ONCE = 1 << 19
ROWS_AT_ONCE = 200_000


def _named(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """A 64-bit name for each triple of names."""
    mixed = (a ^ a >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15) + b
    mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) + c
    return (mixed ^ mixed >> np.uint64(32)) * np.uint64(0x94D049BB133111EB)


def prefix_names(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Names of the first ``SAMPLE_BYTES`` and of the first ``PREFIX`` bytes from each position that has them."""
    names, width, sampled = np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1), 1, None
    while width * 3 <= PREFIX:
        names = _named(names[:-2 * width], names[width:-width], names[2 * width:])
        width *= 3
        if width == 27:
            sampled = _named(names[:27 - SAMPLE_BYTES], names[SAMPLE_BYTES - 27:], np.uint64(SAMPLE_BYTES))
    rest = PREFIX - width  # two overlapping names make up the whole prefix
    return sampled, _named(names[:len(names) - rest], names[rest:], np.uint64(PREFIX))


def blocks_of(data: bytes) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of neighbouring positions whose prefixes share a sampled position.

    Yields arrays of starts, lengths, names of the sampled positions and contents.
    A content names all bytes of a block, so of two equal blocks each prefix repeats
    one of the other.
    """
    for first in range(0, len(data) - PREFIX + 1, POSITIONS_AT_ONCE):
        sampled, names = prefix_names(data[first:first + POSITIONS_AT_ONCE + PREFIX - 1])
        place = np.arange(len(sampled), dtype=np.uint64)
        least, width, span = sampled >> np.uint64(20) << np.uint64(20) | place, 1, PREFIX - SAMPLE_BYTES + 1
        while width * 2 <= span:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if width < span:
            least = np.minimum(least[:len(least) - (span - width)], least[span - width:])
        chosen = (least & np.uint64((1 << 20) - 1)).astype(np.int64)
        starts = np.flatnonzero(np.diff(chosen, prepend=-1))
        length = np.diff(starts, append=len(chosen))
        content = _named(names[starts], names[starts + length - 1], length.astype(np.uint64))
        yield starts + first, length, sampled[chosen[starts]].view(np.int64), content.view(np.int64)


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _gathered(parts: Iterator[tuple[int, tuple[np.ndarray, ...]]], columns: list[str]) -> Iterator[pd.DataFrame]:
    """Tables of many rows from arrays of few, each with its ``doc_id``."""
    held: list[tuple[int, tuple[np.ndarray, ...]]] = []
    rows = 0

    def table() -> pd.DataFrame:
        doc_ids = np.repeat([doc_id for doc_id, _ in held], [len(arrays[0]) for _, arrays in held])
        return pd.DataFrame({"doc_id": doc_ids} | {
            name: np.concatenate([arrays[i] for _, arrays in held]) for i, name in enumerate(columns)})

    for part in parts:
        held.append(part)
        rows += len(part[1][0])
        if rows >= ROWS_AT_ONCE:
            yield table()
            held, rows = [], 0
    if held:
        yield table()


def _blocks(docs: DataFrame) -> DataFrame:
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _gathered(((doc_id, blocks) for batch in batches
                          for doc_id, text in zip(batch["doc_id"].array, batch["text"].array, strict=True)
                          for blocks in blocks_of(_bytes(text))), ["start", "length", "sample", "content"])

    return docs.mapInPandas(cut, "doc_id long, start int, length int, sample long, content long")


def _open_prefixes(docs: DataFrame, blocks: DataFrame) -> DataFrame:
    """``sample, name, doc_id, start`` of each prefix in ``blocks``."""
    def named_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, tuple[np.ndarray, ...]]]:
        for batch in batches:
            for doc_id, text, wanted in zip(batch["doc_id"], batch["text"], batch["blocks"], strict=True):
                data = _bytes(text)
                # Naming a whole text at once is quicker than block by block, if it fits.
                named = prefix_names(data)[1] if len(data) <= POSITIONS_AT_ONCE else None
                for start, length, sample in ((block["start"], block["length"], block["sample"]) for block in wanted):
                    found = (named[start:start + length] if named is not None else
                             prefix_names(data[start:start + length + PREFIX - 1])[1])
                    yield doc_id, (np.full(length, sample), found.view(np.int64), np.arange(start, start + length))

    def names(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _gathered(named_blocks(batches), ["sample", "name", "start"])

    by_doc = blocks.groupBy("doc_id").agg(F.collect_list(F.struct("start", "length", "sample")).alias("blocks"))
    return docs.join(by_doc, "doc_id").mapInPandas(names, "sample long, name long, doc_id long, start int")


def _with_first(rows: DataFrame, keys: list[str], label: str, how: str) -> DataFrame:
    """``rows`` with ``later``: whether an earlier row has the same ``keys``; null where no other row has them.

    The first places are read from files, so that a key with very many rows can be split over tasks.
    """
    first = (rows.groupBy(*keys).agg(F.min("doc_id").alias("first_doc"), F.min_by("start", F.struct("doc_id", "start")).alias("first_start"),
                                     F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    later = (F.col("doc_id") != F.col("first_doc")) | (F.col("start") != F.col("first_start"))
    return rows.join(written(first, label), keys, how).withColumn("later", later).drop("first_doc", "first_start")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Where each of ``docs`` (``doc_id, text``) repeats ``PREFIX`` bytes from an earlier place.

    Returns ``doc_id, start, length``: prefixes at ``length`` neighbouring
    positions from ``start`` are all repeats, so the bytes up to ``start + length
    + PREFIX - 1`` are covered. Earlier is a smaller ``doc_id``, or a smaller
    position in the same document. Rows without an id are left out; rows that
    repeat an id with the same text are one document. Shorter texts have no rows.
    """
    docs = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= PREFIX))
    every = written(_blocks(docs), "blocks")
    shared = every.groupBy("sample").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("sample")
    blocks = written(every.join(written(shared, "shared-samples"), "sample"), "shared-blocks")
    discard(every)

    placed = written(_with_first(blocks, ["sample", "content"], "first-blocks", "left"), "placed-blocks")
    discard(blocks)
    # A sampled position with different surroundings: its first blocks may still share some prefixes.
    firsts = placed.where(~F.coalesce("later", F.lit(False)))
    several = firsts.groupBy("sample").agg(F.min("content").alias("a"), F.max("content").alias("b")).where("a < b").select("sample")
    prefixes = written(_open_prefixes(docs, firsts.join(written(several, "open-samples"), "sample").select(
        "doc_id", "start", "length", "sample").distinct()), "open-prefixes")
    # Equal prefixes have equal samples, so two that share a name by chance are still told apart.
    later_prefixes = _with_first(prefixes, ["sample", "name"], "first-prefixes", "inner").where("later")
    found = written(placed.where("later").select("doc_id", "start", "length").unionByName(
        later_prefixes.select("doc_id", "start", F.lit(1).alias("length"))), "repeats")
    discard(placed, prefixes)
    return found


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id, text``) as bytes without what an earlier place has already.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept``; ``kept`` joins what
    remains and need not be valid UTF-8, as passages may begin within a character.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, passages in zip(batch["text"], batch["passages"], strict=True):
                data, kept, at, spans = _bytes(text), [], 0, 0
                covered = -1  # end of the passage that was removed last
                for start, end in sorted((p["start"], p["end"]) for p in (passages if passages is not None else ())):
                    if start > covered:
                        kept.append(data[at:start])
                        spans += 1
                    covered = at = max(covered, end)
                kept = b"".join([*kept, data[at:]])
                rows.append((len(data), len(data) - len(kept), spans, kept))
            yield pd.concat([batch[["doc_id"]].reset_index(drop=True),
                             pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])], axis=1)

    end = F.col("start") + F.col("length") + PREFIX - 1
    repeats = repeated_passages(docs)
    passages = written(repeats.groupBy("doc_id").agg(
        F.collect_set(F.struct("start", end.alias("end"))).alias("passages")), "passages")
    discard(repeats)
    # Ids travel as strings: beside a null, pandas would round large numbers.
    return (docs.select("doc_id", "text").join(passages, "doc_id", "left").withColumn("doc_id", F.col("doc_id").cast("string"))
            .mapInPandas(cut, "doc_id string, n_bytes long, n_removed long, n_spans long, kept binary")
            .withColumn("doc_id", F.col("doc_id").cast("long")))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats an earlier passage of 100 bytes, and a digest of the rest."""
    return without_repeats(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
