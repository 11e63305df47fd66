"""Packing token sequences by vector best fit.

What a piece takes from a sequence depends on its length alone: its tokens, one
place, and the square of its length in attention. So the packing is planned on
the number of pieces of each length, a table that never exceeds the sequence
length, and the plan is as good as if one machine had packed every piece. Each
piece then finds its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.llm.sharding import numbered_in_shard
from driftwood.sources.work_tables import written
from driftwood.sources.tables import read_table

# How the vocabulary's texts are split before byte pairs are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_DOCUMENT = 0
# Tokens that a task gathers before it hands a batch on.
BATCH_TOKENS = 4_000_000


@dataclass(frozen=True)
class Capacity:
    """What a sequence holds at most. ``attention`` bounds the sum of squared piece lengths."""

    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048 * 2048


# Under this capacity the token limit alone binds, so the fewest sequences result.
DEFAULT_CAPACITY = Capacity()


@functools.lru_cache(maxsize=2)
def _encoding(ranks: bytes):
    import tiktoken

    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})


def token_pieces(docs: DataFrame, vocabulary: str, most: int = DEFAULT_CAPACITY.tokens) -> DataFrame:
    """Tokenise whole texts and cut those of over ``most`` tokens.

    ``vocabulary`` is a file of byte-pair ranks, read once by the driver program.
    Returns ``doc_id, piece, start, length, ids``, the ids as little-endian
    unsigned 32-bit numbers. Each document ends with token 0, so a null or empty
    text is that token alone. Only the first piece of a cut document is shorter
    than ``most``. Strings that look like special tokens are ordinary text.
    """
    with open(vocabulary, "rb") as file:
        ranks = file.read()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = _encoding(ranks).encode_ordinary
        rows, held = [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].array, batch["text"].array, strict=True):
                ids = np.array([*encode(text or ""), END_OF_DOCUMENT], dtype="<u4")
                cuts = [0, *range(len(ids) % most or most, len(ids) + 1, most)]
                if cuts[-1] != len(ids):
                    cuts.append(len(ids))
                rows += [(doc_id, i, a, b - a, ids[a:b].tobytes()) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                held += len(ids)
                if held >= BATCH_TOKENS:
                    yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])
                    rows, held = [], 0
        if rows:
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(
        cut, "doc_id string, piece int, start long, length long, ids binary"
    ).withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


class Bins:
    """Open sequences, those with the same content as one row with their number."""

    def __init__(self, capacity: Capacity):
        self.most = np.array([capacity.tokens, capacity.documents, capacity.attention], dtype=np.int64)
        self.left = np.empty((0, 3), dtype=np.int64)
        self.count = np.empty(0, dtype=np.int64)
        self.content: list[tuple[tuple[int, int], ...]] = []

    def add(self, left: np.ndarray, count: int, content: tuple[tuple[int, int], ...]) -> None:
        self.left = np.vstack([self.left, left])
        self.count = np.append(self.count, count)
        self.content.append(content)


# Pieces of one length that a task numbers, beyond 64 tasks for each length.
BLOCK_PIECES = 100_000


def plan_sequences(counts: dict[int, int], capacity: Capacity = DEFAULT_CAPACITY, rule: str = "norm",
                   weights: tuple[float, float, float] = (1.0, 0.01, 0.01)) -> list[tuple[tuple[tuple[int, int], ...], int]]:
    """Pack ``counts`` pieces of each length, longest first, and return (content, number of such sequences).

    A content is a tuple of (length, how many). Among the sequences with room
    under every capacity, ``rule`` "norm" takes the one that would be left with
    the smallest weighted norm of its residual capacities, and "dot" the one
    whose residual capacities have the largest weighted dot product with what
    the piece needs. A new sequence is begun only when none has room.
    """
    if rule not in ("norm", "dot"):
        raise ValueError(f"unknown rule {rule!r}")
    bins, weight = Bins(capacity), np.array(weights)
    for length in sorted(counts, reverse=True):
        need = np.array([length, 1, length * length], dtype=np.int64)
        if (need > bins.most).any():
            raise ValueError(f"a piece of {length} tokens exceeds the capacity of a sequence")
        rest = counts[length]
        while rest:
            fits = np.flatnonzero((bins.left >= need).all(axis=1))
            if len(fits):
                left = bins.left[fits]
                if rule == "norm":
                    best = fits[np.argmin(((((left - need) / bins.most) ** 2) * weight).sum(axis=1))]
                else:
                    best = fits[np.argmax((left / bins.most * (need / bins.most) * weight).sum(axis=1))]
                room, free, content = bins.left[best].copy(), int(bins.count[best]), bins.content[best]
            else:
                best, room, free, content = -1, bins.most, rest, ()
            # A sequence that fits best does so even more once it is fuller.
            each = min(int((room // need).min()), rest) if rule == "norm" else 1
            filled = min(free, rest // each)
            if best >= 0 and filled < free:
                bins.count[best] -= filled
                bins.add(room - each * need, filled, (*content, (length, each)))
            elif best >= 0:
                bins.left[best], bins.content[best] = room - each * need, (*content, (length, each))
            else:
                bins.add(room - each * need, filled, ((length, each),))
            rest -= filled * each
    return list(zip(bins.content, bins.count.tolist(), strict=True))


def _places(plan: list[tuple[tuple[tuple[int, int], ...], int]]) -> dict[int, np.ndarray]:
    """For each length, rows of (first rank, first sequence, pieces in each sequence, first offset)."""
    places: dict[int, list[tuple[int, int, int, int]]] = {}
    ranks: dict[int, int] = {}
    sequence = 0
    for content, number in plan:
        offset = 0
        for length, each in content:
            rank = ranks.get(length, 0)
            places.setdefault(length, []).append((rank, sequence, each, offset))
            ranks[length] = rank + each * number
            offset += each * length
        sequence += number
    return {length: np.array(rows, dtype=np.int64) for length, rows in places.items()}


def pack(pieces: DataFrame, capacity: Capacity = DEFAULT_CAPACITY, rule: str = "norm") -> DataFrame:
    """Give each of ``pieces`` (``doc_id``, ``length`` and any more) a ``sequence_id`` and an ``offset`` there.

    ``pieces`` is read twice, so it should be a written table. An empty one gives no rows.
    """
    counts = {row["length"]: row["n"] for row in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    places = _places(plan_sequences(counts, capacity, rule))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        out = np.empty((len(length), 2), dtype=np.int64)
        lengths, ranks = length.to_numpy(), rank.to_numpy()
        for one in np.unique(lengths):
            rows, table = np.flatnonzero(lengths == one), places[int(one)]
            found = table[np.searchsorted(table[:, 0], ranks[rows], side="right") - 1]
            nth, within = np.divmod(ranks[rows] - found[:, 0], found[:, 2])
            out[rows, 0], out[rows, 1] = found[:, 1] + nth, found[:, 3] + within * one
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    # Most lengths are rare; those with many pieces, such as whole sequences, are numbered by more tasks.
    frequent = {length: n // BLOCK_PIECES for length, n in counts.items() if n > 64 * BLOCK_PIECES}
    blocks = F.lit(64)
    if frequent:
        of_length = F.create_map(*[F.lit(x) for pair in frequent.items() for x in pair])
        blocks = F.coalesce(of_length[F.col("length")], blocks)
    ranked = numbered_in_shard(pieces, "doc_id", shard="length", slot="length_rank", blocks=blocks)
    return (ranked.withColumn("placed", place("length", "length_rank"))
            .select(*pieces.columns, "placed.sequence_id", "placed.offset"))


def packed_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Tokenise and pack ``docs``; the token ids are stated by their CRC-32."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = token_pieces(docs, vocabulary).select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(written(pieces, "token-pieces"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, packed into sequences of 2048 tokens."""
    return packed_documents(read_table(spark, tables_dir, "documents"))
