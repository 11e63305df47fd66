"""Compressing vectors to one byte per part, with codebooks learned from all of them.

A vector is cut into parts, and each part is replaced by the number of the
nearest entry in that part's codebook. Distances to a few fixed pivots are
computed once and stored with the vectors. In each round, the difference between
a part's and an entry's distance to a pivot is a lower bound for the distance
between the two, so the entry with the least bound is measured first and most
others never are (LAESA). All measured distances are exact integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.sources.work_tables import discard, written
from driftwood.sources.tables import read_table

PARTS = 4
ENTRIES = 256
ROUNDS = 4
PIVOTS = 4
SCALE = 1024
# Greater components leave no room for a sum of squares in 64 bits.
LARGEST = float(1 << 17)
ROWS_AT_ONCE = 2048


def integer_components(vector: Column) -> Column:
    """``floor(SCALE * x)`` of each component; null where one is null, not finite or beyond ``LARGEST``."""
    wide = vector.cast("array<double>")
    usable = F.forall(wide, lambda x: F.coalesce(F.abs(x) <= LARGEST, F.lit(False)))
    return F.when(usable, F.transform(wide, lambda x: F.floor(x * SCALE)))


def pivots_of(entries: np.ndarray) -> np.ndarray:
    """``PIVOTS`` of ``entries`` that lie far from each other."""
    chosen, away = [0], _squares(entries, entries[0])
    while len(chosen) < min(PIVOTS, len(entries)):
        chosen.append(int(away.argmax()))
        away = np.minimum(away, _squares(entries, entries[chosen[-1]]))
    return entries[chosen]


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a - b) ** 2).sum(axis=-1)


def pivot_distances(parts: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(_squares(parts[:, None], pivots[None]).astype(np.float64))


def nearest(parts: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray,
            entries_to_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of ``entries`` to each of ``parts``, the first of equals, and the squared distance."""
    bound = np.zeros((len(parts), len(entries)))
    for pivot in range(to_pivots.shape[1]):
        np.maximum(bound, np.abs(to_pivots[:, pivot, None] - entries_to_pivots[None, :, pivot]), out=bound)
    reached = np.sqrt(_squares(parts, entries[bound.argmin(axis=1)]).astype(np.float64))
    # The margin covers the rounding of square roots; what is left is measured exactly.
    row, entry = np.nonzero(bound <= (reached * (1 + 1e-12) + 1e-6)[:, None])
    square = _squares(parts[row], entries[entry])
    begins = np.flatnonzero(np.diff(row, prepend=-1))
    least = np.minimum.reduceat(square, begins) if len(row) else square
    hits = np.flatnonzero(square == least[row])
    return entry[hits[np.flatnonzero(np.diff(row[hits], prepend=-1))]], least


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False)
    return flat.reshape(len(column), -1)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(first, ROWS_AT_ONCE)


class Codebooks:
    """The entries of each part (``parts x entries x width``) with their distances to fixed pivots."""

    def __init__(self, entries: np.ndarray, pivots: np.ndarray):
        self.entries, self.pivots = entries, pivots
        self.to_pivots = [pivot_distances(e, p) for e, p in zip(entries, pivots, strict=True)]

    def assign(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Parts (``rows x parts x width``), their codes and squared distances (``rows x parts``)."""
        vectors = _matrix(batch.column("vector"), np.int64).reshape(batch.num_rows, len(self.entries), -1)
        known = _matrix(batch.column("to_pivots"), np.float64).reshape(batch.num_rows, len(self.entries), -1)
        found = [nearest(vectors[:, i], known[:, i], self.entries[i], self.to_pivots[i])
                 for i in range(len(self.entries))]
        return vectors, np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)

    def digest(self) -> str:
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _first_entries(vectors: DataFrame) -> np.ndarray:
    """The vectors with the ``ENTRIES`` smallest ids, ``rows x components``."""
    ids = vectors.where("vec_id is not null").select("vec_id").distinct().orderBy("vec_id").limit(ENTRIES)
    last = ids.agg(F.max("vec_id")).first()[0]
    rows = vectors.where(F.col("vec_id") <= F.lit(last)).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    return np.array([r.vector for r in rows.orderBy("vec_id").collect()], dtype=np.int64)


def _moved(vectors: DataFrame, books: Codebooks) -> Codebooks:
    """Each entry replaced by the mean of the parts that are nearest to it, rounded down."""
    shape = books.entries.shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((shape[0] * shape[1], shape[2]), np.int64), np.zeros(shape[0] * shape[1], np.int64)
        for batch in _blocks(batches):
            parts, codes, _ = books.assign(batch)
            place = (codes + np.arange(shape[0]) * shape[1]).ravel()
            order = place.argsort(kind="stable")
            begins = np.flatnonzero(np.diff(place[order], prepend=-1))
            sums[place[order][begins]] += np.add.reduceat(parts.reshape(-1, shape[2])[order], begins)
            counts += np.bincount(place, minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({
            "place": np.repeat(used, shape[2]), "component": np.tile(np.arange(shape[2]), len(used)),
            "total": sums[used].ravel(), "n": np.repeat(counts[used], shape[2])})

    # One row for each component of each entry, however many vectors there are.
    means = (vectors.mapInArrow(summed, "place long, component long, total long, n long")
             .groupBy("place", "component").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect())
    entries = books.entries.reshape(-1, shape[2]).copy()
    for row in means:
        entries[row.place, row.component] = row.total // row.n
    return Codebooks(entries.reshape(shape), books.pivots)


def encode_vectors(vectors: DataFrame) -> tuple[DataFrame, Codebooks | None]:
    """Codes for each of ``vectors`` (``vec_id, embedding, label``), and the codebooks they refer to.

    Returns ``vec_id, label, code, error``: two hex digits for each part, and the
    squared distance to the vector that the code stands for, in units of ``1 / SCALE``.

    Left out are null and empty vectors, those with a null, non-finite or huge component
    (see :func:`integer_components`), and those that are not as long as the first by id or
    whose length is no multiple of ``PARTS``. Rows without an id get codes but begin no
    codebook entry; of rows that repeat an id, the least vector begins one. Without any row
    to begin with there are no codes, and None for the codebooks. Other columns are ignored.
    """
    whole = (vectors.select("vec_id", "label", integer_components(F.col("embedding")).alias("vector"))
             .where((F.size("vector") > 0) & (F.size("vector") % PARTS == 0)))
    length = whole.where("vec_id is not null").agg(F.min_by(F.size("vector"), F.struct("vec_id", "vector"))).first()[0]
    if length is None:
        return whole.select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")).limit(0), None
    whole = whole.where(F.size("vector") == length)
    first = _first_entries(whole)
    entries = np.ascontiguousarray(first.reshape(len(first), PARTS, -1).swapaxes(0, 1))
    books = Codebooks(entries, np.stack([pivots_of(e) for e in entries]))

    def with_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _blocks(batches):
            parts = _matrix(batch.column("vector"), np.int64).reshape(batch.num_rows, PARTS, -1)
            known = np.concatenate([pivot_distances(parts[:, i], books.pivots[i]) for i in range(PARTS)], axis=1)
            offsets = np.arange(len(known) + 1, dtype=np.int32) * known.shape[1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(offsets, known.ravel())], [*batch.schema.names, "to_pivots"])

    measured = written(whole.mapInArrow(
        with_pivots, "vec_id long, label int, vector array<long>, to_pivots array<double>"), "measured-vectors")
    for _ in range(ROUNDS):
        books = _moved(measured, books)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _blocks(batches):
            _, codes, squares = books.assign(batch)
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column("vec_id"), "label": batch.column("label"),
                "code": [row.tobytes().hex() for row in codes.astype(np.uint8)], "error": squares.sum(axis=1)})

    codes = written(measured.mapInArrow(coded, "vec_id long, label int, code string, error long"), "vector-codes")
    discard(measured)
    return codes, books


def compressed_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable embedding as a four-byte code, with its error and that of its label."""
    codes, books = encode_vectors(read_table(spark, tables_dir, "embeddings"))
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return (codes.join(by_label, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", "code", "error", "label_error",
                    F.lit(books.digest() if books else None).cast("string").alias("codebooks_sha256")))
