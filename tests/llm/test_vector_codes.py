"""Vector codes against a plain search through all entries."""

import hashlib
import math
import random

import numpy as np
from pyspark.sql import functions as F

from driftwood.llm import vector_codes


def plain_codes(rows):
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows]
    width = len(kept[0][1]) // 4
    parts = [[v[p * width:(p + 1) * width] for _, v in kept] for p in range(4)]
    books = [[v[p * width:(p + 1) * width] for _, v in sorted(kept)[:256]] for p in range(4)]

    def squares(a, b):
        return sum((x - y) ** 2 for x, y in zip(a, b, strict=True))

    def assigned(p):
        return [min((squares(part, e), i) for i, e in enumerate(books[p])) for part in parts[p]]

    for _ in range(4):
        for p in range(4):
            near = [i for _, i in assigned(p)]
            for i in set(near):
                mine = [part for part, n in zip(parts[p], near, strict=True) if n == i]
                books[p][i] = [sum(column) // len(mine) for column in zip(*mine, strict=True)]
    last = [assigned(p) for p in range(4)]
    codes = {i: ("".join(f"{last[p][n][1]:02x}" for p in range(4)), sum(last[p][n][0] for p in range(4)))
             for n, (i, _) in enumerate(kept)}
    return codes, hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()


def test_codes_match_a_plain_search(spark):
    rng = random.Random(1)
    points = [[rng.choice([-0.5, 0.1, 0.25, 1.5]) + rng.randint(0, 3) / 1000 for _ in range(8)] for _ in range(330)]
    rows = [(i * 3, points[i % 310]) for i in range(400)]  # some vectors occur twice
    odd = [(1, None), (2, [1.0, None] * 4), (4, [float("nan")] * 8), (5, [float("inf")] * 8), (7, []), (8, [1.0] * 7),
           (10, [1.0] * 12), (11, [1e30] * 8)]
    df = spark.createDataFrame([(i, v, i % 5 or None) for i, v in rows + odd], "vec_id long, embedding array<double>, label int")
    codes, books = vector_codes.encode_vectors(df.repartition(5).withColumn("vector", F.lit("a clashing name")))
    want, digest = plain_codes(rows)
    assert {r.vec_id: (r.code, r.error) for r in codes.collect()} == want
    assert books.digest() == digest


def test_no_entry_is_pruned_wrongly():
    rng = np.random.default_rng(2)
    parts, entries = rng.integers(-900, 900, (500, 6)), rng.integers(-900, 900, (256, 6))
    pivots = vector_codes.pivots_of(entries)
    code, square = vector_codes.nearest(parts, vector_codes.pivot_distances(parts, pivots), entries,
                                        vector_codes.pivot_distances(entries, pivots))
    every = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
    assert (code == every.argmin(axis=1)).all() and (square == every.min(axis=1)).all()


def test_no_vectors(spark):
    empty = spark.createDataFrame([(1, None, 1)], "vec_id long, embedding array<float>, label int")
    codes, books = vector_codes.encode_vectors(empty)
    assert codes.count() == 0 and books is None
