"""Language identification by the nearest centroid of TF-IDF n-gram vectors.

A text is a vector of hashed byte trigrams, weighted by how rare each is and
scaled to length one. Each language has several centroids, clustered from a
sample of its texts, and a text gets the language of the centroid with the
largest cosine. A text that is far from all of them is rejected. How far that is
depends on the language and the text's length, as a short text has few of its
language's trigrams, and is learnt from the labelled texts and their openings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.sources.tables import read_table

UNDETERMINED = "und"
BUCKETS = 8192
# Texts per language from which centroids are clustered.
SAMPLE_PER_LANGUAGE = 400
CENTROIDS_PER_LANGUAGE = 4
# Fewer of a language's texts than this share are no cluster: most are mislabelled or hold another language.
LEAST_CLUSTER = 0.05
# A text is in none of the languages if its cosine is below this share of what is
# usual for texts of its length, or below the least cosine of all.
LEAST_OF_USUAL, LEAST_COSINE = 0.4, 0.05
# Texts are as long as they have different trigrams, in powers of two.
LENGTHS = BUCKETS.bit_length()
# Characters of the openings that stand for short texts.
OPENINGS = [1 << i for i in range(4, 13)]
# Texts that are vectors at one time, and bytes of a text that are.
TEXTS_AT_ONCE, BYTES_AT_ONCE = 256, 1 << 20

# ASCII letters in lower case; other ASCII characters count as white space.
_LETTERS = bytes(b if b >= 128 else (b | 32 if chr(b).isalpha() else 32) for b in range(256))


def trigram_counts(text: str | None) -> np.ndarray:
    """How often each hashed byte trigram is in the whole text; runs of white space count once."""
    counts = np.zeros(BUCKETS, dtype=np.float32)
    data = (text or "").encode("utf-8", "replace").translate(_LETTERS)
    for start in range(0, max(len(data) - 2, 0), BYTES_AT_ONCE):
        codes = np.frombuffer(data, np.uint8, min(BYTES_AT_ONCE + 2, len(data) - start), start).astype(np.uint32)
        blank = codes == 32
        codes = codes[~(blank & np.roll(blank, 1))] if len(codes) > 3 else codes
        mixed = (codes[:-2] * 0x9E3779B1 + codes[1:-1] * 0x85EBCA77 + codes[2:] * 0xC2B2AE3D).astype(np.uint32)
        mixed ^= mixed >> 15
        counts += np.bincount(mixed * np.uint32(0x2C1B3C6D) >> np.uint32(19), minlength=BUCKETS)
    return counts


@dataclass(frozen=True)
class LanguageModel:
    """Centroids as rows, the language of each, the weight of each trigram, and the least cosine by centroid and length."""

    languages: np.ndarray
    centroids: np.ndarray
    rarity: np.ndarray
    least: np.ndarray

    def nearest(self, texts: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each text the language of its nearest centroid, the cosine with it and whether that is too small."""
        names, cosines, far = [], [], []
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            vectors = unit_vectors(texts.iloc[at:at + TEXTS_AT_ONCE], self.rarity)
            near = vectors @ self.centroids.T
            best = near.argmax(axis=1)
            names.append(self.languages[best])
            cosines.append(near[np.arange(len(best)), best])
            far.append(cosines[-1] < self.least[best, lengths(vectors)])
        return np.concatenate(names), np.concatenate(cosines), np.concatenate(far)


def unit_vectors(texts: pd.Series, rarity: np.ndarray) -> np.ndarray:
    vectors = np.log1p(np.stack([trigram_counts(text) for text in texts])) * rarity
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def lengths(vectors: np.ndarray) -> np.ndarray:
    """The power of two that is nearest to each vector's number of different trigrams."""
    return np.rint(np.log2(np.maximum((vectors > 0).sum(axis=1), 1))).astype(np.int64)


def _clusters(vectors: np.ndarray, most: int, rounds: int = 10) -> np.ndarray:
    """Up to ``most`` unit centroids by spherical k-means, begun from texts that are far apart.

    Clusters of very few texts are left out, or they would pass for a variety of the language.
    """
    centroids = vectors[:1]
    while len(centroids) < min(most, len(vectors)):
        centroids = np.vstack([centroids, vectors[(vectors @ centroids.T).max(axis=1).argmin()]])
    for _ in range(rounds):
        own = (vectors @ centroids.T).argmax(axis=1)
        sums = np.stack([vectors[own == i].sum(axis=0) if (own == i).any() else c for i, c in enumerate(centroids)])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    sizes = np.bincount((vectors @ centroids.T).argmax(axis=1), minlength=len(centroids))
    return centroids[sizes >= min(LEAST_CLUSTER * len(vectors), sizes.max())]


def _least_cosines(vectors: np.ndarray, openings: pd.Series, centroids: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """The least cosine for each length, from a language's texts and shorter openings of them.

    Each text is compared with the centroids as they would be without it.
    """
    own = (vectors @ centroids.T).argmax(axis=1)
    sums = np.stack([vectors[own == i].sum(axis=0) for i in range(len(centroids))])
    found: dict[int, list[float]] = {}
    for vector, cluster, opening in zip(vectors, own, openings, strict=True):
        others = sums.copy()
        others[cluster] -= vector
        others /= np.maximum(np.linalg.norm(others, axis=1, keepdims=True), 1e-3)
        parts = [opening[:n] for n in OPENINGS if n < len(opening)]
        both = np.vstack([vector, unit_vectors(pd.Series(parts), rarity)]) if parts else vector[None]
        for length, cosine in zip(lengths(both).tolist(), (both @ others.T).max(axis=1).tolist(), strict=True):
            found.setdefault(length, []).append(cosine)
    known = sorted(found)
    usual = np.interp(np.arange(LENGTHS), known, [np.median(found[length]) for length in known])
    return np.maximum(LEAST_OF_USUAL * usual, LEAST_COSINE)


def fit_languages(labelled: DataFrame, sample: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``labelled`` (``doc_id, text, lang``); rows without text or language are left out.

    Trigram rarities count every row. Centroids come from about ``sample`` texts
    of each language, chosen by a hash of their ids, so the cost of clustering
    does not grow with the corpus. Without any labelled row, every text is
    undetermined.
    """
    labelled = labelled.select("doc_id", "text", "lang").where(F.col("text").isNotNull() & F.col("lang").isNotNull())

    def document_frequency(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, texts = np.zeros(BUCKETS, dtype=np.int64), 0
        for batch in batches:
            texts += len(batch)
            for text in batch["text"]:
                rows += trigram_counts(text) > 0
        seen = np.flatnonzero(rows)
        yield pd.DataFrame({"bucket": np.append(seen, -1), "texts": np.append(rows[seen], texts)})

    frequency = dict(labelled.select("text").mapInPandas(document_frequency, "bucket int, texts long")
                     .groupBy("bucket").agg(F.sum("texts")).collect())
    texts = frequency.pop(-1, 0)
    rarity = np.full(BUCKETS, np.log(1 + texts), dtype=np.float32)
    for bucket, number in frequency.items():
        rarity[bucket] = np.log((1 + texts) / (1 + number)) + 0.1

    if not texts:
        return LanguageModel(np.array([UNDETERMINED], dtype=object), np.zeros((1, BUCKETS), np.float32), rarity,
                             np.full((1, LENGTHS), LEAST_COSINE))

    shares = {row["lang"]: min(1.0, sample / row["count"]) for row in labelled.groupBy("lang").count().collect()}
    share = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])[F.col("lang")]
    chance = F.pmod(F.xxhash64(F.coalesce("doc_id", F.xxhash64("text")), F.lit("sample")), F.lit(1 << 30)) / F.lit(1 << 30)

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                rows = batch.iloc[at:at + TEXTS_AT_ONCE]
                yield pd.DataFrame({"lang": rows["lang"], "vector": [v.tobytes() for v in unit_vectors(rows["text"], rarity)],
                                    "opening": rows["text"].str[:OPENINGS[-1] + 1]})

    def centroids(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["vector", "opening"])
        texts = np.stack([np.frombuffer(v, np.float32) for v in rows["vector"]])
        found = _clusters(texts, CENTROIDS_PER_LANGUAGE)
        least = _least_cosines(texts, rows["opening"], found, rarity)
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "vector": [c.astype(np.float32).tobytes() for c in found],
                             "least": [least.tobytes()] * len(found)})

    found = (labelled.where(chance < share).select("text", "lang").mapInPandas(vectors, "lang string, vector binary, opening string")
             .groupBy("lang").applyInPandas(centroids, "lang string, vector binary, least binary").collect())
    found.sort(key=lambda row: (row["lang"], bytes(row["vector"])))
    return LanguageModel(np.array([row["lang"] for row in found], dtype=object),
                         np.stack([np.frombuffer(row["vector"], np.float32) for row in found]), rarity,
                         np.stack([np.frombuffer(row["least"], np.float64) for row in found]))


def identified(model: LanguageModel, text: Column) -> Column:
    """A struct of ``lang`` (the nearest language), ``score`` (its cosine, 0 to 1) and ``rejected``.

    A text that is null or has no letter is undetermined, scores 0 and is rejected.
    """
    @F.pandas_udf("lang string, score double, far boolean")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        lang, score, far = model.nearest(texts)
        return pd.DataFrame({"lang": lang, "score": np.clip(score.astype(np.float64), 0, 1), "far": far})

    near, readable = nearest(text), F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    return F.struct(F.when(readable, near["lang"]).otherwise(UNDETERMINED).alias("lang"),
                    F.when(readable, near["score"]).otherwise(0.0).alias("score"),
                    (~readable | near["far"]).alias("rejected"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is set aside to measure the model: a quarter of all, by a checksum of the id."""
    return F.crc32(F.encode(F.coalesce(doc_id.cast("string"), F.lit("")), "UTF-8")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learnt from the three quarters that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_languages(docs.where(~held_out(F.col("doc_id"))))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), identified(model, F.col("text")).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected"))
