"""Scoring texts by a small neural language model that is trained on a whole corpus.

The model is log-bilinear: each word has a vector, and the vectors of the two
words before, one table for each of the two places, are added up and multiplied
with the vectors of all outputs. Training is noise-contrastive, telling words of
the corpus from words drawn at random. Both need a context only with its counts:
how often which output follows it. Spark counts these over all texts, and numpy
learns from the counts in tasks whose results are averaged after each round.

An output is a frequent word, the end of a text, or all other words with one
ending. Within an ending, a word has its share of the ending's counts, and a
share is kept for words never seen. So the probabilities of all words add up to 1.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.sources.tables import read_table
from driftwood.sources.work_tables import discard, written

# The end of a text counts as a word that no text can contain.
END = b""
# Outputs: the end, the next most frequent words, and classes of word endings.
FREQUENT, ENDINGS = 256, 256
OUTPUTS = FREQUENT + ENDINGS
ENDING_BYTES = 2
VECTOR_SIZE = 32
# Words drawn at random for each word of the corpus.
NOISE = 32
ROUNDS = 5
LEARNING_RATE = 0.1
# A common word makes up one in so many words at least, so there are at most that many.
# Tasks hold these with their counts; the others are counted by a join.
COMMON_SHARE = 500_000
COMMON_BYTES = 64
WORDS_AT_ONCE = 1 << 20
TOKENS_AT_ONCE = 1 << 22
# Rows of context counts that one task learns from in a round. There are at most OUTPUTS ** 3 rows.
COUNTS_IN_A_TASK = 2_000_000


def words_of(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, with only A-Z lower-cased."""
    return (text or b"").lower().split()


def _ending(word: bytes) -> int:
    return FREQUENT + zlib.crc32(word[-ENDING_BYTES:]) % ENDINGS


def count_words(docs: DataFrame) -> DataFrame:
    """``word, n`` over all of ``docs`` (``text``); the end of a text is the empty word."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(words_of(text))
                counts[END] += 1
                if len(counts) >= WORDS_AT_ONCE:
                    yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})
                    counts.clear()
        yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})

    return (docs.select(F.col("text").cast("binary").alias("text")).mapInPandas(counted, "word binary, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


@dataclass
class Vocabulary:
    """What tasks know of the words: the common ones, and the totals of all."""

    tokens: int
    types: int
    # Place of each common word in the two arrays: the number of its output, and its count.
    places: dict[bytes, int]
    output: np.ndarray
    counts: np.ndarray
    # Of each output: how often it occurs, and the sum of count + 1 over its words and one unseen word.
    seen: np.ndarray
    mass: np.ndarray


def vocabulary(counts: DataFrame) -> Vocabulary:
    """The vocabulary of a table of word counts (see :func:`count_words`)."""
    # As _ending() does, for every word of the corpus.
    ending = F.crc32(F.unhex(F.expr(f"right(hex(word), {2 * ENDING_BYTES})"))) % ENDINGS + FREQUENT
    totals = counts.groupBy(ending.alias("output")).agg(F.sum("n").alias("n"), F.count("*").alias("types")).collect()
    tokens, types = sum(r.n for r in totals), sum(r.types for r in totals)
    is_common = (F.col("n") * COMMON_SHARE >= tokens) & (F.octet_length("word") <= COMMON_BYTES)
    common = counts.where(is_common | (F.octet_length("word") == 0)).collect()
    ranked = sorted(((bytes(r.word), r.n) for r in common), key=lambda w: (w[0] != END, -w[1], w[0]))

    seen, mass = np.zeros(OUTPUTS, np.int64), np.ones(OUTPUTS, np.int64)
    for row in totals:
        seen[row.output] += row.n
        mass[row.output] += row.n + row.types
    for place, (word, n) in enumerate(ranked[:FREQUENT]):
        seen[place] = n
        seen[_ending(word)] -= n
        mass[_ending(word)] -= n + 1
    output = [place if place < FREQUENT else _ending(word) for place, (word, _) in enumerate(ranked)]
    return Vocabulary(tokens, types, {word: place for place, (word, _) in enumerate(ranked)},
                      np.array([*output, 0], np.int16), np.array([*(n for _, n in ranked), 0], np.int64), seen, mass)


def encode(docs: DataFrame, words: Vocabulary, keep: list[str]) -> DataFrame:
    """Each of ``docs`` as numbers: ``keep``, and

    ``text_row`` (a number of its own), ``n_tokens``, ``outputs`` (16 bits each), ``rare`` (words that are
    not common, separated by spaces), and of the common words ``n_known`` and the sums of
    ``log10(count + 1)``, ``log_counts`` of all and ``log_shares`` of those that share an output.
    """
    shared = docs.sparkSession.sparkContext.broadcast(words)

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = shared.value
        unknown = len(words.places)
        # A text's end has an output of its own even if no text was seen before.
        logs, places = np.log10(words.counts + 1.0), words.places
        for batch in batches:
            rows = []
            for text in batch["text"]:
                tokens = [*words_of(text), END]
                at = np.array([places.get(word, unknown) for word in tokens])
                outputs, missing = words.output[at], np.flatnonzero(at == unknown)
                rare = [tokens[i] for i in missing if tokens[i] != END]
                outputs[missing[:len(rare)]] = [_ending(word) for word in rare]
                found = logs[at]
                rows.append((len(tokens), outputs.tobytes(), b" ".join(rare), len(tokens) - len(missing),
                             found.sum(), found[outputs >= FREQUENT].sum()))
            yield pd.concat([batch.drop(columns="text").reset_index(drop=True), pd.DataFrame(
                rows, columns=["n_tokens", "outputs", "rare", "n_known", "log_counts", "log_shares"])], axis=1)

    numbered = docs.select(*keep, F.monotonically_increasing_id().alias("text_row"), F.col("text").cast("binary").alias("text"))
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in numbered.drop("text").schema)
    return numbered.mapInPandas(encoded, f"{kept}, n_tokens long, outputs binary, rare binary, n_known long, "
                                         "log_counts double, log_shares double")


def _contexts(outputs: np.ndarray) -> np.ndarray:
    """The two outputs before each one, as one number; a text begins after two ends."""
    before = np.concatenate([np.zeros(2, np.int64), outputs])
    return before[1:-1] * OUTPUTS + before[:-2]


def count_contexts(encoded: DataFrame) -> DataFrame:
    """``context, output, n``: how often each output follows which two others."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0

        def table() -> pd.DataFrame:
            key, n = np.unique(np.concatenate(held), return_counts=True)
            return pd.DataFrame({"context": (key // OUTPUTS).astype(np.int32), "output": (key % OUTPUTS).astype(np.int16), "n": n})

        for batch in batches:
            for data in batch["outputs"]:
                outputs = np.frombuffer(data, np.int16).astype(np.int64)
                held.append(_contexts(outputs) * OUTPUTS + outputs)
                size += len(outputs)
                if size >= TOKENS_AT_ONCE:
                    yield table()
                    held, size = [], 0
        if held:
            yield table()

    return (encoded.select("outputs").mapInPandas(counted, "context int, output short, n long")
            .groupBy("context", "output").agg(F.sum("n").alias("n")))


class LogBilinear:
    """Vectors of the outputs in three places (one before, two before, next), and a bias for each."""

    def __init__(self, seen: np.ndarray):
        rng = np.random.default_rng(1)
        self.noise = ((seen + 1) / (seen + 1).sum()).astype(np.float32)
        self.vectors = (rng.standard_normal((3, OUTPUTS, VECTOR_SIZE)) * 0.1).astype(np.float32)
        self.bias = np.log(self.noise)
        # Sums of squared gradients, which set the step size of each vector.
        self.steps, self.bias_steps = np.full((3, OUTPUTS, 1), 1e-8, np.float32), np.full(OUTPUTS, 1e-8, np.float32)

    def state(self) -> np.ndarray:
        return np.concatenate([a.ravel() for a in (self.vectors, self.bias, self.steps, self.bias_steps)])

    def restore(self, state: np.ndarray) -> None:
        arrays = (self.vectors, self.bias, self.steps, self.bias_steps)
        parts = np.split(state.astype(np.float32), np.cumsum([a.size for a in arrays])[:-1])
        self.vectors, self.bias, self.steps, self.bias_steps = (
            part.reshape(a.shape) for part, a in zip(parts, arrays, strict=True))

    def learn(self, context: np.ndarray, output: np.ndarray, n: np.ndarray) -> None:
        """One step of noise-contrastive estimation from some counts.

        Each word is told from ``NOISE`` random ones. As contexts come with counts, the
        expected number of each random word is used instead of drawing them.
        """
        contexts, row = np.unique(context, return_inverse=True)
        one, two = contexts // OUTPUTS, contexts % OUTPUTS
        counts = np.zeros((len(contexts), OUTPUTS), np.float32)
        counts[row, output] = n
        total, drawn = counts.sum(axis=1, keepdims=True), NOISE * self.noise
        before = self.vectors[0][one] + self.vectors[1][two]
        real = 1 / (1 + np.exp(np.log(drawn) - self.bias - before @ self.vectors[2].T))
        error = (counts * (1 - real) - total * drawn * real) / total.sum()

        slope, to_before = np.zeros_like(self.vectors), error @ self.vectors[2]
        np.add.at(slope[0], one, to_before)
        np.add.at(slope[1], two, to_before)
        slope[2], to_bias = error.T @ before, error.sum(axis=0)
        self.steps += (slope ** 2).mean(axis=2, keepdims=True)
        self.bias_steps += to_bias ** 2
        self.vectors += LEARNING_RATE * slope / np.sqrt(self.steps)
        self.bias += LEARNING_RATE * to_bias / np.sqrt(self.bias_steps)

    def log_probabilities(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tables whose sum is the log10 probability of an output.

        By the output one before and the next, by the one two before and the next, and by context.
        """
        one = self.vectors[0] @ self.vectors[2].T + self.bias
        two = self.vectors[1] @ self.vectors[2].T
        norm = np.concatenate([np.log(np.exp(row + two).sum(axis=1)) for row in one])
        return one / np.log(10), two / np.log(10), -norm / np.log(10)


def train(contexts: DataFrame, seen: np.ndarray) -> LogBilinear:
    """A model of the counts in ``contexts``, a table in files (see :func:`count_contexts`).

    In each round, every task goes through its share of the counts, and the models are
    averaged. Their number is bounded, as that of the counts is.
    """
    model, tasks = LogBilinear(seen), -(-contexts.count() // COUNTS_IN_A_TASK)

    def learned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weight = 0
        for batch in batches:
            if len(batch):
                model.learn(batch["context"].to_numpy(), batch["output"].to_numpy(), batch["n"].to_numpy())
                weight += int(batch["n"].sum())
        yield pd.DataFrame({"weight": [weight], "state": [model.state().tobytes()]})

    for _ in range(ROUNDS if tasks else 0):
        models = contexts.coalesce(tasks).mapInPandas(learned, "weight long, state binary").where("weight > 0").collect()
        model.restore(np.average([np.frombuffer(m.state, np.float32) for m in models], axis=0, weights=[m.weight for m in models]))
    return model


def _scored(encoded: DataFrame, words: Vocabulary, model: LogBilinear) -> DataFrame:
    """``encoded`` with ``score``, the log10 probability of the outputs, less what their words have to share."""
    one, two, norm = model.log_probabilities()
    shares = np.where(np.arange(OUTPUTS) < FREQUENT, 0, np.log10(words.mass))
    shared = encoded.sparkSession.sparkContext.broadcast((one - shares, two, norm))

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        one, two, norm = shared.value
        for batch in batches:
            scores = []
            for data in batch["outputs"]:
                outputs = np.frombuffer(data, np.int16).astype(np.int64)
                context = _contexts(outputs)
                scores.append((one[context // OUTPUTS, outputs] + two[context % OUTPUTS, outputs] + norm[context]).sum(dtype=np.float64))
            yield batch.drop(columns="outputs").assign(score=scores)

    rest = encoded.drop("rare")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.drop("outputs").schema)
    return rest.mapInPandas(scored, schema + ", score double")


def score_texts(docs: DataFrame, learn: Column, keep: list[str]) -> DataFrame:
    """Score each of ``docs`` (``text``) by a model trained on those where ``learn`` is true.

    Returns the columns ``keep`` and, for each row:

    * ``n_tokens``: its words and its end; ``n_known`` of them occur in training;
    * ``train_tokens``: tokens in training;
    * ``base_score``: log10 probability of the text if each token came by itself, by its count + 1;
    * ``score``: the model's log10 probability of the text.

    A null text is empty, and an empty one is scored for its end alone. Where ``learn`` is
    null, a row is scored only. With nothing to learn from, the scores are those of an
    untrained model. Repeated rows are scored, and learned from, each time.
    """
    docs = docs.select(*keep, "text", F.coalesce(learn, F.lit(False)).alias("learn_from"))
    counts = written(count_words(docs.where("learn_from")), "word-counts")
    words = vocabulary(counts)
    encoded = written(encode(docs, words, [*keep, "learn_from"]), "encoded-texts")
    contexts = written(count_contexts(encoded.where("learn_from")).repartition(F.xxhash64("context"))
                       .sortWithinPartitions(F.xxhash64("context")), "context-counts")
    model = train(contexts, words.seen)

    rare = encoded.where(F.octet_length("rare") > 0).select("text_row", F.explode(F.split(F.col("rare").cast("string"), " ")).alias("word"))
    known = (counts.where((F.col("n") * COMMON_SHARE < words.tokens) | (F.octet_length("word") > COMMON_BYTES))
             .select(F.col("word").cast("string").alias("word"), "n"))
    rare = rare.join(known, "word").groupBy("text_row").agg(
        F.count("*").alias("rare_known"), F.sum(F.log10(F.col("n") + 1)).alias("rare_log"))
    scored = _scored(encoded, words, model).join(rare, "text_row", "left").fillna(0, ["rare_known", "rare_log"])
    result = written(scored.select(
        *keep, "n_tokens", (F.col("n_known") + F.col("rare_known")).alias("n_known"), F.lit(words.tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") + F.col("rare_log") - F.col("n_tokens") * F.log10(F.lit(words.tokens + words.types + 1))).alias("base_score"),
        (F.col("score") + F.col("log_shares") + F.col("rare_log")).alias("score")), "scored-texts")
    discard(counts, encoded, contexts)
    return result


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's score; one in seven, by its id, is held out of training."""
    docs = read_table(spark, tables_dir, "documents").withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False)))
    return score_texts(docs, ~F.col("held_out"), ["doc_id", "held_out"])
