"""The language model: counts against plain Python, probabilities that add up, and better scores on held-out texts."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from driftwood.llm import neural_score


@pytest.fixture(scope="module")
def texts():
    """Made-up texts in two vocabularies, so that a word tells much about the next."""
    rng = random.Random(4)
    tongues = [[f"{a}{b}{end}" for a in "bdfgklm" for b in "aeiou"] for end in ("sk", "ll")]
    made = [(i, " ".join(rng.choices(tongues[i % 2], k=rng.randint(5, 60)))) for i in range(400)]
    return [*made, (400, None), (401, ""), (402, "Bask\tBASK \x0bnowhere-else É"), (403, "bask " * 3000), (None, "bask"), (1, made[1][1])]


def scores(spark, rows, learn):
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("outputs", F.lit("a clashing name"))
    return neural_score.score_texts(docs, learn, ["doc_id"]).collect()


def test_base_scores_match_and_the_model_beats_them(spark, texts, monkeypatch):
    # With few common words, most are counted by the join.
    monkeypatch.setattr(neural_score, "COMMON_SHARE", 50)
    got = scores(spark, texts, F.col("doc_id") % 7 != 2)
    counts = Counter()
    tokens = {text: [*neural_score.words_of((text or "").encode()), b""] for _, text in texts}
    for i, text in texts:
        if i is not None and i % 7 != 2:
            counts.update(tokens[text])
    total = sum(counts.values())
    base = {text: sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in t) for text, t in tokens.items()}
    want = sorted((i if i is not None else -1, len(tokens[t]), sum(counts[w] > 0 for w in tokens[t]), total, round(base[t], 6))
                  for i, t in texts)
    assert sorted((r.doc_id if r.doc_id is not None else -1, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6))
                  for r in got) == want
    held_out = [r for r in got if r.doc_id is not None and r.doc_id % 7 == 2 and r.doc_id < 400]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out) + 0.1 * sum(r.n_tokens for r in held_out)


def test_probabilities_add_up(spark, texts):
    counts = neural_score.count_words(spark.createDataFrame(texts, "doc_id long, text string"))
    words = neural_score.vocabulary(counts)
    shares = np.ones(neural_score.OUTPUTS)
    ranked = {word for word, place in words.places.items() if place < neural_score.FREQUENT}
    for row in counts.collect():
        if bytes(row.word) not in ranked:
            shares[neural_score._ending(bytes(row.word))] += row.n + 1
    assert (words.mass == shares).all()  # a word's part of its ending, and one part for an unseen word
    model = neural_score.LogBilinear(words.seen)
    model.learn(np.array([0, 5, 5]), np.array([3, 300, 2]), np.array([4, 1, 9]))
    one, two, norm = model.log_probabilities()
    for before, earlier in ((0, 0), (0, 5), (7, 300)):
        logs = one[before] + two[earlier] + norm[before * neural_score.OUTPUTS + earlier]
        assert abs((10.0 ** logs).sum() - 1) < 1e-4


def test_nothing_to_learn_from(spark):
    got = scores(spark, [(1, "a b"), (2, None)], F.lit(None).cast("boolean"))
    assert sorted((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in got) == [(1, 3, 0, 0, 0.0), (2, 1, 0, 0, 0.0)]
    assert all(r.score < 0 for r in got)
    assert scores(spark, [], F.lit(True)) == []
