"""Word vectors of a made-up corpus with two topics."""

import random

import numpy as np

from reviewlens.plans.word_vectors import fit_word_vectors, neighbour_counts


def test_counts_cover_both_sides(spark):
    corpus = spark.createDataFrame([(1, list("abcdefga")), (2, ["a", "b"])], "text_id bigint, tokens array<string>")
    got = {(r.word, r.near): r.n for r in neighbour_counts(corpus).collect()}
    assert got == {(w, n): 1 for w, near in (("d", "abcefg"), ("e", "bcdfga")) for n in near}


def test_words_of_one_topic_lie_near_each_other(spark):
    rnd = random.Random(6)
    topics = {t: [f"{t}{i}" for i in range(15)] for t in ("food", "car")}
    texts = [[rnd.choice([*topics[t], "the"]) for _ in range(30)] for t in ("food", "car") for _ in range(60)]
    corpus = spark.createDataFrame(list(enumerate(texts)), "text_id bigint, tokens array<string>")
    vectors = {r.word: r.vector.toArray() for r in fit_word_vectors(corpus, size=8).collect()}
    assert vectors.keys() == {*topics["food"], *topics["car"], "the"}
    unit = {w: v / np.linalg.norm(v) for w, v in vectors.items()}
    for topic, other in (("food", "car"), ("car", "food")):
        for w in topics[topic]:
            own = np.mean([unit[w] @ unit[x] for x in topics[topic] if x != w])
            assert own > np.mean([unit[w] @ unit[x] for x in topics[other]]) + 0.2
