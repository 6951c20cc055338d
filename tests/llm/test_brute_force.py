"""Language paths, the packing rule and compiled quality rules against plain versions."""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlens.llm import language, packing, quality


def _best_total(scores):
    """Highest total over every possible labelling, each switch costing the penalty."""
    totals = [
        sum(scores[t][k] for t, k in enumerate(labels)) - language.SWITCH_PENALTY * sum(a != b for a, b in zip(labels, labels[1:]))
        for labels in itertools.product(range(scores.shape[1]), repeat=len(scores))
    ]
    return max(totals, default=0.0)


def test_language_path_is_the_best_of_all():
    rng = np.random.default_rng(5)
    lengths = [0, 1, 6, 3, 0, 7, 7, 2]
    starts = np.cumsum([0, *lengths])
    scores = rng.normal(0, 15, (starts[-1], 3))
    model = language.LanguageModel(["a", "b", "c"], np.zeros((0, 3)), np.zeros((0, 3)))
    labels = model.path(scores, starts)
    switched = 0
    for a, b in zip(starts, starts[1:]):
        own, changes = labels[a:b], int((np.diff(labels[a:b]) != 0).sum())
        total = scores[np.arange(a, b), own].sum() - language.SWITCH_PENALTY * changes
        assert total == pytest.approx(_best_total(scores[a:b]))
        switched += changes
    assert switched  # the case has texts of several languages


def test_each_piece_goes_where_the_sum_of_squares_is_smallest():
    rnd, capacity = random.Random(7), 24
    for _ in range(30):
        lengths = sorted((rnd.randint(1, capacity) for _ in range(60)), reverse=True)
        bins, offsets = packing.sum_of_squares(np.array(lengths), capacity)
        gaps = {}

        def squares(after):
            open_gaps = [g for g in after.values() if g]
            return sum(open_gaps.count(g) ** 2 for g in set(open_gaps))

        for size, chosen, offset in zip(lengths, bins.tolist(), offsets.tolist()):
            choices = {b: squares(gaps | {b: g - size}) for b, g in gaps.items() if g >= size}
            assert (chosen in choices) == bool(choices)  # a new sequence only when none has room
            assert not choices or choices[chosen] == min(choices.values())
            assert offset == capacity - gaps.get(chosen, capacity)
            gaps[chosen] = gaps.get(chosen, capacity) - size


def test_compiled_rules_score_like_plain_python(spark):
    rules = [
        ((("words", ">", 3.0), ("digit_share", "<=", 0.1)), 1.5),
        ((("capital_share", ">", 0.2),), -2.0),
        ((("exclamations_per_word", "<=", 0.5), ("lines", ">", 1.0)), 0.7),
    ]
    texts = [None, "", "One two three four five.", "ABC DEF", "a 1 2 3 4 5 6", "Stop! Go! Now!", "first line here\nsecond line there", "x" * 50_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = quality.with_ratios(docs, "doc_id").select("stats.*", quality.RuleEnsemble(rules, -0.3).score().alias("score")).collect()
    assert len(got) == len(texts)
    for row in got:
        holds = lambda name, sign, value: row[name] <= value if sign == "<=" else row[name] > value
        total = -0.3 + sum(w for conditions, w in rules if all(holds(*c) for c in conditions))
        assert row.score == pytest.approx(1 / (1 + math.exp(-total)))
    assert len({round(r.score, 6) for r in got}) > 3


def test_labels_that_no_statistic_explains_give_their_share(spark):
    docs = spark.createDataFrame([(i, "the same words") for i in range(400)], "doc_id bigint, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("quality"))
    used = labels.where(F.crc32(F.col("doc_id").cast("string")) % 5 != 0).agg(F.avg("quality")).first()[0]
    model = quality.fit_quality(docs, labels)
    scores = {round(r[0], 6) for r in quality.with_ratios(docs, "doc_id").select(model.score()).collect()}
    assert scores == {round(used, 6)}
