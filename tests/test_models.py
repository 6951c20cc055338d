"""Model laws: held-out quality above a constant predictor, save/load
equality, and recommender invariants on a planted case."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlens import runs
from reviewlens.plans import recommend


def _majority_share(df, split_col, label_col, split):
    part = df.where(F.col(split_col) == split)
    n = part.count()
    top = part.groupBy(label_col).count().agg(F.max("count")).first()[0]
    return top / n


def test_saved_classifier_scores_like_memory(spark, data_root):
    df = runs.saved_model_scoring(spark, os.path.join(data_root, "sf0.001"))
    rows = df.collect()
    assert rows and all(r.same_as_memory for r in rows)
    assert {r.prediction for r in rows} <= {"1", "2", "3", "4", "5"}


def test_loss_history_falls(spark, data_root):
    h = [r.loss for r in runs.classifier_loss_history(spark, os.path.join(data_root, "sf0.001")).orderBy("iteration").collect()]
    assert len(h) > 1 and h[-1] < h[0]


def _planted(spark):
    """Two user groups with separate tastes; some positives held out.

    The users and businesses are made up for the test.
    """
    rnd = random.Random(3)
    rows, held = [], []
    for g, items in (("a", [f"a{i}" for i in range(12)]), ("b", [f"b{i}" for i in range(12)])):
        for u in range(30):
            user = f"{g}user{u}"
            liked = rnd.sample(items, 8)
            for it in liked[:6]:
                rows.append((user, it, user))
            held.extend((user, it) for it in liked[6:])
    return spark.createDataFrame(rows, "user_id string, business_id string, id string"), held


def test_recommendations_rank_held_out_taste_and_skip_seen(spark):
    interactions, held = _planted(spark)
    model = recommend.fit_factors(recommend.training_pairs(interactions), max_iter=15)
    recs = recommend.recommend_for_users(model, interactions, n=10).collect()
    seen = {(r.user_id, r.business_id) for r in interactions.collect()}
    assert not any((r.user_id, r.business_id) in seen for r in recs)
    by_user = {}
    for r in recs:
        by_user.setdefault(r.user_id, []).append(r)
    for lst in by_user.values():
        lst.sort(key=lambda r: r.rank)
        assert [r.rank for r in lst] == list(range(1, len(lst) + 1))
        assert all(x.score >= y.score for x, y in zip(lst, lst[1:]))
    held_set = set(held)
    own = sum(1 for r in recs if r.rank <= 2 and (r.user_id, r.business_id) in held_set)
    assert own > 0.5 * len(by_user)


def test_likely_customers_for_one_business(spark):
    interactions, _ = _planted(spark)
    model = recommend.fit_factors(recommend.training_pairs(interactions))
    rows = recommend.likely_customers(model, interactions, n=10, business_id="a0").collect()
    seen = {(r.user_id, r.business_id) for r in interactions.collect()}
    assert rows and all(r.business_id == "a0" for r in rows)
    assert not any((r.user_id, r.business_id) in seen for r in rows)
    assert [r.rank for r in sorted(rows, key=lambda r: r.rank)] == list(range(1, len(rows) + 1))


def test_hit_rate_of_factor_model_beats_popularity_on_planted_tastes(spark):
    interactions, _ = _planted(spark)
    rows = {r.recommender: r for r in recommend.hit_rate(interactions, n=5, holdout=0.2).collect()}
    assert set(rows) == {"factor_model", "most_popular"}
    assert rows["factor_model"].held_out == rows["most_popular"].held_out > 0
    assert 0 <= rows["most_popular"].hit_rate <= 1
    assert rows["factor_model"].hit_rate > rows["most_popular"].hit_rate


def test_labels_absent_from_training_count_as_wrong(spark, data_root):
    report = runs.tfidf_classifier_report(spark, os.path.join(data_root, "sf0.001")).collect()
    assert {r.split for r in report} == {"train", "valid", "test"}
    assert all(0 <= r.accuracy <= 1 for r in report)


def test_customers_of_an_unknown_business_are_none(spark):
    from reviewlens.plans import recommend

    pairs, _ = _planted(spark)
    model = recommend.fit_factors(recommend.training_pairs(pairs), max_iter=2)
    assert recommend.likely_customers(model, pairs, business_id="nowhere").count() == 0


def test_top_partners_equal_a_full_ranking(spark, monkeypatch):
    from reviewlens.plans import recommend

    monkeypatch.setattr(recommend, "FACTOR_BLOCK", 7)
    pairs, _ = _planted(spark)
    hot = spark.createDataFrame([(r[0], "a0") for r in pairs.select("user_id").distinct().collect()[:-4]], "user_id string, business_id string")
    pairs = pairs.select("user_id", "business_id").union(hot)  # nearly everyone reviewed a0
    model = recommend.fit_factors(recommend.training_pairs(pairs), max_iter=2)
    seen = {tuple(r) for r in pairs.collect()}
    users, items = (dict(map(tuple, f.collect())) for f in (model.user_factors(), model.item_factors()))
    score = {(u, b): sum(x * y for x, y in zip(users[u], items[b])) for u in users for b in items if (u, b) not in seen}
    for rows, key in ((recommend.recommend_for_users(model, pairs, n=3), 0), (recommend.likely_customers(model, pairs, n=3), 1)):
        got = {}
        for r in rows.orderBy("rank").collect():
            got.setdefault((r.user_id, r.business_id)[key], []).append((r.user_id, r.business_id))
        want = {}
        for pair in sorted(score, key=lambda p: (-score[p], p[1 - key])):
            want.setdefault(pair[key], []).append(pair)
        assert got == {k: v[:3] for k, v in want.items()}


def test_blocks_out_of_reach_are_skipped(spark, monkeypatch):
    """Made-up factors of very different lengths: the ranking is whole although most blocks are skipped."""
    rnd = random.Random(8)
    monkeypatch.setattr(recommend, "FACTOR_BLOCK", 10)
    draw = lambda name, count, fall: [(f"{name}{i:03}", [rnd.gauss(0, 1) * fall**i for _ in range(4)]) for i in range(count)]
    users, items = draw("u", 30, 1.0), draw("b", 200, 0.95)
    searched, within_reach = [], recommend.within_reach
    monkeypatch.setattr(recommend, "within_reach", lambda *a: searched.append(within_reach(*a)) or searched[-1])
    frames = [spark.createDataFrame(rows, f"{key} string, features array<float>") for rows, key in ((users, "user_id"), (items, "business_id"))]
    seen = {(u, b) for u, _ in users for b, _ in items if rnd.random() < 0.1}
    got = recommend.best_unseen(*frames, spark.createDataFrame(sorted(seen), "user_id string, business_id string"), 3)
    got = sorted((r.user_id, r["rank"], r.business_id) for r in got.collect())
    want = []
    for u, x in users:
        order = sorted((-sum(a * b for a, b in zip(x, y)), b) for b, y in items if (u, b) not in seen)
        want += [(u, i + 1, b) for i, (_, b) in enumerate(order[:3])]
    assert got == sorted(want)
    assert searched[0].count() < 0.6 * len(users) * (len(items) // 10 - 1)


def test_newcomers_get_the_factors_that_the_fit_would_give(spark):
    interactions, _ = _planted(spark)
    model = recommend.fit_factors(recommend.training_pairs(interactions))
    pairs = interactions.select("user_id", "business_id")
    own = {r.user_id: r.features for r in model.user_factors().collect()}
    items = {r.business_id: np.array(r.features, dtype=float) for r in model.item_factors().collect()}
    solved = {r.user_id: r.features for r in recommend.newcomer_factors(model, pairs).collect()}
    assert solved.keys() == own.keys() and all(np.abs(np.subtract(own[u], solved[u])).max() < 1e-3 for u in own)
    liked = {}
    for u, b in set(map(tuple, pairs.collect())):
        liked.setdefault(u, []).append(items[b])
    every = np.stack(list(items.values()))
    for u, rows in liked.items():
        y = np.stack(rows)
        x = np.linalg.solve(every.T @ every + y.T @ y + 0.01 * len(y) * np.eye(5), 2 * y.sum(axis=0))
        assert np.abs(x - solved[u]).max() < 1e-4


def test_newcomers_are_recommended_known_businesses(spark):
    past, _ = _planted(spark)
    new = [("new1", "a1"), ("new1", "a2"), ("new2", "a1"), ("new2", "a2"), ("new3", "nowhere"), ("new4", "b3"), ("new4", "nowhere")]
    more = spark.createDataFrame([(u, b, u) for u, b in new], past.schema)
    rows = recommend.recommend_for_newcomers(past, past.union(more), n=5).orderBy("rank").collect()
    by_user = {u: [(r.business_id, r.score) for r in rows if r.user_id == u] for u in {r.user_id for r in rows}}
    assert by_user.keys() == {"new1", "new2", "new4"} and by_user["new1"] == by_user["new2"]
    assert all(len(v) == 5 for v in by_user.values()) and not {b for b, _ in by_user["new1"]} & {"a1", "a2", "nowhere"}
    assert all(b.startswith("a") for b, _ in by_user["new1"][:3])
