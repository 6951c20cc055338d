"""Operators against brute-force results, on several partitionings."""

# Every business, user, review, tip and text line built here is made up for the tests.

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlens.operators import dense_ids, lookup, ordered_index, rank_within_group
from reviewlens.plans import recommend, text


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_ordered_index_matches_sorted_positions(spark, parts):
    rnd = random.Random(parts)
    rows = [(rnd.randint(0, 5), f"k{i:03d}") for i in range(200)]
    df = spark.createDataFrame(rows, "v int, k string").repartition(parts)
    got = {r.k: r.position for r in ordered_index(df, [F.desc("v"), F.asc("k")]).collect()}
    want = {k: i + 1 for i, (v, k) in enumerate(sorted(rows, key=lambda x: (-x[0], x[1])))}
    assert got == want


def test_dense_ids_are_consecutive_and_unique(spark):
    df = spark.createDataFrame([(f"u{i % 37}",) for i in range(300)], "user_id string").repartition(5)
    ids = dense_ids(df, "user_id", "uidx").collect()
    assert sorted(r.uidx for r in ids) == list(range(37))
    assert len({r.user_id for r in ids}) == 37


def test_rank_within_group_spreads_a_hot_group(spark):
    rows = [("hot", i) for i in range(500)] + [("cold", i) for i in range(5)] + [(None, 1), (None, 2)]
    df = spark.createDataFrame(rows, "g string, x int").repartition(6)
    got = {(r.g, r.x): r.rank for r in rank_within_group(df, ["g"], [F.desc("x")], "rank").collect()}
    assert got[("hot", 499)] == 1 and got[("hot", 0)] == 500
    assert got[("cold", 4)] == 1 and got[(None, 2)] == 1 and got[(None, 1)] == 2


def test_token_lookups_with_repeated_and_absent_tokens(spark):
    corpus = spark.createDataFrame(
        [(1, ["a", "the", "b", "a"]), (2, []), (3, ["the"]), (4, ["zz", 'q"\\']), (5, None)], "text_id bigint, tokens array<string>"
    )
    stop = spark.createDataFrame([("the",), ("the",), (None,)], "word string")
    stems = spark.createDataFrame([("a", "B"), ("a", "A"), ('q"\\', "q"), (None, "x")], "token string, stem string")
    vocab = spark.createDataFrame([("b", 2), ("b", 7)], "token string, id int")
    dropped = lookup.drop_listed_tokens(corpus, "tokens", stop, "word", "d")
    stemmed = lookup.replace_listed_tokens(dropped, "d", stems, "token", "stem", "s")
    coded = lookup.encode_listed_tokens(stemmed, "s", vocab, "token", "id", 1, "ids")
    assert sorted((r.text_id, r.d, r.s, r.ids) for r in coded.collect()) == [
        (1, ["a", "b", "a"], ["A", "b", "A"], [1, 2, 1]),
        (2, [], [], []),
        (3, [], [], []),
        (4, ["zz", 'q"\\'], ["zz", "q"], [1, 1]),
        (5, None, None, None),
    ]


def test_balanced_corpus_splits_with_every_label_near_its_share(spark):
    from reviewlens.plans import text

    rows = spark.range(4000).selectExpr("id AS text_id", "'t' AS text", "CAST(IF(id % 4 = 0, 1, 2) AS STRING) AS label")
    balanced = text.balance_classes(rows)
    counts = {(r.label, r.split): r["count"] for r in balanced.join(text.split_corpus(balanced), "text_id").groupBy("label", "split").count().collect()}
    assert all(abs(counts[(label, split)] / 1000 - share) < 0.06 for label in "12" for split, share in (("train", 0.2), ("valid", 0.4), ("test", 0.4)))


def _brute_negatives(pairs):
    from collections import Counter

    pop = Counter(b for _, b in pairs)
    order = sorted(pop, key=lambda b: (-pop[b], b))
    seen = {}
    for u, b in set(pairs):
        seen.setdefault(u, set()).add(b)
    out = set()
    for u, items in seen.items():
        unseen = [b for b in order if b not in items][: len(items)]
        out.update((u, b) for b in unseen)
    return out


@pytest.mark.parametrize("block", [1, 2, 4096])
def test_negative_samples_match_brute_force(spark, block):
    rnd = random.Random(block)
    pairs = [(f"u{rnd.randint(0, 12)}", f"b{int(rnd.paretovariate(1.2)) % 25}") for _ in range(220)]
    pairs += [("heavy", f"b{i}") for i in range(20)]
    df = spark.createDataFrame([(u, b, u) for u, b in pairs], "user_id string, business_id string, id string")
    got = {(r.user_id, r.business_id) for r in recommend.negative_samples(df, block=block).collect()}
    assert got == _brute_negatives(pairs)


def test_negative_samples_popularity_example(spark):
    # Popularity A > B > C > D; one user saw A and C, another saw everything.
    pairs = [("p", "A")] * 4 + [("q", "B")] * 3 + [("r", "C")] * 2 + [("s", "D")]
    pairs += [("x", "A"), ("x", "C")] + [("all", b) for b in "ABCD"]
    df = spark.createDataFrame([(u, b, u) for u, b in pairs], "user_id string, business_id string, id string")
    got = {(r.user_id, r.business_id) for r in recommend.negative_samples(df).collect()}
    assert {b for u, b in got if u == "x"} == {"B", "D"}
    assert not any(u == "all" for u, _ in got)


def test_balanced_corpus_has_equal_classes_and_is_reproducible(spark):
    rows = [(i, f"t{i}", "5" if i % 10 < 7 else str(i % 3 + 1)) for i in range(400)] + [(1000, None, "1"), (1001, "x", None)]
    df = spark.createDataFrame(rows, "text_id bigint, text string, label string").repartition(5)
    a = text.balance_classes(df, seed=7)
    counts = {r.label: r["count"] for r in a.groupBy("label").count().collect()}
    assert len(set(counts.values())) == 1 and set(counts) == {"1", "2", "3", "5"}
    b = text.balance_classes(df.repartition(2), seed=7)
    assert sorted(r.text_id for r in a.collect()) == sorted(r.text_id for r in b.collect())


def test_split_depends_only_on_key(spark):
    df = spark.createDataFrame([(i,) for i in range(20000)], "text_id bigint")
    a = text.split_corpus(df).groupBy("split").count().collect()
    shares = {r.split: r["count"] / 20000 for r in a}
    assert abs(shares["train"] - 0.2) < 0.01 and abs(shares["valid"] - 0.4) < 0.01
    x = sorted(text.split_corpus(df.repartition(3)).collect())
    y = sorted(text.split_corpus(df.repartition(11)).collect())
    assert x == y


def test_sampled_corpus_is_near_balanced_and_reproducible(spark):
    sizes = {"5": 1200, "3": 500, "1": 300}
    rows, i = [], 0
    for label, n in sizes.items():
        for _ in range(n):
            rows.append((i, f"text {i}", label))
            i += 1
    df = spark.createDataFrame(rows, "text_id bigint, text string, label string")
    a = text.sample_balanced_corpus(df, seed=11)
    counts = {r.label: r["count"] for r in a.groupBy("label").count().collect()}
    assert all(abs(c - 300) <= 0.05 * 300 + 30 for c in counts.values()) and set(counts) == set(sizes)
    b = text.sample_balanced_corpus(df.repartition(3), seed=11)
    assert sorted(r.text_id for r in a.collect()) == sorted(r.text_id for r in b.collect())


@pytest.mark.parametrize("block", [1, 3, 4096])
def test_popular_unseen_fixed_count_matches_brute_force(spark, block):
    from collections import Counter

    rnd = random.Random(40 + block)
    pairs = [(f"u{rnd.randint(0, 9)}", f"b{int(rnd.paretovariate(1.1)) % 18}") for _ in range(150)]
    df = spark.createDataFrame([(u, b, u) for u, b in pairs], "user_id string, business_id string, id string")
    got = {(r.user_id, r.business_id, r.rank) for r in recommend.popular_unseen(df, 3, block=block).collect()}
    pop = Counter(b for _, b in pairs)
    order = sorted(pop, key=lambda b: (-pop[b], b))
    seen = {}
    for u, b in pairs:
        seen.setdefault(u, set()).add(b)
    want = {(u, b, i + 1) for u, items in seen.items() for i, b in enumerate([b for b in order if b not in items][:3])}
    assert got == want


def test_products_are_summed_in_the_order_of_the_factors():
    rnd = np.random.default_rng(4)
    a, b = rnd.normal(size=(5, 3)), rnd.normal(size=(7, 3))
    want = [[x[0] * y[0] + x[1] * y[1] + x[2] * y[2] for y in b] for x in a]
    assert (recommend.products(a, np.ascontiguousarray(b.T)) == want).all()


def test_highest_scores_of_every_row():
    scores = np.random.default_rng(5).integers(-6, 6, (50, 40)).astype(float)
    scores[scores == -6] = -np.inf
    scores[0, 3:] = -np.inf
    for n in (1, 7, 60):
        want = [(i, j) for i, row in enumerate(scores) for j in np.argsort(-row, kind="stable")[:n] if row[j] > -np.inf]
        assert list(zip(*recommend.highest(scores, n))) == want
