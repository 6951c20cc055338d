"""Run search compared with all periods at all places.  All texts are made up for the tests."""

import random

import numpy as np

from reviewlens.llm.periodic import SquareCatcher, periodic_runs
from reviewlens.llm.queries import run_digests
from tests.llm.test_documents import ODD, empty, odd


def _runs(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            stretch = words[start : end + period]
            smaller = any(all(x == y for x, y in zip(stretch, stretch[p:])) for p in range(1, period))
            if end > start and len(stretch) >= max(6, 4 * period) and not smaller:
                found.append((start, len(stretch), period))
            start = end + 1
    return sorted(found)


def _sequences(seed, count):
    rnd = random.Random(seed)
    for _ in range(count):
        words, length = [], rnd.choice([5, 20, 60, 120])
        while len(words) < length:
            part = [rnd.randrange(rnd.choice([1, 2, 3])) for _ in range(rnd.randrange(1, 12))]
            words += part * rnd.choice([1, 1, 2, 4, 5, 9]) + part[: rnd.randrange(len(part) + 1)]
        yield words


def test_runs_equal_brute_force_whatever_is_appended_at_a_time():
    rnd, total = random.Random(2), 0
    for words in _sequences(1, 400):
        want = _runs(words)
        for step in (1, rnd.randrange(2, 30), len(words)):
            catcher = SquareCatcher()
            for at in range(0, len(words), step):
                catcher.append(np.array(words[at : at + step]))
            assert catcher.runs() == want
        total += len(want)
    assert total > 400


def test_documents_collapse_to_the_first_period(spark):
    texts = ["x  la la\nla la la la y", "a b c a b c a b c a b c", "a b c a b c a b c a b", "one two"]
    rows = {r.doc_id: r for r in periodic_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()}
    assert [rows[i].collapsed for i in range(4)] == ["x la y", "a b c", "a b c a b c a b c a b", "one two"]
    assert [[tuple(r) for r in rows[i].runs] for i in range(4)] == [[(1, 6, 1)], [(0, 12, 3)], [], []]


def test_run_digests_of_odd_rows(odd, empty):
    got = run_digests(periodic_runs(odd)).collect()
    assert len(got) == len(ODD) and all(r.runs_sha256 and r.collapsed_sha256 for r in got)
    by_id = {r.doc_id: r for r in got}
    assert (by_id[1].n_runs, by_id[1].start, by_id[1].exponent_milli) == (0, None, None)
    assert (by_id[7].n_runs, by_id[7].start, by_id[7].length, by_id[7].period, by_id[7].exponent_milli) == (1, 0, 30_000, 1, 30_000_000)
    assert periodic_runs(empty).count() == 0
