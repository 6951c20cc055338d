"""Fingerprint groups compared with all pairs.  All texts and fingerprints are made up for the tests."""

import random

import numpy as np
import xxhash

from reviewlens.llm import simhash
from reviewlens.llm.components import connected_components
from reviewlens.llm.simhash import close_fingerprints, fingerprint, fuzzy_keys, near_duplicates
from tests.llm.test_documents import ODD, _texts, empty, odd


def _groups(fingerprints):
    parent = {f: f for f in fingerprints}

    def find(f):
        while parent[f] != f:
            f = parent[f]
        return f

    values = np.array(sorted(parent), dtype=np.uint64)
    for f in values:
        for g in values[np.bitwise_count(values ^ f) <= 3]:
            a, b = find(int(f)), find(int(g))
            parent[max(a, b)] = min(a, b)
    return {f: find(f) for f in parent}


def test_fingerprint_is_the_majority_of_all_shingle_hashes():
    for text in ["One two THREE four\nfive one two three", "a b", "x"]:
        words = text.lower().split()
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        assert fingerprint(text) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(None) == fingerprint(" \n") == 0


def test_neighbours_share_a_key():
    rng = np.random.default_rng(1)
    a = rng.integers(0, 2**64, 20_000, dtype=np.uint64)
    b = a.copy()
    for _ in range(3):
        b ^= np.uint64(1) << rng.integers(0, 64, len(a), dtype=np.uint64)
    held, asked = fuzzy_keys(a)[:, :, :1], fuzzy_keys(b)
    assert (held == asked).any(axis=(1, 2)).all()


def test_groups_equal_all_pairs_also_under_crowded_keys(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CROWDED", 5)
    rnd = random.Random(3)
    known = [rnd.getrandbits(64) for _ in range(40)]
    for _ in range(700):  # chains and a crowd around the first one
        f = rnd.choice(known[:1] * 20 + known)
        for bit in rnd.sample(range(64), rnd.choice([1, 2, 3, 4])):
            f ^= 1 << bit
        known.append(f)
    want = _groups(known)
    signed = lambda f: f - 2**64 if f >= 2**63 else f
    points = spark.createDataFrame([(signed(f),) for f in set(known)], "fp bigint")
    got = {r.node: r.component for r in connected_components(close_fingerprints(points)).collect()}
    same = {}
    for f, group in want.items():
        same.setdefault(group, set()).add(got.get(signed(f), signed(f)))
    assert all(len(names) == 1 for names in same.values()) and len({n for s in same.values() for n in s}) == len(same)


def test_documents_are_named_by_the_smallest_linked_id(spark, odd, empty):
    base = _texts(4, 1, 400)[0]
    rows = [(9, base), (4, base.upper()), (7, base + " end"), (5, "other words stand here"), (6, None), (3, ""), (8, "other words stand here")]
    got = {r.doc_id: r for r in near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)).collect()}
    prints = {i: fingerprint(t) for i, t in rows}
    names = {f: min(i for i, g in prints.items() if want == _groups(prints.values())[g]) for f, want in _groups(prints.values()).items()}
    assert {i: r.component_id for i, r in got.items()} == {i: names[f] for i, f in prints.items()}
    assert got[6].component_id == 3 and got[9].component_id == 4 and got[8].component_id == 5
    assert near_duplicates(odd).count() == len(ODD) and near_duplicates(empty).count() == 0
