"""Hash trees and proofs compared with a plain recursion.  All rows are made up for the tests."""

from hashlib import sha256

from pyspark.sql import functions as F

from reviewlens.llm.manifest import build_manifest, digest_of
from reviewlens.llm.queries import verified_documents
from tests.llm.test_documents import ODD, empty, odd


def _h(text):
    return sha256(text.encode()).hexdigest()


def _root(nodes, proofs):
    """Root of a list of nodes; every leaf's siblings are added to ``proofs``."""
    owners = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for at in range(0, len(nodes), 8):
            for i in range(at, min(at + 8, len(nodes))):
                for leaf in owners[i]:
                    proofs[leaf] += "".join(nodes[at:i] + nodes[i + 1 : at + 8])
        owners = [sum(owners[at : at + 8], []) for at in range(0, len(nodes), 8)]
        nodes = [_h("".join(nodes[at : at + 8])) for at in range(0, len(nodes), 8)]
    return nodes[0]


def test_every_proof_equals_a_plain_recursion(spark):
    langs = [None, "é", "en", "de", "z"] + [f"l{i}" for i in range(9)]
    sizes = [1, 9, 1400, 513, 64] + [2] * 9
    rows, leaves = [], {}
    for lang, size in zip(langs, sizes):
        for _ in range(size):
            i = len(rows) * 7 % 10_007
            text = None if i % 11 == 0 else f"Text {i}"
            rows.append((i, None if i % 5 else "web", lang, i if i % 3 else None, text))
            parts = [str(i), *rows[-1][1:]]
            leaves.setdefault(lang, []).append((i, _h("".join("-" if p is None else f"{len(str(p).encode())}:{p}" for p in parts))))
    want, subroots, order = {}, [], sorted(leaves, key=lambda x: (x is not None, (x or "").encode()))
    for lang in order:
        nodes = sorted(leaves[lang])
        proofs = [""] * len(nodes)
        subroots.append(_root([n for _, n in nodes], proofs))
        for (i, leaf), proof in zip(nodes, proofs):
            want[i] = (leaf, lang, proof)
    tops = [""] * len(order)
    root = _root(list(subroots), tops)
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, lang string, n_chars bigint, text string").repartition(5)
    got = verified_documents(docs.withColumn("found", F.when(F.col("doc_id") % 2 == 0, F.lower("text")).otherwise(F.col("text"))), "found")
    got = {r.doc_id: r for r in got.collect()}
    assert len(got) == len(rows)
    for i, (leaf, lang, proof) in want.items():
        r, at = got[i], order.index(lang)
        assert (r.leaf, r.subroot, r.root, r.proof_sha256) == (leaf, subroots[at], root, _h(proof + tops[at]))
        assert r.verified == (i % 2 == 1 or i % 11 == 0) == (r.folded_root == root)


def test_manifest_of_odd_rows(odd, empty):
    odd, empty = (df.withColumn("n_chars", F.length("text")) for df in (odd, empty))
    got = verified_documents(odd).collect()
    assert len(got) == len(ODD) and all(r.verified for r in got)
    again = verified_documents(odd.repartition(3)).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))
    assert verified_documents(empty).count() == 0
    one = odd.where("doc_id = 1")
    alone = build_manifest(one, "doc_id", "lang", digest_of("doc_id"))
    assert alone.root == _h("1:1") and verified_documents(one).first().verified
