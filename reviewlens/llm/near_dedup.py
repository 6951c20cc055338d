"""Near-duplicate documents by circulant MinHash.

Two permutations give a whole signature: the first scatters a document's
shingles over a ring, the second assigns values to the ring's places, and
shifting it by one place gives the next coordinate.  Documents that agree
in a band of coordinates are compared on their full shingle sets, and
linked documents form groups of which one stays.

Texts with equal shingle sets are joined first, so a passage copied a
million times enters the search once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.components import connected_components
from reviewlens.llm.shingles import mix, shingle_sets
from reviewlens.session import materialize, staged

BANDS = 28
ROWS = 5  # a pair at similarity 0.8 shares no band once in 65,000 times
_RING = 1 << 20
# All texts of a bucket are compared with the one that has most in common with
# others.  Of up to so many texts, all pairs that this leaves unlinked are then
# compared; in a larger bucket, those outside its main group with every member.
ALL_PAIRS = 48
# Texts of a large bucket that one task compares at a time.
BLOCK_TEXTS = 2_000


def _ring() -> np.ndarray:
    """Row p holds the values that place p has in each shift of the permutation."""
    values = np.random.default_rng(7).permutation(_RING).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate((values, values[: BANDS * ROWS])), BANDS * ROWS)


def signature(shingles: np.ndarray, ring: np.ndarray) -> np.ndarray:
    """Smallest value of the shingles' places under every shift."""
    places = (mix(shingles ^ np.uint64(0x5851F42D4C957F2D)) >> np.uint64(44)).astype(np.int64)
    return np.minimum.reduce([ring[places[i : i + 4096]].min(axis=0) for i in range(0, len(places), 4096)])


def profiles(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, n_shingles, set_a, set_b, bands) of every row with an id.

    The two 64-bit sums identify the shingle set.
    """

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ring = _ring()
        factors = np.random.default_rng(11).integers(0, 2**63, (BANDS, ROWS), dtype=np.uint64) | np.uint64(1)
        for batch in batches:
            for at in range(0, len(batch), 300):
                part = batch.iloc[at : at + 300]
                rows = []
                for s in shingle_sets(part["text"].tolist(), shingle_words):
                    bands = None
                    if len(s):
                        coordinates = signature(s, ring).reshape(BANDS, ROWS).astype(np.uint64)
                        bands = mix((coordinates * factors).sum(axis=1, dtype=np.uint64)).view(np.int64)
                    sums = (mix(s).sum(dtype=np.uint64), mix(~s).sum(dtype=np.uint64))
                    rows.append((len(s), *[int(x.view(np.int64)) for x in sums], bands))
                out = pd.DataFrame(rows, columns=["n_shingles", "set_a", "set_b", "bands"])
                yield out.assign(doc_id=part["doc_id"].to_numpy())[["doc_id", *out.columns]]

    rows = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    return rows.mapInPandas(build, "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>")


def confirmed(pairs: DataFrame, docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Those of the staged ``pairs`` (a, b) whose full shingle sets are similar enough.

    Only texts that stand in a pair are moved.
    """
    asked = staged(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    texts = docs.select("doc_id", "text").join(asked, "doc_id", "left_semi")
    with_a = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    both = with_a.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 300):
                part = batch.iloc[at : at + 300]
                # A centre's text stands in many pairs in a row.
                texts = pd.unique(pd.concat([part["text_a"], part["text_b"]])).tolist()
                sets = dict(zip(texts, shingle_sets(texts, shingle_words)))
                keep = []
                for x, y in zip(part["text_a"], part["text_b"]):
                    x, y = sets[x], sets[y]
                    common = len(np.intersect1d(x, y, assume_unique=True))
                    keep.append(100 * common >= percent * (len(x) + len(y) - common))
                yield part.loc[keep, ["a", "b"]]

    return both.mapInPandas(compare, "a bigint, b bigint")


def _fitting(pairs: DataFrame, percent: int) -> DataFrame:
    """Distinct (a, b) of the rows (node, size, other, other_size) whose sizes allow a link."""
    fits = 100 * F.least("size", "other_size") >= percent * F.greatest("size", "other_size")
    pairs = pairs.where((F.col("node") != F.col("other")) & fits)
    return pairs.select(F.greatest("node", "other").alias("a"), F.least("node", "other").alias("b")).distinct()


def pairs_with_hubs(buckets: DataFrame, percent: int) -> DataFrame:
    """Each bucket's heaviest member with all its others, from (band, node, size, members, weight) rows.

    ``weight`` is how many texts a node meets in its buckets; the heaviest
    member stands near the middle of its copies, so these few pairs link
    most of a group.
    """
    hubs = buckets.groupBy("band").agg(F.max(F.struct("weight", "node", "size")).alias("m"))
    return _fitting(buckets.join(hubs.select("band", F.col("m.node").alias("other"), F.col("m.size").alias("other_size")), "band"), percent)


def pairs_between_groups(buckets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """All pairs in buckets of up to ALL_PAIRS texts that ``groups`` (node, component) doesn't join yet."""
    rows = buckets.where(F.col("members").between(3, ALL_PAIRS)).join(groups, "node", "left")
    rows = rows.select("band", "node", "size", F.coalesce("component", "node").alias("group"))
    split = rows.groupBy("band").agg(F.min("group").alias("first"), F.max("group").alias("last")).where("first != last")
    rows = rows.join(split.select("band"), "band", "left_semi")
    others = rows.select("band", F.col("node").alias("other"), F.col("size").alias("other_size"), F.col("group").alias("other_group"))
    return _fitting(rows.join(others, "band").where("group < other_group"), percent)


def outside_links(buckets: DataFrame, groups: DataFrame, docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links (a, b) between a large bucket's members outside its main group and all its others.

    Both sides are dealt in blocks, so a bucket of any size is shared out
    over many tasks.  One link to each group is enough.
    """
    large = buckets.where(F.col("members") > ALL_PAIRS).select("band", "node", "members")
    large = large.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node")).drop("component")
    sizes = large.groupBy("band", "group").agg(F.count("*").alias("n"))
    main = sizes.groupBy("band").agg(F.max(F.struct("n", "group")).alias("m"), F.sum("n").alias("all"))
    main = main.where("m.n < all").select("band", F.col("m.group").alias("main"), (F.col("all") - F.col("m.n")).alias("outside"))
    texts = docs.select(F.col("doc_id").alias("node"), "text")
    rows = large.join(main, "band").join(texts, "node")
    parts = lambda n: F.ceil(F.col(n) / BLOCK_TEXTS).cast("int")
    own = lambda n: F.pmod(F.xxhash64("node"), parts(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), parts(n) - 1))
    members = rows.select("band", "node", "group", "text", own("members").alias("i"), every("outside").alias("j"))
    outsiders = rows.where("group != main").select("band", "node", "group", "text", every("members").alias("i"), own("outside").alias("j"))

    def compare(all_rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        links = []
        if len(all_rows) and len(asked):
            sets = list(shingle_sets(all_rows["text"].tolist(), shingle_words))
            nodes, group, sizes = all_rows["node"].to_numpy(), all_rows["group"].to_numpy(), np.array([len(s) for s in sets])
            shingles, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
            order = np.argsort(shingles, kind="stable")
            shingles, owners = shingles[order], owners[order]
            for node, own_group, s in zip(asked["node"], asked["group"], shingle_sets(asked["text"].tolist(), shingle_words)):
                first, last = np.searchsorted(shingles, s, "left"), np.searchsorted(shingles, s, "right")
                common = np.bincount(np.concatenate([owners[a:b] for a, b in zip(first, last)]), minlength=len(sets))
                linked = (100 * common >= percent * (len(s) + sizes - common)) & (group != own_group)
                _, one = np.unique(group[linked], return_index=True)
                links += [(node, other) for other in nodes[linked][one]]
        return pd.DataFrame(links, columns=["a", "b"]).astype("int64")

    keys = ["band", "i", "j"]
    outsiders = outsiders.select(*[F.col(c).alias(c) for c in outsiders.columns])
    return members.groupBy(*keys).cogroup(outsiders.groupBy(*keys)).applyInPandas(compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept): every document and its group.

    Documents are linked when their distinct ``shingle_words``-word
    shingles overlap by at least ``percent`` of their union; the group is
    named by the smallest id that links reach, and that document is kept.
    Null and blank texts link with nothing.  Rows that repeat an id share
    its group; rows without an id are kept, with a null group.  Extra
    columns are ignored and an empty table gives no rows.
    """
    found = materialize(profiles(docs, shingle_words))
    same = ["n_shingles", "set_a", "set_b"]
    sets = found.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("node"))
    members = materialize(
        found.drop("bands").join(sets, same, "left").withColumn("node", F.coalesce("node", "doc_id"))
    )
    nodes = members.where("node = doc_id AND n_shingles > 0").select("node", "n_shingles", "set_a", "set_b").distinct()
    banded = (
        found.withColumnRenamed("doc_id", "node")
        .join(nodes, ["node", *same], "left_semi")
        .select("node", F.col("n_shingles").alias("size"), F.posexplode("bands").alias("at", "value"))
        .select(F.xxhash64("at", "value").alias("band"), "node", "size")
    )
    crowded = banded.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    buckets = materialize(banded.join(crowded, "band"))
    weights = buckets.groupBy("node").agg(F.sum("members").alias("weight"))
    buckets = materialize(buckets.join(weights, "node"))

    # A document with several rows under its id links their sets, too.
    links = members.where("node != doc_id").select(F.col("doc_id").alias("a"), F.col("node").alias("b"))
    compared = staged(pairs_with_hubs(buckets, percent))
    groups = connected_components(links.union(confirmed(compared, docs, shingle_words, percent)))
    unlinked = staged(pairs_between_groups(buckets, groups, percent).join(compared, ["a", "b"], "left_anti"))
    if unlinked.head(1):
        more = confirmed(unlinked, docs, shingle_words, percent)
        groups = connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))
    if buckets.where(F.col("members") > ALL_PAIRS).head(1):
        more = outside_links(buckets, groups, docs, shingle_words, percent)
        groups = connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))

    groups = groups.select(F.col("node").alias("doc_id"), "component")
    result = members.select("doc_id", "n_shingles").join(groups, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )
    unnamed = docs.where("doc_id IS NULL").select("text").mapInPandas(
        lambda batches: (
            pd.DataFrame({"n_shingles": [len(s) for s in shingle_sets(b["text"].tolist(), shingle_words)]}) for b in batches
        ),
        "n_shingles bigint",
    )
    none = F.lit(None).cast("bigint")
    result = result.union(unnamed.select(none, "n_shingles", none))
    return result.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
