"""Near-duplicate documents by SimHash fingerprints and fuzzy Golay keys.

Two fingerprints that differ in at most three of 64 bits agree almost
everywhere in at least one of three segments.  The binary Golay code has
one codeword within three bits of every 23-bit segment and at most five
more at four bits, so the numbers of those codewords are keys that a
segment shares with every neighbour one bit away.  Together with bits that
must then agree exactly they make joins of few candidates, which are
compared on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.components import connected_components
from reviewlens.llm.shingles import mix
from reviewlens.session import materialize, staged

DISTANCE = 3
HASH_SEED = 42
# Shingles hashed at a time.
HASHED = 1 << 16
# Up to so many different fingerprints under one key, all that ask for it are
# compared with each; larger buckets are dealt in blocks of the second size.
CROWDED = 64
BLOCK = 2048

# x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 generates the code; a codeword has 12 free bits.
_GENERATOR = 0b101011100011
_PARITY_BITS = 11


def _bits(first: int, count: int) -> int:
    return ((1 << count) - 1) << first


# Up to three differing bits either leave one segment equal and another with at
# most one difference, or put one in each.  In the second case one half of the
# middle and one of the last segment are equal.  Each entry names the segment
# to decode by its lowest bit, and the bits that must be equal.
_SEGMENTS = {0: _bits(0, 23), 23: _bits(23, 23), 46: _bits(46, 18)}
PROBES = [(near, _SEGMENTS[same]) for near in _SEGMENTS for same in _SEGMENTS if near != same]
PROBES += [(0, middle | last) for middle in (_bits(23, 12), _bits(35, 11)) for last in (_bits(46, 9), _bits(55, 9))]


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash: each bit is the majority of that bit over all shingle hashes."""
    words = [] if text is None else text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    ends = ends[shingle_words - 1 :] if len(words) >= shingle_words else ends[-1:]
    counts = np.zeros(64, np.int64)
    for at in range(0, len(ends), HASHED):
        places = zip(starts[at : at + HASHED].tolist(), ends[at : at + HASHED].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in places], dtype="<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(ends), bitorder="little").tobytes(), "little")


@cache
def _golay() -> tuple[np.ndarray, np.ndarray]:
    """Parity bits of every codeword, and the up to six differences of at most four bits behind every syndrome."""
    parity = np.arange(1 << 12, dtype=np.int64) << _PARITY_BITS
    for bit in range(22, _PARITY_BITS - 1, -1):
        parity ^= np.where(parity >> bit & 1, _GENERATOR << (bit - _PARITY_BITS), 0)
    near, found = np.full((1 << _PARITY_BITS, 6), -1, dtype=np.int64), np.zeros(1 << _PARITY_BITS, dtype=int)
    for weight in range(5):
        for places in combinations(range(23), weight):
            difference = sum(1 << p for p in places)
            syndrome = parity[difference >> _PARITY_BITS] ^ (difference & _bits(0, _PARITY_BITS))
            near[syndrome, found[syndrome]] = difference
            found[syndrome] += 1
    return parity, near


def codewords(segments: np.ndarray) -> np.ndarray:
    """Numbers of the codewords near each 23-bit segment: the nearest first, then those at four bits; -1 fills up."""
    parity, near = _golay()
    differences = near[parity[segments >> _PARITY_BITS] ^ (segments & _bits(0, _PARITY_BITS))]
    return np.where(differences < 0, -1, (segments[:, None] ^ differences) >> _PARITY_BITS)


def fuzzy_keys(fingerprints: np.ndarray) -> np.ndarray:
    """(fingerprints, probes, 6) keys; 0 where a segment has fewer codewords.

    Fingerprints up to three bits apart share a key: the first one of either
    under some probe is among those of the other.
    """
    keys = []
    for number, (near, same) in enumerate(PROBES):
        found = codewords((fingerprints >> np.uint64(near) & np.uint64(_SEGMENTS[near] >> near)).astype(np.int64))
        exact = mix(fingerprints & np.uint64(same))[:, None]
        keys.append(np.where(found < 0, np.uint64(0), mix(exact + (found + (number << 12)).astype(np.uint64))))
    return np.stack(keys, axis=1)


def _keyed(points: DataFrame) -> DataFrame:
    """(key, fp, first): all keys, with a mark on the first one of every probe."""

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 10_000):
                fp = batch["fp"].to_numpy()[at : at + 10_000]
                keys = fuzzy_keys(fp.view(np.uint64))
                row, probe, place = np.nonzero(keys)
                yield pd.DataFrame({"key": keys[row, probe, place].view(np.int64), "fp": fp[row], "first": place == 0})

    return points.select("fp").mapInPandas(build, "key bigint, fp bigint, first boolean")


def _stars(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
    """Links that hold together whatever two blocks of fingerprints connect: a star for every group."""
    links = []
    if len(rows) and len(asked):
        a, b = rows["fp"].to_numpy(), asked["fp"].to_numpy()
        for at in range(0, len(b), BLOCK):
            part = b[at : at + BLOCK]
            close = np.bitwise_count(a.view(np.uint64)[:, None] ^ part.view(np.uint64)) <= DISTANCE
            group, before, none = np.arange(len(a)), None, len(a)
            while before is None or (group != before).any():
                before = group
                reached = np.where(close, group[:, None], none).min(axis=0)
                group = np.minimum(group, np.where(close, reached, none).min(axis=1))
            linked = reached < none
            links += [np.stack((a, a[group])), np.stack((part[linked], a[reached[linked]]))]
    return pd.DataFrame(np.concatenate(links, axis=1).T if links else [], columns=["a", "b"]).astype("int64")


def close_fingerprints(points: DataFrame) -> DataFrame:
    """Links (a, b) that connect all fingerprints ``fp`` up to three bits apart.

    A crowded key is shared out in blocks over many tasks, and each block
    pair reports its groups, not their pairs.
    """
    keyed = staged(_keyed(points))
    held, asked = keyed.where("first").drop("first"), keyed.drop("first")
    crowded = staged(held.groupBy("key").agg(F.count("*").alias("held")).where(F.col("held") > CROWDED))
    few = held.join(crowded, "key", "left_anti").select("key", F.col("fp").alias("other"))
    near = (F.col("fp") != F.col("other")) & (F.bit_count(F.col("fp").bitwiseXOR(F.col("other"))) <= DISTANCE)
    pairs = asked.join(few, "key").where(near).select(F.greatest("fp", "other").alias("a"), F.least("fp", "other").alias("b"))
    if not crowded.head(1):
        return pairs

    asking = staged(asked.join(crowded, "key").groupBy("key", "held").agg(F.count("*").alias("asked")))
    parts = lambda n: F.ceil(F.col(n) / BLOCK).cast("int")
    own = lambda n: F.pmod(F.xxhash64("fp"), parts(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), parts(n) - 1))
    rows = held.join(asking, "key").select("key", "fp", own("held").alias("i"), every("asked").alias("j"))
    others = asked.join(asking, "key").select("key", "fp", every("held").alias("i"), own("asked").alias("j"))
    keys = ["key", "i", "j"]
    # Fresh names keep both sides apart, as they come from one table.
    rows, others = (df.select(*[F.col(c).alias(c) for c in df.columns]) for df in (rows, others))
    return pairs.union(rows.groupBy(*keys).cogroup(others.groupBy(*keys)).applyInPandas(_stars, "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fp, component_id): each document's fingerprint and group.

    Documents are linked when their fingerprints differ in at most three
    bits; the group is named by the smallest id that links reach.  ASCII
    letters count in lower case, a text of fewer words is one shingle, and
    null and blank texts have fingerprint 0 and link like any other.  Rows
    that repeat an id are grouped each by its own text; rows without an id
    get the name of their group, null if it has no ids.  Extra columns are
    ignored and an empty table gives no rows.
    """

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fp = np.array([fingerprint(t, shingle_words) for t in batch["text"]], dtype=np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"].array, "fp": fp.view(np.int64)})

    found = materialize(docs.select("doc_id", "text").mapInPandas(build, "doc_id bigint, fp bigint"))
    # Copies meet here, so the search sees each fingerprint once.
    points = staged(found.groupBy("fp").agg(F.min("doc_id").alias("component_id"), F.count("*").alias("copies")))
    groups = staged(connected_components(close_fingerprints(points)))
    linked = groups.join(points, groups["node"] == points["fp"])
    names = linked.groupBy("component").agg(F.min("component_id").alias("name"))
    renamed = linked.select("fp", "component").join(names, "component").select("fp", "name")
    named = staged(points.join(renamed, "fp", "left").select("fp", "copies", F.coalesce("name", "component_id").alias("component_id")))

    # At most a thousand fingerprints hold a thousandth of the rows each; their
    # groups go to every task, so that no task gets all copies of a text.
    common = F.col("copies") >= found.count() / 1000
    often = F.broadcast(named.where(common).drop("copies"))
    rest = found.join(often, "fp", "left_anti").join(named.where(~common).drop("copies"), "fp")
    return found.join(often, "fp").union(rest).select("doc_id", "fp", "component_id")
