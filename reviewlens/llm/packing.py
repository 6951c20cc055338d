"""Pack tokenised documents into training sequences by the sum-of-squares rule.

Documents become token ids followed by an end mark; longer ones than a
sequence are cut.  Pieces are then placed, longest first, into the open
sequence that leaves the smallest sum of squared counts of open sequences
per residual gap, which keeps gaps varied enough for later pieces to fill.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.session import materialize

# Pieces packed together in one task; more pieces make more groups.
GROUP_PIECES = 50_000
# How byte-level vocabularies cut texts before merging bytes.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LONG_RUN = 2_000
_LONG_GAP = re.compile(rf"\s{{{_LONG_RUN}}}")


def _byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte: itself where visible, else the next from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Encoder:
    """Token ids of whole texts as little-endian 32-bit bytes.

    ``tiktoken`` merges bytes by the vocabulary's ids several times faster
    than ``tokenizers`` and to the same ids; texts with very long words or
    gaps, which its pattern search can't take, go to the latter.
    """

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        alphabet = _byte_alphabet()
        ranks = {bytes(map(alphabet.__getitem__, t)): i for t, i in self.tokenizer.get_vocab().items() if t not in special}
        self.merger = tiktoken.Encoding("vocabulary", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def __call__(self, text: str) -> bytes:
        if max(map(len, text.split()), default=0) >= _LONG_RUN or _LONG_GAP.search(text):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        else:
            ids = self.merger.encode(text, allowed_special="all")
        return np.array(ids, dtype="<u4").tobytes()


def document_pieces(docs: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 0) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) of every piece of every document.

    A document longer than ``length`` is cut into full pieces, of which
    the first may be shorter.
    """
    end = np.array([end_id], dtype="<u4").tobytes()
    # The vocabulary travels with the tasks; only the driver needs its file.
    with open(tokenizer_path, encoding="utf-8") as file:
        vocabulary = file.read()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = Encoder(vocabulary)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.iloc[at : at + 1000]
                rows = []
                for doc_id, text in zip(part["doc_id"], part["text"]):
                    ids = encode(text) + end
                    n = len(ids) // 4
                    edges = [0, *range(n % length or length, n, length), n]
                    rows += [
                        (None if doc_id is pd.NA else doc_id, i, a, b - a, zlib.crc32(ids[4 * a : 4 * b]))
                        for i, (a, b) in enumerate(zip(edges, edges[1:]))
                    ]
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"]).astype({"doc_id": "Int64"})

    # Ids travel as text so that a null id doesn't turn the column into floats.
    rows = docs.select(F.col("doc_id").cast("string"), F.coalesce("text", F.lit("")).alias("text"))

    def typed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return cut(b.assign(doc_id=b["doc_id"].map(lambda x: pd.NA if x is None else int(x))) for b in batches)

    return rows.mapInPandas(typed, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset for pieces given in descending length.

    A new bin opens only when no open one has room.  Ties go to the
    smallest gap.
    """
    counts = np.zeros(capacity + 1, dtype=np.int64)  # open bins by residual gap
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    bins, offsets, used = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for i, size in enumerate(lengths.tolist()):
        # Moving a bin from gap g to g - size changes the sum by 2 (n[g - size] - n[g] + 1);
        # a filled bin leaves it, so n[0] counts as none and the change is 1 - 2 n[g].
        change = 2 * (counts[: capacity - size + 1] - counts[size:] + 1)
        change[0] = 1 - 2 * counts[size]
        change[counts[size:] == 0] = np.iinfo(np.int64).max
        gap = int(change.argmin()) + size
        if counts[gap]:
            chosen = open_bins[gap].pop()
            counts[gap] -= 1
        else:
            chosen, gap, used = used, capacity, used + 1
        bins[i], offsets[i] = chosen, capacity - gap
        if gap > size:
            counts[gap - size] += 1
            open_bins[gap - size].append(chosen)
    return bins, offsets


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = 2048) -> DataFrame:
    """Every piece of every document with its sequence and its offset there.

    Null and empty texts are a lone end mark.  Rows that repeat are packed
    as often as they occur; a null id stays null.  An empty table gives no
    rows.  Pieces are dealt by hash to groups of about ``GROUP_PIECES``,
    each packed in one task, so the open sequences left over are a small,
    constant share at any size.
    """
    # The row number is fixed here, so that rows under one id, or without one, spread over all groups.
    pieces = materialize(document_pieces(docs, tokenizer_path, length).withColumn("row", F.monotonically_increasing_id()))
    groups = max(1, round(pieces.count() / GROUP_PIECES))

    def pack(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], kind="stable")
        bins, offsets = sum_of_squares(part["length"].to_numpy(), length)
        return part.assign(sequence_id=part["group"].astype("int64") * 2**32 + bins, offset=offsets).drop(columns="group")

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", "row"), F.lit(groups))).drop("row")
    return dealt.groupBy("group").applyInPandas(pack, schema)
