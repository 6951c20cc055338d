"""Reusable DataFrame operators."""

from reviewlens.operators.indexing import dense_ids, ordered_index, rank_within_group
from reviewlens.operators.grouping import group_size, top_n_per_group
from reviewlens.operators.lookup import (
    drop_listed_tokens,
    encode_listed_tokens,
    replace_listed_tokens,
)

__all__ = [
    "dense_ids",
    "drop_listed_tokens",
    "encode_listed_tokens",
    "group_size",
    "ordered_index",
    "rank_within_group",
    "replace_listed_tokens",
    "top_n_per_group",
]
