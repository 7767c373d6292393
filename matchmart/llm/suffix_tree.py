"""Word-level suffix trees, built in groups of subtrees that fit in memory.

Suffixes are partitioned by variable-length prefix: a prefix is extended one word at a time while
too many suffixes share it. Each prefix's subtree is then built top-down, with more read-ahead as
fewer suffixes remain. See Mansour et al., "ERA: Efficient Serial and Parallel Suffix Tree
Construction for Very Long Strings" (VLDB 2011).

Only nodes that represent maximal repeats are needed. A branch whose suffixes are all preceded by
the same word contains none, so it is pruned.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from matchmart.llm.arrays import slice_by_size, run_offsets, run_start_mask

SUFFIXES_PER_GROUP = 1 << 16
# Read-ahead budget in words per step, shared by all suffixes in a group.
READ_AHEAD = 1 << 16


@dataclass(frozen=True)
class Leaves:
    """Parallel arrays of suffix start position, node id and node depth, grouped by node."""

    start: np.ndarray
    node: np.ndarray
    depth: np.ndarray

    def __len__(self) -> int:
        return len(self.start)

    def __getitem__(self, rows) -> "Leaves":
        return Leaves(self.start[rows], self.node[rows], self.depth[rows])


def _split_nodes(words: np.ndarray, leaves: Leaves) -> Leaves:
    """Split each node on the next word, keeping only left-diverse children (preceding words differ)."""
    branch_keys = leaves.node << 32 | words[leaves.start + leaves.depth]
    # The leaves are nearly sorted and only move within their node, so depths need no reordering.
    order = np.argsort(branch_keys, kind="stable")
    starts = leaves.start[order]
    is_node_start = run_start_mask(branch_keys[order])
    node_ids = np.cumsum(is_node_start) - 1
    left_diverse = np.zeros(len(leaves), bool)
    left_diverse[node_ids[run_start_mask(words[starts - 1]) & ~is_node_start]] = True
    return Leaves(starts, node_ids, leaves.depth + 1)[left_diverse[node_ids]]


def group_by_prefix(
    words: np.ndarray,
    starts: np.ndarray,
    longest: int,
    capacity: int = SUFFIXES_PER_GROUP,
) -> Iterator[Leaves]:
    """Partition suffixes by the shortest prefixes ``capacity`` allows and yield groups of partitions."""
    leaves = Leaves(starts, np.zeros_like(starts), np.zeros_like(starts))
    while len(leaves):
        leaves = _split_nodes(words, leaves)
        is_ready = (np.bincount(leaves.node)[leaves.node] <= capacity) | (
            leaves.depth == longest
        )
        ready = leaves[is_ready]
        leaves = leaves[~is_ready]
        prefix_bounds = run_offsets(ready.node)
        for group_slice in slice_by_size(np.diff(prefix_bounds), capacity):
            yield ready[
                prefix_bounds[group_slice.start] : prefix_bounds[group_slice.stop]
            ]


def _compute_edge_lengths(
    words: np.ndarray, leaves: Leaves, read_ahead: int
) -> np.ndarray:
    """Return, per leaf, how many more words all leaves of its node share, capped at ``read_ahead``."""
    next_words = words.take(
        np.arange(read_ahead)[:, None] + (leaves.start + leaves.depth), mode="clip"
    )
    is_mismatch = (next_words[:, 1:] != next_words[:, :-1]) & (
        leaves.node[1:] == leaves.node[:-1]
    )
    mismatch_offsets, leaf_idx = np.divmod(np.flatnonzero(is_mismatch), len(leaves) - 1)
    edge_lengths = np.full(leaves.node[-1] + 1, read_ahead)
    np.minimum.at(edge_lengths, leaves.node[leaf_idx], mismatch_offsets)
    return edge_lengths[leaves.node]


def iter_internal_nodes(
    words: np.ndarray, leaves: Leaves, min_depth: int
) -> Iterator[Leaves]:
    """Yield the branching nodes of depth at least ``min_depth`` in a group's subtrees, level by level.

    Each step reads ahead about twice the previous mean edge length. This avoids wasted reads on
    near-duplicates, which branch at almost every word.
    """
    read_ahead = 1
    while len(leaves):
        edge_lengths = _compute_edge_lengths(words, leaves, read_ahead)
        leaves = Leaves(
            leaves.start,
            leaves.node,
            leaves.depth + np.minimum(edge_lengths, read_ahead - 1),
        )
        if len(
            repeats := leaves[(edge_lengths < read_ahead) & (leaves.depth >= min_depth)]
        ):
            yield repeats
        read_ahead = 1 + min(int(2 * edge_lengths.mean()), READ_AHEAD // len(leaves))
        leaves = _split_nodes(words, leaves)


def maximal_repeats(
    words: np.ndarray,
    starts: np.ndarray,
    min_depth: int,
    capacity: int = SUFFIXES_PER_GROUP,
) -> Iterator[Leaves]:
    """Yield occurrences of maximal repeats of at least ``min_depth`` words in sentinel-terminated texts."""
    for group in group_by_prefix(words, starts, min_depth, capacity):
        yield from iter_internal_nodes(words, group, min_depth)
