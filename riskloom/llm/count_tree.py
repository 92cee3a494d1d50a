"""Task-local part of the Jaccard similarity join, using an R-tree over count vectors.

Tokens are hashed into groups, and each set is represented as a point: its vector of token counts per group. Within a
group, two sets cannot share more tokens than the smaller count, so the sum of element-wise minima bounds their
overlap. The same holds for the upper corners of two bounding boxes (Zhang, Li, Wang, Zhang, Xing and Yuan, 2017).
"""

import itertools
import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

_LEAF_POINTS = 64
# With fewer groups, count vectors are too coarse to distinguish unrelated sets from similar ones.
_TOKENS_PER_GROUP = 8
_MIN_GROUPS, _MAX_GROUPS = 32, 1024


class TreeNode(NamedTuple):
    """An R-tree node with its point indices, bounding box and range of set sizes."""

    members: np.ndarray
    low: np.ndarray
    high: np.ndarray
    smallest: int
    largest: int
    children: tuple


def assign_token_groups(tokens: np.ndarray, num_groups: int) -> np.ndarray:
    """Return the group index of each 64-bit hash. Groups are hash ranges, so sort order is preserved."""
    return (((tokens >> 32) * num_groups) >> 32).view(np.int64)


def count_vectors(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return one count vector per set, choosing the number of dimensions from the mean set size."""
    dims = min(
        max(sum(map(len, sets)) // len(sets) // _TOKENS_PER_GROUP, _MIN_GROUPS),
        _MAX_GROUPS,
    )
    return np.array(
        [
            np.bincount(assign_token_groups(tokens, dims), minlength=dims)
            for tokens in sets
        ],
        np.int32,
    )


def _split_points(points: np.ndarray, members: np.ndarray) -> list[np.ndarray]:
    """Split points in half along the highest-variance axis (a coordinate or set size), unless they fit in a leaf."""
    if len(members) <= _LEAF_POINTS:
        return [members]
    axes = np.column_stack([points[members], points[members].sum(axis=1)])
    # Equal counts are common, so break ties on the axes with the next highest variance.
    return np.array_split(
        members[np.lexsort(axes.T[np.argsort(axes.var(axis=0))[-3:]])], 2
    )


def build_tree(points: np.ndarray, members: np.ndarray) -> TreeNode:
    """Bulk-load an R-tree top-down from the points indexed by ``members``, with up to four children per node."""
    vectors = points[members]
    sizes = vectors.sum(axis=1)
    parts = [
        quarter
        for half in _split_points(points, members)
        for quarter in _split_points(points, half)
    ]
    children = (
        tuple(build_tree(points, part) for part in parts) if len(parts) > 1 else ()
    )
    return TreeNode(
        members,
        vectors.min(axis=0),
        vectors.max(axis=0),
        int(sizes.min()),
        int(sizes.max()),
        children,
    )


def _meets_jaccard_threshold(
    overlap: np.ndarray | int, total_size: np.ndarray | int, percent: int
) -> np.ndarray | bool:
    return 100 * overlap >= percent * (total_size - overlap)


def find_candidate_leaf_pairs(
    left: TreeNode, right: TreeNode, percent: int
) -> Iterator[tuple[TreeNode, TreeNode]]:
    """Traverse two trees (or one, for a self-join) and yield the leaf pairs that may contain similar sets."""
    max_overlap = min(
        np.minimum(left.high, right.high).sum(), left.largest, right.largest
    )
    min_distance = np.maximum(
        np.maximum(left.low - right.high, right.low - left.high), 0
    ).sum()
    if not _meets_jaccard_threshold(
        max_overlap,
        max(left.smallest + right.smallest, 2 * max_overlap + min_distance),
        percent,
    ):
        return
    if not (left.children or right.children):
        yield left, right
        return
    if left is right:
        child_pairs = itertools.combinations_with_replacement(left.children, 2)
    else:
        child_pairs = itertools.product(
            left.children or [left], right.children or [right]
        )
    for pair in child_pairs:
        yield from find_candidate_leaf_pairs(*pair, percent)


class _IntersectionCounter:
    """Compute exact intersection sizes with per-leaf-pair bitsets, which stay small as near-duplicates share tokens."""

    def __init__(self, sets: Sequence[np.ndarray], sizes: np.ndarray):
        unique_tokens, token_indices = np.unique(
            np.concatenate(sets), return_inverse=True
        )
        self._sizes = sizes
        self._numbered = np.split(token_indices, np.cumsum(sizes)[:-1])
        self._column = np.empty(len(unique_tokens), np.int64)

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        members, rows = np.unique(np.concatenate([left, right]), return_inverse=True)
        tokens = np.concatenate([self._numbered[member] for member in members])
        # Only one write per token takes effect, which deduplicates the tokens without sorting.
        self._column[tokens] = positions = np.arange(len(tokens))
        unique_tokens = tokens[self._column[tokens] == positions]
        self._column[unique_tokens] = positions[: len(unique_tokens)]

        has_token = np.zeros(
            (len(members), 64 * math.ceil(len(unique_tokens) / 64)), bool
        )
        has_token[
            np.repeat(np.arange(len(members)), self._sizes[members]),
            self._column[tokens],
        ] = True
        bitsets = np.packbits(has_token, axis=1).view(np.uint64)
        return np.bitwise_count(
            bitsets[rows[: len(left)]] & bitsets[rows[len(left) :]]
        ).sum(axis=1, dtype=np.int64)


def find_similar_pairs(
    sets: Sequence[np.ndarray], percent: int, split_index: int | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of all pairs with a Jaccard similarity of at least ``percent``, a few thousand at a time.

    If ``split_index`` is given, only pair sets before that index with sets at or after it. Sets must be non-empty.
    """
    if len(sets) < 2 or split_index in (0, len(sets)):
        return
    points = count_vectors(sets)
    indices = np.arange(len(sets))
    sizes, overlap_counter = points.sum(axis=1), None
    left_tree = build_tree(points, indices[:split_index])
    right_tree = (
        left_tree if split_index is None else build_tree(points, indices[split_index:])
    )

    for left_leaf, right_leaf in find_candidate_leaf_pairs(
        left_tree, right_tree, percent
    ):
        max_overlap = np.minimum(
            points[left_leaf.members, None], points[right_leaf.members]
        ).sum(axis=2)
        is_candidate = _meets_jaccard_threshold(
            max_overlap,
            sizes[left_leaf.members, None] + sizes[right_leaf.members],
            percent,
        )
        rows, columns = np.nonzero(
            np.triu(is_candidate, 1) if left_leaf is right_leaf else is_candidate
        )
        if len(rows):
            left = left_leaf.members[rows]
            right = right_leaf.members[columns]
            overlap_counter = overlap_counter or _IntersectionCounter(sets, sizes)
            is_similar = _meets_jaccard_threshold(
                overlap_counter.of(left, right), sizes[left] + sizes[right], percent
            )
            yield left[is_similar], right[is_similar]
