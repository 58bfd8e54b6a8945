"""Histogram-based split finding for regression trees, using statistics that are additive across row blocks.

A *histogram* has one cell per node, feature and bin. Each cell holds the row count, the sum of targets and,
optionally, the sum of squared targets. ``bins`` always has one row per feature.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from operator import itemgetter, methodcaller

import numpy as np

from shelfcast.models.bundles import FeatureBundle, bundle_features

# A tree is an array of nodes in level order. Rows with bin <= ``cut`` go to node ``left``, the rest to ``left + 1``.
NODE_DTYPE = np.dtype(
    [
        ("feature", "i4"),
        ("cut", "i4"),
        ("left", "i4"),
        ("cell", "f8", 3),
        ("value", "f8"),
        ("gain", "f8"),
    ]
)

# Selects a subset of rows from one column of a block.
RowSelector = Callable[[np.ndarray], np.ndarray]
# The targets for all rows, or a function that computes them for the selected rows.
Targets = np.ndarray | Callable[[RowSelector], np.ndarray]
# A batch's row selector, targets, counts and leaf indices (``None`` if there is only one leaf).
RowBatch = tuple[RowSelector, np.ndarray, np.ndarray | int, np.ndarray | None]

# Process rows in batches small enough for the temporary arrays to stay in the CPU cache.
_ROWS_PER_BATCH = 1 << 15
_ROWS_PER_TRAVERSAL = 1 << 17
_TOP_NODES = 127
# Minimum node size for histogram subtraction. Smaller nodes often have tied splits, where rounding decides the result.
_FEWEST_ROWS_TO_SUBTRACT = 1 << 14
# Rounding error from histogram subtraction is far below this fraction of the root's sum of squares.
_RELATIVE_TOLERANCE = 1e-9


def grow_tree(
    histograms: Callable[[np.ndarray, np.ndarray], np.ndarray],
    depth: int,
    min_leaf_rows: int,
    subsets: np.ndarray,
    with_squares: bool,
) -> np.ndarray:
    """Grow a tree level by level, calling ``histograms(partial_tree, leaves)`` for each level.

    Each node uses the next feature subset in ``subsets``. Only the smaller child of a split is aggregated from rows;
    its sibling uses histogram subtraction. If ``with_squares`` is set, subtraction is limited to large nodes and
    zero-variance nodes are not split. Where rounding could hide such a node, its parent is recomputed from rows.
    """
    level = np.arange(1)
    is_subtracted = np.zeros(1, bool)
    n_visited = 0
    hists = histograms(_make_leaves(np.zeros((1, 3))), level)
    cumulative = hists[0, subsets[0, 0]].cumsum(axis=0)
    tree = _make_leaves(cumulative[:1] + (cumulative[-1:] - cumulative[:1]))
    for remaining_levels in reversed(range(depth)):
        candidates = subsets.take(
            n_visited + np.arange(len(level)), axis=0, mode="wrap"
        )
        n_visited += len(level)
        feature, split_bin, gain, children = _find_best_splits(
            tree["cell"][level], hists, candidates, min_leaf_rows
        )
        if with_squares:
            min_child_sse = (variance(children) * children[..., 0]).min(axis=1)
            if (
                needs_recompute := is_subtracted
                & (min_child_sse <= _RELATIVE_TOLERANCE * tree["cell"][0, 2])
            ).any():
                hists[needs_recompute] = histograms(tree, level[needs_recompute])
                feature, split_bin, gain, children = _find_best_splits(
                    tree["cell"][level], hists, candidates, min_leaf_rows
                )
        should_split = gain > 0
        parents = level[should_split]
        children = children[should_split]
        left = len(tree) + 2 * np.arange(len(parents))
        tree["feature"][parents], tree["cut"][parents] = (
            feature[should_split],
            split_bin[should_split],
        )
        tree["gain"][parents], tree["left"][parents] = gain[should_split], left
        tree = np.concatenate([tree, _make_leaves(children.reshape(-1, 3))])
        smaller_side = children[:, :, 0].argmin(axis=1)
        smaller = left + smaller_side
        larger = left + 1 - smaller_side
        hists = hists[should_split]
        if with_squares:
            level = np.column_stack([left, left + 1])[
                np.abs(variance(children)) >= np.finfo(float).eps
            ][::-1]
            can_subtract = (
                tree["cell"][larger, 0] >= _FEWEST_ROWS_TO_SUBTRACT
            ) & np.isin(larger, level)
            smaller = smaller[can_subtract]
            larger = larger[can_subtract]
            hists = hists[can_subtract]
        else:
            level = np.concatenate([smaller, larger])
        if not remaining_levels or not len(level):
            break
        hists, is_subtracted = _level_histograms(
            partial(histograms, tree), level, smaller, larger, hists
        )
    return _prune_redundant_splits(tree)


def variance(stats: np.ndarray) -> np.ndarray:
    """Return the target variance per cell. Without sums of squares, it omits a term that cancels in every gain."""
    count = np.maximum(stats[..., 0], 1)
    return (stats[..., 2] - stats[..., 1] * stats[..., 1] / count) / count


def tree_scores(tree: np.ndarray, weight: float, bins: np.ndarray) -> np.ndarray:
    """Return the weighted leaf value for each row."""
    return (tree["value"] * weight).take(
        _lookup_leaf_values(tree, bins, np.arange(len(tree))), mode="clip"
    )


def block_histograms(
    tree: np.ndarray,
    leaves: np.ndarray,
    bins: np.ndarray,
    n_bins: int,
    targets: Targets,
    sample_mask: np.ndarray,
    with_squares: bool,
    bundles: Sequence[FeatureBundle] | None = None,
) -> np.ndarray:
    """Compute the histograms for ``leaves`` over the rows of one block selected by ``sample_mask``.

    Pass precomputed ``bundles`` if the block is aggregated more than once.
    """
    get_targets = targets if callable(targets) else lambda selector: selector(targets)
    if len(tree) == 1 and 2 * (n_rows := np.count_nonzero(sample_mask)) > len(
        sample_mask
    ):
        batches = _iter_all_rows(get_targets, sample_mask)
    else:
        node_to_leaf = np.full(len(tree), len(leaves))
        node_to_leaf[leaves] = np.arange(len(leaves))
        row_leaves = _lookup_leaf_values(tree, bins, node_to_leaf)
        rows = np.flatnonzero((row_leaves < len(leaves)) & sample_mask)
        n_rows, batches = len(rows), _iter_selected_rows(
            get_targets, rows, row_leaves if len(leaves) > 1 else None
        )

    # Bundling only helps when the bundle's table is much smaller than the number of rows it aggregates.
    bundles = bundle_features(bins) if bundles is None else bundles
    active_bundles = [
        bundle
        for bundle in bundles
        if 2 * len(leaves) * bundle.combinations.shape[1] < n_rows
    ]
    bundled = {
        bundle.first + i
        for bundle in active_bundles
        for i in range(len(bundle.combinations))
    }
    active_bundles += [
        FeatureBundle(i, np.arange(n_bins)[None], column)
        for i, column in enumerate(bins)
        if i not in bundled
    ]

    # Pack the sum and count into a complex number to accumulate both in one pass.
    dtypes = (complex, float) if with_squares else (complex,)
    tables = [
        [
            np.zeros(len(leaves) * bundle.combinations.shape[1], dtype)
            for dtype in dtypes
        ]
        for bundle in active_bundles
    ]
    for selector, values, counts, batch_leaves in batches:
        packed = np.empty(len(values), complex)
        packed.real, packed.imag = values, counts
        updates = (packed, values * values) if with_squares else (packed,)
        for bundle, bundle_tables in zip(active_bundles, tables):
            indices = selector(bundle.codes)
            if batch_leaves is not None:
                # Use the narrowest integer dtype for faster SIMD multiplication.
                indices = (
                    batch_leaves.astype(np.min_scalar_type(len(bundle_tables[0])))
                    * bundle.combinations.shape[1]
                    + indices
                )
            indices = indices.astype(np.intp)
            for table, update in zip(bundle_tables, updates):
                np.add.at(table, indices, update)

    sums, squares = (
        np.zeros((len(bins), len(leaves) * n_bins), dtype) for dtype in (complex, float)
    )
    offsets = np.arange(len(leaves))[:, None] * n_bins
    for bundle, bundle_tables in zip(active_bundles, tables):
        for feature, feature_bins in enumerate(bundle.combinations, start=bundle.first):
            indices = (offsets + feature_bins).ravel()
            for total, table in zip((sums, squares), bundle_tables):
                np.add.at(total[feature], indices, table)
    hists = np.stack([sums.imag, sums.real, squares], axis=-1)
    return hists.reshape(len(bins), len(leaves), n_bins, 3).swapaxes(0, 1)


def _iter_all_rows(
    get_targets: Callable, sample_mask: np.ndarray
) -> Iterator[RowBatch]:
    """Yield batches covering the whole block. Zeroing the few unsampled rows is faster than filtering them out."""
    for start in range(0, len(sample_mask), _ROWS_PER_BATCH):
        selector = itemgetter(slice(start, start + _ROWS_PER_BATCH))
        yield selector, get_targets(selector) * selector(sample_mask), selector(
            sample_mask
        ), None


def _iter_selected_rows(
    get_targets: Callable, rows: np.ndarray, row_leaves: np.ndarray | None
) -> Iterator[RowBatch]:
    for start in range(0, len(rows), _ROWS_PER_BATCH):
        selector = methodcaller(
            "take", rows[start : start + _ROWS_PER_BATCH], mode="clip"
        )
        yield selector, get_targets(selector), 1, (
            None if row_leaves is None else selector(row_leaves)
        )


def _level_histograms(
    histograms: Callable[[np.ndarray], np.ndarray],
    level: np.ndarray,
    smaller: np.ndarray,
    larger: np.ndarray,
    parent_hists: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a level's histograms and a mask of those derived by subtracting the ``smaller`` child from its parent."""
    direct_nodes = np.concatenate([smaller, level[~np.isin(level, [smaller, larger])]])
    hists = histograms(direct_nodes)
    nodes = np.concatenate([direct_nodes, larger])
    order = nodes.argsort()
    indices = order[nodes.searchsorted(level, sorter=order)]
    return np.concatenate([hists, parent_hists - hists[: len(smaller)]])[
        indices
    ], indices >= len(direct_nodes)


def _make_leaves(stats: np.ndarray) -> np.ndarray:
    nodes = np.full(len(stats), -1, NODE_DTYPE)
    nodes["cell"], nodes["value"] = stats, stats[:, 1] / np.maximum(stats[:, 0], 1)
    return nodes


def _find_best_splits(
    node_stats: np.ndarray,
    hists: np.ndarray,
    candidates: np.ndarray,
    min_leaf_rows: int,
) -> tuple[np.ndarray, ...]:
    """Return each node's best candidate feature and split bin, the variance reduction, and the child statistics."""
    nodes = np.arange(len(hists))
    left = hists[nodes[:, None], candidates].cumsum(axis=2)
    right = left[:, :, -1:] - left
    parent = node_stats[:, None, None]
    n_left = left[..., 0]
    n_right = right[..., 0]
    n_rows = np.maximum(parent[..., 0], 1)
    gains = (
        variance(parent)
        - n_left / n_rows * variance(left)
        - n_right / n_rows * variance(right)
    )
    gains[np.minimum(n_left, n_right) < min_leaf_rows] = 0
    best_index, split_bin = np.divmod(
        gains.reshape(len(hists), -1).argmax(axis=1), hists.shape[2]
    )
    children = np.stack(
        [left[nodes, best_index, split_bin], right[nodes, best_index, split_bin]],
        axis=1,
    )
    return (
        candidates[nodes, best_index],
        split_bin,
        gains[nodes, best_index, split_bin],
        children,
    )


def _prune_redundant_splits(tree: np.ndarray) -> np.ndarray:
    """Prune splits whose two leaves have the same value, since their gain is only rounding error."""
    left, value = tree["left"], tree["value"]
    for node in np.flatnonzero(left >= 0)[::-1]:
        child = left[node]
        if value[child] == value[child + 1] and left[child] < 0 and left[child + 1] < 0:
            left[node], value[node] = -1, value[child]
    return tree


def _lookup_leaf_values(
    tree: np.ndarray, bins: np.ndarray, marks: np.ndarray
) -> np.ndarray:
    """Return ``marks[leaf]`` for the leaf that each row reaches.

    Vectorized arithmetic on narrow integer columns is faster than per-row lookups, but takes one pass per node instead
    of one per level, so it is only used for the top of the tree.
    """
    marks = marks.astype(np.min_scalar_type(marks.max()))
    node_ids = np.arange(_TOP_NODES, dtype=np.uint8)
    top_nodes = tree[:_TOP_NODES][["feature", "cut", "left"]].tolist()
    splits = [
        (feature, split_bin, left if left + 1 < _TOP_NODES else -1)
        for feature, split_bin, left in top_nodes
    ]
    result = np.empty(bins.shape[1], marks.dtype)
    for start in range(0, len(result), _ROWS_PER_TRAVERSAL):
        batch = slice(start, start + _ROWS_PER_TRAVERSAL)
        if len(tree) <= _TOP_NODES:
            result[batch] = _marks_below(0, splits, bins[:, batch], marks)
        else:
            result[batch] = marks.take(
                _traverse_to_leaves(
                    tree,
                    bins[:, batch],
                    _marks_below(0, splits, bins[:, batch], node_ids),
                )
            )
    return result


def _traverse_to_leaves(
    tree: np.ndarray, bins: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    """Route each row from its current node to its leaf, one level at a time."""
    n_rows, is_leaf = bins.shape[1], tree["left"] < 0
    left = np.where(is_leaf, np.arange(len(tree)), tree["left"])
    split_bins = np.where(is_leaf, np.iinfo(bins.dtype).max, tree["cut"]).astype(
        bins.dtype
    )
    offsets = np.maximum(tree["feature"], 0).astype(np.intp) * n_rows
    flat_bins = bins.ravel()
    rows = np.arange(n_rows)
    nodes = np.broadcast_to(nodes, n_rows).astype(np.intp)
    while not is_leaf.take(nodes, mode="clip").all():
        row_bins = flat_bins.take(offsets.take(nodes, mode="clip") + rows, mode="clip")
        nodes = left.take(nodes, mode="clip") + (
            row_bins > split_bins.take(nodes, mode="clip")
        )
    return nodes


def _marks_below(
    node: int, splits: list[tuple[int, int, int]], bins: np.ndarray, marks: np.ndarray
) -> np.ndarray:
    feature, split_bin, left = splits[node]
    if left < 0:
        return marks[node : node + 1]
    left_values = _marks_below(left, splits, bins, marks)
    right_values = _marks_below(left + 1, splits, bins, marks)
    return (bins[feature] <= split_bin).view(np.uint8) * (
        left_values - right_values
    ) + right_values
