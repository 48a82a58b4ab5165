"""Vectorized tree traversal over Arrow batches using NumPy.

These helpers run in Python workers. The module imports nothing from the package, so it can be
serialized with the task and shipped to the executors.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import islice, pairwise
from typing import TypedDict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

NODE_COLUMNS = (
    "node_id",
    "tree_id",
    "node_depth",
    "feature",
    "category",
    "threshold",
    "left_id",
    "right_id",
    "churn_share",
)

# Maximum number of split outcomes (one byte each) that a worker holds in memory at once.
_MAX_OUTCOMES = 2**24


class PackedTrees(TypedDict):
    """Trees as arrays indexed by node. Leaves point to themselves, so extra steps are no-ops."""

    roots: np.ndarray
    children: np.ndarray
    churn_share: np.ndarray
    test_no: np.ndarray
    tests: list[tuple[str, pa.Array]]
    depth: int


def _child_indices(nodes: pa.Table) -> np.ndarray:
    """Return each node's left and right child indices, using its own index for a missing child."""
    node_indices = pa.array(np.arange(len(nodes)))
    children = [
        pc.index_in(nodes[id_col], nodes["node_id"])
        for id_col in ("left_id", "right_id")
    ]
    return np.column_stack([pc.coalesce(indices, node_indices) for indices in children])


def with_heap_numbers(tree: pa.Table) -> pa.Table:
    """Add ``heap_no``: 1 for the root (lowest node id), 2n and 2n + 1 for the children of n."""
    children = _child_indices(tree)
    heap_no = np.ones(len(tree), np.int64)
    frontier = np.array([np.argmin(tree["node_id"])])
    while len(frontier := frontier[children[frontier, 0] != frontier]):
        heap_no[children[frontier]] = 2 * heap_no[frontier, None] + (0, 1)
        frontier = children[frontier].ravel()
    return tree.append_column("heap_no", pa.array(heap_no))


def prune_redundant_leaves(tree: pa.Table) -> pa.Table:
    """Prune sibling leaves that predict the same class, bottom-up, and add ``is_leaf``."""
    children = _child_indices(tree)
    depths = tree["node_depth"].to_numpy()
    is_churn = tree["churn_weight"].to_numpy() > tree["retain_weight"].to_numpy()
    is_leaf = children[:, 0] == np.arange(len(tree))
    keep_mask = np.ones(len(tree), bool)
    for depth in reversed(range(depths.max())):
        splits = np.flatnonzero((depths == depth) & ~is_leaf)
        left, right = children[splits].T
        merged = splits[
            is_leaf[left] & is_leaf[right] & (is_churn[left] == is_churn[right])
        ]
        is_leaf[merged], is_churn[merged] = True, is_churn[children[merged, 0]]
        keep_mask[children[merged]] = False
    return tree.append_column("is_leaf", pa.array(is_leaf)).filter(keep_mask)


def pack_trees(nodes: pa.Table) -> PackedTrees:
    """Pack complete trees into arrays, ordered by ``tree_id``.

    Split conditions are deduplicated across nodes. ``tests`` lists the categories or thresholds of
    each feature, numbered consecutively from 1; test 0 is always false.
    """
    nodes = nodes.sort_by("tree_id")
    tests = []
    test_no = np.zeros(len(nodes), np.intp)
    n_tests = 1
    for feature in pc.unique(nodes["feature"]).drop_null().to_pylist():
        node_indices = pc.indices_nonzero(
            pc.equal(nodes["feature"], feature)
        ).to_numpy()
        for split_type in ("category", "threshold"):
            split_values = nodes[split_type].take(node_indices)
            operands = pc.unique(split_values).drop_null()
            if len(operands):
                test_indices = pc.add(pc.index_in(split_values, operands), n_tests)
                test_no[node_indices] = pc.coalesce(
                    test_indices, pa.array(test_no[node_indices])
                )
                tests.append((feature, operands))
                n_tests += len(operands)

    depths = nodes["node_depth"].to_numpy()
    return PackedTrees(
        roots=np.flatnonzero(depths == 0),
        children=_child_indices(nodes).ravel(),
        churn_share=nodes["churn_share"].to_numpy(),
        test_no=test_no,
        tests=tests,
        depth=int(depths.max()),
    )


def sum_shares(
    trees: PackedTrees, columns: Mapping[str, pa.Array], cuts: Sequence[tuple[int, int]]
) -> pa.ListArray:
    """Sum ``churn_share`` over the first n trees for each record and ``(n, depth)`` in ``cuts``.

    Traversal stops at a leaf or after ``depth`` splits. Values are summed strictly in tree order so
    that scores do not depend on how records are batched.
    """
    chunks = []
    for traversal in _iter_traversals(trees, columns):
        sums = np.zeros((len(cuts), len(traversal.record_no)))
        for tree_idx, root in enumerate(trees["roots"]):
            depth_limits = [
                min(depth, trees["depth"]) if tree_idx < n else -1 for n, depth in cuts
            ]
            for level, node in enumerate(
                islice(traversal.down_from(root), max(depth_limits) + 1)
            ):
                if cut_indices := [
                    i for i, limit in enumerate(depth_limits) if limit == level
                ]:
                    sums[cut_indices] += _gather(trees["churn_share"], node)
        chunks.append(sums)
    return _list_per_record(chunks)


def sum_effects(trees: PackedTrees, columns: Mapping[str, pa.Array]) -> pa.ListArray:
    """Sum the changes in ``churn_share`` along each record's decision paths, per split feature."""
    names = list(columns)
    shares = trees["churn_share"]
    column_by_test = [
        names.index(feature) for feature, operands in trees["tests"] for _ in operands
    ]
    column_by_node = np.array([0, *column_by_test])[trees["test_no"]]
    chunks = []
    for traversal in _iter_traversals(trees, columns):
        effects = np.zeros((len(names), len(traversal.record_no)))
        for root in trees["roots"]:
            for parent, child in pairwise(traversal.down_from(root)):
                effects[column_by_node[parent], traversal.record_no] += (
                    shares[child] - shares[parent]
                )
        chunks.append(effects)
    return _list_per_record(chunks)


class _TreeTraversal:
    """Traversal state for a record batch. Each distinct split condition is evaluated only once."""

    def __init__(self, trees: PackedTrees, batch: pa.RecordBatch) -> None:
        self.record_no = np.arange(len(batch))
        self._trees = trees
        self._first_outcome = trees["test_no"] * len(batch)
        outcomes = [
            _evaluate_splits(batch[feature], operands)
            for feature, operands in trees["tests"]
        ]
        self._outcomes = np.vstack([np.zeros(len(batch), bool), *outcomes]).view(
            np.uint8
        )

    def down_from(self, root: int) -> Iterator[np.ndarray]:
        """Yield the node index of every record at each depth, starting at the root."""
        node = np.full(len(self.record_no), root)
        yield node
        for _ in range(self._trees["depth"]):
            outcome_idx = _gather(self._first_outcome, node)
            outcome_idx += self.record_no
            child_idx = node + node
            child_idx += _gather(self._outcomes, outcome_idx)
            node = _gather(self._trees["children"], child_idx)
            yield node


def _iter_traversals(
    trees: PackedTrees, columns: Mapping[str, pa.Array]
) -> Iterator[_TreeTraversal]:
    batch = pa.record_batch(columns)
    n_tests = 1 + sum(len(operands) for _, operands in trees["tests"])
    chunk_size = max(1, _MAX_OUTCOMES // n_tests)
    for start in range(0, len(batch) or 1, chunk_size):
        yield _TreeTraversal(trees, batch.slice(start, chunk_size))


def _evaluate_splits(column: pa.Array, operands: pa.Array) -> np.ndarray:
    """Evaluate a feature's split conditions, returning one row per threshold or category."""
    if pa.types.is_floating(operands.type):
        return column.to_numpy(zero_copy_only=False) > operands.to_numpy()[:, None]
    codes = pc.index_in(column, operands.cast(column.type)).fill_null(-1).to_numpy()
    return codes == np.arange(len(operands), dtype=codes.dtype)[:, None]


def _gather(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Take values at in-range indices. ``wrap`` only skips a bounds check that doubles runtime."""
    return values.take(indices, mode="wrap")


def _list_per_record(chunks: Sequence[np.ndarray]) -> pa.ListArray:
    values = np.hstack(chunks)
    return pa.ListArray.from_arrays(
        np.arange(0, values.size + 1, len(values)), values.T.ravel()
    )
