"""Depth calculation and cost-complexity pruning (Breiman et al., 1984) for trees stored as node tables.

Nodes are shuffled once, by tree, and each task then processes thousands of trees together, one level at a time.
Trees with more than about a million nodes are never collected whole; ``large_trees`` processes them with joins.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskfold.columns import LEAF
from riskfold.operators import large_trees
from riskfold.operators.frames import aggregate
from riskfold.operators.skew import HotGroups, rows_per_slice

# Stopping criteria and per-leaf complexity penalty used to fit risk trees.
MIN_SPLIT = 46
MIN_GAIN = 0.0012123525181736484
LEAF_PENALTY = 0.0043528172066691975

# Link strengths (effective alphas) within the tolerance of the minimum are tied; those below epsilon count as zero.
_STRENGTH_TIE_TOLERANCE = 1e-10
_STRENGTH_EPSILON = 1e-9

_MAX_SLICES_PER_TREE = 10
_SHORTLIST_LINKS = 8_192
_LINK_COLUMNS = ("node_no", "left_no", "right_no")
_COST_COLUMNS = ("n_rows", "weight_0", "weight_1", "impurity")


class Forest:
    """A batch of whole trees with child references resolved to row indices. A node missing either child is a leaf."""

    def __init__(self, nodes: pa.Table):
        self.nodes = nodes.sort_by([("tree_id", "ascending"), ("node_no", "ascending")])
        self.tree = np.unique(self["tree_id"], return_inverse=True)[1]
        self.left, self.right = self._positions("left_no"), self._positions("right_no")
        self.inner = (self.left >= 0) & (self.right >= 0)
        self.roots = np.flatnonzero(self["node_no"] == 0)

    def __getitem__(self, column: str) -> np.ndarray:
        return self.nodes[column].to_numpy()

    def levels(self, is_split: np.ndarray) -> list[np.ndarray]:
        """Return the node indices at each depth, traversing breadth-first through the nodes marked in ``is_split``."""
        levels = []
        level = self.roots
        visited = np.zeros(len(is_split), bool)
        while len(level):
            levels.append(level)
            visited[level] = True
            parents = level[is_split[level]]
            children = np.concatenate([self.left[parents], self.right[parents]])
            level = children[~visited[children]]
        return levels

    def depths(self, is_split: np.ndarray) -> np.ndarray:
        """Return each node's depth, or -1 if it is unreachable."""
        depths = np.full(len(is_split), -1, np.int32)
        for depth, level in enumerate(self.levels(is_split)):
            depths[level] = depth
        return depths

    def costs(self) -> np.ndarray:
        """Return each node's impurity scaled by its fraction of the tree's total weight."""
        weights = self["weight_0"] + self["weight_1"]
        tree_weights = np.ones(self.tree.max() + 1)
        tree_weights[self.tree[self.roots]] = weights[self.roots]
        return self["impurity"] * weights / tree_weights[self.tree]

    def surviving_splits(
        self, min_split: int, min_gain: float, leaf_price: float
    ) -> np.ndarray:
        """Return a mask of splits that pass the stopping criteria and reduce the penalised cost. Ties are pruned."""
        costs = self.costs()
        gains = costs - costs[self.left] - costs[self.right]
        is_split = self.inner & (self["n_rows"] >= min_split) & (gains >= min_gain)
        min_costs = costs + leaf_price
        for level in reversed(self.levels(is_split)):
            parents = level[is_split[level]]
            subtree_costs = (
                min_costs[self.left[parents]] + min_costs[self.right[parents]]
            )
            is_split[parents] = subtree_costs < min_costs[parents]
            min_costs[parents] = np.minimum(min_costs[parents], subtree_costs)
        return is_split

    def _positions(self, child_col: str) -> np.ndarray:
        node_keys = (self.tree << 32) + self["node_no"]
        child_nos = self.nodes[child_col].fill_null(LEAF).to_numpy()
        child_keys = (self.tree << 32) + child_nos
        indices = np.minimum(np.searchsorted(node_keys, child_keys), len(node_keys) - 1)
        return np.where(
            (child_nos != LEAF) & (node_keys[indices] == child_keys), indices, -1
        )


def prune_trees(
    nodes: DataFrame,
    min_split: int = MIN_SPLIT,
    min_gain: float = MIN_GAIN,
    leaf_price: float = LEAF_PENALTY,
) -> DataFrame:
    """Prune each tree and return the remaining nodes with their depth, score and updated leaf flag."""

    def prune(forest: Forest) -> dict:
        is_split = forest.surviving_splits(min_split, min_gain, leaf_price)
        depths = forest.depths(is_split)
        columns = {
            name: forest[name]
            for name in ("tree_id", "node_no", "weight_0", "weight_1")
        }
        return {
            name: values[depths >= 0]
            for name, values in {
                **columns,
                "depth": depths,
                "is_leaf": ~is_split,
            }.items()
        }

    schema = "tree_id bigint, node_no int, weight_0 double, weight_1 double, depth int, is_leaf boolean"
    small_tree_nodes, large_tree_nodes = _split_by_tree_size(nodes)
    if large_tree_nodes is not None:
        small_tree_nodes = small_tree_nodes.unionByName(
            large_trees.filter_by_ancestor_cost(
                large_tree_nodes, max(min_gain, leaf_price)
            )
        )
    return _map_forests(small_tree_nodes, _COST_COLUMNS, prune, schema).selectExpr(
        "* EXCEPT (weight_0, weight_1)",
        "try_divide(weight_1, weight_0 + weight_1) AS score",
    )


def tree_depths(nodes: DataFrame) -> DataFrame:
    """Return each tree's ``depth``, the number of splits on its longest root-to-leaf path."""

    def compute_depths(forest: Forest) -> dict:
        starts = np.flatnonzero(np.diff(forest.tree, prepend=-1))
        return {
            "tree_id": forest["tree_id"][starts],
            "depth": np.maximum.reduceat(forest.depths(forest.inner), starts),
        }

    small_tree_nodes, large_tree_nodes = _split_by_tree_size(nodes)
    depths = _map_forests(
        small_tree_nodes, (), compute_depths, "tree_id bigint, depth int"
    )
    return (
        depths
        if large_tree_nodes is None
        else depths.unionByName(large_trees.depths(large_tree_nodes))
    )


def pruning_paths(nodes: DataFrame) -> DataFrame:
    """Return each tree's weakest-link pruning path, from the full tree down to the root alone."""
    dtypes = {
        "tree_id": np.int64,
        "step_no": np.int32,
        "strength": float,
        "n_leaves": np.int32,
        "leaf_cost": float,
    }

    def compute_paths(forest: Forest) -> dict:
        columns = map(np.concatenate, zip(*_WeakestLinks(forest).steps(), strict=True))
        return {
            name: values.astype(dtype)
            for (name, dtype), values in zip(dtypes.items(), columns, strict=True)
        }

    schema = (
        "tree_id bigint, step_no int, strength double, n_leaves int, leaf_cost double"
    )
    small_tree_nodes, large_tree_nodes = _split_by_tree_size(nodes)
    paths = _map_forests(small_tree_nodes, _COST_COLUMNS, compute_paths, schema)
    if large_tree_nodes is not None:
        links_per_task = _MAX_SLICES_PER_TREE * rows_per_slice(nodes.sparkSession)
        paths = paths.unionByName(
            large_trees.pruning_paths(
                large_tree_nodes, _STRENGTH_TIE_TOLERANCE, links_per_task
            )
        )
    alpha_expr = f"IF(strength >= {_STRENGTH_EPSILON}D, strength, 0D) AS alpha"
    return paths.selectExpr("tree_id", "step_no", alpha_expr, "n_leaves", "leaf_cost")


class _WeakestLinks:
    """Tracks the leaf count and total leaf cost of every subtree during weakest-link pruning."""

    def __init__(self, forest: Forest):
        self.forest = forest
        self.ids = forest["tree_id"]
        self.costs = forest.costs()
        self.leaves, self.leaf_costs = np.ones(len(self.costs), int), self.costs.copy()
        self.parents, self.n_steps = np.full(len(self.costs), -1), np.zeros(
            len(self.costs), int
        )
        for level in reversed(forest.levels(forest.inner)):
            internal_nodes = level[forest.inner[level]]
            self.parents[forest.left[internal_nodes]] = self.parents[
                forest.right[internal_nodes]
            ] = internal_nodes
            self._add_up(internal_nodes)
        self.parents[forest.roots] = -1

    def steps(self) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield arrays of (tree id, step, strength, leaf count, leaf cost) for each pruning round.

        The first result covers all trees before pruning; each later one covers the trees pruned in that round.
        Pruning a link can only increase its ancestors' strengths, so other links need not be rescanned until the
        shortlist of weakest links is exhausted.
        """
        roots = self.forest.roots
        links = np.arange(len(self.costs))
        yield self._state(roots, np.zeros(len(roots)))
        while len(links := links[self.leaves[links] > 1]):
            strengths = self._strengths(links)
            kth = min(_SHORTLIST_LINKS, len(links)) - 1
            threshold = np.partition(strengths, kth)[kth]
            shortlist = links[strengths <= threshold + _STRENGTH_TIE_TOLERANCE]
            while len(shortlist := shortlist[self.leaves[shortlist] > 1]):
                tree_ids, starts, counts = np.unique(
                    self.ids[shortlist], return_index=True, return_counts=True
                )
                strengths = self._strengths(shortlist)
                min_strengths = np.minimum.reduceat(strengths, starts)
                should_prune = min_strengths <= threshold
                self._cut(
                    shortlist[
                        should_prune.repeat(counts)
                        & (
                            strengths
                            <= min_strengths.repeat(counts) + _STRENGTH_TIE_TOLERANCE
                        )
                    ]
                )
                updated_roots = roots[
                    np.searchsorted(self.ids[roots], tree_ids[should_prune])
                ]
                self.n_steps[updated_roots] += 1
                yield self._state(updated_roots, min_strengths[should_prune])
                shortlist = shortlist[should_prune.repeat(counts)]

    def _state(
        self, roots: np.ndarray, strengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        return (
            self.ids[roots],
            self.n_steps[roots],
            strengths,
            self.leaves[roots],
            self.leaf_costs[roots],
        )

    def _strengths(self, links: np.ndarray) -> np.ndarray:
        return np.nan_to_num(
            (self.costs[links] - self.leaf_costs[links]) / (self.leaves[links] - 1),
            nan=np.inf,
        )

    def _add_up(self, internal_nodes: np.ndarray) -> None:
        for totals in (self.leaves, self.leaf_costs):
            totals[internal_nodes] = (
                totals[self.forest.left[internal_nodes]]
                + totals[self.forest.right[internal_nodes]]
            )

    def _cut(self, links: np.ndarray) -> None:
        to_prune, ancestors = links, self.parents[links]
        while len(to_prune := to_prune[self.leaves[to_prune] > 1]):
            self.leaves[to_prune], self.leaf_costs[to_prune] = 1, self.costs[to_prune]
            to_prune = np.append(
                self.forest.left[to_prune], self.forest.right[to_prune]
            )
        while len(
            ancestors := ancestors[(ancestors >= 0) & (self.leaves[ancestors] > 1)]
        ):
            self._add_up(ancestors)
            ancestors = self.parents[ancestors]


def _split_by_tree_size(nodes: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Return the nodes of trees that fit in one task, and the nodes of larger trees (``None`` if there are none)."""
    nodes = nodes.select("tree_id", *_LINK_COLUMNS, *_COST_COLUMNS)
    hot_trees = HotGroups.find(nodes, ["tree_id"], _MAX_SLICES_PER_TREE)
    return hot_trees.other_rows(nodes), hot_trees.hot_rows(nodes) if hot_trees else None


def _map_forests(
    nodes: DataFrame,
    columns: Sequence[str],
    func: Callable[[Forest], dict],
    schema: str,
) -> DataFrame:
    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tree_ids = batch["tree_id"].take(batch["nodes"].value_parent_indices())
            table = pa.Table.from_struct_array(batch["nodes"].flatten()).append_column(
                "tree_id", tree_ids
            )
            yield pa.record_batch(func(Forest(table)))

    fields = ", ".join((*_LINK_COLUMNS, *columns))
    trees = aggregate(
        nodes.repartition("tree_id"),
        ["tree_id"],
        {"nodes": f"collect_list(({fields}))"},
    )
    return trees.mapInArrow(process_batches, schema)
