"""Distributed operations on stored trees that are too large for one task, using one join per level.

Smaller trees are handled by ``pruning``, which processes thousands of them per task after a single shuffle.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import from_arrow_schema

from riskfold.columns import IS_INTERNAL_NODE
from riskfold.functions.sql import double
from riskfold.operators.frames import aggregate
from riskfold.operators.ordering import running_sums
from riskfold.operators.skew import slice_hot_groups
from riskfold.runtime import checkpoint

_NODE = ["tree_id", "node_no"]
_PLACE = ["tree_id", "path"]
_LINK_STAT_TYPES = {
    "gain": pa.float64(),
    "n_splits": pa.int64(),
    "strength": pa.float64(),
}
_CUTS_SCHEMA = pa.schema(
    {"tree_id": pa.int64(), "path": pa.string(), **_LINK_STAT_TYPES}
)
_SHORTLIST_FRACTION = 1 / 16


def depths(nodes: DataFrame) -> DataFrame:
    """Compute the maximum ``depth`` of each tree."""
    return aggregate(
        reduce(DataFrame.unionByName, _nodes_by_depth(nodes)),
        ["tree_id"],
        {"depth": "max(depth)"},
    )


def filter_by_ancestor_cost(nodes: DataFrame, min_cost: float) -> DataFrame:
    """Return the nodes whose ancestors all have a cost of at least ``min_cost``.

    A subtree's gain cannot exceed its root's cost, so the other nodes would be pruned anyway. The costs in a level
    sum to at most the tree's root cost, which bounds the nodes retained per level regardless of tree size.
    """
    return reduce(
        DataFrame.unionByName, _nodes_by_depth(nodes, f"cost >= {double(min_cost)}")
    ).select(*nodes.columns)


def pruning_paths(
    nodes: DataFrame, tolerance: float, max_links_per_task: int
) -> DataFrame:
    """Compute each tree's weakest-link (cost-complexity) pruning path, with the ``strength`` of each step.

    A step prunes all links within ``tolerance`` of the weakest and depends on the previous step. However, a cut only
    increases the strength of its ancestors, so a tree's ``max_links_per_task`` weakest links are enough to determine
    many steps. Each iteration computes those steps and then updates the remaining links.
    """
    levels = _nodes_by_depth(nodes)
    # Subtracting the leaves' values from a node's own cost and count gives its subtree's gain and number of splits.
    node_stats = reduce(DataFrame.unionByName, levels).selectExpr(
        "*", "cost AS gain", "-1L AS n_splits"
    )
    links = _apply_cuts(
        node_stats.where(IS_INTERNAL_NODE),
        node_stats.where(f"({IS_INTERNAL_NODE}) IS NOT TRUE"),
    )
    all_cuts = levels[0].selectExpr(
        "tree_id", "double('-inf') AS strength", "0D AS gain", "0L AS n_splits", "cost"
    )
    while not links.isEmpty():
        cuts = checkpoint(_next_cuts(links, tolerance, max_links_per_task))
        links = _apply_cuts(links, cuts)
        all_cuts = all_cuts.unionByName(
            cuts.selectExpr("* EXCEPT (path)", "0D AS cost")
        )
    agg_exprs = {name: f"sum({name})" for name in ("gain", "n_splits", "cost")}
    steps = checkpoint(aggregate(all_cuts, ["tree_id", "strength"], agg_exprs))
    sum_exprs = {
        "gained": "gain",
        "splits": "n_splits",
        "steps": "1",
        "root_cost": "cost",
    }
    return _running_sums_by_tree(steps, "strength", sum_exprs).selectExpr(
        "tree_id",
        "int(steps - 1) AS step_no",
        "strength",
        "int(1 + splits_total - splits) AS n_leaves",
        "root_cost - (gained_total - gained) AS leaf_cost",
    )


def _running_sums_by_tree(
    df: DataFrame, order_col: str, sum_exprs: dict[str, str]
) -> DataFrame:
    return running_sums(
        slice_hot_groups(df, ["tree_id"], order_col), ["tree_id"], order_col, sum_exprs
    )


def _apply_cuts(links: DataFrame, cuts: DataFrame) -> DataFrame:
    """Drop the links pruned by ``cuts`` and subtract the pruned ``gain`` and ``n_splits`` from their ancestors.

    A subtree is a contiguous range when sorted by path, so its total is the difference of two running sums.
    """
    link_bounds = "stack(2, path, -1, path || '4', 1) AS (mark, side)"
    cut_bounds = "stack(2, path || '0', gain, n_splits, 1, path || '3', 0D, 0L, -1) AS (mark, cut_gain, n_cut, opens)"
    link_markers = links.selectExpr(*_PLACE, "gain", "n_splits", link_bounds)
    markers = link_markers.unionByName(
        cuts.selectExpr("tree_id", cut_bounds), allowMissingColumns=True
    ).fillna(0)
    prefix_sums = _running_sums_by_tree(
        markers, "mark", {"gained": "cut_gain", "splits": "n_cut", "above": "opens"}
    )
    agg_exprs = {
        "gain": "min(gain) - sum(side * gained)",
        "n_splits": "min(n_splits) - sum(side * splits)",
    }
    remaining_links = aggregate(
        prefix_sums.where("side != 0 AND above = 0"), _PLACE, agg_exprs
    ).where("n_splits > 0")
    return checkpoint(
        remaining_links.selectExpr(
            "*", "nanvl(gain / n_splits, double('inf')) AS strength"
        )
    )


def _next_cuts(
    links: DataFrame, tolerance: float, max_links_per_task: int
) -> DataFrame:
    """Return the cuts for each tree's next pruning steps, with the ``strength`` of their step.

    If a single step prunes more links than fit in one task, they are selected with a distributed filter instead.
    """

    def prune_candidates(candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by("path")
        paths = candidates["path"].to_numpy()
        subtree_ranges = [np.arange(len(paths)), np.searchsorted(paths, paths + "4")]
        link_stats = [candidates[name].to_numpy() for name in _LINK_STAT_TYPES]
        link_records = np.rec.fromarrays(
            subtree_ranges + link_stats, names=["start", "stop", *_LINK_STAT_TYPES]
        )
        cuts = _compute_cut_sequence(
            link_records, candidates["bound"][0].as_py(), tolerance
        )
        cut_keys = candidates.select(_PLACE).take(cuts["start"])
        return pa.table(
            [*cut_keys.columns, *(cuts[name] for name in _LINK_STAT_TYPES)],
            schema=_CUTS_SCHEMA,
        )

    strength_counts = checkpoint(
        aggregate(links, ["tree_id", "strength"], {"n": "count(*)"})
    )
    ranked = _running_sums_by_tree(strength_counts, "strength", {"n_weak": "n"})
    bound_expr = f"min(IF(n_weak > {max_links_per_task}, strength, double('inf')))"
    # Safe to broadcast: one row per large tree, and ``HotGroups`` reports at most ``MAX_SLICES`` of them.
    bounds = broadcast(
        checkpoint(
            aggregate(
                ranked, ["tree_id"], {"weakest": "min(strength)", "bound": bound_expr}
            )
        )
    )
    links_with_bounds = links.join(bounds, "tree_id")
    threshold = f"weakest + {double(tolerance)}"
    candidates_by_tree = links_with_bounds.where(
        f"greatest(strength, {threshold}) < bound"
    ).groupBy("tree_id")
    cuts = candidates_by_tree.applyInArrow(
        prune_candidates, from_arrow_schema(_CUTS_SCHEMA)
    )
    if bounds.where(f"bound <= {threshold}").isEmpty():
        return cuts
    tied_links = links_with_bounds.where(f"greatest(strength, bound) <= {threshold}")
    subtree_roots = _apply_cuts(
        tied_links,
        tied_links.selectExpr("tree_id", "path", "0D AS gain", "0L AS n_splits"),
    )
    return cuts.union(
        subtree_roots.join(bounds, "tree_id").select(
            *_PLACE, "gain", "n_splits", "weakest"
        )
    )


def _compute_cut_sequence(
    links: np.ndarray, upper_bound: float, tolerance: float
) -> np.ndarray:
    """Return the cuts for all pruning steps below ``upper_bound``, given every link weaker than that bound.

    Links and cuts are sorted by ``start``, and a link's descendants start before its ``stop``.
    """
    cut_batches = [links[:0]]
    while (
        len(links)
        and (min_strength := links["strength"].min()) + tolerance < upper_bound
    ):
        tighter_bound = min(
            np.quantile(links["strength"], _SHORTLIST_FRACTION, method="lower"),
            upper_bound,
        )
        if min_strength + tolerance < tighter_bound:
            cuts = _compute_cut_sequence(
                links[links["strength"] < tighter_bound], tighter_bound, tolerance
            )
        else:
            weakest_links = links[links["strength"] <= min_strength + tolerance]
            cuts = weakest_links[_unpruned_mask(weakest_links, weakest_links)]
            cuts["strength"] = min_strength
        cut_batches.append(cuts)
        start_idx, stop_idx = np.searchsorted(
            cuts["start"], [links["start"], links["stop"]]
        )
        for name in ("gain", "n_splits"):
            prefix_sums = np.append(0, np.cumsum(cuts[name]))
            links[name] -= prefix_sums[stop_idx] - prefix_sums[start_idx]
        links = links[(links["n_splits"] > 0) & _unpruned_mask(links, cuts)]
        links["strength"] = links["gain"] / links["n_splits"]
    cuts = np.concatenate(cut_batches)
    return cuts[np.argsort(cuts["start"])]


def _unpruned_mask(links: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the links that have no ancestor in ``cuts``."""
    max_stop = np.append(0, np.maximum.accumulate(cuts["stop"]))
    return links["start"] >= max_stop[np.searchsorted(cuts["start"], links["start"])]


def _nodes_by_depth(
    nodes: DataFrame, expand_condition: str = "true"
) -> list[DataFrame]:
    """Return the nodes at each ``depth`` with their ``cost``, expanding only those that match ``expand_condition``.

    A node's ``path`` from the root has a 1 for each left branch and a 2 for each right branch.
    """
    nodes = checkpoint(nodes)
    cost_expr = "impurity * (weight_0 + weight_1) / root_weight AS cost"
    roots = nodes.where("node_no = 0")
    level = roots.selectExpr(
        "*", "0 AS depth", "'' AS path", "weight_0 + weight_1 AS root_weight"
    )
    levels, n_unvisited = [], nodes.count()
    while n_unvisited >= 0:
        levels.append(checkpoint(level.selectExpr("*", cost_expr)))
        splits = levels[-1].where(f"{IS_INTERNAL_NODE} AND {expand_condition}")
        n_splits = splits.count()
        if not n_splits:
            return levels
        n_unvisited -= 2 * n_splits
        child_exprs = (
            "depth + 1 AS depth",
            "stack(2, left_no, path || '1', right_no, path || '2') AS (node_no, path)",
        )
        level = splits.selectExpr("tree_id", "root_weight", *child_exprs).join(
            nodes, _NODE
        )
    raise ValueError("The links of a stored tree lead to some node more than once")
