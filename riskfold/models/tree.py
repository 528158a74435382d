"""Pruned decision tree classifier. Rows are read only on the executors; the driver holds just the fitted tree."""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from riskfold.columns import LEAF, feature_columns
from riskfold.models.routing import Router
from riskfold.models.tree_bins import BINS, Bins
from riskfold.models.tree_growth import Region, TreeSettings, grow_trees, impurity
from riskfold.operators.pruning import Forest
from riskfold.operators.sampling import compute_class_weights
from riskfold.operators.steps import FittedStep, Step
from riskfold.runtime import SEED, create_local_frame

# Sentinel values for the split fields of a leaf node.
NO_SPLIT = {"left_no": LEAF, "right_no": LEAF, "feature": "", "split_value": -2.0}

NODE_COLUMNS = {
    "node_no": "int",
    "left_no": "int",
    "right_no": "int",
    "feature": "string",
    "split_value": "double",
    "n_rows": "bigint",
    "weight_0": "double",
    "weight_1": "double",
    "impurity": "double",
    "holdout_rows": "bigint",
    "holdout_positives": "bigint",
}


@dataclass(eq=False)
class TreeModel(FittedStep):
    """Fitted trees, one per fold. Adds ``leaf_no`` and ``score``, the leaf's weighted positive rate."""

    trees: list[list[dict]]

    def node_table(self, spark: SparkSession) -> DataFrame:
        """Return all nodes in the ``tree_nodes`` schema, using the fold number as the tree ID."""
        rows = [
            (fold, 0, fold, *(node[name] for name in NODE_COLUMNS))
            for fold, tree in enumerate(self.trees, start=1)
            for node in tree
        ]
        node_schema = ", ".join(
            f"{name} {dtype}" for name, dtype in NODE_COLUMNS.items()
        )
        return create_local_frame(
            spark, rows, f"tree_id bigint, run_id bigint, fold int, {node_schema}"
        ).coalesce(1)

    def _transform(self, df: DataFrame) -> DataFrame:
        router = Router.of(self.trees)
        return router.route(df, {"_address": router.root_of_fold}).selectExpr(
            "* EXCEPT (_address)",
            f"{router.leaf_no('_address')} AS leaf_no",
            f"{router.score('_address')} AS score",
        )


@dataclass(eq=False)
class DecisionTree(Step):
    """Fits a tree with cost-complexity pruning. Rows matching ``held_out`` are counted but not used for training.

    The split search scans ``n_bins`` equal-frequency bins per feature, then refines within the best adjacent pair.
    """

    settings: TreeSettings = TreeSettings()
    held_out: str = "false"
    seed: int = SEED
    n_bins: int = BINS

    def _fit(self, df: DataFrame) -> TreeModel:
        columns = feature_columns(df)
        grown_trees = grow_trees(
            df, columns, [self.settings], self.held_out, self.seed, self.n_bins
        )
        folds = zip(grown_trees.roots, grown_trees.bins, strict=True)
        return TreeModel(
            [
                prune_tree(self._node_table(root, columns, bins), self.settings)
                for root, bins in folds
            ]
        )

    def _node_table(
        self, root: Region, columns: Sequence[str], bins: Bins
    ) -> list[dict]:
        regions = root.nodes(0)
        node_no_by_path = {
            region.path: node_no for node_no, region in enumerate(regions)
        }
        w_0, w_1 = compute_class_weights(self.settings.class_weight, root.counts[:2])
        nodes = []
        for node_no, region in enumerate(regions):
            n_0, n_1, holdout_0, holdout_1 = region.counts
            split = NO_SPLIT
            if region.children:
                left, right = region.children[0]
                feature, threshold_step, _ = left.path[-1]
                split = {
                    "left_no": node_no_by_path[left.path],
                    "right_no": node_no_by_path[right.path],
                    "feature": columns[feature],
                    "split_value": float(bins.limits[threshold_step]),
                }
            train_stats = {
                "n_rows": n_0 + n_1,
                "weight_0": w_0 * n_0,
                "weight_1": w_1 * n_1,
            }
            node_impurity = float(
                impurity(self.settings.criterion, w_0 * n_0, w_1 * n_1)
            )
            holdout_stats = {
                "holdout_rows": holdout_0 + holdout_1,
                "holdout_positives": holdout_1,
            }
            nodes.append(
                {
                    "node_no": node_no,
                    **split,
                    **train_stats,
                    "impurity": node_impurity,
                    **holdout_stats,
                }
            )
        return nodes


def prune_tree(nodes: list[dict], settings: TreeSettings) -> list[dict]:
    """Prune a fitted tree using the stopping rules and per-leaf penalty in ``settings``."""
    forest = Forest(pa.Table.from_pylist([{"tree_id": 0, **node} for node in nodes]))
    split_mask = forest.surviving_splits(
        settings.min_split, settings.min_gain, settings.leaf_price
    )
    node_states = zip(nodes, split_mask, forest.depths(split_mask), strict=True)
    return [
        node if is_split else node | NO_SPLIT
        for node, is_split, depth in node_states
        if depth >= 0
    ]
