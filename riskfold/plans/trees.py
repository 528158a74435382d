"""Jobs that prune and explain the stored decision trees of archived runs."""

from pyspark.sql import DataFrame, SparkSession

from riskfold.functions.sql import string
from riskfold.operators import pruning, trees
from riskfold.sources.tables import read_fold_results, read_table

# Model name of the decision tree in archived run results.
TREE_MODEL_NAME = "Árvore de Decisão"


def tree_pruning(
    spark: SparkSession, data_dir: str, leaf_price: float = pruning.LEAF_PENALTY
) -> DataFrame:
    """Apply cost-complexity pruning to every stored tree.

    Returns the remaining nodes with their original IDs. A split is kept only if it meets the minimum row count and
    gain, and its subtree reduces the tree's impurity by more than ``leaf_price`` per additional leaf.
    """
    return pruning.prune_trees(_read_nodes(spark, data_dir), leaf_price=leaf_price)


def tree_pruning_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost-complexity pruning path of every stored tree.

    Returns one row per tree and pruning step, from the full tree down to its root. ``alpha`` is the per-leaf penalty
    at which that step's subtree becomes optimal.
    """
    return pruning.pruning_paths(_read_nodes(spark, data_dir))


def tree_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the size, depth and purity of each stored tree.

    Returns one row per tree, without further pruning. A large number of pure leaves indicates overfitting.
    """
    return trees.tree_shapes(_read_nodes(spark, data_dir))


def tree_rules(
    spark: SparkSession, data_dir: str, max_depth: int = trees.RULE_DEPTH
) -> DataFrame:
    """Export the top splits of each stored tree as human-readable decision rules.

    Returns one row per path. Paths that continue beyond the splits at ``max_depth`` are marked ``truncated``.
    """
    return trees.export_rules(_read_nodes(spark, data_dir), max_depth)


def tree_importance(
    spark: SparkSession, data_dir: str, limit: int = trees.TOP_FEATURES
) -> DataFrame:
    """Rank the features of each stored tree by impurity-based importance.

    Returns up to ``limit`` rows per tree. A feature's importance is the fraction of the tree's total impurity
    decrease that comes from splits on that feature.
    """
    return trees.top_features(_read_nodes(spark, data_dir), limit)


def best_fold_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``tree_importance`` for the fold with the highest F1 score in each run."""
    tree_folds = read_fold_results(spark, data_dir).filter(
        f"model_name = {string(TREE_MODEL_NAME)}"
    )
    return trees.best_fold_features(_read_nodes(spark, data_dir), tree_folds)


def importance_across_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the stability of feature importances across each run's folds.

    Returns one row per run and feature with positive gain in any tree. Importance is 0 in trees that do not use it.
    """
    return trees.importance_stability(_read_nodes(spark, data_dir))


def _read_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tree_nodes")
