"""Route rows through decision trees with projections that run in generated code, without shuffles or Python UDFs.

A nested ``CASE`` would grow with the tree until it exceeded the JVM's method size limit. Instead, each tree level gets
one projection, which looks up the row's current split in that level's array literals.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskfold.functions.sql import alias_expressions, names, array_literal, quoted
from riskfold.operators.frames import split_codegen_stage
from riskfold.operators.steps import per_fold

_STEPS_PER_METHOD = 8


@dataclass(frozen=True)
class _Level:
    """The split nodes at one depth across all trees, with their left and right child addresses interleaved."""

    splits: list[Mapping]
    children: list[int]


@dataclass(frozen=True)
class Router:
    """Trees in level order. A split's address is its index within its level; leaf addresses count down from -1."""

    roots: list[int]
    levels: list[_Level]
    leaves: list[Mapping]

    @classmethod
    def of(cls, trees: Sequence[Sequence[Mapping]]) -> "Router":
        """Build a router from one node table per tree. A node with an incomplete split is treated as a leaf."""
        unvisited = {
            (tree_no, node["node_no"]): node
            for tree_no, tree in enumerate(trees)
            for node in tree
        }
        frontier, leaves, splits, addresses = (
            [(tree_no, 0) for tree_no in range(len(trees))],
            [],
            [],
            [],
        )
        while frontier:
            if len(unvisited.keys() & frontier) < len(frontier):
                raise ValueError("A tree has no root, or a node with two parents")
            level, frontier = [(key[0], unvisited.pop(key)) for key in frontier], []
            splits.append([])
            addresses.append([])
            for tree_no, node in level:
                children = [(tree_no, node["left_no"]), (tree_no, node["right_no"])]
                if (
                    node["feature"]
                    and node["split_value"] is not None
                    and all(key in unvisited for key in children)
                ):
                    addresses[-1].append(len(splits[-1]))
                    splits[-1].append(node)
                    frontier += children
                else:
                    leaves.append(node)
                    addresses[-1].append(-len(leaves))
        return cls(
            addresses[0] if trees else [],
            list(map(_Level, splits, addresses[1:])),
            leaves,
        )

    @property
    def root_of_fold(self) -> str:
        """The SQL expression for the root address of the row's fold, assuming one tree per fold."""
        return per_fold(self.roots, "int")

    def route(
        self,
        df: DataFrame,
        roots: Mapping[str, str],
        feature_expr: Callable[[str], str] = quoted,
    ) -> DataFrame:
        """For each named root address in ``roots``, add a column with the address of the leaf that the row reaches.

        ``feature_expr`` maps a feature name to its SQL expression. Nulls are treated as 0, as in training.
        """
        if not roots:
            return df
        features = list(
            dict.fromkeys(
                split["feature"] for level in self.levels for split in level.splits
            )
        )
        values_sql = ", ".join(
            f"coalesce(double({feature_expr(feature)}), 0D)" for feature in features
        )
        df = split_codegen_stage(df).selectExpr(
            "*", f"stack(1, array({values_sql})) AS _values", *alias_expressions(roots)
        )
        other_columns = f"* EXCEPT ({names(roots)})"
        levels_per_method = max(_STEPS_PER_METHOD // len(roots), 1)
        for depth, level in enumerate(self.levels, start=1):
            steps = {name: _step(level, name, features) for name in roots}
            # A generator ends the generated Java method and stops the optimiser inlining the steps into a later filter.
            if depth % levels_per_method == 0 or depth == len(self.levels):
                df = df.selectExpr(
                    other_columns,
                    f"stack(1, {', '.join(steps.values())}) AS ({names(steps)})",
                )
            else:
                df = df.selectExpr(other_columns, *alias_expressions(steps))
        return df.drop("_values")

    def leaf_no(self, address: str) -> str:
        """Return the SQL expression for the node number of the leaf at ``address``."""
        return f"get({array_literal((leaf['node_no'] for leaf in self.leaves), 'int')}, -1 - {address})"

    def score(self, address: str) -> str:
        """Return the SQL expression for the weighted fraction of label 1 in the leaf at ``address``."""
        leaf_scores = (
            leaf["weight_1"] / (leaf["weight_0"] + leaf["weight_1"] or 1)
            for leaf in self.leaves
        )
        return f"get({array_literal(leaf_scores)}, -1 - {address})"


def _step(level: _Level, address: str, features: list[str]) -> str:
    feature_indices = array_literal(
        (features.index(split["feature"]) for split in level.splits), "int"
    )
    thresholds = array_literal(split["split_value"] for split in level.splits)
    goes_right = f"get(_values, get({feature_indices}, {address})) > get({thresholds}, {address})"
    return f"IF({address} < 0, {address}, get({array_literal(level.children, 'int')}, 2 * {address} + int({goes_right})))"
