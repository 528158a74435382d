"""Test pruning and reading of stored trees against recursive, single-tree reference implementations."""

import math
import random
from collections.abc import Iterator

import pytest

from riskfold.operators.pruning import LEAF_PENALTY, MIN_GAIN, MIN_SPLIT
from riskfold.operators.skew import SLICE_ROWS_SETTING
from riskfold.plans import trees
from tests.helpers import (
    as_tuples,
    assert_same_table,
    run_sql_definition,
    session_setting,
    read_table_rows,
    write_table,
)

Tree = dict[int, dict]


def make_random_tree(
    tree_id: int, max_depth: int, split_probability: float, one_sided: bool = False
) -> list[dict]:
    """Generate a random tree with arbitrary node numbers and occasional zero-gain splits."""
    rng, nodes = random.Random(tree_id), []
    node_numbers = iter(rng.sample(range(1, 5000), 4999))

    def build_subtree(node_no: int, weights: list[float], remaining_depth: int) -> None:
        proportions = [weight / sum(weights) for weight in weights]
        node = {
            "tree_id": tree_id,
            "run_id": 1,
            "fold": tree_id,
            "node_no": node_no,
            "n_rows": round(sum(weights)),
        }
        node |= {
            "weight_0": weights[0],
            "weight_1": weights[1],
            "impurity": -sum(p * math.log2(p) for p in proportions),
        }
        node |= {"left_no": -1, "right_no": -1, "feature": "", "split_value": -2.0}
        nodes.append(node)
        if remaining_depth and rng.random() < split_probability:
            node.update(
                left_no=next(node_numbers),
                right_no=next(node_numbers),
                feature=rng.choice("abc"),
                split_value=1.5,
            )
            fractions = (
                [0.5, 0.5]
                if rng.random() < 0.1 and node_no
                else [rng.uniform(0.1, 0.9) for _ in weights]
            )
            left = [
                weight * (fraction**0.1 if one_sided else fraction)
                for weight, fraction in zip(weights, fractions, strict=True)
            ]
            build_subtree(node["left_no"], left, remaining_depth - 1)
            build_subtree(
                node["right_no"],
                [weights[0] - left[0], weights[1] - left[1]],
                0 if one_sided else remaining_depth - 1,
            )

    build_subtree(0, [3000.0, 2000.0], max_depth)
    return nodes


@pytest.fixture(scope="module")
def forest(spark, tiny_data, tmp_path_factory) -> tuple[str, dict[int, Tree]]:
    """Write root-only, deep one-sided, full, unbalanced and stored trees; return the data directory and trees by ID."""
    nodes = [
        *make_random_tree(1, 0, 1),
        *make_random_tree(2, 40, 1, one_sided=True),
        *make_random_tree(3, 6, 1),
    ]
    nodes += [
        node for tree_id in range(4, 20) for node in make_random_tree(tree_id, 5, 0.8)
    ]
    trees_by_id: dict[int, Tree] = {}
    for node in nodes + read_table_rows(tiny_data, "tree_nodes"):
        trees_by_id.setdefault(node["tree_id"], {})[node["node_no"]] = node
    rows = [node for tree in trees_by_id.values() for node in tree.values()]
    return (
        write_table(tmp_path_factory.mktemp("forest"), "tree_nodes", rows),
        trees_by_id,
    )


def compute_weighted_impurity(tree: Tree, node_no: int) -> float:
    weight, root_weight = (
        tree[i]["weight_0"] + tree[i]["weight_1"] for i in (node_no, 0)
    )
    return tree[node_no]["impurity"] * weight / root_weight


def children(tree: Tree, node_no: int) -> list[int]:
    return (
        []
        if tree[node_no]["left_no"] == -1
        else [tree[node_no]["left_no"], tree[node_no]["right_no"]]
    )


def find_min_cost_subtree(
    tree: Tree, node_no: int = 0, depth: int = 0
) -> tuple[float, list[tuple]]:
    leaf_result = (
        compute_weighted_impurity(tree, node_no) + LEAF_PENALTY,
        [(node_no, depth, True)],
    )
    child_nodes = children(tree, node_no)
    gain = compute_weighted_impurity(tree, node_no) - sum(
        compute_weighted_impurity(tree, child) for child in child_nodes
    )
    if not child_nodes or tree[node_no]["n_rows"] < MIN_SPLIT or gain < MIN_GAIN:
        return leaf_result
    (left_cost, left), (right_cost, right) = (
        find_min_cost_subtree(tree, child, depth + 1) for child in child_nodes
    )
    return min(
        leaf_result,
        (left_cost + right_cost, [(node_no, depth, False), *left, *right]),
        key=lambda candidate: candidate[0],
    )


def reference_pruning_path(tree: Tree) -> Iterator[tuple[float, int, float]]:
    pruned, alpha = set(), 0.0

    def evaluate_subtree(node_no: int, alphas: dict[int, float]) -> tuple[int, float]:
        if node_no in pruned or not children(tree, node_no):
            return 1, compute_weighted_impurity(tree, node_no)
        num_leaves, total_impurity = map(
            sum,
            zip(
                *(evaluate_subtree(child, alphas) for child in children(tree, node_no)),
                strict=True,
            ),
        )
        alphas[node_no] = (
            compute_weighted_impurity(tree, node_no) - total_impurity
        ) / (num_leaves - 1)
        return num_leaves, total_impurity

    while True:
        effective_alphas: dict[int, float] = {}
        yield alpha if alpha >= 1e-9 else 0.0, *evaluate_subtree(0, effective_alphas)
        if not effective_alphas:
            return
        alpha = min(effective_alphas.values())
        pruned.update(
            node_no
            for node_no, node_alpha in effective_alphas.items()
            if node_alpha <= alpha + 1e-10
        )


def test_pruning_keeps_min_cost_subtree(spark, forest, any_group_size):
    data_dir, trees_by_id = forest
    expected = sorted(
        (tree_id, *node)
        for tree_id, tree in trees_by_id.items()
        for node in find_min_cost_subtree(tree)[1]
    )
    actual = as_tuples(trees.tree_pruning(spark, data_dir))
    assert [row[:4] for row in actual] == expected
    for tree_id, node_no, _, _, score in actual:
        node = trees_by_id[tree_id][node_no]
        assert score == pytest.approx(
            node["weight_1"] / (node["weight_0"] + node["weight_1"])
        )


def test_pruning_path_prunes_weakest_links_first(spark, forest, any_group_size):
    data_dir, trees_by_id = forest
    expected = [
        (tree_id, step_no, *step)
        for tree_id in sorted(trees_by_id)
        for step_no, step in enumerate(reference_pruning_path(trees_by_id[tree_id]))
    ]
    for actual, step in zip(
        as_tuples(trees.tree_pruning_path(spark, data_dir)), expected, strict=True
    ):
        assert actual == pytest.approx(step, rel=0, abs=1e-10)


@pytest.mark.parametrize("slice_rows", [100, 4], ids=["in one task", "by joins"])
def test_nodes_within_tolerance_of_min_alpha_are_pruned_together(
    spark, tmp_path, slice_rows
):
    gains = [
        0.01 + 1e-11 * offset
        for offset in (4, 6, 13, 15, 22, 26, 33, 37, 41, 48, 55, 59, 66, 70, 500, 900)
    ]
    nodes = []
    for node_no in range(63):
        depth = (node_no + 1).bit_length() - 1
        weight = 2.0**-depth
        node_cost = (
            gains[node_no - 15]
            if depth == 4
            else 0.0 if depth == 5 else 4.0**-depth * 9
        )
        left, right = (2 * node_no + 1, 2 * node_no + 2) if depth < 5 else (-1, -1)
        node_stats = {
            "weight_0": weight,
            "weight_1": weight,
            "impurity": node_cost / weight,
        }
        nodes.append(
            {
                "tree_id": 1,
                "node_no": node_no,
                "left_no": left,
                "right_no": right,
                **node_stats,
            }
        )
    expected = list(reference_pruning_path(dict(enumerate(nodes))))
    assert [num_leaves for _, num_leaves, _ in expected[:8]] == [
        32,
        29,
        27,
        25,
        23,
        21,
        19,
        18,
    ]
    with session_setting(spark, SLICE_ROWS_SETTING, slice_rows):
        actual = as_tuples(
            trees.tree_pruning_path(spark, write_table(tmp_path, "tree_nodes", nodes))
        )
    assert [row[2:] for row in actual] == [
        pytest.approx(step, abs=1e-13) for step in expected
    ]


@pytest.mark.parametrize("slice_rows", [100, 4], ids=["in one task", "by joins"])
def test_effective_alpha_includes_unpruned_weaker_descendants(
    spark, tmp_path, slice_rows
):
    nodes, expected = [], []
    for tree_id, scale in enumerate([0, 1e-7, 1e-6, 1e-5]):
        tree = {
            node["node_no"]: node | {"impurity": scale * node["impurity"]}
            for node in make_random_tree(tree_id, 6, 1)
        }
        nodes += tree.values()
        expected += [
            (tree_id, step_no, *step)
            for step_no, step in enumerate(reference_pruning_path(tree))
        ]
    with session_setting(spark, SLICE_ROWS_SETTING, slice_rows):
        actual = as_tuples(
            trees.tree_pruning_path(spark, write_table(tmp_path, "tree_nodes", nodes))
        )
    assert actual == [pytest.approx(step, rel=0, abs=1e-16) for step in expected]


@pytest.mark.parametrize(
    "job", [trees.tree_structure, trees.tree_rules, trees.importance_across_folds]
)
def test_jobs_match_sql_definition_on_edge_case_trees(spark, forest, hot_groups, job):
    assert_same_table(
        job(spark, forest[0]).toArrow(), run_sql_definition(job.__name__, forest[0])
    )


def test_node_with_missing_child_is_treated_as_leaf(spark, tmp_path):
    nodes = make_random_tree(1, 3, 1)
    nodes[0]["right_no"] = None
    data_dir = write_table(tmp_path, "tree_nodes", nodes)
    assert as_tuples(trees.tree_pruning(spark, data_dir)) == [(1, 0, 0, True, 0.4)]
    assert [
        row.n_leaves for row in trees.tree_pruning_path(spark, data_dir).collect()
    ] == [1]
