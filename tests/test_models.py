"""Test classifiers against MLlib, brute-force implementations or problems with known solutions."""

from dataclasses import replace

import numpy as np
import pytest

from riskfold import runtime
from riskfold.functions.numeric import deterministic_uniform
from riskfold.models import blocks, recipes, tree_growth
from riskfold.models.routing import Router
from riskfold.models.tree import NO_SPLIT, DecisionTree, TreeModel
from riskfold.models.tree_growth import TreeSettings, grow_trees, impurity
from riskfold.operators.sampling import class_sizes, row_weight
from tests.helpers import (
    as_pandas,
    collect_column,
    make_feature_dataframe,
    make_dataframe,
    measure_peak_memory,
)


def get_classifier_name(classifier) -> str:
    return type(classifier).__name__


def make_noisy_linear_data(n_rows: int = 600) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(0)
    x = rng.normal(size=(n_rows, 4))
    return x, (x @ [2, -1, 0, 0] - 1 + rng.logistic(size=n_rows) > 0).astype(int)


def make_circle_data(spark, seed: int):
    """Generate points labelled by whether they lie outside a circle, so the classes are not linearly separable."""
    x = np.random.default_rng(seed).normal(size=(2000, 2))
    return make_feature_dataframe(
        spark, x, label=(np.linalg.norm(x, axis=1) > 1.4).astype(int)
    ).coalesce(2)


@pytest.mark.parametrize("limit", [0.997, 0.5031, 0.001])
def test_tree_finds_split_threshold_within_bin(spark, limit):
    x = np.random.default_rng(0).random((100_000, 1))
    df = make_feature_dataframe(spark, x, label=(x[:, 0] > limit).astype(int))
    model = DecisionTree(held_out="row_id % 4 = 0").fit(df)
    assert model.trees[0][0]["split_value"] == pytest.approx(limit, abs=1.5e-4)
    holdout_counts = dict(
        model.transform(df).where("row_id % 4 = 0").groupBy("leaf_no").count().collect()
    )
    assert holdout_counts == {
        node["node_no"]: node["holdout_rows"]
        for node in model.trees[0]
        if node["left_no"] == -1
    }


def test_with_settings_overrides_only_specified_keys():
    tuned = recipes.tree_recipe().with_settings(
        '{"criterion": "gini", "max_depth": null, "n_bins": 32}'
    )
    assert (tuned.classifier.settings, tuned.classifier.n_bins) == (
        TreeSettings("gini", None),
        32,
    )
    assert (
        tuned.oversampled
        and recipes.tree_recipe().with_settings(tuned.settings).settings
        == tuned.settings
    )


@pytest.mark.parametrize("criterion", ["entropy", "gini"])
def test_every_tree_split_maximises_gain(spark, criterion):
    x, labels = make_noisy_linear_data()
    x = np.clip(np.round(2 * x), -4, 4)
    settings = TreeSettings(
        criterion, max_depth=4, min_split=20, min_leaf=7, min_gain=1e-3, leaf_price=0
    )
    (tree,) = (
        DecisionTree(settings).fit(make_feature_dataframe(spark, x, label=labels)).trees
    )
    nodes = {node["node_no"]: node for node in tree}

    def weighted_impurity(mask: np.ndarray) -> float:
        weights = np.bincount(labels[mask], minlength=2) * [1, 2]
        return (
            impurity(criterion, *weights) * weights.sum() / (len(labels) + labels.sum())
        )

    def check_subtree(node: dict, mask: np.ndarray, depth: int) -> None:
        assert (node["n_rows"], node["weight_1"]) == (
            mask.sum(),
            2 * labels[mask].sum(),
        )
        left_masks = {
            (f"x{i}", threshold): mask & (x[:, i] <= threshold)
            for i in range(4)
            for threshold in range(-4, 5)
        }
        gains = {
            split: weighted_impurity(mask)
            - weighted_impurity(left)
            - weighted_impurity(mask & ~left)
            for split, left in left_masks.items()
            if depth < 4 and mask.sum() >= 20 and 7 <= left.sum() <= mask.sum() - 7
        }
        if node["left_no"] == -1:
            assert max(gains.values(), default=0) < 1e-3
            return
        split = node["feature"], node["split_value"]
        assert gains[split] == pytest.approx(max(gains.values()))
        check_subtree(nodes[node["left_no"]], left_masks[split], depth + 1)
        check_subtree(nodes[node["right_no"]], mask & ~left_masks[split], depth + 1)

    check_subtree(nodes[0], np.ones(len(x), bool), 0)
    assert len(nodes) > 15


def test_batch_trained_trees_match_individually_trained_trees(spark):
    x, labels = make_noisy_linear_data()
    df = make_feature_dataframe(spark, x, label=labels)
    columns = ["x0", "x1", "x2", "x3"]
    candidates = [
        TreeSettings("gini", 3, max_features="sqrt"),
        TreeSettings("entropy", 4, class_weight="balanced"),
    ]
    (batch_root,) = grow_trees(df, columns, candidates).roots
    for i, candidate in enumerate(candidates):
        (single_root,) = grow_trees(df, columns, [candidate]).roots
        assert [node.path for node in batch_root.nodes(i)] == [
            node.path for node in single_root.nodes(0)
        ]


def test_routing_handles_deep_and_single_node_trees(spark):
    def make_leaf(node_no: int) -> dict:
        return {"node_no": node_no, **NO_SPLIT, "weight_0": 3.0, "weight_1": 1.0}

    split_nodes = [
        {
            "node_no": depth,
            "left_no": 100 + depth,
            "right_no": depth + 1,
            "feature": "a",
            "split_value": float(depth),
        }
        for depth in range(40)
    ]
    model = TreeModel(
        [[*split_nodes, *map(make_leaf, [40, *range(100, 140)])], [make_leaf(0)]]
    )
    routed_df = model.transform(
        make_dataframe(spark, fold=[1, 1, 1, 1, 2], a=[None, 7.0, 7.5, 99.0, 7.0])
    )
    assert collect_column(routed_df.where("score = 0.25"), "leaf_no") == [
        100,
        107,
        108,
        40,
        0,
    ]
    assert collect_column(
        TreeModel([[make_leaf(0)]]).transform(make_dataframe(spark, a=[1.0])), "score"
    ) == [0.25]
    with pytest.raises(ValueError, match="no root"):
        Router.of([[make_leaf(1)]])


@pytest.mark.parametrize(
    "build",
    [
        lambda: TreeSettings("chaos"),
        lambda: recipes.naive_bayes_recipe("multinomial"),
        lambda: recipes.svm_recipe().with_settings({"penalty": "l1"}),
        lambda: recipes.svm_recipe().with_settings(recipes.tree_recipe().settings),
    ],
)
def test_rejects_invalid_settings(build):
    with pytest.raises(ValueError, match="Unknown|at least"):
        build()


def test_large_regions_use_masks_and_small_regions_use_indices():
    bin_indices = np.random.default_rng(0).integers(0, 100, (2, 5000), np.uint16)
    block = blocks.Block(
        1, (bin_indices,), np.zeros(5000, np.int8), np.zeros(5000, bool), np.empty(0)
    )
    path = (0, 49, False), (1, 101, True), (0, 79, True)
    regions = [tree_growth.Region(1, path[:depth], (), []) for depth in (1, 2, 3)]
    large, small, smaller = (
        selector
        for _, selector in tree_growth._rows_by_region(block, regions, [0, 100, 200])
    )
    assert np.array_equal(large, bin_indices[0] > 49)
    assert np.array_equal(small, np.flatnonzero(large & (bin_indices[1] <= 1)))
    assert np.array_equal(smaller, small[bin_indices[0, small] <= 79])


def test_encoded_histograms_are_compact_and_sum_exactly():
    counts = np.random.default_rng(0).integers(0, 200, 6001)
    assert sum(
        batch.nbytes for batch in blocks._encode_sparse_vectors([(0, counts)])
    ) < 2 * len(counts)
    vectors = [counts, counts, counts << 33, -counts, counts / 4, 0 * counts]
    ((_, total),) = blocks._sum_sorted_vectors(
        blocks._encode_sparse_vectors((7, vector) for vector in vectors)
    )
    assert np.array_equal(total, sum(vectors))


def test_recoding_coalesces_small_blocks_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(runtime, "MAX_TASK_ROWS", 1)
    (x, labels), n_cores = (
        make_noisy_linear_data(),
        spark.sparkContext.defaultParallelism,
    )
    df = make_feature_dataframe(spark, x, label=labels).repartition(3 * n_cores)
    with blocks.training_blocks(df, ["x0"]) as packed, packed.recoded(
        lambda block: (block.x.T,)
    ) as recoded:
        counts = recoded.summarise(
            lambda partition: (
                (block.fold, np.array([1, len(block.labels)])) for block in partition
            )
        )
    assert counts[1][0] <= n_cores and counts[1][1] == len(x)


def reference_rbf_features(
    x: np.ndarray, landmarks: np.ndarray, gamma: float
) -> np.ndarray:
    return np.column_stack(
        [
            *(
                np.exp(-gamma * ((x - landmark) ** 2).sum(axis=1))
                for landmark in landmarks
            ),
            np.ones(len(x)),
        ]
    )


def test_unpacking_block_avoids_extra_feature_copy():
    x = np.random.default_rng(0).integers(0, 100, (20_000, 21)) / 4
    packed = blocks._pack_block(
        blocks.Block(
            1, x, np.zeros(len(x), np.int8), np.zeros(len(x), bool), np.empty(0)
        )
    )
    assert np.array_equal(next(blocks._unpack_blocks([packed])).x, x)
    assert (
        measure_peak_memory(lambda: next(blocks._unpack_blocks([packed])))
        < 1.5 * x.nbytes
    )


def test_shuffled_blocks_contain_all_rows_sorted_by_random_key(spark):
    x, labels = make_noisy_linear_data()
    df = make_feature_dataframe(spark, x, label=labels, fold=np.arange(len(x)) % 2 + 1)
    columns = [f"x{i}" for i in range(4)]
    random_key = deterministic_uniform("blocks", runtime.SEED, "row_id")

    def extract_block_rows(partition):
        for block in partition:
            table = np.column_stack(
                [block.x[np.arange(len(block.labels))], block.labels, block.held_out]
            )
            yield block.fold, [table.tolist()]

    with blocks.training_blocks(
        df.repartition(3), columns, "row_id % 7 = 0", block_rows=100
    ) as shuffled_blocks:
        actual = shuffled_blocks.summarise(extract_block_rows)
    sorted_pdf = as_pandas(
        df.selectExpr("*", "int(row_id % 7 = 0) AS held_out", f"{random_key} AS draw"),
        "draw",
    )
    for fold, fold_pdf in sorted_pdf.groupby("fold"):
        expected_blocks = fold_pdf[[*columns, "label", "held_out"]].groupby(
            (3 * fold_pdf.draw).astype(int)
        )
        assert sorted(actual[fold]) == sorted(
            block_pdf.to_numpy().tolist() for _, block_pdf in expected_blocks
        )
