"""Test nearest-neighbour search and SMOTE oversampling against brute-force pairwise distances."""

import pickle
import subprocess
import sys
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from riskfold.columns import COMMON_FEATURES
from riskfold.operators import neighbours
from riskfold.operators.neighbours import NeighbourSearch
from riskfold.operators.oversampling import Minority, oversample
from riskfold.operators.skew import SLICE_ROWS_SETTING
from riskfold.plans.features import common_features
from riskfold.plans.sampling import minority_neighbours, smote_oversample
from tests.helpers import (
    as_pandas,
    as_tuples,
    make_feature_dataframe,
    make_dataframe,
    measure_peak_memory,
    published,
    session_setting,
)

FEATURES = list(COMMON_FEATURES)


@pytest.fixture(scope="module")
def scaled(spark, small_data):
    """Return the common features scaled to [0, 1] and indexed by ``row_id``. Label 1 is the minority class."""
    pdf = as_pandas(common_features(spark, small_data), "row_id").set_index("row_id")
    return (pdf - pdf.min()) / (pdf.max() - pdf.min()).replace(0, 1)


def compute_fifth_neighbour_distances(x: np.ndarray) -> np.ndarray:
    return np.array(
        [np.partition(np.linalg.norm(x - point, axis=1), 5)[5] for point in x]
    )


def compute_neighbour_recall(spark, x: np.ndarray, search: NeighbourSearch) -> float:
    ones = np.ones(len(x), np.int32)
    points_df = spark.createDataFrame(
        pa.table(
            {"fold": ones, "id": np.arange(len(x)), "x": list(x), "wanted": ones > 0}
        )
    )
    nearest = np.array(
        [
            row.nearest
            for row in search.nearest(points_df, len(x), 5).orderBy("id").collect()
        ]
    )
    distances = nearest[..., 0]
    neighbour_ids = nearest[..., 1].astype(int)
    assert all(len({point_id, *row}) == 6 for point_id, row in enumerate(neighbour_ids))
    assert np.allclose(distances, np.linalg.norm(x[:, None] - x[neighbour_ids], axis=2))
    return (distances <= compute_fifth_neighbour_distances(x)[:, None] + 1e-12).mean()


def test_minority_neighbours_have_high_recall(spark, small_data, scaled):
    minority = scaled[scaled.label == 1][FEATURES]
    actual = as_pandas(minority_neighbours(spark, small_data), "row_id", "place")
    assert list(actual.row_id) == list(minority.index.repeat(5))
    assert list(actual.place) == [1, 2, 3, 4, 5] * len(minority)
    assert not actual.duplicated(["row_id", "neighbour_row_id"]).any()
    assert (actual.row_id != actual.neighbour_row_id).all()
    endpoints = [
        minority.loc[actual[id_col]].to_numpy()
        for id_col in ("row_id", "neighbour_row_id")
    ]
    assert np.allclose(
        actual.distance, np.linalg.norm(endpoints[0] - endpoints[1], axis=1)
    )
    assert (np.diff(actual.distance.to_numpy().reshape(-1, 5)) >= 0).all()
    assert (
        actual.distance
        <= compute_fifth_neighbour_distances(minority.to_numpy()).repeat(5) + 1e-12
    ).mean() >= 0.95


@pytest.mark.parametrize(
    "max_pivots", [4096, 40], ids=["broadcast pivots", "pivots of pivots"]
)
def test_search_across_many_cells_has_high_recall(spark, any_group_size, max_pivots):
    x = np.random.default_rng(0).normal(size=(4000, 4))
    search = NeighbourSearch(cell_size=15, max_broadcast_pivots=max_pivots)
    assert compute_neighbour_recall(spark, x, search) >= 0.95


def test_hierarchical_pivot_search_has_high_recall_on_census_data(spark, scaled):
    minority = scaled[scaled.label == 1][FEATURES].to_numpy()
    assert (
        compute_neighbour_recall(
            spark, minority, NeighbourSearch(cell_size=20, max_broadcast_pivots=30)
        )
        >= 0.95
    )


def test_search_handles_skew_from_duplicate_points(spark):
    x = np.random.default_rng(0).normal(size=(3000, 4))
    x[::3] = x[0]
    with session_setting(spark, SLICE_ROWS_SETTING, 40):
        assert compute_neighbour_recall(spark, x, NeighbourSearch(cell_size=30)) >= 0.95


def test_minority_smaller_than_k_uses_all_other_rows_as_neighbours(spark):
    df = make_dataframe(
        spark, label=[1, 1, 1, 0, 0, 0, 0], a=[0.0, 0.0, 3.0, 1.0, 1.0, 1.0, 1.0]
    )
    neighbours_df = Minority.of(df).neighbours().select("row_id", "place", "distance")
    assert as_tuples(neighbours_df) == [
        (0, 1, 0),
        (0, 2, 3),
        (1, 1, 0),
        (1, 2, 3),
        (2, 1, 3),
        (2, 2, 3),
    ]


def test_smote_interpolates_between_minority_row_and_neighbour(
    spark, small_data, scaled, tmp_path
):
    minority = scaled[scaled.label == 1][FEATURES]
    synthetic = as_pandas(
        smote_oversample(spark, small_data, output_dir=str(tmp_path)), "synthetic_no"
    )
    assert list(synthetic.synthetic_no) == list(
        range(1, len(scaled) - 2 * len(minority) + 1)
    )
    base, neighbour = (
        minority.loc[synthetic[id_col]].to_numpy()
        for id_col in ("base_row_id", "neighbour_row_id")
    )
    assert np.allclose(
        synthetic[FEATURES],
        base + synthetic.gap.to_numpy()[:, None] * (neighbour - base),
    )
    radii = compute_fifth_neighbour_distances(minority.to_numpy())[
        minority.index.get_indexer(synthetic.base_row_id)
    ]
    assert (np.linalg.norm(neighbour - base, axis=1) <= radii + 1e-12).mean() >= 0.95
    assert (synthetic.base_row_id != synthetic.neighbour_row_id).all()
    assert np.quantile(synthetic.gap, [0, 0.25, 0.5, 0.75, 1]) == pytest.approx(
        [0, 0.25, 0.5, 0.75, 1], abs=0.03
    )
    balanced = published(tmp_path, "balanced_set")
    assert balanced.label.mean() == 0.5
    assert np.allclose(
        balanced.dropna(subset="row_id").sort_values("row_id")[FEATURES],
        scaled[FEATURES],
    )


def test_oversampling_balances_folds_independently_regardless_of_partitioning(spark):
    folds = np.repeat([1, 2], 100)
    labels = np.repeat([1, 0, 1], [20, 110, 70])
    df = make_feature_dataframe(
        spark,
        np.random.default_rng(0).random((200, 2)) + folds[:, None],
        fold=folds,
        label=labels,
    )
    balanced_df = oversample(df)
    assert as_tuples(balanced_df.groupBy("fold", "label").count()) == [
        (1, 0, 80),
        (1, 1, 80),
        (2, 0, 70),
        (2, 1, 70),
    ]
    assert balanced_df.where("floor(x0) != fold").isEmpty()
    assert as_tuples(oversample(df.repartition(7))) == as_tuples(balanced_df)


@pytest.mark.parametrize(
    "labels",
    [[0, 0, 1, 1], [0, 0, 0, 1], [0, 0, 0, 0]],
    ids=["equal", "one row", "no row"],
)
def test_oversampling_is_noop_when_balanced_or_under_two_minority_rows(spark, labels):
    assert (
        oversample(make_dataframe(spark, label=labels, a=[1.0, 2.0, 3.0, 4.0])).count()
        == 4
    )


def test_oversampling_leaves_only_synthetic_rows_in_checkpoint_dir(spark):
    x = np.random.default_rng(0).random((10_000, 20))
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.rglob("*"))
    balanced_df = oversample(
        make_feature_dataframe(spark, x, label=np.repeat([0, 1], [5_010, 4_990]))
    )
    assert balanced_df.where("row_id IS NULL").count() == 20
    assert (
        sum(
            path.stat().st_size
            for path in set(checkpoint_dir.rglob("*")) - paths_before
            if path.is_file()
        )
        < x.nbytes / 50
    )


def test_search_uses_broadcast_routing_for_thousands_of_pivots(spark, monkeypatch):
    monkeypatch.delattr(NeighbourSearch, "_route_by_search")
    x = np.random.default_rng(0).normal(size=(9000, 2))
    assert compute_neighbour_recall(spark, x, NeighbourSearch(cell_size=2)) >= 0.95


@pytest.mark.parametrize("count", [1, 15, 100])
def test_leader_index_returns_exact_nearest_pivots(count):
    pivots, points = np.random.default_rng(0).lognormal(size=(2, 900, 6))
    distances, indices = neighbours._LeaderIndex(pivots).closest(points, count)
    pairwise_distances = np.linalg.norm(points[:, None] - pivots, axis=2)
    assert (indices == pairwise_distances.argsort()[:, :count]).all()
    assert np.allclose(distances, np.sort(pairwise_distances)[:, :count])


def test_single_pass_search_for_few_queries_matches_default_search(spark):
    x = np.random.default_rng(0).normal(size=(3000, 6))
    ids = np.arange(3000)
    columns = {
        "fold": np.ones(3000, np.int32),
        "id": ids,
        "x": list(x),
        "wanted": ids % 10 == 0,
    }
    points_df = spark.createDataFrame(pa.table(columns))
    search = NeighbourSearch(cell_size=30)
    expected = as_tuples(search.nearest(points_df, 3000, 5))
    with session_setting(spark, SLICE_ROWS_SETTING, 1000):
        assert as_tuples(search.nearest(points_df, 3000, 5, n_wanted=300)) == expected
        assert as_tuples(search.nearest(points_df, 3000, 5)) == expected


def test_broadcast_pivots_unpickle_without_package_installed(spark, monkeypatch):
    broadcast = spark.sparkContext.broadcast
    payloads = []
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda value: payloads.append(value) or broadcast(value),
    )
    compute_neighbour_recall(
        spark,
        np.random.default_rng(0).normal(size=(200, 2)),
        NeighbourSearch(cell_size=20),
    )
    unpickle_command = [
        sys.executable,
        "-I",
        "-c",
        "import pickle, sys; pickle.load(sys.stdin.buffer)",
    ]
    subprocess.run(unpickle_command, input=pickle.dumps(payloads[0]), check=True)


def test_skewed_cell_search_uses_less_memory_than_query_vectors():
    x = np.random.default_rng(0).normal(size=(100_001, 20))
    find_nearest = partial(neighbours._nearest_excluding_self, count=5)
    vectors = pa.FixedSizeListArray.from_arrays(x.ravel(), 20)
    points = pa.table(
        {"id": np.arange(len(x)), "x": vectors, "reach": np.full(len(x), np.inf)}
    )
    search = partial(neighbours._with_nearest, points[10:], points[:10], find_nearest)
    actual = (
        search()["nearest"]
        .combine_chunks()
        .flatten()
        .field("id")
        .to_numpy()
        .reshape(-1, 5)
    )
    assert (
        actual
        == np.column_stack(
            [np.linalg.norm(x[10:] - point, axis=1) for point in x[:10]]
        ).argsort()[:, :5]
    ).all()
    assert measure_peak_memory(search) - search()["nearest"].nbytes < x.nbytes / 2


def test_compaction_stores_vectors_as_binary_and_prunes_cells_by_search_radius():
    cells = neighbours._to_neighbour_array(
        np.tile([1.0, 1.5, 4.0], (3, 1)),
        np.tile([7, 8, 9], (3, 1)),
        np.ones((3, 3), bool),
    )
    x = [[0.0, None], [0.0, 1.0], [0.0, 5.0]]
    radii = [0, np.inf, np.inf]
    cell = pa.table(
        {
            "fold": [1] * 3,
            "id": [0, 1, 2],
            "x": x,
            "cells": cells,
            "cell": [7] * 3,
            "reach": radii,
        }
    )
    results = neighbours._with_nearest(
        cell, cell, partial(neighbours._nearest_excluding_self, count=1)
    )
    compacted = neighbours._compact_home_results(results, 1)
    assert compacted.select(["reach", "further"]).to_pydict() == {
        "reach": [0, 1, 4],
        "further": [[], [8], [8, 9]],
    }
    assert (
        compacted["x"].type == pa.binary()
        and neighbours.to_matrix(compacted["x"][1:]).tolist() == x[1:]
    )
    assert len(neighbours._compact_home_results(results[:0], 1)) == 0


def test_leader_index_memory_is_bounded_with_many_pivots():
    pivots, points = np.split(
        np.random.default_rng(0).normal(size=(50_000, 3)), [40_000]
    )
    index = neighbours._LeaderIndex(pivots)
    clustered_points = points / 100
    expected = [
        np.linalg.norm(pivots - point, axis=1).argsort()[:5]
        for point in clustered_points[::500]
    ]
    assert (index.closest(clustered_points, 5)[1][::500] == expected).all()
    assert measure_peak_memory(lambda: index.closest(clustered_points, 5)) < 16 << 20
