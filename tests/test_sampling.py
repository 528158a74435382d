"""Test that samples and folds have exact class counts, are randomised, and depend only on the input and seed."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc

from riskfold.operators import sampling
from riskfold.plans import sampling as jobs
from tests.helpers import as_pandas, as_tuples, make_dataframe, session_setting

SPLITS = [sampling.FIT, sampling.CALIBRATION, sampling.VALIDATION]


@pytest.fixture
def labelled(spark):
    return make_dataframe(spark, label=(np.arange(4003) % 4 == 0).astype(int))


@pytest.fixture(scope="module")
def labels(spark, awkward_data):
    """Return the label of each labelled record, indexed by ``row_id``."""
    return (
        as_pandas(jobs.class_weights(spark, awkward_data), "row_id")
        .set_index("row_id")
        .label
    )


@pytest.mark.parametrize("rows_per_class", [0, 1, 100, 300, 15_000])
def test_balanced_sample_is_capped_at_class_size(
    spark, awkward_data, labels, rows_per_class
):
    sample = as_pandas(
        jobs.balanced_class_sample(spark, awkward_data, rows_per_class), "draw_order"
    )
    assert list(np.bincount(sample.label, minlength=2)) == list(
        np.minimum(np.bincount(labels), rows_per_class)
    )
    assert list(sample.draw_order) == list(range(1, len(sample) + 1))
    assert sample.row_id.is_unique
    assert list(sample.label) == list(labels[sample.row_id])
    assert len(sample) < 100 or abs(sample.label.corr(sample.draw_order)) < 0.25


@pytest.mark.parametrize("size", [1, 101, 30_000])
def test_proportional_sample_preserves_class_distribution(
    spark, awkward_data, labels, size
):
    sample = as_pandas(jobs.proportional_sample(spark, awkward_data, size), "row_id")
    assert sample.row_id.nunique() == len(sample) == min(size, len(labels))
    assert sample.label.sum() == int(len(sample) * labels.mean() + 0.5)


def test_stratified_sample_is_uniform_across_row_ids(labelled):
    sample = as_pandas(
        sampling.stratified_sample(labelled, sampling.capped_quotas(800)), "row_id"
    )
    assert np.histogram(sample.row_id, bins=4, range=(0, 4003))[0] == pytest.approx(
        [400] * 4, abs=50
    )


@pytest.mark.parametrize("folds", [2, 5, 7])
def test_fold_sizes_differ_by_at_most_one_per_class(spark, awkward_data, labels, folds):
    assignments = as_pandas(jobs.stratified_folds(spark, awkward_data, folds), "row_id")
    assert list(assignments.row_id) == list(labels.index)
    sizes = pd.crosstab(assignments.fold, assignments.label)
    assert list(sizes.index) == list(range(1, folds + 1))
    assert (sizes.max() - sizes.min()).max() <= 1
    negative_folds = assignments.fold[assignments.label == 0].to_numpy()
    for lag in (1, folds):
        assert (negative_folds[lag:] == negative_folds[:-lag]).mean() == pytest.approx(
            1 / folds, abs=0.08
        )


def test_each_fold_splits_all_records_into_fit_calibration_and_validation(
    spark, awkward_data, labels
):
    pdf = as_pandas(jobs.calibration_split(spark, awkward_data), "row_id", "fold")
    assert list(pdf.row_id) == list(labels.index.repeat(5))
    assert list(pdf.row_id[pdf.split_name == sampling.VALIDATION]) == list(labels.index)
    for (fold, label), split_names in pdf.groupby(["fold", "label"]).split_name:
        n_fit, n_calibration, n_validation = split_names.value_counts()[SPLITS]
        assert abs(n_calibration - 0.2 * (n_fit + n_calibration)) < 1
        assert (n_fit, n_calibration, n_validation) == sampling.slice_sizes(
            (labels == label).sum(), fold, 5, 0.2
        )


def test_single_row_class_appears_in_one_validation_split(spark):
    df = sampling.fold_slices(
        sampling.shuffled_rank(make_dataframe(spark, label=[1])), folds=3
    )
    assert as_tuples(df.select("fold", "split_name")) == [
        (1, "validation"),
        (2, "fit"),
        (3, "fit"),
    ]


def test_holdout_split_is_stratified_by_label(spark, awkward_data, labels):
    pdf = as_pandas(jobs.holdout_split(spark, awkward_data, share=0.3), "row_id")
    assert list(pdf.row_id) == list(labels.index)
    holdout_counts = np.bincount(pdf.label[pdf.split_name == sampling.VALIDATION])
    assert holdout_counts == pytest.approx(0.3 * np.bincount(labels), abs=0.5)


@pytest.mark.parametrize(
    "draw",
    [
        lambda df, seed: sampling.assign_folds(df, seed=seed),
        lambda df, seed: sampling.stratified_sample(
            df, sampling.balanced_quotas(500), seed
        ),
        lambda df, seed: sampling.with_draw_order(df, seed),
    ],
    ids=["folds", "sample", "order"],
)
def test_sampling_depends_on_seed_but_not_partitioning(spark, labelled, draw):
    expected = as_tuples(draw(labelled, 42))
    with session_setting(spark, "spark.sql.shuffle.partitions", 37):
        assert (
            as_tuples(
                draw(labelled.repartition(3).sortWithinPartitions(desc("row_id")), 42)
            )
            == expected
        )
    assert as_tuples(draw(labelled, 43)) != expected


def test_balanced_weights_give_classes_equal_total_weight():
    assert sampling.compute_class_weights("balanced", (90, 10)) == pytest.approx(
        (100 / 180, 5)
    )
    assert sampling.compute_class_weights("balanced", (0, 10)) == (0, 1)
    assert sampling.compute_class_weights("1:3", (90, 10)) == (1, 3)


def test_rejects_invalid_settings(labelled):
    with pytest.raises(ValueError, match="at least 2 folds"):
        sampling.assign_folds(labelled, 1)
    with pytest.raises(ValueError, match="class weight"):
        sampling.compute_class_weights("heavy", (1, 1))
