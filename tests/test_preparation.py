"""Test target labelling, leakage detection, missing value imputation and training set publication."""

import math

import numpy as np
import pytest

from riskfold.operators import leakage
from riskfold.operators.cleaning import MissingValueImputer, nullify_nonfinite
from riskfold.operators.datasets import compare_datasets
from riskfold.operators.targets import AUDIT_TARGET, MEDIAN_TARGET, THRESHOLD_TARGET
from riskfold.plans import preparation
from tests.helpers import (
    as_pandas,
    as_tuples,
    collect_column,
    make_dataframe,
    published,
    read_table_rows,
    write_table,
)


@pytest.fixture
def courses(spark):
    return make_dataframe(
        spark,
        qt_ing=[100, 50, 20, 5, 200, 0, 40],
        qt_mat=[90, 10, 15, 4, 150, 9, 0],
        qt_sit_desvinculado=[10, 40, 5, 1, 30, 3, 8],
        qt_sit_trancada=[0, 0, 0, 0, 9, 0, None],
    )


def test_dropout_rate_of_exactly_20_percent_is_high_risk(courses):
    labelled_df = THRESHOLD_TARGET.labelled(courses).select("row_id", "label")
    assert as_tuples(labelled_df) == [(0, 0), (1, 1), (2, 1), (3, 1), (4, 0)]


def test_audit_target_treats_null_dropout_counts_as_zero(courses):
    assert as_tuples(AUDIT_TARGET.labelled(courses).select("row_id", "label"))[-1] == (
        6,
        1,
    )


def test_median_cutoff_uses_only_eligible_records(courses):
    target = MEDIAN_TARGET.resolved(courses)
    assert target.cutoff == pytest.approx((30 / 180 + 5 / 20) / 2)
    assert as_tuples(target.labelled(courses).select("row_id", "label")) == [
        (0, 0),
        (1, 1),
        (2, 1),
        (4, 0),
    ]


@pytest.mark.parametrize(
    "target",
    [THRESHOLD_TARGET, AUDIT_TARGET, MEDIAN_TARGET],
    ids=lambda target: target.name,
)
def test_target_reports_missing_columns(courses, target):
    with pytest.raises(ValueError, match="qt_ing, qt_sit_desvinculado"):
        target.labelled(courses.drop("qt_ing", "qt_sit_desvinculado"))


def test_leaking_columns_are_grouped_by_reason():
    columns = [
        "NO_CURSO",
        "qt_sit_trancada",
        "taxa_evasao",
        "qt_mat_financ",
        "razao_conclusao_evasao",
        "qt_ing",
    ]
    assert leakage.leaking_columns(columns) == {
        leakage.IDENTIFIERS: ["NO_CURSO"],
        leakage.TARGET_SOURCES: ["qt_sit_trancada", "taxa_evasao"],
        leakage.DERIVED_FROM_TARGET: ["razao_conclusao_evasao"],
        leakage.ENROLMENT: ["qt_mat_financ"],
    }
    assert leakage.ENROLMENT not in leakage.leaking_columns(
        columns, drop_enrolment=False
    )


def test_nonfinite_values_become_null(spark):
    df = make_dataframe(spark, a=[1.0, math.inf, -math.inf, math.nan, None])
    assert collect_column(nullify_nonfinite(df), "a") == [1.0, None, None, None, None]


def test_mode_imputation_ignores_nonfinite_and_breaks_ties_by_smallest_value(spark):
    df = make_dataframe(
        spark,
        tied=[5, 5, 2, 2, None],
        wild=[math.inf, math.inf, math.nan, 0.5, None],
        empty=[None, None, None, None, math.nan],
    )
    imputer = MissingValueImputer("mode").fit(df)
    assert imputer.fills == {"tied": [2], "wild": [0.5], "empty": [0]}
    assert imputer.transform(df).dtypes == df.dtypes
    assert as_tuples(imputer.transform(df))[-1] == (4, 2, 0.5, 0.0)
    assert as_tuples(MissingValueImputer("zero").fit(df).transform(df))[-1] == (
        4,
        0,
        0.0,
        0.0,
    )


def test_imputer_computes_mode_per_fold(spark):
    df = make_dataframe(spark, fold=[1, 1, 2, 2], a=[3, None, 8, None])
    assert collect_column(MissingValueImputer().fit(df).transform(df), "a") == [
        3,
        3,
        8,
        8,
    ]


def test_datasets_with_same_classes_are_compatible_regardless_of_counts(spark):
    old_df, new_df = (
        make_dataframe(spark, label=labels, a=[1, 2, 3])
        for labels in ([0, 0, 1], [0, 1, 1])
    )
    assert compare_datasets(old_df, new_df).first().compatible
    comparison = compare_datasets(
        old_df, new_df.withColumnRenamed("a", "b").where("label = 1")
    ).first()
    assert (comparison.only_in_old, comparison.only_in_new) == ("a", "b")
    assert (
        comparison.feature_count_match,
        comparison.classes_match,
        comparison.compatible,
    ) == (True, False, False)


def test_preparation_publishes_dataset_and_report(spark, tiny_data, tmp_path):
    pdf = as_pandas(
        preparation.prepare_dataset(
            spark, tiny_data, "audit", "mode", True, str(tmp_path)
        ),
        "row_id",
    )
    report = published(tmp_path, "report")
    assert (report["n_raw"], report["n_kept"], report["cutoff"]) == (1000, len(pdf), 20)
    assert report["positive_rate"] == pytest.approx(pdf.label.mean())
    assert "qt_mat" in report["removed_columns"][leakage.ENROLMENT]
    assert not any(map(leakage.removal_group, pdf.columns))
    assert np.isfinite(pdf.to_numpy(float)).all()
    assert len(published(tmp_path, "dataset")) == len(pdf)


@pytest.mark.parametrize(
    "strategies", [("guess", "zero"), ("audit", "guess")], ids=["target", "fill"]
)
def test_rejects_unknown_strategies(spark, tiny_data, strategies):
    with pytest.raises(ValueError, match="Unknown .* strategy 'guess'"):
        preparation.prepare_dataset(spark, tiny_data, *strategies)


@pytest.mark.parametrize(
    "job", [preparation.prepare_median_dataset, preparation.prepare_threshold_dataset]
)
def test_preparation_fails_if_no_record_is_eligible(spark, tmp_path, job):
    data_dir = write_table(tmp_path, "course_census", [{"row_id": 1, "qt_ing": 1}])
    with pytest.raises(ValueError, match="None of the 1 census records"):
        job(spark, data_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_approximate_medians_are_within_rank_error_tolerance(spark, small_data):
    year_by_row_id = {
        row["row_id"]: str(row["nu_ano_censo"])
        for row in read_table_rows(small_data, "course_census")
    }
    rates = as_pandas(preparation.risk_targets(spark, small_data), "row_id").dropna(
        subset="rate_share"
    )
    rates_by_scope = {
        "all": rates,
        **dict(list(rates.groupby(rates.row_id.map(year_by_row_id)))),
    }
    estimates = preparation.median_cutoff_approx(spark, small_data).collect()
    assert sorted(row.census_scope for row in estimates) == sorted(rates_by_scope)
    for scope, n_rows, cutoff in estimates:
        values = rates_by_scope[scope].rate_share
        assert n_rows == len(values)
        assert (values < cutoff).sum() <= 0.501 * n_rows + 1
        assert (values <= cutoff).sum() >= 0.499 * n_rows - 1
