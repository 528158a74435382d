"""Test metrics, curves, thresholds and calibration against hand-computed and brute-force results."""

from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from riskfold.operators import evaluation, thresholds
from riskfold.plans import evaluation as jobs
from tests.helpers import (
    as_tuples,
    assert_same_table,
    run_sql_definition,
    make_dataframe,
    reference_roc_auc,
    read_table_rows,
    write_table,
)


def make_scored_dataframe(spark, labels, scores):
    return make_dataframe(spark, fold=[1] * len(labels), label=labels, score=scores)


def test_small_fold_metrics_match_hand_computed_values(spark):
    df = make_scored_dataframe(spark, [1, 1, 0, 0, 1], [0.9, 0.4, 0.4, 0.1, None])
    metrics = evaluation.evaluate(
        df.selectExpr("*", "int(row_id < 3) AS predicted"), ["fold"]
    ).first()
    assert (metrics.tp, metrics.fp, metrics.fn, metrics.tn, metrics.n_scored) == (
        2,
        1,
        1,
        1,
        4,
    )
    assert (metrics.accuracy, metrics.f1, metrics.roc_auc) == pytest.approx(
        (3 / 5, 2 / 3, 3.5 / 4)
    )
    assert (metrics.pr_auc, metrics.pr_trapezoid) == pytest.approx(
        (1 / 2 + 1 / 3, 1 / 2 + 5 / 12)
    )


def test_undefined_auc_is_null_with_reason(spark):
    df = make_dataframe(
        spark,
        fold=[1, 1, 2, 2],
        label=[0, 1, 0, 0],
        predicted=[0] * 4,
        score=[None, None, 0.1, 0.2],
    )
    metrics_df = evaluation.evaluate(df, ["fold"]).select(
        "fold", "prec", "roc_auc", "pr_auc", "unavailable"
    )
    assert as_tuples(metrics_df) == [
        (1, 0, None, None, "no_score"),
        (2, 0, None, None, "one_class"),
    ]


def test_roc_curve_drops_intermediate_collinear_points(spark):
    curve_df = evaluation.roc_curve(
        make_scored_dataframe(spark, [1, 1, 1, 0, 0], [0.9, 0.8, 0.7, 0.6, 0.5]),
        ["fold"],
    )
    points = as_tuples(curve_df.select("point_no", "threshold", "tp", "fp"))
    assert points == [(0, None, 0, 0), (1, 0.9, 1, 0), (2, 0.7, 3, 0), (3, 0.5, 3, 2)]


def test_tuned_threshold_matches_exhaustive_search(spark):
    rng = np.random.default_rng(0)
    grid = np.linspace(0.2, 0.8, 81)
    folds = rng.integers(1, 200, 3000)
    labels = rng.integers(0, 2, 3000)
    scores = rng.choice([*grid, *np.nextafter(grid, 0), *[0.0, 1.0] * 40], 3000)
    df = make_dataframe(spark, fold=folds, label=labels, score=scores)
    for row in thresholds.tune_thresholds(df, ["fold"]).collect():
        is_positive, fold_scores = (
            labels[folds == row.fold] == 1,
            scores[folds == row.fold],
        )
        objective_values = {
            candidate: Fraction(
                int((predicted & is_positive).sum()), int(is_positive.sum()) or 1
            )
            + Fraction(
                int((~predicted & ~is_positive).sum()), int((~is_positive).sum()) or 1
            )
            for candidate in grid
            if (predicted := fold_scores >= candidate).sum() <= 1.5 * is_positive.sum()
        }
        assert row.threshold == max(
            objective_values, key=objective_values.get, default=0.5
        )
        assert row.rejected_extreme == (len(objective_values) < len(grid))


def test_threshold_falls_back_when_all_candidates_predict_too_many_positives(spark):
    df = make_scored_dataframe(spark, [1] + [0] * 9, [0.95] * 10)
    assert as_tuples(thresholds.tune_thresholds(df, ["fold"])) == [
        (1, 0.5, thresholds.FALLBACK, 2 / 11, 1.0, True)
    ]
    unconstrained = thresholds.best_f1_thresholds(df, ["fold"]).first()
    assert (unconstrained.threshold, unconstrained.breaks_guard) == (0.01, True)


def test_approximate_roc_auc_is_within_tolerance_for_skewed_scores(spark):
    rng = np.random.default_rng(0)
    labels = (rng.random(20_000) < 0.3).astype(int)
    signal = labels + rng.normal(size=len(labels))
    score_sets = [
        signal,
        0.5 + 1e-9 * signal,
        np.tanh(20 * signal),
        signal.round(),
        np.zeros(len(labels)),
    ]
    folds = np.arange(len(score_sets)).repeat(len(labels))
    df = make_dataframe(
        spark,
        fold=folds,
        label=np.tile(labels, len(score_sets)),
        score=np.concatenate(score_sets),
    )
    estimates = as_tuples(
        evaluation.approximate_roc_auc(df.repartition(8), ["fold"]).select(
            "fold", "roc_auc"
        )
    )
    assert [auc for _, auc in estimates] == pytest.approx(
        [reference_roc_auc(labels, scores) for scores in score_sets], abs=0.005
    )


def test_approximate_roc_auc_is_within_tolerance_for_small_groups(spark, awkward_data):
    predictions = pd.DataFrame(
        read_table_rows(awkward_data, "predictions")
    ).drop_duplicates("prediction_id")
    validation = predictions[
        (predictions.split_name == "validation") & np.isfinite(predictions.score)
    ]
    groups = {
        key: group
        for key, group in validation.groupby(["run_id", "model_name"])
        if group.y_true.nunique() == 2
    }
    estimates = {
        row[:2]: row for row in jobs.roc_auc_approx(spark, awkward_data).collect()
    }
    assert estimates.keys() == groups.keys()
    for key, group in groups.items():
        assert [estimates[key].n_negative, estimates[key].n_positive] == list(
            np.bincount(group.y_true)
        )
        assert estimates[key].roc_auc == pytest.approx(
            reference_roc_auc(group.y_true, group.score), abs=0.005
        )


def assert_optimal_sigmoid_fit(fit, labels: np.ndarray, margins: np.ndarray) -> None:
    """Assert that both partial derivatives of the loss are zero, which implies a minimum as the loss is convex."""
    n_negative, n_positive = np.bincount(labels)
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    residuals = (1 + np.tanh((fit.slope * margins + fit.intercept) / 2)) / 2 - targets
    standardised = (margins - margins.mean()) / margins.std()
    assert [residuals.mean(), (residuals * standardised).mean()] == pytest.approx(
        [0, 0], abs=1e-8
    )


def test_sigmoid_calibration_minimises_loss_per_fold(
    spark, awkward_data, any_group_size
):
    predictions = pd.DataFrame(
        read_table_rows(awkward_data, "predictions")
    ).drop_duplicates("prediction_id")
    fits = {
        row[:3]: row for row in jobs.margin_calibration(spark, awkward_data).collect()
    }
    assert fits
    for key, group in predictions[np.isfinite(predictions.margin)].groupby(
        ["run_id", "model_name", "fold"]
    ):
        calibration, validation = (
            group[group.split_name == name] for name in ("calibration", "validation")
        )
        if calibration.y_true.nunique() < 2 or calibration.margin.nunique() < 2:
            continue
        fit = fits.pop(key)
        assert fit.n_calibration == len(calibration)
        assert_optimal_sigmoid_fit(
            fit, calibration.y_true.to_numpy(), calibration.margin.to_numpy()
        )
        log_odds = fit.slope * validation.margin + fit.intercept
        losses = np.logaddexp(0, log_odds) - validation.y_true * log_odds
        assert fit.validation_log_loss == (
            pytest.approx(losses.mean()) if len(losses) else None
        )
    assert not fits


def test_roc_cache_reuses_existing_curves_and_adds_only_new_ones(
    spark, tiny_data, tmp_path, any_group_size
):
    rows = read_table_rows(tiny_data, "predictions")
    cache_dir = str(tmp_path / "store")
    with pytest.raises(FileNotFoundError, match="rebuilding is switched off"):
        jobs.roc_curve_cache(spark, tiny_data, cache_dir, rebuild=False)
    first_run = min(row["run_id"] for row in rows)
    first_run_dir = write_table(
        tmp_path / "early",
        "predictions",
        [row for row in rows if row["run_id"] == first_run],
    )
    jobs.roc_curve_cache(spark, first_run_dir, cache_dir)
    modified_rows = [
        row | {"y_true": 1 - row["y_true"]} if row["run_id"] == first_run else row
        for row in rows
    ]
    updated_df = jobs.roc_curve_cache(
        spark, write_table(tmp_path / "later", "predictions", modified_rows), cache_dir
    )
    cached_df = jobs.roc_curve_cache(
        spark, str(tmp_path / "nowhere"), cache_dir, rebuild=False
    )
    for curves_df in (updated_df, cached_df):
        assert_same_table(
            curves_df.toArrow(), run_sql_definition("roc_curve_cache", tiny_data)
        )
