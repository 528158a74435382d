"""Test jobs on small synthetic datasets against hand-computed expected values."""

import math
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from riskfold.plans import audit, evaluation, features, reports, trees
from tests.helpers import as_tuples, write_table

NAN = float("nan")
V, C = "validation", "calibration"


def table(
    data_dir: Path, name: str, columns: str, *rows: tuple, **constants: object
) -> str:
    return write_table(
        data_dir,
        name,
        [constants | dict(zip(columns.split(), row, strict=True)) for row in rows],
    )


def assert_rows(actual_df: DataFrame, *expected: tuple) -> None:
    assert as_tuples(actual_df) == [pytest.approx(row) for row in expected]


@pytest.fixture
def service(tmp_path) -> str:
    """Write five records, a linear model whose odds are 2 ** (encoded tp_rede - 1) * 3 ** qt_mat, and a tree.

    Node 2 of the tree is missing a child, so it acts as a leaf and node 5 is unreachable.
    """
    census = (
        (1, 7, 2, 1, 2),
        (2, 7, 1, 1, 0),
        (3, 8, None, None, 1),
        (4, 9, 1, 1, 5),
        (5, 9, 77, 2, None),
    )
    constants = {"nu_ano_censo": 2024, "co_ies": 1, "qt_ing": 10, "qt_sit_trancada": 0}
    table(
        tmp_path,
        "course_census",
        "row_id co_curso tp_rede qt_mat qt_sit_desvinculado",
        *census,
        **constants,
    )
    table(
        tmp_path,
        "saved_models",
        "model_id kind threshold",
        (1, "linear", 0.8),
        (2, "tree", 0.75),
        intercept=0.0,
    )
    terms = ("tp_rede", ["-1", "1", "2"], 1.0, 0.0, math.log(2)), (
        "qt_mat",
        [],
        0.0,
        2.0,
        math.log(9),
    )
    table(
        tmp_path,
        "model_terms",
        "feature vocabulary center spread weight",
        *terms,
        model_id=1,
    )
    nodes = [
        (0, 1, 2, "qt_mat", 0.0, 5.0, 5.0),
        (1, 3, 4, "razao_ing_mat", 3.0, 4.0, 2.0),
    ]
    nodes += [
        (2, 5, None, "qt_ing", 1.0, 1.0, 3.0),
        *((node_no, -1, -1, "", -2.0, 2.0, 1.0) for node_no in (3, 4, 5)),
    ]
    columns = "node_no left_no right_no feature split_value weight_0 weight_1"
    return table(tmp_path, "model_nodes", columns, *nodes, model_id=2)


@pytest.fixture
def predictions(tmp_path) -> str:
    """Write predictions for two models.

    Model a uses record 1 twice for validation and also for calibration. Model b has only margins and omits record 9.
    """
    rows = [
        (1, "a", 1, V, 1, 1, 1, 0.9, 5.0),
        (2, "a", 1, V, 2, 0, 1, 0.4, None),
        (3, "a", 2, V, 3, 1, 0, 0.5, None),
        (4, "a", 2, V, 1, 1, 0, NAN, 1.0),
        (5, "a", 2, V, 9, 0, 0, 0.1, None),
        (6, "a", 1, C, 1, 1, 1, 0.7, None),
        (7, "a", 1, C, 3, 0, 0, 0.43, None),
        *(
            (row_id + 7, "b", 1, V, row_id, 0, 0, None, margin)
            for row_id, margin in ((1, -1.0), (2, 0.0), (3, 3.0))
        ),
        (11, "b", 2, C, 1, 0, 0, None, 2.0),
    ]
    table(tmp_path, "course_census", "row_id co_ies", (1, 10), (2, 10), (3, 20))
    columns = (
        "prediction_id model_name fold split_name row_id y_true y_pred score margin"
    )
    return table(tmp_path, "predictions", columns, *rows, rows[1], run_id=1)


def test_out_of_fold_check_counts_split_violations(spark, predictions):
    expected = (1, "a", 2, 4, 1, 0, 1, False), (1, "b", 1, 3, 0, 1, 0, False)
    assert_rows(evaluation.out_of_fold_check(spark, predictions), *expected)


def test_metrics_by_institution_and_class(spark, predictions):
    segments_df = (
        evaluation.segment_metrics(spark, predictions)
        .filter("model_name = 'a'")
        .drop("model_name")
    )
    assert_rows(
        segments_df,
        (10, 3, 1, 1, 1, 0, 1 / 3, 1 / 2, 1 / 2, 1 / 2, 1),
        (20, 1, 0, 0, 1, 0, 0, 0, 0, 0, None),
    )
    expected_a = ("a", 0, 2, 1 / 3, 1 / 2, 2 / 5), ("a", 1, 3, 1 / 2, 1 / 3, 2 / 5)
    expected_b = ("b", 0, 3, 1, 1, 1), ("b", 1, 0, 0, 0, 0)
    assert_rows(
        evaluation.class_report(spark, predictions).drop("run_id"),
        *expected_a,
        *expected_b,
    )


def test_falls_back_to_margins_only_when_group_has_no_scores(spark, predictions):
    scores = [
        (i, "probability", score)
        for i, score in enumerate((0.9, 0.4, 0.5, None, 0.1, 0.7, 0.43), start=1)
    ]
    margins = (
        (8, "margin", 0),
        (9, "margin", 1 / 4),
        (10, "margin", 1),
        (11, "unavailable", None),
    )
    assert_rows(evaluation.margin_rescaling(spark, predictions), *scores, *margins)


def test_validation_rows_are_classified_at_calibrated_threshold(spark, predictions):
    tuned = 1, "a", 1, 0.4325, "youden_j_constrained", 1, 0, 0, 1, 1, 1, 1, 1, 1
    untuned = 1, "a", 2, 0.5, "fallback", 1, 0, 0, 1, 1, 1, 1, 1, 1
    assert_rows(
        evaluation.calibrated_fold_evaluation(spark, predictions), tuned, untuned
    )


def folds(data_dir: Path, columns: str, *rows: tuple) -> str:
    defaults = {
        "run_id": 1,
        "model_name": "a",
        "fold": 1,
        "threshold_criterion": "fallback",
        "threshold": 0.5,
    }
    metrics = dict.fromkeys(("accuracy", "prec", "recall", "f1"), 0.5)
    return table(
        data_dir, "fold_results", columns, *rows, rows[0], **defaults, **metrics
    )


def test_box_plot_whiskers_exclude_outliers(spark, tmp_path):
    data_dir = folds(tmp_path, "fold roc_auc", *enumerate((0.1, 0.6, 0.7, 0.8, NAN)))
    stats_df = audit.fold_box_statistics(spark, data_dir).filter("metric LIKE '%auc'")
    assert_rows(stats_df, (1, "a", "roc_auc", 4, 0.55, 0.475, 0.65, 0.725, 0.1, 0.8, 0))
    stats_df = audit.fold_box_statistics(
        spark, folds(tmp_path, "fold roc_auc", (5, 0.9))
    ).filter("metric LIKE '%auc'")
    assert_rows(stats_df, (1, "a", "roc_auc", 5, 0.62, 0.6, 0.7, 0.8, 0.6, 0.9, 1))


def test_mean_confusion_rounds_half_to_even(spark, tmp_path):
    counts = (1, 2200, 599, 800, 2401), (2, 2201, 598, 799, 2402), (3, None, 0, 0, 0)
    data_dir = folds(
        tmp_path,
        "fold tp fp fn tn n_rows n_positive",
        *((*fold, 6000, 3000) for fold in counts),
    )
    expected = (
        1,
        "a",
        2200.5,
        598.5,
        799.5,
        2401.5,
        2200,
        598,
        800,
        2402,
        False,
        True,
        True,
    )
    assert_rows(audit.mean_confusion_review(spark, data_dir), expected)


def test_tied_models_share_rank_but_only_one_is_best(spark, tmp_path):
    data_dir = folds(
        tmp_path,
        "model_name fold recall",
        ("a", 1, 0.1),
        ("a", 2, 0.7),
        ("B", 1, 0.4),
        ("c", 1, 0.3),
    )
    ranks_df = (
        audit.metric_ranks(spark, data_dir)
        .filter("metric = 'recall'")
        .drop("run_id", "metric")
    )
    assert_rows(
        ranks_df, ("B", 0.4, 1, True), ("a", 0.4, 1, False), ("c", 0.3, 3, False)
    )


@pytest.fixture
def claims(tmp_path) -> str:
    """Write self-reported metrics for models that rank the same by composite score as by recall."""
    header = "modelo,precision_mean,recall_mean,accuracy_mean,f1_mean"
    models = "SVM linear,0.85,0.9", "neural tree,0.8,0.8", "SVM,0.9,0.7"
    files = (
        (i, f"models/{i}/results.csv", f"{header}\n{model},0.5,0.5")
        for i, model in enumerate(models)
    )
    return table(
        tmp_path, "metric_files", "file_id file_path file_text", *files, run_id=1
    )


def test_family_profile_uses_model_with_highest_recall(spark, claims):
    assert_rows(
        reports.model_family_profiles(spark, claims).drop("run_id"),
        ("Rede Neural", "neural tree", 0.8, 0.8, "compromise", False),
        ("SVM", "SVM linear", 0.9, 0.85, "detection", True),
        ("Árvore de Decisão", "neural tree", 0.8, 0.8, "compromise", False),
    )


def test_ranking_shift_compares_three_rankings(spark, claims, tmp_path):
    models = (
        ("SVM radial", 0.6, 0.9, "fallback"),
        ("Neural net", 0.8, 0.5, "fallback"),
        ("guess", 1.0, 0.5, "trivial"),
    )
    shift_df = reports.ranking_shift(
        spark, folds(tmp_path, "model_name recall roc_auc threshold_criterion", *models)
    )
    assert_rows(
        shift_df, (1, "Neural net", 0.56, 2, 2, None), (1, "SVM radial", 0.6, 1, 3, 1)
    )


def test_best_trial_is_selected_by_recall_then_f1(spark, tmp_path):
    trials = [
        (1, "gaussian", 0.9, None),
        (2, "gaussian", 0.9, 0.1),
        *[(3, "gaussian", NAN, 0.9)] * 2,
    ]
    trials += [(4, "bernoulli", 0.9, 0.2), (5, "complement", None, None)]
    data_dir = table(
        tmp_path, "search_trials", "trial_id model_type recall f1", *trials, run_id=1
    )
    best_df = audit.best_trial_selection(spark, data_dir).select(
        "trial_id", "n_trials", "n_failed", "overall_best"
    )
    assert_rows(best_df, (2, 3, 1, False), (4, 1, 0, True))


def test_feature_importance_per_tree_and_across_folds(spark, tmp_path):
    """Tree 1 reduces weighted impurity by 3 on feature a and 1 on b, tree 2 by 8 on b, and tree 3 has no splits."""
    first_tree = [
        (0, 1, 2, "a", 8, 1),
        (1, 3, 4, "b", 4, 0.75),
        (2, -1, -1, "", 4, 0.5),
    ]
    first_tree += [(3, -1, -1, "", 2, 1), (4, -1, -1, "", 2, 0)]
    second_tree = [(0, 1, 2, "b", 8, 1), (1, -1, -1, "", 4, 0), (2, -1, -1, "", 4, 0)]
    forest = enumerate([first_tree, second_tree, [(0, -1, -1, "", 8, 1)]], start=1)
    columns = "tree_id fold node_no left_no right_no feature weight_0 impurity"
    table(
        tmp_path,
        "tree_nodes",
        columns,
        *((tree_id, tree_id, *node) for tree_id, tree in forest for node in tree),
        run_id=1,
        weight_1=0,
    )
    scores = (
        (fold, "Árvore de Decisão", f1)
        for fold, f1 in enumerate((0.7, 0.7, 0.1, 0.9), start=1)
    )
    data_dir = folds(tmp_path, "fold model_name f1", *scores)
    assert_rows(
        trees.tree_importance(spark, data_dir),
        (1, "a", 0.75, 1, 1),
        (1, "b", 0.25, 1, 2),
        (2, "b", 1, 1, 1),
    )
    assert_rows(
        trees.best_fold_importance(spark, data_dir),
        (1, "a", 1, 0.7, 1, 0.75, 1),
        (1, "b", 1, 0.7, 1, 0.25, 2),
    )
    expected_stats = (1, "a", 3, 1, 1 / 4, math.sqrt(1 / 8)), (
        1,
        "b",
        3,
        2,
        5 / 12,
        math.sqrt(13 / 72),
    )
    assert_rows(trees.importance_across_folds(spark, data_dir), *expected_stats)


def test_held_out_year_is_imputed_and_scaled_using_training_years(spark, tmp_path):
    records = (
        (1, 2020, 10.0, 0),
        (2, 2020, 30.0, 5),
        (3, 2021, NAN, 0),
        (4, 2021, 50.0, 5),
    )
    columns = "row_id nu_ano_censo qt_inscrito_total qt_sit_trancada"
    report_df = features.audit_fold_preprocessing(
        spark, table(tmp_path, "course_census", columns, *records, qt_ing=10)
    )
    applicants_df = report_df.filter("feature = 'qt_inscrito_total'").drop("feature")
    assert_rows(
        applicants_df, (2020, 50, 50, 1, 0, False, -30), (2021, 10, 20, 10, 1, True, 1)
    )
    single_year_dir = table(
        tmp_path / "one year", "course_census", columns, *records[:2], qt_ing=10
    )
    assert features.audit_fold_preprocessing(spark, single_year_dir).isEmpty()
