"""End-to-end tests for the training jobs: held-out accuracy, evaluation protocol and published outputs."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from riskfold.models import recipes
from riskfold.operators.datasets import audit_dataset
from riskfold.operators.pruning import prune_trees
from riskfold.plans.features import common_features
from tests.helpers import (
    run_sql_definition,
    make_feature_dataframe,
    published,
    reference_roc_auc,
    write_table,
)

# Minimum mean held-out ROC AUC for each model on 10,000 census records.
MIN_ROC_AUC = {
    recipes.TREE: 0.68,
    recipes.REGRESSION: 0.74,
    recipes.SVM: 0.55,
    recipes.NETWORK: 0.68,
    recipes.NAIVE_BAYES: 0.57,
}


def run_sql_definition_as_pandas(name: str, data_dir: str) -> pd.DataFrame:
    return run_sql_definition(name, data_dir).to_pandas()


def compute_fold_aucs(scores: pd.DataFrame) -> list[float]:
    return [
        reference_roc_auc(fold.label, fold.score) for _, fold in scores.groupby("fold")
    ]


def assert_out_of_fold(scores: pd.DataFrame, dataset: pd.DataFrame) -> None:
    """Assert that each record is scored once, folds are evenly stratified, and predictions use the fold's threshold."""
    assert scores[["row_id", "label"]].equals(
        dataset[["row_id", "label"]].sort_values("row_id", ignore_index=True)
    )
    class_counts = pd.crosstab(scores.fold, scores.label)
    assert list(class_counts.index) == [1, 2, 3, 4, 5]
    assert (class_counts.max() - class_counts.min()).max() <= 1
    assert scores.score.between(0, 1).all()
    assert scores.threshold.between(0.2, 0.8).all()
    assert (scores.groupby("fold").threshold.nunique() == 1).all()
    assert (scores.predicted == (scores.score >= scores.threshold)).all()


def test_bernoulli_features_are_binarised_before_oversampling(spark):
    x = np.random.default_rng(0).poisson(1.5, (60, 3)) * 100.0
    df = make_feature_dataframe(spark, x, label=[1] * 15 + [0] * 45)
    training = recipes.naive_bayes_recipe("bernoulli").prepare(df)[1].toPandas()
    assert len(training) == 90 and training.x0.between(0, 1).all()
    assert set(training.dropna().x0) == {0, 1}
