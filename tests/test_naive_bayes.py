"""Test the Naive Bayes scoring jobs against NumPy reference values computed from the raw census."""

import numpy as np
import pandas as pd
import pytest

from riskfold.plans import features
from tests.helpers import as_pandas, read_table_rows


@pytest.fixture(scope="module")
def dataset(tiny_data) -> tuple[pd.DataFrame, pd.Series, pd.Series]:
    """Return the features, labels and training mask for the median target."""
    census = (
        pd.DataFrame(read_table_rows(tiny_data, "course_census"))
        .set_index("row_id")
        .sort_index()
    )
    eligible = census.query(
        "qt_ing >= 10 and qt_mat > 0 and qt_mat + qt_sit_desvinculado > 0"
    )
    rate = eligible.qt_sit_desvinculado / (
        eligible.qt_mat + eligible.qt_sit_desvinculado
    )
    x = eligible.select_dtypes("number").filter(
        regex="^(?!qt_sit|qt_mat|qt_conc|nu_ano_censo|co_ies|co_curso)"
    )
    return (
        x.where(np.isfinite(x), 0),
        (rate >= rate.median()).astype(int),
        eligible.nu_ano_censo < 2024,
    )


def drop_redundant_features(x: pd.DataFrame, train_mask: pd.Series) -> pd.DataFrame:
    high_variance = x.loc[:, x[train_mask].var(ddof=0) > 0.01]
    return high_variance.loc[
        :, np.triu(high_variance[train_mask].corr().abs(), 1).max(axis=0) <= 0.9
    ]


def assert_scores(
    actual: pd.DataFrame,
    labels: pd.Series,
    score_col: str,
    expected: pd.Series,
    threshold: float,
) -> None:
    assert (list(actual.row_id), list(actual.label)) == (
        list(labels.index),
        list(labels),
    )
    assert list(actual[score_col]) == pytest.approx(list(expected), rel=1e-7, abs=1e-9)
    assert list(actual.predicted) == list(expected > threshold)


def test_binarized_features_are_one_strictly_above_threshold(spark, tiny_data, dataset):
    x = dataset[0]
    actual = as_pandas(
        features.binarized_features(spark, tiny_data, threshold=1.0), "row_id"
    )
    assert (actual[x.columns].to_numpy() == (x > 1)).all(axis=None)
