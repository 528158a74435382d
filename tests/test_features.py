"""Test feature engineering, encoding, scaling and selection against hand-computed values and NumPy references."""

import numpy as np
import pytest
from pyspark.ml import Pipeline

from riskfold.columns import COMMON_FEATURES, COMMON_INPUTS, feature_columns
from riskfold.operators import encoding
from riskfold.operators.encoding import CategoryEncoder, OneHotEncoder
from riskfold.operators.features import CommonFeatures, TreeFeatures
from riskfold.operators.scaling import MinMaxScaler, RobustScaler, StandardScaler
from riskfold.operators.selection import (
    MutualInformationSelector,
    LabelCorrelationSelector,
    RedundancyFilter,
)
from riskfold.operators.statistics import QUARTILES
from riskfold.plans import features
from tests.helpers import (
    as_pandas,
    as_tuples,
    collect_column,
    make_feature_dataframe,
    make_dataframe,
    read_table_rows,
    write_table,
)


@pytest.fixture(params=["inline", "in a table"])
def any_vocabulary_size(request, monkeypatch):
    if request.param == "in a table":
        monkeypatch.setattr(encoding, "MAX_INLINE_ENTRIES", 1)


def records(spark, **columns):
    n_rows = len(next(iter(columns.values())))
    return make_dataframe(
        spark, **{**dict.fromkeys(COMMON_INPUTS, [10] * n_rows), **columns}
    )


def test_ratio_is_zero_unless_denominator_is_positive(spark):
    df = CommonFeatures().transform(
        records(spark, qt_mat=[40, 0, -1, None, 40], qt_conc=[10, 10, 10, 10, None])
    )
    assert feature_columns(df) == list(COMMON_FEATURES)
    assert collect_column(df, "taxa_conclusao") == [25, 0, 0, 0, 0]


def test_size_buckets_include_upper_bound(spark):
    df = TreeFeatures().transform(
        CommonFeatures().transform(records(spark, qt_ing=[0, 1, 30, 31, 100, 300, 301]))
    )
    assert collect_column(df, "tamanho_categoria") == [-1, 0, 0, 1, 1, 2, 3]


def test_feature_transformers_report_missing_columns(spark):
    with pytest.raises(ValueError, match="qt_conc, tp_rede"):
        CommonFeatures().transform(
            records(spark, qt_ing=[1]).drop("tp_rede", "qt_conc")
        )
    with pytest.raises(ValueError, match="proporcao_ead"):
        TreeFeatures().transform(records(spark, qt_ing=[1]))


def test_category_encoder_sorts_lexicographically_and_treats_unseen_as_missing(
    spark, any_vocabulary_size
):
    train_df = make_dataframe(spark, number=[2, 10, -5], text=["b", "it's", "${a}"])
    encoder = CategoryEncoder(["number", "text"], count_unseen=True).fit(train_df)
    encoded_df = encoder.transform(
        make_dataframe(
            spark, number=[2, 10, -5, None, 7], text=["b", "it's", "${a}", None, "new"]
        )
    )
    assert as_tuples(encoded_df) == [
        (0, 3, 2, 0),
        (1, 2, 3, 0),
        (2, 1, 0, 0),
        (3, 0, 1, 0),
        (4, 0, 1, 2),
    ]


def test_category_encoder_is_fitted_per_fold(spark, any_vocabulary_size):
    values = [*range(40), *range(20, 60)]
    df = make_dataframe(spark, fold=[1] * 40 + [2] * 40, kind=values)
    expected = [
        sorted(map(str, [-1, *vocab])).index(str(value))
        for vocab in (values[:40], values[40:])
        for value in vocab
    ]
    assert (
        collect_column(CategoryEncoder(["kind"]).fit(df).transform(df), "kind")
        == expected
    )


@pytest.mark.parametrize(
    "option", [{"strict": True}, {"reserve_missing": False}], ids=str
)
def test_category_encoder_raises_on_unseen_value_when_configured(spark, option):
    encoder = CategoryEncoder(["kind"], **option).fit(
        make_dataframe(spark, kind=[1, 2])
    )
    assert len(encoder.transform(make_dataframe(spark, kind=[2])).collect()) == 1
    with pytest.raises(Exception, match="not seen in training in column kind"):
        encoder.transform(make_dataframe(spark, kind=[3])).collect()


def test_one_hot_indices_are_ordered_by_column_then_numeric_value(
    spark, any_vocabulary_size
):
    train_df = make_dataframe(spark, a=[10, 2], b=[7, 7])
    test_df = make_dataframe(spark, a=[2, 10, 3], b=[7, 8, None])
    sparse_df = OneHotEncoder(["a", "b"]).fit(train_df).transform(test_df)
    assert as_tuples(sparse_df) == [(0, 3, [0, 2]), (1, 3, [1]), (2, 3, [])]
    dense_df = OneHotEncoder(["a", "b"], dense=True).fit(train_df).transform(test_df)
    assert as_tuples(dense_df) == [(0, 1, 0, 1), (1, 0, 1, 0), (2, 0, 0, 0)]


@pytest.mark.parametrize(
    ("scaler", "center", "spread"),
    [
        (StandardScaler, np.mean, np.std),
        (MinMaxScaler, np.min, np.ptp),
        (
            RobustScaler,
            np.median,
            lambda values: np.subtract(*np.percentile(values, [75, 25])),
        ),
    ],
)
def test_scalers_match_numpy_per_fold(spark, any_group_size, scaler, center, spread):
    values = np.random.default_rng(0).exponential(size=202).round(2)
    folds = np.arange(202) % 2 + 1
    df = make_dataframe(spark, fold=folds, varied=values, constant=[0.1] * 202)
    scaled = as_pandas(scaler().fit(df).transform(df), "row_id")
    for mask in (folds == 1, folds == 2):
        assert scaled.varied[mask].to_numpy() == pytest.approx(
            (values[mask] - center(values[mask])) / spread(values[mask])
        )
    assert (scaled.constant == 0).all()


@pytest.mark.parametrize(
    "job",
    [
        features.standard_scaling,
        features.robust_scaling,
        features.audit_fold_preprocessing,
    ],
)
def test_single_year_input_returns_no_rows(spark, tiny_data, tmp_path, job):
    single_year_rows = [
        row | {"nu_ano_censo": 2024}
        for row in read_table_rows(tiny_data, "course_census")
    ]
    assert (
        job(spark, write_table(tmp_path, "course_census", single_year_rows)).collect()
        == []
    )


def test_redundancy_filter_checks_correlation_with_dropped_features(spark):
    a, b = np.random.default_rng(0).normal(size=(2, 2000))
    df = make_dataframe(
        spark, flat=a / 100, first=a, second=a + 0.4 * b, third=a + 0.8 * b, other=b
    )
    (results,) = RedundancyFilter().verdicts(df)
    assert [result.decision for result in results] == [
        "low_variance",
        "kept",
        "correlated",
        "correlated",
        "kept",
    ]
    assert feature_columns(RedundancyFilter().fit(df).transform(df)) == [
        "first",
        "other",
    ]


def test_correlation_selector_keeps_best_feature_when_none_meets_threshold(spark):
    df = make_dataframe(
        spark,
        label=[0, 0, 1, 1],
        constant=[1, 1, 1, 1],
        weak=[1, 2, 1, 3],
        unrelated=[1, 2, 1, 2],
    )
    assert feature_columns(LabelCorrelationSelector(0.9).fit(df).transform(df)) == [
        "weak"
    ]


def test_feature_is_null_only_in_folds_that_drop_it(spark):
    df = make_dataframe(
        spark, fold=[1, 1, 2, 2], label=[0, 1, 0, 1], a=[1, 3, 5, 5], b=[4, 4, 0, 8]
    )
    prepared_df = (
        Pipeline(stages=[LabelCorrelationSelector(), StandardScaler()])
        .fit(df)
        .transform(df)
    )
    assert collect_column(prepared_df, "a") == [-1, 1, None, None]
    assert collect_column(prepared_df, "b") == [None, None, -1, 1]


def brute_force_mutual_information(
    values: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> float:
    """Compute the k-NN mutual information estimate for one noise sample using the full pairwise distance matrix."""
    values = values + 1e-9 * max(np.abs(values).mean(), 1) * rng.normal(
        size=len(values)
    )
    distances = np.abs(values[:, None] - values)
    radii = np.partition(
        np.where(labels[:, None] == labels, distances, np.inf), 3, axis=1
    )[:, 3]
    n_within_radius = (distances < radii[:, None]).sum(axis=1)
    psi = np.concatenate([[np.nan, 0], np.cumsum(1 / np.arange(1, len(values)))])
    return (
        psi[len(values)]
        + psi[3]
        - psi[np.bincount(labels)[labels]].mean()
        - psi[n_within_radius].mean()
    )


def test_mutual_information_matches_mean_of_jittered_estimates(spark, tiny_data):
    pdf = as_pandas(
        TreeFeatures().transform(features.common_features(spark, tiny_data)), "row_id"
    )
    actual = as_pandas(features.mutual_information_selection(spark, tiny_data), "place")
    rng = np.random.default_rng(0)
    labels = pdf.label.to_numpy()
    for feature, estimate in zip(actual.feature, actual.mutual_info, strict=True):
        mi_samples = [
            brute_force_mutual_information(pdf[feature].to_numpy(float), labels, rng)
            for _ in range(16)
        ]
        assert estimate == pytest.approx(
            max(np.mean(mi_samples), 0), abs=0.015
        ), feature
    assert actual.mutual_info.is_monotonic_decreasing
    assert list(actual.selected) == [True] * 21 + [False] * 9


@pytest.mark.parametrize("binned", [False, True])
def test_mutual_information_detects_nonlinear_dependence(spark, any_group_size, binned):
    x = np.random.default_rng(0).normal(size=(600, 3))
    df = make_feature_dataframe(spark, x, label=(np.abs(x[:, 1]) > 0.7).astype(int))
    assert feature_columns(
        MutualInformationSelector(1, binned).fit(df).transform(df)
    ) == ["x1"]


def test_pca_projection_matches_numpy_svd(spark, awkward_data):
    x = as_pandas(features.common_features(spark, awkward_data), "row_id")[
        list(COMMON_FEATURES)
    ].to_numpy(float)
    standardised = (x - x.mean(axis=0)) / np.where(x.std(axis=0) > 0, x.std(axis=0), 1)
    components = np.linalg.svd(standardised, full_matrices=False).Vh[:2]
    components *= np.sign(components[[0, 1], np.abs(components).argmax(axis=1)])[
        :, None
    ]
    actual = as_pandas(features.pca_projection(spark, awkward_data), "row_id")
    assert actual[["pc1", "pc2"]].to_numpy() == pytest.approx(
        standardised @ components.T, abs=1e-8
    )


def test_approximate_quartiles_are_within_rank_error_tolerance(spark, small_data):
    pdf = as_pandas(features.common_features(spark, small_data), "row_id")
    estimates = features.robust_scaler_approx(spark, small_data).collect()
    assert sorted(row.feature for row in estimates) == sorted(COMMON_FEATURES)
    for row in estimates:
        assert (row.n_rows, row.spread) == (len(pdf), row.q3 - row.q1 or 1)
        for name, probability in QUARTILES.items():
            assert (pdf[row.feature] < row[name]).sum() <= (probability + 0.001) * len(
                pdf
            ) + 1
            assert (pdf[row.feature] <= row[name]).sum() >= (probability - 0.001) * len(
                pdf
            ) - 1
