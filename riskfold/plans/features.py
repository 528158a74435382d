"""Feature engineering, encoding, scaling and selection jobs.

"Training years" are all census years except the latest. Parameters fitted on them are applied to every year.
"""

import itertools
import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskfold.columns import CATEGORICAL_COLUMNS, COMMON_FEATURES, feature_columns
from riskfold.functions.sql import alias_expressions
from riskfold.operators.cleaning import MissingValueImputer
from riskfold.operators.correlation import covariances, principal_components
from riskfold.operators.datasets import (
    audit_dataset,
    coded_common_dataset,
    common_dataset,
    median_dataset,
    with_training_flag,
)
from riskfold.operators.drift import drift_by_year
from riskfold.operators.encoding import CategoryEncoder, OneHotEncoder
from riskfold.operators.features import RATIO_FEATURES, TREE_FEATURES, TreeFeatures
from riskfold.operators.scaling import (
    Binarizer,
    MinMaxScaler,
    RobustScaler,
    Scaler,
    StandardScaler,
)
from riskfold.operators.selection import (
    MutualInformationSelector,
    LabelCorrelationSelector,
    RedundancyFilter,
    Selector,
)
from riskfold.operators.statistics import QUARTILES, approximate_quantiles, column_name
from riskfold.runtime import run_concurrently, create_local_frame
from riskfold.sources.tables import read_census

_ID_AND_TRAINING_FLAG = ("row_id", "is_training")
_INFORMATION_COLUMNS = (
    "feature string, n_bins int, mutual_info double, place int, selected boolean"
)


def ratio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nine course ratios for each record. A missing value or zero denominator gives 0."""
    return read_census(spark, data_dir).selectExpr(
        "row_id", *alias_expressions(RATIO_FEATURES)
    )


def common_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 21 base features shared by every model except Naive Bayes.

    Returns one row per labelled record: eight category codes, four counts and nine ratios. All are derived from
    mode-imputed columns, so none is null.
    """
    return coded_common_dataset(read_census(spark, data_dir))


def tree_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute nine additional features that let a decision tree capture a useful boundary in a single split."""
    return (
        TreeFeatures()
        .transform(common_dataset(read_census(spark, data_dir)))
        .selectExpr("row_id", *TREE_FEATURES)
    )


def category_encoding(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Encode categorical columns using training-year values and count unseen values, or fail on them if ``strict``.

    Returns one row per record. Missing and unseen values share one reserved code, so codes stay stable in a new year.
    """
    categories = with_training_flag(read_census(spark, data_dir)).selectExpr(
        *_ID_AND_TRAINING_FLAG, *CATEGORICAL_COLUMNS
    )
    encoder = CategoryEncoder(strict=strict, count_unseen=True).fit(
        categories.filter("is_training")
    )
    return encoder.transform(categories).drop("is_training")


def one_hot_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and one-hot encode the categorical columns using the modes and values of the training years.

    Returns one row per record, with the sparse vector's size ``n_slots`` and active indices ``hot_slots``.
    Unseen values have no active index.
    """
    categories = with_training_flag(read_census(spark, data_dir)).selectExpr(
        *_ID_AND_TRAINING_FLAG, *CATEGORICAL_COLUMNS
    )
    training = categories.filter("is_training")
    imputer, encoder = run_concurrently(
        spark,
        partial(MissingValueImputer("mode").fit, training),
        partial(OneHotEncoder().fit, training),
    )
    return encoder.transform(imputer.transform(categories)).drop("is_training")


def standard_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the common features using the means and standard deviations of the training years."""
    return _scale_features(
        coded_common_dataset(
            with_training_flag(read_census(spark, data_dir)), _ID_AND_TRAINING_FLAG
        ),
        StandardScaler(),
    )


def robust_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the common features using exact training-year quartiles, which are robust to a few very large courses."""
    return _scale_features(
        coded_common_dataset(
            with_training_flag(read_census(spark, data_dir)), _ID_AND_TRAINING_FLAG
        ),
        RobustScaler(),
    )


def minmax_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each Naive Bayes feature so the training years span [0, 1]; the latest year may fall outside this range."""
    return _scale_features(
        median_dataset(
            with_training_flag(read_census(spark, data_dir)), _ID_AND_TRAINING_FLAG
        ),
        MinMaxScaler(),
    )


def binarized_features(
    spark: SparkSession, data_dir: str, threshold: float = 0.0
) -> DataFrame:
    """Binarise the features for Bernoulli Naive Bayes: 1 if above ``threshold``, otherwise 0."""
    return Binarizer(threshold).transform(median_dataset(read_census(spark, data_dir)))


def robust_scaler_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each common feature's quartiles in one pass, within a relative rank error of 0.001."""
    quartiles = approximate_quantiles(
        common_features(spark, data_dir), COMMON_FEATURES, QUARTILES
    )
    return quartiles.selectExpr(
        f"{column_name(COMMON_FEATURES)} AS feature",
        "n_rows",
        *QUARTILES,
        "IF(q3 > q1, q3 - q1, 1D) AS spread",
    )


def audit_fold_preprocessing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift by holding out each year in turn and fitting the audit preprocessing on the others.

    Returns one row per year and feature with the fitted parameters. ``held_out_mean`` is measured in training
    standard deviations, so it stays near 0 unless that year differs from the rest.
    """
    return drift_by_year(audit_dataset(read_census(spark, data_dir), ["nu_ano_censo"]))


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the Naive Bayes features and flag highly correlated pairs."""
    dataset = median_dataset(read_census(spark, data_dir))
    columns = feature_columns(dataset)
    matrix = next(
        (covariance.correlations for covariance in covariances(dataset, columns)), None
    )
    pairs = [
        (columns[a], columns[b], math.nan if matrix is None else matrix[a, b])
        for a, b in itertools.combinations(range(len(columns)), 2)
    ]
    return create_local_frame(
        spark, pairs, "feature_a string, feature_b string, value double"
    ).selectExpr(
        "feature_a",
        "feature_b",
        "nanvl(value, NULL) AS correlation",
        f"coalesce(abs(correlation) > {RedundancyFilter.max_correlation}D, false) AS too_high",
    )


def redundant_feature_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify Naive Bayes features that have low variance or are highly correlated with an earlier feature.

    Returns one row per feature. Naive Bayes assumes independent features, so a near-duplicate would count twice.
    """
    schema = "feature string, variance double, max_abs_corr double, decision string"
    return _selection_report(
        RedundancyFilter(), median_dataset(read_census(spark, data_dir)), schema
    )


def target_correlation_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select common features for the SVM by their absolute correlation with the label.

    Returns one row per feature. If none meets the threshold, the strongest is kept so the selection is never empty.
    """
    schema = "feature string, abs_corr double, selected boolean"
    return _selection_report(
        LabelCorrelationSelector(), common_features(spark, data_dir), schema
    )


def mutual_information_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top 21 of the tree's 30 candidate features by mutual information with the label.

    Returns one row per feature, with a nearest-neighbour estimate of its mutual information. Unlike correlation,
    this also captures non-monotonic relationships.
    """
    candidates = TreeFeatures().transform(common_features(spark, data_dir))
    return _selection_report(
        MutualInformationSelector(), candidates, _INFORMATION_COLUMNS
    ).drop("n_bins")


def mutual_information_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate tree feature's mutual information with the label using 32 equal-frequency bins.

    Returns one row per feature. Equal values share a bin, so the results are exact and need no jitter to break ties.
    """
    candidates = TreeFeatures().transform(common_features(spark, data_dir))
    return _selection_report(
        MutualInformationSelector(binned=True), candidates, _INFORMATION_COLUMNS
    )


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the labelled records onto the first two principal components of the common features for plotting."""
    return principal_components(common_features(spark, data_dir))


def _scale_features(dataset: DataFrame, scaler: Scaler) -> DataFrame:
    scaler_model = scaler.fit(dataset.filter("is_training"))
    scaled = scaler_model.transform(dataset.drop("label"))
    return scaled if any(scaler_model.centers.values()) else scaled.limit(0)


def _selection_report(selector: Selector, dataset: DataFrame, schema: str) -> DataFrame:
    return create_local_frame(
        dataset.sparkSession,
        itertools.chain.from_iterable(selector.verdicts(dataset)),
        schema,
    )
