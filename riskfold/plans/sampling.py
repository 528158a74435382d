"""Sampling, fold assignment and class balancing jobs for records with a 20% threshold label.

Class counts are exact. Sampling is deterministic for a given seed, regardless of row order or partitioning.
"""

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession

from riskfold.operators import sampling
from riskfold.operators.datasets import common_dataset
from riskfold.operators.encoding import CategoryEncoder
from riskfold.operators.oversampling import NEIGHBOURS, Minority, with_synthetic_rows
from riskfold.operators.scaling import MinMaxScaler
from riskfold.operators.targets import THRESHOLD_TARGET
from riskfold.runtime import SEED, checkpoint
from riskfold.sources.outputs import OutputFolder
from riskfold.sources.tables import read_census

SAMPLE_SIZE = 30_000


def balanced_class_sample(
    spark: SparkSession,
    data_dir: str,
    rows_per_class: int = SAMPLE_SIZE // 2,
    seed: int = SEED,
) -> DataFrame:
    """Sample equal numbers of high-risk and low-risk records, capped at the size of each class.

    Returns one row per sampled record. ``draw_order`` numbers the records in random order across both classes.
    """
    sampled = sampling.stratified_sample(
        _read_labels(spark, data_dir), sampling.capped_quotas(rows_per_class), seed
    )
    return sampling.with_draw_order(sampled, seed)


def proportional_sample(
    spark: SparkSession, data_dir: str, size: int = SAMPLE_SIZE, seed: int = SEED
) -> DataFrame:
    """Sample exactly ``size`` records, preserving class proportions, or return all records if there are fewer."""
    return sampling.stratified_sample(
        _read_labels(spark, data_dir), sampling.proportional_quotas(size), seed
    )


def stratified_folds(
    spark: SparkSession, data_dir: str, folds: int = sampling.FOLDS, seed: int = SEED
) -> DataFrame:
    """Randomly assign labelled records to stratified folds, whose sizes differ by at most 1 within each class."""
    return sampling.assign_folds(_read_labels(spark, data_dir), folds, seed)


def calibration_split(
    spark: SparkSession, data_dir: str, folds: int = sampling.FOLDS, seed: int = SEED
) -> DataFrame:
    """Assign every labelled record to the training, calibration or validation split of each fold.

    A record is in the validation split of exactly one fold. Each fold holds out 20% of its remaining records per
    class for threshold tuning, so that the threshold is not tuned on training or validation data.
    """
    ranked = sampling.shuffled_rank(_read_labels(spark, data_dir), seed)
    return sampling.fold_slices(ranked, folds).select(
        "row_id", "fold", "label", "split_name"
    )


def holdout_split(
    spark: SparkSession,
    data_dir: str,
    share: float = sampling.HOLDOUT_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Hold out a fraction ``share`` of each class for validation, to fit a single model instead of one per fold."""
    return sampling.hold_out(
        sampling.shuffled_rank(_read_labels(spark, data_dir), seed),
        share,
        sampling.VALIDATION,
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add class weights to the labelled records to compensate for class imbalance.

    ``balanced_weight`` gives both classes the same total weight. ``fixed_weight``, used by the decision tree, gives
    at-risk records double weight.
    """
    labels = _read_labels(spark, data_dir)
    class_counts = sampling.class_sizes(labels)
    return labels.selectExpr(
        "*",
        f"{sampling.row_weight('balanced', class_counts)} AS balanced_weight",
        f"{sampling.row_weight('1:2', class_counts)} AS fixed_weight",
    )


def minority_neighbours(
    spark: SparkSession, data_dir: str, neighbours: int = NEIGHBOURS
) -> DataFrame:
    """Find approximate nearest neighbours within the minority class, with all features scaled to [0, 1].

    Returns one row per record and neighbour rank (``place``), nearest first. Distances are exact, but the search
    avoids an all-pairs comparison, so about 1% of the results are not true nearest neighbours.
    """
    return (
        Minority.of(_minmax_scaled_features(spark, data_dir))
        .neighbours(neighbours)
        .drop("fold")
    )


def smote_oversample(
    spark: SparkSession, data_dir: str, seed: int = SEED, output_dir: str | None = None
) -> DataFrame:
    """Generate synthetic minority records with SMOTE to match the size of the majority class.

    Each is interpolated between a minority record and a neighbour by a random fraction ``gap``, with features scaled
    to [0, 1]. Publishes them as ``synthetic_rows`` and, together with the unchanged originals, as ``balanced_set``.
    """
    output = OutputFolder.for_job(spark, "smote_oversample", output_dir)
    originals = _minmax_scaled_features(spark, data_dir)
    synthetic = output.write_table(
        "synthetic_rows", Minority.of(originals, seed).synthetic_rows().drop("fold")
    )
    output.write_table("balanced_set", with_synthetic_rows(originals, synthetic))
    return synthetic


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return THRESHOLD_TARGET.labelled(read_census(spark, data_dir)).select(
        "row_id", "label"
    )


def _minmax_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    features = checkpoint(common_dataset(read_census(spark, data_dir)))
    return (
        Pipeline(stages=[CategoryEncoder(), MinMaxScaler()])
        .fit(features)
        .transform(features)
    )
