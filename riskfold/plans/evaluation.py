"""Jobs that evaluate the stored predictions of recent runs, always deduplicated by ``prediction_id``."""

from pyspark.sql import DataFrame, SparkSession

from riskfold.functions.metrics import AUC_METRICS, CONFUSION_COUNTS, RATES
from riskfold.operators import evaluation, thresholds
from riskfold.operators.calibration import calibrate_margins
from riskfold.operators.coverage import check_coverage
from riskfold.operators.frames import deduplicate
from riskfold.operators.sampling import CALIBRATION, VALIDATION
from riskfold.operators.sanity import MODEL_KEY
from riskfold.operators.skew import HotGroups
from riskfold.runtime import checkpoint
from riskfold.sources.outputs import OutputFolder
from riskfold.sources.tables import read_predictions, read_table

_FOLD_KEY = (*MODEL_KEY, "fold")
_DEDUP_KEY = "prediction_id"
_CURVES = "roc_curves"


def fold_confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fold's confusion matrix, accuracy, precision, recall and F1.

    Uses the run's stored predictions on the validation split. A metric with a zero denominator is 0.
    """
    return evaluation.confusion_metrics(
        _slice(spark, data_dir, VALIDATION), _FOLD_KEY, _DEDUP_KEY
    )


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision, recall and F1 for both the low-risk and high-risk classes.

    Returns two rows per run and model, over its pooled validation rows. A model that always predicts positive
    looks good on the high-risk class alone.
    """
    return evaluation.rates_by_class(
        _slice(spark, data_dir, VALIDATION), MODEL_KEY, _DEDUP_KEY
    )


def fold_curve_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fold's exact ROC AUC and precision-recall AUC, or report why they are unavailable.

    Returns one row per run, model and fold, over its validation rows with a finite score. AUC measures how well a
    model ranks the records, independent of its threshold.
    """
    metrics = evaluation.evaluate(
        _slice(spark, data_dir, VALIDATION), _FOLD_KEY, _DEDUP_KEY
    )
    return metrics.selectExpr(
        *_FOLD_KEY, "n_scored", *AUC_METRICS, "pr_trapezoid", "unavailable"
    )


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision-recall curve, pooled across folds.

    Returns one row per run, model and distinct score, numbered in descending score order after an initial point 0.
    """
    return evaluation.precision_recall_points(
        _slice(spark, data_dir, VALIDATION), MODEL_KEY, _DEDUP_KEY
    )


def roc_curve_cache(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rebuild: bool = True,
) -> DataFrame:
    """Load each model's pooled ROC curve from the cache, first computing and writing any missing curves.

    Returns one row per run, model and point, starting at the origin. Cached curves are never recomputed. If
    ``rebuild`` is False, nothing is written and a missing cache raises ``FileNotFoundError``.
    """
    output = OutputFolder.for_job(spark, "roc_curve_cache", output_dir)
    cached_paths = list(output.published(_CURVES))
    if not rebuild:
        if not cached_paths:
            raise FileNotFoundError(
                f"There are no stored curves in {output.path} and rebuilding is switched off"
            )
        return spark.read.parquet(*cached_paths)
    predictions = _slice(spark, data_dir, VALIDATION)
    if not cached_paths:
        return output.write_table(
            _CURVES, evaluation.roc_curve(predictions, MODEL_KEY, _DEDUP_KEY)
        )
    curves = spark.read.parquet(*cached_paths)
    cached_keys = curves.filter("point_no = 0").select(*MODEL_KEY)
    uncached = HotGroups.find(predictions, MODEL_KEY).join(
        predictions, cached_keys, _DEDUP_KEY, "anti"
    )
    return curves.unionByName(
        output.write_table(
            _CURVES, evaluation.roc_curve(uncached, MODEL_KEY, _DEDUP_KEY)
        )
    )


def roc_auc_approx(
    spark: SparkSession, data_dir: str, max_error: float = 0.005
) -> DataFrame:
    """Estimate each model's pooled ROC AUC within ``max_error``, using sketches to avoid a sort.

    Returns one row per run and model that has scores for both labels, with its exact class counts.
    """
    return evaluation.approximate_roc_auc(
        _slice(spark, data_dir, VALIDATION), MODEL_KEY, _DEDUP_KEY, max_error
    )


def segment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's validation metrics by institution.

    Returns one row per model name and institution. Good overall metrics can hide poor results for some institutions.
    """
    institutions = read_table(spark, data_dir, "course_census").select(
        "row_id", "co_ies"
    )
    groups = ["model_name", "co_ies"]
    outcome_columns = ["label", "predicted", "score"]
    predictions = _slice(spark, data_dir, VALIDATION)
    deduplicated = deduplicate(
        predictions, _DEDUP_KEY, ["row_id", "model_name", *outcome_columns]
    )
    joined = HotGroups.find(predictions, ["row_id"]).join(
        deduplicated, institutions, _DEDUP_KEY
    )
    metrics = evaluation.evaluate(
        checkpoint(joined.select(*groups, *outcome_columns)), groups
    )
    return metrics.selectExpr(*groups, "n_rows", *CONFUSION_COUNTS, *RATES, "roc_auc")


def trivial_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fold's metrics for the always-positive and majority-class baselines.

    Returns two rows per run, model and fold. A useful model should outperform both.
    """
    return evaluation.baseline_metrics(
        _slice(spark, data_dir, VALIDATION), _FOLD_KEY, _DEDUP_KEY
    )


def threshold_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune each fold's decision threshold to maximise Youden's J, subject to the prevalence cap.

    Returns one row per run, model and fold with scored calibration rows. Of 81 candidates from 0.2 to 0.8, those
    with a predicted positive rate above 1.5 times the prevalence are rejected. If all are rejected, the threshold
    falls back to 0.5.
    """
    return thresholds.tune_thresholds(
        _slice(spark, data_dir, CALIBRATION), _FOLD_KEY, _DEDUP_KEY
    )


def unguarded_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune each fold's decision threshold to maximise F1, without the prevalence cap.

    Returns one row per run, model and fold with scored calibration rows. F1 often peaks when nearly every record is
    predicted positive, which is why ``threshold_tuning`` applies the cap.
    """
    return thresholds.best_f1_thresholds(
        _slice(spark, data_dir, CALIBRATION), _FOLD_KEY, _DEDUP_KEY
    )


def calibrated_fold_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-evaluate past runs on the validation split using thresholds tuned on the calibration split.

    Returns one row per run, model and fold. ``n_changed`` counts the predictions that differ from the original run.
    """
    calibration, validation = (
        _slice(spark, data_dir, name) for name in (CALIBRATION, VALIDATION)
    )
    return thresholds.evaluate_at_tuned_thresholds(
        calibration, validation, _FOLD_KEY, _DEDUP_KEY
    )


def margin_rescaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale margins to scores in [0, 1] for models that do not output probabilities.

    Returns one row per prediction. Each calibration or validation split is scaled by its own minimum and maximum
    margin, and ``score_source`` records how each row's score was derived.
    """
    rescaled = evaluation.usable_scores(
        read_predictions(spark, data_dir), (*_FOLD_KEY, "split_name"), _DEDUP_KEY
    )
    return rescaled.select(_DEDUP_KEY, "score_source", "usable_score")


def margin_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a sigmoid per fold that maps margins to probabilities, and compute its log loss on held-out rows.

    Returns one row per run, model and fold whose calibration rows have both labels and at least two distinct margins.
    """
    calibration, validation = (
        _slice(spark, data_dir, name) for name in (CALIBRATION, VALIDATION)
    )
    return calibrate_margins(
        calibration, validation, _FOLD_KEY, _DEDUP_KEY
    ).withColumnRenamed("n_rows", "n_calibration")


def out_of_fold_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the splits of past runs for data leakage and incomplete out-of-fold coverage.

    Returns one row per run and model, counting records validated more than once, never validated or used for both
    calibration and validation. Metrics of a model that is not ``clean`` are optimistically biased or incomplete.
    """
    return check_coverage(read_predictions(spark, data_dir))


def _slice(spark: SparkSession, data_dir: str, split_name: str) -> DataFrame:
    return read_predictions(spark, data_dir).filter(f"split_name = '{split_name}'")
