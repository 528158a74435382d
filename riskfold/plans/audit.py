"""Jobs that audit, compare and rank the models of archived runs using per-fold metrics and search logs.

Fold results are deduplicated. "Non-baseline" models exclude the trivial baseline classifiers.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from riskfold.choices import validate_choices
from riskfold.functions.metrics import CONFUSION_COUNTS, METRICS
from riskfold.operators import ranking, sanity, summaries
from riskfold.operators.sanity import MODEL_KEY
from riskfold.operators.significance import compare_top_two
from riskfold.runtime import checkpoint, run_concurrently
from riskfold.sources.outputs import OutputFolder
from riskfold.sources.tables import read_fold_results, read_table, clean_fold_results

_VERDICT_COLUMNS = (
    *MODEL_KEY,
    "fold",
    "flags",
    "passed",
    "model_passed",
    "auc_supports",
)
SANITY_REPORT_COLUMNS = (
    *_VERDICT_COLUMNS,
    *(f"contains(flags, '{flag}') AS {flag}" for flag in sanity.CHECKS),
    *CONFUSION_COUNTS,
    "n_rows",
)


def model_comparison_table(
    spark: SparkSession,
    data_dir: str,
    deviation_of: str = "f1",
    output_dir: str | None = None,
) -> DataFrame:
    """Compute the mean and population standard deviation of every metric across each model's folds.

    Returns one row per run and model. Missing AUC values are skipped, not treated as 0. Writes a condensed
    ``comparison`` CSV, which includes the standard deviation only for the metric ``deviation_of``.
    """
    validate_choices("metric", METRICS, deviation_of)
    summary = checkpoint(
        summaries.summarise_folds(read_fold_results(spark, data_dir), MODEL_KEY)
    )
    output = OutputFolder.for_job(spark, "model_comparison_table", output_dir)
    output.write_csv(
        "comparison", summaries.short_comparison(summary, MODEL_KEY, deviation_of)
    )
    return summary


def fold_box_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each metric and the threshold across a model's folds.

    Returns one row per run, model and metric, with exact quartiles, whiskers and the number of outlier folds.
    """
    return summaries.box_statistics(read_fold_results(spark, data_dir), MODEL_KEY)


def sanity_checks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag fold results that are inconsistent or inflated by predicting nearly every record as positive.

    Returns one row per fold. A model passes only if none of its folds is flagged. Writes the results to ``sanity``
    as JSON Lines, with a field for each check and confusion count.
    """
    report = checkpoint(
        sanity.check_folds(read_fold_results(spark, data_dir)).selectExpr(
            *SANITY_REPORT_COLUMNS
        )
    )
    OutputFolder.for_job(spark, "sanity_checks", output_dir).write_json_lines(
        "sanity", report
    )
    return report.selectExpr(*_VERDICT_COLUMNS)


def guessing_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline metrics for each archived fold and check whether the model clearly outperforms them.

    Returns one row per fold of a non-baseline model. Only class counts are needed, not stored predictions.
    """
    return sanity.compare_with_baselines(read_fold_results(spark, data_dir))


def implied_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer confusion counts from recall and precision for folds that did not report counts.

    Returns one row per such fold. An ``implied_accuracy`` far from the reported one indicates inconsistent metrics.
    """
    folds_without_counts = read_table(spark, data_dir, "fold_results").filter(
        f"NOT ({sanity.HAS_COUNTS})"
    )
    implied = sanity.implied_counts(clean_fold_results(folds_without_counts))
    return implied.selectExpr(
        *MODEL_KEY,
        "fold",
        *(f"implied_{name}" for name in (*CONFUSION_COUNTS, "accuracy")),
    )


def mean_confusion_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each model's mean confusion matrix for a tendency towards false negatives or false positives.

    Returns one row per run and non-baseline model, using only the folds that reported all four counts.
    """
    return sanity.review_mean_confusion(read_fold_results(spark, data_dir))


def audited_ranking(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank each run's models, including baselines, by a composite score that weights recall highest.

    Returns one row per run and model, with its threshold stability and whether it passed the sanity checks.
    Writes ``comparison`` and ``ranking``.
    """
    ranked = checkpoint(ranking.composite_ranking(read_fold_results(spark, data_dir)))
    publish_ranking(OutputFolder.for_job(spark, "audited_ranking", output_dir), ranked)
    return ranked


def final_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each model's reported metrics against its confusion counts, then rank with equal metric weights.

    Returns one row per run and non-baseline model. Writes ``validated_metrics``, ``validated_ranking`` and a
    ``manifest`` with their paths.
    """
    output = OutputFolder.for_job(spark, "final_validation", output_dir)
    ranked = checkpoint(ranking.validated_ranking(read_fold_results(spark, data_dir)))
    metrics_path, ranking_path, totals = run_concurrently(
        spark,
        partial(
            output.write_csv,
            "validated_metrics",
            ranked.drop("validated_score", "place"),
        ),
        partial(
            output.write_csv, "validated_ranking", ranked.orderBy("run_id", "place")
        ),
        ranked.selectExpr(
            "count(*) AS n_models", "count_if(validated) AS n_validated"
        ).first,
    )
    output_paths = {
        "validated_metrics": metrics_path,
        "validated_ranking": ranking_path,
    }
    output.write_document("manifest", {**totals.asDict(), "outputs": output_paths})
    return ranked


def wilcoxon_top_two(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether recall differs between each run's top two models, paired by fold.

    Returns the Wilcoxon signed-rank test result for each run with at least two non-baseline models. Unless it is
    ``significant``, the difference may be due to chance.
    """
    return compare_top_two(read_fold_results(spark, data_dir))


def metric_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each run's models by accuracy, precision, recall and F1 separately.

    Returns one row per run, non-baseline model and metric, for users who weight metrics differently from the
    composite score.
    """
    return ranking.rank_each_metric(read_fold_results(spark, data_dir))


def best_trial_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best hyperparameters from the logs of past Naive Bayes searches.

    Returns one row per run and variant with at least one successful trial.
    """
    return ranking.best_trials(read_table(spark, data_dir, "search_trials"))


def publish_ranking(output: OutputFolder, ranked: DataFrame) -> None:
    """Write ranked models to two CSVs: ``comparison``, sorted by recall, and ``ranking``, sorted by rank."""
    run_concurrently(
        output.spark,
        partial(
            output.write_csv,
            "comparison",
            ranked.drop("place").orderBy("run_id", desc("recall"), "model_name"),
        ),
        partial(
            output.write_csv, "ranking", ranked.orderBy("run_id", "place", "model_name")
        ),
    )
