"""Jobs that compare self-reported model metrics with the audit results.

Each model in a run wrote its metrics to small CSV files in its own format. These jobs parse those files and compare
them with the audited fold results.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskfold.operators import ranking
from riskfold.plans.audit import publish_ranking
from riskfold.runtime import checkpoint, run_concurrently
from riskfold.sources import metric_files
from riskfold.sources.outputs import OutputFolder
from riskfold.sources.tables import read_fold_results, read_table

logger = logging.getLogger(__name__)


def metric_file_parsing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the four metrics from every result file, normalising layouts and metric names.

    Returns one row per CSV file that contains at least three of the four. Unreadable files do not fail the job;
    they are published in ``unreadable_files``.
    """
    parsed = checkpoint(
        metric_files.parse_metric_files(read_table(spark, data_dir, "metric_files"))
    )
    unreadable = parsed.filter("problem IN ('unreadable', 'unparsable')")
    output = OutputFolder.for_job(spark, "metric_file_parsing", output_dir)
    _report_problems(
        output,
        "unreadable_files",
        unreadable.select("file_id", "run_id", "file_path", "problem"),
    )
    return parsed.filter("problem IS NULL").drop("file_path", "problem")


def compare_metric_files(
    spark: SparkSession,
    data_dir: str,
    models_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Rank each run's models by the self-reported metrics in their summary files.

    Returns one row per run and model folder. If ``models_dir`` is set, files are read from that directory tree instead
    of the ``metric_files`` table. Publishes ``comparison``, ``ranking`` and ``folders_without_metrics``.
    """
    if models_dir:
        files = metric_files.read_metric_folder(spark, models_dir)
    else:
        files = read_table(spark, data_dir, "metric_files")
    reports = checkpoint(metric_files.consolidate(files))
    if reports.isEmpty():
        raise RuntimeError(
            f"No model folder in {models_dir or data_dir} has a summary with all four metrics"
        )
    ranked = checkpoint(ranking.self_reported_ranking(reports))
    output = OutputFolder.for_job(spark, "compare_metric_files", output_dir)
    run_concurrently(
        spark,
        lambda: _report_problems(
            output,
            "folders_without_metrics",
            checkpoint(metric_files.find_skipped_folders(files, reports)),
        ),
        partial(publish_ranking, output, ranked),
    )
    return ranked


def model_family_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each run's models into the five model families by name and profile each family.

    Returns one row per run and family: the model with the highest recall, its profile (detection, compromise or
    conservative), and whether its positive predictions are mostly correct.
    """
    return ranking.family_profiles(_read_self_reported(spark, data_dir))


def ranking_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's self-reported rank, audited rank and rank with equally weighted metrics.

    Returns one row per run and real model. A large drop indicates inflated metrics, usually from the decision threshold.
    """
    fold_results = read_fold_results(spark, data_dir)
    validated, audited, self_reported = run_concurrently(
        spark,
        partial(ranking.validated_ranking, fold_results),
        partial(ranking.composite_ranking, fold_results),
        lambda: ranking.self_reported_ranking(
            checkpoint(_read_self_reported(spark, data_dir))
        ),
    )
    return ranking.rank_changes(validated, audited, self_reported)


def audit_reconciliation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile each model's self-reported metrics with its audited metrics.

    Returns one row per run and model name in either source, with both values of each metric and their difference.
    Publishes the union of the two sources as ``metrics_by_source``.
    """
    combined = checkpoint(
        ranking.stack_sources(
            read_fold_results(spark, data_dir), _read_self_reported(spark, data_dir)
        )
    )
    OutputFolder.for_job(spark, "audit_reconciliation", output_dir).write_csv(
        "metrics_by_source", combined
    )
    return ranking.reconcile(combined)


def _read_self_reported(spark: SparkSession, data_dir: str) -> DataFrame:
    return metric_files.consolidate(read_table(spark, data_dir, "metric_files"))


def _report_problems(output: OutputFolder, name: str, problems: DataFrame) -> None:
    path = output.write_csv(name, problems)
    if not problems.isEmpty():
        logger.warning(
            "There are %s; they are listed in %s", name.replace("_", " "), path
        )
