"""Jobs that label the census and prepare training sets from it."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from riskfold.columns import numeric_columns
from riskfold.functions.sql import double, quoted
from riskfold.operators import datasets, leakage
from riskfold.operators.cleaning import nullify_nonfinite
from riskfold.operators.frames import with_columns
from riskfold.operators.statistics import (
    approximate_quantiles,
    column_statistics,
    profile_missing_values,
)
from riskfold.operators.targets import (
    AUDIT_TARGET,
    MEDIAN_TARGET,
    TARGETS,
    THRESHOLD_TARGET,
    Target,
    get_target,
)
from riskfold.runtime import create_local_frame
from riskfold.sources.deliveries import loaded_records, read_delivered_lines
from riskfold.sources.outputs import OutputFolder
from riskfold.sources.tables import read_census

logger = logging.getLogger(__name__)


def prepare_dataset(
    spark: SparkSession,
    data_dir: str,
    target_strategy: str,
    fill_strategy: str = "zero",
    drop_enrolment: bool = True,
    output_dir: str | None = None,
) -> DataFrame:
    """Label the census, drop columns that leak the target, impute missing values and publish the training set.

    ``target_strategy`` is ``threshold_20pct``, ``audit`` or ``median_split``; ``fill_strategy`` is ``zero`` or
    ``mode``. ``drop_enrolment`` also drops the enrolment counts, which are a proxy for the dropout counts.
    Publishes ``dataset`` and a ``report`` of row counts, cutoff, class balance and dropped columns.
    """
    census = nullify_nonfinite(read_census(spark, data_dir))
    prepared = datasets.prepare(
        census, get_target(target_strategy), fill_strategy, drop_enrolment
    )
    report = _class_balance(census, [prepared.target]).first().asDict()
    if not report["n_kept"]:
        raise ValueError(
            f"None of the {report['n_raw']} census records is eligible for the {target_strategy} target"
        )
    report |= {"fill_strategy": fill_strategy, "removed_columns": prepared.removed}
    logger.info("Prepared a training set: %s", report)
    output = OutputFolder.for_job(spark, "prepare_dataset", output_dir)
    dataset = output.write_table("dataset", prepared.rows)
    output.write_document("report", report)
    return dataset


def prepare_median_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the Naive Bayes training set, with strict leakage removal and zero imputation.

    Courses with at least ten entrants are eligible, and are at risk if their withdrawal rate is at least the exact median.
    """
    return prepare_dataset(
        spark,
        data_dir,
        MEDIAN_TARGET.name,
        "zero",
        drop_enrolment=True,
        output_dir=output_dir,
    )


def prepare_threshold_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the training set for models other than Naive Bayes, with enrolment counts and mode imputation.

    A course is at risk if its withdrawn and suspended students total at least 20% of its entrants.
    """
    return prepare_dataset(
        spark,
        data_dir,
        THRESHOLD_TARGET.name,
        "mode",
        drop_enrolment=False,
        output_dir=output_dir,
    )


def prepare_audit_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the audit label and features directly from the deliveries, treating unparsable counts as 0.

    Returns one row per loaded line with entrants. Dropout counts define the label and are excluded from the features.
    """
    return datasets.audit_dataset(
        loaded_records(read_delivered_lines(spark, data_dir)), ("file_id", "line_no")
    )


def preparation_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rows, features and classes to check whether the median dataset could replace the 20% threshold dataset.

    Returns a single row. Imputation does not affect the comparison, so no modes are computed.
    """
    census = read_census(spark, data_dir)
    threshold_dataset = datasets.prepare(
        census, THRESHOLD_TARGET, "zero", drop_enrolment=False
    )
    median_dataset = datasets.prepare(
        census, MEDIAN_TARGET, "zero", drop_enrolment=True
    )
    return datasets.compare_datasets(threshold_dataset.rows, median_dataset.rows)


def risk_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's dropout rates and labels for all three targets, with nulls where it is ineligible."""
    census = read_census(spark, data_dir)
    return census.selectExpr(
        "row_id",
        f"{THRESHOLD_TARGET.rate} AS rate_pct",
        f"{MEDIAN_TARGET.rate} AS rate_share",
        f"{THRESHOLD_TARGET.label} AS label_threshold",
        f"{AUDIT_TARGET.label} AS label_audit",
        f"{MEDIAN_TARGET.resolved(census).label} AS label_median",
    )


def target_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the labelled record count and class balance of each of the three targets."""
    census = read_census(spark, data_dir)
    return _class_balance(
        census, [target.resolved(census) for target in TARGETS.values()]
    )


def median_cutoff_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median target's cutoff in one pass, overall and per year, with a rank error of at most 0.1%."""
    eligible = read_census(spark, data_dir).filter(MEDIAN_TARGET.eligible)
    rates = eligible.selectExpr(
        "explode(array(string(nu_ano_censo), 'all')) AS census_scope",
        f"{MEDIAN_TARGET.formula} AS rate",
    )
    return approximate_quantiles(
        rates, ["rate"], {"cutoff": 0.5}, ["census_scope"]
    ).drop("position")


def leakage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each census column is dropped or kept, and its correlation with the 20% threshold label.

    Returns one row per column. ``kept_strict`` applies to Naive Bayes and ``kept_lenient`` to the other models. A
    kept column that correlates strongly with the label may indicate target leakage that no rule covers yet.
    """
    census = nullify_nonfinite(read_census(spark, data_dir).drop("row_id"))
    columns = census.columns
    numeric = numeric_columns(census)
    null_masks = {
        name: f"IF({quoted(name)} IS NULL, NULL, 0)"
        for name in columns
        if name not in numeric
    }
    statistics = column_statistics(
        with_columns(THRESHOLD_TARGET.labelled(census), null_masks),
        columns,
        label="label",
    )
    decisions = [
        (position, name, group, group is None, group in (None, leakage.ENROLMENT))
        for position, name in enumerate(columns)
        for group in [leakage.removal_group(name)]
    ]
    schema = "position int, column_name string, removal_group string, kept_strict boolean, kept_lenient boolean"
    correlations = statistics.selectExpr(
        "position", "n_rows AS n_present", "correlation AS label_corr"
    )
    return _join_column_statistics(
        create_local_frame(spark, decisions, schema), correlations
    ).fillna({"n_present": 0})


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the missing values in each numeric column and report the value that mode imputation would use.

    Returns one row per column. All counts are exact, including the distinct count.
    """
    census = read_census(spark, data_dir).drop("row_id", "co_ies", "co_curso")
    columns = numeric_columns(census)
    columns_df = create_local_frame(
        spark, enumerate(columns), "position int, column_name string"
    )
    return _join_column_statistics(
        columns_df, profile_missing_values(census, columns)
    ).fillna(0)


def _class_balance(census: DataFrame, targets: list[Target]) -> DataFrame:
    summary_exprs = [
        f"""struct('{target.name}' AS strategy, count(*) AS n_raw, count({target.label}) AS n_kept,
            count_if({target.label} = 1) AS n_positive, avg({target.label}) AS positive_rate,
            {double(target.cutoff)} AS cutoff)"""
        for target in targets
    ]
    return census.selectExpr(
        f"array({', '.join(summary_exprs)}) AS summaries"
    ).selectExpr("inline(summaries)")


def _join_column_statistics(columns_df: DataFrame, statistics: DataFrame) -> DataFrame:
    """Attach statistics with a left join, since an empty table has none. Both sides have at most one row per column."""
    return columns_df.join(broadcast(statistics), "position", "left").drop("position")
