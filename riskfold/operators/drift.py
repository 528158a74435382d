"""Leave-one-year-out feature drift, measured against the audit preprocessing fitted on the other census years.

The preprocessing handles each feature independently, so it can be fitted on per-year value counts. The records
are scanned once, and only those counts are replicated for each held-out year.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row

from riskfold.columns import CATEGORICAL_COLUMNS, feature_columns
from riskfold.functions.sql import alias_expressions, array_literal
from riskfold.operators.encoding import CategoryEncoder
from riskfold.operators.frames import aggregate
from riskfold.operators.selection import LabelCorrelationSelector
from riskfold.operators.statistics import MODE_OF_COUNTS, value_counts
from riskfold.operators.steps import collect_by_fold, per_fold
from riskfold.runtime import checkpoint, collect_at_most, create_local_frame

MAX_CENSUS_YEARS = 1_000

_REPORT_SCHEMA = """held_out_year int, feature string, fill_value double, center double, spread double,
    abs_corr double, selected boolean, held_out_mean double"""


def drift_by_year(df: DataFrame) -> DataFrame:
    """Report each feature's standardized mean for each held-out year.

    Each row also includes the fill value, scaling parameters and feature selection result fitted on the other years.
    """
    columns = feature_columns(df)
    counts_df = checkpoint(value_counts(df, columns, ["nu_ano_censo", "label"]))
    year_rows = collect_at_most(
        counts_df.select("nu_ano_censo").distinct(), MAX_CENSUS_YEARS, "census years"
    )
    years = sorted(row.nu_ano_censo for row in year_rows)
    if len(years) < 2:
        return create_local_frame(df.sparkSession, [], _REPORT_SCHEMA)
    folds_df = counts_df.selectExpr(
        "*", f"explode(sequence(1, {len(years)})) AS fold"
    ).selectExpr("*", f"nu_ano_censo != {per_fold(years, 'int')} AS is_training")
    fills = _training_modes(folds_df)
    fill = f"get({array_literal(mode for modes in fills for mode in modes)}, (fold - 1) * {len(columns)} + position)"
    moments = _moments(
        _encode_categories(
            folds_df.selectExpr(
                "*", f"{fill} AS fill", "coalesce(value, fill) AS filled"
            ),
            columns,
        )
    )
    report_rows = []
    for fold, year in enumerate(years, start=1):
        correlations = [
            moments[fold, True, idx].correlation for idx in range(len(columns))
        ]
        for idx, (feature, abs_corr, selected) in enumerate(
            LabelCorrelationSelector().assess(columns, correlations)
        ):
            train_stats = moments[fold, True, idx]
            holdout_stats = moments[fold, False, idx]
            std = math.sqrt(train_stats.variance) or 1.0
            shift = (holdout_stats.mean - train_stats.mean) / std
            report_rows.append(
                (
                    year,
                    feature,
                    fills[fold - 1][idx],
                    train_stats.mean,
                    std,
                    abs_corr,
                    selected,
                    shift,
                )
            )
    return create_local_frame(df.sparkSession, report_rows, _REPORT_SCHEMA)


def _training_modes(folds_df: DataFrame) -> list[list[float]]:
    totals_df = aggregate(
        folds_df.filter("is_training"), ["fold", "position", "value"], {"n": "sum(n)"}
    )
    mode_df = aggregate(totals_df, ["fold", "position"], {"mode": MODE_OF_COUNTS})
    return [[row.mode for row in rows] for rows in collect_by_fold(mode_df)]


def _encode_categories(counts_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a ``code`` column with the encoding of each categorical value.

    Each value-count row is passed to the encoder as a record whose other categorical columns are null.
    """
    exprs = {
        name: f"IF(position = {columns.index(name)}, bigint(filled), NULL)"
        for name in CATEGORICAL_COLUMNS
    }
    wide_df = counts_df.selectExpr("*", *alias_expressions(exprs))
    encoder_model = CategoryEncoder().fit(
        wide_df.filter("is_training").dropna("all", subset=CATEGORICAL_COLUMNS)
    )
    when_clauses = " ".join(
        f"WHEN {columns.index(name)} THEN {name}" for name in CATEGORICAL_COLUMNS
    )
    return encoder_model.transform(wide_df).selectExpr(
        "*", f"CASE position {when_clauses} END AS code"
    )


def _moments(counts_df: DataFrame) -> dict[tuple[int, bool, int], Row]:
    """Compute the mean, population variance and label correlation, keyed by ``(fold, is_training, position)``.

    Numeric values are centered on their mode before squaring to avoid catastrophic cancellation.
    """
    terms = {
        "mean": "x",
        "offset": "d",
        "square": "d * d",
        "product": "d * label",
        "prevalence": "label",
    }
    mean_exprs = {name: f"sum(n * {term}) / sum(n)" for name, term in terms.items()}
    values_df = counts_df.selectExpr(
        "*", "coalesce(code, filled) AS x", "coalesce(code, filled - fill) AS d"
    )
    means_df = aggregate(
        values_df,
        ["fold", "is_training", "position"],
        {**mean_exprs, "varies": "max(x) > min(x)"},
    )
    moments_df = means_df.selectExpr(
        "*",
        "IF(varies, greatest(square - offset * offset, 0D), 0D) AS variance",
        "try_divide(product - offset * prevalence, sqrt(variance * prevalence * (1 - prevalence))) AS correlation",
    )
    return {row[:3]: row for row in moments_df.collect()}
