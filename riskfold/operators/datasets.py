"""Build labelled training datasets from census records."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskfold.columns import (
    CATEGORICAL_COLUMNS,
    COMMON_INPUTS,
    DROPOUT_COLUMNS,
    RAW_COUNTS,
    feature_columns,
    require_columns,
)
from riskfold.functions.sql import string
from riskfold.operators.cleaning import (
    ImputerModel,
    MissingValueImputer,
    nullify_nonfinite,
)
from riskfold.operators.encoding import CategoryEncoder
from riskfold.operators.features import CommonFeatures
from riskfold.operators.frames import aggregate, with_columns
from riskfold.operators.leakage import leaking_columns
from riskfold.operators.targets import (
    AUDIT_TARGET,
    MEDIAN_TARGET,
    THRESHOLD_TARGET,
    Target,
)

_AUDIT_ZERO_FILLED = (
    *DROPOUT_COLUMNS,
    *(
        name
        for name in COMMON_INPUTS
        if name not in (*CATEGORICAL_COLUMNS, "qt_inscrito_total")
    ),
)


@dataclass(frozen=True)
class PreparedDataset:
    """A labelled, imputed, leakage-free dataset with its resolved target, dropped columns and fitted imputer."""

    rows: DataFrame
    target: Target
    removed: dict[str, list[str]]
    fills: ImputerModel


def prepare(
    census_df: DataFrame,
    target: Target,
    fill_strategy: str,
    drop_enrolment: bool,
    carry: Sequence[str] = ("row_id",),
) -> PreparedDataset:
    """Label the census, select the numeric columns without target leakage, and impute missing values.

    ``carry`` lists the passthrough metadata columns, which are placed before the label.
    """
    imputer = MissingValueImputer(fill_strategy)
    census_df = nullify_nonfinite(census_df)
    target = target.resolved(census_df)
    removed = leaking_columns(census_df.columns, drop_enrolment)
    features = [
        name
        for name in feature_columns(census_df)
        if not any(name in group for group in removed.values())
    ]
    labelled_df = target.labelled(census_df).selectExpr(*carry, "label", *features)
    imputer_model = imputer.fit(labelled_df)
    return PreparedDataset(
        imputer_model.transform(labelled_df), target, removed, imputer_model
    )


def median_dataset(
    census_df: DataFrame, carry: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Build the Naive Bayes training set: the median target and all non-leaking numeric columns, imputed with 0."""
    return prepare(
        census_df, MEDIAN_TARGET, "zero", drop_enrolment=True, carry=carry
    ).rows


def common_inputs(
    census_df: DataFrame, carry: Sequence[str] = ("row_id",)
) -> PreparedDataset:
    """Prepare the 20% threshold target and the mode-imputed input columns for the common features."""
    require_columns(
        census_df, (*COMMON_INPUTS, *DROPOUT_COLUMNS), "the common features"
    )
    inputs_df = census_df.selectExpr(*carry, *COMMON_INPUTS, *DROPOUT_COLUMNS)
    return prepare(
        inputs_df, THRESHOLD_TARGET, "mode", drop_enrolment=False, carry=carry
    )


def common_dataset(
    census_df: DataFrame, carry: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Build a dataset with the 20% threshold target and the 21 common features, leaving categories unencoded."""
    features_df = CommonFeatures().transform(common_inputs(census_df, carry).rows)
    return with_columns(features_df, {name: f"double({name})" for name in RAW_COUNTS})


def coded_common_dataset(
    census_df: DataFrame, carry: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Build ``common_dataset`` and encode its categories with an encoder fitted on all of its rows."""
    features_df = common_dataset(census_df, carry)
    return CategoryEncoder().fit(features_df).transform(features_df)


def audit_dataset(
    census_df: DataFrame, carry: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Build a dataset with the audit target and the 21 common features.

    Missing and non-finite counts become 0. Applicant counts and categories keep their nulls for per-fold imputation.
    """
    require_columns(census_df, (*COMMON_INPUTS, *DROPOUT_COLUMNS), "the audit data set")
    inputs_df = nullify_nonfinite(
        census_df.selectExpr(*carry, *COMMON_INPUTS, *DROPOUT_COLUMNS)
    )
    labelled_df = AUDIT_TARGET.labelled(inputs_df)
    return CommonFeatures().transform(
        MissingValueImputer("zero", _AUDIT_ZERO_FILLED)
        .fit(labelled_df)
        .transform(labelled_df)
    )


def with_training_flag(census_df: DataFrame) -> DataFrame:
    """Add an ``is_training`` column that is true for every census year except the latest."""
    latest_year = census_df.selectExpr("coalesce(max(nu_ano_censo), 0)").first()[0]
    return census_df.selectExpr("*", f"nu_ano_censo < {latest_year} AS is_training")


def compare_datasets(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return a single-row report comparing the row counts, features and label classes of two labelled datasets."""
    features = {
        "old": set(feature_columns(old_df)),
        "new": set(feature_columns(new_df)),
    }
    labels_df = old_df.selectExpr("'old' AS side", "label").unionByName(
        new_df.selectExpr("'new' AS side", "label")
    )
    agg_templates = {
        "rows": "count_if(side = '{side}')",
        "features": "{n_features}L",
        "negatives": "count_if(side = '{side}' AND label = 0)",
        "positives": "count_if(side = '{side}' AND label = 1)",
        "positive_rate": "avg(label) FILTER (WHERE side = '{side}')",
    }
    agg_exprs = {
        f"{name}_{side}": template.format(side=side, n_features=len(features[side]))
        for name, template in agg_templates.items()
        for side in features
    }
    match_exprs = {
        "rows_match": "rows_old = rows_new",
        "feature_count_match": "features_old = features_new",
        "feature_names_match": str(features["old"] == features["new"]),
        "classes_match": "(negatives_old > 0, positives_old > 0) = (negatives_new > 0, positives_new > 0)",
    }
    report_exprs = {
        "only_in_old": string(",".join(sorted(features["old"] - features["new"]))),
        "only_in_new": string(",".join(sorted(features["new"] - features["old"]))),
        **match_exprs,
        "compatible": " AND ".join(match_exprs),
    }
    return with_columns(aggregate(labels_df, [], agg_exprs), report_exprs)
