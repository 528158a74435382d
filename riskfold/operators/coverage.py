"""Coverage and leakage checks for stored out-of-fold predictions."""

from pyspark.sql import DataFrame

from riskfold.operators.frames import aggregate
from riskfold.operators.sampling import CALIBRATION, VALIDATION
from riskfold.operators.sanity import MODEL_KEY
from riskfold.runtime import checkpoint


def check_coverage(predictions_df: DataFrame) -> DataFrame:
    """Count, per model, the records validated more than once, never, or in a fold that also calibrated on them.

    No deduplication is needed: a record has multiple distinct validation rows if and only if their minimum and maximum
    ``prediction_id`` differ. The predictions are scanned once, and every aggregation uses a map-side combine.
    """
    validation_id = f"IF(split_name = '{VALIDATION}', prediction_id, NULL)"
    per_fold_df = aggregate(
        predictions_df,
        [*MODEL_KEY, "row_id", "fold"],
        {
            "first_id": f"min({validation_id})",
            "last_id": f"max({validation_id})",
            "calibrated": f"bool_or(split_name = '{CALIBRATION}')",
        },
    )
    per_fold_df = checkpoint(per_fold_df)
    per_record_df = aggregate(
        per_fold_df,
        [*MODEL_KEY, "row_id"],
        {
            "validated": "count(first_id) > 0",
            "repeated": "min(first_id) < max(last_id)",
            "leaks": "count_if(calibrated AND first_id IS NOT NULL)",
        },
    )
    record_aggs = {
        "n_validated": "count_if(validated)",
        "n_repeated": "count_if(repeated)",
        "n_leaked": "sum(leaks)",
    }
    fold_aggs = {"n_folds": "count(DISTINCT IF(first_id IS NULL, NULL, fold))"}
    return (
        aggregate(per_record_df, MODEL_KEY, record_aggs)
        .join(aggregate(per_fold_df, MODEL_KEY, fold_aggs), list(MODEL_KEY))
        .join(
            aggregate(per_fold_df, ["run_id"], {"n_records": "count(DISTINCT row_id)"}),
            "run_id",
        )
        .selectExpr(
            *MODEL_KEY,
            "n_folds",
            "n_validated",
            "n_repeated",
            "n_records - n_validated AS n_missing",
            "n_leaked",
        )
        .selectExpr("*", "n_repeated + n_missing + n_leaked = 0 AS clean")
    )
