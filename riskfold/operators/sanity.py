"""Sanity checks for the metrics reported by each fold."""

from pyspark.sql import DataFrame

from riskfold.functions.metrics import CONFUSION_COUNTS
from riskfold.functions.numeric import safe_ratio
from riskfold.functions.sql import alias_expressions
from riskfold.operators.frames import aggregate
from riskfold.operators.skew import HotGroups

MODEL_KEY = ("run_id", "model_name")
TRIVIAL = "trivial"
IS_BASELINE = f"threshold_criterion = '{TRIVIAL}'"
HAS_COUNTS = " AND ".join(f"{column} IS NOT NULL" for column in CONFUSION_COUNTS)

# An always-positive classifier has a recall of 1 and a precision equal to its accuracy.
_PREDICTS_ALL_POSITIVE = "abs(accuracy - prec) < 0.02D AND recall > 0.98D"

# Maps each flag to the condition that triggers it, in reporting order.
CHECKS = {
    "matriz_de_confusao_implausivel": """tp IS NOT NULL AND tn IS NOT NULL AND (
        tp NOT BETWEEN 0 AND n_positive OR tn NOT BETWEEN 0 AND n_rows - n_positive
        OR abs(try_divide(double(tp) + tn, n_rows) - accuracy) >= 0.02D)""",
    "comportamento_degenerado_tipo_sempre_positivo": f"({_PREDICTS_ALL_POSITIVE}) OR recall >= 0.995D",
    "threshold_no_extremo_da_busca": "threshold <= 0.201D OR threshold >= 0.799D",
    "padrao_acc_igual_prec_recall_unidade": _PREDICTS_ALL_POSITIVE,
    "auc_mediano_com_metricas_threshold_infladas": "roc_auc < 0.78D AND recall > 0.95D",
}
BASELINE_FLAG = "baseline_trivial"
SUPPORTING_ROC_AUC = 0.75

_FLAG_EXPRESSIONS = ", ".join(
    f"IF({condition}, '{flag}', NULL)" for flag, condition in CHECKS.items()
)
FLAGS = f"IF({IS_BASELINE}, '{BASELINE_FLAG}', concat_ws(';', {_FLAG_EXPRESSIONS}))"
FOLD_PASSED = f"{FLAGS} = ''"

# One-sided 95% z-score and the corresponding Wilson score lower bound on accuracy (Wilson, 1927).
_Z = "1.6448536269514722D"
_ACCURACY_BOUND = f"""(accuracy * n_rows + {_Z} * {_Z} / 2
    - {_Z} * sqrt(accuracy * (1 - accuracy) * n_rows + {_Z} * {_Z} / 4)) / (n_rows + {_Z} * {_Z})"""

# Diagnostics for a model's mean confusion matrix. The thresholds assume validation folds of 3,000 rows per class.
_CONFUSION_DIAGNOSTICS = {
    "misses_positives": "fn_mean > tp_mean",
    "many_false_alarms": "fp_mean > 500",
    "well_balanced": "tn_mean > 2400 AND fn_mean < 800",
}


def check_folds(fold_results: DataFrame) -> DataFrame:
    """Add sanity ``flags``, fold- and model-level pass status, and whether ROC AUC meets ``SUPPORTING_ROC_AUC``."""
    checked_df = fold_results.selectExpr(
        "*",
        f"{FLAGS} AS flags",
        "flags = '' AS passed",
        f"coalesce(roc_auc >= {SUPPORTING_ROC_AUC}D, false) AS auc_supports",
    )
    return HotGroups.find(fold_results, MODEL_KEY).with_aggregates(
        checked_df, {"model_passed": "bool_and(passed)"}, "fold"
    )


def compare_with_baselines(fold_results: DataFrame) -> DataFrame:
    """Compare each fold of a non-baseline model with trivial baselines derived from its class counts.

    Predicting the majority class is the most accurate trivial baseline. A model beats it if its accuracy is higher
    with 95% confidence, so smaller folds require a larger margin.
    """
    baseline_exprs = {
        "prevalence": safe_ratio("n_positive", "n_rows"),
        "always_positive_f1": safe_ratio("2 * n_positive", "n_rows + n_positive"),
        "majority_accuracy": safe_ratio(
            "greatest(n_positive, n_rows - n_positive)", "n_rows"
        ),
        "accuracy_bound": _ACCURACY_BOUND,
        "beats_guessing": "accuracy_bound > majority_accuracy",
    }
    return fold_results.filter(f"NOT {IS_BASELINE}").selectExpr(
        *MODEL_KEY, "fold", *alias_expressions(baseline_exprs)
    )


def implied_counts(fold_results: DataFrame) -> DataFrame:
    """Add the confusion counts implied by each fold's recall and precision, rounding half to even."""
    n_negative = "(n_rows - n_positive)"
    return fold_results.selectExpr(
        "*",
        "bigint(rint(recall * n_positive)) AS implied_tp",
        f"bigint(IF(prec = 0, 0, least(greatest(rint(implied_tp * (1 / prec - 1)), 0), {n_negative}))) AS implied_fp",
        "n_positive - implied_tp AS implied_fn",
        f"{n_negative} - implied_fp AS implied_tn",
        "try_divide(implied_tp + implied_tn, n_rows) AS implied_accuracy",
    )


def review_mean_confusion(fold_results: DataFrame) -> DataFrame:
    """Return each non-baseline model's mean confusion matrix, with rounded counts and diagnostic flags."""
    mean_aggs = {f"{column}_mean": f"avg({column})" for column in CONFUSION_COUNTS}
    rounded_aggs = {
        "tp": "bigint(rint(avg(tp)))",
        "fp": "bigint(rint(avg(n_rows - n_positive)) - rint(avg(tn)))",
        "fn": "bigint(rint(avg(n_positive)) - rint(avg(tp)))",
        "tn": "bigint(rint(avg(tn)))",
    }
    counts_df = fold_results.filter(f"{HAS_COUNTS} AND NOT {IS_BASELINE}")
    return aggregate(counts_df, MODEL_KEY, {**mean_aggs, **rounded_aggs}).selectExpr(
        "*", *alias_expressions(_CONFUSION_DIAGNOSTICS)
    )
