"""Classification metrics as SQL expressions. Precision is named ``prec`` because PRECISION is a SQL keyword."""

from riskfold.functions.numeric import safe_ratio, total

# Predicates and count aggregates for each confusion matrix cell, given 0/1 ``label`` and ``predicted`` columns.
CONFUSION_CONDITIONS = {
    "tp": "label = 1 AND predicted = 1",
    "fp": "label = 0 AND predicted = 1",
    "fn": "label = 1 AND predicted = 0",
    "tn": "label = 0 AND predicted = 0",
}
CONFUSION_COUNTS = {
    cell: f"count_if({condition})" for cell, condition in CONFUSION_CONDITIONS.items()
}

# Rates computed from the confusion matrix counts. A zero denominator yields 0.
RATES = {
    "accuracy": safe_ratio("tp + tn", "tp + fp + fn + tn"),
    "prec": safe_ratio("tp", "tp + fp"),
    "recall": safe_ratio("tp", "tp + fn"),
    "f1": safe_ratio("2 * tp", "2 * tp + fp + fn"),
}

AUC_METRICS = ("roc_auc", "pr_auc")
METRICS = (*RATES, *AUC_METRICS)

# Composite score weights. Recall is weighted highest because missing an at-risk course is the costliest error.
COMPOSITE_WEIGHTS = {"recall": 0.45, "f1": 0.30, "prec": 0.15, "accuracy": 0.10}
COMPOSITE_SCORE = total(
    [f"{weight}D * {metric}" for metric, weight in COMPOSITE_WEIGHTS.items()]
)

EQUAL_WEIGHT_SCORE = "(accuracy + prec + recall + f1 + roc_auc) / 5"
