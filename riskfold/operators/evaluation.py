"""Binary classification metrics and curves for arbitrary grouping columns.

Input rows have a 0/1 ``label``, a 0/1 ``predicted`` and a nullable ``score``. If ``id_col`` is given, rows that
share its value are duplicates and are counted once.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from riskfold.functions.metrics import CONFUSION_COUNTS, CONFUSION_CONDITIONS, RATES
from riskfold.functions.sql import alias_expressions, array_literal
from riskfold.operators.batches import to_matrix
from riskfold.operators.frames import aggregate, with_columns, deduplicate
from riskfold.operators.ordering import running_sums, with_lead
from riskfold.operators.skew import SLICE, HotGroups
from riskfold.runtime import Store, checkpoint

ALWAYS_POSITIVE, ALWAYS_MAJORITY = BASELINES = "sempre_positivo", "sempre_majoritario"

_CLASS_COUNTS = {"positives": "count_if(label = 1)", "negatives": "count_if(label = 0)"}

# Aggregates over a group's distinct scores, using the per-score confusion counts and the cumulative ``hits`` (true
# positives) and ``flagged`` (predicted positives). Null scores sort last, so they affect no running sum that is used.
_POSITIVES = "IF(score IS NULL, 0, tp + fn)"
_NEGATIVES = "IF(score IS NULL, 0, fp + tn)"
_PREVIOUS_PRECISION = (
    "coalesce(try_divide(hits - tp - fn, flagged - tp - fp - fn - tn), 1D)"
)
_CURVE_TOTALS = {
    **{name: f"sum({name})" for name in CONFUSION_COUNTS},
    "positives": f"sum({_POSITIVES})",
    "negatives": f"sum({_NEGATIVES})",
    "pairs_won": f"sum({_NEGATIVES} * (hits - (tp + fn) / 2))",
    "steps": f"sum({_POSITIVES} * (hits / flagged))",
    "trapezoids": f"sum({_POSITIVES} * (hits / flagged + {_PREVIOUS_PRECISION}) / 2)",
}


def with_rates(counts_df: DataFrame) -> DataFrame:
    """Add accuracy, precision, recall and F1 to rows of confusion counts."""
    return counts_df.selectExpr("*", *alias_expressions(RATES))


def confusion_metrics(
    df: DataFrame, group_cols: Sequence[str], id_col: str | None = None
) -> DataFrame:
    """Compute the row count, confusion counts, accuracy, precision, recall and F1 per group."""
    predictions_df = deduplicate(df, id_col, [*group_cols, "label", "predicted"])
    return with_rates(
        aggregate(
            predictions_df, group_cols, {"n_rows": "count(*)", **CONFUSION_COUNTS}
        )
    )


def rates_by_class(
    df: DataFrame, group_cols: Sequence[str], id_col: str | None = None
) -> DataFrame:
    """Compute support, precision, recall and F1 per group and ``label``, treating that label as the positive class."""
    counts = confusion_metrics(df, group_cols, id_col)
    by_class = counts.selectExpr(
        *group_cols,
        "stack(2, 0, tn, fn, fp, tp, 1, tp, fp, fn, tn) AS (label, tp, fp, fn, tn)",
    )
    return with_rates(by_class).selectExpr(
        *group_cols, "label", "tp + fn AS support", "prec", "recall", "f1"
    )


def evaluate(
    df: DataFrame,
    group_cols: Sequence[str],
    id_col: str | None = None,
    hot_groups: HotGroups | None = None,
    weight_expr: str = "1",
    store: Store = checkpoint,
) -> DataFrame:
    """Compute per-group confusion metrics over all rows and exact AUCs over rows with a non-null score.

    ``roc_auc`` gives ties half credit, ``pr_auc`` is average precision and ``pr_trapezoid`` applies the trapezoidal
    rule to the same points. Undefined AUCs are null, with the reason in ``unavailable``. If ``hot_groups`` is
    given, ``df`` is evaluated only once, which helps when scoring is expensive. ``weight_expr`` is each row's
    frequency weight. ``store`` materialises the distinct scores of hot groups.
    """

    def count_by_score(subset_df: DataFrame) -> DataFrame:
        scored = deduplicate(
            subset_df,
            id_col,
            [*group_cols, "label", "predicted", "score", f"{weight_expr} AS times"],
        )
        count_exprs = {
            name: f"sum(IF({condition}, times, 0))"
            for name, condition in CONFUSION_CONDITIONS.items()
        }
        return aggregate(scored, [*group_cols, "score"], count_exprs)

    def compute_totals(counts: DataFrame) -> DataFrame:
        points = running_sums(
            counts,
            group_cols,
            "score",
            {"hits": "tp + fn", "flagged": "tp + fp + fn + tn"},
            True,
        )
        return aggregate(points, group_cols, _CURVE_TOTALS)

    if hot_groups is None:
        totals = HotGroups.find(df, group_cols).in_order(
            df, "score", count_by_score, compute_totals, store=store
        )
    else:
        totals = hot_groups.in_order(
            df, "score", count_by_score, compute_totals, read_once=True, store=store
        )
    has_auc = "positives > 0 AND negatives > 0"
    auc_exprs = {
        "n_scored": "positives + negatives",
        "roc_auc": f"CASE WHEN {has_auc} THEN pairs_won / positives / negatives END",
        "pr_auc": f"CASE WHEN {has_auc} THEN steps / positives END",
        "pr_trapezoid": f"CASE WHEN {has_auc} THEN trapezoids / positives END",
        "unavailable": f"CASE WHEN positives + negatives = 0 THEN 'no_score' WHEN NOT ({has_auc}) THEN 'one_class' END",
    }
    return totals.selectExpr(
        *group_cols,
        "tp + fp + fn + tn AS n_rows",
        *CONFUSION_COUNTS,
        *alias_expressions({**RATES, **auc_exprs}),
    )


def roc_curve(
    df: DataFrame, group_cols: Sequence[str], id_col: str | None = None
) -> DataFrame:
    """Compute the ROC curve, starting at the origin, for each group that has both classes.

    A point is dropped as redundant if its true and false positive increments equal those of the next point.
    """

    def drop_redundant_points(points: DataFrame) -> DataFrame:
        step = "struct(positives, negatives)"
        lead_df = with_lead(
            points, group_cols, "score", "next_step", step, descending=True
        )
        vertices_df = lead_df.filter(
            f"tp_total > 0 AND fp_total > 0 AND (point_no = 1 OR NOT ({step} <=> next_step))"
        )
        return running_sums(
            vertices_df, group_cols, "score", {"corner_no": "1"}, descending=True
        )

    origin = (
        "named_struct('point_no', 0L, 'threshold', double(NULL), 'tp', 0L, 'fp', 0L)"
    )
    point = "struct(corner_no AS point_no, score AS threshold, tp, fp)"
    points_expr = f"inline(IF(corner_no = 1, array({origin}, {point}), array({point})))"
    return (
        _curve_points(df, group_cols, id_col, drop_redundant_points)
        .selectExpr(*group_cols, points_expr, "tp_total", "fp_total")
        .selectExpr(
            "* EXCEPT (tp_total, fp_total)",
            "tp / tp_total AS tpr",
            "fp / fp_total AS fpr",
        )
    )


def precision_recall_points(
    df: DataFrame, group_cols: Sequence[str], id_col: str | None = None
) -> DataFrame:
    """Compute the full precision-recall curve, from precision 1 and recall 0, for each group with a positive row."""
    points = _curve_points(
        df, group_cols, id_col, lambda points: points.filter("tp_total > 0")
    )
    start = "named_struct('point_no', 0L, 'threshold', double(NULL), 'prec', 1D, 'recall', 0D)"
    point = "struct(point_no, score AS threshold, tp / (tp + fp) AS prec, tp / tp_total AS recall)"
    points_expr = f"inline(IF(point_no = 1, array({start}, {point}), array({point})))"
    return points.selectExpr(
        *group_cols, points_expr, "tp_total / (tp_total + fp_total) AS prevalence"
    )


def _curve_points(
    df: DataFrame,
    group_cols: Sequence[str],
    id_col: str | None,
    filter_points: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Compute class counts and cumulative ``tp``, ``fp`` and ``point_no`` per score, then apply ``filter_points``."""

    def count_by_score(subset_df: DataFrame) -> DataFrame:
        return aggregate(
            deduplicate(subset_df, id_col, [*group_cols, "label", "score"]),
            [*group_cols, "score"],
            _CLASS_COUNTS,
        )

    def accumulate_counts(counts: DataFrame) -> DataFrame:
        sum_exprs = {"tp": "positives", "fp": "negatives", "point_no": "1"}
        return filter_points(
            running_sums(counts, group_cols, "score", sum_exprs, descending=True)
        ).drop(SLICE)

    scored_df = df.filter("score IS NOT NULL")
    return HotGroups.find(scored_df, group_cols).in_order(
        scored_df, "score", count_by_score, accumulate_counts
    )


def approximate_roc_auc(
    df: DataFrame,
    group_cols: Sequence[str],
    id_col: str | None = None,
    max_error: float = 0.005,
) -> DataFrame:
    """Estimate ROC AUC to within ``max_error`` for each group that has both classes, without sorting rows.

    Each class's score distribution is approximated by evenly spaced quantiles. The error is bounded in ranks,
    not score units, so the bound holds for any distribution. Per class, it is at most half a quantile step plus
    the sketch's rank error, and each of those four terms gets a quarter of ``max_error``.
    """
    n_quantiles = round(2 / max_error)
    probabilities = array_literal(
        (index + 0.5) / n_quantiles for index in range(n_quantiles)
    )
    sketches = {
        f"scores_{label}": f"percentile_approx(IF(label = {label}, score, NULL), {probabilities}, {4 * n_quantiles})"
        for label in (0, 1)
    }
    scored_df = deduplicate(
        df.filter("score IS NOT NULL"), id_col, [*group_cols, "label", "score"]
    )
    stats_df = aggregate(scored_df, group_cols, {**_CLASS_COUNTS, **sketches}).filter(
        "positives > 0 AND negatives > 0"
    )
    return stats_df.select(
        *group_cols,
        col("positives").alias("n_positive"),
        col("negatives").alias("n_negative"),
        arrow_udf(_auc_from_quantiles, "double")("scores_1", "scores_0").alias(
            "roc_auc"
        ),
    )


def _auc_from_quantiles(positives: pa.Array, negatives: pa.Array) -> pa.Array:
    """Compute each group's AUC from the positive quantiles' rank sum (Mann-Whitney U), averaging tied ranks."""
    pos_quantiles = to_matrix(positives)
    neg_quantiles = to_matrix(negatives)
    n_quantiles = pos_quantiles.shape[1]
    ranks = np.arange(2 * pos_quantiles.shape[1])
    min_rank_sum = (
        np.argsort(np.hstack([pos_quantiles, neg_quantiles]), kind="stable")
        < n_quantiles
    ) @ ranks
    max_rank_sum = (
        np.argsort(np.hstack([neg_quantiles, pos_quantiles]), kind="stable")
        >= n_quantiles
    ) @ ranks
    return pa.array(
        (min_rank_sum + max_rank_sum - n_quantiles * (n_quantiles - 1))
        / (2 * n_quantiles**2)
    )


def baseline_metrics(
    df: DataFrame, group_cols: Sequence[str], id_col: str | None = None
) -> DataFrame:
    """Compute per-group metrics for the always-positive and majority-class baselines, using only the labels."""
    counts = aggregate(
        deduplicate(df, id_col, [*group_cols, "label"]), group_cols, _CLASS_COUNTS
    )
    baselines = f"stack(2, '{ALWAYS_POSITIVE}', 1, '{ALWAYS_MAJORITY}', int(positives >= negatives)) AS (baseline, guess)"
    count_exprs = {
        "tp": "guess * positives",
        "fp": "guess * negatives",
        "fn": "(1 - guess) * positives",
        "tn": "(1 - guess) * negatives",
    }
    metrics = with_rates(
        counts.selectExpr("*", baselines).selectExpr(
            *group_cols, "baseline", *alias_expressions(count_exprs)
        )
    )
    return metrics.selectExpr(
        "*", "0.5D AS roc_auc", "(tp + fn) / (tp + fp + fn + tn) AS pr_auc"
    )


def usable_scores(df: DataFrame, group_cols: Sequence[str], id_col: str) -> DataFrame:
    """Compute a ``usable_score`` in [0, 1] and its ``score_source`` for each row.

    Groups with no probability scores fall back to the min-max scaled ``margin``.
    """
    agg_exprs = {
        "has_score": "bool_or(score IS NOT NULL)",
        "low": "min(margin)",
        "high": "max(margin)",
    }
    hot_groups = HotGroups.find(df, group_cols)
    scores_df = deduplicate(
        hot_groups.shuffled_once(df), id_col, [*group_cols, "score", "margin"]
    )
    joined_df = hot_groups.with_aggregates(scores_df, agg_exprs, id_col)
    score_exprs = {
        "score_source": "CASE WHEN has_score THEN 'probability' WHEN high > low THEN 'margin' ELSE 'unavailable' END",
        "usable_score": "CASE WHEN has_score THEN score WHEN high > low THEN (margin - low) / (high - low) END",
    }
    return with_columns(joined_df, score_exprs).drop(*agg_exprs)
