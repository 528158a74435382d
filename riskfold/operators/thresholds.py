"""Decision threshold tuning.

Scores are aggregated once into bins between the candidate thresholds. Every candidate is then evaluated from the
bin counts, so the work after the first aggregation is bounded by the grid size regardless of group size.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame

from riskfold.functions.metrics import RATES
from riskfold.functions.sql import alias_expressions, double, names, array_literal
from riskfold.operators.evaluation import with_rates
from riskfold.operators.frames import aggregate, deduplicate

YOUDEN = "youden_j_constrained"
FALLBACK = "fallback"
FALLBACK_THRESHOLD = 0.5

# Maximum allowed ratio of the predicted positive rate to the actual prevalence.
PREVALENCE_CAP = 1.5
_MIN_PREVALENCE = Fraction(1, 1_000_000)


@dataclass(frozen=True)
class Grid:
    """Evenly spaced candidate thresholds from ``low`` to ``high``."""

    low: float
    high: float
    size: int

    @property
    def step(self) -> float:
        """The spacing between adjacent candidates."""
        return (self.high - self.low) / (self.size - 1)

    @property
    def candidates(self) -> str:
        """The candidate thresholds as a SQL array literal."""
        return array_literal(
            [
                *(self.low + index * self.step for index in range(self.size - 1)),
                self.high,
            ]
        )

    @property
    def reached(self) -> str:
        """SQL expression counting the candidates at or below ``score``, from the nearest index and one comparison."""
        fractional_index = f"(score - {double(self.low)}) / {double(self.step)}"
        nearest_index = (
            f"int(least(greatest(rint({fractional_index}), 0D), {self.size - 1}D))"
        )
        return f"{nearest_index} + int(score >= {self.candidates}[{nearest_index}])"


GUARDED_GRID = Grid(0.2, 0.8, 81)
UNGUARDED_GRID = Grid(0.01, 0.99, 100)


def tune_thresholds(
    predictions: DataFrame,
    groups: Sequence[str],
    dedup_key: str | None = None,
    grid: Grid = GUARDED_GRID,
    prevalence_cap: float = PREVALENCE_CAP,
    fallback_criterion: str = FALLBACK,
) -> DataFrame:
    """Select the lowest threshold per group that maximises Youden's J, subject to the prevalence cap.

    If every candidate exceeds the cap, the threshold is 0.5 and the criterion is ``fallback_criterion``.
    """
    over_cap = _exceeds_prevalence_cap(prevalence_cap)
    # Scale sensitivity plus specificity by both class sizes to get integers, so that ties compare exactly.
    objective = f"{_as_decimal('tp')} * greatest(fp + tn, 1) + {_as_decimal('tn')} * greatest(tp + fn, 1)"
    candidate = f"struct(threshold, '{YOUDEN}' AS criterion, tp, fp, fn, tn)"
    fallback = f"""struct({FALLBACK_THRESHOLD}D AS threshold, '{fallback_criterion}' AS criterion,
        sum(fallback_tp) AS tp, sum(fallback_fp) AS fp,
        max(tp + fn) - sum(fallback_tp) AS fn, max(fp + tn) - sum(fallback_fp) AS tn)"""
    best = f"max_by({candidate}, ({objective}, -threshold)) FILTER (WHERE threshold IS NOT NULL AND NOT ({over_cap}))"
    best_thresholds = aggregate(
        _candidates(predictions, groups, dedup_key, grid),
        groups,
        {
            "best": f"coalesce({best}, {fallback})",
            "rejected_extreme": f"bool_or({over_cap})",
        },
    )
    return best_thresholds.selectExpr("*", "best.*").selectExpr(
        *groups,
        "threshold",
        "criterion",
        f"{RATES['f1']} AS calibration_f1",
        "(tp + fp) / (tp + fp + fn + tn) AS positive_rate",
        "rejected_extreme",
    )


def best_f1_thresholds(
    predictions: DataFrame,
    groups: Sequence[str],
    dedup_key: str | None = None,
    grid: Grid = UNGUARDED_GRID,
) -> DataFrame:
    """Select the lowest threshold per group that maximises F1, and flag whether it exceeds the prevalence cap."""
    # 25 decimal places distinguish any two fractions with row counts below one trillion.
    objective = "cast(tp AS decimal(13, 0)) / cast(greatest(2 * tp + fp + fn, 1) AS decimal(24, 0))"
    best = f"max_by(struct(threshold, tp, fp, fn, tn), ({objective}, -threshold)) FILTER (WHERE threshold IS NOT NULL)"
    best_thresholds = aggregate(
        _candidates(predictions, groups, dedup_key, grid), groups, {"best": best}
    )
    return best_thresholds.selectExpr("*", "best.*").selectExpr(
        *groups,
        "threshold",
        *alias_expressions({rate: RATES[rate] for rate in ("f1", "prec", "recall")}),
        "(tp + fp) / (tp + fp + fn + tn) AS positive_rate",
        "(tp + fn) / (tp + fp + fn + tn) AS prevalence",
        f"{_exceeds_prevalence_cap(PREVALENCE_CAP)} AS breaks_guard",
    )


def evaluate_at_tuned_thresholds(
    calibration: DataFrame,
    validation: DataFrame,
    groups: Sequence[str],
    dedup_key: str | None = None,
) -> DataFrame:
    """Reclassify the validation rows using thresholds tuned on the calibration rows, and compute the metrics.

    Each score is first rounded down to the nearest possible threshold. This does not change any prediction,
    and reduces the join input to a few hundred rows per group.
    """
    tuned = tune_thresholds(calibration, groups, dedup_key).select(
        *groups, "threshold", "criterion"
    )
    binned_score = f"""greatest(get({GUARDED_GRID.candidates}, {GUARDED_GRID.reached} - 1),
        IF(score >= {FALLBACK_THRESHOLD}D, {FALLBACK_THRESHOLD}D, 0D))"""
    binned = deduplicate(
        validation.filter("score IS NOT NULL"),
        dedup_key,
        [*groups, "label", "predicted", f"{binned_score} AS level"],
    )
    counts = aggregate(
        binned, [*groups, "label", "predicted", "level"], {"n": "count(*)"}
    )
    joined = counts.join(tuned, list(groups), "left").fillna(
        {"threshold": FALLBACK_THRESHOLD, "criterion": FALLBACK}
    )
    conditions = {
        "tp": "label = 1 AND level >= threshold",
        "fp": "label = 0 AND level >= threshold",
        "fn": "label = 1 AND level < threshold",
        "tn": "label = 0 AND level < threshold",
        "n_changed": "int(level >= threshold) != predicted",
    }
    agg_exprs = {
        name: f"sum(IF({condition}, n, 0))" for name, condition in conditions.items()
    }
    metrics = with_rates(
        aggregate(joined, [*groups, "threshold", "criterion"], agg_exprs)
    )
    return metrics.selectExpr("* EXCEPT (n_changed)", "n_changed")


def _candidates(
    predictions: DataFrame, groups: Sequence[str], dedup_key: str | None, grid: Grid
) -> DataFrame:
    """Compute each group's distinct confusion matrices, each at the lowest candidate threshold that produces it.

    These are the first candidate and each candidate immediately above some row's score. Scores at or above every
    candidate produce a null ``threshold`` row, which only contributes to the counts at the fallback threshold.
    """
    columns = [
        *groups,
        "label",
        f"{grid.reached} AS reached",
        f"score >= {FALLBACK_THRESHOLD}D AS past_fallback",
    ]
    conditions = {
        "positives": "label = 1",
        "negatives": "label = 0",
        "fallback_tp": "label = 1 AND past_fallback",
        "fallback_fp": "label = 0 AND past_fallback",
    }
    binned = deduplicate(predictions.filter("score IS NOT NULL"), dedup_key, columns)
    counts = aggregate(
        binned,
        [*groups, "reached"],
        {name: f"count_if({expr})" for name, expr in conditions.items()},
    )
    window_prefix = f"PARTITION BY {names(groups)} ORDER BY reached ROWS BETWEEN UNBOUNDED PRECEDING AND"
    cumulative_counts = counts.selectExpr(
        *groups,
        "reached",
        "fallback_tp",
        "fallback_fp",
        f"count(*) OVER ({window_prefix} CURRENT ROW) = 1 AND reached > 0 AS lacks_first",
        f"sum(positives) OVER ({window_prefix} CURRENT ROW) AS fn",
        f"sum(negatives) OVER ({window_prefix} CURRENT ROW) AS tn",
        f"sum(positives) OVER ({window_prefix} UNBOUNDED FOLLOWING) AS positives",
        f"sum(negatives) OVER ({window_prefix} UNBOUNDED FOLLOWING) AS negatives",
    )
    current_bin = "struct(reached, fn, tn, fallback_tp, fallback_fp)"
    first_bin = (
        "struct(0 AS reached, 0L AS fn, 0L AS tn, 0L AS fallback_tp, 0L AS fallback_fp)"
    )
    inline_expr = f"inline(IF(lacks_first, array({first_bin}, {current_bin}), array({current_bin})))"
    return cumulative_counts.selectExpr(
        *groups, "positives", "negatives", inline_expr
    ).selectExpr(
        "*",
        f"get({grid.candidates}, reached) AS threshold",
        "positives - fn AS tp",
        "negatives - tn AS fp",
    )


def _exceeds_prevalence_cap(prevalence_cap: float) -> str:
    cap = Fraction(str(prevalence_cap))
    floor = cap * _MIN_PREVALENCE
    predicted_positives = _as_decimal("tp + fp")
    return f"""{predicted_positives} * {cap.denominator} > {_as_decimal("tp + fn")} * {cap.numerator}
        AND {predicted_positives} * {floor.denominator} > {_as_decimal("tp + fp + fn + tn")} * {floor.numerator}"""


def _as_decimal(count: str) -> str:
    return f"cast({count} AS decimal(16, 0))"
