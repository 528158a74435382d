"""The three target definitions used to label a course as at high risk of dropout."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from riskfold.choices import validate_choices
from riskfold.columns import DROPOUT_COLUMNS, require_columns
from riskfold.functions.sql import double
from riskfold.operators.statistics import exact_quantiles

HIGH_RISK_PERCENT = 20.0
MIN_ENTRANTS_FOR_MEDIAN = 10


@dataclass(frozen=True)
class Target:
    """A target defined by a dropout rate formula, an eligibility filter and an inclusive high-risk cutoff.

    If ``cutoff`` is None, ``resolved`` sets it to the median rate.
    """

    name: str
    sources: tuple[str, ...]
    eligible: str
    formula: str
    cutoff: float | None

    @property
    def rate(self) -> str:
        """SQL expression for the dropout rate, null for ineligible records."""
        return f"CASE WHEN {self.eligible} THEN {self.formula} END"

    @property
    def label(self) -> str:
        """SQL expression for the 0/1 label, null for ineligible records."""
        return f"int({self.rate} >= {double(self.cutoff)})"

    def resolved(self, census: DataFrame) -> "Target":
        """Return this target with any unset cutoff computed from ``census``. It stays None if no record is eligible."""
        require_columns(census, self.sources, f"the {self.name} target")
        if self.cutoff is not None:
            return self
        rates = census.filter(self.eligible).selectExpr(f"{self.formula} AS rate")
        medians = exact_quantiles(rates, ["rate"], {"median": 0.5}).collect()
        return replace(self, cutoff=medians[0].median if medians else None)

    def labelled(self, census: DataFrame) -> DataFrame:
        """Filter to eligible records and add the ``label`` column."""
        label_expr = self.resolved(census).label
        return census.filter(self.eligible).selectExpr("*", f"{label_expr} AS label")


# Dropouts as a percentage of entrants. Records with a null dropout count are not labelled.
THRESHOLD_TARGET = Target(
    name="threshold_20pct",
    sources=("qt_ing", *DROPOUT_COLUMNS),
    eligible="qt_ing > 0 AND qt_sit_desvinculado IS NOT NULL AND qt_sit_trancada IS NOT NULL",
    formula="(double(qt_sit_desvinculado) + qt_sit_trancada) / qt_ing * 100",
    cutoff=HIGH_RISK_PERCENT,
)

# The same percentage, but null dropout counts are treated as 0.
AUDIT_TARGET = Target(
    name="audit",
    sources=("qt_ing", *DROPOUT_COLUMNS),
    eligible="qt_ing > 0",
    formula="(coalesce(qt_sit_desvinculado, 0D) + coalesce(qt_sit_trancada, 0D)) / qt_ing * 100",
    cutoff=HIGH_RISK_PERCENT,
)

# Withdrawals as a fraction of enrolled plus withdrawn students, split at the median.
MEDIAN_TARGET = Target(
    name="median_split",
    sources=("qt_ing", "qt_mat", "qt_sit_desvinculado"),
    eligible=f"qt_ing >= {MIN_ENTRANTS_FOR_MEDIAN} AND qt_mat > 0 AND double(qt_mat) + qt_sit_desvinculado > 0",
    formula="qt_sit_desvinculado / (double(qt_mat) + qt_sit_desvinculado)",
    cutoff=None,
)

TARGETS = {
    target.name: target for target in (THRESHOLD_TARGET, AUDIT_TARGET, MEDIAN_TARGET)
}


def get_target(name: str) -> Target:
    """Look up a target by its strategy name."""
    validate_choices("target strategy", TARGETS, name)
    return TARGETS[name]
