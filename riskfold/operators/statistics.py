"""Summary statistics computed for many columns at once.

Columns are unpivoted into (position, value) pairs and aggregated by position. The query plan stays the same size
regardless of table width, and partial aggregation keeps the shuffle small.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskfold.functions.numeric import finite_or_null
from riskfold.functions.sql import (
    alias_expressions,
    double,
    array_literal,
    quoted,
    string_literals,
)
from riskfold.operators.frames import aggregate
from riskfold.operators.ordering import running_sums
from riskfold.operators.skew import slice_hot_groups
from riskfold.runtime import checkpoint

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}
RANK_ERROR = 0.001

_SKETCH_MERGERS = 64
_IS_VALID = f"{finite_or_null('value')} IS NOT NULL"
# Mode over distinct values and their counts ``n``. Ties go to the smallest value; 0 if there is no finite value.
MODE_OF_COUNTS = f"coalesce(min_by(value, (-n, value)) FILTER (WHERE {_IS_VALID}), 0D)"


def unpivot_columns(
    rows: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per cell, with ``id_columns``, the column's ``position`` and its ``value`` as a double."""
    values = ", ".join(f"double({quoted(name)})" for name in columns)
    return rows.selectExpr(
        *id_columns, f"posexplode(array({values})) AS (position, value)"
    )


def column_name(columns: Sequence[str]) -> str:
    """Return a SQL expression that maps ``position`` back to its column name."""
    return f"array({string_literals(columns)})[position]"


def value_counts(
    rows: DataFrame, columns: Sequence[str], groups: Sequence[str] = ()
) -> DataFrame:
    """Count the occurrences (``n``) of each value per group and column."""
    return aggregate(
        unpivot_columns(rows, columns, groups),
        [*groups, "position", "value"],
        {"n": "count(*)"},
    )


def profile_missing_values(
    rows: DataFrame, columns: Sequence[str], groups: Sequence[str] = ()
) -> DataFrame:
    """Count each column's null, non-finite, finite and distinct finite values, and compute its mode."""
    agg_exprs = {
        "n_null": "sum(IF(value IS NULL, n, 0))",
        "n_nonfinite": f"sum(IF(value IS NULL OR {_IS_VALID}, 0, n))",
        "n_valid": f"sum(IF({_IS_VALID}, n, 0))",
        "n_distinct": f"count_if({_IS_VALID})",
        "mode_value": MODE_OF_COUNTS,
        "mode_count": f"max(IF({_IS_VALID}, n, 0))",
    }
    return aggregate(
        value_counts(rows, columns, groups), [*groups, "position"], agg_exprs
    )


def column_statistics(
    rows: DataFrame,
    columns: Sequence[str],
    groups: Sequence[str] = (),
    label: str | None = None,
) -> DataFrame:
    """Compute the count, min, max, mean and population variance of each column's non-null values.

    If ``label`` is given, ``correlation`` is the Pearson correlation with that column, or null if either is constant.
    Constant columns are detected by comparing min and max, since merged variances are not always exactly 0.
    """
    is_nonconstant = "max(value) > min(value)"
    agg_exprs = {
        "n_rows": "count(value)",
        "mean_value": f"IF({is_nonconstant}, avg(value), min(value))",
        "variance": f"IF({is_nonconstant}, var_pop(value), 0D)",
        "min_value": "min(value)",
        "max_value": "max(value)",
    }
    id_columns = list(groups)
    if label is not None:
        id_columns.append(f"double({label}) AS _label")
        paired_label = "IF(value IS NULL, NULL, _label)"
        agg_exprs[
            "correlation"
        ] = f"""CASE WHEN {is_nonconstant} AND max({paired_label}) > min({paired_label})
            THEN try_divide(covar_pop(value, _label), sqrt(var_pop(value) * var_pop({paired_label}))) END"""
    return aggregate(
        unpivot_columns(rows, columns, id_columns), [*groups, "position"], agg_exprs
    )


def exact_quantiles(
    rows: DataFrame,
    columns: Sequence[str],
    probabilities: dict[str, float],
    groups: Sequence[str] = (),
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles of each column's non-null values.

    Spark's ``percentile`` collects all distinct values of a column in one task. To avoid that, this computes
    cumulative value counts over ordered slices and aggregates only the values at the target ranks.
    """
    keys = [*groups, "position"]
    counts = checkpoint(value_counts(rows, columns, groups))
    ranked = running_sums(
        slice_hot_groups(counts, keys, "value"),
        keys,
        "value",
        {"seen": "IF(value IS NULL, 0, n)"},
    )
    predicates, quantile_exprs = ["value IS NULL"], {}
    for name, probability in probabilities.items():
        rank = f"({probability}D * (seen_total - 1))"
        rank_predicates = [
            f"{round_fn}({rank}) BETWEEN seen - n AND seen - 1"
            for round_fn in ("floor", "ceil")
        ]
        low, high = (
            f"max(IF({condition}, value, NULL))" for condition in rank_predicates
        )
        quantile_exprs[name] = f"{low} + max({rank} - floor({rank})) * ({high} - {low})"
        predicates += rank_predicates
    return aggregate(ranked.filter(" OR ".join(predicates)), keys, quantile_exprs)


def approximate_quantiles(
    rows: DataFrame,
    columns: Sequence[str],
    probabilities: dict[str, float],
    groups: Sequence[str] = (),
    rank_error: float = RANK_ERROR,
) -> DataFrame:
    """Estimate each column's quantiles within a relative rank error of ``rank_error``, with an exact ``n_rows``.

    Runs in one pass and shuffles only fixed-size sketches. Each column is merged in two stages: each bucket of
    partitions is reduced to evenly spaced quantiles, which are then combined, weighted by row count. The sketch
    and the spacing each use a quarter of ``rank_error``, leaving the rest of the error budget for interpolation.
    """
    keys = [*groups, "position"]
    n_points = round(2 / rank_error)
    levels = array_literal((index + 0.5) / n_points for index in range(n_points))
    long_df = unpivot_columns(
        rows, columns, [*groups, f"spark_partition_id() % {_SKETCH_MERGERS} AS merger"]
    )
    sketches = {
        "n": "count(value)",
        "points": f"percentile_approx(value, {levels}, {2 * n_points})",
    }
    points = aggregate(long_df, [*keys, "merger"], sketches).selectExpr(
        "*", "posexplode_outer(points) AS (at, point)"
    )
    merge_exprs = {
        "n_rows": "sum(IF(at > 0, 0, n))",
        "estimates": f"percentile(point, array({', '.join(map(double, probabilities.values()))}), n)",
    }
    quantile_exprs = {
        name: f"estimates[{index}]" for index, name in enumerate(probabilities)
    }
    return aggregate(points, keys, merge_exprs).selectExpr(
        "* EXCEPT (estimates)", *alias_expressions(quantile_exprs)
    )
