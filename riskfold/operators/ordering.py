"""Skew-tolerant window functions for groups of any size.

A standard window sorts an entire group in one task. Here a group may be range-partitioned into numbered slices
along the sort order (see ``skew``). The window runs on each slice independently, and the aggregates it needs from
other slices are broadcast. The broadcast has one row per slice, and the number of slices is bounded.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from riskfold.functions.sql import alias_expressions, names
from riskfold.operators.frames import aggregate
from riskfold.operators.skew import SLICE, HotGroups
from riskfold.runtime import checkpoint

_WHOLE_WINDOW = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def running_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: str,
    sum_exprs: Mapping[str, str],
    descending: bool = False,
) -> DataFrame:
    """For each entry in ``sum_exprs``, add its running sum as ``<name>`` and its group total as ``<name>_total``."""
    columns = df.columns
    window = _within_slice_window(df, group_cols, order_by, descending)
    window_exprs = {}
    for name, expr in sum_exprs.items():
        window_exprs[name] = f"sum({expr}) OVER ({window} ROWS UNBOUNDED PRECEDING)"
        window_exprs[f"{name}_total"] = f"sum({expr}) OVER ({window} {_WHOLE_WINDOW})"
    if SLICE in columns:
        offset_exprs = {}
        for name in sum_exprs:
            offset_exprs[f"_{name}"] = (
                f"sum({name}) OVER ({_across_slices_window(group_cols, descending)}) - {name}"
            )
            offset_exprs[f"_{name}_total"] = (
                f"sum({name}) OVER ({_partition_by(group_cols)}) - {name}"
            )
        df = _join_slices(
            df,
            group_cols,
            {name: f"sum({expr})" for name, expr in sum_exprs.items()},
            offset_exprs,
        )
        window_exprs = {
            name: f"{expr} + coalesce(_{name}, 0)"
            for name, expr in window_exprs.items()
        }
    return df.selectExpr(*columns, *alias_expressions(window_exprs))


def with_lead(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: str,
    output_col: str,
    value_expr: str,
    descending: bool = False,
) -> DataFrame:
    """Add the next row's ``value_expr``, which must be non-null, as ``output_col``. A group's last row gets null."""
    columns = df.columns
    lead_expr = f"lead({value_expr}) OVER ({_within_slice_window(df, group_cols, order_by, descending)})"
    if SLICE in columns:
        slice_first = {
            "_first": f"{'max_by' if descending else 'min_by'}({value_expr}, {order_by})"
        }
        next_slice_first = {
            "_next": f"lead(_first) OVER ({_across_slices_window(group_cols, descending)})"
        }
        df = _join_slices(df, group_cols, slice_first, next_slice_first)
        lead_expr = f"coalesce({lead_expr}, _next)"
    return df.selectExpr(*columns, f"{lead_expr} AS {output_col}")


def with_ranks(
    df: DataFrame,
    group_cols: Sequence[str],
    score: str,
    tie_breaker: str,
    shared: bool = False,
) -> DataFrame:
    """Add ``place``, the 1-based row number per group by descending ``score`` (nulls last), then ``tie_breaker``.

    ``tie_breaker`` must be unique within a group. If ``shared`` is set, also add ``shared_place``, the minimum
    ``place`` among rows with the same score (SQL ``rank``).
    """
    # The scores are read several times. Checkpoint to avoid recomputation and rounding differences between reads.
    df = checkpoint(df)
    columns = df.columns
    hot_groups = HotGroups.find(df, group_cols)
    if not hot_groups:
        window = f"{_partition_by(group_cols)} ORDER BY {score} DESC NULLS LAST"
        ranked = df.selectExpr(
            "*", f"row_number() OVER ({window}, {tie_breaker}) AS place"
        )
        return (
            ranked.selectExpr("*", f"rank() OVER ({window}) AS shared_place")
            if shared
            else ranked
        )
    keyed = df.selectExpr(
        "*",
        f"coalesce(-({score}), double('inf')) AS _lag",
        f"struct(_lag, {tie_breaker}) AS _order",
    )
    numbered = running_sums(
        hot_groups.slicer(keyed, "_order")(keyed), group_cols, "_order", {"_place": "1"}
    )
    ranked = numbered.selectExpr(*columns, "_lag", "int(_place) AS place")
    if shared:
        hot_ties = HotGroups.find(keyed, [*group_cols, "_lag"])
        ranked = hot_ties.with_aggregates(
            ranked, {"shared_place": "min(place)"}, tie_breaker
        )
    return ranked.drop("_lag")


def _join_slices(
    df: DataFrame,
    group_cols: Sequence[str],
    agg_exprs: Mapping[str, str],
    window_exprs: Mapping[str, str],
) -> DataFrame:
    """Aggregate each slice, apply ``window_exprs`` across a group's slices and broadcast-join the result to ``df``."""
    join_key = f"struct({names([*group_cols, SLICE])}) AS _slice_key"
    slice_aggs = aggregate(
        df.filter(f"{SLICE} IS NOT NULL"), [*group_cols, SLICE], agg_exprs
    )
    return df.selectExpr("*", join_key).join(
        broadcast(slice_aggs.selectExpr(join_key, *alias_expressions(window_exprs))),
        "_slice_key",
        "left",
    )


def _partition_by(columns: Sequence[str]) -> str:
    return f"PARTITION BY {names(columns)}" if columns else ""


def _within_slice_window(
    df: DataFrame, group_cols: Sequence[str], order_by: str, descending: bool
) -> str:
    partition_cols = [*group_cols, SLICE] if SLICE in df.columns else group_cols
    return f"{_partition_by(partition_cols)} ORDER BY {order_by} {'DESC' if descending else 'ASC'}"


def _across_slices_window(group_cols: Sequence[str], descending: bool) -> str:
    return f"{_partition_by(group_cols)} ORDER BY {SLICE} {'DESC' if descending else 'ASC'}"
