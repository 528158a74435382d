"""Data skew handling: detect and split groups that are too large for one task.

Most groups are small and need no special handling. Hot groups are detected by counting a small sample of the
grouping keys. Only hot groups are split and no rows are dropped, so detection affects the query plan but never the
result. There are two strategies:

* *salting* distributes a group's rows randomly, for joins;
* *slicing* range-partitions them by a value, for ranks and running sums (see ``ordering``).
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, desc

from riskfold.functions.sql import alias_expressions, double, names
from riskfold.operators.frames import aggregate, with_columns_evaluated_once
from riskfold.runtime import SEED, Store, checkpoint, create_local_frame

SLICE, SALT = "_slice", "_salt"
SLICE_ROWS_SETTING = "spark.riskfold.sliceRows"
DEFAULT_SLICE_ROWS = 100_000

# Bounds the size of everything collected or broadcast here. Past this limit, slice size grows instead of slice count.
MAX_SLICES = 100_000

# Rows sampled per slice. For size estimation, the probability of missing a two-slice group is below 1e-14.
_SAMPLES_FOR_SIZE_ESTIMATE = 100
_SAMPLES_FOR_BOUNDARIES = 16


@dataclass(frozen=True)
class HotGroups:
    """The skewed groups of a DataFrame; falsy if there are none. ``table`` maps each group hash to its slice count."""

    groups: tuple[str, ...]
    slice_rows: int
    table: DataFrame | None

    @classmethod
    def find(
        cls, rows: DataFrame, group_keys: Sequence[str], min_slices: int = 1
    ) -> "HotGroups":
        """Find the groups in ``rows`` whose estimated size exceeds ``min_slices`` slices."""
        spark = rows.sparkSession
        slice_rows = rows_per_slice(spark)
        fraction = min(_SAMPLES_FOR_SIZE_ESTIMATE / slice_rows, 1.0)
        sample_df = (
            rows.select(*group_keys)
            .sample(fraction, SEED)
            .selectExpr(_group_hash(group_keys))
        )
        sizes_df = aggregate(
            sample_df, ["_group"], {"size": f"count(*) / {double(fraction)}"}
        )
        hot_sizes = (
            sizes_df.filter(f"size > {min_slices * slice_rows}")
            .orderBy(desc("size"))
            .limit(MAX_SLICES)
            .collect()
        )
        if not hot_sizes:
            return cls(tuple(group_keys), slice_rows, None)
        slice_rows = max(
            slice_rows, math.ceil(sum(size for _, size in hot_sizes) / MAX_SLICES)
        )
        slice_counts = [
            (group, math.ceil(size / slice_rows)) for group, size in hot_sizes
        ]
        return cls(
            tuple(group_keys),
            slice_rows,
            broadcast(
                create_local_frame(spark, slice_counts, "_group bigint, _slices int")
            ),
        )

    def __bool__(self) -> bool:
        return self.table is not None

    def hot_rows(self, rows: DataFrame) -> DataFrame:
        """Return the rows that belong to hot groups."""
        return self._look_up(rows, self.table, "semi") if self else rows.limit(0)

    def other_rows(self, rows: DataFrame) -> DataFrame:
        """Return the rows that do not belong to hot groups."""
        return self._look_up(rows, self.table, "anti") if self else rows

    def shuffled_once(self, rows: DataFrame) -> DataFrame:
        """Repartition ``rows`` by group if no group is hot, so later per-group operations avoid another shuffle."""
        return rows if self else rows.repartition(*self.groups)

    def salted(self, rows: DataFrame, salt_by: str) -> DataFrame:
        """Add a salt column that distributes each hot group's rows by the hash of ``salt_by``. Other rows get 0."""
        return self._with_salt(
            rows, f"int(pmod(xxhash64({salt_by}), coalesce(_slices, 1)))"
        )

    def repeated(self, rows: DataFrame) -> DataFrame:
        """Replicate each row once per salt value of its group."""
        return self._with_salt(rows, "explode(sequence(0, coalesce(_slices, 1) - 1))")

    def join(
        self,
        rows: DataFrame,
        lookup_df: DataFrame,
        salt_by: str,
        how: str = "inner",
        also_on: Sequence[str] = (),
    ) -> DataFrame:
        """Join ``rows`` to a lookup table with few rows per group, salting hot groups by ``salt_by``."""
        join_keys = [*self.groups, *also_on]
        if not self:
            return rows.join(lookup_df, join_keys, how)
        return (
            self.salted(rows, salt_by)
            .join(self.repeated(lookup_df), [*join_keys, SALT], how)
            .drop(SALT)
        )

    def with_aggregates(
        self, rows: DataFrame, aggregates: Mapping[str, str], salt_by: str
    ) -> DataFrame:
        """Add group aggregates to each row, using a salted join if any group is hot and a window otherwise."""
        if self:
            joined_df = self.join(
                rows, aggregate(rows, self.groups, aggregates), salt_by
            )
            return joined_df.select(*rows.columns, *aggregates)
        window_exprs = {
            name: f"{expr} OVER (PARTITION BY {names(self.groups)})"
            for name, expr in aggregates.items()
        }
        return rows.selectExpr("*", *alias_expressions(window_exprs))

    def slicer(self, rows: DataFrame, value: str) -> Callable[[DataFrame], DataFrame]:
        """Return a transform that assigns slice IDs to consecutive ranges of ``value`` within each hot group.

        Range boundaries are sampled from ``rows`` once and collected, so slice assignment is deterministic across
        task retries. Equal values share a slice, so aggregate to counts per value first and slice those.
        The slice column is null for small groups, and omitted if no group is hot.
        """
        if not self:
            return lambda df: df
        stride = min(_SAMPLES_FOR_BOUNDARIES, self.slice_rows)
        sample_df = self.hot_rows(
            rows.select(*self.groups, value).sample(stride / self.slice_rows, SEED)
        )
        numbered_df = sample_df.selectExpr(_group_hash(self.groups), value).selectExpr(
            "*", f"row_number() OVER (PARTITION BY _group ORDER BY {value}) AS _number"
        )
        split_points_df = numbered_df.filter(f"_number % {stride} = 0")
        boundaries_df = aggregate(
            split_points_df,
            ["_group"],
            {"_limits": f"sort_array(collect_set({value}))"},
        )
        boundary_rows = boundaries_df.collect()
        lookup_df = broadcast(
            create_local_frame(rows.sparkSession, boundary_rows, boundaries_df.schema)
        )
        max_boundaries = max((len(row._limits) for row in boundary_rows), default=0)
        return lambda df: _with_slice(
            self._look_up(df, lookup_df, "left"), value, max_boundaries
        )

    def in_order(
        self,
        rows: DataFrame,
        value: str,
        count: Callable[[DataFrame], DataFrame],
        finalize: Callable[[DataFrame], DataFrame],
        read_once: bool = False,
        store: Store = checkpoint,
    ) -> DataFrame:
        """Aggregate by group and ``value`` with ``count``, then process each group's counts in order with ``finalize``.

        Small groups are shuffled once and then processed within their partition. Hot groups are aggregated map-side
        and then sliced. With ``read_once``, small groups take the same path as hot groups to avoid a second scan.
        ``store`` materializes the counts before they are sliced.
        """

        def process_unsliced(df: DataFrame) -> DataFrame:
            return finalize(count(df.repartition(*self.groups)))

        def process_sliced(df: DataFrame) -> DataFrame:
            counts_df = store(count(df))
            return finalize(self.slicer(counts_df, value)(counts_df))

        if not self:
            return process_unsliced(rows)
        if read_once:
            return process_sliced(rows)
        return process_unsliced(self.other_rows(rows)).unionByName(
            process_sliced(self.hot_rows(rows))
        )

    def _with_salt(self, rows: DataFrame, salt_expr: str) -> DataFrame:
        if not self:
            return rows.selectExpr("*", f"0 AS {SALT}")
        return self._look_up(rows, self.table, "left").selectExpr(
            "* EXCEPT (_slices)", f"{salt_expr} AS {SALT}"
        )

    def _look_up(self, rows: DataFrame, table: DataFrame, how: str) -> DataFrame:
        return (
            rows.selectExpr("*", _group_hash(self.groups))
            .join(table, "_group", how)
            .drop("_group")
        )


def rows_per_slice(spark: SparkSession) -> int:
    """Return the session's target number of rows per task for a single group."""
    return int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))


def slice_hot_groups(
    rows: DataFrame, group_keys: Sequence[str], value: str
) -> DataFrame:
    """Split the hot groups in ``rows`` into consecutive ranges of ``value``."""
    return HotGroups.find(rows, group_keys).slicer(rows, value)(rows)


def _with_slice(rows: DataFrame, value: str, max_boundaries: int) -> DataFrame:
    """Replace the ascending ``_limits`` array with a slice ID: the number of boundaries at or below ``value``.

    Uses a binary search with one projection per step. Generated code reads the broadcast boundaries in place,
    whereas a higher-order function would copy them into every row.
    """
    rows = rows.selectExpr("*", "IF(_limits IS NULL, NULL, 0) AS _below")
    for stride in (1 << bit for bit in reversed(range(max_boundaries.bit_length()))):
        step_expr = f"IF(get(_limits, _below + {stride - 1}) <= {value}, {stride}, 0)"
        rows = rows.selectExpr("* EXCEPT (_below)", f"_below + {step_expr} AS _below")
    return with_columns_evaluated_once(rows.drop("_limits"), {SLICE: "_below"}).drop(
        "_below"
    )


def _group_hash(group_keys: Sequence[str]) -> str:
    return f"xxhash64({names(group_keys)}) AS _group"
