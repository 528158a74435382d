"""Approximate k-nearest-neighbour self-join that scales linearly with the row count.

1. Sample random points as pivots and assign each point to the cell of its nearest pivot (its *home cell*). Pivots
   follow the data distribution, so cells are about the same size in dense and sparse regions.
2. Search each point's home cell. The distance to its k-th neighbour there is its search radius (``reach``).
3. Probe the next few cells, skipping any whose pivot distance exceeds the home pivot distance by at least the search
   radius. Most points are far enough from the cell boundaries to probe only one or two.

Pivots are broadcast if they fit in a few megabytes, with an index that avoids most comparisons. When there are too
many to broadcast, each point's nearest pivots are found by running the same search one level up.

Distances are exact and every point gets a full set of neighbours. About 1% are not true nearest neighbours, because
a closer point was in a cell that was not probed.
"""

import math
import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.types import StructType

from riskfold.functions.numeric import deterministic_uniform
from riskfold.functions.sql import double
from riskfold.operators.batches import as_bytes, fold_masks, to_matrix
from riskfold.operators.skew import SALT, HotGroups, rows_per_slice
from riskfold.runtime import SEED, Store, checkpoint, eager_shuffle_cleanup
from riskfold.sources.outputs import scratch_tables

_POINT, _CELL = ["fold", "id"], ["fold", "cell"]
_NEAREST_TYPE = "array<struct<distance: double, id: bigint>>"
# Distances computed per chunk, sized to fit in the CPU cache.
_DISTANCES_PER_CHUNK = 1 << 16
# Maximum query points per batch, regardless of how many probe a cell.
_POINTS_PER_BATCH = 10_000
# Point-to-leader distances computed per chunk, regardless of the number of groups.
_LEADER_DISTANCES_PER_CHUNK = 1 << 20
# Up to this many pivots, brute-force search is as fast as using the leader index.
_MAX_UNGROUPED = 512

# Returns the distances and ids of each query point's nearest cell members. Unused slots have infinite distance.
_Finder = Callable[[pa.Table, pa.Table], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class NeighbourSearch:
    """Approximate k-NN search with a configurable trade-off between run time and recall.

    The probe limit per point grows by ``probes_per_doubling`` each time the number of cells doubles.
    ``max_broadcast_pivots`` bounds the expected number of top-level pivots; the actual sample is never truncated.
    """

    cell_size: int = 400
    probes_per_doubling: float = 1.2
    max_broadcast_pivots: int = 65_536
    seed: int = SEED

    def nearest(
        self,
        points: DataFrame,
        n_points: int,
        k: int,
        store: Store = checkpoint,
        n_wanted: float = math.inf,
    ) -> DataFrame:
        """Return each ``wanted`` point's k ``nearest`` neighbours in its fold as (distance, id), nearest first.

        ``points`` has columns ``fold``, ``id``, ``x`` (the vector) and ``wanted``, and is read several times.
        ``n_points`` is the size of the largest fold. ``n_wanted`` is the maximum number of query points per fold; it
        affects the query plan and so may change how distance ties are broken. ``store`` materialises the result.
        All intermediate data is cleaned up.
        """
        # Every cell contains its own pivot, so k + 1 cells contain at least k other points.
        n_probes = max(
            k + 1,
            round(self.probes_per_doubling * math.log2(1 + n_points / self.cell_size)),
        )
        fractions = [1 / self.cell_size]
        while n_points * fractions[-1] > self.max_broadcast_pivots:
            fractions.append(fractions[-1] / self.cell_size)
        with eager_shuffle_cleanup(points.sparkSession), scratch_tables(
            points.sparkSession
        ) as store_temp:
            route = self._broadcast_router(points, fractions[-1], n_probes)
            find = partial(_nearest_excluding_self, count=k)
            # Handling query points separately only pays off when the points do not fit in one task.
            split_queries = len(fractions) == 1 and n_points > rows_per_slice(
                points.sparkSession
            )
            if split_queries and n_wanted * n_probes <= n_points:
                queries = store_temp(route(points.filter("wanted"), "true"))
                members = _assign_home_cell(route(points, "false"), "0D")
                return store(_probe_all_cells(queries, members, find, k))
            routed = route(points, "wanted" if split_queries else "true")
            for fraction in reversed(fractions[:-1]):
                routed = points.join(
                    self._route_by_search(routed, fraction, n_probes, store_temp),
                    _POINT,
                )
            assigned = _assign_home_cell(routed, reach="IF(wanted, double('inf'), 0D)")
            home_results = assigned.groupBy(*_CELL).applyInArrow(
                lambda cell: _compact_home_results(_with_nearest(cell, cell, find), k),
                _home_results_schema(assigned),
            )
            return store(
                _probe_remaining_cells(store_temp(home_results), "true", find, k)
            )

    def _is_pivot(self, fraction: float) -> str:
        return f"{deterministic_uniform('pivots', self.seed, *_POINT)} < {double(fraction)}"

    def _broadcast_router(
        self, points: DataFrame, fraction: float, n_probes: int
    ) -> Callable[[DataFrame, str], DataFrame]:
        """Broadcast a ``fraction`` of the points as pivots and return a function that adds the nearest as ``cells``.

        Points matching the function's SQL condition get ``n_probes`` cells; the rest get only their home cell.
        """
        pivot_table = (
            points.filter(self._is_pivot(fraction))
            .select(*_POINT, "x")
            .toArrow()
            .sort_by("id")
        )
        # Use cloudpickle because a plain broadcast pickles classes by reference, and executors may not have them.
        pivots_by_fold = {
            fold: cloudpickle.dumps(_Pivots(pivot_table.filter(mask)))
            for fold, mask in fold_masks(pivot_table["fold"])
        }
        broadcast_pivots = points.sparkSession.sparkContext.broadcast(pivots_by_fold)

        def find_cells(
            folds: pa.Array, ids: pa.Array, vectors: pa.Array, is_query: pa.Array
        ) -> pa.Array:
            distances = np.full((len(ids), n_probes), np.inf)
            cell_ids = np.zeros((len(ids), n_probes), np.int64)
            # A fold too small to have any sampled pivots is treated as a single cell.
            distances[:, 0] = 0
            batch = pa.table({"id": ids, "x": vectors})
            probe_counts = np.where(is_query.to_numpy(False), n_probes, 1)
            for fold, pickled_pivots in broadcast_pivots.value.items():
                for count in (1, n_probes):
                    if (
                        mask := (folds.to_numpy() == fold) & (probe_counts == count)
                    ).any():
                        pivot_dists, pivot_ids = pickle.loads(pickled_pivots).nearest(
                            batch.filter(mask), count
                        )
                        (
                            distances[mask, : pivot_dists.shape[1]],
                            cell_ids[mask, : pivot_dists.shape[1]],
                        ) = (pivot_dists, pivot_ids)
            return _to_neighbour_array(distances, cell_ids, np.isfinite(distances))

        # Marked nondeterministic so the optimiser evaluates the UDF once instead of inlining it at every reference.
        cells_udf = arrow_udf(find_cells, _NEAREST_TYPE).asNondeterministic()
        return lambda df, condition: df.withColumn(
            "cells", cells_udf(*_POINT, "x", expr(condition))
        )

    def _route_by_search(
        self, routed: DataFrame, fraction: float, n_probes: int, store_temp: Store
    ) -> DataFrame:
        """Find each point's ``cells`` from its cells one level up, for pivot sets too large to broadcast."""
        find = partial(_nearest_pivots, count=n_probes)
        is_pivot = self._is_pivot(fraction)
        assigned = store_temp(_assign_home_cell(routed, reach="double('inf')"))
        schema = _home_results_schema(assigned)
        home_results = _visit(
            assigned,
            assigned.filter(is_pivot),
            find,
            partial(_compact_home_results, count=n_probes),
            schema,
        )
        return _probe_remaining_cells(
            store_temp(home_results), is_pivot, find, n_probes
        ).withColumnRenamed("nearest", "cells")


class _LeaderIndex:
    """Exact k-NN index that groups distinct vectors by their nearest *leader* to avoid most comparisons.

    Each group lies on its leader's side of the hyperplane bisecting that leader and any other. A query can skip the
    group if that hyperplane is farther away than its current k-th nearest neighbour.
    """

    def __init__(self, vectors: np.ndarray):
        leaders = vectors[:: math.isqrt(len(vectors))]
        leader_indices, group_ids = np.unique(
            _exact_knn(vectors, leaders, 1)[1][:, 0], return_inverse=True
        )
        self.vectors = vectors
        self.leaders = leaders[leader_indices]
        self.center = vectors.mean(axis=0)
        self.members = [
            np.flatnonzero(group_ids == group) for group in range(len(leader_indices))
        ]
        self.squared_gaps = np.array(
            [((self.leaders - leader) ** 2).sum(axis=1) for leader in self.leaders]
        )

    def closest(self, points: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the exact distances and indices of each point's ``count`` nearest vectors, nearest first."""
        chunk_size = max(_LEADER_DISTANCES_PER_CHUNK // len(self.leaders), 1)
        results = [
            self._search(points[start : start + chunk_size], count)
            for start in range(0, len(points), chunk_size)
        ]
        distances, indices = map(np.vstack, zip(*results, strict=True))
        return distances, indices

    def _search(self, points: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        centered = points - self.center
        shape = (len(points), min(count, len(self.vectors)))
        augmented = np.column_stack(
            [centered, np.ones(len(points)), (centered**2).sum(axis=1)]
        )
        leader_sq_dists = self._factors(self.leaders).T @ augmented.T
        home_sq_dists = leader_sq_dists.min(axis=0)
        sq_dists = np.full(shape, np.inf)
        indices = np.zeros(shape, np.int64)
        sq_radius = np.full(len(points), np.inf)
        factors = [
            self._factors(self.vectors[member_indices])
            for member_indices in self.members
        ]

        def search_group(group: int, visitors: np.ndarray) -> None:
            chunk_size = max(_DISTANCES_PER_CHUNK // len(self.members[group]), 1)
            for start in range(0, len(visitors), chunk_size):
                update_nearest(group, visitors[start : start + chunk_size])

        def update_nearest(group: int, visitors: np.ndarray) -> None:
            group_sq_dists = augmented.take(visitors, axis=0) @ factors[group]
            for _ in range(count):
                best = group_sq_dists.argmin(axis=1)
                min_sq_dists = group_sq_dists[np.arange(len(best)), best]
                improved = np.flatnonzero(min_sq_dists < sq_radius[visitors])
                if not len(improved):
                    return
                visitors = visitors[improved]
                best = best[improved]
                group_sq_dists = group_sq_dists.take(improved, axis=0)
                worst = sq_dists[visitors].argmax(axis=1)
                sq_dists[visitors, worst], indices[visitors, worst] = (
                    min_sq_dists[improved],
                    self.members[group][best],
                )
                sq_radius[visitors] = sq_dists[visitors].max(axis=1)
                group_sq_dists[np.arange(len(best)), best] = np.inf

        home_groups = (leader_sq_dists == home_sq_dists).argmax(axis=0)
        for group in range(len(self.leaders)):
            search_group(group, np.flatnonzero(home_groups == group))
        for group, sq_gaps in enumerate(self.squared_gaps):
            in_radius = (leader_sq_dists[group] - home_sq_dists) ** 2 / np.where(
                home_groups == group, 1, 4 * sq_gaps[home_groups]
            ) < sq_radius
            search_group(group, np.flatnonzero(in_radius & (home_groups != group)))
        distances = np.column_stack(
            [
                np.linalg.norm(points - self.vectors[column], axis=1)
                for column in indices.T
            ]
        )
        order = np.lexsort((indices, distances))
        return np.take_along_axis(distances, order, axis=1), np.take_along_axis(
            indices, order, axis=1
        )

    def _factors(self, vectors: np.ndarray) -> np.ndarray:
        """Return the matrix that maps a centered point ``[x, 1, |x|^2]`` to its squared distances to ``vectors``."""
        centered = vectors - self.center
        return np.vstack(
            [-2 * centered.T, (centered**2).sum(axis=1), np.ones(len(vectors))]
        )


class _Pivots:
    """Nearest-pivot lookup within a fold that returns at most one pivot from each set of duplicates.

    Heavily duplicated points produce many duplicate pivots. Points are hashed by id across half of those pivots, which
    spreads them over cells of about the usual size without splitting the cell of a pivot that happens to occur twice.
    """

    def __init__(self, pivots: pa.Table):
        distinct, inverse, counts = np.unique(
            to_matrix(pivots["x"]), axis=0, return_inverse=True, return_counts=True
        )
        use_brute_force = len(distinct) <= _MAX_UNGROUPED
        self.closest = (
            partial(_exact_knn, members=distinct)
            if use_brute_force
            else _LeaderIndex(distinct).closest
        )
        self.ids_by_vector = pivots["id"].to_numpy()[np.argsort(inverse, kind="stable")]
        self.firsts = counts.cumsum() - counts
        self.n_used = np.maximum(counts // 2, 1)

    def nearest(self, points: pa.Table, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the distances and ids of each point's ``count`` nearest pivots."""
        distances, indices = self.closest(to_matrix(points["x"]), count=count)
        id_hashes = points["id"].to_numpy().astype(np.uint64) * np.uint64(
            0x9E3779B97F4A7C15
        ) >> np.uint64(32)
        buckets = id_hashes.astype(np.int64)[:, None] % self.n_used[indices]
        return distances, self.ids_by_vector[self.firsts[indices] + buckets]


def _assign_home_cell(routed: DataFrame, reach: str) -> DataFrame:
    return routed.selectExpr(
        *_POINT, "x", "cells", "cells[0].id AS cell", f"{reach} AS reach"
    )


def _with_null_nearest(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", f"cast(NULL AS {_NEAREST_TYPE}) AS nearest")


def _compact_home_results(searched: pa.Table, count: int) -> pa.Table:
    """Compact home-cell results for storage, keeping only the other cells within the search radius as ``further``."""
    nearest, cells, x = (
        searched[name].combine_chunks() for name in ("nearest", "cells", "x")
    )
    n_neighbours = nearest.value_lengths().to_numpy()
    n_cells = cells.value_lengths().to_numpy()
    row_indices = np.arange(len(searched))
    max_distances = np.zeros(len(searched))
    np.maximum.at(
        max_distances,
        row_indices.repeat(n_neighbours),
        nearest.flatten().field("distance").to_numpy(),
    )
    radius = np.where(n_neighbours < count, searched["reach"].to_numpy(), max_distances)
    distances, ids = (column.to_numpy() for column in cells.flatten().flatten())
    offsets = np.append(0, n_cells.cumsum())
    home_indices = offsets[:-1].repeat(n_cells)
    should_probe = (ids != ids[home_indices]) & (
        distances - distances[home_indices] < radius.repeat(n_cells)
    )
    remaining_cells = pa.ListArray.from_arrays(
        np.append(0, should_probe.cumsum())[offsets], ids[should_probe]
    )
    passthrough_cols = {name: searched[name] for name in (*_POINT, "cell", "nearest")}
    return pa.table(
        {
            **passthrough_cols,
            "x": as_bytes(x),
            "reach": radius,
            "further": remaining_cells,
        }
    )


def _home_results_schema(assigned: DataFrame) -> StructType:
    base_schema = _with_null_nearest(assigned.select(*_POINT, "cell")).schema
    return StructType(
        [
            *base_schema,
            *StructType.fromDDL("x binary, reach double, further array<bigint>"),
        ]
    )


def _probe_remaining_cells(
    home_results: DataFrame, member_filter: str, find: _Finder, count: int
) -> DataFrame:
    """Probe the remaining cells within each point's search radius and merge with the home-cell results."""
    queries = home_results.selectExpr(*_POINT, "x", "reach", "explode(further) AS cell")
    probe_results = _search_cells(
        queries, home_results.filter(member_filter), find, _POINT
    )
    return _merge_neighbours(
        home_results.select(*probe_results.columns).unionByName(probe_results), count
    )


def _probe_all_cells(
    queries: DataFrame, members: DataFrame, find: _Finder, count: int
) -> DataFrame:
    """Probe all candidate cells in one pass, then filter by search radius.

    Used when there are few ``queries``. The members are shuffled only once and are never materialised.
    """
    probe_exprs = (
        "other.id AS cell",
        "other.id = home.id AS is_home",
        "other.distance - home.distance AS detour",
    )
    cells = queries.selectExpr(
        *_POINT, "x", "cells[0] AS home", "explode(cells) AS other"
    )
    probes = cells.selectExpr(*_POINT, "x", "double('inf') AS reach", *probe_exprs)
    radius_expr = f"IF(is_home AND size(nearest) >= {count}, array_max(nearest.distance), double('inf'))"
    candidates = (
        _search_cells(probes, members, find, [*_POINT, "is_home", "detour"])
        .selectExpr("*", f"min({radius_expr}) OVER (PARTITION BY fold, id) AS reach")
        .filter("is_home OR detour < reach")
        .selectExpr(
            *_POINT,
            "filter(nearest, found -> is_home OR found.distance < reach) AS nearest",
        )
    )
    return _merge_neighbours(candidates, count)


def _merge_neighbours(candidates: DataFrame, count: int) -> DataFrame:
    partitioned = candidates.filter("size(nearest) > 0").repartition(*_POINT)
    sorted_candidates = partitioned.sortWithinPartitions(
        "id", "fold", expr("nearest[0].id")
    )
    return sorted_candidates.mapInArrow(
        lambda batches: _merge_candidate_batches(batches, count), candidates.schema
    )


def _search_cells(
    visitors: DataFrame, members: DataFrame, find: _Finder, keep_cols: list[str]
) -> DataFrame:
    """Return ``keep_cols`` for each query point, plus the ``nearest`` cell members within its search radius."""
    schema = _with_null_nearest(visitors.select(*keep_cols)).schema
    return _visit(
        visitors,
        members,
        find,
        lambda searched: searched.select([*keep_cols, "nearest"]),
        schema,
    )


def _visit(
    visitors: DataFrame,
    members: DataFrame,
    find: _Finder,
    postprocess: Callable[[pa.Table], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Cogroup query points (``visitors``) and ``members`` by cell, add ``nearest`` and apply ``postprocess``.

    A cell has few members but any number of queries, so skewed cells have their queries salted and members replicated.
    """
    hot_cells = HotGroups.find(visitors, _CELL)
    sides = hot_cells.salted(visitors, "id"), hot_cells.repeated(
        members.select(*_CELL, "id", "x")
    )
    # Both sides derive from the same DataFrame. Re-alias their columns to avoid ambiguous references.
    grouped_queries, grouped_members = (
        side.toDF(*side.columns).groupBy(*_CELL, SALT) for side in sides
    )
    cogrouped = grouped_queries.cogroup(grouped_members)
    return cogrouped.applyInArrow(
        lambda queries, cell_members: postprocess(
            _with_nearest(queries, cell_members, find)
        ),
        schema,
    )


def _with_nearest(visitors: pa.Table, members: pa.Table, find: _Finder) -> pa.Table:
    """Add each query point's ``nearest`` members, in batches because the search uses several times the input memory."""
    members, starts = members.select(["id", "x"]).sort_by("id"), range(
        0, len(visitors) or 1, _POINTS_PER_BATCH
    )
    chunks = [
        _nearest_within_radius(visitors.slice(start, _POINTS_PER_BATCH), members, find)
        for start in starts
    ]
    return visitors.append_column("nearest", pa.chunked_array(chunks))


def _nearest_within_radius(
    visitors: pa.Table, members: pa.Table, find: _Finder
) -> pa.Array:
    radius = visitors["reach"].to_numpy()
    is_query = radius > 0
    distances = np.empty((len(visitors), 0))
    neighbour_ids = np.empty((len(visitors), 0), np.int64)
    if is_query.any() and len(members):
        match_distances, match_ids = find(
            visitors.select(["id", "x"]).filter(is_query), members
        )
        shape = len(visitors), match_distances.shape[1]
        distances = np.full(shape, np.inf)
        neighbour_ids = np.zeros(shape, np.int64)
        distances[is_query], neighbour_ids[is_query] = match_distances, match_ids
    return _to_neighbour_array(distances, neighbour_ids, distances < radius[:, None])


def _nearest_excluding_self(
    points: pa.Table, members: pa.Table, count: int
) -> tuple[np.ndarray, np.ndarray]:
    distances, indices = _exact_knn(
        to_matrix(points["x"]), to_matrix(members["x"]), count + 1
    )
    neighbour_ids = members["id"].to_numpy()[indices]
    not_self = neighbour_ids != points["id"].to_numpy()[:, None]
    return (
        np.where(not_self & (not_self.cumsum(axis=1) <= count), distances, np.inf),
        neighbour_ids,
    )


def _nearest_pivots(
    points: pa.Table, pivots: pa.Table, count: int
) -> tuple[np.ndarray, np.ndarray]:
    return _Pivots(pivots).nearest(points, count)


def _exact_knn(
    points: np.ndarray, members: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the exact distances and indices of each point's ``count`` nearest members, nearest first."""
    count = min(count, len(members))
    center = members.mean(axis=0)
    centered = members - center
    # Omit the point's own squared norm from the squared distance, as it does not affect the ranking.
    factors = np.vstack([-2 * centered.T, (centered**2).sum(axis=1)])
    augmented = np.column_stack([points - center, np.ones(len(points))])
    indices = np.empty((len(points), count), np.int64)
    chunk_size = max(_DISTANCES_PER_CHUNK // len(members), 1)
    for start in range(0, len(points), chunk_size):
        scores = augmented[start : start + chunk_size] @ factors
        for rank in range(count):
            indices[start : start + chunk_size, rank] = best = scores.argmin(axis=1)
            scores[np.arange(len(scores)), best] = np.inf
    return (
        np.column_stack(
            [np.linalg.norm(points - members[column], axis=1) for column in indices.T]
        ),
        indices,
    )


def _merge_candidate_batches(
    batches: Iterator[pa.RecordBatch], count: int
) -> Iterator[pa.RecordBatch]:
    """Merge each point's consecutive rows (one per cell with candidates) into its ``count`` nearest neighbours."""
    pending = []
    for batch in batches:
        candidates = pa.concat_batches([*pending, batch])
        last_point_start = _point_start_offsets(candidates)[-1]
        if last_point_start:
            yield _select_nearest(candidates[:last_point_start], count)
        pending = [candidates[last_point_start:]]
    yield from (_select_nearest(candidates, count) for candidates in pending)


def _point_start_offsets(candidates: pa.RecordBatch) -> np.ndarray:
    folds = candidates["fold"].to_numpy()
    ids = candidates["id"].to_numpy()
    return np.flatnonzero(
        np.append(True, (folds[1:] != folds[:-1]) | (ids[1:] != ids[:-1]))
    )


def _select_nearest(candidates: pa.RecordBatch, count: int) -> pa.RecordBatch:
    starts = _point_start_offsets(candidates)
    sizes = np.add.reduceat(candidates["nearest"].value_lengths().to_numpy(), starts)
    is_valid = np.arange(sizes.max()) < sizes[:, None]
    distances = np.full(is_valid.shape, np.inf)
    ids = np.zeros(is_valid.shape, np.int64)
    distances[is_valid], ids[is_valid] = (
        column.to_numpy() for column in candidates["nearest"].flatten().flatten()
    )
    order = distances.argsort(axis=1, kind="stable")[:, :count]
    nearest = _to_neighbour_array(
        *(
            np.take_along_axis(matrix, order, axis=1)
            for matrix in (distances, ids, is_valid)
        )
    )
    return candidates.select(_POINT).take(starts).append_column("nearest", nearest)


def _to_neighbour_array(
    distances: np.ndarray, ids: np.ndarray, mask: np.ndarray
) -> pa.Array:
    pairs = pa.StructArray.from_arrays([distances[mask], ids[mask]], ["distance", "id"])
    return pa.ListArray.from_arrays(np.append(0, mask.sum(axis=1).cumsum()), pairs)
