"""Exact top-k inner product search over any number of vectors and queries.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size. A task searches one shard's
ball tree for one query block. Shards are processed in waves, each eight times as large as the previous one. After each
wave, a query's kth best score is passed to the remaining shards as a lower bound, so they can prune from the root node
and return only hits that improve the result. Nothing is broadcast or collected.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    floor,
    isnotnull,
    row_number,
    transform,
    when,
)

from riskfold.llm.ball_tree import NO_ID, NO_SCORE, Ball, TopKSearch
from riskfold.llm.rows import column
from riskfold.runtime import (
    checkpoint,
    parallelism,
    create_local_frame,
    choose_task_count,
)

_HIT_SCHEMA = "query_id bigint, id bigint, score bigint"
_COGROUP_KEY = ("shard", "block")
_WAVE_GROWTH = 8
_QUERY_BATCH_SIZE = 4_096
# Inner products of vectors with a squared norm below this limit cannot overflow a bigint.
_MAX_SQUARED_LENGTH = 9.2e18


def quantise(vector: Column, scale: float) -> Column:
    """Quantise each component to the bigint ``floor(scale * x)``. Non-finite components become null."""
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    return transform(scaled, lambda x: when(F.abs(x) < 2.0**63, floor(x)))


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    leaf_size: int = 128,
    task_components: int = 2_000_000,
) -> DataFrame:
    """Return up to ``k`` top-scoring vectors per query as ``query_id``, 1-based ``rank``, the id and ``score``.

    Both inputs must have integer ids and integer arrays (see ``quantise``), so scores are exact. Ties go to the smaller
    id, and a query never matches its own id. ``task_components`` is the size of a shard or query block, in components.

    Rows are dropped if the id, the vector or any component is null, or if the norm is large enough (3e9) to overflow a
    score. Shorter arrays, including empty ones, are zero-padded. Rows are deduplicated by id, keeping the
    lexicographically smallest vector. The result is empty if either input is empty.
    """
    if min(k, leaf_size, task_components) < 1:
        raise ValueError("k, the leaf size and the task size must be positive")
    spark = vectors.sparkSession
    vectors, queries = (
        checkpoint(_clean_vectors(df, id_column, vector_column))
        for df in (vectors, queries)
    )
    (n_vectors, dim), (n_queries, query_dim) = (
        df.selectExpr("count(*)", "greatest(max(size(vector)), 1)").first()
        for df in (vectors, queries)
    )
    dim = max(dim, query_dim)
    n_shards = max(
        choose_task_count(spark, n_vectors),
        math.ceil(n_vectors * dim / task_components),
    )
    n_blocks = max(
        choose_task_count(spark, n_queries),
        math.ceil(n_queries * max(dim, k) / task_components),
    )
    vectors = vectors.selectExpr("*", f"pmod(xxhash64(id), {n_shards}) AS shard")
    queries = queries.selectExpr(
        "id AS query_id", "vector", f"pmod(xxhash64(id), {n_blocks}) AS block"
    )

    top_k = create_local_frame(spark, [], f"{_HIT_SCHEMA}, rank int")
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "id")
    for first_shard, last_shard in _waves(n_shards):
        lower_bounds = top_k.filter(col("rank") == k).selectExpr(
            "query_id", "score AS floor_score", "id AS floor_id"
        )
        query_df = queries.join(lower_bounds, "query_id", "left").selectExpr(
            "*", f"explode(sequence({first_shard}L, {last_shard})) AS shard"
        )
        vector_df = vectors.filter(
            col("shard").between(first_shard, last_shard)
        ).selectExpr("*", f"explode(sequence(0L, {n_blocks - 1})) AS block")
        # These tasks are CPU-bound, so set their count explicitly instead of letting Spark size them by bytes.
        n_pairs = (last_shard - first_shard + 1) * n_blocks
        n_tasks = min(2 * n_pairs, 16 * parallelism(spark))
        shards, blocks = (
            df.repartition(n_tasks, *_COGROUP_KEY).groupBy(*_COGROUP_KEY)
            for df in (vector_df, query_df)
        )
        hits = shards.cogroup(blocks).applyInArrow(
            _make_search_fn(k, dim, leaf_size), _HIT_SCHEMA
        )
        ranked = hits.unionByName(top_k.drop("rank")).withColumn(
            "rank", row_number().over(rank_window)
        )
        top_k = checkpoint(ranked.filter(col("rank") <= k))
    return top_k.select("query_id", "rank", col("id").alias(id_column), "score")


def _clean_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    if not df.schema[vector_column].dataType.simpleString().endswith("int>"):
        raise TypeError(f"{vector_column} must be an array of integers")
    typed_df = df.select(
        column(id_column).cast("bigint"), column(vector_column).cast("array<bigint>")
    )
    squared_length = expr("aggregate(vector, 0D, (total, x) -> total + double(x) * x)")
    valid_df = typed_df.toDF("id", "vector").filter(
        isnotnull("id") & (squared_length < _MAX_SQUARED_LENGTH)
    )
    return valid_df.groupBy("id").agg(F.min("vector").alias("vector"))


def _waves(n_shards: int) -> Iterator[tuple[int, int]]:
    """Yield the first and last shard index (inclusive) of each wave."""
    start, size = 0, 1
    while start < n_shards:
        yield start, min(start + size, n_shards) - 1
        start, size = start + size, size * _WAVE_GROWTH


def _make_search_fn(
    k: int, dim: int, leaf_size: int
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        hits = [np.empty((3, 0), np.int64)]
        if len(shard) and len(query_block):
            tree = Ball.around(
                shard["id"].to_numpy(), _to_matrix(shard["vector"], dim), leaf_size
            )
            for start in range(0, len(query_block), _QUERY_BATCH_SIZE):
                batch = query_block.slice(start, _QUERY_BATCH_SIZE)
                query_ids = batch["query_id"].to_numpy()
                query_matrix = _to_matrix(batch["vector"], dim)
                lower_bounds = batch["floor_score"].fill_null(NO_SCORE), batch[
                    "floor_id"
                ].fill_null(NO_ID)
                hits.append(
                    TopKSearch(
                        query_ids, query_matrix, k, *map(np.asarray, lower_bounds)
                    ).run(tree)
                )
        return pa.table(list(np.hstack(hits)), names=["query_id", "id", "score"])

    return search_shard


def _to_matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix
