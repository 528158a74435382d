"""Test exact top-k vector search against brute-force pairwise inner products."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from riskfold.llm import jobs
from riskfold.llm.ball_tree import NO_ID, NO_SCORE, Ball, TopKSearch
from riskfold.llm.definitions import NEAREST_EMBEDDINGS_SQL
from riskfold.llm.vector_search import quantise, top_inner_products
from riskfold.runtime import create_local_frame
from tests.helpers import as_tuples, assert_same_table
from tests.llm.corpus import run_duckdb_table_query, with_clashing_columns

VECTORS_SCHEMA = "vec_id bigint, embedding array<bigint>"


def brute_force_top_k(x: np.ndarray, query_ids: range, k: int) -> list[tuple]:
    def rank_neighbours(query_id: int) -> list[tuple]:
        candidates = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate((x @ x[query_id]).tolist())
            if vec_id != query_id
        )
        return [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(candidates[:k], start=1)
        ]

    return [hit for query_id in query_ids for hit in rank_neighbours(query_id)]


def test_bounds_prune_candidates_and_initial_threshold_prunes_more():
    rng = np.random.default_rng(0)
    x = (
        rng.normal(size=(40, 8))[rng.integers(40, size=20_000)] * 1000
        + rng.normal(size=(20_000, 8)) * 30
    )
    x, ids = x.astype(np.int64), np.arange(20_000)
    tree = Ball.around(ids, x, 32)
    expected = np.array(brute_force_top_k(x, range(20), 5))
    baseline_search = TopKSearch(
        ids[:20], x[:20], 5, np.full(20, NO_SCORE), np.full(20, NO_ID)
    )
    assert np.array_equal(baseline_search.run(tree), expected.T[[0, 2, 3]])
    thresholded_search = TopKSearch(
        ids[:20], x[:20], 5, expected[4::5, 3], expected[4::5, 2]
    )
    assert np.array_equal(
        thresholded_search.run(tree), expected[expected[:, 1] < 5].T[[0, 2, 3]]
    )
    assert thresholded_search.n_scored < baseline_search.n_scored < 0.5 * 20 * len(x)


@pytest.mark.parametrize(
    "largest", [2, 1000, 10**9], ids=["full of ties", "ordinary", "beyond doubles"]
)
def test_search_is_exact_across_multiple_shards_and_rounds(spark, largest):
    x = np.random.default_rng(0).integers(-largest, largest + 1, (900, 6))
    x[::3] = x[1]
    x[::6, 0] += 1
    vectors_df = create_local_frame(spark, enumerate(x.tolist()), VECTORS_SCHEMA)
    hits_df = top_inner_products(
        vectors_df,
        vectors_df.filter("vec_id % 10 = 0"),
        7,
        leaf_size=8,
        task_components=450,
    )
    assert as_tuples(hits_df) == brute_force_top_k(x, range(0, 900, 10), 7)


def test_skips_invalid_vectors_and_pads_short_vectors(spark):
    invalid = [
        None,
        [None, 1.0],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [1e30, 1.0],
        [1e12, 1.0],
    ]
    rows = [
        (0, [1.0, -0.1]),
        (0, [1.0, -0.1]),
        (1, [0.3]),
        (1, [9.0]),
        (2, []),
        (3, [-1.0, 0.5]),
        (None, [5.0, 5.0]),
    ]
    floats_df = create_local_frame(
        spark,
        [*rows, *enumerate(invalid, start=10)],
        "vec_id bigint, embedding array<float>",
    )
    vectors_df = with_clashing_columns(
        floats_df.withColumn("embedding", quantise(col("embedding"), 64))
    )
    hits_df = top_inner_products(vectors_df, vectors_df.filter("vec_id % 10 = 0"), 20)
    assert as_tuples(hits_df) == [
        (0, 1, 1, 64 * 19),
        (0, 2, 2, 0),
        (0, 3, 3, -64 * 64 - 7 * 32),
    ]
    with pytest.raises(TypeError, match="integers"):
        top_inner_products(floats_df, floats_df, 1)


def test_empty_tables_return_no_hits(spark):
    empty_df = create_local_frame(spark, [], VECTORS_SCHEMA)
    single_row_df = create_local_frame(spark, [(1, [1])], VECTORS_SCHEMA)
    for vectors_df, queries_df in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert top_inner_products(vectors_df, queries_df, 3).isEmpty()


def test_nearest_embeddings_job_matches_sql_definition(spark, small_data):
    expected = run_duckdb_table_query(NEAREST_EMBEDDINGS_SQL, small_data, "embeddings")
    assert_same_table(jobs.nearest_embeddings(spark, small_data).toArrow(), expected)
