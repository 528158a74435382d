"""Tests for Bloom filter accuracy and for join strategy selection based on measured table size."""

import pytest
from pyspark.sql.functions import col, xxhash64

from riskfold.llm.bloom import apply_bloom_filter
from riskfold.llm.rows import BROADCAST_BYTES_SETTING, join_as_struct, join_lookup
from tests.helpers import as_tuples, session_setting
from tests.llm.corpus import preserves_clashing_columns, with_clashing_columns


def make_hashed_dataframe(spark, n_rows: int):
    return spark.range(n_rows).withColumn("hash", xxhash64("id"))


# The second case has the same bytes per key as a 32 MiB filter with ten million keys.
@pytest.mark.parametrize(
    ("n_bytes", "most_strangers"), [(32 << 20, 0), (33_554, 400), (-1, 100_000)]
)
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, n_bytes, most_strangers
):
    with session_setting(spark, BROADCAST_BYTES_SETTING, n_bytes):
        filtered_df = apply_bloom_filter(
            make_hashed_dataframe(spark, 110_000),
            make_hashed_dataframe(spark, 10_000),
            "hash",
        )
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id < 10000)", "count_if(id >= 10000)"
    ).first()
    assert true_positives == 10_000 and false_positives <= most_strangers


def test_bloom_filter_preserves_duplicates_and_columns_and_drops_nulls(spark):
    df = with_clashing_columns(
        spark.createDataFrame([(-5,), (-5,), (None,), (6,)], "hash bigint")
    )
    filtered_df = apply_bloom_filter(df, df.filter("NOT hash <=> 6"), "hash")
    assert filtered_df.columns == df.columns and preserves_clashing_columns(filtered_df)
    assert as_tuples(filtered_df.select("hash")) == [(-5,), (-5,)]
    assert apply_bloom_filter(df, df.limit(0), "hash").isEmpty()


@pytest.mark.parametrize(("n_bytes", "broadcast"), [(1 << 20, True), (1 << 10, False)])
def test_broadcast_depends_on_measured_size_when_spark_underestimates(
    spark, n_bytes, broadcast
):
    df = spark.range(5).toDF("key")
    lookup_df = spark.range(1).selectExpr("explode(sequence(id, 999)) AS key")
    with session_setting(spark, BROADCAST_BYTES_SETTING, n_bytes):
        for joined_df in (
            join_lookup(df, lookup_df, "key", "key", "left"),
            join_as_struct(df, col("key"), lookup_df)[0],
        ):
            assert len(joined_df.collect()) == 5
            assert (
                "BroadcastHashJoin"
                in joined_df._jdf.queryExecution().executedPlan().toString()
            ) == broadcast
