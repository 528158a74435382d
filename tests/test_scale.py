"""Scalability tests: skew handling, efficient query plans and recovery from executor loss."""

import contextlib
import io
import re
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from riskfold import runtime
from riskfold.jobs import JOBS
from riskfold.models import tree_growth
from riskfold.models.blocks import training_blocks
from riskfold.models.tree import DecisionTree
from riskfold.operators import skew
from riskfold.operators.ordering import running_sums, with_lead, with_ranks
from riskfold.operators.scaling import ScalerModel
from riskfold.operators.skew import (
    SALT,
    SLICE,
    SLICE_ROWS_SETTING,
    HotGroups,
    slice_hot_groups,
)
from tests.helpers import (
    as_pandas,
    as_tuples,
    make_dataframe,
    simulate_executor_loss,
    session_setting,
)


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def get_max_group_size(df: DataFrame, *keys: str) -> int:
    return max(row["count"] for row in df.groupBy(*keys).count().collect())


@pytest.fixture
def lopsided(spark):
    """Yield 300,000 skewed rows, a third of them with key 0, with the target slice size set to 5,000 rows."""
    columns = (
        "id",
        "IF(id % 3 = 0, 0, id % 1000) AS key",
        "exp(id % 9973 / 100) AS value",
    )
    with session_setting(spark, SLICE_ROWS_SETTING, 5_000):
        yield spark.range(300_000).selectExpr(*columns)


def test_salting_and_slicing_split_hot_key_into_small_groups(lopsided):
    hot = HotGroups.find(lopsided, ["key"])
    assert as_tuples(hot.hot_rows(lopsided).select("key").distinct()) == [(0,)]
    assert hot.hot_rows(lopsided).count() + hot.other_rows(lopsided).count() == 300_000
    assert get_max_group_size(hot.salted(lopsided, "id"), "key", SALT) < 6_000
    assert (
        get_max_group_size(hot.slicer(lopsided, "value")(lopsided), "key", SLICE)
        < 12_000
    )


def test_salt_count_is_capped_at_max_slices(lopsided, monkeypatch):
    monkeypatch.setattr(skew, "MAX_SLICES", 4)
    assert (
        HotGroups.find(lopsided, ["key"])
        .salted(lopsided, "id")
        .select(SALT)
        .distinct()
        .count()
        == 4
    )


def test_window_functions_over_sliced_groups_match_pandas(spark, any_group_size):
    rng = np.random.default_rng(0)
    keys = rng.choice([0, 0, 0, *range(40)], 400)
    df = make_dataframe(
        spark,
        key=keys,
        value=rng.permutation(400),
        score=rng.choice([None, 0.1, 0.2, 0.3], 400),
    )
    sliced_df = slice_hot_groups(df, ["key"], "value")
    summed_df = running_sums(
        sliced_df, ["key"], "value", {"seen": "row_id"}, descending=True
    )
    actual_pdf = as_pandas(
        with_lead(summed_df, ["key"], "value", "next_id", "row_id", descending=True),
        "value",
    )[::-1]
    by_key = actual_pdf.groupby("key").row_id
    assert actual_pdf.seen.equals(by_key.cumsum())
    assert actual_pdf.seen_total.equals(by_key.transform("sum"))
    assert actual_pdf.next_id.equals(by_key.shift(-1))

    ranked_pdf = as_pandas(
        with_ranks(df, ["key"], "score", "row_id", shared=True), "row_id"
    )
    for name, method in (("place", "first"), ("shared_place", "min")):
        assert list(ranked_pdf[name]) == list(
            ranked_pdf.groupby("key").score.rank(
                method, ascending=False, na_option="bottom"
            )
        )


@pytest.mark.parametrize(
    ("name", "pushed", "columns"),
    [
        (
            "class_weights",
            "(qt_ing,0)",
            "row_id qt_ing qt_sit_trancada qt_sit_desvinculado",
        ),
        (
            "trivial_baselines",
            "(split_name,validation)",
            "prediction_id run_id model_name fold split_name y_true",
        ),
        (
            "census_file_validation",
            "(line_no,1)",
            "file_id line_no received_at raw_line",
        ),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, tiny_data, name, pushed, columns
):
    plan = get_query_plan(JOBS[name](spark, tiny_data))
    schemas = " ".join(re.findall(r"ReadSchema: struct<(.*)>", plan))
    assert pushed in " ".join(re.findall("PushedFilters: .*", plan))
    assert set(re.findall(r"(\w+):", schemas)) == set(columns.split())


@pytest.mark.parametrize(
    "name", ["calibration_split", "minority_neighbours", "precision_recall_curve"]
)
def test_recomputation_after_executor_loss_is_deterministic(
    spark, tiny_data, hot_groups, name
):
    result = JOBS[name](spark, tiny_data)
    expected = as_tuples(result)
    simulate_executor_loss(spark)
    assert as_tuples(result) == expected


def test_shared_path_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in runtime.new_shared_path(
        spark, "anything"
    )


def test_cluster_without_checkpoint_dir_requires_shared_warehouse():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    local_fs_session, hdfs_session = (
        SimpleNamespace(sparkContext=context, conf={"spark.sql.warehouse.dir": path})
        for path in ("file:/w", "hdfs:/w")
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.shared_folder(local_fs_session)
    assert runtime.shared_folder(hdfs_session).startswith("hdfs:/w/")


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(runtime.collect_at_most(spark.range(3), 3, "things")) == 3
    with pytest.raises(ValueError, match="More than 3 things"):
        runtime.collect_at_most(spark.range(4), 3, "things")


def test_config_override_lasts_until_last_context_exits(spark):
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    original_value = spark.conf.get(setting)
    with contextlib.ExitStack() as first_override:
        first_override.enter_context(runtime.overridden(spark, setting, "7"))
        with runtime.overridden(spark, setting, "7"):
            first_override.close()
            assert spark.conf.get(setting) == "7"
    assert spark.conf.get(setting) == original_value


def make_wide_dataframe(spark, num_rows: int, folds: int = 1) -> DataFrame:
    """Create a single-partition DataFrame of labelled rows with 30 features."""
    features = (f"double(pmod(hash(id, {i}), 1000)) AS x{i}" for i in range(30))
    keys = "id AS row_id", "int(id % 2) AS label", f"int(id % {folds} + 1) AS fold"
    return spark.range(num_rows, numPartitions=1).selectExpr(*keys, *features)


def test_tree_training_limits_block_count_and_size(spark, monkeypatch):
    sizes = []

    def record_block_sizes(blocks, splitter, regions):
        sizes.extend(
            size for (size,) in blocks.frame.selectExpr("length(block)").collect()
        )
        return []

    monkeypatch.setattr(tree_growth, "_split_regions", record_block_sizes)
    DecisionTree().fit(make_wide_dataframe(spark, 180_000, folds=3))
    assert len(sizes) == 3 and sum(sizes) < 180_000 * 64


def test_large_partition_is_processed_in_bounded_batches(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    with training_blocks(
        make_wide_dataframe(spark, 150_000), [f"x{i}" for i in range(30)]
    ) as blocks:
        rows_by_block_size = blocks.summarise(
            lambda partition: ((block.x.nbytes, len(block.x)) for block in partition)
        )
        assert (
            max(rows_by_block_size) < 8 << 20
            and sum(rows_by_block_size.values()) == 150_000
        )
        assert (
            max(
                row["size"]
                for row in blocks.frame.mapInArrow(
                    get_batch_sizes, "size bigint"
                ).collect()
            )
            < 8 << 20
        )


def test_task_count_is_multiple_of_core_count_for_large_inputs():
    spark = SimpleNamespace(sparkContext=SimpleNamespace(defaultParallelism=12))
    row_counts = 0, 9_000, 1_000_000, 6_000_000, 6_000_001, 9_100_000, 29_000_000
    assert [runtime.choose_task_count(spark, num_rows) for num_rows in row_counts] == [
        1,
        2,
        12,
        12,
        24,
        24,
        60,
    ]


@pytest.mark.parametrize(("folds", "looked_up"), [(2, False), (5, False), (12, True)])
def test_per_fold_scaling_is_exact_fits_jit_limit_and_skips_lookup_for_few_folds(
    spark, folds, looked_up
):
    df = make_wide_dataframe(spark, 60, folds)
    features = [f"x{i}" for i in range(30)]
    centers, scales = np.random.default_rng(0).uniform(1, 9, (2, len(features), folds))
    scaled_df = ScalerModel(
        *(
            dict(zip(features, stats.tolist(), strict=True))
            for stats in (centers, scales)
        )
    ).transform(df)
    input_pdf = as_pandas(df, "row_id")
    expected = (input_pdf[features] - centers.T[input_pdf.fold - 1]) / scales.T[
        input_pdf.fold - 1
    ]
    assert as_pandas(scaled_df, "row_id")[features].equals(expected)
    generated_code = get_query_plan(scaled_df, "codegen")
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))) < 8_000
    assert ("][fold#" in generated_code) == looked_up


def test_repartitioned_blocks_are_cached_with_one_partition_per_core(
    spark, monkeypatch
):
    cores = spark.sparkContext.defaultParallelism
    num_rows = cores * runtime.MIN_TASK_ROWS
    monkeypatch.setattr(runtime, "MAX_TASK_ROWS", runtime.MIN_TASK_ROWS // 2)
    with training_blocks(
        make_wide_dataframe(spark, num_rows), ["x0"], block_rows=500
    ) as blocks:
        assert (
            blocks.partitions == blocks.cache.rdd.getNumPartitions() == cores
            and blocks.frame is blocks.cache
        )
        assert blocks.summarise(
            lambda partition: ((block.fold, len(block.labels)) for block in partition)
        ) == {1: num_rows}
