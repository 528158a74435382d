"""Test that shard assignment is balanced, stable when shards change, and resolved by a single lookup."""

import runpy
import sys
from collections import Counter

import pytest
import xxhash

from riskfold.llm import jobs
from riskfold.llm.sharding import (
    DEFAULT_SLOTS,
    assign_shards,
    build_lookup_table,
    write_shards,
)
from tests.helpers import as_tuples, published
from tests.llm.corpus import (
    documents,
    preserves_clashing_columns,
    with_clashing_columns,
)


def test_slot_counts_are_proportional_to_shard_weights():
    assert set(Counter(build_lookup_table(100)).values()) == {655, 656}
    assert Counter(build_lookup_table({7: 1, 9: 3}, 401)) == {7: 101, 9: 300}
    assert sorted(build_lookup_table(13, 13)) == list(range(13))


def test_adding_or_removing_a_shard_reassigns_few_unrelated_slots():
    before = build_lookup_table(50)
    for changed_shard, after in (
        (50, build_lookup_table(51)),
        (20, build_lookup_table({n: 1 for n in range(50) if n != 20})),
    ):
        n_reassigned = sum(
            old != new and changed_shard not in (old, new)
            for old, new in zip(before, after, strict=True)
        )
        assert n_reassigned < 0.01 * len(before)


@pytest.mark.parametrize(
    ("shards", "n_slots"),
    [(4, 100), (4, 1), (0, 7), (8, 7), ({1: 0}, 7), (4, 2**31 - 1)],
)
def test_lookup_table_rejects_invalid_arguments(shards, n_slots):
    with pytest.raises(ValueError, match="must be"):
        build_lookup_table(shards, n_slots)


def test_shard_placement_job_matches_lookup_table(spark, small_data):
    lookup_table = build_lookup_table(jobs.TRAINING_SHARDS)
    hashes = (
        xxhash.xxh64_digest(doc_id.to_bytes(8, "little"), 42) for doc_id in range(1000)
    )
    expected = [
        lookup_table[int.from_bytes(digest, signed=True) % DEFAULT_SLOTS]
        for digest in hashes
    ]
    assert as_tuples(jobs.shard_placement(spark, small_data)) == list(
        enumerate(expected)
    )


def test_corpus_jobs_run_from_the_command_line(spark, tiny_data, tmp_path, monkeypatch):
    monkeypatch.setattr(
        sys,
        "argv",
        ["llm", "shard_placement", tiny_data, "--result-dir", str(tmp_path)],
    )
    with pytest.raises(SystemExit, match="0"):
        runpy.run_module("riskfold.llm", run_name="__main__")
    assert len(published(tmp_path, "shard_placement")) == 200


def test_edge_case_rows_are_sharded_and_written(spark, tmp_path):
    rows = [
        (None, "a"),
        (None, None, None, None),
        (1, ""),
        (1, ""),
        (1, "long " * 100_000),
        (2, "b"),
    ]
    sharded_df = assign_shards(
        with_clashing_columns(documents(spark, rows)).selectExpr("*", "'old' AS shard"),
        16,
    )
    assert sharded_df.columns.count("shard") == 1 and preserves_clashing_columns(
        sharded_df
    )
    assert sharded_df.filter("shard BETWEEN 0 AND 15").count() == 6
    assert sharded_df.select("doc_id", "shard").distinct().count() == 3
    write_shards(sharded_df, str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert as_tuples(stored_df.select("doc_id", "text", "shard")) == as_tuples(
        sharded_df.select("doc_id", "text", "shard")
    )
    assert assign_shards(documents(spark, []), 16).isEmpty()
