"""Tests that balanced sampling preserves inclusion probabilities and approximates target totals."""

import random

import numpy as np
import pytest

from riskfold.llm import jobs
from riskfold.llm.cube import SamplingBlock
from riskfold.llm.mixing import MixConfig, apply_mix, plan_mix
from tests.helpers import as_pandas, as_tuples, read_table_rows
from tests.llm.corpus import (
    documents,
    preserves_clashing_columns,
    with_clashing_columns,
)


@pytest.mark.parametrize(
    "words", [[900, 400, 90, 90, 90, 30, 7, 0], [5] * 8], ids=["skewed", "tied"]
)
def test_flight_phase_preserves_totals_and_inclusion_probabilities(words):
    probabilities = [0.3, 0.5, 0.9, 0.1, 0.5, 0.25, 0.6, 0.4]
    counts = [1, 2, 1, 1, 1, 3, 1, 1]
    outcomes = []
    for seed in range(4000):
        block = SamplingBlock(list(probabilities), counts, words, random.Random(seed))
        block.fly()
        assert sum(0 < probability < 1 for probability in block.chances) <= 2
        assert np.allclose(
            np.dot([counts, words], block.chances),
            np.dot([counts, words], probabilities),
        )
        block.land()
        outcomes.append(block.chances)
    assert set(np.ravel(outcomes)) == {0, 1}
    assert np.mean(outcomes, axis=0) == pytest.approx(probabilities, abs=0.025)


def test_large_document_is_resolved_before_landing_phase():
    word_counts = [
        5000,
        *sorted(
            np.random.default_rng(0).lognormal(5, 1, 200).astype(int).tolist(),
            reverse=True,
        ),
    ]
    blocks = [
        SamplingBlock(
            [0.4] * len(word_counts),
            [1] * len(word_counts),
            word_counts,
            random.Random(seed),
        )
        for seed in range(300)
    ]
    for block in blocks:
        block.fly()
        block.land()
        assert abs(
            np.dot(word_counts, block.chances) - 0.4 * sum(word_counts)
        ) < np.median(word_counts)
    assert np.mean([block.chances[0] for block in blocks]) == pytest.approx(
        0.4, abs=0.08
    )


def test_redistributes_excess_from_capped_sources():
    sizes = {None: 1000, "a": 10, "B": 190, "é": 800}
    assert jobs.TRAINING_MIX.targets(sizes) == {
        "B": 380,
        "a": 20,
        "é": 1040,
        None: 1560,
    }
    assert MixConfig({"a": 1, "B": 1}, volume=5).targets(sizes) == {
        "B": 380,
        "a": 20,
        "é": 0,
        None: 0,
    }
    with pytest.raises(ValueError, match="Weights"):
        MixConfig({"a": -1}).targets(sizes)


def test_multi_block_source_stays_balanced_regardless_of_partitioning(spark):
    sizes = np.random.default_rng(0).lognormal(4, 1, 1500).astype(int)
    docs = documents(
        spark, [(i, "w " * size, "en", "abcaa"[i % 5]) for i, size in enumerate(sizes)]
    )
    config = MixConfig(
        {"a": 1, "b": 1, "c": 2}, volume=1.1, max_epochs=3, block_documents=16
    )
    plan = as_pandas(plan_mix(docs, config), "doc_id")
    assert plan.equals(as_pandas(plan_mix(docs.repartition(7), config), "doc_id"))
    for _, source_plan in plan.groupby("source"):
        rate = source_plan.target.max() / source_plan.source_size.max()
        assert set(source_plan.copies) == {int(rate), int(rate) + 1}
        assert (
            abs(source_plan.taken.sum() - source_plan.target.max())
            < source_plan["size"].max()
        )
        assert abs(source_plan.copies.sum() - rate * len(source_plan)) < 2


def test_mix_contains_planned_copies_of_edge_case_rows(spark, any_join):
    rows = [(i, "two\twords", "en", "half") for i in range(10)]
    rows += [
        (None, "a\xa0b c", None, None),
        (20, None, "en", None),
        *[(21, "long " * 100_000, "en", None)] * 2,
    ]
    rows += [(30, "", "en", "blank"), (31, "left out", "en", "unnamed")]
    docs = with_clashing_columns(documents(spark, rows))
    config = MixConfig({None: 10**6, "half": 1, "blank": 1}, volume=400_014 / 200_024)
    plan = plan_mix(docs, config).collect()
    assert sum(row.taken for row in plan if row.source == "half") == 10
    other_source_rows = {
        (row.doc_id, row["size"], row.copies) for row in plan if row.source != "half"
    }
    assert other_source_rows == {
        (None, 2, 2),
        (20, 0, 2),
        (21, 100_000, 2),
        (30, 0, 0),
        (31, 2, 0),
    }
    mixed_df = apply_mix(docs, config)
    expected_ids = sorted(
        (row.doc_id for row in plan for _ in range(row.copies)), key=str
    )
    assert (
        sorted((row.doc_id for row in mixed_df.select("doc_id").collect()), key=str)
        == expected_ids
    )
    assert (
        len(plan) == len(rows)
        and mixed_df.columns == docs.columns
        and preserves_clashing_columns(mixed_df)
    )


def test_empty_input_returns_empty_result(spark):
    assert plan_mix(documents(spark, []), jobs.TRAINING_MIX).isEmpty()
    assert apply_mix(documents(spark, []), jobs.TRAINING_MIX).isEmpty()


def test_job_samples_each_source_close_to_target(spark, small_data):
    plan = jobs.source_mix(spark, small_data)
    sizes = sorted(
        (row["doc_id"], len(row["text"].split()))
        for row in read_table_rows(small_data, "documents")
    )
    assert as_tuples(plan.select("doc_id", "size")) == sizes
    assert plan.where("taken > 2 * size OR target > 2 * source_size").isEmpty()
    source_totals = (
        as_pandas(plan, "doc_id")
        .groupby("source")
        .agg({"target": "max", "taken": "sum"})
    )
    assert source_totals.target.sum() == pytest.approx(
        1.5 * sum(size for _, size in sizes)
    )
    assert list(source_totals.taken) == pytest.approx(
        list(source_totals.target), rel=0.03
    )
