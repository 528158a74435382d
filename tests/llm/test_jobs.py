"""Tests that run every corpus job on synthetic edge-case tables and after executor loss."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from riskfold.jobs import discover_jobs
from riskfold.llm import jobs
from riskfold.runtime import create_local_frame
from tests.helpers import as_tuples, simulate_executor_loss
from tests.llm.corpus import DOCUMENTS_SCHEMA, generate_text, with_clashing_columns

JOBS = discover_jobs(jobs)
RESULT_COLUMNS = "score held_out shard fingerprint target taken perplexity trusted keep rank payload n_lines".split()

BENCHMARK_ITEM = generate_text(99, 20)
TEXTS = [None, "", " \n\t", "\0", "X" * 1_000_000, f"{BENCHMARK_ITEM}\n" * 2_000]
TEXTS += [generate_text(seed, 30) for seed in (0, 0, 0, *range(10))]
TABLES = {
    "documents": (
        DOCUMENTS_SCHEMA,
        [
            *((i, text, "en", "ab"[i % 2]) for i, text in enumerate(TEXTS)),
            (7, TEXTS[7], "en", "b"),
            (None,) * 4,
        ],
    ),
    "labels": (
        "doc_id bigint, quality int, toxic int",
        [(5, 1, 0), (7, 1, 1), (7, 1, 1), (0, 1, 1), (None,) * 3],
    ),
    "benchmark": (
        "item_id bigint, text string",
        [(1, BENCHMARK_ITEM), (1, BENCHMARK_ITEM), (None, None)],
    ),
    "embeddings": (
        "vec_id bigint, embedding array<float>",
        [(0, [1.0]), (1, [1.0]), (2, [1.0]), (None, None)],
    ),
    "pages": (
        "page_id bigint, url string, html string",
        [(1, "", TEXTS[4]), (2, "", TEXTS[4]), (None,) * 3],
    ),
}
EXPECTED_ROW_COUNTS = dict.fromkeys(JOBS, len(TEXTS) + 2) | {
    "nearest_embeddings": 2,
    "page_archiving": 3,
}


def run_all_jobs(spark, data_dir: Path, empty: bool) -> dict:
    for name, (schema, rows) in TABLES.items():
        df = with_clashing_columns(
            create_local_frame(spark, [] if empty else rows, schema)
        )
        df.withColumns(dict.fromkeys(RESULT_COLUMNS, lit("old"))).write.parquet(
            str(data_dir / f"{name}.parquet")
        )
    with ThreadPoolExecutor(5) as pool:
        return dict(
            zip(
                JOBS,
                pool.map(lambda job: job(spark, str(data_dir)), JOBS.values()),
                strict=True,
            )
        )


@pytest.fixture(scope="module")
def awkward_results(spark, tmp_path_factory):
    return run_all_jobs(spark, tmp_path_factory.mktemp("awkward corpus"), empty=False)


@pytest.mark.parametrize("name", JOBS)
def test_results_are_complete_and_survive_executor_loss(spark, awkward_results, name):
    rows = as_tuples(awkward_results[name])
    assert len(rows) == EXPECTED_ROW_COUNTS[name] and not any(
        "old" in row for row in rows
    )
    simulate_executor_loss(spark)
    assert as_tuples(awkward_results[name]) == rows


def test_empty_inputs_return_empty_results(spark, tmp_path):
    assert all(
        result.isEmpty()
        for result in run_all_jobs(spark, tmp_path, empty=True).values()
    )
