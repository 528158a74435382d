"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

from collections import Counter

import corpus_pipeline
from riskfold.runtime import create_local_frame
from riskfold.sources.outputs import OutputFolder
from tests.llm.corpus import (
    documents,
    preserves_clashing_columns,
    generate_text,
    with_clashing_columns,
)

QUESTION = generate_text(1000, 25)


def write_tables(spark, data_dir, rows) -> str:
    with_clashing_columns(documents(spark, rows)).write.parquet(
        str(data_dir / "documents.parquet")
    )
    create_local_frame(
        spark, [(1, QUESTION)], "item_id bigint, text string"
    ).write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    languages, sources = ("en", "de"), ("a", "b", "c")
    clean = [
        (i, generate_text(i, 80, languages[i % 2]), languages[i % 2], sources[i % 3])
        for i in range(120)
    ]
    clean += [
        (None, generate_text(500, 80), None, None),
        (120, generate_text(501, 50_000), "en", None),
    ]
    unknown_language = [
        (200, generate_text(0, 80, "ru"), None),
        (201, None),
        (202, ""),
        (203, "1 2 3"),
    ]
    duplicates = [(300, clean[0][1].upper()), (301, clean[-1][1] + " end"), clean[2]]
    contaminated = [(400, f"{generate_text(600, 40)} {QUESTION}")]
    data_dir = write_tables(
        spark, tmp_path, clean + unknown_language + duplicates + contaminated
    )
    result_df = corpus_pipeline.run(spark, data_dir, str(tmp_path / "out"))

    outputs = OutputFolder(spark, str(tmp_path / "out"))
    *filtered_dfs, mixed_df = (
        outputs.read_table(name) for name, _ in corpus_pipeline.STAGES[:-1]
    )
    for df, expected in zip(
        filtered_dfs,
        (clean + duplicates + contaminated, clean + contaminated, clean),
        strict=True,
    ):
        assert Counter(row.doc_id for row in df.select("doc_id").collect()) == Counter(
            row[0] for row in expected
        )
    assert dict(
        mixed_df.filter("source IS NOT NULL").groupBy("source").count().collect()
    ) == dict.fromkeys(sources, 80)
    columns = spark.read.parquet(f"{data_dir}/documents.parquet").columns
    assert all(df.columns == columns for df in (*filtered_dfs, mixed_df))
    assert result_df.columns == [*columns, "shard"] and preserves_clashing_columns(
        result_df
    )
    assert result_df.filter("shard BETWEEN 0 AND 255").count() == mixed_df.count()


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).isEmpty()
