"""Streams end at the batch result, whatever the order of arrival, the batch sizes, the stops and the crashes."""

import random

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from riskfold.sources.outputs import OutputFolder
from riskfold.streaming import census, results
from riskfold.streaming.runner import ROCKSDB_STATE_STORE_CONF
from tests.deliveries import HEADER, make_census_file_rows, make_csv_line
from tests.helpers import (
    as_tuples,
    assert_same_table,
    run_sql_definition,
    published,
    read_table_rows,
    write_table,
)

STREAMS = {
    census.scoring_stream: "course_census",
    census.class_statistics_stream: "course_census",
    census.census_ingest_stream: "census_lines",
    results.confusion_stream: "predictions",
    results.audit_ranking_stream: "fold_results",
}


def split_into_shuffled_batches(data_dir: str, table: str) -> list[list[dict]]:
    rows = read_table_rows(data_dir, table)
    random.Random(0).shuffle(rows)
    return [rows[start::3] for start in range(3)]


@pytest.mark.parametrize("job", STREAMS)
def test_a_stream_resumes_without_losing_or_doubling_rows(
    spark, awkward_data, tmp_path, job
):
    table = STREAMS[job]
    output_dir = str(tmp_path / "out")
    for fixed in ("saved_models", "model_terms", "model_nodes"):
        write_table(tmp_path, fixed, read_table_rows(awkward_data, fixed))
    first, *later = split_into_shuffled_batches(awkward_data, table)
    job(spark, write_table(tmp_path, table, first), output_dir)
    for rows in later:
        write_table(tmp_path, table, rows)
    for _ in range(2):
        result = job(spark, str(tmp_path), output_dir, files_per_batch=1)
        assert_same_table(
            result.toArrow(), run_sql_definition(job.__name__, awkward_data)
        )
    assert not any(spark.conf.get(key, None) for key in ROCKSDB_STATE_STORE_CONF)


@pytest.mark.parametrize(
    ("job", "last_table"),
    [
        (census.census_ingest_stream, "counts"),
        (results.audit_ranking_stream, "leaderboard"),
    ],
)
def test_a_batch_that_crashed_half_way_is_applied_again_safely(
    spark, tiny_data, tmp_path, job, last_table
):
    table = STREAMS[job]
    output_dir = str(tmp_path / "out")
    publish = OutputFolder.publish
    first, second, third = split_into_shuffled_batches(tiny_data, table)
    job(spark, write_table(tmp_path, table, first), output_dir)

    def publish_or_crash(output, name, write):
        if name == last_table:
            raise OSError("made to fail")
        return publish(output, name, write)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made to fail"
    ):
        patch.setattr(OutputFolder, "publish", publish_or_crash)
        job(spark, write_table(tmp_path, table, second + third), output_dir)
    assert_same_table(
        job(spark, str(tmp_path), output_dir).toArrow(),
        run_sql_definition(job.__name__, tiny_data),
    )


def test_lines_wait_for_their_header_and_a_correction_takes_back_the_earlier_count(
    spark, tmp_path
):
    def after(*rows: dict) -> list[tuple]:
        data = write_table(tmp_path, "census_lines", rows)
        return as_tuples(
            census.census_ingest_stream(spark, data, str(tmp_path / "out")).drop(
                "nu_ano_censo"
            )
        )

    header, record, cut, correction = make_census_file_rows(
        1, HEADER, make_csv_line(qt_ing=5), "1;2", make_csv_line(co_ies=2, qt_ing=100)
    )
    tables = census._CensusLineIngestor(OutputFolder(spark, str(tmp_path / "out")))
    assert after(record, cut) == [] and tables.waiting.read().count() == 2
    assert after(header) == [(1, 1, 1, 1, 5)] and tables.waiting.read().isEmpty()
    assert after(correction, record, cut) == [(2, 1, 1, 0, 100)]
    assert as_tuples(tables.quarantine.read().select("reason")) == [("field_count",)]


def test_a_batch_writes_only_its_own_bad_and_early_lines(spark, tmp_path):
    bad = make_census_file_rows(1, HEADER, *["1;2"] * 50)
    early = make_census_file_rows(2, HEADER, *[make_csv_line()] * 50)[1:]
    for rows in (bad[:-1] + early[:-1], [bad[-1], early[-1]]):
        census.census_ingest_stream(
            spark, write_table(tmp_path, "census_lines", rows), str(tmp_path / "out")
        )
    tables = census._CensusLineIngestor(OutputFolder(spark, str(tmp_path / "out")))
    for table in (tables.quarantine, tables.waiting):
        assert (
            len(published(tmp_path / "out", table.name)) == 1
            and table.read().count() == 50
        )


def test_a_stream_over_a_missing_table_fails(spark, tmp_path):
    with pytest.raises(AnalysisException, match="predictions"):
        results.confusion_stream(spark, str(tmp_path))
