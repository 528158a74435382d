"""Streaming jobs over census records and raw delivery lines.

Results are independent of arrival order, batch size and restarts.
"""

from pyspark.sql import DataFrame, SparkSession

from riskfold.columns import RATIOS, RAW_COUNTS
from riskfold.functions.sql import alias_expressions
from riskfold.models.service import ServiceModels
from riskfold.operators.features import unfilled_feature
from riskfold.operators.frames import aggregate
from riskfold.operators.statistics import column_name, column_statistics
from riskfold.operators.targets import THRESHOLD_TARGET
from riskfold.runtime import cached, create_local_frame
from riskfold.sources import deliveries
from riskfold.sources.deliveries import DELIVERY_ORDER, RECORD_KEY, RECORD_SHARD
from riskfold.sources.keyed_table import KeyedTable, keep_latest
from riskfold.sources.outputs import OutputFolder
from riskfold.sources.tables import SCHEMAS, read_table_stream
from riskfold.streaming.runner import run_available_now

_INSTITUTION_KEY = ("nu_ano_censo", "co_ies")
_INSTITUTION_COUNTS = {
    "n_records": "count(*)",
    "n_labelled": f"count({THRESHOLD_TARGET.label})",
    "n_high_risk": f"count_if({THRESHOLD_TARGET.label} = 1)",
    "entrants": "sum(coalesce(qt_ing, 0))",
}
_FILE_SHARD_EXPRS = ["file_id div 10000"]
_BLOCK = ("nu_ano_censo", "course_block")
_COURSE_BLOCK = "co_curso div 100"


def scoring_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Emit an alert for each new census record that any deployed model flags as at risk.

    Returns the ``alerts`` table: one row per flagged record, with the number of models that flag it and its highest
    score. The query is stateless and needs no shuffle; Spark's file sink writes each alert exactly once.
    """
    output = OutputFolder.for_job(spark, "scoring_stream", output_dir)
    records_df = read_table_stream(spark, data_dir, "course_census", files_per_batch)
    votes_df = ServiceModels.load(spark, data_dir).vote(
        records_df, ["row_id", "nu_ano_censo", "co_ies", "co_curso"]
    )
    alerts_df = votes_df.filter("n_models_flagging > 0")
    path = f"{output.path}/alerts"
    run_available_now(
        alerts_df.writeStream.format("parquet").option("path", path), output
    )
    return spark.read.schema(alerts_df.schema).parquet(path)


def class_statistics_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain per-class moments of the numeric features for use by scalers and Gaussian Naive Bayes.

    Returns one row per label and feature. These rows are also the entire streaming state, and are written to
    ``class_statistics`` after each micro-batch.
    """
    output = OutputFolder.for_job(spark, "class_statistics_stream", output_dir)
    features = {name: unfilled_feature(name) for name in (*RAW_COUNTS, *RATIOS)}
    labelled = THRESHOLD_TARGET.labelled(
        read_table_stream(spark, data_dir, "course_census", files_per_batch)
    )
    moments = column_statistics(
        labelled.selectExpr("label", *alias_expressions(features)),
        list(features),
        ["label"],
    )
    stats_df = moments.selectExpr(
        "label",
        f"{column_name(list(features))} AS feature",
        "* EXCEPT (label, position)",
    )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        output.write_table("class_statistics", batch_df.repartition(1))

    run_available_now(
        stats_df.writeStream.outputMode("complete").foreachBatch(write_batch), output
    )
    if output.latest("class_statistics") is None:
        return create_local_frame(spark, [], stats_df.schema)
    return output.read_table("class_statistics")


def census_ingest_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest raw delivery lines and maintain a running count of at-risk courses per institution.

    Returns one row per year and institution, based on the latest delivery of each record, as stored in ``records``.
    Lines may arrive out of order. Lines whose header has not arrived are buffered in the ``waiting`` table rather than
    in streaming state, and invalid lines are written to ``quarantine``.
    """
    output = OutputFolder.for_job(spark, "census_ingest_stream", output_dir)
    ingestor = _CensusLineIngestor(output)
    lines = read_table_stream(spark, data_dir, "census_lines", files_per_batch)
    run_available_now(lines.writeStream.foreachBatch(ingestor.apply), output)
    counts_df = ingestor.counts.read().selectExpr(
        "nu_ano_censo", "inline(institutions)"
    )
    return aggregate(
        counts_df,
        _INSTITUTION_KEY,
        {name: f"sum({name})" for name in _INSTITUTION_COUNTS},
    )


class _CensusLineIngestor:
    """Micro-batch handler that maintains the tables for ``census_ingest_stream``.

    Each batch reads only the affected shards. All writes are idempotent, so a batch can be replayed. Counts are
    stored per block of 100 course codes, so a corrected record is handled by recomputing its block.
    """

    def __init__(self, output: OutputFolder):
        lines = create_local_frame(output.spark, [], SCHEMAS["census_lines"])
        parsed = deliveries.split_lines(lines)
        records = deliveries.loaded_records(parsed)
        deduplicate_records = keep_latest(RECORD_KEY, DELIVERY_ORDER)
        self.headers = KeyedTable(
            output, "headers", deliveries.read_headers(lines).schema, _FILE_SHARD_EXPRS
        )
        self.quarantine = KeyedTable(
            output,
            "quarantine",
            deliveries.quarantined_lines(parsed).schema,
            _FILE_SHARD_EXPRS,
        )
        self.waiting = KeyedTable(
            output,
            "waiting",
            lines.select(*deliveries.LINE_COLUMNS).schema,
            _FILE_SHARD_EXPRS,
        )
        self.records = KeyedTable(
            output, "records", records.schema, RECORD_SHARD, deduplicate_records
        )
        counts = _aggregate_counts_by_block(records, 0)
        deduplicate_counts = keep_latest(_BLOCK, ["batch_no"])
        self.counts = KeyedTable(
            output, "counts", counts.schema, ["nu_ano_censo"], deduplicate_counts
        )

    def apply(self, batch_df: DataFrame, batch_no: int) -> None:
        """Ingest a micro-batch of lines, along with any buffered lines whose header is now available."""
        with cached(batch_df.select(*deliveries.LINE_COLUMNS)) as incoming_df:
            self.headers.upsert(deliveries.read_headers(incoming_df))
            shards = self.waiting.shards_of(incoming_df)
            headers_df = self.headers.read(shards)
            buffered_df = self.waiting.read(shards)
            ready_df = buffered_df.join(headers_df, "file_id", "semi")
            with cached(
                deliveries.split_lines(incoming_df.unionByName(ready_df), headers_df)
            ) as parsed_df:
                self._store(deliveries.loaded_records(parsed_df), batch_no)
                rejected_df = deliveries.quarantined_lines(parsed_df)
                no_header = f"reason = '{deliveries.NO_HEADER}'"
                self.quarantine.upsert(rejected_df.filter(f"NOT {no_header}"))
                # Update the buffer last: a line can be removed only after it has been written elsewhere.
                headerless_df = rejected_df.filter(no_header).drop("reason")
                if ready_df.isEmpty():
                    self.waiting.upsert(headerless_df)
                else:
                    remaining_df = buffered_df.join(
                        headers_df, "file_id", "anti"
                    ).unionByName(headerless_df)
                    self.waiting.replace_shards(remaining_df.distinct(), shards)

    def _store(self, records: DataFrame, batch_no: int) -> None:
        valid_df = records.dropna(subset=["nu_ano_censo", "co_ies", "co_curso"])
        self.records.upsert(valid_df)
        affected_blocks_df = self.records.read_groups(
            valid_df, f"(nu_ano_censo, {_COURSE_BLOCK})"
        )
        self.counts.upsert(_aggregate_counts_by_block(affected_blocks_df, batch_no))


def _aggregate_counts_by_block(records: DataFrame, batch_no: int) -> DataFrame:
    with_block_df = records.selectExpr("*", f"{_COURSE_BLOCK} AS course_block")
    institutions_expr = (
        f"collect_list(struct(co_ies, {', '.join(_INSTITUTION_COUNTS)}))"
    )
    counts_df = aggregate(with_block_df, [*_BLOCK, "co_ies"], _INSTITUTION_COUNTS)
    return aggregate(
        counts_df,
        _BLOCK,
        {"institutions": institutions_expr, "batch_no": f"{batch_no}L"},
    )
