"""Jobs that ingest census files into typed tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskfold.columns import DROPOUT_COLUMNS
from riskfold.functions.numeric import finite_or_null
from riskfold.operators.frames import with_columns
from riskfold.operators.targets import THRESHOLD_TARGET
from riskfold.runtime import cached, run_concurrently
from riskfold.sources import deliveries
from riskfold.sources.census_csv import load_census_csv
from riskfold.sources.deliveries import DELIVERY_ORDER, RECORD_KEY, RECORD_SHARD
from riskfold.sources.files import FileSystem
from riskfold.sources.keyed_table import KeyedTable, keep_latest
from riskfold.sources.outputs import OutputFolder
from riskfold.sources.tables import read_census, read_table

# Sentinel that replaces a null municipality code in the stored census.
NO_TOWN = -1


def import_census_csv(spark: SparkSession, data_dir: str, csv_path: str) -> DataFrame:
    """Create the ``course_census`` table from published census files, assigning each record a ``row_id``."""
    load_census_csv(spark, csv_path).write.parquet(f"{data_dir}/course_census.parquet")
    return read_census(spark, data_dir)


def receive_deliveries(spark: SparkSession, data_dir: str, inbox_dir: str) -> DataFrame:
    """Append the files in an inbox to the ``census_lines`` table, which feeds the batch and streaming jobs.

    Returns the updated table. Reruns are idempotent, but a file modified since ingestion counts as a new delivery.
    """
    lines = deliveries.read_delivered_files(spark, inbox_dir)
    path = f"{data_dir}/census_lines.parquet"
    if FileSystem(spark, path).exists(path):
        lines = lines.join(
            read_table(spark, data_dir, "census_lines"), ["file_id", "line_no"], "anti"
        )
    lines.write.parquet(path, mode="append")
    return read_table(spark, data_dir, "census_lines")


def census_file_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the raw lines delivered by institutions into typed records and quarantine malformed lines.

    Returns one row per well-formed data line; invalid integers become null. If a file lacks its header or a
    required column, all its data lines are quarantined. Publishes ``census_records`` and ``quarantine``. A rerun
    republishes both in full, so it creates no duplicates.
    """
    output = OutputFolder.for_job(spark, "census_file_ingest", output_dir)
    with cached(deliveries.read_delivered_lines(spark, data_dir)) as lines:
        records, _ = run_concurrently(
            spark,
            partial(
                output.write_table,
                "census_records",
                deliveries.loaded_records(lines).drop("received_at"),
            ),
            partial(
                output.write_table, "quarantine", deliveries.quarantined_lines(lines)
            ),
        )
    return records


def census_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivery before loading, so that invalid files can be returned to the sender.

    Returns one row per file, with its ``status`` and its counts of loaded lines, malformed lines and invalid cells.
    """
    return deliveries.file_report(deliveries.read_delivered_lines(spark, data_dir))


def census_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every quarantined line with its rejection reason, so that the sender can correct it."""
    quarantined = deliveries.quarantined_lines(
        deliveries.read_delivered_lines(spark, data_dir)
    )
    return quarantined.select("file_id", "line_no", "reason")


def census_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert delivered records into the stored census and recompute the labels.

    Returns one row per year, course and municipality, with an ``outcome`` of inserted, updated or kept. Each record
    tracks its source delivery, so an older file never overwrites a newer one and merges are idempotent and
    order-independent. The upsert does not rewrite the stored records.
    """
    output = OutputFolder.for_job(spark, "census_upsert", output_dir)
    initial_records = _as_first_version(read_census(spark, data_dir))
    merge_latest = keep_latest(
        RECORD_KEY, DELIVERY_ORDER, in_census="bool_or(in_census)"
    )
    table = KeyedTable(
        output, "census", initial_records.schema, RECORD_SHARD, merge_latest
    )
    with cached(deliveries.read_delivered_lines(spark, data_dir)) as lines:
        records = deliveries.loaded_records(lines)
        has_key = "nu_ano_censo IS NOT NULL AND co_curso IS NOT NULL"
        null_key_records = records.filter(f"NOT ({has_key})").selectExpr(
            "*", "'no_year_or_course' AS reason"
        )
        writes = [
            partial(
                output.write_table, "quarantine", deliveries.quarantined_lines(lines)
            ),
            partial(output.write_table, "quarantined_records", null_key_records),
        ]
        if output.latest(table.name) is None:
            writes.append(partial(table.upsert, initial_records))
        run_concurrently(spark, *writes)
        table.upsert(
            with_columns(records.filter(has_key), {"in_census": "false"}).fillna(
                {"co_municipio": NO_TOWN}
            )
        )
    outcome = "CASE WHEN NOT in_census THEN 'inserted' WHEN received_at IS NULL THEN 'kept' ELSE 'updated' END"
    value_exprs = (
        "co_ies",
        "qt_ing",
        "qt_mat",
        *DROPOUT_COLUMNS,
        f"{THRESHOLD_TARGET.label} AS label",
    )
    return table.read().selectExpr(*RECORD_KEY, f"{outcome} AS outcome", *value_exprs)


def _as_first_version(census: DataFrame) -> DataFrame:
    """Convert census records to the delivery schema, versioned before any real delivery with ties broken by ``row_id``."""
    value_exprs = [
        (
            name
            if name == deliveries.COURSE_NAME
            else f"try_cast({finite_or_null(name)} AS bigint) AS {name}"
        )
        for name in deliveries.REQUIRED_COLUMNS
    ]
    metadata_exprs = (
        "timestamp(NULL) AS received_at",
        "bigint(NULL) AS file_id",
        "row_id AS line_no",
        "true AS in_census",
    )
    return census.selectExpr(*value_exprs, *metadata_exprs).fillna(
        {"co_municipio": NO_TOWN}
    )
