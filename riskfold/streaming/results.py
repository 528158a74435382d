"""Streaming jobs over predictions and fold results.

Late data is always accepted, so no watermark is set: the state store keeps every key on disk for deduplication.
Only the rows changed by a micro-batch are upserted into the output tables. Results are independent of arrival
order, batch size and restarts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskfold.operators.evaluation import confusion_metrics
from riskfold.operators.ranking import leaders, score_models
from riskfold.operators.sampling import VALIDATION
from riskfold.operators.sanity import MODEL_KEY
from riskfold.runtime import cached
from riskfold.sources.keyed_table import KeyedTable, keep_latest
from riskfold.sources.outputs import OutputFolder
from riskfold.sources.tables import (
    read_table_stream,
    clean_fold_results,
    clean_predictions,
)
from riskfold.streaming.runner import ROCKSDB_STATE_STORE_CONF, run_available_now

_UTC_DAY_EXPR = "date_from_unix_date(int(floor(unix_seconds(scored_at) / 86400)))"
_DAY_SHARD_EXPRS = ["unix_date(scored_day) div 32"]
_RUN_SHARD_EXPRS = ["run_id div 100000"]


def confusion_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain confusion matrix counts and rates per model and UTC day as validation rows arrive.

    Returns the ``daily_confusion`` table, one row per day and model name. Late rows update the day they were scored.
    """
    output = OutputFolder.for_job(spark, "confusion_stream", output_dir)
    key = ["scored_day", "model_name"]
    predictions_df = clean_predictions(
        read_table_stream(spark, data_dir, "predictions", files_per_batch)
    )
    validation_df = predictions_df.filter(f"split_name = '{VALIDATION}'").selectExpr(
        "prediction_id",
        f"{_UTC_DAY_EXPR} AS scored_day",
        "model_name",
        "label",
        "predicted",
    )
    daily_df = confusion_metrics(validation_df.dropDuplicates(["prediction_id"]), key)
    table = _create_upsert_table(
        output, "daily_confusion", daily_df, key, _DAY_SHARD_EXPRS
    )

    def upsert(batch_df: DataFrame, batch_no: int) -> None:
        table.upsert(_with_batch_number(batch_df, batch_no))

    run_available_now(
        daily_df.writeStream.outputMode("update").foreachBatch(upsert),
        output,
        ROCKSDB_STATE_STORE_CONF,
    )
    return table.read().drop("batch_no")


def audit_ranking_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a leaderboard with the best model of each run as fold results arrive.

    Returns the ``leaderboard`` table, one row per run. The leader has the best composite score among the models
    whose folds all passed the sanity checks, so a late-arriving fold that fails them disqualifies it.
    """
    output = OutputFolder.for_job(spark, "audit_ranking_stream", output_dir)
    folds_df = clean_fold_results(
        read_table_stream(spark, data_dir, "fold_results", files_per_batch)
    )
    scores_df = score_models(folds_df).select(*MODEL_KEY, "passed", "score")
    model_scores = _create_upsert_table(
        output, "model_scores", scores_df, MODEL_KEY, _RUN_SHARD_EXPRS
    )
    leaderboard = _create_upsert_table(
        output, "leaderboard", leaders(scores_df), ["run_id"], _RUN_SHARD_EXPRS
    )

    def upsert(batch_df: DataFrame, batch_no: int) -> None:
        with cached(batch_df):
            model_scores.upsert(_with_batch_number(batch_df, batch_no))
            leaderboard.upsert(
                _with_batch_number(
                    leaders(model_scores.read_groups(batch_df, "run_id")), batch_no
                )
            )

    run_available_now(
        scores_df.writeStream.outputMode("update").foreachBatch(upsert),
        output,
        ROCKSDB_STATE_STORE_CONF,
    )
    return leaderboard.read().drop("batch_no")


def _create_upsert_table(
    output: OutputFolder,
    name: str,
    stream_df: DataFrame,
    key: Sequence[str],
    shard_by: Sequence[str],
) -> KeyedTable:
    """Create a table for a streaming aggregation that keeps each key's row from the latest batch that updated it."""
    return KeyedTable(
        output,
        name,
        _with_batch_number(stream_df, 0).schema,
        shard_by,
        keep_latest(key, ["batch_no"]),
    )


def _with_batch_number(rows: DataFrame, batch_no: int) -> DataFrame:
    return rows.selectExpr("*", f"{batch_no}L AS batch_no")
