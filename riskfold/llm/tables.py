"""Input tables for the corpus jobs. Each is a ``<name>.parquet`` file or directory under a common data directory."""

from pyspark.sql import DataFrame, SparkSession

from riskfold.sources.files import FileSystem

# Spark's minimum input split size, which is too coarse when rows are expensive to process.
_MIN_SPLIT_BYTES = 4 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``pages`` table."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if it is too small to give every core an input split."""
    docs = read_corpus_table(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    size_bytes = FileSystem(spark, data_dir).size(f"{data_dir}/documents.parquet")
    return (
        docs.repartition(parallelism, "doc_id")
        if size_bytes < parallelism * _MIN_SPLIT_BYTES
        else docs
    )
