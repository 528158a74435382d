"""Pipeline that turns raw documents into a sharded training corpus.

Each stage takes the Spark session, the previous stage's output and the data directory. Every stage except the last
preserves its input columns, regardless of their names. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from riskfold.llm.decontamination import drop_contaminated
from riskfold.llm.jobs import TRAINING_MIX, TRAINING_SHARDS
from riskfold.llm.language import drop_rejected, fit_languages
from riskfold.llm.mixing import apply_mix
from riskfold.llm.sharding import assign_shards, rebalance_by_shard
from riskfold.llm.simhash import drop_near_duplicates
from riskfold.llm.tables import read_corpus_table, read_documents
from riskfold.sources.outputs import OutputFolder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labelled documents and drop documents that match no known language.

    Null texts and texts without letters are also dropped. If no document has a language label, the result is empty.
    Documents with a null ``lang`` are classified by their text like any other.
    """
    return drop_rejected(docs, fit_languages(docs))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash (Hamming distance <= 2), keeping one row with the lowest id per connected component."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing an item from the ``benchmark`` table, even with different numbers, names or units."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target, emitting 0, 1 or 2 copies of each document. Copies keep the original id."""
    return apply_mix(docs, TRAINING_MIX)


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add a ``shard`` column derived from the id, which may be null, and rebalance the partitions by shard."""
    return rebalance_by_shard(assign_shards(docs, TRAINING_SHARDS))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_near_duplicates),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_sources),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each output is written as Parquet under the stage's name and read back."""
    outputs = OutputFolder.for_job(spark, "corpus_pipeline", output_dir)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = outputs.write_table(name, stage(spark, docs, sf_dir))
    return docs
