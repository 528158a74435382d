"""Corpus jobs. Each applies one operator, with its production settings, to a full table in a data directory."""

from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, isnotnull

from riskfold.llm.archive_reader import build_catalogue, read_index, read_records
from riskfold.llm.archive_writer import write_archives
from riskfold.llm.boilerplate import remove_boilerplate
from riskfold.llm.decontamination import flag_contamination
from riskfold.llm.kneser_ney import fit_kneser_ney
from riskfold.llm.language import fit_languages, identify_languages
from riskfold.llm.lexicon_learning import fit_lexicon
from riskfold.llm.mixing import MixConfig, Source, plan_mix
from riskfold.llm.quality import compute_perplexities, with_quality_flag
from riskfold.llm.rows import join_as_struct
from riskfold.llm.sharding import assign_shards
from riskfold.llm.simhash import find_near_duplicate_groups
from riskfold.llm.tables import read_corpus_table, read_documents
from riskfold.llm.toxicity import score_toxicity
from riskfold.llm.vector_search import quantise, top_inner_products
from riskfold.runtime import new_shared_path


def alternating_weights(sources: list[Source]) -> list[int]:
    """Return one weight per source, cycling through 3, 1 and 2."""
    return list(islice(cycle((3, 1, 2)), len(sources)))


TRAINING_MIX = MixConfig(alternating_weights, volume=1.5, max_epochs=2)
TRAINING_SHARDS = 256
TOXICITY_THRESHOLD = 0.3


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash of three-word shingles and its cluster's minimum id, linking hashes within two bits."""
    return find_near_duplicate_groups(
        read_documents(spark, data_dir), shingle_words=3, max_distance=2
    )


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 256 equal-sized shards by its id."""
    return assign_shards(
        read_corpus_table(spark, data_dir, "documents"), TRAINING_SHARDS
    ).select("doc_id", "shard")


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in five or more sources from each document's text."""
    cleaned = remove_boilerplate(
        read_corpus_table(spark, data_dir, "documents"), min_sites=5
    )
    return cleaned.select("doc_id", "text", "n_lines", "n_removed")


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents with a trigram model trained on those labelled good, and flag the best 90% per language to keep.

    The ``trusted`` documents are the training set, so their perplexities are lower than those of other good texts.
    """
    trusted_ids = (
        read_corpus_table(spark, data_dir, "labels")
        .filter("quality = 1")
        .selectExpr("doc_id AS key")
        .distinct()
    )

    def with_trusted_flag(df: DataFrame) -> DataFrame:
        joined, label_column = join_as_struct(df, col("doc_id"), trusted_ids)
        return joined.withColumn("trusted", isnotnull(label_column)).drop(label_column)

    docs = read_documents(spark, data_dir)
    model = fit_kneser_ney(with_trusted_flag(docs).filter("trusted"), order=3)
    return with_trusted_flag(
        with_quality_flag(
            compute_perplexities(docs, model, carry=("lang",)), keep_share=0.9
        )
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon learned from the labels, holding out a quarter for evaluation."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(2, of=4)
    lexicon = fit_lexicon(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return score_toxicity(docs, lexicon).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "n_words",
        "n_hits",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with centroids learned from the corpus, holding out a fifth for evaluation."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(0, of=5)
    predictions = identify_languages(docs, fit_languages(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items each document contains, verbatim or with different numbers, names and units."""
    flagged = flag_contamination(
        read_documents(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    return flagged.select("doc_id", "contaminated", "item_ids", "reparameterised")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every twentieth embedding by inner product, after quantising to steps of 1/64."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantise(col("embedding"), 64).alias("embedding")
    )
    return top_inner_products(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a mix of 1.5 times the corpus size, with weights cycling through 3, 1 and 2 and at most two epochs per source."""
    return plan_mix(read_documents(spark, data_dir), TRAINING_MIX)


def page_archiving(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all pages to a new directory and return a catalogue of the records read back from the archives."""
    archive_dir = output_dir or new_shared_path(spark, "page_archiving")
    archives = write_archives(
        read_corpus_table(spark, data_dir, "pages"),
        archive_dir,
        min_revisit_bytes=1_000,
    )
    return build_catalogue(read_records(read_index(archives))).drop("url")


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` modulo ``of`` equals ``fold``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
