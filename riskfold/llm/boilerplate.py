"""Remove lines that appear on many different sites, such as cookie notices and licence footers.

Boilerplate is identified by a line's distinct site count rather than its total frequency. The count is estimated with
one HyperLogLog sketch per line hash. Sketches are merged map-side, so even a line that appears in every document
shuffles only one small row per task. Exact counts are computed only for lines whose estimate is near the threshold.

The implementation uses only built-in Spark functions.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from riskfold.llm.rows import (
    join_as_struct,
    column,
    join_lookup,
    row_key,
    unused_column_name,
)
from riskfold.runtime import checkpoint

# An estimate is trusted if it differs from the threshold by more than one site plus this many standard errors.
_STANDARD_ERRORS = 6


def extract_line_occurrences(
    docs: DataFrame,
    site_column: str = "source",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per non-blank line: the document's ``key``, zero-based ``line_no``, ``line_hash`` and ``site``."""
    site = column(site_column)
    lines_df = docs.select(
        row_key(id_column, text_column).alias("key"),
        when(site.isNotNull(), xxhash64(site)).alias("site"),
        column(text_column).alias("text"),
    ).select(
        "key", "site", posexplode(_split_lines(col("text"))).alias("line_no", "line")
    )
    trimmed = btrim("line", lit(" \t\r"))
    return lines_df.filter(trimmed != "").select(
        "key", "line_no", xxhash64(trimmed).alias("line_hash"), "site"
    )


def find_boilerplate_lines(
    occurrences_df: DataFrame, min_sites: int, sketch_bits: int = 12
) -> DataFrame:
    """Return ``line_hash``, ``n_sites`` and an ``exact`` count flag for lines found on at least ``min_sites`` sites.

    Each sketch has ``2 ** sketch_bits`` registers. Fewer registers save space, but more lines need an exact count.
    """
    if min_sites < 2:
        raise ValueError("A line must be on at least two sites to be boilerplate")
    margin = 1 + math.ceil(
        min_sites * _STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits)
    )
    line_sites_df = occurrences_df.filter("site IS NOT NULL").select(
        "line_hash", "site"
    )
    sketches_df = line_sites_df.groupBy("line_hash").agg(
        hll_sketch_agg("site", sketch_bits).alias("sites")
    )
    estimates_df = sketches_df.select(
        "line_hash", hll_sketch_estimate("sites").alias("n_sites")
    )
    candidates_df = checkpoint(
        estimates_df.filter(col("n_sites") >= max(min_sites - margin, 1))
    )
    exceeds_margin = col("n_sites") > min_sites + margin
    borderline_df = join_lookup(
        line_sites_df,
        candidates_df.filter(~exceeds_margin).select("line_hash"),
        "line_hash",
        "site",
    )
    exact_counts_df = borderline_df.groupBy("line_hash").agg(
        count_distinct("site").alias("n_sites")
    )
    confirmed_df = exact_counts_df.filter(col("n_sites") >= min_sites).withColumn(
        "exact", lit(True)
    )
    return (
        candidates_df.filter(exceeds_margin)
        .withColumn("exact", lit(False))
        .unionByName(confirmed_df)
    )


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = 5,
    sketch_bits: int = 12,
    site_column: str = "source",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove lines found on at least ``min_sites`` sites from each text, and add ``n_lines`` and ``n_removed``.

    Texts are split on line feeds, and lines are compared by 64-bit hash after trimming spaces, tabs and carriage
    returns. Blank lines and lines below the site threshold are kept. No rows are dropped: a null text stays null with
    zero lines, and a text containing only boilerplate becomes empty. Rows with a null site and duplicate rows are
    cleaned but do not increase site counts. Long texts are never truncated. Empty input produces empty output.
    """
    occurrences_df = checkpoint(
        extract_line_occurrences(docs, site_column, id_column, text_column)
    )
    boilerplate_df = find_boilerplate_lines(
        occurrences_df, min_sites, sketch_bits
    ).select("line_hash")
    matches_df = join_lookup(occurrences_df, boilerplate_df, "line_hash", "key")
    removals_df = matches_df.groupBy("key").agg(
        collect_set("line_no").alias("line_nos")
    )
    joined_df, removal_column = join_as_struct(
        docs, row_key(id_column, text_column), removals_df, "4 * size(line_nos)"
    )

    lines_column = unused_column_name(joined_df)
    text = column(text_column)
    lines = col(lines_column)
    line_nos = col(removal_column)["line_nos"]
    clean_lines = transform(
        array_except(sequence(lit(0), size(lines) - 1), line_nos),
        lambda i: get(lines, i),
    )
    output_columns = {
        text_column: when(line_nos.isNull(), text).otherwise(
            array_join(clean_lines, "\n")
        ),
        "n_lines": coalesce(array_size(lines), lit(0)),
        "n_removed": coalesce(array_size(line_nos), lit(0)),
    }
    return (
        joined_df.withColumn(lines_column, _split_lines(text))
        .withColumns(output_columns)
        .drop(removal_column, lines_column)
    )


def _split_lines(text: Column) -> Column:
    return split(text, "\n")
