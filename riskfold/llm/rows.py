"""Helpers for keying rows and joining results back to them, without shuffling their texts where possible."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, lit, struct, xxhash64

from riskfold.functions.sql import quoted
from riskfold.operators.skew import HotGroups
from riskfold.runtime import checkpoint

BROADCAST_BYTES_SETTING = "spark.riskfold.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20

_FIXED_ROW_BYTES = 64


def column(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots."""
    return col(quoted(name))


def to_utf8(name: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(column(name).cast("string"), lit("")).cast("binary")


def row_key(id_column: str, text_column: str) -> Column:
    """Build a composite row key. Unlike the id alone, it is never null and distinguishes texts that share an id."""
    return struct(
        column(id_column).alias("id"), xxhash64(column(text_column)).alias("text_hash")
    )


def unused_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name for suffix in count() if (name := f"_work{suffix}") not in existing_names
    )


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size of a broadcast table, in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def fits_broadcast(df: DataFrame, variable_bytes: str = "0") -> bool:
    """Check if a materialised table fits the broadcast limit. ``variable_bytes`` sizes a row's strings and arrays."""
    size_bytes = df.selectExpr(
        f"sum({_FIXED_ROW_BYTES} + coalesce({variable_bytes}, 0))"
    ).first()[0]
    return (size_bytes or 0) <= broadcast_limit(df.sparkSession)


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    salt_column: str,
    how: str = "inner",
    variable_bytes: str = "0",
) -> DataFrame:
    """Join a lookup table with few rows per ``join_key`` to a DataFrame that may be skewed on any key.

    The lookup table is checkpointed and sized. If it is too large to broadcast, hot keys are salted by ``salt_column``.
    """
    lookup_df = checkpoint(lookup_df)
    if fits_broadcast(lookup_df, variable_bytes):
        return df.join(broadcast(lookup_df), join_key, how)
    # Without the hint, Spark would rely on its own size estimate, which can be far too low.
    return HotGroups.find(df, [join_key]).join(
        df, lookup_df.hint("merge"), salt_column, how
    )


def join_as_struct(
    docs: DataFrame, join_key: Column, lookup_df: DataFrame, variable_bytes: str = "0"
) -> tuple[DataFrame, str]:
    """Left-join ``lookup_df`` on its ``key`` column, adding the matching row as a struct (null if unmatched).

    Returns the joined DataFrame and the struct column's name. The lookup table is checkpointed and sized. A small one
    is broadcast to avoid shuffling the texts; a large one uses a sort-merge join, whose skewed partitions Spark splits.
    """
    # Projecting the key as its own column lets Spark prune the text column if nothing else needs it.
    keyed_df = docs.withColumn(key_col := unused_column_name(docs), join_key)
    struct_col = unused_column_name(keyed_df)
    lookup_df = checkpoint(lookup_df)
    strategy = "broadcast" if fits_broadcast(lookup_df, variable_bytes) else "merge"
    struct_df = lookup_df.select(struct("*").alias(struct_col)).hint(strategy)
    return (
        keyed_df.join(struct_df, col(key_col) == col(struct_col)["key"], "left").drop(
            key_col
        ),
        struct_col,
    )


def decode_utf8(texts: pa.Array) -> Iterator[str]:
    """Lazily decode a ``to_utf8`` column to strings. Invalid bytes become replacement characters."""
    return (text.as_py().decode(errors="replace") for text in texts)


def to_record_batch(rows: Iterable[Sequence], schema: pa.Schema) -> pa.RecordBatch:
    """Convert row tuples to an Arrow record batch."""
    columns = list(zip(*rows, strict=True)) or [()] * len(schema)
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)
