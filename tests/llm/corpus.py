"""Synthetic text and documents for the corpus tests."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskfold.runtime import create_local_frame

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
SYLLABLES = {
    "en": "th he in er an re on at en nd ing ed ly wh".split(),
    "de": "sch ein ung keit ch ü ß ver ge be lich tz".split(),
    "ru": "ст но то на ен ов ни ра во ко ый ся".split(),
    "fi": "kää yy ssa lla ää kk uu jä öö ppa mm oi".split(),
    "el": "ου το αι ης ων κα πο με τη να".split(),
    "hi": "का मे सी रा ने ती".split(),
    "mr": "कु मो सू रि नौ तै".split(),
}
# Names that the operators use for temporary columns, plus one that requires quoting.
CLASHING_COLUMNS = (
    "key",
    "id",
    "row",
    "count",
    "size",
    "slot",
    "site",
    "draw",
    "label",
    "window",
    "_work0",
    "_WORK1",
    "a.b",
)


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    """Generate words of one to three syllables, using Zipf weights that favor syllables listed earlier."""
    rng = random.Random(f"{lang} {seed}")
    syllables = SYLLABLES[lang]
    weights = [1 / rank for rank in range(1, len(syllables) + 1)]
    return " ".join(
        "".join(rng.choices(syllables, weights, k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` rows, with optional ``lang`` and ``source``."""
    return create_local_frame(
        spark,
        [(*row, *(None, None, "en", "web")[len(row) :]) for row in rows],
        DOCUMENTS_SCHEMA,
    ).coalesce(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add each of ``CLASHING_COLUMNS`` with its own name as a literal value."""
    return df.select("*", *(lit(name).alias(name) for name in CLASHING_COLUMNS))


def preserves_clashing_columns(df: DataFrame) -> bool:
    """Return whether all ``CLASHING_COLUMNS`` still hold their original values."""
    return set(
        map(tuple, df.select(*(f"`{name}`" for name in CLASHING_COLUMNS)).collect())
    ) == {CLASHING_COLUMNS}


def run_duckdb_table_query(query: str, data_dir: str, table: str) -> pa.Table:
    """Run a DuckDB query against a single table in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.read_parquet(str(Path(data_dir) / f"{table}.parquet")).create_view(
            table
        )
        return pa.table(connection.sql(query))


def uses_python_workers(df: DataFrame) -> bool:
    """Return whether the physical plan of ``df`` requires Python workers on the executors."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("EvalPython", "InArrow", "InPandas"))
