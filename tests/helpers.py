"""Test helpers for building small inputs, reading published results and comparing tables."""

import json
import math
import tracemalloc
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskfold.sources.tables import SCHEMAS
from riskfold.sql_definitions import load_sql_definition


@contextmanager
def session_setting(spark: SparkSession, key: str, value: int) -> Iterator[None]:
    """Temporarily override a Spark session config value."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def simulate_executor_loss(spark: SparkSession) -> None:
    """Simulate executor loss by discarding all cached blocks and shuffle output."""
    spark.catalog.clearCache()
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def run_sql_definition(name: str, data_dir: str | Path) -> pa.Table:
    """Run a job's SQL definition in DuckDB against the tables in ``data_dir``."""
    return run_duckdb_query(load_sql_definition(name), data_dir)


def run_duckdb_query(query: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in (Path(data_dir) / f"{table}.parquet" for table in SCHEMAS):
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        return pa.table(connection.sql(query))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding."""
    assert actual.column_names == expected.column_names
    assert list(map(_normalize_type, actual.schema.types)) == list(
        map(_normalize_type, expected.schema.types)
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        diffs = {
            name: (value, expected_row[name])
            for name, value in row.items()
            if not _values_match(value, expected_row[name])
        }
        assert not diffs, f"(actual, expected) = {diffs} in {row}"


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named input table's schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def write_table(data_dir: Path, name: str, rows: Iterable[Mapping]) -> str:
    """Append rows to an input table as a new Parquet part file and return the data directory."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )
    return str(data_dir)


def make_dataframe(spark: SparkSession, **columns: Iterable) -> DataFrame:
    """Build a DataFrame from equal-length columns plus a zero-based ``row_id``. ``label`` and ``fold`` use int32."""
    types = {"label": pa.int32(), "fold": pa.int32()}
    arrays = {
        name: pa.array(values, types.get(name)) for name, values in columns.items()
    }
    n_rows = len(next(iter(arrays.values())))
    return spark.createDataFrame(pa.table({"row_id": np.arange(n_rows), **arrays}))


def make_feature_dataframe(
    spark: SparkSession, x: np.ndarray, **columns: Iterable
) -> DataFrame:
    """Call ``make_dataframe`` with the columns of matrix ``x`` added as features ``x0``, ``x1`` and so on."""
    return make_dataframe(
        spark, **columns, **{f"x{i}": values for i, values in enumerate(x.T)}
    )


def as_pandas(df: DataFrame, *sort_columns: str) -> pd.DataFrame:
    """Collect ``df`` as a pandas DataFrame sorted by the given columns."""
    return df.toArrow().to_pandas().sort_values(list(sort_columns), ignore_index=True)


def as_tuples(df: DataFrame) -> list[tuple]:
    """Collect ``df`` as a sorted list of tuples, nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def collect_column(df: DataFrame, name: str) -> list:
    """Collect the values of one column, ordered by ``row_id``."""
    return [
        value
        for _, value in sorted(
            df.select("row_id", name).collect(), key=lambda row: row.row_id
        )
    ]


def published(output_dir: Path, name: str) -> pd.DataFrame | dict:
    """Read the latest version of a published result in any supported format."""
    version_dir = max((output_dir / name).glob("v*"))
    if (version_dir / "document.json").exists():
        return json.loads((version_dir / "document.json").read_text(encoding="utf-8"))
    readers = {
        ".csv": pd.read_csv,
        ".parquet": pd.read_parquet,
        ".json": lambda path: pd.read_json(path, lines=True),
    }
    parts = [readers[path.suffix](path) for path in sorted(version_dir.rglob("part-*"))]
    return pd.concat(
        [part for part in parts if len(part)] or parts[:1], ignore_index=True
    )


def reference_roc_auc(labels: Iterable[int], scores: Iterable[float]) -> float:
    """Compute ROC AUC from the rank sum of the positive examples."""
    is_positive = np.asarray(labels) == 1
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def _normalize_type(kind: pa.DataType) -> str:
    return f"list of {kind.value_type}" if pa.types.is_list(kind) else str(kind)


def _sorted_rows(table: pa.Table) -> list[dict]:
    non_float_columns = [
        field.name for field in table.schema if not pa.types.is_floating(field.type)
    ]
    return sorted(
        table.to_pylist(),
        key=lambda row: [str(row[name]) for name in non_float_columns],
    )


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=2e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def measure_peak_memory(action: Callable[[], object]) -> int:
    """Return the peak additional bytes allocated by Python objects and NumPy arrays while ``action`` runs."""
    tracemalloc.start()
    try:
        action()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
