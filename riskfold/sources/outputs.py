"""Versioned storage for job outputs."""

import json
import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from riskfold.functions.sql import quoted
from riskfold.runtime import new_shared_path
from riskfold.sources.files import FileSystem

_VERSION = re.compile("v[0-9]+")
_SUCCESS_MARKER = "_PUBLISHED"
_DOCUMENT_FILENAME = "document.json"
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class OutputFolder:
    """A folder of named, versioned outputs on any file system that Spark can write to.

    Each write goes to a new ``<name>/v<number>`` and is committed with a success marker; readers use the latest
    committed version. A rerun therefore supersedes an output without deleting anything, and a job that fails
    mid-write leaves the previous version intact.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.files = FileSystem(spark, self.path)

    @classmethod
    def for_job(
        cls, spark: SparkSession, job_name: str, output_dir: str | None
    ) -> "OutputFolder":
        """Return the output folder at ``output_dir``, defaulting to a new path in the session's shared folder."""
        return cls(spark, output_dir or new_shared_path(spark, job_name))

    def published(self, name: str) -> Iterator[str]:
        """Return the paths of an output's committed versions, newest first."""
        paths = (
            f"{self.path}/{name}/{version}"
            for version in reversed(self._versions(name))
        )
        return (
            path for path in paths if self.files.exists(f"{path}/{_SUCCESS_MARKER}")
        )

    def latest(self, name: str) -> str | None:
        """Return the path of an output's latest committed version, or ``None`` if there is none."""
        return next(self.published(name), None)

    def publish(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Call ``write_fn`` with a new version path, then commit that version and return its path."""
        next_version = (
            max((int(version[1:]) for version in self._versions(name)), default=0) + 1
        )
        path = f"{self.path}/{name}/v{next_version:08d}"
        write_fn(path)
        self.files.write_text(f"{path}/{_SUCCESS_MARKER}", "")
        return path

    def write_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Publish ``df`` as Parquet and return a DataFrame that reads the written files."""
        path = self.publish(
            name, lambda path: df.write.parquet(path, partitionBy=list(partition_by))
        )
        return (
            self.spark.read.schema(df.schema)
            .parquet(path)
            .select(*map(quoted, df.columns))
        )

    def write_csv(self, name: str, df: DataFrame) -> str:
        """Publish ``df`` as CSV with a header."""
        return self.publish(name, lambda path: df.write.csv(path, **_CSV_OPTIONS))

    def write_json_lines(self, name: str, df: DataFrame) -> str:
        """Publish ``df`` as JSON Lines, including null fields."""
        return self.publish(
            name, lambda path: df.write.json(path, ignoreNullFields=False)
        )

    def write_document(self, name: str, content: dict) -> str:
        """Publish a small JSON document, such as settings or a manifest."""
        text = json.dumps(content, ensure_ascii=False, indent=1)
        return self.publish(
            name,
            lambda path: self.files.write_text(f"{path}/{_DOCUMENT_FILENAME}", text),
        )

    def read_table(self, name: str) -> DataFrame:
        """Read the current version of a Parquet output."""
        return self.spark.read.parquet(self._current(name))

    def read_document(self, name: str) -> dict:
        """Read the current version of a JSON document."""
        return json.loads(
            self.files.read_text(f"{self._current(name)}/{_DOCUMENT_FILENAME}")
        )

    def _versions(self, name: str) -> list[str]:
        return [
            child
            for child in self.files.children(f"{self.path}/{name}")
            if _VERSION.fullmatch(child)
        ]

    def _current(self, name: str) -> str:
        path = self.latest(name)
        if path is None:
            raise FileNotFoundError(f"No complete result named {name!r} in {self.path}")
        return path


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that checkpoints a DataFrame as Parquet in a temporary folder, which is deleted on exit."""
    temp_dir = new_shared_path(spark, "scratch")
    counter = count()

    def checkpoint(df: DataFrame) -> DataFrame:
        path = f"{temp_dir}/{next(counter)}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield checkpoint
    finally:
        FileSystem(spark, temp_dir).remove(temp_dir)
