"""A sharded Parquet table with one row per key and support for upserts.

Upserts append new *parts* to the affected shards, and parts are merged on read, so the amount written is roughly the
size of the input. When a shard has too many parts, its newest parts are compacted, extending back as far as their
combined size is at least that of the preceding part. Each row is therefore rewritten only a logarithmic number of
times. A small manifest tracks the active parts, so a failed upsert leaves the table unchanged. Assumes a single writer.
"""

import json
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from riskfold.functions.sql import names
from riskfold.operators.frames import aggregate
from riskfold.runtime import create_local_frame
from riskfold.sources.outputs import OutputFolder

MAX_SHARDS = 1024
MAX_PARTS = 8
_SHARD = "shard"
_MANIFEST = "_shards.json"


class _Part(NamedTuple):
    folder: str
    n_bytes: int


@dataclass(frozen=True)
class KeyedTable:
    """A sharded, merge-on-read Parquet table where an upsert appends only the changed rows.

    ``shard_by`` lists SQL expressions over the key; keys that are updated together should have the same values for
    them. ``resolve`` deduplicates existing and new rows to one per key. If it is insensitive to row order and
    duplicates, upserts are order-independent and idempotent, so a batch can safely be retried after a failure.

    Versions written by this instance are deleted once they are no longer referenced. Versions from earlier runs
    are never deleted; use ``unused_versions`` to list them.
    """

    output: OutputFolder
    name: str
    schema: StructType
    shard_by: Sequence[str]
    resolve: Callable[[DataFrame], DataFrame] = lambda df: df.distinct()
    _written: set[str] = field(default_factory=set, init=False)

    def shards_of(self, df: DataFrame) -> set[str]:
        """Return the shards that the rows of ``df`` map to."""
        return {
            f"{_SHARD}={row[_SHARD]}"
            for row in df.selectExpr(self._shard_column).distinct().collect()
        }

    def read(self, shards: Collection[str] | None = None) -> DataFrame:
        """Read the current rows, optionally limited to ``shards``. The result is empty before the first write."""
        selected = self._parts(shards)
        compacted_df = self._load(p for p in selected if len(p) == 1)
        unmerged = [p for p in selected if len(p) > 1]
        return (
            compacted_df.unionByName(self.resolve(self._load(unmerged)))
            if unmerged
            else compacted_df
        )

    def read_groups(self, df: DataFrame, group_expr: str) -> DataFrame:
        """Read the current rows that match any row of ``df`` on ``group_expr``, which must determine the shard."""
        stored_df = self._load(self._parts(self.shards_of(df)))
        join_key = f"{group_expr} AS _group"
        matched_df = stored_df.selectExpr("*", join_key).join(
            df.selectExpr(join_key).distinct(), "_group", "semi"
        )
        return self.resolve(matched_df.drop("_group"))

    def upsert(self, updates_df: DataFrame) -> None:
        """Upsert ``updates_df``, then compact any shard with more than ``MAX_PARTS`` parts."""
        manifest = self._publish(self.resolve(updates_df), self._manifest())
        if starts := {
            shard: _first_to_compact(parts)
            for shard, parts in manifest.items()
            if len(parts) > MAX_PARTS
        }:
            df = self._load(manifest[shard][start:] for shard, start in starts.items())
            self._publish(
                self.resolve(df),
                {
                    shard: parts[: starts.get(shard)]
                    for shard, parts in manifest.items()
                },
            )

    def replace_shards(self, df: DataFrame, shards: Collection[str]) -> None:
        """Overwrite the given ``shards`` with ``df``."""
        self._publish(
            df,
            {
                shard: parts
                for shard, parts in self._manifest().items()
                if shard not in shards
            },
        )

    def unused_versions(self) -> list[str]:
        """Return the paths of versions that the table no longer references."""
        return _unreferenced_versions(
            list(self.output.published(self.name))[1:], self._manifest()
        )

    def _publish(
        self, df: DataFrame, manifest: dict[str, list[_Part]]
    ) -> dict[str, list[_Part]]:
        """Publish a version with the parts in ``manifest`` plus one new part for each shard in ``df``."""
        fs = self.output.files

        def write_version(path: str) -> None:
            # Rebalancing writes one file per small shard and splits large shards across as many tasks as needed.
            sharded_df = df.selectExpr(*self.schema.names, self._shard_column).hint(
                "rebalance", _SHARD
            )
            sharded_df.write.parquet(path, partitionBy=_SHARD)
            for shard in (
                name for name in fs.children(path) if name.startswith(_SHARD)
            ):
                part = _Part(
                    f"{path.rpartition('/')[2]}/{shard}", fs.size(f"{path}/{shard}")
                )
                manifest.setdefault(shard, []).append(part)
            fs.write_text(f"{path}/{_MANIFEST}", json.dumps(manifest))

        current_path = self.output.publish(self.name, write_version)
        for path in _unreferenced_versions(self._written, manifest):
            fs.remove(path)
            self._written.remove(path)
        self._written.add(current_path)
        return manifest

    @property
    def _shard_column(self) -> str:
        return f"pmod(xxhash64({', '.join(f'bigint({expr})' for expr in self.shard_by)}), {MAX_SHARDS}) AS {_SHARD}"

    def _manifest(self) -> dict[str, list[_Part]]:
        """Load the manifest, which maps each shard to its active parts, oldest first."""
        latest_path = self.output.latest(self.name)
        raw_manifest = (
            json.loads(self.output.files.read_text(f"{latest_path}/{_MANIFEST}"))
            if latest_path
            else {}
        )
        return {
            shard: [_Part(*part) for part in parts]
            for shard, parts in raw_manifest.items()
        }

    def _parts(self, shards: Collection[str] | None) -> list[list[_Part]]:
        return [
            parts
            for shard, parts in self._manifest().items()
            if shards is None or shard in shards
        ]

    def _load(self, shard_parts: Iterable[list[_Part]]) -> DataFrame:
        spark = self.output.spark
        paths = [
            f"{self.output.path}/{self.name}/{part.folder}"
            for parts in shard_parts
            for part in parts
        ]
        return (
            spark.read.schema(self.schema).parquet(*paths)
            if paths
            else create_local_frame(spark, [], self.schema)
        )


def _first_to_compact(parts: Sequence[_Part]) -> int:
    sizes = [part.n_bytes for part in parts]
    return next(
        (i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])),
        len(sizes) - 2,
    )


def _unreferenced_versions(
    version_paths: Iterable[str], manifest: dict[str, list[_Part]]
) -> list[str]:
    referenced = {
        part.folder.partition("/")[0] for parts in manifest.values() for part in parts
    }
    return [path for path in version_paths if path.rpartition("/")[2] not in referenced]


def keep_latest(
    keys: Sequence[str], order_by: Sequence[str], **agg_exprs: str
) -> Callable[[DataFrame], DataFrame]:
    """Build a ``resolve`` function that keeps the row with the greatest ``order_by`` values for each key.

    Columns named in ``agg_exprs`` are instead computed with the given aggregate over all rows for the key.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        value_cols = names(
            name for name in df.columns if name not in (*keys, *agg_exprs)
        )
        latest = aggregate(
            df,
            keys,
            {
                "latest": f"max_by(struct({value_cols}), struct({names(order_by)}))",
                **agg_exprs,
            },
        )
        return latest.selectExpr(*keys, "latest.*", *agg_exprs)

    return deduplicate
