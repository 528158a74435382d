"""Shard assignment using Maglev consistent hashing (Eisenbud et al., 2016).

Each shard has its own permutation of the slots in a prime-sized lookup table, and shards claim their next free slot
in round-robin order. Slot counts therefore differ by at most one, and adding or removing a shard reassigns few slots
other than its own. A row's key is hashed to a slot, so assigning its shard takes one lookup in the broadcast table,
with no shuffle and no dependency on other rows.
"""

import hashlib
import math
from collections.abc import Iterator, Mapping, Sequence
from itertools import cycle, islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, struct, xxhash64

from riskfold.llm.rows import column, unused_column_name
from riskfold.runtime import create_local_frame

DEFAULT_SLOTS = 65_537
# Caps the size of the lookup table, which is built on the driver and broadcast.
MAX_SLOTS = 1_000_003

type Shards = int | Mapping[int, int]


def build_lookup_table(shards: Shards, n_slots: int = DEFAULT_SLOTS) -> list[int]:
    """Return the shard id assigned to each slot.

    ``shards`` is a shard count or a mapping of shard id to weight (slots claimed per round). At least 100 slots per
    unit of weight keep the shares within 1% of their targets. Keep ``n_slots`` fixed when the shards change.
    """
    weights = dict.fromkeys(range(shards), 1) if isinstance(shards, int) else shards
    if not 2 <= n_slots <= MAX_SLOTS or any(
        n_slots % factor == 0 for factor in range(2, math.isqrt(n_slots) + 1)
    ):
        raise ValueError(f"The number of slots must be a prime of at most {MAX_SLOTS}")
    if not weights or min(weights.values()) < 1 or sum(weights.values()) > n_slots:
        raise ValueError(
            "There must be shards, each with at least one turn, and no more turns than slots"
        )
    permutations = {shard: _slot_permutation(shard, n_slots) for shard in weights}
    schedule = [shard for shard in sorted(weights) for _ in range(weights[shard])]
    slot_to_shard: dict[int, int] = {}
    for shard in islice(cycle(schedule), n_slots):
        slot_to_shard[
            next(slot for slot in permutations[shard] if slot not in slot_to_shard)
        ] = shard
    return [slot_to_shard[slot] for slot in range(n_slots)]


def assign_shards(
    df: DataFrame,
    shards: Shards,
    key_columns: Sequence[str] = ("doc_id",),
    n_slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Add a ``shard`` column determined only by each row's key.

    Rows with equal keys, including duplicate rows, share a shard; null is a valid key. No other column is read, so
    texts may be null or of any length. Empty input gives an empty result.
    """
    entry_col = unused_column_name(df)
    lookup_df = create_local_frame(
        df.sparkSession,
        enumerate(build_lookup_table(shards, n_slots)),
        "slot bigint, shard int",
    )
    slot = pmod(xxhash64(*map(column, key_columns)), lit(n_slots))
    joined_df = df.join(
        broadcast(lookup_df.select(struct("*").alias(entry_col))),
        slot == col(entry_col)["slot"],
        "left",
    )
    return joined_df.withColumn("shard", col(entry_col)["shard"]).drop(entry_col)


def rebalance_by_shard(sharded_df: DataFrame) -> DataFrame:
    """Repartition rows by ``shard``. Spark splits any shard that is too large for one task."""
    return sharded_df.hint("rebalance", "shard")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write sharded rows as Parquet, partitioned into ``shard=<number>`` directories. Fails if ``path`` exists."""
    rebalance_by_shard(sharded_df).write.partitionBy("shard").parquet(path)


def _slot_permutation(shard: int, n_slots: int) -> Iterator[int]:
    """Return all slots in the shard's preference order. Any stride covers every slot because ``n_slots`` is prime."""
    digest = hashlib.sha256(str(shard).encode()).digest()
    offset = int.from_bytes(digest[:8]) % n_slots
    stride = 1 + int.from_bytes(digest[8:16]) % (n_slots - 1)
    return ((offset + step * stride) % n_slots for step in range(n_slots))
