"""Mix sources to target weights by balanced sampling of whole documents.

A source's sampling rate is its target divided by its size. The integer part is the guaranteed number of copies of each
document, and the cube method (see ``cube``) selects the documents that get an extra copy. Sources are hash-partitioned
into small blocks. The flight phase leaves at most two documents undecided per block. These are regrouped for another
flight phase, until only the last two of a source reach the landing phase. No task therefore holds more than one block,
however large the source.
"""

import math
import random
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    lit,
    regexp_count,
    struct,
)

from riskfold.llm.cube import SamplingBlock
from riskfold.llm.rows import join_as_struct, column, row_key, unused_column_name
from riskfold.runtime import SEED, checkpoint, collect_at_most, create_local_frame

# Limits the list of sources, which is collected and broadcast. Exceeding it raises an error.
MAX_SOURCES = 200_000

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SOURCE_RATE_SCHEMA = "source string, source_size bigint, target double, certain int, chance double, n_blocks bigint"

type Source = str | None


@dataclass(frozen=True)
class MixConfig:
    """Configuration for the composition and size of a mix.

    ``weights`` is either a mapping from source to weight (0 if missing), or a callable that returns the weights for the
    list of all sources, sorted by code point with null last. A budget of ``volume`` times the corpus word count is
    allocated by weight. Each source is capped at ``max_epochs`` times its size, and any excess is redistributed among
    the others.
    """

    weights: Mapping[Source, float] | Callable[[list[Source]], Sequence[float]]
    volume: float = 1.0
    max_epochs: float = 2.0
    seed: int = SEED
    block_documents: int = 2_048

    def __post_init__(self):
        if self.volume < 0 or self.max_epochs < 0 or self.block_documents < 4:
            raise ValueError(
                "Volume and epochs must not be negative, and a block has at least four documents"
            )

    def targets(self, sizes: Mapping[Source, int]) -> dict[Source, Fraction]:
        """Return the exact target word count for each source, given the source sizes."""
        sources = sorted(sizes, key=lambda source: (source is None, source))
        raw_weights = (
            self.weights(sources)
            if callable(self.weights)
            else [self.weights.get(name, 0) for name in sources]
        )
        if not all(0 <= weight < math.inf for weight in raw_weights):
            raise ValueError("Weights must be finite and not negative")
        weights = {
            source: Fraction(weight)
            for source, weight in zip(sources, raw_weights, strict=True)
            if weight
        }
        targets = dict.fromkeys(sources, Fraction(0))
        words_left = Fraction(self.volume) * sum(sizes.values())
        weight_left = sum(weights.values())
        for source in sorted(
            weights, key=lambda source: sizes[source] / weights[source]
        ):
            targets[source] = min(
                words_left * weights[source] / weight_left,
                Fraction(self.max_epochs) * sizes[source],
            )
            words_left = words_left - targets[source]
            weight_left = weight_left - weights[source]
        return targets


def plan_mix(
    docs: DataFrame,
    mix: MixConfig,
    source_column: str = "source",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the sampling plan, with one row per input row.

    The columns are the id, ``size`` in words, ``source_size``, the source's ``target``, words ``taken``, ``copies`` and
    the ``source`` as a string. Each source's word count is within one document of its target, and its document count is
    within two of the expected value. The result depends on the rows and the seed, not on row order or partitioning.

    Null is treated as a regular source. Null and blank texts have size 0, long texts are never truncated, and a source
    without words gets no copies. Rows with the same id, text and source each count towards the totals, but are sampled
    as one unit. Empty input gives an empty result.
    """
    doc_sizes = _compute_document_sizes(docs, source_column, id_column, text_column)
    source_rates = _compute_sampling_rates(doc_sizes, mix)
    planned, copies_column = _with_copies(
        doc_sizes, col("key"), doc_sizes, source_rates, mix
    )
    return planned.join(
        source_rates, col("key.source").eqNullSafe(col("source"))
    ).select(
        col("key.row.id").alias(id_column),
        "size",
        "source_size",
        "target",
        (col("size") * col(copies_column)).alias("taken"),
        col(copies_column).alias("copies"),
        "source",
    )


def apply_mix(
    docs: DataFrame,
    mix: MixConfig,
    source_column: str = "source",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the mixed corpus, with each row repeated unchanged for the number of copies ``plan_mix`` assigns it."""
    doc_sizes = _compute_document_sizes(docs, source_column, id_column, text_column)
    join_key = _unit_key(source_column, id_column, text_column)
    planned, copies_column = _with_copies(
        docs, join_key, doc_sizes, _compute_sampling_rates(doc_sizes, mix), mix
    )
    return planned.withColumn(
        copies_column, explode(array_repeat(lit(0), col(copies_column)))
    ).drop(copies_column)


def _unit_key(source_column: str, id_column: str, text_column: str) -> Column:
    return struct(
        column(source_column).cast("string").alias("source"),
        row_key(id_column, text_column).alias("row"),
    )


def _compute_document_sizes(
    docs: DataFrame, source_column: str, id_column: str, text_column: str
) -> DataFrame:
    size = coalesce(regexp_count(column(text_column), lit(_WORD_PATTERN)), lit(0)).cast(
        "bigint"
    )
    return checkpoint(
        docs.select(
            _unit_key(source_column, id_column, text_column).alias("key"),
            size.alias("size"),
        )
    )


def _compute_sampling_rates(doc_sizes: DataFrame, mix: MixConfig) -> DataFrame:
    """Return each source's target, guaranteed copies (``certain``), extra-copy probability (``chance``) and block count."""
    totals = collect_at_most(
        doc_sizes.groupBy("key.source").agg(F.sum("size"), F.count("*")),
        MAX_SOURCES,
        "sources",
    )
    targets = mix.targets({source: size for source, size, _ in totals})
    rates = []
    for source, size, n_rows in totals:
        base_copies, extra_copy_prob = divmod(targets[source] / max(size, 1), 1)
        n_blocks = math.ceil(n_rows / mix.block_documents)
        rates.append(
            (
                source,
                size,
                float(targets[source]),
                base_copies,
                float(extra_copy_prob),
                n_blocks,
            )
        )
    return broadcast(
        create_local_frame(doc_sizes.sparkSession, rates, _SOURCE_RATE_SCHEMA)
    )


def _with_copies(
    docs: DataFrame,
    join_key: Column,
    doc_sizes: DataFrame,
    source_rates: DataFrame,
    mix: MixConfig,
) -> tuple[DataFrame, str]:
    """Add a copy count column to ``docs`` and return the result with the name of that column."""
    flagged, copies_column = join_as_struct(
        docs, join_key, _sample_extra_copies(doc_sizes, source_rates, mix)
    )
    rate_column = unused_column_name(flagged)
    with_rates = flagged.join(
        source_rates.select(struct("*").alias(rate_column)),
        join_key["source"].eqNullSafe(col(rate_column)["source"]),
    )
    return (
        with_rates.withColumn(
            copies_column,
            col(rate_column)["certain"] + isnotnull(copies_column).cast("int"),
        ).drop(rate_column),
        copies_column,
    )


def _sample_extra_copies(
    doc_sizes: DataFrame, source_rates: DataFrame, mix: MixConfig
) -> DataFrame:
    """Return the keys of the documents selected for one copy beyond the guaranteed number."""
    units = doc_sizes.groupBy("key", "size").agg(F.count("*").alias("n_rows"))
    undecided = units.join(
        source_rates.filter("chance > 0"), col("key.source").eqNullSafe(col("source"))
    ).selectExpr(
        "* EXCEPT (source_size, target, certain)",
        f"xxhash64({mix.seed}L, key) AS draw",
        "pmod(draw, n_blocks) AS block",
    )
    fan_in = mix.block_documents // 2
    selected_keys = doc_sizes.select("key").limit(0)
    for level in count():
        updated = checkpoint(
            undecided.groupBy("source", "block").applyInArrow(
                _make_flight_phase(level), undecided.schema
            )
        )
        selected_keys = selected_keys.union(updated.filter("chance = 1").select("key"))
        undecided = updated.filter("chance > 0 AND chance < 1").withColumns(
            {
                "block": expr(f"block DIV {fan_in}"),
                "n_blocks": expr(f"(n_blocks + {fan_in - 1}) DIV {fan_in}"),
            }
        )
        if undecided.isEmpty():
            return selected_keys


def _make_flight_phase(level: int) -> Callable[[pa.Table], pa.Table]:
    def sample_block(units: pa.Table) -> pa.Table:
        units = units.sort_by([("size", "descending"), ("draw", "ascending")])
        doc_counts = units["n_rows"].to_numpy()
        word_counts = doc_counts * units["size"].to_numpy()
        rng = random.Random(f"{level} {units['draw'][0].as_py()}")
        block = SamplingBlock(
            units["chance"].to_pylist(), doc_counts.tolist(), word_counts.tolist(), rng
        )
        block.fly()
        if units["n_blocks"][0].as_py() == 1:
            block.land()
        column_index = units.column_names.index("chance")
        return units.set_column(
            column_index, units.field(column_index), pa.array(block.chances)
        )

    return sample_block
