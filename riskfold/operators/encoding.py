"""Index and one-hot encoding of categorical columns."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import DataFrame

from riskfold.columns import CATEGORICAL_COLUMNS, require_columns
from riskfold.functions.sql import alias_expressions, array_literal, quoted, string
from riskfold.operators.frames import aggregate, with_columns, with_many_columns
from riskfold.operators.ordering import running_sums
from riskfold.operators.skew import slice_hot_groups
from riskfold.operators.steps import FittedStep, Step, fold_index, per_fold, with_fold
from riskfold.runtime import new_shared_path

# Sentinel for missing values. Categories not seen in training share its code.
MISSING = "-1"

# Vocabularies with more total entries than this are stored in a lookup table and joined instead of inlined.
MAX_INLINE_ENTRIES = 5_000

_MAX_BRANCHES = 16
_INTEGRAL_TYPES = ("tinyint", "smallint", "int", "bigint")


def vocabulary_index(
    vocabularies: Sequence[Sequence[str]], column: str, column_type: str
) -> str:
    """Build SQL for a value's zero-based index in the vocabulary of the row's fold, or null if it is absent."""
    is_integral = column_type in _INTEGRAL_TYPES
    value_expr = quoted(column) if is_integral else f"string({quoted(column)})"
    fold_lookups = [
        {text: index for index, text in enumerate(vocab)} for vocab in vocabularies
    ]
    categories = [
        text
        for text in dict.fromkeys(chain(*vocabularies))
        if not is_integral or _is_whole_number(text)
    ]
    keys = categories if is_integral else list(map(string, categories))
    index_exprs = [
        per_fold([lookup.get(text) for lookup in fold_lookups], "int")
        for text in categories
    ]
    if not categories:
        return "int(NULL)"
    if len(categories) <= _MAX_BRANCHES:
        return f"CASE {value_expr} {' '.join(map('WHEN {} THEN {}'.format, keys, index_exprs))} END"
    lookup_array = array_literal(
        (lookup.get(text) for text in categories for lookup in fold_lookups), "int"
    )
    key_index = f"(array_position(array({', '.join(keys)}), {value_expr}) - 1)"
    return f"get({lookup_array}, int({key_index} * {len(fold_lookups)} + {fold_index(len(fold_lookups))}))"


def _is_whole_number(text: str) -> bool:
    """Check for a canonical integer string. Comparing integers is cheaper than casting them to strings."""
    return text.removeprefix("-").isdecimal() and str(int(text)) == text


@dataclass(eq=False)
class Vocabulary(FittedStep):
    """Replaces each value with its index in the column's vocabulary, or null if it is out of vocabulary.

    ``sizes`` and ``missing_at`` hold the vocabulary size and the index of the missing-value sentinel per column
    and fold. Entries are held in ``texts`` or, if there are too many to inline, in the Parquet ``table``.
    """

    sizes: dict[str, list[int]]
    missing_at: dict[str, list[int | None]]
    texts: dict[str, list[list[str]]] | None = None
    table: str | None = None

    @classmethod
    def learn(
        cls,
        rows: DataFrame,
        columns: Sequence[str],
        numeric_order: bool,
        reserve_missing: bool,
        **options,
    ):
        """Fit a vocabulary of each column's distinct non-null values, sorted numerically or lexicographically."""
        dtypes = dict(rows.dtypes)
        common_type = (
            "bigint"
            if all(dtypes[name] in _INTEGRAL_TYPES for name in columns)
            else "string"
        )
        cast_exprs = ", ".join(f"{common_type}({quoted(name)})" for name in columns)
        unpivoted_df = with_fold(rows).selectExpr(
            "fold", f"posexplode(array({cast_exprs})) AS (position, value)"
        )
        entries_df = unpivoted_df.distinct().selectExpr(
            "fold", "position", "string(value) AS text"
        )
        entries = entries_df.limit(MAX_INLINE_ENTRIES + 1).collect()
        if len(entries) > MAX_INLINE_ENTRIES:
            return cls(
                **_stored_entries(entries_df, columns, numeric_order, reserve_missing),
                **options,
            )
        return cls(
            **_inline_entries(entries, columns, numeric_order, reserve_missing),
            **options,
        )

    def _transform(self, rows: DataFrame) -> DataFrame:
        require_columns(rows, self.sizes, "category encoding")
        if self.table is None:
            dtypes = dict(rows.dtypes)
            index_exprs = {
                name: vocabulary_index(vocabs, name, dtypes[name])
                for name, vocabs in self.texts.items()
            }
            return with_many_columns(rows, index_exprs)
        columns = rows.columns
        vocab_df = rows.sparkSession.read.parquet(self.table)
        for position, (name, sizes) in enumerate(self.sizes.items()):
            # Both join inputs come directly from a shuffle, so AQE can split skewed partitions.
            lookup = vocab_df.filter(f"position = {position}").selectExpr(
                "fold - 1 AS _fold", "text AS _text", "_code"
            )
            keyed = rows.selectExpr(
                "*",
                f"{fold_index(len(sizes))} AS _fold",
                f"string({quoted(name)}) AS _text",
            )
            rows = with_columns(
                keyed.join(lookup, ["_fold", "_text"], "left"), {name: "_code"}
            ).select(*columns)
        return rows


def _inline_entries(
    entries: list, columns: Sequence[str], numeric_order: bool, reserve_missing: bool
) -> dict:
    n_folds = max((row.fold for row in entries), default=1)
    values = {
        name: [{MISSING} if reserve_missing else set() for _ in range(n_folds)]
        for name in columns
    }
    for fold, position, text in entries:
        if text is not None:
            values[columns[position]][fold - 1].add(text)
    vocabs = {
        name: [
            sorted(vocab, key=int if numeric_order else str) for vocab in values[name]
        ]
        for name in columns
    }
    return {
        "texts": vocabs,
        "sizes": {name: [len(vocab) for vocab in vocabs[name]] for name in columns},
        "missing_at": {
            name: [
                vocab.index(MISSING) if MISSING in vocab else None
                for vocab in vocabs[name]
            ]
            for name in columns
        },
    }


def _stored_entries(
    entries: DataFrame,
    columns: Sequence[str],
    numeric_order: bool,
    reserve_missing: bool,
) -> dict:
    spark = entries.sparkSession
    keys = ["fold", "position"]
    if reserve_missing:
        entries = entries.selectExpr(
            *keys, f"explode(array(text, '{MISSING}')) AS text"
        ).distinct()
    entries = entries.filter("text IS NOT NULL").selectExpr(
        "*", f"{'bigint(text)' if numeric_order else 'text'} AS key"
    )
    indexed_df = running_sums(
        slice_hot_groups(entries, keys, "key"), keys, "key", {"number": "1"}
    )
    table_path = new_shared_path(spark, "vocabulary")
    indexed_df.selectExpr(*keys, "text", "int(number - 1) AS _code").write.parquet(
        table_path, partitionBy="position"
    )
    agg_exprs = {
        "size": "count(*)",
        "missing_at": f"max(IF(text = '{MISSING}', _code, NULL))",
    }
    vocab_stats = aggregate(spark.read.parquet(table_path), keys, agg_exprs).collect()
    n_folds = max(row.fold for row in vocab_stats)
    sizes, missing_at = (
        {name: [default] * n_folds for name in columns} for default in (0, None)
    )
    for fold, position, size, missing_code in vocab_stats:
        sizes[columns[position]][fold - 1], missing_at[columns[position]][fold - 1] = (
            size,
            missing_code,
        )
    return {"table": table_path, "sizes": sizes, "missing_at": missing_at}


def _fill_missing_categories(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    require_columns(rows, columns, "category encoding")
    dtypes = dict(rows.dtypes)
    fill_exprs = {
        name: (
            f"coalesce({quoted(name)}, {MISSING})"
            if dtypes[name] in _INTEGRAL_TYPES
            else f"coalesce(string({quoted(name)}), '{MISSING}')"
        )
        for name in columns
    }
    return with_columns(rows, fill_exprs)


@dataclass(eq=False)
class CategoryEncoderModel(Vocabulary):
    """Replaces categories with their codes. An unseen value gets the missing code or, if ``strict``, fails the job."""

    strict: bool = False
    count_unseen: bool = False

    def _transform(self, rows: DataFrame) -> DataFrame:
        indexed_df = super()._transform(
            _fill_missing_categories(rows, list(self.sizes))
        )
        exprs = {}
        for name, missing_at in self.missing_at.items():
            error_expr = f"raise_error({string(f'Category not seen in training in column {name}')})"
            fallback = "NULL" if self.strict else per_fold(missing_at, "int")
            can_raise = self.strict or None in missing_at
            exprs[name] = (
                f"coalesce({quoted(name)}, {fallback}, {error_expr if can_raise else 'NULL'})"
            )
        if self.count_unseen:
            exprs["n_unseen"] = " + ".join(
                f"int({quoted(name)} IS NULL)" for name in self.sizes
            )
        return with_columns(indexed_df, exprs)


@dataclass(eq=False)
class CategoryEncoder(Step):
    """Learns zero-based codes for the values of each categorical column, in lexicographic order.

    Unlike ``StringIndexer``, missing and unseen values share the code of ``-1``, which sorts like any other value.
    Without ``reserve_missing``, that code exists only if the training data had a missing value.
    """

    columns: Sequence[str] = CATEGORICAL_COLUMNS
    strict: bool = False
    count_unseen: bool = False
    reserve_missing: bool = True

    def _fit(self, rows: DataFrame) -> CategoryEncoderModel:
        return CategoryEncoderModel.learn(
            _fill_missing_categories(rows, self.columns),
            self.columns,
            numeric_order=False,
            reserve_missing=self.reserve_missing,
            strict=self.strict,
            count_unseen=self.count_unseen,
        )


@dataclass(eq=False)
class OneHotEncoderModel(Vocabulary):
    """Encodes categories as a sparse vector (``n_slots``, ascending ``hot_slots``), or as 0/1 columns if ``dense``."""

    dense: bool = False

    def _transform(self, rows: DataFrame) -> DataFrame:
        df = super()._transform(rows)
        passthrough_cols = [
            quoted(name) for name in df.columns if name not in self.sizes
        ]
        return df.selectExpr(
            *passthrough_cols,
            *alias_expressions(self._indicators() if self.dense else self._slots()),
        )

    def _indicators(self) -> dict[str, str]:
        return {
            f"{name}_{index}": f"double({quoted(name)} <=> {index})"
            for name, sizes in self.sizes.items()
            for index in range(max(sizes))
        }

    def _slots(self) -> dict[str, str]:
        offset, index_exprs = "0", []
        for name, sizes in self.sizes.items():
            index_exprs.append(f"{quoted(name)} + ({offset})")
            offset += f" + {per_fold(sizes, 'int')}"
        return {
            "n_slots": offset,
            "hot_slots": f"array_compact(array({', '.join(index_exprs)}))",
        }


@dataclass(eq=False)
class OneHotEncoder(Step):
    """Learns a one-hot encoding of integer-valued categorical columns. Unseen values are encoded as all zeros."""

    columns: Sequence[str] = CATEGORICAL_COLUMNS
    dense: bool = False

    def _fit(self, rows: DataFrame) -> OneHotEncoderModel:
        return OneHotEncoderModel.learn(
            rows,
            self.columns,
            numeric_order=True,
            reserve_missing=False,
            dense=self.dense,
        )
