"""Detect benchmark items in a corpus, even where their numbers, names and units were changed.

Both sides are normalised to *templates*: lower-cased words, with a typed placeholder (a *slot*) for each number, name
and unit. Sliding windows over the templates are hashed and joined. Windows that match at the same offset form a *run*,
which aligns each slot of the item with its value in the document. A re-parameterised question substitutes consistently:
a name maps to the same new name throughout. Inconsistent runs only share phrasing and are discarded.

A window that is more than two thirds slots would match any numeric table, so it counts only as a verbatim match or at
an offset anchored by a window within that limit (``wordy``). Every window is also hashed by its literal tokens, which
finds copies regardless of case.

Texts have two tokenisations: token by token, and *joined*, where consecutive names or the words of one number form a
single slot. A substitute may therefore have more or fewer words than the original. Coverage is measured in item tokens,
across all of the item's runs.

Only built-in Spark functions are used. Document windows are generated and pruned with a Bloom filter of the benchmark
windows within one stage. Only those that pass are materialised and joined, whatever the benchmark's size.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat_ws,
    create_map,
    explode,
    expr,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    replace,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from riskfold.llm.bloom import apply_bloom_filter
from riskfold.llm.rows import join_as_struct, column, join_lookup, row_key
from riskfold.runtime import checkpoint

# English number words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, speed, temperature and money.
UNITS = """
    mm cm m km millimeter millimeters centimeter centimeters meter meters metre metres kilometer kilometers kilometre
    kilometres inch inches ft foot feet yd yard yards mile miles
    mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons tonne tonnes
    ml l liter liters litre litres cup cups pint pints quart quarts gallon gallons
    ms sec second seconds min minute minutes h hr hrs hour hours day days week weeks month months year years
    mph kph knots degree degrees celsius fahrenheit kelvin
    cent cents dollar dollars euro euros yen rupee rupees peso pesos usd eur gbp
""".split()

_SCALE_WORDS = "hundred thousand million billion dozen".split()
_BELOW_HUNDRED = [word for word in NUMBER_WORDS if word not in ("zero", *_SCALE_WORDS)]
_ONES = _BELOW_HUNDRED[:9]
_TENS = [word for word in _BELOW_HUNDRED if word.endswith("ty")]

_TOKEN_PATTERN = r"[\p{L}\p{M}]++|[0-9]++(?:[.,][0-9]++)*+"
_CAPITALISED_PATTERN = r"^\p{Lu}.*\p{Ll}"
# Slot type codes. A template stores one of these for each slot, and a hash for every other word.
_NUMBER, _UNIT, _NAME = 1, 2, 3


@dataclass(frozen=True)
class MatchRules:
    """Thresholds for deciding that a document contains a benchmark item.

    Consistent runs must cover ``min_tokens`` of the item's tokens, or ``min_share`` of them if that is less. A run
    is consistent if its conflicting substitutions are at most ``max_conflict_share`` of its slots. An item shorter
    than ``window`` is matched as a whole; one under ``min_item_tokens`` is too short to identify and is ignored.
    """

    window: int = 8
    min_item_tokens: int = 5
    min_tokens: int = 13
    min_share: float = 0.7
    max_conflict_share: float = 0.2

    def __post_init__(self):
        if not 1 <= self.min_item_tokens <= self.window:
            raise ValueError("min_item_tokens must be from 1 to the window")


DEFAULT_RULES = MatchRules()


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: MatchRules = DEFAULT_RULES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document and matching item of ``benchmark`` (``item_id``, ``text``).

    Each row has the document's id, ``item_id``, ``matched_tokens`` out of ``item_tokens``, whether any slot was
    ``reparameterised``, and the document's token ``spans`` (zero-based ``start``, exclusive ``stop``). Punctuation
    and whitespace are ignored, as is the case of a verbatim copy. Null and empty texts on either side never match,
    and long texts are not truncated. Duplicate rows count once, and null ids are preserved. The result is empty if
    either input is empty.
    """
    matches = _compute_matches(docs, benchmark, rules, id_column, text_column)
    return matches.select(col("key.id").alias(id_column), *matches.columns[1:])


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: MatchRules = DEFAULT_RULES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add a ``contaminated`` flag to every row, including duplicates, as defined by ``find_benchmark_matches``.

    Also adds the sorted ``item_ids`` of the matches and whether any was ``reparameterised``.
    """
    matches = _compute_matches(docs, benchmark, rules, id_column, text_column)
    matches_by_doc = matches.groupBy("key").agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        bool_or("reparameterised").alias("reparameterised"),
    )
    joined, match_column = join_as_struct(
        docs,
        row_key(id_column, text_column),
        matches_by_doc,
        "length(string(item_ids))",
    )
    flags = {
        "contaminated": isnotnull(match_column),
        "item_ids": coalesce(col(match_column)["item_ids"], F.array()),
        "reparameterised": coalesce(col(match_column)["reparameterised"], lit(False)),
    }
    return joined.withColumns(flags).drop(match_column)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: MatchRules = DEFAULT_RULES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop rows matched by ``find_benchmark_matches``. Null texts, empty texts and clean duplicates are kept unchanged."""
    contaminated_keys = (
        _compute_matches(docs, benchmark, rules, id_column, text_column)
        .select("key")
        .distinct()
    )
    joined, match_column = join_as_struct(
        docs, row_key(id_column, text_column), contaminated_keys
    )
    return joined.filter(isnull(match_column)).drop(match_column)


def _compute_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: MatchRules,
    id_column: str,
    text_column: str,
) -> DataFrame:
    variants = checkpoint(_build_item_variants(benchmark, rules))
    index = checkpoint(_build_item_windows(variants, rules))
    widths = sorted(index.agg(collect_set("width")).first()[0]) or [rules.window]
    texts = docs.select(
        row_key(id_column, text_column).alias("key"), column(text_column).alias("text")
    )
    doc_windows = checkpoint(
        _slice_window_tokens(
            apply_bloom_filter(
                _explode_window_hashes(_build_templates(texts), widths), index, "window"
            ),
            widths,
        )
    )
    candidate_windows = join_lookup(
        _find_candidate_pairs(doc_windows, index, rules), index, "item", "key"
    )
    runs = _consistent_runs(
        candidate_windows.join(doc_windows.hint("merge"), ["key", "window"]),
        variants,
        rules,
    )
    matches = runs.groupBy("key", "item", "item_tokens").agg(
        expr(
            "size(array_distinct(flatten(collect_set(flatten(aligned.places))))) AS matched_tokens"
        ),
        expr(
            "bool_or(exists(aligned, token -> token.was != token.now)) AS reparameterised"
        ),
        expr("sort_array(collect_set(span)) AS spans"),
    )
    # An enclosing span must start less than one item length earlier, so only nearby spans need checking.
    nearby = "slice(spans, greatest(i + 1 - 2 * item_tokens, 1), 4 * item_tokens)"
    contained = f"exists({nearby}, other -> other != span AND other.start <= span.start AND span.stop <= other.stop)"
    outermost = f"filter(spans, (span, i) -> NOT {contained})"
    return matches.filter(_meets_min_coverage(rules)).selectExpr(
        "key",
        "item.id AS item_id",
        "matched_tokens",
        "item_tokens",
        "reparameterised",
        f"{outermost} AS spans",
    )


def _meets_min_coverage(rules: MatchRules) -> Column:
    return col("matched_tokens") >= least(
        lit(rules.min_tokens), col("item_tokens") * rules.min_share
    )


def _find_candidate_pairs(
    doc_windows: DataFrame, index: DataFrame, rules: MatchRules
) -> DataFrame:
    """Return the (``key``, ``item``) pairs that share enough windows to match, before checking slot consistency.

    Documents with the same set of benchmark windows share a *profile*, which is compared with the items only once.
    This avoids a many-to-many join explosion on phrases that are common to many items and many documents.
    """
    indexed_windows = join_lookup(
        doc_windows.select("key", "window"),
        index.select("window").distinct(),
        "window",
        "key",
    )
    windows_by_doc = indexed_windows.groupBy("key").agg(
        sort_array(collect_set("window")).alias("windows")
    )
    doc_profiles = checkpoint(windows_by_doc.withColumn("profile", xxhash64("windows")))
    profile_windows = doc_profiles.select(
        "profile", explode("windows").alias("window")
    ).distinct()
    strong_hits = profile_windows.join(index.filter("firm").hint("merge"), "window")
    anchored_pairs = strong_hits.filter("wordy").select("profile", "item").distinct()
    weak_windows = join_lookup(
        anchored_pairs, index.filter("NOT firm"), "item", "profile"
    )
    weak_hits = weak_windows.join(
        profile_windows.hint("merge"), ["profile", "window"], "left_semi"
    )
    hits_by_pair = strong_hits.unionByName(weak_hits).groupBy(
        "profile", "item", "item_tokens"
    )
    coverage_sql = (
        "size(array_distinct(flatten(collect_set(sequence(first_token, last_token)))))"
    )
    candidates = hits_by_pair.agg(expr(coverage_sql).alias("matched_tokens")).filter(
        _meets_min_coverage(rules)
    )
    return join_lookup(
        doc_profiles, candidates.select("profile", "item"), "profile", "key"
    ).select("key", "item")


def _build_templates(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with its lower-cased ``tokens``, their ``template``, and the joined tokenisation's ``bounds``."""

    def encode_token(raw_token: Column, token: Column) -> Column:
        starts_with_digit = (token >= "0") & (token < ":")
        return (
            when(starts_with_digit | token.isin(NUMBER_WORDS), _NUMBER)
            .when(token.isin(UNITS), _UNIT)
            .when((raw_token != token) & raw_token.rlike(_CAPITALISED_PATTERN), _NAME)
            .otherwise(xxhash64(token))
        )

    # Normalise the sharp s: upper-casing expands it to "SS", and lower-casing does not restore it.
    text = replace(col("text"), lit("ß"), lit("ss"))
    return (
        texts.withColumn("written", regexp_extract_all(text, lit(_TOKEN_PATTERN), 0))
        .withColumn("tokens", transform("written", lambda word: lower(word)))
        .withColumn("template", zip_with("written", "tokens", encode_token))
        .withColumn(
            "bounds",
            F.filter(_token_bounds(), lambda position: ~_continues_slot(position)),
        )
        .drop("text", "written")
    )


def _token_bounds() -> Column:
    return sequence(lit(0), array_size("template"))


def _continues_slot(position: Column) -> Column:
    """Check whether a token continues the preceding name or number, as in "Mary Jane" or "a hundred and twenty-one"."""

    def token(offset: int) -> Column:
        return get("tokens", position + offset)

    def adds_to_scale(scale_offset: int, addend_offset: int) -> Column:
        # A repeated scale word, as in "one hundred and two hundred", indicates a new number.
        return (
            token(scale_offset).isin(_SCALE_WORDS)
            & token(addend_offset).isin(_BELOW_HUNDRED)
            & ~token(addend_offset + 1).eqNullSafe(token(scale_offset))
        )

    kind = get("template", position)
    prev_kind = get("template", position - 1)
    is_multiplier = token(0).isin(_SCALE_WORDS) & (
        (prev_kind == _NUMBER) | (token(-1) == "a")
    )
    is_addend = (
        (token(-1).isin(_TENS) & token(0).isin(_ONES))
        | adds_to_scale(-1, 0)
        | ((token(-1) == "and") & adds_to_scale(-2, 0))
    )
    return (
        when(kind == _NAME, prev_kind == _NAME)
        .when(kind == _NUMBER, is_multiplier | is_addend)
        .when(prev_kind == _NUMBER, (token(0) == "and") & adds_to_scale(-1, 1))
        .eqNullSafe(True)
    )


def _window_elements(array_column: str, width: int) -> list[Column]:
    return [get(array_column, col("start") + offset) for offset in range(width)]


def _kinds(width: int) -> list[Column]:
    """Return the template values delimited by ``bounds`` from ``start``. A slot takes the type of its last token."""
    return [
        get("template", stop - 1) for stop in _window_elements("bounds", width + 1)[1:]
    ]


def _window_hashes(width: int) -> tuple[Column, Column, Column]:
    """Hash the window at ``start`` by its literal tokens, by its template, and by its joined tokenisation."""
    literal, canonical = (
        xxhash64(lit(width), *_window_elements(array, width))
        for array in ("tokens", "template")
    )
    return literal, canonical, xxhash64(lit(-width), *_kinds(width))


def _explode_window_starts(templates: DataFrame, width: int) -> DataFrame:
    last_start = greatest(size("template") - width, lit(0))
    return templates.withColumn("start", explode(sequence(lit(0), last_start)))


def _explode_window_hashes(templates: DataFrame, widths: Sequence[int]) -> DataFrame:
    hashes = F.array(
        *(window_hash for width in widths for window_hash in _window_hashes(width))
    )
    return _explode_window_starts(templates, min(widths)).select(
        "*", posexplode(hashes).alias("nth", "window")
    )


def _slice_window_tokens(windows: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Reduce each window's text to its own tokens (``now``) and the ``bounds`` of its slots and words."""
    start = col("start")
    is_joined = col("nth") % 3 == 2
    token_bounds = sequence(start, start + max(widths))
    bounds = when(is_joined, F.slice("bounds", start + 1, max(widths) + 1)).otherwise(
        token_bounds
    )
    window_text = concat_ws(
        " ",
        F.slice("tokens", array_min(bounds) + 1, array_max(bounds) - array_min(bounds)),
    )
    return windows.select(
        "key", "start", "window", window_text.alias("now"), bounds.alias("bounds")
    )


def _build_item_variants(benchmark: DataFrame, rules: MatchRules) -> DataFrame:
    """Build both tokenisations of each item as written and, if different, lower-cased so that no names are detected."""
    texts = explode(F.array("text", lower("text")))
    templates = _build_templates(
        benchmark.select(row_key("item_id", "text").alias("item"), texts.alias("text"))
    )
    bounds_by_mode = create_map(lit(False), _token_bounds(), lit(True), "bounds")
    variants = templates.select(
        "item", "tokens", "template", explode(bounds_by_mode).alias("joined", "bounds")
    )
    eligible = variants.filter(size("bounds") > rules.min_item_tokens)
    return eligible.distinct().withColumn(
        "spelling", xxhash64("item", "tokens", "template", "joined")
    )


def _build_item_windows(spellings: DataFrame, rules: MatchRules) -> DataFrame:
    """Build an index with one narrow row per window hash of each variant. ``firm`` hashes match without an anchor."""
    templates = spellings.withColumn(
        "width", least(array_size("bounds") - 1, lit(rules.window))
    )
    widths = range(rules.min_item_tokens, rules.window + 1)
    literal, canonical, joined = (
        coalesce(
            *(
                when(col("width") == width, window_hash)
                for width, window_hash in zip(widths, hashes, strict=True)
            )
        )
        for hashes in zip(*map(_window_hashes, widths), strict=True)
    )
    slot_flags = (
        when(kind.between(_NUMBER, _NAME), 1).otherwise(0)
        for kind in _kinds(rules.window)
    )
    is_anchor = 3 * reduce(operator.add, slot_flags) <= 2 * col("width")
    starts = _explode_window_starts(templates, rules.window).filter(
        "start + width < size(bounds)"
    )
    windows = starts.withColumn(
        "literal", expr("explode(if(joined, array(false), array(false, true)))")
    )
    return windows.select(
        when(col("literal"), literal)
        .when(col("joined"), joined)
        .otherwise(canonical)
        .alias("window"),
        "item",
        "spelling",
        "width",
        col("start").alias("item_start"),
        expr("get(bounds, start) AS first_token"),
        expr("get(bounds, start + width) - 1 AS last_token"),
        size("template").alias("item_tokens"),
        is_anchor.alias("wordy"),
        (is_anchor | col("literal")).alias("firm"),
    )


def _trim_boundary_slots(slots: str) -> str:
    """Build SQL that trims words outside a run from the aligned ``slots`` at its boundaries.

    A heading merges with the name after it, and an excerpt may start in the middle of a name. Neither is a substitution.
    """
    is_run_start, is_run_end = (
        f"NOT (get({slots}, i + {offset}).at <=> s.at + {offset})" for offset in (-1, 1)
    )

    def trim_to(array: str, length: str) -> str:
        return f"slice({array}, if({is_run_start}, -{length}, 1), {length})"

    known_values = (
        f"array_append(filter({slots}, other -> other.was = s.was).now, s.was)"
    )
    doc_length = f"array_min(transform(filter({known_values}, words -> words = {trim_to('s.now', 'size(words)')}), w -> size(w)))"
    item_length = f"size(if(s.now = {trim_to('s.was', 'size(s.now)')}, s.now, s.was))"
    lengths = {
        "places": item_length,
        "was": item_length,
        "spots": doc_length,
        "now": doc_length,
    }
    trimmed_fields = ", ".join(
        f"{trim_to(f's.{name}', length)} AS {name}" for name, length in lengths.items()
    )
    needs_trim = f"size(s.was) != size(s.now) AND ({is_run_start} OR {is_run_end})"
    return f"transform({slots}, (s, i) -> if({needs_trim}, struct(s.at AS at, s.kind AS kind, {trimmed_fields}), s))"


def _consistent_runs(
    hits: DataFrame, spellings: DataFrame, rules: MatchRules
) -> DataFrame:
    """Group matching windows into runs no longer than their item, and keep those within the conflict threshold.

    A conflict occurs when one item value has several substitutes, or several item names share a substitute. An
    anchored run is evaluated with and without its non-``firm`` windows, so those can only extend a match. A joined
    run counts only if a slot's word count changed; otherwise it is evaluated token by token.
    """
    # Repartition before exploding: overlapping windows are cheaper to shuffle than their individual tokens.
    repartitioned = hits.repartition("key", "item").withColumn("now", split("now", " "))
    tokens = repartitioned.selectExpr(
        "*", "posexplode(slice(bounds, 1, width)) AS (step, spot)"
    )
    words_sql = "slice(now, spot - bounds[0] + 1, bounds[step + 1] - spot)"
    collect_sql = (
        f"collect_set(struct(item_start + step AS at, spot, {words_sql} AS words))"
    )
    tokens_by_offset = tokens.groupBy(
        "key", "item", "item_tokens", "spelling", expr("start - item_start AS shift")
    ).agg(
        expr(f"{collect_sql} FILTER (WHERE firm) AS core"),
        expr(f"{collect_sql} AS whole"),
        bool_or("wordy").alias("anchored"),
    )
    candidate_runs = tokens_by_offset.filter("size(core) > 0").selectExpr(
        "* EXCEPT (core, whole, anchored)",
        "explode(if(anchored AND size(whole) > size(core), array(core, whole), array(core))) AS placed",
    )
    variant_bytes = "octet_length(concat_ws('', tokens)) + 28 * size(tokens)"
    # ``places`` holds a slot's token positions in the item, and ``spots`` its positions in the document.
    pair_sql = """struct(
        p.at AS at,
        template[bounds[p.at + 1] - 1] AS kind,
        sequence(bounds[p.at], bounds[p.at + 1] - 1) AS places,
        slice(tokens, bounds[p.at] + 1, bounds[p.at + 1] - bounds[p.at]) AS was,
        sequence(p.spot, p.spot + size(p.words) - 1) AS spots,
        p.words AS now
    )"""
    paired = join_lookup(
        candidate_runs,
        spellings.drop("item"),
        "spelling",
        "key",
        variable_bytes=variant_bytes,
    ).selectExpr(
        "* EXCEPT (placed, tokens, template, bounds)",
        f"transform(sort_array(placed), p -> {pair_sql}) AS pairs",
    )
    # The explode blocks predicate pushdown, which would otherwise recompute the alignment in every filter.
    runs = paired.selectExpr(
        "* EXCEPT (pairs)",
        f"explode(array({_trim_boundary_slots('pairs')})) AS aligned",
    )
    scored_runs = runs.filter(
        "NOT joined OR exists(aligned, s -> size(s.was) != size(s.now))"
    ).selectExpr(
        "*",
        "struct(array_min(flatten(aligned.spots)) AS start, array_max(flatten(aligned.spots)) + 1 AS stop) AS span",
        f"filter(aligned, token -> token.kind BETWEEN {_NUMBER} AND {_NAME}) AS slots",
        "array_distinct(transform(slots, s -> struct(s.kind AS kind, s.was AS was, s.now AS now))) AS swaps",
        f"filter(swaps, swap -> swap.kind = {_NAME}) AS names",
        "size(swaps) - size(array_distinct(swaps.was)) + size(names) - size(array_distinct(names.now)) AS conflicts",
    )
    return scored_runs.filter(
        col("conflicts") <= size("slots") * rules.max_conflict_share
    )
