"""Test SimHash near-duplicate grouping against brute-force pairwise Hamming distances."""

import random
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from riskfold.llm import jobs
from riskfold.llm.components import connected_components
from riskfold.llm.golay import bit_masks, fuzzy_keys, nearby_indices
from riskfold.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_spanning_edges,
)
from tests.helpers import as_tuples, session_setting, read_table_rows
from tests.llm.corpus import (
    documents,
    preserves_clashing_columns,
    generate_text,
    with_clashing_columns,
)


def reference_simhash(text: str | None) -> int:
    lowered = "".join(
        char.lower() if "A" <= char <= "Z" else char for char in text or ""
    )
    words = [
        word
        for word in lowered.translate(dict.fromkeys(range(9, 14), " ")).split(" ")
        if word
    ]
    shingles = [
        " ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            smaller, larger = sorted((groups[a], groups[b]), key=len)
            larger |= smaller
            groups.update(dict.fromkeys(smaller, larger))
    min_nodes = {
        id(group): min(group)
        for group in {id(group): group for group in groups.values()}.values()
    }
    return {node: min_nodes[id(group)] for node, group in groups.items()}


def find_pairs_within_hamming_distance(
    fingerprints: np.ndarray, max_distance: int
) -> list[list[int]]:
    return np.argwhere(
        np.triu(
            np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance, 1
        )
    ).tolist()


def expected_groups(
    rows: list[tuple[int, str | None]], max_distance: int = 2
) -> list[tuple]:
    fingerprints = [reference_simhash(text) for _, text in rows]
    edges = [
        (rows[a][0], rows[b][0])
        for a, b in find_pairs_within_hamming_distance(
            np.array(fingerprints, np.uint64), max_distance
        )
    ]
    group_ids = reference_connected_components((doc_id for doc_id, _ in rows), edges)
    return sorted(
        (doc_id, f"{value:016x}", group_ids[doc_id])
        for (doc_id, _), value in zip(rows, fingerprints, strict=True)
    )


def test_golay_code_is_perfect_and_yields_one_or_six_indices():
    words = np.random.default_rng(0).integers(2**23, size=20_000, dtype=np.uint64)
    n_distinct = np.array([len(set(row)) for row in nearby_indices(words).tolist()])
    assert set(n_distinct) == {1, 6}
    assert (n_distinct == 6).mean() == pytest.approx(1771 / 2048, abs=0.01)
    assert not nearby_indices(bit_masks(range(23), 3))[:, 0].any()


@pytest.mark.parametrize("distance", range(9))
def test_fingerprints_within_distance_always_share_a_key(distance):
    rng = random.Random(distance)
    for _ in range(10):
        error_masks = [
            sum(1 << bit for bit in rng.sample(range(64), distance)) for _ in range(500)
        ]
        masks = np.append(
            bit_masks(range(64), min(distance, 2)), np.array(error_masks, np.uint64)
        )
        fingerprints = masks ^ np.uint64(rng.getrandbits(64))
        keys, key_fingerprints = map(
            np.concatenate, zip(*fuzzy_keys(fingerprints, distance), strict=True)
        )
        assert set(
            key_fingerprints[np.isin(keys, keys[key_fingerprints == fingerprints[0]])]
        ) == set(fingerprints)


def test_random_fingerprints_have_few_keys_and_rarely_collide():
    fingerprints = np.random.default_rng(0).integers(
        2**64, size=100_000, dtype=np.uint64
    )
    keys = np.concatenate([keys for keys, _ in fuzzy_keys(fingerprints, 2)])
    assert len(keys) <= 33 * len(fingerprints)
    assert len(keys) - len(np.unique(keys)) < 10


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_spanning_edges_match_brute_force_components_with_skewed_buckets(
    spark, distance
):
    rng = np.random.default_rng(distance)
    clustered = rng.choice(bit_masks(range(22, 64), 3), 2_600, replace=False)
    uniform = rng.integers(2**64, size=300, dtype=np.uint64)
    fingerprints = np.unique(
        np.concatenate(
            [clustered, uniform, uniform ^ rng.choice(bit_masks(range(40, 64), 3), 300)]
        )
    )
    signed = fingerprints.view(np.int64).tolist()
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 1_000):
        edges = as_tuples(
            find_spanning_edges(
                spark.createDataFrame(pa.table({"fingerprint": signed})), distance
            ).distinct()
        )
    expected = [
        (signed[a], signed[b])
        for a, b in find_pairs_within_hamming_distance(fingerprints, distance)
    ]
    assert reference_connected_components(
        signed, edges
    ) == reference_connected_components(signed, expected)


def test_connected_components_handles_chains_stars_and_self_loops(spark):
    shuffled = random.Random(0).sample(range(-200, 200), 400)
    edges = [
        *zip(shuffled, shuffled[1:], strict=False),
        *((i, i + 1) for i in range(1000, 1100)),
    ]
    edges += [*((2500, leaf) for leaf in range(2000, 3000)), (8000, 8001), (8001, 8000)]
    components_df = connected_components(
        spark.createDataFrame([*edges, (7000, 7000)], "a bigint, b bigint")
    )
    nodes = {node for edge in edges for node in edge}
    assert as_tuples(components_df) == sorted(
        reference_connected_components(nodes, edges).items()
    )


def test_groups_incrementally_edited_documents(spark, any_join):
    words = generate_text(0, 600).split()
    texts = [generate_text(seed, 40) for seed in range(30)] + [
        generate_text(1, 40)
    ] * 30
    for i in range(0, 600, 15):
        words[i] = "changed"
        texts.append(" ".join(words))
    rows = list(
        zip(random.Random(0).sample(range(1000), len(texts)), texts, strict=True)
    )
    expected = expected_groups(rows)
    assert len({row[2] for row in expected}) < len({row[1] for row in expected})
    assert as_tuples(find_near_duplicate_groups(documents(spark, rows))) == expected


def test_grouping_handles_edge_case_texts_and_ids(spark):
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "ONE\x0btwo",
        "one two",
        "É a b",
        "é a b",
        "a\xa0b c d",
        "x y z " * 30_000,
    ]
    rows = [*enumerate(texts), (3, "One")]
    docs_df = with_clashing_columns(
        documents(spark, [*rows, (None, "one"), (None, "without any id")])
    )
    null_id_rows = [
        (None, f"{reference_simhash('one'):016x}", 3),
        (None, f"{reference_simhash('without any id'):016x}", None),
    ]
    assert as_tuples(find_near_duplicate_groups(docs_df)) == sorted(
        null_id_rows
    ) + expected_groups(rows)


def test_deduplication_keeps_one_row_per_group(spark, any_join):
    a, b, c, d = (generate_text(seed, 30) for seed in range(4))
    rows = [
        (5, a),
        (2, a, "de"),
        (2, a, "en"),
        (None, a),
        (2, b),
        (None, c),
        (None, c),
        (9, d),
        (8, None),
        (7, ""),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and preserves_clashing_columns(
        deduped_df
    )
    assert as_tuples(deduped_df.select("doc_id", "text")) == [
        (None, c),
        *sorted([(2, a), (2, b)]),
        (7, ""),
        (9, d),
    ]


def test_empty_input_returns_empty_output(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_near_duplicates_job_groups_all_documents(spark, tiny_data):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(tiny_data, "documents")
    ]
    assert as_tuples(jobs.near_duplicates(spark, tiny_data)) == expected_groups(rows)
