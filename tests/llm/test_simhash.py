"""Tests comparing SimHash near-duplicate groups with a brute-force reference."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash

from duebook.llm import jobs
from duebook.llm.anchors import find_near_duplicate_edges
from duebook.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    get_physical_plan,
    prose,
    with_conflicting_columns,
    write_corpus,
)


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def collect_simhash_edges(spark, fingerprints, max_distance, **options):
    table = pa.table(
        {"fingerprint": np.array(sorted(fingerprints), np.uint64).view(np.int64)}
    )
    edges = find_near_duplicate_edges(
        spark.createDataFrame(table), max_distance, **options
    ).collect()
    return [(a % 2**64, b % 2**64) for a, b in edges]


def test_groups_match_all_pairs_comparison(spread_spark, samples, tmp_path):
    texts = (
        pq.read_table(samples / "sf0.001/documents.parquet")["text"].to_pylist()
        + EDGE_CASE_TEXTS
    )
    texts += [f"{prose(7, 1500)} {prose(n, n)}" for n in range(30)]
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    expected_edges = [
        (a, b)
        for a in fingerprints
        for b in range(a)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    group_ids = find_connected_components(fingerprints, expected_edges)
    groups = jobs.simhash_groups(
        spread_spark, write_corpus(tmp_path, documents=enumerate(texts))
    )
    assert sorted(groups.collect()) == [
        (n, f"{fingerprints[n]:016x}", group_ids[n]) for n in fingerprints
    ]
    assert len(set(group_ids.values())) < len(set(fingerprints.values()))


@pytest.mark.parametrize(
    "max_distance, tile_residents", [(1, 2048), (4, 2048), (4, 1), (5, 2048)]
)
def test_edges_preserve_components_regardless_of_which_bits_differ(
    spread_spark, max_distance, tile_residents
):
    rng, fingerprints = random.Random(max_distance), set()
    for _ in range(400):
        base = rng.getrandbits(64)
        bit_positions = rng.choice(
            [range(64), range(32), range(32, 64), [0, 1, 30, 31, 32, 33, 62, 63]]
        )
        flipped_bits = rng.sample(bit_positions, max_distance + rng.randint(0, 1))
        fingerprints |= {base, base ^ sum(1 << bit for bit in flipped_bits)}
    # These fingerprints share their lower 32 bits, which creates skew on the same anchors.
    fingerprints |= {rng.getrandbits(20) << 40 for _ in range(60)}
    expected_edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (a ^ b).bit_count() <= max_distance
    ]
    edges = collect_simhash_edges(
        spread_spark, fingerprints, max_distance, tile_residents=tile_residents
    )
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, expected_edges
    )


def test_dense_cluster_produces_far_fewer_edges_than_pairs(spark):
    fingerprints = {1 << a | 1 << b for a in range(64) for b in range(64)}
    edges = collect_simhash_edges(spark, fingerprints, 4)
    assert set(find_connected_components(fingerprints, edges).values()) == {1}
    assert len(set(edges)) < 40 * len(fingerprints) < len(fingerprints) ** 2 / 50


def test_keeps_exactly_one_row_per_group(spread_spark):
    rows = [(5, prose(1)), (3, prose(1).upper()), (None, prose(1)), (None, prose(2))]
    rows += [(7, prose(3)), (7, prose(3)), (7, prose(4)), (8, None), (9, " ")]
    rows += [(n, prose(5)) for n in range(100, 400)]
    docs = with_conflicting_columns(
        create_df(spread_spark, "documents", rows), "_identity", "fingerprint", "_key"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted((row[:2] for row in deduplicated_df.collect()), key=str) == sorted(
        (rows[n] for n in (1, 3, 4, 6, 7, 9)), key=str
    )


def test_texts_are_shuffled_once(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = get_physical_plan(
        drop_near_duplicates(documents(session, map(prose, range(9))))
    )
    assert plan.split("partial_first(text")[0].count("Exchange") == 1


def test_empty_input_returns_no_groups_and_large_distance_is_rejected(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="distance"):
        find_near_duplicate_edges(spark.range(1).toDF("fingerprint"), 8)
