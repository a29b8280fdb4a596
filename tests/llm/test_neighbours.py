"""Test nearest-neighbour search against brute force; the error bounds must give 100% recall."""

from __future__ import annotations

import math

import numpy as np
import pytest

from duebook.llm import jobs, neighbours
from duebook.llm.neighbours import find_nearest_neighbours
from duebook.operators.frames import pin
from tests.llm.support import (
    assert_matches_sql,
    create_df,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import get_output_row_counts


def test_full_recall_on_sample_data(spark, samples):
    data_dir = samples / "sf0.1"
    result = jobs.nearest_embeddings(spark, str(data_dir)).toArrow()
    assert result.num_rows == 200
    assert_matches_sql(result, "nearest_embeddings", data_dir)


def test_full_recall_across_blocks_with_ties_and_differences_below_quantization_step(
    spread_spark, tmp_path
):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(1200, 8)) * 10.0 ** rng.integers(-20, 20, (1200, 1))
    vectors[:400] = 1 + rng.normal(size=(400, 8)) * 1e-5
    vectors[400:800] = vectors[400]
    invalid_vectors = [
        None,
        [],
        [0.0] * 8,
        *([value] + [1.0] * 7 for value in (None, math.nan, math.inf)),
    ]
    rows = [*enumerate(vectors.tolist()), *zip(range(1200, 1800, 100), invalid_vectors)]
    rows += [(1800, [1.0, 2.0]), (1801, [4.0, 6.0]), (1900, [5.0]), (None, [1.0] * 8)]
    data_dir = write_corpus(tmp_path, embeddings=rows)
    embeddings_df = with_conflicting_columns(
        jobs.read_table(spread_spark, data_dir, "embeddings"), "id", "row"
    )
    result_df = find_nearest_neighbours(
        embeddings_df.filter("vec_id % 100 = 0"), embeddings_df, block_values=90
    )
    assert_matches_sql(result_df, "nearest_embeddings", data_dir)


def test_reusing_upper_bounds_across_tiles_preserves_recall(spark, tmp_path):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-6, 7, (60_000, 4)) * rng.choice([1, 1.001, 50], (60_000, 1))
    ids = [n * 100 if n < 150 else n * 100 + 1 for n in range(len(vectors))]
    data_dir = write_corpus(tmp_path, embeddings=zip(ids, vectors.tolist()))
    assert_matches_sql(
        jobs.nearest_embeddings(spark, data_dir), "nearest_embeddings", data_dir
    )


@pytest.fixture
def shuffled(monkeypatch):
    """Record the number of rows shuffled by each query-block search."""
    row_counts = []
    original_pin_as_table = neighbours.pin_as_table

    def spy_pin_as_table(df):
        if "rank" in df.columns:
            df.collect()
            row_counts.append(sum(get_output_row_counts(df, "Exchange")))
        return original_pin_as_table(df)

    monkeypatch.setattr(neighbours, "pin_as_table", spy_pin_as_table)
    return row_counts


def test_candidates_are_not_replicated_per_query_block(spark, tmp_path, shuffled):
    vectors = np.random.default_rng(2).normal(size=(3200, 4))
    data_dir = write_corpus(tmp_path, embeddings=enumerate(vectors.tolist()))
    embeddings_df = pin(jobs.read_table(spark, data_dir, "embeddings").repartition(8))
    result_df = find_nearest_neighbours(
        embeddings_df.filter("vec_id % 100 = 0"), embeddings_df, block_values=8
    )
    assert_matches_sql(result_df, "nearest_embeddings", data_dir)
    assert len(shuffled) == 16 and sum(shuffled) < 2 * len(vectors)


def test_sampled_upper_bounds_keep_shuffle_size_from_growing_with_task_count(
    spark, tmp_path, shuffled
):
    vectors = np.random.default_rng(3).normal(size=(12_000, 4))
    vectors[::3] = vectors[0]
    data_dir = write_corpus(tmp_path, embeddings=enumerate(vectors.tolist()))
    embeddings_df = pin(jobs.read_table(spark, data_dir, "embeddings").repartition(64))
    result_df = find_nearest_neighbours(
        embeddings_df.filter("vec_id % 100 = 0"), embeddings_df
    )
    assert_matches_sql(result_df, "nearest_embeddings", data_dir)
    # Without shared upper bounds, the 64 tasks would emit 640 pairs for each of the 120 queries.
    assert len(shuffled) == 2 and sum(shuffled) < 260 * 120


def test_deduplicates_queries_but_not_candidates(spark):
    df = create_df(spark, "embeddings", [(0, [3.0, 0.0])] * 2 + [(1, [0.0, 4.0])] * 2)
    actual = find_nearest_neighbours(df.filter("vec_id = 0"), df).collect()
    assert actual == [(0, 1, 1, 5.0), (0, 2, 1, 5.0)]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert jobs.nearest_embeddings(spark, write_corpus(tmp_path)).isEmpty()
