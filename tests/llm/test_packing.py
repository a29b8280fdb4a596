"""Tests for tokenization, chunking and packing: no token loss, no overlaps and little padding."""

from __future__ import annotations

import math
import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path
from unittest import mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from duebook.llm import jobs, tokens
from duebook.llm.packing import assemble_sequences, pack
from duebook.llm.packing_plan import fit_patterns, pack_best_fit, plan_packing
from duebook.llm.tokens import tokenize_documents
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    prose,
    with_conflicting_columns,
)


def tokenizer_path(name=jobs.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_pieces(docs):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    for doc_id, text in docs:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), 4096)):
            piece_ids = ids[start : start + 4096]
            yield doc_id, piece_index, start, len(piece_ids), zlib.crc32(piece_ids)


def count_sequences(manifest):
    """Return the sequence count, asserting that each is contiguous from offset 0 and fits 4096."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(manifest, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= 4096
    return len(sequence_lengths)


def test_packs_sample_within_one_sequence_of_lower_bound(spark, samples):
    docs = pq.read_table(samples / "sf0.01/documents.parquet").to_pydict()
    manifest = jobs.packed_pieces(spark, str(samples / "sf0.01")).collect()
    expected = Counter(expected_pieces(zip(docs["doc_id"], docs["text"])))
    assert Counter(piece[:5] for piece in manifest) == expected
    assert (
        count_sequences(manifest)
        <= math.ceil(sum(row.length for row in manifest) / 4096) + 1
    )


def test_packs_edge_case_and_duplicate_rows_without_overlap(spread_spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 4095,
        "a " * 4096,
        "it's <|endoftext|>x<|ENDOFTEXT|> ́ 12",
    ]
    rows = [*enumerate(texts), (None, "no id"), *[(99, prose(9, 200))] * 300]
    docs_df = with_conflicting_columns(
        create_df(spread_spark, "documents", rows), "piece", "ids", "length"
    )
    manifest = pack(jobs.training_pieces(docs_df), 4096).drop("ids").collect()
    assert Counter(piece[:5] for piece in manifest) == Counter(expected_pieces(rows))
    assert (
        count_sequences(manifest)
        <= 1.05 * sum(row.length for row in manifest) / 4096 + 1
    )


@pytest.fixture(scope="module")
def encoders():
    tokenizer_json = Path(tokenizer_path()).read_text(encoding="utf-8")
    return tokens._Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.text(st.characters(max_codepoint=0x330)) | st.text("aB' s.1\n")
    )
)
def test_cached_word_encoding_matches_reference_tokenizer(encoders, texts):
    encoder, reference_tokenizer = encoders
    with mock.patch.object(tokens, "_REMEMBERED_BYTES", 2000):
        encoded = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == expected


def test_sequences_round_trip_with_whitespace_preserving_tokenizer(spark):
    texts = [f"{prose(n, 3 + n % 9)}\n\n  End {n}" for n in range(60)]
    path = tokenizer_path("byte_bpe_50k.json")
    pieces_df = with_conflicting_columns(
        tokenize_documents(documents(spark, texts), path, 64, 50256), "rank", "_rank"
    )
    packed_df = pack(pieces_df, 64)
    tokenizer = Tokenizer.from_file(path)
    decoded = {}
    assert packed_df.columns == [*pieces_df.columns, "sequence_id", "offset"]
    for sequence in assemble_sequences(packed_df).collect():
        parts = np.split(np.frombuffer(sequence.ids, "<u4"), sequence.offsets[1:])
        decoded.update(
            zip(sequence.doc_ids, (tokenizer.decode(ids.tolist()) for ids in parts))
        )
    assert decoded == dict(enumerate(texts))


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert pack(jobs.training_pieces(documents(spark, [])), 4096).isEmpty()
    with pytest.raises(ValueError, match="3 pieces"):
        pack(spark.sql("SELECT explode(array(0, 5, 9, NULL)) AS length"), 8)


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**12]), min_size=1, max_size=40)
)
def test_packing_plan_matches_length_histogram(counts):
    packed_counts = Counter()
    for layout in plan_packing(np.array([0, *counts])):
        assert layout.repeats > 0
        assert (
            0
            <= layout.free
            == len(counts) - sum(length * n for length, n in layout.runs)
        )
        for length, n in layout.runs:
            packed_counts[length] += n * layout.repeats
    assert packed_counts == Counter(dict(enumerate(counts, start=1)))


def test_small_plans_are_usually_optimal_and_use_at_most_one_extra_sequence():
    def compute_min_bins(lengths, bin_loads=()):
        if not lengths:
            return len(bin_loads)
        first, *rest = lengths
        placements = {(*bin_loads, first)} | {
            tuple(sorted((*bin_loads[:n], load + first, *bin_loads[n + 1 :])))
            for n, load in enumerate(bin_loads)
            if load + first <= 30
        }
        return min(compute_min_bins(rest, placement) for placement in placements)

    rng = np.random.default_rng(0)
    excess_counts = Counter()
    for lengths in rng.integers(4, 22, (100, 9)):
        plan = plan_packing(np.bincount(lengths, minlength=31))
        excess_counts[
            sum(layout.repeats for layout in plan)
            - compute_min_bins(sorted(lengths.tolist())[::-1])
        ] += 1
    assert set(excess_counts) <= {0, 1} and excess_counts[0] >= 90


def test_pattern_packing_is_optimal_where_best_fit_is_not():
    histogram = np.bincount([44] * 600 + [32] * 600 + [24] * 600, minlength=101)
    assert sum(layout.repeats for layout in plan_packing(histogram)) == 600
    assert sum(layout.repeats for layout in pack_best_fit(histogram, [])) == 650


def test_pattern_packing_leaves_small_residual_on_large_corpus():
    lengths = (
        np.random.default_rng(0).lognormal(6.3, 1, 10**6).clip(1, 4096).astype(int)
    )
    histogram = np.bincount(lengths) * 1000
    layouts, residual = fit_patterns(histogram)
    assert residual.sum() < 0.1 * histogram.sum()
    n_sequences = sum(layout.repeats for layout in pack_best_fit(residual, layouts))
    assert n_sequences < 1.001 * 1000 * lengths.sum() / 4096
