"""Tests comparing substring deduplication with a brute-force reference. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from duebook.llm import jobs, parcels, substrings
from duebook.llm.byte_words import ByteWords
from duebook.llm.substrings import remove_repeats, iter_repeat_levels
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    documents,
    create_df,
    get_physical_plan,
    prose,
    with_conflicting_columns,
    write_corpus,
)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_removed_positions(texts, window):
    """Return, for each text, the positions of the words covered by a repeated n-gram."""
    ngrams_per_text = [
        [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        for words in map(words_of, texts)
    ]
    ngram_counts = Counter(ngram for ngrams in ngrams_per_text for ngram in ngrams)
    return [
        sorted(
            {
                start + n
                for start, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for n in range(window)
            }
        )
        for ngrams in ngrams_per_text
    ]


def assert_matches_brute_force(rows, window):
    for row, removed_positions in zip(
        rows,
        brute_force_removed_positions([row.text for row in rows], window),
        strict=True,
    ):
        words = words_of(row.text)
        assert [
            start + n for start, length in row.removed for n in range(length)
        ] == removed_positions
        assert (row.n_words, row.n_removed) == (len(words), len(removed_positions))
        assert (
            words_of(row.kept_text)
            == np.delete(np.array(words, object), removed_positions).tolist()
        )


def test_sample_results_match_reference_sql(spark, samples):
    result = jobs.repeated_passages(spark, str(samples / "sf0.001")).toArrow()
    assert (
        0
        < sum(result["n_removed"].to_pylist())
        < sum(result["n_words"].to_pylist()) / 2
    )
    assert_matches_sql(result, "repeated_passages", samples / "sf0.001")


@pytest.mark.parametrize("window, first_length", [(1, 1), (11, 1), (12, 3), (35, 8)])
def test_finds_repeats_of_every_length_across_blocks(
    spread_spark, window, first_length
):
    rng = random.Random(window)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(60)]
    for length in range(1, 75):
        texts += [
            f"{prose(n + length, 9)} {prose(length, length)}\n#{n}" for n in (100, 200)
        ]
    texts += ["la " * 35, "li " * 36, f"{prose(300, 40)} and again {prose(300, 40)}"]
    result = remove_repeats(
        documents(spread_spark, texts), window, first_length, block_bytes=3000
    )
    assert_matches_brute_force(result.collect(), window)


def test_each_level_keeps_only_documents_with_repeats_of_its_length(spark):
    # With a two-word vocabulary, short n-grams repeat by chance. Text 3 is 33 words longer than its period.
    random_text = " ".join(random.Random(0).choices("ab", k=3000))
    periodic_texts = [" ".join(f"w{n % 20}" for n in range(53))]
    levels = iter_repeat_levels(
        documents(spark, [prose(1), prose(1), random_text, *periodic_texts, prose(2)])
    )
    doc_ids_by_length = {
        length: {row.doc.doc_id for row in df.collect()} for length, df in levels
    }
    assert doc_ids_by_length == {8: {0, 1, 2, 3}, 16: {0, 1}, 32: {0, 1}, 35: {0, 1}}


def test_doubling_stops_when_no_candidates_remain_and_shuffles_texts_once(
    spark, monkeypatch
):
    plans = []
    original_pin_as_table = substrings.pin_as_table

    def pin_as_table_spy(df):
        df.collect()
        plans.append(get_physical_plan(df))
        return original_pin_as_table(df)

    monkeypatch.setattr(substrings, "pin_as_table", pin_as_table_spy)
    levels = iter_repeat_levels(documents(spark, map(prose, range(50))))
    assert [(length, df.count()) for length, df in levels] == [(8, 0)]
    assert "ReusedExchange" in plans[0]


def test_preserves_whitespace_around_remaining_words(spark):
    texts = [f" One\ttwo\n\n{prose(1, 35)}\nthree  four ", f"{prose(1, 35)} "]
    rows = remove_repeats(documents(spark, texts)).orderBy("doc_id").collect()
    assert [row.kept_text for row in rows] == [" One\ttwo\n\nthree  four ", ""]


def test_handles_edge_case_rows_and_conflicting_columns(spread_spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, prose(3)),
        (None, prose(4)),
        (3, prose(5)),
    ]
    rows += [(20, prose(6))] * 2
    docs = with_conflicting_columns(
        create_df(spread_spark, "documents", rows), "_doc", "_spans", "doc", "n_words"
    )
    result = remove_repeats(docs, block_bytes=20_000)
    assert result.columns == [*docs.columns, "n_removed", "removed", "kept_text"]
    cleaned_rows = result.collect()
    assert sorted((row[:2] for row in cleaned_rows), key=str) == sorted(rows, key=str)
    assert all(row.kept_text == row.text for row in cleaned_rows if not row.n_removed)
    assert_matches_brute_force(cleaned_rows, 35)


def test_finds_repeated_passage_at_end_of_12_mb_text(spark):
    long_text = " ".join(map(str, range(1_700_000)))
    docs = documents(spark, [f"{long_text} {prose(1, 40)}", prose(1, 40)])
    result = (
        remove_repeats(docs)
        .selectExpr("n_removed", "length(kept_text)")
        .orderBy("doc_id")
    )
    assert len(long_text) > 12e6 and result.collect() == [
        (40, len(long_text) + 1),
        (40, 0),
    ]


def test_job_handles_empty_table_and_matches_sql_on_edge_case_texts(spark, tmp_path):
    assert jobs.repeated_passages(spark, write_corpus(tmp_path)).isEmpty()
    texts = [text for text in EDGE_CASE_TEXTS if len(text or "") < 10_000]
    data_dir = write_corpus(tmp_path, documents=enumerate(texts))
    assert_matches_sql(
        jobs.repeated_passages(spark, data_dir), "repeated_passages", data_dir
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(["a", "\0", "é", "b" * 7, "c" * 31, " ", "\v"])))
)
def test_word_hashes_are_equal_iff_words_are_equal(fragment_lists):
    texts = ["".join(fragments) for fragments in fragment_lists]
    words = ByteWords.of(pa.array(texts, pa.string()))
    word_bytes = words.phrases(np.arange(len(words)), 1).to_pylist()
    assert word_bytes == [word.encode() for text in texts for word in words_of(text)]
    hashes = words.hashes().tolist()
    assert (
        len(set(zip(word_bytes, hashes, strict=True)))
        == len(set(word_bytes))
        == len(set(hashes))
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2**64 - 1)))
def test_integer_compression_round_trips(numbers):
    values = np.array(numbers, np.uint64)
    assert parcels.unpack_numbers(parcels.compress_ints(values)).tolist() == numbers
    compressed = parcels.compress_sorted_ints(np.sort(values))
    assert parcels.unpack_ascending(compressed).tolist() == sorted(numbers)
