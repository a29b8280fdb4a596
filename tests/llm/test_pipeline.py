"""Tests for the corpus pipeline, validating each stage against the previous stage's output."""

from __future__ import annotations

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from duebook.llm.jobs import read_table
from duebook.operators.frames import pin_as_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_df,
    with_conflicting_columns,
    write_corpus,
)

CREDENTIAL_PATTERN = re.compile(r'AKIA[A-Z0-9]{16}|password=[0-9a-f]|token = "[0-9a-f]')


@pytest.fixture(scope="module")
def stages(spark, samples):
    """Collect the input and each stage's output, including edge cases and conflicting columns."""
    data_dir = str(samples / "sf0.01")
    edge_case_df = create_df(
        spark,
        "documents",
        [*enumerate(EDGE_CASE_TEXTS, start=5000), (5003, "one"), (None, "x")],
    )
    docs = read_table(spark, data_dir, "documents").union(edge_case_df)
    docs = with_conflicting_columns(
        docs, "score", "copy", "fingerprint", "findings", "document", "length"
    )
    rows_by_stage = {"input": docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = pin_as_table(stage(spark, docs, data_dir))
        rows_by_stage[name] = docs.collect()
    return rows_by_stage


def test_quality_filter_drops_only_low_quality_documents(stages, samples):
    retained_ids = {row.doc_id for row in stages["quality_classifier"]}
    labels = pq.read_table(samples / "sf0.01/labels.parquet").to_pylist()
    assert sum(
        (row["doc_id"] in retained_ids) != row["quality"] for row in labels
    ) <= 0.01 * len(labels)
    assert set(stages["quality_classifier"]) < set(stages["input"])


def test_dedup_keeps_first_document_of_each_duplicate_group(stages):
    before = stages["quality_classifier"]
    after = stages["simhash_near_dedup"]
    first_by_text = {
        row.text: row for row in sorted(before, key=lambda row: -(row.doc_id or 0))
    }
    assert set(after) <= set(first_by_text.values())
    assert len(before) > len(after) == len(set(after)) >= 0.99 * len(first_by_text)


def test_secret_scan_modifies_only_documents_with_credentials(stages):
    before = {row.doc_id: row for row in stages["simhash_near_dedup"]}
    after = {row.doc_id: row for row in stages["secret_scan"]}
    ids_with_secrets = {
        doc_id
        for doc_id, row in before.items()
        if CREDENTIAL_PATTERN.search(row.text or "")
    }
    assert ids_with_secrets and ids_with_secrets == {
        doc_id for doc_id in before if before[doc_id].text != after[doc_id].text
    }
    for row in (after[doc_id] for doc_id in ids_with_secrets):
        assert not CREDENTIAL_PATTERN.search(row.text) and row.n_chars == len(row.text)


def test_mixing_upsamples_rows_unchanged_and_packing_includes_every_copy(stages):
    mixed = stages["source_mixing"]
    assert set(mixed) < set(stages["secret_scan"])
    assert (
        len(set(mixed))
        < len(mixed)
        == pytest.approx(len(stages["secret_scan"]), rel=0.15)
    )
    first_chunk_counts = Counter(
        row.doc_id for row in stages["best_fit_packing"] if row.piece == 0
    )
    assert first_chunk_counts == Counter(row.doc_id for row in mixed)
    assert all(len(row.ids) == 4 * row.length for row in stages["best_fit_packing"])


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()
