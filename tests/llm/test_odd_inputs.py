"""Contract tests for document operators: no text truncation, consistent column-name conflicts."""

from __future__ import annotations

import numpy as np
import pytest

from duebook.llm import jobs
from duebook.llm.collocations import mine_collocations
from duebook.llm.html_extraction import extract_main_text
from duebook.llm.licenses import scan_licenses
from duebook.llm.mixing import mix_sources
from duebook.llm.ngram_quality import NgramModel, apply_quality_rules
from duebook.llm.packing import pack
from duebook.llm.rule_ensemble import RuleEnsemble, score_quality
from duebook.llm.secret_scan import SecretForest, scan_secrets
from duebook.llm.simhash import near_duplicate_groups
from duebook.llm.substrings import remove_repeats
from tests.llm.support import documents, prose, with_conflicting_columns, write_corpus

NGRAM_MODEL = NgramModel(np.zeros(2**18 + 1), 1.0)
OPERATORS_BY_ADDED_COLUMNS = {
    "score predicted": lambda docs: score_quality(docs, RuleEnsemble(0.0, {})),
    "n_words matches labels score": scan_licenses,
    "n_words probability kept": lambda docs: apply_quality_rules(docs, NGRAM_MODEL),
    "findings redacted": lambda docs: scan_secrets(docs, SecretForest((1,))),
    "repeat_rate copy shuffle_key": lambda docs: mix_sources(docs, epochs=9),
    "sequence_id offset": lambda docs: pack(docs.selectExpr("*", "3 AS length"), 8),
    "n_removed kept_text": remove_repeats,
}
N_WORDS = 2_000_000
# The password is a dummy test value.
TEXT_SUFFIX = " all rights reserved password=x1"


@pytest.mark.parametrize("added", OPERATORS_BY_ADDED_COLUMNS)
def test_overwrites_conflicting_columns_and_handles_empty_input(spark, added):
    docs = with_conflicting_columns(documents(spark, [prose(1)]), *added.split())
    result_df = OPERATORS_BY_ADDED_COLUMNS[added](docs)
    row = result_df.first()
    assert len(set(result_df.columns)) == len(result_df.columns) >= len(docs.columns)
    assert {name for name in result_df.columns if row[name] == "extra"} == {
        "_record",
        "a.b",
    }
    assert OPERATORS_BY_ADDED_COLUMNS[added](docs.filter("doc_id < 0")).isEmpty()


@pytest.fixture(scope="module")
def long(spark, tmp_path_factory):
    text = " ".join([prose(1, 1000)] * (N_WORDS // 1000)) + TEXT_SUFFIX
    assert len(text) > 10**7
    data_dir = write_corpus(tmp_path_factory.mktemp("long"), documents=[(1, text)])
    return jobs.read_table(spark, data_dir, "documents")


def as_page(docs):
    return extract_main_text(
        docs.selectExpr("1L page_id", "'a.test' url", "'<p>' || text html")
    )


@pytest.mark.parametrize(
    "operator, holds",
    [
        (OPERATORS_BY_ADDED_COLUMNS["score predicted"], "max(score) = 0.5"),
        (scan_licenses, f"max(array_max(matches.start)) = {N_WORDS}"),
        (
            OPERATORS_BY_ADDED_COLUMNS["n_words probability kept"],
            f"max(n_words) = {N_WORDS + 4}",
        ),
        (
            OPERATORS_BY_ADDED_COLUMNS["findings redacted"],
            "max(endswith(redacted, 'password=[SECRET]'))",
        ),
        (jobs.training_pieces, f"sum(length) > {N_WORDS} AND max(length) = 4096"),
        (near_duplicate_groups, "max(component_id) = 1"),
        (mine_collocations, f"min(n) = {N_WORDS + 4}"),
        (as_page, f"max(length(text) > 1e7 AND endswith(text, '{TEXT_SUFFIX}'))"),
    ],
)
def test_processes_text_over_ten_megabytes_without_truncation(long, operator, holds):
    assert operator(long).selectExpr(holds).first()[0]
