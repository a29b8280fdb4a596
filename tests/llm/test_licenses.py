"""Tests for license detection. Copyright holders and notices are synthetic."""

from __future__ import annotations

import itertools
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from duebook.llm import jobs
from duebook.llm.automata import WordAutomaton
from duebook.llm.licenses import scan_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    documents,
    get_physical_plan,
    prose,
    with_conflicting_columns,
    write_corpus,
)

MIT_GRANT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
    software and associated documentation files (the “Software”), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software"""
EXPECTED_LICENSES_BY_NOTICE = {
    MIT_GRANT_TEXT: ["mit"],
    MIT_GRANT_TEXT.replace("Software", "Data Set").replace("without limitation", ""): [
        "mit"
    ],
    MIT_GRANT_TEXT.replace("free of charge", "for a fee"): [],
    MIT_GRANT_TEXT.replace("modify, ", ""): [],
    "// SPDX-License-Identifier: Apache-2.0": ["apache-2.0"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "Licensed under the Apache License, Version 1.1.": [],
    "licensed under the GNU General Public License, version 3": ["gpl", "gpl-3.0"],
    "Released under the GNU Lesser General Public License v2.1": ["gpl", "lgpl-2.1"],
    """you can redistribute it and/or modify it under the terms of the GNU General Public License as
        published by the Free Software Foundation, either version 3""": [
        "gpl",
        "gpl-3.0",
    ],
    "GNU GENERAL PUBLIC LICENSE\nVersion 2, June 1991\n\nCopyright (C) 1989": [
        "gpl",
        "gpl-2.0",
    ],
    "Apache License\nVersion 2.0, January 2004": ["apache-2.0"],
    "Mozilla Public License Version 2.0\n====\n\n1. Definitions": ["mpl-2.0"],
    "Distributed under GPLv2": ["gpl-2.0"],
    "Licensed under CC BY-NC 4.0.": ["cc-by", "cc-by-nc"],
    "Creative Commons Attribution-ShareAlike 3.0": ["cc-by-sa"],
    "Copyright (c) 2020 Nobody Ltd. All rights reserved.": [
        "copyright-notice",
        "reserved",
    ],
    "MIT has a licence for the general public": [],
}


def test_requires_mandatory_text_and_allows_optional_variations(spark):
    scanned_df = scan_licenses(
        with_conflicting_columns(
            documents(spark, EXPECTED_LICENSES_BY_NOTICE), "labels", "matches", "score"
        )
    )
    assert "Exchange" not in get_physical_plan(scanned_df)
    rows = scanned_df.collect()
    assert {row.text: row.labels for row in rows} == EXPECTED_LICENSES_BY_NOTICE
    assert all(
        0 <= row.score <= 1 and (row.score > 0) == bool(row.labels) for row in rows
    )


def test_replaceable_region_extends_to_end_of_paragraph(spark):
    years = ", ".join(map(str, range(1982, 2020)))
    holders = ",\n * ".join(f"Nobody {n} Ltd" for n in range(500))
    notice_labels = ["copyright-notice", "reserved"]
    cases = {
        f"Copyright (c) {years} The Regents of Nowhere. All rights reserved.": notice_labels,
        f" * Copyright 2020 {holders}.\n *\n * All rights reserved.": notice_labels,
        "Copyright 2020\n\nNobody Ltd. All rights reserved.": notice_labels,
        f"Copyright is a law.\r\n\r\n{years}. All rights reserved.": ["reserved"],
        f"# Copyright\n#\n# {years}. All rights reserved.": ["reserved"],
        MIT_GRANT_TEXT.replace("documentation", f"documentation of {years}"): ["mit"],
        MIT_GRANT_TEXT.replace("Software", "Big Open Data Set"): ["mit"],
    }
    rows = scan_licenses(documents(spark, cases)).collect()
    assert {row.text: row.labels for row in rows} == cases


def test_overlapping_unbounded_regions_end_at_next_mandatory_text():
    words = [b"a"] * 20_000 + b"x b x x x b".split()
    matches = dict(WordAutomaton("a <x:2+> b").find(words))
    assert matches == {start: 20_002 - start for start in range(20_000)}


def test_base_labels_match_reference_sql(spark, samples, tmp_path):
    texts = (
        pq.read_table(samples / "sf0.01/documents.parquet")["text"].to_pylist()
        + EDGE_CASE_TEXTS
    )
    texts += [
        "CC_BY cc cc-by\nALL\trights, reserved",
        "cc byé ccby cc by",
        "all rights",
    ]
    texts += [f"General Public License {prose(1, 30_000)} cc by"]
    data_dir = write_corpus(tmp_path, documents=enumerate(texts))
    result = jobs.license_labels(spark, data_dir).toArrow()
    assert_matches_sql(result, "license_phrases", data_dir)
    for row in result.to_pylist():
        labels = row["labels"].split(",")
        assert labels == sorted(set(labels)) and {*row["base_labels"].split(",")} <= {
            *labels,
            "",
        }


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert jobs.license_labels(spark, write_corpus(tmp_path)).isEmpty()


def _nested_pattern_strategy(inner):
    return st.one_of(
        st.builds(lambda a: (f"[{a[0]}]", f"(?:{a[1]})?"), inner),
        st.builds(
            lambda a, b: (f"({a[0]}|{b[0]})", f"(?:{a[1]}|{b[1]})"), inner, inner
        ),
        st.builds(lambda a, b: (f"{a[0]} {b[0]}", a[1] + b[1]), inner, inner),
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.recursive(
        st.sampled_from([("a", "a"), ("B,", "b"), ("<x:2>", ".{1,2}")]),
        _nested_pattern_strategy,
    ),
    st.text("abc", max_size=10),
)
def test_automaton_matches_equivalent_regex(template, letters):
    automaton = WordAutomaton(f"a {template[0]}")
    pattern = re.compile(f"a{template[1]}")
    spans = itertools.combinations(range(len(letters) + 1), 2)
    longest_matches = {
        start: end - start
        for start, end in spans
        if pattern.fullmatch(letters[start:end])
    }
    words = [letter.encode() for letter in letters]
    assert dict(automaton.find(words)) == longest_matches
    assert automaton.may_accept(set(words)) or not longest_matches


@pytest.mark.parametrize("markup", ["a [b", "a b)", "a [b)", "[a]", "<x:3> a", ""])
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError):
        WordAutomaton(markup)
