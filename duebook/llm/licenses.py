"""Detect license notices in full document texts, in a single pass with no shuffle."""

from __future__ import annotations

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, array_max, col, sort_array, zeroifnull

from duebook.llm.automata import WordAutomaton, find_paragraph_starts, words_of
from duebook.llm.columns import expand_struct
from duebook.llm.license_templates import LICENSE_TEMPLATES
from duebook.llm.texts import apply_text_udf, to_struct_array

# Number of matched words that halves the estimated chance of a match being a false positive.
_CONFIDENCE_HALF_LIFE_WORDS = 3


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, str] = LICENSE_TEMPLATES,
    text: str = "text",
) -> DataFrame:
    """Add ``n_words``, license ``matches``, their sorted distinct ``labels`` and a ``score``.

    ``templates`` maps labels to patterns. Each match has a ``start`` (zero-based word offset), a
    ``length`` and a ``label``; matches are sorted by those fields and may overlap. The score is 0
    if nothing matches and approaches 1 as the longest match gets longer.

    Null text is treated as empty, duplicate rows are preserved, and empty input gives empty
    output. Existing columns with the same names as the added ones are overwritten. Texts are never
    truncated, so a task needs memory on the order of tens of times the size of the longest text.
    """
    automata = {label: WordAutomaton(pattern) for label, pattern in templates.items()}
    vocabulary = set().union(*(automaton.vocabulary for automaton in automata.values()))
    match_type = pa.struct(
        {"start": pa.int64(), "length": pa.int64(), "label": pa.string()}
    )

    def scan_batch(texts: pa.Array) -> pa.StructArray:
        word_counts, matches = [], []
        for content in texts.cast(pa.large_binary()).to_pylist():
            words = words_of(content)
            vocabulary_hits = vocabulary.intersection(words)
            doc_matches = (
                (*span, label)
                for label, automaton in automata.items()
                if automaton.may_accept(vocabulary_hits)
                for span in automaton.find(
                    words,
                    (
                        find_paragraph_starts(content)
                        if automaton.heeds_paragraphs
                        else ()
                    ),
                )
            )
            word_counts.append(len(words))
            matches.append(sorted(doc_matches))
        return to_struct_array(
            n_words=pa.array(word_counts, pa.int64()),
            matches=pa.array(matches, pa.list_(match_type)),
        )

    return_schema = (
        "n_words long, matches array<struct<start: long, length: long, label: string>>"
    )
    max_match_length = zeroifnull(array_max("matches.length"))
    return expand_struct(
        docs, apply_text_udf(scan_batch, return_schema, col(text))
    ).withColumns(
        {
            "labels": sort_array(array_distinct("matches.label")),
            "score": 1 - F.pow(0.5, max_match_length / _CONFIDENCE_HALF_LIFE_WORDS),
        }
    )
