"""Language-agnostic, document-level text statistics."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from duebook.llm.texts import (
    TokenizedTexts,
    to_code_points,
    dense_ids,
    apply_text_udf,
    to_struct_array,
)

_CHARACTER_CLASSES = {
    "blank": " \t\n\v\f\r",
    "upper": string.ascii_uppercase,
    "digit": string.digits,
    "symbol": "#*$%&|<>",
    "pause": ".,;:",
    "emphasis": "!?",
}
_REPEAT_WINDOW = 3
_SHORT_WORD_LENGTH = 3

STATISTICS = (
    "n_words",
    "mean_word_length",
    "words_per_line",
    "upper_share",
    "digit_share",
    "symbol_share",
    "pause_share",
    "emphasis_share",
    "short_word_share",
    "lone_word_share",
    "repeat_word_share",
    "stutter_share",
    "dup_line_share",
)


def text_statistics(text: Column) -> Column:
    """Return a struct with a double for each of ``STATISTICS``, all 0 for a null or empty text."""
    return apply_text_udf(
        _statistics, ", ".join(f"{name} double" for name in STATISTICS), text
    )


def _statistics(texts: pa.Array) -> pa.StructArray:
    words = TokenizedTexts.of(texts)
    code_points, lengths = to_code_points(texts)
    char_counts = count_characters(code_points, lengths)
    n_word_chars = lengths - char_counts.pop("blank")
    n_lines, n_dup_lines = count_lines(texts)
    is_short = (
        pc.utf8_length(words.vocabulary).to_numpy()[words.ids] <= _SHORT_WORD_LENGTH
    )
    repeats_previous = (np.diff(words.ids, prepend=-1) == 0) & (
        np.diff(words.owners, prepend=-1) == 0
    )
    n_words = np.maximum(words.counts, 1)
    return to_struct_array(
        n_words=words.counts.astype(np.float64),
        mean_word_length=n_word_chars / n_words,
        words_per_line=words.counts / np.maximum(n_lines, 1),
        **{
            f"{name}_share": n / np.maximum(n_word_chars, 1)
            for name, n in char_counts.items()
        },
        short_word_share=words.count(is_short) / n_words,
        lone_word_share=(words.counts - count_repeated_words(words, 1)) / n_words,
        repeat_word_share=count_repeated_words(words) / n_words,
        stutter_share=words.count(repeats_previous) / n_words,
        dup_line_share=n_dup_lines / np.maximum(n_lines, 1),
    )


def count_characters(
    code_points: np.ndarray, lengths: np.ndarray
) -> dict[str, np.ndarray]:
    """Count the code points in each ASCII character class, per text."""
    other_class = len(_CHARACTER_CLASSES)
    class_lookup = np.full(129, other_class, np.uint8)
    for index, chars in enumerate(_CHARACTER_CLASSES.values()):
        class_lookup[list(chars.encode())] = index
    bins = np.repeat(np.arange(len(lengths)) * (other_class + 1), lengths)
    bins += class_lookup.take(code_points, mode="clip")
    counts = np.bincount(bins, minlength=len(lengths) * (other_class + 1)).reshape(
        -1, other_class + 1
    )
    return {name: counts[:, index] for index, name in enumerate(_CHARACTER_CLASSES)}


def count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count, per text, the non-blank lines and how many of them duplicate an earlier line."""
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.greater(
        pc.binary_length(pc.ascii_trim_whitespace(lines.flatten())), 0
    )
    line_ids = pc.dictionary_encode(lines.flatten().filter(has_word)).indices.to_numpy()
    text_indices = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    _, first_indices = np.unique(
        text_indices * len(line_ids) + line_ids, return_index=True
    )
    n_lines = np.bincount(text_indices, minlength=len(texts))
    return n_lines, n_lines - np.bincount(
        text_indices[first_indices], minlength=len(texts)
    )


def count_repeated_words(
    words: TokenizedTexts, width: int = _REPEAT_WINDOW
) -> np.ndarray:
    """Count, per text, the words covered by a ``width``-word n-gram that repeats in that text."""
    n_windows = max(len(words.ids) - width + 1, 0)
    base = len(words.vocabulary) + 1
    keys = words.owners[:n_windows]
    for shift in range(width):
        if keys.max(initial=0) >= np.iinfo(np.int64).max // base:
            keys = dense_ids(keys)
        keys = keys * base + words.ids[shift : shift + n_windows]
    starts = np.flatnonzero(words.owners[:n_windows] == words.owners[width - 1 :])
    window_ids = dense_ids(keys[starts])
    repeated_starts = starts[np.bincount(window_ids)[window_ids] > 1]
    is_covered = np.zeros(len(words.ids), bool)
    for shift in range(width):
        is_covered[repeated_starts + shift] = True
    return words.count(is_covered)
