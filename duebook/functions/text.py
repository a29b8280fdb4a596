"""Normalization and parsing of names, document numbers and payment references."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    regexp_replace,
    split,
    transform,
    trim,
    upper,
    when,
)


def display_name(name: Column | str) -> Column:
    """Format a partner's name for reports: Unicode upper case, otherwise unchanged."""
    return upper(name)


def normalize_name(name: Column | str) -> Column:
    """Uppercase a name and trim and collapse its whitespace, keeping accents and punctuation."""
    return trim(regexp_replace(upper(name), r"\s+", " "))


def normalize_code(code: Column | str) -> Column:
    """Reduce a bill or tax number to its ASCII letters and digits, in upper case."""
    return upper(regexp_replace(code, "[^A-Za-z0-9]+", ""))


def extract_document_numbers(text: Column | str) -> Column:
    """Extract the document numbers from a text, preserving their case.

    A document number is a sequence of ASCII letters, digits and slashes with at least one digit.
    """
    return F.filter(split(text, "[^A-Za-z0-9/]+"), lambda token: token.rlike("[0-9]"))


def extract_normalized_numbers(text: Column | str) -> Column:
    """Uppercase and deduplicate the results of :func:`extract_document_numbers`."""
    return array_distinct(transform(extract_document_numbers(text), upper))


def normalize_move_number(move_name: Column) -> Column:
    """Normalize a move name to match :func:`extract_normalized_numbers`; null if not one token."""
    return when(move_name.rlike(r"\A[A-Za-z0-9/]+\z"), upper(move_name))
