"""Mask names, tax numbers and free text in the books while keeping them usable for reporting.

The result is pseudonymized, not anonymized: ids, dates and amounts are unchanged.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    concat,
    lit,
    posexplode,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
    upper,
    when,
)

from duebook.functions.text import normalize_move_number, extract_document_numbers
from duebook.operators.frames import join_skewed
from duebook.sources.books import LINE_KEY, PARTNER_KEY, Books
from duebook.sources.schemas import LEDGER_TABLES

ALIAS_HEX_LENGTH = 32

# SHA-256 block size and the HMAC key padding bytes (RFC 2104).
_HMAC_BLOCK_BYTES = 64
_INNER_PAD, _OUTER_PAD = 0x36, 0x5C


def mask_tables(books: Books, secret: str) -> dict[str, DataFrame]:
    """Return all ledger tables with PII masked. Keeps every row but drops undeclared columns."""
    tables = {table.name: books.table(table.name) for table in LEDGER_TABLES}
    pii_columns = {"name", "vat"}.intersection(tables["partners"].columns)
    aliases = {name: pseudonymize(col(name), secret) for name in pii_columns}
    return tables | {
        "partners": tables["partners"].withColumns(aliases),
        "move_lines": _redact_line_refs(tables["move_lines"], books),
    }


def pseudonymize(text: Column, secret: str) -> Column:
    """Return the truncated hex HMAC-SHA-256 of ``text``. Nulls and empty strings are unchanged.

    The key is embedded in the query plan, so protect this job's Spark event logs like the secret.
    """
    key = secret.encode()
    if not key:
        raise ValueError("without a secret, anyone could compute the aliases")
    if len(key) > _HMAC_BLOCK_BYTES:
        key = hashlib.sha256(key).digest()

    def keyed_hash(pad: int, message: Column) -> Column:
        padded_key = bytes(byte ^ pad for byte in key.ljust(_HMAC_BLOCK_BYTES, b"\0"))
        return sha2(concat(lit(padded_key), message), 256)

    digest = keyed_hash(_OUTER_PAD, unhex(keyed_hash(_INNER_PAD, text.cast("binary"))))
    return when(text != "", substring(digest, 1, ALIAS_HEX_LENGTH)).otherwise(text)


def join_partner_aliases(masked_books: Books) -> DataFrame:
    """Join each line of the masked books to its partner's name and VAT aliases."""
    aliases = masked_books.partners.selectExpr(
        *PARTNER_KEY, "name AS name_alias", "vat AS vat_alias"
    )
    return masked_books.lines.join(aliases, PARTNER_KEY, "left").select(
        *LINE_KEY, "partner_id", "name_alias", "vat_alias", "ref", "amount_residual"
    )


def _redact_line_refs(lines: DataFrame, books: Books) -> DataFrame:
    """Redact each ``ref``, keeping only tokens that match a move number in the same ledger.

    A ``ref`` without digits cannot contain a move number, so those lines bypass the shuffle.
    """
    join_key = ["ledger", "id"]
    has_digit = col("ref").rlike("[0-9]").eqNullSafe(True)
    move_numbers = books.moves.select(
        "ledger", normalize_move_number(col("move_name")).alias("number")
    )
    tokens = lines.select(
        *join_key, posexplode(extract_document_numbers("ref")).alias("place", "token")
    )
    ordered_tokens = sort_array(collect_set(struct("place", "token")))["token"]
    redacted_refs = (
        join_skewed(
            tokens.withColumn("number", upper("token")),
            move_numbers.distinct(),
            ["ledger", "number"],
        )
        .groupBy(*join_key)
        .agg(array_join(ordered_tokens, " ").alias("ref"))
    )
    redacted_lines = (
        lines.filter(has_digit).drop("ref").join(redacted_refs, join_key, "left")
    )
    return (
        lines.filter(~has_digit)
        .withColumn("ref", lit(None))
        .unionByName(redacted_lines)
    )
