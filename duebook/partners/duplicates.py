"""Detect duplicate company records, which split a firm's aging across several rows."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    collect_set,
    count,
    greatest,
    least,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    size,
    struct,
    when,
)

from duebook.functions.text import normalize_code, normalize_name
from duebook.operators.frames import join_skewed, pin
from duebook.operators.graphs import connected_components
from duebook.operators.similarity import find_similar_sets
from duebook.sources.books import PARTNER_KEY, Books

# Anything shorter is a placeholder such as "N/A" or "pending".
MIN_TAX_NUMBER_LENGTH = 8


def resolve_identities(books: Books) -> DataFrame:
    """Resolve each company record to its firm, within and across ledgers.

    Records belong to the same firm if they are transitively connected by matching tax numbers or
    names. A firm is identified by its lowest partner key. Edges link each record to the lowest
    record with the same match key, rather than to every other such record.
    """
    tax_key = normalize_code("vat")
    name_key = normalize_name("name")
    companies = books.partners.filter("is_company").withColumn(
        "node", struct(*PARTNER_KEY)
    )
    match_keys = array(
        when(length(tax_key) >= MIN_TAX_NUMBER_LENGTH, tax_key), name_key
    )
    node_keys = companies.select(
        "node", posexplode(match_keys).alias("kind", "key")
    ).filter("key != ''")
    duplicate_keys = (
        node_keys.groupBy("kind", "key")
        .agg(F.min("node").alias("b"), count("*").alias("holders"))
        .filter("holders > 1")
    )
    edges = (
        join_skewed(node_keys, duplicate_keys, ["kind", "key"])
        .selectExpr("node AS a", "b")
        .filter("a != b")
    )
    components = pin(connected_components(pin(edges)))
    firms = components.groupBy("component").agg(
        F.min("node").alias("first"),
        count("*").alias("members"),
        size(collect_set("node.ledger")).alias("ledger_count"),
    )
    canonical_node = coalesce("first", "node")
    return companies.join(
        join_skewed(components, firms, ["component"]), "node", "left"
    ).select(
        *PARTNER_KEY,
        canonical_node["ledger"].alias("identity_ledger"),
        canonical_node["partner_id"].alias("identity_partner_id"),
        *(
            coalesce(count_col, lit(1)).alias(count_col)
            for count_col in ("members", "ledger_count")
        ),
    )


def find_similar_names(books: Books, threshold: Decimal) -> DataFrame:
    """Return company pairs within a ledger whose names have a trigram similarity >= ``threshold``.

    Names are deduplicated first, so each is matched once regardless of how many records share it.
    """
    company_names = (
        books.partners.filter("is_company")
        .select(*PARTNER_KEY, normalize_name("name").alias("key"))
        .filter("length(key) >= 3")
    )
    distinct_names = pin(
        company_names.groupBy("ledger", "key").agg(count("*").alias("records"))
    )
    trigrams = array_distinct(regexp_extract_all("key", lit(r"(?s)(?=(.{3}))."), 1))
    fuzzy_matches = find_similar_sets(
        distinct_names.withColumn("tokens", trigrams), ["ledger"], threshold
    )
    exact_matches = distinct_names.filter("records > 1").selectExpr(
        "ledger", "key", "key other_key", "1d similarity"
    )
    other_names = company_names.withColumnsRenamed(
        {"partner_id": "other_id", "key": "other_key"}
    )
    return (
        fuzzy_matches.unionByName(exact_matches)
        .join(company_names, ["ledger", "key"])
        .join(other_names, ["ledger", "other_key"])
        .filter("key != other_key OR partner_id < other_id")
        .select(
            "ledger",
            least("partner_id", "other_id").alias("partner_id"),
            greatest("partner_id", "other_id").alias("other_partner_id"),
            "similarity",
        )
    )
