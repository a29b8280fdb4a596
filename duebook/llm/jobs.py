"""Jobs that run the corpus operators with production settings on full Parquet tables."""

from __future__ import annotations

import os
from collections.abc import Mapping
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lower, lpad

from duebook.llm import ngram_quality, rule_ensemble
from duebook.llm.chat import compute_chat_digests, format_chats
from duebook.llm.collocations import mine_collocations
from duebook.llm.examples import is_held_out, get_labelled_texts
from duebook.llm.html_extraction import extract_main_text
from duebook.llm.license_templates import BASE_PHRASES
from duebook.llm.licenses import scan_licenses
from duebook.llm.mixing import mix_sources
from duebook.llm.neighbours import find_nearest_neighbours
from duebook.llm.packing import pack
from duebook.llm.repair import repair_conversations, summarize_repairs
from duebook.llm.secret_examples import generate_seed_findings
from duebook.llm.secret_scan import fit_secret_forest, scan_secrets
from duebook.llm.simhash import near_duplicate_groups
from duebook.llm.substrings import remove_repeats
from duebook.llm.texts import words_sha256
from duebook.llm.tokens import tokenize_documents

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
TOKENIZER_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_reference_sql(name: str) -> str:
    """Return the DuckDB query that tests use to verify the exactly specified part of a result."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def chat_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format all conversations and compute digests of their turns and loss masks."""
    return compute_chat_digests(
        format_chats(read_table(spark, data_dir, "conversations"))
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, without token ids."""
    chunks_df = training_pieces(read_table(spark, data_dir, "documents"), tokenizer_dir)
    return pack(chunks_df.drop("ids"), SEQUENCE_TOKENS)


def training_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into chunks that fit a training sequence, each with a token id checksum.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks_df = tokenize_documents(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return chunks_df.withColumn("ids_crc32", crc32("ids"))


def quality_model(
    spark: SparkSession, data_dir: str, max_examples: int = rule_ensemble.MAX_EXAMPLES
) -> rule_ensemble.RuleEnsemble:
    """Fit the rule ensemble on up to ``max_examples`` examples, excluding the holdout set."""
    examples_df = _load_quality_examples(spark, data_dir, max_examples)
    return rule_ensemble.fit_rule_ensemble(examples_df, max_examples)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with the rule ensemble and flag those in the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    return rule_ensemble.score_quality(docs, quality_model(spark, data_dir)).select(
        "doc_id", is_held_out(col("doc_id")).alias("held_out"), "score", "predicted"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the lowest id in its near-duplicate group."""
    groups_df = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, with its length and the amount of boilerplate removed."""
    texts_df = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return texts_df.select(
        "page_id", "url", "text", n_chars, "template_chars", "furniture_chars"
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels, with the count and offset range of base phrases."""
    base_matches = F.filter("matches", lambda match: match["label"].isin(*BASE_PHRASES))
    return (
        scan_licenses(read_table(spark, data_dir, "documents"))
        .withColumn("base", base_matches)
        .selectExpr(
            "doc_id",
            "n_words",
            "bigint(size(base)) AS n_base",
            "array_min(base.start) AS first_word",
            "array_max(base.start) AS last_word",
            "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
            "array_join(labels, ',') AS labels",
            "score",
        )
    )


def quality_verdicts(
    spark: SparkSession, data_dir: str, max_examples: int = ngram_quality.MAX_EXAMPLES
) -> DataFrame:
    """Return each document's counts and whether it passes the fixed thresholds and n-gram model."""
    examples_df = _load_quality_examples(spark, data_dir, max_examples)
    model = ngram_quality.fit_ngram_model(examples_df, max_examples)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return ngram_quality.apply_quality_rules(docs, model).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "probability"),
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, query_every: int = 100, k: int = 10
) -> DataFrame:
    """Find the ``k`` nearest neighbours of embeddings whose id is a multiple of ``query_every``."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings_df.filter(col("vec_id") % query_every == 0), embeddings_df, k
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the credentials detected in each document, along with its redacted text."""
    forest = fit_secret_forest(generate_seed_findings(spark))
    scanned_df = scan_secrets(
        read_table(spark, data_dir, "documents"), forest, path="source"
    )
    return scanned_df.select(
        "doc_id", "n_candidates", "n_secrets", "findings", "redacted"
    )


def source_mix(
    spark: SparkSession,
    data_dir: str,
    weights: Mapping[str | None, float] | None = None,
) -> DataFrame:
    """Sample one shuffled epoch, by default weighting sources by the square root of their size."""
    return mix_sources(read_table(spark, data_dir, "documents"), weights)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in duplicated passages and hash the remaining words."""
    deduplicated_df = remove_repeats(read_table(spark, data_dir, "documents"))
    digest = words_sha256(col("kept_text")).alias("kept_sha256")
    return deduplicated_df.select("doc_id", "n_words", "n_removed", digest)


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations for each language."""
    return mine_collocations(read_table(spark, data_dir, "documents"))


def conversation_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each conversation's errors and the minimum-cost edits that repair it."""
    return summarize_repairs(
        repair_conversations(read_table(spark, data_dir, "conversations"))
    )


def _load_quality_examples(
    spark: SparkSession, data_dir: str, max_examples: int
) -> DataFrame:
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return get_labelled_texts(docs, labels, "quality", max_examples)
