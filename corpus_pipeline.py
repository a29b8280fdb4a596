"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the output of the previous stage, and the input table directory. All
stages except the last preserve the input columns, regardless of their names. Every stage handles
texts of any length without truncation and returns no rows for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, struct

from duebook.llm.jobs import SEQUENCE_TOKENS, quality_model, read_table, training_pieces
from duebook.llm.mixing import mix_sources
from duebook.llm.packing import pack
from duebook.llm.rule_ensemble import filter_by_quality
from duebook.llm.secret_examples import generate_seed_findings
from duebook.llm.secret_scan import fit_secret_forest, redact_secrets
from duebook.llm.simhash import drop_near_duplicates
from duebook.operators.frames import pin_as_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a rule ensemble trained on the labelled documents in ``sf_dir``.

    Null text is scored as empty text, and duplicate rows are kept or dropped together. No other
    column is read, so nulls and conflicting names in other columns pass through unchanged.
    """
    return filter_by_quality(docs, quality_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each group of SimHash near-duplicates.

    Null and empty texts form one group. Duplicate rows are reduced to one, and a null id is kept
    only if its group has no non-null id. Other columns pass through unchanged.
    """
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials in the text and recompute ``n_chars``. No documents are dropped.

    Null text stays null, as does its ``n_chars``; empty text stays empty. A null source is treated
    as an empty path. Duplicate rows and all other columns pass through unchanged.
    """
    forest = fit_secret_forest(generate_seed_findings(spark))
    redacted = redact_secrets(docs, forest, path="source")
    return redacted.withColumn("n_chars", length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, upweighting small sources. Repeated documents keep their id.

    Null is treated as a regular source, null or empty text counts as one character, and duplicate
    rows are sampled the same number of times. Input columns such as ``copy`` are not overwritten.
    """
    wrapped = docs.select("doc_id", "source", "text", struct("*").alias("document"))
    return mix_sources(wrapped).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of every row, including duplicates, into training sequences.

    Null or empty text yields one chunk containing only the end token; long text is split into
    multiple chunks. ``doc_id`` is the only input column retained, and may be null.
    """
    return pack(training_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("secret_scan", redact),
    ("source_mixing", mix),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = pin_as_table(stage(spark, docs, sf_dir))
    return docs
