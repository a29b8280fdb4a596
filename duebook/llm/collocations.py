"""Mine the top-scoring collocations with best-first branch and bound.

A phrase that occurs ``a`` times is scored by the minimum Dice coefficient ``2a / (l + r)`` over its
split points, in millionths, where ``l`` and ``r`` are the counts of the left and right parts. Any
extension of a prefix that occurs ``c`` times has ``a <= c`` and ``r >= a``. Splitting after the
first word, which occurs ``f`` times, therefore gives a score of at most ``2c / (f + c)``. This is
the prefix's upper *bound*, and it also applies to the prefix itself.

The first pass counts unigrams and bigrams to build the initial frontier. Each later pass expands
the frontier nodes with the highest bounds: it counts these prefixes extended by one word on either
side, which yields their children and shows whether a longer phrase subsumes them. The search ends
for a language once every bound is strictly below its lowest top-k score, so ties are explored too.
The frontier is stored as a table; only the hashes of one bounded batch are collected to the driver.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    expr,
    lit,
    posexplode,
    split,
    when,
)

from duebook.llm.phrase_counts import (
    BUCKET_BYTES,
    Corpus,
    TextSegments,
    batch_by_language,
)
from duebook.operators.frames import broadcast_if_small, join_skewed, pin_as_table
from duebook.operators.running import row_number, with_running_aggregates

MAX_BATCH_SIZE = 1_000_000
SCORE_SCALE = 1_000_000

_PHRASE_KEY = ["lang", "phrase"]


@dataclass(frozen=True)
class CollocationRules:
    """Criteria for selecting each language's ``top`` phrases of 2 to ``max_words`` words.

    A candidate must occur at least ``min_count`` times. It is subsumed, and excluded, if a longer
    candidate containing it accounts for at least ``absorbing_percent`` percent of its occurrences.
    """

    top: int = 2000
    max_words: int = 4
    min_count: int = 30
    absorbing_percent: int = 80

    def __post_init__(self) -> None:
        if self.top < 1 or self.max_words < 2 or self.min_count < 1:
            raise ValueError(
                "a list needs a place, a phrase two words and one occurrence"
            )


def mine_collocations(
    docs: DataFrame,
    rules: CollocationRules = CollocationRules(),
    max_batch: int = MAX_BATCH_SIZE,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Return the top collocations for each language.

    The output columns are ``lang``, ``rank``, ``phrase``, ``a`` (the phrase count), ``l``, ``r``,
    ``n`` (the language's total word count) and ``score``.

    A-Z is lowercased in ``text``, and phrases never span a newline or any of ``.,;:!?``. If split
    points tie, the first determines ``l`` and ``r``. Phrases with equal scores are ordered by count
    and then by byte order. Each pass expands at most ``max_batch`` prefixes, which affects the
    number of passes but not the result.

    A null language is treated as ``und`` and a null text as empty. Duplicate rows are each counted,
    and other columns are ignored. An empty table, or a language without candidates, produces no
    rows. A task needs memory of roughly 40 times the size of its longest text.
    """
    corpus = Corpus.of(docs, bucket_bytes)
    counts = pin_as_table(corpus.count(_select_unigrams_and_bigrams, rules.min_count))
    totals = counts.filter("phrase = ''").select("lang", col("count").alias("n"))
    nodes = pin_as_table(
        _score_candidates(counts.filter(_phrase_word_count() == 2), counts, rules)
    )
    for iteration in itertools.count():
        # Some top candidates will be subsumed, so target more than the requested number. Double
        # the target whenever the search has reached full-length phrases without converging.
        target_rank = min(
            rules.top << (1 + iteration // max(rules.max_words - 2, 1)), 2**62
        )
        thresholds = pin_as_table(
            _compute_score_thresholds(nodes, rules.top, target_rank)
        )
        batch = _select_frontier_batch(nodes, thresholds, max_batch)
        if batch is None:
            break
        extension_counts = _count_extensions(corpus, batch, rules)
        counts = counts.unionByName(extension_counts)
        nodes = pin_as_table(
            _expand_nodes(nodes, batch, extension_counts, counts, rules)
        )

    top_candidates = nodes.join(broadcast_if_small(thresholds), "lang").filter(
        "score >= bar"
    )
    order = [desc("score"), desc("a"), "phrase"]
    return (
        with_running_aggregates(top_candidates, ["lang"], order, rank=row_number())
        .filter(col("rank") <= rules.top)
        .join(totals, "lang")
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )


def _select_unigrams_and_bigrams(
    _: str, pieces: TextSegments
) -> list[tuple[int, np.ndarray]]:
    """Select all unigrams and bigrams, plus an empty phrase per word for the total word count."""
    return [(size, pieces.starts(max(size, 1))) for size in (0, 1, 2)]


def _phrase_word_count() -> Column:
    return F.size(split("phrase", " "))


def _dice_score_sql(joint_count: str, left_count: str, right_count: str) -> str:
    as_decimal = "CAST({} AS DECIMAL(19, 0))".format
    return f"({2 * SCORE_SCALE} * {as_decimal(joint_count)}) DIV ({as_decimal(left_count)} + {as_decimal(right_count)})"


def _score_candidates(
    candidates: DataFrame, counts: DataFrame, rules: CollocationRules
) -> DataFrame:
    """Build a node for each phrase with its lowest-scoring split and, if extendable, its ``bound``.

    Every subphrase is at least as frequent as the candidate, so it is always present in ``counts``.
    """
    parts_sql = """posexplode(flatten(transform(sequence(1, size - 1), k ->
        array(substring_index(phrase, ' ', k), substring_index(phrase, ' ', k - size)))))
        AS (slot, part)"""
    subphrases = candidates.withColumn("size", _phrase_word_count()).selectExpr(
        *_PHRASE_KEY, "size", "count AS a", parts_sql
    )
    slots = range(2 * (rules.max_words - 1))
    counts_by_slot = array(
        *(F.max(when(col("slot") == slot, col("count"))) for slot in slots)
    )
    left_count = "f[2 * k - 2]"
    right_count = "f[2 * k - 1]"
    split_sql = f"struct({_dice_score_sql('a', left_count, right_count)} AS score, k, {left_count} AS l, {right_count} AS r)"
    return (
        join_skewed(
            subphrases, counts.withColumnRenamed("phrase", "part"), ["lang", "part"]
        )
        .groupBy(*_PHRASE_KEY, "size", "a")
        .agg(counts_by_slot.alias("f"))
        .withColumn(
            "weakest",
            expr(f"array_min(transform(sequence(1, size - 1), k -> {split_sql}))"),
        )
        .selectExpr(
            *(*_PHRASE_KEY, "size", "a", "weakest.l", "weakest.r", "weakest.score"),
            f"if(size < {rules.max_words}, {_dice_score_sql('a', 'f[0]', 'a')}, NULL) AS bound",
        )
    )


def _compute_score_thresholds(
    nodes: DataFrame, top: int, target_rank: int
) -> DataFrame:
    """Return each language's score thresholds and highest bound.

    ``bar`` is the score at rank ``top`` and ``aim`` the score at ``target_rank``. Both come from a
    score histogram with at most a million rows per language. A rank beyond the last node scores 0.
    """
    cumulative_count = F.sum("nodes").over(
        Window.partitionBy("lang").orderBy(desc("score"))
    )

    def score_at(rank: int) -> Column:
        return F.max(when(col("reached") >= rank, col("score")).otherwise(0))

    return (
        nodes.groupBy("lang", "score")
        .agg(count("*").alias("nodes"), F.max("bound").alias("bound"))
        .withColumn("reached", cumulative_count)
        .groupBy("lang")
        .agg(
            score_at(top).alias("bar"),
            score_at(target_rank).alias("aim"),
            F.max("bound").alias("best_bound"),
        )
    )


def _select_frontier_batch(
    nodes: DataFrame, thresholds: DataFrame, max_batch: int
) -> DataFrame | None:
    """Return the prefixes to expand next, or None if the search has converged for all languages."""
    active_langs = broadcast_if_small(thresholds.filter("best_bound >= bar"))
    batch = pin_as_table(
        nodes.join(active_langs, "lang").filter("bound >= aim").select(nodes.columns)
    )
    n_prefixes = batch.count()
    if n_prefixes > max_batch:
        ranked = with_running_aggregates(
            batch, [], [desc("bound"), *_PHRASE_KEY], place=row_number()
        )
        batch = pin_as_table(ranked.filter(col("place") <= max_batch).drop("place"))
    return batch if n_prefixes else None


def _count_extensions(
    corpus: Corpus, batch: DataFrame, rules: CollocationRules
) -> DataFrame:
    """Count the one-word left and right extensions of each prefix in the batch.

    Scoring a child also requires its suffix counts, so each suffix of a prefix is extended too.
    """

    def hash_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, texts in batch_by_language(batches):
            pieces = TextSegments(texts)
            starts = pieces.words.firsts[:-1]
            ends = pieces.words.firsts[1:]
            for size in range(2, (ends - starts).max() + 1):
                phrase_hashes = pieces.hashes(size)[starts[ends - starts == size]]
                suffix_hashes = pieces.hashes(size)[ends[ends - starts >= size] - size]
                row = [
                    [lang],
                    [size],
                    [phrase_hashes.tobytes()],
                    [suffix_hashes.tobytes()],
                ]
                yield pa.record_batch(row, ["lang", "size", "whole", "tails"])

    hashes_df = batch.selectExpr("lang", "phrase AS text").mapInArrow(
        hash_prefixes, "lang string, size long, whole binary, tails binary"
    )
    grouped_hashes = hashes_df.toArrow().group_by(["lang", "size"])
    hash_sets_by_lang: dict[str, list[tuple[int, _HashSet, _HashSet]]] = {}
    for row in grouped_hashes.aggregate(
        [("whole", "list"), ("tails", "list")]
    ).to_pylist():
        hash_sets = _HashSet(row["whole_list"]), _HashSet(row["tails_list"])
        hash_sets_by_lang.setdefault(row["lang"], []).append((row["size"], *hash_sets))
    broadcast_sets = batch.sparkSession.sparkContext.broadcast(hash_sets_by_lang)

    def select_extensions(
        lang: str, pieces: TextSegments
    ) -> Iterator[tuple[int, np.ndarray]]:
        for size, phrase_set, suffix_set in broadcast_sets.value.get(lang, ()):
            starts = pieces.starts(size + 1)
            hashes = pieces.hashes(size)
            yield size + 1, starts[
                suffix_set.has(hashes[starts]) | phrase_set.has(hashes[starts + 1])
            ]

    try:
        return pin_as_table(corpus.count(select_extensions, rules.min_count))
    finally:
        broadcast_sets.destroy()


def _expand_nodes(
    nodes: DataFrame,
    batch: DataFrame,
    extension_counts: DataFrame,
    counts: DataFrame,
    rules: CollocationRules,
) -> DataFrame:
    """Update the nodes after a pass: close the batch, drop subsumed prefixes and add the children.

    Checking one-word extensions is sufficient: if any longer phrase subsumes a prefix, so does the
    one-word extension that it contains.
    """
    prefixes = broadcast_if_small(batch).selectExpr("lang", "phrase AS stem", "a")
    stem_exprs = (
        expr(f"substring_index(phrase, ' ', {n})") for n in ("size - 1", "1 - size")
    )
    extensions = (
        extension_counts.withColumn("size", _phrase_word_count())
        .select("*", posexplode(array(*stem_exprs)).alias("side", "stem"))
        .join(prefixes, ["lang", "stem"])
    )
    subsumed = extensions.filter(
        f"100 * CAST(count AS DECIMAL(19, 0)) >= {rules.absorbing_percent}BD * a"
    ).selectExpr("lang", "stem AS phrase")
    closed = batch.join(subsumed, _PHRASE_KEY, "left_anti").withColumn(
        "bound", lit(None)
    )
    remaining = nodes.join(broadcast_if_small(batch), _PHRASE_KEY, "left_anti")
    children = _score_candidates(
        extensions.filter("side = 0").select(extension_counts.columns), counts, rules
    )
    return remaining.unionByName(closed).unionByName(children)


class _HashSet:
    """Sorted 64-bit hashes with a bitmap prefilter on the low bits to reject most misses quickly."""

    def __init__(self, buffers: list[bytes]):
        self._sorted = np.unique(np.frombuffer(b"".join(buffers), np.uint64))
        self._slots = np.zeros(8 << len(self._sorted).bit_length(), bool)
        self._slots[self._slot(self._sorted)] = True

    def has(self, hashes: np.ndarray) -> np.ndarray:
        found = self._slots[self._slot(hashes)]
        candidates = hashes[found]
        found[found] = (
            self._sorted.take(self._sorted.searchsorted(candidates), mode="clip")
            == candidates
        )
        return found

    def _slot(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (len(self._slots) - 1)
