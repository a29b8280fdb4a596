"""Model-based matching of receipts to invoices.

A random forest scores (receipt, invoice) pairs, and each receipt is matched to the best of its
customer's invoices issued by that date. Only a few pairs need scoring. Pairs that match on invoice
number or amount are found by equi-joins and scored first. The trees give upper bounds on the score
of any other pair, one for open invoices and one for settled invoices. Only receipts whose best
score does not already exceed a bound are compared with those invoices.

Pairs are materialised only for blocking keys with few invoices. Skewed keys, such as a large
customer's open invoices, use a branch-and-bound search within each task. Neither compute nor shuffle
size therefore grows with the product of a customer's receipts and invoices.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    first,
    lit,
    max_by,
    when,
    xxhash64,
)

from duebook.learning import receipt_pairs as pairs
from duebook.learning.forests import (
    SplitNode,
    Tree,
    ceiling,
    extract_trees,
    convert_log_thresholds,
)
from duebook.learning.invoice_search import search_invoices
from duebook.learning.receipt_pairs import (
    BLOCKING_KEY,
    RECEIPT_IN_SPAN_SQL,
    FEATURES,
    PAIR_KEY,
    RECEIPT_KEY,
    STRONG_FEATURES,
)
from duebook.learning.training import feature_vector, repartition_deterministically
from duebook.operators.bitmaps import prefilter_by_keys
from duebook.operators.frames import (
    broadcast_if_small,
    join_skewed,
    pin_as_table,
    union_by_name,
)
from duebook.operators.tiles import TILE_ROWS, join_in_tiles, join_sampled
from duebook.sources.books import Books

MAX_EXAMPLES = 200_000

_EXAMPLES_PER_RECEIPT = 10
_SPANS_PER_BLOCKING_KEY = 16
# Scores are scaled and compared as integers.
_SCORE_SCALE = 10**9
# Feature weights, in sixteenths, used when there is no training data.
_FALLBACK_WEIGHTS = {
    "by_number": 8,
    "by_serial": 4,
    "by_billed": 2,
    "by_rest": 2,
    "is_open": 1,
}


@dataclass(frozen=True)
class Matcher:
    """A pair-scoring model, with upper bounds on the score of pairs that have no strong feature.

    ``predict`` adds a ``prediction`` column. Averaging the ``trees`` gives the same prediction, but
    from raw amount ratios instead of their logarithms.
    """

    predict: Callable[[DataFrame], DataFrame]
    open_ceiling: float
    settled_ceiling: float
    trees: tuple[Tree, ...]


def propose_invoice_matches(
    books: Books, learn_until: date, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Return the most likely invoice line for each receipt dated after ``learn_until``.

    ``has_match`` indicates whether the receipt is reconciled with any candidate invoice. The forest
    is trained on at most ``max_examples`` pairs, using receipts up to ``learn_until``.
    """
    receipts = pin_as_table(pairs.get_receipts(books))
    spans = pin_as_table(pairs.build_invoice_spans(books))
    is_new = col("received_on") > learn_until
    # Mask span end dates after the cutoff so future data cannot leak, even through sampling.
    masked_until = when(col("until") <= learn_until, col("until"))
    train_spans = spans.filter(col("since") <= learn_until).withColumn(
        "until", masked_until
    )
    matcher = fit_matcher(books, receipts.filter(~is_new), train_spans, max_examples)
    current_spans = spans.filter(col("until").isNull() | (col("until") > learn_until))
    reconciled_df = pairs.get_reconciled_pairs(
        books, receipts.filter(is_new), current_spans
    )
    return (
        select_best_invoices(receipts.filter(is_new), current_spans, matcher)
        .join(
            reconciled_df.selectExpr(*RECEIPT_KEY, "true AS has_match").distinct(),
            RECEIPT_KEY,
            "left",
        )
        .selectExpr(
            *RECEIPT_KEY,
            "coalesce(has_match, false) AS has_match",
            "line_id AS proposed_line_id",
            f"least(score / {_SCORE_SCALE}, 1d) AS confidence",
        )
    )


def fit_matcher(
    books: Books, receipts: DataFrame, spans: DataFrame, max_examples: int
) -> Matcher:
    """Train on sampled receipts, using reconciled pairs and a few negatives per blocking key."""
    n_receipts = max(max_examples // _EXAMPLES_PER_RECEIPT, 1)
    sampled_receipts = pin_as_table(
        receipts.orderBy(xxhash64(*RECEIPT_KEY)).limit(n_receipts)
    )
    indexed_receipts = pairs.index_receipts_by_blocking_key(sampled_receipts)
    blocking_keys = broadcast_if_small(
        pin_as_table(indexed_receipts.select(*BLOCKING_KEY).distinct())
    )
    indexed_spans = pin_as_table(
        join_skewed(
            pairs.index_spans_by_blocking_key(spans),
            blocking_keys,
            BLOCKING_KEY,
            "left_semi",
        )
    )
    candidates = join_sampled(
        indexed_receipts, indexed_spans, BLOCKING_KEY, _SPANS_PER_BLOCKING_KEY
    )
    labelled_df = union_by_name(
        df.select(
            *PAIR_KEY,
            lit(label).alias("label"),
            feature_vector(list(FEATURES.values())),
        )
        for df, label in (
            (pairs.get_reconciled_pairs(books, sampled_receipts, spans), 1.0),
            (candidates.filter(RECEIPT_IN_SPAN_SQL), 0.0),
        )
    )
    sample_df = (
        labelled_df.groupBy(*PAIR_KEY)
        .agg(F.max("label").alias("label"), first("features").alias("features"))
        .orderBy(xxhash64(*PAIR_KEY))
        .limit(max_examples)
    )
    train_df = repartition_deterministically(pin_as_table(sample_df), PAIR_KEY)
    if train_df is None:
        fallback_sql = " + ".join(
            f"{weight} / 16 * int({FEATURES[name]})"
            for name, weight in _FALLBACK_WEIGHTS.items()
        )
        n_trees = len(_FALLBACK_WEIGHTS)
        trees = tuple(
            SplitNode(name, 0.5, 0.0, n_trees * weight / 16)
            for name, weight in _FALLBACK_WEIGHTS.items()
        )
        return Matcher(
            lambda df: df.withColumn("prediction", expr(fallback_sql)), 1 / 16, 0, trees
        )

    # With binary labels, a regression leaf's mean is the match probability.
    forest = RandomForestRegressor(
        numTrees=20, maxDepth=8, minInstancesPerNode=5, seed=1
    )
    model = forest.fit(train_df)
    trees = extract_trees(model, list(FEATURES))
    weak_ranges = dict.fromkeys(STRONG_FEATURES, (0, 0))
    settled_ranges = {
        "is_open": (0, 0),
        "share_of_rest": (pairs.MISSING_REMAINDER, pairs.MISSING_REMAINDER),
    }
    return Matcher(
        lambda df: model.transform(
            df.select("*", feature_vector(list(FEATURES.values())))
        ),
        open_ceiling=ceiling(trees, {**weak_ranges, "is_open": (1, 1)}),
        settled_ceiling=ceiling(trees, {**weak_ranges, **settled_ranges}),
        trees=convert_log_thresholds(books.spark, trees, pairs.LOG_FEATURES),
    )


def select_best_invoices(
    receipts: DataFrame, spans: DataFrame, matcher: Matcher, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return the ``line_id`` with the highest ``score`` per receipt, breaking ties by lowest ID."""
    key_counts = pairs.index_spans_by_blocking_key(spans).groupBy(*BLOCKING_KEY).count()
    skewed_keys = broadcast_if_small(
        pin_as_table(key_counts.filter(col("count") > tile_rows))
    )
    skewed_key_types = skewed_keys.agg(collect_set("clue")).first()[0]

    def score_candidates(
        pending_receipts: DataFrame, *key_types: int, condition: str = "true"
    ) -> DataFrame:
        indexed_spans = pairs.index_spans_by_blocking_key(spans, key_types)
        indexed_receipts = prefilter_by_keys(
            pairs.index_receipts_by_blocking_key(pending_receipts, key_types),
            indexed_spans.select(*BLOCKING_KEY),
        )
        join_inputs, search_results = [
            pin_as_table(indexed_receipts),
            indexed_spans,
        ], []
        if any(key_type in skewed_key_types for key_type in key_types):
            skewed_inputs = (
                join_skewed(df, skewed_keys, BLOCKING_KEY, "left_semi")
                for df in join_inputs
            )
            search_results = [
                search_invoices(*skewed_inputs, matcher.trees, _SCORE_SCALE, tile_rows)
            ]
            join_inputs = [
                join_skewed(df, skewed_keys, BLOCKING_KEY, "left_anti")
                for df in join_inputs
            ]
        candidates = (
            join_in_tiles(*join_inputs, BLOCKING_KEY, tile_rows)
            .filter(RECEIPT_IN_SPAN_SQL)
            .filter(condition)
        )
        score_sql = f"floor(prediction * {_SCORE_SCALE}) AS score"
        return union_by_name(
            [
                matcher.predict(candidates).selectExpr(*PAIR_KEY, score_sql),
                *search_results,
            ]
        )

    has_strong_feature = " OR ".join(
        f"({feature})" for feature in STRONG_FEATURES.values()
    )
    receipts_to_score = receipts.withColumn("to_beat", lit(0).cast("long"))
    best_matches = _best(
        score_candidates(
            receipts_to_score,
            pairs.SERIAL,
            pairs.BILLED,
            pairs.REST,
            condition=has_strong_feature,
        )
    )
    upper_bounds = {
        pairs.OPEN: matcher.open_ceiling,
        pairs.SETTLED: matcher.settled_ceiling,
    }
    for key_type, upper_bound in upper_bounds.items():
        best_scores = best_matches.selectExpr(*RECEIPT_KEY, "score AS to_beat")
        receipts_to_score = receipts.join(best_scores, RECEIPT_KEY, "left").fillna(
            0, ["to_beat"]
        )
        improvable_df = receipts_to_score.filter(
            col("to_beat") <= upper_bound * _SCORE_SCALE + 1
        )
        best_matches = _best(
            union_by_name([best_matches, score_candidates(improvable_df, key_type)])
        )
    return best_matches


def _best(scored_df: DataFrame) -> DataFrame:
    """Keep the top pair per receipt, packing score and ID into one value for hash aggregation."""
    rank = expr(f"CAST(score AS DECIMAL(12, 0)) * {2**64}BD - line_id")
    aggregates = max_by("line_id", rank).alias("line_id"), F.max("score").alias("score")
    return pin_as_table(scored_df.groupBy(*RECEIPT_KEY).agg(*aggregates))
