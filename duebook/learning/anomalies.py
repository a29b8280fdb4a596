"""Anomaly scoring for journal entries.

Each posted move is compared with its peer group: moves of the same ledger and type. Each component
is scored as the natural logarithm of its rarity relative to the typical case, so 0 is normal,
scores are additive, and the largest component explains the anomaly (based on Goldstein and Dengel,
"Histogram-based outlier score", 2012).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    datediff,
    expr,
    floor,
    greatest,
    lit,
    log1p,
    log2,
    signum,
    sort_array,
    struct,
    var_pop,
    weekday,
    when,
    xxhash64,
)

from duebook.functions.dates import utc_day, utc_hour
from duebook.functions.money import net_debit, total
from duebook.operators.frames import broadcast_if_small, join_skewed, pin, pin_as_table
from duebook.plans.lines import get_posted_moves, with_side
from duebook.sources.books import MOVE_KEY, PARTNER_KEY, Books

_PEER_GROUP_KEY = ["ledger", "peer_type"]
_CATEGORICAL_FEATURES = ("accounts", "has_partner", "hour", "weekday", "lag")
_SCORE_COMPONENTS = ("account", "amount", "partner", "timing")
# Weight of the peer group prior, in moves, when smoothing a partner's statistics.
_PRIOR_MOVE_COUNT = 3


def score_moves(books: Books) -> DataFrame:
    """Return each posted move that has lines, with four scores, their sum and ``main_reason``."""
    move_features = pin_as_table(_build_move_features(books))
    moves = _add_partner_stats(move_features)
    for feature, rarities in _compute_feature_rarities(move_features).items():
        moves = moves.join(broadcast_if_small(rarities), [*_PEER_GROUP_KEY, feature])

    # Two standard deviations score 1.7; the heavy tail keeps one component from dominating.
    # Unusually small amounts carry less risk, so they get half the weight.
    deviation = col("log_amount") - col("usual")
    weight = when(deviation > 0, 2.5).otherwise(1.25)
    amount_score = weight * log1p(deviation**2 / col("variance") / 4)
    scored_moves = moves.withColumns(
        {
            "account_score": col("accounts_rarity"),
            "amount_score": amount_score,
            "partner_score": expr("has_partner_rarity + type_rarity"),
            "timing_score": expr("hour_rarity + weekday_rarity + lag_rarity"),
        }
    )
    score_structs = (
        struct(col(f"{name}_score").alias("score"), lit(name).alias("name"))
        for name in _SCORE_COMPONENTS
    )
    return scored_moves.select(
        *MOVE_KEY,
        "move_name",
        "move_type",
        "partner_id",
        "amount",
        *(f"{name}_score" for name in _SCORE_COMPONENTS),
        expr(" + ".join(f"{name}_score" for name in _SCORE_COMPONENTS)).alias("score"),
        greatest(*score_structs)["name"].alias("main_reason"),
    )


def _build_move_features(books: Books) -> DataFrame:
    """Build one row per move, with categorical features encoded as integers (-1 if unknown)."""
    direction = signum(net_debit())
    # The set size is bounded by the chart of accounts, regardless of the move's line count.
    posting_hashes = sort_array(collect_set(xxhash64("account_id", direction)))
    lag = datediff(utc_day("entered_at"), "date")
    features = {
        "accounts": col("accounts"),
        "has_partner": col("partner_id").isNotNull() | ~col("needs_partner"),
        "hour": floor(utc_hour("entered_at") / 3),
        "weekday": weekday(utc_day("entered_at")),
        # Log2 bins, with same-day and next-day entries in bin 0; future-dated entries get 99.
        "lag": when(lag < 0, 99).when(lag == 0, 0).otherwise(floor(log2(lag))),
    }
    return (
        with_side(books.lines, books, how="left")
        .groupBy(*MOVE_KEY)
        .agg(
            xxhash64(posting_hashes).alias("accounts"),
            greatest(total(F.abs("debit")), total(F.abs("credit"))).alias("amount"),
            F.min("partner_id").alias("partner_id"),
            (count("side") > 0).alias("needs_partner"),
            F.min("date").alias("date"),
            F.max("created_at").alias("entered_at"),
        )
        .join(get_posted_moves(books), MOVE_KEY)
        .select(
            *MOVE_KEY,
            "move_name",
            "move_type",
            coalesce("move_type", lit("")).alias("peer_type"),
            "partner_id",
            "amount",
            log1p("amount").alias("log_amount"),
            *(
                coalesce(feature.cast("bigint"), lit(-1)).alias(name)
                for name, feature in features.items()
            ),
        )
    )


def _compute_feature_rarities(moves: DataFrame) -> dict[str, DataFrame]:
    """Return, per feature, the log rarity of each value relative to its peer group's mode."""
    feature_values = moves.unpivot(
        _PEER_GROUP_KEY, list(_CATEGORICAL_FEATURES), "trait", "value"
    )
    counts = pin(feature_values.groupBy(*_PEER_GROUP_KEY, "trait", "value").count())
    max_counts = counts.groupBy(*_PEER_GROUP_KEY, "trait").agg(
        F.max("count").alias("most")
    )
    rarities = pin_as_table(
        counts.join(max_counts, [*_PEER_GROUP_KEY, "trait"]).withColumn(
            "rarity", expr("ln(most / count)")
        )
    )
    return {
        feature: rarities.filter(col("trait") == feature).selectExpr(
            *_PEER_GROUP_KEY, f"value AS {feature}", f"rarity AS {feature}_rarity"
        )
        for feature in _CATEGORICAL_FEATURES
    }


def _add_partner_stats(moves: DataFrame) -> DataFrame:
    """Add the partner's mean log amount (``usual``), its ``variance`` and the move type's rarity.

    The mean and variance are leave-one-out; otherwise a single very large move would look normal.
    """
    peer_stats = moves.groupBy(*_PEER_GROUP_KEY).agg(
        avg("log_amount").alias("peer_mean"),
        var_pop("log_amount").alias("peer_variance"),
    )
    partner_stats = (
        moves.groupBy(*_PEER_GROUP_KEY, "partner_id")
        .agg(
            count("*").alias("moves"),
            F.sum("log_amount").alias("log_sum"),
            F.sum(F.pow("log_amount", 2)).alias("square_sum"),
        )
        .withColumn("most", F.max("moves").over(Window.partitionBy(*PARTNER_KEY)))
    )

    def smoothed_mean(partner_sum: str, current_value: str, prior: str) -> Column:
        return expr(
            f"(coalesce({partner_sum} - {current_value}, 0) + {_PRIOR_MOVE_COUNT} * ({prior}))"
            f" / (coalesce(moves - 1, 0) + {_PRIOR_MOVE_COUNT})"
        )

    mean = smoothed_mean("log_sum", "log_amount", "peer_mean")
    mean_square = smoothed_mean(
        "square_sum", "pow(log_amount, 2)", "peer_variance + pow(peer_mean, 2)"
    )
    return (
        join_skewed(moves, partner_stats, [*_PEER_GROUP_KEY, "partner_id"], "left")
        .join(broadcast_if_small(pin_as_table(peer_stats)), _PEER_GROUP_KEY)
        .withColumns(
            {
                "usual": mean,
                "variance": greatest(mean_square - mean * mean, lit(0.01)),
                "type_rarity": expr("coalesce(ln(most / moves), 0)"),
            }
        )
    )
