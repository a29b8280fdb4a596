"""Customer segmentation by payment behaviour."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    least,
    lit,
    ln,
    stddev_pop,
    struct,
)

from duebook.learning.training import repartition_deterministically
from duebook.operators.frames import pin
from duebook.plans.balances import invoice_durations, build_unpaid_spans
from duebook.sources.books import PARTNER_KEY, Books

MIN_INVOICES = 3
DURATION_CAP_DAYS = 180


def cluster_payers(
    books: Books, as_of: date, n_segments: int, restarts: int = 2
) -> DataFrame:
    """Cluster customers by invoice count, mean days to pay and share of open invoices.

    The three features are standardised across all ledgers. K-means can converge to a poor local
    optimum, so it is run with several seeds and the model with the lowest training cost is kept.
    """
    customers = pin(
        invoice_durations(build_unpaid_spans(books), as_of)
        .filter("partner_id IS NOT NULL")
        .groupBy(*PARTNER_KEY)
        .agg(
            count("*").alias("invoices"),
            avg(least("duration", lit(DURATION_CAP_DAYS))).alias("mean_days"),
            avg((~col("settled")).cast("int")).alias("open_share"),
        )
        .filter(col("invoices") >= MIN_INVOICES)
    )
    features = [ln("invoices"), col("mean_days"), col("open_share")]
    feature_stats = customers.agg(
        *(struct(avg(feature), stddev_pop(feature)) for feature in features)
    ).first()
    scaled_features = [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(features, feature_stats)
        if stddev is not None and stddev > 1e-12
    ]
    if not scaled_features:
        return customers.withColumn("segment", lit(0))
    features_df = customers.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    train_df = repartition_deterministically(features_df, PARTNER_KEY)
    models = [
        KMeans(
            k=n_segments, seed=seed, maxIter=60, tol=5e-3, predictionCol="segment"
        ).fit(train_df)
        for seed in range(restarts)
    ]
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )
