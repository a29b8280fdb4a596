"""Machine learning jobs. Each reads the accounting tables in ``data_dir``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duebook.learning import (
    anomalies,
    forecast,
    payment_behaviour,
    receipt_matching,
    segments,
)
from duebook.period import CLOSE_DATE, LAST_YEAR_END
from duebook.sources.books import Books


def late_payment_risk(
    spark: SparkSession,
    data_dir: str,
    learn_until: date = LAST_YEAR_END,
    as_of: date = CLOSE_DATE,
) -> DataFrame:
    """Predict the probability that each new invoice is still unpaid 30 days after its due date."""
    books = Books.from_folder(spark, data_dir)
    return payment_behaviour.predict_late_payment_risk(books, learn_until, as_of)


def days_to_pay_prediction(
    spark: SparkSession,
    data_dir: str,
    learn_until: date = LAST_YEAR_END,
    as_of: date = CLOSE_DATE,
) -> DataFrame:
    """Predict the number of days until each new invoice is settled."""
    return payment_behaviour.predict_days_to_pay(
        Books.from_folder(spark, data_dir), learn_until, as_of
    )


def payer_segments(
    spark: SparkSession, data_dir: str, as_of: date = CLOSE_DATE, count: int = 5
) -> DataFrame:
    """Cluster customers by invoice count, mean days to pay and share of open invoices."""
    return segments.cluster_payers(Books.from_folder(spark, data_dir), as_of, count)


def learned_receipt_matching(
    spark: SparkSession,
    data_dir: str,
    learn_until: date = LAST_YEAR_END,
    max_examples: int = receipt_matching.MAX_EXAMPLES,
) -> DataFrame:
    """Match each new receipt to its most likely invoice by reference text, amount and timing."""
    books = Books.from_folder(spark, data_dir)
    return receipt_matching.propose_invoice_matches(books, learn_until, max_examples)


def weekly_receipts_forecast(
    spark: SparkSession,
    data_dir: str,
    as_of: date = CLOSE_DATE,
    weeks: int = 13,
    half_life: float = 13,
    longest_terms: int = 26,
) -> DataFrame:
    """Forecast weekly customer receipts for each ledger."""
    books = Books.from_folder(spark, data_dir)
    return forecast.forecast_weekly_receipts(
        books, as_of, weeks, half_life, longest_terms
    )


def journal_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score posted journal entries for anomalies in accounts, amount, partner and entry time."""
    return anomalies.score_moves(Books.from_folder(spark, data_dir))
