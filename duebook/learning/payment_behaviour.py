"""Late-payment and days-to-pay models for new invoices.

Both models use point-in-time features as of the invoice date: the invoice's terms and amount, and
the customer's payment history up to the previous day. They are trained on outcomes known by
``learn_until`` and score invoices dated after it.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    sort_array,
    sqrt,
    tanh,
    when,
)

from duebook.functions.money import TOLERANCE
from duebook.learning.training import feature_vector, repartition_deterministically
from duebook.operators.frames import join_skewed, pin_as_table, union_by_name
from duebook.plans.balances import (
    build_balance_spans,
    get_collections,
    get_invoice_lines,
)
from duebook.sources.books import LINE_KEY, PARTNER_KEY, Books

# An invoice is late if it is still unpaid this many days after its due date.
GRACE_DAYS = 30

_PAYMENT_SPEED_COLUMNS = ("root_days", "root_delay", "slowness")
_CUSTOMER_HISTORY_COLUMNS = (
    "issued",
    "log_billed",
    "settled",
    *_PAYMENT_SPEED_COLUMNS,
    "judged",
    "late",
)

# Ratios are smoothed with a weak prior so customers with no history get typical values. Day counts
# are averaged as square roots and ratios so one outlier due date cannot dominate the history.
_FEATURES = (
    "terms / (terms + 30)",
    "date_maturity < date",
    "terms > 365",
    "(root_delay + 2) / (settled + 1)",
    "log1p(terms + pow((root_delay + 2) / (settled + 1), 2))",
    "(root_days + 6) / (settled + 1)",
    "slowness / (settled + 1)",
    "ln((late + 1) / (judged - late + 2))",
    "(issued - settled + 1) / (issued + 2)",
    "log1p(settled)",
    "log1p(debit) - (log_billed + log1p(debit)) / (issued + 1)",
    "partner_id IS NULL",
)


def predict_late_payment_risk(
    books: Books, learn_until: date, as_of: date
) -> DataFrame:
    """Return each new invoice line's late-payment ``risk``, and its outcome if known by ``as_of``."""
    invoices = _build_invoice_features(books)
    labelled_df = invoices.filter(
        (col("date") <= learn_until) & (col("judged_on") <= learn_until)
    )
    train_df = labelled_df.select(
        "features", col("is_late").cast("double").alias("label")
    )
    n_examples, n_late = train_df.agg(count("*"), count_if(col("label") > 0)).first()
    new_invoices = invoices.filter(col("date") > learn_until)
    if 0 < n_late < n_examples:
        model = LogisticRegression(regParam=0.01, tol=1e-4).fit(train_df)
        new_invoices = model.transform(new_invoices).withColumn(
            "risk", vector_to_array("probability")[1]
        )
    else:
        new_invoices = new_invoices.withColumn(
            "risk", lit((n_late + 1) / (n_examples + 2))
        )
    outcome = when(col("judged_on") <= as_of, col("is_late"))
    return new_invoices.select(*LINE_KEY, outcome.alias("late"), "risk")


def predict_days_to_pay(books: Books, learn_until: date, as_of: date) -> DataFrame:
    """Return each new invoice line's predicted days to pay, and the actual if settled by ``as_of``.

    The forest is trained on every settled invoice, regardless of duration. The label is the log
    duration, whose mean approximates the median and so roughly minimises absolute error. Invoices
    that are recent relative to the mean duration are down-weighted because of right-censoring: only
    those paid quickly have been observed.
    """
    invoices = _build_invoice_features(books).withColumn(
        "duration", datediff("settled_on", "date")
    )
    settled_df = invoices.filter(col("settled_on") <= learn_until)
    (mean_duration,) = settled_df.agg(avg("duration")).first()
    relative_age = (datediff(lit(learn_until), "date") + 1) / ((mean_duration or 0) + 1)
    labelled_df = settled_df.select(
        *LINE_KEY,
        "features",
        log1p("duration").alias("label"),
        tanh(relative_age / 2).alias("weight"),
    )
    train_df = repartition_deterministically(labelled_df, LINE_KEY)
    new_invoices = invoices.filter(col("date") > learn_until)
    if train_df is None:
        new_invoices = new_invoices.withColumn("prediction", log1p("terms"))
    else:
        forest = RandomForestRegressor(
            numTrees=21,
            maxDepth=6,
            minInstancesPerNode=10,
            featureSubsetStrategy="0.6",
            seed=1,
        )
        trees = forest.setWeightCol("weight").fit(train_df).trees
        prediction_cols = [f"vote_{i}" for i in range(len(trees))]
        for tree, prediction_col in zip(trees, prediction_cols, strict=True):
            new_invoices = tree.setPredictionCol(prediction_col).transform(new_invoices)
        # The median prediction is robust to the few trees that misjudge a customer's payer type.
        new_invoices = new_invoices.withColumn(
            "prediction", sort_array(array(*prediction_cols))[len(prediction_cols) // 2]
        )
    actual_days = when(col("settled_on") <= as_of, col("duration"))
    return new_invoices.select(
        *LINE_KEY,
        actual_days.alias("actual_days"),
        expm1("prediction").alias("predicted_days"),
    )


def _build_invoice_features(books: Books) -> DataFrame:
    """Return every invoice line with its outcomes and ``features`` vector."""
    invoices = pin_as_table(_compute_invoice_outcomes(books))
    enriched_df = join_skewed(
        invoices, _build_customer_history(invoices), [*PARTNER_KEY, "date"], "left"
    )
    return pin_as_table(enriched_df.fillna(0, list(_CUSTOMER_HISTORY_COLUMNS))).select(
        "*", feature_vector(_FEATURES)
    )


def _compute_invoice_outcomes(books: Books) -> DataFrame:
    """Compute each invoice line's ``is_late`` label as of ``judged_on``, and its settlement date."""
    label_date = col("date_maturity") + GRACE_DAYS
    # A due date can be long before the invoice date, so the balance spans must start early enough.
    invoices = (
        get_invoice_lines(books)
        .filter("date IS NOT NULL AND date_maturity IS NOT NULL")
        .withColumns({"issued_on": col("date"), "date": least("date", label_date)})
        .select(*LINE_KEY, "partner_id", "date", "issued_on", "date_maturity", "debit")
    )

    def ends_after(day: Column) -> Column:
        return col("until").isNull() | (col("until") > day)

    is_unpaid = col("balance") > TOLERANCE
    is_settled = ~is_unpaid & ends_after(col("issued_on"))
    return (
        build_balance_spans(invoices, "debit", get_collections(books))
        .groupBy(
            *LINE_KEY,
            "partner_id",
            col("issued_on").alias("date"),
            "date_maturity",
            "debit",
        )
        .agg(
            bool_or(
                is_unpaid & (col("since") <= label_date) & ends_after(label_date)
            ).alias("is_late"),
            F.min(when(is_settled, greatest("since", "issued_on"))).alias("settled_on"),
        )
        .withColumn("judged_on", label_date)
        .withColumn("terms", greatest(datediff("date_maturity", "date"), lit(0)))
    )


def _build_customer_history(invoices: DataFrame) -> DataFrame:
    """Compute each customer's running totals up to the day before each invoice ``date``.

    Events are pre-aggregated by day, so a customer's window partition has at most one row per day.
    """

    def build_events(day: Column, **metrics: Column) -> DataFrame:
        metric_cols = (
            value.cast("double").alias(name) for name, value in metrics.items()
        )
        return invoices.select(*PARTNER_KEY, day.alias("date"), *metric_cols).dropna(
            subset=["partner_id", "date"]
        )

    days_to_pay = datediff("settled_on", "date")
    terms = col("terms")
    speed_metrics = {
        "root_days": sqrt(days_to_pay),
        "root_delay": sqrt(greatest(days_to_pay - terms, lit(0))),
        "slowness": (days_to_pay - terms) / (days_to_pay + terms + GRACE_DAYS),
    }
    events = union_by_name(
        [
            build_events(col("date"), issued=lit(1), log_billed=log1p("debit")),
            build_events(col("settled_on"), settled=lit(1), **speed_metrics),
            build_events(
                greatest("date", "judged_on"), judged=lit(1), late=col("is_late")
            ),
        ]
    )
    history_window = (
        Window.partitionBy(*PARTNER_KEY)
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        events.groupBy(*PARTNER_KEY, "date")
        .agg(*(F.sum(name).alias(name) for name in _CUSTOMER_HISTORY_COLUMNS))
        .withColumn("invoiced_today", col("issued").isNotNull())
        .withColumns(
            {
                name: F.sum(name).over(history_window)
                for name in _CUSTOMER_HISTORY_COLUMNS
            }
        )
        .filter("invoiced_today")
    )
