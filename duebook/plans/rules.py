"""The receivable and payable sides, and the four rule sets that define an aging item.

Users rely on the differences between the rule sets: payables are not simply negated receivables,
and a filtered report with no filters applied is not equivalent to the basic report.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

from duebook.functions.money import TOLERANCE

RECEIVABLE = "receivable"
PAYABLE = "payable"
SIDES = (RECEIVABLE, PAYABLE)

CUSTOMER_INVOICE = "out_invoice"
VENDOR_BILL = "in_invoice"


@dataclass(frozen=True)
class ReportRules:
    """Item selection rules for one report.

    Predicates and amounts are SQL expressions over a journal line.

    Attributes:
        side: the account type to report on.
        counterpart_test: a reconciliation is netted against a line, on any account, if its
            counterpart line is on the reported side and satisfies this predicate. If None, the
            counterpart is ignored, but only lines on the reported side are netted.
        unposted_payments: whether to include payments whose move is not posted.
        open_test: predicate that selects which posted lines are open items. Their amount is given
            by ``open_amount``.
        open_move_type: restricts open items to this move type, or None for any type.
    """

    side: str
    counterpart_test: str | None
    open_test: str
    open_amount: str
    unposted_payments: bool = False
    open_move_type: str | None = None

    @property
    def billed_in(self) -> str:
        """The amount column of an invoice or bill, which is also its end of a reconciliation."""
        return "debit" if self.side == RECEIVABLE else "credit"

    @property
    def paid_in(self) -> str:
        """The amount column of a payment, which is also its end of a reconciliation."""
        return "credit" if self.side == RECEIVABLE else "debit"


_OPEN_BILL_CONDITION = f"credit != 0 AND abs(amount_residual) > {TOLERANCE}"

RECEIVABLE_BASIC = ReportRules(
    side=RECEIVABLE,
    counterpart_test="debit != 0",
    unposted_payments=True,
    open_test="amount_residual != 0",
    open_amount="amount_residual",
    open_move_type=CUSTOMER_INVOICE,
)
RECEIVABLE_FILTERED = ReportRules(
    side=RECEIVABLE,
    counterpart_test="credit = 0",
    open_test="amount_residual > 0",
    open_amount="amount_residual",
)
PAYABLE_BASIC = ReportRules(
    side=PAYABLE,
    counterpart_test=None,
    open_test=_OPEN_BILL_CONDITION,
    open_amount="abs(amount_residual)",
)
PAYABLE_FILTERED = ReportRules(
    side=PAYABLE,
    counterpart_test="true",
    open_test=_OPEN_BILL_CONDITION,
    open_amount="abs(amount_residual)",
)

BASIC_RULES = (RECEIVABLE_BASIC, PAYABLE_BASIC)
FILTERED_RULES = (RECEIVABLE_FILTERED, PAYABLE_FILTERED)


def case_by_side(expressions: Mapping[str, str]) -> Column:
    """Build a CASE that selects the SQL expression for a row's ``side``, or null if it has none."""
    cases = " ".join(f"WHEN '{side}' THEN {sql}" for side, sql in expressions.items())
    return expr(f"CASE side {cases} END")


def to_outstanding_amount(ledger_amount: Column) -> Column:
    """Convert a debit-positive amount to one that is positive when outstanding on its ``side``."""
    return when(col("side") == PAYABLE, -ledger_amount).otherwise(ledger_amount)
