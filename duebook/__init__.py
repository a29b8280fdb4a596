"""Receivable and payable aging for double-entry ledgers, on Apache Spark."""

from duebook.reports.aging import (
    ALL_LEDGERS,
    payable_detail,
    payable_detail_filtered,
    payable_summary,
    payable_summary_filtered,
    receivable_detail,
    receivable_detail_filtered,
    receivable_summary,
    receivable_summary_filtered,
)
from duebook.reports.sql_functions import install_sql_functions
from duebook.session import build_session
from duebook.sources.books import Books

__all__ = [
    "ALL_LEDGERS",
    "Books",
    "build_session",
    "install_sql_functions",
    "payable_detail",
    "payable_detail_filtered",
    "payable_summary",
    "payable_summary_filtered",
    "receivable_detail",
    "receivable_detail_filtered",
    "receivable_summary",
    "receivable_summary_filtered",
]
