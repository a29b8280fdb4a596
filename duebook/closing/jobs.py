"""Period-end jobs. Each reads the tables in ``data_dir``; entries are proposed, never posted."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duebook.closing import cash_basis, intercompany, revaluation
from duebook.period import CLOSE_DATE
from duebook.session import resolve_output_folder
from duebook.sources.books import Books
from duebook.sources.tables import publish_table


def intercompany_matching(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = CLOSE_DATE,
) -> DataFrame:
    """Match intercompany lines and write the trades, elimination entries and invalid lines."""
    books = Books.from_folder(spark, data_dir)
    folder = f"{resolve_output_folder(spark, out_dir)}/intercompany"
    lines = books.table("intercompany_lines")
    matched = intercompany.match_trades(lines, books.table("currency_rates"), as_of)
    trades = publish_table(matched, f"{folder}/trades")
    publish_table(intercompany.build_elimination_entries(trades), f"{folder}/entries")
    publish_table(intercompany.find_invalid_lines(lines), f"{folder}/set_aside")
    return trades


def fx_revaluation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = CLOSE_DATE,
) -> DataFrame:
    """Revalue open foreign-currency lines; write the entries and the lines with a missing rate."""
    books = Books.from_folder(spark, data_dir)
    folder = f"{resolve_output_folder(spark, out_dir)}/revaluation"
    revalued = revaluation.revalue_open_lines(
        books, books.table("currency_rates"), as_of
    )
    lines = publish_table(revalued, f"{folder}/lines")
    publish_table(revaluation.build_revaluation_entries(lines), f"{folder}/entries")
    publish_table(lines.filter("revalued IS NULL"), f"{folder}/set_aside")
    return lines


def cash_basis_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate invoiced revenue, expense and tax to the months in which they were paid."""
    return cash_basis.compute_monthly_realised_amounts(
        Books.from_folder(spark, data_dir)
    )
