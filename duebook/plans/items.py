"""Aging items: open invoices and bills, and payments that are not fully applied.

An item has ``ledger``, ``side``, ``kind`` (``open`` or ``payment``), ``line_id``, ``partner_id``,
``account_id``, ``warehouse_id``, its line's ``posting_date``, the ``date`` it is aged from, a
display ``ref``, and a ``balance`` that is positive when outstanding. A payment item also has
``gross`` and ``applied`` amounts; its balance is the difference between them.

Reconciliations are aggregated per payment line and joined to the lines once, then each line is
exploded into its items in a single step. ``rules`` holds at most one rule set per side; both sides
share that join and the join to moves. Lines that cannot produce an item are filtered at the scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    coalesce,
    col,
    explode,
    expr,
    lit,
    when,
    zeroifnull,
)

from duebook.functions.money import MONEY, TOLERANCE, is_material
from duebook.operators.bitmaps import bitmap_might_contain, prefilter_by_keys
from duebook.operators.frames import (
    estimate_size_bytes,
    join_skewed,
    can_join_without_shuffle,
    pin_as_table,
    union_by_name,
)
from duebook.plans.filters import (
    NO_FILTERS,
    Filters,
    filter_by_accounts,
    filter_by_depots,
    filter_by_partners,
    in_currency,
    get_reported_partners,
    with_currency_ids,
)
from duebook.plans.lines import (
    get_posted_moves,
    get_lines_on_sides,
    join_reconciled_line,
    with_side,
)
from duebook.plans.rules import ReportRules, case_by_side
from duebook.sources.books import LINE_KEY, MOVE_KEY, PARTNER_KEY, Books

_LINE_ID_COLUMNS = [*LINE_KEY, "move_id", "account_id", "partner_id"]
_LINE_AMOUNT_COLUMNS = ("gross", "still_open")
# A stored reconciliation takes about 20 bytes, so this allocates one bitmap bit per reconciliation.
# That is sufficient as long as few of them reference a non-payment line.
_RECONCILIATION_BYTES_PER_BITMAP_BYTE = 160


def build_aging_items(
    books: Books, rules: Sequence[ReportRules], filters: Filters = NO_FILTERS
) -> DataFrame:
    """Build all items that pass the line-level filters. Filters on the partner record are not applied."""
    items = _apply_move_filters(
        build_item_candidates(books, rules, filters), books, rules
    )
    return filter_by_depots(items, books, filters.depot_ids)


def build_aging_items_staged(
    books: Books, *report_rules: Sequence[ReportRules]
) -> list[DataFrame]:
    """Return the :func:`build_aging_items` result per report, for jobs that do not need a lazy plan.

    Ids and amounts are netted for all reports in one pass and materialized. Text columns, dates and
    moves are then shuffled only for unsettled lines.
    """
    all_rules = [rule for rules in report_rules for rule in rules]
    unsettled = pin_as_table(_get_unsettled_lines(books, all_rules))
    lines = prefilter_by_keys(
        books.lines.drop("created_at", "currency_id"), unsettled.select(*LINE_KEY)
    )
    lines = pin_as_table(lines.join(unsettled, LINE_KEY))
    move_keys = lines.selectExpr("ledger", "move_id AS id")
    moves = prefilter_by_keys(books.table("moves"), move_keys)
    pruned_books = books.replacing(
        moves=pin_as_table(moves) if len(report_rules) > 1 else moves
    )

    def build_report_items(rules: Sequence[ReportRules]) -> DataFrame:
        renames = {
            f"applied_{all_rules.index(rule)}": f"applied_{rule.side}" for rule in rules
        }
        netted_lines = _with_line_amounts(
            lines.withColumnsRenamed(renames), books, rules
        )
        return _apply_move_filters(
            _explode_items(netted_lines, rules), pruned_books, rules
        )

    return [build_report_items(rules) for rules in report_rules]


def build_aging_items_by_currency(
    books: Books, rules: Sequence[ReportRules]
) -> DataFrame:
    """Build the filtered reports' items for all currency filters at once; ``currency_id`` 0 is unfiltered.

    A payment and its reconciliations are each matched on their own currency, so a line can produce
    a different item under each filter. Its legs are therefore netted before the join to the line.
    """
    if not all(rule.counterpart_test for rule in rules):
        raise ValueError(
            "only rules that test the counterpart can be netted per currency"
        )

    def explode_currencies(df: DataFrame) -> DataFrame:
        exploded = with_currency_ids(df, books).withColumn(
            "currency_id", explode("currency_ids")
        )
        return exploded.drop("currency_ids")

    payments = (
        explode_currencies(payment_legs(books, rules))
        .groupBy(*LINE_KEY, "side", "currency_id")
        .agg(expr("sum(coalesce(applied, -gross))").alias("balance"))
        .filter(is_material("balance"))
        .join(
            books.lines.selectExpr(
                *_LINE_ID_COLUMNS, "date AS posting_date", "date", "ref"
            ),
            LINE_KEY,
        )
        .withColumns({"kind": lit("payment"), "balance": col("balance").cast(MONEY)})
    )
    candidates = payments.unionByName(
        explode_currencies(_get_open_candidates(books, rules))
    )
    return _apply_move_filters(candidates, books, rules)


def open_items(books: Books, rules: Sequence[ReportRules]) -> DataFrame:
    """Return only the open items, for all partners. Does not read reconciliations."""
    return _apply_move_filters(_get_open_candidates(books, rules), books, rules)


def join_reported_partners(
    df: DataFrame, books: Books, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Keep rows for the partners included in reports, and add the partner's ``name``."""
    return join_skewed(df, get_reported_partners(books, filters), PARTNER_KEY)


def build_item_candidates(
    books: Books, rules: Sequence[ReportRules], filters: Filters = NO_FILTERS
) -> DataFrame:
    """Build the candidate items, before move-level filters are applied."""
    applied_amounts = in_currency(
        get_applied_amounts(books, rules), books, filters.currency_id
    )
    applied_totals = _sum_applied_per_line(applied_amounts, rules)
    lines = filter_by_partners(
        _with_line_amounts(books.lines, books, rules), filters.partner_ids
    )
    has_all_lines = (
        _allows_any_payment_account(rules)
        and filters.partner_ids is filters.account_ids is None
    )
    if has_all_lines and not can_join_without_shuffle(books.lines):
        lines = _drop_irrelevant_lines(lines, books, rules, applied_totals)
    lines = filter_by_accounts(lines, books, filters.account_ids)
    if filters.currency_id is not None:
        # For lines in another currency, null out their own amounts but keep the amounts applied from them.
        matches_currency = array_contains("currency_ids", filters.currency_id)
        masked_amounts = {
            name: when(matches_currency, col(name)) for name in _LINE_AMOUNT_COLUMNS
        }
        lines = with_currency_ids(lines, books).withColumns(masked_amounts)
    return _explode_items(lines.join(applied_totals, LINE_KEY, "left"), rules)


def get_payment_lines(books: Books, rules: Sequence[ReportRules]) -> DataFrame:
    """Return lines with a non-zero amount (``gross``) in their side's payment column, for any move type."""
    lines = get_lines_on_sides(books, *(rule.side for rule in rules))
    return lines.withColumn("gross", _gross_amount(rules)).filter("gross IS NOT NULL")


def get_non_payment_lines(books: Books, rules: Sequence[ReportRules]) -> DataFrame:
    """Return lines that are eligible for netting but not returned by :func:`get_payment_lines`."""
    return _with_line_amounts(books.lines, books, rules).filter("gross IS NULL")


def get_qualified_reconciliations(books: Books, rule: ReportRules) -> DataFrame:
    """Return reconciliations whose counterpart line satisfies the rule's ``counterpart_test``, if any."""
    if rule.counterpart_test is None:
        return books.reconciliations
    counterparts = get_lines_on_sides(books, rule.side).filter(rule.counterpart_test)
    return join_reconciled_line(books.reconciliations, rule.billed_in, counterparts)


def get_applied_amounts(books: Books, rules: Sequence[ReportRules]) -> DataFrame:
    """Return the amount ``applied`` by each qualified reconciliation, keyed by its payment line."""
    return union_by_name(
        get_qualified_reconciliations(books, rule).selectExpr(
            "ledger",
            f"{rule.paid_in}_line_id AS line_id",
            f"'{rule.side}' AS side",
            f"{rule.paid_in}_currency_id AS currency_id",
            "amount AS applied",
        )
        for rule in rules
    )


def payment_legs(
    books: Books, rules: Sequence[ReportRules], *line_cols: Column | str
) -> DataFrame:
    """Return gross and applied amounts as separate rows. A line may have either without the other.

    ``line_cols`` are populated on gross rows and null on applied rows.
    """
    gross_legs = get_payment_lines(books, rules).select(
        *LINE_KEY, "side", "currency_id", "gross", *line_cols
    )
    return union_by_name([gross_legs, get_applied_amounts(books, rules)])


def _gross_amount(rules: Sequence[ReportRules]) -> Column:
    return case_by_side(
        {rule.side: f"if({rule.paid_in} != 0, {rule.paid_in}, NULL)" for rule in rules}
    )


def _open_amount(rules: Sequence[ReportRules]) -> Column:
    return case_by_side(
        {rule.side: f"if({rule.open_test}, {rule.open_amount}, NULL)" for rule in rules}
    )


def _allows_any_payment_account(rules: Sequence[ReportRules]) -> bool:
    """Return whether any rule has a counterpart test, which allows payments on any account."""
    return any(rule.counterpart_test for rule in rules)


def _with_line_amounts(
    lines: DataFrame, books: Books, rules: Sequence[ReportRules]
) -> DataFrame:
    """Return the lines eligible for netting, with their ``gross`` payment and ``still_open`` amounts."""
    join_type = "left" if _allows_any_payment_account(rules) else "inner"
    lines = with_side(lines, books, [rule.side for rule in rules], join_type)
    return lines.withColumns(
        {"gross": _gross_amount(rules), "still_open": _open_amount(rules)}
    )


def _get_unsettled_lines(books: Books, rules: Sequence[ReportRules]) -> DataFrame:
    """Return lines that are open or not fully applied under any rule, with ``applied_<n>`` per rule."""
    sides = sorted({rule.side for rule in rules})
    indexed_rules = list(enumerate(rules))
    counterpart_rules = {n: rule for n, rule in indexed_rules if rule.counterpart_test}
    legs = [_get_qualified_legs(books, counterpart_rules)] if counterpart_rules else []

    line_exprs = {
        "is_open": coalesce(*(_open_amount([rule]) for rule in rules)).isNotNull()
    }
    agg_exprs = [bool_or("is_open").alias("is_open")]
    has_item = col("is_open")
    for n, rule in indexed_rules:
        applied_col = f"applied_{n}"
        gross_col = f"gross_{n}"
        agg_exprs += [
            F.sum(applied_col).alias(applied_col),
            F.max(gross_col).alias(gross_col),
        ]
        line_exprs[gross_col], paid_amount = _gross_amount([rule]), zeroifnull(
            gross_col
        )
        if not rule.counterpart_test:
            leg_exprs = (
                f"{rule.paid_in}_line_id AS line_id",
                f"amount AS {applied_col}",
            )
            legs.append(books.reconciliations.selectExpr("ledger", *leg_exprs))
            # Only lines on the rule's side are netted, so all other lines get a null amount.
            line_exprs[gross_col] = when(
                col("side") == rule.side, zeroifnull(line_exprs[gross_col])
            )
            paid_amount = col(gross_col)
        has_item |= is_material(zeroifnull(applied_col) - paid_amount)
    line_amounts = (
        get_lines_on_sides(books, *sides)
        .withColumns(line_exprs)
        .select(*LINE_KEY, *line_exprs)
    )
    is_payment = coalesce(*(f"gross_{n}" for n, _ in indexed_rules)).isNotNull()
    netted_lines = (
        union_by_name([*legs, line_amounts.filter(col("is_open") | is_payment)])
        .groupBy(*LINE_KEY)
        .agg(*agg_exprs)
    )
    return netted_lines.filter(has_item).select(
        *LINE_KEY, *(f"applied_{n}" for n, _ in indexed_rules)
    )


def _get_qualified_legs(books: Books, rules: Mapping[int, ReportRules]) -> DataFrame:
    """Return reconciliations keyed by payment line, with ``applied_<n>`` set if they qualify for rule ``n``.

    Each is unpivoted to one row per side, keyed by that side's billed line, so the sides share one join.
    """
    rule_by_side = {rule.side: rule for rule in rules.values()}
    side_index = {side: i for i, side in enumerate(rule_by_side)}
    stack_rows = (
        f"{side_index[s]}, {r.billed_in}_line_id, {r.paid_in}_line_id"
        for s, r in rule_by_side.items()
    )
    stack_sql = f"stack({len(rule_by_side)}, {', '.join(stack_rows)}) AS (place, billed_line_id, line_id)"
    unpivoted = books.reconciliations.selectExpr("ledger", "amount", stack_sql)

    counterpart_flags = {
        f"counts_{n}": case_by_side({r.side: r.counterpart_test})
        for n, r in rules.items()
    }
    counterparts = (
        get_lines_on_sides(books, *rule_by_side)
        .withColumns(counterpart_flags)
        .filter(" OR ".join(counterpart_flags))
    )
    rule_conditions = {
        n: f"(place = {side_index[r.side]} AND billed_counts_{n})"
        for n, r in rules.items()
    }
    return (
        join_reconciled_line(unpivoted, "billed", counterparts, *counterpart_flags)
        .filter(" OR ".join(rule_conditions.values()))
        .selectExpr(
            *LINE_KEY,
            *(f"if({rule_conditions[n]}, amount, NULL) AS applied_{n}" for n in rules),
        )
    )


def _drop_irrelevant_lines(
    lines: DataFrame,
    books: Books,
    rules: Sequence[ReportRules],
    applied_totals: DataFrame,
) -> DataFrame:
    """Filter out revenue, tax, bank and settled lines before the shuffle.

    A line with no gross or open amount produces an item only if an amount was applied from it. Such
    lines are rare, and are retained using a bitmap filter on their keys.
    """
    is_material_sum = " OR ".join(
        f"abs(applied_{rule.side}) > {TOLERANCE}" for rule in rules
    )
    non_payment_lines = applied_totals.filter(is_material_sum).join(
        get_payment_lines(books, rules), LINE_KEY, "left_anti"
    )
    bitmap_bytes = (
        estimate_size_bytes(books.reconciliations)
        // _RECONCILIATION_BYTES_PER_BITMAP_BYTE
    )
    has_line_amount = coalesce(*_LINE_AMOUNT_COLUMNS).isNotNull()
    return lines.filter(
        has_line_amount
        | bitmap_might_contain(non_payment_lines.select(*LINE_KEY), bitmap_bytes)
    )


def _get_open_candidates(books: Books, rules: Sequence[ReportRules]) -> DataFrame:
    item_exprs = [
        "'open' AS kind",
        "date AS posting_date",
        "date_maturity AS date",
        "ref",
        "balance",
    ]
    return (
        get_lines_on_sides(books, *(rule.side for rule in rules))
        # Implied by every rule's open_test, but can be pushed down so the scan skips settled row groups.
        .filter("amount_residual != 0")
        .withColumn("balance", _open_amount(rules))
        .filter("balance IS NOT NULL")
        .selectExpr(*_LINE_ID_COLUMNS, "side", "currency_id", *item_exprs)
    )


def _sum_applied_per_line(
    applied_amounts: DataFrame, rules: Sequence[ReportRules]
) -> DataFrame:
    agg_exprs = (
        f"sum(applied) FILTER (WHERE side = '{r.side}') AS applied_{r.side}"
        for r in rules
    )
    return applied_amounts.groupBy(*LINE_KEY).agg(*map(expr, agg_exprs))


def _explode_items(netted_lines: DataFrame, rules: Sequence[ReportRules]) -> DataFrame:
    """Explode each line into at most one open item, plus at most one payment item per side."""
    stack_rows = ["side, 'open', date_maturity, NULL, NULL"]
    for rule in rules:
        side_condition = f"side = '{rule.side}'"
        applied_condition = "true" if rule.counterpart_test else side_condition
        gross_sql = f"coalesce(if({side_condition}, gross, NULL), 0)"
        applied_sql = f"coalesce(if({applied_condition}, applied_{rule.side}, NULL), 0)"
        stack_rows.append(f"'{rule.side}', 'payment', date, {gross_sql}, {applied_sql}")
    is_open = col("kind") == "open"
    net_amount = col("applied") - col("gross")
    return (
        netted_lines.dropna(
            "all",
            subset=[*_LINE_AMOUNT_COLUMNS, *(f"applied_{rule.side}" for rule in rules)],
        )
        .selectExpr(
            *_LINE_ID_COLUMNS,
            "date AS posting_date",
            "ref",
            "amount_residual",
            "still_open",
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (side, kind, date, gross, applied)",
        )
        .filter(
            when(is_open, col("still_open").isNotNull()).otherwise(
                is_material(net_amount)
            )
        )
        .withColumn(
            "balance",
            when(is_open, col("still_open")).otherwise(net_amount.cast(MONEY)),
        )
        .drop("still_open")
    )


def _apply_move_filters(
    candidates: DataFrame, books: Books, rules: Sequence[ReportRules]
) -> DataFrame:
    """Apply move-level filters to both item kinds in one join; open items get the move name as ``ref``."""

    def build_move_condition(rule: ReportRules) -> str:
        is_posted = "state IS NOT NULL"
        payment_condition = "true" if rule.unposted_payments else is_posted
        open_condition = (
            f"move_type = '{rule.open_move_type}'" if rule.open_move_type else is_posted
        )
        return f"if(kind = 'payment', {payment_condition}, {open_condition})"

    moves = get_posted_moves(books)
    if all(rule.unposted_payments and rule.open_move_type for rule in rules):
        moves = moves.filter(
            col("move_type").isin(*(rule.open_move_type for rule in rules))
        )
    join_type = "left" if any(rule.unposted_payments for rule in rules) else "inner"
    passthrough_cols = [name for name in candidates.columns if name != "ref"]
    return (
        candidates.join(moves, MOVE_KEY, join_type)
        .filter(case_by_side({rule.side: build_move_condition(rule) for rule in rules}))
        .selectExpr(
            *passthrough_cols,
            "warehouse_id",
            "if(kind = 'open', move_name, ref) AS ref",
        )
    )
