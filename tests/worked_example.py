"""A synthetic ledger, small enough to verify by hand, with a line for each edge case."""

from __future__ import annotations

# Each line belongs to its own move, which has the same id. A dash represents null.
_COLUMNS = (
    "id partner_id account_id state move_type warehouse_id currency_id date date_maturity "
    "debit credit amount_residual"
).split()
_LINES = """
 1 1 10 posted out_invoice 1 - 2024-01-01 2024-07-01    1    0     1  due tomorrow
 2 1 10 posted out_invoice 1 - 2024-01-01 2024-06-30    2    0     2  due today
 3 1 10 posted out_invoice 1 - 2024-01-01 2024-05-31    4    0     4  day 30
 4 1 10 posted out_invoice 1 - 2024-01-01 2024-05-30    8    0     8  day 31
 5 1 10 posted out_invoice 1 - 2024-01-01 2024-05-01   16    0    16  day 60
 6 1 10 posted out_invoice 1 - 2024-01-01 2024-04-30   32    0    32  day 61
 7 1 10 posted out_invoice 1 - 2024-01-01 2024-04-01   64    0    64  day 90
 8 1 10 posted out_invoice 1 - 2024-01-01 2024-03-31  128    0   128  day 91
 9 1 10 posted out_invoice 1 - 2024-01-01 2024-03-02  256    0   256  day 120
10 1 10 posted out_invoice 1 - 2024-01-01 2024-03-01  512    0   512  day 121
11 2 10 posted out_invoice 2 1 2024-04-16 2024-05-16 1000    0   400  partly paid
12 2 10 posted entry       - 1 2024-06-20 -             0  700  -100  partly applied
13 2 11 posted out_invoice 9 2 2024-07-10 2024-08-09   50    0    50  post-dated, unknown depot
14 3 10 draft  entry       - 1 2024-06-25 -             0   30   -30  draft receipt
15 3 10 posted entry       - 1 2024-04-21 2024-04-21   70    0    70  a debit, but no invoice
16 3 10 posted out_invoice 1 1 2024-06-10 2024-07-10    0   20   -20  a credit on an invoice
17 3 10 posted out_invoice 1 1 2024-06-01 -             9    0     9  no due date
18 3 10 posted out_invoice 1 1 2024-06-01 2024-06-30 0.01    0  0.01  one cent, kept
19 3 10 posted entry       - 1 2024-06-01 -             0 0.01 -0.01  one cent, dropped
20 4 20 posted in_invoice  1 1 2024-02-21 2024-03-22    0  500  -160  partly paid
21 4 20 posted entry       - 1 2024-05-21 -           380    0    80  partly applied
22 4 30 posted entry       - 1 2024-06-15 -            40    0     0  applied from another account
23 4 20 posted in_invoice  1 1 2024-06-01 2024-06-30    0 0.01 -0.01  one cent, dropped
24 4 20 draft  entry       - 1 2024-06-01 -            15    0    15  draft payment
25 4 20 posted in_invoice  2 1 2023-12-02 2024-01-01    0   60     5  residual of the wrong sign
26 5 10 posted out_invoice 1 1 2024-06-01 2024-06-30   11    0    11  an individual
27 6 10 posted out_invoice 1 1 2024-06-01 2024-06-30   12    0    12  not known to be a company
28 - 10 posted out_invoice 1 1 2024-06-01 2024-06-30   13    0    13  no partner
29 1 10 draft  out_invoice 1 1 2024-06-01 2024-06-30   14    0    14  draft invoice
30 7 10 posted out_invoice 1 1 2024-06-01 2024-06-30   25    0    25  cancelled out by the next
31 7 10 posted out_refund  1 1 2024-06-29 2024-07-29    0   25   -25  credit note
32 2 10 posted entry       - 1 2024-06-20 -             0    0     0  neither debit nor credit
"""


def build_tables() -> dict[str, list[dict]]:
    """Return the rows of the eight input tables, keyed by table name."""
    rows = []
    for raw_line in _LINES.strip("\n").splitlines():
        parsed_values = (
            None if token == "-" else int(token) if token.isdigit() else token
            for token in raw_line.split()
        )
        rows.append(dict(zip(_COLUMNS, parsed_values)))
    reconciliation_columns = (
        "debit_move_id",
        "credit_move_id",
        "amount",
        "debit_currency_id",
        "credit_currency_id",
    )
    reconciliations = [(11, 12, 350, 1, 1), (11, 12, 250, 1, 2), (32, 12, 10, 1, None)]
    reconciliations += [(21, 20, 300, 1, 2), (22, 20, 40, 2, 1)]
    account_types = {10: "receivable", 11: "receivable", 20: "payable", 30: "other"}
    partner_names = ["Acme", "birch", "Cedar", "Delta", "Eve", "Fir", "Gale"]
    partner_tags = [(1, 100), (2, 100), (2, 101), (4, 101)]
    return {
        "move_lines": [
            {**row, "move_id": row["id"], "ref": f"L{row['id']}"} for row in rows
        ],
        "moves": [{**row, "name": f"M{row['id']}"} for row in rows],
        "accounts": [
            {"id": account_id, "internal_type": account_type}
            for account_id, account_type in account_types.items()
        ],
        "reconciliations": [
            dict(zip(reconciliation_columns, values)) for values in reconciliations
        ],
        "partners": [
            {
                "id": partner_id,
                "name": name,
                "is_company": {5: False, 6: None}.get(partner_id, True),
            }
            for partner_id, name in enumerate(partner_names, start=1)
        ],
        "partner_tags": [
            {"partner_id": partner_id, "category_id": tag_id}
            for partner_id, tag_id in partner_tags
        ],
        "companies": [{"id": 1, "currency_id": 1}],
        "depots": [{"id": 1}, {"id": 2}],
    }
