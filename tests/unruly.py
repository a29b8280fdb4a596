"""Generate small random ledgers that cover edge cases. All data is synthetic.

Values are sampled from short lists, so ties, boundary values, nulls and duplicates are common.
Foreign keys are skewed: one partner, one move and one line each account for about a third of the
rows that can reference them.
"""

from __future__ import annotations

import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from tests.support import write_tables

LEDGER_SIZES = {"north": 1500, "coast": 500, "kiosk": 60}

_CLOSE_DATE = date(2024, 6, 30)
_AGES_IN_DAYS = [
    -95,
    -92,
    -91,
    -8,
    -7,
    -1,
    0,
    1,
    29,
    30,
    31,
    60,
    61,
    90,
    91,
    120,
    121,
    181,
    182,
    183,
    213,
]
_AGES_IN_DAYS += [244, 300, 365, 366, 400, 500, 600, 700, 730, 731, 800]
_AMOUNTS = [
    "0.01",
    "0.0101",
    "0.005",
    "0.02",
    "49",
    "50",
    "50",
    "51",
    "98",
    "100",
    "100",
    "100",
]
_AMOUNTS += [
    "102",
    "102.0001",
    "97.9999",
    "150",
    "33.3333",
    "5000",
    "123456789012.3456",
]
_PARTNER_NAMES = [
    "Acme Tools",
    "ACME  tools ",
    "Acme Toolz",
    "birch",
    "Cedar",
    "Straße AG",
    "STRASSE\tag",
]
_PARTNER_NAMES += [
    "",
    " ",
    "ab",
    'Quote "Q", Ltd',
    "Two\nLines",
    "Émile 😀 Frères",
    "Émile 😀 Frère",
    "～",
    None,
]
_REF_TEXTS = [
    "INV/2024/001",
    "inv/2024/002,INV/2024/002;x",
    "xINV/2024/003",
    "INV/2024/004é",
    "/",
    None,
]
_REF_TEXTS += [
    "b-17",
    "B 17",
    "B17",
    "B17",
    "--",
    "",
    "  padded  ",
    'a "b" \\ c\\',
    "x\r\ny\rz\n",
    '""',
]
_REF_TEXTS += ["\\N", "null", "#note", "long " * 900 + "INV/2024/005"]
_MOVE_TYPES = (
    ["out_invoice"] * 4 + ["in_invoice"] * 3 + ["entry"] * 3 + ["out_refund", None]
)
_ACCOUNT_TYPES = [
    "receivable",
    "receivable",
    "payable",
    "payable",
    "liquidity",
    "Receivable",
    None,
]


def write(output_dir: Path, seed: int = 11) -> str:
    """Generate the input tables and write them to ``output_dir``."""
    return write_tables(output_dir, **generate_tables(seed))


def generate_tables(seed: int = 11) -> dict[str, list[dict]]:
    """Generate the rows of every input table, keyed by table name."""
    generator = _LedgerGenerator(seed)
    tables: dict[str, list[dict]] = {}
    for ledger, num_lines in LEDGER_SIZES.items():
        for table_name, rows in generator.ledger(num_lines).items():
            if not (
                ledger == "kiosk"
                and table_name in ("partner_tags", "companies", "depots")
            ):
                tables.setdefault(table_name, []).extend(
                    {**row, "ledger": ledger} for row in rows
                )
    changes = tables["line_changes"]
    generator.shuffle(changes)
    for change_id, change in enumerate(changes):
        change["change_id"] = change_id
    for table_name in ("line_changes", "reconciliations", "partner_tags"):
        tables[table_name] += generator.choices(
            tables[table_name], k=len(tables[table_name]) // 8
        )
    for rows in tables.values():
        generator.shuffle(rows)
    tables.update(
        currency_rates=generator.rates(), report_requests=generator.requests()
    )
    return {**tables, "intercompany_lines": generator.intercompany_lines()}


class _LedgerGenerator(random.Random):
    def maybe(self, value):
        return None if self.random() < 0.05 else value

    def one_of(self, max_id: int) -> int:
        """Return a skewed foreign key: 1 about a third of the time, occasionally out of range."""
        return 1 if self.random() < 0.33 else self.randint(0, max_id + 1)

    def day(self) -> date | None:
        return self.maybe(_CLOSE_DATE - timedelta(self.choice(_AGES_IN_DAYS)))

    def moment(self) -> datetime:
        # This range spans the end of daylight saving time in the southern hemisphere.
        offset = timedelta(
            hours=12 * self.randint(0, 16), microseconds=self.choice([0, 0, -1, 1])
        )
        return datetime(2024, 4, 3, tzinfo=UTC) + offset

    def amount(self, negative: float = 0.04) -> str | None:
        return self.maybe(
            ("-" if self.random() < negative else "") + self.choice(_AMOUNTS)
        )

    def currency(self) -> int | None:
        return self.choice([None, None, None, 1, 1, 1, 2, 3, 0])

    def line(self, num_lines: int) -> dict:
        debit_credit_flags = self.choice([(1, 0)] * 5 + [(0, 1)] * 4 + [(1, 1), (0, 0)])
        return {
            "move_id": self.maybe(self.one_of(num_lines // 3)),
            "account_id": self.maybe(
                self.choice([1] * 8 + [3] * 5 + [0, 2, 4, 5, 6, 7, 8])
            ),
            "partner_id": self.maybe(self.one_of(num_lines // 30 + 10)),
            "currency_id": self.currency(),
            "date": self.day(),
            "date_maturity": self.choice(
                [self.day()] * 20 + [date(1970, 1, 1), date(2099, 12, 31)]
            ),
            "ref": self.choice(_REF_TEXTS),
            "debit": self.amount() if debit_credit_flags[0] else 0,
            "credit": self.amount() if debit_credit_flags[1] else 0,
            "amount_residual": self.choice([0, *[self.amount(negative=0.45)] * 4]),
            "created_at": self.maybe(self.moment()),
        }

    def copied_bill(self, num_lines: int) -> dict:
        bill_date = _CLOSE_DATE - timedelta(
            self.choice([0, 1, 30, 31, 60, 61, 62, 200])
        )
        shared_fields = {
            "account_id": 3,
            "partner_id": self.choice([1, 1, 2]),
            "debit": 0,
            "credit": 100,
        }
        return {
            **self.line(num_lines),
            **shared_fields,
            "ref": self.choice(["b-17", "B 17", "B17é"]),
            "date": bill_date,
        }

    def move(self, move_id: int) -> dict:
        names = [f"INV/2024/{self.randint(0, 90):03}"] * 12 + [
            "/",
            "/7",
            "A\nB/3",
            "A\nB/5",
            "X/4\n",
        ]
        names += [
            "X/" + "9" * 18,
            "X/" + "9" * 19,
            "X/2",
            "inv/2024/002",
            "ınv/2024/001",
            None,
        ]
        states = ["posted"] * 12 + ["draft", "Posted", None]
        return {
            "id": move_id,
            "name": self.choice(names),
            "state": "posted" if move_id == 1 else self.choice(states),
            "move_type": "out_invoice" if move_id == 1 else self.choice(_MOVE_TYPES),
            "warehouse_id": self.choice([None, 0, 1, 1, 2, 3, 6]),
        }

    def partner(self, partner_id: int, max_partner_id: int) -> dict:
        tax_numbers = [
            None,
            "N/A",
            "1234567",
            f"zz-{self.randint(0, 40):06}",
            f"ZZ {partner_id:06}",
        ]
        return {
            "id": partner_id,
            "name": self.choice(
                [*_PARTNER_NAMES, *[f"Firm number {self.randint(0, 99)}"] * 16]
            ),
            "is_company": partner_id == 1 or self.choice([True] * 5 + [False, None]),
            "parent_id": self.choice(
                [
                    None,
                    partner_id,
                    *[partner_id + 1] * 4,
                    self.randint(1, max_partner_id),
                ]
            ),
            "vat": self.choice(tax_numbers),
            "credit_limit": self.choice([None, 0, -5, 100, 100, 150, 5000]),
        }

    def reconciliation(self, num_lines: int) -> dict:
        line_ids = [
            self.maybe(self.one_of(num_lines)),
            self.maybe(self.randint(1, num_lines + 1)),
        ]
        self.shuffle(line_ids)
        return {
            "debit_move_id": line_ids[0],
            "credit_move_id": line_ids[0] if self.random() < 0.03 else line_ids[1],
            "amount": self.choice([0, *[self.amount(negative=0.1)] * 20]),
            "debit_currency_id": self.currency(),
            "credit_currency_id": self.currency(),
            "created_at": self.maybe(self.moment()),
        }

    def change(self, num_lines: int) -> dict:
        op = self.choice(["update"] * 4 + ["insert", "delete", "delete", "DELETE"])
        payload = {} if op == "delete" and self.random() < 0.7 else self.line(num_lines)
        if payload and self.random() < 0.4:
            payload.update(amount_residual=self.choice([None, 100]), date_maturity=None)
        return {
            "line_id": self.one_of(num_lines + 30),
            "op": op,
            "changed_at": self.moment(),
            **payload,
        }

    def ledger(self, num_lines: int) -> dict[str, list[dict]]:
        max_partner_id = num_lines // 30 + 10
        tag_ids = [1, 2, 3, 101, 102, 0, None]
        lines = [
            {
                "id": line_id,
                **(self.line if line_id % 8 else self.copied_bill)(num_lines),
            }
            for line_id in range(1, num_lines + 1)
        ]
        hot_key_lines = [
            line for line in lines if (line["partner_id"], line["account_id"]) == (1, 1)
        ]
        reconciliations = [self.reconciliation(num_lines) for _ in range(num_lines)]
        for reconciliation in reconciliations[: len(hot_key_lines)]:
            reconciliation.update(
                debit_move_id=self.choice(hot_key_lines)["id"],
                credit_move_id=self.choice(hot_key_lines)["id"],
            )
        return {
            "move_lines": lines,
            "moves": [self.move(move_id) for move_id in range(1, num_lines // 3 + 1)],
            "accounts": [
                {
                    "id": account_id,
                    "internal_type": account_type,
                    "company_id": self.choice([1, 1, 1, 2, None]),
                }
                for account_id, account_type in enumerate(_ACCOUNT_TYPES, start=1)
            ],
            "reconciliations": reconciliations,
            "partners": [
                self.partner(partner_id, max_partner_id)
                for partner_id in range(max_partner_id + 1)
            ],
            "partner_tags": [
                {
                    "partner_id": self.maybe(self.one_of(max_partner_id)),
                    "category_id": self.choice(tag_ids),
                }
                for _ in range(2 * max_partner_id)
            ],
            "companies": [
                {"id": 1, "currency_id": 1 if num_lines > 1000 else 2},
                {"id": 2, "currency_id": 3},
            ],
            "depots": [{"id": depot_id} for depot_id in (1, 2, 3)],
            "line_changes": [self.change(num_lines) for _ in range(num_lines // 4)],
        }

    def rates(self) -> list[dict]:
        return [
            {
                "currency_id": self.choice([1, 1, 2, 2, 3]),
                "rate_date": _CLOSE_DATE - timedelta(self.choice(_AGES_IN_DAYS[3:-3])),
                "rate": self.choice([None, 0, -1, 1, "0.5", "1.005", "1.234567"]),
            }
            for _ in range(60)
        ]

    def intercompany_lines(self) -> list[dict]:
        return [
            {
                "id": line_id,
                "ledger": self.choice(["north", "coast"]),
                "other_ledger": self.maybe(
                    self.choice(["north", "coast", "coast", "closed"])
                ),
                "side": self.maybe(
                    self.choice(["receivable", "payable"] * 8 + ["Payable"])
                ),
                "document": self.maybe(
                    self.choice(["ic/", "IC é", ""]) + "1" * self.one_of(40)
                ),
                "date": self.day(),
                "currency_id": self.choice([None, 0, *[1, 2] * 4]),
                "amount": self.choice([100, 100, "100.01", self.amount(negative=0.5)]),
            }
            for line_id in range(900)
        ]

    def requests(self) -> list[dict]:
        def choose_id_filter(*ids: int) -> list | None:
            return self.choice(
                [None, [0]] * 5 + [[], [0, 0], [*ids], [*ids, None, *ids], [0, *ids]]
            )

        ledger_filters = [
            ["north"],
            ["coast", "north", "coast"],
            [None, " kiosk ", "closed", "north"],
        ]
        return [
            {
                "request_id": request_id,
                "side": self.choice(["receivable", "payable"] * 8 + ["both", None]),
                "ledgers": self.choice(ledger_filters * 5 + [[], None]),
                "width": self.choice([0, 1, 30, 30, 45] * 3 + [2**28, -1, None]),
                "report_date": self.day(),
                "partner_ids": choose_id_filter(1, 2, 3),
                "tag_ids": choose_id_filter(1, 101),
                "account_ids": choose_id_filter(1, 3, 8),
                "depot_ids": choose_id_filter(1, 6),
                "currency_id": self.currency(),
            }
            for request_id in range(1, 61)
        ]
