"""Declared schemas of the input tables."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

_ID_TYPE = "bigint"
_ID_ARRAY_TYPE = "array<bigint>"
_MONEY_TYPE = "decimal(20,4)"


class SchemaError(ValueError):
    """Raised when an input table is missing or incompatible with its declared schema."""


@dataclass(frozen=True)
class TableSpec:
    """Schema specification for an input table.

    ``extras`` are columns that the aging reports do not read, so a source may omit them.
    An ``optional`` table may be missing entirely, in which case it is read as empty.
    """

    name: str
    columns: dict[str, str]
    extras: frozenset[str] = field(default_factory=frozenset)
    optional: bool = False

    @property
    def ddl(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns and cast them to their declared types.

        Raises :class:`SchemaError` if a required column is missing or a money column is floating
        point.
        """
        actual_dtypes = dict(df.dtypes)
        missing_cols = [
            name
            for name in self.columns
            if name not in actual_dtypes and name not in self.extras
        ]
        if missing_cols:
            raise SchemaError(
                f"table {self.name} lacks the columns {', '.join(missing_cols)}"
            )
        target_dtypes = [
            (name, dtype)
            for name, dtype in self.columns.items()
            if name in actual_dtypes
        ]
        for name, dtype in target_dtypes:
            if dtype == _MONEY_TYPE and actual_dtypes[name] in ("float", "double"):
                raise SchemaError(
                    f"{self.name}.{name} is floating point; money must be exact"
                )
        if target_dtypes == df.dtypes:
            return df
        return df.selectExpr(
            *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in target_dtypes)
        )


# Non-key columns of a journal line. Change records have the same columns.
LINE_VALUE_COLUMNS = {
    "move_id": _ID_TYPE,
    "account_id": _ID_TYPE,
    "partner_id": _ID_TYPE,
    "currency_id": _ID_TYPE,
    "date": "date",
    "date_maturity": "date",
    "ref": "string",
    "debit": _MONEY_TYPE,
    "credit": _MONEY_TYPE,
    "amount_residual": _MONEY_TYPE,
    "created_at": "timestamp",
}

_KEY_COLUMNS = {"id": _ID_TYPE, "ledger": "string"}

# The eight tables that make up a ledger.
LEDGER_TABLES = (
    TableSpec(
        "move_lines",
        {**_KEY_COLUMNS, **LINE_VALUE_COLUMNS},
        extras=frozenset({"created_at"}),
    ),
    TableSpec(
        "moves",
        {
            **_KEY_COLUMNS,
            "name": "string",
            "state": "string",
            "move_type": "string",
            "warehouse_id": _ID_TYPE,
        },
    ),
    TableSpec(
        "accounts",
        {
            **_KEY_COLUMNS,
            "internal_type": "string",
            "name": "string",
            "company_id": _ID_TYPE,
        },
        extras=frozenset({"name", "company_id"}),
    ),
    TableSpec(
        "reconciliations",
        {
            "debit_move_id": _ID_TYPE,
            "credit_move_id": _ID_TYPE,
            "ledger": "string",
            "amount": _MONEY_TYPE,
            "debit_currency_id": _ID_TYPE,
            "credit_currency_id": _ID_TYPE,
            "created_at": "timestamp",
        },
        extras=frozenset({"created_at"}),
    ),
    TableSpec(
        "partners",
        {
            **_KEY_COLUMNS,
            "name": "string",
            "is_company": "boolean",
            "parent_id": _ID_TYPE,
            "vat": "string",
            "credit_limit": _MONEY_TYPE,
        },
        extras=frozenset({"parent_id", "vat", "credit_limit"}),
    ),
    TableSpec(
        "partner_tags",
        {"partner_id": _ID_TYPE, "ledger": "string", "category_id": _ID_TYPE},
        optional=True,
    ),
    TableSpec("companies", {**_KEY_COLUMNS, "currency_id": _ID_TYPE}, optional=True),
    TableSpec(
        "depots",
        {**_KEY_COLUMNS, "name": "string"},
        extras=frozenset({"name"}),
        optional=True,
    ),
)

_FEED_TABLES = (
    TableSpec(
        "line_changes",
        {
            "change_id": _ID_TYPE,
            "ledger": "string",
            "line_id": _ID_TYPE,
            "op": "string",
            "changed_at": "timestamp",
            **LINE_VALUE_COLUMNS,
        },
    ),
    TableSpec(
        "intercompany_lines",
        {
            **_KEY_COLUMNS,
            "other_ledger": "string",
            "side": "string",
            "document": "string",
            "date": "date",
            "currency_id": _ID_TYPE,
            "amount": _MONEY_TYPE,
        },
    ),
    TableSpec(
        "currency_rates",
        {"currency_id": _ID_TYPE, "rate_date": "date", "rate": "decimal(12,6)"},
    ),
    TableSpec(
        "report_requests",
        {
            "request_id": _ID_TYPE,
            "side": "string",
            "ledgers": "array<string>",
            "width": "int",
            "report_date": "date",
            "partner_ids": _ID_ARRAY_TYPE,
            "tag_ids": _ID_ARRAY_TYPE,
            "account_ids": _ID_ARRAY_TYPE,
            "depot_ids": _ID_ARRAY_TYPE,
            "currency_id": _ID_TYPE,
        },
    ),
)

TABLES = {table.name: table for table in (*LEDGER_TABLES, *_FEED_TABLES)}
