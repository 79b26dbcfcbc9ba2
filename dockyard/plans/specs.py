"""Landing table specifications: typed columns and declared constraints.

The table format enforces none of these, so the check operators read them from
here before every write and the audit job re-checks stored tables.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


_TYPES = {
    "int": T.IntegerType(), "bigint": T.LongType(), "string": T.StringType(),
    "date": T.DateType(), "timestamp": T.TimestampType(), "boolean": T.BooleanType(),
    "decimal(12,2)": T.DecimalType(12, 2),
}


@dataclass(frozen=True)
class Column:
    name: str
    data_type: str
    nullable: bool = True


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    primary_key: tuple[str, ...]
    unique: tuple[str, ...] = ()
    checks: dict[str, str] = field(default_factory=dict)
    foreign_keys: dict[str, tuple[str, str]] = field(default_factory=dict)

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def required(self) -> list[str]:
        return [c.name for c in self.columns if not c.nullable]

    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, _TYPES[c.data_type], c.nullable)
                             for c in self.columns])

    def ddl_columns(self) -> str:
        return ", ".join(f"{c.name} {c.data_type.upper()}{'' if c.nullable else ' NOT NULL'}"
                         for c in self.columns)


CUSTOMERS = TableSpec(
    name="customers",
    columns=(Column("customer_id", "int", False), Column("email", "string", False),
             Column("full_name", "string"), Column("signup_date", "date", False),
             Column("country_code", "string"), Column("is_active", "boolean")),
    primary_key=("customer_id",),
    unique=("email",),
    checks={"email_lowercase": "email = lower(email)"},
)

ORDERS = TableSpec(
    name="orders",
    columns=(Column("order_id", "bigint", False), Column("customer_id", "int", False),
             Column("order_ts", "timestamp", False), Column("status", "string", False),
             Column("total_amount", "decimal(12,2)"), Column("currency", "string")),
    primary_key=("order_id",),
    checks={"status_allowed": "status IN ('placed', 'shipped', 'cancelled', 'refunded')"},
    foreign_keys={"customer_id": ("customers", "customer_id")},
)

ORDER_ITEMS = TableSpec(
    name="order_items",
    columns=(Column("order_id", "bigint", False), Column("line_no", "int", False),
             Column("sku", "string", False), Column("quantity", "int", False),
             Column("unit_price", "decimal(12,2)", False), Column("category", "string")),
    primary_key=("order_id", "line_no"),
    checks={"quantity_positive": "quantity > 0", "unit_price_nonnegative": "unit_price >= 0"},
    foreign_keys={"order_id": ("orders", "order_id")},
)

# Parents before children: the order in which tables are checked and written.
LANDING_TABLES = (CUSTOMERS, ORDERS, ORDER_ITEMS)
SPECS = {t.name: t for t in LANDING_TABLES}
