"""The three captured source tables and what staging takes from their images."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Entity:
    """A captured source table.

    name: table name, as in topics and bronze folders.
    key: the primary-key field of its row images.
    staged: (field, Spark type) taken from the after image by staging.
    declared: every column the source table declares, in table order.
    exact: money fields also taken as exact decimals, as ``<field>_exact``.
    """

    name: str
    key: str
    staged: tuple[tuple[str, str], ...]
    declared: tuple[str, ...]
    exact: tuple[str, ...] = ()

    @property
    def raw_table(self) -> str:
        return f"{self.name}_raw"


CUSTOMERS = Entity(
    name="customers",
    key="customer_id",
    staged=(
        ("customer_id", "bigint"),
        ("first_name", "string"),
        ("last_name", "string"),
        ("email", "string"),
        ("phone", "string"),
        ("city", "string"),
        ("state", "string"),
        ("country", "string"),
    ),
    declared=(
        "customer_id", "first_name", "last_name", "email", "phone", "date_of_birth",
        "address", "city", "state", "country", "created_at", "updated_at",
    ),
)

ACCOUNTS = Entity(
    name="accounts",
    key="account_id",
    staged=(
        ("account_id", "bigint"),
        ("customer_id", "bigint"),
        ("account_type", "string"),
        ("account_status", "string"),
        ("balance", "double"),
        ("currency", "string"),
    ),
    declared=(
        "account_id", "customer_id", "account_type", "account_status", "balance",
        "currency", "opened_at", "updated_at",
    ),
    exact=("balance",),
)

TRANSACTIONS = Entity(
    name="transactions",
    key="transaction_id",
    staged=(
        ("transaction_id", "bigint"),
        ("account_id", "bigint"),
        ("transaction_type", "string"),
        ("amount", "double"),
        ("merchant", "string"),
        ("status", "string"),
    ),
    declared=(
        "transaction_id", "account_id", "transaction_type", "amount", "merchant",
        "status", "transaction_ts",
    ),
    exact=("amount",),
)

ENTITIES = (CUSTOMERS, ACCOUNTS, TRANSACTIONS)
BY_NAME = {e.name: e for e in ENTITIES}

# Output column order of staged accounts, dimension and history.
ACCOUNT_COLUMNS = (
    "account_id", "customer_id", "account_type", "account_status", "balance", "currency",
    "last_updated_at",
)
CUSTOMER_COLUMNS = (
    "customer_id", "first_name", "last_name", "email", "phone", "city", "state", "country",
    "last_updated_at",
)
TRANSACTION_COLUMNS = (
    "transaction_id", "account_id", "transaction_type", "amount", "merchant", "status",
    "transaction_ts", "ingested_at",
)
FACT_COLUMNS = (
    "transaction_id", "account_id", "customer_id", "transaction_type", "amount", "merchant",
    "status", "transaction_ts", "ingested_at",
)
