"""Fragments of the DuckDB reference SQL that several queries share.

The reference SQL states, independently of the Spark code, what a query
returns; tests run it in DuckDB over the same Parquet tables and compare.
"""

from __future__ import annotations


def ms_ts(c: str) -> str:
    """Epoch milliseconds to a naive timestamp."""
    return f"epoch_ms({c})"


def field(img: str, name: str, typ: str = "VARCHAR") -> str:
    """Typed field of a JSON image held as text."""
    if typ == "VARCHAR":
        return f"({img}->>'{name}')"
    return f"TRY_CAST({img}->>'{name}' AS {typ})"


def wire_ts(img: str) -> str:
    """transaction_ts of an image: digits are epoch microseconds, ISO text is
    a local date-time, anything else null."""
    raw = f"({img}->>'transaction_ts')"
    iso = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"
    return (
        f"CASE WHEN regexp_full_match({raw}, '[0-9]+') "
        f"THEN make_timestamp(TRY_CAST({raw} AS BIGINT)) "
        f"WHEN regexp_full_match({raw}, '{iso}') "
        f"THEN TRY_CAST(replace({raw}, 'T', ' ') AS TIMESTAMP) END"
    )


def landed(c: str = "ingested_at") -> str:
    """Landing instant of ISO-8601 text with an offset."""
    return f"TRY_CAST({c} AS TIMESTAMPTZ)"


CHANGE_ORDER = "source_ts_ms DESC NULLS FIRST, seq DESC"

ACCOUNT_FIELDS = (
    f"{field('after', 'account_id', 'BIGINT')} AS account_id, "
    f"{field('after', 'customer_id', 'BIGINT')} AS customer_id, "
    f"{field('after', 'account_type')} AS account_type, "
    f"{field('after', 'account_status')} AS account_status, "
    f"{field('after', 'balance', 'DOUBLE')} AS balance, "
    f"{field('after', 'currency')} AS currency"
)

CUSTOMER_FIELDS = (
    f"{field('after', 'customer_id', 'BIGINT')} AS customer_id, "
    f"{field('after', 'first_name')} AS first_name, "
    f"{field('after', 'last_name')} AS last_name, "
    f"{field('after', 'email')} AS email, "
    f"{field('after', 'phone')} AS phone, "
    f"{field('after', 'city')} AS city, "
    f"{field('after', 'state')} AS state, "
    f"{field('after', 'country')} AS country"
)

TRANSACTION_FIELDS = (
    f"{field('after', 'transaction_id', 'BIGINT')} AS transaction_id, "
    f"{field('after', 'account_id', 'BIGINT')} AS account_id, "
    f"{field('after', 'transaction_type')} AS transaction_type, "
    f"{field('after', 'amount', 'DOUBLE')} AS amount, "
    f"{field('after', 'merchant')} AS merchant, "
    f"{field('after', 'status')} AS status, "
    f"{wire_ts('after')} AS transaction_ts, "
    f"{ms_ts('source_ts_ms')} AS ingested_at"
)

ACCOUNT_COLS = "account_id, customer_id, account_type, account_status, balance, currency, last_updated_at"
CUSTOMER_COLS = "customer_id, first_name, last_name, email, phone, city, state, country, last_updated_at"
FACT_COLS = (
    "transaction_id, account_id, customer_id, transaction_type, amount, merchant, status, "
    "transaction_ts, ingested_at"
)


def stg_accounts_sql(where: str = "TRUE") -> str:
    """Latest non-delete account image per account among rows matching ``where``."""
    return (
        f"SELECT {ACCOUNT_COLS} FROM (SELECT {ACCOUNT_FIELDS}, {ms_ts('source_ts_ms')} AS last_updated_at, "
        f"row_number() OVER (PARTITION BY {field('after', 'account_id', 'BIGINT')} ORDER BY {CHANGE_ORDER}) AS rn "
        f"FROM accounts_raw WHERE op <> 'd' AND ({where})) WHERE rn = 1"
    )


def stg_customers_sql(where: str = "TRUE") -> str:
    """Latest non-delete customer image per customer among rows matching ``where``."""
    return (
        f"SELECT {CUSTOMER_COLS} FROM (SELECT {CUSTOMER_FIELDS}, {ms_ts('source_ts_ms')} AS last_updated_at, "
        f"row_number() OVER (PARTITION BY {field('after', 'customer_id', 'BIGINT')} ORDER BY {CHANGE_ORDER}) AS rn "
        f"FROM customers_raw WHERE op <> 'd' AND ({where})) WHERE rn = 1"
    )


def current_transactions_sql(where: str = "TRUE") -> str:
    """Newest non-delete event per transaction id, typed, with seq and source_ts_ms."""
    return (
        f"SELECT * EXCLUDE (rn) FROM (SELECT seq, source_ts_ms, {TRANSACTION_FIELDS}, "
        f"row_number() OVER (PARTITION BY {field('after', 'transaction_id', 'BIGINT')} ORDER BY {CHANGE_ORDER}) AS rn "
        f"FROM transactions_raw WHERE op <> 'd' AND ({where})) WHERE rn = 1"
    )


STG_TRANSACTIONS = f"SELECT {TRANSACTION_FIELDS} FROM transactions_raw WHERE op <> 'd'"
