"""Column expressions shared by the pipelines (all built-in, JVM-side)."""

from medledger.functions.exprs import (
    money,
    parse_amount,
    parse_iso_date,
    site_from_path,
    site_prefixed,
    source_key,
    utc_date,
)

__all__ = [
    "money",
    "parse_amount",
    "parse_iso_date",
    "site_from_path",
    "site_prefixed",
    "source_key",
    "utc_date",
]
