"""Column-level helpers: parsing upload text and ranking order."""

from .ordering import ranked
from .parsing import (
    MISSING_TOKENS,
    is_missing_text,
    null_if_missing,
    parse_date,
    parse_integer,
    parse_key,
    parse_timestamp,
    too_long,
    trimmed,
)

__all__ = [
    "MISSING_TOKENS",
    "is_missing_text",
    "null_if_missing",
    "parse_date",
    "parse_integer",
    "parse_key",
    "parse_timestamp",
    "ranked",
    "too_long",
    "trimmed",
]
