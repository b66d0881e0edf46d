"""Column expressions shared by the operators. All are built-in Spark functions, so they stay
inside whole-stage code generation."""

from ledgerstar.functions.dates import date_key, in_calendar, utc_date
from ledgerstar.functions.keys import composite_key, surrogate_key
from ledgerstar.functions.parsing import (
    batch_file_name,
    batch_id,
    batch_no_from_path,
    is_blank,
    parse_txn_timestamp,
    text_to_double,
    text_to_int,
    trim_white_space,
)

__all__ = [
    "batch_file_name",
    "batch_id",
    "batch_no_from_path",
    "composite_key",
    "date_key",
    "in_calendar",
    "is_blank",
    "parse_txn_timestamp",
    "surrogate_key",
    "text_to_double",
    "text_to_int",
    "trim_white_space",
    "utc_date",
]
