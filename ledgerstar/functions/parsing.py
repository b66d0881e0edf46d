"""Parsing of raw text: transaction dates, measures delivered as text, batch file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw transaction dates are month first: month/day/four-digit year, one space, a one- or
# two-digit hour and a two-digit minute, for example 4/11/2023 16:29 or 4/11/2023 6:29.
TXN_DATE_FORMAT = "M/d/yyyy H:mm"
TXN_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}$"

DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
INTEGER_TEXT = r"^([+-]?[0-9]+)(\.0+)?$"

BATCH_FILE_PREFIX = "bank_batch_"
BATCH_FILE_SUFFIX = ".json"
BATCH_FILE_PATTERN = r"bank_batch_([0-9]+)\.json"
BATCH_ID_PREFIX = "BANK-BATCH-"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_txn_timestamp(col: Column | str, fmt: str = TXN_DATE_FORMAT,
                        pattern: str = TXN_DATE_PATTERN) -> Column:
    """Whole-text parse of a raw transaction date into a timestamp (wall clock, session zone).

    The text must match ``pattern`` exactly and name a real date and time; anything else,
    including surrounding spaces, gives NULL instead of an error.
    """
    c = _col(col)
    return F.when(c.rlike(pattern), F.try_to_timestamp(c, F.lit(fmt)))


def text_to_double(col: Column | str) -> Column:
    """Decimal text with an optional sign and fraction as a double; 'NaN' gives NaN; empty and
    any other text give NULL."""
    c = _col(col)
    return (
        F.when(c == "NaN", F.lit(float("nan")))
        .when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))
    )


def text_to_int(col: Column | str) -> Column:
    """Integer text, or a whole number with a zero fraction ('25.0' gives 25), as an int;
    out of range, empty and any other text give NULL."""
    c = _col(col)
    digits = F.regexp_extract(c, INTEGER_TEXT, 1)
    return F.when(c.rlike(INTEGER_TEXT), digits.try_cast("int"))


def trim_white_space(col: Column | str) -> Column:
    """Leading and trailing white space removed (spaces, tabs, line breaks); inner spaces stay."""
    return F.regexp_replace(_col(col), r"^\s+|\s+$", "")


def is_blank(col: Column | str) -> Column:
    """True for an empty line or one of white space only."""
    return _col(col).rlike(r"^\s*$")


def batch_no_from_path(col: Column | str) -> Column:
    """The batch number in a landing file name or path: bank_batch_0329.json gives 329."""
    digits = F.regexp_extract(_col(col), BATCH_FILE_PATTERN, 1)
    return F.when(digits != "", digits.cast("bigint"))


def batch_file_name(batch_no: Column | str) -> Column:
    """'bank_batch_' + the batch number padded to at least four digits + '.json'."""
    return F.format_string(BATCH_FILE_PREFIX + "%04d" + BATCH_FILE_SUFFIX, _col(batch_no))


def batch_id(batch_no: Column | str) -> Column:
    """'BANK-BATCH-' + the batch number padded to at least four digits (12345 stays whole)."""
    return F.format_string(BATCH_ID_PREFIX + "%04d", _col(batch_no))
