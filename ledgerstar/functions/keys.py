"""Hash surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPOSITE_SEPARATOR = "|"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(col: Column | str) -> Column:
    """Lower-case hex MD5 of the UTF-8 bytes of a natural key. No trimming or case folding;
    NULL gives NULL."""
    return F.md5(_col(col))


def composite_key(*cols: Column | str, sep: str = COMPOSITE_SEPARATOR) -> Column:
    """MD5 of the non-NULL values joined by ``sep``. A NULL value is skipped together with its
    separator, so two NULLs hash the empty string. Values that contain the separator can
    collide: ('a|b', 'c') and ('a', 'b|c') give the same key."""
    return F.md5(F.concat_ws(sep, *[_col(c) for c in cols]))
