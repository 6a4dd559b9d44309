"""Text grammar shared by the cleansing rules.

All helpers build native Spark expressions (no Python UDFs), so they fuse into
the scan's whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A plain decimal: optional sign, digits, optionally a point followed by digits.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"
#: A plain integer: optional sign and digits.
PLAIN_INTEGER = r"^[+-]?[0-9]+$"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Trim the ASCII space only (tabs and newlines are kept), like SQL ``TRIM``."""
    return F.trim(col(c))


def blank_to_null(c: Column | str) -> Column:
    """Trimmed text, NULL when nothing is left."""
    t = trim_spaces(c)
    return F.when(t != "", t)


def is_blank(c: Column | str) -> Column:
    """True for NULL or all-space text."""
    c = col(c)
    return c.isNull() | (trim_spaces(c) == "")


def read_plain_decimal(c: Column | str, precision: int = 38, scale: int = 10) -> Column:
    """The text as a decimal when it is a plain decimal, else NULL."""
    c = col(c)
    return F.when(c.rlike(PLAIN_DECIMAL), c.try_cast(f"decimal({precision},{scale})"))


def split_list(c: Column | str) -> Column:
    """Comma-separated list -> array of trimmed, non-empty items (duplicates kept)."""
    items = F.transform(F.split(col(c), ",", -1), lambda x: F.trim(x))
    return F.filter(items, lambda x: x != "")


def sorted_join(values: Column, sep: str = ", ") -> Column:
    """Join an array in ascending binary order; NULL when the array is empty or NULL."""
    return F.when(F.size(values) > 0, F.array_join(F.array_sort(values), sep))


def json_text(c: Column | str, field: str) -> Column:
    """A top-level field of a JSON object held as text, as text (NULL when absent)."""
    return F.get_json_object(col(c), f"$.{field}")
