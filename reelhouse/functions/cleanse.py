"""Cleansing rules for the four free-text measures of the raw feeds.

Each rule returns a pair of columns: the typed value and a parse status,
``ok``, ``blank`` or ``invalid``. The value follows the warehouse's historical
conventions (failures read as 0) while the status makes those silent zeros
countable with one ``groupBy``. Everything is a native expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import PLAIN_DECIMAL, col, is_blank, trim_spaces

OK, BLANK, INVALID = "ok", "blank", "invalid"

#: Texts read as true by the click flag, after trimming and lower-casing.
TRUE_WORDS = ["true", "1", "t", "yes", "y"]
#: Texts read as false that still count as a well-formed flag.
FALSE_WORDS = ["false", "0", "f", "no", "n"]

_WIDE = "decimal(38,18)"
_STORED = "decimal(18,2)"


def _dec(c: Column) -> Column:
    """Plain decimal text -> wide decimal, NULL otherwise."""
    return F.when(c.rlike(PLAIN_DECIMAL), c.try_cast(_WIDE))


def _n(k: int) -> Column:
    """An integer constant typed as a narrow decimal, so products keep their scale."""
    return F.lit(k).cast(f"decimal({len(str(k))},0)")


def duration_minutes(raw: Column | str) -> tuple[Column, Column]:
    """Duration text -> minutes (DECIMAL(18,2)) and status.

    After trimming and lower-casing, the first rule that applies decides:
    blank -> 0; text containing ``min`` -> the number formed by its digits and
    dots (NULL when none remain); three ``:`` parts -> h*60 + m + s/60; two
    parts -> m + s/60; only digits and dots -> that number. Every part must be
    a plain decimal; any other text or failed read gives 0. Status is ``ok``
    when a rule yielded a number and ``invalid`` for 0-by-failure or NULL.
    """
    t = F.lower(trim_spaces(col(raw)))
    parts = F.split(t, ":", -1)
    n = F.size(parts)
    digits = F.regexp_replace(t, r"[^0-9.]", "")
    p0, p1, p2 = (_dec(F.get(parts, i)) for i in range(3))
    number = (F.when(t.contains("min"), _dec(digits))
              .when(n == 3, p0 * _n(60) + p1 + p2 / _n(60))
              .when(n == 2, p0 + p1 / _n(60))
              .when(t.rlike(r"^[0-9.]+$"), _dec(t)))
    blank = is_blank(raw)
    number = F.round(number, 2).try_cast(_STORED)  # numbers that are too long to store count as failed reads
    no_digits = t.contains("min") & (digits == "")
    minutes = (F.when(blank, F.lit(0))
               .when(no_digits, F.lit(None))
               .otherwise(F.coalesce(number, F.lit(0))))
    status = (F.when(blank, F.lit(BLANK))
              .when(number.isNotNull(), F.lit(OK))
              .otherwise(F.lit(INVALID)))
    return minutes.cast("decimal(18,2)"), status


def watched_percentage(raw: Column | str) -> tuple[Column, Column]:
    """Watched-share text -> percentage on a 0-100 scale (DECIMAL(18,2)) and status.

    ``%`` signs are dropped and the rest read as a plain decimal. A value in
    (0, 1] is taken as a fraction and multiplied by 100, even with a ``%``.
    No clamping; failures give 0.
    """
    t = trim_spaces(F.replace(col(raw), F.lit("%"), F.lit("")))
    v = _dec(t)
    v = F.round(F.when((v > 0) & (v <= 1), v * _n(100)).otherwise(v), 2).try_cast(_STORED)
    status = (F.when(is_blank(raw), F.lit(BLANK))
              .when(v.isNull(), F.lit(INVALID))
              .otherwise(F.lit(OK)))
    value = F.when(is_blank(raw) | v.isNull(), F.lit(0)).otherwise(v)
    return value.cast("decimal(18,2)"), status


def share_out_of_range(raw: Column | str) -> Column:
    """Whether a watched-share text is a number of 1000 or more, of whatever length."""
    t = trim_spaces(F.replace(col(raw), F.lit("%"), F.lit("")))
    return F.coalesce(F.when(t.rlike(PLAIN_DECIMAL), F.abs(t.try_cast("double")) >= 1000), F.lit(False))


def click_flag(raw: Column | str) -> tuple[Column, Column]:
    """Clicked text -> boolean and status; only the true words give true."""
    t = F.lower(trim_spaces(col(raw)))
    flag = F.coalesce(t.isin(TRUE_WORDS), F.lit(False))
    status = (F.when(is_blank(raw), F.lit(BLANK))
              .when(t.isin(TRUE_WORDS + FALSE_WORDS), F.lit(OK))
              .otherwise(F.lit(INVALID)))
    return flag, status


def payment_amount(raw: Column | str) -> tuple[Column, Column]:
    """Amount text -> DECIMAL(18,2) and status: keep digits and dots, then read.

    Signs, currency symbols and separators are dropped (a decimal comma is lost).
    """
    digits = F.regexp_replace(col(raw), r"[^0-9.]", "")
    v = F.round(_dec(digits), 2).try_cast(_STORED)
    status = (F.when(is_blank(raw), F.lit(BLANK))
              .when(v.isNull(), F.lit(INVALID))
              .otherwise(F.lit(OK)))
    value = F.when(is_blank(raw) | v.isNull(), F.lit(0)).otherwise(v)
    return value.cast("decimal(18,2)"), status
