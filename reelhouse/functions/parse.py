"""Reading timestamps and dates written as text by the source systems.

Accepted timestamp text (after trimming spaces): ``YYYY-MM-DD``, optionally a
space or ``T`` and ``HH:MM:SS`` with an optional fraction, optionally ``Z`` or a
``+HH:MM`` / ``-HH:MM`` offset. No offset means UTC. Anything else, and
impossible dates or clock readings, read as NULL. A regular-expression guard
comes first because Spark's cast alone also accepts ``2024`` or ``2024-06``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col, trim_spaces

_TS = (r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
       r"(?:[ T]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?))?"
       r"(Z|[+-][0-9]{2}:[0-9]{2})?$")
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$|^[0-9]{4}/[0-9]{2}/[0-9]{2}$"


_DATE_ZONE = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})(Z|[+-][0-9]{2}:[0-9]{2})$"
_ZONE = r"(Z|[+-][0-9]{2}:[0-9]{2})$"


def is_timestamp_text(c: Column | str) -> Column:
    """True when the text follows the accepted timestamp grammar (validity not checked)."""
    return trim_spaces(col(c)).rlike(_TS)


def read_timestamp(c: Column | str) -> Column:
    """Timestamp text -> TIMESTAMP (an instant), honouring ``Z`` and offsets; NULL if unreadable.

    After the grammar check Spark's own cast reads the text; only a date with a
    zone and no clock needs rewriting first.
    """
    t = trim_spaces(col(c))
    text = F.regexp_replace(t, _DATE_ZONE, "$1 00:00:00$2")
    return F.when(t.rlike(_TS), text.try_cast("timestamp"))


def read_wallclock(c: Column | str) -> Column:
    """Timestamp text -> TIMESTAMP_NTZ of the written date and clock, ignoring any zone."""
    t = trim_spaces(col(c))
    return F.when(t.rlike(_TS), F.regexp_replace(t, _ZONE, "").try_cast("timestamp_ntz"))


def written_clock(c: Column | str, instant: Column) -> Column:
    """The date and clock of :func:`read_wallclock` as a timestamp; ``instant`` is what :func:`read_timestamp` gave.

    Both agree unless the text names a zone, so only such text is read again.
    """
    t = trim_spaces(col(c))
    zoned = t.endswith("Z") | F.substring(t, -6, 1).isin("+", "-")
    return F.when(zoned, read_wallclock(c).cast("timestamp")).otherwise(instant)


def read_date(c: Column | str) -> Column:
    """``YYYY-MM-DD`` or ``YYYY/MM/DD`` (after trimming) -> DATE; NULL if unreadable."""
    t = trim_spaces(col(c))
    return F.when(t.rlike(_DATE), F.replace(t, F.lit("/"), F.lit("-")).try_cast("date"))


def seconds_between(start_ntz: Column, end_ntz: Column) -> Column:
    """Exact seconds from one wall-clock reading to another, as DECIMAL(18,2), rounded."""
    micros = F.unix_micros(end_ntz.cast("timestamp")) - F.unix_micros(start_ntz.cast("timestamp"))
    return F.round(micros.cast("decimal(20,0)") / F.lit(1_000_000), 2).cast("decimal(18,2)")


def event_date(df, ts_col: str, date_col: str) -> Column:
    """The UTC date of an event: the stored date column when present.

    Filtering on the stored column lets a scan skip the files of other dates.
    """
    return F.col(date_col) if date_col in df.columns else F.to_date(F.col(ts_col))
