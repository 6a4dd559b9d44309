"""Exact aggregate measures with the warehouse's rounding conventions.

Means and rates are computed as a wide decimal sum divided by a count, then
rounded half away from zero. Spark's decimal ``avg`` rounds to six places
before any later rounding, which can flip a half on very large groups; the
explicit division keeps more than twenty places.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col


def mean2(c: Column | str, out: str = "decimal(5,2)") -> Column:
    """Mean of a decimal column, rounded to 2 places (NULL when no non-NULL value)."""
    c = col(c)
    return F.round(F.sum(c) / F.count(c).cast("decimal(20,0)"), 2).cast(out)


def ratio_pct(part: Column, whole: Column, out: str = "decimal(5,2)",
              zero_when_empty: bool = True) -> Column:
    """``part / whole * 100`` rounded to 2 places; 0 (or NULL) when ``whole`` is 0."""
    pct = F.round(part.cast("decimal(20,0)") * F.lit(100).cast("decimal(3,0)")
                  / whole.cast("decimal(20,0)"), 2)
    empty = F.lit(0) if zero_when_empty else F.lit(None)
    return F.when(whole == 0, empty).otherwise(pct).cast(out)


def div_round(num: Column, den: int | Column, out: str = "decimal(18,2)") -> Column:
    """A decimal quotient rounded to 2 places, e.g. seconds / 60 as minutes."""
    d = F.lit(den).cast(f"decimal({len(str(den))},0)") if isinstance(den, int) else den
    return F.round(num / d, 2).cast(out)


def as_double_div(num: Column, den: float) -> Column:
    """An unrounded double quotient, e.g. summed seconds / 3600 as hours."""
    return num.cast("double") / F.lit(float(den))
