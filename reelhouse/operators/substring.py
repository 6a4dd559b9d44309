"""Which names occur inside some text, with SQL ``LIKE`` wildcards in the names.

``names_found_in`` answers, for every name, whether some text matches
``'%' || name || '%'`` (``_`` is any one character, ``%`` any run, a backslash
is literal). Tested naively this is names x texts. Here each name is blocked
on one of its character grams: if a name occurs in a text, every gram of its
literal (non-wildcard) segments occurs in that text too. Each name picks its
rarest gram, so a name only meets the texts that share that gram, and the
exact ``LIKE`` test runs on those candidates only. Names made only of
wildcards match exactly the texts at least as long as their ``_`` count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_GRAM = 3


def _grams(c, n: int):
    """All substrings of length ``n`` of ``c`` (empty when ``c`` is shorter)."""
    length = F.length(c)
    return F.when(length >= n, F.transform(F.sequence(F.lit(1), length - n + 1),
                                           lambda i: F.substring(c, i, n))
                  ).otherwise(F.array().cast("array<string>"))


def _like_escape(c):
    """Make a backslash literal inside a ``LIKE`` pattern (``_`` and ``%`` stay wildcards)."""
    return F.replace(c, F.lit("\\"), F.lit("\\\\"))


def names_found_in(names: DataFrame, name_col: str, texts: DataFrame, text_col: str) -> DataFrame:
    """Return ``names`` (distinct) with a boolean column ``found``."""
    n = names.select(F.col(name_col).alias("name")).where(F.col("name").isNotNull()).distinct()
    t = texts.select(F.col(text_col).alias("text")).where(F.col("text").isNotNull()).distinct()

    # Grams of the texts: lengths 1..3 so short literal segments can block too.
    text_grams = (t.select("text", F.explode(F.array_distinct(F.concat(
        _grams(F.col("text"), 1), _grams(F.col("text"), 2), _grams(F.col("text"), 3)))).alias("gram")))
    gram_freq = text_grams.groupBy("gram").agg(F.count("*").alias("freq"))

    # Grams of the names: from each literal segment, its 3-grams, or the whole
    # segment when shorter than three characters.
    segs = F.filter(F.split(F.col("name"), "[_%]", -1), lambda s: s != "")
    seg_grams = F.flatten(F.transform(segs, lambda s: F.when(
        F.length(s) >= _GRAM, _grams(s, _GRAM)).otherwise(F.array(s))))
    name_grams = n.select("name", F.explode(F.array_distinct(seg_grams)).alias("gram"))
    wild_only = n.join(name_grams.select("name").distinct(), "name", "left_anti")

    chosen = (name_grams.join(gram_freq, "gram", "left")
              .groupBy("name")
              .agg(F.min(F.struct(F.coalesce(F.col("freq"), F.lit(0)).alias("freq"),
                                  F.col("gram"))).alias("pick"))
              .select("name", F.col("pick.freq").alias("freq"), F.col("pick.gram").alias("gram")))
    pattern = F.concat(F.lit("%"), _like_escape(F.col("name")), F.lit("%"))
    found_blocked = (chosen.filter(F.col("freq") > 0)
                     .join(text_grams, "gram", "inner")
                     .filter(F.like(F.col("text"), pattern))
                     .select("name").distinct())

    longest = t.select(F.max(F.length("text"))).scalar()
    underscores = F.length(F.col("name")) - F.length(F.replace(F.col("name"), F.lit("_"), F.lit("")))
    found_wild = wild_only.where(F.coalesce(longest, F.lit(-1)) >= underscores).select("name")
    found = found_blocked.unionByName(found_wild).withColumn("found", F.lit(True))
    return (n.join(found, "name", "left")
            .select(F.col("name").alias(name_col), F.coalesce(F.col("found"), F.lit(False)).alias("found")))
