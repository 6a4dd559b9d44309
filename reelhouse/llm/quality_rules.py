"""Rule-based quality filter: a table of thresholds compiled into one projection.

Every measure is a built-in column expression, so the filter runs inside the
scan of the documents without a shuffle and without user functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.shared import read_table, words

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "a", "and", "as", "at", "be", "by", "for", "in", "is", "it", "of", "on", "that", "the", "this", "to", "was", "with",
    "au", "dans", "des", "du", "en", "est", "et", "la", "le", "les", "par", "pas", "pour", "que", "qui", "sur", "un", "une",
    "auf", "das", "dem", "den", "der", "des", "die", "ein", "eine", "ist", "mit", "nicht", "sich", "und", "von", "zu",
    "al", "como", "con", "de", "del", "el", "la", "las", "los", "no", "para", "por", "que", "se", "su", "una", "y",
)
STOP_WORD_LANGUAGES = ("en", "fr", "de", "es")


@dataclass(frozen=True)
class Rule:
    """A document breaks the rule if ``measure`` is under ``least`` or over ``most``.

    With ``languages``, texts known to be in any other language can't break it.
    """

    name: str
    measure: str
    least: float | None = None
    most: float | None = None
    languages: tuple[str, ...] = ()


#: Ratios are shares of words or of lines that hold a word.
THRESHOLDS = (
    Rule("mean_word_length", "mean_word_length", 2, 20),
    Rule("symbols", "symbols_per_word", most=0.1),
    Rule("stop_words", "stop_word_ratio", least=0.02, languages=STOP_WORD_LANGUAGES),
    Rule("repeated_lines", "dup_line_ratio", most=0.5),
)


def repeated_window_words(tokens: Column, width: int = 3) -> Column:
    """How many words lie in a window of ``width`` words that occurs at least twice in the text.

    Windows are compared by 64-bit hashes. Texts without a repeated window stop
    after one distinct count; in the others the hashes are sorted with their
    positions, so the work stays n log n for very long texts.
    """
    starts = F.sequence(F.lit(0), F.size(tokens) - width)
    windows = F.transform(starts, lambda i: F.xxhash64(*[F.get(tokens, i + k) for k in range(width)]))

    def covered(hashes: Column) -> Column:
        ordered = F.array(F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at")))))
        repeated = F.transform(ordered, lambda s: F.filter(s, lambda e, i: F.coalesce(
            (F.get(s, i - 1)["h"] == e["h"]) | (F.get(s, i + 1)["h"] == e["h"]),
            F.get(s, i - 1)["h"] == e["h"], F.get(s, i + 1)["h"] == e["h"], F.lit(False))))
        positions = F.sort_array(F.transform(F.get(repeated, F.lit(0)), lambda e: e["at"]))
        return F.aggregate(
            positions, F.struct(F.lit(0).alias("n"), F.lit(-width).alias("last")),
            lambda acc, at: F.struct((acc["n"] + F.least(F.lit(width), at - acc["last"])).alias("n"), at.alias("last")),
            lambda acc: acc["n"])

    counted = F.transform(F.array(windows), lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))
    return F.when(F.size(tokens) < width, 0).otherwise(F.get(counted, F.lit(0)))


def measure(documents: DataFrame, text: str = "text") -> DataFrame:
    """The input rows as a struct ``row``, and beside it one column for each count and ratio."""
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    w, ls = F.col("words"), F.col("lines")
    share = lambda part, whole: F.coalesce(F.col(part) / F.nullif(F.col(whole), F.lit(0)), F.lit(0.0))
    return (documents
            .select(F.struct(*documents.columns).alias("row"), body.alias("body"), words(F.col(text)).alias("words"), lines.alias("lines"))
            .select("row",
                    F.size(w).cast("long").alias("n_words"),
                    F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
                    (F.char_length("body") - F.char_length(F.regexp_replace("body", r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
                    F.size(ls).cast("long").alias("n_lines"),
                    (F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("n_dup_lines"),
                    repeated_window_words(w).cast("long").alias("n_repeat_words"),
                    F.size(F.filter(w, lambda x: F.lower(x).isin(*dict.fromkeys(STOP_WORDS)))).cast("long").alias("n_stop_words"))
            .withColumns({"mean_word_length": share("word_chars", "n_words"), "symbols_per_word": share("n_symbols", "n_words"),
                          "stop_word_ratio": share("n_stop_words", "n_words"), "dup_line_ratio": share("n_dup_lines", "n_lines")}))


def judge(documents: DataFrame, rules: tuple[Rule, ...] = THRESHOLDS, text: str = "text",
          min_words: int = 50, max_repeat_percent: int = 50, language: str = "lang") -> DataFrame:
    """``documents`` with a struct column ``quality``: measures, ``base_failed``, ``broken_rules`` and ``kept``.

    A text is rejected outright (``base_failed``) with fewer than ``min_words``
    words or more than ``max_repeat_percent`` % of its words in repeated
    three-word windows; otherwise it is kept if it breaks no rule. A null or
    empty text has no words and is rejected. ``language`` names the column of
    language codes (``en``, ``en-GB``), if the table has one. Other columns, also repeated rows,
    pass through; an existing column named ``quality`` is replaced.
    """
    def applies(rule: Rule) -> Column:
        if not rule.languages or language not in documents.columns:
            return F.lit(True)
        code = F.lower(F.regexp_extract(F.col("row")[language].cast("string"), "^[A-Za-z]*", 0))
        return F.coalesce(code.isin("", *rule.languages), F.lit(True))

    broken = [F.when(applies(r) & ((F.lit(False) if r.least is None else F.col(r.measure) < r.least)
                                   | (F.lit(False) if r.most is None else F.col(r.measure) > r.most)), F.lit(r.name)) for r in rules]
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    measured = measure(documents, text)
    counts = [c for c in measured.columns if c != "row"]
    return (measured.withColumn("base_failed", failed).withColumn("broken_rules", F.array_compact(F.array(*broken)))
            .withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0))
            .select(*[F.col("row")[c].alias(c) for c in documents.columns if c != "quality"],
                    F.struct(*counts, "base_failed", "broken_rules", "kept").alias("quality")))


def keep_good(documents: DataFrame, rules: tuple[Rule, ...] = THRESHOLDS) -> DataFrame:
    """The rows of ``documents`` that :func:`judge` keeps."""
    # The always true part is no fixed expression for Spark, so the filter stays above the projection; pushed
    # below it, it would split the text again for every window.
    kept = F.col("quality.kept") & (F.spark_partition_id() >= 0)
    packed = documents.select(F.struct(*documents.columns).alias("document"), *[c for c in ("text", "lang") if c in documents.columns])
    return judge(packed, rules).select("document", kept.alias("kept")).where("kept").select("document.*")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    judged = judge(read_table(spark, source_dir, "documents").select("doc_id", "text", "lang"))
    return judged.select("doc_id", *[F.col(f"quality.{c}") for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "broken_rules")])
