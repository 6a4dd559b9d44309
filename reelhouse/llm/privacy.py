"""Removal of personal data and of the words that give it away.

Addresses, network numbers, card and phone numbers are found by pattern. A word
can reveal such an entity even after its removal, if it hardly occurs without
it. How strongly is estimated from the documents that hold both: the pointwise
mutual information of word and entity over the information content of the entity
is the share that a reader learns from the word. Words above a threshold are
removed as well, wherever they stand: without the entity beside them they still
give it away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.shared import broadcast_if_small, read_table, stored

#: Patterns by kind, in the order that decides between spans with the same start. Repetitions don't give back
#: characters where that can't help, so long runs cost linear time.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?:(?<![0-9])|\G)[0-9](?:[ -]?[0-9]){11,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: A character that every match of the kind holds; texts without it skip the search.
NEEDS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
KINDS = (*PATTERNS, "term")
#: What replaces a span of each kind.
LABELS = {"email": "[EMAIL]", "ip": "[IP]", "card": "[CARD]", "phone": "[PHONE]", "term": "[REMOVED]"}
WORD = r"\p{L}{4,}+"


def let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once for the row."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def matches(text: Column, pattern: Column | str) -> Column:
    """All matches as array<struct<start,end,value>>, in code points with an exclusive end.

    The text between matches and the matches themselves add up to the positions.
    """
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,value:string>>").alias("found"))

    def add(acc: Column, part: Column) -> Column:
        begin = acc["at"] + F.char_length(part["gap"])
        end = begin + F.char_length(part["value"])
        return F.struct(end.alias("at"), F.concat(acc["found"], F.array(F.struct(
            begin.alias("start"), end.alias("end"), part["value"].alias("value")))).alias("found"))

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    located = lambda values: F.when(F.size(values) > 0, F.aggregate(
        F.filter(F.arrays_zip(F.split(text, F.lit(pattern)).alias("gap"), values.alias("value")), lambda p: p["value"].isNotNull()),
        start, add, lambda acc: acc["found"])).otherwise(start["found"])
    return let(found, located)


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    places = F.transform(F.split(F.reverse(digits), ""), lambda d, i: let(d.cast("int"), lambda v: F.when(i % 2 == 1, doubled(v)).otherwise(v)))
    return F.aggregate(places, F.lit(0), lambda a, v: a + F.coalesce(v, F.lit(0))) % 10 == 0


def valid(kind: str, value: Column) -> Column:
    """Whether a match of the kind's pattern is an entity."""
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "card":
        return F.char_length(digits).between(12, 19) & luhn(digits)
    return F.char_length(digits).between(9, 15)


def entities(text: Column) -> Column:
    """Entities of all kinds as array<struct<start,rank,end,value>>, sorted by start and kind."""
    body = F.coalesce(text, F.lit(""))

    def of_kind(rank: int, kind: str) -> Column:
        entity = lambda m: F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), m["value"].alias("value"))
        found = F.transform(F.filter(matches(body, PATTERNS[kind]), lambda m: valid(kind, m["value"])), entity)
        return F.when(F.contains(body, F.lit(NEEDS[kind])), found).otherwise(F.array().cast("array<struct<start:int,rank:int,end:int,value:string>>"))

    return F.sort_array(F.concat(*[of_kind(rank, kind) for rank, kind in enumerate(PATTERNS)]))


def written_words(text: Column) -> Column:
    """The distinct words of a text as they are written; those inside addresses are part of the entity."""
    body = F.coalesce(text, F.lit(""))
    bare = F.when(F.contains(body, F.lit(NEEDS["email"])), F.regexp_replace(body, PATTERNS["email"], " ")).otherwise(body)
    return F.array_distinct(F.regexp_extract_all(bare, F.lit(WORD), F.lit(0)))


def terms(text: Column) -> Column:
    """The distinct words of a text in lower case."""
    return F.array_distinct(F.transform(written_words(text), F.lower))


def surroundings(found: DataFrame, reach: int) -> DataFrame:
    """(text_key, entity, around, context): the ``reach`` characters on both sides of each entity, and their hash."""
    each = found.select("text_key", "body", F.explode("base").alias("e")).select(
        "text_key", "body", F.lower("e.value").alias("entity"), F.greatest(F.col("e.start") - reach, F.lit(0)).alias("from"), "e.start", "e.end")
    before = F.expr("substring(body, from + 1, start - from)")
    after = F.substring("body", F.col("end") + 1, F.lit(reach))
    return each.select("text_key", "entity", F.concat_ws("\n", before, after).alias("around"), F.xxhash64(before, after).alias("context"))


def revealing_terms(found: DataFrame, texts: DataFrame, threshold: float, least_contexts: int, reach: int) -> DataFrame:
    """(entity, term, disclosure) of the pairs whose words disclose at least ``threshold`` of the entity.

    Word and entity occur together if one document holds both, at any distance.
    Copies of one passage are no evidence: a pair counts only if the entity has
    enough different surroundings in the documents with the word, or the word
    stands in enough different surroundings of the entity.
    """
    seen = surroundings(found, reach)
    recurring = stored(seen.groupBy("entity").agg(F.countDistinct("context").alias("n")).where(F.col("n") >= least_contexts).select("entity"), "recurring-entities")
    seen = stored(seen.join(broadcast_if_small(recurring), "entity"), "entity-surroundings")
    settings = (seen.groupBy("text_key", "entity").agg(F.xxhash64(F.sort_array(F.collect_set("context"))).alias("setting"))
                .groupBy("text_key").agg(F.collect_list(F.struct("entity", "setting")).alias("held")))
    holders = stored(found.join(settings, "text_key").select("held", terms(F.col("body")).alias("terms")), "texts-with-recurring-entities")

    pair = ["entity", "term"]
    together = holders.select("held", F.explode("terms").alias("term")).select("term", F.explode("held").alias("e")).select("e.*", "term")
    beside = seen.select("entity", "context", F.explode(terms(F.col("around"))).alias("term")).groupBy(*pair).agg(F.countDistinct("context").alias("n_beside"))
    joint = stored(together.groupBy(*pair).agg(F.countDistinct("setting").alias("n_settings"), F.count("*").alias("n_joint"))
                   .join(beside, pair, "left").where(F.greatest("n_settings", "n_beside") >= least_contexts), "entity-terms")
    wanted = broadcast_if_small(joint.select("term").distinct())
    of_term = texts.select(F.explode(terms(F.col("text"))).alias("term")).join(wanted, "term").groupBy("term").agg(F.count("*").alias("n_term"))
    of_entity = holders.select(F.explode("held.entity").alias("entity")).groupBy("entity").agg(F.count("*").alias("n_entity"))
    total = texts.agg(F.count("*").cast("double").alias("n_texts"))
    scored = joint.join(of_term, "term").join(of_entity, "entity").join(F.broadcast(total))  # one row
    information = F.log(F.col("n_texts") / F.col("n_entity"))
    shared = F.log(F.col("n_joint") * F.col("n_texts") / (F.col("n_term") * F.col("n_entity")))
    return (scored.withColumn("disclosure", shared / F.nullif(information, F.lit(0.0)))
            .where(F.col("disclosure") >= threshold).select("entity", "term", "disclosure"))


def protect(documents: DataFrame, threshold: float = 0.8, least_contexts: int = 3, reach: int = 80) -> DataFrame:
    """``documents`` with a struct ``private``: ``base`` and ``spans`` (start, rank, end), rank being the place in :data:`KINDS`.

    ``base`` are the entities found by pattern; ``spans`` adds every occurrence,
    in any document, of the words that disclose at least ``threshold`` of an
    entity, seen with it in at least ``least_contexts`` different surroundings
    (``reach`` characters on both sides of the entity). Null and empty texts have
    no spans. Rows are told apart by id and text, so repeated rows and null ids
    get their own result.
    """
    key = F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "text").alias("text_key")
    # Only texts with an entity can show what goes with it.
    found = stored(documents.select(key, F.col("text").alias("body"), entities(F.col("text")).alias("base"))
                   .where(F.size("base") > 0), "texts-with-entities")
    revealing = stored(revealing_terms(found, documents, threshold, least_contexts, reach).select("term").distinct(), "revealing-terms")
    written = documents.select(key, F.explode(written_words(F.col("text"))).alias("form")).withColumn("term", F.lower("form"))
    forms = stored(written.join(broadcast_if_small(revealing), "term").groupBy("text_key").agg(F.array_join(F.collect_set("form"), "|").alias("forms")), "revealing-forms")

    pattern = F.concat(F.lit(r"(?<!\p{L})(?:"), "forms", F.lit(r")(?!\p{L})"))
    places = documents.select(key, "text").join(broadcast_if_small(forms), "text_key").select("text_key", matches(F.col("text"), pattern).alias("places"))
    none = lambda c: F.coalesce(F.col(c), F.array())
    bare = F.transform(none("base"), lambda e: F.struct(e["start"].alias("start"), e["rank"].alias("rank"), e["end"].alias("end")))
    outside = F.filter(none("places"), lambda m: ~F.exists(none("base"), lambda e: (e["start"] < m["end"]) & (m["start"] < e["end"])))
    extra = F.transform(outside, lambda m: F.struct(m["start"].alias("start"), F.lit(KINDS.index("term")).alias("rank"), m["end"].alias("end")))
    # Spans are joined to the rows by key; texts move only if the caller asks for them.
    spans = stored(found.select("text_key", "base").dropDuplicates(["text_key"]).join(places.dropDuplicates(["text_key"]), "text_key", "full")
                   .select("text_key", F.struct(bare.alias("base"), F.sort_array(F.concat(bare, extra)).alias("spans")).alias("private")), "private-spans")
    given = [c for c in documents.columns if c != "private"]
    rows = documents.select(key, *[F.col(c).alias(f"given_{i}") for i, c in enumerate(given)])
    nothing = F.array().cast("array<struct<start:int,rank:int,end:int>>")
    return rows.join(spans, "text_key", "left").select(
        *[F.col(f"given_{i}").alias(c) for i, c in enumerate(given)],
        F.coalesce("private", F.struct(nothing.alias("base"), nothing.alias("spans"))).alias("private"))


def sanitised(protected: DataFrame) -> DataFrame:
    """``protected`` with the spans in ``text`` replaced by the label of their kind; of overlapping spans the first counts."""
    names = F.array(*[F.lit(LABELS[k]) for k in KINDS])
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    step = lambda acc, s: F.when(s["start"] < acc["at"], F.struct(F.greatest(acc["at"], s["end"]).alias("at"), acc["out"].alias("out"))).otherwise(F.struct(
        s["end"].alias("at"), F.concat(acc["out"], F.substring("text", acc["at"] + 1, s["start"] - acc["at"]), F.get(names, s["rank"])).alias("out")))
    text = F.aggregate("private.spans", begin, step, lambda acc: F.concat(acc["out"], F.substring("text", acc["at"] + 1, F.char_length("text"))))
    return protected.withColumn("text", F.when(F.size("private.spans") > 0, text).otherwise(F.col("text")))


def spelled(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def private_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the pattern matches, and all spans."""
    found = protect(read_table(spark, source_dir, "documents").select("doc_id", "text")).select("doc_id", "private.base", "private.spans")
    count = lambda rank: F.size(F.filter("base", lambda s: s["rank"] == rank)).cast("long")
    return found.select("doc_id", *[count(i).alias(f"n_{kind}") for i, kind in enumerate(PATTERNS)],
                        F.sha2(spelled(F.col("base")), 256).alias("base_sha256"), spelled(F.col("spans")).alias("spans"))
