"""How far the vocabularies of a language's sources diverge, by pair of sources and by term.

Texts are counted once however often they were copied: identical texts of a
language are collapsed first, and their terms are added with the number of
copies in each source. A term's share in a source is a smoothed, whole-numbered
rate, so all figures are exact.

A pair of sources is compared by its terms' shares. Most terms are missing in
most sources, where their share is one constant for the source. So the pair's
sum starts from the first source's own terms against the other's constant, and
only terms that the other source holds are corrected.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.llm.shared import read_table, stored

SCALE = 1_000_000_000  # a share of 1
#: Letters of ASCII in lower case, bytes of other characters as they are, all else a blank.
TERM_BYTES = bytes(b | 0x20 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 0x20 for b in range(256))
COUNT_SCHEMA = "lang string, source_key long, text_key string, term string, n long, docs long"


def count_terms(batches: Iterator[pd.DataFrame], most_held: int = 500_000) -> Iterator[pd.DataFrame]:
    """Count the terms of distinct texts (lang, text, copies, source_key).

    Counts of texts from one source are added up. A text with a ``text_key`` has
    copies in several sources, which are joined later, so its counts stay its own.
    """
    held, size = defaultdict(lambda: (Counter(), Counter())), 0

    def rows() -> pd.DataFrame:
        found = [(*key, term.decode("utf-8", "replace"), n, docs[term]) for key, (counts, docs) in held.items() for term, n in counts.items()]
        return pd.DataFrame(found, columns=["lang", "source_key", "text_key", "term", "n", "docs"])

    for batch in batches:
        for lang, text, copies, source, key in zip(*(batch[c] for c in ("lang", "text", "copies", "source_key", "text_key"))):
            counts, docs = held[lang, source if key is None else 0, key]
            size -= len(counts)
            copies = copies if key is None else 1
            for term, n in Counter(text.encode("utf-8", "surrogatepass").translate(TERM_BYTES).split()).items():
                counts[term] += n * copies
                docs[term] += copies
            size += len(counts)
        if size > most_held:
            yield rows()
            held.clear()
            size = 0
    if held:
        yield rows()


def share(count: Column, total: Column, kept: Column) -> Column:
    """``1 + floor(SCALE * (count + 1) / (total + kept))`` in whole numbers of any size."""
    return F.lit(1) + F.call_function("div", F.lit(SCALE) * (count + 1).cast("decimal(20,0)"), (total + kept).cast("decimal(20,0)"))


def divergence(p, q):
    """``floor((p - q)² / q)``; for arrays, the squares stay below 2⁶³."""
    return (p - q) * (p - q) // q


def _compared(key: tuple, terms: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
    """Sums over the terms of one slice for all sources against those of one tile."""
    lang = key[0]
    names, absent = sources["source"].to_numpy(object), sources["absent"].to_numpy(np.int64)
    others = np.flatnonzero(sources["in_tile"])
    place = {name: i for i, name in enumerate(names)}
    source = terms["source"].map(place).to_numpy(np.int64)
    order = np.argsort(source, kind="stable")
    source, p = source[order], terms["p"].to_numpy(np.int64)[order]
    term, distinct = pd.factorize(terms["term"].to_numpy()[order])
    held, starts = np.unique(source, return_index=True)
    by_term = np.argsort(term, kind="stable")
    term_starts = np.searchsorted(term[by_term], np.arange(len(distinct) + 1))
    values = np.zeros((len(others), len(names)), np.int64)
    for value, t in zip(values, others):
        q = absent[t]
        value += divergence(absent, q) * len(distinct)
        if len(source):
            value[held] += np.add.reduceat(divergence(p, q) - divergence(absent[source], q), starts)
        own = np.flatnonzero(source == t)
        for at in range(0, len(own), 4096):  # the terms that source t holds, in all sources
            part = own[at:at + 4096]
            shares = np.tile(absent, (len(part), 1))
            sizes = term_starts[term[part] + 1] - term_starts[term[part]]
            row = np.repeat(np.arange(len(part)), sizes)
            entry = by_term[np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(term_starts[term[part]], sizes)]
            shares[row, source[entry]] = p[entry]
            value += (divergence(shares, p[part, None]) - divergence(shares, q)).sum(0)
    item, source = np.nonzero(others[:, None] != np.arange(len(names)))
    return pd.DataFrame({"lang": np.full(len(item), lang, object), "source": names[source], "item": names[others[item]], "value": values[item, source]})


def term_table(documents: DataFrame, min_docs: int) -> DataFrame:
    """(lang, term, held): the terms in at least ``min_docs`` documents of a language, with their counts by source."""
    source_key, text_key = F.xxhash64("source"), F.md5(F.col("text").cast("binary"))
    sources = documents.select("source").distinct().withColumn("source_key", source_key)
    once = (documents.withColumn("source_key", source_key).groupBy("lang", "text")
            .agg(F.count("*").alias("copies"), F.min("source_key").alias("source_key"), F.max("source_key").alias("last_key")))
    texts = once.select("lang", "text", "copies", "source_key", F.when(F.col("source_key") != F.col("last_key"), text_key).alias("text_key"))
    counted = stored(texts.mapInPandas(count_terms, COUNT_SCHEMA), "term-counts")
    copies = documents.groupBy("lang", text_key.alias("text_key"), source_key.alias("source_key")).agg(F.count("*").alias("copies"))
    shared = (counted.where("text_key is not null").drop("source_key").join(copies, ["lang", "text_key"])
              .select("lang", "source_key", "term", (F.col("n") * F.col("copies")).alias("n"), F.col("copies").alias("docs")))
    return (counted.where("text_key is null").select("lang", "source_key", "term", "n", "docs").union(shared)
            .groupBy("lang", "source_key", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
            .join(sources, "source_key").groupBy("lang", "term")
            .agg(F.collect_list(F.struct("source", "n")).alias("held"), F.sum("docs").alias("docs"))
            .where(F.col("docs") >= min_docs).select("lang", "term", "held"))


def audit_sources(documents: DataFrame, min_docs: int = 3, top_terms: int = 200,
                  slice_entries: int = 1_000_000, tile_sources: int = 500) -> DataFrame:
    """(lang, source, part, item, value, rank): what sets each source of a language apart.

    Part ``pair`` ranks the language's other sources by their divergence from
    this one, part ``term`` the ``top_terms`` terms that it uses more often than
    the language as a whole. Only terms in at least ``min_docs`` documents of the
    language count. Null texts, languages and sources count as empty; a language
    without such terms has pairs of value 0, and an empty table no rows.
    """
    documents = documents.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    terms = stored(term_table(documents, min_docs), "kept-terms")
    entries = terms.select("lang", "term", F.explode("held").alias("e")).select("lang", "term", "e.*")
    totals = entries.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    of_lang = terms.groupBy("lang").agg(F.count("*").alias("kept"), F.sum(F.aggregate("held", F.lit(0).cast("long"), lambda t, e: t + e["n"])).alias("lang_total"))
    groups = stored(documents.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(of_lang, "lang", "left")
                    .withColumn("total", F.coalesce("total", F.lit(0)))
                    .withColumn("absent", F.when(F.col("kept") > 0, share(F.lit(0), F.col("total"), F.col("kept"))).otherwise(1)), "source-totals")
    shares = entries.join(groups, ["lang", "source"]).withColumn("p", share(F.col("n"), F.col("total"), F.col("kept")))

    # Terms are cut into slices and the compared sources into tiles, so a task's share has a bounded size.
    size = terms.agg(F.coalesce(F.sum(F.size("held")), F.lit(0))).first()[0]
    widest = groups.groupBy("lang").count().agg(F.coalesce(F.max("count"), F.lit(0))).first()[0]
    slices, tiles = 1 + size // slice_entries, 1 + widest // tile_sources
    places = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = (shares.withColumn("slice", F.pmod(F.xxhash64("term"), F.lit(slices)).cast("int")).withColumn("tile", places(tiles))
            .select("lang", "slice", "tile", "source", "term", "p"))
    right = (groups.withColumn("slice", places(slices)).withColumn("tile", places(tiles))
             .withColumn("in_tile", F.pmod(F.xxhash64("source"), F.lit(tiles)) == F.col("tile"))
             .select("lang", "slice", "tile", "source", "absent", "in_tile"))
    by = ["lang", "slice", "tile"]
    pairs = (left.groupBy(*by).cogroup(right.groupBy(*by)).applyInPandas(_compared, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))

    p, q = F.col("p"), F.col("q")
    held = terms.select("lang", "term", F.aggregate("held", F.lit(0).cast("long"), lambda t, e: t + e["n"]).alias("lang_n"), F.explode("held").alias("e"))
    own = (held.select("lang", "term", "lang_n", "e.*").join(groups, ["lang", "source"])
           .select("lang", "source", F.col("term").alias("item"), share(F.col("n"), F.col("total"), F.col("kept")).alias("p"),
                   share(F.col("lang_n"), F.col("lang_total"), F.col("kept")).alias("q"))
           .where(p > q).select("lang", "source", "item", F.call_function("div", (p - q) * (p - q), q).alias("value")))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = lambda df, part: df.withColumn("rank", rank).select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
    return ranked(pairs, "pair").union(ranked(own, "term").where(F.col("rank") <= top_terms))


def diverging_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Divergence between the sources of each language, and each source's most telling terms."""
    return audit_sources(read_table(spark, source_dir, "documents"))
