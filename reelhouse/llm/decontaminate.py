"""Search for benchmark items inside training documents.

Test items are short and documents can be very long, so the resemblance of whole
texts says nothing; containment of the item does. Items are partitioned by size.
Each size class fixes how many of an item's smallest shingle hashes (its
MinHash sketch) are needed so that no document holding the asked share of the
item can miss all of them. Documents that hold a sketch value are candidates,
and an exact comparison of shingles decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.shared import broadcast_if_small, read_table, stored


def with_words(texts: DataFrame, key: str) -> DataFrame:
    """(key, words): lower-case words of letters and digits; punctuation and layout are ignored.

    The words are a column of their own, so that they are split once and not
    again for every shingle.
    """
    split = F.split(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}\p{N}]+")
    return texts.select(key, F.array_remove(split, "").alias("words"))


def shingle_hashes(tokens: Column, width: int) -> Column:
    """Hashes of the word shingles; a shorter text that isn't empty is one shingle."""
    hashed = F.transform(F.sequence(F.lit(0), F.greatest(F.size(tokens) - width, F.lit(0))),
                         lambda i: F.xxhash64(*[F.get(tokens, i + k) for k in range(width)]))
    return F.when(F.size(tokens) > 0, hashed).otherwise(F.array().cast("array<bigint>"))


def shingles(tokens: Column, width: int) -> Column:
    """The distinct word shingles as text."""
    texts = F.transform(F.sequence(F.lit(1), F.greatest(F.size(tokens) - width + 1, F.lit(1))),
                        lambda i: F.array_join(F.slice(tokens, i, F.lit(width)), " "))
    return F.when(F.size(tokens) > 0, F.array_distinct(texts)).otherwise(F.array().cast("array<string>"))


def sketches(items: DataFrame, width: int, containment: float) -> DataFrame:
    """(item_id, hash): the smallest distinct hashes of each item, as many as its size class needs.

    An item of n shingles misses at most ``(1 - containment) * n`` of them in a
    document that contains it, so one more than that, taken at the upper end of
    its size class (a power of two), can't all be missing.
    """
    hashes = F.sort_array(F.array_distinct(shingle_hashes(F.col("words"), width)))
    sized = with_words(items, "item_id").select("item_id", hashes.alias("hashes")).where(F.size("hashes") > 0)
    upper = F.pow(F.lit(2.0), F.ceil(F.log2(F.size("hashes"))))
    needed = (F.floor(upper * (1 - containment) + 1e-9) + 1).cast("int")
    return sized.select("item_id", F.explode(F.slice("hashes", F.lit(1), needed)).alias("hash"))


def find_items(documents: DataFrame, items: DataFrame, width: int = 5, containment: float = 0.8) -> DataFrame:
    """(doc_id, item_id, containment) of every item of which a document holds the asked share.

    Texts are compared as lower-case words; an item of fewer than ``width``
    words is a single shingle, so a document holds it if these words stand in it
    in a row. Null or empty texts and rows without an id take no part; repeated
    rows are one document.
    """
    documents, items = documents.where("doc_id is not null"), items.where("item_id is not null")
    sketch = stored(sketches(items, width, containment), "item-sketches")
    # Short items need document shingles of their own length; at most ``width - 1`` lengths can occur.
    short = with_words(items, "item_id").select(F.size("words").alias("n")).where(F.col("n").between(1, width - 1)).distinct()
    widths = [width, *sorted(r["n"] for r in short.collect())]
    in_all_widths = lambda cut: F.concat(*[cut(F.col("words"), w) for w in widths])
    found = with_words(documents, "doc_id").select("doc_id", F.explode(in_all_widths(shingle_hashes)).alias("hash"))
    candidates = stored(found.join(broadcast_if_small(sketch), "hash").select("doc_id", "item_id").distinct(), "item-candidates")

    of_items = with_words(items, "item_id").select("item_id", F.explode(shingles(F.col("words"), width)).alias("shingle")).distinct()
    sizes = of_items.groupBy("item_id").agg(F.count("*").alias("n_shingles"))
    suspects = documents.join(broadcast_if_small(candidates.select("doc_id").distinct()), "doc_id", "left_semi")
    held = with_words(suspects, "doc_id").select("doc_id", F.explode(in_all_widths(shingles)).alias("shingle")).distinct()
    shared = (candidates.join(of_items, "item_id").join(held, ["doc_id", "shingle"])
              .groupBy("doc_id", "item_id").agg(F.count("*").alias("n_shared")))
    share = F.col("n_shared") / F.col("n_shingles")
    return (shared.join(sizes, "item_id").where(share >= containment)
            .select("doc_id", "item_id", share.alias("containment"), "n_shared", "n_shingles"))


def remove_contaminated(documents: DataFrame, items: DataFrame, width: int = 5, containment: float = 0.8) -> DataFrame:
    """``documents`` without those that contain a test item; rows without an id stay."""
    leaks = find_items(documents, items, width, containment).select("doc_id").distinct()
    return documents.join(stored(leaks, "leaking-documents"), "doc_id", "left_anti").select(*documents.columns)


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document and benchmark item of which the document holds at least 80 %."""
    return find_items(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
