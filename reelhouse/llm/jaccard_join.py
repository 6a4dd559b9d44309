"""Exact similarity join of documents by the Jaccard similarity of their word n-grams.

Sets are compared through an index of their first n-grams in one global order,
frequent n-grams last. Two similar sets must share one of them. Relations
between sets save most of the comparisons that the lists would ask for:

* Equal sets are one set.
* Every set of a list is first compared with the list's leader only. A set that
  is highly similar to its leader is in the leader's component, and what is
  known of one member answers for the others: pairs inside a component are
  never looked at again.
* Where many sets of a list are left in other components, as in large groups of
  near copies, they are compared with further single members of their lists, and
  again as long as that joins components.
* The sets of lists that still span several components are compared across
  components. Lists are sorted by size and cut into blocks; where the positions
  and sizes of two blocks leave no room for the needed overlap, both are skipped.

The number of lists that two sets share bounds their overlap. In crowded lists the
bitmaps below are compared before a pair is written down at all, so large groups
of texts that are almost similar don't leave the square of their size. Pairs that can
still be similar have small bitmaps of their sets compared, which bound the overlap
from above, and only the pairs left after that have their whole sets compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelhouse.llm.graph import components
from reelhouse.llm.shared import broadcast_if_small, read_table, small_batches, stored

MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word n-grams; ASCII letters count as lower case.

    A text with fewer than ``width`` words is one n-gram, a text without words none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes split at ASCII blanks only
    if not words:
        return np.zeros(0, np.int64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    out = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        out = (out ^ hashes[k:len(words) - width + 1 + k]) * MIX
        out ^= out >> np.uint64(29)
    return np.unique(out.view(np.int64))


def frequent_shingles(documents: DataFrame, width: int, most: int = 200_000) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the most frequent n-grams, and their counts.

    They only decide the order of the index, so any table gives the same links;
    its size is fixed. Each task counts its own documents and reports n-grams it
    met more than once.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0

        def report() -> pd.DataFrame:
            found, n = np.unique(np.concatenate(held), return_counts=True)
            return pd.DataFrame({"shingle": found[n > 1], "n": n[n > 1]})

        for batch in batches:
            held += [shingle_set(t, width) for t in batch["text"]]
            size += sum(map(len, held[-len(batch):]))
            if size > 4_000_000:
                yield report()
                held, size = [], 0
        if held:
            yield report()

    counts = documents.select("text").mapInPandas(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    rows = counts.orderBy(F.desc("n"), "shingle").limit(most).toPandas().sort_values("shingle")
    return rows["shingle"].to_numpy(np.int64), rows["n"].to_numpy(np.int64)


def least_overlap(n, m, percent: int):
    """Common n-grams that sets of sizes n and m need; also for arrays."""
    return (percent * (n + m) + 99 + percent) // (100 + percent)


def least_lists(n, m, larger, percent: int):
    """Lists that two similar sets share at least.

    A common n-gram is either among the first of both sets or beyond the first
    ones of the set whose first ones end earlier, of which there are fewer than
    ``percent`` % of that set's size.
    """
    return least_overlap(n, m, percent) - (percent * larger + 99) // 100 + 1


def set_bitmap(members: np.ndarray) -> bytes:
    """Which of 4 to 8 times as many slots as the set has n-grams are taken; an n-gram's slot is its last bits."""
    slots = 8 << (len(members) // 2).bit_length()
    taken = np.zeros(slots, np.uint8)
    taken[members & (slots - 1)] = 1
    return np.packbits(taken, bitorder="little").tobytes()


def most_overlap(n: int, left: bytes, m: int, right: bytes) -> int:
    """Upper bound of the n-grams that sets of sizes n and m share, from their bitmaps.

    A slot that only one set takes holds at least one n-gram that the other set
    lacks. The wider bitmap is folded to the width of the other one.
    """
    slots = 8 * min(len(left), len(right))

    def folded(bitmap: bytes) -> int:
        bits, width = int.from_bytes(bitmap, "little"), 8 * len(bitmap)
        while width > slots:
            width //= 2
            bits = (bits >> width) | (bits & ((1 << width) - 1))
        return bits

    x, y = folded(left), folded(right)
    return min(n - (x & ~y).bit_count(), m - (y & ~x).bit_count())


def index_sets(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """(doc_id, n, digest, bitmap, first) of every document.

    These are the set's size, a 128-bit hash of it, its :func:`set_bitmap`, and
    its first n-grams in the global order.
    """
    frequent, counts = frequent_shingles(documents, width)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                found = shingle_set(text, width)
                n = len(found)
                if n and len(frequent):
                    at = np.minimum(np.searchsorted(frequent, found), len(frequent) - 1)
                    ordered = found[np.argsort(np.where(frequent[at] == found, counts[at], 0), kind="stable")]
                else:
                    ordered = found
                rows.append((doc_id, n, xxhash.xxh3_128_digest(found.tobytes()), set_bitmap(found), ordered[:n - -(-percent * n // 100) + 1] if n else ordered))
            yield pd.DataFrame(rows, columns=["doc_id", "n", "digest", "bitmap", "first"])

    return stored(documents.select("doc_id", "text").mapInPandas(describe, "doc_id long, n long, digest binary, bitmap binary, first array<long>"), "shingle-sets")


def within_reach(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose bitmaps leave room for the overlap they need; no similar pair is lost."""
    @F.pandas_udf("boolean")
    def room(n: pd.Series, left: pd.Series, m: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([most_overlap(*x) >= least_overlap(x[0], x[2], percent) for x in zip(n, left, m, right)], dtype=bool)

    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("n").alias(f"{name}_n"), F.col("bitmap").alias(f"{name}_bitmap"))
    return pairs.join(side("a"), "a").join(side("b"), "b").where(room("a_n", "a_bitmap", "b_n", "b_bitmap")).select("a", "b")


def similar(pairs: DataFrame, sets: DataFrame, documents: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough."""
    pairs = stored(within_reach(stored(pairs, "index-pairs"), sets, percent), "candidate-pairs")
    nodes = stored(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct(), "candidate-documents")

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: shingle_set(t, width).tobytes(), na_action=None)

    @F.pandas_udf("boolean")
    def linked(left: pd.Series, right: pd.Series) -> pd.Series:
        out = []
        for x, y in zip(left, right):
            x, y = np.frombuffer(x, np.int64), np.frombuffer(y, np.int64)
            shared = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * shared >= percent * (len(x) + len(y) - shared))
        return pd.Series(out)

    # Sets are made where the texts are, so texts move only if there are too many candidates to send their ids around.
    whole = stored(documents.join(broadcast_if_small(nodes), "doc_id", "left_semi").select("doc_id", packed("text").alias("members")), "candidate-sets")
    side = lambda name: whole.select(F.col("doc_id").alias(name), F.col("members").alias(f"{name}_set"))
    return pairs.join(side("a"), "a").join(side("b"), "b").where(linked("a_set", "b_set")).select("a", "b")


def with_component(lists: DataFrame, known: DataFrame) -> DataFrame:
    """``lists`` with the component of each document; one that ``known`` lacks is its own."""
    return lists.join(known.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))


def spanning_lists(lists: DataFrame, turn: int = 0, most: int = 50) -> DataFrame:
    """(shingle, crowded, one) of the lists whose sets are in several components.

    A list is crowded if it has more than ``most`` pairs across components for
    each of its sets. ``one`` is one of its sets, another in each list and ``turn``.
    """
    drawn = F.struct(F.xxhash64("shingle", "doc_id", F.lit(turn)).alias("draw"), "doc_id", "component")
    crossing = F.sum("docs") * F.sum("docs") - F.sum(F.col("docs") * F.col("docs"))
    return (lists.groupBy("shingle", "component").agg(F.count("*").alias("docs"), F.min(drawn).alias("one"))
            .groupBy("shingle").agg((crossing > 2 * most * F.sum("docs")).alias("crowded"), F.min("one").alias("one"), F.count("*").alias("spanned"))
            .where("spanned > 1").drop("spanned"))


def crowded_pairs(lists: DataFrame, turn: int) -> DataFrame:
    """Pairs (a, b) of one set of each crowded list with its sets in other components."""
    return (lists.join(spanning_lists(lists, turn).where("crowded"), "shingle").where("component <> one.component")
            .select(F.least("doc_id", "one.doc_id").alias("a"), F.greatest("doc_id", "one.doc_id").alias("b")).distinct())


def with_room(x: np.ndarray, y: np.ndarray, n: np.ndarray, bitmaps: np.ndarray, percent: int, most_bytes: int = 1 << 24) -> np.ndarray:
    """Whether the bitmaps of sets x and y leave room for the overlap they need: :func:`most_overlap` for many pairs."""
    widths = np.fromiter(map(len, bitmaps), np.int64, len(bitmaps))
    narrower, out = np.minimum(widths[x], widths[y]), np.zeros(len(x), bool)
    for width in np.unique(narrower):
        places = np.flatnonzero(narrower == width)
        docs = np.unique(np.concatenate([x[places], y[places]]))
        folded = np.stack([np.bitwise_or.reduce(np.frombuffer(bitmaps[d], np.uint8).reshape(-1, width)) for d in docs])
        folded = folded.view(np.uint64) if width % 8 == 0 else folded
        taken = np.bitwise_count(folded).sum(1, dtype=np.int64)
        for i in range(0, len(places), most_bytes // int(width) + 1):
            pair = places[i:i + most_bytes // int(width) + 1]
            left, right = (np.searchsorted(docs, side[pair]) for side in (x, y))
            both = np.bitwise_count(folded[left] & folded[right]).sum(1, dtype=np.int64)
            shared = both + np.minimum(n[x[pair]] - taken[left], n[y[pair]] - taken[right])
            out[pair] = shared >= least_overlap(n[x[pair]], n[y[pair]], percent)
    return out


def pairs_in_lists(lists: DataFrame, sets: DataFrame, percent: int, block: int = 512, most_held: int = 1_000_000) -> DataFrame:
    """(a, b, least, lists): sets in one list but in different components that may be similar by size and position.

    ``least`` is the number of lists that the two must share, ``lists`` in how many
    they were found; a pair can have several rows, whose ``lists`` add up.

    ``lists`` has shingle, doc_id, n, at, component and leader. Sets of one group
    meet in many lists. These mostly have one leader and so come to one task,
    which counts a pair's lists together before it passes the pair on. Crowded
    lists are dealt out one by one instead, with the bitmaps of their sets, so
    that only pairs that may be similar leave the task.
    """
    def of_list(doc: np.ndarray, n: np.ndarray, at: np.ndarray, comp: np.ndarray, bitmaps: np.ndarray) -> Iterator[tuple]:
        left = n - at  # n-grams from the shared one on
        for i in range(0, len(doc), block):
            I = slice(i, i + block)
            for j in range(i, len(doc), block):
                J = slice(j, j + block)
                if 100 * n[I][-1] < percent * n[J][0]:
                    break  # sorted by size: later blocks are larger still
                if min(at[I].max(), at[J].max()) + min(left[I].max(), left[J].max()) < least_overlap(n[I][0], n[J][0], percent):
                    continue
                room = np.minimum(at[I, None], at[None, J]) + np.minimum(left[I, None], left[None, J])
                fits = ((comp[I, None] != comp[None, J]) & (100 * n[I, None] >= percent * n[None, J])
                        & (room >= least_overlap(n[I, None], n[None, J], percent)))
                x, y = np.nonzero(np.triu(fits, 1) if i == j else fits)
                if len(x):
                    x, y = x + i, y + j
                    if bitmaps[0] is not None:
                        fits = with_room(x, y, n, bitmaps, percent)
                        x, y = x[fits], y[fits]
                    yield np.minimum(doc[x], doc[y]), np.maximum(doc[x], doc[y]), least_lists(n[x], n[y], n[y], percent)

    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest, found, size = None, [], 0
        for batch in chain(batches, [None]):
            rows = rest if batch is None else batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            if rows is None:
                return
            shingle, doc, n, at, comp, bitmaps = (rows[c].to_numpy() for c in ("shingle", "doc_id", "n", "at", "component", "bitmap"))
            cuts = [0, *(np.flatnonzero(np.diff(shingle)) + 1)]  # of whole lists; the last one may go on
            if batch is None:
                cuts.append(len(rows))
            rest = rows.iloc[cuts[-1]:]
            for a, b in zip(cuts, cuts[1:]):
                for part in of_list(doc[a:b], n[a:b], at[a:b], comp[a:b], bitmaps[a:b]):
                    found.append(part)
                    size += len(part[0])
                    if size > most_held:
                        yield counted(found)
                        found, size = [], 0
        if found:
            yield counted(found)

    def counted(found: list[tuple]) -> pd.DataFrame:
        a, b, least = map(np.concatenate, zip(*found))
        order = np.lexsort((b, a))
        a, b, least = a[order], b[order], least[order]
        starts = np.flatnonzero(np.r_[True, (np.diff(a) != 0) | (np.diff(b) != 0)])
        return pd.DataFrame({"a": a[starts], "b": b[starts], "least": least[starts], "lists": np.diff(np.r_[starts, len(a)])})

    met = lists.join(spanning_lists(lists).select("shingle", "crowded"), "shingle")
    columns = ["shingle", "doc_id", "n", "at", "component"]
    few = met.where("not crowded").select(F.col("leader.doc_id").alias("dealt_by"), *columns, F.lit(None).cast("binary").alias("bitmap"))
    many = met.where("crowded").join(sets.select("doc_id", "n", "bitmap"), ["doc_id", "n"]).select(F.col("shingle").alias("dealt_by"), *columns, "bitmap")
    return (few.union(many).repartition("dealt_by").sortWithinPartitions("dealt_by", "shingle", "n", "doc_id")
            .mapInPandas(pairs, "a long, b long, least long, lists long"))


def cross_pairs(lists: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of sets in different components that share as many lists as similar sets do."""
    return (pairs_in_lists(lists, sets, percent).groupBy("a", "b").agg(F.sum("lists").alias("lists"), F.max("least").alias("least"))
            .where("lists >= least").select("a", "b"))


def similar_documents(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document that has an id.

    Two documents link when their sets of ``width``-word n-grams have a Jaccard
    similarity of at least ``percent`` %; component_id is the smallest doc_id
    reachable over links. Null, empty and blank texts have no n-grams and no
    links. A repeated doc_id counts as equal documents only if the texts agree.
    """
    small_batches(documents.sparkSession)
    documents = documents.where("doc_id is not null").select("doc_id", "text")
    sets = index_sets(documents, width, percent)
    groups = sets.where("n > 0").groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")).where("copies > 1")
    copies = stored(sets.select("doc_id", "digest").join(groups, "digest").where("doc_id <> first_id").select("doc_id", "first_id"), "equal-sets")

    of_list = Window.partitionBy("shingle")
    lists = stored(
        sets.join(copies, "doc_id", "left_anti").select("doc_id", "n", F.posexplode("first").alias("at", "shingle"))
        .withColumns({"leader": F.min(F.struct("doc_id", "n")).over(of_list), "last": F.max("doc_id").over(of_list)})
        .where("leader.doc_id <> last").drop("last"), "index-lists")
    n, m = F.col("leader.n"), F.col("n")
    whole = lambda c: F.floor(c).cast("long")
    overlap = whole((percent * (n + m) + 99 + percent) / (100 + percent))
    least = overlap - whole((percent * F.greatest(n, m) + 99) / 100) + 1
    led = (lists.where("leader.doc_id <> doc_id").groupBy(F.col("leader.doc_id").alias("a"), F.col("doc_id").alias("b"))
           .agg(F.count("*").alias("lists"), F.first(least).alias("least")).where("lists >= least").select("a", "b"))
    led = similar(led, sets, documents, width, percent)
    led = stored(led, "links")
    known = components(led)
    # Known components are stars already; only links between them are new.
    joined = lambda links: components(known.select(F.col("node").alias("a"), F.col("component").alias("b")).union(links))
    for turn in count():
        pairs = stored(crowded_pairs(with_component(lists, known), turn), "crowded-pairs")
        links = None if pairs.isEmpty() else stored(similar(pairs, sets, documents, width, percent), "links")
        if links is None or links.isEmpty():
            break
        known = joined(links)
    crossing = stored(similar(cross_pairs(with_component(lists, known), sets, percent), sets, documents, width, percent), "links")
    final = joined(crossing)

    with_first = sets.select("doc_id", "n").join(copies, "doc_id", "left").withColumn("node", F.coalesce("first_id", "doc_id"))
    return with_first.join(final, "node", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "node").alias("component_id"))


def keep_one_of_each(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with only the smallest doc_id of each group of similar ones; rows without an id stay."""
    found = similar_documents(documents, width, percent)
    others = stored(found.where("doc_id <> component_id").select("doc_id"), "similar-documents")
    return documents.join(others, "doc_id", "left_anti").select(*documents.columns)


def near_duplicate_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Component of every document over links of at least 80 % similarity."""
    return similar_documents(read_table(spark, source_dir, "documents"))
