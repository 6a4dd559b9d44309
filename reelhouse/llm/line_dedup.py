"""Removal of lines that many documents share, with an index of levelled sorted runs.

The index keeps, per line key, in how many documents it was seen and the last
(largest) document that holds it. Documents arrive in batches from the largest
id down. Each batch is counted, merge-anti-joined with the runs so that keys
already known to be frequent aren't stored again, and written as a new sorted
run. When a level holds ``fanout`` runs they are merged into one run of the next
level, so an index of n batches has about ``fanout * log(n)`` runs.
"""

from __future__ import annotations

from functools import reduce

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.shared import BLANKS, free_name, read_table, stored, with_text_size, worker_state


def line_key(line: str, min_chars: int) -> bytes | None:
    """128-bit hash of a line without outer blanks, ASCII letters in lower case; None for short lines."""
    bare = line.strip(BLANKS)
    return xxhash.xxh3_128_digest(bare.encode("utf-8", "surrogatepass").lower()) if len(bare) >= min_chars else None


def line_keys(documents: DataFrame, min_chars: int) -> DataFrame:
    """(doc_id, key): the distinct line keys of each document that has an id."""
    @F.pandas_udf("array<binary>")
    def keys(texts: pd.Series) -> pd.Series:
        worker_state("line_dedup")  # frees what other operators left in this worker
        return pd.Series([list({k for k in (line_key(x, min_chars) for x in (t or "").split("\n")) if k}) for t in texts])

    return documents.where("doc_id is not null").select("doc_id", F.explode(keys("text")).alias("key"))


class LineIndex:
    """Levelled runs of (key, n_docs, last_doc), each sorted by key within its files.

    Batches must come in descending order of doc_id: then the first run that
    knows a key also knows the largest document that holds it.
    """

    def __init__(self, min_docs: int = 3, fanout: int = 3):
        self.min_docs, self.fanout = min_docs, fanout
        self.levels: list[list[DataFrame]] = [[]]

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, runs).groupBy("key").agg(
            F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))

    def add(self, keys: DataFrame) -> None:
        """Add the line keys of one batch as a new run, then compact full levels."""
        fresh = keys.groupBy("key").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc"))
        for run in self.runs():
            fresh = fresh.join(run.where(F.col("n_docs") >= self.min_docs).select("key").hint("merge"), "key", "left_anti")
        self.levels[0].append(stored(fresh.sortWithinPartitions("key"), "line-run"))
        level = 0
        while len(self.levels[level]) >= self.fanout:
            if level + 1 == len(self.levels):
                self.levels.append([])
            self.levels[level + 1].append(stored(self._merged(self.levels[level]).sortWithinPartitions("key"), "line-run"))
            self.levels[level] = []
            level += 1

    def frequent(self) -> DataFrame:
        """(key, last_doc) of the keys seen in at least ``min_docs`` documents."""
        return self._merged(self.runs()).where(F.col("n_docs") >= self.min_docs).select("key", "last_doc")


def remove_shared_lines(documents: DataFrame, min_docs: int = 3, min_chars: int = 20, batches: int = 4) -> DataFrame:
    """``documents`` with shared lines removed from ``text``, and a struct ``lines`` (n_lines, n_dropped).

    A line of at least ``min_chars`` characters (outer blanks and ASCII case
    aside) that is found in ``min_docs`` documents stays only in the largest
    doc_id that holds it. Null and empty texts are one empty line. Rows without
    a doc_id stay as they are and aren't counted; a repeated row counts as a
    document of its own and keeps what its doc_id keeps.
    """
    cuts = documents.approxQuantile("doc_id", [i / batches for i in range(batches - 1, 0, -1)], 0.02) or []
    index, above = LineIndex(min_docs), None
    for cut in [*dict.fromkeys(cuts), None]:
        low = F.lit(True) if cut is None else F.col("doc_id") > cut
        index.add(line_keys(documents.where(low if above is None else low & (F.col("doc_id") <= above)), min_chars))
        above = cut
    own_id, drop, kept = (free_name(documents, c) for c in ("_id", "_drop", "_kept"))
    drops = (line_keys(documents, min_chars).join(stored(index.frequent(), "frequent-lines"), "key")
             .where(F.col("doc_id") != F.col("last_doc"))
             .groupBy(F.col("doc_id").alias(own_id)).agg(F.collect_set("key").alias(drop)))

    @F.pandas_udf("struct<text:string,n_lines:long,n_dropped:long>")
    def strip(texts: pd.Series, drop: pd.Series) -> pd.DataFrame:
        out = []
        for text, keys in zip(texts, drop):
            lines = (text or "").split("\n")
            gone = set() if keys is None else set(map(bytes, keys))
            kept = [x for x in lines if line_key(x, min_chars) not in gone] if gone else lines
            out.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
        return pd.DataFrame(out, columns=["text", "n_lines", "n_dropped"])

    joined = documents.join(drops, F.col("doc_id") == F.col(own_id), "left").withColumn(kept, strip("text", drop))
    out = joined.withColumn("text", F.col(f"{kept}.text")).withColumn(
        "lines", F.struct(F.col(f"{kept}.n_lines"), F.col(f"{kept}.n_dropped")))
    return with_text_size(out.select(*documents.columns, *[c for c in ["lines"] if c not in documents.columns]))


def deduplicated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document the number of lines, the number dropped and a digest of the text that stays."""
    cleaned = remove_shared_lines(read_table(spark, source_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "lines.n_lines", "lines.n_dropped", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))
