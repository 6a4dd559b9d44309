"""Toxicity scores from the nearest labelled examples.

Texts are TF-IDF vectors over terms (words and word beginnings). Each weight is
multiplied by how strongly the term goes with the label in the examples, because
neighbours are to be alike in tone, not in subject; terms without a significant link
have weight zero. The examples form an inverted index in
blocks; each block knows the largest weight of every term in it. That bounds the
cosine any example of the block can reach, so blocks are visited from the best
bound down and the search stops, exactly, when no bound beats the k-th neighbour.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.shared import read_table, small_batches

LETTERS = re.compile(r"[^\W\d_]+")


def terms(word: str) -> list[str]:
    """A lower-case word and its beginnings of four to seven letters (marked with a final star)."""
    return [word, *(word[:n] + "*" for n in range(4, 8) if len(word) > n)]


class ExampleIndex:
    """Labelled examples as unit TF-IDF vectors in a block-max inverted index."""

    def __init__(self, vocabulary: dict[str, float], examples: list[tuple[int, str, int]], neighbours: int = 15, block: int = 1_024):
        self.weights, self.k = list(vocabulary.values()), neighbours
        self.column = {t: i for i, t in enumerate(vocabulary)}
        self.of_word: dict[str, list[str]] = {}
        vectors = [(self.vector(text), label, doc_id) for doc_id, text, label in examples]
        empty = [label for v, label, _ in vectors if not v]
        self.labels_seen = len(vectors)
        share = sum(label for _, label, _ in vectors) / len(vectors) if vectors else 0.0
        self.without_terms = (sum(empty) + share) / (len(empty) + 1)
        # Examples with the same strongest term lie together, which keeps the bounds of their blocks tight.
        vectors = sorted(((v, y, d) for v, y, d in vectors if v), key=lambda x: (max(x[0], key=lambda c: (x[0][c], c)), x[2]))
        self.labels = np.array([y for _, y, _ in vectors], float)
        self.doc_ids = [d for _, _, d in vectors]
        blocks = [vectors[i:i + block] for i in range(0, len(vectors), block)]
        self.widths = [len(rows) for rows in blocks]
        self.first = np.cumsum([0, *self.widths])
        self.most = np.zeros((len(vocabulary), len(blocks)), np.float32)
        # Per block: where each term's list starts, and the lists (example in the block, weight) one after another.
        self.lists: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for b, rows in enumerate(blocks):
            column = np.concatenate([np.fromiter(v, np.int64, len(v)) for v, _, _ in rows])
            weight = np.concatenate([np.fromiter(v.values(), float, len(v)) for v, _, _ in rows])
            at = np.repeat(np.arange(len(rows), dtype=np.int32), [len(v) for v, _, _ in rows])
            order = np.argsort(column, kind="stable")
            starts = np.searchsorted(column[order], np.arange(len(vocabulary) + 1)).astype(np.int32)
            self.lists.append((starts, at[order], weight[order]))
            np.maximum.at(self.most[:, b], column, (weight + 1e-6).astype(np.float32))  # rounding must not lower a bound
        self.answers: dict[bytes, tuple] = {}

    def vector(self, text: str | None) -> dict[int, float]:
        """Unit vector of a text: term column to weight."""
        counts: Counter[int] = Counter()
        for word, n in Counter(LETTERS.findall((text or "").lower())).items():
            known = self.of_word.get(word)
            if known is None:
                if len(self.of_word) > 500_000:
                    self.of_word.clear()
                known = self.of_word[word] = [self.column[t] for t in terms(word) if t in self.column]
            for c in known:
                counts[c] += n
        raw = {c: (1 + math.log(n)) * self.weights[c] for c, n in counts.items()}
        norm = math.sqrt(sum(w * w for w in raw.values()))
        return {c: w / norm for c, w in raw.items()}

    def nearest(self, query: dict[int, float]) -> list[tuple[float, int]]:
        """(cosine, example) of the k nearest examples with a positive cosine; equal ones in index order."""
        columns, q = np.fromiter(query, np.int64, len(query)), np.fromiter(query.values(), float, len(query))
        bounds = q @ self.most[columns] if query else np.zeros(0)
        best, where = np.zeros(0), np.zeros(0, np.int64)
        for b in np.argsort(-bounds, kind="stable"):
            least = best[-1] if len(best) == self.k else 0.0
            if bounds[b] <= 0 or bounds[b] < least:
                break
            starts, at, weight = self.lists[b]
            first, n = starts[columns], starts[columns + 1] - starts[columns]
            entries = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
            cosine = np.bincount(at[entries], np.repeat(q, n) * weight[entries], self.widths[b])
            found = np.flatnonzero(cosine > max(least - 1e-8, 0))
            if len(found):
                best, where = np.r_[best, cosine[found]], np.r_[where, self.first[b] + found]
                order = np.lexsort((where, -np.round(best, 9)))[:self.k]
                best, where = best[order], where[order]
        return list(zip(best.tolist(), where.tolist()))

    def score(self, text: str | None) -> tuple[float, list[int]]:
        """Share of the votes for label 1, weighted by squared cosine, and the examples that cast them.

        One further vote goes to the rate among examples without any of the
        terms; it decides alone for texts that have none either.
        """
        key = xxhash.xxh3_128_digest((text or "").encode("utf-8", "surrogatepass"))  # copies are answered once
        if key not in self.answers:
            if len(self.answers) > 100_000:
                self.answers.clear()
            near = self.nearest(self.vector(text))
            votes = np.array([c * c for c, _ in near])
            labels = self.labels[[i for _, i in near]] if near else votes
            prior = 0.25
            self.answers[key] = (float((votes @ labels + prior * self.without_terms) / (votes.sum() + prior)),
                                 [self.doc_ids[i] for _, i in near[:3]])
        return self.answers[key]


def telling_terms(examples: DataFrame, least_docs: int = 3, least_chi2: float = 3.84) -> dict[str, float]:
    """All terms of (text, label) whose presence depends on the label, by a chi-squared test at 5 %, with their weights.

    A weight is the inverse document frequency times the correlation (phi) of the
    term with the label. Terms in fewer than ``least_docs`` examples are too rare
    for the test.
    """
    @F.pandas_udf("array<string>")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([list({x for w in set(LETTERS.findall((t or "").lower())) for x in terms(w)}) for t in texts])

    n, ones = examples.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    a, m = F.col("with_one"), F.col("n_docs")
    chi2 = (n * F.pow(a * F.lit(float(n - ones)) - (m - a) * F.lit(float(ones)), 2)
            / (F.lit(float(ones)) * F.lit(float(n - ones)) * m * (n - m + 0.5)))
    if not 0 < ones < n:
        return {}
    rows = (examples.select("label", F.explode(found("text")).alias("term")).groupBy("term")
            .agg(F.count("*").cast("double").alias("n_docs"), F.sum("label").cast("double").alias("with_one"))
            .where(m >= least_docs).withColumn("chi2", chi2).where(F.col("chi2") >= least_chi2)
            .orderBy(F.desc("chi2"), "term").collect())
    return {r["term"]: float(np.log(1 + n / r["n_docs"]) * np.sqrt(r["chi2"] / n)) for r in rows}


def score_texts(documents: DataFrame, labels: DataFrame, max_examples: int = 8_000, neighbours: int = 15) -> DataFrame:
    """``documents`` with a struct column ``toxicity``: score, and evidence (doc_ids of the nearest examples).

    ``labels`` (doc_id, label) says which documents are examples. The index is
    built from at most ``max_examples`` of them, those with the smallest id
    hashes. An example that is itself among ``documents`` finds itself as a
    neighbour, so judge accuracy on other documents. Null labels and ids are ignored. Without examples of both kinds every score is the rate of label 1.
    Null and empty texts are scored by the rate among examples without terms.
    """
    small_batches(documents.sparkSession)
    chosen = (labels.where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.max("label").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples))
    picked = [(r["doc_id"], int(r["label"])) for r in chosen.collect()]
    chosen = documents.sparkSession.createDataFrame(picked, "_id long, label int")
    examples = (documents.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
                .select("doc_id", "text", "label"))
    vocabulary = telling_terms(examples)
    telling = ExampleIndex(vocabulary, [])

    @F.pandas_udf("string")
    def only_terms(texts: pd.Series) -> pd.Series:  # what the index needs of a text, so that no whole texts are gathered
        return pd.Series([" ".join(w for w in LETTERS.findall((t or "").lower()) if any(x in telling.column for x in terms(w))) for t in texts])

    rows = sorted((r["doc_id"], r["short"], r["label"]) for r in examples.select("doc_id", only_terms("text").alias("short"), "label").collect())
    index = ExampleIndex(vocabulary, rows, neighbours)

    @F.pandas_udf("struct<score:double,evidence:array<long>>")
    def score(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([index.score(t) for t in texts], columns=["score", "evidence"])

    return documents.withColumn("toxicity", score("text"))


def scored_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents outside the held-out fifth."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read_table(spark, source_dir, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    scored = score_texts(read_table(spark, source_dir, "documents").select("doc_id", "text"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "toxicity.score",
                         (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"), "toxicity.evidence")
