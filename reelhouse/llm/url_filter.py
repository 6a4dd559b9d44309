"""URL filter: host and path rules first, a logistic regression for every other URL.

The model reads hashed character n-grams of host and path. It is trained from a
small labelled URL table; the URLs that the rules decide can serve as one.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.shared import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """Fits ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


#: Standing decisions of the crawl: allow or block a host, with its subdomains, below a path.
CRAWL_RULES = (
    UrlRule("allow", "com", "/"), UrlRule("block", "example.com", "/en/"), UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"), UrlRule("block", "net", "/fr/"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (ASCII lower case) and path of a URL; both empty for null or without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: tuple[UrlRule, ...]) -> Column:
    """Struct of name and verdict of the longest fitting rule, or null."""
    out = F.lit(None)
    for r in sorted(rules, key=lambda r: len(r.name)):  # the longest is asked first
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        out = F.when(fits, F.struct(F.lit(r.name).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(out)
    return out


def features(host: str | None, path: str | None, bits: int, sizes: tuple[int, ...] = (3, 4, 5)) -> np.ndarray:
    """Slots of the distinct character n-grams; host and path have n-grams of their own."""
    found = set()
    for mark, part in ((b"h", f"^{host or ''}$"), (b"p", f"^{path or ''}$")):
        raw = part.encode("utf-8", "surrogatepass")
        found.update(zlib.crc32(mark + raw[i:i + n]) for n in sizes for i in range(max(1, len(raw) - n + 1)))
    return np.unique(np.fromiter(found, np.int64, len(found)) & ((1 << bits) - 1))


def train(labelled: DataFrame, bits: int = 16, max_rows: int = 5_000, rounds: int = 60,
          rate: float = 2.0, penalty: float = 1e-4) -> np.ndarray:
    """Weights (the last is the bias) fitted to ``labelled`` (host, path, blocked).

    At most ``max_rows`` distinct URLs are used, those with the smallest hashes,
    so the sample is the same on every run. Without rows of both classes the
    model says "allow" to everything.
    """
    rows = (labelled.select("host", "path", "blocked").where("blocked is not null").distinct()
            .orderBy(F.xxhash64("host", "path"), "host", "path", "blocked").limit(max_rows).collect())
    weights = np.zeros((1 << bits) + 1)
    y = np.array([float(r["blocked"]) for r in rows])
    if not len(y) or y.min() == y.max():
        weights[-1] = 4.0 if len(y) and y[0] else -4.0
        return weights
    slots = [features(r["host"], r["path"], bits) for r in rows]
    sizes = np.array([len(s) for s in slots])
    column, row = np.concatenate(slots), np.repeat(np.arange(len(rows)), sizes)
    scale = 1 / np.sqrt(sizes)
    for _ in range(rounds):
        z = np.bincount(row, weights[column], len(rows)) * scale + weights[-1]
        error = (1 / (1 + np.exp(-z)) - y) * np.where(y > 0, 0.5 / y.mean(), 0.5 / (1 - y.mean())) / len(y)
        step = np.bincount(column, (error * scale)[row], 1 << bits)
        weights[:-1] -= rate * 10 * (step + penalty * weights[:-1])
        weights[-1] -= rate * error.sum()
    return weights


def judge(urls: DataFrame, rules: tuple[UrlRule, ...] = CRAWL_RULES, labelled: DataFrame | None = None,
          bits: int = 16, url: str = "url", threshold: float = 0.5) -> DataFrame:
    """``urls`` with a struct column ``judged``: host, path, rule, verdict, and the model's block score.

    The longest fitting rule decides; without one the model does. ``labelled``
    (url, blocked) trains it; by default the URLs that the rules decide do.
    Null URLs have an empty host and path and are judged like any other.
    """
    host, path = host_and_path(F.col(url))
    split = (urls.select(F.struct(*urls.columns).alias("row"), host.alias("host"), path.alias("path"))
             .withColumn("decided", longest_rule(F.col("host"), F.col("path"), rules)))
    if labelled is None:
        examples = split.where("decided is not null").select(
            "host", "path", (F.col("decided.verdict") == "block").alias("blocked"))
    else:
        h, p = host_and_path(F.col("url"))
        examples = labelled.select(h.alias("host"), p.alias("path"), F.col("blocked").cast("boolean").alias("blocked"))
    weights = train(examples, bits).astype(np.float32)

    @F.pandas_udf("double")
    def block_score(host: pd.Series, path: pd.Series) -> pd.Series:
        z = [weights[s].sum() / np.sqrt(len(s)) + weights[-1] for s in map(lambda h, p: features(h, p, bits), host, path)]
        return pd.Series(1 / (1 + np.exp(-np.array(z, dtype=float))))

    by_model = F.when(F.col("score") >= threshold, "block").otherwise("allow")
    return split.withColumn("score", block_score("host", "path")).select(
        *[F.col("row")[c].alias(c) for c in urls.columns if c != "judged"],
        F.struct("host", "path", F.col("decided.rule").alias("rule"),
                 F.coalesce(F.col("decided.verdict"), by_model).alias("verdict"), "score").alias("judged"))


def judged_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule, verdict and model score of every page's URL."""
    return judge(read_table(spark, source_dir, "pages").select("page_id", "url")).select("page_id", "judged.*")
