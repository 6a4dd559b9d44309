"""Source audit, document fingerprints and the conversation trie against plain Python versions, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from reelhouse.llm import fingerprint, prefix_trie, source_audit

CONVERSATIONS = "conv_id long, turn long, role string, text string, key string, turns int, path string"


# ------------------------------------------------------------------ source audit
def plain_audit(rows: list[tuple], top_terms: int) -> set[tuple]:
    """(text, lang, source) rows to the same figures, with Python's whole numbers."""
    docs = [(lang or "", source or "", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) for text, lang, source in rows]
    out = set()
    for lang in {d[0] for d in docs}:
        holding, counts = Counter(), defaultdict(Counter)
        for _, source, text in (d for d in docs if d[0] == lang):
            terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
            holding.update(set(terms))
            counts[source].update(terms)
        kept = [t for t in holding if holding[t] >= 3]

        def shares(count: Counter) -> dict:
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 1) // (total + len(kept)) for t in kept}

        share, whole = {s: shares(c) for s, c in counts.items()}, shares(sum(counts.values(), Counter()))
        value = lambda p, q: (p - q) ** 2 // q
        for s, own in share.items():
            pairs = sorted((-sum(value(own[t], other[t]) for t in kept), o.encode(), o) for o, other in share.items() if o != s)
            terms = sorted((-value(own[t], whole[t]), t.encode(), t) for t in kept if counts[s][t] and own[t] > whole[t])
            for part, found in (("pair", pairs), ("term", terms[:top_terms])):
                out |= {(lang, s, part, item, -v, i + 1) for i, (v, _, item) in enumerate(found)}
    return out


@pytest.mark.parametrize("limits", [{}, {"slice_entries": 40, "tile_sources": 2, "top_terms": 5}])
def test_source_audit_equals_plain_version(spark, limits):
    rng = random.Random(3)
    words = ["Straße", "été", "word", "Word", "x1y", "ÀB", "don't", "日本語", *[f"w{chr(97 + i)}" for i in range(20)]]
    rows = [(" ".join(rng.choices(words, k=rng.randrange(1, 30))), rng.choice(["en", "de"]), f"s{rng.randrange(7)}") for _ in range(80)]
    rows += [(rows[0][0], "en", f"s{i % 7}") for i in range(40)]  # one text copied into all sources
    rows += [(None, "en", "silent"), ("", "en", None), ("once only", None, None), ("alone", "fr", "a"), ("other", "fr", "b"), ("w " * 5000, "de", "long")]
    table = spark.createDataFrame([(*r, 1, "t", 2) for r in rows], "text string, lang string, source string, p int, term string, total int")
    got = [tuple(r) for r in source_audit.audit_sources(table, **limits).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_audit(rows, limits.get("top_terms", 200))


def test_source_audit_of_no_documents(spark):
    assert source_audit.audit_sources(spark.createDataFrame([], "text string, lang string, source string")).count() == 0


# ------------------------------------------------------------------ fingerprints
def fingerprints(spark, texts: list[str | None]) -> list:
    table = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    return [r["v"] for r in table.select("i", fingerprint.vector(F.col("text")).alias("v")).orderBy("i").collect()]


def likenesses(spark, pairs: list[tuple]) -> list[float]:
    table = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "i int, a string, b string")
    found = table.select("i", fingerprint.likeness(fingerprint.vector(F.col("a")), fingerprint.vector(F.col("b"))).alias("near"))
    return [r["near"] for r in found.orderBy("i").collect()]


def paragraphs(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return [" ".join(f"{rng.randrange(10**6)} words follow here." for _ in range(4)) for _ in range(n)]


def test_fingerprint_ignores_the_order_of_paragraphs_only(spark):
    own = paragraphs(1, 12)
    whole, turned, doubled, changed, null, empty = fingerprints(spark, [
        "\n".join(own), "\n".join(reversed(own)), "\n".join([*own, own[0]]), "\n".join([*own[:-1], own[-1] + "x"]), None, ""])
    assert whole == turned and null == empty
    assert len({tuple(v) for v in (whole, doubled, changed, null)}) == 4


def test_fingerprint_follows_insertions_and_deletions(spark):
    own, new = paragraphs(2, 9), paragraphs(3, 3)
    whole, tail, head, fresh, want = fingerprints(spark, ["\n".join(x) for x in (own, own[5:], own[:5], new, own[:5] + new)])
    table = spark.createDataFrame([(whole, tail, fresh)], "whole array<long>, tail array<long>, fresh array<long>")
    rest = fingerprint.removed(F.col("whole"), F.col("tail"))
    got = table.select(rest.alias("rest"), fingerprint.added(rest, F.col("fresh")).alias("both")).first()
    assert got["rest"] == head and got["both"] == want


def test_likeness_shows_shared_contents(spark):
    own, other = paragraphs(4, 40), paragraphs(5, 40)
    text = "\n".join
    same, most, half, none, nothing, repeated = likenesses(spark, [
        (text(own), text(own)), (text(own), text(own[:36] + other[:4])), (text(own), text(own[:20] + other[:20])),
        (text(own), text(other)), (None, ""), ("one line\n" * 50_000, "one line\n" * 50_000)])
    assert same == nothing == repeated == 1.0
    assert 0.75 < most < 1 and 0.3 < half < 0.7 and none < 0.3


# ------------------------------------------------------------------ conversation trie
def plain_trie(conversations: dict[int, list[tuple]]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    for node in members:
        if node:
            children[node[:-1]].add(node)
    leaves, saved, out = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[x] for x in children[node]) or 1
        saved[node] = sum(saved[x] for x in children[node]) + (len(members[node]) - 1) * len(node[-1][1] if node else "")
        ends = ",".join(map(str, sorted(c for c in members[node] if len(conversations[c]) == len(node))))
        out.add((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(children[node]),
                 leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("block_turns", [1, 25, 500_000])
def test_trie_equals_plain_version(spark, block_turns):
    """Many copies, shared starts and one long conversation; small blocks cut the trie in many places."""
    rng = random.Random(block_turns)
    convs = {c: [(rng.choice("ua"), rng.choice(["x", "yé"]) if t < 4 else rng.choice("vwz")) for t in range(rng.choice([1, 1, 2, 3, 6]))] for c in range(200)}
    convs |= {c: [("u", "copied"), ("a", "many times")] for c in range(1000, 1100)}
    convs[5000] = [("u", str(t % 7)) for t in range(3000)]
    convs[5001] = [*convs[5000][:2500], ("a", "")]
    rows = [(c, t, r or None, x or None, "k", 1, "p") for c, turns in convs.items() for t, (r, x) in enumerate(turns)]
    rng.shuffle(rows)
    table = spark.createDataFrame([*rows, (None, 0, "u", "nobody's", "k", 1, "p")], CONVERSATIONS)
    default = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = [tuple(r) for r in prefix_trie.prefix_trie(prefix_trie.turn_sequences(table), block_turns).collect()]
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", default)
    assert len(got) == len(set(got)) and set(got) == plain_trie(convs)


def test_trie_of_turnless_and_missing_conversations(spark):
    sequences = prefix_trie.turn_sequences(spark.createDataFrame([(7, None, None, None, "k", 1, "p"), (3, 1, "u", "a", "k", 1, "p")], CONVERSATIONS))
    turnless = sequences.withColumn("turns", F.slice("turns", 1, 0))
    assert {tuple(r) for r in prefix_trie.prefix_trie(turnless).collect()} == plain_trie({3: [], 7: []})
    assert {tuple(r) for r in prefix_trie.prefix_trie(sequences).collect()} == plain_trie({3: [("u", "a")], 7: [("", "")]})
    assert prefix_trie.prefix_trie(sequences.where("conv_id < 0")).count() == 0
