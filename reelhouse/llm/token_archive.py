"""Token ids of a corpus in a compact binary archive with random access.

Documents are range-partitioned by id, and each partition writes its ids in
blocks, compressed by Re-Pair: frequent neighbouring symbols are replaced by a
new symbol, again and again. A block stores the rules, the number of ids that
each new symbol stands for, and the remaining sequence, so any stretch can be
decoded without expanding the rest. Blocks are rows of binary columns in
Parquet, which Spark commits atomically on any file system.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, islice

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelhouse.llm.shared import read_table, small_batches, worker_state
from reelhouse.sources.store import warehouse_root

FIRST_SYMBOL = 1 << 24  # ids are smaller, new symbols start here
PAYING_USES = 4  # a rule takes the room of four symbols
SLOTS = 1 << 18  # of the table that rules out rare pairs; it fits a core's cache
BLOCK_SCHEMA = ("shard int, block int, shard_start long, n_ids long, doc_ids array<long>, lengths array<int>, "
                "levels array<int>, rules binary, spans binary, symbols binary")


@dataclass
class Grammar:
    """``rules[s]`` are the two symbols behind new symbol s; ``spans[s]`` the number of ids it stands for."""

    symbols: np.ndarray
    rules: np.ndarray
    spans: np.ndarray
    levels: list[int]  # number of rules after each round

    def sizes(self) -> np.ndarray:
        """Number of ids behind each symbol of the sequence."""
        out = np.ones(len(self.symbols), np.int64)
        new = self.symbols >= FIRST_SYMBOL
        out[new] = self.spans[self.symbols[new] - FIRST_SYMBOL]
        return out

    def ids(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """The ids from ``start`` to ``stop``, expanding only the symbols that cover them."""
        ends = np.cumsum(self.sizes())
        stop = int(ends[-1]) if stop is None and len(ends) else stop or 0
        if stop <= start:
            return np.zeros(0, np.int32)
        first, last = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left")
        begin = int(ends[first - 1]) if first else 0
        seq = self.symbols[first:last + 1]
        # Expand each needed rule once, then copy the ids behind every symbol in one step.
        used = np.unique(seq[seq >= FIRST_SYMBOL])
        expanded = self._expanded(used)
        sizes = self.sizes()[first:last + 1]
        rule_ends = np.cumsum(self.spans[used - FIRST_SYMBOL])
        source = np.arange(len(expanded), len(expanded) + len(seq))
        new = seq >= FIRST_SYMBOL
        which = np.searchsorted(used, seq[new])
        source[new] = (rule_ends - self.spans[used - FIRST_SYMBOL])[which]
        source += sizes - np.cumsum(sizes)
        out = np.concatenate([expanded, seq])[np.repeat(source, sizes) + np.arange(int(sizes.sum()))]
        return out[start - begin:stop - begin]

    def _expanded(self, seq: np.ndarray) -> np.ndarray:
        """The ids behind a sequence of symbols, undoing round by round."""
        for low in reversed([0, *self.levels[:-1]]):
            new = seq >= FIRST_SYMBOL + low
            counts = 1 + new
            at = (np.cumsum(counts) - counts)[new]
            pairs = self.rules[seq[new] - FIRST_SYMBOL]
            seq = np.repeat(seq, counts)
            seq[at], seq[at + 1] = pairs[:, 0], pairs[:, 1]
        return seq


def _overlapping(seq: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the pair at each place is every second one in a run of a single symbol."""
    equal = np.flatnonzero(seq[:-1] == seq[1:])
    begins = np.maximum.accumulate(np.where(np.diff(equal, prepend=-2) > 1, equal, 0))
    second = np.zeros(len(seq), bool)
    second[equal[(equal - begins) % 2 == 1]] = True
    return second[at]


def compress(ids: np.ndarray) -> Grammar:
    """Re-Pair in rounds, until no pair can be replaced often enough to pay for its rule.

    Each round replaces all pairs above a count that halves from round to round,
    so frequent pairs come first. Where pairs overlap, the more frequent one is
    replaced; the other is counted anew in the next round. Once the count stays
    the same, only pairs beside new symbols and pairs that lost to others can
    have become replaceable, so only those are looked at.
    """
    seq, rules, spans, levels = ids.astype(np.int32), [np.zeros((0, 2), np.int32)], np.zeros(0, np.int64), []
    least, live = max(PAYING_USES, len(seq) // 4096), None
    while len(seq) > PAYING_USES:
        at = live
        if live is None or len(live) > SLOTS // 8:
            left, right = (seq[:-1], seq[1:]) if live is None else (seq[live], seq[live + 1])
            slot = ((left.astype(np.uint32) * np.uint32(2654435761) ^ right.astype(np.uint32) * np.uint32(2246822519)) % np.uint32(SLOTS)).astype(np.intp)
            at = np.flatnonzero((np.bincount(slot, minlength=SLOTS) >= least)[slot])  # a slot counts its pairs together
            at = at if live is None else live[at]
        at = at[~_overlapping(seq, at)]
        which, pairs = pd.factorize(seq[at].astype(np.int64) << 32 | seq[at + 1])
        n = np.bincount(which, minlength=len(pairs))
        many = np.flatnonzero(n >= least)
        rank = np.zeros(len(pairs), np.int32)
        rank[many[np.lexsort((pairs[many], n[many]))]] = np.arange(1, len(many) + 1)
        own = rank[which]
        at, which, own = at[own > 0], which[own > 0], own[own > 0]
        near = np.zeros(len(seq) + 1, np.int32)  # rank of the pair that starts one to the left
        near[at + 1] = own
        wins = (own > near[at]) & (own >= near[at + 2])
        kept = np.bincount(which[wins], minlength=len(pairs)) >= PAYING_USES
        last, least = least == PAYING_USES, max(PAYING_USES, least // 2)
        if not kept.any():
            if last:
                break
            continue
        new = np.zeros(len(pairs), np.int32)
        new[kept] = np.argsort(np.argsort(rank[kept])) + len(spans) + FIRST_SYMBOL
        by_symbol = np.flatnonzero(kept)[np.argsort(rank[kept])]
        made = np.stack([pairs[by_symbol] >> 32, pairs[by_symbol] & 0xFFFFFFFF], 1).astype(np.int32)
        size = np.ones(made.shape, np.int64)
        size[made >= FIRST_SYMBOL] = spans[made[made >= FIRST_SYMBOL] - FIRST_SYMBOL]
        rules.append(made)
        spans = np.concatenate([spans, size.sum(1)])
        levels.append(len(spans))

        wins &= kept[which]
        chosen, lost = at[wins], at[~wins]
        seq[chosen] = new[which[wins]]
        stays = np.ones(len(seq), bool)
        stays[chosen + 1] = False
        if last:
            lost = lost[stays[lost] & stays[lost + 1]]  # neither symbol went into another pair's second place
            moved = lambda places: places - np.searchsorted(chosen, places)
            beside = chosen - np.arange(len(chosen))
            live = np.unique(np.concatenate([beside - 1, beside, moved(lost)]))
        seq = seq[stays]
        if last:
            live = live[(live >= 0) & (live < len(seq) - 1)]
    return Grammar(seq, np.concatenate(rules), spans, levels)


class WordTokenizer:
    """A byte-level BPE tokenizer that encodes each distinct word of the corpus once.

    Texts are cut before single spaces that a visible character follows, where
    these tokenizers always start a new token. Other texts, and those that spell
    out a special token, are encoded whole. Each word has a number, under which
    its ids are found; the first word of a text follows no space, so it is
    another word and written with a space in front. Once there are more than
    ``max_words``, only those of the latest texts are kept.
    """

    def __init__(self, definition: str, max_words: int = 700_000):
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        space = self.tokenizer.encode(" ", add_special_tokens=False).tokens[0]  # how the vocabulary spells it
        self.starts = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.starts[[i for token, i in self.tokenizer.get_vocab().items() if token.startswith(space)]] = True
        self.numbers: defaultdict[str, int] = defaultdict(count().__next__)
        self.ids, self.begins, self.sizes = np.zeros(0, "<u4"), np.zeros(0, np.int64), np.zeros(0, np.int64)  # size -1: no word
        self.latest = np.zeros(0, np.int64)
        self.max_words = max_words

    def _whole(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers."""
        if len(self.numbers) > self.max_words:
            self._keep(np.unique(self.latest))
        whole = np.array([t[-1:] == " " or "  " in t or any(s in t for s in self.special) for t in texts], bool)
        cut = np.flatnonzero(~whole)
        out = [b""] * len(texts)
        if len(cut):
            words = " ".join([texts[i] for i in cut]).split(" ")
            ends = np.cumsum([texts[i].count(" ") + 1 for i in cut])
            for first in [0, *ends[:-1].tolist()]:
                words[first] = " " + words[first]
            known = len(self.numbers)
            self.latest = found = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
            self._learn(list(islice(reversed(self.numbers), len(self.numbers) - known))[::-1])
            sizes = self.sizes[found]
            whole[cut[np.searchsorted(ends, np.flatnonzero(sizes < 0), "right")]] = True
            sizes = np.maximum(sizes, 0)
            upto = np.cumsum(sizes)
            ids = self._gathered(found, sizes, upto)
            stops = upto[ends - 1].tolist()
            for i, a, b in zip(cut.tolist(), [0, *stops], stops):
                out[i] = ids[a:b].tobytes()
        rest = np.flatnonzero(whole).tolist()
        for i, ids in zip(rest, self._whole([texts[i] for i in rest])):
            out[i] = ids.tobytes()
        return out

    def _gathered(self, numbers: np.ndarray, sizes: np.ndarray, upto: np.ndarray) -> np.ndarray:
        """The ids of the words with these numbers, one word after the other."""
        return self.ids[np.repeat(self.begins[numbers] - upto + sizes, sizes) + np.arange(upto[-1])]

    def _learn(self, words: list[str], at_once: int = 100) -> None:
        """Encode new words, many in one text; only a word's first token starts with a space."""
        first = np.array([w[:1] == " " for w in words], bool)
        odd = np.array([w[:1].isspace() for w in words], bool) & ~first  # two blanks can be one token
        inner = [w for w, other in zip(words, first | odd) if not other]
        heads = self._whole([w[1:] for w, head in zip(words, first) if head])
        ids = np.concatenate([np.zeros(0, "<u4"), *self._whole([" " + " ".join(inner[i:i + at_once]) for i in range(0, len(inner), at_once)])])
        sizes, begins = np.full(len(words), -1), np.zeros(len(words), np.int64)
        starts = np.flatnonzero(self.starts[ids])
        begins[~(first | odd)], sizes[~(first | odd)] = starts, np.diff(starts, append=len(ids))
        sizes[first] = [len(h) for h in heads]
        begins[first] = len(ids) + np.cumsum(sizes[first]) - sizes[first]
        self.begins, self.sizes = np.concatenate([self.begins, begins + len(self.ids)]), np.concatenate([self.sizes, sizes])
        self.ids = np.concatenate([self.ids, ids, *heads])

    def _keep(self, numbers: np.ndarray) -> None:
        """Forget all words but those with these numbers, which are numbered anew."""
        words = list(self.numbers)
        self.numbers = defaultdict(count(len(numbers)).__next__, zip([words[i] for i in numbers], range(len(numbers))))
        sizes = np.maximum(self.sizes[numbers], 0)
        upto = np.cumsum(sizes)
        self.ids, self.begins, self.sizes = self._gathered(numbers, sizes, upto), upto - sizes, self.sizes[numbers]


def write_archive(documents: DataFrame, definition: str, path: str, end_id: int = 0, block_ids: int = 1 << 20) -> None:
    """Encode ``documents`` (doc_id, text) in ascending doc_id order and write their ids to ``path``.

    Every document, also a null or empty text, ends with ``end_id``. Null
    doc_ids come first; rows with equal ids are ordered by text. A block closes
    once it has ``block_ids`` ids.
    """
    small_batches(documents.sparkSession)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
        held = worker_state("word_tokenizers")
        tokenizer = held.get(definition) or held.setdefault(definition, WordTokenizer(definition))
        end = np.array([end_id], "<u4").tobytes()
        shard, block, start, docs, texts, size = TaskContext.get().partitionId(), 0, 0, [], [], 0

        def closed() -> pd.DataFrame:
            g = compress(np.frombuffer(b"".join(texts), "<u4"))
            row = (shard, block, start, size, docs, [len(t) // 4 for t in texts], g.levels, g.rules.astype("<i4").tobytes(),
                   g.spans.astype("<i8").tobytes(), g.symbols.astype("<i4").tobytes())
            return pd.DataFrame([row], columns=[c.split()[0] for c in BLOCK_SCHEMA.split(", ")])

        for batch in batches:
            ids = tokenizer.encode([t or "" for t in batch["text"]])
            for doc, own in zip(batch["doc_id"].astype("Int64"), ids):
                docs.append(None if doc is pd.NA else int(doc))
                texts.append(own + end)
                size += len(own) // 4 + 1
                if size >= block_ids:
                    yield closed()
                    block, start, docs, texts, size = block + 1, start + size, [], [], 0
        if docs:
            yield closed()

    (documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInPandas(encode, BLOCK_SCHEMA).write.option("compression", "zstd").parquet(path))


def grammar(row) -> Grammar:
    """The grammar of one stored block."""
    return Grammar(np.frombuffer(row.symbols, "<i4"), np.frombuffer(row.rules, "<i4").reshape(-1, 2),
                   np.frombuffer(row.spans, "<i8"), list(row.levels))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids): each document's ids as little-endian 32-bit integers, and how many come before."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    # One row for each writing task, so one window over all of them stays small.
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n")).select(
        "shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before"))

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids, ends = grammar(row).ids().astype("<u4"), np.cumsum(row.lengths)
                begins = ends - row.lengths
                yield pd.DataFrame({"doc_id": pd.array([None if d != d or d is None else int(d) for d in row.doc_ids], "Int64"),
                                    "shard": row.shard, "at": row.shard_start + begins, "n_tokens": np.asarray(row.lengths, np.int64),
                                    "ids": [ids[a:b].tobytes() for a, b in zip(begins, ends)]})

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "8")  # blocks hold up to a million ids
    docs = blocks.drop("block", "n_ids").mapInPandas(decode, "doc_id long, shard int, at long, n_tokens long, ids binary")
    return docs.join(F.broadcast(shards), "shard").select("doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids")


def archived_token_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each document's ids lie in the archive, how many there are, and their checksum."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    path = warehouse_root(spark, "token-archive")
    write_archive(read_table(spark, source_dir, "documents"), definition, path)
    return read_archive(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
