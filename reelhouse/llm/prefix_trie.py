"""Prefix trie of conversations: which beginnings they share, and what sharing them saves.

Conversations are sorted by their turns, so those that share a beginning are
neighbours. The number of turns that neighbours share is the depth of an edge
between them. Union-find takes the edges from the deepest to the shallowest:
each merge of components makes the branching node at that depth, and all figures
of a node are sums over the edges of its component.

The sorted conversations are cut into blocks of bounded size, each with a forest
of its own. Nodes strictly inside a block are final. The nodes on the paths to a
block's first and last conversation may go on in the neighbouring blocks; those
few are merged by the hash of their turns, which adds the edges between blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.shared import stored

KEY_BYTES = 16
NODE_SCHEMA = ("block long, key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long, "
               "n_children long, n_leaves long, saved_tokens long, above long, upto long, last_depth long, ends array<long>, ends_sha256 string")


def turn_sequences(conversations: DataFrame) -> DataFrame:
    """(conv_id, turns): each conversation's turns in order, as a hash of role and text and the text's length.

    Turns are ordered by their number, null first; equal numbers by role, then by
    the hash. Null roles and texts count as empty. Rows without a conv_id take no
    part. A conversation is one row, at about 50 bytes a turn.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    key = F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    turn = F.struct("turn", role.alias("role"), key.alias("key"), F.char_length(text).alias("n_chars"))
    return (conversations.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(t["key"].alias("key"), t["n_chars"].alias("n_chars"))).alias("turns")))


def shared_turns(a: bytes, b: bytes) -> int:
    """Number of turns that two paths have in common from the start."""
    low, high = 0, min(len(a), len(b)) // KEY_BYTES
    while low < high:
        middle = (low + high + 1) // 2
        span = slice(low * KEY_BYTES, middle * KEY_BYTES)
        low, high = (middle, high) if a[span] == b[span] else (low, middle - 1)
    return low


def path_keys(path: bytes) -> list[bytes]:
    """A hash of the first d turns for each depth d of a path, the root's first."""
    hasher = xxhash.xxh3_128()
    keys = [hasher.digest()]
    for at in range(0, len(path), KEY_BYTES):
        hasher.update(path[at:at + KEY_BYTES])
        keys.append(hasher.digest())
    return keys


def id_digest(ids: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, ids.tolist())).encode()).hexdigest()


class Forest:
    """Branching nodes over sorted paths, built by union-find from the deepest edge to the root.

    Node i < number of paths starts as path i alone, at its full depth.
    ``edge_text`` sums the characters that neighbours share, ``edge_leaves``
    counts edges after which a leaf is finished, ``edge_children`` those that
    separate two children of the node.
    """

    def __init__(self, ids: np.ndarray, depths: np.ndarray, edges: np.ndarray, texts: np.ndarray):
        rows = len(ids)
        self.depth, self.least = depths.tolist(), ids.tolist()
        self.first, self.last = list(range(rows)), list(range(rows))
        self.n, self.ended = [1] * rows, [1] * rows
        self.edge_text, self.edge_leaves, self.edge_children = [0] * rows, [0] * rows, [0] * rows
        self.parent, self.up = [-1] * rows, list(range(rows))
        self.absorbed = [-1] * rows  # the node of the same depth that took this one in
        own_depth = depths.tolist()
        for edge in np.argsort(-edges, kind="stable").tolist():
            depth, before = int(edges[edge]), own_depth[edge]
            a, b = self._lifted(self._top(edge), depth), self._lifted(self._top(edge + 1), depth)
            self.n[a] += self.n[b]
            self.ended[a] += self.ended[b]
            self.least[a] = min(self.least[a], self.least[b])
            self.last[a] = self.last[b]
            self.edge_text[a] += self.edge_text[b] + int(texts[edge])
            self.edge_leaves[a] += self.edge_leaves[b] + (depth < before)
            self.edge_children[a] += self.edge_children[b] + (depth < before)
            self.up[b] = self.absorbed[b] = a
        self._lifted(self._top(0), 0)

    def _top(self, node: int) -> int:
        while self.up[node] != node:
            self.up[node] = node = self.up[self.up[node]]
        return node

    def _lifted(self, node: int, depth: int) -> int:
        """The component's node at ``depth``, which is new unless a path ends or branches there."""
        if self.depth[node] == depth:
            return node
        new = len(self.depth)
        for values, value in ((self.depth, depth), (self.least, self.least[node]), (self.first, self.first[node]), (self.last, self.last[node]),
                              (self.n, self.n[node]), (self.ended, 0), (self.edge_text, self.edge_text[node]),
                              (self.edge_leaves, self.edge_leaves[node]), (self.edge_children, 0), (self.parent, -1), (self.up, new), (self.absorbed, -1)):
            values.append(value)
        self.parent[node] = self.up[node] = new
        return new

    def nodes(self) -> dict[str, np.ndarray]:
        """The branching and ending nodes; ``parent`` is a place in these arrays, -1 for the root."""
        kept = [x for x, a in enumerate(self.absorbed) if a < 0]
        place = dict(zip(kept, range(len(kept))))

        def resolved(node: int) -> int:
            while node >= 0 and self.absorbed[node] >= 0:
                node = self.absorbed[node]
            return place.get(node, -1)

        out = {name: np.array([getattr(self, name)[x] for x in kept], np.int64)
               for name in ("depth", "least", "first", "last", "n", "ended", "edge_text", "edge_leaves", "edge_children")}
        return out | {"parent": np.array([resolved(self.parent[x]) for x in kept], np.int64)}


def block_nodes(block: int, ids: np.ndarray, paths: list[bytes], sizes: list[np.ndarray]) -> pd.DataFrame:
    """All trie nodes of one block of sorted paths; nodes that may go on in other blocks carry a key and partial sums."""
    depths = np.array([len(p) // KEY_BYTES for p in paths], np.int64)
    starts = np.cumsum(depths + 1) - depths - 1
    flat = np.zeros(int((depths + 1).sum()), np.int64)
    flat[np.delete(np.arange(len(flat)), starts)] = np.concatenate(sizes) if depths.sum() else []
    flat = np.cumsum(flat)
    text_upto = lambda row, depth: flat[starts[row] + depth] - flat[starts[row]]  # characters of a path's first turns
    edges = np.array([shared_turns(a, b) for a, b in zip(paths, paths[1:])], np.int64)
    f = Forest(ids, depths, edges, text_upto(np.arange(len(edges)), edges)).nodes()

    # One row per depth: nodes between two branchings have the lower one's conversations.
    top = np.where(f["parent"] >= 0, f["depth"][f["parent"]], -1)
    length = f["depth"] - top
    of = np.repeat(np.arange(len(length)), length)
    depth = np.arange(len(of)) - np.repeat(np.cumsum(length) - length, length) + top[of] + 1
    at_end, at_start = depth == f["depth"][of], depth == top[of] + 1
    first, last, parent = f["first"][of], f["last"][of], f["parent"][of]
    open_node = (f["first"] == 0) | (f["last"] == len(ids) - 1)
    is_open, above = open_node[of], text_upto(first, np.maximum(depth - 1, 0))
    children = np.where(at_end, f["edge_children"][of], 0)
    parent_open = np.where(at_start, open_node[parent] & (parent >= 0), is_open) & (depth > 0)
    parent_id = np.where(at_start, f["least"][parent], f["least"][of])
    out = pd.DataFrame({
        "block": block, "key": None, "parent_key": None, "conv_id": f["least"][of], "depth": depth,
        "parent_conv_id": pd.array(parent_id, "Int64"), "n_convs": f["n"][of],
        "n_children": children + np.where(is_open, 0, depths[last] > depth),
        "n_leaves": f["edge_leaves"][of] + ~is_open,
        "saved_tokens": f["edge_text"][of] - (f["n"][of] - 1) * above,
        "above": above, "upto": text_upto(first, depth), "last_depth": depths[last], "ends": None, "ends_sha256": None})
    out.loc[parent_open | (depth == 0), "parent_conv_id"] = pd.NA

    front, back = path_keys(paths[0]), path_keys(paths[-1])
    key_of = lambda node, d: (front if f["first"][node] == 0 else back)[d]
    keys, parents, ends = [None] * len(of), [None] * len(of), [None] * len(of)
    for row in np.flatnonzero(is_open):
        keys[row] = key_of(of[row], depth[row])
    for row in np.flatnonzero(parent_open):
        parents[row] = key_of(parent[row] if at_start[row] else of[row], depth[row] - 1)
    empty = id_digest(ids[:0])
    digests = [None if o else empty for o in is_open]
    for row in np.flatnonzero(at_end & (f["ended"][of] > 0)):
        own = ids[first[row]:first[row] + f["ended"][of[row]]]
        if is_open[row]:
            ends[row] = own
        else:
            digests[row] = id_digest(own)
    return out.assign(key=keys, parent_key=parents, ends=ends, ends_sha256=digests)


def _forests(block_turns: int):
    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, held, turns = TaskContext.get().partitionId() << 32, [], 0

        def closed() -> pd.DataFrame:
            rows = pd.concat(held)
            return block_nodes(block, rows["conv_id"].to_numpy(np.int64), rows["path"].tolist(), rows["sizes"].tolist())

        for batch in batches:
            held.append(batch)
            turns += len(batch) + sum(map(len, batch["path"])) // KEY_BYTES
            if turns >= block_turns:
                yield closed()
                block, held, turns = block + 1, [], 0
        if held:
            yield closed()
    return build


def _joined_digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One digest per key over lists that arrive in order; only the hash state is held."""
    key, digest = None, None
    done = lambda: pd.DataFrame({"key": [key], "ends_sha256": [digest.hexdigest()]})
    for batch in batches:
        for own, ids in zip(batch["key"], batch["ends"]):
            text = ",".join(map(str, ids)).encode()
            if own == key:
                digest.update(b"," + text)
            else:
                if key is not None:
                    yield done()
                key, digest = own, hashlib.sha256(text)
    if key is not None:
        yield done()


def prefix_trie(sequences: DataFrame, block_turns: int = 500_000) -> DataFrame:
    """One row per distinct beginning of the conversations in ``sequences`` (conv_id, turns).

    A node's ``conv_id`` is the smallest of its ``n_convs`` conversations, and
    ``depth`` its number of turns; the root has none. ``n_leaves`` counts the
    childless nodes below it or itself, ``saved_tokens`` the characters that need
    no second copy in its subtree, ``ends_sha256`` digests the ids of the
    conversations that end there. Conversations without turns belong to the root;
    a table without conversations has no nodes.
    """
    path = F.unhex(F.array_join(F.transform("turns", lambda t: t["key"]), ""))
    ordered = (sequences.select("conv_id", path.alias("path"), F.transform("turns", lambda t: t["n_chars"]).alias("sizes"))
               .repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id"))
    nodes = stored(ordered.mapInPandas(_forests(block_turns), NODE_SCHEMA), "trie-nodes")

    partial = nodes.where("key is not null")
    of_key = Window.partitionBy("key").orderBy("block")
    partial = partial.withColumn("before", F.lag("last_depth").over(of_key))  # the last path of the block before
    between = partial.where("before is not null").groupBy("block").agg(F.max(F.struct("depth", "upto", "before")).alias("edge"))
    goes_on = F.col("before").isNotNull()
    edges = lambda value: F.sum(F.when(goes_on, value).otherwise(0))
    ended = F.col("edge.depth") < F.col("before")
    merged = partial.join(between, "block", "left").groupBy("key").agg(
        F.first("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
        F.sum("n_convs").alias("n_convs"),
        (F.sum("n_children") + edges((ended & (F.col("edge.depth") == F.col("depth"))).cast("long"))
         + F.max_by((F.col("last_depth") > F.col("depth")).cast("long"), "block")).alias("n_children"),
        (F.sum("n_leaves") + edges(ended.cast("long")) + 1).alias("n_leaves"),
        (F.sum("saved_tokens") + edges(F.col("edge.upto") - F.col("above"))).alias("saved_tokens"))
    digests = (partial.where("ends is not null").select("key", "block", "ends").repartition("key").sortWithinPartitions("key", "block")
               .mapInPandas(_joined_digests, "key binary, ends_sha256 string"))
    merged = stored(merged.join(digests, "key", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256))), "trie-edge-nodes")

    figures = ["n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    every = nodes.where("key is null").select("conv_id", "depth", "parent_conv_id", "parent_key", *figures).union(
        merged.select("conv_id", "depth", F.lit(None).cast("long"), "parent_key", *figures))
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("open_parent"))
    return every.join(parents, "parent_key", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "open_parent").alias("parent_conv_id"), *figures)
