"""How much conversations share: the tree of all their beginnings, with counts.

Every distinct sequence of first turns is a node; the conversations that start
with it are its members. The tree tells how many tokens training saves when
shared turns are computed once, and where conversations part.

Conversations are range-partitioned by their turns, so those with a common
beginning lie together, and a beginning that very many share is split at later
turns. Each task packs them, some hundred thousand turns at a time, into
double-array tries: over dense turn ids, the child of state ``s`` by turn ``t``
is ``BASE[s] + t`` if ``CHECK`` there names ``s``. Only nodes on a trie's first and
last path can have members in other tries. These few upper nodes are merged
globally; all others are final.

Defined results: turns are ordered by number (null first), then role, then a
hash of the text; repeated ones stay; null roles and texts are empty. Rows without
a conversation id take no part. No conversations, no nodes. Turns are told apart by 128-bit hashes
of role and text; texts never leave the first step. One conversation's hashes
are put together in one row, and the members that end at one node pass through one
task in blocks, as their digest is a sequence.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulage.llm.storage import small_batches, stored

TURNS_PER_TRIE = 500_000
MEMBERS_PER_BLOCK = 10_000
ROOT_KEY = bytes(16)
NODE = pa.schema([
    ("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()),
    ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends_sha256", pa.string()),
    ("words", pa.int64()), ("key", pa.binary()), ("parent_key", pa.binary())])
NODE_DDL = ", ".join(f"{f.name} {'long' if f.type == pa.int64() else f.type}" for f in NODE)


class DoubleArray:
    """BASE and CHECK over labels from 1 on; state 0 is the root."""

    def __init__(self) -> None:
        self.base = np.zeros(1, np.int64)
        self.check = np.zeros(1, np.int64)  # -1 where free
        self.end = 1  # behind the last state
        self.reserve(1024)

    def reserve(self, size: int) -> None:
        """Make room for ``size`` slots and list the free ones; room at least doubles, so this is rare."""
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
            self.check = np.concatenate([self.check, np.full(more, -1)])
            self.gaps = np.flatnonzero(self.check < 0)

    def free(self, count: int) -> np.ndarray:
        """The first free slots of the list, at most ``count``."""
        found = self.gaps[:2 * count]
        found = found[self.check[found] < 0]
        if len(found) < count < len(self.gaps):
            self.gaps = self.gaps[self.check[self.gaps] < 0]
            found = self.gaps
        return found[:count]

    def insert(self, parents: np.ndarray, labels: np.ndarray) -> None:
        """Add children; those of one parent come side by side, by rising label, and all at once."""
        starts = np.flatnonzero(np.diff(parents, prepend=-1))
        sizes = np.diff(starts, append=len(parents))
        several = np.flatnonzero(sizes > 1)
        for group in several[np.argsort(-sizes[several], kind="stable")]:
            first = starts[group]
            self.place(int(parents[first]), labels[first:first + sizes[group]])
        alone = starts[sizes == 1]  # an only child fits anywhere
        slots = self.free(len(alone))
        if len(slots) < len(alone):
            self.reserve(len(self.check) + len(alone))
            slots = self.free(len(alone))
        self.take(parents[alone], labels[alone], slots)

    def place(self, parent: int, labels: np.ndarray, tries: int = 64) -> None:
        """Put children where their slots are free: between other states, else behind them."""
        for slot in (*self.free(tries).tolist(), self.end):
            slots = slot + labels - labels[0]
            self.reserve(int(slots[-1]) + 1)
            if (self.check[slots] < 0).all():
                return self.take(parent, labels, slots)

    def take(self, parents: np.ndarray | int, labels: np.ndarray, slots: np.ndarray) -> None:
        self.base[parents] = (slots - labels) if isinstance(parents, np.ndarray) else slots[0] - labels[0]
        self.check[slots] = parents
        self.end = max(self.end, int(slots.max(initial=0)) + 1)

    def step(self, states: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """The children of ``states`` by ``labels``; -1 where there is none."""
        found = self.base[states] + labels
        found[(found < 1) | (found >= len(self.check))] = 0
        return np.where((found > 0) & (self.check[found] == states), found, -1)


@dataclass
class Paths:
    """Distinct conversations in the order of their turns, with their members."""

    turns: list[np.ndarray] = field(default_factory=list)  # columns: two hashes, words
    members: list[int] = field(default_factory=list)
    first: list[int] = field(default_factory=list)
    digest: list[str] = field(default_factory=list)
    size: int = 0

    def add(self, turns: np.ndarray, members: int, first: int, digest: str) -> None:
        self.turns.append(turns)
        self.members.append(members)
        self.first.append(first)
        self.digest.append(digest)
        self.size += len(turns) + 1


def dense_ids(turns: np.ndarray) -> np.ndarray:
    """Turns numbered from 1 in the order of their hashes."""
    order = np.lexsort((turns[:, 1], turns[:, 0]))
    new = (np.diff(turns[order, :2], axis=0, prepend=turns[order[:1], :2]) != 0).any(1)
    ids = np.zeros(len(turns), np.int64)
    ids[order] = 1 + np.cumsum(new)
    return ids


def trie_nodes(paths: Paths) -> pa.RecordBatch:
    """All nodes of one trie. Upper nodes have a key, and their counts leave out what lies below other upper nodes."""
    trie = DoubleArray()
    turns = np.concatenate(paths.turns)
    ids, words = dense_ids(turns), turns[:, 2]
    lengths = np.array([len(t) for t in paths.turns])
    starts = np.cumsum(lengths) - lengths
    members, first = np.array(paths.members), np.array(paths.first)
    states = np.zeros(len(lengths), np.int64)
    # One entry per level; nodes of a level stand in the order of their paths.
    nodes, ends, parents, counts, smallest, last_words = [np.zeros(1, np.int64)], [], [], [], [], []
    active, depth = np.arange(len(lengths)), 0
    heads = np.zeros(1, np.int64)  # the first path through each node
    while True:
        ending = np.full(len(heads), -1)
        over = lengths[active] == depth
        place = np.searchsorted(heads, active, "right") - 1
        ending[place[over]] = active[over]
        ends.append(ending)
        counts.append(np.bincount(place, members[active], len(heads)).astype(np.int64))
        low = np.full(len(heads), np.iinfo(np.int64).max)
        np.minimum.at(low, place, first[active])
        smallest.append(low)
        parents.append(trie.check[nodes[-1]])
        last_words.append(words[starts[heads] + depth - 1] if depth else np.zeros(1, np.int64))
        active = active[~over]
        if not len(active):
            break
        labels = ids[starts[active] + depth]
        new = (np.diff(states[active], prepend=-1) != 0) | (np.diff(labels, prepend=-1) != 0)
        heads = active[new]
        trie.insert(states[heads], labels[new])
        states[active] = trie.step(states[active], labels)
        nodes.append(states[heads])
        depth += 1

    size = len(trie.check)
    children, leaves, saved = (np.zeros(size, np.int64) for _ in range(3))
    low = np.zeros(size, np.int64)
    keys = {0: ROOT_KEY}
    for path in {0, len(lengths) - 1}:
        state, key = 0, ROOT_KEY
        for at in range(starts[path], starts[path] + lengths[path]):
            key = blake2b(key + turns[at, :2].tobytes(), digest_size=16).digest()
            state = int(trie.step(np.array([state]), ids[at:at + 1])[0])
            keys[state] = key
    upper = np.zeros(size, bool)
    upper[list(keys)] = True
    for level in range(len(nodes) - 1, -1, -1):
        node, parent = nodes[level], parents[level]
        low[node] = smallest[level]
        inner = ~upper[node]
        leaves[node] += inner & (children[node] == 0)
        saved[node] += inner * (counts[level] - 1) * last_words[level]
        np.add.at(children, parent[inner], 1)
        np.add.at(leaves, parent[inner], leaves[node[inner]])
        np.add.at(saved, parent[inner], saved[node[inner]])
    node, parent = np.concatenate(nodes), np.concatenate(parents)
    under = upper[parent]
    root = node == 0
    digests = [None if end < 0 else paths.digest[end] for end in np.concatenate(ends)]
    return pa.RecordBatch.from_arrays([
        pa.array(np.concatenate(smallest)), pa.array(np.repeat(np.arange(len(nodes)), [len(n) for n in nodes])),
        pa.array(low[parent], mask=under), pa.array(np.concatenate(counts)), pa.array(children[node]),
        pa.array(leaves[node]), pa.array(saved[node]), pa.array(digests, pa.string()), pa.array(np.concatenate(last_words)),
        pa.array([keys.get(n) for n in node.tolist()], pa.binary()),
        pa.array([keys[p] if u and not r else None for p, u, r in zip(parent.tolist(), under, root)], pa.binary())], schema=NODE)


def pack_tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of sorted (path, members) blocks; all blocks of a path follow each other."""
    paths, open_key, turns, digest, count, first = Paths(), None, None, None, 0, 0
    for batch in batches:
        path, blocks = batch.column(0), batch.column(1)
        flat = np.stack([path.values.field(i).to_numpy(zero_copy_only=False) for i in range(3)], axis=1)
        values = blocks.values.to_numpy(zero_copy_only=False)
        for a, b, c, d in zip(path.offsets.to_numpy(), path.offsets.to_numpy()[1:], blocks.offsets.to_numpy(), blocks.offsets.to_numpy()[1:]):
            key = flat[a:b].tobytes()
            if key != open_key:
                if open_key is not None:
                    paths.add(turns, count, first, digest.hexdigest())
                    if paths.size >= TURNS_PER_TRIE:
                        yield trie_nodes(paths)
                        paths = Paths()
                open_key, turns, digest, count, first = key, flat[a:b].copy(), sha256(), 0, int(values[c])
            digest.update(("," * (count > 0) + ",".join(map(str, values[c:d].tolist()))).encode())
            count += int(d - c)
    if open_key is not None:
        paths.add(turns, count, first, digest.hexdigest())
        yield trie_nodes(paths)


def finish_upper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole counts of the merged upper nodes, which come deepest first."""
    below = defaultdict(lambda: np.zeros(3, np.int64))  # children, leaves and saved tokens of upper children
    for batch in batches:
        rows = batch.to_pylist()
        for row in rows:
            children, leaves, saved = map(int, below.pop(row["key"], np.zeros(3, np.int64))
                                          + [row["n_children"], row["n_leaves"], row["saved_tokens"]])
            leaves += children == 0
            saved += (row["n_convs"] - 1) * row["words"]
            row.update(n_children=children, n_leaves=leaves, saved_tokens=saved)
            if row["parent_key"] is not None:
                below[row["parent_key"]] += [1, leaves, saved]
        yield pa.RecordBatch.from_pylist(rows, schema=NODE)


def turn_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path) of every conversation: two hashes and the number of words of each turn, in order."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn = F.struct("turn", role.alias("role"), F.xxhash64(role, text).alias("a"),
                    F.xxhash64(F.lit(1), role, text).alias("b"), F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    return (rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(t["a"], t["b"], t["words"])).alias("path")))


def prefix_nodes(turns: DataFrame, folder: str, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the tree of ``turns`` (conv_id, turn, role, text).

    ``conversations`` may name further conversations (conv_id), which have no
    turns and end at the root. Columns: conv_id, the smallest member; depth;
    parent_conv_id, the parent's smallest member; n_convs, members; n_children;
    n_leaves, childless nodes from here down; saved_tokens, words that need no
    second pass from here down; ends_sha256, digest of the members that end here.
    Tries are written to ``folder``.
    """
    small_batches(turns.sparkSession)
    blocks = (turn_paths(turns, conversations)
              .groupBy("path", F.floor(F.col("conv_id") / MEMBERS_PER_BLOCK).alias("block"))
              .agg(F.array_sort(F.collect_list("conv_id")).alias("members")))
    nodes = stored(blocks.repartitionByRange("path").sortWithinPartitions("path", "block")
                   .select("path", "members").mapInArrow(pack_tries, NODE_DDL), f"{folder}/tries")
    merged = (nodes.where("key IS NOT NULL").groupBy("key", "parent_key", "depth", "words")
              .agg(F.min("conv_id").alias("conv_id"), F.max("ends_sha256").alias("ends_sha256"),
                   *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")))
              .withColumn("parent_conv_id", F.lit(None).cast("long")).select(NODE.names))
    # Two paths of each trie, so one task takes them; it holds the sums of a single level.
    upper = stored(merged.repartition(1).sortWithinPartitions(F.desc("depth")).mapInArrow(finish_upper, NODE_DDL), f"{folder}/upper")
    inner = nodes.where("key IS NULL")
    hanging = inner.where("parent_key IS NOT NULL").unionByName(upper).drop("parent_conv_id")
    parents = upper.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    return (inner.where("parent_key IS NULL").unionByName(hanging.join(parents, "parent_key", "left"))
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
