"""Byte-level byte-pair encoding and decoding in batches of padded matrices.

The ranks of a vocabulary say which byte strings are tokens and in which order
they merge. The pieces of a text that the split pattern finds are encoded
separately: a piece starts as one token per byte, and the adjacent pair with
the lowest rank, the leftmost of equals, merges until no pair is a token.

Distinct pieces of similar length are the rows of one matrix. In each round
every unfinished row merges its best pair, found by a hashed lookup that is
repeated only beside the merge, and drops one column; finished rows leave the
matrix. Pieces over ``LONGEST_ROW`` bytes take the same merges from a heap, as a
row's work grows with the square of its length.

Defined results: a null or empty text has no ids; no id is special, so the
names of special tokens are ordinary text; decoding returns the text's bytes.
"""

from __future__ import annotations

import base64
import heapq
import os
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.llm.chunks import ChunkEncoder, IdCache, gathered
from haulage.llm.storage import SharedFile, built, small_batches, table

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
NONE = np.iinfo(np.int32).max
LONGEST_ROW = 256


class PairTable:
    """Open-addressing hash table from two adjacent token ids to the id of their merge."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        keys = left.astype(np.int64) << 32 | right
        self.bits = max(4, int(len(keys) * 4).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.values = np.full(1 << self.bits, NONE, np.int32)
        self.probes = 0
        while len(keys):
            slot = self.slots(keys) + self.probes & (1 << self.bits) - 1
            free = np.flatnonzero(self.keys[slot] == -1)
            _, first = np.unique(slot[free], return_index=True)
            put = free[first]
            self.keys[slot[put]], self.values[slot[put]] = keys[put], merged[put]
            keys, merged = np.delete(keys, put), np.delete(merged, put)
            self.probes += 1

    def slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merged ids, ``NONE`` where the pair is no token or has a padded side (-1)."""
        keys = left.astype(np.int64) << 32 | right
        keys[(left < 0) | (right < 0)] = -2
        slot = self.slots(keys)
        found = np.full(keys.shape, NONE, np.int32)
        for step in range(self.probes):
            at = slot + step & (1 << self.bits) - 1
            hit = self.keys[at] == keys
            found[hit] = self.values[at[hit]]
        return found


class BytePairs:
    """A vocabulary read from the text of a rank file (base64 token and rank per line)."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        lines = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.split = regex.compile(pattern).findall
        self.of_byte = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        get = self.ranks.get
        pairs = [(a, b, rank) for token, rank in self.ranks.items() for cut in range(1, len(token))
                 if (a := get(token[:cut])) is not None and (b := get(token[cut:])) is not None]
        self.pairs = PairTable(*np.array(pairs, np.int64).reshape(-1, 3).T)
        self.pieces = IdCache(lambda pieces: self.encode_pieces([p.encode() for p in pieces]))
        self.chunks = ChunkEncoder(self.encode_chunks)

    def encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        self.pieces.trim()
        number = self.pieces.numbers.__getitem__
        return self.pieces.rows([list(map(number, self.split(chunk))) for chunk in chunks])

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all pieces in order, number of ids of each)."""
        size = np.array([len(p) for p in pieces], np.int64)
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []  # piece numbers, ids, lengths
        low = 0
        for high in (4, 8, 12, 16, 24, 32, 64, 128, LONGEST_ROW):
            rows = np.flatnonzero((size > low) & (size <= high))
            for part in np.array_split(rows, len(rows) * high // 2_000_000 + 1):
                if len(part):
                    found.append((part, *self.merge_rows([pieces[i] for i in part], high)))
            low = high
        for i in np.flatnonzero(size > LONGEST_ROW):
            ids = self.merge_long(pieces[i])
            found.append((np.array([i]), ids, np.array([len(ids)])))
        if not found:
            return np.zeros(0, np.int32), np.zeros(len(pieces), np.int64)
        number, ids, lengths = (np.concatenate(x) for x in zip(*found))
        starts = np.cumsum(lengths) - lengths
        order = np.argsort(number)
        out = np.zeros(len(pieces), np.int64)
        out[number] = lengths
        return gathered(ids, starts[order], lengths[order]), out

    def merge_rows(self, pieces: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
        data = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(-1, width)
        size = np.array([len(p) for p in pieces])
        ids = np.where(np.arange(width) < size[:, None], self.of_byte[data], -1)
        rank = self.pairs.find(ids[:, :-1], ids[:, 1:])
        out = np.full(ids.shape, -1, np.int32)
        row = np.arange(len(ids))  # the pieces still in the matrix
        while len(row):
            best = rank.argmin(1) if rank.shape[1] else np.zeros(len(row), np.int64)
            merged = rank[np.arange(len(row)), best] if rank.shape[1] else np.full(len(row), NONE)
            done = merged == NONE
            if done.any():
                out[row[done], :ids.shape[1]] = ids[done]
                row, ids, rank, best, merged = (x[~done] for x in (row, ids, rank, best, merged))
            if not len(row):
                break
            n, w = ids.shape
            at = np.arange(n)
            ids[at, best] = merged
            ids = ids[np.arange(w) != best[:, None] + 1].reshape(n, w - 1)
            rank = rank[np.arange(w - 1) != best[:, None]].reshape(n, w - 2)
            for side in (best - 1, best):  # only pairs beside the merge have changed
                ok = np.flatnonzero((side >= 0) & (side < w - 2))
                rank[ok, side[ok]] = self.pairs.find(ids[ok, side[ok]], ids[ok, side[ok] + 1])
        return out[out >= 0], (out >= 0).sum(1)

    @cached_property
    def merges(self) -> dict[int, int]:
        used = self.pairs.keys >= 0
        return dict(zip(self.pairs.keys[used].tolist(), self.pairs.values[used].tolist()))

    def merge_long(self, piece: bytes) -> np.ndarray:
        ids = self.of_byte[np.frombuffer(piece, np.uint8)].tolist()
        after = [*range(1, len(ids)), -1]
        before = [*range(-1, len(ids) - 1)]
        get = self.merges.get
        heap = [(m, i, ids[i], ids[i + 1]) for i in range(len(ids) - 1)
                if (m := get(ids[i] << 32 | ids[i + 1])) is not None]
        heapq.heapify(heap)
        while heap:
            merged, i, left, right = heapq.heappop(heap)
            j = after[i] if ids[i] == left else -1
            if j < 0 or ids[j] != right:
                continue  # a neighbour has merged since
            ids[i], ids[j] = merged, -1
            after[i] = k = after[j]
            if k >= 0:
                before[k] = i
                if (m := get(merged << 32 | ids[k])) is not None:
                    heapq.heappush(heap, (m, i, merged, ids[k]))
            h = before[i]
            if h >= 0 and (m := get(ids[h] << 32 | merged)) is not None:
                heapq.heappush(heap, (m, h, ids[h], merged))
        return np.array([i for i in ids if i >= 0], np.int32)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts in order, number of ids of each)."""
        found = [(np.zeros(0, np.int32), np.zeros(0, np.int64)), *self.chunks.groups(texts)]
        ids, lengths = zip(*found)
        return np.concatenate(ids), np.concatenate(lengths)

    @cached_property
    def token_bytes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(bytes of all tokens, start of each, length of each), by id."""
        size = np.zeros(max(self.ranks.values()) + 1, np.int64)
        for token, rank in self.ranks.items():
            size[rank] = len(token)
        joined = b"".join(sorted(self.ranks, key=self.ranks.get))
        return np.frombuffer(joined, np.uint8), np.cumsum(size) - size, size

    def decode(self, ids: np.ndarray) -> bytes:
        data, starts, lengths = self.token_bytes
        return gathered(data, starts[ids], lengths[ids]).tobytes()


def rank_file(spark: SparkSession, path: str | None = None) -> SharedFile:
    """The rank file at ``path`` for all workers; by default that for many languages in TOKENIZER_DIR."""
    return SharedFile(spark, path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def with_token_ids(docs: DataFrame, ranks: SharedFile, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with the ids of column ``text`` in column ``ids`` (array of int)."""
    small_batches(docs.sparkSession)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        found, lengths = built(BytePairs, ranks).encode(texts.to_pylist())
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), pa.array(found))

    return docs.withColumn(ids, encode(F.col(text)))


def with_decoded_bytes(docs: DataFrame, ranks: SharedFile, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that column ``ids`` stands for in column ``decoded``; null ids give none."""
    small_batches(docs.sparkSession)

    @F.arrow_udf("binary")
    def decode(lists: pa.Array) -> pa.Array:
        values, ends = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
        pairs = built(BytePairs, ranks)
        return pa.array([pairs.decode(values[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.binary())

    return docs.withColumn(decoded, decode(F.col(ids)))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of every document, and the text decoded from them, as counts and digests."""
    ranks = rank_file(spark)
    docs = with_token_ids(table(spark, tables_dir, "documents").select("doc_id", "text"), ranks)
    return with_decoded_bytes(docs, ranks).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
