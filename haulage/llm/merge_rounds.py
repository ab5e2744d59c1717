"""Byte-level byte-pair encoding and decoding by rounds of merges over one flat array.

A vocabulary file of the tokenizers library lists the token pairs that merge,
first pair first. Texts are split into words by the file's pattern, and the
symbols of many distinct words lie one after the other in a single array. Each
round looks up all adjacent pairs by binary search in the sorted keys of the
list, finds every word's first-listed pair, merges it wherever it stands in the
word, and closes the gaps. Words without a listed pair leave the array.

Defined results: ids are those of the library without added special tokens,
truncation or padding. A special token's name inside a text is that token, as it
is for the library; ``special=False`` makes it ordinary text. A null or empty
text has no ids, and null ids decode to an empty text. Repeated rows are encoded
like any others; other columns of the table stay as they are.
"""

from __future__ import annotations

import json
import os
import re
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from haulage.llm.chunks import ChunkEncoder, IdCache
from haulage.llm.storage import SharedFile, built, small_batches, table

# The split pattern of byte-level vocabularies.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NONE = np.iinfo(np.int32).max


def byte_names() -> dict[str, int]:
    """The character that stands for each byte in token names: itself where it is visible, else one from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(256 + i): byte for i, byte in enumerate(hidden)}


class MergeRounds:
    """The vocabulary of a tokenizers file: its pairs, sorted by key, and the bytes of its tokens."""

    def __init__(self, vocabulary: bytes, special: bool = True):
        content = json.loads(vocabulary)
        model, added = content["model"], content["added_tokens"]
        names, of_name = model["vocab"], byte_names()
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        keys = np.array([names[a] << 32 | names[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([names[a + b] for a, b in pairs], np.int32)  # by rank
        self.of_byte = np.zeros(256, np.int32)
        for name, byte in of_name.items():
            self.of_byte[byte] = names[name]
        tokens = {i: bytes(of_name[c] for c in name) for name, i in names.items()}
        tokens |= {token["id"]: token["content"].encode() for token in added}
        self.tokens = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.special = {token["content"]: token["id"] for token in added} if special else {}
        self.cut = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")").split
        self.split = regex.compile(WORDS).findall
        self.words = IdCache(lambda words: self.merge([word.encode() for word in words]))
        self.chunks = ChunkEncoder(self.encode_chunks)

    def rank(self, ids: np.ndarray, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Place in the list of the pairs that start at ``at``; ``NONE`` if unlisted or across two words."""
        after = np.minimum(at + 1, len(ids) - 1)
        keys = ids[at].astype(np.int64) << 32 | ids[after]
        found = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        listed = (self.keys[found] == keys) & (word[at] == word[after]) & (after > at)
        return np.where(listed, self.ranks[found], NONE)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all words in order, number of ids of each)."""
        ids = self.of_byte[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        rank = self.rank(ids, word, np.arange(len(ids)))
        done_ids, done_words = [ids[:0]], [word[:0]]
        while len(ids):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            lengths = np.diff(starts, append=len(word))
            best = np.repeat(np.minimum.reduceat(rank, starts), lengths)
            over = best == NONE
            if over.any():
                done_ids.append(ids[over])
                done_words.append(word[over])
                ids, word, rank, best = ids[~over], word[~over], rank[~over], best[~over]
            hits = np.flatnonzero(rank == best)
            # Of overlapping hits, as in a run of one letter, every second merges.
            runs = np.flatnonzero(np.diff(hits, prepend=-2) > 1)
            place = np.arange(len(hits)) - np.repeat(runs, np.diff(runs, append=len(hits)))
            hits = hits[place % 2 == 0]
            ids[hits] = self.merged[rank[hits]]
            keep = np.ones(len(ids), bool)
            keep[hits + 1] = False
            ids, word, rank = ids[keep], word[keep], rank[keep]
            hits -= np.arange(len(hits))
            beside = np.concatenate([hits, hits[hits > 0] - 1])
            rank[beside] = self.rank(ids, word, beside)
        word = np.concatenate(done_words)
        return np.concatenate(done_ids)[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(words))

    def encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        self.words.trim()
        number = self.words.numbers.__getitem__
        ids, lengths = self.words.rows([list(map(number, self.split(chunk))) if chunk not in self.special else []
                                        for chunk in chunks])
        special = [i for i, chunk in enumerate(chunks) if chunk in self.special]
        if special:
            ids = np.insert(ids, np.cumsum(lengths)[special], [self.special[chunks[i]] for i in special])
            lengths[special] = 1
        return ids, lengths

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts in order, number of ids of each)."""
        parts = [self.cut(text or "") if self.special else [text or ""] for text in texts]
        found = [(np.zeros(0, np.int32), np.zeros(0, np.int64)), *self.chunks.groups([p for part in parts for p in part])]
        ids, lengths = (np.concatenate(x) for x in zip(*found))
        starts = np.cumsum([0, *map(len, parts)])[:-1]
        return ids, np.add.reduceat(lengths, starts) if len(texts) else lengths

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.tokens.__getitem__, ids.tolist())).decode(errors="replace")


def vocabulary_file(spark: SparkSession, path: str | None = None) -> SharedFile:
    """The vocabulary at ``path`` for all workers; by default the byte-level one in TOKENIZER_DIR."""
    return SharedFile(spark, path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def with_merged_ids(docs: DataFrame, vocabulary: SharedFile, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with the ids of column ``text`` in column ``ids`` (array of int)."""
    small_batches(docs.sparkSession)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        found, lengths = built(MergeRounds, vocabulary).encode(texts.to_pylist())
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), pa.array(found, pa.int32()))

    return docs.withColumn(ids, encode(F.col(text)))


def with_text_of_ids(docs: DataFrame, vocabulary: SharedFile, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """``docs`` with the text that column ``ids`` stands for in column ``text``, special tokens included."""
    small_batches(docs.sparkSession)

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        values, ends = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
        rounds = built(MergeRounds, vocabulary)
        return pa.array([rounds.decode(values[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.string())

    return docs.withColumn(text, decode(F.col(ids)))


@F.arrow_udf(StringType())
def packed_digest(lists: pa.Array) -> pa.Array:
    """SHA-256 of each list of ids as little-endian 32-bit integers."""
    values, ends = lists.values.to_numpy(zero_copy_only=False).astype("<u4"), lists.offsets.to_numpy()
    return pa.array([sha256(values[a:b].tobytes()).hexdigest() for a, b in zip(ends[:-1], ends[1:])])


def merged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of every document, and the text decoded from them, as counts and digests."""
    vocabulary = vocabulary_file(spark)
    docs = with_merged_ids(table(spark, tables_dir, "documents").select("doc_id", "text"), vocabulary)
    return with_text_of_ids(docs, vocabulary).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), packed_digest("token_ids").alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
