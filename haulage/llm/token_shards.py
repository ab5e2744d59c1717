"""Token ids of a corpus in shard files that are wavelet matrices.

A wavelet matrix keeps a sequence of n ids as one plane of n bits for each bit
of an id. Each plane is stored in compressed blocks with the number of ones
before every block, so one file answers, without unpacking it as a whole:

* which id stands at a place (``access``),
* how often an id occurs before a place (``rank``),
* where its k-th occurrence is (``select``),

and also gives back all ids in order (``ids``). Shards follow each other in the
order of document ids; a shard knows its documents and their lengths.
Defined results: null and empty texts have no ids but the end id; rows with the
same document id all stay, next to each other; those without id come first.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulage.llm.chunks import WHITE_RUN, ChunkEncoder, IdCache
from haulage.llm.storage import (SharedFile, built, new_file, one_task_each, open_file, run_folder, small_batches,
                                 stored, table)

BLOCK = 1 << 18  # bits
SHARD_TOKENS = 8_000_000
# Cuts texts only where the byte-level vocabularies do: words, stops and commas, and line ends
# stand alone before each other; anything else stays whole up to the next space.
PARTS = re.compile(r" ?[^\W\d_]++(?=[ .,\n]|\Z)|[.,]++(?=[^\W_]|[ \n]|\Z)|\n+(?=\n\S| |\Z)|\n(?=\S)| ?[^ ]+")
NO_DOCUMENT = np.iinfo(np.int64).min  # stands for a null document id in a shard


class TextEncoder:
    """Ids by the tokenizers library; the names of special tokens are ordinary text."""

    def __init__(self, vocabulary: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(vocabulary.decode())
        self.tokenizer.encode_special_tokens = True
        # A byte-level token's name has a character for each of its bytes.
        names = self.tokenizer.get_vocab(with_added_tokens=True)
        self.sizes = np.zeros(max(names.values()) + 1, np.int64)
        self.sizes[list(names.values())] = [len(name) for name in names]
        self.parts = IdCache(self.encode_parts)
        self.chunks = ChunkEncoder(self.encode_chunks)

    def encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        self.parts.trim()
        parts: list[str] = []
        for group in joinable(chunks):
            text = "".join(group)
            parts += group if WHITE_RUN.search(text) else PARTS.findall(text)
        numbers = np.fromiter(map(self.parts.numbers.__getitem__, parts), np.int64, len(parts))
        ends = np.cumsum([len(chunk) for chunk in chunks])
        sizes = np.searchsorted(np.cumsum([len(part) for part in parts]), ends, "right")
        return self.parts.flat(numbers, np.diff(sizes, prepend=0))

    def encode_parts(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of each string. Calls cost more than short texts do, so joinable strings go in
        together; byte counts tell their ids apart."""
        texts = ["".join(group) for group in joinable(parts)]
        ids = np.concatenate([np.array(e.ids, np.int32)
                              for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)])
        ends = np.cumsum([len(part.encode()) for part in parts])
        tokens = np.searchsorted(np.cumsum(self.sizes[ids]), ends, "right")
        return ids, np.diff(tokens, prepend=0)


def joinable(strings: list[str], most: int = 1000) -> Iterator[list[str]]:
    """Runs of strings that no token crosses when joined: all but the first start with one space and a word or sign."""
    apart = [i for i, s in enumerate(strings) if i % most == 0 or s[:1] != " " or not s[1:2].strip()]
    for start, end in zip(apart, [*apart[1:], len(strings)]):
        yield strings[start:end]


def write_shard(out, ids: np.ndarray, documents: np.ndarray, lengths: np.ndarray) -> None:
    """Write ``ids`` plane by plane, then the directory of blocks and documents."""
    levels = max(1, int(ids.max(initial=0)).bit_length())
    ids = ids.astype(np.uint16 if levels <= 16 else np.uint32)
    blocks, ones, zeros, at = [], [], [], 0
    for shift in range(levels - 1, -1, -1):
        bits = (ids >> shift & 1).astype(bool)
        total = 0
        for start in range(0, len(bits), BLOCK):
            data = pa.compress(np.packbits(bits[start:start + BLOCK]).tobytes(), codec="zstd", asbytes=True)
            out.write(data)
            blocks.append(at)
            ones.append(total)
            at += len(data)
            total += int(np.count_nonzero(bits[start:start + BLOCK]))
        zeros.append(len(bits) - total)
        ids = np.concatenate([ids.take(np.flatnonzero(~bits)), ids.take(np.flatnonzero(bits))])
    arrays = [np.array(a, np.int64) for a in ([*blocks, at], ones, zeros, documents, lengths)]
    packed = [zlib.compress(a.tobytes(), 1) for a in arrays]
    footer = json.dumps({"n": len(ids), "levels": levels, "arrays": [len(p) for p in packed]}).encode()
    out.write(b"".join(packed) + footer + len(footer).to_bytes(8, "little"))


class Shard:
    """An open shard file; blocks are read when needed and the latest ones are kept."""

    def __init__(self, file, most_blocks: int = 64):
        self.file, self.most_blocks = file, most_blocks
        size = file.size()
        length = int.from_bytes(file.read_at(8, size - 8), "little")
        info = json.loads(file.read_at(length, size - 8 - length))
        self.n, self.levels = info["n"], info["levels"]
        at, arrays = size - 8 - length - sum(info["arrays"]), []
        for packed in info["arrays"]:
            arrays.append(np.frombuffer(zlib.decompress(file.read_at(packed, at)), np.int64))
            at += packed
        self.places, ones, self.zeros, self.documents, self.lengths = arrays
        self.ones = ones.reshape(self.levels, -1)
        self.kept: dict[tuple[int, int], np.ndarray] = {}

    def bits(self, level: int, block: int) -> np.ndarray:
        if (level, block) not in self.kept:
            number = level * self.ones.shape[1] + block
            start, end = self.places[number:number + 2].tolist()
            count = min(BLOCK, self.n - block * BLOCK)
            data = pa.decompress(self.file.read_at(end - start, start), (count + 7) // 8, "zstd", asbytes=True)
            if len(self.kept) >= self.most_blocks:
                self.kept.pop(next(iter(self.kept)))
            self.kept[level, block] = np.unpackbits(np.frombuffer(data, np.uint8), count=count)
        return self.kept[level, block]

    def ones_before(self, level: int, place: int) -> int:
        block, rest = divmod(place, BLOCK)
        if not rest:  # also the end of the last block
            return int(self.ones[level, block]) if block < self.ones.shape[1] else self.n - int(self.zeros[level])
        return int(self.ones[level, block]) + int(np.count_nonzero(self.bits(level, block)[:rest]))

    def access(self, place: int) -> int:
        """The id at ``place``."""
        if not 0 <= place < self.n:
            raise IndexError(place)
        value = 0
        for level in range(self.levels):
            bit = int(self.bits(level, place // BLOCK)[place % BLOCK])
            ones = self.ones_before(level, place)
            place = int(self.zeros[level]) + ones if bit else place - ones
            value = value << 1 | bit
        return value

    def span(self, token: int, start: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` in [start, end) stand below the last plane."""
        if token >> self.levels:
            return 0, 0
        for level in range(self.levels):
            low, high = self.ones_before(level, start), self.ones_before(level, end)
            if token >> self.levels - 1 - level & 1:
                start, end = int(self.zeros[level]) + low, int(self.zeros[level]) + high
            else:
                start, end = start - low, end - high
        return start, end

    def rank(self, token: int, place: int) -> int:
        """How often ``token`` occurs before ``place``."""
        start, end = self.span(token, 0, place)
        return end - start

    def select(self, token: int, k: int) -> int:
        """The place of the occurrence of ``token`` that ``k`` others precede."""
        start, end = self.span(token, 0, self.n)
        if not 0 <= k < end - start:
            raise IndexError(k)
        place = start + k
        for level in range(self.levels - 1, -1, -1):
            bit = token >> self.levels - 1 - level & 1
            nth = place - int(self.zeros[level]) if bit else place
            before = self.ones[level] if bit else np.arange(self.ones.shape[1]) * BLOCK - self.ones[level]
            block = int(np.searchsorted(before, nth, "right")) - 1
            place = block * BLOCK + int(np.flatnonzero(self.bits(level, block) == bit)[nth - before[block]])
        return place

    def ids(self) -> np.ndarray:
        """All ids in order."""
        values = np.zeros(self.n, np.uint16 if self.levels <= 16 else np.uint32)
        for level in range(self.levels - 1, -1, -1):
            parts = [self.bits(level, block) for block in range(self.ones.shape[1])]
            bits = np.concatenate(parts).astype(bool) if parts else np.zeros(0, bool)
            above, zeros = np.empty_like(values), int(self.zeros[level])
            above[np.flatnonzero(~bits)] = values[:zeros]
            above[np.flatnonzero(bits)] = values[zeros:] | values.dtype.type(1 << self.levels - 1 - level)
            values = above
        return values.astype(np.uint32)


def write_shards(docs: DataFrame, vocabulary: SharedFile, folder: str, end_id: int) -> DataFrame:
    """Encode ``docs`` (doc_id, text) in id order into shard files below ``folder``.

    Returns one row per shard: ``uri``, ``tokens`` and ``start``, the number of
    ids in all shards before it.
    """
    small_batches(docs.sparkSession)

    def groups(batches) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        encoder = built(TextEncoder, vocabulary).chunks
        for batch in batches:
            documents = batch.column(0).fill_null(NO_DOCUMENT).to_numpy()
            for ids, lengths in encoder.groups(batch.column(1).to_pylist()):
                ids = np.insert(ids, np.cumsum(lengths), end_id).astype(np.uint32)
                yield ids, documents[:len(lengths)], lengths + 1
                documents = documents[len(lengths):]

    def write(batches):
        held, number = [], 0
        rest = groups(batches)
        while True:
            group = next(rest, None)
            if group:
                held.append(group)
            if held and (group is None or sum(len(g[0]) for g in held) >= SHARD_TOKENS):
                ids, documents, lengths = map(np.concatenate, zip(*held))
                uri, out = new_file(folder, ".wavelet")
                with out:
                    write_shard(out, ids, documents, lengths)
                yield pa.RecordBatch.from_pydict({"uri": [uri], "first_doc": [int(documents[0])],
                                                  "number": [number], "tokens": [len(ids)]})
                held, number = [], number + 1
            if group is None:
                return

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    shards = stored(ordered.mapInArrow(write, "uri string, first_doc long, number long, tokens long"), f"{folder}/shards")
    # One row per shard file, so this order over all of them is small.
    before = Window.orderBy("first_doc", "number").rowsBetween(Window.unboundedPreceding, -1)
    return shards.select("uri", "tokens", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))


def read_documents(shards: DataFrame) -> DataFrame:
    """Documents as the shard files hold them: place, number of ids and their checksum."""
    small_batches(shards.sparkSession)

    def read(batches):
        for batch in batches:
            for uri, start in zip(*(batch.column(c).to_pylist() for c in ("uri", "start"))):
                with open_file(uri) as file:
                    shard = Shard(file)
                    ids = memoryview(shard.ids().astype("<u4")).cast("B")
                    ends = np.cumsum(shard.lengths)
                    starts = ends - shard.lengths
                    sums = [zlib.crc32(ids[4 * a:4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
                    documents = pa.array(shard.documents, mask=shard.documents == NO_DOCUMENT)
                    yield pa.RecordBatch.from_arrays(
                        [documents, pa.array(start + starts), pa.array(shard.lengths), pa.array(sums, pa.int64())],
                        ["doc_id", "start", "n_tokens", "ids_crc32"])

    return one_task_each(shards.select("uri", "start")).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ids of every document to shard files and report the documents as read back."""
    vocabulary = SharedFile(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    folder = run_folder(spark, "token-shards")
    return read_documents(write_shards(table(spark, tables_dir, "documents"), vocabulary, folder, end_id=2))
