"""Groups of near-duplicate texts: a Jaccard join on word n-grams (shingles).

Two texts link when their sets of shingles overlap enough. Each set is ordered
from rare to frequent by counts over the whole corpus; linked sets must then
share a shingle within a short prefix of that order, so only prefixes are
joined. Pairs that meet are dropped by the sets' sizes (length filter), by the
places where the shared shingle stands (positional filter) and by how the whole
sets, suffixes included, spread over ranges of hash values (suffix filter). What is left is
verified once per pair on the texts.

Groups of copies can be huge, so their pairs are not all formed. Texts with equal
sets link, so one of them, with the smallest id, stands for all. First every such
text meets only the leader of each of its prefix shingles, the text with the
largest part of its set shared, and verified links
are merged into components. Then only pairs of different components meet:
within a shingle, the texts outside its largest component meet all others. No
link between components is missed, and links inside one add nothing to it. A
passage that texts quote has many shingles in the same texts; one of them is joined.

Defined results: null texts and texts without words have no shingles, link with
nothing and are their own component; a text of fewer than ``n`` words is one
shingle of them all. A text without an id links with nothing and has no component.
Rows that share an id should share the text; each of them gets the id's result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.llm.storage import discard, free_shuffles, run_folder, small_batches, stored, table

CELLS = 1 << 20  # counters for the frequency of shingles
MOST_WORDS = 500_000
BRIEF = 16  # numbers of 64 parities that go along with each shingle that is joined


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


_WORDS = WordHashes()


def shingles(text: str | None, n: int) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles."""
    words = (text or "").encode().lower().split()  # of bytes: ASCII letters and white space only
    if len(_WORDS) > MOST_WORDS:
        _WORDS.clear()
    hashes = np.fromiter(map(_WORDS.__getitem__, words), np.uint64, len(words))
    if not len(words):
        return hashes
    size = min(n, len(words))
    mixed = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        mixed = (mixed ^ hashes[k:len(words) - size + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def parities(found: np.ndarray, ranges: int = 0) -> np.ndarray:
    """For each of ``ranges`` ranges of hash values, or two to four times as many as hashes: whether it holds an odd number of them.

    The ranges are packed 64 to a number. Sets differ by at least as many
    members as ranges, and half as many ranges are the two halves' exclusive or.
    """
    if not ranges:
        ranges = 64
        while ranges < 2 * len(found):
            ranges *= 2
    odd = np.bincount((found % np.uint64(ranges)).astype(np.int64), minlength=ranges) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def differing(a: str, b: str) -> Column:
    """The least number of members in which two sets differ, by their parities (0 where their numbers of ranges are far apart)."""
    def halved(x: str, other: str) -> Column:
        half = F.floor(F.size(x) / 2).cast("int")
        folded = F.zip_with(F.slice(x, F.lit(1), half), F.slice(x, half + 1, half), lambda p, q: p.bitwiseXOR(q))
        return F.when(F.size(x) > F.size(other), folded).otherwise(F.col(x))

    apart = F.zip_with(halved(a, b), halved(b, a), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return F.coalesce(F.aggregate(apart, F.lit(0), lambda s, x: s + x), F.lit(0))


def profiles(docs: DataFrame, n: int) -> DataFrame:
    """Size, parities and digest of each document's set (doc_id, size, spread, brief, digest), and rows of size -1 that count shingles."""
    def profile(batches):
        counts = np.zeros(CELLS, np.int64)
        for batch in batches:
            sizes, spread, brief, digests, cells = [], [], [], [], [np.zeros(0, np.int64)]
            for text in batch.column(1).to_pylist():
                found = shingles(text, n)
                cells.append((found % np.uint64(CELLS)).astype(np.int64))
                sizes.append(len(found))
                spread.append(parities(found))
                brief.append(parities(found, 64 * BRIEF))
                digests.append(xxhash.xxh3_128_digest(found.tobytes()))
            counts += np.bincount(np.concatenate(cells), minlength=CELLS)
            yield row(batch.column(0), sizes, spread, brief, digests)
        yield row([None], [-1], [counts], [None], [None])

    def row(*columns):
        kinds = pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()
        return pa.RecordBatch.from_arrays([pa.array(c, k) if isinstance(c, list) else c for c, k in zip(columns, kinds)],
                                          ["doc_id", "size", "spread", "brief", "digest"])

    return docs.mapInArrow(profile, "doc_id long, size long, spread array<long>, brief array<long>, digest binary")


def copies(sizes: DataFrame) -> DataFrame:
    """(doc_id, original) for the documents whose set equals that of one with a smaller id; ``original`` is the smallest."""
    full = sizes.where("size > 0").select("doc_id", "digest")
    repeated = full.groupBy("digest").agg(F.min("doc_id").alias("original"), F.count(F.lit(1)).alias("texts")).where("texts > 1")
    return full.join(repeated, "digest").where("doc_id <> original").groupBy("doc_id").agg(F.min("original").alias("original"))


def prefixes(docs: DataFrame, n: int, least: tuple[int, int], counts: np.ndarray) -> DataFrame:
    """(doc_id, size, prefix): each set's rarest shingles, as many as a link needs at least one of."""
    shared = docs.sparkSession.sparkContext.broadcast(counts)

    def cut(batches):
        for batch in batches:
            sizes, rare = [], []
            for text in batch.column(1).to_pylist():
                found = shingles(text, n)
                order = np.lexsort((found, shared.value[(found % np.uint64(CELLS)).astype(np.int64)]))
                keep = len(found) - -(-len(found) * least[0] // least[1]) + 1 if len(found) else 0
                sizes.append(len(found))
                rare.append(found[order[:keep]].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(rare, pa.list_(pa.int64()))], ["doc_id", "size", "prefix"])

    return docs.mapInArrow(cut, "doc_id long, size long, prefix array<long>")


def may_link(a: str, b: str, least: tuple[int, int]) -> Column:
    """Length, positional and brief suffix filter for two sets that share a shingle at places ``at`` of their order."""
    size, at = [F.col(f"{s}.size") for s in (a, b)], [F.col(f"{s}.at") for s in (a, b)]
    most = 1 + F.least(*at) + F.least(*(s - p - 1 for s, p in zip(size, at)))
    total = size[0] + size[1]
    apart = sum(F.bit_count(F.col(f"{a}.brief{k}").bitwiseXOR(F.col(f"{b}.brief{k}"))) for k in range(BRIEF))
    return ((F.least(*size) * least[1] >= F.greatest(*size) * least[0]) & (most * sum(least) >= total * least[0])
            & ((total - apart) * sum(least) >= 2 * least[0] * total))


def between_components(met: DataFrame) -> DataFrame:
    """(shingle, largest) for the shingles in ``met`` (shingle, doc_id, label) whose texts have different labels.

    ``largest`` is the label of most of them. Shingles in the same texts would form the
    same pairs, so one stands for all; sums of hashes of the ids tell them.
    """
    sums = [f"sum{k}" for k in range(4)]
    hashes = [F.pmod(F.xxhash64("doc_id", F.lit(k)), F.lit(1 << 32)) for k in range(4)]
    parts = met.groupBy("shingle", "label").agg(F.count(F.lit(1)).alias("texts"), *(F.sum(h).alias(s) for h, s in zip(hashes, sums)))
    return (parts.groupBy("shingle").agg(F.max(F.struct("texts", "label")).alias("largest"), F.count(F.lit(1)).alias("labels"),
                                         *(F.sum(s).alias(s) for s in sums))
            .where("labels > 1").groupBy(*sums).agg(F.min(F.struct("shingle", "largest.label")).alias("first"))
            .select("first.shingle", F.col("first.label").alias("largest")))


def promising(pairs: DataFrame, sizes: DataFrame, least: tuple[int, int]) -> DataFrame:
    """The pairs (a, b) that pass the length filter and the suffix filter."""
    for side in "ab":
        pairs = pairs.join(sizes.select(F.col("doc_id").alias(side), F.col("size").alias(f"size_{side}"),
                                        F.col("spread").alias(f"spread_{side}")), side)
    total = F.col("size_a") + F.col("size_b")
    alike = F.least("size_a", "size_b") * least[1] >= F.greatest("size_a", "size_b") * least[0]
    return pairs.where(alike & ((total - differing("spread_a", "spread_b")) * sum(least) >= 2 * least[0] * total)).select("a", "b")


def verified(pairs: DataFrame, docs: DataFrame, n: int, least: tuple[int, int], together: int = 200) -> DataFrame:
    """The links among distinct ``pairs`` (a, b), told from the texts.

    The pairs of one ``a`` are compared in lots of about ``together``, so that its
    text moves once per lot, and a text in very many pairs is spread over tasks.
    """
    lots = pairs.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / together).alias("lots"))
    dealt = pairs.join(lots, "a").select("a", F.pmod(F.xxhash64("b"), "lots").alias("lot"), "b")
    wanted = dealt.union(dealt.select("a", "lot", "a").distinct())
    # By the same plan at every size.
    rows = (wanted.hint("merge").join(docs.toDF("b", "text"), "b").select("a", "lot", "b", "text")
            .repartition("a", "lot").sortWithinPartitions("a", "lot", F.col("a") != F.col("b")))

    def check(batches):
        lot = first = None
        for batch in batches:
            keep = []
            for a, number, b, text in zip(*(column.to_pylist() for column in batch.columns)):
                found = shingles(text, n)
                if lot != (a, number):  # its first row holds the text of a itself
                    lot, first = (a, number), found
                common = len(np.intersect1d(first, found, assume_unique=True))
                keep.append(a != b and least[1] * common >= least[0] * (len(first) + len(found) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return rows.mapInArrow(check, "a long, b long")


def components(links: DataFrame, folder: str) -> DataFrame:
    """(doc_id, label) for every document in ``links`` (a, b); the label is the component's smallest id.

    In each round all nodes take the smallest label next to them and the links
    are redrawn between labels, until none joins two different ones.
    """
    links = stored(links.where("a <> b").distinct(), f"{folder}/links-0")
    labels, number = None, 0
    while labels is None or not links.isEmpty():
        number += 1
        ways = links.union(links.select("b", "a"))
        step = stored(ways.groupBy("a").agg(F.least("a", F.min("b")).alias("to")), f"{folder}/step-{number}")
        if labels is None:
            labels = step.toDF("doc_id", "label")
        else:
            moved = labels.join(step.toDF("label", "to"), "label", "left")
            labels = stored(moved.select("doc_id", F.coalesce("to", "label").alias("label")), f"{folder}/labels-{number}")
        redrawn = links.join(step.toDF("a", "new_a"), "a").join(step.toDF("b", "new_b"), "b").select(
            F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
        links = stored(redrawn.where("a <> b").distinct(), f"{folder}/links-{number}")
    return labels


def near_duplicates(docs: DataFrame, folder: str, n: int = 5, least: tuple[int, int] = (80, 100)) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    ``least`` is the smallest Jaccard similarity of a link, as a fraction.
    """
    small_batches(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = stored(profiles(docs, n), f"{folder}/profiles")
    every, docs = found.where("size >= 0"), docs.where("doc_id IS NOT NULL")
    sizes = every.where("doc_id IS NOT NULL")
    # As many numbers for any corpus.
    cells = found.where("size < 0").select(F.posexplode("spread")).groupBy("pos").agg(F.sum("col").alias("count")).toArrow()
    counts = np.zeros(CELLS, np.int64)
    counts[cells["pos"].to_numpy()] = cells["count"].to_numpy()

    equal = stored(copies(sizes), f"{folder}/copies")
    rare = stored(prefixes(docs, n, least, counts).join(equal, "doc_id", "left_anti"), f"{folder}/prefixes").select(
        "doc_id", "size", F.posexplode("prefix").alias("at", "shingle"))
    shared = rare.groupBy("shingle").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1").select("shingle")
    met = stored(rare.join(shared, "shingle"), f"{folder}/met")
    discard(docs.sparkSession, f"{folder}/prefixes")
    free_shuffles(docs.sparkSession)
    # An edited copy has shingles of its own, so the text with the largest shared part is nearest to all others.
    central = met.groupBy("doc_id").agg((F.count(F.lit(1)) / F.first("size")).alias("part"))
    leaders = (met.select("shingle", "doc_id").join(central, "doc_id").groupBy("shingle")
               .agg(F.max(F.struct("part", (-F.col("doc_id")).alias("back"))).alias("best")).select("shingle", (-F.col("best.back")).alias("leader")))
    first = (met.join(leaders, "shingle").where("doc_id <> leader")
             .select(F.col("leader").alias("a"), F.col("doc_id").alias("b")).distinct())
    first = stored(promising(first, sizes, least), f"{folder}/first-pairs")
    free_shuffles(docs.sparkSession)
    links = stored(verified(first, docs, n, least), f"{folder}/first")
    free_shuffles(docs.sparkSession)
    labels = components(links, f"{folder}/first-components")

    brief = [F.col("brief")[k].alias(f"brief{k}") for k in range(BRIEF)]
    own = F.struct("size", "doc_id", "at", "label", *(f"brief{k}" for k in range(BRIEF))).alias("own")
    known = sizes.join(labels, "doc_id", "left").select("doc_id", F.coalesce("label", "doc_id").alias("label"), *brief)
    chosen = between_components(met.join(known.select("doc_id", "label"), "doc_id"))
    mixed = stored(met.join(chosen, "shingle").join(known, "doc_id").select("shingle", "largest", own), f"{folder}/mixed")
    others = mixed.where("own.label <> largest").select("shingle", F.col("own").alias("other"))
    second = (mixed.join(others, "shingle").where("own.label <> other.label")
              .where((F.col("own.label") == F.col("largest")) | (F.col("own.doc_id") < F.col("other.doc_id")))
              .where(may_link("own", "other", least))
              .select(F.least("own.doc_id", "other.doc_id").alias("a"), F.greatest("own.doc_id", "other.doc_id").alias("b")).distinct())
    second = stored(promising(second, sizes, least), f"{folder}/second-pairs")
    for name in ("met", "mixed"):
        discard(docs.sparkSession, f"{folder}/{name}")
    free_shuffles(docs.sparkSession)
    more = stored(verified(second, docs, n, least), f"{folder}/second")
    if not more.isEmpty():
        labels = components(labels.toDF("b", "a").select("a", "b").union(more), f"{folder}/components")
    originals = every.select("doc_id", "size").join(equal, "doc_id", "left").withColumn("original", F.coalesce("original", "doc_id"))
    return originals.join(labels.toDF("original", "label"), "original", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("label", "original").alias("component_id"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles are at least 0.85 alike."""
    return near_duplicates(table(spark, tables_dir, "documents"), run_folder(spark, "near-duplicates"), n=4, least=(85, 100))
