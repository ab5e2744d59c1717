"""Exact nearest vectors by inner product, with vector-approximation files.

Vectors are kept in blocks, in files. Beside the exact vectors, a block has one
byte per component: the number of the cell between the component's least and
greatest value. For a query, the cells give an upper and a lower bound of every
score in the block. Only vectors whose upper bound reaches the k-th best score
so far are read and scored exactly. Every block of queries meets every block of
vectors, a fixed number of parts of them side by side. A part is gone through
block by block and leaves k rows per query, from which the overall best are
ranked, so what is shuffled grows with the vectors and not with their square.

Components are scaled and rounded down to whole numbers, so scores are exact and
ties are real; they go to the smaller id. Defined results: vectors that are
null, empty, hold a null or non-finite component, or one that does not fit 32
bits after scaling take no part; only vectors of the same length are compared.
A query never finds rows with its own id; if its id repeats, the least vector
is the query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulage.llm.storage import new_file, open_file, run_folder, small_batches, stored, table

SLAB = 256  # exact vectors that are read at once
PARTS = 16  # parts of the vectors; a query gets k rows from each
COMPONENTS = 2**23  # components of exact vectors that are multiplied at once


def scaled(batch: pa.RecordBatch, scale: float) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """(ids, whole-number vectors) of the usable rows, by length of vector."""
    found: dict[int, list] = {}
    for key, vector in zip(batch.column(0).to_pylist(), batch.column(1)):
        if key is None or not vector.is_valid or not len(vector.values) or vector.values.null_count:
            continue
        whole = np.floor(vector.values.to_numpy(zero_copy_only=False).astype(np.float64) * scale)
        if np.isfinite(whole).all() and np.abs(whole).max() < 2**31:
            found.setdefault(len(whole), []).append((key, whole))
    return {dim: (np.array([k for k, _ in rows], np.int64), np.array([v for _, v in rows], np.int64))
            for dim, rows in found.items()}


def approximation_blocks(vectors: DataFrame, folder: str, scale: float) -> DataFrame:
    """Write (id, vector) rows to files of exact vectors and of cells; returns a row for each block."""
    def write(batches):
        for batch in batches:
            for dim, (ids, exact) in scaled(batch, scale).items():
                uri, out = new_file(folder, ".vectors")
                with out:
                    out.write(exact.astype("<i4").tobytes())
                low = exact.min(0).astype(np.float64)
                step = (exact.max(0) - low) / 255
                cells = np.rint((exact - low) / np.where(step > 0, step, 1)).astype(np.uint8)
                cells_uri, out = new_file(folder, ".cells")
                with out:
                    out.write(b"".join(part.tobytes() for part in (ids.astype("<i8"), low, step, cells)))
                yield pa.RecordBatch.from_pydict({"dim": [dim], "n": [len(ids)], "uri": [uri], "cells_uri": [cells_uri]})

    return stored(vectors.mapInArrow(write, "dim long, n long, uri string, cells_uri string"), f"{folder}/blocks")


def query_blocks(queries: DataFrame, folder: str, scale: float) -> DataFrame:
    """Write (id, vector) rows to files of queries; returns a row for each block."""
    def write(batches):
        for batch in batches:
            for dim, (ids, exact) in scaled(batch, scale).items():
                uri, out = new_file(folder, ".queries")
                with out:
                    out.write(ids.astype("<i8").tobytes() + exact.astype("<i4").tobytes())
                yield pa.RecordBatch.from_pydict({"dim": [dim], "n_queries": [len(ids)], "queries_uri": [uri]})

    return stored(queries.mapInArrow(write, "dim long, n_queries long, queries_uri string"), f"{folder}/queries")


def read_queries(uri: str, n: int, dim: int):
    """(ids, vectors) of a block of queries."""
    with open_file(uri) as source:
        data = source.read()
    return np.frombuffer(data, "<i8", n), np.frombuffer(data, "<i4", n * dim, 8 * n).reshape(n, dim)


def read_cells(uri: str, n: int, dim: int):
    """(ids, low, step, cells) of a block."""
    with open_file(uri) as source:
        data = source.read()
    low, step = np.frombuffer(data, "<f8", 2 * dim, 8 * n).reshape(2, dim)
    return np.frombuffer(data, "<i8", n), low, step, np.frombuffer(data, np.uint8, n * dim, 8 * n + 16 * dim).reshape(n, dim)


class ExactVectors:
    """Vectors of a file, read in slabs when first needed."""

    def __init__(self, uri: str, n: int, dim: int):
        self.uri, self.file = uri, None
        self.values = np.zeros((n, dim), np.int32)
        self.have = np.zeros(-(-n // SLAB), bool)

    def take(self, rows: np.ndarray) -> np.ndarray:
        for slab in np.unique(rows // SLAB).tolist():
            if not self.have[slab]:
                self.file = self.file or open_file(self.uri)
                part = self.values[slab * SLAB:(slab + 1) * SLAB]
                part[:] = np.frombuffer(self.file.read_at(part.nbytes, slab * SLAB * part.shape[1] * 4), "<i4").reshape(part.shape)
                self.have[slab] = True
        return self.values[rows].astype(np.int64)

    def close(self) -> None:
        if self.file:
            self.file.close()


class BestRows:
    """The ``k`` best rows found so far for each query of a block."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int):
        self.query_ids, self.queries, self.k = query_ids, queries.astype(np.int64), k
        self.rough, self.sizes = queries.astype(np.float32), np.abs(queries.astype(np.float64))
        self.query, self.ids, self.scores = (np.zeros(0, np.int64) for _ in range(3))
        self.least = np.full(len(queries), -np.inf)  # k-th best score, once there are k

    def add_block(self, ids, low, step, cells, exact: ExactVectors) -> None:
        middle = low + cells * step
        # Half a cell on either side, and room for rounding in the estimates themselves.
        rounding = (middle.shape[1] + 8) * 2.0**-23
        slack = self.sizes @ (step / 2) + self.sizes @ np.abs(middle).max(0) * rounding + 1e-6
        about = self.rough @ middle.astype(np.float32).T
        least = self.least
        if len(ids) > self.k and np.isinf(least).any():
            # At least k rows score no less than the k-th greatest lower bound; a query's own rows do not count.
            others = np.where(self.query_ids[:, None] == ids, np.float32(-np.inf), about)
            least = np.maximum(least, np.partition(others, -self.k, axis=1)[:, -self.k] - slack)
        # Rounded down, as the estimates are compared in their own precision.
        bar = np.nextafter((least - slack).astype(np.float32), np.float32(-np.inf))
        query, row = np.nonzero(about >= bar[:, None])
        other = self.query_ids[query] != ids[row]
        query, row = query[other], row[other]
        size = max(1, COMPONENTS // cells.shape[1])
        for at in range(0, len(row), size):
            self.add_rows(query[at:at + size], row[at:at + size], ids, exact)

    def add_rows(self, query, row, ids, exact: ExactVectors) -> None:
        scores = np.einsum("ij,ij->i", exact.take(row), self.queries[query])
        query, found, scores = (np.concatenate(pair) for pair in ((self.query, query), (self.ids, ids[row]), (self.scores, scores)))
        order = np.lexsort((found, -scores, query))
        query, found, scores = query[order], found[order], scores[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        kept = rank < self.k
        last = rank == self.k - 1
        self.least[query[last]] = scores[last]
        self.query, self.ids, self.scores = query[kept], found[kept], scores[kept]


def best_of_parts(vectors: DataFrame, queries: DataFrame, folder: str, k: int, scale: float) -> DataFrame:
    """The ``k`` best rows of each part of ``vectors`` for each row of ``queries``."""
    small_batches(vectors.sparkSession, 4096)
    blocks = approximation_blocks(vectors, folder, scale)
    key, vector = queries.columns
    wanted = query_blocks(queries.groupBy(key).agg(F.min(vector).alias(vector)), folder, scale)
    # Rows only name blocks; tasks read these from their files, one at a time.
    parts = (blocks.groupBy("dim", F.pmod(F.xxhash64("uri"), F.lit(PARTS)).alias("part"))
             .agg(F.collect_list(F.struct("uri", "cells_uri", "n")).alias("blocks")))
    tasks = max(wanted.count(), 4 * vectors.sparkSession.sparkContext.defaultParallelism)
    pairs = wanted.join(F.broadcast(parts), "dim").repartition(tasks)

    def search(batches):
        for batch in batches:
            for row in batch.to_pylist():
                dim = row["dim"]
                best = BestRows(*read_queries(row["queries_uri"], row["n_queries"], dim), k)
                for block in row["blocks"]:
                    exact = ExactVectors(block["uri"], block["n"], dim)
                    best.add_block(*read_cells(block["cells_uri"], block["n"], dim), exact)
                    exact.close()
                if len(best.ids):
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (best.query_ids[best.query], best.ids, best.scores)],
                                                     ["query_id", "vec_id", "score"])

    return pairs.mapInArrow(search, "query_id long, vec_id long, score long")


def exact_top_k(vectors: DataFrame, queries: DataFrame, folder: str, k: int, scale: float = 1.0) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest score for each row of ``queries`` (both id, vector)."""
    best = best_of_parts(vectors, queries, folder, k, scale)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    found = exact_top_k(vectors, vectors.where("vec_id % 50 = 0"), run_folder(spark, "vectors"), k=5, scale=256)
    return found.select("query_id", "rank", "vec_id", "score")
