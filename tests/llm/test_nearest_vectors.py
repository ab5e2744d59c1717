"""Exact search against brute force over random vectors with ties and unusable rows."""

import numpy as np

from haulage.llm import nearest_vectors
from haulage.llm.nearest_vectors import exact_top_k


def brute_force(rows, queries, k, scale):
    usable = {i: [int(np.floor(x * scale)) for x in v] for i, v in rows
              if v and all(x is not None and np.isfinite(x) for x in v)}
    for q in queries:
        scores = [(-sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items()
                  if i != q and len(v) == len(usable[q])] if q in usable else []
        yield from ((q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1))


def test_against_brute_force(spark, scratch_dir):
    random = np.random.default_rng(5)
    rows = [(i, random.normal(size=8).tolist()) for i in range(900)]
    rows += [(900 + i, rows[3][1]) for i in range(40)]  # ties
    rows += [(2000, None), (2010, []), (2020, [None] * 8), (2030, [float("nan")] * 8), (2040, [float("inf")] * 8),
             (2050, [1.0, 2.0]), (2060, [0.5, 1.0]), (2070, [0.0] * 8), (2080, [1e30] * 8)]
    vectors = spark.createDataFrame([(*r, "x") for r in rows], "i long, v array<float>, score string").select("i", "v")
    found = exact_top_k(vectors.repartition(5), vectors.where("i % 10 = 0"), scratch_dir, k=5, scale=256).collect()
    narrow = [(i, None if v and v[0] == 1e30 else v and [None if x is None else float(np.float32(x)) for x in v]) for i, v in rows]
    expected = list(brute_force(narrow, [i for i, _ in rows if i % 10 == 0], 5, 256))
    assert sorted((r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in found) == sorted(expected)


def test_nothing_to_search(spark, scratch_dir):
    vectors = spark.createDataFrame([], "i long, v array<float>")
    assert exact_top_k(vectors, vectors, scratch_dir, k=3).count() == 0


def test_rows_to_rank_do_not_grow_with_blocks(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(nearest_vectors, "PARTS", 2)
    monkeypatch.setattr(nearest_vectors, "small_batches",
                        lambda session, rows: session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 20))
    random = np.random.default_rng(6)
    rows = [(i, random.normal(size=4).astype(np.float32).tolist()) for i in range(800)]
    vectors = spark.createDataFrame(rows, "i long, v array<float>").repartition(2)
    found = nearest_vectors.best_of_parts(vectors, vectors.where("i % 100 = 0"), scratch_dir, k=3, scale=256).collect()
    assert spark.read.parquet(f"{scratch_dir}/blocks").count() >= 40
    assert len(found) == 8 * 2 * 3
    best = {(r["query_id"], r["vec_id"], r["score"]) for r in found}
    assert {(q, i, s) for q, _, i, s in brute_force([(i, [float(x) for x in v]) for i, v in rows], range(0, 800, 100), 3, 256)} <= best
