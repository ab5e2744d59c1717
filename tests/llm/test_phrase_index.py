"""Phrases against brute force; texts are made up from a few words, so that they meet often."""

import random
import re

from pyspark.sql import functions as F

from haulage.llm.phrase_index import near_matches, passages, postings, rarest_terms, with_matches


def split(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def brute_force(text, items, width):
    words, hit, names = split(text), set(), set()
    for name, item in items:
        item = split(item)
        n = min(width, len(item))
        for start in range(len(item) - n + 1 if item else 0):
            for at in range(len(words) - n + 1):
                if words[at:at + n] == item[start:start + n]:
                    hit.update(range(at, at + n))
                    names.add("" if name is None else str(name))
    return len(words), len(hit), sorted(names)


def test_against_brute_force(spark, scratch_dir):
    rng = random.Random(11)
    text = lambda n: " ".join(rng.choices(["a", "B", "c,", "É", "é", "d-e", "rare7"], [5, 4, 3, 2, 2, 1, .2], k=n))
    items = [(i, text(rng.randint(1, 12))) for i in range(25)] + [(30, None), (31, "..."), (None, "b a c"), (3, "a b c")]
    items += items[:2]
    docs = [(i, text(rng.randint(0, 60)), "x") for i in range(80)]
    docs += [(100, None, "x"), (101, " ".join(i[1] for i in items[:9]), None), (5, "a b c", "x")]
    for width in (3, 6):
        found = with_matches(spark.createDataFrame(docs, "doc_id long, text string, term string").repartition(3),
                             spark.createDataFrame(items, "item_id long, text string"), f"{scratch_dir}/{width}", width)
        assert "Python" not in found._jdf.queryExecution().toString()
        got = sorted((r.doc_id, r.text or "", r.n_words, r.n_hit, r.item_names) for r in found.collect())
        assert got == sorted((i, t or "", *brute_force(t, items, width)) for i, t, _ in docs)


def test_terms_near_each_other(spark):
    docs = spark.createDataFrame([(1, "alpha x x beta"), (2, "beta alpha"), (3, "alpha x x x x x x beta")], "doc_id long, text string")
    items = passages(spark.createDataFrame([(1, "alpha beta")], "item_id long, text string"), 13)
    plan = rarest_terms(items, spark.createDataFrame([], "term string, n long"))
    found = near_matches(postings(docs, plan), plan, distance=3)
    assert sorted(r.doc_id for r in found.collect()) == [1, 2]


def test_empty_tables(spark, scratch_dir):
    docs = spark.createDataFrame([(1, "a text")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a text")], "item_id long, text string")
    assert with_matches(docs.limit(0), items, f"{scratch_dir}/a").count() == 0
    assert with_matches(docs, items.limit(0), f"{scratch_dir}/b").agg(F.sum("n_hit")).first()[0] == 0


def test_documents_without_an_id(spark, scratch_dir):
    passage = " ".join(f"word{i}" for i in range(13))
    docs = spark.createDataFrame([(None, f"before {passage}"), (None, "clean"), (None, None), (1, passage), (1, "clean")], "doc_id long, text string")
    found = with_matches(docs, spark.createDataFrame([(5, passage)], "item_id long, text string"), scratch_dir).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_hit) for r in found) == [(0, 0, 0), (0, 1, 0), (0, 14, 13), (1, 1, 0), (1, 13, 13)]
