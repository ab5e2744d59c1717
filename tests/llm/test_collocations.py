"""Phrases and scores equal those of a brute-force count; the texts are made up for the tests."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from haulage.llm.collocations import collocations, cut_score, document_collocations, phrase_counts

SCHEMA = "doc_id long, lang string, text string"


def brute_force(rows, most_words=3, least=10, inside=50, most_phrases=2000):
    counts, totals = defaultdict(Counter), Counter()
    for _, lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", text):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, most_words + 1):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in candidates.items():
            longer = [b for q, b in candidates.items() if len(q) > len(p)
                      and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))]
            if any(100 * b >= inside * a for b in longer):
                continue
            score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, rank, p.decode(), -a, left, right, totals[lang], -score)
                  for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:most_phrases], 1)]
    return sorted(found)


def sample(seed, docs=60):
    rng = np.random.default_rng(seed)
    words = ["New", "york", "city", "the", "a", "é", "日本", "\U0001F600", "x y", "-"]
    chance = np.array([5, 5, 3, 8, 4, 2, 2, 1, 1, 1]) / 32
    def text():
        return "".join(w + str(rng.choice([" ", "  ", "\t", ", ", ".", "\n", " "], p=[.6, .1, .05, .05, .05, .05, .1]))
                       for w in rng.choice(words, int(rng.integers(0, 60)), p=chance))
    return [(i, [None, "en", "und", "z\t z"][int(rng.integers(4))], text()) for i in range(docs)]


@pytest.mark.parametrize("most_words, least, most_phrases", [(3, 10, 2000), (4, 3, 2000), (2, 2, 7)])
def test_equals_brute_force(spark, scratch_dir, most_words, least, most_phrases):
    rows = [*sample(most_words), (1, "en", None), (2, None, ""), (3, "en", " ,. \t"), (4, "en", "Big data " * 20_000), (4, "en", "Big data " * 9)]
    found = collocations(spark.createDataFrame(rows, SCHEMA), scratch_dir, most_words, least, most_phrases=most_phrases)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, most_words, least, most_phrases=most_phrases)


def test_no_documents(spark, scratch_dir):
    assert collocations(spark.createDataFrame([], SCHEMA), scratch_dir).count() == 0


def test_products_beyond_64_bits(spark):
    a, l, r = 3_000_000_007, 3_000_000_019, 5_000_000_029
    counts = spark.createDataFrame([(a, l, r)], "a long, l long, r long")
    assert counts.select(cut_score()).first()[0] == 1_000_000 * a * a // (l * r)


def test_documents_table(spark, scratch_dir):
    rows = sample(9)
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch_dir}/documents.parquet")
    found = document_collocations(spark, scratch_dir)
    assert [t for _, t in found.dtypes] == ["string", "bigint", "string", *["bigint"] * 5]
    assert sorted(map(tuple, found.collect())) == brute_force(rows)


def test_lots_share_out_the_phrases(spark):
    docs = spark.createDataFrame(sample(5), SCHEMA)
    whole = Counter({(r.lang, r.phrase): r.n for r in phrase_counts(docs, 3, 2).collect()})
    lots = [Counter({(r.lang, r.phrase): r.n for r in phrase_counts(docs, 3, 2, lot, 3).collect()}) for lot in range(3)]
    assert sum(lots, Counter()) == whole
    assert all(sum(lot.values()) < sum(whole.values()) for lot in lots)
    assert not any(p for p in lots[0].keys() & lots[1].keys() if p[1])
