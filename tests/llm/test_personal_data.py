"""Spans of personal data; all addresses and numbers are made up."""

import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from haulage.llm.char_tagger import Tagger
from haulage.llm.personal_data import all_spans, fit_tagger, labelled_places, passes, rule_spans, with_spans

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


@given(st.text(alphabet="a@.-+ ()0123456789%é", max_size=60))
def test_rules_equal_the_plain_patterns(text):
    assert rule_spans(text) == [(k, m.start(), m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if passes(k, m[0])]


def test_long_texts_take_linear_time():
    assert rule_spans("1" * 500_000 + "a" * 500_000) == []
    assert rule_spans("@" * 300_000) == []


def test_gradients_agree_with_differences():
    random = np.random.default_rng(1)
    tagger = Tagger(4, 3, hidden=3)
    tagger.weights = {n: w.astype(np.float64) for n, w in tagger.weights.items()}
    x, y = random.integers(0, 4, (2, 5)), random.integers(0, 3, (2, 5))

    def loss():
        scores, _ = tagger.emissions(x)
        moves, total = tagger.weights["moves"], 0
        for r in range(2):
            ways = [sum(scores[t, r, p[t]] for t in range(5)) + sum(moves[p[t - 1], p[t]] for t in range(1, 5))
                    for p in np.ndindex(*[3] * 5)]
            total += np.log(np.exp(ways).sum()) - ways[np.ravel_multi_index(y[r], [3] * 5)]
        return total / 2

    for name, gradient in tagger.gradients(x, y).items():
        at = tuple(random.integers(0, n) for n in gradient.shape)
        tagger.weights[name][at] += 1e-4
        high = loss()
        tagger.weights[name][at] -= 2e-4
        assert gradient[at] == pytest.approx((high - loss()) / 2e-4, abs=2e-3)
        tagger.weights[name][at] += 1e-4


def test_tagger_parts_what_the_rules_run_together(spark):
    rng = np.random.default_rng(4)
    def card():
        digits = "".join(map(str, rng.integers(0, 10, 15)))
        return next(digits + str(d) for d in range(10) if passes("card", digits + str(d)))
    phone = lambda: f"+1 ({rng.integers(200, 999)}) 555-{rng.integers(1000, 9999)}"
    ip = lambda: ".".join(map(str, rng.integers(1, 255, 4)))
    docs = spark.createDataFrame(
        [(i, f"Some words here {kind()} and more, token=a{i}f09 then. Mail ab.{i}@mail.example.com now", "x")
         for i, kind in enumerate([card, phone, ip] * 60)] + [(900, None, "x"), (901, "", None)], "doc_id long, text string, personal string")
    tagger = fit_tagger(docs)
    joined = [(phone(), card()) for _ in range(50)]
    found = all_spans(tagger, [f"So call {p} {c} or not." for p, c in joined])
    hits = sum(("card", 9 + len(p), 9 + len(p) + len(c)) in f[1] and ("phone", 8, 8 + len(p)) in f[1] for f, (p, c) in zip(found, joined))
    assert all(not f[0] for f in found) and hits >= 45
    rows = {r.doc_id: r.personal for r in with_spans(docs, tagger).collect()}
    assert len(rows) == 182 and rows[900]["all"] == rows[901]["all"] == ""
    assert rows[0].masked == "Some words here [card] and more, token=a0f09 then. Mail [email] now"
    assert fit_tagger(docs.limit(0)) is None


def test_labelled_places_come_from_whole_texts_and_every_kind(spark):
    # Made-up data for the test: the only address stands after many plain numbers, and one text is copied often.
    late = " ".join(f"item {i} of the long list;" for i in range(500)) + " from 10.20.30.40 at last"
    docs = spark.createDataFrame([("Mail ab@mail.example.com now",)] * 50 + [(late,), (None,), ("",)], "text string")
    places = labelled_places(docs, 3).collect()
    assert sorted(r.kind for r in places) == ["email", "ip", "none"]
    assert "10.20.30.40" in next(r.place for r in places if r.kind == "ip")
    assert labelled_places(docs.limit(0), 3).count() == 0
