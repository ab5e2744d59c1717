"""Personal data in texts: rules for four kinds, and a character tagger for what rules run together.

The rules find mail addresses, IP addresses, card and phone numbers by pattern
and check. A pattern takes as much as it can, so neighbours can swallow each
other: a card number before an address, or after a phone number, fails the check
together with it. A character-level bidirectional LSTM with CRF transitions is
trained on spans that the rules label, put next to each other at random. It tags
the surroundings of every digit and @ in overlapping windows; where windows
overlap, each character keeps the tag of the window in which it stands farthest
from an edge. A span of the tagger counts if it passes its kind's check and
overlaps no other span; spans of the rules always stay.

The tagger is fitted on the surroundings of at most ``most_places`` spans of each kind, found
by rule in whole texts, and of as many numbers that are no personal data.
Defined results: null and empty texts have no spans; without labelled spans the
rules work alone. Places count code points, ends are exclusive.
"""

from __future__ import annotations

import random
import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulage.llm.char_tagger import Tagger
from haulage.llm.storage import small_batches, table

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]
TRIGGER = re.compile(r"[0-9@]")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# From the first digit of a run only, as a later start can't match either.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WINDOW, OVERLAP, MARGIN = 64, 32, 12
# Characters that the tagger tells apart; all others are one symbol for letters and one for the rest.
SYMBOLS = {c: i for i, group in enumerate(["0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                                           "@", ".", "-", "+", "(", ")", " ", "_%", "\n\t\r", "\"'", "=:", ","], 3) for c in group}


def luhn(digits: str) -> bool:
    return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


def passes(kind: str, text: str) -> bool:
    digits = re.sub("[^0-9]", "", text)
    if kind == "ip":
        return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in text.split("."))
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn(digits)
    return kind != "phone" or 8 <= len(digits) <= 15


def emails(text: str) -> list[Span]:
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_CHARS:
            start -= 1
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            found.append(("email", start, domain.end()))
            end = domain.end()
        at = text.find("@", max(at + 1, end))
    return found


def rule_spans(text: str | None) -> list[Span]:
    """Spans by rule, in the order of ``KINDS``, then place."""
    if not text or not TRIGGER.search(text):
        return []
    found = emails(text)
    for kind, pattern in (("ip", IP), ("card", CARD), ("phone", PHONE)):
        found += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if passes(kind, m[0])]
    return found


def symbols(text: str) -> list[int]:
    return [SYMBOLS.get(c) or (1 if c.isalpha() else 2) for c in text]


def stretches(text: str) -> list[tuple[int, int]]:
    """Surroundings of digits and @, merged where they touch."""
    found: list[tuple[int, int]] = []
    for m in TRIGGER.finditer(text):
        start, end = max(0, m.start() - MARGIN), min(len(text), m.end() + MARGIN)
        if found and start <= found[-1][1]:
            found[-1] = found[-1][0], end
        else:
            found.append((start, end))
    return found


def tagged(tagger: Tagger, texts: list[str]) -> list[np.ndarray]:
    """Tags of each text's characters, reconciled over its windows."""
    starts = [list(range(0, max(1, len(t) - OVERLAP), WINDOW - OVERLAP)) for t in texts]
    rows = [symbols(t[s:s + WINDOW]) for t, places in zip(texts, starts) for s in places]
    x = np.zeros((len(rows), WINDOW), np.int64)
    for row, values in zip(x, rows):
        row[:len(values)] = values
    tags = np.concatenate([tagger.decode(x[i:i + 1024]) for i in range(0, len(x), 1024)]) if len(x) else x
    found, at = [], 0
    for text, places in zip(texts, starts):
        whole = np.zeros(len(text) + WINDOW, np.int64)
        for s in places:
            skip = OVERLAP // 2 if s else 0  # the half that is nearer to this window's edge
            whole[s + skip:s + WINDOW] = tags[at][skip:]
            at += 1
        found.append(whole[:len(text)])
    return found


def tag_spans(tags: np.ndarray) -> list[Span]:
    """Spans of a tag sequence; kind k starts with tag 2k + 1 and goes on with 2k + 2."""
    found: list[Span] = []
    for at, tag in enumerate(tags.tolist()):
        if tag:
            kind = KINDS[(tag - 1) // 2]
            if tag % 2 == 0 and found and found[-1][0] == kind and found[-1][2] == at:
                found[-1] = kind, found[-1][1], at + 1
            else:
                found.append((kind, at, at + 1))
    return found


SHAPES = {"email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"), "ip": IP, "card": CARD, "phone": PHONE}


def all_spans(tagger: Tagger | None, texts: list[str | None]) -> list[tuple[list[Span], list[Span]]]:
    """(spans by rule, all spans) of each text."""
    base = [rule_spans(t) for t in texts]
    found = [list(spans) for spans in base]
    if tagger:
        parts = [(i, start, t[start:end]) for i, t in enumerate(texts) if t for start, end in stretches(t)]
        for (i, start, part), tags in zip(parts, tagged(tagger, [p[2] for p in parts])):
            for kind, a, b in tag_spans(tags):
                text = part[a:b]
                if (SHAPES[kind].fullmatch(text) and passes(kind, text)
                        and all(start + b <= s or e <= start + a for _, s, e in found[i])):
                    found[i].append((kind, start + a, start + b))
    return [(b, sorted(f, key=lambda s: (KINDS.index(s[0]), s[1]))) for b, f in zip(base, found)]


def examples(texts: list[str], count: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Windows with tags: labelled spans in surroundings from the texts, alone or next to each other."""
    rng = random.Random(seed)
    labelled = [(k, t[s:e]) for t in texts for k, s, e in rule_spans(t) if e - s < WINDOW // 2]
    if not labelled:
        return np.zeros((0, WINDOW), np.int64), np.zeros((0, WINDOW), np.int64)
    by_kind = [spans for kind in KINDS if (spans := [s for s in labelled if s[0] == kind])]
    x, y = np.zeros((count, WINDOW), np.int64), np.zeros((count, WINDOW), np.int64)
    for row, tags in zip(x, y):
        text, marks = "", []
        source = rng.choice(texts)
        places = stretches(source)
        if rng.random() < 0.25 and places:  # as it stands, with numbers that are no personal data
            start = rng.choice(places)[0]
            text = source[start:start + WINDOW]
            marks = [s for s in rule_spans(text)]
        else:
            start = rng.randrange(max(1, len(source)))
            text = re.sub(r"[0-9@+]", "", source[start:start + rng.randint(0, 24)])
            text += " " if text else ""
            for _ in range(rng.randint(1, 3)):
                kind, value = rng.choice(rng.choice(by_kind))
                marks.append((kind, len(text), len(text) + len(value)))
                text += value + rng.choice([" ", " ", " ", ", ", ".\n"])
            text += re.sub(r"[0-9@+]", "", source[start:start + WINDOW])
        values = symbols(text[:WINDOW])
        row[:len(values)] = values
        for kind, a, b in marks:
            tags[a:b] = 2 * KINDS.index(kind) + 2
            tags[a:a + 1] = 2 * KINDS.index(kind) + 1
    return x, y


def labelled_places(docs: DataFrame, most_places: int) -> DataFrame:
    """(kind, place): distinct surroundings of spans of each kind, those with the smallest hashes, at most ``most_places``.

    Kind ``none`` has numbers outside all spans, of every text the one whose surroundings sort first.
    """
    small_batches(docs.sparkSession)

    def find(batches):
        for batch in batches:
            rows = []
            for text in batch["text"]:
                spans = rule_spans(text)
                rows += [(kind, text[max(0, start - 40):end + 60]) for kind, start, end in spans]
                covered = {at for _, start, end in spans for at in range(start, end)}
                others = (text[max(0, m.start() - 40):m.end() + 60] for m in TRIGGER.finditer(text) if m.start() not in covered)
                rows += [("none", place) for place in [min(others, default=None)] if place]
            yield pd.DataFrame(rows, columns=["kind", "place"], dtype=object)

    order = Window.partitionBy("kind").orderBy(F.xxhash64("place"), "place")
    return (docs.where(F.col("text").rlike("[0-9@]")).select("text").mapInPandas(find, "kind string, place string").distinct()
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most_places).select("kind", "place"))


def fit_tagger(docs: DataFrame, most_places: int = 1000, windows: int = 6000, rounds: int = 400) -> Tagger | None:
    """Train on labelled places from all of ``docs``; None if the rules find no span."""
    texts = [place for _, place in sorted(labelled_places(docs, most_places).collect())]
    x, y = examples(texts, windows)
    if not len(x):
        return None
    tagger = Tagger(3 + max(SYMBOLS.values()), 1 + 2 * len(KINDS))
    tagger.train(x, y, rounds)
    return tagger


def with_spans(docs: DataFrame, tagger: Tagger | None, text: str = "text") -> DataFrame:
    """``docs`` with ``personal``: its ``base`` and ``all`` spans as kind:start:end, comma-joined, and the text ``masked``."""
    small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    def masked(text: str | None, spans: list[Span]) -> str | None:
        at, parts = 0, []
        for kind, start, end in sorted(spans, key=lambda s: s[1:]):
            if start >= at:
                parts += [text[at:start], f"[{kind}]"]
            at = max(at, end)
        return "".join(parts) + text[at:] if parts else text

    @F.pandas_udf("base string, all string, masked string")
    def find(texts: pd.Series) -> pd.DataFrame:
        texts = [t or None for t in texts]
        found = all_spans(shared.value, texts)
        joined = [[",".join(f"{k}:{s}:{e}" for k, s, e in spans) for spans in pair] for pair in found]
        return pd.DataFrame({"base": [j[0] for j in joined], "all": [j[1] for j in joined],
                             "masked": [masked(t, spans) for t, (_, spans) in zip(texts, found)]}, dtype=object)

    return docs.withColumn("personal", find(F.col(text)))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and digest of the spans found by rule, and all spans, for every document."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = with_spans(docs, fit_tagger(docs))
    return found.select(
        "doc_id", *(F.regexp_count("personal.base", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}") for kind in KINDS),
        F.sha2("personal.base", 256).alias("base_sha256"), F.col("personal.all").alias("spans"))
