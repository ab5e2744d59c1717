"""Benchmark passages found in documents through a positional inverted index.

The index lists where each term stands: (term, doc_id, pos). A passage is found
from its rarest terms: every window of ``width`` words names the two of its terms
that the corpus has least often, their postings are shifted by the terms' places
in the passage, and documents where both meet at one alignment are candidates.
Only those are compared word by word. Terms that no window names as rare are
counted but not stored, so the frequent words of a language never enter the
index; long lists don't meet in one task, as postings are joined by term with
small plans and counted before they move.

Words are runs of ASCII digits, ASCII letters (in lower case) and characters
beyond ASCII. A passage of fewer than ``width`` words is one window of them all.
Everything is a DataFrame operation. Defined results: null texts have no words
and match nothing; repeated passages count once; rows with one document id are
each judged by their own text, and so are rows without one.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.llm.storage import run_folder, stored, table

NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, NO_WORD), "")


def postings(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """(term, doc_id, pos) of every occurrence of ``terms`` in ``docs`` (doc_id, text)."""
    found = docs.select("doc_id", F.posexplode(words(F.col("text"))).alias("pos", "term"))
    return found.join(terms.select("term").distinct(), "term")


def passages(items: DataFrame, width: int) -> DataFrame:
    """Distinct passages of ``items`` (item_id, text) with words: item, name, item_words, width."""
    return (items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("name"), words(F.col("text")).alias("item_words"))
            .where(F.size("item_words") > 0).distinct()
            .withColumn("item", F.xxhash64("name", "item_words"))
            .withColumn("width", F.least(F.lit(width), F.size("item_words"))))


def rarest_terms(items: DataFrame, counts: DataFrame, per_window: int = 2) -> DataFrame:
    """The terms to look up: (item, place, term), the ``per_window`` rarest places of every window."""
    starts = F.explode(F.sequence(F.lit(0), F.size("item_words") - F.col("width")))
    placed = (items.select("item", F.posexplode("item_words").alias("place", "term"))
              .join(counts, "term", "left").select("item", "place", "term", F.coalesce("n", F.lit(0)).alias("n")))
    order = F.array_sort(F.collect_list(F.struct("n", "place", "term")))
    return (items.select("item", "width", starts.alias("start"))
            .select("item", "start", F.explode(F.sequence("start", F.col("start") + F.col("width") - 1)).alias("place"))
            .join(placed, ["item", "place"]).groupBy("item", "start")
            .agg(F.slice(order, 1, per_window).alias("rare"))
            .select("item", F.explode("rare").alias("rare")).select("item", "rare.place", "rare.term").distinct())


def alignments(index: DataFrame, plan: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, item, shift) where at least two looked-up terms of an item stand as in the item.

    An item whose windows are single words needs one.
    """
    met = (index.join(plan, "term").groupBy("doc_id", "item", (F.col("pos") - F.col("place")).alias("shift"))
           .agg(F.count(F.lit(1)).alias("met")))
    return met.join(items.select("item", "width"), "item").where(F.col("met") >= F.least(F.lit(2), F.col("width"))).drop("met", "width")


def near_matches(index: DataFrame, plan: DataFrame, distance: int) -> DataFrame:
    """(doc_id, item) where two different looked-up terms of an item stand within ``distance`` words, in any order.

    Positions meet in stretches of ``distance`` words, so no pair within a document is missed
    and a document's far pairs are never formed.
    """
    found = index.join(plan.select("item", "term").distinct(), "term").select(
        "doc_id", "item", "term", "pos", F.floor(F.col("pos") / distance).alias("stretch"))
    later = found.select("doc_id", "item", F.col("term").alias("other"), F.col("pos").alias("at"),
                         F.explode(F.array(F.col("stretch") - 1, "stretch", F.col("stretch") + 1)).alias("stretch"))
    return (found.join(later, ["doc_id", "item", "stretch"])
            .where((F.col("term") < F.col("other")) & (F.abs(F.col("pos") - F.col("at")) <= distance))
            .select("doc_id", "item").distinct())


def with_matches(docs: DataFrame, items: DataFrame, folder: str, width: int = 13) -> DataFrame:
    """``docs`` with n_words, n_hit (words inside occurring windows) and item_names (their items, sorted)."""
    # Candidates are compared with the text itself, so rows that share a key do no harm.
    docs = docs.withColumn("key_", F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")))
    texts = docs.select(F.col("key_").alias("doc_id"), "text")
    items = stored(passages(items, width), f"{folder}/items")
    terms = items.select(F.explode("item_words").alias("term")).distinct()
    counts = stored(postings(texts, stored(terms, f"{folder}/terms")).groupBy("term").agg(F.count(F.lit(1)).alias("n")), f"{folder}/counts")
    plan = stored(rarest_terms(items, counts), f"{folder}/plan")
    index = stored(postings(texts, plan), f"{folder}/postings")
    candidates = stored(
        alignments(index, plan, items).join(items, "item")
        .groupBy(F.col("doc_id").alias("key_")).agg(F.collect_list(F.struct("shift", "name", "item_words", "width")).alias("candidates_")),
        f"{folder}/candidates")

    def occurring(c: Column) -> Column:
        """First words, in the document, of the windows of candidate ``c`` that stand there."""
        first = F.greatest(F.lit(0), -c["shift"])
        last = F.least(F.size(c["item_words"]), F.size("words_") - c["shift"]) - c["width"]
        starts = F.when(last >= first, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))
        same = F.filter(starts, lambda s: F.slice("words_", c["shift"] + s + 1, c["width"]) == F.slice(c["item_words"], s + 1, c["width"]))
        return F.transform(same, lambda s: s + c["shift"])

    matched = F.transform("candidates_", lambda c: F.struct(c["name"].alias("name"), c["width"].alias("width"), occurring(c).alias("starts")))
    hits = F.flatten(F.transform("matched_", lambda m: F.flatten(F.transform(m["starts"], lambda s: F.sequence(s, s + m["width"] - 1)))))
    none = F.array().cast("array<string>")
    # Texts move as they are, and by the same plan at every size; their word lists would take twice the room.
    return (docs.join(candidates.hint("merge"), "key_", "left").withColumn("words_", words(F.col("text")))
            .withColumn("matched_", F.filter(matched, lambda m: F.size(m["starts"]) > 0))
            .withColumns({"n_words": F.size("words_").cast("long"),
                          "n_hit": F.coalesce(F.size(F.array_distinct(hits)), F.lit(0)).cast("long"),
                          "item_names": F.coalesce(F.array_sort(F.array_distinct(F.transform("matched_", lambda m: m["name"]))), none)})
            .drop("key_", "words_", "candidates_", "matched_"))


def contaminated(least_share: int = 20) -> Column:
    """Whether occurring windows cover at least one in ``least_share`` words."""
    return (F.col("n_hit") > 0) & (least_share * F.col("n_hit") >= F.col("n_words"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the benchmark items that occur in it and whether they contaminate it."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = with_matches(docs, table(spark, tables_dir, "benchmark"), run_folder(spark, "phrases"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_names").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "item_names"), 256).alias("items_sha256"), contaminated().alias("contaminated"))
