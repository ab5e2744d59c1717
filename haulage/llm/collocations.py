"""Phrases whose words occur together more often than apart, for each language.

Every word's window is the word with the ones that follow it in the same piece of
text, as columns, padded where the piece ends. Only these longest windows are
counted. ROLLUP over their columns then sums the windows that start alike, which
gives the counts of all shorter phrases at once: each occurrence of a phrase
starts exactly one window. Most windows are rare and fill the disk while they are
counted, so they are dealt into lots by their first word and counted lot by lot.

A phrase is scored at the cut that explains it best: one million times its count
squared over the counts of both parts, rounded down. A phrase that mostly occurs
inside a longer frequent one is dropped.

Defined results: a null text has no words, a null language is ``und``; repeated
rows count again; no words, no phrases. Counts and scores are exact up to
10^15 occurrences. Phrases are ordered by their UTF-8 bytes.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulage.llm.storage import free_shuffles, run_folder, table

PIECE_ENDS = r"[.,;:!?\x0A-\x0D]"
LOTS = 2  # each lot reads the texts again and needs its share of the disk


def word_windows(docs: DataFrame, most_words: int = 3) -> DataFrame:
    """(lang, w1, w2, ...) for every word of ``docs`` (lang, text): the word and its followers, padded with ''."""
    text = F.translate(F.coalesce("text", F.lit("")), ascii_uppercase, ascii_lowercase)
    pieces = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.explode(F.split(text, PIECE_ENDS)).alias("piece"))
    words = (pieces.select("lang", F.btrim("piece", F.lit(" \t")).alias("piece")).where("piece != ''")
             .select("lang", F.split("piece", r"[\x20\x09]+").alias("w1")))
    later = words.select("lang", "w1", *(F.slice("w1", k, F.greatest(F.size("w1") - k + 1, F.lit(0))).alias(f"w{k}")
                                         for k in range(2, most_words + 1)))
    names = [f"w{k}" for k in range(1, most_words + 1)]
    return later.select("lang", F.inline(F.arrays_zip(*names))).select("lang", *(F.coalesce(n, F.lit("")).alias(n) for n in names))


def phrase_counts(docs: DataFrame, most_words: int = 3, least: int = 10, lot: int = 0, lots: int = 1) -> DataFrame:
    """(lang, phrase, size, n) of phrases up to ``most_words`` words with at least ``least`` occurrences.

    Only phrases whose first word belongs to ``lot`` of ``lots`` count. The row of size 0 holds all such words of the language.
    """
    names = [F.nullif(F.col(f"w{k}"), F.lit("")) for k in range(1, most_words + 1)]
    # Shuffled rows hold one string, the words before the language, as neither words nor phrases have a tab.
    windows = (word_windows(docs, most_words).where(F.pmod(F.xxhash64("w1"), F.lit(lots)) == lot)
               .groupBy(F.concat(F.concat_ws(" ", *names), F.lit("\t"), "lang").alias("window"))
               .agg(F.count(F.lit(1)).alias("n"))
               .select(*split_key("window"), "n"))
    # One condition on both columns stays above the aggregate, so that both branches read one shuffle.
    whole = windows.where(F.when(F.col("size") == most_words, F.col("n")) >= least)
    # ROLLUP over the words, written as the set of its groupings so that a row holds its prefix once.
    prefixes = {f"p{k}": F.when(F.col("size") >= k, F.concat(F.substring_index("phrase", " ", k), F.lit("\t"), "lang"))
                for k in range(most_words)}
    shorter = (windows.select(*(c.alias(p) for p, c in prefixes.items()), "n")
               .groupingSets([[p] for p in prefixes], *prefixes).agg(F.sum("n").alias("n"))
               .select(F.coalesce(*prefixes).alias("prefix"), "n").where("prefix IS NOT NULL")
               .select(*split_key("prefix"), "n").where((F.col("size") == 0) | (F.col("n") >= least)))
    return shorter.unionByName(whole)


def stored_counts(docs: DataFrame, folder: str, most_words: int, least: int) -> DataFrame:
    """``phrase_counts`` of all lots, written to ``folder`` one after the other; each lot has its own rows of size 0."""
    for lot in range(LOTS):
        counts = phrase_counts(docs, most_words, least, lot, LOTS)
        schema = counts.schema
        counts.write.mode("append").parquet(folder)
        del counts
        free_shuffles(docs.sparkSession)
    return docs.sparkSession.read.schema(schema).parquet(folder)


def split_key(key: str) -> list[Column]:
    """lang, phrase and number of words of a key."""
    phrase = F.substring_index(key, "\t", 1)
    spaces = F.length(phrase) - F.length(F.replace(phrase, F.lit(" "), F.lit("")))
    return [F.substring(F.col(key), F.length(phrase) + 2, F.length(key)).alias("lang"), phrase.alias("phrase"),
            F.when(phrase == "", 0).otherwise(spaces + 1).alias("size")]


def cut_score() -> Column:
    """Floor of 1,000,000 * a * a / (l * r); the products may pass 64 bits."""
    a, l, r = (f"CAST({name} AS DECIMAL(16, 0))" for name in "alr")
    return F.expr(f"(1000000 * {a} * {a}) DIV ({l} * {r})")


def collocations(docs: DataFrame, folder: str, most_words: int = 3, least: int = 10, inside: int = 50,
                 most_phrases: int = 2000) -> DataFrame:
    """The ``most_phrases`` best phrases of each language of ``docs`` (lang, text).

    Columns: lang, rank, phrase; a, l and r, the counts of the phrase and of its parts at the deciding
    cut; n, all words of the language; score. A phrase is dropped if a longer one around it has at
    least ``inside`` percent of its occurrences. Counts are written to ``folder``.
    """
    counts = stored_counts(docs, f"{folder}/counts", most_words, least)
    candidates = counts.where("size >= 2").select("lang", "phrase", "size", F.col("n").alias("a"))

    words = F.split("phrase", " ")
    def part(start, size):
        return F.concat_ws(" ", F.slice(words, start, size))
    inner = (candidates.where("size > 2")
             .select("*", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("inner"))
             .select("lang", "a", "phrase", "inner", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("inner") + 1)).alias("start"))
             .groupBy("lang", part(F.col("start"), F.col("inner")).alias("phrase")).agg(F.max("a").alias("longer")))
    kept = candidates.join(inner, ["lang", "phrase"], "left").where(f"longer IS NULL OR 100 * longer < {inside} * a")

    cuts = (kept.select("lang", "phrase", "a", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
            .select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"),
                    part(F.col("k") + 1, F.col("size") - F.col("k")).alias("right")))
    def side(name, count):
        return counts.where("size > 0").select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    scored = (cuts.join(side("left", "l"), ["lang", "left"]).join(side("right", "r"), ["lang", "right"])
              .groupBy("lang", "phrase").agg(F.min(F.struct(cut_score().alias("score"), "k", "a", "l", "r")).alias("cut"))
              .select("lang", "phrase", "cut.*"))

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most_phrases)
    totals = counts.where("size = 0").groupBy("lang").agg(F.sum("n").alias("n"))
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best phrases of two and three words in the documents of each language."""
    return collocations(table(spark, tables_dir, "documents").select("lang", "text"), run_folder(spark, "collocations"))
