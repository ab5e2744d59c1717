"""Text quality by a sparse ensemble of rules that runs as Spark columns.

Statistics of a text (shares of capitals and symbols, repeated words and lines,
word length, ...) are column expressions. On labelled rows, small trees are
grown one after the other on what the earlier ones leave unexplained. Every
tree path is a rule: a conjunction of limits on statistics. Logistic regression
with an L1 penalty then weighs the rules and drops most of them, and the rest is
compiled into one column expression, so that scoring is a single narrow stage.

Only statistics of the text are inputs. The trees see a bounded sample of the
labelled rows (``most_rows``, the smallest by a hash of the id), whose statistics
are all that reaches the driver. Defined results: a null text counts as empty
and gets a score like any other; with no labelled rows every score is 0.5, with
one label only it is that label.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.llm.storage import table

Limit = tuple[int, float, bool]  # statistic, threshold, whether it must be above


def text_statistics(text: Column) -> dict[str, Column]:
    """Named statistics of a text column."""
    text = F.coalesce(text, F.lit(""))
    chars = F.greatest(F.length(text), F.lit(1))
    words, lines = F.split(text, r"\s+"), F.split(text, "\n")
    def share(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)) / chars
    return {
        "chars": F.length(text).cast("double"),
        "capitals": share(r"\p{Lu}"),
        "symbols": share(r"[^\p{L}\p{N}\s.,]"),
        "digits": share(r"\p{N}"),
        "stops": share(r"[.,]"),
        "word_length": chars / F.size(words),
        "distinct_words": F.size(F.array_distinct(words)) / F.size(words),
        "distinct_lines": F.size(F.array_distinct(lines)) / F.size(lines),
        "line_words": F.size(words) / F.size(lines),
    }


@dataclass
class RuleModel:
    """Score = logistic(intercept + sum of the weights of the rules that hold)."""

    names: list[str]
    intercept: float
    rules: list[tuple[tuple[Limit, ...], float]]

    def score(self, columns: dict[str, Column]) -> Column:
        total = F.lit(self.intercept)
        for limits, weight in self.rules:
            holds = F.lit(True)
            for statistic, threshold, above in limits:
                column = columns[self.names[statistic]]
                holds &= column > threshold if above else column <= threshold
            total += F.when(holds, weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def holds(limits: tuple[Limit, ...], x: np.ndarray) -> np.ndarray:
    found = np.ones(len(x), bool)
    for statistic, threshold, above in limits:
        found &= (x[:, statistic] > threshold) == above
    return found


def grow(x: np.ndarray, target: np.ndarray, cuts: list[np.ndarray], depth: int, least: int,
         path: tuple[Limit, ...] = ()) -> list[tuple[tuple[Limit, ...], np.ndarray]]:
    """Paths of a regression tree on ``target``, with the rows that each one holds for."""
    rows = holds(path, x)
    found = [(path, rows)] if path else []
    if depth == 0 or rows.sum() < 2 * least:
        return found
    part, goal, best = x[rows], target[rows], (1e-9, None)
    for statistic, thresholds in enumerate(cuts):
        above = part[:, statistic, None] > thresholds
        n = above.sum(0)
        high, low = goal @ above, goal.sum() - goal @ above
        ok = (n >= least) & (len(part) - n >= least)
        gain = np.where(ok, high**2 / np.maximum(n, 1) + low**2 / np.maximum(len(part) - n, 1), 0) - goal.sum()**2 / len(part)
        if len(gain) and gain.max() > best[0]:
            best = gain.max(), (statistic, float(thresholds[gain.argmax()]))
    if best[1]:
        for above in (False, True):
            found += grow(x, target, cuts, depth - 1, least, (*path, (*best[1], above)))
    return found


def lasso(matrix: np.ndarray, label: np.ndarray, penalty: float, rounds: int = 400) -> tuple[float, np.ndarray]:
    """(intercept, weights) of logistic regression with an L1 penalty, by accelerated proximal steps.

    The first column of ``matrix`` is all ones, for the intercept.
    """
    step = 4 * len(matrix) / np.linalg.eigvalsh(matrix.T @ matrix)[-1]  # a small matrix, unlike the rows' own
    weights = ahead = np.zeros(matrix.shape[1])
    pace = 1.0
    for _ in range(rounds):
        error = 1 / (1 + np.exp(-np.clip(matrix @ ahead, -30, 30))) - label
        new = ahead - step * matrix.T @ error / len(matrix)
        new[1:] = np.sign(new[1:]) * np.maximum(np.abs(new[1:]) - step * penalty, 0)
        faster = (1 + np.sqrt(1 + 4 * pace**2)) / 2
        ahead, weights, pace = new + (pace - 1) / faster * (new - weights), new, faster
    return float(weights[0]), weights[1:]


def fit(names: list[str], x: np.ndarray, label: np.ndarray, trees: int = 30, depth: int = 3,
        penalty: float = 2e-4) -> RuleModel:
    """Rules from ``trees`` trees on the statistics ``x``, weighed against 0/1 labels."""
    share = label.mean() if len(label) else 0.5
    if not 0 < share < 1 or not len(label):
        return RuleModel(names, float(np.clip(np.log(max(share, 1e-9) / max(1 - share, 1e-9)), -20, 20)), [])
    x = np.nan_to_num(x)
    cuts = [np.unique(np.quantile(column, np.linspace(0.01, 0.99, 50))) for column in x.T]
    found: dict[tuple[Limit, ...], np.ndarray] = {}
    total = np.full(len(x), np.log(share / (1 - share)))
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-total))
        paths = grow(x, label - chance, cuts, depth, least=max(3, len(x) // 500))
        longer = {path[:-1] for path, _ in paths}
        for path, rows in paths:
            found.setdefault(path, rows)
            if path not in longer:  # a leaf
                slope = (label - chance)[rows].sum() / ((chance * (1 - chance))[rows].sum() + 1)
                total[rows] += 0.5 * np.clip(slope, -4, 4)
    if not found:
        return RuleModel(names, float(np.log(share / (1 - share))), [])
    matrix = np.ones((len(x), 1 + len(found)))
    for k, rows in enumerate(found.values(), 1):
        matrix[:, k] = rows
    intercept, weights = lasso(matrix, label, penalty)
    return RuleModel(names, intercept, [(p, float(w)) for p, w in zip(found, weights) if w])


def fit_on_documents(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> RuleModel:
    """Fit on the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, label of 0 or 1) covers."""
    key, label = labels.columns
    # At most ``most_rows`` short rows, so they can go to every task.
    sample = labels.where(F.col(label).isin(0, 1)).orderBy(F.xxhash64(key), key).limit(most_rows)
    statistics = text_statistics(F.col("text"))
    rows = (docs.select("doc_id", "text").join(F.broadcast(sample.toDF("doc_id", "label_")), "doc_id")
            .select("label_", *(c.alias(n) for n, c in statistics.items())))
    values = np.array(rows.collect(), float).reshape(-1, 1 + len(statistics))
    values = values[np.lexsort(values.T)]  # one order, so that one model comes out
    return fit(list(statistics), values[:, 1:], values[:, 0])


def with_score(docs: DataFrame, model: RuleModel, score: str = "score") -> DataFrame:
    """``docs`` with the chance that its text is good in column ``score``.

    The rules read the statistics as fields of one bound value. As columns, a
    filter on the score would repeat their expressions for every rule.
    """
    statistics = F.struct(*(c.alias(n) for n, c in text_statistics(F.col("text")).items()))
    scores = F.transform(F.array(statistics), lambda row: model.score({n: row[n] for n in model.names}))
    return docs.withColumn(score, F.get(scores, F.lit(0)))


def training_labels(labels: DataFrame) -> DataFrame:
    """Quality labels of the two thirds of documents that are not held out."""
    return labels.where(~held_out(F.col("doc_id"))).select("doc_id", "quality")


def held_out(key: Column) -> Column:
    return F.crc32(key.cast("string").cast("binary")) % 3 == 1


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document by a model that never saw the labels of those held out."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_on_documents(docs, training_labels(table(spark, tables_dir, "labels")))
    return with_score(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
