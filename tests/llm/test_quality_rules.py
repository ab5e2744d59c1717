"""Quality rules; all texts are made up."""

import random

import numpy as np

from haulage.llm.quality_rules import RuleModel, fit, fit_on_documents, text_statistics, with_score

WORDS = "river stone morning walks slowly under green trees while birds sing about summer".split()


def test_rules_separate_held_out_texts(spark):
    rng = random.Random(3)
    def text(good):
        words = rng.choices(WORDS, k=rng.randint(8, 40))
        return " ".join(words).capitalize() + "." if good else "!! ".join(words).upper()
    rows = [(i, text(i % 4 != 0), int(i % 4 != 0), "x") for i in range(400)]
    docs = spark.createDataFrame([r[:2] + r[3:] for r in rows] + [(900, None, "x"), (901, "", None)],
                                 "doc_id long, text string, score string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] < 250] + [(5000, 1), (1, None)], "doc_id long, quality int")
    model = fit_on_documents(docs, labels)
    assert 0 < len(model.rules) < 60 and model == fit_on_documents(docs, labels)
    scores = {r.doc_id: r.rating for r in with_score(docs, model, "rating").collect()}
    assert len(scores) == 402 and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] >= 0.5) == (i % 4 != 0) for i in range(250, 400))


def test_labels_of_one_kind_or_none(spark):
    docs = spark.createDataFrame([(1, "a text")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert with_score(docs, fit_on_documents(docs, none)).first().score == 0.5
    assert with_score(docs, fit(list(text_statistics(docs.text)), np.zeros((3, 9)), np.ones(3))).first().score > 0.99
    assert with_score(docs.limit(0), fit_on_documents(docs, none)).count() == 0


def test_a_filter_on_the_score_does_not_repeat_the_statistics(spark):
    rules = [(((k % 9, 0.1 * k, k % 2 == 0),), 0.5) for k in range(200)]
    docs = spark.createDataFrame([(1, "a text")], "doc_id long, text string")
    kept = with_score(docs, RuleModel(list(text_statistics(docs.text)), 0.0, rules)).where("score >= 0.5")
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_count") <= 10 or plan.count("RegExpCount") <= 10
    assert plan.lower().count("\\p{lu}") <= 2
