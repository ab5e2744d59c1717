"""The stages together; texts, labels and the address are made up."""

import random

import corpus_pipeline


def test_decisions_of_each_stage_take_effect(spark, tmp_path):
    rng = random.Random(8)
    text = lambda n=40: " ".join(rng.choice("bcdfgklmnprst") + rng.choice("aeiou") + rng.choice("nrst") + rng.choice("aeo") for _ in range(n)) + "."
    passage = text(30)
    docs = {i: text() for i in range(60)}
    docs |= {i: "!! ".join(docs[i - 100].upper().split()) for i in range(100, 130)}
    docs |= {200: docs[5], 201: docs[6] + " more", 202: f"{text(20)} {passage}", 203: text() + " write ab@mail.example.com", 204: None}
    spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in docs.items()],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 100), 0) for i in [*range(60), *range(100, 130)]],
                          "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert rows.keys() - {204} == {*range(60), 203}
    assert rows[203].text.endswith("write [email]") and rows[203].n_chars == len(rows[203].text)
    assert all(r.n_tokens == len(r.token_ids) for r in rows.values())


def test_odd_rows(spark, tmp_path):
    rng = random.Random(4)
    text = lambda n: " ".join(rng.choice("bcdfgklmnprst") + rng.choice("aeiou") + rng.choice("nrst") + rng.choice("aeo") for _ in range(n)) + "."
    passage, same, long = text(30), text(40), text(60_000)
    rows = [(None, text(40)), (None, passage), (1, same), (1, same), (2, same), (None, same), (3, long), (4, None), (5, "")]
    clash = "doc_id long, text string, lang string, source string, n_chars long, n_hit string, personal string, score string, others_ string"
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(i, t, None, "s", 0, "a", "b", "c", "d") for i, t in rows], clash).write.parquet(f"{tmp_path}/documents.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in found) == sorted([(0, rows[0][1]), (0, same), (1, same), (3, long), (4, ""), (5, "")])
    assert {(r.n_hit, r.personal, r.score, r.others_) for r in found} == {("a", "b", "c", "d")}
    (tmp_path / "none").mkdir()
    for name, frame in (("labels", labels), ("benchmark", spark.createDataFrame([], "item_id long, text string")), ("documents", spark.createDataFrame([], clash))):
        frame.write.parquet(f"{tmp_path}/none/{name}.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
