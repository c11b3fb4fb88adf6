"""Language identification: accuracy on rows kept out of training, odd rows."""

import os

from shoplake.llm import language_id


def test_held_out_accuracy(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "lang")
    got = language_id.predict_languages(spark, base).join(truth, "doc_id").where("held_out").collect()
    sure = [r for r in got if r.lang_pred != "und"]
    assert len(got) > 200 and len(sure) > 0.95 * len(got)
    right = sum(r.lang_pred == r.lang for r in sure) / len(sure)
    assert right > 0.97
    assert all(0 <= r.score <= 1 for r in got)
    assert abs(right - sum(r.score for r in sure) / len(sure)) < 0.05  # calibrated


def test_odd_rows_and_no_labels(spark):
    rows = [(1, None, "en"), (2, "", "en"), (3, "12 %", None), (4, "the cat sat", "en"), (5, "le chat dort", "fr")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, lang string, score string")
    model = language_id.train(docs, epochs=3)
    assert model.languages == ["en", "fr"]
    got = {r.doc_id: r for r in language_id.predict(docs, model).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3
    assert got[4].lang_pred in model.languages and 0 < got[4].score <= 1
    empty = language_id.train(docs.where("lang = 'none'"))
    assert {r.lang_pred for r in language_id.predict(docs, empty).collect()} == {"und"}
    assert language_id.predict(docs.limit(0), model).count() == 0
