"""Steps of the corpus pipeline on documents with missing and shared ids."""

import corpus_pipeline


def documents(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    return df.selectExpr("doc_id", "text", "'en' lang", "source", "length(text) n_chars")


def words(name, n=40):
    return " ".join(f"{name}{i}" for i in range(n))


def test_only_near_duplicates_go(spark):
    near = words("a") + " end"
    rows = [(5, near, "s"), (2, words("a"), "s"), (None, words("a"), "s"), (None, words("b"), "s"), (None, words("c"), "s"),
            (7, words("d"), "s"), (7, words("e"), "s"), (7, words("e"), "s"), (8, words("b"), "s")]
    got = corpus_pipeline.one_of_each_group(spark, documents(spark, rows), "").collect()
    assert sorted((str(r.doc_id), r.text) for r in got) == [
        ("2", words("a")), ("7", words("d")), ("7", words("e")), ("8", words("b")), ("None", words("c"))]


def test_documents_without_ids_are_mixed_one_by_one(spark):
    rows = [(None, words(f"{source}{i}x", 20 + i), source) for source in "abc" for i in range(40)]
    got = corpus_pipeline.mixed_sources(spark, documents(spark, rows), "").collect()
    sizes = {s: sum(len(t.split()) for _, t, source in rows if source == s) for s in "abc"}
    targets = corpus_pipeline.mixing.share_out(sizes)
    for source in "abc":
        assert abs(sum(len(r.text.split()) for r in got if r.source == source) - targets[source]) < 60
