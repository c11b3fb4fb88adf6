"""Merkle trees: equality, likeness and where edits are."""

from pyspark.sql import functions as F

from shoplake.llm.fingerprints import changed_paragraphs, fingerprint, likeness, tree


def test_roots_likeness_and_changed_paragraphs(spark):
    text = "\n".join(f"Line {i} begins, goes on and ends. Then line {i} has more." for i in range(40))
    rows = [
        (1, text, text), (2, text, text.replace("Line 7 ", "Line seven ")), (3, text, "quite another text"),
        (4, None, ""), (5, "a b", "a  b"), (6, "a\nb", "a b"), (7, "x, y", "x, z"), (8, "", "a"),
    ]
    df = spark.createDataFrame(rows, "id long, a string, b string")
    df = df.select("id", tree(F.col("a")).alias("a"), tree(F.col("b")).alias("b"))
    got = {r.id: r for r in df.select(
        "id", (fingerprint(F.col("a")) == fingerprint(F.col("b"))).alias("same"),
        likeness(F.col("a"), F.col("b")).alias("like"), changed_paragraphs(F.col("a"), F.col("b")).alias("changed"),
    ).collect()}
    assert [i for i in got if got[i].same] == [1, 4] == [i for i in got if got[i].like == 1]
    assert 0.9 < got[2].like < 1 and got[2].changed == [7]
    assert got[3].like == 0 and 0 < got[7].like < 1
    assert all(0 <= r.like <= 1 for r in got.values())
