"""Health checks of a raw table."""

from shoplake.plans.quality import table_health


def test_repeats_are_found_without_shuffling_texts(spark, capsys):
    rows = [(1, "a", None), (1, "a", None), (1, None, "a"), (None, "a", "a"), (1, "a", "")]
    report = table_health("notes", spark.createDataFrame(rows, "note_id long, title string, body string"))
    assert {r.check: r.failed for r in report.collect()} == {"rows": 5, "exact_repeats": 1, "required_nulls": 2}
    report.explain()
    shuffles = [line for line in capsys.readouterr().out.splitlines() if "hashpartitioning(" in line]
    assert shuffles and not any("title#" in line or "body#" in line for line in shuffles)
