"""Line deduplication against what a reader would strike out, and odd rows."""

from shoplake.llm import line_dedup


def texts(spark, rows):
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, n_lines string")
    return sorted(
        ((r.doc_id, r.text, r.n_lines, r.n_removed) for r in line_dedup.drop_repeated_lines(df).collect()), key=str
    )


def test_later_runs_go_and_first_ones_stay(spark):
    run = ["r1", "r2", "r3", "r4"]
    rows = [
        (1, "\n".join(["a", *run, "b"])),
        (2, "\n".join(["c", *run, "d"])),
        (3, "\n".join([*run, "e", *run])),
        (4, "one\na\ntwo"),  # a single repeated line stays
        (5, "one line"), (6, "one line"), (7, None), (8, ""), (8, ""), (9, "x\ny\nz\nx\ny\nz"),
    ]
    got = texts(spark, rows)
    assert got == sorted([
        (1, rows[0][1], 6, 0), (2, "c\nd", 6, 4), (3, "e", 9, 8), (4, rows[3][1], 3, 0), (5, "one line", 1, 0),
        (6, "", 1, 1), (7, None, 0, 0), (8, "", 1, 0), (8, "", 1, 0), (9, "x\ny\nz", 6, 3),
    ], key=str)


def earlier_runs(docs, i, size):
    """Positions in document ``i`` of lines in runs of ``size`` that stand earlier."""
    seen = {tuple(d[k : k + size]) for d in docs[:i] for k in range(len(d) - size + 1)}
    found = set()
    for k in range(len(docs[i]) - size + 1):
        run = tuple(docs[i][k : k + size])
        if run in seen:
            found |= set(range(k, k + size))
        seen.add(run)
    return found


def test_repeated_runs_of_three_lines_go_whole(spark):
    import random

    rng = random.Random(3)
    docs = [[rng.choice("abcdefgh") for _ in range(rng.randint(2, 12))] for _ in range(60)]
    # Made-up documents whose first ones hold the middle of runs that later ones repeat whole.
    for j in range(40):
        run = [f"{j}r{k}" for k in range(4)]
        docs += [[f"{j}a", *run[1:3], f"{j}b"], [f"{j}c", *run, f"{j}d"], [f"{j}e", *run, f"{j}f"]]
    got = {i: (text, removed) for i, text, _, removed in texts(spark, [(i, "\n".join(d)) for i, d in enumerate(docs)])}
    for i, lines in enumerate(docs):
        assert len(earlier_runs(docs, i, 3)) <= got[i][1] <= len(earlier_runs(docs, i, 2)), i
    for i in range(62, len(docs), 3):
        assert got[i] == (f"{docs[i][0]}\n{docs[i][-1]}", 4)


def test_long_passages_of_one_or_two_lines_go(spark):
    line = lambda name, words: " ".join(f"{name}{i}" for i in range(words))
    whole, first, second, short = line("w", 50), line("f", 20), line("s", 30), line("t", 49)
    rows = [(0, f"a\n{whole}\nb\n{short}\nc")]
    rows += [(1 + i, f"{i}x\n{first}\n{second}\n{i}y") for i in range(20)]
    rows += [(30, f"d\n{whole}\ne\n{short}\nf"), (31, whole)]
    got = {i: (text, removed) for i, text, _, removed in texts(spark, rows)}
    assert got[0] == (rows[0][1], 0) and got[1] == (rows[1][1], 0)
    assert [got[1 + i] for i in range(1, 20)] == [(f"{i}x\n{i}y", 2) for i in range(1, 20)]
    assert got[30] == (f"d\ne\n{short}\nf", 1) and got[31] == ("", 1)


def test_other_columns_pass_through(spark):
    rows = [(1, "a\nb\nc", 1, "x", None, 4), (2, "a\nb\nc\nd", 5, "y", "z", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, doc long, lines string, matches string, place long")
    got = sorted(tuple(r) for r in line_dedup.drop_repeated_lines(df).collect())
    assert got == [(*rows[0], 3, 0), (2, "d", *rows[1][2:], 4, 3)]


def test_empty_table(spark):
    assert line_dedup.drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
