"""Operators checked against brute-force Python on small hand-made rows."""

import datetime as dt
import random
import unicodedata
from decimal import Decimal

from pyspark.sql import functions as F

from shoplake.functions.text import normalize_email, normalize_term
from shoplake.functions.timeparts import iso_weekday, local_date, local_hour
from shoplake.operators.asof import attach_rate, daily_rates, lookup_version
from shoplake.operators.dedup import earliest_per_key, latest_per_key
from shoplake.operators.graph import connected_components, star_edges
from shoplake.operators.ranking import discrete_percentiles, global_rank, middle_median
from shoplake.operators.rules import apply_rules
from shoplake.operators.sessions import assign_sessions, last_match_before, previous_in_key
from shoplake.operators.sketches import hll_estimate, hll_merge, hll_sketch

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 3, 9, 23, 0, tzinfo=UTC)
MIN = dt.timedelta(minutes=1)
US = dt.timedelta(microseconds=1)


def _events(spark, rows):
    return spark.createDataFrame(rows, "visitor_id string, event_id bigint, event_ts timestamp, kind string")


def _odd_timeline():
    rows = []
    eid = 0

    def add(v, ts, kind="view"):
        nonlocal eid
        eid += 1
        rows.append((v, eid, ts, kind))

    # Gap of exactly 30 minutes stays; 30 minutes and a microsecond splits.
    add("a", T0)
    add("a", T0 + 30 * MIN)
    add("a", T0 + 60 * MIN + US)
    # Tied timestamps, ordered by event id.
    add("a", T0 + 61 * MIN)
    add("a", T0 + 61 * MIN, "touch")
    # A session crossing midnight and several buckets.
    for i in range(12):
        add("b", T0 + i * 25 * MIN, "touch" if i % 5 == 0 else "view")
    # A busy visitor over many days with random gaps.
    rnd = random.Random(7)
    ts = T0
    for _ in range(300):
        ts = ts + dt.timedelta(minutes=rnd.choice([1, 5, 29, 30, 31, 240, 1500]))
        add("busy", ts, rnd.choice(["view", "view", "touch"]))
    add("single", T0)
    return rows


def _brute_sessions(rows, gap=30 * MIN):
    out = {}
    by_v = {}
    for v, eid, ts, _ in rows:
        by_v.setdefault(v, []).append((ts, eid))
    for v, evs in by_v.items():
        evs.sort()
        start, prev = None, None
        for ts, eid in evs:
            if prev is None or ts - prev > gap:
                start = ts
            out[eid] = start
            prev = ts
    return out


def test_sessions_match_single_scan(spark):
    rows = _odd_timeline()
    expected = _brute_sessions(rows)
    for bucket in (60, 24 * 60):
        got = assign_sessions(_events(spark, rows), bucket_minutes=bucket).select(
            "event_id", "session_start"
        )
        result = {r.event_id: r.session_start.replace(tzinfo=UTC) for r in got.collect()}
        assert result == {k: v for k, v in expected.items()}


def test_previous_and_last_match(spark):
    rows = _odd_timeline()
    df = _events(spark, rows)
    prev = previous_in_key(df, "visitor_id", "event_ts", "event_id", "event_id", "prev", 60)
    touch = last_match_before(
        df, "visitor_id", "event_ts", "event_id", "event_id", F.col("kind") == "touch", "t", 60
    )
    by_v = {}
    for v, eid, ts, kind in rows:
        by_v.setdefault(v, []).append((ts, eid, kind))
    exp_prev, exp_touch = {}, {}
    for evs in by_v.values():
        evs.sort()
        last_touch = None
        for i, (ts, eid, kind) in enumerate(evs):
            exp_prev[eid] = evs[i - 1][1] if i else None
            exp_touch[eid] = last_touch
            if kind == "touch":
                last_touch = eid
    assert {r.event_id: r.prev for r in prev.collect()} == exp_prev
    assert {r.event_id: r.t for r in touch.collect()} == exp_touch


def test_rank_percentiles_and_median(spark):
    rnd = random.Random(3)
    rows = [(g, rnd.choice([None, *range(20)])) for g in ("x", "y", "z") for _ in range(rnd.randint(1, 60))]
    rows.append(("solo", 5))
    df = spark.createDataFrame(rows, "g string, v int")
    probs = {"p50": 0.5, "p90": 0.9, "p99": 0.99, "p20": 0.2}
    got = {r.g: r for r in discrete_percentiles(df, ["g"], "v", probs).collect()}
    med = {r.g: r.median for r in middle_median(df, ["g"], "v").collect()}
    for g in {r[0] for r in rows}:
        vals = sorted(v for gg, v in rows if gg == g and v is not None)
        for name, p in probs.items():
            k = next(i for i in range(1, len(vals) + 1) if i / len(vals) >= p - 1e-12)
            assert getattr(got[g], name) == vals[k - 1], (g, name)
        n = len(vals)
        expect = (vals[(n - 1) // 2] + vals[n // 2]) / 2
        assert med[g] == expect
    ranked = global_rank(
        df.filter(F.col("v").isNotNull()), ["g"], [F.col("v").desc()], sum_col="v", running_col="before"
    )
    for r in ranked.collect():
        vals = sorted((v for gg, v in rows if gg == r.g and v is not None), reverse=True)
        assert vals[r.rank - 1] == r.v
        assert r.before == sum(vals[: r.rank - 1])


def test_latest_and_earliest_per_key(spark):
    rows = [(1, 10, 1, "a"), (1, 10, 1, "a"), (1, 12, 0, "b"), (1, 12, 3, "c"), (2, 5, 5, "z")]
    df = spark.createDataFrame(rows, "k int, t int, s int, v string")
    latest = {r.k: r.v for r in latest_per_key(df, ["k"], ["t", "s"]).collect()}
    first = earliest_per_key(df, ["k"], ["t", "s"]).collect()
    assert latest == {1: "c", 2: "z"}
    assert sorted((r.k, r.v) for r in first) == [(1, "a"), (2, "z")]


def test_rates_carry_forward(spark):
    fx = spark.createDataFrame(
        [
            (dt.date(2024, 1, 5), "USD", Decimal("24000.00")),  # Friday
            (dt.date(2024, 1, 5), "USD", Decimal("24000.00")),  # repeated row
            (dt.date(2024, 1, 8), "USD", Decimal("24100.00")),
            (dt.date(2024, 1, 9), "EUR", Decimal("26000.00")),
        ],
        "rate_date date, currency string, vnd_per_unit decimal(14,2)",
    )
    facts = spark.createDataFrame(
        [
            (1, "USD", dt.date(2024, 1, 6)),
            (2, "USD", dt.date(2024, 1, 4)),
            (3, "USD", dt.date(2024, 2, 1)),
            (4, "VND", dt.date(2023, 1, 1)),
            (5, "EUR", dt.date(2024, 1, 8)),
            (6, "GBP", dt.date(2024, 1, 8)),
        ],
        "id int, currency string, d date",
    )
    got = {
        r.id: (r.rate, r.rate_date)
        for r in attach_rate(facts, daily_rates(fx), F.col("currency"), F.col("d")).collect()
    }
    assert got[1] == (Decimal("24000.00"), dt.date(2024, 1, 5))
    assert got[2] == (None, None)
    assert got[3] == (Decimal("24100.00"), dt.date(2024, 1, 8))
    assert got[4] == (Decimal("1.00"), dt.date(2023, 1, 1))
    assert got[5] == (None, None)
    assert got[6] == (None, None)


def test_lookup_version_boundaries(spark):
    versions = spark.createDataFrame(
        [(1, "v1", T0, T0 + MIN), (1, "v2", T0 + MIN, None)],
        "k int, name string, valid_from timestamp, valid_to timestamp",
    )
    facts = spark.createDataFrame(
        [(1, T0 - US), (1, T0), (1, T0 + MIN), (2, T0)], "k int, at timestamp"
    )
    got = sorted(
        (r.k, r.at.replace(tzinfo=UTC), r.name or "")
        for r in lookup_version(facts, versions, "k", "at").collect()
    )
    assert got == [(1, T0 - US, ""), (1, T0, "v1"), (1, T0 + MIN, "v2"), (2, T0, "")]


def test_rules_name_every_failure(spark):
    df = spark.createDataFrame([(1, None), (-1, "x"), (5, "ok")], "q int, s string")
    out = apply_rules(
        df, [("q_positive", F.col("q") > 0), ("s_ok", F.col("s") == "ok"), ("q_small", F.col("q") < 3)]
    ).orderBy("q").collect()
    assert [r.failed_rules for r in out] == [["q_positive", "s_ok"], ["s_ok"], ["q_small"]]
    assert [r.accepted for r in out] == [False, False, False]


def test_connected_components_match_union_find(spark):
    rnd = random.Random(11)
    edges = [(rnd.randint(0, 80), rnd.randint(0, 80)) for _ in range(70)]
    edges += [(i, i + 1) for i in range(100, 140)]  # a long chain
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e}
    comp = {}
    for n in nodes:
        comp.setdefault(find(n), []).append(n)
    expected = {n: min(members) for members in comp.values() for n in members}
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == expected


def test_star_edges_do_not_emit_all_pairs(spark):
    members = spark.createDataFrame(
        [("g", i) for i in range(50)] + [("h", 7), ("h", 7)], "grp string, node bigint"
    )
    edges = star_edges(members, ["grp"], "node").collect()
    assert len(edges) == 49
    assert {e.src for e in edges} == {0}


def test_local_time_parts(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 12, 31, 16, 59, 59, tzinfo=UTC),), (dt.datetime(2024, 12, 31, 17, 0, tzinfo=UTC),)],
        "ts timestamp",
    )
    out = df.select(local_date("ts").alias("d"), local_hour("ts").alias("h")).collect()
    assert [(r.d, r.h) for r in out] == [(dt.date(2024, 12, 31), 23), (dt.date(2025, 1, 1), 0)]
    wd = spark.createDataFrame([(dt.date(2024, 1, 1),), (dt.date(2024, 1, 7),)], "d date")
    assert [r.w for r in wd.select(iso_weekday("d").alias("w")).collect()] == [1, 7]


def test_text_normalization(spark):
    decomposed = unicodedata.normalize("NFD", "Son Môi")  # made-up search text
    df = spark.createDataFrame(
        [(f"  {decomposed}\t  ĐỎ ",), ("   ",), (None,), (" A@B.vn ",)], "s string"
    )
    out = df.select(normalize_term("s").alias("t"), normalize_email("s").alias("e")).collect()
    assert out[0].t == unicodedata.normalize("NFC", "son môi đỏ")
    assert out[1].t is None and out[2].t is None
    assert out[3].e == "a@b.vn"


def test_hll_merges_stay_within_error(spark):
    rows = [(d, f"v{(d * 7919 + i) % 30000}") for d in range(14) for i in range(4000)]
    df = spark.createDataFrame(rows, "day int, visitor string")
    days = df.groupBy("day").agg(hll_sketch("visitor").alias("s"))
    merged = days.agg(hll_merge("s").alias("s")).select(hll_estimate("s").alias("n")).collect()[0].n
    exact = len({v for _, v in rows})
    assert abs(merged - exact) / exact < 0.02
