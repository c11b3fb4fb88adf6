"""Queries without reference SQL, checked against brute force or their bounds."""

import math
import os
import unicodedata
from collections import Counter, defaultdict
from itertools import combinations

from pyspark.sql import functions as F

from conftest import data_root
from shoplake.functions.timeparts import local_date, month_start
from shoplake.plans import customers, dims, quality, sales
from shoplake.plans.clickstream import Clicks, distinct_visitors_daily_approx
from shoplake.plans.warehouse import Warehouse, current_orders
from shoplake.sources.raw import Tables


def _base(drop="sf0.001"):
    return os.path.join(data_root(), drop)


def test_identity_clusters_match_union_find(spark):
    base = _base()
    t = Tables(spark, base)
    known = {r.shopper_id for r in t.shoppers.select("shopper_id").collect()}
    groups = defaultdict(set)
    for r in t.shoppers.select("shopper_id", "email").collect():
        if r.email is not None:
            e = unicodedata.normalize("NFC", r.email.strip().lower())
            if e:
                groups[("email", e)].add(r.shopper_id)
    for r in t.web_events.select("visitor_id", "shopper_id").collect():
        if r.visitor_id is not None and r.shopper_id in known:
            groups[("visitor", r.visitor_id)].add(r.shopper_id)
    owner = {r.order_id: r.shopper_id for r in current_orders(t.shop_orders).collect()}
    for r in t.payments.select("order_id", "device_fp").collect():
        s = owner.get(r.order_id)
        if r.device_fp is not None and s in known:
            groups[("device", r.device_fp)].add(s)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for members in groups.values():
        members = sorted(members)
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = defaultdict(list)
    for n in list(parent):
        comps[find(n)].append(n)
    expected = {n: (min(c), len(c)) for c in comps.values() if len(c) >= 2 for n in c}
    got = {r.shopper_id: (r.cluster_id, r.cluster_size) for r in dims.identity_clusters(spark, base).collect()}
    assert got == expected


def test_frequent_itemsets_match_exhaustive_count(spark):
    base = _base()
    fact = Warehouse(spark, base).fact_sales
    baskets = defaultdict(set)
    for r in fact.select("order_id", "product_id").collect():
        baskets[r.order_id].add(r.product_id)
    n = len(baskets)
    threshold = max(2, math.ceil(customers.MIN_SUPPORT * n - 1e-9))
    counts = Counter()
    for items in baskets.values():
        items = sorted(items)
        for k in range(1, len(items) + 1):
            for combo in combinations(items, k):
                counts[combo] += 1
    expected = {c: v for c, v in counts.items() if v >= threshold}
    got = {tuple(r["items"]): r.baskets for r in customers.frequent_itemsets(spark, base).collect()}
    assert got == expected


def test_stratified_sample_bounds_and_reproducibility(spark):
    base = _base("sf0.01")
    orders = Warehouse(spark, base).current_orders
    a = quality.stratified_order_sample(spark, base)
    b = quality.stratified_order_sample(spark, base)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.select("order_id").distinct().count() == a.count()
    picked = {(r.channel, r.month): r.n for r in a.groupBy("channel", "month").agg(F.count(F.lit(1)).alias("n")).collect()}
    sizes = (
        orders.select(
            F.coalesce("channel", F.lit("unknown")).alias("channel"),
            month_start(local_date("order_ts")).alias("month"),
        )
        .groupBy("channel", "month")
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    )
    for r in sizes:
        k = picked.get((r.channel, r.month), 0)
        lo = max(1, math.floor(0.01 * r.n) - 3 * math.sqrt(0.01 * r.n))
        hi = math.ceil(0.01 * r.n) + 3 * math.sqrt(0.01 * r.n) + 1
        assert lo <= k <= hi


def test_visitor_sketches_within_error(spark):
    base = _base("sf0.01")
    events = Clicks(spark, base).events.withColumn("device", F.coalesce("device", F.lit("unknown")))
    est = {(r.level, r.period_start, r.device): r.visitors_est for r in distinct_visitors_daily_approx(spark, base).collect()}
    exact_day = {
        ("day", r.event_date, r.device): r.n
        for r in events.groupBy("event_date", "device").agg(F.countDistinct("visitor_id").alias("n")).collect()
    }
    errs = [abs(est[k] - v) / v for k, v in exact_day.items()]
    assert max(errs) <= 0.05
    assert sum(e <= 0.02 for e in errs) >= 0.95 * len(errs)
    assert {k for k in est if k[0] == "day"} == set(exact_day)


def test_buyer_sketches_and_kll_quantiles_within_bounds(spark):
    base = _base("sf0.01")
    wh = Warehouse(spark, base)
    est = sales.distinct_buyers_sketch(spark, base).filter(F.col("level") == "year").collect()
    exact = {
        (r.area, r.year): r.n
        for r in sales.area_of(wh.fact_sales, wh.provinces)
        .filter(F.col("shopper_id").isNotNull())
        .groupBy("area", F.year("order_date").alias("year"))
        .agg(F.countDistinct("shopper_id").alias("n"))
        .collect()
    }
    for r in est:
        assert abs(r.buyers_est - exact[(r.area, r.year)]) / exact[(r.area, r.year)] <= 0.05
    q = sales.order_value_percentiles_approx(spark, base).collect()
    values = defaultdict(list)
    for r in wh.fact_orders.filter(F.col("lines") > 0).select(
        F.coalesce("ship_province_code", F.lit("unknown")).alias("p"),
        F.trunc("order_date", "month").alias("m"),
        F.col("net_vnd").cast("double").alias("v"),
    ).collect():
        values[(r.p, r.m)].append(r.v)
    for r in q:
        vals = sorted(values[(r.province, r.order_month)])
        assert r.orders == len(vals)
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert vals[0] <= v <= vals[-1]
            if len(vals) >= 100:
                share = sum(x <= v for x in vals) / len(vals)
                assert abs(share - p) <= 0.01
