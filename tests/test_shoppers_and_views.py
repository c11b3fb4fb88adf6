"""The wide shopper row and the most viewed products, against plain Python."""

import os
from collections import Counter, defaultdict

import pytest

from conftest import data_root
from shoplake.functions.timeparts import month_start
from shoplake.plans import clickstream, shoppers
from shoplake.plans.dims import current_shopper_profile
from shoplake.plans.warehouse import Warehouse


@pytest.mark.parametrize("drop", ["sf0.001", "odd"])
def test_shopper_rows_match_a_plain_count(spark, drop):
    base = os.path.join(data_root(), drop)
    wh = Warehouse(spark, base)
    bought, visits, disputed = defaultdict(list), defaultdict(list), Counter()
    for r in wh.sales_with_product.collect():
        bought[r.shopper_id].append(r)
    for r in clickstream.sessionize_web_events(spark, base).collect():
        visits[r.shopper_id].append(r.session_end)
    owner = {r.order_id: r.shopper_id for r in wh.current_orders.collect()}
    for r in wh.raw.payments.collect():
        if r.chargeback:
            disputed[owner.get(r.order_id)] += 1
    profiles = {r.shopper_id: r for r in current_shopper_profile(spark, base).collect()}
    got = shoppers.shopper_360(spark, base).collect()
    assert len(got) == len(profiles) and {r.shopper_id for r in got} == set(profiles)
    for r in got:
        lines, seen, own = bought[r.shopper_id], visits[r.shopper_id], profiles[r.shopper_id]
        spent = defaultdict(int)
        for x in lines:
            spent[x.category] += x.net_vnd or 0
        assert (r.tier, r.province_code) == (own.tier, own.province_code)
        assert r.orders == len({x.order_id for x in lines})
        assert float(r.revenue) == pytest.approx(float(sum(spent.values())), abs=0.01)
        assert r.last_order == max((x.order_date for x in lines), default=None)
        assert r.returned_lines == sum(x.is_returned for x in lines)
        assert r.top_category == min(spent, key=lambda c: (-spent[c], c), default=None)
        assert (r.sessions, r.last_seen) == (len(seen), max(seen, default=None))
        assert r.chargebacks == disputed[r.shopper_id]


def check_views(rows, exact):
    """Counts are never too low and at most 0.1 % of all views too high."""
    found = defaultdict(list)
    for r in rows:
        found[r.month].append(r)
    for month, counts in exact.items():
        total, top = sum(counts.values()), sorted(found[month], key=lambda r: r["rank"])
        assert [r["rank"] for r in top] == list(range(1, len(top) + 1)) and len(top) <= 20
        assert top == sorted(top, key=lambda r: (-r.views_est, r.product_id))
        assert all(counts[r.product_id] <= r.views_est <= counts[r.product_id] + 0.001 * total for r in top)
        last = sorted(counts.values(), reverse=True)[:20][-1] if len(counts) >= 20 else 0
        assert {p for p, n in counts.items() if n > last + 0.002 * total} <= {r.product_id for r in top}


def test_most_viewed_products_are_within_their_bounds(spark):
    base = os.path.join(data_root(), "sf0.01")
    events = clickstream.Clicks(spark, base).events.filter("event_type = 'product_view' and product_id is not null")
    exact = defaultdict(Counter)
    for r in events.groupBy(month_start("event_date").alias("month"), "product_id").count().collect():
        exact[r.month][r.product_id] = r["count"]
    check_views(clickstream.heavy_hitter_products_approx(spark, base).collect(), exact)


def test_bounds_hold_for_more_products_than_a_sketch_tracks(spark):
    views = spark.range(400_000).selectExpr(
        "date_add(date'2025-03-01', int(id % 30)) event_date", "'product_view' event_type",
        "if(id % 4 = 0, id % 200, 1000 + pmod(hash(id), 60000)) product_id")
    exact = defaultdict(Counter)
    for r in views.groupBy(month_start("event_date").alias("month"), "product_id").count().collect():
        exact[r.month][r.product_id] = r["count"]
    assert len(exact) == 1 and len(next(iter(exact.values()))) > 2 * clickstream.TRACKED_PRODUCTS
    check_views(clickstream.heavy_hitters_report(clickstream.view_day_sketches(views)).collect(), exact)
