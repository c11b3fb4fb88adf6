"""Incremental loads and merges equal full rebuilds; replays change nothing."""

import datetime as dt
import random
import uuid
from decimal import Decimal

from shoplake.operators.conform import replace_partitions
from shoplake.plans import warehouse as wh
from shoplake.plans.loads import IncrementalSalesFact, merge_order_changes
from shoplake.sources.raw import Tables
from shoplake.sources.schemas import ORDER_LINES, SHOP_ORDERS

UTC = dt.timezone.utc


def _root(spark):
    return f"{spark.conf.get('spark.checkpoint.dir')}/test-{uuid.uuid4().hex[:10]}"


def _order(oid, ts, status, lsn, updated, currency="VND", shopper=1):
    return (
        oid, f"DH{oid}", shopper, ts, status, "web", "cod", currency, "P01", None,
        Decimal("10.00"), Decimal("100.00"), updated, lsn,
    )


def _line(oid, no, qty, lsn, updated, status="ok", product=1):
    return (oid, no, product, qty, Decimal("50.00"), None, Decimal("0.10"), status, updated, lsn)


def test_replaced_and_emptied_partitions(spark):
    path = _root(spark)
    rows = lambda: sorted(((r.v, r.p) for r in spark.read.schema("v int, p string").parquet(path).collect()), key=str)
    make = lambda *values: spark.createDataFrame(values, "v int, p string")
    replace_partitions(make((1, "x"), (2, "y"), (3, None)), path, "p", ["x", "y", None])
    assert rows() == [(1, "x"), (2, "y"), (3, None)]
    for _ in range(2):  # the row of y moves away, and so does the one without a partition value
        replace_partitions(make((2, "z"), (3, "z")), path, "p", ["y", "z", None])
        assert rows() == [(1, "x"), (2, "z"), (3, "z")]


def test_incremental_fact_equals_rebuild(spark, tiny):
    jan = dt.datetime(2025, 1, 30, 20, 0, tzinfo=UTC)
    feb = dt.datetime(2025, 2, 3, 9, 0, tzinfo=UTC)
    d1 = dt.datetime(2025, 1, 31, tzinfo=UTC)
    d2 = dt.datetime(2025, 2, 4, tzinfo=UTC)
    d3 = dt.datetime(2025, 2, 5, tzinfo=UTC)
    orders_batches = [
        [_order(1, jan, "paid", 1, d1), _order(2, jan, "paid", 2, d1)],
        # Order 1 moves to February; order 2 is cancelled (January empties).
        [_order(1, feb, "paid", 3, d2), _order(2, jan, " Cancelled", 4, d2)],
        # A late, older change of order 1 must not win.
        [_order(1, jan, "paid", 0, d1 - dt.timedelta(days=1))],
        # A new order joins February, which holds an order this batch leaves alone.
        [_order(3, feb, "paid", 8, d3)],
    ]
    lines_batches = [
        [_line(1, 1, 2, 1, d1), _line(2, 1, 1, 2, d1)],
        [_line(1, 1, 3, 5, d2), _line(1, 2, 1, 6, d2)],  # a corrected line and a new one
        # Line 2 corrected to qty 0 is no longer a sale line.
        [_line(1, 2, 0, 7, d3)],
        [_line(3, 1, 1, 9, d3)],
    ]
    t = Tables(spark, tiny)
    products = spark.createDataFrame([(1,)], "product_id bigint")
    fact = IncrementalSalesFact(spark, _root(spark), products, t.fx_rates)
    seen_o, seen_l = [], []
    for i, (ob, lb) in enumerate(zip(orders_batches, lines_batches)):
        seen_o, seen_l = seen_o + ob, seen_l + lb
        o = spark.createDataFrame(ob, SHOP_ORDERS)
        l = spark.createDataFrame(lb, ORDER_LINES)
        so = spark.createDataFrame(seen_o, SHOP_ORDERS)
        sl = spark.createDataFrame(seen_l, ORDER_LINES)
        assert fact.apply(f"b{i}", o, l, so, sl)
        if i == 1:
            assert not fact.apply("b1", o, l, so, sl)  # replay
    all_o = spark.createDataFrame([r for b in orders_batches for r in b], SHOP_ORDERS)
    all_l = spark.createDataFrame([r for b in lines_batches for r in b], ORDER_LINES)
    rebuilt = wh.fact_sales_columns(
        wh.sale_lines(wh.current_orders(all_o), wh.current_lines(all_l), products, t.fx_rates)
    )
    got = fact.read()
    assert got.exceptAll(rebuilt).count() == 0 and rebuilt.exceptAll(got).count() == 0
    assert sorted((r.order_id, r.line_no, r.qty) for r in got.collect()) == [(1, 1, 3), (3, 1, 1)]
    # A new handle on the same folder resumes after the last committed batch.
    again = IncrementalSalesFact(spark, fact.root, products, t.fx_rates)
    assert again.applied() == ["b0", "b1", "b2", "b3"]


def test_batch_recomputes_only_its_own_orders(spark, tiny):
    ts = dt.datetime(2025, 1, 10, tzinfo=UTC)
    fact = IncrementalSalesFact(spark, _root(spark), spark.createDataFrame([(1,)], "product_id bigint"), Tables(spark, tiny).fx_rates)
    for order in (1, 2):  # the changes of order 1 are not needed again for order 2 of the same month
        o = spark.createDataFrame([_order(order, ts, "paid", order, ts)], SHOP_ORDERS)
        l = spark.createDataFrame([_line(order, 1, 4, order, ts)], ORDER_LINES)
        assert fact.apply(f"b{order}", o, l, o, l)
    assert sorted((r.order_id, r.qty) for r in fact.read().collect()) == [(1, 4), (2, 4)]


def test_order_merge_is_order_independent(spark, tiny):
    feed = Tables(spark, tiny).shop_orders
    rows = feed.collect()
    rnd = random.Random(5)
    rnd.shuffle(rows)
    cut = len(rows) // 3
    parts = [rows[:cut], rows[cut: 2 * cut], rows[2 * cut:], rows[:cut]]  # last is a replay
    table = seen = None
    for part in parts:
        batch = spark.createDataFrame(part, feed.schema)
        table, seen = merge_order_changes(table, seen, batch)
    expected = wh.upsert_orders(feed)
    assert table.exceptAll(expected).count() == 0
    assert expected.exceptAll(table).count() == 0
