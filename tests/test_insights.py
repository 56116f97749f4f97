"""Analyses of customers, products and trends: against their SQL, and on small rows worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlens.operators import baskets, clean, offers, sales, waiting
from orderlens.operators import trends as ops
from orderlens.plans import customers, products, trends
from orderlens.sources.tables import OrderTables
from tests.conftest import assert_matches_sql, data_dir

D = dt.date

JOBS = [(m, name) for m in (customers, products, trends) for name in dir(m)
        if f"{name.upper()}_SQL" in dir(m) and not name.startswith("_")]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("module,name", JOBS, ids=[name for _, name in JOBS])
def test_job_matches_sql(spark, module, name, folder):
    assert_matches_sql(getattr(module, name)(spark, data_dir(folder)), getattr(module, f"{name.upper()}_SQL"), data_dir(folder))


def months(spark, amounts: dict[str, list], start: int = 1995 * 12):
    """Monthly revenue by category from January 1995 on; None leaves a month out."""
    rows = [(name, D((start + k) // 12, (start + k) % 12 + 1, 1), Decimal(x))
            for name, own in amounts.items() for k, x in enumerate(own) if x is not None]
    return spark.createDataFrame(rows, "category_name string, month_day date, sum_amount decimal(28,4)")


def test_pairs_of_a_very_large_order_are_all_counted(spark):
    rows = [(1, p, 1) for p in range(2000)] + [(2, 5, 1), (2, 7, 3), (2, 7, 1), (2, 9, -1), (3, 7, 1), (3, 9, 0)]
    lines = spark.createDataFrame(rows, "order_id long, product_id long, quantity int")
    found = baskets.products_together(baskets.order_products(lines), per_task=300)
    assert found.count() == 2000 * 1999 // 2
    assert tuple(found.where("product_a = 5 and product_b = 7").first()) == (5, 7, 2, 2, 3, 2 * 3 / (2 * 3))
    assert tuple(found.where("product_a = 7 and product_b = 9").first()) == (7, 9, 1, 3, 1, 1 * 3 / 3)


@pytest.mark.parametrize("sent_pairs", [0, 1_000])
def test_offers_follow_shared_purchases(spark, sent_pairs):
    rows = [(1, 10), (1, 11), (2, 10), (2, 11), (2, 12), (3, 10), (3, 13), (4, 99)]
    orders = spark.createDataFrame([(u * 100 + p, u) for u, p in rows] * 2 + [(7, None)], "order_id long, user_id long")
    lines = spark.createDataFrame([(u * 100 + p, p) for u, p in rows] * 3 + [(7, 12), (110, None)], "order_id long, product_id long")
    bought = offers.bought_products(orders, lines)
    # User 2 shares two products with user 1 and owns 12; user 3 shares one and owns 13; user 4 is alone.
    found = sorted(map(tuple, offers.next_products(bought, sent_pairs=sent_pairs).collect()))
    assert found == [(1, 1, 12, 2), (1, 2, 13, 1), (2, 1, 13, 1), (3, 1, 11, 2), (3, 2, 12, 1)]
    assert offers.next_products(bought, most=1, sent_pairs=sent_pairs).count() == 3
    assert offers.next_products(bought.limit(0), sent_pairs=sent_pairs).count() == 0


def test_offers_are_the_same_however_the_work_is_dealt(spark):
    rows = [(u, p) for u in range(40) for p in range(30) if (u * 7 + p * p) % 5 < 2 or u == 3 and p != 4]
    bought = spark.createDataFrame(rows, "user_id long, product_id long")
    own = {u: {p for v, p in rows if v == u} for u in range(40)}
    expected = []
    for u, mine in own.items():
        scores = {p: sum(len(mine & other) for other in own.values() if p in other) for p in set(range(30)) - mine}
        best = sorted((-score, p) for p, score in scores.items() if score)[:10]
        expected += [(u, k, p, -score) for k, (score, p) in enumerate(best, 1)]
    for pairs, purchases in (10**6, 10**6), (200, 100):
        found = offers.next_products(bought, sent_pairs=pairs, sent_purchases=purchases).collect()
        assert sorted(map(tuple, found)) == sorted(expected)


def test_change_drivers_add_up(spark):
    orders = spark.createDataFrame([(1, D(1996, 5, 1)), (2, D(1997, 5, 1)), (3, D(1998, 1, 1))], "order_id long, order_date date")
    lines = spark.createDataFrame(
        [(1, 1, 10, Decimal(100)), (2, 1, 20, Decimal(300)), (2, 2, 5, Decimal(50)), (1, 3, 4, Decimal(40)), (2, 1, 9, None),
         (1, 4, 1, Decimal(10)), (2, 4, -1, Decimal(-10)), (3, 1, 99, Decimal(9))],
        "order_id long, product_id long, quantity int, amount decimal(18,4)")
    products = spark.createDataFrame([(k, 1) for k in range(1, 5)], "product_id long, category_id long")
    categories = spark.createDataFrame([(1, "Tea")], "category_id long, category_name string")
    row = ops.change_drivers(orders, lines, products, categories, 1996, 1997).first()
    # Product 1 doubles at 10 a piece (+100) and costs 15 instead (+100); 2 is new, 3 gone, 4 only returned.
    assert tuple(row) == ("Tea", 150, 340, 100.0, 100.0, 50 - 40 - 20)
    assert row.volume_effect + row.price_effect + row.range_effect == row.amount_1997 - row.amount_1996


def test_seasonality_counts_missing_months_as_nothing(spark):
    flat = [12] * 24
    flat[11] = None
    found = {(r.category_name, r.month_no): (r.years, r.season_index) for r in ops.seasonality(
        months(spark, {"flat": flat, "short": [5] * 12, "one": [7] * 13})).collect()}
    assert found["one", 7] == (1, 100.0) and not any(name == "short" for name, _ in found)
    # December is missing: eleven of twelve months sell, eleven and a half where it is an outer month.
    assert found["flat", 7] == (1, pytest.approx(1200 / 11)) and ("flat", 12) not in found
    assert found["flat", 6] == (1, pytest.approx(1200 / 11.5))
    assert len([k for k in found if k[0] == "flat"]) == 11


def test_trend_sees_through_the_season(spark):
    season = [100, 5, 70, 1, 30, 60, 2, 90, 8, 40, 55, 20]
    found = {r.category_name: (r.score, r.z, r.trend) for r in ops.seasonal_trend(months(spark, {
        "up": [x + year for year in range(4) for x in season], "down": [x - year for year in range(4) for x in season],
        "same": season * 4, "once": season,
        "ties": [x + (year == 3) for year in range(4) for x in season]})).collect()}
    up = 12 * 6
    assert found["up"] == (up, pytest.approx((up - 1) / (12 * 4 * 3 * 13 / 18) ** 0.5), "rising")
    assert found["down"][0] == -up and found["down"][2] == "falling"
    assert found["same"] == found["once"] == (0, 0.0, "none")
    assert found["ties"] == (36, pytest.approx(35 / (12 * (4 * 3 * 13 - 3 * 2 * 11) / 18) ** 0.5), "rising")


def test_forecast_beats_last_year_and_ignores_the_future(spark):
    monthly = months(spark, {"bulk": [5, 900] * 13 + [10, 20, 30, None] * 3 + [9999] * 2, "new": [None] * 36 + [50, 70, 9], "gone": [8] * 20})
    found = {(r.category_name, r.month_day): r.forecast_amount for r in ops.forecast(monthly, "1998-03-01").collect()}
    expected = {"bulk": 15.0, "new": 60.0, "gone": 0.0}
    assert found == {(name, D(1998, month, 1)): value for name, value in expected.items() for month in (3, 4, 5)}
    for folder in ("sf0.01", "sf0.1"):
        t = OrderTables(spark, data_dir(folder))
        actual = {(r.category_name, r.month_day): float(r.sum_amount) for r in sales.category_monthly_sales(
            t.shop_orders, t.order_lines.where("amount is not null"), t.products, t.categories, month="date").collect()}
        expected = trends.category_sales_forecast(spark, data_dir(folder)).collect()
        missed = [sum(abs(actual.get((r.category_name, r.month_day), 0) - guess(r)) for r in expected)
                  for guess in (lambda r: r.forecast_amount, lambda r: actual.get((r.category_name, r.month_day.replace(year=1997)), 0))]
        assert missed[0] <= missed[1]


def test_unusual_days_keep_their_kind_at_any_scale(spark):
    amounts = {D(1997, 1, 1) + dt.timedelta(k): 10 for k in range(60) if k != 30} | {D(1997, 1, 20): 20, D(1997, 1, 21): 19}
    for times in (1, 1000):
        daily = spark.createDataFrame([("Tea", day, Decimal(x * times)) for day, x in amounts.items()],
                                      "category_name string, order_date date, revenue decimal(28,4)")
        assert {(r.order_date, r.revenue, r.usual_revenue, r.kind) for r in ops.unusual_days(daily).collect()} == {
            (D(1997, 1, 20), 20 * times, 10 * times, "surge"), (D(1997, 1, 31), 0, 10 * times, "drop")}


def test_overdue_needs_more_than_the_longest_gap(spark):
    rows = [(1, "a", D(1998, 1, 1)), (2, "a", D(1998, 1, 11)), (3, "b", D(1998, 1, 2)), (4, "b", D(1998, 1, 11)),
            (5, "c", D(1998, 1, 1)), (6, None, D(1998, 1, 1)), (7, "b", D(1998, 2, 1))]
    lines = [(4, 1, Decimal(5)), (4, 2, None), (3, 1, Decimal(-2)), (7, 1, Decimal(99))]
    for times in (1, 3):
        found = waiting.overdue_customers(
            spark.createDataFrame(rows * times, "order_id long, customer_id string, order_date date"),
            spark.createDataFrame(lines * times, "order_id long, line_no int, amount decimal(18,4)"), "1998-01-21")
        assert [tuple(r) for r in found.collect()] == [("b", D(1998, 1, 11), 10, 9, Decimal(3))]


def test_open_waits_count_as_waiting(spark):
    rows = [("a", 1), ("a", 3), ("a", 3), ("b", 1), ("b", 5), ("c", 4), (None, 9)]
    orders = spark.createDataFrame([(c, D(1998, 1, d)) for c, d in rows], "customer_id string, order_date date")
    # First waits: a 2 days, b 4, c open for 5.  Later ones are all open.
    assert sorted(map(tuple, waiting.waiting_times(orders).collect())) == [
        ("first", 2, 3, 1, pytest.approx(200 / 3)), ("first", 4, 2, 1, pytest.approx(100 / 3))]


def test_reorder_chance_uses_only_what_was_known(spark):
    from orderlens.operators.reorder import reorder_probability

    orders = OrderTables(spark, data_dir("sf0.1")).web_orders.select("order_id", "user_id", "order_time").cache()
    before, after = (orders.where(f"order_time {sign} timestamp_ntz'2016-10-01 00:00:00'") for sign in ("<", ">="))
    found = reorder_probability(orders, "2016-10-01").toPandas().set_index("user_id")["reorder_probability"].sort_index()
    alone = reorder_probability(before, "2016-10-01").toPandas().set_index("user_id")["reorder_probability"].sort_index()
    assert found.between(0, 1).all() and (found - alone).abs().max() < 1e-6
    bought = {r.user_id for r in after.where("order_time < timestamp_ntz'2016-11-01 00:00:00'").select("user_id").distinct().collect()}
    often = before.groupBy("user_id").agg(F.countDistinct("order_id").alias("n")).toPandas().set_index("user_id")["n"].sort_index()
    came = found.index.isin(bought)

    def right_pairs(score) -> float:
        ranks = score.rank()[came]
        return (ranks.sum() - len(ranks) * (len(ranks) + 1) / 2) / (len(ranks) * (~came).sum())

    assert list(found.index) == list(often.index)
    assert right_pairs(found) >= right_pairs(often) - 0.05
    assert abs(found.mean() - came.mean()) <= 0.15
    # With nothing to learn from, all get the same chance.
    new = reorder_probability(before.where("order_time >= timestamp_ntz'2016-09-05 00:00:00'"), "2016-10-01")
    assert new.agg(F.countDistinct("reorder_probability")).first()[0] == 1


def test_clean_sales_stay_the_same_after_another_run(spark, tmp_path):
    orders = [(1, D(1998, 1, 1), " c1 "), (2, D(1998, 1, 2), None), (3, D(1998, 1, 3), "é")]
    lines = [(1, 1, 1, 2, Decimal(5)), (1, 2, 9, 1, Decimal(-1)), (2, 1, 1, 1, None), (3, 1, 2, 1, Decimal(7)), (4, 1, 1, 1, None)]
    products = spark.createDataFrame([(1, 1), (2, None)], "product_id long, category_id long")
    categories = spark.createDataFrame([(1, " Tea")], "category_id long, category_name string")

    def run(times: int, more=()):
        store = clean.store_clean_sales(
            str(tmp_path), spark.createDataFrame(orders * times, "order_id long, order_date date, customer_id string"),
            spark.createDataFrame(lines * times + list(more), "order_id long, line_no int, product_id long, quantity int, amount decimal(18,4)"),
            products, categories)
        return (sorted(map(tuple, store.read("sales", clean.SALES_SCHEMA).collect())),
                {(r.order_id, r.line_no, r.reason) for r in store.read("rejects", clean.REJECTS_SCHEMA).collect()}, store.last_batch())

    first = run(1)
    assert first == ([(1, 1, D(1998, 1, 1), "C1", 1, " Tea", 2, 5), (1, 2, D(1998, 1, 1), "C1", 9, None, 1, -1),
                      (3, 1, D(1998, 1, 3), "é", 2, None, 1, 7)], {(2, 1, "no amount"), (4, 1, "no order")}, 1)
    assert run(1) == first
    assert run(2)[:2] == first[:2]
    assert len(run(1, [(1, 3, 1, 1, Decimal(1))])[0]) == 4
