import datetime as dt

import pytest

from orderlens import session
from orderlens.operators import cycles
from orderlens.plans import cycles as jobs
from orderlens.sources.tables import OrderTables
from tests.conftest import assert_matches_sql, assert_rows_equal, data_dir

D = dt.date


def orders_frame(spark, rows):
    return spark.createDataFrame(rows, "order_id bigint, customer_id string, order_date date")


# Made-up order histories for the tests: a repeat buyer, a one-time buyer, a same-day tie with a repeated row,
# a buyer whose earlier order falls before the cutoff, and a NULL customer.
EDGE_ORDERS = [
    (1, "c1", D(2024, 1, 1)), (2, "c1", D(2024, 1, 4)), (3, "c1", D(2024, 1, 8)),
    (4, "c2", D(2024, 1, 5)),
    (5, "c3", D(2024, 1, 10)), (6, "c3", D(2024, 1, 10)), (6, "c3", D(2024, 1, 10)),
    (7, "c4", D(2023, 12, 31)), (8, "c4", D(2024, 1, 20)),
    (9, None, D(2024, 1, 2)), (10, None, D(2024, 1, 3)),
    (11, " c1", D(2024, 1, 2)),
]


def test_order_gaps_edge_cases(spark):
    out = cycles.order_gaps(orders_frame(spark, EDGE_ORDERS)).collect()
    expected = [
        (2, "c1", D(2024, 1, 4), 3), (3, "c1", D(2024, 1, 8), 4),
        (6, "c3", D(2024, 1, 10), 0), (6, "c3", D(2024, 1, 10), 0),
        (8, "c4", D(2024, 1, 20), 20), (10, None, D(2024, 1, 3), 1),
    ]
    assert_rows_equal([tuple(r) for r in out], expected)


def test_order_gaps_laws_hold_after_repartition(spark):
    df = orders_frame(spark, EDGE_ORDERS * 3).repartition(5)
    out = cycles.order_gaps(df)
    groups = df.select("customer_id").distinct().count()
    assert out.count() == df.count() - groups


def test_purchase_cycle_edge_cases(spark):
    out = cycles.purchase_cycle(orders_frame(spark, EDGE_ORDERS), since="2024-01-01").collect()
    got = {r.customer_id: (r.diff, r.purchasing_cycle) for r in out}
    assert got == {"c1": (7, 3), "c3": (0, 0), None: (1, 1)}


def test_purchase_cycle_rejects_single_order_minimum(spark):
    with pytest.raises(ValueError):
        cycles.purchase_cycle(orders_frame(spark, EDGE_ORDERS), min_orders=1)


def test_purchase_cycle_simple_includes_one_time_buyers(spark):
    out = cycles.purchase_cycle_simple(orders_frame(spark, EDGE_ORDERS), "2024-01-01", "2024-03-30")
    got = {r.customer_id: r.cycle_days for r in out.collect()}
    assert got["c1"] == 30.0 and got["c2"] == 90.0 and got["c3"] == 30.0 and got["c4"] == 90.0


def test_customer_profile_cycle_not_above_max_gap(spark):
    out = cycles.customer_order_profile(orders_frame(spark, EDGE_ORDERS)).collect()
    got = {r.customer_id: (r.cnt_order, r.purchasing_cycle, r.max_gap_days) for r in out}
    assert got["c1"] == (3, 3, 4)
    assert got["c2"] == (1, None, None)
    assert got["c3"] == (3, 0, 0)
    assert got[None] == (2, 1, 1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", [
    "order_gaps", "purchase_cycle", "purchase_cycle_simple", "customer_order_profile",
    "order_gap_histogram", "purchase_cycle_histogram", "filter_after_window",
    "web_order_gaps", "web_purchase_cycle", "web_order_gap_histogram",
    "repeat_customer_share", "repeat_customer_share_by_category",
    "approx_gap_quantiles", "returning_buyers_by_month", "customer_cohort_retention", "days_to_second_order",
])
def test_jobs_match_sql(spark, folder, name):
    df = getattr(jobs, name)(spark, data_dir(folder))
    assert_matches_sql(df, getattr(jobs, name.upper() + "_SQL"), data_dir(folder), rel=1e-9)


def test_preview_rows_order(spark):
    df = jobs.preview_rows(spark, data_dir("odd"))
    assert_matches_sql(df, jobs.PREVIEW_ROWS_SQL, data_dir("odd"), ordered=True)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_gap_quantiles_within_rank_error(spark, folder):
    from tests.conftest import duck
    got = [(r.quantile, r.gap_days) for r in jobs.approx_gap_quantiles(spark, data_dir(folder)).collect()]
    gaps = sorted(v for (v,) in duck(data_dir(folder)).sql(
        f"SELECT days_since_prev_order FROM ({jobs.ORDER_GAPS_SQL}) g").fetchall())
    n = len(gaps)
    assert [q for q, _ in got] == [0.5, 0.9, 0.99]
    assert [v for _, v in got] == sorted(v for _, v in got)
    for q, v in got:
        ranks = [i + 1 for i, g in enumerate(gaps) if g == v]
        assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n


def test_bin_width_is_smallest_round_width(spark):
    from pyspark.sql import functions as F
    from orderlens.functions.bins import bin_width, round_widths

    def brute(lo, hi, nbins):
        return next(w for w in round_widths() if hi // w - lo // w + 1 <= nbins)

    cases = [(0, 0, 10), (0, 9, 10), (0, 10, 10), (3, 12, 10), (-7, 5, 2), (1, 1000, 100),
             (0, 999, 100), (0, 1000, 100), (5, 12345, 10), (0, 10 ** 15, 100), (-250, 250, 3),
             (17, 18, 2), (0, 199, 100), (0, 200, 100)]
    df = spark.createDataFrame(cases, "lo bigint, hi bigint, n int")
    ns = sorted({c[2] for c in cases})
    rows = df.select(*[bin_width(F.col("lo"), F.col("hi"), n).alias(f"w{n}") for n in ns]).collect()
    for (lo, hi, n), row in zip(cases, rows):
        assert row[f"w{n}"] == brute(lo, hi, n), (lo, hi, n)


def test_histogram_edge_cases(spark):
    from orderlens.operators.chart_data import histogram
    df = spark.createDataFrame([(3,), (4,), (0,), (20,), (None,)], "g int")
    rows = [tuple(r) for r in histogram(df, "g", 10).orderBy("bin_start").collect()]
    assert rows == [(0, 5, 3), (5, 10, 0), (10, 15, 0), (15, 20, 0), (20, 25, 1)]
    assert histogram(df.where("g is null"), "g", 10).count() == 0
    assert [tuple(r) for r in histogram(df.where("g = 4"), "g", 10).collect()] == [(4, 5, 1)]


def test_previous_order_dates_equal_row_lag(spark):
    from pyspark.sql import Window, functions as F
    df = orders_frame(spark, EDGE_ORDERS)
    got = cycles.previous_order_dates(df).collect()
    w = Window.partitionBy("customer_id").orderBy("order_date", "order_id")
    expected = df.withColumn("prev_order_date", F.lag("order_date").over(w)).collect()
    assert_rows_equal([tuple(r) for r in got], [tuple(r) for r in expected])


def test_returning_buyers_and_cohorts_on_edge_rows(spark):
    from orderlens.operators import retention
    df = orders_frame(spark, EDGE_ORDERS + [(12, "c2", D(2024, 3, 3)), (13, "c1", D(2024, 3, 9))])
    got = {r.month_day: (r.buyers, r.returning_buyers) for r in retention.returning_buyers(df).collect()}
    assert got == {D(2023, 12, 1): (1, 0), D(2024, 1, 1): (5, 1), D(2024, 3, 1): (2, 2)}
    cohorts = {(r.cohort_month, r.months_since_first): (r.customers, r.cohort_size)
               for r in retention.cohort_retention(df).collect()}
    assert cohorts[(D(2024, 1, 1), 0)] == (4, 4) and cohorts[(D(2024, 1, 1), 2)] == (2, 4)
    assert cohorts[(D(2023, 12, 1), 1)] == (1, 1)


def test_hot_customer_reaches_the_customer_window_once_per_day(spark):
    # Made-up orders: one shared account holds 3,000 rows on 10 days, two others a few.
    rows = [(i, "GUEST", D(2024, 1, 1 + i % 10)) for i in range(3000)]
    rows += [(5000 + i, "c1", D(2024, 1, 1 + 3 * i)) for i in range(5)] + [(6000, None, D(2024, 2, 1))]
    df = orders_frame(spark, rows).repartition(6)
    firsts, others = cycles.customer_days(df, "customer_id", "order_date", ties=["order_id"])
    assert firsts.where("customer_id = 'GUEST'").count() == 10
    assert others.count() == len(rows) - firsts.count()
    gaps = cycles.order_gaps(df)
    assert gaps.where("customer_id = 'GUEST' AND days_since_prev_order > 0").count() == 9
    assert gaps.count() == len(rows) - 3


def test_days_to_second_order_edge_rows(spark):
    got = {r.customer_id: r.days_to_second_order
           for r in cycles.days_to_second_order(orders_frame(spark, EDGE_ORDERS)).collect()}
    assert got == {"c1": 3, "c3": 0, "c4": 20, None: 1}


@pytest.mark.parametrize("name", ["repeat_customer_share", "repeat_customer_share_by_category"])
def test_many_lines_are_dealt_to_more_tasks(spark, monkeypatch, name):
    monkeypatch.setattr(jobs, "tasks_for", lambda rows: session.tasks_for(rows, 100))
    df = getattr(jobs, name)(spark, data_dir("sf0.001"))
    tasks = -(-OrderTables(spark, data_dir("sf0.001")).order_lines.count() // 100)
    # Both the lines of an order and the orders of a customer.
    assert df._jdf.queryExecution().executedPlan().toString().count(f", {tasks}), REPARTITION_BY_NUM") >= 2
    assert_matches_sql(df, getattr(jobs, f"{name.upper()}_SQL"), data_dir("sf0.001"))
