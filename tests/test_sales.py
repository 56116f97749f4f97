import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlens.functions.numbers import rounded_percent
from orderlens.operators import sales
from orderlens.plans import sales as jobs
from orderlens.plans.sales import series_names
from tests.conftest import assert_matches_sql, data_dir

D = dt.date


def monthly_frame(spark, skip=()):
    """Monthly amounts 10, 20, ..., 150 from 2022-01 to 2023-03, without the months in ``skip``."""
    rows = []
    for i in range(15):
        month = D(2022 + (i // 12), i % 12 + 1, 1)
        if month not in skip:
            rows.append((month, Decimal(10 * (i + 1))))
    return spark.createDataFrame(rows, "month_day date, sum_amount decimal(28,4)")


GAP = [D(2022, 6, 1)]


def _by_month(df, col, key="month_day"):
    return {r[key]: r[col] for r in df.collect()}


def test_yoy_rows_versus_calendar_with_missing_month(spark):
    rows_mode = _by_month(sales.yoy_sales(monthly_frame(spark, GAP)), "prev_amount_1year")
    cal_mode = _by_month(sales.yoy_sales(monthly_frame(spark, GAP), calendar=True), "prev_amount_1year")
    assert D(2023, 1, 1) not in rows_mode
    assert rows_mode[D(2023, 2, 1)] == 10 and rows_mode[D(2023, 3, 1)] == 20
    assert cal_mode[D(2023, 1, 1)] == 10 and cal_mode[D(2023, 2, 1)] == 20 and cal_mode[D(2023, 3, 1)] == 30


def test_yoy_zero_previous_gives_null_percent(spark):
    df = spark.createDataFrame([(D(2022, 1, 1), Decimal(0)), (D(2023, 1, 1), Decimal(5))],
                               "month_day date, sum_amount decimal(28,4)")
    row = sales.yoy_sales(df, calendar=True).collect()[0]
    assert row.prev_pct is None and row.prev_growth_pct is None and row.diff_amount == 5


def test_z_chart_full_and_gapped(spark):
    full = {r.year_month: (r.acc_amount, r.year_ma_amount)
            for r in sales.z_chart(monthly_frame(spark), year="2023").collect()}
    assert full["202301"] == (130, 900) and full["202302"] == (270, 1020) and full["202303"] == (420, 1140)
    rows = {r.year_month: r.year_ma_amount for r in sales.z_chart(monthly_frame(spark, GAP), year="2023").collect()}
    assert rows == {"202301": 850, "202302": 980, "202303": 1110}
    cal = {r.year_month: r.year_ma_amount
           for r in sales.z_chart(monthly_frame(spark, GAP), year="2023", calendar=True).collect()}
    assert cal == {"202301": 840, "202302": 960, "202303": 1080}


# Made-up category/month amounts exercising the exact rounding of the fan-chart ratio.
FAN_ROWS = [
    ("V", "202201", "800"), ("V", "202202", "-1"),
    ("W", "202201", "1000000"), ("W", "202202", "10049.9999"),
    ("X", "202201", "800"), ("X", "202202", "1"), ("X", "202203", "1000"),
    ("Y", "202202", "50"), ("Y", "202203", "75"),
    ("Z", "202201", "0"), ("Z", "202202", "10"),
]


def test_fan_chart_rounds_once_half_away_from_zero(spark):
    df = spark.createDataFrame([(c, m, Decimal(a)) for c, m, a in FAN_ROWS],
                               "category_name string, month_day string, sum_amount decimal(28,4)")
    got = {(r.category_name, r.month_day): r.base_ratio for r in sales.fan_chart(df).collect()}
    expect = {("V", "202201"): "100.00", ("V", "202202"): "-0.13", ("W", "202201"): "100.00",
              ("W", "202202"): "1.00", ("X", "202201"): "100.00", ("X", "202202"): "0.13",
              ("X", "202203"): "125.00", ("Y", "202202"): "100.00", ("Y", "202203"): "150.00",
              ("Z", "202201"): None, ("Z", "202202"): None}
    assert {k: (None if v is None else str(v)) for k, v in got.items()} == expect


def test_monthly_sales_skips_null_and_keeps_returns(spark):
    orders = spark.createDataFrame([(1, D(2024, 1, 5)), (2, D(2024, 2, 1)), (2, D(2024, 2, 1)), (3, D(2024, 3, 1))],
                                   "order_id bigint, order_date date")
    lines = spark.createDataFrame([(1, Decimal("5")), (1, None), (2, Decimal("-2")), (3, None), (4, Decimal("9"))],
                                  "order_id bigint, amount decimal(18,4)")
    got = {r.month_day: r.sum_amount for r in sales.monthly_sales(orders, lines).collect()}
    assert got == {D(2024, 1, 1): 5, D(2024, 2, 1): -4, D(2024, 3, 1): None}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", [
    "monthly_sales", "run_sql_text", "yoy_sales", "yoy_sales_calendar", "yoy_series",
    "window_lag_offset", "category_monthly_sales", "fan_chart", "fan_chart_last_value",
    "z_chart", "z_chart_range", "z_chart_calendar", "z_chart_series", "category_yoy_sales",
    "category_z_chart", "window_moving_sum", "window_running_sum", "date_trunc_month",
    "category_revenue_share", "brand_yoy_sales", "new_product_uptake",
    "customer_revenue_deciles",
])
def test_jobs_match_sql(spark, folder, name):
    df = getattr(jobs, name)(spark, data_dir(folder))
    assert_matches_sql(df, getattr(jobs, name.upper() + "_SQL"), data_dir(folder))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_monthly_buyers_within_five_percent(spark, folder):
    from tests.conftest import duck
    approx = {r.month_day: r.approx_buyers for r in jobs.approx_monthly_buyers(spark, data_dir(folder)).collect()}
    exact = dict(duck(data_dir(folder)).sql(
        "SELECT CAST(date_trunc('month', order_date) AS DATE), count(DISTINCT customer_id) "
        "FROM shop_orders WHERE customer_id IS NOT NULL GROUP BY 1").fetchall())
    assert approx.keys() == exact.keys()
    for month, n in exact.items():
        assert abs(approx[month] - n) <= 0.05 * n


def test_fan_chart_series_is_wide(spark):
    df = jobs.fan_chart_series(spark, data_dir("sf0.01"))
    long = jobs.fan_chart(spark, data_dir("sf0.01"))
    assert df.count() == long.select("month_day").distinct().count()
    first = df.orderBy("month_day").first()
    assert all(first[c] in (None, Decimal("100.00")) for c in df.columns[1:])


def test_large_ratios_stay_exact(spark):
    row = spark.sql("SELECT CAST(20000000000000 AS DECIMAL(28,4)) a, CAST(0.0001 AS DECIMAL(28,4)) b").select(
        rounded_percent(F.col("a"), F.col("b")).alias("ratio")).first()
    assert row.ratio == Decimal("20000000000000000000.00")


def test_too_many_series_are_refused(spark):
    with pytest.raises(ValueError, match="over 3 values"):
        series_names(spark.range(4), "id", most=3)


def test_revenue_groups_split_ties_and_sizes(spark):
    from orderlens.operators.concentration import revenue_groups
    # 13 made-up customers, eleven with the same revenue, in four groups of 4, 3, 3 and 3.
    rows = [(Decimal(10),), (Decimal(-2),), *[(Decimal(4),)] * 11]
    df = spark.createDataFrame(rows, "revenue decimal(28,4)")
    got = {r.decile: (r.customers, int(r.revenue)) for r in revenue_groups(df, groups=4, slices=3).collect()}
    assert got == {1: (4, 22), 2: (3, 12), 3: (3, 12), 4: (3, 6)}
    few = revenue_groups(df.limit(0).unionByName(spark.createDataFrame([(Decimal(0),)] * 2, df.schema))).collect()
    assert [(r.decile, r.customers, r.revenue_pct) for r in sorted(few)] == [(1, 1, None), (2, 1, None)]
    assert revenue_groups(df.limit(0)).count() == 0
