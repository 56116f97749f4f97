import pytest

from orderlens import session
from orderlens.plans import basics as jobs
from orderlens.sources.tables import OrderTables
from tests.conftest import assert_matches_sql, data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", [
    "filter_not_null", "filter_since", "filter_between", "join_inner", "join_snowflake",
    "agg_sum", "agg_min_max", "agg_count_rows", "agg_count_distinct", "agg_having",
    "group_by_expr", "window_lag", "window_first_value", "date_trunc_day", "date_diff_days",
    "late_load_share_by_month",
])
def test_jobs_match_sql(spark, folder, name):
    df = getattr(jobs, name)(spark, data_dir(folder))
    assert_matches_sql(df, getattr(jobs, name.upper() + "_SQL"), data_dir(folder))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_scan_keeps_rows_as_stored(spark, folder):
    df = jobs.scan_shop_orders_job(spark, data_dir(folder))
    assert_matches_sql(df, jobs.SCAN_SHOP_ORDERS_SQL, data_dir(folder))
    assert [f.simpleString() for f in df.schema.fields] == [
        "order_id:bigint", "customer_id:string", "order_date:date"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sort_rows_order_is_binary_with_null_last(spark, folder):
    df = jobs.sort_rows(spark, data_dir(folder))
    assert_matches_sql(df, jobs.SORT_ROWS_SQL, data_dir(folder), ordered=True)


def test_filters_reach_the_parquet_scan(spark):
    plan = jobs.filter_between(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date" in plan
    assert "ReadSchema: struct<order_id:bigint,customer_id:string,order_date:date>" in plan


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_shipping_delay_quantiles_within_rank_error(spark, folder):
    from collections import defaultdict

    from tests.conftest import duck
    got = {r.month_day: r for r in jobs.shipping_delay_by_month(spark, data_dir(folder)).collect()}
    by_month = defaultdict(list)
    for month, days in duck(data_dir(folder)).sql(
            "SELECT CAST(date_trunc('month', order_date) AS DATE), CAST(shipped_date - order_date AS INTEGER) "
            "FROM shop_orders WHERE shipped_date IS NOT NULL").fetchall():
        by_month[month].append(days)
    assert got.keys() == by_month.keys()
    for month, values in by_month.items():
        values.sort()
        n = len(values)
        assert got[month].rows == n
        for q, v in ((0.5, got[month].median_ship_days), (0.9, got[month].p90_ship_days)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= max(1, 0.01 * n)


def test_distinct_orders_of_many_lines_are_counted_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(jobs, "tasks_for", lambda rows: session.tasks_for(rows, 100))
    df = jobs.agg_count_distinct(spark, data_dir("sf0.001"))
    tasks = -(-OrderTables(spark, data_dir("sf0.001")).order_lines.count() // 100)
    assert f", {tasks}), REPARTITION_BY_NUM" in df._jdf.queryExecution().executedPlan().toString()
    assert_matches_sql(df, jobs.AGG_COUNT_DISTINCT_SQL, data_dir("sf0.001"))
