"""The physical plans have the shape the analyses rely on at scale."""

import pytest

from orderlens.plans import basics, cycles, sales
from tests.conftest import data_dir


def plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_cycle_cutoff_reaches_the_scan(spark):
    text = plan(cycles.purchase_cycle(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date,1998-02-06)]" in text
    assert "ReadSchema: struct<customer_id:string,order_date:date>" in text


def test_fan_chart_range_reaches_the_scan_and_lines_are_pruned(spark):
    text = plan(sales.fan_chart(spark, data_dir("sf0.001")))
    assert "GreaterThanOrEqual(order_date,1996-07-01), LessThanOrEqual(order_date,1997-06-30)" in text
    assert "ReadSchema: struct<order_id:bigint,product_id:bigint,amount:decimal(18,4)>" in text


def test_monthly_lines_are_totalled_per_order_before_the_join(spark):
    text = plan(sales.monthly_sales(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<order_id:bigint,amount:decimal(18,4)>" in text
    join = text.index("Join")
    assert "partial_sum(amount" in text[join:]


def test_order_gaps_shuffle_rows_by_customer_and_day(spark):
    text = plan(cycles.order_gaps(spark, data_dir("sf0.001")))
    assert "hashpartitioning(customer_id#" in text and "REPARTITION_BY_COL" in text
    # The per-customer exchange only ever sees first-of-day rows, after the per-day window.
    for chunk in text.split("Exchange hashpartitioning(customer_id#")[1:]:
        head = chunk.split("\n", 1)[0]
        if "_day" not in head:
            assert "Window" in chunk.split("Exchange", 1)[0] or "Filter" in chunk.split("Exchange", 1)[0]


def test_z_chart_year_filter_stays_above_the_moving_sum(spark):
    text = plan(sales.z_chart(spark, data_dir("sf0.001")))
    pushed = [part.split("]")[0] for part in text.split("PushedFilters:")[1:]]
    assert pushed and not any("order_date" in p for p in pushed)
    moving = text.index("specifiedwindowframe(RowFrame, -11, currentrow$())")
    assert "1997" in text[:moving]


def test_bucketed_order_tables_join_without_a_shuffle(spark):
    import uuid

    from orderlens.operators.sales import monthly_sales
    from orderlens.sources.tables import read_catalog_table, read_table, save_bucketed
    suffix = uuid.uuid4().hex[:8]
    for name in ("shop_orders", "order_lines"):
        save_bucketed(read_table(spark, data_dir("sf0.001"), name), f"{name}_{suffix}", buckets=4)
    orders = read_catalog_table(spark, f"shop_orders_{suffix}", "shop_orders")
    lines = read_catalog_table(spark, f"order_lines_{suffix}", "order_lines")
    text = plan(monthly_sales(orders, lines))
    assert text.count("Exchange hashpartitioning(order_id") == 0
    assert text.count("Exchange hashpartitioning(month_day") == 1
    expected = monthly_sales(read_table(spark, data_dir("sf0.001"), "shop_orders"),
                             read_table(spark, data_dir("sf0.001"), "order_lines")).collect()
    assert sorted(monthly_sales(orders, lines).collect()) == sorted(expected)


def test_date_partitioned_orders_prune_partitions(spark, tmp_path):
    from orderlens.sources.tables import read_table, save_partitioned, table_path
    save_partitioned(read_table(spark, data_dir("odd"), "shop_orders"), table_path(str(tmp_path), "shop_orders"))
    pruned = basics.filter_between(spark, str(tmp_path))
    text = plan(pruned)
    assert "PartitionFilters: [isnotnull(order_date" in text and "1996-07-01" in text.split("PartitionFilters:")[1]
    assert sorted(pruned.collect()) == sorted(basics.filter_between(spark, data_dir("odd")).collect())


@pytest.mark.parametrize("job", [sales.yoy_sales, sales.z_chart, sales.window_moving_sum], ids=lambda j: j.__name__)
def test_unpartitioned_windows_sit_on_an_aggregate(spark, job):
    text = plan(job(spark, data_dir("sf0.001")))
    window = text.index("Window [")
    below = text[window:]
    exchange = below.index("Exchange SinglePartition")
    assert "HashAggregate" in below[exchange:exchange + 400]


def test_text_cutoff_is_folded_and_pushed(spark):
    text = plan(basics.filter_since(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date,1998-02-06)]" in text
