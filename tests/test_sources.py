import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F
from orderlens.sources.client import ResultTooLarge, preview, to_local
from orderlens.sources.sql_text import MONTHLY_SALES_TEXT, run_sql
from orderlens.sources.tables import OrderTables, read_catalog_table, read_table, scan_shop_orders
from orderlens.operators.sales import monthly_sales
from tests.conftest import assert_rows_equal, data_dir

# Embedded in-memory database inside the test's own JVM; no server or port.
DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
D = dt.date

# Made-up order headers for the tests (case, spaces and NULL ids on purpose).
ORDERS = [(1, "C1", D(1998, 2, 5)), (2, " c1", D(1998, 2, 6)), (2, " c1", D(1998, 2, 6)),
          (3, None, D(1998, 3, 1)), (4, "GUEST ", D(1997, 1, 1)), (900, "C9", D(1998, 5, 1))]


def test_to_local_fails_instead_of_truncating(spark):
    df = spark.range(5)
    assert len(to_local(df, 5)) == 5
    with pytest.raises(ResultTooLarge):
        to_local(df, 4)


def test_sql_text_equals_dataframe_job(spark):
    t = OrderTables(spark, data_dir("odd"))
    text = run_sql(spark, MONTHLY_SALES_TEXT, {"shop_orders": t.shop_orders, "order_lines": t.order_lines})
    assert_rows_equal([tuple(r) for r in text.collect()],
                      [tuple(r) for r in monthly_sales(t.shop_orders, t.order_lines).collect()])


def test_catalog_and_path_reads_agree(spark):
    df = read_table(spark, data_dir("odd"), "shop_orders")
    df.createOrReplaceTempView("shop_orders")
    a = scan_shop_orders(read_catalog_table(spark, "shop_orders")).collect()
    b = scan_shop_orders(df).collect()
    assert_rows_equal([tuple(r) for r in a], [tuple(r) for r in b])


def test_preview_is_a_repeatable_top_n(spark):
    df = spark.createDataFrame([("b",), (None,), ("a",), ("B",)], "k string")
    assert [r.k for r in preview(df, F.col("k").asc_nulls_last(), 3).collect()] == ["B", "a", "b"]
