"""Building-block jobs: scans, filters, joins, aggregates, windows, sorting, dates.

Each shows one operator of the analyses on its own over the order tables, written the
way the analyses use it.  The ``*_SQL`` constants state the same results in DuckDB's SQL
over views named after the tables; the test suite compares both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.dates import calendar_day, date_lit, days_between, month_start
from orderlens.functions.numbers import percent
from orderlens.operators import cycles
from orderlens.operators.approx import approx_group_quantiles
from orderlens.operators.sales import MONEY, category_lines
from orderlens.session import deal, tasks_for
from orderlens.sources.tables import OrderTables, scan_shop_orders

# Cutoff and closed range of the filter jobs.
SINCE_TEXT = "1998-02-06"
RANGE = ("1996-07-01", "1997-06-30")
# Fewest order rows of a customer kept by the HAVING job.
MIN_CUSTOMER_ROWS = 50


def scan_shop_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shop orders read with declared types, projected to the canonical order columns."""
    return scan_shop_orders(OrderTables(spark, data_dir).shop_orders)


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipped shop orders: rows whose shipped date is present."""
    orders = OrderTables(spark, data_dir).shop_orders
    return orders.where(F.col("shipped_date").isNotNull()).select("order_id", "order_date", "shipped_date")


def filter_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shop orders on or after a cutoff given as ``yyyy-MM-dd`` text, read as a date."""
    orders = scan_shop_orders_job(spark, data_dir)
    return orders.where(F.col("order_date") >= F.to_date(F.lit(SINCE_TEXT), "yyyy-MM-dd"))


def filter_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shop orders inside a closed date range."""
    orders = scan_shop_orders_job(spark, data_dir)
    return orders.where(F.col("order_date").between(date_lit(RANGE[0]), date_lit(RANGE[1])))


def join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shop order lines paired with their order header's customer and date."""
    t = OrderTables(spark, data_dir)
    lines = t.order_lines.select("order_id", "line_no", "product_id", "amount")
    heads = t.shop_orders.select("order_id", "customer_id", "order_date")
    return lines.join(heads, "order_id")


def join_snowflake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shop order lines with order date and category, through products and categories."""
    t = OrderTables(spark, data_dir)
    heads = t.shop_orders.select("order_id", "order_date")
    lines = category_lines(t.order_lines.select("order_id", "line_no", "product_id", "amount"),
                           t.products, t.categories)
    return heads.join(lines, "order_id").select(
        "order_id", "line_no", "order_date", "product_id", "category_id", "category_name", "amount")


def agg_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line rows and revenue of each order id, from the order lines alone."""
    lines = OrderTables(spark, data_dir).order_lines
    return lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("line_rows"),
                                         F.sum("amount").alias("order_amount"))


def agg_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last web order time and order rows of each user."""
    orders = OrderTables(spark, data_dir).web_orders
    return orders.groupBy("user_id").agg(F.min("order_time").alias("first_order_time"),
                                         F.max("order_time").alias("last_order_time"),
                                         F.count(F.lit(1)).alias("orders"))


def agg_count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shop order rows per employee."""
    orders = OrderTables(spark, data_dir).shop_orders
    return orders.groupBy("employee_id").agg(F.count(F.lit(1)).alias("order_rows"))


def agg_count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: exact distinct orders, joined line rows and revenue.

    Lines are reduced per (order, product) before the join, so the distinct count is a
    count of per-order rows after the join.  Line data is shuffled once, by order id;
    only the per-product partial totals are shuffled again.
    """
    t = OrderTables(spark, data_dir)
    # Partitioned by order id once: the per-(order, product) totals and the join with the
    # order headers then need no further shuffle of line data.  More lines take more tasks.
    tasks = tasks_for(t.order_lines)
    per_order = (deal(t.order_lines.select("order_id", "product_id", "amount"), tasks, "order_id")
                 .groupBy("order_id", "product_id")
                 .agg(F.count(F.lit(1)).alias("_lines"), F.sum("amount").alias("_amount")))
    heads = deal(t.shop_orders.select("order_id"), tasks, "order_id").groupBy("order_id").agg(F.count(F.lit(1)).alias("_copies"))
    joined = per_order.join(heads, "order_id")
    return joined.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.col("_lines") * F.col("_copies")).alias("line_rows"),
        F.sum(F.col("_amount") * F.col("_copies")).cast(MONEY).alias("revenue"))


def agg_having(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shop customers (as stored) with at least fifty order rows."""
    orders = OrderTables(spark, data_dir).shop_orders
    return (orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("order_rows"))
            .where(F.col("order_rows") >= MIN_CUSTOMER_ROWS))


def group_by_expr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shop order rows per shipper and order year."""
    orders = OrderTables(spark, data_dir).shop_orders
    return orders.groupBy("ship_via", F.year("order_date").alias("order_year")).agg(
        F.count(F.lit(1)).alias("order_rows"))


def window_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every shop order row with the customer's previous order date (NULL on the first).

    Computed from per-day rows (see :func:`orderlens.operators.cycles.previous_order_dates`)
    so that a customer with a large share of all orders is not ordered in one task.
    """
    return cycles.previous_order_dates(scan_shop_orders_job(spark, data_dir))


def window_first_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every web order row with the time of the same user's first order.

    The first time is a per-user minimum (partially aggregated, so a heavy user costs
    one row per map task) joined back to the rows.  Adaptive execution splits the rows of
    a heavy user among several join tasks.
    """
    orders = OrderTables(spark, data_dir).web_orders.select("order_id", "user_id", "order_time")
    firsts = orders.groupBy("user_id").agg(F.min("order_time").alias("first_order_time"))
    return orders.join(firsts, "user_id").select("order_id", "user_id", "order_time", "first_order_time")


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per city in ascending binary order of the city, the missing city last."""
    customers = OrderTables(spark, data_dir).shop_customers
    return (customers.groupBy("city").agg(F.count(F.lit(1)).alias("customers"))
            .orderBy(F.col("city").asc_nulls_last()))


def date_trunc_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web order rows and distinct buyers per calendar day of the order time."""
    orders = OrderTables(spark, data_dir).web_orders
    return orders.groupBy(calendar_day("order_time").alias("order_day")).agg(
        F.count(F.lit(1)).alias("order_rows"), F.count_distinct("user_id").alias("buyers"))


def shipping_delay_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order month: shipped order rows and the approximate median and 90th
    percentile of days from order to shipment."""
    orders = OrderTables(spark, data_dir).shop_orders
    delays = orders.select(month_start("order_date").alias("month_day"),
                           days_between("shipped_date", "order_date").alias("ship_days"))
    return approx_group_quantiles(delays, ["month_day"], "ship_days", [0.5, 0.9],
                                  ["median_ship_days", "p90_ship_days"])


def late_load_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order month: order rows, those loaded more than a week after their order date, and their share."""
    orders = OrderTables(spark, data_dir).shop_orders
    late = F.count_if(F.datediff(F.col("loaded_at").cast("date"), F.col("order_date")) > 7)
    return (orders.groupBy(month_start("order_date").alias("month_day"))
            .agg(F.count(F.lit(1)).alias("order_rows"), late.alias("late_rows"))
            .withColumn("late_pct", percent(F.col("late_rows"), F.col("order_rows"))))


def date_diff_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed days from order to shipment for every shop order row."""
    orders = OrderTables(spark, data_dir).shop_orders
    return orders.select("order_id", "order_date", "shipped_date",
                         days_between("shipped_date", "order_date").alias("ship_days"))


SCAN_SHOP_ORDERS_SQL = "SELECT order_id, customer_id, order_date FROM shop_orders"
FILTER_NOT_NULL_SQL = "SELECT order_id, order_date, shipped_date FROM shop_orders WHERE shipped_date IS NOT NULL"
FILTER_SINCE_SQL = """SELECT order_id, customer_id, order_date FROM shop_orders
WHERE order_date >= strptime('1998-02-06', '%Y-%m-%d')::DATE"""
FILTER_BETWEEN_SQL = """SELECT order_id, customer_id, order_date FROM shop_orders
WHERE order_date BETWEEN DATE '1996-07-01' AND DATE '1997-06-30'"""
JOIN_INNER_SQL = """SELECT l.order_id, l.line_no, l.product_id, l.amount, o.customer_id, o.order_date
FROM order_lines l JOIN shop_orders o ON l.order_id = o.order_id"""
JOIN_SNOWFLAKE_SQL = """SELECT o.order_id, l.line_no, o.order_date, l.product_id, c.category_id, c.category_name, l.amount
FROM shop_orders o JOIN order_lines l ON o.order_id = l.order_id
JOIN products p ON l.product_id = p.product_id JOIN categories c ON p.category_id = c.category_id"""
AGG_SUM_SQL = """SELECT order_id, count(*) AS line_rows, CAST(sum(amount) AS DECIMAL(28,4)) AS order_amount
FROM order_lines GROUP BY order_id"""
AGG_MIN_MAX_SQL = """SELECT user_id, min(order_time) AS first_order_time, max(order_time) AS last_order_time,
count(*) AS orders FROM web_orders GROUP BY user_id"""
AGG_COUNT_ROWS_SQL = "SELECT employee_id, count(*) AS order_rows FROM shop_orders GROUP BY employee_id"
AGG_COUNT_DISTINCT_SQL = """SELECT l.product_id, count(DISTINCT o.order_id) AS orders, count(*) AS line_rows,
CAST(sum(l.amount) AS DECIMAL(28,4)) AS revenue
FROM shop_orders o JOIN order_lines l ON o.order_id = l.order_id GROUP BY l.product_id"""
AGG_HAVING_SQL = """SELECT customer_id, count(*) AS order_rows FROM shop_orders
GROUP BY customer_id HAVING count(*) >= 50"""
GROUP_BY_EXPR_SQL = """SELECT ship_via, CAST(year(order_date) AS INTEGER) AS order_year, count(*) AS order_rows
FROM shop_orders GROUP BY 1, 2"""
WINDOW_LAG_SQL = """WITH r AS (SELECT order_id, customer_id, order_date,
row_number() OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS rn FROM shop_orders)
SELECT c.order_id, c.customer_id, c.order_date, p.order_date AS prev_order_date
FROM r c LEFT JOIN r p ON p.customer_id IS NOT DISTINCT FROM c.customer_id AND p.rn = c.rn - 1"""
WINDOW_FIRST_VALUE_SQL = """SELECT order_id, user_id, order_time,
min(order_time) OVER (PARTITION BY user_id) AS first_order_time FROM web_orders"""
SORT_ROWS_SQL = """SELECT city, count(*) AS customers FROM shop_customers GROUP BY city
ORDER BY city ASC NULLS LAST"""
DATE_TRUNC_DAY_SQL = """SELECT CAST(order_time AS DATE) AS order_day, count(*) AS order_rows,
count(DISTINCT user_id) AS buyers FROM web_orders GROUP BY 1"""
LATE_LOAD_SHARE_BY_MONTH_SQL = """SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_day,
    count(*) AS order_rows, count(*) FILTER (CAST(loaded_at AS DATE) > order_date + 7) AS late_rows,
    100.0::DOUBLE * count(*) FILTER (CAST(loaded_at AS DATE) > order_date + 7) / count(*) AS late_pct
FROM shop_orders GROUP BY 1"""
DATE_DIFF_DAYS_SQL = """SELECT order_id, order_date, shipped_date,
CAST(shipped_date - order_date AS INTEGER) AS ship_days FROM shop_orders"""
