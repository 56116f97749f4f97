"""Jobs on the days between orders: gaps, purchase cycles, their histograms and profiles.

Each job takes a session and a folder of order tables and returns a lazy DataFrame.
The ``*_SQL`` constants state the same results in DuckDB's SQL over views named after
the tables; the test suite compares both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.bins import round_widths
from orderlens.functions.dates import calendar_day
from orderlens.operators import cycles, retention
from orderlens.operators.approx import counted_quantiles
from orderlens.operators.chart_data import histogram
from orderlens.operators.sales import DIMENSION_BROADCAST_ROWS, bounded_broadcast, category_lookup
from orderlens.session import deal, tasks_for
from orderlens.sources.client import preview
from orderlens.sources.tables import OrderTables, scan_shop_orders

# Start of the last 90 days of shop orders, an inclusive lower bound.
SHOP_CYCLE_SINCE = "1998-02-06"
# The 90-day period of the simple purchase cycle, both ends inclusive.
SHOP_PERIOD = ("1998-02-06", "1998-05-06")
# As-of date of the web store analyses, and the start of its last 90 days.
WEB_AS_OF = "2016-11-01"
WEB_CYCLE_SINCE = "2016-08-03"
# Bins asked of the gap and cycle histograms.
GAP_BINS = 100
CYCLE_BINS = 10


def order_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days since the same shop customer's previous order, for every order row but the first."""
    return cycles.order_gaps(scan_shop_orders(OrderTables(spark, data_dir).shop_orders))


def purchase_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average whole days between orders of shop customers with 2+ orders in the last 90 days."""
    orders = scan_shop_orders(OrderTables(spark, data_dir).shop_orders)
    return cycles.purchase_cycle(orders, since=SHOP_CYCLE_SINCE, min_orders=2)


def purchase_cycle_simple(spark: SparkSession, data_dir: str) -> DataFrame:
    """90 days divided by each shop customer's orders in the period, one-time buyers included."""
    orders = scan_shop_orders(OrderTables(spark, data_dir).shop_orders)
    return cycles.purchase_cycle_simple(orders, *SHOP_PERIOD)


def customer_order_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shop customer: orders, first and last date, purchase cycle, longest gap."""
    return cycles.customer_order_profile(scan_shop_orders(OrderTables(spark, data_dir).shop_orders))


def _shop_gap_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cycles.gap_counts(scan_shop_orders(OrderTables(spark, data_dir).shop_orders))


def order_gap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of shop order gaps in about one hundred round-width bins."""
    return histogram(_shop_gap_counts(spark, data_dir), "days_since_prev_order", GAP_BINS, "gaps")


def purchase_cycle_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of shop purchase cycles in about ten round-width bins."""
    return histogram(purchase_cycle(spark, data_dir), "purchasing_cycle", CYCLE_BINS)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten purchase-cycle rows with the smallest customer id (binary order, NULL last)."""
    return preview(purchase_cycle(spark, data_dir), F.col("customer_id").asc_nulls_last(), 10)


def filter_after_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps of the 1997 shop orders, each measured against the customer's whole history.

    The year filter is applied to the gaps, after the per-customer ordering; Catalyst
    may push it into the row side but never below the lag.
    """
    gaps = order_gaps(spark, data_dir)
    return gaps.where(F.year("order_date") == 1997)


def web_order_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar days since the same web user's previous order."""
    orders = OrderTables(spark, data_dir).web_orders
    return cycles.timed_order_gaps(orders, key="user_id", time="order_time")


def web_purchase_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average whole days between orders of web users with 2+ orders in the last 90 days."""
    orders = OrderTables(spark, data_dir).web_orders
    return cycles.purchase_cycle(orders, since=WEB_CYCLE_SINCE, key="user_id", time="order_time")


def web_order_gap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of web order gaps in about one hundred round-width bins."""
    gaps = cycles.gap_counts(OrderTables(spark, data_dir).web_orders, "user_id", calendar_day("order_time"))
    return histogram(gaps, "days_since_prev_order", GAP_BINS, "gaps")


def _orders_with_attribute(t: OrderTables, lookup: DataFrame, attribute: str, tasks: int | None) -> DataFrame:
    """Shop order rows paired with each distinct ``attribute`` of their lines' products.

    The product lookup is broadcast when bounded, so lines never shuffle by product id (a
    single product can be on a large share of lines).  Lines are partitioned by order id
    once; the per-order distinct attributes, the join with the order headers and the
    per-(attribute, customer, order) grouping that follows all reuse that partitioning.
    """
    lines = t.order_lines.select("order_id", "product_id").join(
        bounded_broadcast(lookup, DIMENSION_BROADCAST_ROWS), "product_id")
    lines = (deal(lines, tasks, "order_id")
             .groupBy("order_id", attribute).agg(F.count(F.lit(1)).alias("_lines")))
    heads = t.shop_orders.select("order_id", "customer_id", "order_date")
    return heads.join(lines, "order_id")


def repeat_customer_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product brand: buying customers, repeat customers, their share and mean cycle."""
    t = OrderTables(spark, data_dir)
    tasks = tasks_for(t.order_lines)
    rows = _orders_with_attribute(t, t.products.select("product_id", "brand"), "brand", tasks)
    return cycles.repeat_customer_share(rows, by="brand", tasks=tasks)


def repeat_customer_share_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product category: buying customers, repeat customers, their share and mean cycle."""
    t = OrderTables(spark, data_dir)
    lookup = category_lookup(t.products, t.categories).select("product_id", "category_name")
    tasks = tasks_for(t.order_lines)
    rows = _orders_with_attribute(t, lookup, "category_name", tasks)
    return cycles.repeat_customer_share(rows, by="category_name", tasks=tasks)


def _bins_sql(values_sql: str, column: str, nbins: int) -> str:
    widths = ", ".join(str(w) for w in round_widths())
    return f"""
WITH v AS (SELECT CAST({column} AS BIGINT) AS v FROM ({values_sql}) s WHERE {column} IS NOT NULL),
st AS (SELECT min(v) AS lo, max(v) AS hi FROM v HAVING count(*) > 0),
w AS (SELECT min(c.w) AS w FROM st, (SELECT unnest([{widths}]) AS w) c
      WHERE floor(st.hi / c.w) - floor(st.lo / c.w) + 1 <= {nbins}),
bins AS (SELECT unnest(range(CAST(floor(lo / w) AS BIGINT), CAST(floor(hi / w) AS BIGINT) + 1)) AS b, w
         FROM st, w),
cnt AS (SELECT CAST(floor(v / w) AS BIGINT) AS b, count(*) AS n FROM v, w GROUP BY 1)
SELECT CAST(b * w AS BIGINT) AS bin_start, CAST((b + 1) * w AS BIGINT) AS bin_end,
       CAST(coalesce(n, 0) AS BIGINT) AS row_count
FROM bins LEFT JOIN cnt USING (b)
"""


# Shop order gaps: each row against the row before it (row numbers per customer,
# ordered by date then order id; NULL customers are one group).
ORDER_GAPS_SQL = """
WITH r AS (SELECT order_id, customer_id, order_date,
                  row_number() OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS rn
           FROM shop_orders)
SELECT c.order_id, c.customer_id, c.order_date, CAST(c.order_date - p.order_date AS INTEGER) AS days_since_prev_order
FROM r c JOIN r p ON p.customer_id IS NOT DISTINCT FROM c.customer_id AND p.rn = c.rn - 1
"""

# Purchase cycle of shop customers with two or more orders since 1998-02-06.
PURCHASE_CYCLE_SQL = """
SELECT customer_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       CAST(max(order_date) - min(order_date) AS INTEGER) AS diff,
       CAST((max(order_date) - min(order_date)) // nullif(count(*) - 1, 0) AS BIGINT) AS purchasing_cycle
FROM shop_orders
WHERE order_date >= DATE '1998-02-06'
GROUP BY customer_id
HAVING count(*) >= 2
"""

# 90 days over each shop customer's orders in 1998-02-06 .. 1998-05-06.
PURCHASE_CYCLE_SIMPLE_SQL = """
SELECT customer_id, count(*) AS cnt_order, 90.0 / count(*) AS cycle_days
FROM shop_orders
WHERE order_date BETWEEN DATE '1998-02-06' AND DATE '1998-05-06'
GROUP BY customer_id
"""

# Per shop customer: order rows, first/last date, cycle and the largest order gap (the
# gaps from a self-join of each row with the row before it).
CUSTOMER_ORDER_PROFILE_SQL = f"""
WITH g AS ({ORDER_GAPS_SQL}),
mg AS (SELECT customer_id, max(days_since_prev_order) AS max_gap FROM g GROUP BY 1)
SELECT o.customer_id, count(*) AS cnt_order, min(o.order_date) AS first_order_date,
       max(o.order_date) AS last_order_date,
       CASE WHEN count(*) > 1 THEN CAST((max(o.order_date) - min(o.order_date)) // nullif(count(*) - 1, 0) AS BIGINT) END
         AS purchasing_cycle,
       CAST(any_value(mg.max_gap) AS INTEGER) AS max_gap_days
FROM shop_orders o LEFT JOIN mg ON mg.customer_id IS NOT DISTINCT FROM o.customer_id
GROUP BY o.customer_id
"""

# Histograms of the gaps (100 bins) and cycles (10 bins).
ORDER_GAP_HISTOGRAM_SQL = _bins_sql(ORDER_GAPS_SQL, "days_since_prev_order", GAP_BINS)
PURCHASE_CYCLE_HISTOGRAM_SQL = _bins_sql(PURCHASE_CYCLE_SQL, "purchasing_cycle", CYCLE_BINS)

# First ten purchase-cycle rows by customer id, NULL last.
PREVIEW_ROWS_SQL = f"""
SELECT * FROM ({PURCHASE_CYCLE_SQL}) p ORDER BY customer_id ASC NULLS LAST LIMIT 10
"""

# Gaps over the whole history, then only orders of 1997.
FILTER_AFTER_WINDOW_SQL = f"""
SELECT * FROM ({ORDER_GAPS_SQL}) g WHERE year(order_date) = 1997
"""

# Web user gaps between calendar days, each row against the row before it.
WEB_ORDER_GAPS_SQL = """
WITH r AS (SELECT order_id, user_id, order_time,
                  row_number() OVER (PARTITION BY user_id ORDER BY order_time, order_id) AS rn
           FROM web_orders)
SELECT c.order_id, c.user_id, c.order_time,
       CAST(CAST(c.order_time AS DATE) - CAST(p.order_time AS DATE) AS INTEGER) AS days_since_prev_order
FROM r c JOIN r p ON p.user_id = c.user_id AND p.rn = c.rn - 1
"""

# Web purchase cycle since 2016-08-03 00:00.
WEB_PURCHASE_CYCLE_SQL = """
SELECT user_id, min(CAST(order_time AS DATE)) AS first_order_date,
       max(CAST(order_time AS DATE)) AS last_order_date,
       CAST(max(CAST(order_time AS DATE)) - min(CAST(order_time AS DATE)) AS INTEGER) AS diff,
       CAST((max(CAST(order_time AS DATE)) - min(CAST(order_time AS DATE))) // nullif(count(*) - 1, 0) AS BIGINT)
         AS purchasing_cycle
FROM web_orders
WHERE order_time >= TIMESTAMP '2016-08-03 00:00:00'
GROUP BY user_id
HAVING count(*) >= 2
"""

WEB_ORDER_GAP_HISTOGRAM_SQL = _bins_sql(WEB_ORDER_GAPS_SQL, "days_since_prev_order", GAP_BINS)


def _repeat_share_sql(group_col: str, joins: str) -> str:
    return f"""
WITH pc AS (
  SELECT {group_col} AS grp, o.customer_id, count(DISTINCT o.order_id) AS n,
         min(o.order_date) AS f, max(o.order_date) AS l
  FROM shop_orders o JOIN order_lines ol ON o.order_id = ol.order_id {joins}
  WHERE o.customer_id IS NOT NULL
  GROUP BY {group_col}, o.customer_id)
SELECT grp AS {group_col.split('.')[-1]}, count(*) AS customers,
       count(*) FILTER (WHERE n >= 2) AS repeat_customers,
       100.0 * count(*) FILTER (WHERE n >= 2) / count(*) AS repeat_pct,
       avg(CASE WHEN n >= 2 THEN (l - f) // (n - 1) END) AS avg_cycle
FROM pc GROUP BY grp
"""


# Repeat customers per brand and per category name.
REPEAT_CUSTOMER_SHARE_SQL = _repeat_share_sql("p.brand", "JOIN products p ON ol.product_id = p.product_id")
REPEAT_CUSTOMER_SHARE_BY_CATEGORY_SQL = _repeat_share_sql(
    "c.category_name",
    "JOIN products p ON ol.product_id = p.product_id JOIN categories c ON p.category_id = c.category_id")


# Quantiles reported for the gap distribution.
GAP_QUANTILES = (0.5, 0.9, 0.99)


def approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of the shop order gaps, from how often each gap occurs."""
    return counted_quantiles(_shop_gap_counts(spark, data_dir), "days_since_prev_order", "gaps", GAP_QUANTILES,
                             out="gap_days")


# The smallest gap that the given share of all gaps does not exceed.
APPROX_GAP_QUANTILES_SQL = "\nUNION ALL\n".join(
    f"SELECT CAST({q} AS DOUBLE) AS quantile, quantile_disc(days_since_prev_order, {q}) AS gap_days FROM ({ORDER_GAPS_SQL}) g"
    for q in GAP_QUANTILES)


def days_to_second_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from each repeat shop customer's first order to the second."""
    return cycles.days_to_second_order(scan_shop_orders(OrderTables(spark, data_dir).shop_orders))


def returning_buyers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order month: shop buyers and the share who had already ordered in an earlier month."""
    return retention.returning_buyers(scan_shop_orders(OrderTables(spark, data_dir).shop_orders))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shop customers of each first-order month still ordering n months later."""
    return retention.cohort_retention(scan_shop_orders(OrderTables(spark, data_dir).shop_orders))


_CUSTOMER_MONTHS = """
WITH cm AS (SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month_day
            FROM shop_orders WHERE customer_id IS NOT NULL GROUP BY 1, 2),
f AS (SELECT customer_id, min(month_day) AS first_month FROM cm GROUP BY 1),
j AS (SELECT cm.customer_id, cm.month_day, f.first_month FROM cm JOIN f USING (customer_id))"""

# Buyers per month and those who ordered in an earlier month.
RETURNING_BUYERS_BY_MONTH_SQL = f"""{_CUSTOMER_MONTHS}
SELECT month_day, count(*) AS buyers, count(*) FILTER (WHERE first_month < month_day) AS returning_buyers,
       100.0 * count(*) FILTER (WHERE first_month < month_day) / count(*) AS returning_pct
FROM j GROUP BY month_day
"""

# Active customers per first-order month and months since it.
CUSTOMER_COHORT_RETENTION_SQL = f"""{_CUSTOMER_MONTHS},
a AS (SELECT first_month AS cohort_month,
             CAST((year(month_day) * 12 + month(month_day)) - (year(first_month) * 12 + month(first_month))
                  AS INTEGER) AS months_since_first,
             count(*) AS customers
      FROM j GROUP BY 1, 2)
SELECT a.cohort_month, a.months_since_first, a.customers, s.customers AS cohort_size,
       100.0 * a.customers / s.customers AS retention_pct
FROM a JOIN a s ON s.cohort_month = a.cohort_month AND s.months_since_first = 0
"""

# First and second order row of each customer, by date.
DAYS_TO_SECOND_ORDER_SQL = """
WITH r AS (SELECT customer_id, order_date,
                  row_number() OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS rn
           FROM shop_orders)
SELECT customer_id, min(order_date) AS first_order_date,
       max(CASE WHEN rn = 2 THEN order_date END) AS second_order_date,
       CAST(max(CASE WHEN rn = 2 THEN order_date END) - min(order_date) AS INTEGER) AS days_to_second_order
FROM r WHERE rn <= 2 GROUP BY customer_id HAVING count(*) = 2
"""
