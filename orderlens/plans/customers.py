"""Jobs on single customers: who is likely to return, who is overdue, how long returning takes, what to offer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import offers, reorder, waiting
from orderlens.sources.tables import OrderTables

# The month whose buyers are estimated, and the day on which silence is measured.
REORDER_MONTH = "2016-10-01"
SILENT_ON = "1998-05-06"


def reorder_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that a web user orders again in October 2016, judged by their earlier orders."""
    return reorder.reorder_probability(OrderTables(spark, data_dir).web_orders, REORDER_MONTH)


def win_back_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shop customers silent for longer than ever before, with their revenue so far."""
    t = OrderTables(spark, data_dir)
    return waiting.overdue_customers(t.shop_orders, t.order_lines, SILENT_ON)


def time_to_next_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of shop customers still waiting to order again, by days since their last order."""
    return waiting.waiting_times(OrderTables(spark, data_dir).shop_orders)


def next_product_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten products for each web user that customers with the same purchases buy most."""
    t = OrderTables(spark, data_dir)
    return offers.next_products(offers.bought_products(t.web_orders, t.web_order_lines))


WIN_BACK_CUSTOMERS_SQL = """
WITH orders AS (
    SELECT DISTINCT order_id, customer_id, order_date FROM shop_orders
    WHERE order_date <= DATE '1998-05-06' AND customer_id IS NOT NULL),
days AS (SELECT DISTINCT customer_id, order_date FROM orders),
gaps AS (
    SELECT a.customer_id, a.order_date, min(b.order_date) - a.order_date AS gap
    FROM days a JOIN days b ON a.customer_id = b.customer_id AND b.order_date > a.order_date
    GROUP BY a.customer_id, a.order_date),
silent AS (
    SELECT customer_id, (SELECT max(order_date) FROM days d WHERE d.customer_id = gaps.customer_id) AS last_order_date,
           max(gap) AS longest_gap_days
    FROM gaps GROUP BY customer_id),
spent AS (
    SELECT customer_id, sum(amount) AS revenue
    FROM (SELECT DISTINCT order_id, line_no, amount FROM order_lines) JOIN (SELECT DISTINCT order_id, customer_id FROM orders) USING (order_id)
    GROUP BY customer_id)
SELECT customer_id, last_order_date, CAST(DATE '1998-05-06' - last_order_date AS INT) AS silent_days,
       CAST(longest_gap_days AS INT) AS longest_gap_days, CAST(coalesce(revenue, 0) AS DECIMAL(28,4)) AS revenue
FROM silent LEFT JOIN spent USING (customer_id)
WHERE DATE '1998-05-06' - last_order_date > longest_gap_days
"""

TIME_TO_NEXT_ORDER_SQL = """
WITH days AS (SELECT DISTINCT customer_id, order_date FROM shop_orders WHERE customer_id IS NOT NULL),
waits AS (
    SELECT CASE WHEN row_number() OVER w = 1 THEN 'first' ELSE 'later' END AS start, lead(order_date) OVER w IS NOT NULL AS closed,
           coalesce(lead(order_date) OVER w, (SELECT max(order_date) FROM shop_orders)) - order_date AS days
    FROM days WINDOW w AS (PARTITION BY customer_id ORDER BY order_date)),
lengths AS (
    SELECT start, days, count(*) AS ordered, (SELECT count(*) FROM waits w WHERE w.start = c.start AND w.days >= c.days) AS at_risk
    FROM waits c WHERE closed GROUP BY start, days)
SELECT start, CAST(days AS INT) AS days, at_risk, ordered,
       (SELECT 100 * product(1 - b.ordered / b.at_risk) FROM lengths b WHERE b.start = a.start AND b.days <= a.days) AS waiting_pct
FROM lengths a
"""

NEXT_PRODUCT_OFFERS_SQL = """
WITH bought AS (
    SELECT DISTINCT user_id, product_id FROM web_orders JOIN web_order_lines USING (order_id)
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL),
alike AS (
    SELECT a.user_id, b.user_id AS other, count(*) AS shared
    FROM bought a JOIN bought b ON a.product_id = b.product_id AND a.user_id <> b.user_id GROUP BY ALL),
scores AS (
    SELECT alike.user_id, product_id, sum(shared) AS score
    FROM alike JOIN bought ON bought.user_id = other
    WHERE (alike.user_id, product_id) NOT IN (SELECT (user_id, product_id) FROM bought) GROUP BY ALL)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id) AS INT) AS offer_rank,
       product_id, CAST(score AS BIGINT) AS score
FROM scores QUALIFY offer_rank <= 10
"""
