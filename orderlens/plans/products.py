"""Jobs on products and brands: what is bought together, and whether loyal customers bring revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import baskets, clean, loyalty
from orderlens.session import shared_checkpoint_dir
from orderlens.sources.tables import OrderTables


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shop orders that hold both of two products, and how far above chance."""
    return baskets.products_together(baskets.order_products(OrderTables(spark, data_dir).order_lines))


def brand_loyalty_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether, within a category, brands that sell more have more loyal customers."""
    t = OrderTables(spark, data_dir)
    return loyalty.loyalty_by_revenue(loyalty.brand_loyalty(t.shop_orders, t.order_lines, t.products, t.categories))


def clean_shop_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table of clean shop lines, brought up to date first.

    It lies below ``spark.checkpoint.dir``, in a folder named after ``data_dir``, beside the
    table of rejected lines.
    """
    from urllib.parse import quote

    t = OrderTables(spark, data_dir)
    root = f"{shared_checkpoint_dir(spark)}/clean-sales/{quote(data_dir.rstrip('/'), safe='')}"
    store = clean.store_clean_sales(root, t.shop_orders, t.order_lines, t.products, t.categories)
    return store.read(clean.SALES, clean.SALES_SCHEMA)


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH items AS (SELECT DISTINCT order_id, product_id FROM order_lines WHERE quantity > 0),
single AS (SELECT product_id, count(*) AS orders FROM items GROUP BY product_id),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_both
    FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY ALL)
SELECT product_a, product_b, orders_both, a.orders AS orders_a, b.orders AS orders_b,
       orders_both * (SELECT count(DISTINCT order_id) FROM items) / (a.orders * b.orders)::DOUBLE AS lift
FROM pairs JOIN single a ON a.product_id = product_a JOIN single b ON b.product_id = product_b
"""

CLEAN_SHOP_SALES_SQL = """
SELECT DISTINCT l.order_id, line_no, order_date,
       translate(trim(customer_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS customer_id,
       l.product_id, category_name, quantity, amount
FROM order_lines l JOIN shop_orders USING (order_id)
LEFT JOIN products p ON p.product_id = l.product_id LEFT JOIN categories c ON c.category_id = p.category_id
WHERE amount IS NOT NULL
"""

BRAND_LOYALTY_REVENUE_SQL = """
WITH bought AS (
    SELECT category_name, brand, customer_id, order_id, order_date, amount
    FROM shop_orders JOIN order_lines USING (order_id) JOIN products USING (product_id) JOIN categories USING (category_id)
    WHERE customer_id IS NOT NULL AND brand IS NOT NULL),
customers AS (
    SELECT category_name, brand, customer_id, count(DISTINCT order_id) AS n, sum(amount) AS amount,
           max(order_date) - min(order_date) AS days
    FROM bought GROUP BY ALL),
brands AS (
    SELECT category_name, brand, coalesce(sum(amount), 0) AS revenue, avg((n >= 2)::INT) AS share,
           avg(CASE WHEN n >= 2 THEN days // (n - 1) END) AS cycle
    FROM customers GROUP BY ALL),
ranks AS (
    SELECT a.category_name, a.cycle,
           sum((b.revenue < a.revenue)::INT + (b.revenue = a.revenue)::INT / 2) AS revenue_rank,
           sum((b.share < a.share)::INT + (b.share = a.share)::INT / 2) AS share_rank,
           sum((b.revenue < a.revenue)::INT + (b.revenue = a.revenue)::INT / 2) FILTER (b.cycle IS NOT NULL) AS cyclic_rank,
           sum((b.cycle < a.cycle)::INT + (b.cycle = a.cycle)::INT / 2) AS cycle_rank
    FROM brands a JOIN brands b USING (category_name) GROUP BY a.category_name, a.brand, a.cycle),
found AS (
    SELECT category_name, count(*) AS brands,
           CASE WHEN min(revenue_rank) < max(revenue_rank) AND min(share_rank) < max(share_rank)
                THEN corr(revenue_rank, share_rank) END AS repeat_corr,
           CASE WHEN count(DISTINCT cyclic_rank) FILTER (cycle IS NOT NULL) > 1 AND count(DISTINCT cycle) > 1
                THEN corr(cyclic_rank, cycle_rank) FILTER (cycle IS NOT NULL) END AS cycle_corr
    FROM ranks GROUP BY category_name)
SELECT category_name, brands, CASE WHEN abs(repeat_corr) < 1e-9 THEN 0 ELSE repeat_corr END AS repeat_corr,
       CASE WHEN abs(cycle_corr) < 1e-9 THEN 0 ELSE cycle_corr END AS cycle_corr
FROM found
"""
