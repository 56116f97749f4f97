"""Jobs on what lies behind a category's revenue: drivers, season, trend, outlook and odd days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import sales, trends
from orderlens.sources.tables import OrderTables

DRIVER_YEARS = (1996, 1997)
FORECAST_FROM = "1998-03-01"


def _monthly(t: OrderTables) -> DataFrame:
    """Revenue per category and month with a priced line."""
    lines = t.order_lines.where("amount is not null")
    return sales.category_monthly_sales(t.shop_orders, lines, t.products, t.categories, month="date")


def revenue_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's change in revenue from 1996 to 1997, split into volume, price and range."""
    t = OrderTables(spark, data_dir)
    return trends.change_drivers(t.shop_orders, t.order_lines, t.products, t.categories, *DRIVER_YEARS)


def category_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar months in which a category sells above or below its own trend."""
    return trends.seasonality(_monthly(OrderTables(spark, data_dir)))


def category_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each category's revenue rises or falls over the years, season aside."""
    return trends.seasonal_trend(_monthly(OrderTables(spark, data_dir)))


def category_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue expected of each category from March to May 1998, from the months before."""
    t = OrderTables(spark, data_dir)
    monthly = sales.category_monthly_sales(t.shop_orders, t.order_lines, t.products, t.categories, end="1998-02-28", month="date")
    return trends.forecast(monthly, FORECAST_FROM)


def unusual_sales_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a category sold at least twice or at most half of what is usual."""
    t = OrderTables(spark, data_dir)
    lines = sales.category_lines(t.order_lines.where("amount is not null").select("order_id", "product_id", "amount"),
                                 t.products, t.categories)
    daily = (t.shop_orders.select("order_id", "order_date").join(lines, "order_id")
             .groupBy("category_name", "order_date").agg(F.sum("amount").alias("revenue")))
    return trends.unusual_days(daily)


_LINES = """
    FROM shop_orders JOIN order_lines USING (order_id) JOIN products USING (product_id) JOIN categories USING (category_id)
    WHERE amount IS NOT NULL
"""

_MONTHS = f"""months AS (
    SELECT category_name, year(order_date) * 12 + month(order_date) - 1 AS idx, sum(amount) AS revenue {_LINES} GROUP BY ALL)"""

REVENUE_CHANGE_DRIVERS_SQL = f"""
WITH products_sold AS (
    SELECT category_name, product_id,
           coalesce(sum(quantity) FILTER (year(order_date) = 1996), 0)::DOUBLE AS q0,
           coalesce(sum(quantity) FILTER (year(order_date) = 1997), 0)::DOUBLE AS q1,
           coalesce(sum(amount) FILTER (year(order_date) = 1996), 0) AS r0,
           coalesce(sum(amount) FILTER (year(order_date) = 1997), 0) AS r1
    {_LINES} AND year(order_date) IN (1996, 1997) GROUP BY ALL)
SELECT category_name, CAST(sum(r0) AS DECIMAL(38,4)) AS amount_1996, CAST(sum(r1) AS DECIMAL(38,4)) AS amount_1997,
       sum(CASE WHEN q0 > 0 AND q1 > 0 THEN (q1 - q0) * r0 / q0 ELSE 0 END) AS volume_effect,
       sum(CASE WHEN q0 > 0 AND q1 > 0 THEN r1 - q1 * r0 / q0 ELSE 0 END) AS price_effect,
       sum(CASE WHEN q0 > 0 AND q1 > 0 THEN 0 ELSE r1 - r0 END)::DOUBLE AS range_effect
FROM products_sold GROUP BY category_name
"""

CATEGORY_SEASONALITY_SQL = f"""
WITH {_MONTHS},
trends AS (
    SELECT a.category_name, a.idx, any_value(a.revenue) AS revenue,
           sum(CASE WHEN abs(b.idx - a.idx) = 6 THEN b.revenue / 2 WHEN abs(b.idx - a.idx) < 6 THEN b.revenue END) / 12 AS trend
    FROM months a JOIN months b USING (category_name)
    GROUP BY a.category_name, a.idx HAVING min(b.idx) <= a.idx - 6 AND max(b.idx) >= a.idx + 6)
SELECT category_name, CAST(idx % 12 + 1 AS INT) AS month_no, count(*) AS years, 100 * avg(revenue / trend) AS season_index
FROM trends WHERE trend <> 0 GROUP BY ALL
"""

CATEGORY_SALES_TREND_SQL = f"""
WITH {_MONTHS},
scores AS (
    SELECT a.category_name, coalesce(sum(sign(b.revenue - a.revenue)), 0) AS score
    FROM months a LEFT JOIN months b ON a.category_name = b.category_name AND b.idx > a.idx AND (b.idx - a.idx) % 12 = 0 GROUP BY ALL),
seasons AS (SELECT category_name, idx % 12, count(*) AS n FROM months GROUP BY ALL),
ties AS (SELECT category_name, idx % 12, revenue, count(*) AS n FROM months GROUP BY ALL),
chances AS (
    SELECT category_name, (sum(v) / 18) AS v
    FROM (SELECT category_name, n * (n - 1) * (2 * n + 5) AS v FROM seasons
          UNION ALL SELECT category_name, -n * (n - 1) * (2 * n + 5) FROM ties) GROUP BY ALL),
tests AS (
    SELECT category_name, CAST(score AS BIGINT) AS score,
           CASE WHEN score = 0 THEN 0 ELSE (score - sign(score)) / sqrt(v) END AS z
    FROM scores JOIN chances USING (category_name))
SELECT *, CASE WHEN z > 1.96 THEN 'rising' WHEN z < -1.96 THEN 'falling' ELSE 'none' END AS trend FROM tests
"""

UNUSUAL_SALES_DAYS_SQL = f"""
WITH sold AS (SELECT category_name, order_date, sum(amount) AS revenue {_LINES} GROUP BY ALL),
spans AS (SELECT category_name, unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS order_date
          FROM sold GROUP BY category_name),
days AS (SELECT category_name, order_date, coalesce(revenue, 0)::DECIMAL(28,4) AS revenue
         FROM spans LEFT JOIN sold USING (category_name, order_date)),
around AS (
    SELECT a.category_name, a.order_date, a.revenue, list_sort(list(b.revenue)) AS near
    FROM days a JOIN days b ON a.category_name = b.category_name AND abs(a.order_date - b.order_date) IN (7, 14, 21, 28)
    GROUP BY ALL),
usual AS (
    SELECT category_name, order_date, revenue,
           ((near[(len(near) + 1) // 2] + near[len(near) // 2 + 1]) * 0.5)::DECIMAL(30,5) AS usual_revenue
    FROM around)
SELECT *, CASE WHEN revenue >= 2 * usual_revenue THEN 'surge' ELSE 'drop' END AS kind
FROM usual WHERE usual_revenue > 0 AND (revenue >= 2 * usual_revenue OR 2 * revenue <= usual_revenue)
"""
