"""Jobs on monthly and daily revenue: year over year, fan chart, Z chart and series.

Each job takes a session and a folder of order tables and returns a lazy DataFrame.
The ``*_SQL`` constants state the same results in DuckDB's SQL over views named after
the tables; the test suite compares both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.dates import calendar_day, month_start
from orderlens.operators import concentration, sales
from orderlens.operators.approx import approx_distinct
from orderlens.operators.chart_data import series_long, series_wide
from orderlens.sources.sql_text import MONTHLY_SALES_TEXT, run_sql
from orderlens.sources.tables import OrderTables

# Fan-chart period, both ends inclusive.
FAN_START, FAN_END = "1996-07-01", "1997-06-30"
# Year shown by the Z chart, and the month range of its range form.
Z_YEAR = "1997"
Z_RANGE = ("199801", "199805")


def _monthly(t: OrderTables) -> DataFrame:
    return sales.monthly_sales(t.shop_orders, t.order_lines)


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shop line revenue per order month."""
    return _monthly(OrderTables(spark, data_dir))


def run_sql_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly shop revenue from analysis SQL text over the registered order tables."""
    t = OrderTables(spark, data_dir)
    return run_sql(spark, MONTHLY_SALES_TEXT, {"shop_orders": t.shop_orders, "order_lines": t.order_lines})


def yoy_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month against the monthly row twelve rows earlier."""
    return sales.yoy_sales(monthly_sales(spark, data_dir), periods=12)


def yoy_sales_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month against the same calendar month a year earlier."""
    return sales.yoy_sales(monthly_sales(spark, data_dir), periods=12, calendar=True)


def yoy_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form series of the year-over-year chart: two bars and a percentage line."""
    return series_long(yoy_sales(spark, data_dir), "month_day",
                       ["prev_amount_1year", "curr_amount", "prev_pct"], secondary=["prev_pct"])


def window_lag_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue with the month and revenue twelve rows earlier."""
    return sales.window_lag_offset(monthly_sales(spark, data_dir), 12)


def category_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per category name and ``yyyyMM`` month within the fan-chart period."""
    t = OrderTables(spark, data_dir)
    return sales.category_monthly_sales(t.shop_orders, t.order_lines, t.products, t.categories,
                                        FAN_START, FAN_END)


def fan_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's monthly revenue as a percentage of its first month in the period."""
    return sales.fan_chart(category_monthly_sales(spark, data_dir))


def fan_chart_last_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category monthly revenue with the category's first- and last-month revenue."""
    return sales.fan_chart(category_monthly_sales(spark, data_dir), last_value=True)


#: Columns of a wide chart table at most.
MOST_SERIES = 1_000


def series_names(rows: DataFrame, column: str, most: int = MOST_SERIES) -> list[str]:
    """The distinct values of ``column`` in order, to name the columns of a wide chart table."""
    names = [r[0] for r in rows.select(column).distinct().limit(most + 1).collect()]
    if len(names) > most:
        raise ValueError(f"over {most} values of {column}; group them before charting")
    return sorted(names)


def fan_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan-chart ratios as one row per month and one column per category.

    More than ``MOST_SERIES`` category names are an error.
    """
    t = OrderTables(spark, data_dir)
    names = series_names(sales.category_lookup(t.products, t.categories), "category_name")
    return series_wide(fan_chart(spark, data_dir), "month_day", "category_name", "base_ratio", names)


def z_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """1997 monthly revenue with year-to-date and twelve-row moving totals."""
    return sales.z_chart(monthly_sales(spark, data_dir), year=Z_YEAR)


def z_chart_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z chart shown for 199801 to 199805; moving totals reach back into 1997."""
    return sales.z_chart(monthly_sales(spark, data_dir), start=Z_RANGE[0], end=Z_RANGE[1])


def z_chart_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z chart of 1997 with the moving total over twelve calendar months."""
    return sales.z_chart(monthly_sales(spark, data_dir), year=Z_YEAR, calendar=True)


def z_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form series of the 1997 Z chart: monthly, year-to-date and moving annual revenue."""
    return series_long(z_chart(spark, data_dir), "year_month",
                       ["sum_amount", "acc_amount", "year_ma_amount"])


def _category_monthly_all(spark: SparkSession, data_dir: str, month: str) -> DataFrame:
    t = OrderTables(spark, data_dir)
    return sales.category_monthly_sales(t.shop_orders, t.order_lines, t.products, t.categories,
                                        month=month)


def category_yoy_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's monthly revenue against its monthly row twelve rows earlier."""
    monthly = _category_monthly_all(spark, data_dir, "date")
    return sales.yoy_sales(monthly, periods=12, partition=["category_name"], growth=False)


def brand_yoy_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each brand's monthly shop revenue against its monthly row twelve rows earlier.

    Brands are taken as stored; products without a brand form one NULL brand.
    """
    t = OrderTables(spark, data_dir)
    brands = sales.bounded_broadcast(t.products.select("product_id", "brand"), sales.DIMENSION_BROADCAST_ROWS)
    heads = t.shop_orders.select("order_id", month_start("order_date").alias("month_day"))
    lines = t.order_lines.select("order_id", "product_id", "amount").join(brands, "product_id")
    monthly = (heads.join(lines, "order_id").groupBy("brand", "month_day")
               .agg(F.sum("amount").cast(sales.MONEY).alias("sum_amount")))
    return sales.yoy_sales(monthly, periods=12, partition=["brand"], growth=False)


def customer_revenue_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shop revenue per tenth of the customers, ranked by revenue, to show how concentrated sales are."""
    t = OrderTables(spark, data_dir)
    return concentration.revenue_groups(concentration.customer_revenue(t.shop_orders, t.order_lines))


# Tenths of the customers by revenue, highest first.
CUSTOMER_REVENUE_DECILES_SQL = """
WITH c AS (SELECT o.customer_id, coalesce(sum(l.amount), 0) AS revenue
           FROM shop_orders o JOIN order_lines l ON o.order_id = l.order_id
           WHERE o.customer_id IS NOT NULL GROUP BY 1),
d AS (SELECT ntile(10) OVER (ORDER BY revenue DESC) AS decile, revenue FROM c)
SELECT CAST(decile AS INTEGER) AS decile, count(*) AS customers, CAST(sum(revenue) AS DECIMAL(38,4)) AS revenue,
       100.0 * CAST(sum(revenue) AS DOUBLE) / nullif(CAST(sum(sum(revenue)) OVER () AS DOUBLE), 0) AS revenue_pct
FROM d GROUP BY decile
"""


def new_product_uptake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, line rows and buyers of each product by months since its launch."""
    t = OrderTables(spark, data_dir)
    return sales.product_uptake(t.shop_orders, t.order_lines, t.products)


def category_z_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, 1997 monthly revenue with year-to-date and twelve-row moving totals."""
    monthly = _category_monthly_all(spark, data_dir, "label").withColumnRenamed("month_day", "year_month")
    return sales.z_chart(monthly, year=Z_YEAR, partition=["category_name"]).drop("year")


def category_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's share of monthly shop revenue over all months, for stacked charts."""
    return sales.share_of_month(_category_monthly_all(spark, data_dir, "date"))


def window_moving_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily shop revenue with the total of the current and eleven preceding daily rows."""
    t = OrderTables(spark, data_dir)
    daily = sales.daily_revenue(t.shop_orders, t.order_lines, F.col("order_date"), "amount")
    return (sales.running_total(daily, "_day", "day_amount", "moving_amount", rows=12)
            .withColumnRenamed("_day", "order_date"))


def window_running_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily web revenue with a year-to-date running total."""
    t = OrderTables(spark, data_dir)
    daily = sales.daily_revenue(t.web_orders, t.web_order_lines, calendar_day("order_time"), "prod_revenue")
    return (sales.running_total(daily, "_day", "day_amount", "ytd_amount", reset_by=F.year("_day"))
            .withColumnRenamed("_day", "order_day"))


def date_trunc_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web line revenue per month of the order time."""
    t = OrderTables(spark, data_dir)
    heads = t.web_orders.select("order_id", month_start("order_time").alias("month_start"))
    return (sales.order_revenue(heads, t.web_order_lines, "prod_revenue")
            .groupBy("month_start").agg(F.sum("_amount").cast(sales.MONEY).alias("revenue")))


def approx_monthly_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct shop customers per order month (HyperLogLog++, 1% deviation)."""
    orders = OrderTables(spark, data_dir).shop_orders
    return approx_distinct(orders, [month_start("order_date").alias("month_day")], "customer_id",
                           rsd=0.01, out="approx_buyers")


_MONTHLY = """
SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month_day,
       CAST(sum(l.amount) AS DECIMAL(28,4)) AS sum_amount
FROM shop_orders o JOIN order_lines l ON o.order_id = l.order_id
GROUP BY 1
"""

_MONTHLY_LABEL = """
SELECT strftime(o.order_date, '%Y%m') AS year_month, CAST(sum(l.amount) AS DECIMAL(28,4)) AS sum_amount
FROM shop_orders o JOIN order_lines l ON o.order_id = l.order_id
GROUP BY 1
"""

_PCT = "100.0 * CAST({a} AS DOUBLE) / nullif(CAST({b} AS DOUBLE), 0)"

# Shop line revenue per month.
MONTHLY_SALES_SQL = _MONTHLY
RUN_SQL_TEXT_SQL = _MONTHLY

# Monthly revenue against the row twelve rows earlier: a self-join on row numbers.
YOY_SALES_SQL = f"""
WITH m AS ({_MONTHLY}),
r AS (SELECT *, row_number() OVER (ORDER BY month_day) AS rn FROM m)
SELECT c.month_day, c.sum_amount AS curr_amount, p.month_day AS prev_month_1year,
       p.sum_amount AS prev_amount_1year, c.sum_amount - p.sum_amount AS diff_amount,
       {_PCT.format(a='c.sum_amount', b='p.sum_amount')} AS prev_pct,
       {_PCT.format(a='c.sum_amount - p.sum_amount', b='p.sum_amount')} AS prev_growth_pct
FROM r c JOIN r p ON p.rn = c.rn - 12
"""

# Monthly revenue against the same calendar month one year earlier.
YOY_SALES_CALENDAR_SQL = f"""
WITH m AS ({_MONTHLY})
SELECT c.month_day, c.sum_amount AS curr_amount, p.month_day AS prev_month_1year,
       p.sum_amount AS prev_amount_1year, c.sum_amount - p.sum_amount AS diff_amount,
       {_PCT.format(a='c.sum_amount', b='p.sum_amount')} AS prev_pct,
       {_PCT.format(a='c.sum_amount - p.sum_amount', b='p.sum_amount')} AS prev_growth_pct
FROM m c JOIN m p ON p.month_day = CAST(c.month_day - INTERVAL 12 MONTH AS DATE)
"""

# The year-over-year rows as three long-form series.
YOY_SERIES_SQL = f"""
WITH y AS ({YOY_SALES_SQL})
SELECT month_day AS x, 'prev_amount_1year' AS series, 'primary' AS axis,
       CAST(prev_amount_1year AS DOUBLE) AS value FROM y
UNION ALL SELECT month_day, 'curr_amount', 'primary', CAST(curr_amount AS DOUBLE) FROM y
UNION ALL SELECT month_day, 'prev_pct', 'secondary', prev_pct FROM y
"""

# Every monthly row with the month and revenue twelve rows earlier (left self-join).
WINDOW_LAG_OFFSET_SQL = f"""
WITH m AS ({_MONTHLY}),
r AS (SELECT *, row_number() OVER (ORDER BY month_day) AS rn FROM m)
SELECT c.month_day, c.sum_amount, p.month_day AS prev_month_1year, p.sum_amount AS prev_amount_1year
FROM r c LEFT JOIN r p ON p.rn = c.rn - 12
"""

_CATEGORY_JOIN = """
FROM shop_orders o JOIN order_lines l ON o.order_id = l.order_id
JOIN products p ON l.product_id = p.product_id
JOIN categories c ON p.category_id = c.category_id
"""

# Category revenue per yyyyMM month in 1996-07-01 .. 1997-06-30.
CATEGORY_MONTHLY_SALES_SQL = f"""
SELECT c.category_name, strftime(o.order_date, '%Y%m') AS month_day,
       CAST(sum(l.amount) AS DECIMAL(28,4)) AS sum_amount
{_CATEGORY_JOIN}
WHERE o.order_date BETWEEN DATE '1996-07-01' AND DATE '1997-06-30'
GROUP BY 1, 2
"""

# Ratio to each category's first month (found by a join to the earliest month), rounded
# half away from zero with integer arithmetic.
FAN_CHART_SQL = f"""
WITH m AS ({CATEGORY_MONTHLY_SALES_SQL}),
f AS (SELECT category_name, min(month_day) AS first_month FROM m GROUP BY 1),
b AS (SELECT m.*, base.sum_amount AS base_amount
      FROM m JOIN f USING (category_name)
      JOIN m base ON base.category_name = m.category_name AND base.month_day = f.first_month),
u AS (SELECT *, CAST(sum_amount * 10000 AS HUGEINT) AS a4, CAST(base_amount * 10000 AS HUGEINT) AS b4 FROM b)
SELECT category_name, month_day, sum_amount, base_amount,
       CAST(sign(a4) * sign(b4) * ((20000 * abs(a4) + abs(b4)) // nullif(2 * abs(b4), 0)) / 100.0
            AS DECIMAL(38,2)) AS base_ratio
FROM u
"""

# First- and last-month revenue of each category beside every row (joins to the
# earliest and latest month of the category).
FAN_CHART_LAST_VALUE_SQL = f"""
WITH m AS ({CATEGORY_MONTHLY_SALES_SQL}),
f AS (SELECT category_name, min(month_day) AS first_month, max(month_day) AS last_month FROM m GROUP BY 1)
SELECT m.category_name, m.month_day, m.sum_amount, b.sum_amount AS base_amount, e.sum_amount AS last_amount
FROM m JOIN f USING (category_name)
JOIN m b ON b.category_name = m.category_name AND b.month_day = f.first_month
JOIN m e ON e.category_name = m.category_name AND e.month_day = f.last_month
"""


def _z_sql(source: str, where: str, calendar: bool = False, partition: str = "",
           columns: str = "*") -> str:
    """Z chart by correlated sums over the monthly rows (no window frames)."""
    same = f"b.{partition} = a.{partition} AND " if partition else ""
    lead = f"a.{partition}, " if partition else ""
    part = f"PARTITION BY {partition} " if partition else ""
    span = "b.idx BETWEEN a.idx - 11 AND a.idx" if calendar else "b.rn BETWEEN a.rn - 11 AND a.rn"
    return f"""
WITH m AS ({source}),
r AS (SELECT *, row_number() OVER ({part}ORDER BY year_month) AS rn,
             CAST(substring(year_month, 1, 4) AS INTEGER) * 12 + CAST(substring(year_month, 5, 2) AS INTEGER) AS idx
      FROM m),
t AS (SELECT {lead}a.year_month, substring(a.year_month, 1, 4) AS year, a.sum_amount,
        CAST((SELECT sum(b.sum_amount) FROM r b WHERE {same}substring(b.year_month, 1, 4) = substring(a.year_month, 1, 4)
              AND b.year_month <= a.year_month) AS DECIMAL(38,4)) AS acc_amount,
        CAST((SELECT sum(b.sum_amount) FROM r b WHERE {same}{span}) AS DECIMAL(38,4)) AS year_ma_amount
      FROM r a)
SELECT {columns} FROM t WHERE {where}
"""


# Z charts: twelve-row moving sum, shown for 1997 or for 199801..199805; calendar form.
Z_CHART_SQL = _z_sql(_MONTHLY_LABEL, "year = '1997'")
Z_CHART_RANGE_SQL = _z_sql(_MONTHLY_LABEL, "year_month BETWEEN '199801' AND '199805'")
Z_CHART_CALENDAR_SQL = _z_sql(_MONTHLY_LABEL, "year = '1997'", calendar=True)

# The 1997 Z chart as three long-form series.
Z_CHART_SERIES_SQL = f"""
WITH z AS ({Z_CHART_SQL})
SELECT year_month AS x, 'sum_amount' AS series, 'primary' AS axis, CAST(sum_amount AS DOUBLE) AS value FROM z
UNION ALL SELECT year_month, 'acc_amount', 'primary', CAST(acc_amount AS DOUBLE) FROM z
UNION ALL SELECT year_month, 'year_ma_amount', 'primary', CAST(year_ma_amount AS DOUBLE) FROM z
"""

# Category revenue per month over all dates, compared twelve rows back within the category.
CATEGORY_YOY_SALES_SQL = f"""
WITH m AS (SELECT c.category_name, CAST(date_trunc('month', o.order_date) AS DATE) AS month_day,
                  CAST(sum(l.amount) AS DECIMAL(28,4)) AS curr_amount
           {_CATEGORY_JOIN} GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY category_name ORDER BY month_day) AS rn FROM m)
SELECT c.category_name, c.month_day, c.curr_amount, p.month_day AS prev_month_1year,
       p.curr_amount AS prev_amount_1year, c.curr_amount - p.curr_amount AS diff_amount,
       {_PCT.format(a='c.curr_amount', b='p.curr_amount')} AS prev_pct
FROM r c JOIN r p ON p.category_name = c.category_name AND p.rn = c.rn - 12
"""

# Per-category Z chart of 1997.
CATEGORY_Z_CHART_SQL = _z_sql(
    f"""SELECT c.category_name, strftime(o.order_date, '%Y%m') AS year_month,
               CAST(sum(l.amount) AS DECIMAL(28,4)) AS sum_amount {_CATEGORY_JOIN} GROUP BY 1, 2""",
    "year = '1997'", partition="category_name",
    columns="category_name, year_month, sum_amount, acc_amount, year_ma_amount")

# Daily shop revenue with a twelve-row moving total.
WINDOW_MOVING_SUM_SQL = """
WITH d AS (SELECT o.order_date, CAST(sum(l.amount) AS DECIMAL(28,4)) AS day_amount
           FROM shop_orders o JOIN order_lines l ON o.order_id = l.order_id GROUP BY 1)
SELECT order_date, day_amount,
       CAST(sum(day_amount) OVER (ORDER BY order_date ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
            AS DECIMAL(38,4)) AS moving_amount
FROM d
"""

# Daily web revenue with a year-to-date total.
WINDOW_RUNNING_SUM_SQL = """
WITH d AS (SELECT CAST(o.order_time AS DATE) AS order_day, CAST(sum(l.prod_revenue) AS DECIMAL(28,4)) AS day_amount
           FROM web_orders o JOIN web_order_lines l ON o.order_id = l.order_id GROUP BY 1)
SELECT order_day, day_amount,
       CAST(sum(day_amount) OVER (PARTITION BY year(order_day) ORDER BY order_day) AS DECIMAL(38,4)) AS ytd_amount
FROM d
"""

# Web line revenue per month of the order time.
DATE_TRUNC_MONTH_SQL = """
SELECT CAST(date_trunc('month', o.order_time) AS DATE) AS month_start,
       CAST(sum(l.prod_revenue) AS DECIMAL(28,4)) AS revenue
FROM web_orders o JOIN web_order_lines l ON o.order_id = l.order_id
GROUP BY 1
"""

# Category share of each month's categorised revenue.
CATEGORY_REVENUE_SHARE_SQL = f"""
WITH m AS (SELECT c.category_name, CAST(date_trunc('month', o.order_date) AS DATE) AS month_day,
                  CAST(sum(l.amount) AS DECIMAL(28,4)) AS sum_amount
           {_CATEGORY_JOIN} GROUP BY 1, 2),
t AS (SELECT *, CAST(sum(sum_amount) OVER (PARTITION BY month_day) AS DECIMAL(38,4)) AS month_amount FROM m)
SELECT category_name, month_day, sum_amount, month_amount,
       {_PCT.format(a='sum_amount', b='month_amount')} AS share_pct
FROM t
"""

# Brand revenue per month over all dates, compared twelve rows back within the brand.
BRAND_YOY_SALES_SQL = f"""
WITH m AS (SELECT p.brand, CAST(date_trunc('month', o.order_date) AS DATE) AS month_day,
                  CAST(sum(l.amount) AS DECIMAL(28,4)) AS curr_amount
           FROM shop_orders o JOIN order_lines l ON o.order_id = l.order_id
           JOIN products p ON l.product_id = p.product_id GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY brand ORDER BY month_day) AS rn FROM m)
SELECT c.brand, c.month_day, c.curr_amount, p.month_day AS prev_month_1year,
       p.curr_amount AS prev_amount_1year, c.curr_amount - p.curr_amount AS diff_amount,
       {_PCT.format(a='c.curr_amount', b='p.curr_amount')} AS prev_pct
FROM r c JOIN r p ON p.brand IS NOT DISTINCT FROM c.brand AND p.rn = c.rn - 12
"""

# Product revenue, lines and distinct buyers by months since launch.
NEW_PRODUCT_UPTAKE_SQL = """
SELECT l.product_id,
       CAST((year(o.order_date) * 12 + month(o.order_date)) - (year(p.launch_date) * 12 + month(p.launch_date))
            AS INTEGER) AS months_since_launch,
       CAST(sum(l.amount) AS DECIMAL(28,4)) AS revenue, count(*) AS line_rows,
       count(DISTINCT o.customer_id) AS buyers
FROM order_lines l JOIN products p ON l.product_id = p.product_id
JOIN shop_orders o ON o.order_id = l.order_id
GROUP BY 1, 2
"""
