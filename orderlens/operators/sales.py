"""Monthly sales series and the comparisons drawn from them.

Revenue is always summed from order lines joined to order headers.  Lines are totalled
per order before the join, so the join meets one row per order; money stays decimal so
sums do not depend on partitioning.

The year-over-year, fan-chart and Z-chart windows run over the *monthly* rows: one row
per month (per category), a set bounded by the calendar rather than by order volume.
An unpartitioned window over it is a single small task by design.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.dates import date_lit, label_month_index, month_index, month_start, \
    year_month_label
from orderlens.functions.numbers import percent, rounded_percent

MONEY = "decimal(28,4)"
RUNNING_MONEY = "decimal(38,4)"
# Largest dimension table (products, categories and their lookups) broadcast to every
# task; about 50 bytes a row, so well under a hundred megabytes.  Larger tables are
# joined with a shuffle, where adaptive execution splits skewed keys.
DIMENSION_BROADCAST_ROWS = 500_000


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark a dimension table for broadcast only if it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows.  Beyond the bound the table is joined
    with a shuffle instead, and adaptive execution may still broadcast it at run time.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def order_line_totals(lines: DataFrame, amount: str = "amount", order_id: str = "order_id",
                      keys: Sequence[str] = ()) -> DataFrame:
    """Sum of line amounts per order (and per ``keys``), NULL amounts skipped.

    An order whose amounts are all NULL keeps a row with a NULL total, so it still
    counts as joined.  Partial aggregation runs before the shuffle.
    """
    return lines.groupBy(order_id, *keys).agg(F.sum(amount).alias("_amount"))


def order_revenue(orders: DataFrame, lines: DataFrame, amount: str = "amount",
                  order_id: str = "order_id", keys: Sequence[str] = ()) -> DataFrame:
    """Order rows inner-joined to their line totals: one row per order row (and key).

    A repeated order row meets its lines again, as a row-level join would.
    """
    return orders.join(order_line_totals(lines, amount, order_id, keys), order_id)


def monthly_sales(orders: DataFrame, lines: DataFrame, date: str = "order_date",
                  amount: str = "amount") -> DataFrame:
    """Line revenue per order month: ``month_day`` (first day), ``sum_amount``.

    Months without a joined line have no row.
    """
    heads = orders.select("order_id", month_start(date).alias("month_day"))
    return (order_revenue(heads, lines, amount)
            .groupBy("month_day").agg(F.sum("_amount").cast(MONEY).alias("sum_amount")))


def category_lookup(products: DataFrame, categories: DataFrame) -> DataFrame:
    """``product_id -> category_id, category_name`` for products of a known category.

    Both are dimension tables; Spark picks the join from their sizes.  Callers that join
    the lookup to order lines check its size before broadcasting it.
    """
    cats = categories.select("category_id", "category_name")
    return products.select("product_id", "category_id").join(cats, "category_id")


def category_lines(lines: DataFrame, products: DataFrame, categories: DataFrame,
                   max_rows: int = DIMENSION_BROADCAST_ROWS) -> DataFrame:
    """Order lines with their product's category; lines of uncategorised products drop.

    The product-to-category map is broadcast only when its size is within ``max_rows``.
    """
    lookup = bounded_broadcast(category_lookup(products, categories), max_rows)
    return lines.join(lookup, "product_id")


def category_monthly_sales(orders: DataFrame, lines: DataFrame, products: DataFrame,
                           categories: DataFrame, start=None, end=None,
                           month: str = "label") -> DataFrame:
    """Revenue per category name and order month, optionally within ``[start, end]``.

    The date range is applied to order headers before any join.  Category ids sharing a
    name merge.  ``month='label'`` gives ``month_day`` as ``yyyyMM`` text, ``'date'`` the
    first day of the month.  Output: ``category_name, month_day, sum_amount``.
    """
    heads = orders
    if start is not None:
        heads = heads.where(F.col("order_date") >= date_lit(start))
    if end is not None:
        heads = heads.where(F.col("order_date") <= date_lit(end))
    month_col = year_month_label("order_date") if month == "label" else month_start("order_date")
    heads = heads.select("order_id", month_col.alias("month_day"))
    lines_c = category_lines(lines.select("order_id", "product_id", "amount"), products, categories)
    return (heads.join(lines_c, "order_id")
            .groupBy("category_name", "month_day")
            .agg(F.sum("amount").cast(MONEY).alias("sum_amount")))


def _lagged(df: DataFrame, order_col: str, value: str, periods: int, calendar: bool,
            partition: Sequence[str]) -> DataFrame:
    """Add ``prev_month_1year``, ``prev_amount_1year`` and ``_has_prev``."""
    if calendar:
        idx = month_index(F.col(order_col))
        w = Window.partitionBy(*partition).orderBy(idx).rangeBetween(-periods, -periods)
        return df.withColumns({
            "_has_prev": F.count(F.lit(1)).over(w) > 0,
            "prev_month_1year": F.max(order_col).over(w),
            "prev_amount_1year": F.max(value).over(w),
        })
    w = Window.partitionBy(*partition).orderBy(order_col)
    return df.withColumns({
        "prev_month_1year": F.lag(order_col, periods).over(w),
        "prev_amount_1year": F.lag(value, periods).over(w),
    }).withColumn("_has_prev", F.col("prev_month_1year").isNotNull())


def yoy_sales(monthly: DataFrame, periods: int = 12, calendar: bool = False,
              partition: Sequence[str] = (), growth: bool = True) -> DataFrame:
    """Each month against the month ``periods`` back.

    By default the comparison row is ``periods`` *rows* earlier, so a month without
    sales shifts the pairing; with ``calendar=True`` it is the same calendar month a
    year earlier, and months whose earlier month has no row are dropped.  ``partition``
    compares within groups such as categories.
    Output: ``*partition, month_day, curr_amount, prev_month_1year, prev_amount_1year,
    diff_amount, prev_pct[, prev_growth_pct]``.
    """
    base = monthly.select(*partition, "month_day", F.col("sum_amount").alias("curr_amount"))
    lagged = _lagged(base, "month_day", "curr_amount", periods, calendar, partition)
    curr, prev = F.col("curr_amount"), F.col("prev_amount_1year")
    diff = curr - prev
    cols = [*partition, "month_day", "curr_amount", "prev_month_1year", "prev_amount_1year",
            diff.alias("diff_amount"), percent(curr, prev).alias("prev_pct")]
    if growth:
        cols.append(percent(diff, prev).alias("prev_growth_pct"))
    return lagged.where(F.col("_has_prev")).select(*cols)


def window_lag_offset(monthly: DataFrame, periods: int = 12) -> DataFrame:
    """Every monthly row with the month and revenue ``periods`` rows earlier (NULL at first)."""
    w = Window.orderBy("month_day")
    return monthly.select("month_day", "sum_amount",
                          F.lag("month_day", periods).over(w).alias("prev_month_1year"),
                          F.lag("sum_amount", periods).over(w).alias("prev_amount_1year"))


def fan_chart(category_monthly: DataFrame, scale: int = 2, last_value: bool = False) -> DataFrame:
    """Each category's monthly revenue as a percentage of its own first month.

    ``base_amount`` is the revenue of the category's earliest month in the input, so the
    date range must be applied before calling.  ``base_ratio`` is rounded half away from
    zero to ``scale`` places, exactly; NULL for a zero or NULL base.
    With ``last_value`` the category's latest-month revenue is added as ``last_amount``
    instead of the ratio.
    """
    ordered = Window.partitionBy("category_name").orderBy("month_day")
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    df = category_monthly.withColumn("base_amount", F.first("sum_amount").over(whole))
    if last_value:
        return df.withColumn("last_amount", F.last("sum_amount").over(whole))
    return df.withColumn("base_ratio", rounded_percent(F.col("sum_amount"), F.col("base_amount"), scale))


def z_chart(monthly: DataFrame, year: str | None = None, start: str | None = None,
            end: str | None = None, periods: int = 12, calendar: bool = False,
            partition: Sequence[str] = ()) -> DataFrame:
    """Monthly revenue with its year-to-date total and moving annual total.

    ``monthly`` has ``month_day`` (a date) or ``year_month`` (``yyyyMM``) and
    ``sum_amount``.  ``acc_amount`` restarts each January; ``year_ma_amount`` sums the
    current and ``periods - 1`` preceding monthly *rows*, or with ``calendar=True`` the
    months within the last ``periods`` calendar months.  Both are computed over all
    months; only then is the result limited to ``year`` or to ``[start, end]`` labels,
    so moving sums reach back into earlier years.
    Output: ``*partition, year_month, year, sum_amount, acc_amount, year_ma_amount``.
    """
    if "year_month" in monthly.columns:
        df = monthly.select(*partition, "year_month", "sum_amount")
    else:
        df = monthly.select(*partition, year_month_label("month_day").alias("year_month"), "sum_amount")
    df = df.withColumn("year", F.substring("year_month", 1, 4))
    ytd = Window.partitionBy(*partition, "year").orderBy("year_month")
    if calendar:
        moving = (Window.partitionBy(*partition).orderBy(label_month_index("year_month"))
                  .rangeBetween(-(periods - 1), 0))
    else:
        moving = Window.partitionBy(*partition).orderBy("year_month").rowsBetween(-(periods - 1), 0)
    df = df.select(*partition, "year_month", "year", "sum_amount",
                   F.sum("sum_amount").over(ytd).cast(RUNNING_MONEY).alias("acc_amount"),
                   F.sum("sum_amount").over(moving).cast(RUNNING_MONEY).alias("year_ma_amount"))
    if year is not None:
        df = df.where(F.col("year") == F.lit(str(year)))
    if start is not None:
        df = df.where(F.col("year_month") >= F.lit(str(start)))
    if end is not None:
        df = df.where(F.col("year_month") <= F.lit(str(end)))
    return df


def daily_revenue(heads: DataFrame, lines: DataFrame, day, amount: str) -> DataFrame:
    """Line revenue per order day: ``heads`` rows joined to their line totals.

    ``day`` is the day expression over ``heads``.  Output: ``_day, day_amount``.
    """
    h = heads.select("order_id", day.alias("_day"))
    return (order_revenue(h, lines, amount).groupBy("_day")
            .agg(F.sum("_amount").cast(MONEY).alias("day_amount")))


def running_total(df: DataFrame, order_col: str, value: str, out: str,
                  reset_by=None, rows: int | None = None) -> DataFrame:
    """Running sum of ``value`` in ``order_col`` order: from the start of each
    ``reset_by`` group (year-to-date), or over the current and ``rows - 1`` preceding rows.
    """
    if rows is not None:
        w = Window.orderBy(order_col).rowsBetween(-(rows - 1), 0)
    else:
        parts = [] if reset_by is None else [reset_by]
        w = Window.partitionBy(*parts).orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn(out, F.sum(value).over(w).cast(RUNNING_MONEY))


def share_of_month(category_monthly: DataFrame) -> DataFrame:
    """Each category's share of the month's revenue, in percent (double).

    The total is that of the categorised revenue of the month; NULL when it is zero or
    NULL.  The window runs over category-month rows, bounded by the calendar.
    Output: ``category_name, month_day, sum_amount, month_amount, share_pct``.
    """
    month_total = F.sum("sum_amount").over(Window.partitionBy("month_day")).cast(RUNNING_MONEY)
    return (category_monthly.withColumn("month_amount", month_total)
            .withColumn("share_pct", percent(F.col("sum_amount"), F.col("month_amount"))))


def product_uptake(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, line rows and distinct buyers per product and month since its launch.

    The month offset is the calendar-month distance from the launch month to the order
    month (negative for orders dated before the launch).  Buyers are distinct non-NULL
    customers.  Distinct buyers are counted from (product, offset, customer) rows that are
    partially aggregated before their shuffle, so a product on a large share of lines
    never meets all of its lines in one task.  The launch dates are a broadcast of the
    product table when it is within the dimension bound.
    Output: ``product_id, months_since_launch, revenue, line_rows, buyers``.
    """
    launch = bounded_broadcast(products.select("product_id", "launch_date"), DIMENSION_BROADCAST_ROWS)
    heads = orders.select("order_id", "customer_id", "order_date")
    rows = (lines.select("order_id", "product_id", "amount").join(launch, "product_id")
            .join(heads, "order_id"))
    offset = (month_index(F.col("order_date")) - month_index(F.col("launch_date"))).cast("int")
    per_buyer = rows.groupBy("product_id", offset.alias("months_since_launch"), "customer_id").agg(
        F.sum("amount").alias("_amount"), F.count(F.lit(1)).alias("_rows"))
    return per_buyer.groupBy("product_id", "months_since_launch").agg(
        F.sum("_amount").cast(MONEY).alias("revenue"), F.sum("_rows").alias("line_rows"),
        F.count("customer_id").alias("buyers"))
