"""Returning customers and cohorts: how often buyers come back, month by month.

Both analyses start from one row per (customer, month) with an order -- a partially
aggregated reduction of the order rows, so a very active customer contributes one row
per month -- and each customer's first order month, a per-customer minimum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.dates import month_index, month_start


def customer_months(orders: DataFrame, key: str = "customer_id", date: str = "order_date") -> DataFrame:
    """One row per (customer, order month) with ``month_day`` and ``first_month``.

    Orders without a customer are dropped: they cannot be followed over time.
    """
    months = (orders.where(F.col(key).isNotNull())
              .groupBy(key, month_start(date).alias("month_day")).agg(F.count(F.lit(1)).alias("_rows")))
    firsts = months.groupBy(key).agg(F.min("month_day").alias("first_month"))
    return months.join(firsts, key).select(key, "month_day", "first_month")


def returning_buyers(orders: DataFrame, key: str = "customer_id", date: str = "order_date") -> DataFrame:
    """Per order month: buyers, buyers who had ordered in an earlier month, their share.

    Output: ``month_day, buyers, returning_buyers, returning_pct``.
    """
    cm = customer_months(orders, key, date)
    per = cm.groupBy("month_day").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.col("first_month") < F.col("month_day")).alias("returning_buyers"))
    return per.select("month_day", "buyers", "returning_buyers",
                      (F.col("returning_buyers") * 100.0 / F.col("buyers")).alias("returning_pct"))


def cohort_retention(orders: DataFrame, key: str = "customer_id", date: str = "order_date") -> DataFrame:
    """Customers of each first-order month still ordering ``n`` months later.

    Output: ``cohort_month, months_since_first, customers, cohort_size, retention_pct``,
    one row per cohort and offset with at least one active customer (offset 0 is the
    cohort itself, so ``retention_pct`` is 100 there).
    """
    cm = customer_months(orders, key, date)
    offset = (month_index(F.col("month_day")) - month_index(F.col("first_month"))).cast("int")
    active = cm.groupBy(F.col("first_month").alias("cohort_month"), offset.alias("months_since_first")) \
        .agg(F.count(F.lit(1)).alias("customers"))
    # One row per cohort and offset, bounded by the calendar: the cohort size is read off
    # the offset-0 row with a window instead of a self-join.
    size = F.max(F.when(F.col("months_since_first") == 0, F.col("customers"))).over(
        Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_size", size).select(
        "cohort_month", "months_since_first", "customers", "cohort_size",
        (F.col("customers") * 100.0 / F.col("cohort_size")).alias("retention_pct"))
