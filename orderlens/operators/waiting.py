"""How long customers wait between orders, and who has waited unusually long."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.dates import date_lit, days_between
from orderlens.operators.sales import MONEY


def order_days(orders: DataFrame, key: str = "customer_id", date: str = "order_date") -> DataFrame:
    """``<key>, <date>, next_date``: each day a known customer ordered on, and their next one.

    Rows are reduced to customer-days before the shuffle, so a customer's rows in one task are
    bounded by the calendar.
    """
    days = orders.where(F.col(key).isNotNull()).select(key, date).distinct()
    return days.withColumn("next_date", F.lead(date).over(Window.partitionBy(key).orderBy(date)))


def waiting_times(orders: DataFrame, key: str = "customer_id", date: str = "order_date") -> DataFrame:
    """The share of customers still waiting to order again after so many days.

    Customers who have not ordered again are counted as waiting until the last day on which
    anybody ordered, so they are not mistaken for customers who never return (the
    product-limit estimate).  First waits are told apart from later ones.
    Output: ``start`` (first or later), ``days, at_risk, ordered, waiting_pct``.
    """
    last = orders.agg(F.max(date)).scalar()
    first = F.min(date).over(Window.partitionBy(key)) == F.col(date)
    waits = order_days(orders, key, date).select(
        F.when(first, "first").otherwise("later").alias("start"),
        days_between(F.coalesce("next_date", last), date).alias("days"), F.col("next_date").isNotNull().alias("_closed"))
    # From here on there is one row for each length in days.
    sizes = waits.groupBy("start", "days").agg(F.count(F.lit(1)).alias("_n"), F.count_if("_closed").alias("ordered"))
    longer = Window.partitionBy("start").orderBy(F.desc("days"))
    shorter = Window.partitionBy("start").orderBy("days")
    return (sizes.withColumn("at_risk", F.sum("_n").over(longer)).where("ordered > 0")
            .withColumn("waiting_pct", 100 * F.product(1 - F.col("ordered") / F.col("at_risk")).over(shorter))
            .select("start", "days", "at_risk", "ordered", "waiting_pct"))


def overdue_customers(orders: DataFrame, lines: DataFrame, as_of, key: str = "customer_id", date: str = "order_date",
                      order_id: str = "order_id") -> DataFrame:
    """Customers silent for longer than ever before between two of their orders.

    Only orders up to ``as_of`` count, each order and each line once however often it is
    stored.  Revenue is summed only for the customers found.
    Output: ``<key>, last_order_date, silent_days, longest_gap_days, revenue``.
    """
    known = orders.where((F.col(date) <= date_lit(as_of)) & F.col(key).isNotNull()).select(order_id, key, date)
    silent = days_between(date_lit(as_of), "last_order_date")
    found = (order_days(known, key, date).groupBy(key)
             .agg(F.max(date).alias("last_order_date"), F.max(days_between("next_date", date)).alias("longest_gap_days"))
             .withColumn("silent_days", silent).where("silent_days > longest_gap_days"))
    theirs = known.join(found.select(key), key, "left_semi").select(order_id, key).dropDuplicates([order_id])
    once = lines.select(order_id, "line_no", "amount").dropDuplicates([order_id, "line_no"])
    spent = (once.join(theirs, order_id).groupBy(key).agg(F.sum("amount").alias("_revenue")))
    return found.join(spent, key, "left").select(
        key, "last_order_date", "silent_days", "longest_gap_days",
        F.coalesce("_revenue", F.lit(0)).cast(MONEY).alias("revenue"))
