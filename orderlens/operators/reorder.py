"""How likely each customer is to order again soon.

A customer's history up to a day is put into a few numbers: how many orders, how recent, how
regular.  A logistic regression learns from earlier month starts, where it is known who
ordered in the month that followed, and is then applied to the present one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.dates import as_date, calendar_day, date_lit, days_between, ts_ntz_lit
from orderlens.session import write_and_read_back

FEATURES = ("orders", "recent_orders", "latest_orders", "silence", "age", "pace")


def month_before(day: dt.date, months: int) -> dt.date:
    """The first day of the month that lies ``months`` before that of ``day``."""
    index = day.year * 12 + day.month - 1 - months
    return dt.date(index // 12, index % 12 + 1, 1)


def order_history(orders: DataFrame, starts: list[dt.date], user: str = "user_id", time: str = "order_time",
                  order_id: str = "order_id") -> DataFrame:
    """What is known of each user at each month start, and whether they ordered in that month.

    Rows of one order count once.  All month starts are computed in one pass.  Counts and days
    are given as logarithms, since the tenth order says less than the second.
    Output: ``<user>, start, ordered`` and a column for each of ``FEATURES``; only for users
    with an order before the start.
    """
    rows = orders.where(F.col(time) < ts_ntz_lit(month_before(max(starts), -1)))
    days = (rows.groupBy(user, order_id).agg(F.min(calendar_day(time)).alias("_day"))
            .groupBy(user, "_day").agg(F.count(F.lit(1)).alias("_n"))
            .select(user, "_day", "_n", F.explode(F.array(*map(date_lit, starts))).alias("start"))
            .where(F.col("_day") < F.add_months("start", 1)))
    before, ago = F.col("_day") < F.col("start"), days_between("start", "_day")

    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("_n"))), F.lit(0))

    per = days.groupBy(user, "start").agg(
        F.max((~before).cast("int")).alias("ordered"), total(before).alias("_all"), total(before & (ago <= 30)).alias("_month"),
        total(before & (ago <= 7)).alias("_week"), F.min(F.when(before, ago)).alias("_silence"),
        F.max(F.when(before, ago)).alias("_age")).where("_all > 0")
    values = {"orders": F.log1p("_all"), "recent_orders": F.log1p("_month"), "latest_orders": F.log1p("_week"),
              "silence": F.log1p("_silence"), "age": F.log1p("_age"), "pace": F.log((F.col("_all") + 0.5) / (F.col("_age") + 30))}
    return per.select(user, "start", "ordered", *[value.alias(name) for name, value in values.items()])


def reorder_probability(orders: DataFrame, month, learn_from: int = 2, user: str = "user_id", time: str = "order_time") -> DataFrame:
    """The chance that a user with an order before ``month`` orders again in that month.

    Learned from the ``learn_from`` months before it; no row of ``month`` itself or later is
    read.  While nobody could have ordered again, or everybody did, all get the same chance.
    Output: ``<user>, reorder_probability``.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    start = as_date(month).replace(day=1)
    starts = [month_before(start, k) for k in range(learn_from + 1)]
    known = orders.where(F.col(time) < ts_ntz_lit(start))
    history = write_and_read_back(order_history(known, starts, user, time), "order-history")
    now, past = history.where(F.col("start") == date_lit(start)), history.where(F.col("start") < date_lit(start))
    again, rows = past.agg(F.coalesce(F.sum("ordered"), F.lit(0)), F.count(F.lit(1))).first()
    if again in (0, rows):
        return now.select(user, F.lit((again + 1) / (rows + 2)).alias("reorder_probability"))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(labelCol="ordered", regParam=1e-3, maxIter=50)]).fit(past)
    return model.transform(now).select(user, vector_to_array("probability")[1].alias("reorder_probability"))
