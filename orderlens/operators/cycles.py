"""Days between orders and purchase cycles.

Order gaps
----------
The gap of an order row is its day minus the day of the row before it in the customer's
history (ordered by day, then by tie-break columns such as ``order_id``).  A plain
``lag`` over ``Window.partitionBy(customer)`` sends every row of a customer to one task;
a shared walk-in account can hold a large share of all orders, so that task would hold it
all.  Instead the work is split by day:

1. rows are hash-partitioned by ``(customer, day)`` -- the only full-size shuffle -- and
   numbered within each customer-day by the tie-break columns;
2. within a customer-day only the first row can have a non-zero gap; every other row of
   that day, identical copies of the first included, has gap 0;
3. the first rows, one per customer-day, take ``lag(day)`` over the customer.  A
   customer has at most one such row per calendar day, so this window stays small however
   many orders the customer places.

The result is the same multiset of rows as the row-level ``lag``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.dates import as_date, calendar_day, date_lit, days_between, ts_ntz_lit
from orderlens.functions.numbers import int_div

_DAY = "_day"
_COPIES = "_copies"
_RANK = "_rank"
_PREV = "_prev_day"


def _day_expr(day: str | Column) -> Column:
    return F.col(day) if isinstance(day, str) else day


def customer_days(orders: DataFrame, key: str, day: str | Column, ties: Sequence[str],
                  keep: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Split order rows into first-of-day rows (with the previous day) and the rest.

    Returns ``(firsts, others)``, both with ``key``, ``_day``, the tie-break columns and
    ``keep`` columns.  ``firsts`` has exactly one row per customer-day -- the first by the
    tie-break columns; of identical rows only one -- and ``_prev_day``, the customer's
    previous order day or NULL on the first day.  ``others`` has every other row.
    A NULL ``key`` is one customer of its own, as in ``GROUP BY``.
    """
    cols = list(dict.fromkeys([key, *ties, *keep]))
    rows = orders.select(*cols, _day_expr(day).alias(_DAY)).repartition(key, _DAY)
    ranked = rows.withColumn(_RANK, F.row_number().over(Window.partitionBy(key, _DAY).orderBy(*ties)))
    firsts = (ranked.where(F.col(_RANK) == 1).drop(_RANK)
              .withColumn(_PREV, F.lag(_DAY).over(Window.partitionBy(key).orderBy(_DAY))))
    others = ranked.where(F.col(_RANK) > 1).drop(_RANK)
    return firsts, others


def gaps_from_days(firsts: DataFrame, others: DataFrame, out_cols: Sequence,
                   gap_col: str = "days_since_prev_order") -> DataFrame:
    """One row per order row with its gap, from :func:`customer_days` rows.

    A first-of-day row gets the gap to the previous day (a customer's very first row has
    no predecessor and no row); every other row of the day gets 0.
    """
    a = (firsts.where(F.col(_PREV).isNotNull())
         .select(*out_cols, days_between(F.col(_DAY), F.col(_PREV)).alias(gap_col)))
    b = others.select(*out_cols, F.lit(0).alias(gap_col))
    return a.unionByName(b)


def gaps_from_counted_days(firsts: DataFrame, others: DataFrame, out_cols: Sequence[str],
                           gap_col: str = "days_since_prev_order") -> DataFrame:
    """As :func:`gaps_from_days` for rows stored once with a ``_copies`` count.

    The first-of-day row gets the gap once (none on the customer's first day); its
    identical copies and every other row of the day get gap 0.
    """
    gap = days_between(F.col(_DAY), F.col(_PREV))
    first_gaps = F.concat(
        F.when(F.col(_PREV).isNotNull(), F.array(gap)).otherwise(F.array().cast("array<int>")),
        F.array_repeat(F.lit(0), (F.col(_COPIES) - 1).cast("int")),
    )
    a = firsts.select(*out_cols, F.explode(first_gaps).alias(gap_col))
    b = others.select(*out_cols, F.explode(F.array_repeat(F.lit(0), F.col(_COPIES).cast("int")))
                      .alias(gap_col))
    return a.unionByName(b)


def order_gaps(orders: DataFrame, key: str = "customer_id", date: str = "order_date",
               order_id: str = "order_id") -> DataFrame:
    """Days since the same customer's previous order, for every order row but the first.

    Rows are ordered by ``date`` then ``order_id``; same-day orders give 0 and repeated
    rows count.  Output: ``order_id, <key>, <date>, days_since_prev_order`` (int).
    """
    firsts, others = customer_days(orders, key, F.col(date), ties=[order_id])
    out = [order_id, key, F.col(_DAY).alias(date)]
    return gaps_from_days(firsts, others, out)


def previous_order_dates(orders: DataFrame, key: str = "customer_id", date: str = "order_date",
                         order_id: str = "order_id", out: str = "prev_order_date") -> DataFrame:
    """Every order row with the date of the customer's previous row (NULL for the first).

    Same result as ``lag(date)`` over the customer's rows ordered by date then order id,
    without ordering a customer's rows in one task: the first row of a day follows the
    previous order day, every other row of the day (identical copies included) follows
    a row of the same day.  Output: ``order_id, <key>, <date>, <out>``.
    """
    firsts, others = customer_days(orders, key, F.col(date), ties=[order_id])
    a = firsts.select(order_id, key, F.col(_DAY).alias(date), F.col(_PREV).alias(out))
    b = others.select(order_id, key, F.col(_DAY).alias(date), F.col(_DAY).alias(out))
    return a.unionByName(b)


def timed_order_gaps(orders: DataFrame, key: str = "user_id", time: str = "order_time",
                     order_id: str = "order_id") -> DataFrame:
    """Calendar days between consecutive orders of a user ordered by timestamp.

    Rows are ordered by ``time`` then ``order_id``; the gap is between calendar days, so
    orders on one day give 0.  Output: ``order_id, <key>, <time>, days_since_prev_order``.
    """
    firsts, others = customer_days(orders, key, calendar_day(time), ties=[time, order_id])
    return gaps_from_days(firsts, others, [order_id, key, time])


def gap_counts(orders: DataFrame, key: str = "customer_id", day: str | Column = "order_date") -> DataFrame:
    """How often each number of days between consecutive order rows of a customer occurs.

    The counts of :func:`order_gaps` values without its rows: a customer-day with ``n`` rows
    has ``n - 1`` gaps of 0 and, unless it is the customer's first, one gap to the day before.
    Rows are counted per customer and day before the shuffle.
    Output: ``days_since_prev_order, gaps``.
    """
    days = orders.groupBy(key, _day_expr(day).alias(_DAY)).agg(F.count(F.lit(1)).alias("_n"))
    previous = F.lag(_DAY).over(Window.partitionBy(key).orderBy(_DAY))
    gaps = F.array(
        F.struct(days_between(F.col(_DAY), F.col(_PREV)).alias("days"), F.lit(1).cast("bigint").alias("n")),
        F.struct(F.lit(0).alias("days"), (F.col("_n") - 1).alias("n")))
    return (days.withColumn(_PREV, previous).select(F.inline(gaps)).where("days is not null and n > 0")
            .groupBy(F.col("days").alias("days_since_prev_order")).agg(F.sum("n").alias("gaps")))


def purchase_cycle(orders: DataFrame, since=None, min_orders: int = 2, key: str = "customer_id",
                   date: str = "order_date", time: str | None = None) -> DataFrame:
    """Average whole days between orders for customers with ``min_orders`` or more rows.

    Rows before ``since`` (inclusive bound) are removed first, so they neither count nor
    set the first date.  ``purchasing_cycle = (last - first) div (rows - 1)``, truncated.
    With ``time`` given, that timestamp column is filtered (from midnight of ``since``)
    and its calendar day is used as the order date.
    Output: ``<key>, first_order_date, last_order_date, diff, purchasing_cycle``.
    """
    if min_orders < 2:
        raise ValueError("min_orders must be at least 2; one order has no cycle")
    if time is not None:
        rows = orders if since is None else orders.where(F.col(time) >= ts_ntz_lit(since))
        day = calendar_day(time)
    else:
        rows = orders if since is None else orders.where(F.col(date) >= date_lit(since))
        day = F.col(date)
    per = (rows.groupBy(key)
           .agg(F.min(day).alias("first_order_date"), F.max(day).alias("last_order_date"),
                F.count(F.lit(1)).alias("cnt_order"))
           .where(F.col("cnt_order") >= min_orders))
    diff = days_between("last_order_date", "first_order_date")
    return per.select(key, "first_order_date", "last_order_date", diff.alias("diff"),
                      int_div(diff, F.col("cnt_order") - 1).alias("purchasing_cycle"))


def purchase_cycle_simple(orders: DataFrame, start, end, key: str = "customer_id",
                          date: str = "order_date") -> DataFrame:
    """Days in ``[start, end]`` divided by each customer's order rows in it.

    One-time buyers are included (a single order gives the whole period).
    Output: ``<key>, cnt_order, cycle_days`` (double).
    """
    period_days = (as_date(end) - as_date(start)).days + 1
    if period_days <= 0:
        raise ValueError("end must not be before start")
    return (orders.where(F.col(date).between(date_lit(start), date_lit(end)))
            .groupBy(key).agg(F.count(F.lit(1)).alias("cnt_order"))
            .select(key, "cnt_order", (F.lit(float(period_days)) / F.col("cnt_order")).alias("cycle_days")))


def customer_order_profile(orders: DataFrame, key: str = "customer_id", date: str = "order_date",
                           order_id: str = "order_id") -> DataFrame:
    """Per customer over all time: orders, first and last date, cycle and longest gap.

    Works on customer-days: rows are counted per (customer, day) -- partially aggregated
    before the shuffle, so a very active customer adds at most one row per day and map
    task -- and one ``lag`` over each customer's days gives the gaps between days.  The
    longest :func:`order_gaps` value is the largest gap between days, or 0 when a day
    holds more than one row.
    Output: ``<key>, cnt_order, first_order_date, last_order_date, purchasing_cycle,
    max_gap_days``; the last two are NULL for a single order.
    """
    days = orders.groupBy(key, F.col(date).alias(_DAY)).agg(F.count(F.lit(1)).alias("_n"))
    days = days.withColumn(_PREV, F.lag(_DAY).over(Window.partitionBy(key).orderBy(_DAY)))
    per = days.groupBy(key).agg(
        F.sum("_n").alias("cnt_order"), F.min(_DAY).alias("first_order_date"),
        F.max(_DAY).alias("last_order_date"),
        F.max(days_between(F.col(_DAY), F.col(_PREV))).alias("_max_day_gap"),
        F.count(F.lit(1)).alias("_n_days"))
    cnt = F.col("cnt_order")
    same_day_gap = F.when(cnt > F.col("_n_days"), F.lit(0))
    return per.select(
        key, cnt, "first_order_date", "last_order_date",
        F.when(cnt > 1, int_div(days_between("last_order_date", "first_order_date"), cnt - 1))
        .alias("purchasing_cycle"),
        F.greatest(F.col("_max_day_gap"), same_day_gap).alias("max_gap_days"))


def days_to_second_order(orders: DataFrame, key: str = "customer_id", date: str = "order_date") -> DataFrame:
    """Days from each repeat customer's first order row to the second, in row order.

    Rows ordered by date (ties in any order, as they share the date): the second row is
    on the first day when that day holds two or more rows (0 days), else it is the first
    row of the next order day.  Works on per-day row counts, partially aggregated, and
    keeps the two earliest days of each customer, so no customer's rows meet in one
    task.  Customers with one order row have no row.
    Output: ``<key>, first_order_date, second_order_date, days_to_second_order``.
    """
    days = orders.groupBy(key, F.col(date).alias(_DAY)).agg(F.count(F.lit(1)).alias("_n"))
    ranked = days.withColumn(_RANK, F.row_number().over(Window.partitionBy(key).orderBy(_DAY)))
    two = ranked.where(F.col(_RANK) <= 2).groupBy(key).agg(
        F.min(_DAY).alias("first_order_date"),
        F.max(F.when(F.col(_RANK) == 1, F.col("_n"))).alias("_first_n"),
        F.max(F.when(F.col(_RANK) == 2, F.col(_DAY))).alias("_next_day"))
    second = F.when(F.col("_first_n") >= 2, F.col("first_order_date")).otherwise(F.col("_next_day"))
    return (two.withColumn("second_order_date", second).where(F.col("second_order_date").isNotNull())
            .select(key, "first_order_date", "second_order_date",
                    days_between("second_order_date", "first_order_date").alias("days_to_second_order")))


def repeat_customer_share(rows: DataFrame, by: str, key: str = "customer_id",
                          order_id: str = "order_id", date: str = "order_date",
                          min_orders: int = 2, tasks: int | None = None) -> DataFrame:
    """Per group: buying customers, repeat customers, their share and mean cycle.

    ``rows`` are order rows already joined to the grouping attribute ``by`` (a brand, a
    category).  Rows without a customer are dropped.  A customer is a repeat customer of
    a group with ``min_orders`` or more distinct orders in it; the cycle is
    ``(last - first) div (orders - 1)``.  ``tasks`` is the number of tasks that customers are
    dealt to; by default the session's number of shuffle partitions.
    Output: ``<by>, customers, repeat_customers, repeat_pct, avg_cycle``.
    """
    if min_orders < 2:
        raise ValueError("min_orders must be at least 2")
    per_order = (rows.where(F.col(key).isNotNull())
                 .groupBy(by, key, order_id).agg(F.min(date).alias("_d")))
    if tasks is not None:
        per_order = per_order.select(by, key, "_d").repartition(tasks, by, key)
    per_customer = (per_order.groupBy(by, key)
                    .agg(F.count(F.lit(1)).alias("_n"), F.min("_d").alias("_first"),
                         F.max("_d").alias("_last")))
    repeat = F.col("_n") >= min_orders
    cycle = F.when(repeat, int_div(days_between("_last", "_first"), F.col("_n") - 1))
    per_group = per_customer.groupBy(by).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(repeat).alias("repeat_customers"),
        F.avg(cycle.cast("double")).alias("avg_cycle"))
    return per_group.select(
        by, "customers", "repeat_customers",
        (F.col("repeat_customers") * 100.0 / F.col("customers")).alias("repeat_pct"),
        "avg_cycle")
