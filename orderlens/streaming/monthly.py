"""Keeping monthly shop revenue current while order rows keep arriving.

Two forms keep the same table:

* :func:`update_monthly_sales` processes arrival-day batches of a growing order table
  (the calendar days of ``loaded_at``) in day order, the way a daily job would;
* :func:`start_monthly_sales_stream` merges the micro-batches of a Structured Streaming
  source.

A batch's order rows are joined to their line totals and summed per order month; the
sums are added to the stored months (a new month is inserted, an existing month is
updated, never appended twice).  Late rows therefore change months long closed.  Each
batch is committed with its id, so a finished batch run again changes nothing and
a stopped job resumes from the first unfinished batch.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlens.functions.dates import as_date, month_start
from orderlens.operators.sales import MONEY, order_line_totals
from orderlens.streaming.store import TableStore

MONTHLY_TABLE = "monthly_sales"
MONTHLY_SCHEMA = "month_day date, sum_amount decimal(28,4)"
LINE_TOTALS_SCHEMA = "order_id bigint, _amount decimal(28,4)"


def materialize_line_totals(spark: SparkSession, lines: DataFrame, path: str,
                            amount: str = "amount") -> DataFrame:
    """Write per-order line totals once to ``path`` and read them back.

    Every batch joins its order rows to these totals; writing them once keeps each batch
    from re-aggregating the whole line table and cuts the lineage.
    """
    order_line_totals(lines, amount).write.mode("errorifexists").parquet(path)
    return spark.read.schema(LINE_TOTALS_SCHEMA).parquet(path)


def monthly_delta(orders: DataFrame, line_totals: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Revenue per order month (and ``keys``) of some order rows, for months with a joined line."""
    heads = orders.select("order_id", *keys, month_start("order_date").alias("month_day"))
    return (heads.join(line_totals, "order_id").groupBy(*keys, "month_day")
            .agg(F.sum("_amount").cast(MONEY).alias("sum_amount")))


def add_months(current: DataFrame, delta: DataFrame) -> DataFrame:
    """Stored months plus a delta: sums add, a NULL sum counts as no amount."""
    return (current.unionByName(delta).groupBy("month_day")
            .agg(F.sum("sum_amount").cast(MONEY).alias("sum_amount")))


def months_after_each_day(current: DataFrame, changes: DataFrame, days: Sequence[date]) -> DataFrame:
    """The monthly table as it stands after each of the arrival ``days``.

    ``changes`` has the revenue per ``load_day`` and month.  A month's running total holds
    from the day it changes until the day before its next change, so the result has one
    row per day and known month, both bounded by the calendar.
    Output: ``load_day, month_day, sum_amount``.
    """
    stored = current.select(F.lit(days[0]).alias("load_day"), "month_day", "sum_amount")
    steps = (stored.unionByName(changes).groupBy("load_day", "month_day")
             .agg(F.sum("sum_amount").alias("sum_amount")))
    by_day = Window.partitionBy("month_day").orderBy("load_day")
    totals = steps.select("month_day", F.col("load_day").alias("_from"), F.lead("load_day").over(by_day).alias("_next"),
                          F.sum("sum_amount").over(by_day).cast(MONEY).alias("sum_amount"))
    holds = F.filter(F.lit(list(days)), lambda d: (d >= F.col("_from")) & (F.col("_next").isNull() | (d < F.col("_next"))))
    return totals.select(F.explode(holds).alias("load_day"), "month_day", "sum_amount")


def update_monthly_sales(spark: SparkSession, orders: DataFrame, line_totals: DataFrame,
                         store_root: str, through_day=None, max_commits: int | None = None) -> int:
    """Merge the unfinished arrival-day batches up to ``through_day`` into the store.

    Batches are the calendar days of ``loaded_at``, taken in day order after the last
    committed day; a day is complete when it is merged (rows stamped with a committed
    day are not picked up later).  The tables after all pending days are computed in one
    job, then committed one day at a time.  ``max_commits`` stops after so many days.
    Returns the number of commits made.
    """
    store = TableStore(spark, store_root)
    last = store.last_batch()
    pending = orders.withColumn("load_day", F.to_date("loaded_at"))
    if last is not None:
        pending = pending.where(F.col("load_day") > F.lit(as_date(last)))
    if through_day is not None:
        pending = pending.where(F.col("load_day") <= F.lit(as_date(through_day)))
    days = sorted(r[0] for r in pending.select("load_day").distinct().collect() if r[0])[:max_commits]
    if not days:
        return 0
    changes = monthly_delta(pending.where(F.col("load_day") <= F.lit(days[-1])), line_totals, ["load_day"])
    tables = months_after_each_day(store.read(MONTHLY_TABLE, MONTHLY_SCHEMA), changes, days)
    return store.commit_versions(MONTHLY_TABLE, tables, "load_day", [d.isoformat() for d in days])


def read_monthly_sales(spark: SparkSession, store_root: str) -> DataFrame:
    """The stored monthly table as of the last commit."""
    return TableStore(spark, store_root).read(MONTHLY_TABLE, MONTHLY_SCHEMA)


def start_monthly_sales_stream(orders_stream: DataFrame, line_totals: DataFrame, store_root: str,
                               checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Maintain monthly revenue in the store from a stream of shop order rows.

    Each micro-batch is merged with its batch id; the checkpoint keeps source offsets,
    so a restarted query continues after the last finished batch and a replayed batch
    is skipped by the store.  No arrival is too late to count.
    """
    spark = orders_stream.sparkSession

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        store = TableStore(spark, store_root)
        current = store.read(MONTHLY_TABLE, MONTHLY_SCHEMA)
        store.commit(batch_id, replace={MONTHLY_TABLE: add_months(current, monthly_delta(batch, line_totals))})

    writer = (orders_stream.select("order_id", "order_date").writeStream
              .foreachBatch(merge_batch).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
