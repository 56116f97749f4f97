"""Streaming jobs over web orders arriving in ``ingested_at`` order.

Every job is a Structured Streaming query.  Jobs whose result is a table updated in
place merge each micro-batch into a :class:`~orderlens.streaming.store.TableStore` with
the batch id, so a restarted query (same checkpoint) resumes after the last finished
batch and a replayed batch changes nothing.  State is kept per user-day or per key, never
as a list of a user's orders, so a very active user does not grow one task's state with
every order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlens.functions.dates import as_date, calendar_day, days_between
from orderlens.operators.cycles import gaps_from_counted_days
from orderlens.operators.sales import MONEY, RUNNING_MONEY
from orderlens.streaming.store import TableStore

LATE_AFTER_DAY_END_HOURS = 48

DAILY_TABLE, DAILY_SCHEMA = "daily_revenue", \
    "order_day date, order_rows bigint, revenue decimal(28,4)"
LATE_TABLE, LATE_SCHEMA = "late_rows", "order_day date, late_rows bigint"
EMITTED_TABLE, EMITTED_SCHEMA = "emitted_days", DAILY_SCHEMA

ROWS_TABLE, ROWS_SCHEMA = "order_rows", \
    "user_id bigint, _day date, order_time timestamp_ntz, order_id bigint, _copies bigint"
DAYS_TABLE, DAYS_SCHEMA = "user_days", \
    "user_id bigint, _day date, _first_time timestamp_ntz, _first_id bigint, _prev_day date"

SEEN_TABLE, SEEN_SCHEMA = "seen_orders", "order_id bigint"
USERS_TABLE, USERS_SCHEMA = "user_metrics", \
    "user_id bigint, _last timestamp_ntz, freq bigint, money decimal(38,4)"


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Run ``handler(batch, batch_id)`` per micro-batch; the batch is read several times
    by the handlers, so it is kept for the handler's duration and released after."""
    def each(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            handler(batch, batch_id)
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _add(a, b):
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(a + b)


# --- daily revenue with a 48-hour arrival rule ---------------------------------------

def day_deadline(day) -> F.Column:
    """Latest on-time arrival for orders of a day: 48 hours after the day ends."""
    day_start = F.to_timestamp_ntz(F.date_format(day, "yyyy-MM-dd"))
    return day_start + F.expr(f"INTERVAL {24 + LATE_AFTER_DAY_END_HOURS} HOURS")


def arrival_deadline(time: str = "order_time") -> F.Column:
    """Latest on-time arrival for an order: 48 hours after the end of its calendar day."""
    return day_deadline(calendar_day(time))


def start_daily_revenue_stream(orders_stream: DataFrame, line_totals: DataFrame, store_root: str,
                               checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Daily web revenue by order day, counting only rows that arrive on time.

    A row counts for the calendar day of its ``order_time`` when its ``ingested_at`` is
    at most 48 hours after that day ends; later rows are counted per day in a side table
    instead.  Each day's ``order_rows`` counts order rows with a line once, ``revenue``
    sums their line revenue.  A day is final once arrivals have moved past its deadline
    -- its numbers cannot change after that, because any later row is late -- and is
    then emitted, once, to the emitted-days table; the daily table holds every day's
    current numbers.
    """
    spark = orders_stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        store = TableStore(spark, store_root)
        if store.last_batch() is not None and batch_id <= store.last_batch():
            return
        rows = batch.select("order_id", "ingested_at", calendar_day("order_time").alias("order_day"),
                            (F.col("ingested_at") > arrival_deadline()).alias("_late"))
        on_time = (rows.where(~F.col("_late")).join(line_totals, "order_id")
                   .groupBy("order_day").agg(F.count(F.lit(1)).alias("_n"),
                                             F.sum("_amount").alias("_rev")))
        late = rows.where(F.col("_late")).groupBy("order_day").agg(F.count(F.lit(1)).alias("_n"))
        d, c = on_time.alias("d"), store.read(DAILY_TABLE, DAILY_SCHEMA).alias("c")
        daily = c.join(d, F.col("c.order_day") == F.col("d.order_day"), "full_outer").select(
            F.coalesce("c.order_day", "d.order_day").alias("order_day"),
            (F.coalesce(F.col("c.order_rows"), F.lit(0)) + F.coalesce(F.col("d._n"), F.lit(0)))
            .alias("order_rows"),
            _add(F.col("c.revenue"), F.col("d._rev")).cast(MONEY).alias("revenue"))
        lc, ld = store.read(LATE_TABLE, LATE_SCHEMA).alias("c"), late.alias("d")
        late_all = lc.join(ld, F.col("c.order_day") == F.col("d.order_day"), "full_outer").select(
            F.coalesce("c.order_day", "d.order_day").alias("order_day"),
            (F.coalesce(F.col("c.late_rows"), F.lit(0)) + F.coalesce(F.col("d._n"), F.lit(0)))
            .alias("late_rows"))
        seen = rows.agg(F.max("ingested_at")).first()[0]
        previous = store.notes().get("max_arrival")
        newest = max(x for x in (previous, seen.isoformat() if seen else None) if x) \
            if (previous or seen) else None
        append = {}
        if newest is not None:
            # Days whose deadline has passed are final: emit each of them once.
            emitted = store.read(EMITTED_TABLE, EMITTED_SCHEMA).select("order_day")
            closing = (daily.where(day_deadline("order_day") < F.lit(newest).cast("timestamp_ntz"))
                       .join(emitted, "order_day", "left_anti"))
            append[EMITTED_TABLE] = closing
        store.commit(batch_id, replace={DAILY_TABLE: daily, LATE_TABLE: late_all}, append=append,
                     notes={"max_arrival": newest})

    return _start(orders_stream, handle, checkpoint, available_now)


def read_daily_revenue(spark, store_root: str, with_status: bool = False) -> DataFrame:
    """Stored daily revenue; ``with_status`` adds ``closed`` (the day can no longer change)."""
    store = TableStore(spark, store_root)
    daily = store.read(DAILY_TABLE, DAILY_SCHEMA).where(F.col("order_rows") > 0)
    if not with_status:
        return daily
    newest = store.notes().get("max_arrival")
    closed = F.lit(False) if newest is None else day_deadline("order_day") < F.lit(newest).cast("timestamp_ntz")
    return daily.withColumn("closed", closed)


def read_emitted_days(spark, store_root: str) -> DataFrame:
    """Days emitted as final, each once, in the batch where arrivals passed their deadline."""
    return TableStore(spark, store_root).read(EMITTED_TABLE, EMITTED_SCHEMA)


def read_late_rows(spark, store_root: str) -> DataFrame:
    """Rows dropped for arriving late, per order day (the side output)."""
    return TableStore(spark, store_root).read(LATE_TABLE, LATE_SCHEMA)


# --- order gaps with late rows ----------------------------------------------------------

def start_order_gaps_stream(orders_stream: DataFrame, store_root: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Maintain each web user's order days so that gaps stay right when rows arrive late.

    Two tables are kept: the order rows (appended, identical rows counted once with a
    copy count) and one row per user-day with the day's first order (by time, then id)
    and the user's previous order day.  A batch recomputes the day rows only of the
    users it touches, from their stored days plus the new ones, and upserts just those
    users' rows, so a late row gets its gap and the day after it gets a new one.  Of the
    stored days, a batch reads the hash buckets that its users fall into.
    """
    spark = orders_stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        store = TableStore(spark, store_root)
        if store.last_batch() is not None and batch_id <= store.last_batch():
            return
        new_rows = (batch.select("user_id", calendar_day("order_time").alias("_day"), "order_time", "order_id")
                    .groupBy("user_id", "_day", "order_time", "order_id")
                    .agg(F.count(F.lit(1)).alias("_copies")))
        new_days = new_rows.groupBy("user_id", "_day").agg(
            F.min(F.struct("order_time", "order_id")).alias("_f"))
        touched = new_days.select("user_id").distinct()
        old_days = store.read_latest(DAYS_TABLE, DAYS_SCHEMA, ["user_id"], only=touched)
        redo = (old_days
                .select("user_id", "_day", F.struct(F.col("_first_time").alias("order_time"),
                                                    F.col("_first_id").alias("order_id")).alias("_f"))
                .unionByName(new_days)
                .groupBy("user_id", "_day").agg(F.min("_f").alias("_f")))
        redone = redo.select(
            "user_id", "_day", F.col("_f.order_time").alias("_first_time"),
            F.col("_f.order_id").alias("_first_id"),
            F.lag("_day").over(Window.partitionBy("user_id").orderBy("_day")).alias("_prev_day"))
        store.commit(batch_id, upsert={DAYS_TABLE: (redone, ["user_id"])}, append={ROWS_TABLE: new_rows})

    return _start(orders_stream.select("user_id", "order_time", "order_id"), handle, checkpoint,
                  available_now)


def read_order_gaps(spark, store_root: str) -> DataFrame:
    """Gaps of all stored order rows: ``order_id, user_id, order_time, days_since_prev_order``."""
    store = TableStore(spark, store_root)
    rows = store.read(ROWS_TABLE, ROWS_SCHEMA)
    # Identical rows stored by different batches are merged into one copy count.
    rows = rows.groupBy("user_id", "_day", "order_time", "order_id").agg(F.sum("_copies").alias("_copies"))
    days = store.read_latest(DAYS_TABLE, DAYS_SCHEMA, ["user_id"])
    joined = rows.join(days, ["user_id", "_day"])
    is_first = (F.col("order_time") == F.col("_first_time")) & (F.col("order_id") == F.col("_first_id"))
    firsts = joined.where(is_first)
    others = joined.where(~is_first)
    return gaps_from_counted_days(firsts, others, ["order_id", "user_id", "order_time"])


# --- RFM metrics ----------------------------------------------------------------------

def start_rfm_metrics_stream(orders_stream: DataFrame, line_totals: DataFrame, store_root: str,
                             checkpoint: str, revenue_totals_col: str = "_amount",
                             available_now: bool = True) -> StreamingQuery:
    """Maintain per-user last order time, distinct orders and revenue from an order stream.

    Orders are matched to their line totals (orders without lines count nowhere).  Money
    adds the line revenue of every arriving order row, repeated rows included; frequency
    adds only order ids not seen before, found by an anti-join with the stored ids (a
    join by order id, spread over all tasks).  Only the touched users' metrics are
    written per batch (an upsert).  No arrival is too late.
    """
    spark = orders_stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        store = TableStore(spark, store_root)
        if store.last_batch() is not None and batch_id <= store.last_batch():
            return
        joined = batch.select("order_id", "user_id", "order_time").join(line_totals, "order_id")
        per_order = joined.groupBy("user_id", "order_id").agg(
            F.max("order_time").alias("_t"), F.sum(revenue_totals_col).alias("_rev"))
        seen = store.read(SEEN_TABLE, SEEN_SCHEMA)
        fresh = per_order.join(seen, "order_id", "left_anti")
        delta = per_order.groupBy("user_id").agg(F.max("_t").alias("_t"), F.sum("_rev").alias("_rev")) \
            .join(fresh.groupBy("user_id").agg(F.count(F.lit(1)).alias("_new")), "user_id", "left")
        current = store.read_latest(USERS_TABLE, USERS_SCHEMA, ["user_id"], only=delta)
        c, d = current.alias("c"), delta.alias("d")
        users = c.join(d, F.col("c.user_id") == F.col("d.user_id"), "full_outer").select(
            F.coalesce("c.user_id", "d.user_id").alias("user_id"),
            F.greatest(F.col("c._last"), F.col("d._t")).alias("_last"),
            (F.coalesce(F.col("c.freq"), F.lit(0)) + F.coalesce(F.col("d._new"), F.lit(0))).alias("freq"),
            _add(F.col("c.money"), F.col("d._rev")).cast(RUNNING_MONEY).alias("money"))
        store.commit(batch_id, upsert={USERS_TABLE: (users, ["user_id"])},
                     append={SEEN_TABLE: fresh.select("order_id")})

    return _start(orders_stream, handle, checkpoint, available_now)


def read_rfm_metrics(spark, store_root: str, as_of) -> DataFrame:
    """Stored user metrics as RFM metrics as of ``as_of``."""
    users = TableStore(spark, store_root).read_latest(USERS_TABLE, USERS_SCHEMA, ["user_id"])
    max_day = calendar_day("_last")
    return users.select("user_id", max_day.alias("max_ord_date"),
                        days_between(F.lit(as_date(as_of)), max_day).alias("recency"),
                        "freq", F.col("money").cast(MONEY).alias("money"))


# --- de-duplication -------------------------------------------------------------------

ON_DISK_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_dedup_stream(orders_stream: DataFrame, sink: str, checkpoint: str,
                       available_now: bool = True, key: str = "order_id") -> StreamingQuery:
    """Pass each order row on once, dropping later arrivals of the same ``key``.

    Deliveries are repeated as whole rows, so the key is all that has to be remembered.  The
    seen keys lie in a state store on disk (RocksDB), spread over tasks by hash, and take no
    executor heap however long the stream runs.  The file sink records committed batches in
    its own log, so a restart emits no row twice.
    """
    conf, setting = orders_stream.sparkSession.conf, "spark.sql.streaming.stateStore.providerClass"
    before = conf.get(setting)
    writer = (orders_stream.dropDuplicates([key]).writeStream.format("parquet").option("path", sink)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    conf.set(setting, ON_DISK_STATE)
    try:
        return writer.start()  # the query keeps the settings that it starts with
    finally:
        conf.set(setting, before)
