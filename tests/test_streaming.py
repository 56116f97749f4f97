import datetime as dt
import os
from decimal import Decimal

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from orderlens.operators import cycles, rfm, sales
from orderlens.sources.tables import SCHEMAS
from orderlens.streaming import monthly, web
from orderlens.streaming.sources import read_arrivals
from orderlens.streaming.store import TableStore
from tests.conftest import assert_rows_equal

D, T = dt.date, dt.datetime


def table_frame(spark, table, rows):
    """Rows of ``table`` given as dicts; unnamed columns are NULL."""
    cols = [f.name for f in spark.createDataFrame([], SCHEMAS[table]).schema.fields]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], SCHEMAS[table])


def land(spark, folder, table, rows, seq):
    """Write one arrival file of ``table`` rows into ``folder`` with a rising mtime."""
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"part-{seq:05d}.parquet")
    pq.write_table(table_frame(spark, table, rows).toArrow(), path)
    os.utime(path, (1_000_000 + seq, 1_000_000 + seq))


def shop_order(oid, cust, day, loaded):
    return {"order_id": oid, "customer_id": cust, "order_date": day, "employee_id": 1, "ship_via": 1,
            "required_date": day, "loaded_at": loaded,
            "ship_to": {"address": None, "city": None, "postal_code": None, "country": None}}


# Made-up shop orders for the tests, arriving over four days; order 5 is a late row for a month long closed,
# order 2 is delivered twice and order 6 has no lines.
SHOP = [
    shop_order(1, "a", D(2024, 1, 5), T(2024, 1, 5, 9)),
    shop_order(2, "b", D(2024, 1, 20), T(2024, 1, 21, 9)),
    shop_order(2, "b", D(2024, 1, 20), T(2024, 1, 21, 9)),
    shop_order(3, "a", D(2024, 2, 2), T(2024, 2, 2, 9)),
    shop_order(5, "c", D(2023, 11, 30), T(2024, 2, 3, 9)),
    shop_order(6, "c", D(2024, 2, 3), T(2024, 2, 3, 10)),
]
LINES = [(1, 1, Decimal("10")), (1, 2, None), (2, 1, Decimal("5")), (3, 1, Decimal("-2")),
         (5, 1, Decimal("7")), (9, 1, Decimal("100"))]


def lines_frame(spark):
    return spark.createDataFrame(LINES, "order_id bigint, line_no int, amount decimal(18,4)")


def test_store_skips_committed_batches(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    df = spark.createDataFrame([(1,)], "x int")
    assert store.commit(1, replace={"t": df})
    assert not TableStore(spark, str(tmp_path / "store")).commit(1, replace={"t": df.union(df)})
    assert TableStore(spark, str(tmp_path / "store")).read("t", "x int").count() == 1


def test_day_batches_match_batch_result_after_every_batch(spark, tmp_path):
    orders, lines = table_frame(spark, "shop_orders", SHOP), lines_frame(spark)
    totals = monthly.materialize_line_totals(spark, lines, str(tmp_path / "totals"))
    store = str(tmp_path / "store")
    days = sorted({r["loaded_at"].date() for r in SHOP})
    for day in days:
        assert monthly.update_monthly_sales(spark, orders, totals, store, max_commits=1) == 1
        loaded = orders.where(F.to_date("loaded_at") <= F.lit(day))
        expected = sales.monthly_sales(loaded, lines).collect()
        assert_rows_equal([tuple(r) for r in monthly.read_monthly_sales(spark, store).collect()],
                          [tuple(r) for r in expected])
    assert monthly.update_monthly_sales(spark, orders, totals, store) == 0
    got = {r.month_day: r.sum_amount for r in monthly.read_monthly_sales(spark, store).collect()}
    assert got == {D(2024, 1, 1): Decimal("20"), D(2024, 2, 1): Decimal("-2"), D(2023, 11, 1): Decimal("7")}


def test_monthly_stream_resumes_from_checkpoint(spark, tmp_path):
    src, store, ckpt = str(tmp_path / "src"), str(tmp_path / "store"), str(tmp_path / "ckpt")
    totals = monthly.materialize_line_totals(spark, lines_frame(spark), str(tmp_path / "totals"))
    land(spark, src, "shop_orders", SHOP[:3], 0)
    monthly.start_monthly_sales_stream(read_arrivals(spark, src, "shop_orders"), totals, store,
                                       ckpt).awaitTermination()
    first = {r.month_day: r.sum_amount for r in monthly.read_monthly_sales(spark, store).collect()}
    assert first == {D(2024, 1, 1): Decimal("20")}
    land(spark, src, "shop_orders", SHOP[3:], 1)
    monthly.start_monthly_sales_stream(read_arrivals(spark, src, "shop_orders"), totals, store,
                                       ckpt).awaitTermination()
    expected = sales.monthly_sales(table_frame(spark, "shop_orders", SHOP), lines_frame(spark)).collect()
    assert_rows_equal([tuple(r) for r in monthly.read_monthly_sales(spark, store).collect()],
                      [tuple(r) for r in expected])


def web_order(oid, user, time, ingested):
    """A made-up web order row for the tests."""
    return {"order_id": oid, "user_id": user, "order_time": time, "ingested_at": ingested,
            "session_id": "0123456789abcdef", "device": "desktop", "order_status": "delivered"}


# Made-up web order lines for the tests.
WEB_LINES = [(1, Decimal("10")), (2, Decimal("5")), (3, None), (4, Decimal("1")), (5, Decimal("2"))]


def web_totals(spark, tmp_path):
    lines = spark.createDataFrame(WEB_LINES, "order_id bigint, prod_revenue decimal(18,4)")
    return monthly.materialize_line_totals(spark, lines, str(tmp_path / "totals"), amount="prod_revenue")


def test_daily_revenue_drops_rows_after_the_deadline(spark, tmp_path):
    src, store = str(tmp_path / "src"), str(tmp_path / "store")
    land(spark, src, "web_orders", [web_order(1, 7, T(2016, 5, 1, 10), T(2016, 5, 1, 10)),
                                    web_order(2, 8, T(2016, 5, 1, 23), T(2016, 5, 3, 23, 59))], 0)
    land(spark, src, "web_orders", [web_order(3, 7, T(2016, 5, 2, 1), T(2016, 5, 4, 1)),
                                    web_order(4, 9, T(2016, 5, 1, 5), T(2016, 5, 4, 0, 0, 1)),
                                    web_order(1, 7, T(2016, 5, 1, 10), T(2016, 5, 4, 0))], 1)
    web.start_daily_revenue_stream(read_arrivals(spark, src, "web_orders"), web_totals(spark, tmp_path),
                                   store, str(tmp_path / "ckpt")).awaitTermination()
    got = {r.order_day: (r.order_rows, r.revenue, r.closed)
           for r in web.read_daily_revenue(spark, store, with_status=True).collect()}
    assert got == {D(2016, 5, 1): (3, Decimal("25"), True), D(2016, 5, 2): (1, None, False)}
    late = {r.order_day: r.late_rows for r in web.read_late_rows(spark, store).collect()}
    assert late == {D(2016, 5, 1): 1}
    emitted = [tuple(r) for r in web.read_emitted_days(spark, store).collect()]
    assert emitted == [(D(2016, 5, 1), 3, Decimal("25"))]


def test_order_gap_stream_corrects_the_gap_after_a_late_row(spark, tmp_path):
    src, store = str(tmp_path / "src"), str(tmp_path / "store")
    rows1 = [web_order(1, 7, T(2016, 5, 1, 10), T(2016, 5, 1, 10)),
             web_order(5, 7, T(2016, 5, 5, 10), T(2016, 5, 5, 10)),
             web_order(6, 8, T(2016, 5, 5, 11), T(2016, 5, 5, 11))]
    rows2 = [web_order(3, 7, T(2016, 5, 3, 10), T(2016, 5, 6, 10)),
             web_order(2, 7, T(2016, 5, 1, 9), T(2016, 5, 6, 11)),
             web_order(5, 7, T(2016, 5, 5, 10), T(2016, 5, 6, 12))]
    land(spark, src, "web_orders", rows1, 0)
    land(spark, src, "web_orders", rows2, 1)
    web.start_order_gaps_stream(read_arrivals(spark, src, "web_orders"), store,
                                str(tmp_path / "ckpt")).awaitTermination()
    got = web.read_order_gaps(spark, store).collect()
    everything = table_frame(spark, "web_orders", rows1 + rows2)
    expected = cycles.timed_order_gaps(everything).collect()
    assert_rows_equal([tuple(r) for r in got], [tuple(r) for r in expected])
    assert sorted(r.days_since_prev_order for r in got) == [0, 0, 2, 2]


def test_rfm_stream_counts_repeated_orders_once_in_frequency(spark, tmp_path):
    src, store = str(tmp_path / "src"), str(tmp_path / "store")
    rows1 = [web_order(1, 7, T(2016, 10, 1, 10), T(2016, 10, 1, 10)),
             web_order(3, 8, T(2016, 10, 2, 10), T(2016, 10, 2, 10))]
    rows2 = [web_order(1, 7, T(2016, 10, 1, 10), T(2016, 10, 9, 10)),
             web_order(2, 7, T(2016, 10, 20, 10), T(2016, 10, 20, 10)),
             web_order(9, 9, T(2016, 10, 20, 10), T(2016, 10, 20, 10))]
    land(spark, src, "web_orders", rows1, 0)
    land(spark, src, "web_orders", rows2, 1)
    web.start_rfm_metrics_stream(read_arrivals(spark, src, "web_orders"), web_totals(spark, tmp_path),
                                 store, str(tmp_path / "ckpt")).awaitTermination()
    got = web.read_rfm_metrics(spark, store, "2016-11-01").collect()
    lines = spark.createDataFrame(WEB_LINES, "order_id bigint, prod_revenue decimal(18,4)")
    expected = rfm.rfm_metrics(table_frame(spark, "web_orders", rows1 + rows2), lines, "2016-11-01").collect()
    assert_rows_equal([tuple(r) for r in got], [tuple(r) for r in expected])
    assert {r.user_id: (r.freq, r.money) for r in got} == {7: (2, Decimal("25")), 8: (1, None)}


def test_dedup_stream_emits_each_row_once_across_restarts(spark, tmp_path):
    src, sink, ckpt = str(tmp_path / "src"), str(tmp_path / "sink"), str(tmp_path / "ckpt")
    a = web_order(1, 7, T(2016, 10, 1, 10), T(2016, 10, 1, 10))
    b = web_order(2, 7, T(2016, 10, 2, 10), T(2016, 10, 2, 10))
    land(spark, src, "web_orders", [a, a, b], 0)
    web.start_dedup_stream(read_arrivals(spark, src, "web_orders"), sink, ckpt).awaitTermination()
    land(spark, src, "web_orders", [b, web_order(3, 8, T(2016, 10, 3, 1), T(2016, 10, 3, 1))], 1)
    web.start_dedup_stream(read_arrivals(spark, src, "web_orders"), sink, ckpt).awaitTermination()
    ids = sorted(r.order_id for r in spark.read.schema(SCHEMAS["web_orders"]).parquet(sink).collect())
    assert ids == [1, 2, 3]
    # Keys lie on disk in RocksDB's own files; the session's setting is as before.
    assert any(name.endswith(".zip") for _, _, names in os.walk(f"{ckpt}/state") for name in names)
    assert "RocksDB" not in spark.conf.get("spark.sql.streaming.stateStore.providerClass")


def test_store_compacts_appended_parts(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"), max_parts=3)
    for batch in range(1, 8):
        store.commit(batch, append={"t": spark.createDataFrame([(batch,)], "x int")})
    reread = TableStore(spark, str(tmp_path / "store"), max_parts=3)
    assert reread.last_batch() == 7
    assert len(reread.last_commit()["tables"]["t"]) <= 3
    assert sorted(r.x for r in reread.read("t", "x int").collect()) == list(range(1, 8))


def test_store_upserts_keep_the_newest_version_per_key(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"), max_parts=2)
    schema = "k int, v int"
    for batch, rows in enumerate([[(1, 10), (2, 20)], [(1, 11)], [(3, 30)], [(2, 21), (2, 22)], [(1, 12)]], 1):
        store.commit(batch, upsert={"t": (spark.createDataFrame(rows, schema), ["k"])})
    got = sorted(tuple(r) for r in TableStore(spark, str(tmp_path / "store")).read_latest("t", schema, ["k"]).collect())
    assert got == [(1, 12), (2, 21), (2, 22), (3, 30)]


def test_store_reads_only_the_buckets_of_the_asked_keys(spark, tmp_path):
    schema, root = "k int, v int", str(tmp_path / "store")
    for batch in range(3):
        rows = spark.range(200).selectExpr("cast(id as int) k", f"cast(id * 10 + {batch} as int) v")
        TableStore(spark, root, buckets=32).commit(batch, upsert={"t": (rows, ["k"])})
    # The store keeps its 32 buckets, whatever later sessions would choose.
    store = TableStore(spark, root, buckets=5)
    found = store.read_latest("t", schema, ["k"], only=spark.createDataFrame([(7,), (7,), (900,)], "k int"))
    assert [tuple(r) for r in found.collect()] == [(7, 72)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [_bucket" in plan or "PartitionFilters: [isnotnull(_bucket" in plan
    assert store.read_latest("t", schema, ["k"], only=spark.createDataFrame([], "k int")).count() == 0


def test_daily_and_rfm_streams_resume_without_double_counting(spark, tmp_path):
    first = [web_order(1, 7, T(2016, 5, 1, 10), T(2016, 5, 1, 10)),
             web_order(2, 8, T(2016, 5, 2, 10), T(2016, 5, 2, 11))]
    second = [web_order(1, 7, T(2016, 5, 1, 10), T(2016, 5, 6, 10)),
              web_order(4, 9, T(2016, 5, 5, 5), T(2016, 5, 5, 6))]
    src = str(tmp_path / "src")
    totals = web_totals(spark, tmp_path)
    daily, rfm_store = str(tmp_path / "daily"), str(tmp_path / "rfm")
    for seq, rows in enumerate([first, second]):
        land(spark, src, "web_orders", rows, seq)
        # Each run stops when the landed files are processed; the next resumes.
        web.start_daily_revenue_stream(read_arrivals(spark, src, "web_orders"), totals, daily,
                                       str(tmp_path / "ckpt-daily")).awaitTermination()
        web.start_rfm_metrics_stream(read_arrivals(spark, src, "web_orders"), totals, rfm_store,
                                     str(tmp_path / "ckpt-rfm")).awaitTermination()
    got = {r.order_day: (r.order_rows, r.revenue) for r in web.read_daily_revenue(spark, daily).collect()}
    assert got == {D(2016, 5, 1): (1, Decimal("10")), D(2016, 5, 2): (1, Decimal("5")),
                   D(2016, 5, 5): (1, Decimal("1"))}
    assert {r.order_day: r.late_rows for r in web.read_late_rows(spark, daily).collect()} == {D(2016, 5, 1): 1}
    emitted = [r.order_day for r in web.read_emitted_days(spark, daily).collect()]
    assert sorted(emitted) == [D(2016, 5, 1), D(2016, 5, 2)]
    users = {r.user_id: (r.freq, r.money) for r in web.read_rfm_metrics(spark, rfm_store, "2016-11-01").collect()}
    assert users == {7: (1, Decimal("20")), 8: (1, Decimal("5")), 9: (1, Decimal("1"))}


def test_store_ignores_a_version_left_by_a_crashed_commit(spark, tmp_path):
    root = str(tmp_path / "store")
    store = TableStore(spark, root)
    store.commit(1, replace={"t": spark.createDataFrame([(1,)], "x int")})
    # A crash after writing the data of batch 2 but before its marker leaves this folder.
    spark.createDataFrame([(99,)], "x int").write.parquet(f"{root}/t/00000002-crashed")
    reread = TableStore(spark, root)
    assert reread.last_batch() == 1
    assert [r.x for r in reread.read("t", "x int").collect()] == [1]
    assert reread.commit(2, replace={"t": spark.createDataFrame([(2,)], "x int")})
    assert [r.x for r in TableStore(spark, root).read("t", "x int").collect()] == [2]
