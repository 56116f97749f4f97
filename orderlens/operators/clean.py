"""One clean table of shop sales, with every line once, and the lines that can't be used.

Later reports read the clean table instead of repairing the raw tables again, each in its
own way.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.sales import DIMENSION_BROADCAST_ROWS, bounded_broadcast, category_lookup
from orderlens.streaming.store import TableStore

SALES, REJECTS = "sales", "rejects"
SALES_SCHEMA = ("order_id bigint, line_no int, order_date date, customer_id string, product_id bigint, "
                "category_name string, quantity int, amount decimal(18,4)")
REJECTS_SCHEMA = f"{SALES_SCHEMA}, reason string"


def sorted_lines(orders: DataFrame, lines: DataFrame, products: DataFrame, categories: DataFrame,
                 max_rows: int = DIMENSION_BROADCAST_ROWS) -> DataFrame:
    """Every order line once, with its order, its category and the ``table`` it belongs to.

    Order rows that share an ``order_id`` are copies, as are lines that share it and ``line_no``.
    A line goes to the rejects if its order is missing (``no order``) or it has no amount.
    Customer ids lose outer spaces and get capital letters, so that re-typed ids meet.
    """
    capital = F.translate(F.trim("customer_id"), string.ascii_lowercase, string.ascii_uppercase)
    heads = (orders.select("order_id", "order_date", capital.alias("customer_id"), F.lit(True).alias("_known"))
             .dropDuplicates(["order_id"]))
    once = (lines.select("order_id", "line_no", "product_id", "quantity", "amount").dropDuplicates(["order_id", "line_no"]))
    names = bounded_broadcast(category_lookup(products, categories).select("product_id", "category_name"), max_rows)
    reason = F.when(F.col("_known").isNull(), "no order").when(F.col("amount").isNull(), "no amount")
    return (once.join(heads, "order_id", "left").join(names, "product_id", "left").withColumn("reason", reason)
            .select("order_id", "line_no", "order_date", "customer_id", "product_id", "category_name", "quantity", "amount",
                    "reason", F.when(F.col("reason").isNull(), SALES).otherwise(REJECTS).alias("table")))


def content_digest(tables: list[DataFrame]) -> str:
    """A number for the rows of some tables in any order: their count and the sum of their hashes."""
    sums = [df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first() for df in tables]
    return " ".join(f"{count}:{total or 0}" for count, total in sums)


def store_clean_sales(root: str, orders: DataFrame, lines: DataFrame, products: DataFrame, categories: DataFrame) -> TableStore:
    """Keeps the tables ``sales`` and ``rejects`` below ``root`` in line with the raw tables.

    Both are written by one job and change together.  If the raw tables are those of the last
    run, nothing is written; a run that broke off leaves the tables of the run before.
    """
    raw = [orders.select("order_id", "order_date", "customer_id"),
           lines.select("order_id", "line_no", "product_id", "quantity", "amount"),
           products.select("product_id", "category_id"), categories.select("category_id", "category_name")]
    store, digest = TableStore(orders.sparkSession, root), content_digest(raw)
    if store.notes().get("input") != digest:
        store.commit_split((store.last_batch() or 0) + 1, sorted_lines(*raw), "table", [SALES, REJECTS], {"input": digest})
    return store
