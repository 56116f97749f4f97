"""Which products are bought together.

An order's products are reduced to one row each before anything is paired, so repeated
lines cost nothing.  An order of n products has about n * n / 2 pairs; the pairs of a very
large order are spread over many tasks, and every task adds up its pairs before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Products of one order that a task pairs with its other products.
PRODUCTS_PER_TASK = 500


def order_products(lines: DataFrame) -> DataFrame:
    """``order_id, product_id`` once for every product with a positive quantity in an order."""
    return lines.where("quantity > 0").select("order_id", "product_id").distinct()


def pair_counts(items: DataFrame, group: str = "order_id", per_task: int = PRODUCTS_PER_TASK) -> DataFrame:
    """In how many groups two products meet: ``product_a < product_b, groups_both``.

    ``items`` has each product of a group (an order, a customer) once.  The products of a group
    are dealt to ``split`` parts; each part is paired with all products of the group in a task
    of its own.
    """
    splits = F.ceil(F.count(F.lit(1)).over(Window.partitionBy(group)) / per_task).cast("int")
    sized = items.withColumn("_splits", splits)
    a = sized.select(group, F.col("product_id").alias("product_a"),
                     F.pmod(F.xxhash64("product_id"), F.col("_splits")).cast("int").alias("_split"))
    b = sized.select(group, F.col("product_id").alias("product_b"),
                     F.explode(F.sequence(F.lit(0), F.col("_splits") - 1)).alias("_split"))
    return (a.join(b, [group, "_split"]).where("product_a < product_b")
            .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("groups_both")))


def products_together(items: DataFrame, per_task: int = PRODUCTS_PER_TASK) -> DataFrame:
    """Orders that hold both of two products, against what chance would give.

    ``items`` has each product of an order once.  ``lift`` is 1 when two products meet as often
    as their own orders predict.
    Output: ``product_a < product_b, orders_both, orders_a, orders_b, lift``.
    """
    both = pair_counts(items, per_task=per_task).withColumnRenamed("groups_both", "orders_both")
    # Products are few against pairs; Spark picks the joins from their size.
    single = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    one, two = (single.select(F.col("product_id").alias(f"product_{x}"), F.col("orders").alias(f"orders_{x}"))
                for x in "ab")
    total = items.select("order_id").distinct().agg(F.count(F.lit(1)).cast("double")).scalar()
    lift = F.col("orders_both") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return (both.join(one, "product_a").join(two, "product_b")
            .select("product_a", "product_b", "orders_both", "orders_a", "orders_b", lift.alias("lift")))
