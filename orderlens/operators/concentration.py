"""How concentrated revenue is among customers.

Ranking all customers needs a total order, which a single window would build in one task.
Here customers of equal revenue are one row, the rows are cut into slices of similar size by
revenue, and each slice is ranked on its own after the number of customers above it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.sales import MONEY, RUNNING_MONEY, order_revenue
from orderlens.session import write_and_read_back

#: Slices that the distinct revenues are ranked in.
SLICES = 200


def customer_revenue(orders: DataFrame, lines: DataFrame, key: str = "customer_id") -> DataFrame:
    """Revenue per known customer with a joined line, NULL amounts counting as 0: ``<key>, revenue``."""
    heads = orders.where(F.col(key).isNotNull()).select("order_id", key)
    return order_revenue(heads, lines).groupBy(key).agg(
        F.coalesce(F.sum("_amount"), F.lit(0)).cast(MONEY).alias("revenue"))


def revenue_groups(revenues: DataFrame, groups: int = 10, slices: int = SLICES, out: str = "decile") -> DataFrame:
    """Customers ranked by ``revenue``, highest first, in ``groups`` groups of equal size.

    Sizes differ by at most one, the larger groups first; groups without customers have no row.
    Output: ``<out>, customers, revenue, revenue_pct`` (NULL when the total is 0).
    """
    values = write_and_read_back(revenues.groupBy("revenue").agg(F.count(F.lit(1)).alias("n")), "customer-revenues")
    cuts = values.agg(F.percentile_approx("revenue", [k / slices for k in range(1, slices)])).first()[0] or []
    above = F.size(F.filter(F.lit(cuts), lambda c: c > F.col("revenue"))) if cuts else F.lit(0)
    values = values.withColumn("slice", above)

    # One row per slice: the customers in the slices above it, and in all.
    starts = values.groupBy("slice").agg(F.sum("n").alias("_size")).select(
        "slice", (F.sum("_size").over(Window.orderBy("slice")) - F.col("_size")).alias("_above"),
        F.sum("_size").over(Window.partitionBy()).alias("_all"))
    within = F.sum("n").over(Window.partitionBy("slice").orderBy(F.desc("revenue")))
    ranked = values.withColumn("_upto", within).join(F.broadcast(starts), "slice").select(
        "revenue", "_all", (F.col("_above") + F.col("_upto")).alias("_end"),
        (F.col("_above") + F.col("_upto") - F.col("n")).alias("_start"))

    # Customers of one revenue may reach over several groups.
    size, larger = F.expr(f"_all div {groups}"), F.col("_all") % groups
    shares = ranked.select("*", F.explode(F.sequence(F.lit(1), F.lit(groups))).alias(out))
    first = (F.col(out) - 1) * size + F.least(F.col(out) - 1, larger)
    last = F.col(out) * size + F.least(F.col(out), larger)
    shares = shares.withColumn("_n", F.least("_end", last) - F.greatest("_start", first)).where("_n > 0")
    totals = shares.groupBy(out).agg(
        F.sum("_n").alias("customers"),
        F.sum(F.col("revenue") * F.col("_n").cast("decimal(20,0)")).cast(RUNNING_MONEY).alias("revenue"))
    total = F.sum("revenue").over(Window.partitionBy()).cast("double")
    return totals.withColumn("revenue_pct", F.try_divide(F.col("revenue").cast("double") * 100.0, total))
