"""Whether brands that sell more also have more loyal customers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.dates import days_between
from orderlens.functions.numbers import int_div
from orderlens.operators.sales import DIMENSION_BROADCAST_ROWS, bounded_broadcast


def brand_loyalty(orders: DataFrame, lines: DataFrame, products: DataFrame, categories: DataFrame,
                  max_rows: int = DIMENSION_BROADCAST_ROWS) -> DataFrame:
    """Revenue, share of repeat customers and mean purchase cycle of each brand in a category.

    A repeat customer bought the brand in two or more orders.  Lines are reduced to one row per
    order and brand before customers are counted.
    Output: ``category_name, brand, revenue, repeat_share, mean_cycle`` (NULL without repeat customers).
    """
    named = (products.where("brand is not null").select("product_id", "category_id", "brand")
             .join(categories.select("category_id", "category_name"), "category_id"))
    bought = (lines.select("order_id", "product_id", "amount").join(bounded_broadcast(named, max_rows), "product_id")
              .groupBy("order_id", "category_name", "brand").agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("_amount")))
    # Copies of an order row multiply its revenue but are one order.
    heads = (orders.where("customer_id is not null").groupBy("order_id", "customer_id")
             .agg(F.count(F.lit(1)).alias("_rows"), F.min("order_date").alias("_first"), F.max("order_date").alias("_last")))
    per = heads.join(bought, "order_id").groupBy("category_name", "brand", "customer_id").agg(
        F.sum(F.col("_amount") * F.col("_rows")).alias("_amount"), F.count(F.lit(1)).alias("_n"),
        days_between(F.max("_last"), F.min("_first")).alias("_days"))
    repeat = F.col("_n") >= 2
    return per.groupBy("category_name", "brand").agg(
        F.sum("_amount").alias("revenue"), (F.count_if(repeat) / F.count(F.lit(1))).alias("repeat_share"),
        F.avg(F.when(repeat, int_div(F.col("_days"), F.col("_n") - 1))).alias("mean_cycle"))


def loyalty_by_revenue(brands: DataFrame) -> DataFrame:
    """Rank correlation, within each category, of brands' revenue with their customers' loyalty.

    Equal values share their mean rank.  A correlation is NULL if either side has fewer than two
    different values.
    Output: ``category_name, brands, repeat_corr, cycle_corr``.
    """
    def ranked(value: str, among: Column) -> Column:
        own = Window.partitionBy("category_name", among)
        return F.rank().over(own.orderBy(value)) + F.count(F.lit(1)).over(Window.partitionBy("category_name", among, value)) / 2

    def correlation(a: str, b: str, only: Column) -> Column:
        x, y = (F.when(only, F.col(c)) for c in (a, b))
        value = F.when((F.min(x) < F.max(x)) & (F.min(y) < F.max(y)), F.corr(x, y))
        return F.when(F.abs(value) < 1e-9, F.lit(0.0)).otherwise(value)

    all_brands, cyclic = F.lit(True), F.col("mean_cycle").isNotNull()
    ranks = brands.select(
        "category_name", cyclic.alias("_cyclic"), ranked("revenue", all_brands).alias("_revenue"),
        ranked("repeat_share", all_brands).alias("_share"), ranked("revenue", cyclic).alias("_revenue_cyclic"),
        ranked("mean_cycle", cyclic).alias("_cycle"))
    return ranks.groupBy("category_name").agg(
        F.count(F.lit(1)).alias("brands"), correlation("_revenue", "_share", F.lit(True)).alias("repeat_corr"),
        correlation("_revenue_cyclic", "_cycle", F.col("_cyclic")).alias("cycle_corr"))
