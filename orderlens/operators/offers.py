"""What to offer each customer next, judged by what customers with the same purchases buy.

A product's score for a customer adds up, over all others who have bought it, how many products
they share with the customer.  Counted the other way round, that is the number of customers
who hold the product together with each of the customer's own products.  So customers are never
compared with each other: the work grows with their purchases times the catalogue.  Most of it is
adding up numbers, which tasks do in NumPy, each for a part of the catalogue and of the customers.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.baskets import pair_counts
from orderlens.session import write_and_read_back

# Pairs of products, and purchases, that are sent to one task at a time.
SENT_PAIRS = 2_000_000
SENT_PURCHASES = 1_000_000


def bought_products(orders: DataFrame, lines: DataFrame, user: str = "user_id") -> DataFrame:
    """``<user>, product_id`` once for every product that a known user has ordered."""
    return (orders.where(F.col(user).isNotNull()).select("order_id", user).distinct()
            .join(lines.where("product_id is not null").select("order_id", "product_id").distinct(), "order_id")
            .select(user, "product_id").distinct())


def best_of_part(bought: pa.Table, leads: pa.Table, most: int) -> pa.Table:
    """The ``most`` best new products of each user among the products that ``leads`` leads to.

    ``bought`` has ``user, own``, ``leads`` has ``own, product_id, groups_both``, by position.
    Output: user, product, score.
    """
    users = bought.column(0).combine_chunks().dictionary_encode()
    codes, mine = users.indices.to_numpy(), bought.column(1).to_numpy()
    own, product, both = (leads.column(k).to_numpy() for k in range(3))
    products, place = np.unique(product, return_inverse=True)
    order = np.argsort(own, kind="stable")
    sources, starts = np.unique(own[order], return_index=True)
    led_to = {}
    for source, places, counts in zip(sources.tolist(), np.split(place[order], starts[1:]), np.split(both[order], starts[1:])):
        if 4 * len(places) > len(products):  # nearly every product: a full row is added faster
            full = np.zeros(len(products), np.int64)
            full[places] = counts
            places, counts = slice(None), full
        led_to[source] = places, counts
    order = np.argsort(codes, kind="stable")
    names, starts = np.unique(codes[order], return_index=True)
    found = [], [], []
    for name, purchases in zip(names, np.split(mine[order], starts[1:])):
        scores = np.zeros(len(products), np.int64)
        for places, counts in filter(None, map(led_to.get, purchases.tolist())):
            scores[places] += counts
        at = np.minimum(np.searchsorted(products, purchases), len(products) - 1)
        scores[at[products[at] == purchases]] = 0
        best = np.flatnonzero(scores)
        if len(best) > most:
            best = best[scores[best] >= np.partition(scores[best], -most)[-most]]
        best = best[np.argsort(-scores[best], kind="stable")][:most]
        for column, values in zip(found, (np.full(len(best), name), products[best], scores[best])):
            column.append(values)
    names, offered, scores = map(np.concatenate, found)
    return pa.table([users.dictionary.take(pa.array(names)), pa.array(offered, leads.column(1).type), pa.array(scores)],
                    names=[bought.column_names[0], "product_id", "score"])


def next_products(bought: DataFrame, most: int = 10, user: str = "user_id", sent_pairs: int = SENT_PAIRS,
                  sent_purchases: int = SENT_PURCHASES) -> DataFrame:
    """The ``most`` products with the highest score that each user has not bought yet.

    ``bought`` has each product of a user once.  Ties go to the smaller ``product_id``; users
    whose products nobody else combines with others get no row.  A task gets about ``sent_pairs``
    pairs of products and ``sent_purchases`` purchases.
    Output: ``<user>, offer_rank, product_id, score``.
    """
    bought = write_and_read_back(bought, "bought-products")
    pairs = write_and_read_back(pair_counts(bought, user), "product-pairs")
    leads = (pairs.select(F.col("product_a").alias("own"), F.col("product_b").alias("product_id"), "groups_both")
             .unionByName(pairs.select(F.col("product_b").alias("own"), F.col("product_a").alias("product_id"), "groups_both")))
    parts = max(1, ceil(2 * pairs.count() / max(1, sent_pairs)))
    crowds = max(1, ceil(bought.count() / sent_purchases))

    def dealt(column: str, among: int):
        return F.pmod(F.xxhash64(column), F.lit(among)).cast("int")

    def every(among: int):
        return F.explode(F.sequence(F.lit(0), F.lit(among - 1)))

    # Every part of the products meets every crowd of users, in a task of its own.
    theirs = bought.select(user, F.col("product_id").alias("own"), dealt(user, crowds).alias("_crowd"), every(parts).alias("_part"))
    leads = leads.select("own", "product_id", "groups_both", dealt("product_id", parts).alias("_part"), every(crowds).alias("_crowd"))

    def best(a: pa.Table, b: pa.Table) -> pa.Table:
        if not a.num_rows or not b.num_rows:
            return pa.table([a.column(0).slice(0, 0), b.column(1).slice(0, 0), pa.array([], pa.int64())],
                            names=[user, "product_id", "score"])
        return best_of_part(a, b, most)

    scores = (theirs.groupBy("_part", "_crowd").cogroup(leads.groupBy("_part", "_crowd"))
              .applyInArrow(best, bought.select(user, "product_id").schema.add("score", "long")))
    rank = F.row_number().over(Window.partitionBy(user).orderBy(F.desc("score"), "product_id"))
    return scores.withColumn("offer_rank", rank).where(F.col("offer_rank") <= most).select(
        user, "offer_rank", "product_id", "score")
