"""Exact search for the vectors with the highest inner products, as a Voronoi join.

A few sampled vectors are pivots; every row belongs to the cell of the nearest one.  A
summary of each cell (rows and radius) bounds all inner products between two cells.  From
the bounds follows, for each cell of queries, a score that its k best results surely reach,
and only data cells that can reach it are sent there.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.common import read_table
from orderlens.session import write_and_read_back

#: Pivots for data and, taken from the same sample, for queries.
DATA_PIVOTS, QUERY_PIVOTS = 64, 8
#: Rows of a cell that are handled together; larger cells are cut.
DATA_BLOCK, QUERY_BLOCK = 8_192, 4_096
#: Queries scored at a time.
SLICE = 256


def whole_vector(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of each component as double; null for a vector with a component missing."""
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    return F.when(usable & (F.size(vector) > 0), scaled)


def _nearest(pivots: np.ndarray):
    """A column function: the nearest pivot of a vector and the distance to it."""

    @F.pandas_udf("cell int, distance double")
    def place(vector: pd.Series) -> pd.DataFrame:
        rows = np.stack(vector) if len(vector) else np.zeros((0, pivots.shape[1]))
        cell = ((pivots**2).sum(axis=1) - 2 * rows @ pivots.T).argmin(axis=1)
        return pd.DataFrame({"cell": cell, "distance": np.sqrt(((rows - pivots[cell]) ** 2).sum(axis=1))})

    return place


def _cells_to_send(queries: pd.DataFrame, data: pd.DataFrame, pivots: np.ndarray, k: int) -> list[tuple[int, int]]:
    """(query cell, data cell) for each data cell that may hold one of a query's k best rows.

    Both tables have cell, radius and rows.  For a query p + u and a row q + v around their
    pivots the inner product is p q + p v + u q + u v.
    """
    norms = np.sqrt((pivots**2).sum(axis=1))
    sent = []
    for cell, radius in zip(queries["cell"], queries["radius"]):
        to = data["cell"].to_numpy()
        middle = pivots[to] @ pivots[cell]
        spread = norms[cell] * data["radius"] + radius * norms[to] + radius * data["radius"]
        low, high = (middle - spread).to_numpy(), (middle + spread).to_numpy()
        order = np.argsort(-low)
        enough = np.cumsum(data["rows"].to_numpy()[order]) > k  # one row may be the query itself
        reached = low[order][np.argmax(enough)] if enough.any() else -np.inf
        slack = 1e-9 * (1 + np.abs(high))
        sent += [(int(cell), int(j)) for j in to[high + slack >= reached]]
    return sent


def _best_in_block(k: int):
    """The k best rows of a data block for each query of a query block."""

    def solve(queries: pd.DataFrame, data: pd.DataFrame) -> pd.DataFrame:
        data = data.sort_values("vec_id")
        ids, size, own = data["vec_id"].to_numpy(), len(data), queries["vec_id"].to_numpy()
        rows = []
        if size and len(own):
            left, right = np.stack(queries["vector"]).astype(float), np.stack(data["vector"]).astype(float)
            for at in range(0, len(own), SLICE):
                scores = (left[at : at + SLICE] @ right.T).astype(np.int64)
                # One number orders by score, then by smaller id.
                keys = scores * size + np.arange(size - 1, -1, -1)
                keys[own[at : at + SLICE, None] == ids] = -np.iinfo(np.int64).max
                best = np.argpartition(-keys, min(k, size) - 1, axis=1)[:, :k]
                query, column = np.repeat(np.arange(len(best)), best.shape[1]), best.ravel()
                real = keys[query, column] > -np.iinfo(np.int64).max
                query, column = query[real], column[real]
                rows.append(pd.DataFrame({"query_id": own[at + query], "vec_id": ids[column],
                                          "score": scores[query, column]}))
        return pd.concat(rows) if rows else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    return solve


def top_products(vectors: DataFrame, queries: Column, k: int) -> DataFrame:
    """The ``k`` rows with the highest inner products for each query row: query_id, rank, vec_id, score.

    ``vectors`` has ``vec_id`` and ``vector`` (an array of whole numbers), ``queries`` says
    which of its rows are queries.  A query is no result of its own; ties go to the smaller
    id; with fewer rows all are returned.  Null vectors take no part, and vectors of different
    lengths, which have no inner product, are searched apart.  Scores are exact below
    2 ** 53 / ``DATA_BLOCK``.
    """
    usable = vectors.where("vector is not null").select(
        "vec_id", F.col("vector").cast("array<double>").alias("vector"), queries.alias("is_query"))
    widths = (usable.groupBy(F.size("vector").alias("width"))
              .agg(F.count("*").alias("n"), F.max("is_query").alias("asked"))
              .where("n > 1 and asked").orderBy("width").collect())
    found = [_top_of_width(usable.where(F.size("vector") == r["width"]), r["width"], k) for r in widths]
    if not found:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    return reduce(DataFrame.unionByName, found)


def _top_of_width(usable: DataFrame, width: int, k: int) -> DataFrame:
    """``top_products`` among ``vec_id, vector, is_query`` with vectors of one length."""
    spark = usable.sparkSession
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").select("vector").limit(DATA_PIVOTS).collect()
    pivots = np.array([r["vector"] for r in sample], float).reshape(len(sample), width)
    data = write_and_read_back(usable.withColumn("at", _nearest(pivots)("vector")), "vector-cells")
    asked = write_and_read_back(usable.where("is_query").withColumn("at", _nearest(pivots[:QUERY_PIVOTS])("vector")),
                                "query-cells")
    own, other = (x.groupBy("at.cell").agg(F.max("at.distance").alias("radius"), F.count("*").alias("rows")).toPandas()
                  for x in (asked, data))  # a row for each pivot at most
    sizes = dict(zip(other["cell"], other["rows"]))
    sent: dict[int, list[int]] = {}
    for cell, to in _cells_to_send(own, other, pivots, k):
        sent.setdefault(cell, []).append(to)
    # Both sides of a query cell are cut into blocks by a hash of the id; every two blocks meet once.
    cuts = [(int(cell), -(-int(rows) // QUERY_BLOCK), -(-int(sum(sizes[j] for j in sent[cell])) // DATA_BLOCK))
            for cell, rows in zip(own["cell"], own["rows"])]
    cut_schema = "query_cell int, query_blocks int, data_blocks int"
    to_query_cells = spark.createDataFrame([(j, *cut) for cut in cuts for j in sent[cut[0]]], f"cell int, {cut_schema}")
    block = {kind: F.pmod(F.xxhash64("vec_id"), F.col(f"{kind}_blocks")).cast("int") for kind in ("query", "data")}
    every = {kind: F.explode(F.sequence(F.lit(0), F.col(f"{kind}_blocks") - 1)) for kind in ("query", "data")}
    keys = ["query_cell", "query_block", "data_block"]
    left = (asked.select("vec_id", "vector", F.col("at.cell").alias("query_cell"))
            .join(spark.createDataFrame(cuts, cut_schema), "query_cell")
            .select("vec_id", "vector", "query_cell", block["query"].alias("query_block"),
                    every["data"].alias("data_block")))
    right = (data.select("vec_id", "vector", F.col("at.cell").alias("cell")).join(to_query_cells, "cell")
             .select("vec_id", "vector", "query_cell", block["data"].alias("data_block"),
                     every["query"].alias("query_block")))
    found = (left.groupBy(*keys).cogroup(right.groupBy(*keys))
             .applyInPandas(_best_in_block(k), "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str, every: int = 20, k: int = 20, scale: int = 64) -> DataFrame:
    """The 20 best rows by inner product for every twentieth embedding, in whole numbers."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", whole_vector(F.col("embedding"), scale).alias("vector"))
    return top_products(vectors, F.col("vec_id") % every == 0, k)
