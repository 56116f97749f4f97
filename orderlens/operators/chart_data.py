"""Chart-ready tables computed on the cluster.

A chart needs a handful of rows -- bins, tree nodes, series points -- even when the
data behind it is large, so the binning, totalling and reshaping run in Spark and only
the small result reaches a client.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.bins import bin_width, floor_div


def histogram(df: DataFrame, column: str, nbins: int, weight: str | None = None) -> DataFrame:
    """Counts of a whole-number column in round-width bins, empty inner bins included.

    The width follows :func:`orderlens.functions.bins.bin_width`.  The input is first
    reduced to one row per distinct value with its count (partially aggregated before
    the shuffle) and cached, so the possibly expensive input is computed once.  The
    smallest and largest value give the width; the counts of the at most ``nbins`` bins
    are then fetched and the cache is freed.  ``weight`` names a column of row counts for
    input that is counted already.  NULLs are skipped; no values gives no rows.
    Output: ``bin_start, bin_end, row_count`` (bigint).
    """
    spark = df.sparkSession
    rows = F.lit(1) if weight is None else F.col(weight)
    values = df.select(F.col(column).cast("bigint").alias("_v"), rows.alias("_n")).where(F.col("_v").isNotNull())
    freq = values.groupBy("_v").agg(F.sum("_n").alias("_n")).persist()
    try:
        ends = freq.agg(F.min("_v").alias("lo"), F.max("_v").alias("hi")).where("lo is not null")
        found = ends.select("lo", "hi", bin_width(F.col("lo"), F.col("hi"), nbins).alias("w")).first()
        bins = []
        if found is not None:
            lo, hi, w = found
            counts = dict(freq.groupBy(floor_div(F.col("_v"), F.lit(w))).agg(F.sum("_n")).collect())
            bins = [(b * w, (b + 1) * w, counts.get(b, 0)) for b in range(lo // w, hi // w + 1)]
    finally:
        freq.unpersist()
    return spark.createDataFrame(bins, "bin_start bigint, bin_end bigint, row_count bigint")


def hierarchy_totals(df: DataFrame, path: Sequence[str], value: str, root: str = "total",
                     null_label: str = "(ungraded)") -> DataFrame:
    """Tree nodes from a root through each ``path`` level, with sizes and colours.

    Built with one ``rollup``: a leaf is a row with every level present, a parent a
    subtotal; ``grouping_id`` tells a NULL leaf label (shown as ``null_label``) from a
    subtotal.  ``value`` is the sum of the leaves below a node; ``color`` is a leaf's
    value and a parent's value-weighted mean of its leaves' colours.
    Output: ``id, parent, label, depth, value, color``; ``id`` joins the labels with
    ``/`` and the root's ``parent`` is NULL.  Empty input gives no rows.
    """
    n = len(path)
    agg = df.rollup(*path).agg(
        F.sum(value).cast("bigint").alias("value"),
        F.sum(F.col(value).cast("double") * F.col(value)).alias("_sq"),
        F.grouping_id().alias("_gid"))
    depth = (F.lit(n) - F.bit_count(F.col("_gid"))).cast("int")
    labels = [F.coalesce(F.col(c).cast("string"), F.lit(null_label)) for c in path]
    present = [depth > i for i in range(n)]
    node_id = F.concat_ws("/", F.lit(root), *[F.when(present[i], labels[i]) for i in range(n)])
    parent = None
    label = F.lit(root)
    for d in range(1, n + 1):
        parent_d = F.concat_ws("/", F.lit(root), *labels[: d - 1])
        parent = F.when(depth == d, parent_d) if parent is None else parent.when(depth == d, parent_d)
        label = F.when(depth == d, labels[d - 1]).otherwise(label)
    return agg.select(node_id.alias("id"), parent.alias("parent"), label.alias("label"),
                      depth.alias("depth"), "value",
                      F.try_divide(F.col("_sq"), F.col("value").cast("double")).alias("color"))


def series_long(df: DataFrame, x: str, measures: Sequence[str],
                secondary: Sequence[str] = ()) -> DataFrame:
    """One row per (x, measure): ``x, series, axis, value`` (double).

    ``axis`` is ``secondary`` for measures drawn on a second axis, else ``primary``.
    A NULL figure gives a row with a NULL value.
    """
    wide = df.select(F.col(x).alias("x"), *[F.col(m).cast("double").alias(m) for m in measures])
    long = wide.unpivot(["x"], list(measures), "series", "value")
    axis = F.when(F.col("series").isin(*secondary), F.lit("secondary")).otherwise(F.lit("primary")) \
        if secondary else F.lit("primary")
    return long.select("x", "series", axis.alias("axis"), "value")


def series_wide(df: DataFrame, x: str, series: str, value: str,
                names: Sequence[str] | None = None) -> DataFrame:
    """One row per ``x`` and one column per series, for line charts of several series.

    Pass ``names`` to fix the columns; without it Spark first finds the distinct series.
    """
    grouped = df.groupBy(x)
    pivoted = grouped.pivot(series, list(names)) if names is not None else grouped.pivot(series)
    return pivoted.agg(F.sum(value)).orderBy(x)
