"""Approximate aggregates for data where exact ones are costly.

They run as ordinary partial-then-final aggregations: HyperLogLog++ sketches and
quantile summaries are merged across partitions, so no group is ever gathered whole.
Values that are counted already have exact quantiles at little cost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, by: Sequence[Column | str], column: str, rsd: float = 0.01,
                    out: str = "approx_distinct") -> DataFrame:
    """Estimated distinct non-NULL values of ``column`` per group (HyperLogLog++).

    ``rsd`` is the relative standard deviation of the estimate; 0.01 keeps every group
    well within a few percent of the exact count.  Groups with only NULLs have no row.
    """
    return (df.where(F.col(column).isNotNull()).groupBy(*by)
            .agg(F.approx_count_distinct(column, rsd).cast("double").alias(out)))


def approx_quantiles(df: DataFrame, column: str, quantiles: Sequence[float],
                     accuracy: int = 10_000, out: str = "value") -> DataFrame:
    """Approximate quantiles of a column, one row per quantile: ``quantile, <out>``.

    Each answer is an input value whose rank is within ``n / accuracy`` of ``q * n``.
    """
    qs = [float(q) for q in quantiles]
    stats = df.agg(F.percentile_approx(column, qs, accuracy).alias("_v"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_v").alias("v"))
    return (stats.where(F.col("_v").isNotNull())
            .select(F.explode(pairs).alias("_p"))
            .select(F.col("_p.q").alias("quantile"), F.col("_p.v").alias(out)))


def counted_quantiles(counts: DataFrame, column: str, number: str, quantiles: Sequence[float],
                      out: str = "value") -> DataFrame:
    """Quantiles of values given with their counts, one row per quantile: ``quantile, <out>``.

    Each answer is the smallest value that at least that share of all rows does not exceed.
    The counts are added up in one task, so the distinct values must be few, such as whole
    days.  No counts give no rows.
    """
    upto = F.sum(number).over(Window.orderBy(column))
    shares = counts.select(column, (upto / F.sum(number).over(Window.partitionBy())).alias("_share"))
    found = shares.agg(*[F.min(F.when(F.col("_share") >= q, F.col(column))).alias(f"_{i}")
                         for i, q in enumerate(quantiles)])
    rows = F.array(*[F.struct(F.lit(float(q)).alias("quantile"), F.col(f"_{i}").alias(out))
                     for i, q in enumerate(quantiles)])
    return found.select(F.inline(rows)).where(F.col(out).isNotNull())


def approx_group_quantiles(df: DataFrame, by: Sequence[Column | str], column: str,
                           quantiles: Sequence[float], names: Sequence[str],
                           accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of ``column`` per group, one column per quantile.

    NULL values are skipped; each answer's rank in its group is within ``n / accuracy``
    of ``q * n``.  Output: ``*by, rows, *names``.
    """
    qs = [float(q) for q in quantiles]
    stats = (df.where(F.col(column).isNotNull()).groupBy(*by)
             .agg(F.count(F.lit(1)).alias("rows"), F.percentile_approx(column, qs, accuracy).alias("_q")))
    return stats.select(*[c for c in stats.columns if c not in ("_q",)],
                        *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
