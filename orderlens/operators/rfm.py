"""Recency / frequency / monetary (RFM) metrics, grades and segments.

Per user: recency is the number of days from the last order day to an as-of date,
frequency the number of distinct orders with a line, money the total line revenue.
Each metric is graded A, B or C against inclusive bands; three grades form a segment
label such as ``rfm_grade_ABA`` and an overall grade from ordered rules.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions.dates import as_date, calendar_day, date_lit, days_between
from orderlens.session import write_and_read_back


@dataclass(frozen=True)
class Band:
    """One grade's inclusive range of a metric."""

    grade: str
    low: Decimal
    high: Decimal


@dataclass(frozen=True)
class GradeBands:
    """Bands of the three metrics.  Overlapping bands are rejected: they would grade a
    value twice."""

    recency: tuple[Band, ...]
    frequency: tuple[Band, ...]
    money: tuple[Band, ...]

    def __post_init__(self):
        for name in ("recency", "frequency", "money"):
            bands = sorted(getattr(self, name), key=lambda b: b.low)
            for band in bands:
                if band.low > band.high:
                    raise ValueError(f"{name} band {band.grade} is empty")
            for lower, upper in zip(bands, bands[1:]):
                if upper.low <= lower.high:
                    raise ValueError(f"{name} bands {lower.grade} and {upper.grade} overlap")

    @classmethod
    def from_rows(cls, rows: Sequence[tuple]) -> "GradeBands":
        """From rows ``(grade, rec_lo, rec_hi, freq_lo, freq_hi, money_lo, money_hi)``."""
        def band(r, i):
            return Band(r[0], Decimal(str(r[i])), Decimal(str(r[i + 1])))
        return cls(tuple(band(r, 1) for r in rows), tuple(band(r, 3) for r in rows),
                   tuple(band(r, 5) for r in rows))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """The bands as a small literal table, one row per grade."""
        grades = [b.grade for b in self.recency]
        by = {n: {b.grade: b for b in getattr(self, n)} for n in ("recency", "frequency", "money")}
        rows = [(g, int(by["recency"][g].low), int(by["recency"][g].high),
                 int(by["frequency"][g].low), int(by["frequency"][g].high),
                 by["money"][g].low, by["money"][g].high) for g in grades]
        return spark.createDataFrame(
            rows, "grade string, fr_rec int, to_rec int, fr_freq int, to_freq int, "
                  "fr_money decimal(18,4), to_money decimal(18,4)")


# Default grade bands (grade, recency days, frequency, money), both ends inclusive.
DEFAULT_BANDS = GradeBands.from_rows([
    ("A", 1, 14, 5, 9999, "300.0", "999999.0"),
    ("B", 15, 50, 3, 4, "50.0", "299.999"),
    ("C", 51, 99999, 1, 2, "0.0", "49.999"),
])

# Default overall-grade rules, tried in order; the first match wins.  Each rule is
# (overall grade, allowed recency grades, allowed frequency grades, allowed money
# grades); None allows any grade.  Users matching no rule, including users with a NULL
# grade, get DEFAULT_GRADE.
DEFAULT_RULES = (
    ("A", "A", "AB", "A"),
    ("A", "B", "A", "A"),
    ("B", "B", "ABC", "B"),
    ("B", "C", "AB", "B"),
    ("B", "C", "C", "A"),
    ("C", "C", "C", "BC"),
    ("C", "BC", None, "C"),
)
DEFAULT_GRADE = "C"

SEGMENT_PREFIX = "rfm_grade_"


def rfm_metrics(orders: DataFrame, lines: DataFrame, as_of, user: str = "user_id",
                time: str = "order_time", order_id: str = "order_id",
                revenue: str = "prod_revenue") -> DataFrame:
    """Per user with a joined order line: last order day, recency, frequency, money.

    Orders are inner-joined to their lines, so orders without lines count nowhere and a
    repeated order row counts its lines again in money but not in frequency.  Orders
    after ``as_of`` are kept (recency may be zero or negative).

    Lines are first totalled per order, so the join meets one row per order rather than
    one per line, and frequency is a count of per-order rows instead of a distinct count.
    Output: ``<user>, max_ord_date, recency, freq, money``.
    """
    return rfm_metrics_as_of(orders, lines, [as_of], user, time, order_id, revenue).drop("as_of")


def rfm_metrics_as_of(orders: DataFrame, lines: DataFrame, as_of_dates: Sequence,
                      user: str = "user_id", time: str = "order_time",
                      order_id: str = "order_id", revenue: str = "prod_revenue",
                      only_before: bool = False) -> DataFrame:
    """:func:`rfm_metrics` for several as-of dates in one pass, keyed by ``as_of``.

    With ``only_before`` an order counts for an as-of date only when its time is before
    midnight of that date, which gives snapshots of the metrics as they were then.  The
    tables are read and joined once for all dates: each order, reduced to one row, is
    tagged with the dates it counts for (an explode bounded by the number of dates).
    """
    dates = [as_date(d) for d in as_of_dates]
    line_totals = lines.groupBy(order_id).agg(F.sum(revenue).alias("_rev"))
    if only_before:  # reaches the scan; later orders count for no date
        orders = orders.where(F.col(time) < F.lit(max(dates)).cast("timestamp_ntz"))
    per_order = (orders.select(order_id, user, time).join(line_totals, order_id)
                 .groupBy(user, order_id)
                 .agg(F.max(time).alias("_last"), F.sum("_rev").alias("_rev")))
    if len(dates) == 1 and not only_before:
        tagged = per_order.withColumn("as_of", F.lit(dates[0]))
    else:
        tags = F.array(*[F.lit(d) for d in dates])
        if only_before:
            t = F.col("_last")
            tags = F.filter(tags, lambda d: t < d.cast("timestamp_ntz"))
        # One row per order and as-of date it counts for, after the join and the
        # per-order reduction, so the join input is not multiplied by the dates.
        tagged = per_order.withColumn("as_of", F.explode(tags))
    per_user = tagged.groupBy("as_of", user).agg(
        F.max("_last").alias("_last"), F.count(F.lit(1)).alias("freq"),
        F.sum("_rev").cast("decimal(28,4)").alias("money"))
    max_day = calendar_day("_last")
    return per_user.select("as_of", user, max_day.alias("max_ord_date"),
                           days_between(F.col("as_of"), max_day).alias("recency"),
                           "freq", "money")


def band_grade(value: Column, bands: Sequence[Band]) -> Column:
    """The grade of the band holding ``value`` (both ends inclusive), else NULL."""
    expr = None
    for b in bands:
        cond = value.between(F.lit(b.low), F.lit(b.high))
        expr = F.when(cond, F.lit(b.grade)) if expr is None else expr.when(cond, F.lit(b.grade))
    return expr


def rfm_grades(metrics: DataFrame, bands: GradeBands = DEFAULT_BANDS) -> DataFrame:
    """Add ``recency_grade, freq_grade, money_grade`` to RFM metrics.

    Decimal bounds are compared exactly, so money 49.9995 lies in no band and is NULL.
    """
    return metrics.withColumns({
        "recency_grade": band_grade(F.col("recency"), bands.recency),
        "freq_grade": band_grade(F.col("freq"), bands.frequency),
        "money_grade": band_grade(F.col("money"), bands.money),
    })


#: Rows of a band table at most; every value is compared with each of them.
MOST_BANDS = 1_000


def attach_band(df: DataFrame, value: str, bands: DataFrame, low: str, high: str,
                grade: str = "grade", out: str = "band") -> DataFrame:
    """Left range join: attach the grade of the band row with ``low <= value <= high``.

    The band table is a handful of rows, so it is broadcast and the join runs as a nested
    loop over those rows inside each task, without a shuffle.  Over ``MOST_BANDS`` rows are an
    error.  Rows in no band keep a NULL grade.
    """
    if bands.limit(MOST_BANDS + 1).count() > MOST_BANDS:
        raise ValueError(f"a band table has at most {MOST_BANDS} rows")
    b = F.broadcast(bands.select(F.col(grade).alias(out), F.col(low).alias("_lo"),
                                 F.col(high).alias("_hi")))
    return (df.join(b, F.col(value).between(F.col("_lo"), F.col("_hi")), "left")
            .drop("_lo", "_hi"))


def rule_condition(rule: tuple) -> Column:
    """The condition of one overall-grade rule; a NULL grade never matches."""
    _, rec, freq, money = rule
    parts = []
    for col, allowed in (("recency_grade", rec), ("freq_grade", freq), ("money_grade", money)):
        if allowed is not None:
            parts.append(F.col(col).isin(*list(allowed)))
    cond = parts[0]
    for p in parts[1:]:
        cond = cond & p
    return cond


def total_grade(graded: DataFrame, rules: Sequence[tuple] = DEFAULT_RULES,
                default: str = DEFAULT_GRADE) -> DataFrame:
    """Add ``total_grade`` from ordered rules over the three grades (first match wins)."""
    expr = None
    for rule in rules:
        cond = rule_condition(rule)
        expr = F.when(cond, F.lit(rule[0])) if expr is None else expr.when(cond, F.lit(rule[0]))
    return graded.withColumn("total_grade", expr.otherwise(F.lit(default)))


def segment_label(prefix: str = SEGMENT_PREFIX) -> Column:
    """``prefix`` followed by the three grades; NULL when any grade is NULL."""
    return F.concat(F.lit(prefix), F.col("recency_grade"), F.col("freq_grade"), F.col("money_grade"))


def rfm_segments(graded: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Users per overall grade and segment label, sorted by grade.

    Users with a NULL grade are kept in one ``(C, NULL)`` group.  ``keys`` adds leading
    grouping columns, such as an as-of date.
    Output: ``*keys, total_grade, rfm_gubun, grade_cnt``.
    """
    return (graded.groupBy(*keys, "total_grade", segment_label().alias("rfm_gubun"))
            .agg(F.count(F.lit(1)).alias("grade_cnt"))
            .orderBy(*[F.col(k).asc_nulls_last() for k in keys], F.col("total_grade").asc_nulls_last()))


def grade_migration(graded: DataFrame, before, after, user: str = "user_id") -> DataFrame:
    """Users per (overall grade as of ``before``, overall grade as of ``after``).

    ``graded`` has a row per user and as-of date.  Every user graded at the later date is
    counted; ``from_grade`` is NULL for users not graded at the earlier date.
    """
    def grade_at(day):
        return F.max(F.when(F.col("as_of") == date_lit(day), F.col("total_grade")))

    return (graded.groupBy(user).agg(grade_at(before).alias("from_grade"), grade_at(after).alias("to_grade"))
            .where(F.col("to_grade").isNotNull())
            .groupBy("from_grade", "to_grade").agg(F.count(F.lit(1)).alias("users")))


def kmeans_segments(metrics: DataFrame, k: int = 4, seed: int = 7, user: str = "user_id",
                    max_iter: int = 40) -> DataFrame:
    """Cluster users on standardised recency, frequency and money with k-means.

    Money without any priced line counts as 0.  Features are standardised (mean 0,
    unit variance) so that money does not dominate.  Training and assignment run in
    Spark MLlib, distributed over the users; the feature table is written once below
    ``spark.checkpoint.dir`` first.
    Output: ``<user>, recency, freq, money, segment`` (0 to k-1).
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    # Fitting reads the features several times (scaler, k-means, assignment); they are
    # written once so the metrics are not recomputed from the order tables each time.
    feats = write_and_read_back(metrics.select(
        user, "recency", "freq", "money",
        F.col("recency").cast("double").alias("_r"),
        F.col("freq").cast("double").alias("_f"),
        F.coalesce(F.col("money"), F.lit(0)).cast("double").alias("_m")), "kmeans-features")
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
        KMeans(featuresCol="_x", predictionCol="segment", k=k, seed=seed, maxIter=max_iter),
    ])
    model = pipeline.fit(feats)
    return model.transform(feats).select(user, "recency", "freq", "money",
                                         F.col("segment").cast("int"))



def band_fit(metrics: DataFrame, bands: GradeBands = DEFAULT_BANDS) -> DataFrame:
    """Where each metric's values fall against the bands: users per metric and position.

    Positions are the grade of the band holding the value, ``below`` the lowest band,
    ``above`` the highest, ``between`` two bands, or ``missing`` for NULL.  Many users
    outside every band mean the bands no longer fit the data.
    Output: ``metric, position, users``.
    """
    def position(value: Column, metric_bands: Sequence[Band]) -> Column:
        lows = min(b.low for b in metric_bands)
        highs = max(b.high for b in metric_bands)
        graded = band_grade(value, metric_bands)
        return (F.when(value.isNull(), F.lit("missing"))
                .when(graded.isNotNull(), graded)
                .when(value < F.lit(lows), F.lit("below"))
                .when(value > F.lit(highs), F.lit("above"))
                .otherwise(F.lit("between")))

    tagged = metrics.select(
        position(F.col("recency"), bands.recency).alias("recency"),
        position(F.col("freq"), bands.frequency).alias("freq"),
        position(F.col("money"), bands.money).alias("money"))
    long = tagged.unpivot([], ["recency", "freq", "money"], "metric", "position")
    return long.groupBy("metric", "position").agg(F.count(F.lit(1)).alias("users"))


def segment_revenue(graded: DataFrame) -> DataFrame:
    """Users, revenue and share of all revenue per overall grade and segment label.

    NULL money counts as no revenue; the share is of the total over all segments (a
    window over the at most 28 segment rows), NULL when that total is zero.
    Output: ``total_grade, rfm_gubun, users, revenue, revenue_pct``.
    """
    per = (graded.groupBy("total_grade", segment_label().alias("rfm_gubun"))
           .agg(F.count(F.lit(1)).alias("users"), F.sum("money").cast("decimal(38,4)").alias("revenue")))
    total = F.sum("revenue").over(Window.partitionBy())
    return per.withColumn("revenue_pct", F.try_divide(F.col("revenue").cast("double") * 100.0,
                                                      total.cast("double")))
