"""What lies behind the months of a category: drivers, season, trend, outlook and odd days.

Everything here starts from revenue per category and month or day, a table bounded by the
calendar, so windows per category are small whatever the number of orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.dates import as_date, date_lit, month_index
from orderlens.operators.sales import DIMENSION_BROADCAST_ROWS, MONEY, bounded_broadcast, category_lookup

# Normal quantile beyond which a trend is taken as real (two-sided, 5 %).
TREND_LIMIT = 1.96


def change_drivers(orders: DataFrame, lines: DataFrame, products: DataFrame, categories: DataFrame,
                   old_year: int, new_year: int, max_rows: int = DIMENSION_BROADCAST_ROWS) -> DataFrame:
    """Splits each category's change in revenue between two years into three effects.

    A product sold in both years has a volume effect (more or fewer pieces at the old price)
    and a price effect (the new pieces at the change in price); any other product's revenue is
    a range effect.  Lines are totalled per product and year before products meet categories.
    Lines without an amount don't count.
    Output: ``category_name, amount_<old>, amount_<new>, volume_effect, price_effect, range_effect``.
    """
    heads = (orders.where(F.col("order_date").between(date_lit(f"{old_year}-01-01"), date_lit(f"{old_year}-12-31"))
                          | F.col("order_date").between(date_lit(f"{new_year}-01-01"), date_lit(f"{new_year}-12-31")))
             .select("order_id", (F.year("order_date") == new_year).alias("_new")))
    sold = lines.where("amount is not null").select("order_id", "product_id", "quantity", "amount")

    def total(value: str, new: bool):
        return F.coalesce(F.sum(F.when(F.col("_new") == new, F.col(value))), F.lit(0))

    per = heads.join(sold, "order_id").groupBy("product_id").agg(
        total("quantity", False).alias("q0"), total("amount", False).alias("r0"),
        total("quantity", True).alias("q1"), total("amount", True).alias("r1"))
    both = (F.col("q0") > 0) & (F.col("q1") > 0)
    old_price = F.col("r0").cast("double") / F.col("q0")
    at_old_price = F.when(both, F.col("q1") * old_price)
    effects = {"volume_effect": at_old_price - F.col("r0"), "price_effect": F.col("r1") - at_old_price,
               "range_effect": F.when(~both, (F.col("r1") - F.col("r0")).cast("double"))}
    lookup = bounded_broadcast(category_lookup(products, categories), max_rows)
    return (per.withColumns(effects).join(lookup, "product_id").groupBy("category_name")
            .agg(F.sum("r0").cast("decimal(38,4)").alias(f"amount_{old_year}"),
                 F.sum("r1").cast("decimal(38,4)").alias(f"amount_{new_year}"),
                 *[F.coalesce(F.sum(name), F.lit(0.0)).alias(name) for name in effects]))


def seasonality(monthly: DataFrame) -> DataFrame:
    """How far each calendar month lies above or below a category's own trend, in percent.

    The trend of a month is the mean of a year around it: thirteen months, the outer two
    weighing half, months without sales counting as 0.  Only months with a whole such year
    inside the category's history count.
    ``monthly`` has ``category_name, month_day, sum_amount``.
    Output: ``category_name, month_no, years, season_index`` (100 is on trend).
    """
    at = month_index("month_day")
    own = Window.partitionBy("category_name")
    near = own.orderBy("_at")
    twice = sum(F.sum("sum_amount").over(near.rangeBetween(-n, n)) for n in (5, 6))
    placed = monthly.withColumn("_at", at).withColumns({
        "_trend": twice.cast("double") / 24, "_first": F.min("_at").over(own), "_last": F.max("_at").over(own)})
    return (placed.where("_trend <> 0 and _at - _first >= 6 and _last - _at >= 6")
            .groupBy("category_name", F.month("month_day").alias("month_no"))
            .agg(F.count(F.lit(1)).alias("years"),
                 (100 * F.avg(F.col("sum_amount").cast("double") / F.col("_trend"))).alias("season_index")))


def seasonal_trend(monthly: DataFrame, limit: float = TREND_LIMIT) -> DataFrame:
    """Whether a category's revenue rises or falls over the years, whatever the season.

    Every month is compared only with the same month of other years (Kendall's rank test, by
    season).  ``score`` counts rises less falls, ``z`` puts it in units of chance; equal
    revenues lower what chance can do.
    ``monthly`` has ``category_name, month_day, sum_amount``.
    Output: ``category_name, score, z, trend`` (rising, falling or none).
    """
    rows = monthly.select("category_name", F.month("month_day").alias("_month"), F.year("month_day").alias("_year"), "sum_amount")
    season = Window.partitionBy("category_name", "_month")
    equal = Window.partitionBy("category_name", "_month", "sum_amount")
    earlier = F.collect_list("sum_amount").over(season.orderBy("_year").rowsBetween(Window.unboundedPreceding, -1))
    score = F.aggregate(earlier, F.lit(0).cast("long"), lambda n, x: n + F.signum(F.col("sum_amount") - x).cast("long"))

    def chance(n):
        return n * (n - 1) * (2 * n + 5)

    # Each row carries its share of its season's sum and of its group of equal revenues.
    n, ties = F.count(F.lit(1)).over(season), F.count(F.lit(1)).over(equal)
    per = (rows.select("category_name", score.alias("_score"), (chance(n) / n - chance(ties) / ties).alias("_chance"))
           .groupBy("category_name").agg(F.sum("_score").alias("score"), F.sqrt(F.sum("_chance") / 18).alias("_unit")))
    z = F.when(F.col("score") == 0, F.lit(0.0)).otherwise((F.col("score") - F.signum("score")) / F.col("_unit"))
    trend = F.when(F.col("z") > limit, "rising").when(F.col("z") < -limit, "falling").otherwise("none")
    return per.withColumn("z", z).select("category_name", "score", "z", trend.alias("trend"))


def middle(values):
    """The median of an array column; of an even number, the sum of the middle two times one half."""
    ordered = F.array_sort(values)
    low, high = (F.get(ordered, ((F.size(ordered) - k) / 2).cast("int")) for k in (1, 0))
    return (low + high) * F.lit("0.5").cast("decimal(2,1)")


def forecast(monthly: DataFrame, start, months: int = 3, recent: int = 12) -> DataFrame:
    """Revenue expected of each category in the ``months`` months from ``start`` on.

    It is the median of the last ``recent`` months, or of those since the category's first
    sale; months without sales count as 0.  Single bulk orders make months jump, which misleads
    forecasts from last year's month or from growth but hardly moves a median.  Only months
    before ``start`` are read.
    ``monthly`` has ``category_name, month_day, sum_amount``.
    Output: ``category_name, month_day, forecast_amount``.
    """
    begin = as_date(start)
    ago = begin.year * 12 + begin.month - 1 - month_index("month_day")
    known = monthly.where(F.col("month_day") < date_lit(begin)).groupBy("category_name").agg(
        F.collect_list(F.when(ago <= recent, F.coalesce("sum_amount", F.lit(0)).cast(MONEY))).alias("_sold"),
        F.least(F.max(ago), F.lit(recent)).alias("_months"))
    empty = F.array_repeat(F.lit(0).cast(MONEY), F.col("_months") - F.size("_sold"))
    ahead = F.explode(F.sequence(F.lit(0), F.lit(months - 1)))
    return (known.select("category_name", middle(F.concat("_sold", empty)).cast("double").alias("forecast_amount"), ahead.alias("_ahead"))
            .select("category_name", F.add_months(date_lit(begin), F.col("_ahead")).alias("month_day"), "forecast_amount"))


def unusual_days(daily: DataFrame, surge: int = 2, drop: int = 2) -> DataFrame:
    """Days on which a category sold at least ``surge`` times, or at most 1 / ``drop``, of what is usual.

    Usual is the median of the same weekday in the four weeks before and after, as far as they
    lie between the category's first and last day with sales; days without sales count as 0.
    Compared in decimals, without rounding.
    ``daily`` has ``category_name, order_date, revenue``.
    Output: ``category_name, order_date, revenue, usual_revenue, kind`` (surge or drop).
    """
    span = daily.groupBy("category_name").agg(F.min("order_date").alias("_first"), F.max("order_date").alias("_last"))
    days = span.select("category_name", F.explode(F.sequence("_first", "_last")).alias("order_date"))
    filled = (days.join(daily, ["category_name", "order_date"], "left")
              .withColumn("revenue", F.coalesce("revenue", F.lit(0)).cast(MONEY)))
    weekday = Window.partitionBy("category_name", F.dayofweek("order_date")).orderBy("order_date")
    around = F.concat(*[F.collect_list("revenue").over(weekday.rowsBetween(*ends)) for ends in ((-4, -1), (1, 4))])
    kind = (F.when(F.col("revenue") >= surge * F.col("usual_revenue"), "surge")
            .when(F.col("revenue") * drop <= F.col("usual_revenue"), "drop"))
    return (filled.withColumn("_around", around).withColumn("usual_revenue", middle(F.col("_around")).cast("decimal(30,5)")).where("usual_revenue > 0")
            .select("category_name", "order_date", "revenue", "usual_revenue", kind.alias("kind")).where("kind is not null"))
