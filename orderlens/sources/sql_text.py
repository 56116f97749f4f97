"""Running analysis SQL given as text.

SQL text is run by Spark in Spark's own dialect, over DataFrames registered as
temporary views under the names the text uses.  Catalyst plans it exactly as it plans
the equivalent DataFrame calls.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

# Line revenue per order month, as analysis SQL over the shop tables.
MONTHLY_SALES_TEXT = """
SELECT trunc(o.order_date, 'MM') AS month_day,
       CAST(sum(l.amount) AS DECIMAL(28,4)) AS sum_amount
FROM shop_orders o
JOIN order_lines l ON o.order_id = l.order_id
GROUP BY trunc(o.order_date, 'MM')
"""


def run_sql(spark: SparkSession, text: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Register ``tables`` as temporary views under their keys and run ``text``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text)
