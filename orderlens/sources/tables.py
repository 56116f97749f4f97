"""Typed readers for the order tables.

Every table is read with a declared schema instead of an inferred one, so a file with a
drifted column type fails at read time rather than producing silently different sums.
Readers return the raw rows: nothing is trimmed, recased, de-duplicated or filtered.
Columns are pruned and filters pushed into the Parquet scan by Catalyst when the
analyses select only what they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared schemas of the two order systems (the wholesale shop and the web store).
SCHEMAS: dict[str, str] = {
    "categories": "category_id BIGINT, category_name STRING, description STRING",
    "products": (
        "product_id BIGINT, product_name STRING, category_id BIGINT, brand STRING, "
        "list_price DECIMAL(18,4), launch_date DATE, discontinued BOOLEAN"
    ),
    "shop_customers": (
        "customer_id STRING, company_name STRING, contact_name STRING, city STRING, "
        "country STRING, signup_date DATE"
    ),
    "shop_orders": (
        "order_id BIGINT, customer_id STRING, employee_id BIGINT, order_date DATE, "
        "required_date DATE, shipped_date DATE, ship_via BIGINT, freight DECIMAL(18,4), "
        "ship_to STRUCT<address: STRING, city: STRING, postal_code: STRING, country: STRING>, "
        "notes STRING, loaded_at TIMESTAMP_NTZ"
    ),
    "order_lines": (
        "order_id BIGINT, line_no INT, product_id BIGINT, unit_price DECIMAL(18,4), "
        "quantity INT, discount DECIMAL(6,4), amount DECIMAL(18,4)"
    ),
    "web_orders": (
        "order_id BIGINT, user_id BIGINT, order_time TIMESTAMP_NTZ, order_status STRING, "
        "session_id STRING, device STRING, ingested_at TIMESTAMP_NTZ"
    ),
    "web_order_lines": (
        "order_id BIGINT, line_no INT, product_id BIGINT, prod_quantity INT, "
        "prod_revenue DECIMAL(18,4)"
    ),
}

# Columns every shop analysis works from.
CANONICAL_ORDER_COLUMNS = ("order_id", "customer_id", "order_date")


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder holding one ``<name>.parquet`` per table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table by path with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_catalog_table(spark: SparkSession, name: str, kind: str | None = None) -> DataFrame:
    """Read a table registered in the session catalog, cast to its declared schema.

    ``kind`` names the declared schema (``shop_orders``, ``order_lines``, ...); by
    default it is the table's own name.  Casts to the type a column already has are
    dropped by the optimizer, so a bucketed table keeps its partitioning.
    """
    df = spark.table(name)
    schema = spark.createDataFrame([], SCHEMAS[kind or name.split(".")[-1]]).schema
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def scan_shop_orders(orders: DataFrame) -> DataFrame:
    """Project shop order headers to the canonical ``order_id, customer_id, order_date``."""
    return orders.select(*CANONICAL_ORDER_COLUMNS)


class OrderTables:
    """Lazy accessors for the tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)

    def register_views(self, names=None) -> None:
        """Register the tables as temporary views under their own names."""
        for name in names or SCHEMAS:
            read_table(self.spark, self.data_dir, name).createOrReplaceTempView(name)


def save_bucketed(df: DataFrame, table: str, key: str = "order_id", buckets: int = 64) -> None:
    """Save ``df`` as a catalog table bucketed and sorted by ``key``.

    Order headers and order lines saved with the same key and bucket count are
    co-partitioned: read back with :func:`read_catalog_table`, the per-order line totals
    and the order-to-line join run without a shuffle.  Choose ``buckets`` so that one
    bucket of the larger table is a few hundred megabytes.
    """
    (df.write.mode("errorifexists").bucketBy(buckets, key).sortBy(key)
     .format("parquet").saveAsTable(table))


def save_partitioned(df: DataFrame, path: str, column: str = "order_date",
                     files_per_value: int = 8) -> None:
    """Write ``df`` to ``path`` partitioned by ``column`` (one folder per value).

    Read back with :func:`read_table` (the declared schema includes the column), date
    filters of the analyses prune whole partitions before any file is opened.  Each
    value's rows are spread over ``files_per_value`` writer tasks by a hash of the whole
    row -- deterministic, so a retried task writes the same rows -- which bounds both the
    rows per task of a busy day and the number of files per partition.
    """
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(files_per_value))
    (df.repartition(F.col(column), spread).write.mode("errorifexists")
     .partitionBy(column).parquet(path))
