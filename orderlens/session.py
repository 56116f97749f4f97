"""Spark session helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Rows that one task groups in memory.
ROWS_PER_TASK = 1_000_000


def build_session(master: str | None = None, app_name: str = "orderlens",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the analyses assume.

    ``master`` is left to ``spark-submit`` (or the cluster's defaults) when not given;
    only with no master configured anywhere does it fall back to ``local[*]``.
    ``shuffle_partitions`` likewise keeps the cluster's setting unless given; size it
    to the shuffled data (about 128-256 MB per partition), adaptive execution then
    coalesces small partitions and splits skewed ones at run time.  The session time
    zone is pinned to UTC so that casts of the time-zone-less order timestamps never
    shift a day.
    """
    from pyspark import SparkConf

    builder = SparkSession.builder.appName(app_name)
    if master is not None:
        builder = builder.master(master)
    elif SparkConf().get("spark.master", None) is None:
        builder = builder.master("local[*]")
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_checkpoint_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that keep state between runs (stream checkpoints, stored result tables) put it
    below this folder, which the cluster must expose to every executor.  It is read from
    the session and never invented here.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; stateful jobs need a shared folder")
    return path.rstrip("/")


def tasks_for(rows: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> int | None:
    """Tasks to deal ``rows`` to, so that none holds many more than ``rows_per_task`` of them.

    None as long as the session's number of shuffle partitions does: then Spark may also choose fewer.
    """
    tasks = -(-rows.count() // rows_per_task)
    return tasks if tasks > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def deal(df: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """Rows with equal ``keys`` in one task, in ``tasks`` tasks (see :func:`tasks_for`)."""
    return df.repartition(*keys) if tasks is None else df.repartition(tasks, *keys)


def write_and_read_back(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a new folder below ``spark.checkpoint.dir`` and read it back.

    Cuts the lineage after one computation: later readers of the result, however many,
    read the written files instead of recomputing ``df``, and a lost executor does not
    force a recomputation.  The folder name is unique to this call.
    """
    import uuid

    spark = df.sparkSession
    path = f"{shared_checkpoint_dir(spark)}/tables/{label}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
