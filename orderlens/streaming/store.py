"""Result tables kept in a shared folder and updated in place, one commit per batch.

Without a table format such as Delta Lake on the class path, an in-place update is a
new immutable version of the table written next to the old one, made visible by a
commit marker written last.  A crash between the two leaves an unreferenced version
that readers never see; a batch whose id is already committed is skipped, so replaying
a batch after a failure changes nothing.

Layout under ``root``::

    <table>/<seq>-<id>/   Parquet data of one version (or appended part) of a table
    _commits/<seq>.json   one small JSON file per commit, written through the Hadoop
                          FileSystem API; readers list the names and open the newest

A commit records the batch id, the version folders that make up each table, and any
small notes (such as the latest arrival time seen).  Tables are either replaced (one
folder per version) or appended to (the table is the union of its parts; once it has
``max_parts`` parts the next append rewrites them as one).  Upserted tables are stored in
hash buckets of their keys (by default one for each shuffle partition), so that reading a few keys
opens only their buckets.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Commit number of an upserted row version.
SEQ = "_commit_seq"
# Part and hash bucket of an upserted row, both named by its folders.
PART, BUCKET = "_part", "_bucket"


class TableStore:
    """A set of result tables committed together, batch by batch."""

    def __init__(self, spark: SparkSession, root: str, max_parts: int = 32, buckets: int | None = None):
        self.spark = spark
        self.max_parts = max_parts
        self.new_buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.root = root.rstrip("/")
        self._last: dict | None = None
        self._loaded = False

    @property
    def commits_dir(self) -> str:
        return f"{self.root}/_commits"

    def last_commit(self) -> dict | None:
        """The newest commit, or None before the first one."""
        if not self._loaded:
            self._last = self._read_last_commit()
            self._loaded = True
        return self._last

    @property
    def buckets(self) -> int:
        """Buckets of upserted tables; a store keeps the number that it began with."""
        return (self.last_commit() or {}).get("buckets", self.new_buckets)

    def _bucket(self, keys: Sequence[str]) -> Column:
        return F.pmod(F.xxhash64(*keys), F.lit(self.buckets)).cast("int")

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.commits_dir)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def _read_last_commit(self) -> dict | None:
        fs, folder = self._fs()
        if not fs.exists(folder):
            return None
        names = [st.getPath().getName() for st in fs.listStatus(folder)]
        markers = sorted(n for n in names if n.endswith(".json") and n[:-5].isdigit())
        if not markers:
            return None
        jvm = self.spark.sparkContext._jvm
        stream = fs.open(jvm.org.apache.hadoop.fs.Path(folder, markers[-1]))
        try:
            text = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return json.loads(text)

    def _write_marker(self, marker: dict) -> None:
        """Create ``_commits/<seq>.json``; creation fails if another writer got there first."""
        fs, folder = self._fs()
        jvm = self.spark.sparkContext._jvm
        out = fs.create(jvm.org.apache.hadoop.fs.Path(folder, f"{marker['seq']:020d}.json"), False)
        try:
            out.write(bytearray(json.dumps(marker).encode("utf-8")))
        finally:
            out.close()

    def last_batch(self):
        """Id of the newest committed batch, or None."""
        c = self.last_commit()
        return None if c is None else c["batch"]

    def notes(self) -> dict:
        c = self.last_commit()
        return {} if c is None else c.get("notes", {})

    def read(self, table: str, schema: str) -> DataFrame:
        """The committed content of ``table`` (empty with ``schema`` before any commit)."""
        c = self.last_commit()
        parts = [] if c is None else c["tables"].get(table, [])
        if not parts:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.root}/{table}/{p}" for p in parts])

    def read_latest(self, table: str, schema: str, keys: Sequence[str],
                    only: DataFrame | None = None) -> DataFrame:
        """The newest version of every key of an upserted table (see :meth:`commit`).

        ``only`` (a DataFrame of key values) limits the result to those keys; only their
        buckets are read.
        """
        log = self._log(table, schema)
        if only is not None:
            only = only.select(*keys).distinct()
            touched = [r[0] for r in only.select(self._bucket(keys)).distinct().collect()]
            log = log.where(F.col(BUCKET).isin(touched)).join(only, list(keys), "left_semi")
        return self._newest(log, keys).drop(SEQ, BUCKET)

    def _log(self, table: str, schema: str) -> DataFrame:
        """All stored versions of an upserted table's rows."""
        parts = (self.last_commit() or {"tables": {}})["tables"].get(table, [])
        schema = f"{schema}, {SEQ} bigint, {PART} string, {BUCKET} int"
        if not parts:
            return self.spark.createDataFrame([], schema).drop(PART)
        base = f"{self.root}/{table}"
        return self.spark.read.schema(schema).option("basePath", base).parquet(*[f"{base}/{p}" for p in parts]).drop(PART)

    @staticmethod
    def _newest(log: DataFrame, keys: Sequence[str]) -> DataFrame:
        newest = F.max(SEQ).over(Window.partitionBy(*keys))
        return log.withColumn("_newest", newest).where(F.col(SEQ) == F.col("_newest")).drop("_newest")

    def commit(self, batch, replace: Mapping[str, DataFrame] | None = None,
               append: Mapping[str, DataFrame] | None = None, notes: Mapping | None = None,
               upsert: Mapping[str, tuple[DataFrame, Sequence[str]]] | None = None) -> bool:
        """Write new table versions, then the commit marker.  Returns False (and writes
        nothing) when ``batch`` is not newer than the last committed batch.

        ``replace`` tables get a new full version, ``append`` tables a new part.
        ``upsert`` maps a table to ``(rows, keys)``: the rows replace every earlier row of
        their keys, but only they are written -- tagged with the commit number -- so a
        batch touching few keys writes little; :meth:`read_latest` resolves the versions
        and compaction drops the superseded ones.
        """
        last = self.last_commit()
        if last is not None and batch <= last["batch"]:
            return False
        seq = 1 if last is None else last["seq"] + 1
        # A fresh name per attempt: an unreferenced folder of a crashed attempt is left alone.
        name = f"{seq:08d}-{uuid.uuid4().hex[:12]}"
        tables = {} if last is None else {k: list(v) for k, v in last["tables"].items()}
        for table, df in (replace or {}).items():
            df.write.mode("errorifexists").parquet(f"{self.root}/{table}/{name}")
            tables[table] = [name]
        for table, df in (append or {}).items():
            parts = tables.get(table, [])
            if len(parts) >= self.max_parts:
                # Compact: the old parts and the new rows become one version.
                old = self.spark.read.schema(df.schema).parquet(*[f"{self.root}/{table}/{p}" for p in parts])
                df, parts = old.unionByName(df), []
            df.write.mode("errorifexists").parquet(f"{self.root}/{table}/{name}")
            tables[table] = parts + [name]
        for table, (df, keys) in (upsert or {}).items():
            parts = tables.get(table, [])
            rows = df.withColumn(SEQ, F.lit(seq).cast("bigint")).withColumn(BUCKET, self._bucket(keys))
            if len(parts) >= self.max_parts:
                # Compact: keep only the newest version of each key, plus the new rows.
                schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)
                current = self._newest(self._log(table, schema), keys)
                current = current.join(df.select(*keys).distinct(), list(keys), "left_anti")
                rows, parts = current.unionByName(rows), []
            part = f"{PART}={name}"
            rows.repartition(BUCKET).write.mode("errorifexists").partitionBy(BUCKET).parquet(f"{self.root}/{table}/{part}")
            tables[table] = parts + [part]
        self._publish({"seq": seq, "batch": batch, "tables": tables, "notes": dict(notes or {})})
        return True

    def commit_versions(self, table: str, versions: DataFrame, by: str, batches: Sequence[str]) -> int:
        """Replace ``table`` once for each of ``batches``, in order; returns how many were committed.

        ``versions`` holds the whole table after every batch, told apart by the column
        ``by`` (a batch id as text, or a date).  All are written in one job, then committed
        one by one, so a run that stops in between leaves the table of the last committed
        batch.  A batch without rows leaves the table empty.
        """
        name = f"{uuid.uuid4().hex[:12]}-versions"
        folder = f"{self.root}/{table}/{name}"
        tasks = min(len(batches), int(self.spark.conf.get("spark.sql.shuffle.partitions")))
        (versions.withColumn("batch", F.col(by).cast("string")).drop(*{by} - {"batch"})
         .repartition(tasks, "batch").write.mode("errorifexists").partitionBy("batch").parquet(folder))
        fs, _ = self._fs()
        jvm = self.spark.sparkContext._jvm
        written = {st.getPath().getName() for st in fs.listStatus(jvm.org.apache.hadoop.fs.Path(folder))}
        last = self.last_commit() or {"seq": 0, "tables": {}}
        for seq, batch in enumerate(batches, last["seq"] + 1):
            part = f"batch={batch}"
            tables = last["tables"] | {table: [f"{name}/{part}"] if part in written else []}
            self._publish({"seq": seq, "batch": batch, "tables": tables, "notes": last.get("notes", {})})
        return len(batches)

    def commit_split(self, batch, rows: DataFrame, by: str, tables: Sequence[str], notes: Mapping | None = None) -> None:
        """Replace several tables at once by the rows that name them in the column ``by``.

        The rows are computed once and written by one job; all tables change together with the
        commit marker.  A table that no row names becomes empty.
        """
        name = f"{uuid.uuid4().hex[:12]}-split"
        folder = f"{self.root}/{name}"
        rows.write.mode("errorifexists").partitionBy(by).parquet(folder)
        fs, _ = self._fs()
        jvm = self.spark.sparkContext._jvm
        written = {st.getPath().getName() for st in fs.listStatus(jvm.org.apache.hadoop.fs.Path(folder))}
        last = self.last_commit() or {"seq": 0, "tables": {}}
        parts = {t: [f"../{name}/{by}={t}"] if f"{by}={t}" in written else [] for t in tables}
        self._publish({"seq": last["seq"] + 1, "batch": batch, "tables": last["tables"] | parts, "notes": dict(notes or {})})

    def _publish(self, marker: dict) -> None:
        marker = marker | {"buckets": self.buckets}
        self._write_marker(marker)
        self._last, self._loaded = marker, True
