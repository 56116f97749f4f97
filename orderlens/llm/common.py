"""Small helpers that the corpus operators share."""

from __future__ import annotations

import gc
import os
import re
from collections.abc import Callable, Hashable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: White space between words of the byte-pair vocabulary's pattern (Unicode White_Space).
WHITE_SPACE = "".join(map(chr, [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029,
                                0x202F, 0x205F, 0x3000]))
_SPLIT = re.compile(f"[{WHITE_SPACE}]+")
#: Bytes of texts, sets or pages that a task hands to Python at a time.
BATCH_BYTES = 4 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
#: ``str.split`` also splits at these control characters, which are no white space here.
_CONTROLS = re.compile("[\x1c-\x1f]")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold_of(key: str, folds: int) -> Column:
    """The fold (0 to ``folds`` - 1) of a row: the CRC-32 of its key written as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def tokenizer_file(folder: str | None, name: str) -> str:
    """The text of a tokenizer file; ``folder`` defaults to the environment's TOKENIZER_DIR.

    The driver reads it once; tasks get it with the function that they run.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def bound_batches(spark: SparkSession, most_bytes: int = BATCH_BYTES) -> None:
    """From now on the session hands at most ``most_bytes`` at a time to Python, or one row if that is larger.

    A default batch is bounded by its rows alone, and with long texts or sets fills a task's memory.
    """
    spark.conf.set(_BATCH_SETTING, str(most_bytes))


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Bounds the batches of jobs that run inside, then puts the session's own setting back."""
    before = spark.conf.get(_BATCH_SETTING, None)
    bound_batches(spark)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_BATCH_SETTING)
        else:
            spark.conf.set(_BATCH_SETTING, before)


_kept: dict[Hashable, object] = {}


def keep(key: Hashable, make: Callable[[], object]) -> object:
    """What ``make`` returns, kept in this Python process for later tasks that ask for the same key."""
    if key not in _kept:
        make_room()
        _kept[key] = make()
    return _kept[key]


def make_room() -> None:
    """Drops what tasks of other work left in this Python process, which Spark uses again and again."""
    if _kept:
        _kept.clear()
        gc.collect()
    pa.default_memory_pool().release_unused()


def most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """The rows with the highest ``number``: as many as fit into ``most`` rows with all their ties."""
    sizes = counts.groupBy("number").count().toPandas().sort_values("number", ascending=False)
    fitting = sizes["number"][sizes["count"].cumsum() <= most]
    return counts.where(F.col("number") >= int(fitting.min())) if len(fitting) else counts.limit(0)


def chunks_of(text: str) -> list[str]:
    """The runs of a text between white space."""
    if _CONTROLS.search(text):
        return [x for x in _SPLIT.split(text) if x]
    return text.split()


class Memo(dict):
    """Values of a function by argument, for the most recent ``size`` to 2 * ``size`` arguments.

    ``map(memo.__getitem__, keys)`` looks up known keys without running Python code.
    """

    def __init__(self, make: Callable[[Hashable], object], size: int = 400_000):
        super().__init__()
        self.make, self.size, self.older = make, size, {}

    def forget(self) -> None:
        """Drops the arguments that were not asked for lately, so that an idle worker holds less."""
        self.older = {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value
