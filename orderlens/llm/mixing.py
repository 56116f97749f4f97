"""Mixing of document sources to target weights.

Each source gets a share of all words by its weight, but never more than a few times its own
words.  A share is taken in whole documents: every document as often as fits, and once more
those whose hash lies below a threshold.  A document that is taken n times is thus also taken
n - 1 times, and a smaller budget takes a part of what a larger one takes.

The threshold comes from a histogram of words by source and hash bucket.  The bucket in which
the budget ends is divided again until one document is left in it, so documents are never
sorted and a source of any size is summed up where its documents lie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.common import read_table
from orderlens.operators.sales import bounded_broadcast
from orderlens.session import write_and_read_back

#: Weights of the sources in the order of their names, repeated from the start as needed.
WEIGHTS = (1, 2, 3)
#: How often a document can be taken at most.
MOST_TIMES = 3
#: Bits of a document's hash, and bits that each histogram tells apart.
HASH_BITS, BUCKET_BITS = 60, 10
#: Sources whose budgets are sent to all tasks; more are joined.
SENT_SOURCES = 100_000

_SPACE = r"[ \t-\r]*"


def sized_documents(docs: DataFrame) -> DataFrame:
    """doc_id, source, size (words between ASCII white space) and the hash that decides on a document."""
    words = F.length(F.regexp_replace("text", rf"{_SPACE}[^ \t-\r]+{_SPACE}", "w")).cast("long")
    size = F.when(F.col("text").rlike(r"[^ \t-\r]"), words).otherwise(F.lit(0))
    key = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - HASH_BITS)
    return docs.select("doc_id", "source", size.alias("size"), key.alias("key"))


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_times: int = MOST_TIMES) -> DataFrame:
    """source, source_size and target: the words that each source gives.

    All words are shared by weight.  What a source can't give goes to the others by weight:
    with sources in the order in which they run out, the share of a unit of weight is the
    highest that any of them would set as the first not to run out.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("limit", F.col("source").asc_nulls_last())
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    later = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    every = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    most = most_times * F.col("source_size")
    return (sized.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("weight", weight).withColumn("limit", most / F.col("weight"))
            .withColumn("rest", F.sum("source_size").over(every) - F.coalesce(F.sum(most).over(earlier), F.lit(0)))
            .withColumn("unit", F.col("rest") / F.sum("weight").over(later))
            .select("source", "source_size",
                    F.least(most.cast("double"), F.col("weight") * F.max("unit").over(every)).alias("target")))


def hash_thresholds(sized: DataFrame, budgets: DataFrame) -> DataFrame:
    """source and threshold: documents with a smaller hash have nearly ``budget`` words together.

    ``budgets`` (source, budget) are smaller than their source.  The document in which a budget
    ends is taken if that comes nearer.
    """
    state = budgets.where("budget > 0").select("source", "budget", F.lit(0).cast("long").alias("low"))
    below = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    for shift in range(HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        ends = bounded_broadcast(state.select(F.col("source").alias("name"), "budget", "low"), SENT_SOURCES)
        bucket = F.shiftright(F.col("key") - F.col("low"), shift)
        sums = (sized.join(ends, F.col("source").eqNullSafe(F.col("name")))
                .where((F.col("key") >= F.col("low")) & (bucket < 1 << BUCKET_BITS))
                .groupBy("source", "budget", "low", bucket.alias("bucket"))
                .agg(F.sum("size").alias("words"), F.min("key").alias("first"), F.max("key").alias("last")))
        state = write_and_read_back(
            sums.withColumn("budget", F.col("budget") - F.coalesce(F.sum("words").over(below), F.lit(0)))
            .where("budget >= 0 and budget < words")
            .select("source", "budget", (F.col("low") + F.shiftleft("bucket", shift)).alias("low"), "words", "first", "last"),
            "mix-thresholds")
        if state.where("first < last").isEmpty():
            break
    return state.select("source", F.when(2 * F.col("budget") >= F.col("words"), F.col("last") + 1)
                        .otherwise(F.col("first")).alias("threshold"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_times: int = MOST_TIMES) -> DataFrame:
    """Says how much of each document (``doc_id``, ``text``, ``source``) goes into the mix.

    Returns a row per document: doc_id, size, source_size, target (its source's words in the
    mix) and taken (its own, a multiple of its size).  A source's taken words miss its target by
    no more than half a document.  A null, empty or blank text has no words; documents without
    a source are a source; rows that repeat a doc_id are taken equally often; the same
    documents are always taken alike; other columns are left out.
    """
    sized = write_and_read_back(sized_documents(docs), "document-sizes")
    goal = F.round("target").cast("long")
    targets = write_and_read_back(
        source_targets(sized, weights, most_times)
        .withColumn("times", F.when(F.col("source_size") > 0, F.floor(goal / F.col("source_size"))).otherwise(F.lit(0)))
        .withColumn("budget", goal - F.col("times") * F.col("source_size")), "mix-targets")
    ends = hash_thresholds(sized, targets).withColumnRenamed("source", "name")
    plan = (targets.join(ends, F.col("source").eqNullSafe(F.col("name")), "left")
            .select(F.col("source").alias("name"), "source_size", "target", "times", "threshold"))
    again = F.coalesce((F.col("key") < F.col("threshold")).cast("long"), F.lit(0))
    return (sized.join(bounded_broadcast(plan, SENT_SOURCES), F.col("source").eqNullSafe(F.col("name")))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * (F.col("times") + again)).alias("taken")))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents mixed so that sources weigh 1, 2 and 3 in turn."""
    return mix_sources(read_table(spark, data_dir, "documents"))
