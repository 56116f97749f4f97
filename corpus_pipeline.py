"""Document pipeline: keeps readable, civil and distinct documents and packs them for training.

Each stage takes the documents that the one before it kept and returns those that it keeps,
with the same columns; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.bpe import VOCABULARY
from orderlens.llm.common import bound_batches, read_table, tokenizer_file
from orderlens.llm.language import UNDETERMINED, language_of, learn_languages
from orderlens.llm.packing import pack_documents
from orderlens.llm.shingles import SENT_IDS, similar_groups
from orderlens.llm.toxicity import THRESHOLD, learn_toxicity, toxicity_of, training_rows
from orderlens.operators.sales import bounded_broadcast
from orderlens.session import write_and_read_back

#: A document goes if no language is at least this likely.
LEAST_LANGUAGE_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without letters and those that no known language fits best.

    If no document names its language, only those without letters go.
    """
    bound_batches(spark)
    model = learn_languages(docs)
    if not model.languages:
        return docs.where(F.coalesce("text", F.lit("")).rlike(r"\p{L}"))
    guess = docs.select("*", language_of(spark, F.col("text"), model).alias("_guess"))
    known = (F.col("_guess.lang_pred") != UNDETERMINED) & (F.col("_guess.score") >= LEAST_LANGUAGE_SCORE)
    return guess.where(known).drop("_guess")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops toxic documents, learning from the labels of those that are left."""
    bound_batches(spark)
    model = learn_toxicity(training_rows(docs, read_table(spark, sf_dir, "labels")))
    return docs.select("*", toxicity_of(spark, F.col("text"), model).alias("_toxicity")).where(
        F.col("_toxicity") < THRESHOLD).drop("_toxicity")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the least id of each group of near copies.

    Rows are told apart by a number of their own, so repeated ids neither keep nor drop more.
    """
    bound_batches(spark)
    rows = write_and_read_back(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    groups = similar_groups(rows.select(F.col("_row").alias("doc_id"), "text")).select(
        F.col("doc_id").alias("_row"), "component_id")
    placed = write_and_read_back(groups.join(rows.select("_row", "doc_id"), "_row"), "document-groups")
    kept = placed.groupBy("component_id").agg(F.min(F.struct("doc_id", "_row"))["_row"].alias("_row"))
    copies = write_and_read_back(placed.select("_row").join(kept, "_row", "left_anti"), "near-copies")
    return rows.join(bounded_broadcast(copies, SENT_IDS), "_row", "left_anti").drop("_row")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs what is left into training sequences."""
    bound_batches(spark)
    return pack_documents(docs, tokenizer_file(None, VOCABULARY))


STAGES = [
    ("language identification", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents in ``sf_dir``; each result is written before the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = write_and_read_back(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
