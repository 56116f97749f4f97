"""Toxicity scores from subword embeddings averaged into a linear softmax.

Every character n-gram of 4 or 5 letters (word edges included) has a small vector.  The
vectors of a passage are averaged and go to a softmax over clean and toxic; vectors and
softmax are trained together.  A misspelt word shares most n-grams with the word it comes
from and so gets a similar vector.  A document is as toxic as its most toxic passage, so a
few words in a long text are not averaged away.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.chars import letter_codes, ngram_slots
from orderlens.llm.common import fold_of, read_table

ORDERS, BITS, DIMENSIONS = (4, 5), 18, 8
#: Characters of a passage; passages start every half of it.
PASSAGE = 40
#: Training texts of each label, at most about, and the characters that each of them may take on average.
TRAINING_TEXTS, TRAINING_CHARACTERS = 2_500, 4_000
THRESHOLD = 0.3
#: An n-gram in fewer training texts keeps a zero vector.
LEAST_TEXTS = 4


@dataclass
class ToxicityModel:
    """What an n-gram adds to a passage's log odds (its vector times the softmax), and their offset."""

    weights: np.ndarray
    offset: float


def _slots(text: str | None) -> Iterator[np.ndarray]:
    """Slots of the n-grams that start at each place of a text: a row for each n-gram length."""
    for codes in letter_codes(text, PASSAGE):
        codes = np.concatenate([codes, np.full(max(ORDERS) - 1, 32, np.uint32)])
        size = len(codes) - max(ORDERS) + 1
        yield np.stack([slots[:size] for slots in ngram_slots(codes, ORDERS, BITS)])


def _passages(values: np.ndarray) -> np.ndarray:
    """Means of ``values`` over each passage; a shorter text is one passage."""
    total = np.concatenate([[0.0], np.cumsum(values, dtype=float)])
    starts = _starts(len(values))
    ends = np.minimum(starts + PASSAGE, len(values))
    return (total[ends] - total[starts]) / np.maximum(ends - starts, PASSAGE // 4)


def _starts(size: int) -> np.ndarray:
    return np.arange(0, max(1, size - PASSAGE // 2), PASSAGE // 2)


def learn_toxicity(rows: pd.DataFrame, epochs: int = 12, rate: float = 3.0, seed: int = 7) -> ToxicityModel:
    """Trains on ``text`` and ``toxic`` (0 or 1) of a bounded sample.

    In each epoch a text is represented by the passage that now scores highest: the one that
    made a toxic text toxic, or the clean passage that looks worst.  With no rows of either
    label every text gets the known label's share as its score.
    """
    rng = np.random.default_rng(seed)
    labels = rows["toxic"].to_numpy(float)
    share = float((labels.sum() + 0.5) / (len(labels) + 1))
    if not 0 < labels.sum() < len(labels):
        return ToxicityModel(np.zeros(1 << BITS, np.float32), float(np.log(share / (1 - share))))
    texts = [np.concatenate(list(_slots(x)), axis=1) for x in rows["text"]]
    holding = np.bincount(np.concatenate([np.unique(x) for x in texts]), minlength=1 << BITS)
    trained = (holding >= LEAST_TEXTS)[:, None]
    vectors = (rng.normal(0, 0.1, (1 << BITS, DIMENSIONS)) * trained).astype(np.float32)
    softmax = rng.normal(0, 0.5, DIMENSIONS).astype(np.float32)  # toxic row less clean row
    offset, seen, seen_softmax = -1.0, np.full(1 << BITS, 0.1, np.float32), 0.1
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for group in np.array_split(order, max(1, len(order) // 64)):
            weights = vectors @ softmax
            step = np.zeros(DIMENSIONS, np.float32)
            slots, pulls = [], []
            for k in group:
                means = _passages(weights[texts[k]].sum(axis=0))
                start = int(np.argmax(means)) * (PASSAGE // 2)
                part = texts[k][:, start : start + PASSAGE]
                size = max(part.shape[1], PASSAGE // 4)
                error = 1 / (1 + np.exp(-(means.max() + offset))) - labels[k]
                step += error * vectors[part.ravel()].sum(axis=0) / size
                offset -= 0.02 * error
                slots.append(part.ravel())
                pulls.append(np.full(part.size, error / size, np.float32))
            own, place = np.unique(np.concatenate(slots), return_inverse=True)
            pull = np.bincount(place, np.concatenate(pulls)).astype(np.float32)
            seen[own] += pull**2
            vectors[own] -= (rate * pull / np.sqrt(seen[own]))[:, None] * trained[own] * softmax
            seen_softmax += float(step @ step)
            softmax -= 0.03 * step / np.sqrt(seen_softmax)
    return ToxicityModel((vectors @ softmax).astype(np.float32), offset)


def training_rows(docs: DataFrame, labels: DataFrame, texts: int = TRAINING_TEXTS) -> pd.DataFrame:
    """About ``texts`` labelled texts of each label, of ``TRAINING_CHARACTERS`` characters on average at most.

    They are chosen by a hash of the document id.  Texts of every length take part; if a label has
    more characters than that, a longer text is chosen less often, in proportion to its length.
    """
    known = (labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
             .join(docs.where("text is not null").select("doc_id", F.length("text").alias("size")), "doc_id"))
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    each = F.lit(0.0)  # characters that one text of the label may take
    for toxic in (0, 1):
        each = F.when(F.col("toxic") == toxic, texts * TRAINING_CHARACTERS / counts.get(toxic, 1)).otherwise(each)
    share = each / F.greatest("size", F.lit(TRAINING_CHARACTERS))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)).select("doc_id", "toxic").distinct()
    # Some thousand ids at most, so only the chosen texts move.
    rows = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
    return rows.select("doc_id", "text", "toxic").toPandas().sort_values("doc_id", ignore_index=True)


def toxicity_of(spark: SparkSession, text: Column, model: ToxicityModel) -> Column:
    """The toxicity (0 to 1) of whole texts; a null or empty text has that of no words at all."""
    sent = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights, offset = sent.value.weights, sent.value.offset
        for batch in batches:
            logs = [max(float(_passages(weights[slots].sum(axis=0)).max()) for slots in _slots(text))
                    for text in batch]
            yield pd.Series(1 / (1 + np.exp(-(np.array(logs, float) + offset))))

    return score.asNondeterministic()(text)


def document_toxicity(spark: SparkSession, data_dir: str, held_out: int = 2, folds: int = 4) -> DataFrame:
    """The toxicity of every document, learned from labels of the folds other than ``held_out``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    own = fold_of("doc_id", folds) == held_out
    model = learn_toxicity(training_rows(docs.where(~own), read_table(spark, data_dir, "labels")))
    scored = docs.select("doc_id", own.alias("held_out"), toxicity_of(spark, F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
