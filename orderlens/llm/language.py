"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.chars import letter_codes, ngram_slots
from orderlens.llm.common import fold_of, make_room, read_table

ORDERS, BITS = (1, 2, 3), 15
UNDETERMINED = "und"
#: Training texts of each language, about; chosen by a hash of the document id.
TRAINING_TEXTS = 2_000
#: More languages than this are taken for a wrong column.
MOST_LANGUAGES = 1_000


@dataclass
class LanguageModel:
    """Languages with their log priors and a matrix of log probabilities, n-gram slot by language."""

    languages: list[str]
    priors: np.ndarray
    table: np.ndarray


def _slots(text: str | None) -> Iterator[np.ndarray]:
    """The slots of a text's n-grams; those of each order have a range of their own."""
    for codes in letter_codes(text, max(ORDERS) - 1):
        for k, slots in enumerate(ngram_slots(codes, ORDERS, BITS)):
            yield slots + np.uint32(k << BITS)


def learn_languages(docs: DataFrame, texts: int = TRAINING_TEXTS, smoothing: float = 0.1) -> LanguageModel:
    """Learns from rows of ``doc_id, text, lang`` with a text and a language.

    Takes about ``texts`` rows of each language, or all if there are fewer.  Counts n-grams
    in Spark; the driver gets one number per language and slot.
    """
    known = docs.where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().limit(MOST_LANGUAGES + 1).collect()}
    if len(sizes) > MOST_LANGUAGES:
        raise ValueError(f"over {MOST_LANGUAGES} languages")
    languages = sorted(sizes)
    width = len(ORDERS) << BITS
    if not languages:
        return LanguageModel([], np.zeros(0), np.zeros((width, 0), np.float32))
    shares = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, texts / sizes[k]))])
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < shares[F.col("lang")] * (1 << 20))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        make_room()
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                total = found.setdefault(lang, np.zeros(width, np.int64))
                for slots in _slots(text):
                    total += np.bincount(slots, minlength=width)
        for lang, total in found.items():
            slots = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "slot": slots, "number": total[slots]})

    counts = (sample.select("text", "lang").mapInPandas(count, "lang string, slot int, number long")
              .groupBy("lang", "slot").agg(F.sum("number").alias("number")).toPandas())
    table = np.full((width, len(languages)), smoothing)
    table[counts["slot"], [languages.index(x) for x in counts["lang"]]] += counts["number"]
    for start in range(0, width, 1 << BITS):
        part = table[start : start + (1 << BITS)]
        part /= part.sum(axis=0)
    number = np.array([sizes[k] for k in languages], float)
    return LanguageModel(languages, np.log(number / number.sum()), np.log(table).astype(np.float32))


def language_of(spark: SparkSession, text: Column, model: LanguageModel) -> Column:
    """The language of a text and its posterior probability: struct(lang_pred, score).

    A text that is null or has no letter is ``und`` with score 0, and so is every text if the
    model knows no language.  Equal texts get equal answers; ties go to the first language in
    alphabetical order.
    """
    sent = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def guess(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        make_room()
        known = sent.value
        for batch in batches:
            rows = []
            for text in batch:
                logs, letters = known.priors.copy(), False
                for slots in _slots(text):
                    letters = letters or len(slots) > 1
                    logs += known.table[slots].sum(axis=0, dtype=float)
                if not letters or not known.languages:
                    rows.append((UNDETERMINED, 0.0))
                    continue
                best = int(np.argmax(logs))
                rows.append((known.languages[best], float(1 / np.exp(logs - logs[best]).sum())))
            yield pd.DataFrame(rows, columns=["lang_pred", "score"])

    return guess.asNondeterministic()(text)


def document_languages(spark: SparkSession, data_dir: str, held_out: int = 0, folds: int = 5) -> DataFrame:
    """The language of every document, learned from the folds other than ``held_out``."""
    docs = read_table(spark, data_dir, "documents")
    own = fold_of("doc_id", folds) == held_out
    model = learn_languages(docs.where(~own))
    return (docs.select("doc_id", own.alias("held_out"), language_of(spark, F.col("text"), model).alias("guess"))
            .select("doc_id", "held_out", "guess.lang_pred", "guess.score"))
