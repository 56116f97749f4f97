"""Probabilities of texts under a subword lattice model.

The pieces of a public vocabulary span a lattice over each word: every way to cut the word
into pieces is a path, and the word's probability is the sum over all paths.  One more arc
spans the whole word, weighted by how often the training texts hold it (absolute
discounting); the weight that this arc leaves goes to the pieces.  A text's probability is
the product over its words and its end.

Frequent words are scored while a text is read; the others meet their probabilities in a
join by word, so no table of all words is ever held in one place.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.bpe import VOCABULARY, automaton
from orderlens.llm.common import fold_of, most_frequent, read_table, tokenizer_file
from orderlens.session import write_and_read_back

#: Words whose probabilities all tasks hold; the others are joined.
FREQUENT_WORDS = 200_000
#: What a counted word gives to words that were not counted.
DISCOUNT = 0.75
#: Added to the count of each piece.
PIECE_PRIOR = 0.1
#: Distinct words that a task counts before it passes them on.
HELD_WORDS = 500_000


def words_of(text: str | None) -> list[bytes]:
    """The words of a text between ASCII white space, with A to Z lower-cased."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


@dataclass
class PieceModel:
    """Log probabilities of pieces by their bytes, null for a mere start of a piece, and of a word's end."""

    logs: dict[bytes, float | None]
    end: float

    def log_word(self, word: bytes) -> float:
        """The log of the summed probability of all ways to cut ``word`` into pieces."""
        size, logs = len(word), self.logs
        arriving: list[list[float]] = [[] for _ in range(size + 1)]
        arriving[0].append(0.0)
        for at in range(size):
            terms = arriving[at]
            if not terms:
                continue
            most = max(terms)
            here = most + math.log(sum([math.exp(x - most) for x in terms])) if len(terms) > 1 else most
            for to in range(at + 1, size + 1):
                piece = logs.get(word[at:to], 0)
                if piece == 0:
                    break
                if piece is not None:
                    arriving[to].append(here + piece)
        most = max(arriving[size])
        return self.end + most + math.log(sum([math.exp(x - most) for x in arriving[size]]))


def count_words(docs: DataFrame, training: str) -> DataFrame:
    """Distinct words of ``text``: word, and its number in rows where the column ``training`` is true."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, others = Counter(), set()
        for batch in batches:
            for text, learn in zip(batch["text"], batch[training]):
                (found if learn else others).update(words_of(text))
                if len(found) + len(others) > HELD_WORDS:
                    yield table(found, others)
                    found, others = Counter(), set()
        yield table(found, others)

    def table(found: Counter, others: set) -> pd.DataFrame:
        new = others - found.keys()
        return pd.DataFrame({"word": [*found, *new], "number": [*found.values(), *[0] * len(new)]})

    return (docs.select("text", training).mapInPandas(count, "word binary, number long")
            .groupBy("word").agg(F.sum("number").alias("number")))


def learn_pieces(words: DataFrame, spec: str) -> PieceModel:
    """Piece probabilities from the byte-pair encodings of all distinct training words."""
    symbols = automaton(spec).symbols

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder, total, number = automaton(spec), Counter(), 0
        for batch in batches:
            number += len(batch)
            for word in batch["word"]:
                ids = coder.word_ids.make("".join([symbols[b] for b in word]))
                total.update(np.frombuffer(ids, np.uint32).tolist())
        yield pd.DataFrame({"piece": [-1, *total], "number": [number, *total.values()]})

    counts = (words.where("number > 0").select("word").mapInPandas(count, "piece long, number long")
              .groupBy("piece").agg(F.sum("number").alias("number")).toPandas())  # the vocabulary at most
    numbers = dict(zip(counts["piece"], counts["number"]))
    coder, back = automaton(spec), {s: b for b, s in enumerate(symbols)}
    pieces: Counter = Counter()
    for label, i in coder.ids.items():
        pieces[bytes(back[c] for c in label.removesuffix(coder.end))] += int(numbers.get(i, 0))
    ends = int(numbers.get(-1, 0)) + 1
    total = math.log(sum(pieces.values()) + PIECE_PRIOR * len(pieces) + ends)
    logs: dict[bytes, float | None] = {piece[:k]: None for piece in pieces for k in range(1, len(piece))}
    logs |= {piece: math.log(n + PIECE_PRIOR) - total for piece, n in pieces.items()}
    return PieceModel(logs, math.log(ends) - total)


def score_texts(docs: DataFrame, training: str, spec: str) -> DataFrame:
    """Scores ``doc_id, text``, learning from the rows where the column ``training`` is true.

    Returns doc_id, n_tokens and n_known (words and one end; those seen in training),
    train_tokens, and base-10 logs: base_score under smoothed word counts, score under the
    lattice.  A null text counts as empty: it has its end alone.  Rows that repeat a doc_id
    are added up, other columns are left out, and without training rows all words are new.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", F.col(training).alias("learn"))
    words = write_and_read_back(count_words(docs, "learn"), "words")
    texts = docs.where("learn").count()
    seen = words.agg(F.sum("number").alias("n"), F.count_if(F.col("number") > 0).alias("v")).first()
    tokens, distinct = (seen["n"] or 0) + texts, seen["v"] + (texts > 0)
    sent = spark.sparkContext.broadcast(learn_pieces(words, spec))
    spare = math.log(DISCOUNT * distinct / tokens) if tokens else 0.0

    def base_log(number: int) -> float:
        return math.log10((number + 0.5) / (tokens + 0.5 * (distinct + 1)))

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = sent.value
        for batch in batches:
            cut = np.array([spare + pieces.log_word(w) for w in batch["word"]], float)
            number = batch["number"].to_numpy()
            whole = np.log(np.where(number > 0, number - DISCOUNT, 1.0) / max(1, tokens))
            # Added as logs, since the cuts of a long word have a probability below the least float.
            logs = np.where(number > 0, np.logaddexp(whole, cut), cut) / math.log(10)
            yield pd.DataFrame({"word": batch["word"], "known": batch["number"] > 0,
                                "base": [base_log(n) for n in batch["number"]], "log": logs, "number": batch["number"]})

    weighed = write_and_read_back(
        words.mapInPandas(weigh, "word binary, known boolean, base double, log double, number long"), "word-scores")
    top = most_frequent(weighed.where("known"), FREQUENT_WORDS).select("word", "base", "log").toPandas()
    frequent = spark.sparkContext.broadcast(dict(zip(map(bytes, top["word"]), zip(top["base"], top["log"]))))
    end = (base_log(texts), math.log10(max(DISCOUNT / 2, texts - DISCOUNT) / tokens) if texts else -1.0)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """A row for the frequent words of each text, and one for each other word in it."""
        held = frequent.value
        for batch in batches:
            ids, others, numbers, knowns, bases, logs = [], [], [], [], [], []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                number, known, base, log = 1, int(texts > 0), *end
                for word, n in Counter(words_of(text)).items():
                    if score := held.get(word):
                        known += n
                        base += n * score[0]
                        log += n * score[1]
                        number += n
                    else:
                        ids.append(doc_id), others.append(word), numbers.append(n)
                        knowns.append(0), bases.append(0.0), logs.append(0.0)
                ids.append(doc_id), others.append(None), numbers.append(number)
                knowns.append(known), bases.append(base), logs.append(log)
            yield pd.DataFrame({"doc_id": ids, "word": others, "n": numbers, "n_known": knowns,
                                "base_score": bases, "score": logs})

    parts = docs.select("doc_id", "text").mapInPandas(
        read, "doc_id long, word binary, n long, n_known long, base_score double, score double")
    joined = parts.where("word is not null").join(weighed, "word").select(
        "doc_id", "n", (F.col("n") * F.col("known").cast("int")).alias("n_known"),
        (F.col("n") * F.col("base")).alias("base_score"), (F.col("n") * F.col("log")).alias("score"))
    whole = parts.where("word is null").drop("word").unionByName(joined)
    return whole.groupBy("doc_id").agg(
        F.sum("n").alias("n_tokens"), F.sum("n_known").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), F.sum("base_score").alias("base_score"),
        F.sum("score").alias("score"))


def document_likelihoods(spark: SparkSession, data_dir: str, held_out: int = 1, folds: int = 5,
                         tokenizer_dir: str | None = None) -> DataFrame:
    """The log probability of every document, learned from the folds other than ``held_out``."""
    docs = read_table(spark, data_dir, "documents").withColumn("learn", fold_of("doc_id", folds) != held_out)
    scores = score_texts(docs, "learn", tokenizer_file(tokenizer_dir, VOCABULARY))
    return scores.withColumn("held_out", fold_of("doc_id", folds) == held_out)
