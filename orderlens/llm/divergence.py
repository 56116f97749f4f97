"""Audit of what sets the sources of each language apart.

Terms are counted by language and source.  How much a source's use of a term stands out from
another's is the squared difference of their shares over the other's share.  Summed over all
terms it compares two sources; for single terms it compares a source with its language.

A source's most telling terms are found without ranking all of them.  A term stands out more
the oftener the source uses it, the rarer it is in the language and, among equals, the earlier
it sorts.  Each task keeps only the terms that fewer than k others beat in all three respects
(a dominance skyband): no other can be among the best k.  What is left is ranked exactly.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.common import read_table
from orderlens.session import write_and_read_back

#: A term counts if so many documents of its language have it.
LEAST_DOCUMENTS = 3
#: Shares are whole multiples of one in this many.
SHARES = 1_000_000_000
MOST_TERMS = 200
#: Distinct terms, and characters read, after which a task passes its counts on.
HELD_TERMS, HELD_CHARACTERS = 300_000, 1 << 28
#: Terms compared at a time, and terms of a source that a task holds before it drops beaten ones.
COMPARED, HELD_CANDIDATES = 512, 100_000

#: Letters in lower case and bytes beyond ASCII stay; everything else parts terms.
_LETTERS = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in UTF-8: runs of letters and characters beyond ASCII, A to Z lower-cased."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_LETTERS).split()


def count_terms(docs: DataFrame) -> DataFrame:
    """lang, term, documents, number and, for each source that has the term, its own number.

    Tasks add up what they read before they pass it on.  The empty term stands for the documents
    themselves, so it lists every source of a language.
    """

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, holders, characters = defaultdict(Counter), defaultdict(Counter), 0
        for batch in batches:
            for text, *group in zip(*(batch.column(c).to_pylist() for c in ("text", "lang", "source"))):
                group, terms = tuple(group), terms_of(text)
                numbers[group].update(terms)
                holders[group].update(set(terms))
                holders[group][b""] += 1
                characters += len(text or "")
            if sum(map(len, holders.values())) > HELD_TERMS or characters > HELD_CHARACTERS:
                yield from table(numbers, holders)
                numbers, holders, characters = defaultdict(Counter), defaultdict(Counter), 0
        yield from table(numbers, holders)

    def table(numbers: dict, holders: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), own in holders.items():
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang] * len(own), pa.string()), "source": pa.array([source] * len(own), pa.string()),
                "term": pa.array([x.decode("utf-8", "surrogatepass") for x in own], pa.string()),
                "documents": pa.array(own.values(), pa.int64()),
                "number": pa.array(map(numbers[lang, source].__getitem__, own), pa.int64())})

    named = docs.select("text", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source")])
    return (named.mapInArrow(gather, "lang string, source string, term string, documents long, number long")
            .repartition("lang", "term")
            .groupBy("lang", "term", "source").agg(F.sum("documents").alias("documents"), F.sum("number").alias("number"))
            .groupBy("lang", "term").agg(
                F.sum("documents").alias("documents"), F.sum("number").alias("number"),
                F.collect_list("source").alias("sources"), F.collect_list("number").alias("numbers")))


def shares(numbers: np.ndarray, total: int) -> np.ndarray:
    """One plus the share of each count (with one added) in ``total``, in whole multiples of 1 / ``SHARES``."""
    numbers = np.asarray(numbers, np.int64)
    if numbers.size and int(numbers.max()) >= (1 << 62) // SHARES:
        numbers = numbers.astype(object)
    return (1 + SHARES * (numbers + 1) // total).astype(np.int64)


def skyband(terms: pd.DataFrame, most: int) -> pd.DataFrame:
    """The rows that fewer than ``most`` others dominate.

    A row dominates another if its ``number`` is no lower, its ``lang_number`` no higher and its
    ``term`` earlier.  In the order used here dominating rows come first, and a row that
    ``most`` others dominate is dominated by as many of those kept.
    """
    terms = terms.sort_values(["number", "lang_number", "term"], ascending=[False, True, True], ignore_index=True)
    place = np.empty(len(terms), np.int64)
    place[np.argsort(terms["term"].to_numpy(), kind="stable")] = np.arange(len(terms))
    common, kept = terms["lang_number"].to_numpy(), np.zeros(0, np.int64)
    for start in range(0, len(terms), COMPARED):
        own = np.arange(start, min(len(terms), start + COMPARED))
        beaten = sum(((common[k] <= common[own, None]) & (place[k] < place[own, None])
                      & (k < own[:, None])).sum(axis=1) for k in (kept, own))
        kept = np.concatenate([kept, own[beaten < most]])
    return terms.iloc[kept]


def compare_sources(terms: DataFrame, groups: pd.DataFrame, most: int) -> DataFrame:
    """lang, source, part, item and value from what each task has of the terms.

    Part ``pair`` has sums over a task's terms for every other source, part ``term`` the values of
    the terms that can be among the source's best ``most``.  ``groups`` (lang, source, number) has
    the counted words of each source; there are fewer than pairs in the result.
    """
    kept = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("number").alias("number")).toPandas()
    totals = {r.lang: (r.terms, r.number + r.terms) for r in kept.itertuples()}
    names = {lang: own.reset_index(drop=True) for lang, own in groups.groupby("lang") if lang in totals}
    sent = terms.sparkSession.sparkContext.broadcast((totals, names))

    def values(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) * (p - q) // q

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals, names = sent.value
        sums = {lang: np.zeros((len(own), len(own)), np.int64) for lang, own in names.items()}
        held: dict[tuple[str, int], list[pd.DataFrame]] = defaultdict(list)
        for batch in batches:
            for lang, own in batch.groupby("lang"):
                (number, total), sources = totals[lang], names[lang]
                place = {s: k for k, s in enumerate(sources["source"])}
                step = max(1, 2_000_000 // len(place))
                for part in (own.iloc[k : k + step] for k in range(0, len(own), step)):
                    counts = np.zeros((len(place), len(part)), np.int64)
                    rows = np.repeat(np.arange(len(part)), part["sources"].map(len))
                    counts[[place[s] for s in np.concatenate(part["sources"].to_list())], rows] = np.concatenate(
                        part["numbers"].to_list())
                    p = np.stack([shares(x, n + number) for x, n in zip(counts, sources["number"])])
                    for k in range(len(place)):
                        sums[lang][k] += values(p[k], p).sum(axis=1)
                    common = part["number"].to_numpy()
                    q = shares(common, total)
                    for k in range(len(place)):
                        higher = (counts[k] > 0) & (p[k] > q)
                        found = held[lang, k]
                        found.append(pd.DataFrame({
                            "term": part["term"].to_numpy()[higher], "number": counts[k][higher],
                            "lang_number": common[higher], "value": values(p[k][higher], q[higher])}))
                        if sum(map(len, found)) > max(HELD_CANDIDATES, 2 * len(found[0])):
                            held[lang, k] = [best(found)]
        for lang, own in sums.items():
            sources = names[lang]["source"]
            for k, source in enumerate(sources):
                yield result(lang, source, "pair", sources.drop(k), np.delete(own[k], k))
                if (lang, k) in held:
                    top = best(held[lang, k])
                    yield result(lang, source, "term", top["term"].str.decode("utf-8"), top["value"])

    def best(found: list[pd.DataFrame]) -> pd.DataFrame:
        return skyband(pd.concat(found), most)

    def result(lang, source, part, items, values) -> pd.DataFrame:
        return pd.DataFrame({"lang": lang, "source": source, "part": part, "item": np.asarray(items, object),
                             "value": np.asarray(values, np.int64)})

    return terms.select("lang", F.encode("term", "UTF-8").alias("term"), "number", "sources", "numbers").mapInPandas(
        compare, "lang string, source string, part string, item string, value long")


def audit_sources(docs: DataFrame, most: int = MOST_TERMS) -> DataFrame:
    """Compares the sources of each language (``text``, ``lang``, ``source``).

    Returns lang, source, part, item, value and rank (by value, then item).  Part ``pair`` has a
    row for every other source of the language, part ``term`` the source's ``most`` best terms
    among those it uses more than its language does.  Terms in fewer than three documents of the
    language don't count.  A null text, language or source is an empty one; a language without
    terms has pairs of value 0; repeated rows count as often as they occur; other columns are
    left out.
    """
    counted = write_and_read_back(count_terms(docs).where((F.col("documents") >= LEAST_DOCUMENTS) | (F.col("term") == "")),
                                  "language-terms")
    terms = counted.where("term <> ''")
    groups = write_and_read_back(
        counted.select("lang", F.explode(F.arrays_zip("sources", "numbers")).alias("own"))
        .groupBy("lang", F.col("own.sources").alias("source")).agg(F.sum("own.numbers").alias("number")), "language-sources")
    found = write_and_read_back(compare_sources(terms, groups.toPandas(), most), "source-differences")
    others = groups.select("lang", F.col("source").alias("item"))
    none = (groups.join(others, "lang").where("source <> item")
            .select("lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value")))
    pairs = (found.where("part = 'pair'").unionByName(none)
             .groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value")))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    best = found.where("part = 'term'").withColumn("rank", rank).where(F.col("rank") <= most)
    return pairs.withColumn("rank", rank).unionByName(best)


def document_source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What sets the sources of all documents apart, in each language."""
    return audit_sources(read_table(spark, data_dir, "documents"))
