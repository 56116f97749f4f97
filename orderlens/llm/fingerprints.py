"""Document fingerprints from closed syncmers, built from Spark's own functions alone.

The text is a sequence of words.  A run of ``RUN`` words is an anchor if, of the pairs of
neighbouring words in it, the one with the least hash stands at either end.  Whether a run
is an anchor depends on its own words only, so an edit changes no anchors but those that
touch it, and equal passages have equal anchors at the same distances from each other.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.common import read_table

#: Words of a run, and neighbouring pairs in it.
RUN = 5
PAIRS = RUN - 1
#: Scripts without spaces between words; each of their characters counts as a word.
UNSPACED = r"([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}])"
#: Longer words, such as encoded data, are cut into characters too.
LONGEST_WORD = 40
#: Rows of a range of document ids that one window sorts, and ranges at most.
RANGE_ROWS, MOST_RANGES = 2_000, 4_096


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, even where ``body`` uses it inside a lambda."""
    return F.element_at(F.transform(F.array(value), body), 1)


def anchors(text: Column) -> Column:
    """The anchors of a text in order, as 32-bit hashes of their words.

    The text counts as having ``RUN`` - 1 empty words on either side, so that a short text has
    anchors too.  A text without words has none.
    """
    edge = F.array_repeat(F.lit(""), RUN - 1)
    spaced = F.split(F.regexp_replace(F.lower(text), UNSPACED, " $1 "), r"\s+")

    def cut(words: Column) -> Column:
        short = F.transform(
            words, lambda w: F.when(F.char_length(w) > LONGEST_WORD, F.split(w, "")).otherwise(F.array(w)))
        return F.when(F.exists(words, lambda w: F.char_length(w) > LONGEST_WORD), F.flatten(short)).otherwise(words)

    words = F.filter(_let(spaced, cut), lambda w: w != "")

    def pick(hashes: Column) -> Column:
        pairs = F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + 1)))
        return _let(pairs, lambda p: F.filter(
            F.transform(p, lambda first, i: F.when(
                F.least(*[F.get(p, i + k) for k in range(PAIRS)]).isin(first, F.get(p, i + PAIRS - 1))
                & F.get(hashes, i + RUN - 1).isNotNull(),
                F.xxhash64(first, F.get(p, i + PAIRS - 1), F.get(p, i + PAIRS // 2)).bitwiseAND(0xFFFFFFFF))),
            lambda anchor: anchor.isNotNull()))

    return _let(words, lambda w: F.when(F.size(w) == 0, F.array().cast("array<bigint>")).otherwise(
        _let(F.transform(F.concat(edge, w, edge), lambda x: F.xxhash64(x)), pick)))


def as_text(anchor_column: Column) -> Column:
    """A fingerprint as text: the anchors in order, in hexadecimal."""
    return F.array_join(F.transform(anchor_column, lambda x: F.lower(F.hex(x))), ".")


def likeness(a: Column, b: Column) -> Column:
    """Twice the anchors that two fingerprints share, over all their anchors; 1 if neither has any."""
    a_size, b_size = F.size(F.array_distinct(a)), F.size(F.array_distinct(b))
    return F.when(a_size + b_size == 0, 1.0).otherwise(2 * F.size(F.array_intersect(a, b)) / (a_size + b_size))


def with_next(docs: DataFrame, order: str, columns: list[str]) -> DataFrame:
    """Adds ``next_<column>`` from the row that follows in descending ``order``; the first follows the last.

    Rows are cut into ranges of ``order``, each sorted on its own.  The first row of a range
    is also sent to the range before it, so no window ever holds the whole table.
    """
    number = docs.count()
    cuts = min(MOST_RANGES, max(1, number // RANGE_ROWS))
    bounds = docs.select(F.percentile_approx(order, [k / cuts for k in range(1, cuts)] or [0.5])).first()[0] or []
    bounds = sorted(set(bounds)) if cuts > 1 else []
    part = F.size(F.filter(F.array(*[F.lit(x) for x in bounds]), lambda x: x < F.col(order))) if bounds else F.lit(0)
    heads = {r["part"]: r["head"] for r in
             docs.select(order, part.alias("part")).groupBy("part").agg(F.max(order).alias("head")).collect()}
    parts = sorted(heads, reverse=True)
    before = {heads[p]: parts[k - 1] for k, p in enumerate(parts)}  # the first range follows the last
    head = F.create_map(*[F.lit(x) for pair in before.items() for x in pair]) if before else F.lit(None)
    guest = head[F.col(order)] if before else F.lit(None).cast("int")
    places = F.when(guest.isNotNull(), F.array(F.struct(part.alias("part"), F.lit(False).alias("guest")),
                                               F.struct(guest.alias("part"), F.lit(True).alias("guest"))))
    own = F.array(F.struct(part.alias("part"), F.lit(False).alias("guest")))
    spread = docs.withColumn("_place", F.explode(F.coalesce(places, own)))
    window = Window.partitionBy("_place.part").orderBy("_place.guest", F.desc(order))
    following = {f"next_{c}": F.lead(c).over(window) for c in columns}
    return spread.withColumns(following).where("not _place.guest").drop("_place")


def fingerprint_pairs(docs: DataFrame) -> DataFrame:
    """Fingerprints of ``doc_id, text`` beside those of an edited text and of the next document.

    In the edited text, the last half of the characters is replaced by as many from the start
    of the next document in descending ``doc_id``.  A null text counts as empty.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    half = F.floor(F.char_length("text") / 2).cast("int")
    kept = F.col("text").substr(F.lit(1), F.char_length("text") - half)
    edited = F.concat(kept, F.col("next_text").substr(F.lit(1), half))
    marked = texts.withColumn("anchors", anchors(F.col("text")))
    paired = (with_next(marked, "doc_id", ["text", "anchors"]).withColumn("edited", edited)
              .withColumn("edited_anchors", anchors(F.col("edited"))))
    return paired.select(
        "doc_id", F.char_length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("anchors")).alias("fingerprint"), as_text(F.col("edited_anchors")).alias("edited_fingerprint"),
        likeness(F.col("anchors"), F.col("edited_anchors")).alias("near_edited"),
        likeness(F.col("anchors"), F.col("next_anchors")).alias("near_next"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and how well they tell an edited text from another one."""
    return fingerprint_pairs(read_table(spark, data_dir, "documents"))
