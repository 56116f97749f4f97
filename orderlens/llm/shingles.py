"""Similarity join of documents on the Jaccard index of their five-word shingles.

Two sets can only be similar enough if they share a token among the first quarter of each
set, whatever order the tokens are put in.  The join looks for candidates under one order
and keeps those that enough shared tokens support under two more, before it compares whole
sets.  All orders put frequent shingles last, so a passage that many documents hold makes
candidates only of documents that consist of little else; ties are broken by a hash of its
own in each order.

Documents with equal sets are one node from the start.  The nodes that share a token are
first compared with one of them, which becomes the home of those similar to it: the one with the
smallest share of rarer tokens, so that edited copies meet the text that they were made from.  From then on
groups are compared, not members: the distance of two sets (one less their Jaccard index)
obeys the triangle inequality, so if two homes are further apart than the limit and the
distances of their farthest members together, no two members are linked.  Only for homes that
are closer are the members compared, first with the other home, then with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StructType

from orderlens.llm.common import make_room, most_frequent, read_table, small_batches
from orderlens.operators.sales import bounded_broadcast
from orderlens.session import write_and_read_back

WORDS = 5
#: Least similarity in hundredths: 100 * shared tokens >= SIMILARITY * tokens of both.
SIMILARITY = 75
#: A shingle in fewer documents is not looked up; of the others, the most frequent are.
FREQUENT, FREQUENT_SHINGLES = 10, 1_000_000
#: Factors of the hashes that order equally frequent shingles: the index order, then two more.
ORDERS = tuple(np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))
#: Greatest distance of linked sets, and what rounding may add to a distance.
LIMIT, ROUNDING = 1 - SIMILARITY / 100, 1e-9
#: Tokens that a task holds before it passes them on.
HELD_TOKENS = 500_000
#: Characters of text whose tokens are matched together.
MATCHED_CHARACTERS = 1 << 22
#: Documents whose ids are sent to all tasks to fetch their texts again; more are joined.
SENT_IDS = 1_000_000

_STEP = 0x100000001B3
_INVERSE = pow(_STEP, -1, 1 << 64)
_PART = 1 << 17
_BYTES = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_POWERS, _INVERSES = (np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(_PART, x, np.uint64)]))
                      for x in (_STEP, _INVERSE))


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def _word_hashes(data: bytes) -> np.ndarray:
    """A 64-bit hash of each word; long texts are taken in parts that end between words."""
    if len(data) > _PART:
        cut = max(data.rfind(c, 0, _PART) for c in (b" ", b"\n", b"\t", b"\r", b"\v", b"\f"))
        if cut <= 0:  # a word longer than a part: take it whole
            words = data.split(None, 1)
            head = sum(int(_word_hashes(words[0][k : k + _PART - 1])[0]) * (k + 1)
                       for k in range(0, len(words[0]), _PART - 1)) % (1 << 64) if words else 0
            rest = _word_hashes(words[1]) if len(words) > 1 else np.zeros(0, np.uint64)
            return np.concatenate([np.array([head][: len(words)], np.uint64), rest])
        return np.concatenate([_word_hashes(data[:cut]), _word_hashes(data[cut + 1 :])])
    codes = np.frombuffer(data, np.uint8)
    inside = np.concatenate([[False], ~_SPACE[codes], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[codes] * _POWERS[: len(codes)])])
    return _mix((total[ends] - total[starts]) * _INVERSES[starts])


def shingle_set(text: str | None) -> np.ndarray:
    """The sorted hashes of a text's distinct shingles.

    Words are runs between ASCII white space, with A to Z lower-cased.  A text of fewer words
    than a shingle has all of them as its one shingle; one without words has none.
    """
    words = _word_hashes((text or "").encode("utf-8", "surrogatepass").lower())
    if not len(words):
        return words
    size = min(WORDS, len(words))
    value = words[: len(words) - size + 1].copy()
    for k in range(1, size):
        value = value * np.uint64(_STEP) + words[k : len(words) - size + 1 + k]
    return np.unique(_mix(value + np.uint64(size)))


def _node(tokens: np.ndarray) -> int:
    """A 64-bit number that equal sets share."""
    return int(_mix(tokens * ORDERS[0] ^ np.uint64(len(tokens))).sum(dtype=np.uint64).astype(np.int64))


def frequent_shingles(docs: DataFrame, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The upper halves of frequent shingles' hashes, sorted, and the log of how often each occurs.

    Tasks pass their sorted tokens on as differences, which take two bytes each.
    """
    width = -(-(1 << 32) // parts)

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        make_room()
        held, number = [], 0
        for batch in batches:
            for text in batch["text"]:
                held.append((shingle_set(text) >> np.uint64(32)).astype(np.int64))
                number += len(held[-1])
                if number > HELD_TOKENS:
                    yield table(held)
                    held, number = [], 0
        yield table(held)

    def table(held: list[np.ndarray]) -> pd.DataFrame:
        tokens = np.sort(np.concatenate(held)) if held else np.zeros(0, np.int64)
        rows = []
        for part in np.split(tokens, np.searchsorted(tokens, np.arange(1, parts) * width)):
            if len(part):
                steps = np.diff(part)
                kind = "u2" if not len(steps) or steps.max() < 1 << 16 else "u4"
                rows.append((int(part[0]) // width, int(part[0]), kind, steps.astype(kind).tobytes()))
        return pd.DataFrame(rows, columns=["part", "first", "kind", "steps"])

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        lists = [first + np.concatenate([[0], np.cumsum(np.frombuffer(steps, kind), dtype=np.int64)])
                 for first, kind, steps in zip(rows["first"], rows["kind"], rows["steps"])]
        tokens, number = np.unique(np.concatenate(lists), return_counts=True)
        often = number >= FREQUENT
        return pd.DataFrame({"token": tokens[often], "number": number[often]})

    counts = (docs.select("text").mapInPandas(gather, "part int, first long, kind string, steps binary")
              .groupBy("part").applyInPandas(count, "token long, number long"))
    found = most_frequent(write_and_read_back(counts, "frequent-shingles"), FREQUENT_SHINGLES)
    found = found.toPandas().sort_values("token")
    return found["token"].to_numpy(np.uint64), np.log2(found["number"].to_numpy(float) + 1).astype(np.uint64)


def _room(size: int, before: np.ndarray) -> np.ndarray:
    """The largest set that one of ``size`` tokens may be similar to, if the first token that they share has ``before`` others ahead of it.

    Only the tokens from there on can be shared, and they must be enough for both sets.
    """
    return (100 + SIMILARITY) * (size - before) // SIMILARITY - size


def _first_tokens(tokens: np.ndarray, order: int, frequent: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, ...]:
    """The tokens that come first under an order, in that order, one of which a similar set must share; their frequency."""
    size = len(tokens)
    number = size - -(-SIMILARITY * size // 100) + 1
    known, logs = frequent
    upper = tokens >> np.uint64(32)
    if len(known):
        at = np.minimum(np.searchsorted(known, upper), len(known) - 1)
        often = np.where(known[at] == upper, logs[at], 0).astype(np.uint64)
    else:
        often = np.zeros(size, np.uint64)
    keys = (often << np.uint64(58)) | (_mix(tokens * ORDERS[order]) >> np.uint64(6))
    first = np.argpartition(keys, number - 1)[:number] if number < size else np.arange(size)
    first = first[np.argsort(keys[first])]
    return tokens[first], often[first]


def describe(docs: DataFrame, frequent) -> DataFrame:
    """doc_id, node, n_shingles and, for the orders after the first, short hashes of the first tokens."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        make_room()
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                tokens = shingle_set(text)
                firsts = [np.unique(_first_tokens(tokens, k, frequent.value)[0].astype(np.uint16)).tobytes()
                          if len(tokens) else b"" for k in range(1, len(ORDERS))]
                out.append((doc_id, _node(tokens), len(tokens), *firsts))
            yield pd.DataFrame(out, columns=["doc_id", "node", "n_shingles", "second", "third"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        rows, f"doc_id {kind}, node long, n_shingles long, second binary, third binary")


def shared_tokens(docs: DataFrame, frequent, parts: int) -> DataFrame:
    """token, node, room, ahead: the first tokens of each set that another set has among its first too.

    ``room`` is the size of the largest set that can be similar if it shares no earlier token,
    ``ahead`` the part of the set, in thousandths, that comes before the token.
    Rare tokens are dealt out by token, so that those of a single set can be left out there.
    Frequent ones are dealt out by set and all kept, so no task gets all sets that share one.
    """

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        make_room()
        held, number = [], 0
        for text in (text for batch in batches for text in batch["text"]):
            own = shingle_set(text)
            if len(own):
                first, logs = _first_tokens(own, 0, frequent.value)
                before = np.arange(len(first))
                held.append((first, logs > 0, np.full(len(first), _node(own)), _room(len(own), before).astype(np.int32),
                             (1000 * before // len(own)).astype(np.int16)))
                number += len(first)
            if number > HELD_TOKENS // 2:
                yield dealt(held)
                held, number = [], 0
        if held:
            yield dealt(held)

    def dealt(held: list[tuple[np.ndarray, ...]]) -> pd.DataFrame:
        token, common, node, room, ahead = map(np.concatenate, zip(*held))
        by = np.where(common, node.astype(np.uint64), token)
        part = ((by >> np.uint64(8)) % np.uint64(parts)).astype(np.int64) * 2 + common
        order = np.argsort(part, kind="stable")
        token, node, room, ahead, part = (x[order] for x in (token, node, room, ahead, part))
        starts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
        ends = [*starts[1:], len(part)]
        return pd.DataFrame({
            "part": part[starts] // 2, "common": part[starts] % 2 == 1,
            "tokens": [(token[a:b] >> np.uint64(24)).astype(np.uint64).view(np.uint8).reshape(-1, 8)[:, :5].tobytes()
                       for a, b in zip(starts, ends)],
            "nodes": [node[a:b].tobytes() for a, b in zip(starts, ends)],
            "rooms": [room[a:b].tobytes() for a, b in zip(starts, ends)],
            "aheads": [ahead[a:b].tobytes() for a, b in zip(starts, ends)]})

    def match(rows: pd.DataFrame) -> pd.DataFrame:
        tables = []
        for common, own in rows.groupby("common"):
            short = np.frombuffer(b"".join(own["tokens"]), np.uint8).reshape(-1, 5)
            token = np.pad(short, ((0, 0), (0, 3))).view(np.int64).ravel()
            table = pd.DataFrame({"token": token, "node": np.frombuffer(b"".join(own["nodes"]), np.int64),
                                  "room": np.frombuffer(b"".join(own["rooms"]), np.int32),
                                  "ahead": np.frombuffer(b"".join(own["aheads"]), np.int16)})
            tables.append(table if common else table[table.duplicated("token", keep=False)])
        return pd.concat(tables)

    kinds = "part int, common boolean, tokens binary, nodes binary, rooms binary, aheads binary"
    return (docs.select("text").mapInPandas(gather, kinds)
            .groupBy("part").applyInPandas(match, "token long, node long, room int, ahead short"))


@F.pandas_udf(BooleanType())
def _supported(a_size: pd.Series, b_size: pd.Series, a: pd.Series, b: pd.Series) -> pd.Series:
    """Whether two sets can be similar enough, judged by their first tokens under one order.

    Shared tokens up to the nearer end of the two lists are in both lists; the others are no
    more than what follows the longer remainder.
    """
    def possible(m: int, n: int, x: bytes, y: bytes) -> bool:
        x, y = np.frombuffer(x, np.uint16), np.frombuffer(y, np.uint16)
        shared = len(np.intersect1d(x, y, assume_unique=True))
        if not shared:
            return False
        # Short hashes may coincide, which hides tokens: count what was hidden as shared.
        listed = [k - -(-SIMILARITY * k // 100) + 1 for k in (m, n)]
        hidden = min(listed[0] - len(x), listed[1] - len(y))
        most = min(m, n, shared + hidden + max(m - listed[0], n - listed[1]))
        return (100 + SIMILARITY) * most >= SIMILARITY * (m + n)

    return pd.Series([possible(*row) for row in zip(a_size, b_size, a, b)], dtype=bool)


@F.pandas_udf(StructType().add("linked", BooleanType()).add("distance", DoubleType()))
def _compared(a: pd.Series, b: pd.Series) -> pd.DataFrame:
    """Whether two whole sets are similar enough, and their distance."""
    def compare(x: bytes, y: bytes) -> tuple[bool, float]:
        x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
        shared = len(np.intersect1d(x, y, assume_unique=True))
        whole = len(x) + len(y) - shared
        return 100 * shared >= SIMILARITY * whole, 1 - shared / whole

    return pd.DataFrame([compare(x, y) for x, y in zip(a, b)], columns=["linked", "distance"])


def compared(pairs: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs ``a, b`` of nodes that are no further apart than ``most``, written once.

    Adds ``linked`` and ``distance``; other columns stay.  Pairs that their sizes or, for the
    common limit, their first tokens rule out are left out before whole sets are made again,
    from one text of each node that is still in question.
    """
    facts = ["node", "n_shingles", "second", "third"]
    a, b = (nodes.select(*[F.col(c).alias(f"{side}_{c}") for c in facts]) for side in "ab")
    size, other = F.col("a_n_shingles"), F.col("b_n_shingles")
    left = (pairs.join(a, F.col("a") == F.col("a_node")).join(b, F.col("b") == F.col("b_node"))
            .where(F.least(size, other) >= (1 - F.col("most") - ROUNDING) * F.greatest(size, other)))
    for order in ("second", "third"):
        left = left.where((F.col("most") > LIMIT) | _supported("a_n_shingles", "b_n_shingles", f"a_{order}", f"b_{order}"))
    left = write_and_read_back(left.select(*pairs.columns), "supported-pairs")
    asked = left.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    ids = write_and_read_back(nodes.join(asked, "node", "left_semi").select("node", "doc_id"), "asked-nodes")

    @F.pandas_udf("binary")
    def whole(text: pd.Series) -> pd.Series:
        return pd.Series([shingle_set(x).tobytes() for x in text], dtype=object)

    sets = write_and_read_back(
        docs.select("doc_id", "text").join(bounded_broadcast(ids, SENT_IDS), "doc_id")
        .select("node", whole("text").alias("tokens")).dropDuplicates(["node"]), "whole-sets")
    one, two = (sets.select(F.col("node").alias(x), F.col("tokens").alias(f"{x}_tokens")) for x in "ab")
    return write_and_read_back(
        left.join(one, "a").join(two, "b").withColumn("_found", _compared("a_tokens", "b_tokens"))
        .select(*pairs.columns, "_found.*").where(F.col("linked") | (F.col("distance") <= F.col("most") + ROUNDING)), "compared-pairs")


def _closer_ties(ties: DataFrame) -> DataFrame:
    """One round of both steps of :func:`components`.

    A tie makes its two new rows at once: a union would plan and run all joins before it twice.
    """
    def tie(node: str, root: str) -> Column:
        return F.struct(F.col(node).alias("node"), F.col(root).alias("root"))

    both = ties.select(F.inline(F.array(tie("node", "root"), tie("root", "node"))))
    least = both.groupBy("node").agg(F.min("root").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    larger = both.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
    low = larger.groupBy("node").agg(F.min("root").alias("least"))
    return (larger.join(low, "node").select(F.inline(F.array(tie("node", "least"), tie("root", "least"))))
            .where("node > root").distinct())


def components(links: DataFrame) -> DataFrame:
    """node, root: the least node that links ``a, b`` lead to, for every linked node.

    Alternates two steps until nothing changes: each node ties its greater neighbours, then
    its smaller ones, to the least node that it knows.
    """
    ties = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    before = None
    while True:
        ties = write_and_read_back(_closer_ties(ties), "ties")
        now = ties.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == before:
            return ties
        before = now


def homes_of(near: DataFrame) -> DataFrame:
    """node, home, distance: the nearest node ``a`` that each node ``b`` was linked with.

    A home is its own; nodes without links are left out and are their own homes too.
    """
    own = near.select(F.col("a").alias("node")).distinct().select("node", F.col("node").alias("home"), F.lit(0.0).alias("distance"))
    others = near.groupBy(F.col("b").alias("node")).agg(F.min(F.struct("distance", "a")).alias("best"))
    return own.unionByName(others.join(own, "node", "left_anti").select(
        "node", F.col("best.a").alias("home"), F.col("best.distance").alias("distance")))


def close_homes(shared: DataFrame, homes: DataFrame, reaches: DataFrame, roots: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of homes in different groups that may have linked members, and how far apart links allow (``most``).

    Linked members have a first token in common, and neither is larger than the other's room
    there.  A member is smaller than its home by no more than the home's reach allows.
    """
    held = (shared.join(homes.select("node", "home"), "node", "left")
            .groupBy("token", F.coalesce("home", "node").alias("node")).agg(F.max("room").alias("room")))
    held = held.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    # The tokens of a shared passage are often in the very same sets: these count as one token.
    same = (held.groupBy("token").agg(F.min("root").alias("low"), F.max("root").alias("high"),
                                      F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("sets"), F.count("*").alias("n"))
            .where("low < high").select("token", F.xxhash64("sets", "n").alias("sets")))
    held = (held.join(same, "token").groupBy(F.col("sets").alias("token"), "node", "root").agg(F.max("room").alias("room"))
            .join(reaches, "node", "left").join(nodes.select("node", "n_shingles"), "node")
            .withColumn("reach", F.coalesce("reach", F.lit(0.0)))
            .withColumn("least", F.col("n_shingles") * (1 - F.col("reach") - ROUNDING)))
    held = write_and_read_back(held, "open-tokens")
    other = held.select("token", *[F.col(c).alias(f"b_{c}") for c in ("node", "root", "room", "reach", "n_shingles", "least")])
    most, size, b_size = LIMIT + F.col("reach") + F.col("b_reach"), F.col("n_shingles"), F.col("b_n_shingles")
    return (held.join(other, "token").where("node < b_node and root <> b_root and least <= b_room and b_least <= room")
            .where(F.least(size, b_size) >= (1 - most - ROUNDING) * F.greatest(size, b_size))
            .select(F.col("node").alias("a"), F.col("b_node").alias("b"), most.alias("most")).distinct())


def member_links(close: DataFrame, shared: DataFrame, homes: DataFrame, reaches: DataFrame, roots: DataFrame,
                 nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Links ``a, b`` between members of homes that are close but not linked themselves.

    Members that share a first token with the other home's members, with room for them there, are
    first compared with that home.  Only those near enough to reach one of its
    members are compared with these, which in turn must be near enough to the first home.
    """
    ends = [close.select(F.col(x).alias("home"), F.col(y).alias("b")) for x, y in ("ab", "ba")]
    ends = ends[0].unionByName(ends[1])
    held = (shared.join(nodes.select("node", "n_shingles"), "node").join(homes.select("node", "home"), "node", "left")
            .withColumn("home", F.coalesce("home", "node")).join(ends.select("home").distinct(), "home", "left_semi")
            .join(roots.withColumnRenamed("node", "home"), "home", "left").withColumn("root", F.coalesce("root", "home")))
    held = write_and_read_back(held, "member-tokens")
    others = held.groupBy("token", F.col("home").alias("b"), F.col("root").alias("b_root")).agg(
        F.max("room").alias("b_room"), F.min("n_shingles").alias("b_least"))
    toward = (held.join(others, "token").where("root <> b_root and n_shingles <= b_room and b_least <= room")
              .select(F.col("node").alias("a"), "b", "home").distinct().join(ends, ["home", "b"], "left_semi")
              .join(reaches.withColumnRenamed("node", "to"), F.col("b") == F.col("to"), "left")
              .select("a", "b", "home", (LIMIT + F.coalesce("reach", F.lit(0.0))).alias("most")))
    near = compared(toward, nodes, docs)
    found = near.where("linked").select("a", "b")
    joined = near.where("linked").select(F.least("home", "b").alias("low"), F.greatest("home", "b").alias("high")).distinct()
    left = near.select(F.col("home").alias("low"), F.col("b").alias("high"), "a").where("low < high")
    right = near.select(F.col("b").alias("low"), F.col("home").alias("high"), F.col("a").alias("b")).where("low < high")
    pairs = (left.join(joined, ["low", "high"], "left_anti").join(right, ["low", "high"])
             .select("a", "b", F.lit(LIMIT).alias("most")).distinct())
    return found.unionByName(compared(pairs, nodes, docs).where("linked").select("a", "b"))


def similar_groups(docs: DataFrame) -> DataFrame:
    """Groups documents (``doc_id``, ``text``) that links of similar shingle sets connect.

    Returns doc_id, n_shingles (size of the set) and component_id (the least doc_id of the
    group).  A null text, or one without words, is alone; equal texts are together; every row
    gets a row; other columns are left out.
    """
    with small_batches(docs.sparkSession):
        return _grouped(docs)


def _grouped(docs: DataFrame) -> DataFrame:
    spark = docs.sparkSession
    parts = 1 + (docs.agg(F.sum(F.length("text"))).first()[0] or 0) // MATCHED_CHARACTERS
    frequent = spark.sparkContext.broadcast(frequent_shingles(docs, parts))
    described = write_and_read_back(describe(docs, frequent), "shingle-sets")
    nodes = write_and_read_back(
        described.where("n_shingles > 0").groupBy("node").agg(
            F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"),
            F.first("second").alias("second"), F.first("third").alias("third")), "nodes")
    shared = write_and_read_back(shared_tokens(docs, frequent, parts).distinct(), "shared-tokens")

    # Compare the sets that share a token with the one that has the least before it.
    pivots = (shared.groupBy("token").agg(F.min(F.struct("ahead", "node"))["node"].alias("a"), F.count("*").alias("number"))
              .where("number > 1"))
    stars = (shared.join(pivots, "token").where("node <> a")
             .select("a", F.col("node").alias("b"), F.lit(LIMIT).alias("most")).distinct())
    near = compared(stars, nodes, docs).where("linked")
    links = near.select("a", "b")
    roots = components(links)

    # Then the homes of those that are still in different groups, and their members where needed.
    homes = write_and_read_back(homes_of(near), "homes")
    reaches = homes.groupBy(F.col("home").alias("node")).agg(F.max("distance").alias("reach"))
    open_tokens = shared.join(pivots.where("number > 2").select("token"), "token", "left_semi")
    close = compared(close_homes(open_tokens, homes, reaches, roots, nodes), nodes, docs)
    if not close.isEmpty():
        links = links.unionByName(close.where("linked").select("a", "b"))
        roots = components(links)
        of = [roots.select(F.col("node").alias(x), F.col("root").alias(f"{x}_root")) for x in "ab"]
        apart = write_and_read_back(
            close.where("not linked").join(of[0], "a", "left").join(of[1], "b", "left")
            .where(F.coalesce("a_root", "a") != F.coalesce("b_root", "b")).select("a", "b"), "close-homes")
        if not apart.isEmpty():
            roots = components(links.unionByName(member_links(apart, open_tokens, homes, reaches, roots, nodes, docs)))

    placed = (described.select("doc_id", "node", "n_shingles").join(roots, "node", "left")
              .withColumn("root", F.coalesce("root", "node")))
    firsts = placed.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("first_id"))
    return placed.join(firsts, "root", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("first_id")).otherwise(F.col("doc_id")).alias("component_id"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of all documents whose five-word shingles agree by at least three quarters."""
    return similar_groups(read_table(spark, data_dir, "documents"))
