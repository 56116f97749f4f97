"""Packing of encoded documents into training sequences of a fixed length.

Only the number of pieces of each length matters for a packing, so the plan is made from
that table, which never has more rows than a sequence has tokens.  The plan first applies
Martello and Toth's dominance rules: when one way to fill a sequence around a piece is at
least as good as every other, that sequence is fixed for good.  What is left goes, longest
pieces first, to the sequence with the least room that still holds it.  Spark then gives
each piece its place by its length and its rank among pieces of that length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.bpe import VOCABULARY
from orderlens.llm.common import read_table, tokenizer_file
from orderlens.llm.merging import encode_texts
from orderlens.session import write_and_read_back

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0


class PackingPlan:
    """Places for ``counts[n]`` pieces of each length n in sequences of ``capacity`` tokens.

    ``runs`` has rows (length, first rank, first sequence, pieces a sequence, offset): from
    that rank on, pieces of the length fill so many places in each sequence in turn.
    """

    def __init__(self, counts: np.ndarray, capacity: int):
        self.left = counts.astype(np.int64)
        self.given = np.zeros_like(self.left)
        self.capacity = capacity
        self.sequences = 0
        self.runs: list[tuple[int, int, int, int, int]] = []
        self._reduce()
        self.fixed_sequences = self.sequences
        self._best_fit()

    def _place(self, length: int, pieces: int, first: int, each: int, offset: int) -> None:
        self.runs.append((length, int(self.given[length]), first, each, offset))
        self.given[length] += pieces
        self.left[length] -= pieces

    def _fix(self, lengths: list[int]) -> None:
        """Fixes as many sequences of these lengths as there are pieces for."""
        times = min(int(self.left[n]) // lengths.count(n) for n in lengths)
        offset = 0
        for n in lengths:
            self._place(n, times, self.sequences, 1, offset)
            offset += n
        self.sequences += times

    def _reduce(self) -> None:
        for length in range(self.capacity, 0, -1):
            while self.left[length] and (best := self._dominant(length)):
                self._fix(best)

    def _dominant(self, length: int) -> list[int] | None:
        """The lengths of a sequence that dominates all others holding a piece of ``length``.

        It stays dominant while pieces of its lengths last, since taking pieces away only
        takes other choices away.
        """
        room = self.capacity - length
        self.left[length] -= 1
        other = np.flatnonzero(self.left[: room + 1])
        few = [int(n) for n in other[:3] for _ in range(min(3, int(self.left[n])))][:3]
        many = self.left > 1
        self.left[length] += 1
        if not len(other):
            return [length]
        longest = int(other[-1])
        if longest == room or sum(few[:2]) > room or len(few) < 2:
            return [length, longest]
        if len(few) == 3 and sum(few) <= room:
            return None
        # At most two more pieces fit: find the pair that fills most.
        mates = np.searchsorted(other, room - other, side="right") - 1
        mates = np.where((mates >= 0) & (other[mates] == other) & ~many[other], mates - 1, mates)
        sums = np.where(mates >= 0, other + other[mates], 0)
        at = len(sums) - 1 - int(np.argmax(sums[::-1]))
        if longest >= sums[at]:
            return [length, longest]
        long, short = int(other[at]), int(other[mates[at]])
        above = [int(n) for n in other[other > short][:2] for _ in range(min(2, int(self.left[n])))][:2]
        if long == longest and (len(above) < 2 or sum(above) > room):
            return [length, long, short]
        return None

    def _best_fit(self) -> None:
        """Longest pieces first, each to the open sequence with the least sufficient room."""
        rooms: list[int] = []
        groups: dict[int, list[tuple[int, int]]] = {}

        def opened(room: int, first: int, number: int) -> None:
            if room and number:
                if room not in groups:
                    insort(rooms, room)
                groups.setdefault(room, []).append((first, number))

        for length in range(self.capacity, 0, -1):
            while pieces := int(self.left[length]):
                at = bisect_left(rooms, length)
                if at < len(rooms):
                    room = rooms[at]
                    first, number = groups[room].pop()
                    if not groups[room]:
                        del groups[room], rooms[at]
                else:
                    room = self.capacity
                    first, number = self.sequences, -(-pieces // (room // length))
                    self.sequences += number
                each = room // length
                full, rest = divmod(min(pieces, number * each), each)
                self._place(length, full * each + rest, first, each, self.capacity - room)
                opened(room - each * length, first, full)
                if rest:
                    opened(room - rest * length, first + full, 1)
                opened(room, first + full + bool(rest), number - full - bool(rest))


def cut_into_pieces(docs: DataFrame, spec: str, capacity: int) -> DataFrame:
    """Encodes ``doc_id, text`` and cuts documents of more than ``capacity`` tokens.

    Each piece gets its rank among the pieces of its length that the same task made.
    """

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task = TaskContext.get().partitionId()
        end, seen = np.array([END_OF_DOCUMENT], "<u4").tobytes(), [0] * (capacity + 1)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"], encode_texts(pa.array(batch["text"], pa.string()), spec)):
                ids += end
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[start : start + 4 * capacity]
                    size = len(part) // 4
                    rows.append((doc_id, piece, start // 4, size, zlib.crc32(part), task, seen[size]))
                    seen[size] += 1
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "task", "seen"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        pieces, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, task int, seen long")


def pack_documents(docs: DataFrame, spec: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Packs whole documents (``doc_id``, ``text``) into few sequences of ``capacity`` tokens.

    ``spec`` is the text of a tokenizer file.  Each document is its ids and an end token.
    Returns a row per piece: doc_id, piece, start, length, ids_crc32, sequence_id and offset.
    A null or empty text is the end token alone; repeated rows are packed as often as they
    occur; other columns are left out; no documents give no rows.
    """
    made = write_and_read_back(cut_into_pieces(docs, spec, capacity), "pieces")
    by_task = made.groupBy("length", "task").agg(F.count("*").alias("number"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = by_task.select("length", "task", F.coalesce(F.sum("number").over(before), F.lit(0)).alias("first"))
    counts = np.zeros(capacity + 1, np.int64)
    for length, number in made.groupBy("length").count().collect():  # at most ``capacity`` rows
        counts[length] = number
    runs = np.array(sorted(PackingPlan(counts, capacity).runs) or [(0,) * 5], np.int64)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        n, k = length.to_numpy(), rank.to_numpy()
        run = runs[np.searchsorted((runs[:, 0] << 48) + runs[:, 1], (n << 48) + k, side="right") - 1]
        k = k - run[:, 1]
        return pd.DataFrame({"sequence_id": run[:, 2] + k // run[:, 3], "offset": run[:, 4] + k % run[:, 3] * n})

    return (made.join(firsts, ["length", "task"])
            .withColumn("place", place("length", F.col("first") + F.col("seen")))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file(tokenizer_dir, VOCABULARY))
