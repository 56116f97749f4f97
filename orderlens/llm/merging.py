"""Byte-pair encoding of many texts at once.

Words repeat, so each run of characters between white space is encoded once for a few million
characters of text, together with all others: in each round, every word merges its pair of
symbols that comes first in the list of merges, until no word has such a pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from orderlens.llm.bpe import TokenAutomaton
from orderlens.llm.common import WHITE_SPACE, keep

#: Bytes of text that are encoded together, and runs that are merged together.
TEXT_BYTES, RUNS = 16 << 20, 20_000
#: Longer runs are left to the automaton, whose time doesn't grow with the square of a word.
LONGEST_RUN = 64
#: Arrow also splits at these control characters, which are no white space here.
_CONTROLS = "[\x1c-\x1f]"
_NO_MERGE = 1 << 30
_UNKNOWN, _BETWEEN, _LETTER, _NUMBER, _OTHER = range(5)


class WordMerger:
    """The merges of a tokenizer file as arrays."""

    def __init__(self, spec: str):
        self.automaton = known = TokenAutomaton(spec)
        pairs = list(known.removed)
        made_by = {token: merge for token, (merge, _, _) in known.gadget.items()}
        if any(max(made_by[u], made_by[v]) >= n for n, (u, v) in enumerate(pairs)):
            raise ValueError("a merge comes before one that makes its parts")
        self.pairs = pd.Index([u << 32 | v for u, v in pairs], dtype="int64")
        self.made = np.array([token for token, merge in made_by.items() if merge >= 0], np.int64)
        self.inner, self.final = (np.array([known.ids[s + end] for s in known.symbols]) for end in ("", known.end))
        self.kinds = np.full(0x110000, _UNKNOWN, np.uint8)
        self.kinds[ord("\n")] = _BETWEEN

    def encode_runs(self, runs: list[str]) -> list[bytes]:
        """The ids of runs of characters without white space, as 32-bit numbers."""
        odd = {n: self.automaton.encode_chunk(run) for n, run in enumerate(runs)
               if len(run) > LONGEST_RUN or "'" in run or "<|" in run}
        text = self.automaton._lowered("\n".join(["" if n in odd else run for n, run in enumerate(runs)] if odd else runs) + "\n")
        token = self._merge(*self._symbols(text))
        ends = np.flatnonzero(token < 0)
        ids, ends = token.astype("<u4").tobytes(), (4 * ends).tolist()
        coded = [ids[a:b] for a, b in zip([0, *(end + 4 for end in ends)], ends)]
        for n, own in odd.items():
            coded[n] = own
        return coded

    def _symbols(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The symbol of each byte, -1 for a line end, and the number of the word that it is in.

        A word is a run of letters, a single number or a run of other characters.
        """
        points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        kind = self.kinds[points]
        if not kind.all():
            for point in np.unique(points[kind == _UNKNOWN]).tolist():
                self.kinds[point] = self._kind(chr(point))
            kind = self.kinds[points]
        codes = np.frombuffer(text.encode(), np.uint8)
        starts = np.flatnonzero((codes & 0xC0) != 0x80)[
            np.concatenate([[True], (kind[1:] != kind[:-1]) | (kind[1:] == _NUMBER) | (kind[1:] == _BETWEEN)])]
        sizes = np.diff(starts, append=len(codes))
        token, last = self.inner[codes], starts + sizes - 1
        token[last] = self.final[codes[last]]
        token[codes == ord("\n")] = -1
        return token, np.repeat(np.arange(len(starts)), sizes)

    def _kind(self, character: str) -> int:
        """Letters form a word with a letter, other characters with their like, numbers with none."""
        def together(text: str) -> bool:
            return len(self.automaton.words.findall(text)) == 1

        return _LETTER if together("a" + character) else _OTHER if together(2 * character) else _NUMBER

    def _merge(self, token: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The tokens of all words, in order."""
        done = []
        while len(token):
            inside = word[1:] == word[:-1]
            at = np.flatnonzero(inside)
            found = self.pairs.get_indexer(token[at] << 32 | token[at + 1])
            merge = np.full(len(token), _NO_MERGE)
            merge[at] = np.where(found < 0, _NO_MERGE, found)
            starts = np.concatenate([[0], np.flatnonzero(~inside) + 1])
            first = np.repeat(np.minimum.reduceat(merge, starts), np.diff(starts, append=len(token)))
            left = first < _NO_MERGE
            done.append((word[~left], token[~left]))
            token, word, merge, first = token[left], word[left], merge[left], first[left]
            # Of pairs that overlap, as in "aaaa", every other one is merged.
            at = np.flatnonzero(merge == first)
            n = np.arange(len(at))
            at = at[(n - np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, n, 0))) % 2 == 0]
            token[at] = self.made[first[at]]
            token, word = np.delete(token, at + 1), np.delete(word, at + 1)
        word, token = map(np.concatenate, zip(*done))
        return token[np.argsort(word, kind="stable")]


def encode_texts(texts: pa.Array, spec: str) -> Iterator[bytes]:
    """The ids of each text as 32-bit numbers; none for a null text."""
    merger = keep(("merges", spec), lambda: WordMerger(spec))
    texts = texts.fill_null("")
    before = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < len(texts):
        done = before[first - 1] if first else 0
        after = max(first + 1, int(np.searchsorted(before, done + TEXT_BYTES)))
        part = texts.slice(first, after - first)
        if pc.any(pc.match_substring_regex(part, _CONTROLS)).as_py():
            lists = pc.split_pattern_regex(part, pattern=f"[{WHITE_SPACE}]+")
        else:
            lists = pc.utf8_split_whitespace(part)
        runs = lists.flatten().dictionary_encode()
        known = runs.dictionary.to_pylist()
        coded = [ids for k in range(0, len(known), RUNS) for ids in merger.encode_runs(known[k : k + RUNS])]
        ids = pa.array(coded, pa.binary()).take(runs.indices)
        ends = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())])
        yield from pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids), b"").to_pylist()
        first = after
    pa.default_memory_pool().release_unused()  # the Python process lives on and may do other work next
