"""Byte-pair encoding and decoding by a token automaton.

The automaton reads tokens and accepts exactly the token sequences that byte-pair merging
produces.  It starts with one state in which every symbol may follow every symbol.  Each
merge ``u v -> w``, in order, then adds one gadget: the state reached by ``u`` is cloned
without its arc for ``v`` (an unmerged ``u v`` can no longer occur), an arc for ``w`` is
added wherever ``u`` may be read, and ``w`` leads where ``v`` led.  A word's encoding is the
one path whose arc labels spell the word, so encoding follows arcs from the longest label
down, and decoding writes the labels of the arcs.
"""

from __future__ import annotations

import hashlib
import json
import string
import unicodedata
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.common import Memo, chunks_of, keep, read_table, tokenizer_file

VOCABULARY = "word_bpe_49k.json"


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes for the characters
    from 256 on, in order.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = (b for b in range(256) if b not in printable)
    table = {b: chr(b) for b in printable} | {b: chr(256 + n) for n, b in enumerate(others)}
    return [table[b] for b in range(256)]


class TokenAutomaton:
    """The merges of a tokenizer file, compiled to a deterministic automaton over tokens."""

    def __init__(self, spec: str):
        tokenizer = json.loads(spec)
        model = tokenizer["model"]
        split = tokenizer["pre_tokenizer"]["pretokenizers"][0]
        kinds = [x["type"] for x in tokenizer["normalizer"]["normalizers"]]
        if (model["type"], kinds) != ("BPE", ["NFC", "Replace", "Lowercase"]) or tokenizer["decoder"]:
            raise ValueError("this automaton reads lower-casing byte-level BPE vocabularies with word ends")
        self.end = model["end_of_word_suffix"]
        self.labels = {i: label for label, i in model["vocab"].items()}
        self.special = {x["content"]: x["id"] for x in tokenizer["added_tokens"]}
        self.labels |= {i: label for label, i in self.special.items()}
        self.words = regex.compile(split["pattern"]["Regex"])
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.symbols = byte_symbols()
        self._compile(model["vocab"], [tuple(x) for x in model["merges"]])
        self.word_ids = Memo(self._path, 80_000)
        self.chunk_ids = Memo(self.encode_chunk, 120_000)

    def _compile(self, vocab: dict[str, int], merges: list[tuple[str, str]]) -> None:
        """One gadget for each merge, kept as what it changes.

        ``removed`` has the arc that merge number n takes from the clone, ``gadget`` the merge
        that made a token with the token's two parts.
        """
        self.ids = {x: vocab[x] for s in self.symbols for x in (s, s + self.end)}
        self.gadget = {i: (-1, -1, -1) for i in self.ids.values()}
        self.removed = {}
        for n, (u, v) in enumerate(merges):
            left, right, made = vocab[u], vocab[v], vocab[u + v]
            if made in self.gadget:
                raise ValueError(f"two merges make the token {u + v!r}")
            self.removed[left, right] = n
            self.gadget[made] = (n, left, right)
            self.ids[u + v] = made
        self.longest = max(map(len, self.ids))
        self.arcs = Memo(lambda pair: self._has_arc(pair >> 32, pair & 0xFFFFFFFF), 150_000)

    def _has_arc(self, state: int, token: int) -> bool:
        """Whether the state reached by the token ``state`` has an arc for ``token``.

        Goes back through the gadgets: an arc was added where its left part had one, and a
        made token's state was that of its right part.
        """
        upto = len(self.removed)
        while self.removed.get((state, token), upto + 1) > upto:
            (made_state, _, right), (made_token, left, _) = self.gadget[state], self.gadget[token]
            if made_state < 0 and made_token < 0:
                return True
            if made_token >= made_state:
                token, upto = left, made_token
            else:
                state, upto = right, made_state - 1
        return False

    def _path(self, word: str) -> bytes:
        """The ids of one pre-split word, given in byte symbols.

        Takes the longest label that has an arc and goes back from dead ends, each of which
        it visits once.
        """
        ids, arcs, size = self.ids.get, self.arcs, len(word)
        last, longest = word + self.end, self.longest
        tokens, ends, dead = array("I"), [0], set()
        state, at, to = -1, 0, size if size < longest else longest
        while at < size:
            while to > at:
                token = ids(last[at:] if to == size else word[at:to])
                if token is not None and (state < 0 or arcs[state << 32 | token]):
                    if not dead or (token, to) not in dead:
                        break
                to -= 1
            if to > at:
                tokens.append(token)
                ends.append(to)
                state, at, to = token, to, min(size, to + longest)
            elif at:
                dead.add((tokens.pop(), ends.pop()))
                state, at, to = tokens[-1] if tokens else -1, ends[-1], at - 1
            else:
                raise ValueError(f"no path spells {word!r}")
        return tokens.tobytes()

    def encode_chunk(self, chunk: str) -> bytes:
        """The ids of a run of characters without white space, as 32-bit numbers."""
        core = chunk.rstrip(string.punctuation)
        if core.isalpha() and (word := self._lowered(core)).isalpha():
            own = self.word_ids[self._spelled(word)]
            return own + self.word_ids[chunk[len(core):]] if len(core) < len(chunk) else own
        out = b""
        for part in self.specials.split(chunk) if "<|" in chunk else (chunk,):
            if part in self.special:
                out += array("I", [self.special[part]]).tobytes()
                continue
            for word in self.words.findall(self._lowered(part)):
                out += self.word_ids[self._spelled(word)]
        return out

    @staticmethod
    def _lowered(text: str) -> str:
        if text.isascii():
            return text.lower()
        text = unicodedata.normalize("NFC", text)
        return "".join(map(str.lower, text)) if "Σ" in text else text.lower()

    def _spelled(self, word: str) -> str:
        """A word in byte symbols."""
        return word if word.isascii() and word.isprintable() else "".join([self.symbols[b] for b in word.encode()])


def automaton(spec: str) -> TokenAutomaton:
    """The automaton of a tokenizer file's text, built once in each Python process."""
    return keep(spec, lambda: TokenAutomaton(spec))


def id_bytes(spec: str) -> Memo:
    """The ids of white-space-free runs as 32-bit numbers, kept with the automaton."""
    return automaton(spec).chunk_ids


def release(spec: str) -> None:
    """Called at the end of a task: the Python process lives on and may do other work next."""
    known = automaton(spec)
    for memo in (known.chunk_ids, known.word_ids, known.arcs):
        memo.forget()


def encode_text(text: str | None, table: Memo) -> bytes:
    """The ids of a whole text as 32-bit numbers; none for a null text."""
    return b"".join(map(table.__getitem__, chunks_of(text))) if text else b""


def encode(text: Column, spec: str) -> Column:
    """The ids (array of int) of a text column; special tokens in the text keep their ids.

    A null or empty text has no ids.
    """

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = id_bytes(spec)
        for batch in batches:
            parts = [encode_text(x, table) for x in batch.to_pylist()]
            ends = np.cumsum([0, *map(len, parts)]) // 4
            values = np.frombuffer(b"".join(parts), dtype="i4")
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int32()))

    return ids.asNondeterministic()(text)


def decode(ids: Column, spec: str) -> Column:
    """The arc labels of an id column joined by one space, special tokens included.

    A null or empty list of ids becomes the empty text.
    """

    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        label = automaton(spec).labels.__getitem__
        for batch in batches:
            yield pa.array([" ".join(map(label, x.values.tolist())) if x.is_valid else "" for x in batch],
                           pa.string())

    return text.asNondeterministic()(ids)


def code_digests(text: Column, spec: str) -> Column:
    """How many ids a text has, and SHA-256 digests of its ids (joined by a space) and of their decoding.

    Encodes and decodes in one step, so that neither ids nor decoded texts leave the task.
    """

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table, labels = id_bytes(spec), automaton(spec).labels
        numbers = {i: str(i) for i in labels}
        for batch in batches:
            rows = []
            for x in batch:
                ids = array("I", encode_text(x.as_py(), table)).tolist()
                rows.append({"n_tokens": len(ids)} | {
                    f"{name}_sha256": hashlib.sha256(" ".join(map(words.__getitem__, ids)).encode()).hexdigest()
                    for name, words in (("ids", numbers), ("decoded", labels))})
            yield pa.array(rows, kind)
        release(spec)

    kind = pa.struct([("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())])
    return digests.asNondeterministic()(text)


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's ids and of the text decoded from them, to compare encoders."""
    coded = code_digests(F.col("text"), tokenizer_file(tokenizer_dir, VOCABULARY))
    return read_table(spark, data_dir, "documents").select("doc_id", coded.alias("code")).select("doc_id", "code.*")
