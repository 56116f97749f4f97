"""Encoding, decoding and packing against the tokenizers library and exhaustive search."""

import hashlib
import itertools
import os
import random
import zlib
from array import array

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlens.llm.bpe import VOCABULARY, automaton, code_digests, decode, encode
from orderlens.llm.common import Memo, tokenizer_file
from orderlens.llm.merging import LONGEST_RUN, WordMerger, encode_texts
from orderlens.llm.packing import PackingPlan, pack_documents
from tests.llm.rows import documents, odd_texts


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def test_encodes_and_decodes_like_the_library(spark, tokenizer):
    spec = tokenizer_file(None, VOCABULARY)
    rows = (documents(spark).select("doc_id", encode(F.col("text"), spec).alias("ids"))
            .select("doc_id", "ids", decode(F.col("ids"), spec).alias("text")).collect())
    for row, text in zip(sorted(rows), odd_texts(), strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert row.ids == ids
        assert row.text == tokenizer.decode(ids, skip_special_tokens=False)


def test_digests_equal_the_library(spark, tokenizer):
    rows = documents(spark).select("doc_id", code_digests(F.col("text"), tokenizer_file(None, VOCABULARY)).alias("code"))
    for row, text in zip(sorted(rows.collect()), odd_texts(), strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert tuple(row.code) == (len(ids), *[hashlib.sha256(x.encode()).hexdigest() for x in (" ".join(map(str, ids)), decoded)])


def test_words_of_any_characters_are_encoded_like_the_library(tokenizer):
    encoder, rng = automaton(tokenizer_file(None, VOCABULARY)), random.Random(6)
    letters = ["a", "B", "é", "É", "e\u0301", "Σ", "σ", "İ", "ß", "ǅ", "日", "x", "'s", "'", ".", ",", "<", "<|", "\u0338", "5", "½", "ª", "ʰ", "🤗"]
    for _ in range(20_000):
        chunk = "".join(rng.choices(letters, k=rng.randint(1, 7)))
        assert array("I", encoder.encode_chunk(chunk)).tolist() == tokenizer.encode(chunk, add_special_tokens=False).ids, ascii(chunk)


def test_texts_encoded_together_are_encoded_like_the_library(tokenizer):
    rng = random.Random(7)
    letters = ["a", "B", "é", "e\u0301", "Σ", "İ", "日", "x", "'s", "'", ".", "<", "5", "½", "ʰ", "🤗", " ", "\n", "\u3000", "\x1c"]
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 30))) for _ in range(5_000)]
    texts += ["", "  ", "<|endoftext|> a<|endoftext|>b", "aaaa " + "ab" * LONGEST_RUN]
    for some in (texts, [x.replace("\x1c", "") for x in texts]):
        found = encode_texts(pa.array(some), tokenizer_file(None, VOCABULARY))
        for ids, text in zip(found, some, strict=True):
            assert array("I", ids).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, ascii(text)


def test_each_word_is_merged_once_for_all_texts_that_hold_it(monkeypatch):
    merged, merge = [], WordMerger.encode_runs
    monkeypatch.setattr(WordMerger, "encode_runs", lambda self, runs: merged.extend(runs) or merge(self, runs))
    texts = pa.array(["one two", None, "two three"] * 100)
    assert len(list(encode_texts(texts, tokenizer_file(None, VOCABULARY)))) == 300
    assert sorted(merged) == ["", "one", "three", "two"]


def test_memo_keeps_answers_right_while_it_forgets():
    memo = Memo(lambda x: x * 2, size=3)
    assert [memo[k % 7] for k in range(50)] == [k % 7 * 2 for k in range(50)]
    assert len(memo) <= 3


def filled(plan: PackingPlan, counts: np.ndarray) -> dict[int, list[tuple[int, int]]]:
    """The (offset, length) of the pieces in each sequence."""
    found: dict[int, list[tuple[int, int]]] = {}
    for length in np.flatnonzero(counts):
        runs = sorted(r for r in plan.runs if r[0] == length)
        for rank in range(counts[length]):
            _, start, first, each, offset = [r for r in runs if r[1] <= rank][-1]
            k = rank - start
            found.setdefault(first + k // each, []).append((offset + k % each * int(length), int(length)))
    return found


def least_sequences(lengths: list[int], capacity: int) -> int:
    """The least number of sequences, by trying every way to assign pieces."""
    for number in itertools.count(1):
        for places in itertools.product(range(number), repeat=len(lengths)):
            if max(sum(n for n, p in zip(lengths, places) if p == k) for k in range(number)) <= capacity:
                return number


def test_plan_fills_sequences_without_gaps():
    rng = np.random.default_rng(1)
    for _ in range(200):
        counts = np.bincount(rng.integers(1, 21, rng.integers(1, 80)), minlength=21)
        plan = PackingPlan(counts, 20)
        found = filled(plan, counts)
        assert len(found) == plan.sequences
        for pieces in found.values():
            at = 0
            for offset, length in sorted(pieces):
                assert offset == at
                at += length
            assert at <= 20


def test_fixed_sequences_never_cost_an_optimal_packing():
    rng = np.random.default_rng(2)
    for _ in range(60):
        lengths = rng.integers(1, 11, 6).tolist()
        counts = np.bincount(lengths, minlength=11)
        plan = PackingPlan(counts, 10)
        rest = [n for k, pieces in filled(plan, counts).items() if k >= plan.fixed_sequences for _, n in pieces]
        assert plan.fixed_sequences + (least_sequences(rest, 10) if rest else 0) == least_sequences(lengths, 10)


def test_packs_whole_documents(spark, tokenizer):
    spec = tokenizer_file(None, VOCABULARY)
    rows = pack_documents(documents(spark), spec, 512).toPandas().sort_values(["doc_id", "piece"])
    for doc_id, text in enumerate(odd_texts()):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = rows[rows["doc_id"] == doc_id]
        assert own["start"].tolist() == list(range(0, len(ids), 512))
        assert own["ids_crc32"].tolist() == [zlib.crc32(ids[k : k + 512].tobytes()) for k in range(0, len(ids), 512)]
    assert rows.groupby("sequence_id")["length"].sum().max() <= 512
    assert pack_documents(documents(spark, []), spec).count() == 0
