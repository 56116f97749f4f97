"""Text likelihoods against their definitions."""

import itertools
import math
from collections import Counter

import pytest

from orderlens.llm.bpe import VOCABULARY
from orderlens.llm.common import tokenizer_file
from orderlens.llm.lm import PieceModel, score_texts
from tests.llm.rows import documents, odd_texts, prose


def test_a_word_sums_over_all_its_cuts():
    odds = {b"a": 0.2, b"b": 0.1, b"ab": 0.3, b"ba": 0.05, b"aba": 0.1}
    logs = {b"ab": None, **{k: math.log(v) for k, v in odds.items()}}
    word, total = b"ababa", 0.0
    for cuts in itertools.product([False, True], repeat=len(word) - 1):
        ends = [k + 1 for k, cut in enumerate(cuts) if cut] + [len(word)]
        pieces = [word[a:b] for a, b in zip([0, *ends], ends)]
        total += math.prod(odds.get(x, 0.0) for x in pieces)
    assert PieceModel(logs, math.log(0.25)).log_word(word) == pytest.approx(math.log(total * 0.25))


def test_scores_of_odd_texts(spark):
    texts = [x for x in odd_texts() if len(x or "") < 100_000] + [prose(k, 100) for k in range(20)]
    docs = documents(spark, texts).selectExpr("*", "doc_id % 3 > 0 as learn")
    found = score_texts(docs, "learn", tokenizer_file(None, VOCABULARY)).orderBy("doc_id").collect()
    words = [[*(x or "").encode().lower().split(), None] for x in texts]
    counts = Counter(w for k, own in enumerate(words) if k % 3 for w in own)
    total = sum(counts.values())
    for row, own in zip(found, words, strict=True):
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in own)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert row.base_score == pytest.approx(base)
        assert math.isfinite(row.score) and row.score < 0
    assert score_texts(docs.limit(0), "learn", tokenizer_file(None, VOCABULARY)).count() == 0


def test_long_known_words_count_as_often_as_seen(spark):
    long_word = prose(5, 600).replace(" ", "")
    docs = documents(spark, [long_word] * 4 + [prose(k, 100) for k in range(8)]).selectExpr("*", "doc_id > 0 as learn")
    row = score_texts(docs, "learn", tokenizer_file(None, VOCABULARY)).where("doc_id = 0").first()
    end = math.log10((11 - 0.75) / row.train_tokens)
    assert row.score == pytest.approx(math.log10((3 - 0.75) / row.train_tokens) + end)
