"""Vector search, similarity join and fingerprints against brute force."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.llm.fingerprints import fingerprint_pairs
from orderlens.llm.neighbours import top_products, whole_vector
from orderlens.llm.shingles import _closer_ties, components, shingle_set, similar_groups
from tests.llm.rows import documents, odd_texts, prose


def test_search_equals_brute_force_with_ties(spark):
    rng = np.random.default_rng(3)
    rows = [(k, rng.normal(0, 0.2, 8).tolist()) for k in range(300)] + [(k, [0.5] * 8) for k in range(300, 420)]
    odd = [(500, None), (501, []), (502, [float("nan")] * 8), (503, [None] + [0.1] * 7), (504, [float("inf")] * 8)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    vectors = table.select("vec_id", whole_vector(F.col("embedding"), 64).alias("vector"))
    found = sorted(tuple(r) for r in top_products(vectors, F.col("vec_id") % 20 == 0, 7).collect())
    whole = np.floor(64 * np.array([v for _, v in rows])).astype(int)
    scores = whole @ whole.T
    expected = []
    for q in range(0, 420, 20):
        best = sorted((k for k in range(420) if k != q), key=lambda k: (-scores[q, k], k))[:7]
        expected += [(q, n, k, int(scores[q, k])) for n, k in enumerate(best, 1)]
    assert found == expected
    assert top_products(vectors.limit(0), F.lit(True), 7).count() == 0
    assert [tuple(r)[:3] for r in top_products(vectors.where("vec_id < 2"), F.lit(True), 7).orderBy("query_id").collect()
            ] == [(0, 1, 1), (1, 1, 0)]


def test_vectors_of_another_length_hide_no_others(spark):
    rows = [(0, [1, 2]), (1, [3, 4]), (2, [5, 6]), (3, [1, 1, 1]), (4, [2, 2, 2]), (5, [9] * 7)]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = sorted(tuple(r) for r in top_products(vectors, F.col("vec_id").isin(0, 3, 5), 2).collect())
    assert found == [(0, 1, 2, 17), (0, 2, 1, 11), (3, 1, 4, 6)]


def near_copies() -> list[str]:
    """Texts with a shared passage, and copies of some with a few words changed."""
    rng, passage, texts = random.Random(4), prose(99, 60), []
    for k in range(60):
        words = f"{prose(k, rng.choice([3, 8, 40, 200]))} {passage if k % 3 else ''}".split()
        texts.append(" ".join(words))
        for _ in range(rng.choice([0, 0, 1, 6])):
            copy = list(words)
            for _ in range(rng.randint(0, 1 + len(copy) // 40)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy).upper())
    return texts


def linked_groups(texts: list[str | None]) -> list[tuple[int, int]]:
    """The size of each text's shingle set and the first text that links lead to, comparing all pairs."""
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group)]


def test_groups_equal_brute_force(spark):
    texts = odd_texts() + near_copies()
    found = similar_groups(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in found] == linked_groups(texts)
    assert similar_groups(documents(spark, [])).count() == 0


@pytest.mark.parametrize("seed", [1, 2])
def test_texts_near_the_edge_of_a_large_group_are_told_apart(spark, seed):
    rng = random.Random(seed)
    texts = []
    for base in (prose(50 + seed, 120).split(), prose(60 + seed, 40).split()):
        # Members change the start; others change so much that they are linked with few members or none.
        for most in [8] * 60 + [40] * 40:
            words, changed = list(base), rng.randint(0, most * len(base) // 120)
            words[:changed] = prose(rng.randrange(10**6), changed).split()
            cut = rng.randint(0, most * len(base) // 240)
            texts.append(" ".join(words[: len(words) - cut] + prose(rng.randrange(10**6), rng.randint(0, 4)).split()))
    found = similar_groups(documents(spark, texts)).orderBy("doc_id").collect()
    expected = linked_groups(texts)
    assert 4 < len({g for _, g in expected}) < 150
    assert [(r.n_shingles, r.component_id) for r in found] == expected


def test_texts_that_share_a_passage_are_linked_only_if_it_is_most_of_both(spark):
    rng, passage = random.Random(8), prose(77, 60)
    texts = [f"{prose(1000 + k, rng.randint(1, 30))} {passage} {prose(2000 + k, rng.randint(0, 3))}".strip()
             for k in range(120)]
    found = similar_groups(documents(spark, texts)).orderBy("doc_id").collect()
    expected = linked_groups(texts)
    assert 4 < len({g for _, g in expected}) < 115
    assert [(r.n_shingles, r.component_id) for r in found] == expected


def test_words_longer_than_a_part_differ():
    ones = [shingle_set("a" * n + " b") for n in (200_000, 200_001, 400_000)]
    assert len({int(x[0]) for x in ones}) == 3


def test_fingerprints_tell_edits_from_other_texts(spark):
    texts = odd_texts() + [prose(k, 200) for k in range(20)]
    found = fingerprint_pairs(documents(spark, texts)).orderBy(F.desc("doc_id")).collect()
    backwards = [x or "" for x in reversed(texts)]
    for k, (row, text) in enumerate(zip(found, backwards, strict=True)):
        half = len(text) // 2
        edited = text[: len(text) - half] + backwards[(k + 1) % len(texts)][:half]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
    assert all(r.near_edited > 0.3 > r.near_next for r in found[:19])
    assert found[-10].fingerprint == found[-11].fingerprint and found[-11].near_next == 1
    assert fingerprint_pairs(documents(spark, [])).count() == 0
    assert fingerprint_pairs(documents(spark, ["one text alone"])).first().near_next == 1


def test_fingerprints_of_texts_without_spaces(spark):
    rng = random.Random(6)
    scripts = [range(0x4E00, 0x5E00), range(0x3041, 0x3097), range(0x0E01, 0x0E2F), range(ord("a"), ord("z") + 1)]
    texts = ["".join(chr(rng.choice(letters)) for _ in range(600)) for letters in scripts for _ in range(3)]
    found = fingerprint_pairs(documents(spark, texts)).collect()
    assert all(r.near_edited > 0.3 > r.near_next for r in found)


def test_groups_of_linked_sets_have_their_least_node(spark):
    chain = [(k, k + 1) for k in range(20)]
    star = [(100, k) for k in range(90, 99)]
    links = spark.createDataFrame(chain + star + [(50, 51), (51, 50), (-3, 50)], "a long, b long")
    found = dict(tuple(r) for r in components(links).collect())
    assert found == {k: 0 for k in range(1, 21)} | {k: 90 for k in [*range(91, 99), 100]} | {50: -3, 51: -3}


def test_a_round_of_grouping_plans_each_join_once(spark):
    ties = spark.createDataFrame([(2, 1), (3, 2)], "node long, root long")
    plan = _closer_ties(ties)._jdf.queryExecution().optimizedPlan().toString()
    # The second join needs the result of the first on both sides.
    assert plan.count("Join Inner") == 3
