"""Mixing of sources against shares worked out source by source."""

import random
from collections import Counter, defaultdict

import pytest

from orderlens.llm.mixing import mix_sources
from tests.llm.rows import documents, odd_texts

SCHEMA = "doc_id long, text string, source string, size string, target string"


def shared(sizes: dict, weights=(1, 2, 3), most=3) -> dict:
    """Targets by giving out what is left, again and again, until no source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    full, open_ = {}, set(names)
    while open_:
        unit = (sum(sizes.values()) - sum(full.values())) / sum(weight[s] for s in open_)
        above = {s for s in open_ if weight[s] * unit > most * sizes[s]}
        if not above:
            return full | {s: weight[s] * unit for s in open_}
        full |= {s: most * sizes[s] for s in above}
        open_ -= above
    return full


def check(rows: list[tuple], found: list) -> None:
    size = {k: len((text or "").encode().split()) for k, text, *_ in rows}
    sizes, taken, largest = Counter(), Counter(), Counter()
    by_source = defaultdict(list)
    for k, _, source, *_ in rows:
        sizes[source] += size[k]
        by_source[source].append(k)
        largest[source] = max(largest[source], size[k])
    source_of = {k: source for k, _, source, *_ in rows}
    targets = shared(dict(sizes))
    assert Counter(r.doc_id for r in found) == Counter(k for k, *_ in rows)
    for r in found:
        source = source_of[r.doc_id]
        assert (r["size"], r.source_size) == (size[r.doc_id], sizes[source])
        assert r.target == pytest.approx(targets[source])
        assert 0 <= r.taken <= 3 * r["size"] and (r.taken == 0 or r.taken % r["size"] == 0)
        taken[source] += r.taken
    for source, target in targets.items():
        assert abs(taken[source] - target) <= largest[source] / 2 + 1


def test_sources_come_near_their_targets(spark):
    rng = random.Random(4)
    names = ["b", "a", "Z", "é", None, "", "tiny", "hot"]
    rows = [(k, "w " * min(5000, int(rng.paretovariate(0.8))), rng.choice([*names, *["hot"] * 6]), "x", "y")
            for k in range(3000)]
    rows += [(k, "one two", "few", "x", "y") for k in range(3000, 3003)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = mix_sources(table).collect()
    check(rows, found)
    again = mix_sources(table.repartition(7)).collect()
    assert sorted(map(tuple, found)) == sorted(map(tuple, again))


def test_odd_texts_and_tables(spark):
    table = documents(spark).withColumnsRenamed({"lang": "source"})
    check([(k, text, "xx") for k, text in enumerate(odd_texts())], mix_sources(table).collect())
    assert mix_sources(table.limit(0)).count() == 0
    blank = spark.createDataFrame([(1, None, None, "", ""), (2, " \n", "a", "", "")], SCHEMA)
    assert sorted(map(tuple, mix_sources(blank).collect())) == [(1, 0, 0, 0.0, 0), (2, 0, 0, 0.0, 0)]


def test_repeated_rows_are_taken_alike(spark):
    rows = [(7, "a b c", "s", "", "")] * 5 + [(8, "a b", "s", "", ""), (9, "a", "t", "", "")]
    found = mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == 7 and len({r.taken for r in found if r.doc_id == 7}) == 1
