"""The audit of sources against plain Python over all terms."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from orderlens.llm import divergence
from orderlens.llm.divergence import audit_sources, shares, skyband
from tests.llm.rows import odd_texts, prose

SCHEMA = "text string, lang string, source string, term string, value string"


def expected(rows: list[tuple], most: int) -> set[tuple]:
    counts, holders, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source, *_ in rows:
        text, lang, source = text or "", lang or "", source or ""
        terms = ["".join(c.lower() if c < "\x80" else c for c in x)
                 for x in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        counts[lang, source].update(terms)
        holders[lang].update(set(terms))
        groups[lang].add(source)
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in holders[lang].items() if n >= 3]

        def share(count: Counter) -> dict:
            total = sum(count[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (count[t] + 1) // (total + len(kept)) for t in kept}

        whole = share(sum((counts[lang, s] for s in sources), Counter()))
        for source in sources:
            p = share(counts[lang, source])
            pairs = []
            for other in sources - {source}:
                q = share(counts[lang, other])
                pairs.append((-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), other.encode()))
            terms = [(-((p[t] - whole[t]) ** 2 // whole[t]), t.encode())
                     for t in kept if counts[lang, source][t] and p[t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:most])):
                out |= {(lang, source, part, item.decode(), -v, k) for k, (v, item) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("held", [100_000, 20])
def test_equals_plain_python(spark, monkeypatch, held):
    for name in ("HELD_TERMS", "HELD_CANDIDATES", "COMPARED"):
        monkeypatch.setattr(divergence, name, held)
    rng = random.Random(held)
    rows = [(" ".join(rng.choices(["ab", "Ab", "é", "ÉA", "b-c", "x1y", "…", prose(k % 9, 5)], k=30)),
             rng.choice(["de", "en", None]), rng.choice(["s", "s", "s", "t", "Ü", None]), "", "") for k in range(300)]
    rows += [(text, "odd", f"s{k % 4}", "", "") for k, text in enumerate(odd_texts() * 2)] + [("1 2", "no", "a", "", ""), (None, "no", "b", "", "")]
    found = audit_sources(spark.createDataFrame(rows, SCHEMA).repartition(3), 7).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == expected(rows, 7)


def test_no_documents_give_no_rows(spark):
    assert audit_sources(spark.createDataFrame([], SCHEMA)).count() == 0


def test_skyband_keeps_what_few_others_dominate(monkeypatch):
    monkeypatch.setattr(divergence, "COMPARED", 16)
    rng = np.random.default_rng(5)
    rows = pd.DataFrame({"number": rng.integers(0, 9, 200), "lang_number": rng.integers(0, 9, 200),
                         "term": [b"%03d" % k for k in rng.permutation(200)]})
    n, common, term = (rows[c].to_numpy() for c in rows)
    beaten = ((n[None] >= n[:, None]) & (common[None] <= common[:, None]) & (term[None] < term[:, None])).sum(axis=1)
    assert sorted(skyband(rows, 5)["term"]) == sorted(term[beaten < 5])


def test_shares_stay_exact_beyond_64_bits():
    counts = [0, 10**10, 3 * 10**12]
    assert shares(np.array(counts), 4 * 10**12 + 7).tolist() == [1 + 10**9 * (c + 1) // (4 * 10**12 + 7) for c in counts]
