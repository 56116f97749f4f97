"""Conversation repair against trying all edits; the turns are made up for the tests."""

import hashlib
import itertools
import random
import re
from collections import defaultdict

import pytest

from orderlens.llm.conversations import cheapest_edits, repair_conversations, repair_report

SCHEMA = "conv_id long, turn long, role string, text string, part string, audit string"


def brute_force(roles: str, faults: str) -> tuple[int, str, str]:
    """The least (cost, audit) over all edits, and the repaired roles.

    Goes through all sequences in order of their cost, so every repair of the least cost is seen.
    """
    waiting = defaultdict(set)
    waiting[0].add((0, "", ""))
    for cost in itertools.count():
        done, todo = [], list(waiting.pop(cost, ()))
        while todo:
            at, made, audit = todo.pop()
            if at == len(roles) and re.fullmatch("(s?(ua)+)?", made):
                done.append((cost, audit, made))
            steps = [(3, at, role, "I") for role in "ua"]
            if at < len(roles):
                steps.append((4, at + 1, "", "D"))
                if faults[at] in ".t":
                    extra = 3 * (faults[at] == "t")
                    steps += [(extra, at + 1, roles[at], "K")] + [(3 + extra, at + 1, role, "R") for role in "ua"]
            for step, to, role, edit in steps:
                if re.fullmatch("s?(ua)*u?", made + role):
                    node = (to, made + role, audit + edit)
                    todo.append(node) if not step else waiting[cost + step].add(node)
        if done:
            return min(done)


def test_edits_equal_brute_force():
    rng = random.Random(1)
    for _ in range(250):
        size = rng.randint(0, 4)
        roles, faults = "".join(rng.choices("sua-", k=size)), "".join(rng.choices("...tbd", k=size))
        assert cheapest_edits(roles, faults) == brute_force(roles, faults)[1], (roles, faults)


def report(turns: list[tuple]) -> tuple:
    """The whole report of one conversation in plain Python, but for the choice of edits."""
    order = sorted(turns, key=lambda x: [(v is not None, v) if k == 1 else (v is not None, (v or "").encode())
                                         for k, v in enumerate(x[:4]) if k])
    seen, faults = set(), ""
    for _, _, role, text, *_ in order:
        bare = (text or "").rstrip("\t\n\v\f\r ")
        faults += "b" if not bare else "d" if (role, text) in seen else "." if bare[-1] in ".!?" else "t"
        seen.add((role, text))
    roles = "".join(r[0] if r and r[0] in "sua" else "-" for _, _, r, *_ in order)
    numbers = {x[1] for x in order} - {None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    audit, rows, made, cost = cheapest_edits(roles, faults), iter(zip(order, faults)), [], 0
    for edit in audit:
        (_, _, role, text, *_), fault = next(rows) if edit != "I" else ((0, 0, "", ""), "")
        cost += {"I": 3, "R": 3, "D": 4, "K": 0}[edit] + 3 * (fault == "t" and edit != "D")
        if edit in "IR":
            role = "assistant" if made and made[-1][0] == "u" else "user"
        if edit != "D":
            made.append(f"{role}:{text}")
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    return (gaps, *(faults.count(c) for c in "bdt"), illegal, cost, audit, hashlib.sha256("\n".join(made).encode()).hexdigest())


def odd_turns(rng: random.Random, conversations: int, turns: int) -> list[tuple]:
    texts = ["Yes.", "yes", "", " \n", None, "é!", "Why? ", "x" * 50_000 + "."]
    out = []
    for conv_id in [None, *range(conversations)]:
        for k in range(rng.randint(1, turns)):
            role = rng.choice(["system" if not k else "user", "user", "assistant", "tool", None, "user", "assistant"])
            row = (conv_id, rng.choice([k, k, k + 3, None]), role, rng.choice([*texts, f"Turn {k}.", f"Turn {k}!"]), "p", "a")
            out += [row] * rng.choice([1, 1, 1, 2])
    return out


@pytest.mark.parametrize("long_turns", [10_000, 6])
def test_report_equals_plain_python(spark, long_turns, monkeypatch):
    from orderlens.llm import conversations

    monkeypatch.setattr(conversations.repair_long, "__defaults__", (2,))
    rows = odd_turns(random.Random(2), 40, 30)
    table = spark.createDataFrame(rows, SCHEMA)
    asked = spark.createDataFrame([(k,) for k in [None, *range(42)]], "conv_id long")
    found = {r.conv_id: tuple(r)[1:] for r in repair_report(table, asked, long_turns).collect()}
    own = defaultdict(list)
    for row in rows:
        own[row[0]].append(row)
    assert found == {k: report(own[k]) for k in [None, *range(42)]}


def test_repaired_turns_alternate(spark):
    table = spark.createDataFrame(odd_turns(random.Random(3), 20, 12), SCHEMA)
    for row in repair_conversations(table).collect():
        assert re.fullmatch("(s?(ua)+)?", "".join(x.role[0] for x in row.turns))
    assert repair_conversations(table.limit(0)).count() == 0


def test_a_very_long_conversation_is_planned_in_one_pass():
    rng = random.Random(5)
    roles, faults = "".join(rng.choices("ua", k=100_000)), "".join(rng.choices(".....tb", k=100_000))
    assert len(cheapest_edits(roles, faults).replace("I", "")) == 100_000
