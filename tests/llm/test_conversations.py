"""Conversation repair against a search over all edit sequences. All turns are made up for the tests."""

import hashlib
import itertools
import random
import re

from gridlake.llm import conversation_repair
from gridlake.llm.conversation_repair import repair

SCHEMA = "conv_id long, turn long, role string, text string, extra int"
FAULTS = ["blank", "duplicate", "truncated"]


def faults(turns):
    found, seen = [], set()
    for _, role, text in turns:
        words = text.strip(" \t\n\v\f\r")
        found.append("blank" if not words else "duplicate" if (role, text) in seen else None if words[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def all_repairs(turns):
    """(cost, edits, repaired turns) of every way to edit, with up to two inserted turns in a row."""
    cuts = [[(0, "", [])] + [
        (5 * n, "I" * n, [(r, "") for r in roles]) for n in (1, 2) for roles in itertools.product(["user", "assistant"], repeat=n)
    ]] * (len(turns) + 1)
    parts = [cuts[0]]
    for (_, role, text), fault in zip(turns, faults(turns)):
        options = [(2, "D", [])]
        if fault in (None, "truncated"):
            more = 5 if fault else 0
            options += [(more, "K", [(role, text)])] + [(more + 1, "R", [(r, text)]) for r in ("user", "assistant")]
        parts += [options, cuts[0]]
    paths = [(0, "", [])]
    for part in parts:
        paths = [(c + d, e + f, t + u) for c, e, t in paths for d, f, u in part if c + d <= 5 + 2 * len(turns)]
    return [p for p in paths if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in p[2]))]


def expected(turns):
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    cost, audit, kept = min(all_repairs(turns), key=lambda p: p[:2])
    numbers = [t[0] for t in turns if t[0] is not None]
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(turns, turns[1:])]
    return (
        max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0, *[faults(turns).count(f) for f in FAULTS],
        sum(p not in ("su", "ua", "au") for p in pairs), cost, audit,
        hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest(),
    )


def test_equals_search_over_all_edits(spark, monkeypatch):
    draw = random.Random(5)
    texts = ["Yes.", "No!", "a?", "cut off", "", " \n", "Yes. "]
    convs = {
        k: [(draw.choice([None, 0, 1, 2, 3, 7]), draw.choice(["user", "assistant", "system", "", "tool"]), draw.choice(texts)) for _ in range(draw.randint(1, 4))]
        for k in range(120)
    }
    convs[None] = [(0, "user", "Hello."), (1, "assistant", "Hi.")]
    rows = [(k, *t, 0) for k, ts in convs.items() for t in ts]
    draw.shuffle(rows)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        got = {r[0]: tuple(r)[1:] for r in repair(spark.createDataFrame(rows, SCHEMA)).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == {k: expected(ts) for k, ts in convs.items()}


def test_conversations_without_turns_and_null_texts(spark):
    rows = [(1, 0, None, "Hello."), (1, 1, "assistant", None), (1, 2, "assistant", "Hi.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    asked = spark.createDataFrame([(1,), (1,), (2,)], "conv_id long")
    got = {r.conv_id: r for r in repair(turns, asked).collect()}
    assert len(got) == 2 and got[1].audit == "RDK" and got[1].blank == 1
    assert tuple(got[2])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert repair(turns.limit(0)).count() == 0


def test_backpointers_of_a_giant_conversation_go_to_a_file(monkeypatch):
    monkeypatch.setattr(conversation_repair, "SPOOLED", 1000)
    giant = conversation_repair.Conversation("1")
    for k in range(30_000):
        giant.add(k, "user" if k % 2 == 0 else "assistant", f"Turn {k}.", False)
    assert giant.pointers._rolled
    assert giant.report()[6:8] == (0, "K" * 30_000)
