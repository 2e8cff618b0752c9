"""Repair of damaged conversations by the cheapest sequence of edits.

A repaired conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. Turns are streamed in order, one conversation after the other, and a dynamic
program over the four places in that pattern carries its state from batch to batch. What grows
with a conversation is four bytes a turn, which go to a file once they are many.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from tempfile import SpooledTemporaryFile

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANK = " \t\n\v\f\r"
#: What edits cost, and what a truncated turn adds unless it is deleted.
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: Places in the pattern: nothing yet, after the system turn, after a user turn, after an assistant turn.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: (place before, inserted turn) by which a turn of each role can follow.
WAYS = {
    "s": (SYSTEM, [(EMPTY, None)]),
    "u": (USER, [(EMPTY, None), (SYSTEM, None), (ASSISTANT, None), (USER, ASSISTANT)]),
    "a": (ASSISTANT, [(USER, None), (EMPTY, USER), (SYSTEM, USER), (ASSISTANT, USER)]),
}
EDITS = ["D", "IK", "IR", "K", "R"]
UNREACHED = 1 << 40
#: Bytes of backpointers kept in memory.
SPOOLED = 16 << 20

REPORT = (
    "conv string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
    "audit string, repaired_sha256 string"
)


@lru_cache(maxsize=100_000)
def step(costs: tuple[int, ...], ranks: tuple[int, ...], initial: str, fault: str) -> tuple:
    """The program's next state after a turn: what is added to all costs, the costs, the ranks and a backpointer for each place.

    Costs are relative to the least one and ranks order the edit sequences so far, so there are few
    different states, and most steps are remembered. A backpointer is the place before plus four
    times the number of the edits in ``EDITS``.
    """
    options = [[(costs[p] + DELETE, ranks[p], EDITS.index("D"), p)] for p in range(4)]
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED if fault == "truncated" else 0
        for role, edit, cost in ((initial, "K", 0), ("u", "R", REROLE), ("a", "R", REROLE)):
            place, ways = WAYS.get(role, (EMPTY, []))
            for before, inserted in ways:
                edits = edit if inserted is None else "I" + edit
                total = costs[before] + cost + extra + (0 if inserted is None else INSERT)
                options[place].append((total, ranks[before], EDITS.index(edits), before))
    best = [min(o) for o in options]
    least = min(b[0] for b in best)
    order = sorted({b[1:3] for b in best})
    return (
        least,
        tuple(b[0] - least if b[0] < UNREACHED else UNREACHED for b in best),
        tuple(order.index(b[1:3]) for b in best),
        bytes(b[3] + 4 * b[2] for b in best),
    )


class Conversation:
    """Counts, and the program's state, of the turns seen so far of one conversation."""

    def __init__(self, conv: str | None):
        self.conv, self.turns, self.distinct, self.first, self.last = conv, 0, 0, None, None
        self.counts = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal, self.cost, self.before = 0, 0, None
        self.costs, self.ranks = (0, UNREACHED, UNREACHED, UNREACHED), (0, 0, 0, 0)
        self.digests = [hashlib.sha256()] * 4  # of the repaired text that ends at each place
        self.pointers = SpooledTemporaryFile(SPOOLED)

    def add(self, turn: int | None, role: str, text: str, repeated: bool) -> None:
        here = (turn, role, text)
        words = text.rstrip(BLANK)
        fault = (
            "blank" if not words else "duplicate" if repeated or here == self.before
            else "" if words[-1] in ".!?" else "truncated"
        )
        if fault:
            self.counts[fault] += 1
        if self.before is not None:
            self.illegal += (self.before[1][:1] + role[:1]) not in ("su", "ua", "au")
        if turn is not None and turn != self.last:
            self.distinct += 1
            self.first = turn if self.first is None else self.first
            self.last = turn
        self.before, self.turns = here, self.turns + 1
        added, costs, self.ranks, pointers = step(self.costs, self.ranks, role[:1], fault)
        self.pointers.write(pointers)
        digests = list(self.digests)
        for place in range(4):
            before, edits = pointers[place] % 4, EDITS[pointers[place] // 4]
            if edits != "D" and costs[place] < UNREACHED:
                kept = role if edits[-1] == "K" else ROLES[place]
                inserted = [(ROLES[USER + ASSISTANT - place], "")] if edits[0] == "I" else []
                digests[place] = self.written(before, inserted + [(kept, text)])
        self.digests, self.costs, self.cost = digests, costs, self.cost + added

    def written(self, place: int, turns: list[tuple[str, str]]):
        """The digest at a place with further turns."""
        digest = self.digests[place].copy()
        lines = "\n".join([f"{role}:{text}" for role, text in turns])
        digest.update((lines if place == EMPTY else "\n" + lines).encode())
        return digest

    def report(self) -> tuple:
        missing = {EMPTY: [], ASSISTANT: [], USER: [ASSISTANT], SYSTEM: [USER, ASSISTANT]}
        cost, _, place = min((self.costs[p] + INSERT * len(m), self.ranks[p], p) for p, m in missing.items())
        end = [(ROLES[r], "") for r in missing[place]]
        digest = self.written(place, end) if end else self.digests[place]
        audit = self.edits(place) + "I" * len(end)
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.distinct
        return (self.conv, gaps, *self.counts.values(), self.illegal, self.cost + cost, audit, digest.hexdigest())

    def edits(self, place: int) -> str:
        """The edits that lead to a place, read from the last turn's backpointer to the first's."""
        portion, parts = 1 << 20, []
        for start in range((self.turns - 1) // portion * portion, -1, -portion):
            self.pointers.seek(4 * start)
            held, found = self.pointers.read(4 * portion), []
            for at in range(len(held) - 4, -1, -4):
                pointer = held[at + place]
                found.append(EDITS[pointer // 4])
                place = pointer % 4
            parts.append("".join(reversed(found)))
        self.pointers.close()
        return "".join(reversed(parts))


def _repaired(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    current = None
    for batch in batches:
        done = []
        for conv, turn, known, role, text, repeated in zip(*[batch[c].tolist() for c in batch.columns]):
            if current is None or conv != current.conv:
                if current is not None:
                    done.append(current.report())
                current = Conversation(conv)
            current.add(turn if known else None, role, text, repeated)
        yield pd.DataFrame(done, columns=[c.split()[0] for c in REPORT.split(", ")])
    if current is not None:
        yield pd.DataFrame([current.report()], columns=[c.split()[0] for c in REPORT.split(", ")])


def repair(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults of each conversation and the cheapest edits that repair it.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns are taken by
    number, those without one first, and equal numbers by role and text. A turn is blank, or else a
    duplicate of an earlier one with equal role and text, or else truncated when it doesn't end in a
    full stop, question or exclamation mark. Keeping a turn costs nothing, another role 1, deletion
    2, an inserted empty turn 5; blank and duplicate turns have to go, and a truncated one that stays
    costs 5. ``audit`` holds the edits' initials in order, the first in ASCII order of the cheapest.

    Null role and text count as empty, and turns with a null conv_id form one conversation.
    ``conversations`` (conv_id) names those to report, also without turns: all counts are 0 then,
    and the audit is empty. By default the result has the conversations of ``turns``.
    """
    kind = turns.schema["conv_id"].dataType
    rows = turns.select(
        F.col("conv_id").cast("string").alias("conv"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    ).withColumn("message", F.struct(F.xxhash64("role", "text"), F.xxhash64(F.lit(1), "text", "role")))
    # Repeats within one turn number lie side by side in the stream; only those of other numbers are looked up.
    place = F.struct(F.col("turn").isNotNull(), "turn")
    again = rows.groupBy("conv", "message").agg(F.min(place).alias("first"), F.max(place).alias("last")).filter("first < last")
    r, a = rows.alias("r"), again.alias("a")
    marked = r.join(a, F.col("r.conv").eqNullSafe(F.col("a.conv")) & (F.col("r.message") == F.col("a.message")), "left")
    ordered = marked.select(
        "r.conv", F.coalesce("r.turn", F.lit(0)).alias("turn"), F.col("r.turn").isNotNull().alias("known"), "r.role", "r.text",
        F.coalesce(F.struct(F.col("r.turn").isNotNull(), "r.turn") > F.col("a.first"), F.lit(False)).alias("repeated"),
    ).repartition("conv").sortWithinPartitions("conv", "known", "turn", "role", "text")
    found = ordered.mapInPandas(_repaired, REPORT)
    columns = [F.col(c.split()[0]) for c in REPORT.split(", ")[1:]]
    if conversations is None:
        return found.select(F.col("conv").cast(kind).alias("conv_id"), *columns)
    asked = conversations.select("conv_id").distinct().withColumn("asked", F.col("conv_id").cast("string"))
    nothing = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return asked.join(found, F.col("asked").eqNullSafe(F.col("conv")), "left").select(
        "conv_id", *[F.coalesce(c, F.lit(nothing.get(n, 0))).alias(n) for c, n in zip(columns, found.columns[1:])]
    )
