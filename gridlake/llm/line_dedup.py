"""Removing runs of lines that an earlier document, or an earlier place, already has.

1. Winnowing: of every shortest stretch of whole lines with ``least_words`` words, the line of least hash
   is selected, so two places that share such a stretch select the same line of it.
2. The places of one selected line are joined with the earliest of them.
3. From there the match grows line by line both ways. If it reaches ``least_words``, it is repeated.
4. Stretches round a selected line that no match covers may stand at another earlier place. They are
   compared by their hashes. The earliest place of a stretch is never covered, so none is missed.

All but the first place of a repeated run go.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.llm.storage import stored

SELECTED_SCHEMA = "selected long, doc_id long, first int, at int, lines binary"
GROWN_SCHEMA = "doc_id long, stretch binary, first int, end int"
#: Bytes that stand for one line: 12 of its hash, 4 for its words, counted up to the least number of a run.
WIDTH = 16
PRIME, BASE = (1 << 127) - 1, 0x9E3779B97F4A7C15F39CC0605CEDC835
#: A key on more than one in so many rows is joined by broadcast, so there are never more of them than this.
HOT_KEYS = 1000


def selected_lines(text: str, least_words: int) -> Iterator[tuple[int, int, int, bytes]]:
    """(hash, first line around, place from there, lines around) of each selected line.

    The lines around are those of all stretches that select it. Blank lines are never selected.
    """
    lines = text.encode().split(b"\n")
    counts = np.array([len(line.split()) for line in lines])
    filled = np.flatnonzero(counts)
    words = np.cumsum(counts[filled])
    if not len(words) or words[-1] < least_words:
        return
    marks = [xxhash.xxh3_128_digest(x)[:12] + min(n, least_words).to_bytes(4) for x, n in zip(lines, counts.tolist())]
    order = [marks[k] for k in filled]
    before = words - counts[filled]
    firsts = np.flatnonzero(before + least_words <= words[-1])
    lasts = np.flatnonzero(words >= least_words)
    stretches = set(zip(firsts.tolist(), (np.searchsorted(words, before[firsts] + least_words) + 1).tolist()))
    stretches.update(zip((np.searchsorted(before, words[lasts] - least_words, side="right") - 1).tolist(), (lasts + 1).tolist()))
    around: dict[int, tuple[int, int]] = {}
    for first, end in stretches:
        line = min(range(first, end), key=order.__getitem__)
        low, high = around.get(line, (first, end))
        around[line] = min(low, first), max(high, end)
    edges = [-1, *filled.tolist(), len(lines)]
    for line, (low, high) in around.items():
        first, end = edges[low] + 1, edges[high + 1]  # with the blank lines at both edges
        yield int.from_bytes(order[line][:8], signed=True), first, edges[line + 1] - first, b"".join(marks[first:end])


def match(lines: bytes, at: int, other: bytes, other_at: int) -> tuple[int, int]:
    """(first, end) of the equal lines round two places, grown line by line both ways."""
    first = end = at
    shift = (other_at - at) * WIDTH
    while end * WIDTH < len(lines) and lines[end * WIDTH : (end + 1) * WIDTH] == other[end * WIDTH + shift : (end + 1) * WIDTH + shift]:
        end += 1
    while end > at and first > 0 and first * WIDTH + shift > 0 and (
        lines[(first - 1) * WIDTH : first * WIDTH] == other[(first - 1) * WIDTH + shift : first * WIDTH + shift]
    ):
        first -= 1
    return first, end


def stretches_around(words: list[int], at: int, least_words: int) -> set[tuple[int, int]]:
    """Shortest stretches (first, end) that hold line ``at``: from every first line, and up to every last one.

    words[k] are the words before line k.
    """
    found = set()
    for first in range(at, -1, -1):
        end = bisect_left(words, words[first] + least_words)
        if end <= at:
            break
        if end < len(words):
            found.add((first, end))
    for end in range(at + 1, len(words)):
        first = bisect_right(words, words[end] - least_words) - 1
        if first > at:
            break
        if first >= 0:
            found.add((first, end))
    return found


def grown(lines: bytes, at: int, earliest: tuple[bytes, int] | None, least_words: int) -> Iterator[tuple[bytes | None, int, int]]:
    """(None, first, end) of the match with the earliest place, and (hash, first, end) of stretches beyond it."""
    marks = [lines[k : k + WIDTH] for k in range(0, len(lines), WIDTH)]
    words = list(accumulate((int.from_bytes(m[12:]) for m in marks), initial=0))
    low, high = match(lines, at, *earliest) if earliest else (at, at)
    if words[high] - words[low] >= least_words:
        yield None, low, high
        if high - low == len(marks):
            return
    sums = list(accumulate(marks, lambda total, m: (total * BASE + int.from_bytes(m)) % PRIME, initial=0))
    for first, end in stretches_around(words, at, least_words):
        if first < low or end > high:
            yield ((sums[end] - sums[first] * pow(BASE, end - first, PRIME)) % PRIME).to_bytes(WIDTH), first, end


def _with_earliest(rows: DataFrame, key: str, place: list[str], also: list[str]) -> DataFrame:
    """Rows whose key stands at several places, with ``earliest``: the least place and its other columns.

    Rows of the few keys that many rows share stay where they are. What is broadcast for that has at most
    HOT_KEYS rows of 1000 lines.
    """
    shared = rows.groupBy(key).agg(F.min(F.struct(*place, *also)).alias("earliest"), F.count("*").alias("places")).filter("places > 1")
    hot = F.col("places") > rows.count() / HOT_KEYS
    if also:
        hot &= F.length("earliest.lines") <= 1000 * WIDTH
    few = F.broadcast(shared.filter(hot).drop("places"))
    return rows.join(few, key).unionByName(
        rows.join(few.select(key), key, "left_anti").join(shared.filter(~hot).drop("places"), key)
    )


def repeated_lines(docs: DataFrame, least_words: int = 50) -> DataFrame:
    """(doc_id, runs): per document with such lines, the runs (first, end) of lines that occur earlier.

    A line is in a run if any stretch of at least ``least_words`` words that holds it also begins in a
    document with a smaller doc_id, or earlier in the same document. Runs of one document can overlap.
    """
    def select(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(h, d, *at) for d, t in zip(batch["doc_id"], batch["text"]) for h, *at in selected_lines(t, least_words)]
            yield pd.DataFrame(rows, columns=["selected", "doc_id", "first", "at", "lines"])

    def grow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, first, at, lines, e in batch[["doc_id", "first", "at", "lines", "earliest"]].itertuples(index=False):
                own = (e["doc_id"], e["line"]) == (doc_id, first + at)
                for stretch, a, b in grown(lines, at, None if own else (e["lines"], e["at"]), least_words):
                    rows.append((doc_id, stretch, first + a, first + b))
            yield pd.DataFrame(rows, columns=["doc_id", "stretch", "first", "end"])

    selected = stored(docs.select("doc_id", "text").dropna().mapInPandas(select, SELECTED_SCHEMA), "selected-lines")
    joined = _with_earliest(selected.withColumn("line", F.expr("first + at")), "selected", ["doc_id", "line"], ["at", "lines"])
    found = stored(joined.mapInPandas(grow, GROWN_SCHEMA), "grown-matches")
    others = _with_earliest(found.filter("stretch IS NOT NULL"), "stretch", ["doc_id", "first"], [])
    later = others.filter(F.struct("doc_id", "first") > F.col("earliest")).select("doc_id", "first", "end")
    return (
        found.filter("stretch IS NULL").select("doc_id", "first", "end").union(later)
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("first", "end")).alias("runs"))
    )


def _cut(text: pd.Series, runs: pd.Series) -> pd.DataFrame:
    out = []
    for t, spans in zip(text, runs):
        lines = [] if t is None else t.split("\n")
        if spans is None or t is None:
            out.append((t, len(lines), 0))
            continue
        gone = np.zeros(len(lines) + 1, dtype=np.int64)
        for s in spans:  # a run that another row of the same doc_id brought may lie beyond this text
            gone[min(s["first"], len(lines))] += 1
            gone[min(s["end"], len(lines))] -= 1
        kept = [line for line, n in zip(lines, np.cumsum(gone)) if n == 0]
        out.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
    return pd.DataFrame(out, columns=["text", "n_lines", "n_removed"])


def _with_cut(docs: DataFrame, least_words: int) -> DataFrame:
    """(row, cut): each row of ``docs`` with its text cut and the counts of lines."""
    runs = repeated_lines(docs, least_words)
    cut = F.pandas_udf(_cut, "text string, n_lines long, n_removed long").asNondeterministic()  # so it runs once a row
    return docs.join(runs, docs["doc_id"] == runs["doc_id"], "left").select(
        F.struct(*[docs[c] for c in docs.columns]).alias("row"), cut(docs["text"], runs["runs"]).alias("cut")
    )


def line_report(docs: DataFrame, least_words: int = 50) -> DataFrame:
    """Every document's text without repeated runs: doc_id, n_lines, n_removed, text.

    ``docs`` needs distinct doc_ids and text; other columns are ignored. Null text stays null,
    has no lines and repeats nothing. An empty text is one empty line.
    """
    return _with_cut(docs.select("doc_id", "text"), least_words).select(
        "row.doc_id", "cut.n_lines", "cut.n_removed", "cut.text"
    )


def drop_repeated_lines(docs: DataFrame, least_words: int = 50) -> DataFrame:
    """``docs`` with repeated runs cut from text, and without documents of which nothing is left.

    All columns stay; n_chars, if there is one, is counted anew.
    """
    cut = _with_cut(docs, least_words).filter((F.col("cut.n_removed") == 0) | F.col("cut.text").rlike(r"\S"))
    new = {"text": F.col("cut.text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("cut.text").cast(docs.schema["n_chars"].dataType)
    return cut.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])
