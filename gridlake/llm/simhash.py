"""Near-duplicate documents by SimHash fingerprints, compared around the anchors of a covering code.

Two 64-bit fingerprints that differ in at most ``max_bits`` (up to 3) bits differ in at most
one bit in one of their 32-bit halves. The anchors of a half are the code words of the
[31, 26] Hamming code, each joined with one free bit: every half lies within distance 1 of an
anchor, its home. A half is also copied to the anchors within distance 2 that are home to
one of its neighbours, 17 at most, so two halves at distance 1 or 0 always meet at a home.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.llm.components import components, spanning_links
from gridlake.llm.storage import stored

#: Row j holds the positions (from 1 to 31) whose binary form has bit j: the parity checks of the Hamming code.
CHECKS = [sum(1 << (i - 1) for i in range(1, 32) if i >> j & 1) for j in range(5)]
HALVES = ("shiftrightunsigned(bits, 32)", "bits & 4294967295L")
#: Fingerprints compared in one task; an anchor with more of them is compared in blocks.
BLOCK = 4096


def fingerprint(text: str, shingle_words: int) -> int:
    """SimHash of a text's shingles: ASCII letters lower-cased, words cut at ASCII white space."""
    words = text.encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    set_bits = np.zeros(64, dtype=np.int64)
    for start in range(0, n, 65_536):  # bounds the memory that a very long text takes
        hashes = np.array(
            [xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_words]), 42) for i in range(start, min(n, start + 65_536))],
            dtype=">u8",
        )
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, bits): the fingerprint as a signed 64-bit number. Null text counts as empty: zero."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = np.array([fingerprint(t, shingle_words) for t in batch["text"]], dtype=np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "bits": bits.view(np.int64)})

    return docs.selectExpr("doc_id", "coalesce(text, '') AS text").mapInPandas(run, "doc_id long, bits long")


def _home(half: str) -> str:
    """SQL for the anchor nearest to a 32-bit half: the bit that the parity checks point at is flipped."""
    syndrome = " + ".join(f"(bit_count({half} & {mask}L) & 1) * {1 << j}" for j, mask in enumerate(CHECKS))
    return f"({half} ^ shiftright(shiftleft(1L, {syndrome}), 1))"


def at_anchors(prints: DataFrame) -> DataFrame:
    """Each fingerprint at the anchors of both halves: (half, anchor, home, bits)."""
    rows = None
    for k, half in enumerate(HALVES):
        near = f"array_distinct(transform(sequence(-1, 31), i -> {_home('(part ^ if(i < 0, 0L, shiftleft(1L, i)))')}))"
        at = (
            prints.selectExpr("bits", f"{half} AS part")
            .selectExpr("bits", f"{_home('part')} AS home_anchor", f"explode({near}) AS anchor")
            .selectExpr(f"{k} AS half", "anchor", "anchor = home_anchor AS home", "bits")
        )
        rows = at if rows is None else rows.union(at)
    return rows


def _linked(batch: pd.DataFrame, max_bits: int) -> pd.DataFrame:
    """A spanning forest of the links between an anchor's home fingerprints and all at the anchor."""
    bits = batch["bits"].to_numpy().view(np.uint64)
    home = np.flatnonzero(batch["home"].to_numpy())
    left, right = [], []
    for start in range(0, len(home), 512):
        rows = home[start : start + 512]
        a, b = np.nonzero(np.bitwise_count(bits[rows, None] ^ bits[None, :]) <= max_bits)
        a, b = spanning_links(rows[a], b, len(bits))
        left.append(a)
        right.append(b)
    a, b = spanning_links(np.concatenate(left), np.concatenate(right), len(bits)) if left else ([], [])
    return pd.DataFrame({"a": batch["bits"].to_numpy()[a], "b": batch["bits"].to_numpy()[b]})


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that join all fingerprints within ``max_bits`` of each other, directly or in steps.

    Each anchor's fingerprints are compared in one task while they fit a block. A fuller anchor
    deals its home fingerprints to blocks and shows each block all fingerprints at the anchor in
    blocks too, so no task holds more than two blocks.

    The joined tables grow with the documents, and each row is copied to up to 17 anchors, which file
    sizes don't show: merge joins keep Spark from broadcasting them through its driver.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be 0 to 3: the anchors guarantee no more")
    placed = at_anchors(prints.select("bits").distinct())
    homes = prints.selectExpr("bits", f"explode(array({', '.join(f'struct({k} AS half, {h} AS part)' for k, h in enumerate(HALVES))})) AS at")
    homes = homes.selectExpr("at.half", f"{_home('at.part')} AS anchor").distinct()
    placed = placed.join(homes.hint("merge"), ["half", "anchor"])  # few anchors are anyone's home
    sizes = placed.groupBy("half", "anchor").agg(F.count("*").alias("here")).filter("here > 1")
    placed = placed.join(sizes.hint("merge"), ["half", "anchor"]).withColumn("blocks", F.expr(f"int(ceil(here / {BLOCK}))"))
    spread = placed.withColumn("block", F.expr("int(pmod(xxhash64(bits), blocks))"))
    pairs = spread.selectExpr(
        "half", "anchor", "bits", "home", "block",
        # As a home row it meets every block of rows, as any row every block of homes.
        """explode(array_union(
            if(home, transform(sequence(0, blocks - 1), i -> struct(block AS homes, i AS others)), array()),
            transform(sequence(0, blocks - 1), i -> struct(i AS homes, block AS others)))) AS tile""",
    ).selectExpr("half", "anchor", "tile", "home AND block = tile.homes AS home", "bits")
    return pairs.groupBy("half", "anchor", "tile").applyInPandas(lambda g: _linked(g, max_bits), "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Each document's fingerprint and group: documents joined by fingerprints within ``max_bits``.

    Returns doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id of the
    group. ``docs`` needs doc_id and text; other columns are ignored. Texts without words, null
    ones included, have fingerprint zero and link like any other. Equal texts share a
    fingerprint and are compared once. A null doc_id keeps its row and never names a group
    that has another id.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    named = components(fingerprint_links(prints, max_bits))
    by_print = prints.groupBy("bits").agg(F.min("doc_id").alias("first_doc"))
    groups = by_print.join(named.hint("merge"), by_print.bits == named.node, "left").select(
        "bits", "first_doc", F.coalesce("component", "bits").alias("component")
    )
    first = groups.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    return (
        prints.join(groups.join(first.hint("merge"), "component").select("bits", "component_id").hint("merge"), "bits")
        .selectExpr("doc_id", "lower(lpad(hex(bits), 16, '0')) AS fingerprint", "component_id")
    )


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` without the documents whose group of near duplicates has a smaller doc_id; all columns stay."""
    groups = near_duplicates(docs, shingle_words, max_bits)
    extra = groups.filter("doc_id <> component_id")
    return docs.join(extra.hint("merge"), docs["doc_id"] == extra["doc_id"], "left_anti")
