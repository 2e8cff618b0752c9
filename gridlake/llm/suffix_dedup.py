"""Removing bytes of long strings that occur more than once, by hash-compared suffix sorting.

Every string of ``size`` bytes holds an anchor, its stretch of half that length with the least
hash, so equal strings have equal anchors at equal places. Neighbouring strings with one anchor
make a fragment. Fragments that occur twice as a whole are settled by two independent hashes, and an anchor
that always stands in one and the same fragment needs no more. The others, mostly at the edges of
copied passages, are settled by text: suffixes from equal anchors are sorted, prefix hashes and binary search give
two suffixes' common length, and strings that agree on both sides of their anchors are equal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.llm.packed import joined, lists, pack, unpack
from gridlake.llm.storage import stored

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
PORTION = 3_000_000
#: Characters of text whose keys, and open fragments that, meet in one task.
BUCKET_CHARACTERS, BUCKET_FRAGMENTS = 100_000_000, 10_000
#: An anchor with more open fragments has its strings compared one by one, dealt by their own hashes.
MOST_FRAGMENTS = 20_000
KEY_SCHEMA = "bucket long, known boolean, keys binary, seconds binary, whole binary, docs binary, starts binary, ends binary, anchors binary"
PART_SCHEMA = "doc_id long, whole array<boolean>, starts array<int>, ends array<int>, anchors array<int>"


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


class Prefixes:
    """Polynomial hashes of any stretch of a byte string, modulo 2 ** 64, from its prefixes' hashes."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        power = np.full(n + 1, BASE, dtype=np.uint64)
        self.inverse = np.full(n + 1, INVERSE, dtype=np.uint64)
        power[0] = self.inverse[0] = 1
        np.cumprod(self.inverse, out=self.inverse)
        self.sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum((data + np.uint64(1)) * np.cumprod(power)[:-1], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.inverse[start]


def fragments(prefixes: Prefixes, lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(first string, string after the last, anchor, anchor's hash) of each fragment of consecutive texts.

    lengths are the texts' bytes; all places count from the start of the joined texts.
    """
    half, n = size // 2, len(prefixes.sums) - 1
    if n < size:
        return tuple(np.zeros(0, dtype=t) for t in (int, int, int, np.uint64))
    hashes = mix((prefixes.sums[half:] - prefixes.sums[:-half]) * prefixes.inverse[: n - half + 1])
    # The least hash, leftmost of equals, among the stretches of each string: windows double up to their width.
    width, value, place = 1, hashes, np.arange(len(hashes), dtype=np.int32 if n < 1 << 31 else np.int64)
    while width < size - half + 1:
        step = min(width, size - half + 1 - width)
        later = value[step:] < value[:-step]
        place = np.where(later, place[step:], place[:-step])
        value = np.minimum(value[step:], value[:-step])
        width += step
    text = np.repeat(np.arange(len(lengths)), lengths)
    inside = np.flatnonzero(text[: n - size + 1] == text[size - 1 :])
    place = place[inside]
    first = np.flatnonzero(np.append(True, (np.diff(place) != 0) | (np.diff(inside) != 1))[: len(inside)])
    last = np.append(first[1:], len(inside))[: len(first)] - 1
    anchor = place[first].astype(np.int64)
    return inside[first], inside[last] + 1, anchor, hashes[anchor]


def _repeated(keys: np.ndarray) -> np.ndarray:
    """For each key whether it occurs more than once."""
    _, place, count = np.unique(keys, return_inverse=True, return_counts=True)
    return count[place] > 1


def _varied(keys: np.ndarray, seconds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each row: does its key occur with different seconds, is it the first of its pair, is that pair among its key's first two."""
    order = np.lexsort((seconds, keys))
    new_key = np.append(True, keys[order][1:] != keys[order][:-1])[: len(keys)]
    new_pair = new_key | np.append(True, seconds[order][1:] != seconds[order][:-1])[: len(keys)]
    starts = np.flatnonzero(new_key)
    pairs = np.cumsum(new_pair)
    sizes = np.diff(np.append(starts, len(keys)))
    rank = pairs - np.repeat(pairs[starts], sizes)
    out = np.empty((3, len(keys)), dtype=bool)
    out[0][order] = np.repeat(np.maximum.reduceat(rank, starts) > 0, sizes) if len(keys) else False
    out[1][order], out[2][order] = new_pair, new_pair & (rank < 2)
    return out[0], out[1], out[2]


def _counting(whole: np.ndarray, keys: np.ndarray, seconds: np.ndarray) -> np.ndarray:
    """``_varied`` of anchors by their fragments, and of whole fragments, known by both hashes, by their places."""
    out = np.empty((3, len(keys)), dtype=bool)
    out[:, ~whole] = _varied(keys[~whole], seconds[~whole])
    keys, seconds = keys[whole], seconds[whole]
    order = np.lexsort((seconds, keys))
    number = np.empty(len(keys), dtype=np.int64)
    number[order] = np.cumsum(np.append(True, (np.diff(keys[order]) != 0) | (np.diff(seconds[order]) != 0))[: len(keys)])
    out[:, whole] = _varied(number, np.arange(len(keys)))
    return out


def _bytes(texts: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(texts), dtype=np.uint8)


def _keys(docs: np.ndarray, texts: list[bytes], size: int, buckets: int) -> Iterator[tuple]:
    """Keys of fragments with what must differ for the key to count, packed for their buckets.

    By its whole text a fragment counts if it stands at two places, by its anchor if that stands in
    two different fragments. What already counts here passes through as known, dealt by document, and
    two of its places go on to be compared. So a key brings a bucket two entries for each portion
    of text at most, and the documents' known fragments spread evenly, however often one occurs.
    """
    lengths = np.array([len(t) for t in texts])
    data = _bytes(texts)
    prefixes = Prefixes(data)
    first, end, anchor, anchor_hash = fragments(prefixes, lengths, size)
    if not len(first):
        return
    offset = (np.cumsum(lengths) - lengths)[np.repeat(np.arange(len(texts)), lengths)[first]]
    doc = docs[np.repeat(np.arange(len(texts)), lengths)[first]]
    whole_hash = mix(prefixes.of(first, end - 1 + size) + (end - first).astype(np.uint64))
    content = np.array([xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(first.tolist(), (end - 1 + size).tolist())], dtype=np.uint64)
    both = lambda x: np.concatenate([x, x])
    whole = np.repeat([False, True], len(first))
    keys = np.concatenate([anchor_hash, whole_hash ^ np.uint64(1)])
    doc, start, end, anchor = both(doc), both(first - offset), both(end - offset), both(anchor - offset)
    seconds = both(content)
    varied, distinct, leading = _counting(whole, keys, seconds)
    by_key = (mix(keys) % np.uint64(buckets)).astype(np.int64)
    by_document = (mix(doc.astype(np.uint64)) % np.uint64(buckets)).astype(np.int64)
    for known, held, bucket in ((True, varied & distinct, by_document), (False, leading, by_key)):
        rows = np.flatnonzero(held)
        rows = rows[np.argsort(bucket[rows], kind="stable")]
        for some in np.split(rows, np.flatnonzero(np.diff(bucket[rows])) + 1) if len(rows) else []:
            yield (
                int(bucket[some[0]]), known, b"" if known else keys[some].tobytes(), b"" if known else seconds[some].tobytes(), whole[some].tobytes(),
                *(pack(x[some]) for x in (doc, start, end, anchor)),
            )


def _by_document(doc: np.ndarray, **columns: np.ndarray) -> pd.DataFrame:
    order = np.argsort(doc, kind="stable")
    cuts = np.flatnonzero(np.append(True, np.diff(doc[order]) != 0)[: len(doc)])
    return pd.DataFrame({"doc_id": doc[order][cuts]} | {k: lists(v[order], cuts) for k, v in columns.items()})


def _settled(rows: pd.DataFrame) -> pd.DataFrame:
    """The fragments of a bucket whose key counts."""
    parts = []
    for known, some in rows.groupby("known"):
        columns = [joined(some["whole"], lambda x: np.frombuffer(x, dtype=bool))]
        columns += [joined(some[c], unpack) for c in ("docs", "starts", "ends", "anchors")]
        if not known:
            varied, _, _ = _counting(columns[0], *(joined(some[c], lambda x: np.frombuffer(x, dtype=np.uint64)) for c in ("keys", "seconds")))
            columns = [c[varied] for c in columns]
        parts.append(columns)
    whole, doc, start, end, anchor = (np.concatenate(x) for x in zip(*parts))
    return _by_document(doc, whole=whole, starts=start, ends=end, anchors=anchor)


def common_length(prefixes: Prefixes, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """How many bytes from a and from b on agree, up to ``most``: binary search over prefix hashes."""
    low, high = np.zeros(len(a), dtype=np.int64), most.copy()
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = prefixes.of(a, a + middle) == prefixes.of(b, b + middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def sort_suffixes(data: np.ndarray, prefixes: Prefixes, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the suffixes data[start:end], and the common length of each with the one before.

    A merge sort in which all pairs of runs are merged at once: an element's place is its place in
    its own run and the number of elements before it in the other, found by binary search.
    """
    def before(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """True where suffix a comes first; of equal ones, the one with the smaller number."""
        room = np.minimum(end[a] - start[a], end[b] - start[b])
        common = common_length(prefixes, start[a], start[b], room)
        ended = common == room
        x = np.where(ended, 0, data[np.minimum(start[a] + common, len(data) - 1)])
        y = np.where(ended, 0, data[np.minimum(start[b] + common, len(data) - 1)])
        longer = np.sign((end[a] - start[a]) - (end[b] - start[b]))
        return np.where(ended, (longer < 0) | ((longer == 0) & (a < b)), x < y)

    n, width, order = len(start), 1, np.arange(len(start))
    while width < n:
        at = np.arange(n)
        run = at // width
        other = np.minimum((run ^ 1) * width, n)
        low, high = other.copy(), np.minimum(other + width, n)
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            first = before(order[middle], order[open_])
            low[open_] = np.where(first, middle + 1, low[open_])
            high[open_] = np.where(first, high[open_], middle)
        merged = np.empty(n, dtype=np.int64)
        merged[(run & ~1) * width + (at - run * width) + (low - other)] = order
        order, width = merged, width * 2
    a, b = order[:-1], order[1:]
    room = np.minimum(end[a] - start[a], end[b] - start[b])
    return order, np.append(0, common_length(prefixes, start[a], start[b], room))


def repeated_strings(texts: list[bytes], anchors: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, start) of the strings around the anchors that other texts have around theirs.

    Texts that share a string share the anchor in it. A string's part from the anchor on is known by
    the run of sorted suffixes that agree that far, the part before it by its hash, and the bytes of
    every string found are compared.
    """
    data, lengths = _bytes(texts), np.array([len(t) for t in texts])
    prefixes, offset = Prefixes(data), np.cumsum(lengths) - lengths
    anchor, end = offset + anchors, offset + lengths
    order, common = sort_suffixes(data, prefixes, anchor, end)
    keys, text, start = [], [], []
    for left in range(int(anchors.max()) + 1):
        agree = np.empty(len(texts), dtype=np.uint64)
        agree[order] = np.cumsum(common < size - left)
        some = np.flatnonzero((anchors >= left) & (anchor - left + size <= end))
        at = anchor[some] - left
        key = mix(agree[some] * np.uint64(BASE) + mix(prefixes.of(at, anchor[some]) + np.uint64(left)))
        often = _repeated(key)
        keys.append(key[often])
        text.append(some[often])
        start.append(at[often])
    keys, text, start = (np.concatenate(x) for x in (keys, text, start))
    order = np.argsort(keys, kind="stable")
    keys, text, start = keys[order], text[order], start[order]
    first = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
    leader = start[np.maximum.accumulate(np.where(first, np.arange(len(keys)), 0))] if len(keys) else start
    equal = np.ones(len(keys), dtype=bool)
    reach = np.arange(size)
    for some in range(0, len(keys), 20_000):
        part = slice(some, some + 20_000)
        equal[part] = (data[start[part, None] + reach] == data[leader[part, None] + reach]).all(axis=1)
    for key in np.unique(keys[~equal]):  # two strings met under one hash: go by the bytes alone
        rows = np.flatnonzero(keys == key)
        strings = [data[s : s + size].tobytes() for s in start[rows]]
        equal[rows] = [strings.count(s) > 1 for s in strings]
    return text[equal], (start - offset[text])[equal]


def _open_fragments(batches: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    """Text of the fragments whose anchor stands in other fragments too."""
    for batch in batches:
        rows = []
        for doc_id, text, whole, starts, ends, anchors in zip(*(batch[c] for c in ("doc_id", "text", "whole", "starts", "ends", "anchors"))):
            whole, starts, ends, anchors = (np.concatenate(x) for x in (whole, starts, ends, anchors))
            data = text.encode()
            for a, b, p in sorted(set(zip(starts[~whole].tolist(), ends[~whole].tolist(), anchors[~whole].tolist()))):
                stretch = hashlib.blake2b(data[p : p + size // 2], digest_size=8).digest()
                rows.append((int.from_bytes(stretch, "big", signed=True), doc_id, a, p - a, data[a : b - 1 + size]))
        yield pd.DataFrame(rows, columns=["anchor", "doc_id", "start", "at", "data"])


def _sorted_fragments(rows: pd.DataFrame, size: int) -> pd.DataFrame:
    text, start = repeated_strings(rows["data"].tolist(), rows["at"].to_numpy(), size)
    start = start + rows["start"].to_numpy()[text]
    return _by_document(rows["doc_id"].to_numpy()[text], starts=start, ends=start + size)


def repeated_bytes(docs: DataFrame, size: int = 400) -> DataFrame:
    """(doc_id, starts, ends): runs of UTF-8 bytes covered by strings of ``size`` bytes that occur elsewhere too.

    Several rows per document, whose runs can overlap. No string crosses documents.
    """
    texts = docs.select("doc_id", "text").dropna()
    characters = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    buckets = characters // BUCKET_CHARACTERS + 1

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            portion = np.cumsum(batch["text"].str.len()) // PORTION
            for _, some in batch.groupby(portion.to_numpy()):
                rows = list(_keys(some["doc_id"].to_numpy(), [t.encode() for t in some["text"]], size, buckets))
                yield pd.DataFrame(rows, columns=["bucket", "known", "keys", "seconds", "whole", "docs", "starts", "ends", "anchors"])

    settled = stored(texts.mapInPandas(keys, KEY_SCHEMA).groupBy("bucket").applyInPandas(_settled, PART_SCHEMA), "settled-fragments")
    parts = settled.groupBy("doc_id").agg(*[F.collect_list(c).alias(c) for c in ("whole", "starts", "ends", "anchors")])
    left = stored(
        texts.join(parts, "doc_id").mapInPandas(
            lambda batches: _open_fragments(batches, size), "anchor long, doc_id long, start int, at int, data binary"
        ),
        "open-fragments",
    )
    crowded = left.groupBy("anchor").count().filter(F.col("count") > MOST_FRAGMENTS).select("anchor")
    tasks = left.count() // BUCKET_FRAGMENTS + 1
    by_sorting = (
        left.join(crowded, "anchor", "left_anti")
        .groupBy(F.pmod("anchor", F.lit(tasks)).alias("bucket"))
        .applyInPandas(lambda rows: _sorted_fragments(rows, size), "doc_id long, starts array<int>, ends array<int>")
    )
    strings = left.join(crowded, "anchor", "left_semi").select(
        "doc_id", "start", "data", F.explode(F.expr(f"sequence(0, length(data) - {size})")).alias("shift")
    ).select("doc_id", (F.col("start") + F.col("shift")).alias("start"), F.sha2(F.expr(f"substring(data, shift + 1, {size})"), 256).alias("string"))
    often = strings.groupBy("string").count().filter("count > 1").select("string")
    one_by_one = strings.join(often, "string").groupBy("doc_id").agg(
        F.collect_list("start").alias("starts")
    ).select("doc_id", "starts", F.transform("starts", lambda s: s + size).alias("ends"))
    as_whole = settled.select(
        "doc_id", F.filter(F.arrays_zip("whole", "starts", "ends"), lambda x: x["whole"]).alias("runs")
    ).filter("size(runs) > 0").select("doc_id", "runs.starts", F.transform("runs.ends", lambda e: e - 1 + size).alias("ends"))
    return as_whole.union(by_sorting).union(one_by_one)


def cut_bytes(text: str | None, starts: list | None, ends: list | None) -> tuple[bytes, int, int, int]:
    """(kept bytes, number of bytes, of removed bytes, of removed runs)."""
    data = np.frombuffer((text or "").encode(), dtype=np.uint8)
    if starts is None:
        return data.tobytes(), len(data), 0, 0
    steps = np.zeros(len(data) + 1, dtype=np.int64)
    np.add.at(steps, np.minimum(np.concatenate(starts), len(data)), 1)
    np.add.at(steps, np.minimum(np.concatenate(ends), len(data)), -1)
    gone = np.cumsum(steps[:-1]) > 0
    return data[~gone].tobytes(), len(data), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())


def drop_repeated_bytes(docs: DataFrame, size: int = 400, digest: bool = False) -> DataFrame:
    """Every document without the bytes of strings that occur more than once: doc_id, n_bytes, n_removed, n_spans, kept.

    A byte goes if a string of ``size`` bytes that covers it also starts anywhere else, in this or
    another document; the first place is no exception. What is kept can break a character, so it
    is binary. With ``digest``, kept_sha256 takes its place. ``docs`` needs distinct doc_ids and
    text; other columns are ignored. Null text is empty, and texts shorter than a string stay whole.
    """
    runs = repeated_bytes(docs, size).groupBy("doc_id").agg(F.collect_list("starts").alias("starts"), F.collect_list("ends").alias("ends"))
    kept = "kept_sha256" if digest else "kept"

    def cut(text: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        rows = [cut_bytes(*row) for row in zip(text, starts, ends)]
        if digest:
            rows = [(hashlib.sha256(data).hexdigest(), *counts) for data, *counts in rows]
        return pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    apply = F.pandas_udf(cut, f"kept {'string' if digest else 'binary'}, n_bytes long, n_removed long, n_spans long")
    return (
        docs.select("doc_id", "text").join(runs, "doc_id", "left")
        .select("doc_id", apply("text", "starts", "ends").alias("cut"))
        .select("doc_id", "cut.n_bytes", "cut.n_removed", "cut.n_spans", F.col("cut.kept").alias(kept))
    )
