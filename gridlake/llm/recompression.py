"""Removing word sequences that documents with smaller ids already have, by recompression.

Rounds name runs of one word and then pairs of neighbours by a hash of their content, so a name
means the same everywhere. Which neighbours pair up depends on their names alone. Every symbol
carries the stretch of words that settled it: wherever those words stand, the symbol stands.

A window of words is filed under its highest symbol that the window alone settles. Equal windows
of any documents therefore meet under one symbol, where a short hash of symbol and words finds those
that may be equal. A 128-bit hash of their words then decides.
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

ROUNDS = 3
FAR = 1 << 40
PORTION = 3_000_000
#: Characters of text whose windows meet in one task.
BUCKET_CHARACTERS = 24_000_000
FILED_SCHEMA = "bucket long, gone boolean, sizes binary, starts binary, docs binary, keys binary"
DIGEST_SCHEMA = "bucket long, digests binary, docs binary, starts binary"
RUN_SCHEMA = "doc_id long, starts array<int>, ends array<int>"
PACKED_SCHEMA = "part long, docs binary, starts binary, ends binary"
FOUND_SCHEMA = f"{PACKED_SCHEMA}, gone boolean, bucket long"
CANDIDATE_SCHEMA = f"{RUN_SCHEMA}, buckets array<long>"
ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)]


def mix(a: np.ndarray, b: np.ndarray | int) -> np.ndarray:
    """A name for the pair (a, b)."""
    x = (a ^ (a >> np.uint64(31))) * ODD[1] + np.asarray(b).astype(np.uint64) * ODD[0]
    x = (x ^ (x >> np.uint64(29))) * ODD[2]
    return x ^ (x >> np.uint64(32))


def window_symbols(words: np.ndarray, doc: np.ndarray, size: int) -> np.ndarray:
    """For each word the symbol under which the window that starts there is filed.

    words: a hash for each word of consecutive documents; doc: its document's number. A value holds
    the round in its top bits, so a later round's symbol wins. Only windows within a document count.
    """
    n = len(words)
    settled = np.zeros((size + 1, n + size), dtype=np.uint64)  # by length and first word of the settling stretch
    name, low, high, of = words, np.arange(n), np.arange(1, n + 1), doc

    def note(level: int) -> None:
        inside = high - low <= size
        value = (name[inside] >> np.uint64(3)) | np.uint64(level << 61)
        np.maximum.at(settled, ((high - low)[inside], low[inside]), value)

    def neighbours() -> tuple[np.ndarray, np.ndarray]:
        """How far left the symbol before reaches, and how far right the one after; FAR at a document's edge."""
        edge = np.flatnonzero(of[1:] != of[:-1])
        before, after = np.append(-FAR, low[:-1]), np.append(high[1:], FAR)
        before[edge + 1], after[edge] = -FAR, FAR
        return before, after

    note(0)
    before, after = neighbours()
    first = np.flatnonzero(np.append(True, (name[1:] != name[:-1]) | (of[1:] != of[:-1])))
    last = np.append(first[1:], n) - 1
    times = last - first + 1
    name, of = np.where(times > 1, mix(words[first], times), words[first]), of[first]
    low, high = before[first], after[last]
    note(1)
    for level in range(2, ROUNDS + 2):
        right = (mix(name, level) & np.uint64(1)).astype(bool)
        pair = np.append(~right[:-1] & right[1:] & (of[1:] == of[:-1]), False)
        second = np.append(False, pair[:-1])
        before, after = neighbours()
        # A symbol stays alone because of the neighbour on the side where it could have paired.
        low = np.where(right & ~second, np.minimum(low, before), low)
        high = np.where(~right & ~pair, np.maximum(high, after), high)
        at = np.flatnonzero(pair)
        name = name.copy()
        name[at] = mix(name[at], name[at + 1])
        low[at], high[at] = np.minimum(low[at], low[at + 1]), np.maximum(high[at], high[at + 1])
        name, low, high, of = name[~second], low[~second], high[~second], of[~second]
        note(level)

    best = settled[1]
    for length in range(2, size + 1):
        best = np.maximum(np.maximum(best, np.append(best[1:], np.uint64(0))), settled[length])
    return best[:n]


def holders(key: np.ndarray, doc_id: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For windows, by their keys: the smallest and the largest id of the documents that have the key."""
    if not len(key):
        return doc_id, doc_id
    order = np.argsort(key, kind="stable")
    group = np.flatnonzero(np.append(True, key[order][1:] != key[order][:-1]))
    least, most = np.empty_like(doc_id), np.empty_like(doc_id)
    for out, extreme in ((least, np.minimum), (most, np.maximum)):
        out[order] = np.repeat(extreme.reduceat(doc_id[order], group), np.diff(np.append(group, len(key))))
    return least, most


def digests(words: list[bytes], starts: np.ndarray, size: int) -> np.ndarray:
    """128-bit hashes of the words of the windows that start at these places."""
    return np.array([xxhash.xxh3_128_digest(b" ".join(words[k : k + size])) for k in starts.tolist()], dtype="S16")


def _runs(symbol: np.ndarray, start: np.ndarray, doc_id: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and length of each run of consecutive windows with one symbol."""
    first = np.flatnonzero(np.append(True, (np.diff(start) != 1) | (doc_id[1:] != doc_id[:-1]) | (symbol[1:] != symbol[:-1]))[: len(start)])
    return first, np.diff(np.append(first, len(start)))


def _filed(docs: list[int], texts: list[str], size: int, buckets: int) -> Iterator[tuple]:
    """The windows of some documents, packed for the bucket of their symbol.

    Of equal windows that already meet here only the smallest document's are sent on to be compared;
    the others are settled and pass through as gone. So a window brings a bucket one entry for
    each portion of text at most, however many documents have it.
    """
    split = [t.encode().split() for t in texts]
    lengths = np.array([len(w) for w in split])
    if lengths.max() < size:
        return
    flat = [w for ws in split for w in ws]
    words = np.array([xxhash.xxh3_64_intdigest(w) for w in flat], dtype=np.uint64)
    doc = np.repeat(np.arange(len(docs)), lengths)
    at = np.arange(len(words)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    inside = at + size <= lengths[doc]
    rolling = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for k in range(size):
        rolling = rolling * ODD[0] + words[k : k + len(rolling)]
    symbol, start, doc_id = window_symbols(words, doc, size)[inside], at[inside], np.array(docs, dtype=np.int64)[doc[inside]]
    key = mix(symbol, np.append(rolling, np.zeros(size - 1, dtype=np.uint64))[inside])
    least, most = holders(key, doc_id)
    shared = np.flatnonzero(least < most)
    gone = np.zeros(len(key), dtype=bool)
    gone[shared] = doc_id[shared] > holders(digests(flat, np.flatnonzero(inside)[shared], size), doc_id[shared])[0]
    key = (key >> np.uint64(32)).astype(np.uint32)

    if gone.any():
        first, count = _runs(np.zeros(gone.sum()), start[gone], doc_id[gone])
        yield int(doc_id[0] % buckets), True, pack(count), pack(start[gone][first]), pack(doc_id[gone][first]), b""
    symbol, key, start, doc_id = symbol[~gone], key[~gone], start[~gone], doc_id[~gone]
    first, count = _runs(symbol, start, doc_id)
    bucket = (mix(symbol[first], 1) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
        held = np.repeat(first[rows] - np.cumsum(count[rows]) + count[rows], count[rows]) + np.arange(count[rows].sum())
        yield (
            int(bucket[rows[0]]), False, pack(count[rows]),
            pack(start[first[rows]]), pack(doc_id[first[rows]]), key[held].tobytes(),
        )


def _by_document(doc_id: np.ndarray, start: np.ndarray, end: np.ndarray) -> pd.DataFrame:
    """The runs of words, per document, that these stretches cover."""
    order = np.lexsort((start, doc_id))
    doc_id, start, end = doc_id[order], start[order], end[order]
    # A run ends where the next one of its document starts behind all that came before.
    new_doc = np.append(True, doc_id[1:] != doc_id[:-1])[: len(order)]
    number = np.cumsum(new_doc)
    reach = np.maximum.accumulate(end + number * FAR) - number * FAR
    first = np.flatnonzero(new_doc | np.append(True, start[1:] > reach[:-1])[: len(order)])
    last = np.append(first[1:], len(order))[: len(first)] - 1
    cuts = np.flatnonzero(new_doc[first])
    return pd.DataFrame({
        "doc_id": doc_id[first][cuts],
        "starts": lists(start[first], cuts),
        "ends": lists(reach[last], cuts),
    })


def _packed(doc_id: np.ndarray, start: np.ndarray, end: np.ndarray, parts: int) -> pd.DataFrame:
    """Stretches of words in one row for each part of the documents."""
    part = doc_id % parts
    order = np.argsort(part, kind="stable")
    rows = np.split(order, np.flatnonzero(np.diff(part[order])) + 1) if len(order) else []
    return pd.DataFrame(
        [(int(part[k[0]]), pack(doc_id[k]), pack(start[k]), pack(end[k])) for k in rows], columns=["part", "docs", "starts", "ends"]
    )


def _compared(rows: pd.DataFrame, size: int, parts: int) -> pd.DataFrame:
    """Packed runs: of words that are gone, and of the first words of windows that may stand in several documents."""
    out = []
    for gone, some in rows.groupby("gone"):
        count, start, doc_id = (joined(some[c], unpack) for c in ("sizes", "starts", "docs"))
        if not gone:
            key = joined(some["keys"], lambda x: np.frombuffer(x, np.uint32))
            start = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
            doc_id = np.repeat(doc_id, count)
            least, most = holders(key, doc_id)
            found = least < most
            start, doc_id = start[found], doc_id[found]
            first, count = _runs(np.zeros(len(start)), start, doc_id)
            out.append(_packed(doc_id[first], start[first], start[first] + count, parts).assign(gone=False))
        else:
            out.append(_packed(doc_id, start, start + count - 1 + size, parts).assign(gone=True))
    return pd.concat(out).assign(bucket=rows["bucket"].iloc[0])


def _candidates(rows: pd.DataFrame) -> pd.DataFrame:
    """One row for each document of a part, with the runs whose windows are to be verified and their buckets."""
    doc_id, start, end = (joined(rows[c], unpack) for c in ("docs", "starts", "ends"))
    bucket = np.repeat(rows["bucket"].to_numpy(), [len(unpack(x)) for x in rows["docs"]])
    order = np.lexsort((start, doc_id))
    doc_id = doc_id[order]
    cuts = np.flatnonzero(np.append(True, doc_id[1:] != doc_id[:-1]))
    columns = {"starts": start, "ends": end, "buckets": bucket}
    return pd.DataFrame({"doc_id": doc_id[cuts], **{name: lists(x[order], cuts) for name, x in columns.items()}})


def _digested(rows: pd.DataFrame, size: int) -> pd.DataFrame:
    """128-bit hashes of the windows that start in the runs of some documents, packed for their buckets.

    A window returns to the bucket of its symbol, where all equal ones are. Its neighbours mostly
    share the symbol, so a run stays together however many buckets there are.
    """
    found, docs, places, bucket = [], [], [], []
    for doc_id, text, starts, ends, buckets in zip(*(rows[c] for c in ("doc_id", "text", "starts", "ends", "buckets"))):
        start = np.concatenate([np.arange(a, b) for a, b in zip(starts.tolist(), ends.tolist())])
        found.append(digests(text.encode().split(), start, size))
        docs.append(np.full(len(start), doc_id))
        places.append(start)
        bucket.append(np.repeat(buckets, ends - starts))
    found, docs, places, bucket = (np.concatenate(x) for x in (found, docs, places, bucket))
    order = np.argsort(bucket, kind="stable")
    parts = np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if len(order) else []
    return pd.DataFrame(
        [(int(bucket[k[0]]), found[k].tobytes(), pack(docs[k]), pack(places[k])) for k in parts],
        columns=["bucket", "digests", "docs", "starts"],
    )


def _verified(rows: pd.DataFrame, size: int, parts: int) -> pd.DataFrame:
    """The runs of words of windows that a smaller doc_id also has, packed for each part of the documents."""
    doc_id, start = joined(rows["docs"], unpack), joined(rows["starts"], unpack)
    found = doc_id > holders(joined(rows["digests"], lambda x: np.frombuffer(x, "S16")), doc_id)[0]
    start, doc_id = start[found], doc_id[found]
    first, count = _runs(np.zeros(len(start)), start, doc_id)
    return _packed(doc_id[first], start[first], start[first] + count - 1 + size, parts)


def _unpacked(rows: pd.DataFrame) -> pd.DataFrame:
    """One row for each document of a part, with all its runs."""
    return _by_document(*(joined(rows[c], unpack) for c in ("docs", "starts", "ends")))


def _portions(batch: pd.DataFrame) -> Iterator[pd.DataFrame]:
    for _, some in batch.groupby((np.cumsum(batch["text"].str.len()) // PORTION).to_numpy()):
        yield some


def _gathered(runs: DataFrame) -> DataFrame:
    """One row per document with the runs of all its rows."""
    return runs.groupBy("doc_id").agg(F.collect_list("starts").alias("starts"), F.collect_list("ends").alias("ends"))


def repeated_words(docs: DataFrame, size: int = 13) -> DataFrame:
    """(doc_id, starts, ends): runs of words covered by windows that a smaller doc_id also has.

    Several rows per document, whose runs can overlap.
    """
    texts = docs.select("doc_id", "text").dropna()
    characters = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    buckets = characters // BUCKET_CHARACTERS + 1

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for some in _portions(batch):
                rows = list(_filed(some["doc_id"].tolist(), some["text"].tolist(), size, buckets))
                yield pd.DataFrame(rows, columns=["bucket", "gone", "sizes", "starts", "docs", "keys"])

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for some in _portions(batch.dropna()):
                yield _digested(some, size)

    found = stored(
        texts.mapInPandas(file, FILED_SCHEMA).groupBy("bucket").applyInPandas(lambda rows: _compared(rows, size, buckets), FOUND_SCHEMA),
        "word-runs",
    )
    candidates = found.filter("NOT gone").groupBy("part").applyInPandas(_candidates, CANDIDATE_SCHEMA)
    # A left join, like the one that cuts the texts, so that both can use one shuffle of them.
    verified = (
        docs.select("doc_id", "text").join(candidates, "doc_id", "left")
        .mapInPandas(digest, DIGEST_SCHEMA)
        .groupBy("bucket")
        .applyInPandas(lambda rows: _verified(rows, size, buckets), PACKED_SCHEMA)
        .groupBy("part")
        .applyInPandas(_unpacked, RUN_SCHEMA)
    )
    return found.filter("gone").groupBy("part").applyInPandas(_unpacked, RUN_SCHEMA).union(verified)


def cut_words(text: str | None, starts: list | None, ends: list | None) -> tuple[str, int, int]:
    """The kept words joined by blanks, the number of words, and how many went."""
    words = (text or "").encode().split()
    if starts is None:
        return b" ".join(words).decode(), len(words), 0
    gone = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(gone, np.minimum(np.concatenate(starts), len(words)), 1)
    np.add.at(gone, np.minimum(np.concatenate(ends), len(words)), -1)
    kept = np.flatnonzero(np.cumsum(gone[:-1]) == 0)
    return b" ".join([words[k] for k in kept]).decode(), len(words), len(words) - len(kept)


def drop_repeated_words(docs: DataFrame, size: int = 13, digest: bool = False) -> DataFrame:
    """Every document without words that a smaller doc_id's windows cover: doc_id, n_words, n_removed, kept.

    Words are cut at ASCII white space. A word goes if it lies in a window of ``size`` words whose
    sequence also occurs in a document with a smaller doc_id. With ``digest``, kept_sha256 takes
    the place of the kept text. ``docs`` needs distinct doc_ids and text; other columns are ignored.
    Null text has no words, and shorter documents than a window lose none.
    """
    runs = _gathered(repeated_words(docs, size))
    kept = "kept_sha256" if digest else "kept"

    def cut(text: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        rows = [cut_words(*row) for row in zip(text, starts, ends)]
        if digest:
            rows = [(hashlib.sha256(t.encode()).hexdigest(), n, gone) for t, n, gone in rows]
        return pd.DataFrame(rows, columns=["kept", "n_words", "n_removed"])

    apply = F.pandas_udf(cut, "kept string, n_words long, n_removed long")
    return (
        docs.select("doc_id", "text").join(runs, "doc_id", "left")
        .select("doc_id", apply("text", "starts", "ends").alias("cut"))
        .select("doc_id", "cut.n_words", "cut.n_removed", F.col("cut.kept").alias(kept))
    )
