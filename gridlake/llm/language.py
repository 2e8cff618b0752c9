"""Language identification for documents that may mix languages.

A word's script narrows its candidate languages, hashed character n-grams score it under
each candidate, and a Viterbi pass over the document's words, which pays a penalty for each
switch, labels spans. The document's language is the one whose spans hold most letters.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
WORD = re.compile(r"[^\W\d_]+")
BUCKETS = 1 << 17
#: First code points of script ranges: Latin, Greek, Cyrillic, Armenian, Hebrew, Arabic, other Asian
#: and African scripts, Latin and Greek additions, kana, Han, Hangul and what follows.
SCRIPT_STARTS = np.array([0x0, 0x370, 0x400, 0x530, 0x590, 0x600, 0x900, 0x1E00, 0x3040, 0x3400, 0xAC00, 0xD7B0])
SAME_SCRIPT = {7: 0}  # additions to Latin
#: Share of a language's words that a script must reach for its words to be candidates.
LEAST_SCRIPT_SHARE = 0.01
#: What a switch costs, in units of log probability.
SWITCH = 12.0
#: Characters labelled, and counted in training, at a time: they bound a worker's memory.
PORTION, TRAINING_PORTION = 500_000, 500_000


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # [bucket, language], log probability of an n-gram
    scripts: np.ndarray  # [script, language], 0 for a candidate and a large negative number for the rest


def grams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of 1 to 4 characters of the bordered, lower-cased words, and the word of each."""
    points = np.frombuffer("".join([f"\n{w.lower()}\n" for w in words]).encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    border = points == 10
    word = (np.cumsum(border) - 1) // 2
    value, last, hashes, owners = np.zeros(len(points), dtype=np.uint64), np.arange(len(points)), [], []
    for n in range(4):
        value = value[: len(points) - n] * np.uint64(0x9E3779B97F4A7C15) + points[n:] + np.uint64(1)
        fits = word[: len(value)] == word[n:]
        if n == 0:
            fits = ~border
        mixed = value[fits] ^ (value[fits] >> np.uint64(29))
        hashes.append((mixed * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(47))
        owners.append(word[: len(value)][fits])
    return np.concatenate(hashes).astype(np.int64), np.concatenate(owners)


def scripts(words: list[str]) -> np.ndarray:
    """Number of the script range of each word's first letter."""
    found = np.searchsorted(SCRIPT_STARTS, [ord(w[0]) for w in words], side="right") - 1
    for k, as_k in SAME_SCRIPT.items():
        found[found == k] = as_k
    return found


def _sample(labelled: DataFrame, sample_rows: int, language_rows: int) -> DataFrame:
    """About ``sample_rows`` of all rows, and as many more of rare languages as bring each to ``language_rows``."""
    place = F.shiftrightunsigned(F.xxhash64("text"), 11) / float(1 << 53)
    held = labelled.groupBy("lang").agg(F.count("*").alias("rows"), F.min(place).alias("least")).collect()
    rows = sum(h["rows"] for h in held)
    if rows <= sample_rows:
        return labelled
    # The least place counts too: rows of equal text share theirs, and all may lie beyond the share.
    share = [(h["lang"], max(sample_rows / rows, language_rows / h["rows"], h["least"])) for h in held]
    shares = labelled.sparkSession.createDataFrame(share, "lang string, share double")
    return labelled.join(F.broadcast(shares), "lang").filter(place <= F.col("share")).select("text", "lang")


def train(labelled: DataFrame, sample_rows: int = 10_000, language_rows: int = 1_000) -> LanguageModel:
    """A model from the text and lang of a sample of labelled rows, with every language among them.

    The sample has about ``sample_rows`` rows, and more where a language would have fewer than about
    ``language_rows``; of a language with no more rows than that, all count. It goes by a hash of the
    text, so reruns agree. Rows without text or lang don't count. Only sums per language, and per
    language and n-gram bucket, reach the driver.
    """
    labelled = _sample(labelled.select("text", "lang").dropna(), sample_rows, language_rows)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                counts = np.zeros(BUCKETS + len(SCRIPT_STARTS), dtype=np.int64)
                portion = np.cumsum(texts.str.len()) // TRAINING_PORTION
                for _, some in texts.groupby(portion):
                    if words := [w for t in some for w in WORD.findall(t)]:
                        counts[:BUCKETS] += np.bincount(grams(words)[0], minlength=BUCKETS)
                        counts[BUCKETS:] += np.bincount(scripts(words), minlength=len(SCRIPT_STARTS))
                used = np.flatnonzero(counts)
                yield pd.DataFrame({"lang": lang, "item": used, "n": counts[used]})

    counts = labelled.mapInPandas(count, "lang string, item int, n long").groupBy("lang", "item").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.zeros((BUCKETS + len(SCRIPT_STARTS), len(languages)))
    table[counts["item"], np.searchsorted(languages, counts["lang"]) if languages else []] = counts["n"]
    found, by_script = table[:BUCKETS] + 0.1, table[BUCKETS:]
    usual = by_script >= LEAST_SCRIPT_SHARE * by_script.sum(axis=0)
    usual |= ~usual.any(axis=1, keepdims=True)  # a script of no language says nothing
    return LanguageModel(languages, np.log(found / found.sum(axis=0)).astype(np.float32), np.where(usual, 0.0, -50.0).astype(np.float32))


def word_scores(words: list[str], model: LanguageModel) -> np.ndarray:
    """[word, language]: log probability, taken relative to the word's best language."""
    hashes, owner = grams(words)
    order = np.argsort(owner, kind="stable")
    starts = np.searchsorted(owner[order], np.arange(len(words)))
    scores = np.add.reduceat(model.scores[hashes[order]], starts, axis=0) / 2 + model.scripts[scripts(words)]
    return scores - scores.max(axis=1, keepdims=True)


def best_path(scores: np.ndarray, lengths: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """The best label of every word of consecutive documents with these lengths, each over 0.

    All documents advance together, the longest first, so that those still running are a prefix.
    """
    by_length = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[by_length]
    running = np.searchsorted(-lengths[by_length], -np.arange(lengths.max()), side="left")
    came_from = np.empty(scores.shape, dtype=np.int16)
    own = np.arange(scores.shape[1], dtype=np.int16)
    value = np.zeros((len(lengths), scores.shape[1]), dtype=np.float32)
    for t, k in enumerate(running):
        before = value[:k]
        best = before.argmax(axis=1)
        top = before[np.arange(k), best][:, None] - np.float32(switch)
        came_from[starts[:k] + t] = np.where(before >= top, own, best[:, None])
        value[:k] = np.maximum(before, top) + scores[starts[:k] + t]
    state, labels = value.argmax(axis=1), np.empty(len(scores), dtype=np.int16)
    for t in range(len(running) - 1, -1, -1):
        k = running[t]
        at = starts[:k] + t
        labels[at] = state[:k]
        state[:k] = came_from[at, state[:k]]
    return labels


def _label(texts: list[str], model: LanguageModel) -> pd.DataFrame:
    words = [WORD.findall(t) for t in texts]
    numbers, distinct = pd.factorize(np.array([w for ws in words for w in ws], dtype=object))
    out = pd.DataFrame({"lang_pred": UNKNOWN, "score": 0.0, "spans": [[] for _ in texts]})
    lengths = np.array([len(ws) for ws in words])
    if not len(distinct) or not model.languages:
        return out
    letters = np.array([sum(map(str.isalpha, w)) for w in distinct])[numbers]
    labels = best_path(word_scores(list(distinct), model)[numbers], lengths[lengths > 0])
    doc = np.repeat(np.arange(len(texts)), lengths)
    held = np.bincount(doc * len(model.languages) + labels, letters, len(texts) * len(model.languages)).reshape(len(texts), -1)
    known = np.flatnonzero(held.sum(axis=1) > 0)
    out.loc[known, "lang_pred"] = np.array(model.languages, dtype=object)[held[known].argmax(axis=1)]
    out.loc[known, "score"] = held[known].max(axis=1) / held[known].sum(axis=1)
    first = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (labels[1:] != labels[:-1])))
    end = np.append(first[1:], len(doc))
    offset = np.cumsum(lengths) - lengths
    spans = out["spans"].tolist()
    for a, b in zip(first.tolist(), end.tolist()):
        spans[doc[a]].append((a - offset[doc[a]], b - offset[doc[a]], model.languages[labels[a]]))
    return out


def _portions(texts: pd.Series) -> list[np.ndarray]:
    """Places of consecutive texts that are labelled together."""
    portion = np.cumsum(texts.str.len().to_numpy()) // PORTION
    return np.split(np.arange(len(texts)), np.flatnonzero(np.diff(portion)) + 1)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Each document's language: doc_id, lang_pred, score, spans.

    score is the share of the letters that lie in spans of lang_pred. spans hold the first
    word, the word after the last, and the language. Only doc_id and text are read, the
    prediction goes by text alone. Null text and text without a letter give ``und``, score 0
    and no spans. Equal texts get equal results, whatever else is in the table.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows in _portions(batch["text"]):
                out = _label(batch["text"].iloc[rows].tolist(), model)
                out.insert(0, "doc_id", batch["doc_id"].iloc[rows].array)
                yield out

    return docs.selectExpr("doc_id", "coalesce(text, '') AS text").mapInPandas(
        run, "doc_id long, lang_pred string, score double, spans array<struct<first: int, end: int, lang: string>>"
    )


def held_out(doc_id: Column | str) -> Column:
    """True for the quarter of documents that training never sees."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def keep_identified(docs: DataFrame, model: LanguageModel, least_score: float = 0.5) -> DataFrame:
    """``docs`` without documents that have no letters or no language that holds ``least_score`` of them.

    The label is made beside the row, so no document moves to another task. Null text has no letters.
    """
    def clear(texts: list[str]) -> pd.Series:
        found = _label(texts, model)
        return (found["lang_pred"] != UNKNOWN) & (found["score"] >= least_score)

    @F.pandas_udf("boolean")
    def identified(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.concat([clear(texts.iloc[rows].tolist()) for rows in _portions(texts)], ignore_index=True)

    return docs.filter(identified(F.coalesce("text", F.lit(""))))
