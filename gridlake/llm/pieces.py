"""SentencePiece BPE encoding by vectorised merge rounds, and decoding.

The text of a batch is cut into words, and all words not seen before are encoded
together: their symbols lie in one flat array, each round finds every word's
best-ranked adjacent pair, merges all its occurrences from the left and compacts
the array, until no word has a pair left that forms a piece.

The model must be a BPE model with byte fallback and identity normalisation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
NO_RANK = np.iinfo(np.int64).max
#: Characters of encoded words after which a worker forgets those that no longer occur.
REMEMBERED = 1_500_000
#: Characters encoded at a time; some twenty numbers for each are in memory.
PORTION = 1_000_000

TOKEN_SCHEMA = "doc_id long, n_tokens long, ids array<int>, decoded string"
DIGEST_SCHEMA = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


class PieceEncoder:
    """Encodes words with the pieces of one model file."""

    def __init__(self, model_file: str):
        self.library = model = SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        normal = [
            i for i in range(size)
            if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i))
        ]
        ids = {model.id_to_piece(i): i for i in normal}
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        # Characters that occur only inside longer pieces get numbers of their own behind the pieces.
        letters = sorted({c for piece in ids for c in piece} - ids.keys())
        symbols = ids | {c: size + k for k, c in enumerate(letters)}
        self.pieces = size
        self.first_unknown = size + len(letters)
        self.of_char = np.arange(0x110000, dtype=np.int64) + self.first_unknown
        for text, number in symbols.items():
            if len(text) == 1:
                self.of_char[ord(text)] = number
        self.char_of = {number: text for text, number in symbols.items() if number >= size}

        scores = {i: model.get_score(i) for i in normal}
        rank = {s: r for r, s in enumerate(sorted(set(scores.values()), reverse=True))}
        self.width = self.first_unknown + 0x110000
        pairs = sorted(
            (symbols[piece[:k]] * self.width + symbols[piece[k:]], rank[scores[i]], i)
            for piece, i in ids.items()
            for k in range(1, len(piece))
            if piece[:k] in symbols and piece[k:] in symbols
        )
        self.pair_keys, self.pair_ranks, self.pair_pieces = (np.array(x, dtype=np.int64) for x in zip(*pairs))
        inner_space = any(SPACE in piece.lstrip(SPACE) for piece in ids)
        self.word = re.compile(".+" if inner_space else f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+", re.DOTALL)
        self.seen: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.held = 0

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Each text's piece ids, without begin or end ids."""
        words = [self.word.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if self.held > REMEMBERED:
            self.older, self.seen, self.held = self.seen, {}, 0
        fresh = set(chain.from_iterable(words)) - self.seen.keys()
        again = fresh & self.older.keys()
        self.seen.update((w, self.older[w]) for w in again)
        self.held += sum(map(len, fresh))
        fresh = list(fresh - again)
        self.seen.update(zip(fresh, self.encode_words(fresh)))
        return [np.frombuffer(b"".join(map(self.seen.__getitem__, ws)), dtype=np.int32).tolist() for ws in words]

    def encode_words(self, words: list[str], together: bool = True) -> list[bytes]:
        """Piece ids of each word, four bytes each. together: merge all occurrences of a pair in one round."""
        if not words:
            return []
        symbols = self.of_char[np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        done: list[tuple[np.ndarray, np.ndarray]] = []
        last_rank = np.full(len(words), -1)
        last_merges = np.zeros(len(words), dtype=np.int64)
        unsafe = np.zeros(len(words), dtype=bool)
        ranks, merged = self.pairs_at(np.arange(len(symbols)), symbols, word)
        while len(symbols):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.minimum.reduceat(ranks, starts)
            present = word[starts]
            # A merge can create a better pair than the one just merged. The library would take that
            # one before the further occurrences, so such a word is encoded again one merge at a time.
            unsafe[present] |= (best <= last_rank[present]) & (last_merges[present] > 1)
            last_rank[present] = np.where(best == NO_RANK, -1, best)

            lengths = np.diff(np.append(starts, len(symbols)))
            best_here = np.repeat(best, lengths)
            ended = (best_here == NO_RANK) | unsafe[word]
            done.append((word[ended], symbols[ended]))
            chosen = np.flatnonzero((ranks == best_here) & ~ended)
            if together:  # of overlapping occurrences, every other one from the left
                run_start = np.append(True, np.diff(chosen) > 1)[: len(chosen)]
                first = chosen[np.maximum.accumulate(np.where(run_start, np.arange(len(chosen)), 0))] if len(chosen) else chosen
                chosen = chosen[(chosen - first) % 2 == 0]
            else:
                chosen = chosen[np.append(True, np.diff(word[chosen]) > 0)[: len(chosen)]]
            last_merges = np.bincount(word[chosen], minlength=len(words))
            symbols[chosen] = merged[chosen]
            keep = ~ended
            keep[chosen + 1] = False
            now_at = np.cumsum(keep)[chosen] - 1
            symbols, word, ranks, merged = symbols[keep], word[keep], ranks[keep], merged[keep]
            changed = np.concatenate([now_at, now_at[now_at > 0] - 1])
            ranks[changed], merged[changed] = self.pairs_at(changed, symbols, word)

        word, symbols = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word, kind="stable")
        word, symbols = word[order], symbols[order]
        if (other := np.flatnonzero(symbols >= self.pieces)).size:
            found, which = np.unique(symbols[other], return_inverse=True)
            spelled = [self.in_bytes(symbol) for symbol in found.tolist()]
            lengths = np.ones(len(symbols), dtype=np.int64)
            lengths[other] = np.array([len(ids) for ids in spelled])[which]
            ends = np.cumsum(lengths)
            symbols, word = np.repeat(symbols, lengths), np.repeat(word, lengths)
            for k, ids in enumerate(spelled):
                starts = (ends - lengths)[other[which == k]]
                symbols[starts[:, None] + np.arange(len(ids))] = ids
        flat = symbols.astype(np.int32).tobytes()
        ends = (4 * np.cumsum(np.bincount(word, minlength=len(words)))).tolist()
        out = [flat[a:b] for a, b in zip([0, *ends], ends)]
        if unsafe.any():
            again = np.flatnonzero(unsafe).tolist()
            for k, ids in zip(again, self.encode_words([words[k] for k in again], together=False)):
                out[k] = ids
        return out

    def pairs_at(self, left: np.ndarray, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and piece of the pairs that begin at these positions; NO_RANK where none can merge."""
        right = np.minimum(left + 1, len(symbols) - 1)
        keys = symbols[left] * self.width + symbols[right]
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        fits = (self.pair_keys[at] == keys) & (word[left] == word[right]) & (left < right)
        return np.where(fits, self.pair_ranks[at], NO_RANK), self.pair_pieces[at]

    def in_bytes(self, symbol: int) -> list[int]:
        """Ids of the UTF-8 bytes of a character that no piece holds alone."""
        char = self.char_of.get(symbol) or chr(symbol - self.first_unknown)
        return [self.byte_ids[b] for b in char.encode()]

    def decode(self, ids: list[list[int]]) -> list[str]:
        return self.library.decode(ids) if ids else []


_ENCODERS: dict[str, PieceEncoder] = {}


def encoder(model_file: str) -> PieceEncoder:
    """The worker's encoder of this file, loaded once."""
    if model_file not in _ENCODERS:
        _ENCODERS[model_file] = PieceEncoder(model_file)
    return _ENCODERS[model_file]


def _encoded(batches: Iterator[pd.DataFrame], model_file: str) -> Iterator[tuple[list, list[list[int]], list[str]]]:
    """Ids and decoded texts of a portion of the documents at a time."""
    pieces = encoder(model_file)
    for batch in batches:
        texts = batch["text"].tolist()
        portion = np.cumsum([len(t) for t in texts]) // PORTION
        for rows in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(portion)) + 1):
            ids = pieces.encode([texts[k] for k in rows])
            yield batch["doc_id"].iloc[rows].tolist(), ids, pieces.decode(ids)


def _documents(docs: DataFrame) -> DataFrame:
    return docs.selectExpr("doc_id", "coalesce(text, '') AS text")


def tokenize(docs: DataFrame, model_file: str) -> DataFrame:
    """Each document's piece ids and the text that they decode to.

    ``docs`` needs doc_id and text; other columns are ignored. Null text counts as empty
    and gives no ids. Repeated rows are encoded each. ``model_file`` is a path that every
    executor can open.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for doc_ids, ids, decoded in _encoded(batches, model_file):
            yield pd.DataFrame({"doc_id": doc_ids, "n_tokens": [len(x) for x in ids], "ids": ids, "decoded": decoded})

    return _documents(docs).mapInPandas(run, TOKEN_SCHEMA)


def token_digests(docs: DataFrame, model_file: str) -> DataFrame:
    """``tokenize`` with SHA-256 digests in place of ids (decimal, comma-joined) and decoded text (UTF-8)."""
    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = list(map(str, range(encoder(model_file).pieces)))
        for doc_ids, ids, decoded in _encoded(batches, model_file):
            yield pd.DataFrame({
                "doc_id": doc_ids,
                "n_tokens": [len(x) for x in ids],
                "ids_sha256": [digest(",".join([names[i] for i in x])) for x in ids],
                "decoded_sha256": list(map(digest, decoded)),
            })

    return _documents(docs).mapInPandas(run, DIGEST_SCHEMA)
