"""Finding credentials in text: known forms by pattern, unknown ones by tests of randomness.

A long unbroken token is read in the smallest common encoding that has all its characters.
Three tests ask whether it could be uniformly random there: chi-squared over groups of the
alphabet, runs of one kind of character, and the correlation of neighbouring characters.
Keys and tokens are random, words, names and paths are not. How random names and paths of each
length look by chance is measured on ones joined from English words. All tokens of similar
length and encoding are judged together against that: as many are reported as keep the expected
share of ordinary ones among them below a bound.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import islice
from pydoc_data.topics import topics

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlake.llm.storage import stored

ASSIGN = re.compile(
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
RUN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex", "random")
LEAST_VALUE, LEAST_RANDOM = 8, 20

UPPER, LOWER, DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
#: Encodings in the order tried; the last takes the characters of both base64 alphabets.
ENCODINGS = {
    "decimal": DIGITS,
    "hex": DIGITS + "abcdef",
    "upper_hex": DIGITS + "ABCDEF",
    "base32": UPPER + "234567",
    "base64": UPPER + LOWER + DIGITS + "+/",
}
PLACES = {name: {c: k for k, c in enumerate(alphabet)} for name, alphabet in ENCODINGS.items()}
PLACES["base64"] |= {"-": 62, "_": 63}
#: Letters that make up about two thirds of most European texts.
COMMON = frozenset("etaoinsrhlETAOINSRHL")
#: Joined names to measure for each length class, and the lengths measured; longer tokens count as the last class.
ORDINARY, MEASURED = 10_000, range(LEAST_RANDOM, 91)

SPAN = "struct<kind: int, start: int, end: int>"
SCAN_SCHEMA = f"doc_id long, known array<{SPAN}>, tokens array<struct<start: int, end: int, encoding: string, length: int, log_p: int>>"


def _normal_tail(z: float) -> float:
    return max(0.5 * math.erfc(z / math.sqrt(2)), 1e-300)


def _chi_squared_tail(x: float, freedom: int) -> float:
    """Wilson and Hilferty's normal approximation."""
    part = 2 / (9 * freedom)
    return _normal_tail(((x / freedom) ** (1 / 3) - (1 - part)) / math.sqrt(part))


def _kind(c: str) -> int:
    return 0 if c.islower() else 1 if c.isupper() else 2 if c.isdigit() else 3


def _group(c: str) -> int:
    return 0 if c in COMMON else 1 if c.isalpha() else _kind(c)


def _shares(alphabet: str, part: Callable[[str], int]) -> list[float]:
    return [sum(part(c) == k for c in alphabet) / len(alphabet) for k in range(4)]


#: Per encoding, the chance that neighbours are of different kinds, and the share of each group.
EXPECTED = {name: (1 - sum(s * s for s in _shares(a, _kind)), _shares(a, _group)) for name, a in ENCODINGS.items()}


def randomness(token: str) -> tuple[str, float]:
    """The inferred encoding, and the probability that a random token of it looks less random."""
    chars = token.rstrip("=").replace("=", "")
    encoding = next((name for name, places in PLACES.items() if places.keys() >= set(chars)), "base64")
    places, n = PLACES[encoding], len(chars)
    if n < 2 or encoding == "decimal":  # long numbers look random, and are ordinary
        return encoding, 1e-300
    changing, shares = EXPECTED[encoding]
    held = [0] * 4
    for c in chars:
        held[_group(c)] += 1
    uniform = _chi_squared_tail(sum((h - s * n) ** 2 / (s * n) for h, s in zip(held, shares) if s), sum(s > 0 for s in shares) - 1)

    kinds = [_kind(c) for c in chars]
    changes = sum(a != b for a, b in zip(kinds, kinds[1:]))
    mixed = _normal_tail((changing * (n - 1) - changes) / math.sqrt(changing * (1 - changing) * (n - 1)))

    at = [places[c] for c in chars]
    middle = sum(at) / n
    off = [x - middle for x in at]
    power = sum(x * x for x in off)
    serial = sum(a * b for a, b in zip(off, off[1:])) / power if power else 1.0
    independent = _normal_tail(serial * math.sqrt(n))

    # Fisher's combination of three probabilities: chi-squared with six degrees of freedom.
    half = -math.log(uniform) - math.log(mixed) - math.log(independent)
    return encoding, max(math.exp(-half) * (1 + half + half * half / 2), 1e-300)


def length_class(length: int) -> int:
    """Two classes for each doubling of the length."""
    return int(math.log2(length) * 2)


def _log(p: float) -> int:
    return round(100 * math.log10(p))


def ordinary_names(rng: random.Random, words: list[str], lengths: list[int]) -> Iterator[str]:
    """Names and paths as people write them: words joined by case, underscores, hyphens or slashes, some numbered."""
    while True:
        joint, length, name = rng.choice(["", "", "_", "_", "-", "/"]), rng.choice(lengths), ""
        upper = joint == "_" and rng.random() < 0.5
        while len(name) < length:
            word = rng.choice(words)
            name += (joint if name else "") + (word if joint else word.capitalize())
            name += str(rng.randrange(100)) if rng.random() < 0.15 else ""
        yield (name.upper() if upper else name)[:length]


@lru_cache(maxsize=1)
def ordinary_scores() -> dict[int, list[int]]:
    """Per length class, the negated log probabilities of ``randomness`` for joined names, in order.

    The words are those of Python's own language reference, so the scores depend on no table.
    """
    words = sorted({w.lower() for text in topics.values() for w in re.findall(r"[A-Za-z]{2,12}", text)})
    rng, classes = random.Random(11), {}
    for length in MEASURED:
        classes.setdefault(length_class(length), []).append(length)
    return {
        c: sorted(-_log(randomness(name)[1]) for name in islice(ordinary_names(rng, words, lengths), ORDINARY))
        for c, lengths in classes.items()
    }


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the known forms, in order. Per kind from the left, without overlaps."""
    found = [
        (m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= LEAST_VALUE
    ] if ":" in text or "=" in text else []
    for run in RUN.finditer(text):  # both forms lie within such a run
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text, *run.span())]
        found += [(m.start(), 2, m.end()) for m in HEX.finditer(text, *run.span())]
    return sorted(found)


def _scan(text: str) -> tuple[list, list]:
    known, tokens = known_spans(text), []
    for run in RUN.finditer(text):
        start, end = run.span()
        if end - start >= LEAST_RANDOM and not any(a <= start and end <= b for a, _, b in known):
            encoding, p = randomness(run.group())
            tokens.append((start, end, encoding, length_class(end - start), _log(p)))
    return [(kind, start, end) for start, kind, end in known], tokens


def thresholds(scanned: DataFrame, false_share: float) -> dict[str, int]:
    """Per encoding and length class, the least log probability at which a token is reported.

    Benjamini and Hochberg's rule. A token's p-value is the share of ordinary names of its length that
    look as random. It works on counts of each hundredth of a decade, and one number for each of a
    few dozen classes reaches the driver.
    """
    scores = ordinary_scores()
    counts = scanned.select(F.explode("tokens").alias("t")).groupBy("t.encoding", "t.length", "t.log_p").count()
    peers = Window.partitionBy("encoding", "length")
    ranked = counts.select(
        "encoding", "length", "log_p", F.sum("count").over(peers.orderBy(F.desc("log_p"))).alias("up_to"), F.sum("count").over(peers).alias("all")
    )

    @F.pandas_udf("double")
    def as_random(length: pd.Series, log_p: pd.Series) -> pd.Series:
        at_least = [bisect_right(scores[c], -x) for c, x in zip(length, log_p)]
        return pd.Series(at_least, dtype="float64").add(1) / (ORDINARY + 1)

    held = ranked.filter(as_random(F.least("length", F.lit(max(scores))), F.col("log_p")) * F.col("all") <= false_share * F.col("up_to"))
    return {f"{r['encoding']} {r['length']}": r["log_p"] for r in held.groupBy("encoding", "length").agg(F.min("log_p").alias("log_p")).collect()}


def find_credentials(docs: DataFrame, false_share: float = 0.01) -> DataFrame:
    """(doc_id, spans): each document's credentials as (kind, start, end) in code points, in order.

    kind is the place in ``KINDS``. ``false_share`` bounds the expected share of ordinary names among
    the tokens reported for their randomness alone. Digits alone are never reported so. ``docs`` needs
    doc_id and text; other columns are ignored. Null text counts as empty and has no spans; repeated
    rows are searched each.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [_scan(t) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "known": [x[0] for x in found], "tokens": [x[1] for x in found]})

    scanned = stored(
        docs.selectExpr("doc_id", "coalesce(text, '') AS text").mapInPandas(run, SCAN_SCHEMA), "credentials"
    )
    least = thresholds(scanned, false_share)
    limit = F.create_map(*[F.lit(x) for pair in least.items() for x in pair]) if least else F.lit(None).cast("map<string,int>")
    reported = F.transform(
        F.filter("tokens", lambda t: F.coalesce(t["log_p"] >= limit[F.concat_ws(" ", t["encoding"], t["length"])], F.lit(False))),
        lambda t: F.struct(F.lit(KINDS.index("random")).alias("kind"), t["start"].alias("start"), t["end"].alias("end")),
    )
    in_order = F.expr("array_sort(spans, (a, b) -> if(a.start <> b.start, a.start - b.start, a.kind - b.kind))")
    return scanned.select("doc_id", F.concat("known", reported).alias("spans")).select("doc_id", in_order.alias("spans"))


def span_digests(found: DataFrame) -> DataFrame:
    """Counts of the known forms, a digest of their spans, and all spans as text kind:start:end."""
    def text(spans: str) -> str:
        names = ", ".join(f"'{k}'" for k in KINDS)
        return f"array_join(transform({spans}, s -> concat_ws(':', array({names})[s.kind], s.start, s.end)), ',')"

    counts = [f"bigint(size(filter(spans, s -> s.kind = {k}))) AS n_{name}" for k, name in enumerate(KINDS[:3])]
    return found.selectExpr(
        "doc_id", *counts, f"sha2({text('filter(spans, s -> s.kind < 3)')}, 256) AS base_sha256", f"{text('spans')} AS spans"
    )
