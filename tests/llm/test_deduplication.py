"""Deduplication operators against brute force on small tables."""

import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
import xxhash
from sample_texts import documents, none, texts, words

from gridlake.llm import line_dedup, recompression, simhash, suffix_dedup


def by_id(df, value):
    return {r["doc_id"]: r[value] for r in df.collect()}


@pytest.mark.parametrize("most_fragments", [20_000, 2])
def test_repeated_bytes_go_everywhere(spark, monkeypatch, most_fragments):
    monkeypatch.setattr(suffix_dedup, "MOST_FRAGMENTS", most_fragments)
    size, docs = 60, {r.doc_id: (r.text or "").encode() for r in documents(spark).collect()}
    places = Counter(t[i : i + size] for t in docs.values() for i in range(len(t) - size + 1))
    expected = {}
    for doc_id, t in docs.items():
        gone = bytearray(len(t))
        for i in range(len(t) - size + 1):
            if places[t[i : i + size]] > 1:
                gone[i : i + size] = b"\1" * size
        expected[doc_id] = bytes(b for b, g in zip(t, gone) if not g)
    assert by_id(suffix_dedup.drop_repeated_bytes(documents(spark), size), "kept") == expected
    assert suffix_dedup.drop_repeated_bytes(none(spark), size).count() == 0


def settled_fragments(portions, buckets=1):
    """The rows of keys, and the documents whose fragments count as a whole."""
    columns = [c.split()[0] for c in suffix_dedup.KEY_SCHEMA.split(", ")]
    rows = [row for p in portions for row in suffix_dedup._keys(np.array(list(p)), list(p.values()), 60, buckets)]
    rows = pd.DataFrame(rows, columns=columns)
    found = suffix_dedup._settled(rows)
    return rows, {d for d, whole in zip(found["doc_id"], found["whole"]) if any(whole)}


def test_bytes_decide_where_fragment_hashes_collide(monkeypatch):
    monkeypatch.setattr(suffix_dedup.Prefixes, "of", lambda self, start, end: np.zeros(len(start), dtype=np.uint64))
    one, other = (words(random.Random(k), 40)[:60].encode() for k in (7, 8))
    assert settled_fragments([{1: one, 2: other, 3: one}])[1] == {1, 3}
    assert settled_fragments([{1: one}, {2: other}, {3: one}])[1] == {1, 3}


def test_places_of_one_copied_fragment_spread():
    copies = {k: words(random.Random(7), 40)[:60].encode() for k in range(50)}
    rows, whole = settled_fragments([copies], buckets=8)
    assert whole == set(copies) and rows.loc[rows["known"], "bucket"].nunique() == 8


@pytest.mark.parametrize("characters", [24_000_000, 5_000])
def test_repeated_words_stay_in_the_first_document(spark, monkeypatch, characters):
    monkeypatch.setattr(recompression, "BUCKET_CHARACTERS", characters)
    seen, expected = set(), {}
    for doc_id, t in sorted(by_id(documents(spark), "text").items()):
        ws = (t or "").encode().split()
        windows = [tuple(ws[i : i + 13]) for i in range(len(ws) - 12)]
        gone = {k for i, w in enumerate(windows) if w in seen for k in range(i, i + 13)}
        seen.update(windows)
        expected[doc_id] = b" ".join(w for k, w in enumerate(ws) if k not in gone).decode()
    assert by_id(recompression.drop_repeated_words(documents(spark)), "kept") == expected
    assert recompression.drop_repeated_words(none(spark)).count() == 0


def test_words_decide_where_window_keys_collide(monkeypatch):
    monkeypatch.setattr(recompression, "mix", lambda a, b: np.zeros_like(a))
    rng = random.Random(6)
    shared, rows = words(rng, 13), []
    docs = {1: f"{words(rng, 20)} {shared}", 2: words(rng, 40), 3: f"{shared} {words(rng, 20)}"}
    assert not any(row[1] for row in recompression._filed([1, 2], [docs[1], docs[2]], 13, 1))
    for doc_id, text in docs.items():
        rows += recompression._filed([doc_id], [text], 13, 1)
    found = recompression._compared(pd.DataFrame(rows, columns=["bucket", "gone", "sizes", "starts", "docs", "keys"]), 13, 1)
    found = recompression._candidates(found)
    found["text"] = found["doc_id"].map(docs)
    repeats = recompression._unpacked(recompression._verified(recompression._digested(found, 13), 13, 1))
    assert [(r.doc_id, list(r.starts), list(r.ends)) for r in repeats.itertuples()] == [(3, [0], [13])]


def test_repeated_lines_stay_at_their_first_place(spark):
    report = {r.doc_id: r for r in line_dedup.line_report(documents(spark)).collect()}
    shared = [3 * k + 1 for k, t in enumerate(texts()) if t and t.count("\n") == 2 and len(t) > 50]
    assert [report[d].n_removed for d in shared] == [0] + [1] * (len(shared) - 1)
    copies = [3 * k + 1 for k, t in enumerate(texts()) if t == texts()[5]]
    assert [report[d].n_removed for d in copies] == [0, 1]
    assert report[1].text is None and report[4].text == ""
    kept = line_dedup.drop_repeated_lines(documents(spark))
    assert kept.columns == documents(spark).columns
    assert set(by_id(kept, "text")) == set(report) - {copies[1]}
    assert line_dedup.line_report(none(spark)).count() == 0


@pytest.mark.parametrize("hot_keys", [1000, 1])
def test_whole_copies_of_lines_go(spark, monkeypatch, hot_keys):
    monkeypatch.setattr(line_dedup, "HOT_KEYS", hot_keys)
    # Invented lines of 20, 49, 18 and 2 words, then short random ones with blank lines between.
    rng = random.Random(4)
    copied = "\n".join(words(rng, n) for n in (20, 49, 18, 2))
    lines = ["", " "] + [words(rng, n) for n in (1, 2, 4, 7, 12, 30)]
    rows = [copied, copied, f"{copied}\n\n", f"\n{copied}\n\n", f"new\n{copied}\nnew"]
    for _ in range(60):
        piece = rng.choice(rows).split("\n")
        a = rng.randrange(len(piece))
        rows.append("\n".join(rng.choices(lines, k=3) + piece[a : a + rng.randrange(1, 12)] + rng.choices(lines, k=3)))
    seen, expected = {}, {}
    for k, text in enumerate(rows):
        cut, gone = text.split("\n"), set()
        for a in range(len(cut)):
            for b in range(a + 1, len(cut) + 1):
                if len(" ".join(cut[a:b]).split()) >= 50 and seen.setdefault(tuple(cut[a:b]), (k, a)) < (k, a):
                    gone.update(range(a, b))
        expected[k] = "\n".join(line for i, line in enumerate(cut) if i not in gone)
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    assert expected[1] == "" and expected[4] == "new\nnew"
    assert by_id(line_dedup.line_report(docs), "text") == expected
    assert not {1, 2, 3} & set(by_id(line_dedup.drop_repeated_lines(docs), "text"))


def test_matches_of_lines_grow_both_ways():
    # Invented lines of ten words; the second text has eight of the first one's twelve.
    rng = random.Random(9)
    lines = [words(rng, 10) for _ in range(16)]
    one, other = lines[:12], lines[12:14] + lines[2:10] + lines[14:]
    places = [{h: at for h, *at in line_dedup.selected_lines("\n".join(x), 50)} for x in (one, other)]
    reached = set()
    for h in places[0].keys() & places[1].keys():
        (_, at_one, around_one), (first, at, around) = places[0][h], places[1][h]
        (_, a, b), *open_stretches = line_dedup.grown(around, at, (around_one, at_one), 50)
        reached.update(range(first + a, first + b))
        assert all(a_ < a or b_ > b for _, a_, b_ in open_stretches)
    assert reached == set(range(2, 10))


def test_many_blank_lines_cost_no_more(spark):
    text = "\n" * 200_000 + words(random.Random(2), 60) + "\n" * 200_000
    docs = spark.createDataFrame([(1, text), (2, text)], "doc_id long, text string")
    assert by_id(line_dedup.line_report(docs), "n_removed") == {1: 0, 2: 400_001}


def fingerprint(text):
    ws = [bytes(w) for w in (text or "").encode().lower().split()]
    shingles = [b" ".join(ws[i : i + 3]) for i in range(max(1, len(ws) - 2))] if ws else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def least_reachable(ids, linked):
    group = {i: i for i in ids}
    for _ in ids:
        for a in ids:
            for b in ids:
                if linked(a, b):
                    group[a] = group[b] = min(group[a], group[b])
    return group


def test_simhash_groups(spark):
    prints = {d: fingerprint(t) for d, t in by_id(documents(spark), "text").items()}
    expected = least_reachable(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    found = simhash.near_duplicates(documents(spark)).collect()
    assert {r.doc_id: int(r.fingerprint, 16) for r in found} == prints
    assert {r.doc_id: r.component_id for r in found} == expected
    kept = simhash.keep_one_per_group(documents(spark))
    assert set(by_id(kept, "text")) == set(expected.values())
    assert simhash.near_duplicates(none(spark)).count() == 0


def test_fingerprints_are_not_broadcast_however_small_their_files(spark):
    links = simhash.fingerprint_links(spark.range(9).selectExpr("id AS bits"), 3)
    assert "Broadcast" not in links._jdf.queryExecution().toString()


def test_documents_to_drop_are_not_broadcast(spark, tmp_path):
    documents(spark).write.parquet(str(tmp_path / "documents"))
    kept = simhash.keep_one_per_group(spark.read.parquet(str(tmp_path / "documents")))
    assert "Broadcast" not in kept._jdf.queryExecution().toString()


@pytest.mark.parametrize("block", [4096, 3])
def test_fingerprints_within_three_bits_are_joined(spark, monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK", block)
    start = 0x0123456789ABCDEF
    prints = [start ^ (1 << a) ^ (1 << b) ^ (1 << c) for a, b, c in [(0, 1, 2), (0, 33, 62), (5, 31, 32), (40, 41, 42)]]
    prints += [start, 0x7EDCBA9876543210, 0]
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "bits long"), 3).collect()
    joined = defaultdict(set)
    for a, b in links:
        joined[a] |= {b}
        joined[b] |= {a}
    reached, waiting = {start}, [start]
    while waiting:
        new = joined[waiting.pop()] - reached
        reached |= new
        waiting += new
    assert reached == set(prints[:5])
