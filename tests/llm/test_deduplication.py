"""Duplicate removal against brute force, over small texts made up for the tests."""

import hashlib
import random
import re

import xxhash
from pyspark.sql import functions as F

from rowsmith.llm import exact, simhash, substrings
from rowsmith.session import stored

SCHEMA = "doc_id long, text string, component long"  # a column whose name clashes with inner ones


def frame(spark, rows):
    return spark.createDataFrame([(i, t, 0) for i, t in rows], SCHEMA)


def made_up_texts(seed=3, n=60):
    """Near and exact copies, odd white space, null, empty, one long and one repetitive text."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", " \t\n", "A b", "a  B", "a b\n", "é è", "x" * 3000, "word " * 5000]
    while len(texts) < n:
        base = rng.choices(words, k=rng.randrange(150, 400))
        texts.append(" ".join(base))
        for _ in range(rng.randrange(3)):
            copy = list(base)
            copy[rng.randrange(len(copy))] = "changed"
            texts.append("  ".join(copy))
    rows = list(enumerate(texts, 5))
    return rows + [rows[12], (None, texts[12]), (None, "only without id")]


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups_equal_all_pairs(spark):
    rows = made_up_texts()
    prints = [plain_simhash(t) for _, t in rows]
    group = list(range(len(rows)))
    changed = True
    while changed:
        changed = False
        for i in range(len(rows)):
            for j in range(len(rows)):
                if (prints[i] ^ prints[j]).bit_count() <= 2 and group[j] < group[i]:
                    group[i], changed = group[j], True
    smallest = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    expected = sorted(((r[0], f"{p:016x}", smallest[g]) for r, p, g in zip(rows, prints, group)), key=str)
    got = simhash.near_duplicate_groups(frame(spark, rows))
    assert sorted(map(tuple, got.collect()), key=str) == expected
    kept = simhash.drop_near_duplicates(frame(spark, rows))
    assert kept.columns == ["doc_id", "text", "component"]
    assert kept.count() == len(set(group))


def test_fingerprint_blocks_are_not_broadcast(spark):
    """A small file of fingerprints becomes many rows, too many for the memory of one process."""
    prints = stored(spark.range(1000).select(F.xxhash64("id").alias("fp")), "t-fingerprints")
    plan = simhash.linked_fingerprints(prints)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_exact_duplicates(spark):
    rows = made_up_texts()
    normal = lambda t: re.sub(r"[\x20\x09-\x0D]+", " ", t or "")
    groups = {}
    for i, t in rows:
        groups.setdefault(normal(t), []).append(i)
    expected = []
    for i, t in rows:
        members = groups[normal(t)]
        keep = min((m for m in members if m is not None), default=None)
        expected.append((i, keep, len(members), i == keep, hashlib.sha256(normal(t).encode()).hexdigest()))
    got = exact.exact_duplicates(frame(spark, rows))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)
    kept = exact.drop_exact_duplicates(frame(spark, rows))
    assert kept.count() == len(groups) and kept.columns == ["doc_id", "text", "component"]


def test_trie_spills_whole_subtrees():
    rng = random.Random(1)
    keys = [bytes(rng.choices(b"ab", k=rng.randrange(9))) for _ in range(300)]
    trie, out = exact.PatriciaTrie(), []
    for i, key in enumerate(keys):
        trie.add(key, i)
        while trie.size > 40:
            out += trie.spill()
    out += trie.terminals()
    counts, first = {}, {}
    for key, i, n in out:
        counts[key] = counts.get(key, 0) + n
        first[key] = min(first.get(key, i), i)
    assert counts == {k: keys.count(k) for k in keys}
    assert first == {k: keys.index(k) for k in keys}


def removed_by_hand(rows, length):
    raws = [(t or "").encode() for _, t in rows]
    places = {}
    for raw in raws:
        for i in range(len(raw) - length + 1):
            places[raw[i : i + length]] = places.get(raw[i : i + length], 0) + 1
    out = []
    for (doc, _), raw in zip(rows, raws):
        mark = bytearray(len(raw) + 1)
        for i in range(len(raw) - length + 1):
            if places[raw[i : i + length]] > 1:
                mark[i : i + length] = b"\1" * length
        kept = bytes(b for b, m in zip(raw, mark) if not m)
        spans = sum(1 for i in range(len(raw)) if mark[i] and (i == 0 or not mark[i - 1]))
        out.append((doc, len(raw), len(raw) - len(kept), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def test_repeated_substrings_in_both_kinds_of_bucket(spark):
    rows = made_up_texts(n=30)
    expected = removed_by_hand(rows, 150)
    for bucket_ranges in (10_000, 2):
        got = substrings.remove_repeated_substrings(frame(spark, rows), length=150, bucket_ranges=bucket_ranges)
        assert sorted(map(tuple, got.drop("kept").collect()), key=str) == expected


def test_passages_between_rulers_repeat_only_where_equal(spark):
    """Made-up notices between lines of stars, which differ in one name each."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7))
    rows = []
    for notice in range(12):
        passage = " ".join(word() for _ in range(40))
        for _ in range(2):
            ruled = "*" * 40 + (word() + passage)[: 345 + notice] + word() + "*" * 40
            rows.append((len(rows), " ".join([*(word() for _ in range(60)), ruled, *(word() for _ in range(60))])))
    expected = removed_by_hand(rows, 400)
    got = substrings.remove_repeated_substrings(frame(spark, rows))
    assert sorted(map(tuple, got.drop("kept").collect()), key=str) == expected


def test_empty_tables(spark):
    empty = frame(spark, [])
    for result in (
        simhash.near_duplicate_groups(empty), exact.exact_duplicates(empty), substrings.remove_repeated_substrings(empty),
    ):
        assert result.count() == 0
