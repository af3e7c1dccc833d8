"""Periodic runs, whitening and byte-level BPE against brute force, numpy and the tokenizer's library.

All texts and vectors are made up for the tests."""

import os
import random

import numpy as np

from rowsmith.llm import byte_pairs, whitening, word_runs

ODD = [None, "", "  ", " \t\n x", "one", "it's DON'T 's", "a  b\n c \n\nd", "日本語 🙂\x00\x1c é½٣", "x" * 3000, "ab " * 4000, "\x85 \xa0a"]


def frame(spark, texts):
    """Texts with a repeated row, a row of nulls and columns whose names clash with results."""
    rows = [(i, t, "old", "old", i) for i, t in enumerate(texts)]
    rows += [rows[4], (None,) * 5]
    return spark.createDataFrame(rows, "doc_id long, text string, runs string, token_ids string, _found long")


def every_run(words, min_length):
    """All runs by trying every period at every place."""
    found, n = [], len(words)
    for period in range(1, n // 2 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            smaller = (all(words[start + i] == words[start + i + p] for i in range(length - p)) for p in range(1, period))
            if length >= max(min_length, 2 * period) and not any(smaller):
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_equal_brute_force():
    rng = random.Random(4)
    for _ in range(1500):
        n, letters, min_length = rng.randrange(50), rng.choice([1, 2, 3, 6]), rng.choice([1, 2, 5, 12])
        words = [rng.randrange(letters) for _ in range(n)]
        if n > 3 and rng.random() < 0.5:
            start = rng.randrange(n)
            period = rng.randrange(1, n - start + 1)
            words = [words[start + (i - start) % period] if i >= start else word for i, word in enumerate(words)]
        assert word_runs.find_runs(words, min_length) == every_run(words, min_length)
    assert word_runs.find_runs(["a"] * 50_000) == [(0, 50_000, 1)]


def test_documents_lose_the_repeats_of_runs(spark):
    texts = [*ODD, "start " + "a b c " * 5 + "end", "no repeats here"]
    got = word_runs.document_runs(frame(spark, texts))
    assert got.columns == ["doc_id", "text", "token_ids", "_found", "runs", "collapsed_text"]
    rows = got.collect()
    assert len(rows) == len(texts) + 2
    by_id = {row.doc_id: row for row in rows}
    assert by_id[11].runs == [(1, 15, 3)] and by_id[11].collapsed_text == "start a b c end"
    assert by_id[9].runs == [(0, 4000, 1)] and by_id[9].collapsed_text == "ab"
    assert by_id[0].runs == [] and by_id[0].collapsed_text == "" and by_id[None].runs == []
    assert by_id[12].collapsed_text == "no repeats here"
    assert word_runs.document_runs(frame(spark, ODD).limit(0)).count() == 0


VECTORS = "vec_id long, embedding array<float>, n long"


def whitened(spark, vectors):
    return whitening.whiten(spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors)], VECTORS)).collect()


def test_whitening_equals_the_covariance_method(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(200, 5)) @ rng.normal(size=(5, 7))
    points[:, 3] = 1.5  # a direction without spread
    vectors = [[float(c) for c in p] for p in points]
    odd = [None, [None] * 7, [float("nan")] + [0.0] * 6, [float("inf")] * 7, [], [1.0]]
    rows = whitened(spark, vectors + vectors[:50] * 3 + odd)
    x = np.floor(256 * np.array(vectors, "f4").astype("f8")).astype("i8")
    n, sums = len(x), x.sum(axis=0)
    variances, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    variances, directions = variances[::-1][:4], directions[:, ::-1][:, :4]
    expected = (x - sums / n) @ directions / np.sqrt(variances)
    got = np.zeros((350, 4))
    for row in rows:
        place = row.vec_id if row.vec_id < 200 else (row.vec_id - 200) % 50
        got[row.vec_id, row.component - 1] = row.whitened
        assert row.n == n and row.deviation == ((n * x[place] - sums) ** 2).sum() and row.identity_error < 1e-9
        assert abs(row.explained - variances[row.component - 1] / np.trace(np.cov(x.T, bias=True))) < 1e-9
    assert len(rows) == 350 * 4
    signs = np.sign((got[:200] * expected).sum(axis=0))
    assert np.abs(got[:200] * signs - expected).max() < 1e-7
    assert np.array_equal(got[200:250], got[:50])


def test_whitening_of_too_little(spark):
    assert whitened(spark, []) == [] and whitened(spark, [[1.0, 2.0]] * 3) == [] and whitened(spark, [[], None]) == []
    two = whitened(spark, [[0.0, 0.0], [1.0, 0.0]])
    assert [(row.component, round(abs(row.whitened), 9)) for row in two] == [(1, 1.0), (1, 1.0)]


def library(path):
    import tiktoken

    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    return tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=byte_pairs.read_ranks(path), special_tokens={})


def test_ids_equal_the_library_and_decode_to_the_text(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANKS_FILE)
    rng, tokenizer, encoder = random.Random(8), library(path), byte_pairs.BytePairs(path)
    tokens = byte_pairs.token_bytes(path)
    signs = [" ", "  ", "\n", "\t", "'ll", "é", "漢", "½", "🙂", "!!", "\x1c", "\x85", "the", "q" * 120, "<|endoftext|>", "\U00031350"]
    texts = ["".join(rng.choice(signs) if rng.random() < 0.8 else chr(rng.randrange(0xD800)) for _ in range(rng.randrange(15)))
             for _ in range(5000)]
    texts.append("".join(rng.choices("abc \n", k=1_500_000)))  # longer than a part
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode_ordinary(text)
        assert byte_pairs.decode(ids, tokens) == text.encode()

    docs = byte_pairs.encode_documents(frame(spark, ODD), path)
    both = byte_pairs.encode_and_decode(docs.text, path).alias("both")
    rows = docs.select("*", byte_pairs.decode_ids(docs.token_ids, path).alias("decoded"), both).collect()
    assert len(rows) == len(ODD) + 2 and docs.columns == ["doc_id", "text", "runs", "token_ids", "_found"]
    for row in rows:
        assert np.frombuffer(row.token_ids, "<u4").tolist() == tokenizer.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()
        assert row.both == (row.token_ids, row.decoded)
