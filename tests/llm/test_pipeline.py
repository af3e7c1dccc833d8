"""The corpus pipeline from end to end, over documents made up for the test."""

import random
from collections import defaultdict

import corpus_pipeline
from rowsmith.session import fresh_dir


def test_pipeline_keeps_one_copy_and_drops_junk(spark):
    rng = random.Random(12)
    words = ["the", "of", "and", "to"] * 4 + [f"{a}{b}{c}" for a in ("ro", "mi", "ta", "le") for b in "nstr" for c in ("ba", "ke", "lo", "du")]
    clean = [" ".join(rng.choices(words, k=rng.randrange(300, 900))) for _ in range(40)]
    texts = {i: text for i, text in enumerate(clean)}
    texts |= {100: clean[0], 101: clean[0].replace(" ", "  "), 102: clean[1] + " end"}  # copies and a near copy
    texts |= {200: "too short", 201: "again and again " * 60, 202: "", 203: None}
    rows = [(i, t, "en", "ab"[i % 2], len(t or "")) for i, t in texts.items()]
    root = fresh_dir(spark, "t-pipeline")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{root}/documents.parquet")
    pieces = defaultdict(list)
    for piece in corpus_pipeline.run(spark, root).collect():
        pieces[piece.doc_id, piece.doc_tokens].append(piece.length)
    kept = {doc_id for doc_id, _ in pieces}
    assert kept <= set(range(40)) and len(kept) > 30
    for (_, doc_tokens), lengths in pieces.items():  # a document may be drawn more than once, also in part
        assert sum(lengths) % doc_tokens == 0


def test_pipeline_of_an_empty_table(spark):
    root = fresh_dir(spark, "t-pipeline")
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{root}/documents.parquet")
    assert corpus_pipeline.run(spark, root).count() == 0
