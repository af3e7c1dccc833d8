"""Near-duplicate groups by SimHash fingerprints and pivot distance tables.

A fingerprint's bit is the majority vote of its word shingles' hashes. Every
distinct fingerprint gets a table row of Hamming distances to fixed reference
fingerprints (pivots), computed once. By the triangle inequality two
fingerprints within ``max_bits`` of each other differ by at most ``max_bits``
in every distance, so pairs with a larger coordinate difference are discarded
before the surviving pairs are verified bit by bit.

Pairs are only formed between fingerprints that agree outside ``max_bits`` of
eight bytes. Some choice of bytes holds all differing bits of any pair within
``max_bits``, so no link is lost, and a block holds at most 256**max_bits
fingerprints however many documents share one text: documents with equal
fingerprints are merged beforehand.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.operators.components import component_stars
from rowsmith.session import read_table, stored

SHINGLE_WORDS = 3
MAX_BITS = 2
#: Distances to eight pivots fill one 64-bit word, a byte each.
PIVOT_WORDS = 2

_HASH_SEED = 42
_LOW_BITS = np.uint64(0x0101010101010101)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit fingerprint of ``text`` as a signed integer; 0 without words.

    ASCII letters are lower-cased and words end at ASCII white space. A text
    with fewer words than a shingle is one shingle."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64)
    rows = np.zeros(-(-len(hashes) // 255) * 255, np.uint64)
    rows[: len(hashes)] = hashes
    votes = np.zeros((8, 8), np.int64)
    for bit in range(8):  # one byte per lane, so sums of 255 rows cannot overflow
        lanes = ((rows >> np.uint64(bit)) & _LOW_BITS).reshape(-1, 255).sum(axis=1, dtype=np.uint64)
        votes[:, bit] = lanes.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    bits = (2 * votes.ravel() > len(hashes)).astype(np.uint8)
    return int(np.packbits(bits, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Column form of :func:`simhash`."""

    @F.pandas_udf("long")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return hashed(text)


def _distance(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def pivot_table(fingerprints: DataFrame) -> DataFrame:
    """Add ``pivots_0``, ``pivots_1``: distances of ``fp`` to eight references each."""
    columns = {}
    for word in range(PIVOT_WORDS):
        refs = [_signed(xxhash.xxh64_intdigest(bytes([word, i]))) for i in range(8)]
        packed = [F.shiftleft(_distance(F.col("fp"), F.lit(r)).cast("long"), 8 * i) for i, r in enumerate(refs)]
        columns[f"pivots_{word}"] = reduce(Column.bitwiseOR, packed)
    return fingerprints.withColumns(columns)


def _coordinates_within(max_bits: int) -> Column:
    """True if no pivot distance of rows ``a`` and ``b`` differs by more than ``max_bits``."""
    coordinate = lambda side, word, i: F.shiftright(f"{side}.pivots_{word}", 8 * i).bitwiseAND(F.lit(255))
    return reduce(Column.__and__, [
        F.abs(coordinate("a", word, i) - coordinate("b", word, i)) <= max_bits
        for word in range(PIVOT_WORDS) for i in range(8)
    ])


def linked_fingerprints(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``(src, dst)``, src < dst, of distinct ``fp`` that differ in 1 to
    ``max_bits`` bits. A pair may come more than once."""
    masks = [
        _signed(~sum(0xFF << (8 * byte) for byte in free) & (2**64 - 1))
        for free in combinations(range(8), max_bits)
    ]
    keyed = pivot_table(fingerprints.select("fp")).select(
        "*", F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in masks])).alias("mask", "block")
    )
    # the planner sees the small stored file, not the many rows made of each fingerprint, and would broadcast them
    a, b = keyed.alias("a").hint("merge"), keyed.alias("b")
    same_block = (F.col("a.block") == F.col("b.block")) & (F.col("a.mask") == F.col("b.mask"))
    return a.join(
        b,
        same_block & (F.col("a.fp") < F.col("b.fp")) & _coordinates_within(max_bits)
        & (_distance(F.col("a.fp"), F.col("b.fp")) <= max_bits),
    ).select(F.col("a.fp").alias("src"), F.col("b.fp").alias("dst"))


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
) -> DataFrame:
    """``(<id_col>, fingerprint, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links of at most
    ``max_bits`` differing bits, the row's own included. Null and wordless texts
    have fingerprint zero and link like any other. Repeated rows stay repeated; a
    group whose ids are all null has a null ``component_id``. Other columns of
    ``docs`` are left out."""
    prints = stored(
        docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("fp")), "fingerprints"
    )
    firsts = stored(prints.groupBy("fp").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    stars = component_stars(linked_fingerprints(firsts, max_bits))
    members = firsts.join(stars, firsts.fp == stars.id, "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("root")
    )
    smallest = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = members.join(smallest, "root").select("fp", "component_id")
    return prints.join(groups, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
) -> DataFrame:
    """The rows of ``docs`` that stay when each group keeps one, with their columns:
    the row with the smallest id and, of rows that share it, the smallest text hash."""
    key = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"))
    groups = near_duplicate_groups(docs.select(key.alias("key"), text_col), "key", text_col, shingle_words, max_bits)
    first = groups.select(F.col("component_id.id").alias("_id"), F.col("component_id.text_hash").alias("_hash")).distinct()
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("hash"))
    same = F.col("id").eqNullSafe(F.col("_id")) & (F.col("hash") == F.col("_hash"))
    return rows.join(first, same, "left_semi").dropDuplicates(["id", "hash"]).select("row.*")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document: shingles of three words, two bits."""
    return near_duplicate_groups(read_table(spark, root, "documents"))
