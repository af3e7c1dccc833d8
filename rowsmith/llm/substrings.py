"""Removal of long byte strings that occur more than once in a set of texts.

A string of ``LENGTH`` bytes that starts at two places is found by sorting the
suffixes of all texts, one suffix bucket at a time. Two means bound the work:

* **Cover sample.** Of every string of ``LENGTH`` bytes, one 64-byte gram is the
  sample, chosen by its hash. Equal strings have equal samples at the same offset,
  which is what a difference cover of positions provides, at a small part of its
  size. Neighbouring suffixes mostly share a sample and form one *range*. A
  range whose sample occurs nowhere else is dropped; equal ranges count as one.
* **Ranks.** A bucket holds the different ranges around one sample. Laid out so
  that their samples fall on one residue, suffixes are told apart by their first
  and last 16 bytes, by a precomputed rank of the blocks between and by the
  distance to the first block, so a tie of any length costs one comparison.

Buckets are sorted in blocks of bounded size. A sample with more than
``BUCKET_RANGES`` different ranges around it, as a passage in very many texts has,
makes each of its suffixes a bucket of its own, counted across all tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.session import read_table, stored

LENGTH = 400
BUCKET_RANGES = 10_000

_GRAM_STEPS = 6  # grams of 2 ** 6 bytes
_GRAM = 1 << _GRAM_STEPS
_STEP = 16
_BLOCK_BYTES = 4 * 1024 * 1024
_SLICE = 1 << 20
_MIX = [np.uint64(xxhash.xxh64_intdigest(bytes([i])) | 1) for i in range(_GRAM_STEPS + 1)]
_HIGH, _LOW = np.uint64(0xFFFFFFFF00000000), np.uint64(0xFFFFFFFF)


def suffix_ranges(raw: bytes, length: int = LENGTH) -> Iterator[tuple[int, int, int]]:
    """``(start, width, sample)``: runs of suffix starts whose first ``length``
    bytes have the same cover sample, at byte ``sample``."""
    for at in range(0, len(raw) - length + 1, _SLICE):
        codes = np.frombuffer(raw[at : at + _SLICE + length - 1], np.uint8).astype(np.uint64) + np.uint64(1)
        for step in range(_GRAM_STEPS):
            codes = codes[: -(1 << step)] * _MIX[step] + codes[1 << step :]
            codes ^= codes >> np.uint64(29)
        codes = (codes * _MIX[-1]) & _HIGH | np.arange(len(codes), dtype=np.uint64)
        window, size = length - _GRAM + 1, 1
        while 2 * size <= window:
            codes = np.minimum(codes[:-size], codes[size:])
            size *= 2
        if window > size:
            codes = np.minimum(codes[: size - window], codes[window - size :])
        samples = (codes & _LOW).astype(np.int64)
        starts = np.flatnonzero(np.diff(samples, prepend=-1))
        widths = np.diff(starts, append=len(samples))
        yield from zip((starts + at).tolist(), widths.tolist(), (samples[starts] + at).tolist())


def _ranked(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Rank of each pair; equal pairs share one."""
    pairs = a.astype(np.uint64) << np.uint64(32) | b.astype(np.uint64)
    return np.unique(pairs, return_inverse=True)[1].astype(np.uint32)


def repeated_starts(ranges: list[tuple[bytes, int, int]], length: int = LENGTH) -> list[np.ndarray]:
    """For each range ``(body, lead, count)``, which of its suffixes' first
    ``length`` bytes start at two places or more. ``body`` runs from the first
    suffix to the end of the last one's ``length`` bytes, ``lead`` is its sample's
    place, ``count`` how often the range occurs."""
    places, end = [], 0
    for body, lead, _ in ranges:
        places.append(end + -(end + lead) % _STEP)
        end = places[-1] + len(body)
    text = np.zeros(end + 2 * _STEP + length, np.uint8)
    for place, (body, _, _) in zip(places, ranges):
        text[place : place + len(body)] = np.frombuffer(body, np.uint8)
    words = np.ndarray((len(text) - 7,), "<u8", text.data, strides=(1,))

    # ranks of the blocks that lie inside every string, whatever its start
    sample = np.arange(0, len(words) - 8, _STEP)
    low, high = np.unique(np.concatenate([words[sample], words[sample + 8]]), return_inverse=True)[1].reshape(2, -1)
    rank, blocks, size = _ranked(low, high), (length - _STEP + 1) // _STEP, 1
    while 2 * size <= blocks:
        rank = _ranked(rank[:-size], rank[size:])
        size *= 2
    if blocks > size:
        rank = _ranked(rank[: size - blocks], rank[blocks - size :])

    widths = [len(body) - length + 1 for body, _, _ in ranges]
    starts = np.concatenate([np.arange(p, p + w) for p, w in zip(places, widths)])
    weight = np.repeat([count for _, _, count in ranges], widths)
    # the distance to the first block tells apart neighbours that share it
    keys = [-starts % _STEP, rank[-(-starts // _STEP)], *(words[starts + at] for at in (0, 8, length - 16, length - 8))]
    order = np.lexsort(keys)
    new = np.ones(len(order), bool)
    new[1:] = np.any([k[order[1:]] != k[order[:-1]] for k in keys], axis=0)
    total = np.add.reduceat(weight[order], np.flatnonzero(new))
    found = np.empty(len(order), bool)
    found[order] = (total >= 2)[np.cumsum(new) - 1]
    return np.split(found, np.cumsum(widths)[:-1])


def _runs(flags: np.ndarray) -> list[tuple[int, int]]:
    """Runs of true values as (first, past the last)."""
    edges = np.flatnonzero(np.diff(flags.astype(np.int8), prepend=0, append=0))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


_RANGE = pa.schema([
    ("id", pa.int64()), ("code", pa.int32()), ("start", pa.int64()), ("width", pa.int32()), ("lead", pa.int32()),
    ("sample", pa.int64()), ("content", pa.int64()),
])
_BODY = pa.schema([
    ("sample", pa.int64()), ("content", pa.int64()), ("n", pa.int64()), ("lead", pa.int32()), ("body", pa.binary()),
])
_FOUND = pa.schema([("sample", pa.int64()), ("content", pa.int64()), ("first", pa.int32()), ("past", pa.int32())])
_NAMED = pa.schema([("sample", pa.int64()), ("content", pa.int64()), ("place", pa.int32()), ("n", pa.int64()), ("name", pa.binary())])
_RESULT = pa.schema([
    ("id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
    ("kept_sha256", pa.string()), ("kept", pa.binary()),
])


def _ddl(schema: pa.Schema) -> str:
    names = {pa.int64(): "long", pa.int32(): "int", pa.binary(): "binary", pa.string(): "string"}
    return ", ".join(f"{field.name} {names[field.type]}" for field in schema)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _ranges_of(texts: DataFrame, length: int) -> DataFrame:
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = lambda part: _signed(xxhash.xxh3_64_intdigest(part))
        for batch in batches:
            rows = []
            for doc, code, raw in zip(*(batch[c].to_pylist() for c in ("id", "code", "raw"))):
                for start, width, sample in suffix_ranges(raw, length):
                    content = digest(raw[start : start + width - 1 + length])
                    rows.append((doc, code, start, width, sample - start, digest(raw[sample : sample + _GRAM]), content))
                if len(rows) > 100_000:
                    yield _batch(rows, _RANGE)
                    rows = []
            yield _batch(rows, _RANGE)

    return texts.mapInArrow(found, _ddl(_RANGE))


def _bodies(texts: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """Bytes of the ``wanted`` ranges, read from the text each first occurs in."""
    per_text = wanted.select("first.*", "sample", "content", "n").groupBy("id", "code").agg(
        F.collect_list(F.struct("start", "width", "lead", "sample", "content", "n")).alias("ranges")
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _batch([
                (r["sample"], r["content"], r["n"], r["lead"], raw[r["start"] : r["start"] + r["width"] - 1 + length])
                for raw, ranges in zip(batch["raw"].to_pylist(), batch["ranges"].to_pylist()) for r in ranges
            ], _BODY)

    return _joined(texts, per_text, "inner").select("raw", "ranges").mapInArrow(cut, _ddl(_BODY))


def _joined(texts: DataFrame, per_text: DataFrame, how: str) -> DataFrame:
    a, b = texts.alias("a"), per_text.alias("b")
    same = F.col("a.id").eqNullSafe(F.col("b.id")) & (F.col("a.code") == F.col("b.code"))
    return a.join(b, same, how).select("a.*", *[f"b.{c}" for c in per_text.columns if c not in ("id", "code")])


def _sorted_buckets(bodies: DataFrame, length: int) -> DataFrame:
    """Repeated starts of ranges whose buckets fit a task: whole buckets, in blocks."""
    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block: dict[tuple[int, int], tuple[bytes, int, int]] = {}
        size, current = 0, None

        def finished() -> pa.RecordBatch:
            flags = repeated_starts(list(block.values()), length) if block else []
            return _batch([(*key, *run) for key, found in zip(block, flags) for run in _runs(found)], _FOUND)

        for batch in batches:
            for sample, content, n, lead, body in zip(*(batch[c].to_pylist() for c in _BODY.names)):
                if sample != current and size > _BLOCK_BYTES:
                    yield finished()
                    block, size = {}, 0
                current = sample
                if (sample, content) not in block:  # a repeated row reads its ranges again
                    block[sample, content] = body, lead, n
                    size += len(body)
        yield finished()

    return bodies.repartition("sample").sortWithinPartitions("sample").mapInArrow(sort, _ddl(_FOUND))


def _counted_suffixes(bodies: DataFrame, length: int) -> DataFrame:
    """Repeated starts of ranges in buckets too large for a task: every suffix by itself."""
    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sample, content, n, _, body in zip(*(batch[c].to_pylist() for c in _BODY.names)):
                names = [xxhash.xxh3_128_digest(body[i : i + length]) for i in range(len(body) - length + 1)]
                yield _batch([(sample, content, i, n, name) for i, name in enumerate(names)], _NAMED)

    suffixes = bodies.dropDuplicates(["sample", "content"]).mapInArrow(named, _ddl(_NAMED))
    suffixes = stored(suffixes, "suffixes")
    repeated = suffixes.groupBy("name").agg(F.sum("n").alias("total")).where("total >= 2")
    return suffixes.join(repeated, "name", "left_semi").select(
        "sample", "content", F.col("place").alias("first"), (F.col("place") + 1).alias("past")
    )


def _repeated_ranges(texts: DataFrame, ranges: DataFrame, length: int, bucket_ranges: int) -> DataFrame:
    """``(sample, content, first, past)``: suffixes of each distinct range that repeat."""
    distinct = ranges.groupBy("sample", "content").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("id", "code", "start", "width", "lead")).alias("first")
    )
    distinct = stored(distinct, "distinct-ranges")
    buckets = distinct.groupBy("sample").agg(F.count(F.lit(1)).alias("in_bucket"), F.sum("n").alias("places")).where("places >= 2")
    shared = stored(distinct.join(buckets.drop("places"), "sample"), "shared-ranges")
    alone = shared.where("in_bucket = 1").select("sample", "content", F.lit(0).alias("first"), F.col("first.width").alias("past"))
    bodies = stored(_bodies(texts, shared.where("in_bucket > 1"), length).join(
        buckets.where(F.col("in_bucket") > bucket_ranges).select("sample", F.lit(True).alias("large")), "sample", "left"
    ), "range-bodies")
    return alone.unionByName(_sorted_buckets(bodies.where("large IS NULL").drop("large"), length)).unionByName(
        _counted_suffixes(bodies.where("large").drop("large"), length)
    )


def remove_repeated_substrings(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH, bucket_ranges: int = BUCKET_RANGES,
) -> DataFrame:
    """``(<id_col>, n_bytes, n_removed, n_spans, kept_sha256, kept)`` for every row.

    Removes each byte that lies in a string of ``length`` bytes, at least 80, which
    also starts at another place in any text, the same one included. ``kept`` is
    what remains as bytes, since a cut may fall inside a character; ``n_spans``
    counts removed runs. A null text counts as empty. Ids are integers; a repeated
    row repeats its text. Other columns of ``docs`` are left out."""
    texts = docs.select(
        F.col(id_col).cast("long").alias("id"), F.hash(text_col).alias("code"),
        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("raw"),
    )
    ranges = stored(_ranges_of(texts, length), "suffix-ranges")
    repeated = stored(_repeated_ranges(texts, ranges, length, bucket_ranges), "repeated-ranges")
    # rows of equal id and text have the same ranges, so a set of spans serves them all
    spans = ranges.join(repeated, ["sample", "content"]).groupBy("id", "code").agg(
        F.collect_set(F.struct((F.col("start") + F.col("first")).alias("lo"), (F.col("start") + F.col("past")).alias("hi"))).alias("spans")
    )

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, raw, spans in zip(*(batch[c].to_pylist() for c in ("id", "raw", "spans"))):
                kept, at, n_spans = [], 0, 0
                for lo, hi in sorted((s["lo"], s["hi"] - 1 + length) for s in spans or ()):
                    if lo > at or not n_spans:
                        kept.append(raw[at:lo])
                        n_spans += 1
                    at = max(at, hi)
                rest = b"".join([*kept, raw[at:]])
                rows.append((doc, len(raw), len(raw) - len(rest), n_spans, hashlib.sha256(rest).hexdigest(), rest))
            yield _batch(rows, _RESULT)

    return _joined(texts, spans, "left").select("id", "raw", "spans").mapInArrow(remove, _ddl(_RESULT)).withColumnRenamed("id", id_col)


def document_repeated_substrings(spark: SparkSession, root: str) -> DataFrame:
    """Bytes of every document that repeat elsewhere over 400 bytes, and what remains."""
    return remove_repeated_substrings(read_table(spark, root, "documents")).drop("kept")
