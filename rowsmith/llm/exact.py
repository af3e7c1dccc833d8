"""Exact duplicates by Patricia tries over partitions of length and content hash.

Texts equal after squeezing white space meet in one partition, whose task is the
owner of their length and hash. It inserts the full byte strings into compressed
radix tries; a terminal node keeps the smallest identifier and the number of
rows. Tasks that read documents build such tries first, so a text with millions
of copies crosses the shuffle once per task. A trie over its memory bound spills
its largest subtree: the terminals go to the owners, which merge them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.session import read_table

#: Bytes of text that one trie holds before it spills a subtree.
TRIE_BYTES = 64 * 1024 * 1024
_BATCH_BYTES = 8 * 1024 * 1024


def _shared_length(a: bytes, b: bytes) -> int:
    """Length of the common prefix of two different strings of equal length."""
    return int((np.frombuffer(a, np.uint8) != np.frombuffer(b, np.uint8)).argmax())


class _Node:
    __slots__ = ("label", "children", "first_id", "count")

    def __init__(self, label: bytes):
        self.label = label
        self.children: dict[int, _Node] = {}
        self.first_id: int | None = None
        self.count = 0


class PatriciaTrie:
    """Compressed radix trie from byte strings to (smallest id, row count)."""

    def __init__(self) -> None:
        self.root = _Node(b"")
        self.size = 0

    def add(self, key: bytes, first_id: int | None, count: int = 1) -> None:
        """Insert ``key`` or merge into its terminal node; a null id never wins."""
        node, at = self.root, 0
        while at < len(key):
            child = node.children.get(key[at])
            if child is None:
                child = node.children[key[at]] = _Node(key[at:])
                self.size += len(child.label)
            elif not key.startswith(child.label, at):
                reach = min(len(child.label), len(key) - at)
                rest = key[at : at + reach]
                shared = reach if child.label.startswith(rest) else _shared_length(child.label[:reach], rest)
                upper = node.children[key[at]] = _Node(child.label[:shared])
                child.label = child.label[shared:]
                upper.children[child.label[0]] = child
                child = upper
            node, at = child, at + len(child.label)
        node.count += count
        if first_id is not None and (node.first_id is None or first_id < node.first_id):
            node.first_id = first_id

    def _walk(self, node: _Node, prefix: bytes) -> Iterator[tuple[bytes, int | None, int]]:
        stack = [(node, prefix)]
        while stack:
            node, prefix = stack.pop()
            key = prefix + node.label
            if node.count:
                yield key, node.first_id, node.count
            stack.extend((child, key) for child in node.children.values())

    def terminals(self) -> Iterator[tuple[bytes, int | None, int]]:
        """Every key with its smallest id and count."""
        return self._walk(self.root, b"")

    def spill(self) -> Iterator[tuple[bytes, int | None, int]]:
        """Cut off the root's subtree with the most text and give its terminals."""

        def weight(top: _Node) -> int:
            total, stack = 0, [top]
            while stack:
                node = stack.pop()
                total += len(node.label)
                stack.extend(node.children.values())
            return total

        weights = {first: weight(child) for first, child in self.root.children.items()}
        first = max(weights, key=weights.__getitem__)
        self.size -= weights[first]
        return self._walk(self.root.children.pop(first), b"")


def normalised(text: Column) -> Column:
    """``text`` with each run of ASCII white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows in record batches of bounded size; the first field's length counts."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[0]) + 50
        if size >= _BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


_PARTIAL = pa.schema([("body", pa.binary()), ("first_id", pa.int64()), ("n", pa.int64())])
_OWNED = pa.schema([("text_sha256", pa.string()), ("keep_id", pa.int64()), ("group_size", pa.int64())])


def _merge_local(batches: Iterator[pa.RecordBatch], trie_bytes: int) -> Iterator[tuple]:
    trie = PatriciaTrie()
    for batch in batches:
        for doc_id, body in zip(batch["first_id"].to_pylist(), batch["body"].to_pylist()):
            trie.add(body, doc_id)
            while trie.size > trie_bytes:
                yield from trie.spill()
    yield from trie.terminals()


def _own(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Rows come sorted by length and hash: one trie at a time is open."""
    trie, current = PatriciaTrie(), None
    owned = lambda: ((hashlib.sha256(key).hexdigest(), first, n) for key, first, n in trie.terminals())
    for batch in batches:
        for length, code, body, first, n in zip(*(batch[c].to_pylist() for c in ("n_bytes", "hash", "body", "first_id", "n"))):
            if (length, code) != current:
                yield from owned()
                trie, current = PatriciaTrie(), (length, code)
            trie.add(body, first, n)
    yield from owned()


def text_owners(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """One row per distinct normalised text: ``(text_sha256, keep_id, group_size)``.
    Ids are integers; null ids count in ``group_size`` and are kept only if the
    text has no other."""
    partial = docs.select(
        normalised(F.col(text_col)).cast("binary").alias("body"), F.col(id_col).cast("long").alias("first_id")
    ).mapInArrow(lambda it: _batches(_merge_local(it, trie_bytes), _PARTIAL), "body binary, first_id long, n long")
    owners = partial.select(F.length("body").alias("n_bytes"), F.xxhash64("body").alias("hash"), "*")
    return (
        owners.repartition("n_bytes", "hash")
        .sortWithinPartitions("n_bytes", "hash")
        .mapInArrow(lambda it: _batches(_own(it), _OWNED), "text_sha256 string, keep_id long, group_size long")
    )


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(<id_col>, keep_id, group_size, kept, text_sha256)`` for every row.

    Texts are equal when identical after white-space runs become one space; a
    null text equals an empty one. The smallest id of a group stays; a row that
    repeats that id and text is marked kept as well, and counts in
    ``group_size``. Other columns of ``docs`` are left out."""
    digests = docs.select(F.col(id_col).cast("long").alias(id_col), F.sha2(normalised(F.col(text_col)), 256).alias("text_sha256"))
    return digests.join(text_owners(docs, id_col, text_col), "text_sha256").select(
        id_col, "keep_id", "group_size", F.col(id_col).eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with their columns; of rows that repeat
    both id and text, one stays."""
    owners = text_owners(docs, id_col, text_col)
    tagged = docs.select(
        F.struct(*docs.columns).alias("row"), F.sha2(normalised(F.col(text_col)), 256).alias("sha"),
        F.col(id_col).cast("long").alias("id"),
    )
    matching = (F.col("sha") == F.col("text_sha256")) & F.col("id").eqNullSafe(F.col("keep_id"))
    return tagged.join(owners, matching, "left_semi").dropDuplicates(["sha", "id"]).select("row.*")


def document_exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which documents stay when of equal texts only the first does."""
    return exact_duplicates(read_table(spark, root, "documents"))
