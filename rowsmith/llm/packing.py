"""Harmonic packing of tokenised documents into fixed-length training sequences.

Harmonic packing sorts items into classes by the reciprocal of how many fit a
bin, and fills each class's bins with that fixed number of items. As documents
may be cut, their pieces are made to fit: full sequences first, then pieces of
exactly 1/2, 1/4, ... of the capacity, and an uncut tail of less than
``TAIL_TOKENS``. Classes of exact fractions leave no gap, and a bin of k tails
of t tokens lacks less than t. Each task fills its own bins, so nothing is
shuffled and a lost task is simply run again. What remains in a task's last
bins is cut into sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from unicodedata import normalize

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.session import read_table

CAPACITY = 2048
#: Tails shorter than this stay whole.
TAIL_TOKENS = 64
END_ID = 1
#: The tokenizer's file in the folder of tokenizers.
TOKENIZER_FILE = "word_bpe_49k.json"

_ID_BYTES = 4
_WORD_END = "</w>"
_MAX_WORDS = 1_000_000
_PART_BYTES = 1 << 20


def _parts(raw: bytes) -> Iterator[bytes]:
    """``raw`` in parts of about ``_PART_BYTES`` that end at spaces, so that few words are held at once."""
    at = 0
    while at < len(raw):
        end = raw.find(b" ", at + _PART_BYTES)
        yield raw[at : end if end >= 0 else len(raw)]
        at = end if end >= 0 else len(raw)


class WordTokens:
    """Token ids of texts, as little-endian 32-bit bytes, by a store of words.

    For tokenizers that ignore case, drop white space and never join tokens across
    it or between a letter and punctuation: a text's ids are its words' ids in
    order. Each word is encoded once; the store starts afresh when full."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        # Spark's tasks use every core already; more threads would only wait for each other
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        tokens = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(tokens.values()) + 1, bool)
        self.ends_word[[i for token, i in tokens.items() if token.endswith(_WORD_END)]] = True
        self.known: dict[bytes, bytes] = {}

    def _learn(self, words: set[bytes]) -> None:
        """Encode ``words``; closing punctuation after a letter is a word of its own."""
        parts = {}
        for word in words:
            body = word.rstrip(b".,;:!?%&#$*")
            # as the tokenizer sees it: a lower-cased capital may end in an accent, which joins the punctuation
            if body and len(body) < len(word) and normalize("NFC", body.decode()).lower()[-1].isalpha():
                parts[word] = body, word[len(body):]
        new = list({p for word in words for p in parts.get(word, (word,))}.difference(self.known))
        letters = [word for word in new if (text := word.decode()).isalpha() and text.islower()]
        if self._learn_letters(letters):
            new = list(set(new).difference(letters))
        for word, encoding in zip(new, self.tokenizer.encode_batch_fast([w.decode() for w in new], add_special_tokens=False)):
            self.known[word] = np.array(encoding.ids, "<u4").tobytes()
        for word, (body, end) in parts.items():
            self.known[word] = self.known[body] + self.known[end]

    def _learn_letters(self, words: list[bytes]) -> bool:
        """Encode words of small letters as one text, where each ends with its only token that ends a
        word. False if the tokenizer finds more word ends, as it may in a script that it does not know."""
        ids = np.array(self.tokenizer.encode(b" ".join(words).decode(), add_special_tokens=False).ids, "<u4")
        ends = ((np.flatnonzero(self.ends_word[ids]) + 1) * _ID_BYTES).tolist()
        if len(ends) != len(words):
            return False
        raw = ids.tobytes()
        self.known.update(zip(words, [raw[start:end] for start, end in zip([0, *ends], ends)]))
        return True

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """The ids of each text. New words are encoded together for about ``_PART_BYTES`` of text."""
        encoded: list[list[bytes]] = []
        group, size = [], 0
        for text in texts:
            encoded.append([])
            raw = text.encode()
            if b"<|" not in raw:  # special tokens such as <|endoftext|> are told by their case
                raw = raw.lower()
            for part in _parts(raw):
                group.append((encoded[-1], part.split()))
                size += len(part)
                if size > _PART_BYTES:
                    self._encode_group(group)
                    group, size = [], 0
        self._encode_group(group)
        return [b"".join(ids) for ids in encoded]

    def _encode_group(self, group: list[tuple[list[bytes], list[bytes]]]) -> None:
        if len(self.known) > _MAX_WORDS:
            self.known.clear()
        missing = set().union(*[words for _, words in group]).difference(self.known)
        if missing:
            self._learn(missing)
        for ids, words in group:
            ids.append(b"".join(map(self.known.__getitem__, words)))


@lru_cache(maxsize=1)
def word_tokens(path: str) -> WordTokens:
    """The process's store for the tokenizer file at ``path``, kept between tasks."""
    return WordTokens(path)


class _Bins:
    """One task's open bins. A piece is (doc_id, start, length, ids, doc_tokens)."""

    def __init__(self, capacity: int, tail_tokens: int, first_sequence: int):
        self.capacity, self.tail_tokens, self.next = capacity, tail_tokens, first_sequence
        self.open: dict[int, list] = defaultdict(list)

    def _close(self, pieces: list) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, length, ids, doc_tokens in pieces:
            yield doc_id, start, length, zlib.crc32(ids), doc_tokens, self.next, offset
            offset += length
        self.next += 1

    def _put(self, piece: tuple) -> Iterator[tuple]:
        length = piece[2]
        pieces = self.open[length]
        pieces.append(piece)
        if len(pieces) == self.capacity // length:
            yield from self._close(self.open.pop(length))

    def _cut(self, piece: tuple, tail_tokens: int) -> Iterator[tuple]:
        """Put ``piece`` into classes of full bins and exact fractions, and what is
        below ``tail_tokens`` into the class of its length."""
        doc_id, start, length, ids, doc_tokens = piece
        at, size = 0, self.capacity
        while at < length:
            if length - at < tail_tokens:
                size = length - at
            while size > length - at:
                size //= 2
            yield from self._put((doc_id, start + at, size, ids[at * _ID_BYTES : (at + size) * _ID_BYTES], doc_tokens))
            at += size

    def add(self, doc_id: int | None, ids: bytes) -> Iterator[tuple]:
        n = len(ids) // _ID_BYTES
        yield from self._cut((doc_id, 0, n, ids, n), self.tail_tokens)

    def finish(self) -> Iterator[tuple]:
        """Tails that filled no bin are cut to exact fractions too; each class's
        rest then goes out in sequences of a power of two."""
        tails = [p for length in sorted(self.open) if length & (length - 1) for p in self.open.pop(length)]
        for piece in tails:
            yield from self._cut(piece, 0)
        for length in sorted(self.open):
            pieces = self.open.pop(length)
            while pieces:
                n = 1 << (len(pieces).bit_length() - 1)
                yield from self._close(pieces[:n])
                pieces = pieces[n:]


_FIELDS = ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
_SCHEMA = pa.schema([(name, pa.int64()) for name in _FIELDS])


def pack_documents(
    docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
    end_id: int = END_ID, capacity: int = CAPACITY, tail_tokens: int = TAIL_TOKENS,
) -> DataFrame:
    """One row per piece of a document: ``(<id_col>, start, length, ids_crc32,
    doc_tokens, sequence_id, offset)``.

    Every text (null: empty) becomes its token ids and ``end_id``, and each id
    lies in exactly one piece. ``ids_crc32`` is the checksum of the piece's ids
    as little-endian 32-bit integers. ``capacity`` is a power of two.
    Repeated rows are packed each; other columns of ``docs`` are left out."""
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokens(tokenizer_path)
        bins = _Bins(capacity, tail_tokens, TaskContext.get().partitionId() << 40)

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows) if rows else [[] for _ in _FIELDS]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], schema=_SCHEMA)

        for documents in batches:
            rows = []
            for doc_id, ids in zip(documents["doc_id"].to_pylist(), encoder.encode(text.as_py() for text in documents["text"])):
                rows += bins.add(doc_id, ids + end)
            yield batch(rows)
        yield batch(list(bins.finish()))

    pieces = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    ).mapInArrow(pack, ", ".join(f"{name} long" for name in _FIELDS))
    return pieces.withColumnRenamed("doc_id", id_col)


def document_sequences(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as pieces of training sequences of up to 2048 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(read_table(spark, root, "documents"), os.path.join(folder, TOKENIZER_FILE))
