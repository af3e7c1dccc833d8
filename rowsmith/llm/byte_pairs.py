"""Byte-level BPE: texts to token ids and back, by a file of ranked byte strings.

A text is split into words, and the bytes of each distinct word are folded into
tokens: the adjacent pieces whose union has the lowest rank are joined, leftmost
first, until no union has a rank. All new words of a batch are folded at once, and
workers remember them, so a word is folded once however often it occurs. Decoding concatenates the tokens' bytes.

Ids are kept packed, as little-endian unsigned 32-bit integers in one binary value:
``length(ids) / 4`` tokens. ``numpy.frombuffer(ids, "<u4")`` unpacks them.
"""

from __future__ import annotations

import base64
import os
import re
import sys
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.session import read_table

#: The rank file in the folder of tokenizers.
RANKS_FILE = "byte_bpe_50k.tiktoken"

# Characters with the Unicode property White_Space, then the letters and numbers
# that Unicode 16 added, which Python's own tables may lack.
_SPACES = r"\t-\r \x85\xa0  -     　"
_NEW_LETTERS = (
    r"\U00001c89-\U00001c8a\U0000a7cb-\U0000a7cd\U0000a7da-\U0000a7dc\U000105c0-\U000105f3\U00010d4a-\U00010d65"
    r"\U00010d6f-\U00010d85\U00010ec2-\U00010ec4\U00011380-\U00011389\U0001138b\U0001138e\U00011390-\U000113b5"
    r"\U000113b7\U000113d1\U000113d3\U00011bc0-\U00011be0\U00013460-\U000143fa\U00016100-\U0001611d"
    r"\U00016d40-\U00016d6c\U00018cff\U0001e5d0-\U0001e5ed\U0001e5f0"
)
_NEW_NUMBERS = (
    r"\U00010d40-\U00010d49\U000116d0-\U000116e3\U00011bf0-\U00011bf9\U00016130-\U00016139\U00016d70-\U00016d79"
    r"\U0001ccf0-\U0001ccf9\U0001e5f1-\U0001e5fa"
)
_ID_BYTES = 4
_LONG_WORD = 100
_MAX_WORDS = 150_000
_PART_CHARS = 1 << 20
_SPACE_RUN = re.compile(r"\s ")
_SPACE_START = re.compile(f"[^{_SPACES}][{_SPACES}]")


def _characters(category: str) -> str:
    """A regular expression's ranges of the characters in a general category such as ``L``."""
    runs = groupby(range(sys.maxunicode + 1), lambda c: unicodedata.category(chr(c))[0] == category)
    members = (list(run) for found, run in runs if found)
    return "".join(f"\\U{run[0]:08x}-\\U{run[-1]:08x}" for run in members)


@lru_cache(maxsize=1)
def word_pattern() -> re.Pattern:
    """Words as the rank files expect them: English contractions, then letters, numbers or other signs
    with a space before them, then white space, whose last character goes to a following word."""
    letters, numbers = _characters("L") + _NEW_LETTERS, _characters("N") + _NEW_NUMBERS
    return re.compile(
        f"'(?:s|t|re|ve|m|ll|d)| ?[{letters}]+| ?[{numbers}]+| ?[^{_SPACES}{letters}{numbers}]+"
        f"|[{_SPACES}]+(?![^{_SPACES}])|[{_SPACES}]+"
    )


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks of byte strings from a file of lines ``base64 rank``."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def fold_long_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one word, folded with a queue of unions, which takes n log n steps for n bytes."""
    n = len(word)
    ends, before = list(range(1, n + 1)), list(range(-1, n))  # pieces by their start; 0 ends a piece that was joined
    queue = [(ranks[word[i : i + 2]], i) for i in range(n - 1) if word[i : i + 2] in ranks]
    heapify(queue)

    def offer(start: int) -> None:
        if start >= 0 and ends[start] < n:
            rank = ranks.get(word[start : ends[ends[start]]])
            if rank is not None:
                heappush(queue, (rank, start))

    while queue:
        rank, start = heappop(queue)
        middle = ends[start]
        if not 0 < middle < n or ranks.get(word[start : ends[middle]]) != rank:
            continue  # one of the two pieces has changed since
        ends[start], ends[middle] = ends[middle], 0
        if ends[start] < n:
            before[ends[start]] = start
        offer(before[start])
        offer(start)
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]


class Folder:
    """Folds the bytes of many words at once. A union's rank is also its id."""

    def __init__(self, ranks: dict[bytes, int]):
        self.base = self.none = max(ranks.values()) + 1
        unions = {
            ranks[token[:i]] * self.base + ranks[token[i:]]: rank
            for token, rank in ranks.items() for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks
        }
        self.keys = np.array(sorted(unions), "i8")
        self.ids = np.array([unions[key] for key in self.keys.tolist()], "i8")
        self.byte_ids = np.array([ranks[bytes([i])] for i in range(256)], "i8")

    def _unions(self, pieces: np.ndarray, words: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Rank of the union of each piece in ``at`` and the next one of its word, ``none`` where there is none."""
        after = np.minimum(at + 1, len(pieces) - 1)
        keys = pieces[at] * self.base + pieces[after]
        found = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        joined = (self.keys[found] == keys) & (words[at] == words[after]) & (after > at)
        return np.where(joined, self.ids[found], self.none)

    def fold(self, texts: list[bytes]) -> list[bytes]:
        """Packed ids of every word in ``texts``, none of which is empty."""
        lengths = np.fromiter(map(len, texts), "i8", len(texts))
        words = np.repeat(np.arange(len(texts)), lengths)
        pieces = self.byte_ids[np.frombuffer(b"".join(texts), "u1")]
        unions = self._unions(pieces, words, np.arange(len(pieces)))
        done = []
        while len(pieces):
            starts = np.flatnonzero(np.diff(words, prepend=-1))
            lowest = np.minimum.reduceat(unions << 32 | np.arange(len(unions)), starts)
            going = lowest >> 32 < self.none
            keep = np.repeat(going, np.diff(starts, append=len(words)))
            done.append((words[~keep], pieces[~keep]))
            at = lowest[going] & 0xFFFFFFFF
            pieces[at] = unions[at]
            keep[at + 1] = False
            at = (np.cumsum(keep) - 1)[at]
            words, pieces, unions = words[keep], pieces[keep], unions[keep]
            changed = np.concatenate([at, at[at > 0] - 1])
            unions[changed] = self._unions(pieces, words, changed)
        words, pieces = (np.concatenate(column) for column in zip(*done))
        ids = pieces[np.argsort(words, kind="stable")].astype("<u4").tobytes()
        ends = (np.cumsum(np.bincount(words, minlength=len(texts))) * _ID_BYTES).tolist()
        return [ids[start:end] for start, end in zip([0, *ends], ends)]


class BytePairs:
    """Encodes with one rank file. The stores of what is known start afresh when full."""

    def __init__(self, path: str):
        self.ranks = read_ranks(path)
        self.folder = Folder(self.ranks)
        self.find_words = word_pattern().findall
        self.words: dict[str, bytes] = {}
        self.chunks: dict[str, bytes] = {}

    def _learn_words(self, words: set[str]) -> None:
        short = []
        for word in words.difference(self.words):
            raw = word.encode()
            if len(raw) > _LONG_WORD:
                self.words[word] = np.array(fold_long_word(raw, self.ranks), "<u4").tobytes()
            else:
                short.append(word)
        if short:
            self.words.update(zip(short, self.folder.fold([word.encode() for word in short])))

    def _encode_parts(self, parts: list[str]) -> list[bytes]:
        """Packed ids of each part. The first chunk of a part is read as it is, all others follow a space."""
        if max(len(self.words), len(self.chunks)) > _MAX_WORDS:
            self.words.clear()
            self.chunks.clear()
        parts = [_chunks(part) for part in parts]
        firsts = [self.find_words(chunks.pop(0)) for chunks in parts]
        new = {chunk: self.find_words(" " + chunk) for chunk in set().union(*parts).difference(self.chunks)}
        self._learn_words(set().union(*firsts, *new.values()))
        ids_of = self.words.__getitem__
        self.chunks.update((chunk, b"".join(map(ids_of, words))) for chunk, words in new.items())
        known = self.chunks.__getitem__
        return [b"".join(map(ids_of, first)) + b"".join(map(known, chunks)) for first, chunks in zip(firsts, parts)]

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """Packed ids of each text."""
        encoded: list[list[bytes]] = []
        group, size = [], 0

        def finish() -> None:
            for (ids, _), part_ids in zip(group, self._encode_parts([part for _, part in group])):
                ids.append(part_ids)

        for text in texts:
            encoded.append([])
            for part in _parts(text):
                group.append((encoded[-1], part))
                size += len(part)
                if size > _PART_CHARS:
                    finish()
                    group, size = [], 0
        finish()
        return [b"".join(ids) for ids in encoded]


def _chunks(text: str) -> list[str]:
    """``text`` cut at each space that follows no white space, where a word always begins."""
    parts = text.split(" ")
    if not _SPACE_RUN.search(text):
        return parts
    chunks = parts[:1]
    for part in parts[1:]:
        last = chunks[-1]
        if last[-1:].isspace() or (not last and len(chunks) > 1):
            chunks[-1] = f"{last} {part}"
        else:
            chunks.append(part)
    return chunks


def _parts(text: str) -> Iterator[str]:
    """``text`` in parts of about ``_PART_CHARS``, cut where white space begins, so that few words are held at once."""
    at = 0
    while at < len(text):
        cut = _SPACE_START.search(text, at + _PART_CHARS)
        end = cut.start() + 1 if cut else len(text)
        yield text[at:end]
        at = end


@lru_cache(maxsize=1)
def byte_pairs(path: str) -> BytePairs:
    """The process's encoder for the rank file at ``path``, kept between tasks."""
    return BytePairs(path)


@lru_cache(maxsize=1)
def token_bytes(path: str) -> dict[int, bytes]:
    """The bytes of each token id in the rank file at ``path``."""
    return {rank: token for token, rank in read_ranks(path).items()}


def decode(ids: bytes, tokens: dict[int, bytes]) -> bytes:
    """The bytes that packed ids stand for."""
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_text(text: Column, ranks_path: str) -> Column:
    """Packed token ids of ``text``; none for null."""

    @F.arrow_udf("binary")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = byte_pairs(ranks_path)
        for texts in batches:
            yield pa.array(encoder.encode(text.as_py() or "" for text in texts), pa.binary())

    return encoded(text)


def decode_ids(ids: Column, ranks_path: str) -> Column:
    """The UTF-8 bytes of packed token ids; none for null. An unknown id is an error."""

    @F.arrow_udf("binary")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = token_bytes(ranks_path)
        for values in batches:
            yield pa.array([decode(value.as_py() or b"", tokens) for value in values], pa.binary())

    return decoded(ids)


def encode_and_decode(text: Column, ranks_path: str) -> Column:
    """Struct of the packed ``token_ids`` of ``text`` and the bytes ``decoded`` from them, made by one worker
    where two functions would take a worker and its tables each."""

    @F.arrow_udf("token_ids binary, decoded binary")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, tokens = byte_pairs(ranks_path), token_bytes(ranks_path)
        for texts in batches:
            ids = encoder.encode(text.as_py() or "" for text in texts)
            decoded = pa.array((decode(value, tokens) for value in ids), pa.binary())
            yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), decoded], ["token_ids", "decoded"])

    return both(text)


def encode_documents(docs: DataFrame, ranks_path: str, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """``docs`` with the packed token ids of each text in ``ids_col``, which replaces a column of that name.

    A null or empty text has no tokens. Every row is encoded, repeated ones too."""
    return docs.withColumn(ids_col, encode_text(F.col(text_col), ranks_path))


def document_byte_pairs(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's number of tokens, and checksums of its ids and of the text decoded from them."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    docs = read_table(spark, root, "documents").select("doc_id", encode_and_decode(F.col("text"), path).alias("found"))
    return docs.select(
        "doc_id", (F.octet_length("found.token_ids") / _ID_BYTES).cast("long").alias("n_tokens"),
        F.sha2("found.token_ids", 256).alias("ids_sha256"), F.sha2("found.decoded", 256).alias("decoded_sha256"),
    )
