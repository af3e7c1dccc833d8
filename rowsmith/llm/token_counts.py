"""Token counts of texts by a tokenizer compiled to a finite-state transducer.

The byte-pair vocabulary of a SentencePiece model becomes a deterministic
transducer whose moves carry the number of tokens they add. Of a text read so
far, only the places where a longer piece may still begin matter, with the token
before each: a finite set of states, built as texts reach them. Between two
characters that no piece joins the transducer starts afresh, so a word's moves
are kept as one.

A long text is cut into chunks that separate tasks read, each on its own: a chunk's map is
the count between its first and last fresh start and the two open ends. Maps compose
associatively, so the few small maps of a text give its total.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.session import read_table

TOKENIZER_FILE = "piece_bpe_32k.model"
MAX_TOKENS = 4096
CHUNK_CHARS = 1 << 20

_SPACE = "▁"  # stands for a space in the pieces
_MAX_KNOWN = 1_000_000
#: A word with the spaces before it; lines end words.
_WORD = re.compile(r" *[^ \n]+|\n| +")
#: Where the transducer certainly starts afresh: at spaces after another character, and at line ends.
_FRESH = re.compile(r"(?<=[^ ]) |\n")


class ChunkMap(NamedTuple):
    """``head`` and ``tail`` are the open ends around ``count`` tokens; a chunk
    without a fresh start is all head, and its tail is None."""

    head: str
    count: int
    tail: str | None


class TokenCounter:
    """Token counts of texts as the model's own library gives them, without
    begin, end or other added tokens."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        plain = lambda i: not (model.is_unknown(i) or model.is_control(i) or model.is_byte(i) or model.is_unused(i))
        self.scores = {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size()) if plain(i)}
        if "\n" in self.scores or any(_SPACE in piece.lstrip(_SPACE) for piece in self.scores):
            raise ValueError(f"{path}: pieces must not hold line ends, nor spaces after other characters")
        self.openings = {piece[:n] for piece in self.scores for n in range(1, len(piece))}
        self.joined = {piece[i : i + 2] for piece in self.scores for i in range(len(piece) - 1)}
        self._forget()

    def _forget(self) -> None:
        # a state is (last character, ((text since a place, token before it, tokens up to it), ...))
        self.states: list[tuple] = [("", (("", None, 0),))]
        self.numbers = {self.states[0]: 0}
        self.moves: list[dict[str, tuple[int, int]]] = [{}]
        self.words: dict[str, int] = {}
        self.adjacent: dict[tuple[str, str], bool] = {}

    def _merged(self, text: str) -> list[str]:
        """Tokens of a short ``text``: the best-scored neighbours merge first."""
        parts = list(text)
        while True:
            merges = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not merges:
                return parts
            i = min(merges)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def _adjacent(self, left: str | None, right: str) -> bool:
        """Whether the two tokens can follow each other: merging leaves them apart."""
        if left is None:
            return self._merged(right) == [right]
        found = self.adjacent.get((left, right))
        if found is None:
            found = self.adjacent[left, right] = self._merged(left + right) == [left, right]
        return found

    def _move(self, state: int, char: str) -> tuple[int, int]:
        """Next state and tokens added when ``char`` follows."""
        last, places = self.states[state]
        if char not in self.scores:  # spelt in bytes, which join nothing
            return 0, len(char.encode())
        if last + char not in self.joined:
            places = (("", None, 0),)
        token, count = next(
            (text + char, n + 1) for text, before, n in places if text + char in self.scores and self._adjacent(before, text + char)
        )
        live = [(text + char, before, n - count) for text, before, n in places if text + char in self.openings]
        key = (char, (*live, ("", token, 0)))
        number = self.numbers.get(key)
        if number is None:
            number = self.numbers[key] = len(self.states)
            self.states.append(key)
            self.moves.append({})
        return number, count

    def _word(self, word: str) -> int:
        state = total = 0
        for char in word.replace(" ", _SPACE):
            move = self.moves[state].get(char)
            if move is None:
                move = self.moves[state][char] = self._move(state, char)
            state, added = move
            total += added
        if len(word) < 64:
            self.words[word] = total
        return total

    def _words(self, text: str) -> int:
        known, total = self.words, 0
        for word in _WORD.findall(text):
            n = known.get(word)
            total += self._word(word) if n is None else n
        return total

    def chunk_map(self, chunk: str) -> ChunkMap:
        first = _FRESH.search(chunk)
        if first is None:
            return ChunkMap(chunk, 0, None)
        last_spaces = len(chunk[: chunk.rfind(" ") + 1].rstrip(" "))
        start, end = first.start(), max(last_spaces, chunk.rfind("\n"))
        return ChunkMap(chunk[:start], self._words(chunk[start:end]), chunk[end:])

    def compose(self, a: ChunkMap, b: ChunkMap) -> ChunkMap:
        """The map of two chunks, one after the other."""
        if a.tail is None:
            return ChunkMap(a.head + b.head, b.count, b.tail)
        if b.tail is None:
            return ChunkMap(a.head, a.count, a.tail + b.head)
        return ChunkMap(a.head, a.count + self._words(a.tail + b.head) + b.count, b.tail)

    def limit_memory(self) -> None:
        """Start again with empty tables when they have grown large."""
        if max(len(self.words), len(self.states), len(self.adjacent)) > _MAX_KNOWN:
            self._forget()

    def count(self, text: str) -> int:
        self.limit_memory()
        return self._words(" " + text.replace(_SPACE, " ")) if text else 0

    def total(self, maps: Iterable[ChunkMap]) -> int:
        """Tokens of a text from the maps of its chunks, in order."""
        self.limit_memory()
        whole = reduce(self.compose, maps)
        return self._words(whole.head) + whole.count + self._words(whole.tail or "")


@lru_cache(maxsize=1)
def token_counter(path: str) -> TokenCounter:
    """The process's transducer for the model at ``path``, kept between tasks."""
    return TokenCounter(path)


def n_tokens(text: Column, tokenizer_path: str) -> Column:
    """Number of tokens of ``text``; 0 for null."""

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = token_counter(tokenizer_path)
        for texts in batches:
            yield pd.Series([counter.count(t or "") for t in texts], dtype="int64")

    return counted(text)


def long_text_counts(texts: DataFrame, tokenizer_path: str, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """``(_digest, _n)``: tokens of each different text of the column ``_text``, by its SHA-256.
    Chunks of a text are read by different tasks, equal texts once; only the maps come together."""

    @F.pandas_udf("head string, count long, tail string")
    def mapped(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counter = token_counter(tokenizer_path)
        for chunks in batches:
            counter.limit_memory()
            yield pd.DataFrame([counter.chunk_map(c) for c in chunks], columns=ChunkMap._fields)

    def composed(maps: pd.DataFrame) -> pd.DataFrame:
        in_order = maps.sort_values("number")
        ordered = (ChunkMap(h, n, t) for h, n, t in zip(in_order["head"], in_order["count"], in_order["tail"]))
        return pd.DataFrame({"_digest": maps["_digest"][:1], "_n": token_counter(tokenizer_path).total(ordered)})

    spaced = F.concat(F.lit(" "), F.translate("_text", _SPACE, " "))
    chunks = texts.select(
        F.sha2("_text", 256).alias("_digest"),
        F.posexplode(F.regexp_extract_all(spaced, F.lit(f"(?s).{{1,{chunk_chars}}}"), F.lit(0))).alias("number", "chunk"),
    )
    maps = chunks.dropDuplicates(["_digest", "number"]).select("_digest", "number", mapped("chunk").alias("map"))
    return maps.select("_digest", "number", "map.*").groupBy("_digest").applyInPandas(composed, "_digest string, _n long")


def count_tokens(
    docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", max_tokens: int = MAX_TOKENS,
    chunk_chars: int = CHUNK_CHARS,
) -> DataFrame:
    """``(<id_col>, n_bytes, n_tokens, over_limit)`` for every row.

    Texts of more than ``chunk_chars`` characters are counted by several tasks. A null text
    counts as empty and has no tokens. Rows may repeat and ids be null; other columns of
    ``docs`` are left out."""
    rows = docs.select(F.col(id_col).alias("_id"), F.coalesce(text_col, F.lit("")).alias("_text"))
    is_long = F.length("_text") > chunk_chars
    long_rows = rows.where(is_long)
    counts = long_text_counts(long_rows, tokenizer_path, chunk_chars)
    n_bytes = F.octet_length("_text").cast("long").alias("n_bytes")
    counted = rows.where(~is_long).select("_id", n_bytes, n_tokens(F.col("_text"), tokenizer_path).alias("n_tokens")).unionByName(
        long_rows.select("_id", n_bytes, F.sha2("_text", 256).alias("_digest")).join(counts, "_digest").select(
            "_id", "n_bytes", F.col("_n").alias("n_tokens")))
    return counted.select(F.col("_id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > max_tokens).alias("over_limit"))


def document_token_counts(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document, and whether they exceed 4096."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(read_table(spark, root, "documents"), os.path.join(folder, TOKENIZER_FILE))
