"""Periodic runs in texts: stretches of words that repeat themselves at a fixed distance.

A run of period q and length l means that its first l - q words also stand q words
later, and that neither copy can be extended: a *maximal pair* at distance q. The
suffixes of a text, sorted by their words, are grouped bottom-up into intervals of
suffixes that begin with the same L words. When intervals meet in a larger one, the
places of their suffixes are merged, each with the class of the word to its left.
Neighbouring places from different intervals with different left words are a maximal
pair of length L, and a run exactly if their distance is at most L: no word is compared
or extended afterwards, and multiples of a period never show up as neighbours.

Each text is handled by itself and whole. Texts in which no short phrase occurs twice,
as most do, are not sorted at all.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Shortest run, in words.
MIN_LENGTH = 12

_MIX = np.uint64(0x9E3779B97F4A7C15)
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _repeated_phrases(words: np.ndarray, size: int) -> np.ndarray:
    """Whether the phrase of ``size`` words at each place may occur elsewhere too (by its hash)."""
    repeated = np.zeros(len(words), bool)
    if len(words) > size:
        hashes = np.zeros(len(words) - size + 1, "u8")
        for i in range(size):
            hashes = (hashes ^ (hashes >> np.uint64(29)) ^ words[i : i + len(hashes)].astype("u8")) * _MIX
        _, phrase, count = np.unique(hashes, return_inverse=True, return_counts=True)
        repeated[: len(hashes)] = count[phrase] > 1
    return repeated


def _sorted_suffixes(words: np.ndarray) -> np.ndarray:
    """Places of all suffixes in their order, by doubling the number of words compared."""
    n, size = len(words), 1
    rank = words.astype("i8")
    while True:
        after = np.full(n, -1)
        after[: max(n - size, 0)] = rank[size:]
        key = rank * (n + 1) + after + 1
        order = np.argsort(key, kind="stable")
        rank = np.empty(n, "i8")
        rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[0]]) != 0)
        size *= 2
        if rank[order[-1]] == n - 1 or size >= n:
            return order


def _common_words(words: list[int], suffixes: list[int], shortest: int) -> list[int]:
    """Number of words that each suffix has in common with the one before it in order, for a list
    that holds every suffix which shares ``shortest`` words with another."""
    n = len(words)
    previous = [-1] * n
    for a, b in zip(suffixes, suffixes[1:]):
        previous[b] = a
    common, length = [0] * n, 0
    for place in range(n):
        other = previous[place]
        if other < 0:
            length = 0
            continue
        while place + length < n and other + length < n and words[place + length] == words[other + length]:
            length += 1
        common[place] = length
        # the next suffix shares one word less with one that is listed too, if that is enough to list it
        length = length - 1 if length > shortest else 0
    return [common[place] for place in suffixes]


def _merge(places: list[int], others: list[int], length: int, left: list[int], runs: list, min_length: int) -> list[int]:
    """Join the sorted places of two intervals that share ``length`` words; append the runs between them."""
    if len(places) < len(others):
        places, others = others, places
    spots = [bisect_left(places, place) for place in others]
    last = len(others) - 1
    for i, (place, spot) in enumerate(zip(others, spots)):
        pairs = []
        if spot and (i == 0 or spots[i - 1] < spot):
            pairs.append((places[spot - 1], place))
        if spot < len(places) and (i == last or spots[i + 1] > spot):
            pairs.append((place, places[spot]))
        for first, second in pairs:
            period = second - first
            if period <= length and period + length >= min_length and left[first] != left[second]:
                runs.append((first, period + length, period))
    if len(others) * 8 > len(places):
        return sorted(places + others)
    for place, spot in zip(reversed(others), reversed(spots)):
        places.insert(spot, place)
    return places


def find_runs(words: list, min_length: int = MIN_LENGTH) -> list[tuple[int, int, int]]:
    """All runs of ``words`` as ``(start, length, period)``, by start and then period: stretches
    with smallest period ``period`` that no neighbouring word extends, of at least two periods
    and ``min_length`` words."""
    codes = {word: code for code, word in enumerate(dict.fromkeys(words))}
    coded = np.fromiter(map(codes.__getitem__, words), "i8", len(words))
    shortest = max((min_length + 1) // 2, 1)  # a run's first copy has at least half its words
    repeated = _repeated_phrases(coded, shortest)
    if not repeated.any():
        return []
    suffixes = _sorted_suffixes(coded)
    suffixes = suffixes[repeated[suffixes]].tolist()
    coded = coded.tolist()
    left = [-1, *coded]
    runs: list[tuple[int, int, int]] = []
    open_intervals: list[tuple[int, list[int]]] = []  # (words in common, places), ever more in common

    def close(common: int, places: list[int]) -> list[int]:
        """Merge ``places`` into the open intervals with more than ``common`` words in common."""
        while open_intervals and open_intervals[-1][0] > common:
            length, others = open_intervals.pop()
            places = _merge(others, places, length, left, runs, min_length)
        return places

    places: list[int] = []
    for place, common in zip(suffixes, _common_words(coded, suffixes, shortest)):
        if places:
            places = close(common, places)
            if common >= shortest:
                open_intervals.append((common, places))
        places = [place]
    close(0, places)
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse(words: list, runs: list[tuple[int, int, int]]) -> list:
    """``words`` with one period left of each run."""
    change = np.zeros(len(words) + 1, "i8")
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    dropped = np.cumsum(change[:-1]) > 0
    return [word for word, drop in zip(words, dropped.tolist()) if not drop]


def document_runs(docs: DataFrame, text_col: str = "text", min_length: int = MIN_LENGTH) -> DataFrame:
    """``docs`` with ``runs``, an array of ``(start, length, period)`` counted in words from 0, and
    ``collapsed_text``: the text's words joined by single spaces, without the repeats in runs.

    Words are parted by spaces and the control characters 9 to 13. A null text counts as
    empty and has no runs; repeated rows are handled each. Columns named ``runs`` or
    ``collapsed_text`` are replaced."""
    kept = [c for c in docs.columns if c not in ("runs", "collapsed_text")]

    @F.arrow_udf("runs array<struct<start: long, length: long, period: long>>, collapsed_text string")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            runs, collapsed = [], []
            for text in texts:
                words = (text.as_py() or "").encode().split()
                runs.append(find_runs(words, min_length))
                collapsed.append(b" ".join(collapse(words, runs[-1]) if runs[-1] else words).decode())
            each = np.array([run for found in runs for run in found], "i8").reshape(-1, 3)
            offsets = np.cumsum([0, *map(len, runs)])
            structs = pa.StructArray.from_arrays([pa.array(each[:, i]) for i in range(3)], ["start", "length", "period"])
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), structs)
            yield pa.StructArray.from_arrays([lists, pa.array(collapsed, pa.string())], ["runs", "collapsed_text"])

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), found(F.col(text_col)).alias("found"))
    return rows.select("row.*", "found.*")
