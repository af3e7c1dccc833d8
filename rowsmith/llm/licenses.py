"""Licence notices in texts, found by templates with optional and replaceable regions.

A template is the notice's wording with markup: ``[[ ... ]]`` encloses words that
may be left out, ``{{n}}`` stands for up to n words of any kind, such as a holder's
name. Each template is compiled to a token automaton; a text matches where all
mandatory words stand in order with nothing else between them. Licences that open
alike differ further on, so they are compared whole; notices that only name a licence
have templates of their own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from importlib.resources import files
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.session import read_table

#: Short references to a licence: (label, words).
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)


def _full_text(label: str) -> tuple[str, str]:
    return label, files(__package__).joinpath("license_texts", f"{label}.txt").read_text("utf-8")


#: Wording of whole licences and of notices that name one, with markup: (label, template).
NOTICES = (
    *map(_full_text, ("mit", "bsd", "apache-2", "gpl-2", "gpl-3")),
    ("bsd", "under {{3}} bsd {{2}} license"),
    ("apache-2", "licensed under the apache license version 2 0 [[the license]]"),
    ("apache-2", "you may not use this file except in compliance with the license [[you may obtain a copy of the license at]] {{3}} apache org licenses license 2 0"),
    ("gpl-3", "gnu general public license [[as published by the free software foundation]] [[either]] version 3"),
    ("gpl-2", "gnu general public license [[as published by the free software foundation]] [[either]] version 2"),
    ("cc-by-nc", "creative commons attribution noncommercial [[{{3}}]] license"),
    ("cc-by", "creative commons attribution [[{{1}} 0]] [[international]] license"),
)

_BREAKS = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))
_MARKUP = re.compile(r"\[\[|\]\]|\{\{\d+\}\}|[^\s\[\]{}]+")


def text_words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, A-Z in lower case."""
    return (text or "").encode().lower().translate(_BREAKS).split()


class TokenAutomaton:
    """Automaton over words for one template, which begins with a mandatory word."""

    def __init__(self, template: str):
        #: per state: the word that leads on (None: any word), if one does
        self.expects: list[bytes | None] = []
        skips: dict[int, list[int]] = {}
        opened: list[int] = []
        for part in _MARKUP.findall(template):
            at = len(self.expects)
            if part == "[[":
                opened.append(at)
            elif part == "]]":
                skips.setdefault(opened.pop(), []).append(at)
            elif part.startswith("{{"):
                n = int(part[2:-2])
                self.expects += [None] * n
                for i in range(n):
                    skips.setdefault(at + i, []).append(at + n)
            else:
                self.expects += text_words(part)
        self.final = len(self.expects)
        if 0 in skips or not self.expects or opened:
            raise ValueError(f"template must begin with a mandatory word and close its regions: {template}")
        self.first = self.expects[0]
        self.reached = [self._closure(i, skips) for i in range(self.final + 1)]

    @staticmethod
    def _closure(state: int, skips: Mapping[int, list[int]]) -> frozenset[int]:
        found, stack = {state}, [state]
        while stack:
            for other in skips.get(stack.pop(), ()):
                if other not in found:
                    found.add(other)
                    stack.append(other)
        return frozenset(found)

    def match(self, words: Sequence[bytes], start: int) -> int | None:
        """End of the longest match that begins at ``start``, or None."""
        states, end = self.reached[0], None
        for at in range(start, len(words)):
            states = {
                s for state in states if state < self.final and self.expects[state] in (None, words[at])
                for s in self.reached[state + 1]
            }
            if not states:
                break
            if self.final in states:
                end = at + 1
        return end


class Scan(NamedTuple):
    """What a text holds: places of phrases, labels of phrases and of all
    templates, and the share of words that lie in any match."""

    n_words: int
    n_base: int
    first_word: int | None
    last_word: int | None
    base_labels: str
    labels: str
    score: float


class LicenseScanner:
    def __init__(self, phrases: Sequence[tuple[str, str]] = PHRASES, notices: Sequence[tuple[str, str]] = NOTICES):
        self.by_first: dict[bytes, list[tuple[str, bool, TokenAutomaton]]] = {}
        for base, templates in ((True, phrases), (False, notices)):
            for label, template in templates:
                automaton = TokenAutomaton(template)
                self.by_first.setdefault(automaton.first, []).append((label, base, automaton))

    def scan(self, text: str | None) -> Scan:
        words = text_words(text)
        starts, base_labels, labels, covered, covered_to = [], set(), set(), 0, 0
        for at in [i for i, word in enumerate(words) if word in self.by_first]:
            for label, base, automaton in self.by_first[words[at]]:
                end = automaton.match(words, at)
                if end is None:
                    continue
                labels.add(label)
                if base:
                    starts.append(at)
                    base_labels.add(label)
                covered += max(0, end - max(at, covered_to))
                covered_to = max(covered_to, end)
        return Scan(
            len(words), len(starts), min(starts, default=None), max(starts, default=None),
            ",".join(sorted(base_labels)), ",".join(sorted(labels)), covered / len(words) if words else 0.0,
        )


_SCAN_TYPE = (
    "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
)


def scan_licenses(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    phrases: Sequence[tuple[str, str]] = PHRASES, notices: Sequence[tuple[str, str]] = NOTICES,
) -> DataFrame:
    """``(<id_col>, n_words, n_base, first_word, last_word, base_labels, labels,
    score)`` for every row.

    ``n_base`` counts the places of ``phrases``, with the smallest and largest
    word number (from 0; null if there is none) and their labels. ``labels`` adds those
    of ``notices``. ``score`` is the share of words inside a match. A null text
    counts as empty. Rows may repeat; other columns of ``docs`` are left out."""

    @F.pandas_udf(_SCAN_TYPE)
    def scanned(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scanner = LicenseScanner(phrases, notices)
        for texts in batches:
            found = pd.DataFrame([scanner.scan(t) for t in texts], columns=Scan._fields)
            yield found.astype({"first_word": "Int64", "last_word": "Int64"})

    return docs.select(id_col, scanned(text_col).alias("found")).select(id_col, "found.*")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return scan_licenses(read_table(spark, root, "documents"))
