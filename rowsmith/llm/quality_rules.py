"""Quality rules over word and character statistics, as Spark SQL expressions.

A document fails the base rules if it is short or mostly repeats itself. The
others are held against their language: the share of each character class and
of each common word, compared with the language's own shares by Jensen-Shannon
distance. How far common words may stray follows from the language's own texts:
chance moves the squared distance in inverse proportion to a text's words, so the
two are multiplied, and a text is rejected if the product lies far above the
upper quartile of its language. The accepted distance of character classes widens
by what chance explains at the text's length, so one number does not fail a short text.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.session import read_table, stored

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Largest accepted distance of a long text to the language, from 0 (equal) to 1 (disjoint).
MAX_CLASS_DISTANCE = 0.2
#: Accepted common-word deviation above the language's upper quartile, in steps from median to quartile.
COMMON_WORD_STEPS = 6
#: The limit that chance alone would set for four common words; no language's is lower.
LEAST_COMMON_WORD_LIMIT = 3.3
#: From this length on texts differ by style rather than chance.
SETTLED_WORDS = 1000
#: Squared distance of six character classes that chance alone explains, times the
#: text's words: expected value and one standard deviation. A word's characters count as one draw.
CLASS_CHANCE = (5 + math.sqrt(2 * 5)) / (8 * math.log(2))

#: Frequent function words of English, German, French and Spanish.
COMMON_WORDS = ("the", "of", "and", "to", "der", "die", "und", "den", "le", "la", "et", "les", "el", "de", "que", "y")

_SPACES = "\t\n\x0b\x0c\r "
_SYMBOLS = "#*$%&|<>"


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row."""
    return F.transform(F.array(value), body)[0]


def _without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def text_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; none for a null text."""
    spaced = F.translate(F.coalesce(text, F.lit("")), _SPACES, " " * len(_SPACES))
    return F.array_remove(F.split(spaced, " "), "")


def repeated_window_words(words: Column) -> Column:
    """Words that lie in a three-word window found twice or more in ``words``.

    Each window is a 64-bit hash beside its place in the text. Sorted, equal windows
    are neighbours; each repeated window then adds the words up to the next repeated
    one, three at most."""
    def windows(w: Column) -> Column:
        window = lambda i: F.struct(F.xxhash64(w[i], w[i + 1], w[i + 2]).alias("hash"), i.alias("at"))
        return F.when(F.size(w) >= 3, F.sort_array(F.transform(F.sequence(F.lit(0), F.size(w) - 3), window)))

    def repeats(s: Column) -> Column:
        same = lambda x, i: F.coalesce(x["hash"] == F.get(s, i)["hash"], F.lit(False))
        return F.sort_array(F.transform(F.filter(s, lambda x, i: same(x, i + 1) | same(x, i - 1)), lambda x: x["at"]))

    covered = lambda p: F.aggregate(
        F.transform(p, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - at, F.lit(3))).cast("long")),
        F.lit(0).cast("long"), lambda total, n: total + n,
    )
    return F.coalesce(_let(_let(_let(words, windows), repeats), covered), F.lit(0).cast("long"))


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.length(F.translate(line, _SPACES, "")) > 0)
    return _let(lines, lambda ls: F.size(ls) - F.size(F.array_distinct(ls)))


def text_measures(text: Column) -> Column:
    """Struct of the counts that the rules look at: n_words, word_chars,
    n_symbols, n_dup_lines, n_repeat_words, and the histograms ``classes``
    (capitals, digits, marks, symbols, white space, all else) and ``common``
    (each common word, all other words)."""
    text = F.coalesce(text, F.lit(""))
    # characters in all, and without each class
    lengths = F.array(
        F.length(text), *[F.length(F.regexp_replace(text, found, "")) for found in (r"\p{Lu}+", r"\p{N}+", r"[.,;:!?'\"()-]+")],
        _without(text, _SYMBOLS), _without(text, _SPACES),
    )

    def counts(words: Column) -> Column:
        common = lambda found: F.array(*[F.size(found) - F.size(F.array_remove(found, w)) for w in COMMON_WORDS], F.size(words) - F.size(found))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            repeated_window_words(words).alias("n_repeat_words"),
            _let(F.filter(words, lambda w: w.isin(*COMMON_WORDS)), common).alias("common"),
        )

    def described(n: Column) -> Column:
        found = [n[0] - n[i] for i in range(1, 6)]
        return F.struct(
            _let(text_words(text), counts).alias("words"), n[5].cast("long").alias("word_chars"),
            found[3].cast("long").alias("n_symbols"), repeated_lines(text).cast("long").alias("n_dup_lines"),
            F.array(*found, n[0] - reduce(Column.__add__, found)).alias("classes"),
        )

    return _let(lengths, described)


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x)


def shares(counts: Column) -> Column:
    """A histogram's counts as shares of their sum; all zero if it is empty."""
    return _let(_total(counts), lambda total: F.transform(counts, lambda n: F.when(total > 0, n / total).otherwise(F.lit(0.0))))


def jensen_shannon(a: Column, b: Column) -> Column:
    """Distance between two arrays of shares: 0 if equal, 1 if disjoint."""
    part = lambda p, q: F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(F.lit(0.0))
    return F.sqrt(F.greatest(F.lit(0.0), _total(F.zip_with(a, b, lambda p, q: part(p, q) + part(q, p))) / 2))


def _common_deviation(n_words: Column, distance: Column) -> Column:
    """Common-word distance on a scale where texts of all lengths spread alike."""
    return F.least(n_words, F.lit(SETTLED_WORDS)) * distance * distance


def language_references(measured: DataFrame) -> DataFrame:
    """``(of_lang, lang_classes, lang_common, common_limit)`` of each language: its
    typical histograms and the largest accepted common-word deviation. Histograms
    hold the median share of every class and word over all its texts, which junk in
    under half of them cannot shift far; the limit follows from the median and upper
    quartile of their deviations. ``measured``: rows ``(lang, m)`` with ``m`` as of
    :func:`text_measures`."""
    found = measured.select(
        F.col("lang").alias("of_lang"), shares(F.col("m.classes")).alias("classes"), shares(F.col("m.words.common")).alias("common")
    )
    median = lambda field, n: F.array(*[F.percentile_approx(F.col(field)[i], 0.5, 1000) for i in range(n)])
    typical = stored(found.groupBy("of_lang").agg(
        median("classes", 6).alias("classes"), median("common", len(COMMON_WORDS) + 1).alias("common")
    ).select("of_lang", shares(F.col("classes")).alias("lang_classes"), shares(F.col("common")).alias("lang_common")), "typical-shares")
    deviation = _common_deviation(F.col("m.words.n_words"), jensen_shannon(shares(F.col("m.words.common")), F.col("lang_common")))
    spreads = measured.join(typical, F.col("lang").eqNullSafe(F.col("of_lang"))).select("of_lang", deviation.alias("deviation")).groupBy(
        F.col("of_lang").alias("spread_of")
    ).agg(F.percentile_approx("deviation", [0.5, 0.75], 1000).alias("q"))
    limit = F.greatest(F.lit(LEAST_COMMON_WORD_LIMIT), F.col("q")[1] + COMMON_WORD_STEPS * (F.col("q")[1] - F.col("q")[0]))
    return typical.join(spreads, F.col("of_lang").eqNullSafe(F.col("spread_of"))).select(*typical.columns, limit.alias("common_limit"))


def _judgement(m: Column) -> Column:
    """Struct of base_failed, kept and both distances for measures ``m``, in a row
    that also has the columns of :func:`language_references`."""
    n_words = m["words"]["n_words"]
    failed = (n_words < MIN_WORDS) | (100 * m["words"]["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words)
    distances = F.struct(
        jensen_shannon(shares(m["classes"]), F.col("lang_classes")).alias("class_distance"),
        jensen_shannon(shares(m["words"]["common"]), F.col("lang_common")).alias("common_distance"),
    )

    def judged(d: Column) -> Column:
        widened = MAX_CLASS_DISTANCE**2 + CLASS_CHANCE / F.greatest(n_words, F.lit(1))
        classes = d["class_distance"] * d["class_distance"] / widened
        common = _common_deviation(n_words, d["common_distance"]) / F.col("common_limit")
        # a short text that is odd in both ways fails before it reaches either limit
        close = classes * classes + common * common <= 1
        return F.struct(
            failed.alias("base_failed"), (~failed & close).alias("kept"),
            d["class_distance"].alias("class_distance"), d["common_distance"].alias("common_distance"),
        )

    return _let(distances, judged)


def _measured(docs: DataFrame, id_col: str, text_col: str, lang_col: str) -> DataFrame:
    return stored(docs.select(
        F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), text_measures(F.col(text_col)).alias("m")
    ), "text-measures")


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``(<id_col>, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, class_distance, common_distance)`` for every row.

    A null text counts as empty, a null language is a language of its own. Rows
    may repeat; other columns of ``docs`` are left out."""
    measured = _measured(docs, id_col, text_col, lang_col)
    judged = measured.join(language_references(measured), F.col("lang").eqNullSafe(F.col("of_lang")))
    return judged.withColumn("judgement", _judgement(F.col("m"))).select(
        F.col("id").alias(id_col), "m.words.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines",
        "m.words.n_repeat_words", "judgement.*",
    )


def drop_low_quality(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The rows of ``docs`` that the rules keep, with their columns."""
    references = stored(language_references(_measured(docs, lang_col, text_col, lang_col)), "language-references")
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    # one expression over both sides of the join, so that a text is measured once
    kept = _let(text_measures(F.col("text")), lambda m: _judgement(m)["kept"])
    return rows.join(references, F.col("lang").eqNullSafe(F.col("of_lang"))).where(kept).select("row.*")


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return judge_quality(read_table(spark, root, "documents"))
