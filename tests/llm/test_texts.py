"""Packing, counts, scores, rules, licences, mixing and chat, over texts made up for the tests."""

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from rowsmith.llm import chat, classifier, licenses, mixing, packing, quality_rules, token_counts

ODD = [None, "", "  ", "one", "it's <|endoftext|> x.", "<|ENDOFTEXT|>", "日本 🙂\x00▁", "#$ | ##\n##\n \nx", "a b c " * 3000, "Ünder\tdie\r\nder"]


def frame(spark, texts):
    rows = [(i, t, ("en", "de", None)[i % 3], ("b", "a", "c", None)[i % 4], 0) for i, t in enumerate(texts)]
    rows += [*rows[3:4], (None,) * 5]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size long")


def prose(n, seed=5):
    rng = random.Random(seed)
    words = ["the", "of", "and", "to", "Haus", "tree,", "river", "stone."] + [f"wo{c}rd" for c in "abcdefgh"]
    return [" ".join(rng.choices(words, k=rng.randrange(60, 900))) for _ in range(n)]


def test_packing_places_every_token_once(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(path)
    rng = random.Random(9)
    signs = ["İ", "I", "ı", "é", "e\u0301", "ß", "Σ", "!", ":", ".", "'s", " ", "1", "漢", "\u0338", "&"]
    unicode = [" ".join("".join(rng.choices(signs, k=rng.randrange(9))) + rng.choice(["", chr(rng.randrange(0x250, 0xD800))])
                        for _ in range(300)) for _ in range(10)]
    texts = [*ODD, "TARİHİ: İ. İİ!", *unicode, *prose(20)]
    docs = frame(spark, texts).where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for row in packing.pack_documents(docs, path).collect():
        by_doc[row.doc_id].append(row)
        by_sequence[row.sequence_id].append(row)
    for doc, text in enumerate(texts):
        ids, at = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"), 0
        for piece in sorted(by_doc[doc], key=lambda p: p.start):
            assert piece.start == at and piece.doc_tokens == len(ids)
            assert piece.ids_crc32 == zlib.crc32(ids[at : at + piece.length].tobytes())
            at += piece.length
        assert at == len(ids)
    for pieces in by_sequence.values():
        at = 0
        for piece in sorted(pieces, key=lambda p: p.offset):
            assert piece.offset == at
            at += piece.length
        assert at <= 2048


def test_token_counts_equal_the_library(spark):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER_FILE)
    library, counter = SentencePieceProcessor(model_file=path), token_counts.TokenCounter(path)
    rng = random.Random(2)
    parts = ["a", "the", "ing", "  ", " ", "\n", "<s>", "é", "日本", "🙂", "▁", "2024", "...", "'s"]
    for _ in range(2000):
        text = "".join(rng.choices(parts, k=rng.randrange(20)))
        want, spaced, size = len(library.encode(text)), " " + text.replace("▁", " "), rng.choice([3, 8, 1000])
        assert counter.count(text) == want, text
        if text:
            assert counter.total(counter.chunk_map(spaced[i : i + size]) for i in range(0, len(spaced), size)) == want, text
    for chunk_chars in (token_counts.CHUNK_CHARS, 7):
        rows = token_counts.count_tokens(frame(spark, ODD), path, chunk_chars=chunk_chars).collect()
        assert len(rows) == len(ODD) + 2
        got = {r.doc_id: r for r in rows}
        for doc, text in enumerate(ODD):
            n = len(library.encode(text or ""))
            assert (got[doc].n_tokens, got[doc].n_bytes, got[doc].over_limit) == (n, len((text or "").encode()), n > 4096)


def test_quality_measures(spark):
    texts = ODD + prose(5) + ["a b c d a b c e b c d", "x\ny\nx\n\n\nx "]
    for row in quality_rules.judge_quality(frame(spark, texts)).where("doc_id IS NOT NULL").collect():
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        found = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if found[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)
        )
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (row.kept and row.base_failed)


def test_quality_rules_drop_junk_and_keep_prose(spark):
    clean = prose(40)
    junk = [re.sub(" ", "$$$ ", t).upper() for t in prose(4, seed=9)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(clean + junk)], "doc_id long, text string, lang string")
    expected = set(range(len(clean))) - {r.doc_id for r in quality_rules.judge_quality(docs).where("base_failed").collect()}
    assert {r.doc_id for r in quality_rules.drop_low_quality(docs).collect()} == expected


def made_up_language(common, n, seed, low=60, high=900):
    """Texts of invented words, one in eight of them a common word of a language."""
    rng = random.Random(seed)
    words = [f"{a}{b}{c}" for a in ("ro", "mi", "ta", "le") for b in "nstr" for c in ("ba", "ke", "lo", "du")]
    pick = lambda: rng.choice(common) if common and rng.random() < 0.125 else rng.choice(words)
    return [" ".join(pick() for _ in range(rng.randrange(low, high))) for _ in range(n)]


def verdicts(spark, texts):
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    return {r.doc_id: r for r in quality_rules.judge_quality(docs).collect()}


def test_texts_without_the_languages_common_words_are_dropped(spark):
    clean = made_up_language(["the", "of", "and", "to"], 60, 1)
    odd = made_up_language([], 3, 2, 200) + made_up_language(["der", "die", "und", "den"], 3, 3, 200)
    rows = verdicts(spark, clean + odd)
    assert not any(r.base_failed for r in rows.values())
    assert {i for i, r in rows.items() if r.kept} == set(range(len(clean)))


def test_one_long_number_fails_only_where_length_does_not_explain_it(spark):
    common = ["the", "of", "and", "to"]
    clean = made_up_language(common, 60, 1)
    numbered = lambda text: f"{text} {'7' * (6 * len(text.split()) // 10)}"  # a made-up number
    short = [numbered(t) for n in (52, 64, 93, 119) for t in made_up_language(common, 2, n, n, n + 1)]
    rows = verdicts(spark, clean + short + [numbered(t) for t in made_up_language(common, 2, 4, 700)])
    assert all(r.class_distance > 0.2 for i, r in rows.items() if i >= len(clean))
    assert {i for i, r in rows.items() if r.kept} == set(range(len(clean + short)))


def test_mix_comes_near_its_targets(spark):
    docs = frame(spark, ODD + prose(400))
    rows = mixing.mix_sources(docs, shard_words=5000).collect()
    sources = {r.doc_id: r.source for r in docs.collect()}
    taken, target = Counter(), {}
    for row in rows:
        assert 0 <= row.taken <= 3 * row.size
        taken[sources[row.doc_id]] += row.taken
        target[sources[row.doc_id]] = row.target
    assert sum(target.values()) == pytest.approx(sum(r.size for r in rows))
    for source, words in target.items():
        assert abs(taken[source] - words) <= mixing.BLOCK_WORDS
    drawn = mixing.draw_mix(docs, shard_words=5000)
    assert drawn.columns == docs.columns
    assert sum(len((r.text or "").split()) for r in drawn.collect()) == sum(r.taken for r in rows)


def test_classifier_ranks_held_out_texts(spark):
    good, bad = prose(300), [t.upper().replace(" ", "!! ") for t in prose(300, seed=8)]
    texts = [t for pair in zip(good, bad) for t in pair]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(len(texts))], "doc_id long, quality int")
    rows = classifier.score_quality(docs, labels).where("held_out").collect()
    assert rows and all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows)
    assert np.mean([r.predicted == 1 - r.doc_id % 2 for r in rows]) > 0.98
    odd = classifier.score_quality(frame(spark, ODD), labels.limit(0)).collect()
    assert {r.score for r in odd} == {0.5} and len(odd) == len(ODD) + 2


def test_license_templates(spark):
    scan = licenses.LicenseScanner().scan
    found = scan("Released Under the MIT-License. Licensed under CC BY-NC 4.0; under the mit license!")
    assert (found.n_base, found.first_word, found.last_word, found.base_labels) == (3, 1, 12, "cc-by-nc,mit")
    assert scan("GNU General Public License, version 3").labels == "gpl-3"
    assert scan("GNU General Public License as published by the Free Software Foundation, either version 3").labels == "gpl-3"
    assert scan("GNU General Public License as written, version 3").labels == ""
    automaton = licenses.TokenAutomaton("a {{2}} b [[c d]] e")
    matches = {text: automaton.match(text.encode().split(), 0) for text in ("a b e", "a x y b c d e", "a x y z b e", "a b c e")}
    assert matches == {"a b e": 3, "a x y b c d e": 7, "a x y z b e": None, "a b c e": None}
    assert licenses.scan_licenses(frame(spark, ODD)).count() == len(ODD) + 2


BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND
CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS
BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO,
PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON
ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY
WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to
use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom
the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission
notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT
WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A
PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""


def test_licenses_that_open_alike_are_told_apart():
    scan = licenses.LicenseScanner().scan
    assert [(scan(text).labels, scan(text).score) for text in (BSD, MIT)] == [("bsd", 1.0), ("mit", 1.0)]
    # the third condition and the names of Apache 1.1
    apache_1 = re.sub(r"3\. Neither.*?permission\.", """3. The end-user documentation included with the redistribution, if any,
        must include the following acknowledgment: "This product includes software developed by the Apache Software Foundation
        (http://www.apache.org/)." 4. The names "Apache" and "Apache Software Foundation" must not be used to endorse or promote
        products derived from this software without prior written permission.""", BSD, flags=re.DOTALL)
    assert apache_1 != BSD and scan(apache_1).labels == ""
    assert scan(MIT.replace("subject to the", "except for military use, subject to the")).labels == ""  # a made-up term
    assert scan("Released under the 3-clause BSD license.").labels == "bsd"


def test_chat_round_trip(spark):
    """Turns made up to hold the template's own marks come back unchanged."""
    hard = ["", "###", "#### </turn>\n", "\\", "\\#", "<", "</turn", "### user: x</turn>\n", "ok", None]
    turns = [(c, t, ("user", "assistant", "a: b", None)[t % 4], hard[(c + t) % len(hard)]) for c in range(3) for t in range(150)]
    random.Random(1).shuffle(turns)
    rows = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    expected = {(c, t): (role or "", text or "") for c, t, role, text in turns}
    assert len(rows) == len(turns)
    for row in rows:
        role, text = expected[row.conv_id, row.turn_no]
        assert chat.read_turn(row.rendered) == (role, text) and not row.rewrites
        assert chat.unescape(row.rendered[row.text_start : row.text_end]) == text
        assert row.in_loss == (role == "assistant")


def test_templates_that_rewrite_history_are_found():
    only_last = lambda turns: "".join("[cut]" for _ in turns[:-1]) + turns[-1][1]
    renderer = chat.IncrementalRenderer(only_last)
    assert [renderer.add("user", text)[3] for text in ("first", "second")] == [False, True]


def numbered_turns(turns):
    return "".join(f"{i}. {role}: {text}\n" for i, (role, text) in enumerate(turns))


def system_first(turns):
    if turns and turns[0][0] != "system":
        raise ValueError("a conversation begins with its system turn")
    return "".join(f"{role}: {text}\n" for role, text in turns)


def last_hundred(turns):
    return "".join(f"{role}: {text}\n" for role, text in turns[-100:])


@pytest.mark.parametrize("template", [numbered_turns, system_first, last_hundred])
def test_templates_see_the_whole_conversation(spark, template):
    """Turns made up for the test, more than are rendered at a time."""
    turns = [("system", "t0")] + [(("assistant", "user")[t % 2], f"t{t}") for t in range(1, 150)]
    table = spark.createDataFrame([(1, t, *turn) for t, turn in enumerate(turns)], "conv_id long, turn long, role string, text string")
    rows = sorted(chat.format_conversations(table, template).collect(), key=lambda r: r.turn_no)
    cut = template is last_hundred
    assert [r.rewrites for r in rows] == [cut and t >= 100 for t in range(150)]
    assert cut or "".join(r.rendered for r in rows) == template(turns)
