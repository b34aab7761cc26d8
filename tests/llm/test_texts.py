"""Operators on texts against plain versions of what they promise."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from arrflow.llm import (contamination, lines, near_duplicates, passages,
                         repeats, tokens)
from tests.llm.brute import SCHEMA, covered, distance, documents, split


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA)


def test_repeated_passages(docs):
    width, own = 35, [(r[0], split(r[1])) for r in documents()]
    windows = Counter(tuple(w[i:i + width]) for _, w in own for i in range(len(w) - width + 1))
    want = Counter()
    for doc, w in own:
        gone = covered(len(w), [i for i in range(len(w) - width + 1) if windows[tuple(w[i:i + width])] > 1], width)
        want[doc, len(w), sum(gone), b" ".join(x for x, g in zip(w, gone) if not g).decode()] += 1
    got = passages.remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", "kept")
    assert Counter(map(tuple, got.collect())) == want


def test_earlier_byte_strings(docs):
    width, first = 100, {}
    own = sorted((r[0], (r[1] or "").encode()) for r in documents())
    for doc, text in own:
        for i in range(len(text) - width + 1):
            first.setdefault(text[i:i + width], (doc, i))
    want = Counter()
    for doc, text in own:
        gone = covered(len(text), [i for i in range(len(text) - width + 1) if first[text[i:i + width]] < (doc, i)], width)
        want[doc, len(text), bytes(x for x, g in zip(text, gone) if not g)] += 1
    got = repeats.remove_repeats(docs).select("doc_id", "n_bytes", "kept")
    assert Counter((d, n, bytes(k)) for d, n, k in got.collect()) == want


def test_frequent_string_in_different_texts(spark, docs, monkeypatch):
    plain = lambda rows: Counter((r.doc_id, r.n_bytes, bytes(r.kept)) for r in rows.collect())
    assert plain(repeats.remove_repeats(docs, many_phrases=0)) == plain(repeats.remove_repeats(docs))

    class Watched(repeats.Teams):
        def __init__(self, docs):
            super().__init__(docs, team_bytes=50_000)

        def ask(self, questions, reply, answers=None):
            def small(asked):
                assert sum(map(len, asked)) < 300_000
                return reply(asked)
            return super().ask(questions, small, answers)

    # Invented texts around one footer; each tenth has the surroundings of the one before.
    pick, footer = np.random.default_rng(5), "all pages of this site may be read by anyone at any time of day or night, 90 bytes.."
    texts = []
    for i in range(4000):
        around = "".join(map(chr, pick.integers(97, 123, 240)))
        texts.append(texts[-1][60:] + "!" if i % 10 == 9 else around[:120] + footer + around[120:])
    monkeypatch.setattr(repeats, "Teams", Watched)
    many = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: bytes(r.kept).decode() for r in repeats.remove_repeats(many, many_phrases=100).collect()}
    assert got == {i: "!" if i % 10 == 9 else text for i, text in enumerate(texts)}


def test_tokens_go_there_and_back(docs):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain, want = Tokenizer.from_file(file), Counter()
    for doc, text, *_ in documents():
        ids = plain.encode(text or "", add_special_tokens=False).ids
        want[doc, np.array(ids, "<u4").tobytes(), text or ""] += 1
    got = tokens.encode_and_decode(docs, file).collect()
    assert Counter((r.doc_id, bytes(r.ids), r.decoded) for r in got) == want


def test_tokens_of_characters_that_are_new_in_unicode(spark):
    """The library may not know them as letters yet."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(file)
    texts = [f"a{c}b {c}1{c}! <|endoftext|>{c}'s" for c in "\u0558\u088f\u0c5c\u209d\ua7ce\U00010940\U000323b0é漢"]
    got = tokens.encode_and_decode(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), file)
    assert {r.doc_id: (np.frombuffer(r.ids, "<u4").tolist(), r.decoded) for r in got.collect()} == {
        i: (plain.encode(text, add_special_tokens=False).ids, text) for i, text in enumerate(texts)}


def test_near_duplicate_groups(docs):
    sets = {}
    for doc, text, *_ in documents():
        w = [x.lower() for x in split(text)]
        sets[doc] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    group = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
                    group[a] = group[b] = min(group[a], group[b])
    # Blocks of few shingles, so that groups are compared in several tasks.
    got = near_duplicates.near_duplicates(docs, 80, block_shingles=150).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {d: (len(s), group[d]) for d, s in sets.items()}
    stay = near_duplicates.keep_one_of_each(docs)
    assert stay.columns == docs.columns
    assert sorted(r.doc_id for r in stay.collect()) == sorted(d for d in sets if group[d] == d)


def test_filter_of_ids(spark):
    ids = spark.range(0, 300_000, 3).toDF("doc_id")
    kept = near_duplicates._probable(spark.range(300_000).toDF("doc_id"), ids)
    assert ids.join(kept, "doc_id", "left_anti").isEmpty()
    assert kept.count() < 101_000


def test_contamination(spark, docs):
    items = [(1, documents()[9][1]), (2, "sun moon river"), (3, None), (4, ""), (None, "sun"), (5, documents()[4][1])]
    pattern, windows = rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", defaultdict(set)
    low = lambda text: split((text or "").encode().lower().decode(), pattern)
    for item, text in items:
        w = low(text)
        for i in range(max(1, len(w) - 12) if w and item else 0):
            windows[tuple(w[i:i + 13])].add(str(item))
    want = Counter()
    for doc, text, *_ in documents():
        w, found, hit = low(text), set(), set()
        for size in {len(k) for k in windows}:
            for i in range(len(w) - size + 1):
                if names := windows.get(tuple(w[i:i + size])):
                    found |= names
                    hit |= set(range(i, i + size))
        want[doc, len(w), len(hit), tuple(sorted(found))] += 1
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    # Few windows for each automaton, so that several are needed.
    got = contamination.find_contamination(docs, benchmark, automaton_windows=20).collect()
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in got) == want
    text = {r[0]: r[1] for r in documents()}
    for r in got:
        assert sum(len(low(text[r.doc_id][s.first:s.last])) for s in r.spans) == r.n_hit


def test_repeated_lines(spark):
    # Invented lines with deliberate typing errors.
    base = ["the quick brown fox jumps over it", "some line that is longer than the rest of them"]
    texts = ["\n".join((b[:i] + "#" * (i % 4) + b[i + i % 3:]) for b in base) for i in range(1, 25)] + [None, "", "ab\n\nab"]
    every = [(d, n, line.strip().lower()) for d, t in enumerate(texts) for n, line in enumerate((t or "").split("\n")) if line.strip()]
    distinct = spark.createDataFrame([(line,) for line in {e[2] for e in every}], "line string")
    ids, seen, want = dict(map(tuple, distinct.select("line", lines.line_id()).collect())), set(), defaultdict(list)
    for doc, number, line in every:
        if line in seen or any(ids[o] < ids[line] and min(len(o), len(line)) >= 20 and distance(o, line) <= 2 for o in ids):
            want[doc].append(number)
        seen.add(line)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("repeated", F.lit(1))
    got = {r.doc_id: r.repeated for r in lines.repeated_lines(docs).collect() if r.repeated}
    assert got == want
    cut = {r.doc_id: r.text for r in lines.cut_lines(docs, most_share=0.9).collect()}
    assert len(cut) == len(texts) and cut[24] is None and cut[26] == "ab\n"


def test_lines_that_share_a_segment(spark):
    # Invented log lines with one beginning: they meet under one key, and few are near-equal.
    pick = np.random.default_rng(9)
    texts = ["the machine stopped at " + "".join(map(chr, pick.integers(97, 123, 47))) for _ in range(1500)]
    texts += [t[:60] + "#" + t[61:] for t in texts[:40]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    distinct = docs.select(F.col("text").alias("line")).select("line", lines.line_id().alias("id"), F.length("line").alias("length"))
    ids = dict(map(tuple, distinct.select("line", "id").collect()))
    want = {max(ids[t], ids[c]) for t, c in zip(texts[:40], texts[1500:])}
    assert {r.id for r in lines.near_equal_lines(distinct).collect()} == want


def test_near_equal_lines_with_other_letters(spark):
    # Invented lines; two letters of one stand for others.
    texts = ["he walked alone in his garden at noon", "he walked alone in had garden at noon"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sum(len(r.repeated) for r in lines.repeated_lines(docs).collect()) == 1


def test_cut_lines_where_most_repeats(spark):
    # Invented pages: a menu on all of them, one that repeats its own line, and a copy.
    menu = "home\nnews from the whole region\nwrite to us at any time\nall the terms of use"
    story = "\n".join(f"{word * 9} tells number {i * i}" for i, word in enumerate(["ab", "cd", "ef", "gh"]))
    texts = [menu + "\nfirst", menu + "\nsecond", "again and again\n" * 9 + "end", f"{menu}\n{story}", f"{menu}\n{story}\nx"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in lines.cut_lines(docs).collect()}
    assert got == {0: texts[0], 1: "second", 2: "again and again\nend", 3: story, 4: story + "\nx"}


def test_tables_without_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    benchmark = spark.createDataFrame([], "item_id int, text string")
    for result in (passages.remove_repeated_passages(none), repeats.remove_repeats(none), lines.cut_lines(none),
                   tokens.encode_and_decode(none, file), near_duplicates.near_duplicates(none),
                   contamination.find_contamination(none, benchmark)):
        assert result.count() == 0
