"""Runs of repeated words against a plain search of every start and period."""

from __future__ import annotations

import hashlib
import random

import pytest

from arrflow.llm.loops import collapse_loops, loop_digests
from tests.llm.brute import SCHEMA, documents, split


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """Every stretch that keeps a period as far as it can, under its smallest one."""
    found = {}
    for period in range(1, len(words)):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period):
                found.setdefault((start, end - start), period)
            start = max(start + 1, end - period + 1)
    return sorted((s, n, p) for (s, n), p in found.items())


def looped_texts() -> list[str]:
    """Invented texts with planted loops: next to each other, one in another, cut short."""
    pick = random.Random(11)
    texts = ["a", "a a a a a", "a a a a a a", "a b a b a b a b", "b a b a b a b", "a b c " * 4, " ".join("aab" * 9),
             "x " * 5000, ("x " * 7 + "y ") * 40, "a b a b a b a b a b b b b b b b b", ("l m n o p q r " * 11)[:-3]]
    for alphabet in ("ab", "abc", "abcdefghij"):
        for _ in range(60):
            words = []
            while len(words) < pick.randint(1, 150):
                part = pick.choices(alphabet, k=pick.randint(1, 12))
                words += (part * pick.randint(1, 7))[:pick.randint(1, 60)]
            texts.append("\t".join(words))
    for period in range(1, 60):
        words = [str(pick.randint(0, 30)) for _ in range(period + 12)]
        texts.append(" ".join(words[:period] * 5 + words[-12:]))
    return texts


@pytest.fixture(scope="module")
def rows(spark):
    texts = [(i, text) for i, text in enumerate(looped_texts())]
    return texts + [(1000 + r[0], r[1]) for r in documents()]


def test_runs_and_collapsed_texts(spark, rows):
    want = []
    for doc, text in rows:
        words = split(text)
        runs = plain_runs(words)
        gone = {i for s, n, p in runs for i in range(s + p, s + n)}
        want.append((doc, len(words), runs, b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    got = [(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in collapse_loops(docs).collect()]
    assert sorted(got) == sorted(want)
    assert sum(len(w[2]) for w in want) > 200


def test_other_columns_and_empty_table(spark):
    docs = spark.createDataFrame(documents(), SCHEMA)
    assert collapse_loops(docs.withColumnRenamed("rows", "runs")).count() == len(documents())
    assert collapse_loops(docs.where("false")).collect() == []


def test_digests(spark):
    docs = spark.createDataFrame([(1, "a b a b a b a b z z z z z z z z"), (2, None)], "doc_id int, text string")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    got = [tuple(r) for r in loop_digests(docs).orderBy("doc_id").collect()]
    assert got == [(1, 2, 0, 8, 2, 4000, sha("0,8,2\n8,8,1\n"), sha("a b z")),
                   (2, 0, None, None, None, None, sha(""), sha(""))]
