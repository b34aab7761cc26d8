"""The manifest against trees built one node at a time."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from arrflow.llm.manifest import address, folded_root, proofs, row_digest, verify

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, tree string, leaf string, position int"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row: tuple) -> str:
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def grow(level: list[str]) -> tuple[str, list[list[str]]]:
    """The root over digests, and for each of them its siblings from below."""
    siblings, under = [[] for _ in level], [[i] for i in range(len(level))]
    while len(level) > 1:
        for i, leaves in enumerate(under):
            if i ^ 1 < len(level):
                for leaf in leaves:
                    siblings[leaf].append(level[i ^ 1])
        level = [sha(*level[i:i + 2]) for i in range(0, len(level), 2)]
        under = [sum(under[i:i + 2], []) for i in range(0, len(under), 2)]
    return level[0], siblings


def plain_manifest(rows: list[tuple]) -> list[tuple]:
    trees, want = defaultdict(list), []
    for row in rows:
        trees[row[2]].append((row[0] is not None, row[0] or 0, plain_leaf(row)))
    names = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    grown = {lang: grow([leaf for *_, leaf in sorted(trees[lang])]) for lang in names}
    root, outer = grow([grown[lang][0] for lang in names])
    for lang, above in zip(names, outer):
        subroot, inner = grown[lang]
        for (known, doc, leaf), own in zip(sorted(trees[lang]), inner):
            want.append((doc if known else None, leaf, subroot, root, tuple(own + above)))
    return sorted(want, key=str)


def invented(sizes: dict) -> list[tuple]:
    rows = []
    for lang, size in sizes.items():
        for i in range(size):
            rows.append((len(rows) * 7 % 100_003, f"s{i % 3}" if i % 5 else None, lang, i if i % 4 else None,
                         None if i % 11 == 3 else "é" * (i % 9), "t", "l", 0))
    return rows


@pytest.mark.parametrize("sizes", [
    {"en": 1}, {"en": 3, None: 2}, {"en": 256, "de": 257, None: 1, "": 5, "ü": 2, "z": 511},
    {"en": 70_000, "fr": 300},
    {f"l{i}": 1 + i % 3 for i in range(600)},
], ids=["one", "two", "edges", "three levels", "many trees"])
def test_proofs(spark, sizes):
    rows = invented(sizes)
    docs = spark.createDataFrame(rows, SCHEMA)
    got = proofs(docs)
    assert got.where(folded_root("leaf", "path") != F.col("root")).isEmpty()
    plain = sorted(((r.doc_id, r.leaf, r.subroot, r.root, tuple(s.left + s.right for s in r.path if s.left + s.right))
                    for r in got.collect()), key=str)
    assert plain == plain_manifest(rows)


def test_repeated_and_null_ids(spark):
    rows = [(None, "a", "en", 1, "x", "", "", 0)] * 3 + [(5, "a", "en", 1, t, "", "", 0) for t in ("x", "y", "x", None)] * 90
    docs = spark.createDataFrame(rows, SCHEMA)
    plain = sorted(((r.doc_id, r.leaf, r.subroot, r.root, tuple(s.left + s.right for s in r.path if s.left + s.right))
                    for r in proofs(docs).collect()), key=str)
    assert plain == plain_manifest(rows)


def test_changed_rows_are_found(spark):
    docs = spark.createDataFrame(invented({"en": 300, "de": 5}), SCHEMA)
    later = row_digest("doc_id", "source", "lang", F.when(F.col("doc_id") % 3 == 0, F.col("n_chars") + 1)
                       .otherwise(F.col("n_chars")), "text")
    got = verify(docs, later).join(docs.select("doc_id", "n_chars"), "doc_id").collect()
    assert len(got) == 305
    assert all(r.verified == (r.doc_id % 3 > 0 or r.n_chars is None) for r in got)


def test_no_rows(spark):
    assert proofs(spark.createDataFrame([], SCHEMA)).collect() == []


def test_addresses():
    for levels in range(1, 10):
        places = [a for depth in range(levels) for a in address(levels, depth, np.arange(1 << depth)).tolist()]
        assert sorted(places) == list(range((1 << levels) - 1))
    # Four levels: the upper two, then each subtree of two.
    assert address(4, 3, np.arange(8)).tolist() == [4, 5, 7, 8, 10, 11, 13, 14]
