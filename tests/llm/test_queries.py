"""The queries over whole folders of tables: small ones built here, with 32-bit
ids and odd rows, and empty ones, against plain versions of what they return."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from arrflow.llm import (byte_tokens, contamination, licenses, lines,
                         near_duplicates, nearest, passages, repeats, tokens,
                         toxicity, urls)
from tests.llm.brute import covered, documents, split

QUERIES = [near_duplicates.document_groups, nearest.embedding_neighbours, lines.document_lines,
           licenses.document_licenses, contamination.benchmark_contamination, toxicity.document_toxicity,
           passages.repeated_passages, urls.page_verdicts, repeats.earlier_strings, tokens.token_digests,
           byte_tokens.byte_token_digests, corpus_pipeline.run]


def sha(data: bytes | str) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def texts() -> dict[int, str | None]:
    return {r[0]: r[1] for r in documents()}


def written(spark, folder: str, keep: bool) -> str:
    """Invented tables; toxic documents name a made-up insult."""
    docs = [(i, text, "en", "web", len(text or "")) for i, text in texts().items()]
    docs += [(1000 + i, f"you are a {'snorfle' if i % 2 else 'friend'} of number {i * i}", "en", "web", 30) for i in range(60)]
    rows = {
        "documents": (docs, "doc_id int, text string, lang string, source string, n_chars int"),
        "labels": ([(1000 + i, 1, i % 2) for i in range(60)], "doc_id int, quality int, toxic int"),
        "benchmark": ([(1, texts()[27]), (2, "sun moon river"), (3, None)], "item_id int, text string"),
        "embeddings": ([(i, [((i * 37 + k * 11) % 101 - 50) / 97 for k in range(8)]) for i in range(120)]
                       + [(200, None), (250, [None] * 8), (300, [float("nan")] * 8)], "vec_id int, embedding array<float>"),
        "pages": ([(1, "http://A.example.net/en/x?y", ""), (2, "https://example.com/de/", ""), (3, "x.org/fr/", ""),
                   (4, None, ""), (5, "http://b.org/fr/1", ""), (6, "http://example.com/d", "")],
                  "page_id int, url string, html string"),
    }
    for name, (some, schema) in rows.items():
        spark.createDataFrame(some if keep else [], schema).coalesce(2).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return written(spark, str(tmp_path_factory.mktemp("texts")), True)


@pytest.fixture(scope="module")
def none(spark, tmp_path_factory):
    return written(spark, str(tmp_path_factory.mktemp("none")), False)


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: f"{q.__module__.split('.')[-1]}.{q.__name__}")
def test_empty_tables(spark, none, query):
    assert query(spark, none).collect() == []


def test_near_duplicates(spark, tables):
    sets = {}
    for doc, text in texts().items():
        w = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode().split()
        w = [x for x in re.findall(rb"[^\x20\x09-\x0D]+", b" ".join(w))]
        sets[doc] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    group = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) > 0:
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: tuple(r)[1:4] for r in near_duplicates.document_groups(spark, tables).collect()}
    assert {d: got[d] for d in sets} == {d: (len(s), group[d], group[d] == d) for d, s in sets.items()}


def test_neighbours(spark, tables):
    rows = spark.read.parquet(f"{tables}/embeddings.parquet").collect()
    whole = {r.vec_id: np.floor(256 * np.array(r.embedding, float)).astype(int) for r in rows
             if r.embedding and all(x is not None and np.isfinite(x) for x in r.embedding)}
    want = set()
    for q in (v for v in whole if v % 50 == 0):
        scores = sorted((-int(whole[q] @ whole[v]), v) for v in whole if v != q)[:5]
        want |= {(q, rank, v, -s) for rank, (s, v) in enumerate(scores, 1)}
    got = nearest.embedding_neighbours(spark, tables).select("query_id", "rank", "vec_id", "score")
    assert set(map(tuple, got.collect())) == want


def test_contamination(spark, tables):
    pattern, windows = rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", {}
    low = lambda text: split(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""), pattern)
    for item, text in ((1, texts()[27]), (2, "sun moon river")):
        w = low(text)
        for i in range(max(1, len(w) - 12)):
            windows.setdefault(tuple(w[i:i + 13]), set()).add(str(item))
    got = {r.doc_id: tuple(r)[1:6] for r in contamination.benchmark_contamination(spark, tables).collect()}
    for doc, text in texts().items():
        w, found, hit = low(text), set(), set()
        for size in {len(k) for k in windows}:
            for i in range(len(w) - size + 1):
                if names := windows.get(tuple(w[i:i + size])):
                    found |= names
                    hit |= set(range(i, i + size))
        assert got[doc] == (len(w), len(hit), len(found), sha(",".join(sorted(found))), 0 < len(w) <= 20 * len(hit))


def test_toxicity(spark, tables):
    rows = toxicity.document_toxicity(spark, tables).collect()
    assert len(rows) == len(texts()) + 60
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0)
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.5)
        assert r.doc_id < 1000 or r.predicted == r.doc_id % 2


def test_passages_and_strings(spark, tables):
    whole = {r.doc_id: r.text for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    words = {d: split(t) for d, t in whole.items()}
    seen = Counter(tuple(w[i:i + 35]) for w in words.values() for i in range(len(w) - 34))
    got = {r.doc_id: tuple(r)[1:4] for r in passages.repeated_passages(spark, tables).collect()}
    for d, w in words.items():
        gone = covered(len(w), [i for i in range(len(w) - 34) if seen[tuple(w[i:i + 35])] > 1], 35)
        assert got[d] == (len(w), sum(gone), sha(b" ".join(x for x, g in zip(w, gone) if not g)))
    first, got = set(), {r.doc_id: tuple(r)[1:5] for r in repeats.earlier_strings(spark, tables).collect()}
    for d in sorted(whole):
        data, starts = (whole[d] or "").encode(), []
        for i in range(len(data) - 99):
            if data[i:i + 100] in first:
                starts.append(i)
            first.add(data[i:i + 100])
        gone = covered(len(data), starts, 100)
        spans = sum(g and not before for before, g in zip([False, *gone], gone))
        assert got[d] == (len(data), sum(gone), spans, sha(bytes(x for x, g in zip(data, gone) if not g)))


def test_addresses(spark, tables):
    got = {r.page_id: tuple(r)[1:5] for r in urls.page_verdicts(spark, tables).select(
        "page_id", "host", "path", "rule", "verdict").collect()}
    assert got[1] == ("a.example.net", "/en/x", "example.net/en/", "allow")
    assert got[2] == ("example.com", "/de/", "example.com/de/", "block")
    assert got[3][:3] == got[4][:3] == ("", "", None)
    assert got[5] == ("b.org", "/fr/1", "org/fr/", "allow")
    assert got[6][:3] == ("example.com", "/d", None) and got[6][3] in ("allow", "block")


def test_token_ids(spark, tables):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got = {r.doc_id: tuple(r)[1:4] for r in tokens.token_digests(spark, tables).collect()}
    for doc, text in texts().items():
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert got[doc] == (len(ids), sha(np.array(ids, "<u4").tobytes()), sha(decoded))


def test_pipeline(spark, tables):
    kept = {r.doc_id for r in corpus_pipeline.run(spark, tables).collect()}
    assert not any(d > 1000 and d % 2 for d in kept)
    assert {0, 3, 1000, 1002} <= kept
    assert 27 not in kept
