"""Classifiers on held-out rows, license notices and vector search."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from arrflow.llm import licenses, nearest, toxicity, urls

INSULTS = ["idiot", "stupid", "loser", "worthless"]


def test_toxicity_reads_disguised_words(spark):
    # Invented texts; the insults are made up for the test.
    words = np.array("the sun and a moon over river stone with many small birds".split())
    pick = np.random.default_rng(5)
    texts = [(i, " ".join(pick.choice(words, 30)) + (f" {INSULTS[i // 4 % 4]} {INSULTS[i // 4 % 3]}" if i % 4 == 0 else "")) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(1000, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.train(spark.createDataFrame(texts, "doc_id long, text string"), labels)
    new = [(1, "you 1d10t over the river"), (2, "a s t u p i d bird"), (3, "what a looooser"), (4, "w0rthl3ss stone"),
           (5, "the river and the moon"), (6, None), (7, ""), (8, "sun " * 20_000 + "idiot"), (9, "route 66, 1st floor")]
    docs = spark.createDataFrame(new, "doc_id long, text string").withColumn("score", F.lit("other"))
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert {d for d, score in got.items() if score >= 0.5} == {1, 2, 3, 4, 8}
    clean = toxicity.drop_toxic(docs, model)
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == {5, 6, 7, 9}


def test_url_rules_and_model(spark):
    rules = {"net/": "block", "example.net/en/": "allow"}
    pages = [("HTTP://A.Example.NET/en/x?q#f", "example.net/en/", "allow"), ("https://example.net/de/", "net/", "block"),
             ("http://net", None, None), ("http://notexample.net/en/", "net/", "block"), ("no address", None, None),
             (None, None, None), ("x://spam-77.org/win", None, "block"), ("x://news-12.org/read", None, "allow")]
    rows = [(i, url, "r") for i, (url, _, _) in enumerate(pages)]
    labelled = [(f"spam-{i}.org", "/win", 1) for i in range(50)] + [(f"news-{i}.org", "/read", 0) for i in range(50)]
    got = urls.filter_urls(spark.createDataFrame(rows, "page_id long, url string, rule string"), rules,
                           spark.createDataFrame(labelled, "host string, path string, blocked int")).orderBy("page_id").collect()
    assert [r.rule for r in got] == [rule for _, rule, _ in pages]
    assert all(r.verdict == want for r, (_, _, want) in zip(got, pages) if want)
    assert (got[0].host, got[0].path, got[4].host, got[5].path) == ("a.example.net", "/en/x", "", "")


def test_license_notices(spark):
    texts = ["word " * 50 + "RELEASED under the\nMIT license! " + "word " * 70, "Released under the old license.",
             "This work is licensed under the GNU General Public License, version 3.", None, "", "MIT"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("words", F.lit(1))
    got = {(r.doc_id, r.license): r.places for r in licenses.find_licenses(docs).collect()}
    assert got == {(0, "MIT"): [50], (2, "GPL-3.0"): [0]}


def test_short_license_notices(spark):
    texts = ["(c) the town. All rights\nRESERVED! " + "word " * 9 + "all rights reserved", "All rights reserved.",
             "all rights are reserved", "overall rights reserved", "reserved", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {(r.doc_id, r.license): r.places for r in licenses.find_licenses(docs).collect()}
    assert got == {(0, "All-Rights-Reserved"): [3, 15], (1, "All-Rights-Reserved"): [0]}


def test_nearest_is_exact(spark):
    pick = np.random.default_rng(1)
    centres = pick.integers(-200, 200, (6, 8))
    data = centres[pick.integers(0, 6, 900)] + pick.integers(-9, 9, (900, 8))
    data[300:600] = data[300]
    rows = [(i, v) for i, v in enumerate(data.tolist())]
    odd = [(None, [1] * 8), (5000, None), (5001, []), (5002, [1, None]), rows[10], (6000, [1, 2, 3]), (6050, [3, 2, 1])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>")
    got = nearest.nearest(vectors, F.col("vec_id") % 50 == 0, k=5)
    want = {(6000, 1, 6050, 10), (6050, 1, 6000, 10)}
    for q in range(0, 900, 50):
        scores = data @ data[q]
        best = [i for i in np.lexsort((np.arange(900), -scores)) if i != q][:5]
        want |= {(q, rank + 1, int(i), int(scores[i])) for rank, i in enumerate(best)}
    assert set(map(tuple, got.collect())) == want
    assert nearest.nearest(vectors.where("false"), F.col("vec_id") % 50 == 0).count() == 0


def test_reading_many_texts_takes_little_memory():
    texts = pa.array(["the sun and a moon over river stone with many small birds " * 20] * 7000)
    reader = toxicity.Reader(np.zeros(toxicity.SYMBOLS ** toxicity.ORDER, np.float32))
    tracemalloc.start()
    try:
        assert sum(n for n, *_ in reader.features(texts)) == len(texts)
        assert tracemalloc.get_traced_memory()[1] < 100 << 20
    finally:
        tracemalloc.stop()
