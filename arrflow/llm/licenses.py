"""License notices in texts, found by MinHash over overlapping windows.

A notice is a set of runs of five words. Texts are read through windows twice as
long as the notice, each starting half-way through the one before, so that every
notice lies whole in some window. Minima of many hash functions retrieve the
notices that a window may hold; a count of the runs that both have then decides.
A notice of fewer than five words is a single run, which a text has or has not.
All steps are built-in Spark functions.
"""

from __future__ import annotations

import re
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrflow.session import table_path

#: Short notices by which works state their license.
NOTICES = {
    "All-Rights-Reserved": ["All rights reserved."],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0."],
    "BSD-3-Clause": ["Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3."],
    "MIT": ["Released under the MIT License.", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
}

SHINGLE = 5

#: Least share of a notice's runs of words that a match has.
CONTAINED = 0.8

#: Bands of one minimum each. A window shares more than a sixth of its runs with
#: a notice that it holds to 0.8, so all bands miss it with a chance below
#: (5/6)**64, 1 in 100,000.
BANDS = 64


def _words(text: Column) -> Column:
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def _shingles(words: Column) -> Column:
    """Hashes of all runs of five words, in order; none for fewer words."""
    runs = F.sequence(F.lit(1), F.size(words) - SHINGLE + 1)
    return F.when(F.size(words) < SHINGLE, F.array().cast("array<long>")).otherwise(
        F.transform(runs, lambda i: F.xxhash64(F.slice(words, i, SHINGLE))))


def _minima(shingles: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.lit(BANDS)),
                       lambda band: F.array_min(F.transform(shingles, lambda s: F.xxhash64(s, band))))


def telling_words(notices: dict[str, list[str]]) -> list[str]:
    """Words of which every run of five words in every notice has one.

    A text without any of them holds no run of a notice, and so no match. Long
    words are taken first, as they are rarer in other text.
    """
    runs = []
    for text in (t for texts in notices.values() for t in texts):
        words = re.findall(r"[^\W_]+", text.lower())
        runs += [set(words[i:i + SHINGLE]) for i in range(len(words) - SHINGLE + 1)]
    chosen = []
    while runs:
        held = defaultdict(int)
        for word in (w for run in runs for w in run):
            held[word] += 1
        best = max(held, key=lambda w: (len(w) > 5, held[w] * len(w), w))
        chosen.append(best)
        runs = [run for run in runs if best not in run]
    return sorted(chosen)


def _short_notices(docs: DataFrame, rows: list[tuple[str, str]]) -> DataFrame:
    """Each place of a notice that is shorter than a run of five words."""
    short = [(name, words) for name, text in rows if 0 < len(words := re.findall(r"[^\W_]+", text.lower())) < SHINGLE]
    if not short:
        return docs.select("doc_id", F.lit("").alias("license"), F.lit(1.0).alias("contained"), F.lit(0).alias("place")).where("false")
    written = "|".join(r"[^\p{L}\p{N}]+".join(words) for _, words in short)
    notices = F.array(*(F.struct(F.lit(name).alias("license"), F.array(*map(F.lit, words)).alias("run")) for name, words in short))
    size = F.size("notice.run")
    starts = F.sequence(F.lit(0), F.greatest(F.lit(0), F.size("words") - size))
    places = F.filter(starts, lambda i: F.slice("words", i + 1, size) == F.col("notice.run"))
    return (docs.select("doc_id", "text").where(F.col("text").rlike("(?iu)" + written))
            .select("doc_id", _words(F.col("text")).alias("words"), F.explode(notices).alias("notice"))
            .select("doc_id", "notice.license", F.lit(1.0).alias("contained"), F.explode(places).alias("place")))


def find_licenses(docs: DataFrame, notices: dict[str, list[str]] = NOTICES) -> DataFrame:
    """License notices in each text.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. ``notices``
    lists the notices of each license; capitals and punctuation do not count,
    and one of fewer than five words has to stand there whole. Returns a row for each document and license
    found: ``doc_id``, ``license``, ``contained`` (the best share of a notice's
    runs of words) and ``places`` (numbers of the words, from 0, where the
    windows with a match first agree with the notice). Rows that share an id
    count as one document. Null, empty and very short texts have no match.
    """
    spark, telling = docs.sparkSession, telling_words(notices)
    rows = [(name, text) for name, texts in notices.items() for text in texts]
    shingles = _shingles(F.col("words"))
    templates = (spark.createDataFrame(rows, "license string, notice string")
                 .select("license", _words(F.col("notice")).alias("words")).where(F.size("words") >= SHINGLE)
                 .select("license", F.array_distinct(shingles).alias("wanted"))
                 # Half a window: the next power of two.
                 .withColumn("half", F.pow(F.lit(2), F.ceil(F.log2(F.size("wanted")))).cast("int")))
    halves = sorted({1 << (len(re.findall(r"[^\W_]+", t)) - SHINGLE).bit_length() for _, t in rows
                     if len(re.findall(r"[^\W_]+", t)) >= SHINGLE})
    bands = templates.select("license", "wanted", "half", F.posexplode(_minima(F.col("wanted"))).alias("band", "least"))

    texts = (docs.select("doc_id", "text").where(F.col("text").rlike("(?iu)" + "|".join(telling)))
             .select("doc_id", _words(F.col("text")).alias("words")).where(F.size("words") >= SHINGLE))
    windows = (texts.withColumn("half", F.explode(F.array(*map(F.lit, halves))))
               .withColumn("start", F.explode(F.sequence(F.lit(0), F.size("words") - SHINGLE, F.col("half"))))
               .withColumn("words", F.slice("words", F.col("start") + 1, 2 * F.col("half") + SHINGLE - 1))
               .where((F.size("words") >= SHINGLE) & F.arrays_overlap("words", F.array(*map(F.lit, telling))))
               .select("doc_id", "half", "start", shingles.alias("found")))
    candidates = (windows.select("doc_id", "half", "start", "found", F.posexplode(_minima(F.col("found"))).alias("band", "least"))
                  .join(F.broadcast(bands), ["half", "band", "least"]))
    common = F.array_intersect("wanted", "found")
    first = F.array_min(F.transform(common, lambda s: F.array_position("found", s))) - 1
    return (candidates.withColumn("contained", F.size(common) / F.size("wanted"))
            .where(F.col("contained") >= CONTAINED)
            .select("doc_id", "license", "contained", (F.col("start") + first).alias("place"))
            .union(_short_notices(docs, rows))
            .groupBy("doc_id", "license")
            .agg(F.max("contained").alias("contained"),
                 F.sort_array(F.collect_set("place")).alias("places")))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The license notices in every document."""
    return find_licenses(spark.read.parquet(table_path(tables_dir, "documents")))
