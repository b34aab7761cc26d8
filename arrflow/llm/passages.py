"""Removal of passages that occur more than once anywhere in the corpus.

Every run of ``width`` consecutive words of a document is a window. Rabin and
Karp's rolling hash gives each window 64 bits; a second rolling hash of the
same words picks its shard, so that two different windows are taken for equal
only if both agree. The shards count the windows of all documents, and the
windows that occur again merge into maximal removal intervals.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrflow.llm import words as W
from arrflow.llm.rounds import Known, Teams, by_shard, member, pack, repeated, unpack
from arrflow.session import table_path

WIDTH = 35
SECOND_BASE = 0xC2B2AE3D27D4EB4F

SCHEMA = ("doc_id long, n_words long, n_removed long, "
          "removed array<struct<first:long,last:long>>, kept string")


def _windows(texts: W.Texts, width: int) -> tuple[W.Words, np.ndarray, np.ndarray, np.ndarray]:
    """Words, the hashes and starts of windows within a text, and word hashes."""
    found = W.split(texts, W.WHITE_SPACE)
    hashes = W.word_hashes(texts, found)
    starts = np.flatnonzero(np.arange(len(hashes)) + width <= found.text_ends())
    return found, W.Rolling(hashes).windows(width)[starts], starts, hashes


def covered(starts: np.ndarray, width: int, n: int) -> np.ndarray:
    """Which of n places lie in a window that begins at one of the starts."""
    change = np.zeros(n + 1, np.int64)
    change[starts] += 1
    np.subtract.at(change, starts + width, 1)
    return np.cumsum(change[:n]) > 0


def remove_repeated_passages(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Cut every word covered by a window of ``width`` words that also starts
    anywhere else, in the same document or another.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns a
    row for each row of ``docs``: ``doc_id``, ``n_words``, ``n_removed``,
    ``removed`` (the removed runs, as numbers of their first and last word,
    from 0) and ``kept`` (the kept words, one space between them). Windows are
    judged on the input, so a passage goes everywhere, not all but once. A text
    that is null, empty or shorter than a window keeps its words. A repeated
    row counts as another document.
    """
    teams = Teams(docs.select(F.col("doc_id").cast("long"), "text"))
    shards = teams.shards

    def questions(table: pa.Table, _: Known) -> Iterator[tuple[int, bytes]]:
        hashes, places = [], []
        for _, texts in W.slices(table["text"]):
            _, own, starts, words = _windows(texts, width)
            second = W.Rolling(words, SECOND_BASE).windows(width)[starts]
            hashes.append(own)
            places.append((second % np.uint64(shards)).astype(np.int32))
        for shard, own in by_shard(np.concatenate(hashes), np.concatenate(places), shards):
            yield shard, pack(own)

    def result(table: pa.Table, known: Known) -> pa.Table:
        again = np.sort(np.concatenate([unpack(k) for k in known.values()] or [np.empty(0, np.uint64)]))
        n_words, n_removed, runs, kept = [], [], [], []
        for _, texts in W.slices(table["text"]):
            found, own, starts, _ = _windows(texts, width)
            gone = covered(starts[member(own, again)], width, len(found.starts))
            left = W.joined(texts, found, ~gone)
            for i in range(len(texts)):
                mine = gone[found.bounds[i]:found.bounds[i + 1]]
                edges = np.flatnonzero(np.diff(mine, prepend=False, append=False))
                n_words.append(len(mine))
                n_removed.append(int(mine.sum()))
                runs.append([{"first": a, "last": b - 1}
                             for a, b in edges.reshape(-1, 2).tolist()])
                kept.append(left.data[left.bounds[i]:left.bounds[i + 1]].tobytes())
        return pa.table({
            "doc_id": table["doc_id"], "n_words": pa.array(n_words, pa.int64()),
            "n_removed": pa.array(n_removed, pa.int64()),
            "removed": pa.array(runs, pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
            "kept": pa.array(kept, pa.binary()).cast(pa.string())})

    return teams.finish(result, SCHEMA, teams.ask(questions, repeated))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What passage removal leaves of each document, as counts and a digest."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
