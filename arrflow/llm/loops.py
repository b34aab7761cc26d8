"""Runs of words that repeat with a fixed period, such as a crawler's menu read
over and over or a model stuck in a loop.

A word that equals the one ``p`` words before it lies on the diagonal of lag
``p``. Going through a text, each word's earlier occurrences make the match
lengths of their lags grow; a diagonal that ends after three periods or more is
a run of at least four.

A frequent word has many earlier occurrences, and following them all would cost
the square of a text's length. An occurrence can only belong to a run of period
``p`` if the words around it match too, so each lag is followed at its own
scale: lags above ``w / 2`` and up to ``w`` on windows of ``w`` words, for ``w`` =
1, 2, 4 and so on. Inside a run the nearest earlier occurrence of such a window
is exactly one period away, which leaves one active lag for each word and scale.
Windows that occur once in a text are in no longer repeated window and drop out,
so ordinary text is done after a few scales.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrflow.llm import words as W

#: A run has at least so many words, and so many periods.
LEAST_WORDS = 6
LEAST_PERIODS = 4

SCHEMA = ("doc_id long, n_words long, "
          "runs array<struct<start: long, length: long, period: long>>, collapsed string")


def _word_numbers(texts: W.Texts, words: W.Words) -> np.ndarray:
    """A number for each word, the same for words of the same bytes."""
    inside = np.ones(256, bool)
    inside[np.frombuffer(W.WHITE_SPACE, np.uint8)] = False
    letters = texts.data[inside[texts.data]]
    bounds = np.concatenate([[0], np.cumsum(words.ends - words.starts)]).astype(np.int64)
    column = pa.Array.from_buffers(pa.large_binary(), len(words.starts),
                                   [None, pa.py_buffer(bounds), pa.py_buffer(letters)])
    return column.dictionary_encode().indices.to_numpy().astype(np.int64)


def find_runs(numbers: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The runs of texts whose words are ``numbers[bounds[i]:bounds[i + 1]]``.

    Rows of start, length and smallest period, by start and then period. A run
    reaches as far on both sides as its period holds, and never across texts.
    """
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    text_end = np.repeat(bounds[1:], np.diff(bounds))
    window = np.full(len(numbers), -1)
    at, key, width, found = np.arange(len(numbers)), text << 32 | numbers, 1, []
    while len(at):
        order = np.argsort(key, kind="stable")
        same = np.diff(key[order]) == 0
        later, earlier = order[1:][same], order[:-1][same]
        lag = np.zeros(len(at), np.int64)
        lag[later] = at[later] - at[earlier]
        found.append(_ended_diagonals(at, lag, width))

        repeated = np.zeros(len(at), bool)
        repeated[later] = repeated[earlier] = True
        name = np.empty(len(at), np.int64)
        name[order] = np.concatenate([[0], np.cumsum(~same)])
        window.fill(-1)
        window[at[repeated]] = name[repeated]
        at = at[repeated]
        at = at[at + 2 * width <= text_end[at]]
        at = at[window[at + width] >= 0]
        key = window[at] << 32 | window[at + width]
        width *= 2
    runs = np.concatenate(found) if found else np.empty((0, 3), np.int64)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _ended_diagonals(at: np.ndarray, lag: np.ndarray, width: int) -> np.ndarray:
    """Runs from stretches of windows that repeat at one lag of this scale."""
    mine = (2 * lag > width) & (lag <= width)
    at, lag = at[mine], lag[mine]
    breaks = np.flatnonzero((np.diff(at) != 1) | (np.diff(lag) != 0)) + 1
    first = np.concatenate([[0], breaks]) if len(at) else breaks
    last = np.concatenate([breaks, [len(at)]])[:len(first)] - 1
    start, period = at[first] - lag[first], lag[first]
    length = at[last] + width - start
    long = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    return np.stack([start, length, period], axis=1)[long]


def _collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    struct = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
    for batch in batches:
        for part, texts in W.slices(batch["text"]):
            words = W.split(texts, W.WHITE_SPACE)
            runs = find_runs(_word_numbers(texts, words), words.bounds)
            start, length, period = runs.T
            depth = np.zeros(len(words.starts) + 1, np.int64)
            np.add.at(depth, start + period, 1)
            np.add.at(depth, start + length, -1)
            left = W.joined(texts, words, np.cumsum(depth[:-1]) == 0)
            ends = np.searchsorted(start, words.bounds)
            own = start - np.repeat(words.bounds[:-1], np.diff(ends))
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"][part],
                pa.array(np.diff(words.bounds), pa.int64()),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(
                    [pa.array(v, pa.int64()) for v in (own, length, period)], fields=list(struct))),
                pa.array([left.data[a:b].tobytes() for a, b in zip(left.bounds, left.bounds[1:])],
                         pa.binary()).cast(pa.string()),
            ], ["doc_id", "n_words", "runs", "collapsed"])


def collapse_loops(docs: DataFrame) -> DataFrame:
    """Find runs of repeated words in each text and keep one period of each.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns a
    row for each row of ``docs``: ``doc_id``, ``n_words``, ``runs`` and
    ``collapsed``. A run is a stretch of at least six words and four periods in
    which words one period apart are equal, as long as it can be; ``start`` is
    the number of its first word, from 0. ``collapsed`` holds the kept words
    with one space between them: a word goes if it is in any run after that
    run's first period. A null, empty or blank text has no words and no runs.
    Texts are read whole, and each on its own: no row meets another.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_collapsed, SCHEMA)


def loop_digests(docs: DataFrame) -> DataFrame:
    """Each document's number of runs, its longest one (the first and then the
    shortest period of equals), and digests of its runs and collapsed text."""
    longest = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r.length).alias("less"), r.start.alias("start"), r.period.alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.format_string(
        "%d,%d,%d\n", r.start, r.length, r.period)), "")
    return (collapse_loops(docs).withColumn("longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"),
                    F.col("longest.start").alias("start"), (-F.col("longest.less")).alias("length"),
                    F.col("longest.period").alias("period"), listed.alias("listed"), "collapsed")
            .select("doc_id", "n_runs", "start", "length", "period",
                    F.expr("length * 1000 div period").alias("exponent_milli"),
                    F.sha2("listed", 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))
