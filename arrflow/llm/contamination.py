"""Search of training text for passages of test questions and answers.

Both sides are normalised alike: A-Z in lower case, and every ASCII sign that
is neither letter nor digit parts words. Each test item gives its windows of
13 consecutive words. All windows form one Aho-Corasick automaton over words,
so a text is scanned once, however many windows there are. Found windows are
mapped back to places in the original text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import batched

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrflow.llm import words as W
from arrflow.session import table_path

WIDTH = 13

#: Windows in one automaton, about 100 MB in memory. A larger set of test items
#: gets several automata, and each text is split once and passes them all.
AUTOMATON_WINDOWS = 100_000

_SEPARATE = bytes(0x20 if b in W.PUNCTUATION else b for b in range(256))


def normal_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().translate(_SEPARATE).split()


def windows(words: list[bytes], width: int) -> Iterator[tuple[bytes, ...]]:
    """Every run of ``width`` words; all words, if they are fewer but not none."""
    for start in range(max(1, len(words) - width + 1) if words else 0):
        yield tuple(words[start:start + width])


class Windows:
    """An automaton over words: each word of a window is one letter of a key."""

    def __init__(self, items: dict[tuple[bytes, ...], set[str]]):
        letters = [c for c in range(1, 0x110000 - 0x800)][:1 + len({w for k in items for w in k})]
        self.letter = {w: chr(c if c < 0xD800 else c + 0x800)
                       for w, c in zip(sorted({w for k in items for w in k}), letters)}
        self.automaton = ahocorasick.Automaton()
        for key, found in items.items():
            self.automaton.add_word("".join(map(self.letter.get, key)), (len(key), sorted(found)))
        self.automaton.make_automaton()

    def find(self, words: list[bytes]) -> Iterator[tuple[int, int, str]]:
        """First word, number of words and item of each window in a text."""
        letter = self.letter.get
        for last, (size, items) in self.automaton.iter("".join([letter(w, "\0") for w in words])):
            for item in items:
                yield last - size + 1, size, item


def find_contamination(docs: DataFrame, benchmark: DataFrame, width: int = WIDTH,
                       automaton_windows: int = AUTOMATON_WINDOWS) -> DataFrame:
    """Passages of test items in each text.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored. Returns a row for each row of
    ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words inside any found
    window), ``items`` (distinct ids of the items found, as text, in order) and
    ``spans`` (maximal hit passages, as places of characters in the original
    text: ``first`` and the place after the last). A null or empty text has no
    words; an item without words or without an id is never found.
    """
    spark, automata = docs.sparkSession, []
    items = benchmark.select(F.col("item_id").cast("string"), "text").dropna().toLocalIterator()
    pairs = ((key, row[0]) for row in items for key in windows(normal_words(row[1]), width))
    for some in batched(pairs, automaton_windows):
        by_key = defaultdict(set)
        for key, item in some:
            by_key[key].add(item)
        automata.append(spark.sparkContext.broadcast(Windows(by_key)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch["text"]:
                words = normal_words(text.as_py())
                found.append([hit for shared in automata for hit in shared.value.find(words)])
            yield _summary(batch, found)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        search, "doc_id long, n_words long, n_hit long, items array<string>, spans array<struct<first:long,last:long>>")


def _summary(batch: pa.RecordBatch, found: list[list[tuple[int, int, str]]]) -> pa.RecordBatch:
    """The result rows of a batch from the first word, size and item of each window
    found in its texts."""
    spans_type = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
    n_words, n_hit, items, spans = [], [], [], []
    for rows, texts in W.slices(batch["text"]):
        words = W.split(texts.lower(), W.PUNCTUATION)
        for i, own in enumerate(found[rows]):
            first, n = words.bounds[i], int(words.bounds[i + 1] - words.bounds[i])
            hit = np.zeros(n, bool)
            for word, size, _ in own:
                hit[word:word + size] = True
            n_words.append(n)
            n_hit.append(int(hit.sum()))
            items.append(sorted({item for _, _, item in own}))
            edges = np.flatnonzero(np.diff(hit, prepend=False, append=False)).reshape(-1, 2)
            if not len(edges):
                spans.append([])
                continue
            raw = texts.data[texts.bounds[i]:texts.bounds[i + 1]]
            place = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
            starts = words.starts[first + edges[:, 0]] - texts.bounds[i]
            ends = words.ends[first + edges[:, 1] - 1] - texts.bounds[i]
            spans.append([{"first": a, "last": b} for a, b in
                          zip(place[starts].tolist(), place[ends].tolist())])
    return pa.RecordBatch.from_arrays(
        [batch["doc_id"], pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()),
         pa.array(items, pa.list_(pa.string())), pa.array(spans, spans_type)],
        ["doc_id", "n_words", "n_hit", "items", "spans"])


def contaminated() -> Column:
    """At least one word in twenty lies in passages of test items."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with all their columns. Rows that
    share an id go together; rows without an id stay."""
    found = find_contamination(docs, benchmark).where(contaminated()).select("doc_id")
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far test items occur in each document, and whether it is contaminated."""
    docs, benchmark = (spark.read.parquet(table_path(tables_dir, t)) for t in ("documents", "benchmark"))
    return find_contamination(docs, benchmark).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        contaminated().alias("contaminated"))
