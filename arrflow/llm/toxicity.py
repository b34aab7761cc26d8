"""Toxicity of texts whose insults may be disguised.

A disguised word ("1d10t", "i d i o t", "idiooot") is taken for a plain one
that went through a noisy channel: letters turned into digits or signs, were
parted by spaces and dots, or were repeated. All plain readings of such a word
form a lattice of characters, and Viterbi's algorithm picks the likeliest under
a character language model counted over the whole corpus. A logistic regression
on words and beginnings of words then scores the restored text.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrflow.llm import words as W
from arrflow.session import table_path

#: Letters that digits and signs stand for in disguised words; a star may also
#: hide any vowel.
STANDS_FOR = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "il", "+": "t"}
BETWEEN = " ._-*"

#: Costs of the channel, as negative logarithms of chances.
SWAPPED, PARTED, REPEATED, SIGN = 1.0, 0.5, 0.5, 6.0

#: Symbols of the language model: a-z, any other letter, and the word's edge.
OTHER, EDGE, SYMBOLS, ORDER = 26, 27, 28, 4

#: Beginnings of words (bytes) that are features, beside the whole word.
BEGINNINGS = (4, 5, 6)
BUCKETS = 1 << 20

#: Labelled rows that train the classifier, and features that it keeps, at most.
TRAINING_ROWS = 20_000
KEPT_FEATURES = 2_000

#: A feature counts if this share of the toxic texts has it, and if it is so many
#: times as frequent there as elsewhere. Rarer ones mostly stem from copies.
LEAST_SHARE, LEAST_RATIO = 0.02, 8

_LETTER = np.zeros(256, bool)
_LETTER[ord("a"):ord("z") + 1] = _LETTER[0x80:] = True
_STANDS = np.zeros(256, bool)
_STANDS[[ord(c) for c in STANDS_FOR]] = True
_BETWEEN = np.zeros(256, bool)
_BETWEEN[[ord(c) for c in BETWEEN]] = True
_SYMBOL = np.full(256, EDGE, np.int32)
_SYMBOL[ord("a"):ord("z") + 1] = np.arange(26)
_SYMBOL[0xC0:] = OTHER


def count_characters(docs: DataFrame) -> np.ndarray:
    """How often each run of four symbols occurs in all texts."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SYMBOLS ** ORDER, np.int64)
        for batch in batches:
            for _, texts in W.slices(batch["text"]):
                data = texts.lower().data
                symbols = _SYMBOL[data[(data < 0x80) | (data >= 0xC0)]]
                runs = np.concatenate([[EDGE] * 3, symbols, [EDGE]])
                runs = runs[np.concatenate([[True] * 3, (runs[3:] != EDGE) | (runs[2:-1] != EDGE)])]
                code = functools.reduce(lambda a, k: a * SYMBOLS + runs[k:len(runs) - 3 + k], range(1, 4),
                                        runs[:len(runs) - 3].astype(np.int64))
                counts += np.bincount(code, minlength=len(counts))
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["run", "n"])

    table = (docs.select("text").mapInArrow(each, "run long, n long")
             .groupBy("run").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(SYMBOLS ** ORDER)
    counts[table["run"].to_numpy()] = table["n"].to_numpy()
    return counts


def language_model(counts: np.ndarray) -> np.ndarray:
    """Cost of each symbol after three others, smoothed by shorter contexts."""
    chance = np.full(SYMBOLS, 1 / SYMBOLS)
    for order in range(1, ORDER + 1):
        seen = counts.reshape(-1, *[SYMBOLS] * order).sum(axis=0)
        chance = (seen + 2 * chance) / (seen.sum(axis=-1, keepdims=True) + 2)
    return -np.log(chance).astype(np.float32).ravel()


def restore(word: str, cost: np.ndarray) -> str:
    """The likeliest plain reading of a disguised word (lower case)."""
    edge = (EDGE * SYMBOLS + EDGE) * SYMBOLS + EDGE
    best, before = {edge: (0.0, "")}, ""
    for sign in [*word, ""]:
        if "a" <= sign <= "z":
            ways = [(sign, 0.0)]
        elif sign in STANDS_FOR:
            ways = [(letter, SWAPPED) for letter in STANDS_FOR[sign]] + [(" ", SIGN)]
        elif sign and sign in BETWEEN:
            ways = [("", PARTED), (" ", 0.0)]
        else:
            ways = [(sign, 0.0) if sign.isalpha() else (" ", 0.0)]
        if sign == "*":
            ways += [(letter, SWAPPED) for letter in "aeiou"]
        if sign and sign == before and sign * 3 in word:
            ways.append(("", REPEATED))
        following: dict[int, tuple[float, str]] = {}
        for context, (so_far, text) in best.items():
            for letter, extra in ways:
                if not letter or letter == " " and context % SYMBOLS == EDGE:
                    state, total = context, so_far + extra
                else:
                    symbol = EDGE if letter == " " else ord(letter) - 97 if letter <= "z" else OTHER
                    run = context * SYMBOLS + symbol
                    state, total = run % SYMBOLS ** 3, so_far + extra + float(cost[run])
                if state not in following or total < following[state][0]:
                    following[state] = (total, text + letter)
        best, before = following, sign
    return " ".join(min(best.values())[1].split())


def disguised(texts: W.Texts, words: W.Words) -> Iterator[tuple[int, str]]:
    """Text number and spelling of each word that may be a disguised one."""
    data = np.concatenate([texts.data, [0x20, 0x20]])
    letter, stands, between = _LETTER[data], _STANDS[data], _BETWEEN[data]
    n = len(texts.data)
    swapped = np.concatenate([[0], np.cumsum(stands[:n] & letter[1:n + 1])])
    tripled = np.concatenate([[0], np.cumsum(letter[:n] & (data[:n] == data[1:n + 1]) & (data[:n] == data[2:n + 2]))])
    parted = np.concatenate([[0], np.cumsum(letter[:n] & between[1:n + 1] & letter[2:n + 2])])
    inside = lambda sums: sums[words.ends] - sums[words.starts]
    single = (words.ends - words.starts == 1) & (letter | stands)[words.starts]
    doubtful = (inside(swapped) > 0) | (inside(tripled) > 0) | (inside(parted) > 1)
    text_of = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    for w in np.flatnonzero(doubtful):
        yield int(text_of[w]), texts.data[words.starts[w]:words.ends[w]].tobytes().decode(errors="replace")
    edges = np.flatnonzero(np.diff(single, prepend=False, append=False)).reshape(-1, 2)
    for first, last in edges[np.diff(edges, axis=1).ravel() > 3]:
        for text in np.unique(text_of[first:last]):
            own = np.arange(first, last)[text_of[first:last] == text]
            if len(own) > 3:
                yield int(text), " ".join(chr(c) for c in texts.data[words.starts[own]])


def _hashed(texts: W.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Text number and feature of each word and each beginning of a word."""
    words = W.split(texts, W.PUNCTUATION)
    text_of = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    rolling = W.Rolling(W.byte_values(texts))
    rows, features = [text_of], [rolling.runs(words.starts, words.ends) ^ np.uint64(1)]
    for size in BEGINNINGS:
        long = words.ends - words.starts >= size
        rows.append(text_of[long])
        features.append(rolling.runs(words.starts[long], words.starts[long] + size))
    return np.concatenate(rows), (np.concatenate(features) % np.uint64(BUCKETS)).astype(np.int64)


class Reader:
    """Features of texts, disguised words restored; keeps readings it has made."""

    def __init__(self, cost: np.ndarray, readings: int = 200_000):
        self.restore = functools.lru_cache(readings)(lambda word: restore(word, cost))

    def features(self, column: pa.Array, wanted: np.ndarray | None = None
                 ) -> Iterator[tuple[int, np.ndarray, np.ndarray, list[tuple[int, str]]]]:
        """For each slice of texts: how many, the distinct pairs of text number
        and feature (only ``wanted`` ones, if given), and the restored words."""
        for _, texts in W.slices(column):
            texts = texts.lower()
            found = disguised(texts, W.split(texts, W.WHITE_SPACE))
            read = [(text, self.restore(word)) for text, word in found]
            more = [part for part in W.slices(pa.array([r for _, r in read], pa.string()))]
            rows, features = [], []
            for row, feature in [_hashed(texts)]:
                rows.append(row)
                features.append(feature)
            origin = np.array([t for t, _ in read], np.int64)
            for part, own in more:
                row, feature = _hashed(own)
                rows.append(origin[part][row])
                features.append(feature)
            row, feature = np.concatenate(rows), np.concatenate(features)
            if wanted is not None:
                kept = wanted[feature]
                row, feature = row[kept], feature[kept]
            pairs = np.unique(row * BUCKETS + feature)
            yield len(texts), pairs // BUCKETS, pairs % BUCKETS, read


@dataclass
class Model:
    """Costs of the language model and weights of the features."""

    cost: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    bias: float


def train(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS,
          kept_features: int = KEPT_FEATURES) -> Model:
    """Fit to ``labels`` (``doc_id``, ``toxic`` 0 or 1) of texts in ``docs``.

    The language model counts every text. The classifier learns from the
    ``training_rows`` first labelled documents by their hash, at most. It keeps
    the features that toxic and other texts differ in most.
    """
    cost = language_model(count_characters(docs))
    sample = (labels.select("doc_id", "toxic").dropna().groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows))
    ids = docs.sparkSession.createDataFrame(sample.toArrow())
    known = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").select("text", "toxic")
    shared = docs.sparkSession.sparkContext.broadcast(cost)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, counts = Reader(shared.value), np.zeros((2, BUCKETS), np.int64)
        totals = np.zeros(2, np.int64)
        for batch in batches:
            toxic, done = batch["toxic"].to_numpy().astype(int), 0
            totals += np.bincount(toxic, minlength=2)
            for n, row, feature, _ in reader.features(batch["text"]):
                for label in (0, 1):
                    counts[label] += np.bincount(feature[toxic[done:done + n][row] == label], minlength=BUCKETS)
                done += n
        found = np.flatnonzero(counts[1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(found, -1)), pa.array(np.append(counts[0, found], totals[0])),
             pa.array(np.append(counts[1, found], totals[1]))], ["feature", "clean", "toxic"])

    counts = (known.mapInArrow(count, "feature long, clean long, toxic long").groupBy("feature")
              .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toPandas())
    totals = counts[counts.feature == -1].sum()
    counts = counts[(counts.feature >= 0) & (counts.toxic > max(2, LEAST_SHARE * totals.toxic))]
    ratio = (counts.toxic + 0.5) / (totals.toxic + 1) / ((counts.clean + 0.5) / (totals.clean + 1))
    gain = (np.sqrt(counts.toxic) * np.log(ratio))[ratio > LEAST_RATIO]
    features = np.sort(counts.feature[gain.sort_values(ascending=False).index[:kept_features]].to_numpy())
    wanted = np.zeros(BUCKETS, bool)
    wanted[features] = True

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(shared.value)
        for batch in batches:
            found = [np.searchsorted(features, feature[row == i]).tolist()
                     for n, row, feature, _ in reader.features(batch["text"], wanted) for i in range(n)]
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array(found, pa.list_(pa.int64()))], ["toxic", "found"])

    rows = known.mapInArrow(select, "toxic int, found array<long>").toArrow()
    weights, bias = fit(rows["toxic"].to_numpy().astype(float), rows["found"].to_pylist(), len(features))
    return Model(cost, features, weights, bias)


def fit(toxic: np.ndarray, found: list[list[int]], n: int, steps: int = 600) -> tuple[np.ndarray, float]:
    """Logistic regression by gradient descent with momentum.

    No feature speaks for a clean text, so weights stay at 0 or above. Each step
    hides some features of every text: one insult has to be enough, though most
    toxic texts in the sample have several.
    """
    weights, speed = np.zeros(n + 1), np.zeros(n + 1)
    if not len(toxic):
        return weights[:n], -1.0
    row = np.repeat(np.arange(len(found)), [len(f) + 1 for f in found])
    feature = np.array([k for f in found for k in [*f, n]], np.int64)
    scale = np.sqrt(np.bincount(feature, minlength=n + 1) + 1.0)
    random = np.random.default_rng(17)
    for _ in range(steps):
        shown = (random.random(len(row)) < 0.5) | (feature == n)
        guess = 1 / (1 + np.exp(-np.clip(
            np.bincount(row[shown], weights[feature[shown]], len(toxic)), -30, 30)))
        slope = np.bincount(feature[shown], (guess - toxic)[row[shown]], n + 1) + 0.02 * weights
        speed = 0.9 * speed - 0.05 * slope / scale
        weights += speed
        weights[:n] = np.maximum(weights[:n], 0)
    return weights[:n], float(weights[n])


def _judged(batches: Iterator[pa.RecordBatch], model: Model
            ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, list[list[str]]]]:
    """The rows of each slice of texts, the scores of the texts, and the readings
    of words that may be disguised. Results leave slice by slice, so a worker never
    holds those of a whole batch."""
    weights, wanted = np.zeros(BUCKETS), np.zeros(BUCKETS, bool)
    weights[model.features], wanted[model.features] = model.weights, True
    for batch in batches:
        done = 0
        for n, row, feature, read in Reader(model.cost).features(batch["text"], wanted):
            total = model.bias + np.bincount(row, weights[feature], n)
            restored = [[] for _ in range(n)]
            for text, word in read:
                restored[text].append(word)
            yield batch.slice(done, n), 1 / (1 + np.exp(-np.clip(total, -30, 30))), restored
            done += n


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """Score every whole text.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns a
    row for each row of ``docs``: ``doc_id``, ``score`` (0 to 1, higher: more
    likely toxic) and ``restored`` (the readings of words that may be
    disguised). A null or empty text has the score of a text without any word.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, scores, restored in _judged(batches, shared.value):
            yield pa.RecordBatch.from_arrays(
                [rows["doc_id"], pa.array(scores), pa.array(restored, pa.list_(pa.string()))],
                ["doc_id", "score", "restored"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(each, "doc_id long, score double, restored array<string>")


def drop_toxic(docs: DataFrame, model: Model, least_score: float = 0.5) -> DataFrame:
    """The rows whose text scores below ``least_score``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, scores, _ in _judged(batches, shared.value):
            yield rows.filter(pa.array(scores < least_score))

    return docs.mapInArrow(each, docs.schema)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document. One labelled document in five, by the checksum of
    its id, is held out of training, so that its score measures the model."""
    docs, labels = (spark.read.parquet(table_path(tables_dir, t)) for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train(docs, labels.where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
