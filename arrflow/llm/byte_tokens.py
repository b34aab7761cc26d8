"""Byte-pair encoding of whole texts by a table of ranks, long ones in parallel.

A text is split into words, and each word is encoded on its own. Short texts are
encoded where they lie. A long one, such as a book or a log, is cut into chunks
that overlap. Each chunk is split into words from its own start, which may lie
inside a word; soon the boundaries of two neighbours fall together, and from
there on they stay together. The chunks are stitched at the first boundary that
both have, and the pieces between two such seams are encoded in parallel. Their
ids follow each other as in the whole text.
"""

from __future__ import annotations

import base64
import functools
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arrflow.llm.components import saved
from arrflow.llm.tokens import WORD
from arrflow.session import table_path

#: Characters in a chunk, and those it shares with the next one.
CHUNK = 1 << 15
OVERLAP = 1 << 10

#: A word can depend on a few characters after it, so the last boundaries of a
#: chunk that was cut are not sure.
UNSURE = 4

#: Chunks in one file, so that those of a very long text go to several tasks.
FILE_CHUNKS = 128

#: Texts that are encoded before their ids are handed on.
ROWS = 500

SCHEMA = "doc_id long, ids binary, decoded binary"
_CHUNKS = "row long, doc_id long, chunk long, last boolean, text string"
_SEAMS = "row long, chunk long, last boolean, seam long"
_PIECES = "row long, doc_id long, chunk long, ids binary, text string"


class Ranks:
    """A table of byte strings and their ranks, which are their ids."""

    def __init__(self, table: bytes):
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, table.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=WORD.pattern, mergeable_ranks=ranks, special_tokens={})
        pieces = [b""] * (max(ranks.values()) + 1)
        for piece, rank in ranks.items():
            pieces[rank] = piece
        self.sizes = np.array([len(p) for p in pieces])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.letters = np.frombuffer(b"".join(pieces), np.uint8)

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a text; marks such as ``<|endoftext|>`` are ordinary text."""
        return self.encoding.encode_to_numpy(text or "", disallowed_special=()).astype("<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of the ids, one after another."""
        sizes = self.sizes[ids]
        shift = self.starts[ids] - (np.cumsum(sizes) - sizes)
        return self.letters[np.arange(sizes.sum()) + np.repeat(shift, sizes)].tobytes()


@functools.cache
def _ranks(table: bytes) -> Ranks:
    """Kept by each worker process for its next tasks."""
    return Ranks(table)


def _chunks(batches: Iterator[pa.RecordBatch], size: int, overlap: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, doc, text in zip(batch["row"], batch["doc_id"], batch["text"]):
            text = text.as_py()
            count = max(1, -(-(len(text) - overlap) // size))
            for first in range(0, count, FILE_CHUNKS):
                some = range(first, min(first + FILE_CHUNKS, count))
                yield pa.RecordBatch.from_pydict({
                    "row": [row.as_py()] * len(some), "doc_id": pa.array([doc.as_py()] * len(some), pa.int64()),
                    "chunk": list(some), "last": [k == count - 1 for k in some],
                    "text": [text[k * size:(k + 1) * size + overlap] for k in some]})


def find_seam(text: str, size: int) -> int | None:
    """The first place from ``size`` on where words end both when ``text`` is
    split from its start and from ``size``, if there is one.

    Places after white space don't count: its last word changes when the text
    ends there. Nor do places beside characters that are new in Unicode, which may
    be letters here and other signs to the encoder.
    """
    own = {m.end() for m in WORD.finditer(text) if m.end() >= size}
    for place in (size, *(m.end() for m in WORD.finditer(text, size))):
        if place in own and place <= len(text) - UNSURE and not text[place - 1].isspace() and not any(
                unicodedata.category(c) == "Cn" for c in text[place - UNSURE:place + 1]):
            return place
    return None


def encode_bytes(docs: DataFrame, ranks_file: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Token ids of each text, and the bytes that they decode to.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns a
    row for each row of ``docs``: ``doc_id``, ``ids`` (little-endian unsigned
    32-bit integers, one after another) and ``decoded``. A null or empty text has
    no ids. ``ranks_file`` is a table of byte strings in base64 and their ranks;
    the driver reads it and hands it to the tasks.

    Texts of more than ``chunk`` characters are encoded in parallel. If two of
    its chunks have no boundary in common, as in a word longer than their
    ``overlap``, a text is encoded in one piece.
    """
    with open(ranks_file, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    long = F.coalesce(F.length("text") > chunk, F.lit(False))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = _ranks(shared.value)
        for batch in batches:
            for first in range(0, len(batch), ROWS):
                some = batch.slice(first, ROWS)
                ids = [ranks.encode(text.as_py()) for text in some["text"]]
                yield pa.RecordBatch.from_arrays(
                    [some["doc_id"], pa.array([i.tobytes() for i in ids], pa.binary()),
                     pa.array([ranks.decode(i) for i in ids], pa.binary())], ["doc_id", "ids", "decoded"])

    def seams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [None if last.as_py() else find_seam(text.as_py(), chunk)
                     for last, text in zip(batch["last"], batch["text"])]
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["chunk"], batch["last"], pa.array(found, pa.int64())],
                ["row", "chunk", "last", "seam"])

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = _ranks(shared.value)
        for batch in batches:
            ids, texts = [], []
            for text, start, end, apart in zip(batch["text"], batch["start"], batch["seam"], batch["apart"]):
                text = text.as_py()
                ids.append(None if apart.as_py() else ranks.encode(text[start.as_py():end.as_py()]).tobytes())
                texts.append(text if apart.as_py() else None)
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["doc_id"], batch["chunk"], pa.array(ids, pa.binary()),
                 pa.array(texts, pa.string())], ["row", "doc_id", "chunk", "ids", "text"])

    def stitched(parts: pa.Table) -> pa.Table:
        ranks, parts = _ranks(shared.value), parts.sort_by("chunk")
        if parts["text"][0].is_valid:
            texts = parts["text"].to_pylist()
            ids = [ranks.encode("".join(t[:chunk] for t in texts[:-1]) + texts[-1])]
        else:
            ids = [np.frombuffer(part.as_buffer(), "<u4") for part in parts["ids"]]
        return pa.table({"doc_id": parts["doc_id"][:1],
                         "ids": pa.array([b"".join(i.tobytes() for i in ids)], pa.binary()),
                         "decoded": pa.array([b"".join(ranks.decode(i) for i in ids)], pa.binary())})

    chunks = saved(docs.where(long).withColumn("row", F.monotonically_increasing_id())
                   .mapInArrow(lambda batches: _chunks(batches, chunk, overlap), _CHUNKS),
                   "chunks", maxRecordsPerFile=FILE_CHUNKS)
    text = Window.partitionBy("row")
    places = (saved(chunks.mapInArrow(seams, _SEAMS), "seams")
              .withColumn("start", F.coalesce(F.lag("seam").over(text.orderBy("chunk")) - chunk, F.lit(0)))
              .withColumn("apart", F.max(F.col("seam").isNull() & ~F.col("last")).over(text)).drop("last"))
    parts = chunks.join(places, ["row", "chunk"]).mapInArrow(pieces, _PIECES)
    return (docs.where(~long).mapInArrow(whole, SCHEMA)
            .unionAll(parts.groupBy("row").applyInArrow(stitched, SCHEMA)))


def byte_token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many tokens of the multilingual vocabulary each document has, with
    digests of its ids and of the bytes they decode to. ``TOKENIZER_DIR`` names
    the folder of vocabularies."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return encode_bytes(docs, file).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
