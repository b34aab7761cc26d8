"""Byte-pair encoding and decoding through a table of distinct words.

Natural text repeats its words, so each distinct word is encoded once for the
whole corpus: groups of documents send their distinct words to shards, a shard
encodes the words of all groups together, and the ids go back to the places
where the words stood. Decoding joins each id with its piece of text, once for
each distinct word of a group; that table is the vocabulary, whose size does not
depend on the corpus.
"""

from __future__ import annotations

import functools
import json
import os
import pickle
import sys
import zlib
from collections.abc import Iterator
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from arrflow.llm.rounds import Known, Teams, pack, unpack
from arrflow.session import table_path

#: How byte-level vocabularies split text into words: English endings, letters,
#: digits and other signs with the space before them, then white space.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

SCHEMA = "doc_id long, ids binary, decoded string"


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable bytes stand for themselves; the others follow from code 256 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Ragged:
    """Rows of different lengths, one after another in a flat array."""

    def __init__(self, flat: np.ndarray, sizes: np.ndarray):
        self.flat, self.sizes = flat, sizes
        self.starts = np.cumsum(sizes) - sizes

    @classmethod
    def of(cls, rows: list[bytes]) -> Ragged:
        return cls(np.frombuffer(b"".join(rows), np.uint8), np.fromiter(map(len, rows), np.int64, len(rows)))

    def take(self, rows: np.ndarray) -> np.ndarray:
        """The values of these rows, in this order."""
        sizes = self.sizes[rows]
        shift = self.starts[rows] - (np.cumsum(sizes) - sizes)
        return self.flat[np.repeat(shift, sizes) + np.arange(int(sizes.sum()))]


class Numbers(dict):
    """Numbers words from 0 in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class Vocabulary:
    """A byte-level BPE vocabulary, as the ``tokenizers`` library stores it."""

    def __init__(self, definition: str):
        self.definition = definition
        read = json.loads(definition)
        odd = [t for t in read["added_tokens"] if t["lstrip"] or t["rstrip"] or t["single_word"]]
        if read["normalizer"] or read["pre_tokenizer"]["type"] != "ByteLevel" or odd:
            raise ValueError("only plain byte-level vocabularies are supported")
        letters = byte_letters()
        self.marks = {t["content"]: t["id"] for t in read["added_tokens"]}
        self.pieces = {i: bytes(letters[c] for c in piece)
                       for piece, i in read["model"]["vocab"].items() if piece not in self.marks}
        self.pieces |= {i: mark.encode() for mark, i in self.marks.items()}
        pieces = [self.pieces.get(i, b"") for i in range(max(self.pieces) + 1)]
        self.letters = Ragged.of(pieces)
        self.cut = regex.compile("(" + "|".join(
            regex.escape(m) for m in sorted(self.marks, key=len, reverse=True)) + ")") if self.marks else None
        self.compared = np.zeros(sys.maxunicode + 1, np.uint8)

    def words(self, text: str) -> list[str]:
        """The words of a text in order; a mark such as an end of text is a word."""
        split = WORD.findall if self.same_letters(text) else self.library_words
        if not self.cut or not any(mark in text for mark in self.marks):
            return split(text)
        return [word for part in self.cut.split(text) for word in ([part] if part in self.marks else split(part))]

    def library_words(self, text: str) -> list[str]:
        """The same as the library itself splits them, which takes longer than the pattern."""
        return [text[start:end] for _, (start, end) in self.encoder.pre_tokenizer.pre_tokenize_str(text)]

    def same_letters(self, text: str) -> bool:
        """Whether the pattern takes the same characters of a text for letters,
        digits and white space as the library does.

        Both know the characters of some version of Unicode, not always the same
        one. Each character is compared once, when it is first met.
        """
        if text.isascii():
            return True
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        compared = self.compared[codes]
        if not compared.all():
            for code in np.unique(codes[compared == 0]).tolist():
                probe = f"a{chr(code)}1{chr(code)}!"
                self.compared[code] = 1 if WORD.findall(probe) == self.library_words(probe) else 2
            compared = self.compared[codes]
        return int(compared.max()) == 1

    @functools.cached_property
    def encoder(self) -> Tokenizer:
        """A task has one core, so it uses one thread."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        return Tokenizer.from_str(self.definition)

    def encode(self, words: list[str]) -> Ragged:
        """The ids of each word, in batches, as encodings take far more room than ids."""
        sizes, ids = [np.empty(0, np.int64)], [np.empty(0, np.uint32)]
        for some in batched(words, 2_000):
            found = [e.ids for e in self.encoder.encode_batch_fast(some, add_special_tokens=False)]
            sizes.append(np.fromiter(map(len, found), np.int64, len(found)))
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32, int(sizes[-1].sum())))
        return Ragged(np.concatenate(ids), np.concatenate(sizes))


@functools.cache
def _vocabulary(definition: str) -> Vocabulary:
    """Kept by each worker process for its next tasks."""
    return Vocabulary(definition)


def encode_and_decode(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """Token ids of each text, and the text that they decode to.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns a
    row for each row of ``docs``: ``doc_id``, ``ids`` (little-endian unsigned
    32-bit integers, one after another) and ``decoded``. A null or empty text
    has no ids and decodes to an empty text. Texts are encoded whole, whatever
    their length. The driver reads ``vocabulary_file`` and hands it to the
    tasks; its size is that of the vocabulary, whatever the corpus.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    teams = Teams(docs.select(F.col("doc_id").cast("long"), "text"))
    shards = teams.shards

    def numbered(texts: pa.ChunkedArray) -> tuple[list[np.ndarray], list[str], np.ndarray]:
        """The number of each word of each text, the distinct words by number, and
        the shard of each of these."""
        cut, numbers, places = _vocabulary(shared.value).words, Numbers(), []
        for text in texts:
            words = cut(text.as_py() or "")
            places.append(np.fromiter(map(numbers.__getitem__, words), np.uint32, len(words)))
        shard_of = np.fromiter((zlib.crc32(w.encode()) % shards for w in numbers), np.int64, len(numbers))
        return places, list(numbers), shard_of

    def questions(rows: pa.Table, _: Known) -> Iterator[tuple[int, bytes]]:
        _, words, shard_of = numbered(rows["text"])
        for shard in np.unique(shard_of).tolist():
            yield shard, pickle.dumps([words[i] for i in np.flatnonzero(shard_of == shard)])

    def reply(asked: list[bytes]) -> Iterator[bytes]:
        numbers = Numbers()
        places = [np.fromiter(map(numbers.__getitem__, pickle.loads(words)), np.uint32) for words in asked]
        ids = _vocabulary(shared.value).encode(list(numbers))
        for own in places:
            yield pickle.dumps((pack(ids.sizes[own].astype(np.uint32)), pack(ids.take(own))))

    def result(rows: pa.Table, known: Known) -> pa.Table:
        places, words, shard_of = numbered(rows["text"])
        order, sizes, flat = [], [], []
        for shard, answer in known.items():
            order.append(np.flatnonzero(shard_of == shard))
            own, ids = (unpack(part, np.uint32) for part in pickle.loads(answer))
            sizes.append(own.astype(np.int64))
            flat.append(ids)
        place_of = np.empty(len(words), np.int64)
        if words:
            place_of[np.concatenate(order)] = np.arange(len(words))
            answers, letters = Ragged(np.concatenate(flat), np.concatenate(sizes)), _vocabulary(shared.value).letters
        ids, decoded = [], []
        for text in places:
            own = answers.take(place_of[text]) if len(text) else np.empty(0, np.uint32)
            ids.append(own.tobytes())
            decoded.append(letters.take(own).tobytes().decode(errors="replace") if len(own) else "")
        return pa.table({"doc_id": rows["doc_id"], "ids": pa.array(ids, pa.binary()),
                         "decoded": pa.array(decoded, pa.string())})

    return teams.finish(result, SCHEMA, teams.ask(questions, reply))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many tokens each document has, with digests of its ids and of the
    text they decode to. ``TOKENIZER_DIR`` names the folder of vocabularies."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return encode_and_decode(docs, file).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
