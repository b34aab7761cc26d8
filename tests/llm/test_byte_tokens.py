"""Encoding in chunks against the tiktoken library on whole texts."""

from __future__ import annotations

import base64
import os
import random
from collections import Counter

import numpy as np
import pytest
import tiktoken

from arrflow.llm.byte_tokens import encode_bytes, find_seam
from arrflow.llm.tokens import WORD
from tests.llm.brute import SCHEMA, documents


@pytest.fixture(scope="module")
def file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library(file) -> tiktoken.Encoding:
    with open(file, "rb") as rows:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, rows)}
    return tiktoken.Encoding("plain", pat_str=WORD.pattern, mergeable_ranks=ranks, special_tokens={})


def mixed_texts() -> list[str]:
    """Invented texts of words, numbers, signs and white space in many scripts,
    some with runs longer than the overlap of chunks."""
    pick = random.Random(7)
    parts = ["word", "don't", "we'll", "''re", "12345", "...", "?!", "é", "日本語。", "слово", "اللغة", "👩‍👩‍👧", "\x1c",
             "\n", "\n\n  ", "\t", " ", "　", "x" * 90, " " * 90, "=" * 90, "'", "s", "<|endoftext|>"]
    texts = []
    for _ in range(150):
        some = pick.sample(parts, pick.randint(2, 12))
        gap = pick.choice(["", " ", " ", "  "])
        texts.append(gap.join(pick.choices(some, k=pick.randint(1, 250))))
    return texts + ["y" * 1000, " " * 1000, "ab " * 64, "a" * 64, "a" * 65, "a " * 36 + "bc"]


def test_equals_the_library(spark, file, library):
    texts = mixed_texts() + [r[1] for r in documents()]
    want = Counter((i // 2, np.array(library.encode_ordinary(t or ""), "<u4").tobytes(), (t or "").encode())
                   for i, t in enumerate(texts))
    docs = spark.createDataFrame([(i // 2, t) for i, t in enumerate(texts)], "doc_id int, text string")
    for size, overlap in ((64, 8), (50, 40), (1 << 15, 1 << 10)):
        got = encode_bytes(docs, file, size, overlap).collect()
        assert Counter((r.doc_id, bytes(r.ids), bytes(r.decoded)) for r in got) == want


def test_seams():
    assert find_seam("one two three four", 5) == 7
    assert find_seam("one two three four", 3) == 3
    assert find_seam("one   two three", 5) == 9
    assert find_seam("onetwothreefour", 5) is None


def test_no_seam_beside_a_character_that_is_new_in_unicode():
    """It may be a letter here and another sign, one word with what follows, to the encoder."""
    assert find_seam("one \ua7ce!! two three", 5) == 11


def test_other_columns_and_empty_table(spark, file):
    docs = spark.createDataFrame(documents(), SCHEMA)
    assert encode_bytes(docs.withColumnRenamed("team", "row"), file, 64, 8).count() == len(documents())
    assert encode_bytes(docs.where("false"), file).collect() == []
