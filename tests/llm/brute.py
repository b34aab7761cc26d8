"""Plain versions of the operators' definitions, and invented rows to test on."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, team long, repeated string, rows string"


def documents() -> list[tuple]:
    """Invented texts: copies, near copies, shared passages, and odd rows. The
    columns after the text have names that operators use themselves."""
    pick = random.Random(3)
    words = ["sun", "Moon", "étoile", "river", "12", "a", "stone", "cloud-9", "leaf", "Über"]
    passage = " ".join(pick.choices(words, k=60))
    base = " ".join(pick.choices(words, k=120))
    texts = [" ".join(pick.choices(words, k=k)) for k in (1, 3, 12, 40, 200)]
    texts += [base, base, base.replace("leaf", "tree", 1), base + " end", passage]
    texts += [f"{' '.join(pick.choices(words, k=9))}\n{passage}\t {t}" for t in texts[:3]]
    texts += [None, "", " \n\t ", "é" * 300, "x" * 5000, "\x00\x01 <|endoftext|> 'll  \n\n ok", passage + " " + passage]
    rows = [(i * 3, text, i, "r", None) for i, text in enumerate(texts)]
    return rows + [rows[3], rows[3]]


def split(text: str | None, pattern: bytes = rb"[^\x20\x09-\x0D]+") -> list[bytes]:
    return re.findall(pattern, (text or "").encode())


def covered(n: int, starts, width: int) -> list[bool]:
    gone = [False] * n
    for s in starts:
        gone[s:s + width] = [True] * width
    return gone


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]
