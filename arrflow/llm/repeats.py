"""Removal of byte strings that occurred earlier in the corpus.

Rolling-hash triggers cut all texts into phrases, as in prefix-free parsing: a
trigger is the least hash in reach, so equal text is cut alike wherever it
stands. A phrase with its surroundings is sent on only if its trigger occurs
again, and once for each distinct one, so that long repeated text costs little.
The dictionary of distinct phrases, sharded by trigger, then finds for every
string of ``width`` bytes whether an equal one starts earlier. A short string
that is frequent in otherwise different texts would bring one shard a phrase from
each of them; the strings of such phrases are sharded by their own hashes.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrflow.llm import words as W
from arrflow.llm.rounds import Known, Teams, member, pack, unpack
from arrflow.session import table_path

WIDTH = 100

#: Bytes that a trigger's hash covers.
TRIGGER = 32

#: Distinct phrases that a shard takes for one trigger, besides one from each team.
MANY_PHRASES = 4096

SCHEMA = "doc_id long, n_bytes long, spans array<struct<first:long,last:long>>, kept binary"


class Phrases(NamedTuple):
    """Runs of strings that have the same trigger, in the order of the texts.

    The strings of a phrase start at ``first`` .. ``last``; ``content`` hashes
    all their bytes and ``trigger`` those of the trigger alone. ``doc`` and
    ``start`` (from the start of the text) say which phrase comes earlier.
    """

    first: np.ndarray
    last: np.ndarray
    trigger: np.ndarray
    content: np.ndarray
    doc: np.ndarray
    start: np.ndarray


def phrases(texts: W.Texts, docs: np.ndarray, width: int) -> Phrases:
    n, reach = len(texts.data), width - TRIGGER + 1
    rolling = W.Rolling(W.byte_values(texts))
    hashes = rolling.windows(TRIGGER)
    # The least hash in reach of each string, the leftmost if several are equal.
    least, span = (hashes >> np.uint64(32) << np.uint64(32)) | np.arange(len(hashes), dtype=np.uint64), 1
    while span < reach and len(least):
        step = min(span, reach - span)
        least = np.minimum(least[:len(least) - step], least[step:])
        span += step
    place = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    change = np.zeros(n + 1, np.int32)
    long = np.flatnonzero(np.diff(texts.bounds) >= width)
    change[texts.bounds[long]] += 1
    change[texts.bounds[long + 1] - width + 1] -= 1
    whole = np.cumsum(change[:len(place)]).astype(bool)
    same = whole[1:] & whole[:-1] & (place[1:] == place[:-1])
    first = np.flatnonzero(whole & ~np.concatenate([[False], same])[:len(whole)])
    last = np.flatnonzero(whole & ~np.concatenate([same, [False]])[:len(whole)])
    text = np.searchsorted(texts.bounds, first, "right") - 1
    return Phrases(first, last, hashes[place[first]], rolling.runs(first, last + width),
                   docs[text], first - texts.bounds[text])


def earliest(content: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """For each phrase, the place of the earliest one with the same content."""
    order = np.lexsort((start, doc, content))
    new = np.ones(len(order), bool)
    new[1:] = content[order][1:] != content[order][:-1]
    found = np.empty(len(order), np.int64)
    found[order] = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    return found


def strings(texts: W.Texts, own: Phrases, taken: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """All strings of the phrases ``taken``: place in the data, hash, document and start."""
    if not len(taken):
        return tuple(np.empty(0, kind) for kind in (np.int64, np.uint64, np.int64, np.int64))
    size = own.last[taken] - own.first[taken] + 1
    within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    phrase = np.repeat(taken, size)
    at = own.first[phrase] + within
    return at, W.Rolling(W.byte_values(texts)).runs(at, at + width), own.doc[phrase], own.start[phrase] + within


def _places(shard_of: np.ndarray) -> dict[int, np.ndarray]:
    """Where each shard stands in the array."""
    order = np.argsort(shard_of, kind="stable")
    found, first = np.unique(shard_of[order], return_index=True)
    return dict(zip(found.tolist(), np.split(order, first[1:]))) if len(order) else {}


def _sorted(packed: list[bytes]) -> np.ndarray:
    return np.sort(np.concatenate([unpack(p) for p in packed] or [np.empty(0, np.uint64)]))


def _triggers(asked: list[bytes], many: int) -> Iterator[bytes]:
    """For each team's triggers, those with several distinct phrases in all
    teams, and apart from them those with too many for one shard."""
    asked = [(unpack(hashes), unpack(n, np.uint32)) for hashes, n in map(pickle.loads, asked)]
    found, place = np.unique(np.concatenate([hashes for hashes, _ in asked]), return_inverse=True)
    total = np.bincount(place, np.concatenate([n for _, n in asked]), len(found))
    crowded = total - np.bincount(place, minlength=len(found)) > many
    again = found[(total > 1) & ~crowded]
    for hashes, _ in asked:
        yield pickle.dumps((pack(hashes[member(hashes, again)]), pack(hashes[member(hashes, found[crowded])])))


def _elsewhere(asked: list[tuple[bytes, ...]]) -> Iterator[bytes]:
    """For each team's earliest strings, the hashes of those that start earlier elsewhere."""
    own = [(unpack(h), unpack(d, np.int64), unpack(s, np.int64)) for h, d, s in asked]
    hashes, doc, start = (np.concatenate(part) for part in zip(*own))
    head = earliest(hashes, doc, start)
    again = (doc != doc[head]) | (start != start[head])
    for part, found in zip(own, np.split(again, np.cumsum([len(h) for h, _, _ in own])[:-1])):
        yield pack(part[0][found])


def _repeats(asked: list[bytes], width: int) -> Iterator[bytes]:
    """For each team's phrases and single strings, which strings start earlier elsewhere."""
    asked = [pickle.loads(a) for a in asked]
    single = _elsewhere([a[5] for a in asked])
    content, doc, start, size = (np.concatenate([a[k] for a in asked]) for k in range(4))
    data = np.frombuffer(b"".join(a[4] for a in asked), np.uint8)
    begins = np.concatenate([[0], np.cumsum(size + width - 1)[:-1]])
    hashes = W.Rolling(W.byte_values(W.Texts(data, begins))).windows(width)
    ends = np.cumsum(size)
    order = np.lexsort((start, doc))
    phrase = np.repeat(order, size[order])
    within = np.arange(len(phrase)) - np.repeat(np.cumsum(size[order]) - size[order], size[order])
    hashes = hashes[begins[phrase] + within]
    by_hash = np.argsort(hashes, kind="stable")
    new = np.ones(len(by_hash), bool)
    new[1:] = hashes[by_hash][1:] != hashes[by_hash][:-1]
    head = by_hash[np.maximum.accumulate(np.where(new, np.arange(len(by_hash)), 0))]
    same_place = ((doc[phrase[by_hash]] == doc[phrase[head]])
                  & (start[phrase[by_hash]] + within[by_hash] == start[phrase[head]] + within[head]))
    again = np.zeros(len(phrase), bool)
    slot = (ends - size)[phrase] + within
    again[slot[by_hash]] = ~same_place
    done = 0
    for a in asked:
        n = int(a[3].sum())
        yield pickle.dumps((a[0], a[3], np.packbits(again[done:done + n]), next(single), a[6]))
        done += n


def remove_repeats(docs: DataFrame, width: int = WIDTH, many_phrases: int = MANY_PHRASES) -> DataFrame:
    """Cut every byte covered by a string of ``width`` bytes that also starts
    earlier: in a document with a smaller id, or before in the same document.

    ``docs`` has ``doc_id`` (an integer) and ``text``; other columns are
    ignored. Returns a row for each row of ``docs``: ``doc_id``, ``n_bytes``,
    ``spans`` (the removed runs, as places of bytes: the first and the one after
    the last) and ``kept`` (the other bytes; a cut may part the bytes of a
    character). Strings are judged on the input and never cross texts. A null
    text is empty; a null id comes before all others. Rows that share an id
    share its places: what starts at the same place in both is not earlier.
    """
    teams = Teams(docs.select("doc_id", "text"))
    shards = np.uint64(teams.shards)

    def cut(rows: pa.Table) -> Iterator[tuple[W.Texts, Phrases]]:
        ids = rows["doc_id"].cast(pa.int64()).fill_null(-2**63).to_numpy()
        for part, texts in W.slices(rows["text"]):
            yield texts, phrases(texts, ids[part], width)

    def triggers(rows: pa.Table, _: Known) -> Iterator[tuple[int, bytes]]:
        trigger, content = (np.concatenate(p) for p in zip(*((p.trigger, p.content) for _, p in cut(rows))))
        own, n = np.unique(trigger[np.unique(content, return_index=True)[1]], return_counts=True)
        for shard, at in _places(own % shards).items():
            yield shard, pickle.dumps((pack(own[at]), pack(n[at].astype(np.uint32))))

    def dictionary(rows: pa.Table, known: Known) -> Iterator[tuple[int, bytes]]:
        replies = [pickle.loads(k) for k in known.values()]
        again, crowded = (_sorted([r[k] for r in replies]) for k in (0, 1))
        found, single = [], []
        for texts, own in cut(rows):
            taken = np.flatnonzero(member(own.trigger, again))
            data = texts.data.tobytes()
            spans = zip(own.first[taken].tolist(), (own.last[taken] + width).tolist())
            found.append((Phrases(*(part[taken] for part in own)), [data[a:b] for a, b in spans]))
            single.append(strings(texts, own, np.flatnonzero(member(own.trigger, crowded)), width)[1:])
        own = Phrases(*(np.concatenate(parts) for parts in zip(*(p for p, _ in found))))
        raw = [r for _, some in found for r in some]
        heads = np.unique(earliest(own.content, own.doc, own.start))
        single = [np.concatenate(part) for part in zip(*single)]
        firsts = np.unique(earliest(*single))
        single = [part[firsts] for part in single]
        by_trigger, by_string, split = (_places(h % shards) for h in (own.trigger[heads], single[0], crowded))
        none = np.empty(0, np.int64)
        for shard in sorted({*by_trigger, *by_string, *split}):
            sent, strings_sent = heads[by_trigger.get(shard, none)], by_string.get(shard, none)
            yield shard, pickle.dumps((own.content[sent], own.doc[sent], own.start[sent],
                                       own.last[sent] - own.first[sent] + 1, b"".join([raw[i] for i in sent]),
                                       tuple(pack(part[strings_sent]) for part in single),
                                       pack(crowded[split.get(shard, none)])))

    def result(rows: pa.Table, known: Known) -> pa.Table:
        parts = list(cut(rows))
        every = Phrases(*(np.concatenate(p) for p in zip(*(p for _, p in parts))))
        head = earliest(every.content, every.doc, every.start)
        later = (every.doc != every.doc[head]) | (every.start != every.start[head])
        replies = [pickle.loads(k) for k in known.values()]
        none = np.empty(0, np.int64)
        content = np.concatenate([r[0] for r in replies] or [none.astype(np.uint64)])
        size = np.concatenate([r[1] for r in replies] or [none])
        again = np.concatenate([np.unpackbits(r[2])[:r[1].sum()] for r in replies] or [none])
        order = np.argsort(content)
        first_bit = (np.cumsum(size) - size)[order]
        content = content[order]
        elsewhere, crowded = (_sorted([r[k] for r in replies]) for k in (3, 4))
        single = [strings(texts, own, np.flatnonzero(member(own.trigger, crowded)), width) for texts, own in parts]
        at, hashes, doc, start = (np.concatenate(part) for part in zip(*single))
        head = earliest(hashes, doc, start)
        known_before = (doc != doc[head]) | (start != start[head]) | member(hashes, elsewhere)
        cuts = np.cumsum([len(part[0]) for part in single])[:-1]
        single = [a[b] for a, b in zip(np.split(at, cuts), np.split(known_before, cuts))]
        n_bytes, spans, kept, done = [], [], [], 0
        for (texts, own), alone in zip(parts, single):
            n = len(texts.data)
            change = np.zeros(n + 1, np.int64)
            mine = slice(done, done + len(own.first))
            done = mine.stop
            whole = later[mine]
            np.add.at(change, own.first[whole], 1)
            np.subtract.at(change, own.last[whole] + width, 1)
            some = np.flatnonzero(~whole & member(own.content, content))
            length = own.last[some] - own.first[some] + 1
            within = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
            bits = np.repeat(first_bit[np.searchsorted(content, own.content[some])], length) + within
            starts = (np.repeat(own.first[some], length) + within)[again[bits].astype(bool)] if len(some) else none
            np.add.at(change, starts, 1)
            np.subtract.at(change, starts + width, 1)
            np.add.at(change, alone, 1)
            np.subtract.at(change, alone + width, 1)
            gone = np.cumsum(change[:n]) > 0
            for a, b in zip(texts.bounds[:-1], texts.bounds[1:]):
                edges = np.flatnonzero(np.diff(gone[a:b], prepend=False, append=False)).reshape(-1, 2)
                n_bytes.append(int(b - a))
                spans.append([{"first": x, "last": y} for x, y in edges.tolist()])
                kept.append(texts.data[a:b][~gone[a:b]].tobytes())
        span = pa.struct([("first", pa.int64()), ("last", pa.int64())])
        return pa.table({"doc_id": rows["doc_id"].cast(pa.int64()), "n_bytes": pa.array(n_bytes, pa.int64()),
                         "spans": pa.array(spans, pa.list_(span)), "kept": pa.array(kept, pa.binary())})

    answers = teams.ask(dictionary, lambda asked: _repeats(asked, width), teams.ask(triggers, lambda asked: _triggers(asked, many_phrases)))
    return teams.finish(result, SCHEMA, answers)


def earlier_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the removal of earlier strings leaves of each document, as counts
    and a digest."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    length = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])
    return remove_repeats(docs).select(
        "doc_id", "n_bytes", length.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
