"""Questions that groups of documents put to tables sharded by key.

Some decisions about a text depend on every other text: whether a passage
occurs elsewhere, or how a word is encoded. Shuffling one row for each word
or window of a large corpus would move many times its size. Here documents
stay in groups, and a group sends each shard of the key space one packed array
of the keys it asks about; the shard answers all groups at once, and each
answer goes back to its group. The text itself is shuffled once, whatever the
number of rounds, as all rounds read the same exchange.

Groups and shards are set by the size of the text, so the memory of a task
stays the same as the corpus grows. A group's rows depend only on their
content, never on the order in which tasks ran, so a lost task can run again.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string

#: Bytes of text in a team of documents, and in what a shard is asked.
TEAM_BYTES = 8 << 20

ASKED = "shard long, team long, keys binary"
ANSWERS = "team long, shard long, keys binary"

#: What shards have answered to a team, by the number of the shard.
Known = dict[int, bytes]


class Teams:
    """Documents in groups ("teams") that ask questions together."""

    def __init__(self, docs: DataFrame, text: str = "text", team_bytes: int = TEAM_BYTES):
        size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
        self.shards = max(1, math.ceil(size / team_bytes))
        self.spark = docs.sparkSession
        team = F.pmod(F.xxhash64(*docs.columns), F.lit(self.shards))
        self.docs = (docs.withColumn("team", team)
                     .mapInArrow(_compressed, "team long, rows binary")
                     .repartition(self.shards, "team"))

    def _each(self, work: Callable[[int, pa.Table, Known], pa.Table], schema: str,
              answers: DataFrame | None) -> DataFrame:
        def team(docs: pa.Table, known: pa.Table) -> pa.Table:
            if not len(docs):
                return empty
            pa.default_memory_pool().release_unused()
            rows = pa.concat_tables(pa.ipc.open_stream(r.as_buffer()).read_all() for r in docs["rows"])
            replies = dict(zip(known["shard"].to_pylist(), known["keys"].to_pylist()))
            return work(docs["team"][0].as_py(), rows, replies)

        if answers is None:
            answers = self.spark.createDataFrame([], ANSWERS)
        empty = pa.schema(to_arrow_schema(_parse_datatype_string(schema))).empty_table()
        return (self.docs.groupBy("team")
                .cogroup(answers.repartition(self.shards, "team").groupBy("team"))
                .applyInArrow(team, schema))

    def ask(self, questions: Callable[[pa.Table, Known], Iterator[tuple[int, bytes]]],
            reply: Callable[[list[bytes]], Iterator[bytes]],
            answers: DataFrame | None = None) -> DataFrame:
        """One round. ``questions`` yields what a team asks, at most one packed
        array for each shard; ``reply`` takes those that a shard got from all
        teams and yields an answer to each, in the same order.
        """
        def send(team: int, rows: pa.Table, known: Known) -> pa.Table:
            asked = list(questions(rows, known))
            return pa.table({"shard": pa.array([s for s, _ in asked], pa.int64()),
                             "team": pa.array([team] * len(asked), pa.int64()),
                             "keys": pa.array([k for _, k in asked], pa.binary())})

        def shard(asked: pa.Table) -> pa.Table:
            replies = pa.array(reply(asked["keys"].to_pylist()), pa.binary())
            return pa.table({"team": asked["team"], "shard": asked["shard"], "keys": replies})

        return (self._each(send, ASKED, answers)
                .repartition(self.shards, "shard")
                .groupBy("shard").applyInArrow(shard, ANSWERS))

    def finish(self, result: Callable[[pa.Table, Known], pa.Table], schema: str,
               answers: DataFrame | None = None) -> DataFrame:
        """The result rows of each team, from its texts and the answers it got."""
        return self._each(lambda _, rows, known: result(rows, known), schema, answers)


def _compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each team in a batch, as one compressed value."""
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    for batch in batches:
        teams = batch["team"].to_numpy()
        rows = batch.drop_columns(["team"])
        packed, order = [], np.argsort(teams, kind="stable")
        found, first = np.unique(teams[order], return_index=True)
        for places in np.split(order, first[1:]) if len(order) else []:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, rows.schema, options=options) as out:
                out.write_batch(rows.take(pa.array(places)))
            packed.append(sink.getvalue().to_pybytes())
        yield pa.RecordBatch.from_arrays(
            [pa.array(found, pa.int64()), pa.array(packed, pa.binary())], ["team", "rows"])


def pack(values: np.ndarray) -> bytes:
    """Sorted integers as planes of bytes: the upper planes are long runs,
    which the shuffle's compression removes."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes()


def unpack(data: bytes, kind=np.uint64) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def by_shard(hashes: np.ndarray, shard_of: np.ndarray, shards: int) -> Iterator[tuple[int, np.ndarray]]:
    """The sorted hashes of each shard, each at most twice: more copies from one
    place say no more than that it repeats."""
    order = np.lexsort((hashes, shard_of))
    hashes, shard_of = hashes[order], shard_of[order]
    third = np.zeros(len(hashes), bool)
    third[2:] = (hashes[2:] == hashes[:-2]) & (shard_of[2:] == shard_of[:-2])
    hashes, shard_of = hashes[~third], shard_of[~third]
    bounds = np.searchsorted(shard_of, np.arange(shards + 1))
    for s in np.flatnonzero(np.diff(bounds)):
        yield int(s), hashes[bounds[s]:bounds[s + 1]]


def repeated(packed: list[bytes]) -> Iterator[bytes]:
    """For each array of hashes, those that occur more than once in them all."""
    arrays = [unpack(p) for p in packed]
    every = np.sort(np.concatenate(arrays))
    twice = np.unique(every[1:][every[1:] == every[:-1]])
    for hashes in arrays:
        own = np.unique(hashes)
        yield pack(own[member(own, twice)])


def member(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which values are in the sorted array."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    at = np.searchsorted(ordered, values)
    at[at == len(ordered)] = 0
    return ordered[at] == values
