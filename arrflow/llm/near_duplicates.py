"""Near-duplicate documents by MinHash, exact on what it finds.

A document is the set of its runs of five words. Many universal hash functions
give each set a signature of minima, whose bands bring similar sets together.
Sets that share a band form families. Within a family every set is compared in
full with every other, in blocks of bounded size, and the sets that are similar
enough are joined to connected components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrflow.llm import words as W
from arrflow.llm.components import components, saved
from arrflow.session import table_path

SHINGLE = 5

#: Bands and minima in each. Two sets of similarity 0.85 miss each other in all
#: bands with a chance of (1 - 0.85**7)**32, 4 in a million; at 0.8, 5 in 10,000.
BANDS, ROWS = 32, 7

#: Bits of the filter that keeps texts without a possible partner from the
#: shuffle: 16 MB, whatever the number of documents.
FILTER_BITS = 1 << 27

#: Shingles in a block of a family. A task compares two blocks.
BLOCK_SHINGLES = 1 << 20

_RANDOM = np.random.default_rng(7_919)
_FACTORS = _RANDOM.integers(1, 2**63, BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
_TERMS = _RANDOM.integers(0, 2**63, BANDS * ROWS, np.uint64)


def shingles(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each slice of texts, their sets of shingles, sorted, one after another,
    and the bounds of the sets. Fewer than five words are one shingle."""
    for _, texts in W.slices(column):
        texts = texts.lower()
        words = W.split(texts, W.WHITE_SPACE)
        rolling = W.Rolling(W.word_hashes(texts, words))
        ends = words.text_ends()
        text_of = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
        place = np.arange(len(ends))
        full = np.flatnonzero(place + SHINGLE <= ends)
        counts = np.diff(words.bounds)
        short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
        hashes = np.concatenate([rolling.windows(SHINGLE)[full],
                                 rolling.runs(words.bounds[short], words.bounds[short + 1])])
        owner = np.concatenate([text_of[full], short])
        order = np.lexsort((hashes, owner))
        hashes, owner = hashes[order], owner[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
        yield hashes[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def signatures(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A hash of each band of minima, for each set; sets must not be empty."""
    bands = np.zeros((len(bounds) - 1, BANDS), np.uint64)
    for k, (factor, term) in enumerate(zip(_FACTORS, _TERMS)):
        values = ((hashes * factor + term) >> np.uint64(32)).astype(np.uint32)
        least = np.minimum.reduceat(values, bounds[:-1]).astype(np.uint64)
        bands[:, k // ROWS] = W.mix(bands[:, k // ROWS] * np.uint64(31) + least + np.uint64(k + 1))
    return bands


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, keys, bands = [], [], []
        for hashes, bounds in shingles(batch["text"]):
            size = np.diff(bounds)
            some = np.flatnonzero(size)
            own = np.zeros((len(size), BANDS), np.int64)
            key = np.zeros((len(size), 2), np.int64)
            if len(some):
                starts = np.append(bounds[:-1][some], bounds[-1])
                own[some] = signatures(hashes, starts).view(np.int64)
                for k in (0, 1):
                    key[some, k] = np.add.reduceat(W.mix(hashes + np.uint64(k)), starts[:-1]).view(np.int64)
            sizes.append(size)
            keys.append(key)
            bands += [row.tolist() if n else [] for row, n in zip(own, size)]
        key = np.concatenate([*keys, np.zeros((0, 2), np.int64)])
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(np.concatenate([*sizes, []]).astype(np.int64)), pa.array(key[:, 0]),
             pa.array(key[:, 1]), pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "k0", "k1", "bands"])


def _links(percent: int):
    """Pairs of similar sets between two blocks (or within one), as few as keep
    the same components."""
    def each(table: pa.Table) -> pa.Table:
        ids = table["doc_id"].to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
        left, right = table["left"].to_numpy(zero_copy_only=False), table["right"].to_numpy(zero_copy_only=False)
        sizes = np.array([len(s) for s in sets])
        # The sets that hold each shingle, as one sorted table.
        held = np.flatnonzero(right)
        every = np.concatenate([sets[i] for i in held] or [np.empty(0, np.uint64)])
        holder = np.repeat(held, sizes[held])
        order = np.argsort(every, kind="stable")
        every, holder = every[order], holder[order]
        group = np.arange(len(ids))
        found = []
        for i in np.flatnonzero(left):
            first, last = np.searchsorted(every, sets[i]), np.searchsorted(every, sets[i], "right")
            n = last - first
            places = np.repeat(first - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
            common = np.bincount(holder[places], minlength=len(ids))
            similar = 100 * common >= percent * (sizes + sizes[i] - common)
            for j in np.flatnonzero(similar & (common > 0) & (group != group[i])):
                if group[j] != group[i]:
                    found.append((ids[i], ids[j]))
                    group[group == group[j]] = group[i]
        return pa.table({"a": pa.array([int(a) for a, _ in found], pa.int64()),
                         "b": pa.array([int(b) for _, b in found], pa.int64())})
    return each


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        own = [hashes[a:b].tobytes() for hashes, bounds in shingles(batch["text"])
               for a, b in zip(bounds[:-1], bounds[1:])]
        yield batch.drop_columns(["text"]).append_column("shingles", pa.array(own, pa.binary()))


def _probable(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is among those of ``ids``, and few
    others unless there are very many. A bitmap of hashed ids, which has the same
    size for any number of them, is sent to all tasks in pieces."""
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS)) + 1
    bitmap = (ids.groupBy(F.bitmap_bucket_number(slot).alias("bucket"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")))
    at = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (docs.join(F.broadcast(bitmap), F.bitmap_bucket_number(slot) == F.col("bucket"))
            .where(F.getbit(byte, at % 8) == 1).select(*docs.columns))


def near_duplicates(docs: DataFrame, percent: int = 80, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """The component of each document: documents are linked if the shingles
    that both have are ``percent`` per cent of those that either has.

    ``docs`` has ``doc_id`` (an integer) and ``text``; other columns are
    ignored. Returns a row for each distinct ``doc_id``: ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest ``doc_id`` that links
    reach. A null or empty text, or one of white space alone, has no shingles
    and is linked with nothing. Rows without an id are left out. If an id has
    several texts, the one with the most shingles counts.
    """
    best = F.max_by(F.struct("n_shingles", "k0", "k1", "bands"), F.struct("n_shingles", "k0", "k1")).alias("s")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").dropna(subset=["doc_id"])
    sketches = saved(docs
                     .mapInArrow(_sketch, "doc_id long, n_shingles long, k0 long, k1 long, bands array<long>")
                     .groupBy("doc_id").agg(best).select("doc_id", "s.*"), "sketches")
    same = ["n_shingles", "k0", "k1"]
    # One document stands for all that have the same set.
    sets = saved(sketches.where("n_shingles > 0").groupBy(*same)
                 .agg(F.min("doc_id").alias("head"), F.first("bands").alias("bands")), "sets")
    banded = sets.select("head", F.posexplode("bands").alias("band", "value"))
    nearest = (banded.groupBy("band", "value").agg(F.min("head").alias("first"), F.count("*").alias("n"))
               .where("n > 1"))
    families = saved(components(
        banded.join(nearest, ["band", "value"]).select(F.col("head").alias("a"), F.col("first").alias("b")))
        .join(sets.select(F.col("head").alias("node"), *same), "node"), "families")

    # A family's sets go to blocks by hash; a task gets each pair of blocks.
    sizes = (families.groupBy("component").agg(F.sum("n_shingles").alias("total"))
             .withColumn("blocks", F.ceil(F.col("total") / block_shingles).cast("int")))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    members = families.join(sizes, "component").select(
        F.col("node").alias("doc_id"), "component", "blocks", "n_shingles", "k0", "k1", block.alias("block"))
    members = saved(members, "members")
    texts = _probable(docs, members).join(members, "doc_id")
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    low, high = F.least("block", "other"), F.greatest("block", "other")
    tiles = (texts.mapInArrow(_sets, "doc_id long, component long, blocks int, n_shingles long, k0 long, "
                                     "k1 long, block int, shingles binary")
             .where(F.octet_length("shingles") == 8 * F.col("n_shingles"))
             .select("doc_id", "component", "block", "shingles", others)
             .select("doc_id", "component", low.alias("low"), high.alias("high"), "shingles",
                     (F.col("block") == low).alias("left"), (F.col("block") == high).alias("right")))
    links = tiles.groupBy("component", "low", "high").applyInArrow(_links(percent), "a long, b long")
    linked = components(links).withColumnRenamed("node", "head")
    heads = (sets.select(*same, "head").join(linked, "head", "left")
             .select(*same, F.coalesce("component", "head").alias("component")))
    return (sketches.select("doc_id", *same).join(heads, same, "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def keep_one_of_each(docs: DataFrame, percent: int = 80) -> DataFrame:
    """The documents without those that have a near-duplicate with a smaller id;
    all columns stay. Of rows with equal id and text one stays. Rows without an
    id stay too."""
    groups = near_duplicates(docs, percent)
    others = groups.where("doc_id <> component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates of every document, at a similarity of 0.85,
    and whether it is the one that stays."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return near_duplicates(docs, percent=85).withColumn("kept", F.col("doc_id") == F.col("component_id"))
