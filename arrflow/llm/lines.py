"""Lines that repeat another line, letter for letter or with a few edits.

Near-equal lines are found by a segment-partition join: if two lines differ by
``edits`` changes and one is cut into ``edits + 1`` segments, at least one segment
stands unchanged in the other, close to its place. So each distinct line is
indexed by its segments and looked up by the few substrings that can match a
segment of an equal or slightly shorter line. Candidates are then compared by
their edit distance. All steps are built-in Spark functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arrflow.llm.components import saved
from arrflow.session import table_path

#: Changed, added or missing characters between near-equal lines, at most.
EDITS = 2

#: Shorter lines (characters) repeat only if they are equal.
LEAST_LENGTH = 20

#: Letters whose counts rule out most candidates before they leave the join, as
#: many in each part as one number holds.
COUNTED = ("etanirsd", "olhcumfp", "gwybvkxj")


def plain_lines(text: str) -> Column:
    """The lines of a text in lower case with single spaces, as they are compared."""
    return F.split(F.lower(F.regexp_replace(text, r"[^\S\n]{2,}|[^\S\n ]", " ")), "\n")


def _segment(length: Column, k: int, segments: int) -> tuple[Column, Column]:
    """Start (from 1) and length of segment ``k`` of a line; later ones are longer."""
    short, longer = F.floor(length / segments), F.pmod(length, F.lit(segments))
    before = F.greatest(F.lit(0), k - (segments - longer))
    return (1 + k * short + before).cast("int"), (short + F.when(k >= segments - longer, 1).otherwise(0)).cast("int")


def _key(length: Column, k: int, part: Column) -> Column:
    return F.xxhash64(length.cast("int"), F.lit(k), part)


def segment_keys(edits: int) -> Column:
    """What a line is indexed by: its length, and number and text of a segment."""
    line, length = F.col("line"), F.col("length")
    return F.array(*(_key(length, k, line.substr(*_segment(length, k, edits + 1))) for k in range(edits + 1)))


def substring_keys(edits: int) -> Column:
    """The keys by which a line finds near-equal lines that are not longer, but
    for those that it is indexed by itself.

    A segment moves by the edits before it and, seen from the end of the line,
    by those after it; only places that both allow are looked up.
    """
    line, keys = F.col("line"), []
    for shorter in range(edits + 1):
        length = F.col("length") - shorter
        for k in range(edits + 1):
            start, size = _segment(length, k, edits + 1)
            for move in range(max(-k, shorter - (edits - k)), min(k, shorter + (edits - k)) + 1):
                if shorter or move:
                    keys.append(_key(length, k, line.substr(start + move, size)))
    return F.array(*keys)


def _letters() -> Column:
    """Counts of some letters, 8 bits each."""
    def packed(letters: str) -> Column:
        counts = [F.least(F.lit(127), F.octet_length("line") - F.octet_length(F.replace("line", F.lit(c)))) for c in letters]
        return reduce(lambda number, n: F.shiftleft(number, 8).bitwiseOR(n), counts, F.lit(0).cast("long"))
    return F.struct(*(packed(letters).alias(letters) for letters in COUNTED))


def _apart(a: str, b: str) -> Column:
    """By how much the counted letters differ; an edit changes it by 2 at most."""
    def count(line: str, letters: str, k: int) -> Column:
        return F.shiftright(F.col(f"{line}.{letters}"), 8 * k).bitwiseAND(F.lit(127))
    return reduce(Column.__add__, (F.abs(count(a, letters, k) - count(b, letters, k))
                                   for letters in COUNTED for k in range(len(letters))))


def _confirmed(pairs: DataFrame, lines: DataFrame, edits: int) -> DataFrame:
    """The larger ids of the pairs ``a``, ``b`` whose lines are near-equal."""
    texts = [lines.select(F.col("id").alias(c), F.col("line").alias(f"line_{c}")) for c in "ab"]
    near = F.levenshtein("line_a", "line_b", edits) >= 0
    return pairs.distinct().join(texts[0], "a").join(texts[1], "b").where(near).select(F.col("b").alias("id")).distinct()


def _shared_keys(lines: DataFrame, edits: int) -> DataFrame:
    """``key``, ``id`` and ``indexed`` of lines that meet another under a key.

    Most keys belong to one line alone. All keys are shuffled once, with nothing
    but the line's id, and what is left is saved.
    """
    keys = F.concat(segment_keys(edits), substring_keys(edits))
    every = lines.select("id", F.posexplode(keys).alias("n", "key")).select(
        "key", (F.col("id") + F.when(F.col("n") <= edits, 1).otherwise(0)).alias("sent"))
    under = Window.partitionBy("key")
    id = F.shiftleft(F.shiftright("sent", 1), 1)
    return saved(every.withColumn("least", F.min("sent").over(under)).withColumn("most", F.max("sent").over(under))
                 .where(F.shiftright("least", 1) < F.shiftright("most", 1))
                 .select("key", id.alias("id"), (F.col("sent") != id).alias("indexed")), "keys")


def near_equal_lines(lines: DataFrame, edits: int = EDITS, least_length: int = LEAST_LENGTH) -> DataFrame:
    """The ids of lines that have a near-equal line with a smaller id.

    ``lines`` has distinct ``line`` texts with even numbers as ``id`` and
    ``length``. Thousands of variants of a line would form millions of pairs,
    though one suffices for each. So lines first meet only the smallest id under
    each of their keys; those that this leaves without a match then meet all others.
    """
    keys = _shared_keys(lines.where(F.col("length") >= least_length), edits)
    lines = saved(lines.join(keys.select("id").distinct(), "id", "left_semi")
                  .select("id", "line", _letters().alias("letters")), "lines")
    keys = keys.join(lines.select("id", "letters"), "id")
    close = lambda a, b: _apart(a, b) <= 2 * edits

    # Of two lines that meet, one at least is indexed by their key.
    under, line = Window.partitionBy("key"), F.struct("id", "letters")
    head = F.when(F.col("indexed"), F.min(line).over(under)).otherwise(F.min(F.when(F.col("indexed"), line)).over(under))
    met = keys.withColumn("head", head).where((F.col("head.id") < F.col("id")) & close("letters", "head.letters"))
    done = saved(_confirmed(saved(met.select(F.col("head.id").alias("a"), F.col("id").alias("b")), "pairs"), lines, edits), "lines")

    open_keys = keys.join(done.withColumn("done", F.lit(True)), "id", "left")
    smaller = keys.select("key", F.col("id").alias("a"), F.col("letters").alias("la"), F.col("indexed").alias("ia"))
    larger = open_keys.where("done is null").select(
        "key", F.col("id").alias("b"), F.col("letters").alias("lb"), F.col("indexed").alias("ib"))
    rest = smaller.join(larger, "key").where((F.col("a") < F.col("b")) & (F.col("ia") | F.col("ib")) & close("la", "lb"))
    return done.union(_confirmed(saved(rest.select("a", "b").distinct(), "pairs"), lines, edits))


def line_id() -> Column:
    """An even number for each line text."""
    return F.shiftleft(F.shiftright(F.xxhash64("line"), 1), 1)


def _place() -> Column:
    return F.struct("doc_id", "text_hash", "number")


def _placed(docs: DataFrame, edits: int, least_length: int) -> DataFrame:
    """Every line that is not blank: where it stands, the first place of an equal
    one, and whether a near-equal one stays in its stead."""
    every = (docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(plain_lines("text")).alias("number", "line"))
             .withColumn("line", F.trim("line")).where("line <> ''"))
    distinct = saved(every.select("line").distinct()
                     .select("line", line_id().alias("id"), F.length("line").alias("length")), "lines")
    near = saved(near_equal_lines(distinct, edits, least_length), "lines").withColumn("near", F.lit(True))
    places = saved(every.select("doc_id", "text_hash", "number", F.length("line").alias("length"), line_id().alias("id")), "places")
    firsts = places.groupBy("id").agg(F.min(_place()).alias("first")).join(near, "id", "left")
    return places.join(firsts, "id").withColumn("near", F.col("near").isNotNull())


def repeated_lines(docs: DataFrame, edits: int = EDITS, least_length: int = LEAST_LENGTH) -> DataFrame:
    """Which lines of each document repeat another.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Lines are
    compared in lower case with single spaces; blank ones repeat nothing. A line
    repeats another if they are equal, or if both have ``least_length``
    characters and at most ``edits`` edits lie between them. Of equal lines the
    first stays, in the order of ``doc_id``; of near-equal ones the one with the
    smallest hash, wherever it stands. Returns a row for each distinct pair of id and text
    with a line that is not blank: ``doc_id``, ``text_hash`` (``xxhash64`` of the
    text), ``n_lines``, ``repeated`` (numbers of the lines, from 0) and
    ``repeated_share`` (of the characters in lines that are not blank).
    """
    again = F.col("near") | (_place() > F.col("first"))
    return (_placed(docs, edits, least_length).withColumn("again", again)
            .groupBy("doc_id", "text_hash")
            .agg(F.count("*").alias("n_lines"),
                 F.sort_array(F.collect_list(F.when(F.col("again"), F.col("number")))).alias("repeated"),
                 (F.sum(F.when(F.col("again"), F.col("length")).otherwise(0)) / F.sum("length")).alias("repeated_share")))


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The repeated lines of every document."""
    return repeated_lines(spark.read.parquet(table_path(tables_dir, "documents")))


def _cut(docs: DataFrame, most_share: float) -> DataFrame:
    """The numbers of the lines to cut (``again``) from each document (``doc``)."""
    doc, owner = F.xxhash64("doc_id", "text_hash"), F.xxhash64("first.doc_id", "first.text_hash")
    held = saved(_placed(docs, EDITS, LEAST_LENGTH)
                 .groupBy(doc.alias("doc"), "id", owner.alias("owner"), "near", "length")
                 .agg(F.min("number").alias("stays"), F.collect_set("number").alias("numbers")), "lines")
    shared = held.where("not near").groupBy("doc", "owner").agg(F.sum("length").alias("shared"))
    own = shared.where("doc = owner")
    # What two documents hold together is what is new in either: the lines that
    # both have are new in the first.
    together = F.col("theirs") + F.coalesce("own", F.lit(0))
    copies = (shared.where("doc <> owner").groupBy("doc").agg(F.max(F.struct("shared", "owner")).alias("most"))
              .select("doc", "most.*")
              .join(own.select("owner", F.col("shared").alias("theirs")), "owner")
              .join(own.select("doc", F.col("shared").alias("own")), "doc", "left")
              .where(F.col("shared") >= most_share * together)
              .select("doc", F.col("owner").alias("copied")))
    stays = ~F.col("near") & ((F.col("owner") == F.col("doc")) | F.col("owner").eqNullSafe(F.col("copied")))
    cut = F.when(stays, F.array_remove("numbers", F.col("stays"))).otherwise(F.col("numbers"))
    return (held.join(copies, "doc", "left").select("doc", cut.alias("cut")).where(F.size("cut") > 0)
            .groupBy("doc").agg(F.flatten(F.collect_list("cut")).alias("again")))


def cut_lines(docs: DataFrame, most_share: float = 0.95) -> DataFrame:
    """Documents without their repeated lines; all columns stay.

    Near copies are to be judged as documents, not by line: if, apart from lines
    that first stand elsewhere, a document and an earlier one have ``most_share``
    of their characters in common lines, both keep these lines, once each.
    ``n_chars``, if there is such a column, follows the new text.
    """
    # Longer than any column of the documents, so that no name clashes.
    own = "_" * (1 + max(map(len, docs.columns)))
    doc, again = own + "doc", own + "again"
    found = _cut(docs, most_share).toDF(doc, again)
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains(again, i)), "\n")
    cut = (docs.join(found, F.xxhash64("doc_id", F.xxhash64("text")) == F.col(doc), "left")
           .withColumn("text", F.when(F.col(again).isNull(), F.col("text")).otherwise(kept)))
    if "n_chars" in docs.columns:
        size = F.when(F.col(again).isNull(), F.col("n_chars")).otherwise(F.length("text"))
        cut = cut.withColumn("n_chars", size.cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns)
