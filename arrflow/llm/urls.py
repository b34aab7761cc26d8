"""Filtering of web addresses by rules and by a model of how they are spelled.

Rules name a host and the start of a path. Addresses that no rule covers are
judged by a logistic regression on hashed character n-grams of host and path,
trained from a small table of labelled addresses.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrflow.llm import words as W
from arrflow.session import table_path

#: Sizes of the n-grams, number of hashed features.
SIZES = (3, 4, 5)
FEATURES = 1 << 16

#: Labelled addresses that train the model, at most.
LABELLED_ROWS = 5_000

#: Host and start of the path, with the verdict.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def host_and_path(url: str = "url") -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an address; both empty without ``://``.

    User names and ports stay in the host, as they stand in the address.
    """
    rest = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return (F.translate(host, letters, letters.lower()),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def longest_rule(rules: dict[str, str]) -> Column:
    """The longest rule that covers ``host`` and ``path``, else null.

    A rule covers its own host and all subdomains of it.
    """
    def covers(rule: str) -> Column:
        host, slash, path = rule.partition("/")
        return (F.concat(F.lit("."), "host").endswith("." + host)
                & F.col("path").startswith(slash + path))

    ordered = sorted(rules, key=lambda r: (-len(r), r))
    return F.coalesce(F.lit(None).cast("string"), *(F.when(covers(r), F.lit(r)) for r in ordered))


def _features(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Row and feature of each n-gram of ``host`` and ``path``."""
    rows, features = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for column, salt in (("host", 0), ("path", 1)):
        marked = pa.array([f"^{v or ''}$" for v in batch[column].to_pylist()])
        for part, texts in W.slices(marked):
            rolling = W.Rolling(W.byte_values(texts))
            row = part.start + np.repeat(np.arange(len(texts)), np.diff(texts.bounds))
            for size in SIZES:
                hashes = rolling.windows(size)
                inside = row[:len(hashes)] == row[size - 1:]
                rows.append(row[:len(hashes)][inside])
                features.append(((hashes[inside] + np.uint64(salt)) % np.uint64(FEATURES)).astype(np.int64))
    return np.concatenate(rows), np.concatenate(features)


def _logits(rows: np.ndarray, features: np.ndarray, weights: np.ndarray, n: int) -> np.ndarray:
    """Mean weight of each row's n-grams, times a fixed scale."""
    counts = np.maximum(np.bincount(rows, minlength=n), 1)
    return 10 * np.bincount(rows, weights[features], minlength=n) / counts


def train(labelled: DataFrame, rows: int = LABELLED_ROWS, steps: int = 300) -> np.ndarray:
    """Weights of the n-grams, from ``host``, ``path`` and ``blocked`` (0 or 1).

    The ``rows`` first addresses by their hash are used, at most, each once.
    """
    table = (labelled.dropna().distinct()
             .orderBy(F.xxhash64("host", "path"), "host", "path", "blocked").limit(rows).toArrow())
    weights = np.zeros(FEATURES)
    if not len(table):
        return weights
    wanted = table["blocked"].to_numpy().astype(float)
    share = np.where(wanted > 0, 0.5 / max(wanted.sum(), 1), 0.5 / max((1 - wanted).sum(), 1))
    row, feature = _features(table.combine_chunks().to_batches()[0])
    each = (share * 10 / np.maximum(np.bincount(row, minlength=len(wanted)), 1))[row]
    for _ in range(steps):
        guess = 1 / (1 + np.exp(-_logits(row, feature, weights, len(wanted))))
        slope = np.bincount(feature, each * (guess - wanted)[row], minlength=FEATURES)
        weights -= 4 * (slope + 1e-6 * weights)
    return weights


def filter_urls(pages: DataFrame, rules: dict[str, str], labelled: DataFrame) -> DataFrame:
    """A verdict on each address: that of the longest rule, else the model's.

    ``pages`` has ``page_id`` and ``url``; other columns are ignored.
    ``labelled`` has ``host``, ``path`` and ``blocked``. Returns a row for each
    row of ``pages``: ``page_id``, ``host``, ``path``, ``rule``, ``score`` (0 to
    1, higher: more like blocked addresses) and ``verdict``. A null address, or
    one without ``://``, has an empty host and path and is judged by the model.
    Without labelled addresses the score is 0.5 and the verdict ``allow``.
    """
    shared = pages.sparkSession.sparkContext.broadcast(train(labelled))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = 1 / (1 + np.exp(-_logits(*_features(batch), shared.value, len(batch))))
            yield batch.append_column("score", pa.array(scores))

    host, path = host_and_path()
    parts = (pages.select(F.col("page_id").cast("long"), host.alias("host"), path.alias("path"))
             .withColumn("rule", longest_rule(rules)))
    scored = parts.mapInArrow(score, "page_id long, host string, path string, rule string, score double")
    verdict = F.coalesce(*(F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()),
                         F.when(F.col("score") > 0.5, F.lit("block")).otherwise(F.lit("allow")))
    return scored.withColumn("verdict", verdict)


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A verdict on the address of every page. The addresses that a rule covers
    are the labelled ones: they teach the model what the rules are after."""
    pages = spark.read.parquet(table_path(tables_dir, "pages")).select("page_id", "url")
    host, path = host_and_path()
    covered = pages.select(host.alias("host"), path.alias("path")).withColumn("rule", longest_rule(RULES))
    blocked = F.col("rule").isin([r for r, v in RULES.items() if v == "block"]).cast("int")
    labelled = covered.where(F.col("rule").isNotNull()).select("host", "path", blocked.alias("blocked"))
    return filter_urls(pages, RULES, labelled).select("page_id", "host", "path", "rule", "verdict")
