"""From raw documents to token ids: the cleaning steps of a training corpus.

Each stage takes ``(spark, docs, tables_dir)`` and returns documents with the
same columns, the last one token ids. Stages run one after another on what the
stage before has kept; every result is written before the next stage reads it.

    from corpus_pipeline import run
    run(spark, "/data/tables").write.parquet("/data/tokens")
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from arrflow.llm import contamination, lines, near_duplicates, tokens, toxicity
from arrflow.llm.components import saved
from arrflow.session import table_path


def without_toxic_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Toxic documents go; the table ``labels`` teaches what is toxic."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    return toxicity.drop_toxic(docs, toxicity.train(docs, labels))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Lines that repeat earlier ones go; documents stay."""
    return lines.cut_lines(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates stays."""
    return near_duplicates.keep_one_of_each(docs)


def without_test_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with passages of the table ``benchmark`` go."""
    return contamination.drop_contaminated(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))


def as_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, with the text that they decode to.
    ``TOKENIZER_DIR`` names the folder of vocabularies."""
    return tokens.encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", without_toxic_texts),
    ("lines", without_repeated_lines),
    ("near_duplicates", without_near_duplicates),
    ("contamination", without_test_items),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, applied to the table ``documents``."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, tables_dir), name)
    return STAGES[-1][1](spark, docs, tables_dir)
