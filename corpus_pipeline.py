"""A training corpus from raw documents: drop what is harmful, repeated or from benchmarks, then pack the rest.

Each stage reads all that the one before it kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from convene.llm.decontaminate import without_contaminated
from convene.llm.packing import pack
from convene.llm.repeats import cut_repeats
from convene.llm.simhash import one_per_group
from convene.llm.toxicity import without_toxic
from convene.operators.common import materialize
from convene.session import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that don't score as toxic by the examples in ``labels``."""
    return without_toxic(docs, spark.read.parquet(table_path(folder, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return one_per_group(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that earlier ones have."""
    return cut_repeats(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that don't hold passages of ``benchmark``."""
    return without_contaminated(docs, spark.read.parquet(table_path(folder, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 1024 tokens."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``, each written before the next, and return the packed pieces."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder))
    return docs
