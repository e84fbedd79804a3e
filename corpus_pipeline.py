"""From raw documents to packed training sequences, stage by stage.

Each stage takes the session, the documents left by the one before and the
folder of the input tables. What it returns is written as Parquet and read again
as the next stage's documents, so a stage that fails starts from files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from gridiron.llm import exact_dedup, mixing, near_dedup, packing, toxicity
from gridiron.llm.tables import read_table, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return toxicity.drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_dedup.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.mixed_texts(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=0)


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("drop exact copies", drop_copies),
    ("drop near copies", drop_near_copies),
    ("mix sources to target weights", mix_sources),
    ("pack into training sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
