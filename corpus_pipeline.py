"""From raw documents to training sequences.

Junk is rejected, shared passages and near-duplicates go, sources are mixed by
weight, and what is left is tokenized and packed. Every stage is a function of
(spark, docs, data_dir); its result is written before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatflow.llm.common import read_table, written
from seatflow.llm.line_dedup import remove_repeated_chunks
from seatflow.llm.mixing import take_mix
from seatflow.llm.near_dedup import without_near_duplicates
from seatflow.llm.packing import pack_documents
from seatflow.llm.quality import accepted_documents


def keep_clean_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that read like those that reviewers trust."""
    return accepted_documents(docs, read_table(spark, data_dir, "labels"))


def remove_shared_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has; n_chars follows the text."""
    return remove_repeated_chunks(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return take_mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1024 tokens."""
    return pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")


STAGES = [
    ("quality classifier", keep_clean_text),
    ("line dedup", remove_shared_passages),
    ("near dedup", remove_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; the last one's result."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, data_dir))
    return docs
