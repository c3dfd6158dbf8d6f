"""Prepares a corpus for training: drops poor documents, then near-duplicates,
and packs what is left into token sequences.

``STAGES`` names the steps in order. Each takes (spark, docs, tables_dir) and
works on all that the one before it kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from itemrec.llm import near_duplicates, packing, quality_model, quality_rules
from itemrec.session import stage


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that break a quality rule."""
    return quality_rules.passing_documents(docs)


def apply_quality_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that a model of the quality labels rejects. It learns
    from all labelled documents, as the rules leave hardly any poor ones."""
    examples, labels = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "labels"))
    return quality_model.good_documents(docs, examples, labels)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Places every document in sequences of 4,096 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_model", apply_quality_model),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents; each result is stored and read
    again, so a later failure repeats one stage at most."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, step in STAGES:
        docs = stage(spark, step(spark, docs, tables_dir), name)
    return docs
