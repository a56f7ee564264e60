"""Prepare a corpus for training: clean it, mix its sources, and write token sequences.

``STAGES`` lists the stages in order.  Each takes (spark, documents, root) and gives the next
one its documents; the last gives packed token sequences.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from aerolake.llm import decontamination, mixing, near_duplicates, packing, toxicity
from aerolake.session import work_dir
from aerolake.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold."""
    learnable = read_table(spark, root, "labels").where(~toxicity.held_out())
    model = toxicity.train(read_table(spark, root, "documents"), learnable)
    toxic = toxicity.score(docs, model).where(f"score >= {toxicity.THRESHOLD}")
    return docs.join(toxic.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each near-duplicate group, the document with the least id."""
    copies = near_duplicates.near_duplicates(docs).where("doc_id != component_id")
    return docs.join(copies.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = decontamination.benchmark_leaks(docs, read_table(spark, root, "benchmark"))
    return docs.join(leaks.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids in sequences of equal length."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.RANKS))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix),
    ("token sequences", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents under ``root``; each result is stored before the next stage."""
    folder = work_dir(spark, f"corpus-{uuid.uuid4().hex}")
    docs = read_table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}.parquet"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
