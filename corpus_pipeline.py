"""From raw documents to packed training sequences, stage by stage.

Each stage takes what the one before it kept and returns documents with the
same columns; the last returns where every piece of every document goes. A
stage's result is stored before the next begins, so a lost machine or a
changed stage costs no earlier work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.minhash import drop_near_duplicates
from marquee.llm.mixing import taken_documents
from marquee.llm.packing import pack
from marquee.llm.quality import keep_good
from marquee.llm.repeats import remove_repeats
from marquee.session import new_run_dir
from marquee.sources.tables import table_path


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that break no quality rule."""
    return keep_good(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs, width=5, percent=75)


def new_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of 50 words that an earlier one has; those with nothing left go."""
    cut = remove_repeats(docs, length=50).filter("n_words > n_removed")
    length = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them."""
    return taken_documents(docs, weights=(5, 2, 1), share=1.5, most=2.0)


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every document in sequences of 2,048 words."""
    return pack(docs, capacity=2048)


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicate removal", distinct_documents),
    ("repeated-passage removal", new_passages),
    ("source mixing", mixed_sources),
    ("sequence packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is kept as a Parquet table in the session's shared folder."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(number))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
