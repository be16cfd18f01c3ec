"""The corpus operators applied to the tables of a folder, one function per query.

Each takes a session and the folder that holds ``<table>.parquet``, works on
the whole table and returns one row per document, page or hit. These functions
only choose parameters and columns; the work is in the operators' modules.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (decontaminate, fill_in_middle, interpolation, minhash, mixing, packing, quality, repeats, sharding, topk_search, toxicity,
                         vector_codes, warc)
from marquee.llm.columns import SPACES
from marquee.sources.tables import table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def shard_documents(spark: SparkSession, tables_dir: str, shards: int = 24) -> DataFrame:
    """Shard and slot of every document under a reproducible shuffle."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"))
    placed = sharding.shard(docs, ["doc_id", "text_crc32", "size"], shards, seed=20260101)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources takes."""
    mixed = mixing.mix(_table(spark, tables_dir, "documents"), weights=(5, 2, 1), share=1.5, most=2.0)
    taken = F.col("copies") * F.col("size") + F.col("part")
    return mixed.select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"), "copies", "part")


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    judged = quality.judge(_table(spark, tables_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rules")


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to, and whether it is the one kept."""
    return minhash.near_duplicates(_table(spark, tables_dir, "documents"), width=5, percent=75)


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document an earlier one already has, and a checksum of the others."""
    cut = repeats.remove_repeats(_table(spark, tables_dir, "documents").select("doc_id", "text"), length=50)
    spaced = F.regexp_replace(F.coalesce("text", F.lit("")), SPACES, " ")
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.encode(F.trim(spaced), "UTF-8"), 256).alias("kept_sha256"))


def score_fluency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely a language model of four fifths of the documents finds every document."""
    scored = interpolation.score_texts(_table(spark, tables_dir, "documents"), "crc32(encode(cast(doc_id as string), 'UTF-8')) % 5 <> 1")
    return scored.select("doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training sequence and the place in it of every piece of every document."""
    return packing.pack(_table(spark, tables_dir, "documents"), capacity=2048)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten vectors with the highest inner product with every hundredth one."""
    return topk_search.top_k(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10, scale=1024)


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is toxic, learned from the labels of three quarters of the ids."""
    place = "crc32(encode(cast(doc_id as string), 'UTF-8')) % 4"
    scored = toxicity.score(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"), usable=f"{place} <> 2")
    return scored.select("doc_id", F.coalesce(F.expr(f"{place} = 2"), F.lit(False)).alias("held_out"), "score", "predicted")


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as its WARC record tells it, in the order of the merged capture index."""
    captures = warc.archive_pages(_table(spark, tables_dir, "pages"))
    return captures.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "range", "place")


def _checksum(text: Column) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def rearrange_for_infilling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document is rearranged to teach a model to fill in its middle, with checksums of the result and of the text restored from it."""
    cut = fill_in_middle.fill_in_middle(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    back = fill_in_middle.restored(F.col("text"), F.col("form"))
    return cut.select("doc_id", F.col("n_units").alias("n"), "form", F.col("prefix_units").alias("prefix_chars"), F.col("middle_units").alias("middle_chars"),
                      _checksum(F.col("text")).alias("output_sha256"), _checksum(back).alias("restored_sha256"))


def remove_test_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document come from benchmark items, and from which."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    clean = decontaminate.decontaminate(docs, _table(spark, tables_dir, "benchmark"), length=10, coverage=1.0)
    return clean.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        _checksum(F.array_join("items", ",")).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def compress_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's eight-part code and what it loses, summed over its label too."""
    coded, codebooks = vector_codes.compress(_table(spark, tables_dir, "embeddings"), parts=8, entries=16, rounds=6, scale=4096)
    numbers = ",".join(map(str, codebooks.ravel().tolist()))
    return vector_codes.error_by_label(coded, "label").select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"))
