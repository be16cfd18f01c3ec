"""Exact search for the vectors with the highest inner product, pruned block by block.

Vectors are whole numbers per dimension, and a dimension is to a vector what a
term is to a document. A block is a full range of neighbouring ids with its
forward index, a matrix, and the least and greatest value of every dimension.
Those give a bound on any score in the block. Each query visits blocks from the
highest bound down and stops when a bound is below its k-th best score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.hashing import batches_of

#: Vectors per block; blocks per group, which one task searches; queries per group of queries.
BLOCK, GROUP_BLOCKS, QUERIES = 256, 256, 4096

#: Small tables are still spread over so many groups.
GROUPS = 24

_HITS = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def quantized(vector: Column, scale: int) -> Column:
    """Every component times ``scale``, rounded down; null for vectors that are null or not finite throughout."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~odd, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def _matrix(vectors: list[np.ndarray], width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out


def best(query: np.ndarray, query_id: int, k: int, blocks: list[tuple[np.ndarray, np.ndarray]], bounds: np.ndarray):
    """The k best ``(score, id)`` among blocks of ids and vectors, ties to the smaller id."""
    scores, ids = np.empty(0, np.int64), np.empty(0, np.int64)
    for at in np.argsort(-bounds, kind="stable"):
        if len(scores) == k and bounds[at] < scores[-1]:
            break
        own, vectors = blocks[at]
        found = vectors @ query
        keep = own != query_id
        if len(scores) == k:
            keep &= found >= scores[-1]
        scores, ids = np.concatenate([scores, found[keep]]), np.concatenate([ids, own[keep]])
        order = np.lexsort((ids, -scores))[:k]
        scores, ids = scores[order], ids[order]
    return zip(scores.tolist(), ids.tolist())


def _searched(k: int):
    def search(batches):
        def answers(queries, rows):
            if not queries or not rows:
                return
            width = max(len(vector) for _, vector in queries + rows)
            # Cut by place and not by id, so that scattered ids fill their blocks too.
            ends = range(BLOCK, len(rows), BLOCK)
            ids, vectors = np.array([i for i, _ in rows], np.int64), _matrix([v for _, v in rows], width)
            blocks = list(zip(np.split(ids, ends), np.split(vectors, ends)))
            most, least = np.array([v.max(axis=0) for _, v in blocks]), np.array([v.min(axis=0) for _, v in blocks])
            asked = _matrix([v for _, v in queries], width)
            bounds = np.maximum(asked, 0) @ most.T + np.minimum(asked, 0) @ least.T
            for (query_id, _), query, bound in zip(queries, asked, bounds):
                for score, vec_id in best(query, query_id, k, blocks, bound):
                    yield query_id, vec_id, score

        def rows():
            cell, queries, held = None, [], []
            for batch in batches:
                vectors = batch.column("vector")
                ends, values = vectors.offsets.to_numpy(), vectors.values.to_numpy()
                for i, (group, asking, asks, vec_id) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("group", "asking", "asks", "vec_id")))):
                    if (group, asking) != cell:
                        yield from answers(queries, held)
                        cell, queries, held = (group, asking), [], []
                    (queries if asks else held).append((vec_id, values[ends[i] : ends[i + 1]]))
            yield from answers(queries, held)

        yield from batches_of(rows(), _HITS)

    return search


def top_k(vectors: DataFrame, queries: Column, k: int = 10, scale: int = 1024, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of every query's k best vectors.

    Queries are the rows for which ``queries`` holds; each is held against all
    rows but those with its own id. Components are multiplied by ``scale`` and
    rounded down first. Ties go to the smaller id. Vectors that are null or
    have null or non-finite components take no part, nor do rows with a null
    id. Shorter vectors count as filled up with zeros. If an id is repeated,
    its smallest vector asks, and all its rows can be found. An empty table
    gives no rows.
    """
    usable = vectors.select(F.col(id_col).cast("long").alias("vec_id"), quantized(F.col(vector_col), scale).alias("vector"), queries.alias("asks")).filter("vec_id is not null and vector is not null")
    asking = usable.filter("asks").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    n, asked = vectors.count(), asking.count()
    groups, chunks = max(GROUPS, -(-n // (BLOCK * GROUP_BLOCKS))), max(1, -(-asked // QUERIES))
    # Neighbouring ids stay together; ids with regular gaps are spread over all groups nevertheless.
    group = F.pmod(F.xxhash64(F.floor(F.col("vec_id") / BLOCK)), F.lit(groups)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    rows = usable.select(group.alias("group"), every(chunks).alias("asking"), F.lit(False).alias("asks"), "vec_id", "vector")
    sent = asking.select(every(groups).alias("group"), F.pmod(F.xxhash64("vec_id"), F.lit(chunks)).cast("int").alias("asking"), F.lit(True).alias("asks"), "vec_id", "vector")
    cells = sent.unionByName(rows).repartition("group", "asking").sortWithinPartitions("group", "asking", "vec_id")
    hits = cells.mapInArrow(_searched(k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return hits.withColumn("rank", rank.cast("int")).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
