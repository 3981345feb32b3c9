"""Exact search for the vectors with the largest inner products.

The vectors are cut into shards, each with a KD-tree: median splits along the
widest side, and tight bounding boxes. A box bounds the inner product of a query
with all vectors in it. The search opens the most promising box first and stops
when none can still beat the k-th best score, which goes on to the next shard of
the task. Queries are sent to the shards in blocks of bounded size.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from tallykit.llm.common import pick, store
from tallykit.session import new_run_dir


class Tree:
    """KD-tree over the rows of ``vectors``; children of node n are ``below[n]``, leaves hold a range of rows."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, vectors: np.ndarray, leaf: int = 128):
        order, self.below, self.span, low, high = np.arange(len(ids)), [], [], [], []
        waiting = [(0, len(ids), None)]
        while waiting:
            start, end, parent = waiting.pop()
            part = vectors[order[start:end]]
            node = len(self.span)
            self.span.append((start, end))
            self.below.append([])
            if parent is not None:
                self.below[parent].append(node)
            low.append(part.min(axis=0))
            high.append(part.max(axis=0))
            wide = high[-1] - low[-1]
            if end - start > leaf and wide.size and wide.max() > 0:
                middle = (end - start) // 2
                order[start:end] = order[start:end][np.argpartition(part[:, wide.argmax()], middle)]
                waiting += [(start, start + middle, node), (start + middle, end, node)]
        self.low, self.high = np.array(low), np.array(high)
        self.ids, self.rows, self.vectors = ids[order], rows[order], vectors[order]

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """For each query and node, no less than the inner product with any vector in the node's box."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T


class Best:
    """The k best (score, id) of one query, ties to the smaller id."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids, self.last = k, np.empty(0), np.empty(0, np.int64), -np.inf

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        near = scores >= self.last
        if near.any():
            scores, ids = np.concatenate([self.scores, scores[near]]), np.concatenate([self.ids, ids[near]])
            best = np.lexsort((ids, -scores))[:self.k]
            self.scores, self.ids = scores[best], ids[best]
            if len(best) == self.k:
                self.last = self.scores[-1]


def search(tree: Tree, query: np.ndarray, row: int, bounds: np.ndarray, best: Best) -> None:
    """Visit boxes in order of their bounds until none can reach the k-th best score."""
    heap = [(-bounds[0], 0)]
    while heap:
        bound, node = heapq.heappop(heap)
        if -bound < best.last:
            return
        if tree.below[node]:
            for child in tree.below[node]:
                heapq.heappush(heap, (-bounds[child], child))
        else:
            part = slice(*tree.span[node])
            other = tree.rows[part] != row
            best.add((tree.vectors[part] @ query)[other], tree.ids[part][other])


def trees(vectors: DataFrame) -> DataFrame:
    """KD-trees over (id, row, vector), one for each batch of rows and vector length, as (length, tree)."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.array([len(v) for v in batch.column(2)])
            for length in np.unique(lengths):
                held = batch.filter(pa.array(lengths == length))
                values = held.column(2).flatten().to_numpy().reshape(held.num_rows, length)
                tree = Tree(held.column(0).to_numpy(), held.column(1).to_numpy(), values)
                yield pa.RecordBatch.from_arrays([pa.array([length], pa.int32()), pa.array([pickle.dumps(tree)], pa.binary())],
                                                 names=["length", "tree"])

    return vectors.mapInArrow(build, "length int, tree binary")


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64, id_col: str = "vec_id",
          vector_col: str = "embedding", block_numbers: int = 1 << 20) -> DataFrame:
    """The k vectors with the largest inner product for each query: query_id, rank, vec_id, score.

    Components x count as floor(scale * x). ``is_query`` selects queries by the
    column ``id``; each is compared with every row but its own, so a repeated
    row finds its copies. Vectors that are null or hold null or non-finite
    components take no part, and vectors meet only others of their length.
    Scores are exact up to 2**53. A block of queries has at most
    ``block_numbers`` components, and its results are written before the next.
    """
    spark = vectors.sparkSession
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("vector", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    numbers = store(pick(vectors, id=id_col, vector=vector_col).filter(F.col("vector").isNotNull() & F.col("id").isNotNull() & finite)
                    .select(F.col("id").cast("long").alias("id"), F.monotonically_increasing_id().alias("row"), whole.alias("vector")), "vectors")
    shards = store(trees(numbers), "trees")
    queries = numbers.filter(is_query)
    longest = queries.agg(F.max(F.size("vector"))).first()[0] or 1
    folder = new_run_dir(spark, "top-k")
    schema = "query_row long, query_id long, vec_id long, score long"
    empty = spark.createDataFrame([], schema)
    empty.write.parquet(f"{folder}/block=-1")
    for number, block in enumerate(batched(queries.toLocalIterator(), max(1, block_numbers // longest))):
        asked: dict[int, list] = {}
        for q in block:
            asked.setdefault(len(q.vector), []).append((q.row, q.id, np.array(q.vector)))
        sent = spark.sparkContext.broadcast(asked)

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = {row: Best(k) for group in sent.value.values() for row, _, _ in group}
            for batch in batches:
                for length, data in zip(*batch.columns):
                    group = sent.value.get(length.as_py())
                    if group:
                        tree = pickle.loads(data.as_py())
                        bounds = tree.bounds(np.array([vector for _, _, vector in group]))
                        for (row, _, vector), bound in zip(group, bounds):
                            search(tree, vector, row, bound, best[row])
            for group in sent.value.values():
                for row, query, _ in group:
                    count = len(best[row].ids)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(count, row)), pa.array(np.full(count, query)), pa.array(best[row].ids),
                         pa.array(best[row].scores.astype(np.int64))], names=["query_row", "query_id", "vec_id", "score"])

        ranked = shards.mapInArrow(find, schema).withColumn("rank", F.row_number().over(
            Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")))
        ranked.filter(F.col("rank") <= k).write.parquet(f"{folder}/block={number}")
        sent.unpersist()
    return spark.read.schema(f"{schema}, rank int").parquet(*[f"{folder}/block=*"]).select("query_id", "rank", "vec_id", "score")
