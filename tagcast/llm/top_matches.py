"""Exact top-k search by inner product: tiles of integer vectors against a block of queries.

Each task multiplies its vectors by the block tile after tile, keeps the best
few per query and merges them as it goes; Spark merges the tasks' lists.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagcast.session import stage_table

# Queries multiplied in one pass over the vectors; they are held by the driver and every task.
BLOCK_QUERIES = 8192
TILE_ROWS = 4096
MATCHES = "query_id long, vec_id long, score long"


def scaled_vector(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of every component; null if any component is null or not finite."""
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _by_length(ids: pa.Array, vectors: pa.Array):
    """(ids, matrix) for each vector length; ids ascend."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        rows = rows[np.argsort(ids.take(rows).to_numpy(), kind="stable")]
        yield int(length), ids.take(rows).to_numpy(), vectors.take(rows).flatten().to_numpy().reshape(len(rows), length)


def _products(queries: np.ndarray, tile: np.ndarray) -> np.ndarray:
    """Exact integer products: floating point is used only where it loses nothing."""
    limit = float(np.abs(queries).max()) * float(np.abs(tile).max()) * queries.shape[1]
    if limit < 2.0 ** 53:
        return (queries.astype(np.float64) @ tile.astype(np.float64).T).astype(np.int64)
    return queries @ tile.T


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores; ``ids`` break ties."""
    if len(scores) > k:
        places = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((ids[places], -scores[places]))[:k]]


def _search(vectors: DataFrame, block: pa.Table, k: int) -> DataFrame:
    blocks = {length: (ids, matrix) for length, ids, matrix
              in _by_length(block["vec_id"].combine_chunks(), block["vector"].combine_chunks())}

    def search(batches):
        kept = {length: [(ids[:0], matrix[:0, 0])] * len(ids) for length, (ids, matrix) in blocks.items()}
        for batch in batches:
            for first in range(0, batch.num_rows, TILE_ROWS):
                part = batch.slice(first, TILE_ROWS)
                for length, ids, tile in _by_length(part.column("vec_id"), part.column("vector")):
                    if length not in blocks:
                        continue
                    for row, (query, scores) in enumerate(zip(blocks[length][0], _products(blocks[length][1], tile))):
                        other = ids != query
                        best = _best(ids[other], scores[other], k)
                        old_ids, old_scores = kept[length][row]
                        all_ids = np.concatenate([old_ids, ids[other][best]])
                        all_scores = np.concatenate([old_scores, scores[other][best]])
                        best = _best(all_ids, all_scores, k)
                        kept[length][row] = all_ids[best], all_scores[best]
        for length, lists in kept.items():
            sizes = [len(ids) for ids, _ in lists]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(blocks[length][0], sizes)), pa.array(np.concatenate([ids for ids, _ in lists])),
                 pa.array(np.concatenate([scores for _, scores in lists]))], names=["query_id", "vec_id", "score"])

    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (vectors.mapInArrow(search, MATCHES).withColumn("rank", F.row_number().over(best_first))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def top_matches(vectors: DataFrame, is_query: Column, k: int, block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """The ``k`` best other vectors for every vector where ``is_query``, ties to the smaller id.

    ``vectors`` has ``vec_id`` and ``vector`` (array of long); only vectors of
    one length are compared. Null ids and null or empty vectors take no part.
    Of rows that share an id, the greatest vector stands for it. Queries pass
    through the driver in blocks of about ``block_queries``; with more than
    one block, each block's result is stored before the next begins.
    """
    usable = stage_table(vectors.where(F.col("vec_id").isNotNull() & (F.size("vector") > 0)).groupBy("vec_id")
                         .agg(F.max("vector").alias("vector")), "vectors")
    queries = usable.where(is_query)
    blocks = -(-queries.count() // block_queries) or 1
    found = []
    for number in range(blocks):
        block = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number)
        result = _search(usable, block.toArrow(), k)
        found.append(stage_table(result, "matches") if blocks > 1 else result)
    whole = found[0]
    for part in found[1:]:
        whole = whole.unionByName(part)
    return whole
