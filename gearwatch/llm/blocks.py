"""Nearest-neighbour search in blocks: packed query blocks meet packed blocks of vectors, and each task keeps the best few."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gearwatch.session import ship_package

BLOCK = "part int, ids binary, rows binary"
#: Takes a block's rows and returns what scores one vector against them.
Score = Callable[[np.ndarray], Callable[[np.ndarray], np.ndarray]]


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` of the rows that can be compared: not null, not empty, all components finite.

    Components are doubles from here on."""
    own = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return own.where(F.col("id").isNotNull() & (F.size("vector") > 0) & finite)


def matrix(batch: pa.RecordBatch, column: int) -> np.ndarray:
    """The list column of a batch as a matrix; all lists are equally long."""
    values = batch.column(column).flatten().to_numpy(zero_copy_only=False)
    return values.reshape(batch.num_rows, -1)


def packed(vectors: DataFrame, rows: int) -> DataFrame:
    """Blocks of at most ``rows`` vectors of one ``part``, sorted by id, from (part, id, vector).

    Vectors of different length never share a block."""
    ship_package(vectors.sparkSession)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.table({"part": batch.column(0), "id": batch.column(1), "vector": batch.column(2), "size": batch.column(2).value_lengths()})
            table = table.sort_by([("part", "ascending"), ("size", "ascending"), ("id", "ascending")]).combine_chunks()
            keys = np.stack([table["part"].to_numpy(), table["size"].to_numpy()])
            starts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1), table.num_rows]
            for first, end in zip(starts, starts[1:]):
                for at in range(first, end, rows):
                    own = table.slice(at, min(rows, end - at))
                    values = own["vector"].combine_chunks().flatten().to_numpy()
                    yield pa.RecordBatch.from_pydict({"part": pa.array([own["part"][0].as_py()], pa.int32()), "ids": [own["id"].to_numpy().tobytes()], "rows": [values.tobytes()]})

    return vectors.select(F.col("part").cast("int").alias("part"), "id", "vector").repartition("part").mapInArrow(pack, BLOCK)


def best_rows(scores: np.ndarray, ids: np.ndarray, own: int, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, not in order, ties to the smaller id; ``ids`` ascend, ``own`` is left out."""
    at = np.searchsorted(ids, own)
    kept = np.arange(len(ids))
    if at < len(ids) and ids[at] == own:
        kept = kept[ids != own]
        scores = scores[kept]
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        above = np.flatnonzero(scores > least)
        return kept[np.concatenate([above, np.flatnonzero(scores == least)[: k - len(above)]])]
    return kept


def search(queries: DataFrame, blocks: DataFrame, score: Score, k: int, kind: str) -> DataFrame:
    """The ``k`` best vectors for each query: (query_id, rank, vec_id, score), ties to the smaller vec_id.

    ``queries`` and ``blocks`` are packed blocks that meet where their parts are equal.  ``score`` takes a
    block's rows and returns what scores a query against them.  ``kind`` is the score's SQL type.  A query never finds its own id."""
    dtype = np.dtype({"long": np.int64, "double": np.float64}[kind])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query_ids, query_rows, ids, rows in zip(*(column.to_pylist() for column in batch.columns)):
                query_ids, ids = np.frombuffer(query_ids, np.int64), np.frombuffer(ids, np.int64)
                asked = np.frombuffer(query_rows).reshape(len(query_ids), -1)
                held = np.frombuffer(rows).reshape(len(ids), -1)
                if asked.shape[1] != held.shape[1]:
                    continue
                scores_of = score(held)
                found = []
                for query, vector in zip(query_ids, asked):
                    scores = scores_of(vector)
                    at = best_rows(scores, ids, query, k)
                    found.append((np.full(len(at), query), ids[at], scores[at].astype(dtype)))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(column)) for column in zip(*found)], ["query_id", "vec_id", "score"])

    asked = queries.select("part", F.col("ids").alias("query_ids"), F.col("rows").alias("query_rows"))
    pairs = asked.join(blocks, "part").select("query_ids", "query_rows", "ids", "rows")
    found = pairs.mapInArrow(compare, f"query_id long, vec_id long, score {kind}")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
