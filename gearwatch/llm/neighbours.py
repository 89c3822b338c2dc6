"""Approximate nearest neighbours by learned partitions.

A neighbour graph over a bounded sample is cut into parts of equal size with few edges between them.  A small softmax
classifier learns the parts, files every vector under its most probable one, and sends each query to several."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearwatch.llm import blocks
from gearwatch.llm.tables import stored
from gearwatch.session import ship_package


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; the largest component is scaled first, so that huge and tiny vectors stay finite."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def neighbour_graph(rows: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` nearest other rows of each row by cosine, as positions."""
    k = min(k, len(rows) - 1)
    out = np.empty((len(rows), k), int)
    for at in range(0, len(rows), 512):
        near = -(rows[at:at + 512] @ rows.T)
        near[np.arange(len(near)), np.arange(at, at + len(near))] = 2
        out[at:at + 512] = np.argpartition(near, k - 1, axis=1)[:, :k]
    return out


def balanced_parts(rows: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 10) -> np.ndarray:
    """A part for each row, all parts about equally large, with most graph edges inside parts.

    Starts from halving at the median along the direction of most variance.  Then each round lets the rows choose the
    part that holds most of their neighbours, the surest rows first, as long as it has room."""
    part = np.zeros(len(rows), int)
    for _ in range(int(np.log2(parts))):
        for p in range(part.max() + 1):
            own = np.flatnonzero(part == p)
            centred = rows[own] - rows[own].mean(axis=0)
            along = centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1]
            part[own] = 2 * p + (np.argsort(np.argsort(along)) >= len(own) / 2)
    room = int(np.ceil(1.1 * len(rows) / parts))
    for _ in range(rounds):
        votes = np.zeros((len(rows), parts))
        np.add.at(votes, (np.repeat(np.arange(len(rows)), graph.shape[1]), part[graph].ravel()), 1)
        np.add.at(votes, (graph.ravel(), np.repeat(part, graph.shape[1])), 1)
        votes[np.arange(len(rows)), part] += 0.5
        chosen, free = np.full(len(rows), -1), np.full(parts, room)
        for row in np.argsort(-votes.max(axis=1), kind="stable"):
            p = np.argmax(np.where(free > 0, votes[row], -1))
            chosen[row] = p
            free[p] -= 1
        if (chosen == part).all():
            break
        part = chosen
    return part


def fit_classifier(rows: np.ndarray, part: np.ndarray, parts: int, steps: int = 300, rate: float = 5.0) -> np.ndarray:
    """Weights of a softmax classifier, with the bias in the last row, by gradient descent with momentum."""
    inputs = np.hstack([rows, np.ones((len(rows), 1))])
    weights, speed, target = np.zeros((inputs.shape[1], parts)), 0, np.eye(parts)[part]
    for _ in range(steps):
        speed = 0.9 * speed - rate / len(rows) * inputs.T @ (softmax(inputs @ weights) - target)
        weights += 0.1 * speed
    return weights


def softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


def learn_partitions(vectors: DataFrame, parts: int, sample: int, graph_neighbours: int = 10) -> np.ndarray | None:
    """Classifier weights from ``sample`` vectors at most, picked by a hash of their ids; None without vectors."""
    rows = vectors.orderBy(F.xxhash64("id"), "id").limit(sample).select("vector").toPandas()["vector"]
    if not len(rows):
        return None
    rows = unit(np.stack([row for row in rows if len(row) == len(rows.iloc[0])]))
    if len(rows) <= 4 * parts:
        return np.zeros((rows.shape[1] + 1, 1))
    part = balanced_parts(rows, neighbour_graph(rows, graph_neighbours), parts)
    return fit_classifier(rows, part, parts)


def routed(vectors: DataFrame, weights: np.ndarray, probes: int) -> DataFrame:
    """``id``, ``vector`` and ``parts``: each vector's ``probes`` most probable parts, the first one first."""
    ship_package(vectors.sparkSession)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size in np.unique(batch.column(1).value_lengths().to_numpy()):
                own = batch.filter(pa.array(batch.column(1).value_lengths().to_numpy() == size))
                if size + 1 == len(weights):
                    scores = unit(blocks.matrix(own, 1)) @ weights[:-1] + weights[-1]
                else:  # vectors of another length meet in the first parts
                    scores = np.tile(-np.arange(weights.shape[1], dtype=float), (own.num_rows, 1))
                best = np.argsort(-scores, axis=1, kind="stable")[:, :probes].astype(np.int32)
                yield pa.RecordBatch.from_arrays([own.column(0), own.column(1), pa.array(list(best), pa.list_(pa.int32()))], ["id", "vector", "parts"])

    return vectors.mapInArrow(route, "id long, vector array<double>, parts array<int>")


def cosine(rows: np.ndarray):
    """Scores one vector against a block's rows; the sums run in the same order for every row, so that copies tie."""
    scale = np.abs(rows).max(axis=1)
    columns = np.ascontiguousarray((rows / scale[:, None]).T)
    lengths = np.sqrt(sum(column * column for column in columns))

    def scores(vector: np.ndarray) -> np.ndarray:
        vector = vector / np.abs(vector).max()
        return sum(x * column for x, column in zip(vector, columns)) / (lengths * np.sqrt(sum(x * x for x in vector)))

    return scores


def nearest(vectors: DataFrame, is_query, k: int = 5, parts: int = 16, probes: int = 13, sample: int = 8192, rows_per_part: int = 10_000,
            id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest found for each query by cosine: (query_id, rank, vec_id, score), ties to the smaller id.

    ``is_query`` is a condition on the column ``id``.  Every usable vector is filed; only the classifier is fitted on a
    ``sample``.  Vectors that are null, empty, zero or hold null or non-finite components take no part.  Large parts
    are split, so that no task holds more than about ``rows_per_part`` vectors.  A query whose parts hold too few
    vectors is sent to all of them.  Repeated rows count as often as they occur."""
    own = stored(blocks.usable(vectors, id_col, vector_col).where(F.exists("vector", lambda x: x != 0)).repartition("id"))
    weights = learn_partitions(own, parts, sample)
    if weights is None:
        return own.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    filed = stored(routed(own, weights, weights.shape[1]))
    sizes = {row["part"]: row["count"] for row in filed.groupBy(F.col("parts")[0].alias("part")).count().collect()}
    share = {p: -(-n // rows_per_part) for p, n in sizes.items()}
    first, total = {}, 0
    for p in sorted(share):
        first[p], total = total, total + share[p]
    spread = F.create_map(*(F.lit(x) for p in share for x in (p, first[p])))
    shares = F.create_map(*(F.lit(x) for p in share for x in (p, share[p])))
    counts = F.create_map(*(F.lit(x) for p in share for x in (p, sizes[p])))
    home = F.col("parts")[0]
    held = filed.select((spread[home] + F.pmod(F.xxhash64("id"), shares[home])).cast("int").alias("part"), "id", "vector")
    likely = F.slice("parts", 1, probes)
    enough = F.aggregate(likely, F.lit(0).cast("long"), lambda n, p: n + F.coalesce(counts[p], F.lit(0))) > k
    visited = F.filter(F.when(enough, likely).otherwise(F.col("parts")), lambda p: shares[p].isNotNull())
    split = F.flatten(F.transform(visited, lambda p: F.sequence(spread[p], spread[p] + shares[p] - 1)))
    asked = filed.where(is_query).select(F.explode(split).alias("part"), "id", "vector")
    return blocks.search(blocks.packed(asked, 1024), blocks.packed(held, 16_384), cosine, k, "double")
