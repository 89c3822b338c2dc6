"""Exact top-k search by inner product: every vector is scored, one term at a time."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearwatch.llm import blocks


def accumulate(rows: np.ndarray):
    """Scores one query against a block's rows from posting lists.

    A term's postings are the rows where it is not zero.  Each term of a query adds its weighted postings to a dense
    array of scores.  A term that most rows hold keeps its whole column instead of positions."""
    postings = []
    for column in rows.T:
        held = np.flatnonzero(column)
        postings.append((slice(None), column.copy()) if 2 * len(held) > len(column) else (held, column[held]))

    def scores(query: np.ndarray) -> np.ndarray:
        total = np.zeros(len(rows))
        for term in np.flatnonzero(query):
            where, values = postings[term]
            total[where] += query[term] * values
        return total

    return scores


def top_k(vectors: DataFrame, is_query, k: int = 5, rows_per_part: int = 10_000, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Each query's ``k`` highest inner products with the other rows: (query_id, rank, vec_id, score).

    Components must be whole numbers; scores are exact while they stay below 2**53.  Ties go to the smaller id.
    ``is_query`` is a condition on the column ``id``.  Vectors that are null, empty or hold null or non-finite
    components take no part; vectors of different length are never compared.  Repeated rows count as often as they
    occur.  The vectors are dealt into parts of about ``rows_per_part``, and each query visits every part."""
    own = blocks.usable(vectors, id_col, vector_col)
    parts = max(1, -(-own.count() // rows_per_part))
    held = own.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)))
    asked = own.where(is_query).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return blocks.search(blocks.packed(asked, 1024), blocks.packed(held, 16_384), accumulate, k, "long")
