"""Passages that repeat across documents, found by MinHash banding of short paragraphs.

Passages also sit in the middle of lines, so line ends don't say where to look.  A paragraph is a run of words whose
start depends only on the words near it.  Short paragraphs are so dense that two documents that share any 50 words also
share a whole one.  A changed word costs a short paragraph too much of its similarity; long ones stay above 80 % with
one, and are so dense that any 57 words hold a whole one."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearwatch.llm import links
from gearwatch.llm.shingles import mixed, shingle_runs, similar
from gearwatch.llm.tables import stored
from gearwatch.session import ship_package

#: Words of a shingle.
SHINGLE = 5
#: Words of a short and a long paragraph; each starts at the smallest of so many neighbouring shingles.
KINDS = [(30, 20), (50, 8)]
#: Two paragraphs of similarity s share one of their band keys with probability 1 - (1 - s^ROWS)^BANDS: 98 % at 0.8.
BANDS, ROWS = 4, 2
WHITE = np.isin(np.arange(256), [32, *range(9, 14)])


def window_minima(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of each ``size`` neighbours along the last axis; the width doubles from step to step."""
    width = 1
    while 2 * width <= size:
        values = np.minimum(values[..., :-width], values[..., width:])
        width *= 2
    rest = size - width
    return np.minimum(values[..., : values.shape[-1] - rest], values[..., rest:])


def parities(runs: np.ndarray, at: np.ndarray, inside: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of distinct shingles and one-word parity sketch of the ``inside`` shingles from each place in ``at`` on."""
    flips = np.bitwise_xor.accumulate(np.concatenate([np.zeros(1, np.uint64), np.uint64(1) << (runs % np.uint64(64))]))
    sizes, sketches = np.full(len(at), inside), (flips[at + inside] ^ flips[at]).view(np.int64)
    order = np.argsort(runs, kind="stable")
    before = np.full(len(runs), -1)
    before[order[1:]] = np.where(runs[order[1:]] == runs[order[:-1]], order[:-1], -1)
    # A shingle that a paragraph holds twice counts once.
    for n in np.flatnonzero(sliding_window_view(before, inside)[at].max(axis=1) >= at):
        own = np.unique(runs[at[n]:at[n] + inside])
        sizes[n], sketches[n] = len(own), np.bitwise_xor.reduce(np.uint64(1) << (own % np.uint64(64))).view(np.int64)
    return sizes, sketches


def paragraphs(text: str, sketched: bool = True) -> tuple[np.ndarray, ...]:
    """Band keys (a row for each paragraph), digest, and first and last byte position of each paragraph of a text.

    If ``sketched``, their ``parities`` follow.

    A text that is shorter than a paragraph is one as a whole."""
    data = text.encode()
    runs = shingle_runs(data, SHINGLE)
    if not len(runs):
        return np.zeros((0, BANDS), np.int64), *(np.zeros(0, np.int64) for _ in range(5))
    white = np.concatenate([[True], WHITE[np.frombuffer(data, np.uint8)], [True]])
    starts, ends = np.flatnonzero(white[:-1] & ~white[1:]), np.flatnonzero(~white[:-1] & white[1:])
    hashes = np.stack([mixed(runs, seed) for seed in range(1, BANDS * ROWS + 1)])
    found = []
    for length, spacing in KINDS:
        if found and len(starts) <= KINDS[0][0]:
            break
        words = min(length, len(starts))
        inside = max(1, words - SHINGLE + 1)
        near = sliding_window_view(runs[: len(runs) - inside + 1], min(spacing, len(runs) - inside + 1))
        at = np.unique(near.argmin(axis=1) + np.arange(len(near)))
        keys = np.zeros((len(at), BANDS), np.uint64)
        for n, own in enumerate(window_minima(hashes, inside)[:, at]):
            band = n // ROWS
            keys[:, band] = mixed(keys[:, band] ^ own, length + band)
        digest = (sliding_window_view(runs, inside)[at] * mixed(np.arange(inside, dtype=np.uint64) * np.uint64(2))).sum(axis=1, dtype=np.uint64)
        found.append((keys.view(np.int64), mixed(digest).view(np.int64), starts[at], ends[at + words - 1], *(parities(runs, at, inside) if sketched else ())))
    return tuple(np.concatenate(column) for column in zip(*found))


def repeated_passages(docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each document that shares a passage with another one.

    Returns (``id_col``, n_passages, kept_in, n_removed, removed): the number of its repeated paragraphs, the documents
    that hold the first copy of them, and the byte spans to remove, which are those outside these documents.  Two
    paragraphs repeat each other when their five-word shingles have a Jaccard similarity of at least ``percent`` %, or
    when a chain of such paragraphs joins them.  Case is ignored.

    Texts that are null or have no word have no paragraph.  Rows that repeat an id count as one document."""
    ship_package(docs.sparkSession)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(paragraphs(text.as_py(), sketched=False)[0]) for text in batch.column(1)]
            key, doc = np.concatenate(found), np.repeat(batch.column(0).to_numpy(), [len(own) for own in found])
            order = np.lexsort((doc, key))
            key, doc = key[order], doc[order]
            same = key[1:] == key[:-1]
            new = np.concatenate([[True], ~same | (doc[1:] != doc[:-1])])[: len(key)]
            key, doc = key[new], doc[new]
            again = np.concatenate([[False], key[1:] == key[:-1], [False]])
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in (key, doc, (again[1:] | again[:-1])[: len(key)], again[: len(key)])], ["key", "doc", "shared", "again"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, shared in zip(*batch.columns):
                keys, *places = paragraphs(text.as_py())
                held = np.isin(keys, shared.values.to_numpy())
                some = held.any(axis=1)
                offsets = np.concatenate([[0], np.cumsum(held[some].sum(axis=1))]).astype(np.int32)
                listed = pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys[held]))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(some.sum(), doc.as_py())), *(pa.array(column[some]) for column in places), listed], ["doc", "digest", "start", "end", "size", "parity", "keys"])

    own = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text")).where("text is not null")
    # A key that an earlier document of the same task has is dealt out by document, which spreads common passages.
    dealt = own.mapInArrow(sketch, "key long, doc long, shared boolean, again boolean").withColumn("apart", F.when(F.col("again"), F.xxhash64("doc")).otherwise(F.lit(0)))
    over = "over (partition by key, apart)"
    marked = dealt.selectExpr("key", "doc", f"shared or min(doc) {over} < max(doc) {over} as shared")
    shared = marked.where("shared").groupBy("doc").agg(F.collect_list("key").alias("keys"))
    found = stored(own.join(shared, "doc").select("doc", "text", "keys").mapInArrow(cut, "doc long, digest long, start long, end long, size long, parity long, keys array<long>"))

    kinds = stored(found.groupBy("digest").agg(F.min(F.struct("doc", "start", "end")).alias("first"), F.max("doc").alias("last_doc"), F.count("*").alias("copies"),
                                                 *(F.any_value(c).alias(c) for c in ("size", "parity", "keys"))))
    banded = kinds.select("digest", "copies", "last_doc", F.col("first.doc").alias("first_doc"), F.explode("keys").alias("key"))
    # Where all paragraphs of a key have the same first and last document, exact copies already say all.
    varied = banded.groupBy("key").agg(F.max(F.struct("copies", "digest"))["digest"].alias("rep"), *(f(c).alias(f"{f.__name__}_{c}") for f in (F.min, F.max) for c in ("first_doc", "last_doc")))
    varied = varied.where("min_first_doc < max_first_doc or min_last_doc < max_last_doc").select("key", "rep")
    members = stored(banded.join(varied, "key").select("key", F.col("digest").alias("id"), "rep"))
    places = kinds.join(members.select(F.col("id").alias("digest")).distinct(), "digest").select(F.col("digest").alias("id"), "first.*")
    piece = F.expr("cast(substring(cast(text as binary), cast(start + 1 as int), cast(end - start as int)) as string)")
    texts = places.join(own, "doc").select("id", piece.alias("text"))
    sketches = kinds.select(F.col("digest").alias("id"), "size", F.col("parity").alias("parity0"), "first.*")
    # Paragraphs that overlap in one document are neighbours and don't repeat each other.
    apart = F.expr("x.doc != y.doc or x.end <= y.start or y.end <= x.start")
    groups = links.similar_groups(members, stored(texts), lambda a, b: similar(a, b, SHINGLE, percent), sketches, percent, allowed=apart)

    placed = stored(kinds.drop("size", "parity", "keys").join(groups.withColumnRenamed("id", "digest"), "digest", "left").withColumn("group", F.coalesce("group", "digest")))
    repeated = placed.groupBy("group").agg(F.min("first").alias("kept"), F.max("last_doc").alias("last_doc")).where("kept.doc < last_doc").select("group", "kept")
    marks = placed.join(repeated, "group").select("digest", "kept")
    spans = found.drop("size", "parity", "keys").join(marks, "digest").withColumn("first", F.col("doc") == F.col("kept.doc"))
    per_doc = spans.groupBy("doc").agg(F.count("*").alias("n_passages"), F.array_sort(F.collect_set("kept.doc")).alias("kept_in"),
                                       F.array_sort(F.collect_list(F.when(~F.col("first"), F.struct("start", "end")))).alias("spans"))
    joined = F.expr("""aggregate(spans, cast(array() as array<struct<start: bigint, end: bigint>>), (done, x) ->
        if(size(done) > 0 and x.start <= element_at(done, -1).end,
           concat(slice(done, 1, size(done) - 1), array(named_struct('start', element_at(done, -1).start, 'end', greatest(x.end, element_at(done, -1).end)))),
           concat(done, array(x))))""")
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return per_doc.withColumn("removed", joined).select(F.col("doc").alias(id_col), "n_passages", "kept_in", removed.alias("n_removed"), "removed")
