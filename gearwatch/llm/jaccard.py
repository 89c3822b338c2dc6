"""Similarity join on word shingles with parity sketches.

A parity sketch has a bit for each of some hash values, and each shingle flips one bit.  Two sketches differ in at most
as many bits as their sets have different shingles.  So if that difference is bounded by d, two uses follow:

* Cut a sketch that has a bit for each possible hash into blocks.  At most d blocks differ, so a document that fills
  more than d shares the others with each similar one: the join on equal blocks finds every similar pair.  A block's
  bits are stored as the XOR of the hashes of its set bits.
* Fold a sketch to about a bit per shingle.  A pair whose sketches differ in more than d bits is not similar, and its
  texts need not be compared."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from math import ceil, log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearwatch.llm import links
from gearwatch.llm.shingles import mixed, shingle_set, similar
from gearwatch.llm.tables import stored
from gearwatch.session import ship_package

#: Each size band ends at this many times the end of the one before.
BAND = 1.5
#: Texts that a task sketches at once.
ROWS_AT_ONCE = 256
#: 64-bit words of the short sketches that joins compare.
WORDS = 16
NAMES = ["key", "id", "rep", "size", "bits", "parity", "kinds", "digest"]


def band(size: int) -> int:
    return max(0, ceil(log(size) / log(BAND) - 1e-9))


def block_keys(shingles: np.ndarray, percent: int) -> tuple[np.ndarray, list[int], list[int]]:
    """Keys of a set's filled blocks in each size band where a similar set that is at least as large can lie.

    The number of blocks depends on the band alone.  If a set fills too few of them, it adds those of another seed,
    until it fills enough; then any two similar sets share a seed under which one of them does.  Band and seed are a
    key's kind.  The lists name the kinds, and how many keys of each the set shares with every similar one there."""
    keys, kinds, needs = [], [], []
    largest = len(shingles) * 100 // percent
    for level in range(band(len(shingles)), band(largest) + 1):
        most = int(BAND**level + 1e-6)
        apart = 2 * most * (100 - percent) // (100 + percent)
        blocks = apart + apart // 8 + 6
        for seed in count():
            own = shingles if not seed else np.sort(mixed(shingles, seed))
            place = (own >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)
            starts = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
            parity = np.bitwise_xor.reduceat(own, starts)
            kind = level * 4 + min(seed, 3)
            hashed = mixed(parity ^ mixed(place[starts] + np.uint64((level << 40) + (seed << 32))))
            keys.append(hashed & ~np.uint64(links.KINDS - 1) | np.uint64(kind))
            if seed <= 3:
                kinds.append(kind)
                needs.append(len(starts) - apart if seed < 3 else 0)
            if len(starts) > apart:
                break
    return np.concatenate(keys), kinds, needs


def bit_sketch(shingles: np.ndarray) -> bytes:
    """Parity of the shingles at each of 64 or more places, a power of two that is at least their number."""
    bits = max(64, 1 << (len(shingles) - 1).bit_length())
    return np.packbits(np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits) & 1).tobytes()


def sketches_apart(a: bytes, b: bytes) -> int:
    """Hamming distance of two bit sketches; the longer one is folded to the length of the other."""
    size = min(len(a), len(b))
    first, second = (np.bitwise_xor.reduce(np.frombuffer(own, np.uint8).reshape(-1, size), axis=0) for own in (a, b))
    return int(np.bitwise_count(first ^ second).sum())


def may_be_similar(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The (a, b, apart) pairs whose bit sketches allow a similarity of ``percent`` %; ``sketches`` is (id, size, bits)."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = (sketches_apart(x.as_py(), y.as_py()) <= most.as_py() for x, y, most in zip(*batch.columns[3:]))
            yield batch.select(["a", "b", "apart"]).filter(pa.array(near, pa.bool_()))

    both = pairs.join(sketches.toDF("a", "size_a", "bits_a"), "a").join(sketches.toDF("b", "size_b", "bits_b"), "b")
    most = F.expr(f"(size_a + size_b) * {100 - percent} div {100 + percent}")
    return both.select("a", "b", "apart", "bits_a", "bits_b", most.alias("most")).mapInArrow(keep, "a long, b long, apart int")


def equal_sets(digests: DataFrame) -> DataFrame:
    """(a, b) for each id ``b`` whose set a smaller id ``a`` has too, from (id, digest); ids with several sets are left out."""
    single = digests.groupBy("id").agg(F.min("digest").alias("digest"), F.max("digest").alias("other")).where("digest = other")
    first = single.groupBy("digest").agg(F.min("id").alias("a"), F.max("id").alias("last")).where("a < last")
    return single.join(first, "digest").where("a < id").select("a", F.col("id").alias("b"))


def similar_documents(docs: DataFrame, words: int = 4, percent: int = 85, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's number of distinct shingles and its group: (``id_col``, n_shingles, component_id).

    Documents are linked when 100 * shared shingles >= ``percent`` * all shingles of both; ``component_id`` is the
    smallest id that links lead to.  Null texts and texts without a word have no shingle and are linked with nothing.
    Rows that repeat an id and its text come out as often as they occur."""
    ship_package(docs.sparkSession)

    schema = "key long, id long, rep long, size long, bits binary, parity array<long>, kinds array<struct<kind: int, need: int>>, digest binary"
    kinds_type = pa.list_(pa.struct([("kind", pa.int32()), ("need", pa.int32())]))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                sets = [shingle_set(text.as_py(), words) for text in batch.column(1)]
                keys, kinds, needs = zip(*(block_keys(own, percent) if len(own) else (own, [], []) for own in sets))
                rows = links.combined(batch.column(0), np.concatenate(keys), np.repeat(np.arange(len(keys)), [len(own) for own in keys]))
                nothing = [pa.nulls(rows.num_rows, kind) for kind in (pa.int64(), pa.binary(), pa.list_(pa.int64()), kinds_type, pa.binary())]
                yield pa.RecordBatch.from_arrays([*rows.columns, *nothing], NAMES)
                ids, sizes = batch.column(0), pa.array([len(own) for own in sets], pa.int64())
                bits = pa.array([bit_sketch(own) if len(own) else None for own in sets], pa.binary())
                parity = pa.array([links.parity(own, WORDS) for own in sets], pa.list_(pa.int64()))
                needed = pa.array([[{"kind": k, "need": n} for k, n in zip(*both)] for both in zip(kinds, needs)], kinds_type)
                digest = pa.array([xxhash.xxh3_128_digest(own.tobytes()) for own in sets], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.nulls(len(ids), pa.int64()), ids, ids, sizes, bits, parity, needed, digest], NAMES)

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = stored(links.shared_keys(texts.mapInArrow(sketch, schema)))
    sizes = found.where("size is not null").select("id", "size")
    sketches = found.where("size > 0").select("id", "size", "bits", *(F.col("parity")[n].alias(f"parity{n}") for n in range(WORDS))).dropDuplicates(["id"])
    needed = found.where("size > 0").select("id", F.inline("kinds")).groupBy("id", "kind").agg(F.min("need").alias("need"))
    groups = links.similar_groups(found.where("size is null").select("key", "id", "rep"), texts, lambda a, b: similar(a, b, words, percent),
                                  sketches.drop("bits"), percent, needed, lambda pairs: may_be_similar(pairs, sketches.select("id", "size", "bits"), percent),
                                  copies=stored(equal_sets(found.where("size > 0").select("id", "digest"))))
    return sizes.join(groups, "id", "left").select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("group", "id").alias("component_id"))
