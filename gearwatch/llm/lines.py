"""Lines that repeat across documents, found with two Bloom filters.

Most lines occur once and never leave their task: only their hashes do.  One filter holds the hashes seen so far, the
other those seen again.  Lines that the second filter holds are suspects.  They alone are grouped by their whole text,
which settles whether they repeat and which document keeps them."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearwatch.llm import bitmaps
from gearwatch.llm.tables import stored
from gearwatch.session import ship_package

WHITE = " \t\n\x0b\x0c\r"
#: Both filters are cut into so many slices by the first bits of a hash; tasks share the slices.
SLICES = 4096
#: Address bits within a slice of the first filter, which has 2^36 bits in all and never leaves the tasks.
SLICE_BITS = 24


def line_keys(text: str, least_chars: int) -> list[bytes | None]:
    """What each line of a text is compared by; None for lines that are too short to count."""
    stripped = (line.strip(WHITE) for line in text.split("\n"))
    return [line.encode().lower() if len(line) >= least_chars else None for line in stripped]


def hashed(keys: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))


def suspect_filter(docs: DataFrame, least_chars: int):
    """The second filter, for all executors: the hashes of lines that seem to be in several documents."""

    def sight(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners: dict[bytes, int | None] = {}
            for doc, text in zip(*(column.to_pylist() for column in batch.columns)):
                for key in set(line_keys(text, least_chars)) - {None}:
                    if owners.setdefault(key, doc) != doc:
                        owners[key] = None
            hashes = hashed(list(owners))
            order = np.argsort(hashes)
            slices = (hashes[order] >> np.uint64(64 - SLICES.bit_length() + 1)).astype(np.int32)
            places = (hashes[order] << np.uint64(SLICES.bit_length() - 1) >> np.uint64(64 - SLICE_BITS)).astype(np.uint32)
            again = np.fromiter((owner is None for owner in owners.values()), bool, len(owners))[order]
            starts = np.flatnonzero(np.diff(slices, prepend=-1))
            ends = [*starts[1:], len(slices)]
            yield pa.RecordBatch.from_arrays([
                pa.array(slices[starts]), pa.array([places[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
                pa.array([places[a:b][again[a:b]].tobytes() for a, b in zip(starts, ends)], pa.binary())], ["slice", "places", "again"])

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        # A place of the first filter is set if it holds the current slice's number, so no slice has to clear it.
        once = np.zeros(1 << SLICE_BITS, np.uint16)
        coarse = SLICE_BITS - bitmaps.slice_bits(SLICES)
        for number, own in groupby(rows, lambda row: row[0].as_py()):
            twice = np.zeros(1 << bitmaps.slice_bits(SLICES), bool)
            for _, places, again in own:
                places = np.frombuffer(places.as_py(), np.uint32)
                twice[places[once[places] == number + 1] >> coarse] = True
                twice[np.frombuffer(again.as_py(), np.uint32) >> coarse] = True
                once[places] = number + 1
            if twice.any():
                yield pa.RecordBatch.from_pydict({"slice": pa.array([number], pa.int32()), "bits": [bitmaps.packed(twice)]})

    sights = docs.mapInArrow(sight, "slice int, places binary, again binary")
    return bitmaps.gathered(sights.repartition("slice").sortWithinPartitions("slice").mapInArrow(fold, "slice int, bits binary"), SLICES)


def without_repeated_lines(docs: DataFrame, least_chars: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document without the lines that a document with a smaller id holds: (``id_col``, n_lines, n_dropped, kept).

    Lines are compared without white space at their ends and with A-Z in lower case.  Lines of fewer than
    ``least_chars`` characters always stay.  A line that repeats within its first document stays there each time.  A null
    text counts as one empty line.  Rows that repeat an id count as one document and all come out; a row without an id
    keeps its lines and takes none from others.  Other columns are ignored."""
    ship_package(docs.sparkSession)
    own = docs.select(F.col(id_col).cast("long").alias("doc"), F.coalesce(text_col, F.lit("")).alias("text"))
    known = own.where("doc is not null")
    twice = suspect_filter(known, least_chars)

    def suspect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            holders: dict[bytes, list[int]] = {}
            for doc, text in zip(*(column.to_pylist() for column in batch.columns)):
                keys = list(set(line_keys(text, least_chars)) - {None})
                for n in np.flatnonzero(bitmaps.held(twice.value, hashed(keys))):
                    holders.setdefault(keys[n], []).append(doc)
            yield pa.RecordBatch.from_arrays([pa.array(list(holders), pa.binary()), pa.array(list(holders.values()), pa.list_(pa.int64()))], ["key", "docs"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, dropped = batch.columns
            rows = []
            for text, keys in zip(texts.to_pylist(), dropped.to_pylist()):
                lines = text.split("\n")
                gone = set(keys or ())
                kept = [line for line, key in zip(lines, line_keys(text, least_chars)) if key not in gone] if gone else lines
                rows.append((len(lines), len(lines) - len(kept), "\n".join(kept)))
            numbers, counts, kept = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([ids, pa.array(numbers, pa.int64()), pa.array(counts, pa.int64()), pa.array(kept, pa.string())], [id_col, "n_lines", "n_dropped", "kept"])

    suspects = stored(known.mapInArrow(suspect, "key binary, docs array<long>"))
    ends = suspects.groupBy("key").agg(F.min(F.array_min("docs")).alias("keeper"), F.max(F.array_max("docs")).alias("last"))
    repeats = suspects.join(ends.where("keeper < last").select("key", "keeper"), "key").select("key", "keeper", F.explode("docs").alias("doc"))
    drops = repeats.where("doc != keeper").groupBy("doc").agg(F.collect_set("key").alias("keys"))
    return own.join(drops, "doc", "left").select("doc", "text", "keys").mapInArrow(cut, f"`{id_col}` long, n_lines long, n_dropped long, kept string")
