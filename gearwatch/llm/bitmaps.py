"""A fixed-size filter of 64-bit hashes that is small enough for every executor.

Its bits are addressed by the first bits of a hash.  Tasks build it slice by slice, each for the hashes that start
alike.  More entries than it was made for raise its share of false positives, but never its size."""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame

#: The filter has 2^28 bits, which are 32 MB.
BITS = 28


def slice_bits(slices: int) -> int:
    """Address bits within each of so many slices, a power of two."""
    return BITS - (slices.bit_length() - 1)


def packed(bits: np.ndarray) -> bytes:
    """One slice's bits as ``gathered`` takes them."""
    return np.packbits(bits, bitorder="little").tobytes()


def gathered(parts: DataFrame, slices: int) -> Broadcast:
    """Send the filter made of (slice, bits) rows to all executors; slices without a row are empty."""
    width = (1 << slice_bits(slices)) // 8
    whole = bytearray(width * slices)
    for row in parts.select("slice", "bits").toLocalIterator():
        whole[row["slice"] * width:(row["slice"] + 1) * width] = row["bits"]
    return parts.sparkSession.sparkContext.broadcast(bytes(whole))


def held(whole: bytes, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash's bit is set."""
    place = hashes >> np.uint64(64 - BITS)
    bytes_ = np.frombuffer(whole, np.uint8)[(place >> np.uint64(3)).astype(np.int64)]
    return (bytes_ >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
