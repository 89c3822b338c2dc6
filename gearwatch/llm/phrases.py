"""Phrases whose words occur together more often than apart, mined in two passes.

The first pass finds every phrase that can be frequent.  Phrases are dealt out by hash, and each part keeps a
Misra-Gries summary with more counters than its share of all occurrences divided by the threshold, so that no frequent
phrase can fall out.  Summaries merge, so tasks send theirs and not their phrases.  The second pass counts those phrases
exactly."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gearwatch.llm import bitmaps
from gearwatch.llm.shingles import mixed
from gearwatch.llm.tables import stored
from gearwatch.session import ship_package

#: Phrases never cross these characters.
BREAKS = b".,;:!?\n\x0b\x0c\r"
AS_BREAK = bytes.maketrans(BREAKS, b"." * len(BREAKS))
MOST_WORDS = 4
#: Texts are handled in blocks of about so many bytes, cut at breaks.
BLOCK_BYTES = 8 << 20
#: Text bytes for each hash part, and the most parts there are.
PART_BYTES, MOST_PARTS = 1 << 20, 1 << 20
UNKNOWN = "und"


class Block:
    """The words of several texts, numbered; ``groups`` numbers each word's language."""

    def __init__(self, texts: list[tuple[str, bytes]]):
        numbers: dict[bytes, int] = {b".": 0}
        self.langs = list(dict.fromkeys(lang for lang, _ in texts))
        ids, groups = [], []
        for lang, data in texts:
            own = [numbers.setdefault(word, len(numbers)) for word in data.replace(b".", b" . ").split()]
            ids.append(np.array([*own, 0], np.int64))
            groups.append(np.full(len(own) + 1, self.langs.index(lang)))
        self.ids, self.groups = np.concatenate(ids), np.concatenate(groups)
        self.words = list(numbers)
        self.hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, self.words), np.uint64, len(self.words))

    def phrases(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each number of words: where phrases of so many start, and their hashes."""
        own = self.hashes[self.ids]
        seeds = np.fromiter((xxhash.xxh3_64_intdigest(lang) for lang in self.langs), np.uint64, len(self.langs))
        starts = np.flatnonzero(self.ids)
        total = seeds[self.groups[starts]]
        for size in range(1, MOST_WORDS + 1):
            total = mixed(total ^ own[starts + size - 1], size)
            yield size, starts, total
            whole = self.ids[starts + size] != 0
            starts, total = starts[whole], total[whole]


def blocks(batch: pa.RecordBatch) -> Iterator[Block]:
    """Blocks of a batch of (lang, text); long texts are cut at breaks, which no phrase crosses."""
    held, size = [], 0
    for lang, text in zip(*batch.columns):
        lang, data = lang.as_py(), text.as_py().encode().lower().translate(AS_BREAK)
        while data:
            end = len(data) if len(data) <= BLOCK_BYTES else data.rfind(b".", 0, BLOCK_BYTES) + 1 or data.find(b".") + 1 or len(data)
            held.append((lang, data[:end]))
            size, data = size + end, data[end:]
            if size >= BLOCK_BYTES:
                yield Block(held)
                held, size = [], 0
    if held:
        yield Block(held)


def summary(keys: np.ndarray, counts: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Merge counters into a Misra-Gries summary of at most ``capacity``; also returns what each counter lost at most."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    keys, counts = keys[starts], np.add.reduceat(counts, starts) if len(starts) else counts
    if len(keys) <= capacity:
        return keys, counts, 0
    lost = int(np.partition(counts, len(counts) - capacity - 1)[len(counts) - capacity - 1])
    return keys[counts > lost], counts[counts > lost] - lost, lost


def frequent_filter(texts: DataFrame, least: int):
    """A filter, for all executors, that holds the hash of each phrase with at least ``least`` occurrences."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = min(MOST_PARTS, 1 << max(4, (size // PART_BYTES).bit_length()))
    part_bits = np.uint64(parts.bit_length() - 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch):
                hashes, counts = np.unique(np.concatenate([own for _, _, own in block.phrases()]), return_counts=True)
                part = (hashes >> (np.uint64(64) - part_bits)).astype(np.int32)
                keys = (hashes << part_bits >> np.uint64(32)).astype(np.uint32)
                starts = np.flatnonzero(np.diff(part, prepend=-1))
                rows = []
                for a, b in zip(starts, [*starts[1:], len(part)]):
                    own, more = counts[a:b], counts[a:b] > 1
                    rows.append((part[a], keys[a:b][~more].tobytes(), keys[a:b][more].tobytes(), own[more].tobytes(), own.sum()))
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.int32(), *[pa.binary()] * 3, pa.int64()))] if rows
                                                 else [pa.array([], kind) for kind in (pa.int32(), *[pa.binary()] * 3, pa.int64())], ["part", "single", "repeated", "counts", "mass"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        for part, own in groupby(rows, lambda row: row[0].as_py()):
            keys, counts, lost, waiting, held = np.zeros(0, np.uint32), np.zeros(0, np.int64), 0, [], 0
            for _, single, repeated, times, mass in own:
                single, repeated = (np.frombuffer(column.as_py(), np.uint32) for column in (single, repeated))
                waiting.append((np.concatenate([single, repeated]), np.concatenate([np.ones(len(single), np.int64), np.frombuffer(times.as_py(), np.int64)])))
                held += len(waiting[-1][0])
                capacity = mass.as_py() // least + 1
                if held > max(capacity, 1 << 16):
                    keys, counts, less = summary(*(np.concatenate(column) for column in zip((keys, counts), *waiting)), capacity)
                    lost, waiting, held = lost + less, [], 0
            keys, counts, less = summary(*(np.concatenate(column) for column in zip((keys, counts), *waiting)), capacity)
            bits = np.zeros(1 << bitmaps.slice_bits(parts), bool)
            bits[keys[counts + lost + less >= least] >> np.uint32(32 - bitmaps.slice_bits(parts))] = True
            if bits.any():
                yield pa.RecordBatch.from_pydict({"slice": pa.array([part], pa.int32()), "bits": [bitmaps.packed(bits)]})

    summaries = texts.mapInArrow(count, "part int, single binary, repeated binary, counts binary, mass long")
    shares = summaries.withColumn("mass", F.sum("mass").over(Window.partitionBy("part")))
    return bitmaps.gathered(shares.mapInArrow(merge, "slice int, bits binary"), parts)


def phrase_counts(docs: DataFrame, least: int = 30, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Exact counts of all phrases of 1 to 4 words with at least ``least`` occurrences: (lang, phrase, words, count).

    The row of the empty phrase counts all words of a language.  A-Z are lower-cased; phrases end at punctuation and line
    ends.  A null language is ``und``, a null text is empty, and repeated rows count each time."""
    ship_package(docs.sparkSession)
    texts = docs.select(F.coalesce(lang_col, F.lit(UNKNOWN)).alias("lang"), F.col(text_col).alias("text")).where("text is not null")
    frequent = frequent_filter(texts, least)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch):
                for size, starts, hashes in block.phrases():
                    if size == 1:
                        totals = np.bincount(block.groups[starts], minlength=len(block.langs))
                        yield rows(block.langs, [""] * len(totals), 0, totals)
                    starts = starts[bitmaps.held(frequent.value, hashes)]
                    code = block.groups[starts]
                    # Numbering the distinct values after each word keeps the codes small and the comparison exact.
                    for n in range(size):
                        _, first, code, counts = np.unique(code * len(block.words) + block.ids[starts + n], return_index=True, return_inverse=True, return_counts=True)
                    at = starts[first]
                    phrases = [b" ".join(block.words[word] for word in own).decode() for own in zip(*(block.ids[at + n] for n in range(size)))]
                    yield rows([block.langs[group] for group in block.groups[at]], phrases, size, counts)

    def rows(langs, phrases, size, counts) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(phrases, pa.string()), pa.array(np.full(len(phrases), size, np.int32)), pa.array(counts, pa.int64())], ["lang", "phrase", "words", "count"])

    found = texts.mapInArrow(count, "lang string, phrase string, words int, count long")
    return found.groupBy("lang", "phrase", "words").agg(F.sum("count").alias("count")).where(f"words = 0 or count >= {int(least)}")


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, within_percent: int = 80, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Each language's ``top`` phrases of 2 to 4 words by how seldom their parts occur without each other.

    Returns (lang, rank, phrase, a, l, r, n, score): the occurrences of the phrase, of its parts at its weakest cut and of
    all words, and 2,000,000 a / (l + r) rounded down.  A phrase is left out where a longer one holds at least
    ``within_percent`` % of its occurrences.  Ties go to the more frequent phrase, then by byte order.

    Counting and odd rows are as in ``phrase_counts``."""
    counts = stored(phrase_counts(docs, least, text_col, lang_col))
    exact = lambda name: F.col(name).cast("decimal(20,0)")
    own = counts.where("words > 1").select("lang", "phrase", "words", F.col("count").alias("a"))

    places = F.expr("flatten(transform(sequence(2, words - 1), size -> transform(sequence(1, words - size + 1), at -> array_join(slice(split(phrase, ' '), at, size), ' '))))")
    inner = own.where("words > 2").select("lang", F.explode(places).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    free = own.join(inner, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (exact("longer") * 100 < exact("a") * within_percent))

    cuts = free.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.withColumn("first", F.expr("substring_index(phrase, ' ', k)")).withColumn("rest", F.expr("substring(phrase, length(first) + 2)"))
    part = lambda name, count: counts.select("lang", F.col("phrase").alias(name), F.col("count").alias(count))
    both = cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
    scored = both.withColumn("score", F.expr("cast(a as decimal(20,0)) * 2000000 div (cast(l as decimal(20,0)) + r)"))
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    totals = counts.where("words = 0").select("lang", F.col("count").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = weakest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
