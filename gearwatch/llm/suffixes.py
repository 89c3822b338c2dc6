"""Repeated byte strings, found by suffix sorting.

Sorting all suffixes of a corpus in one place doesn't scale, so they are first dealt out such that equal ones meet.
Each window of ``WINDOW`` bytes has a smallest 32-byte gram; neighbouring windows mostly share theirs and form a run.
Runs whose whole text repeats an earlier run are settled at once.  Only runs that share their gram but not their whole
text are cut into windows, and these suffixes are sorted by the deep-shallow method."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearwatch.llm.tables import stored
from gearwatch.session import ship_package

#: Length of the strings that count as repeats, and of the grams that they are dealt out by.
WINDOW, GRAM = 100, 32
GRAMS = WINDOW - GRAM + 1
#: Quicksort compares so many bytes of two suffixes, eight at a time; blind tries order those that are equal so far.
SHALLOW = 96
#: Windows whose smallest gram lies up to so many bytes further on are dealt out together.
STEP = 12
#: Windows that a task sorts at once, unless one group has more.
AT_ONCE = 200_000
STEPS = [(1 << k, np.uint64(factor)) for k, factor in enumerate((0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F))]


def gram_hashes(data: bytes) -> np.ndarray:
    """A 64-bit hash of the 32 bytes from each position, joined from hashes of half the length."""
    hashes = np.frombuffer(data, np.uint8).astype(np.uint64)
    for length, factor in STEPS:
        hashes = hashes[:-length] * factor + hashes[length:]
        hashes ^= hashes >> np.uint64(29)
    return hashes * STEPS[0][1]


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbouring values, from running minima of blocks in both directions."""
    count = len(values) - width + 1
    blocks = np.concatenate([values, np.full(-len(values) % width, ~np.uint64(0))]).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:count], ahead[width - 1:width - 1 + count])


def repeats_itself(text: bytes) -> bool:
    """Whether a run's text may hold a window twice: then its middle gram lies in the repetition, and recurs."""
    if len(text) >= WINDOW + GRAMS:
        return True
    middle = text[len(text) // 2 - GRAM // 2:len(text) // 2 + GRAM // 2]
    return text.find(middle) != text.rfind(middle)


def runs(data: bytes) -> tuple[np.ndarray, ...]:
    """Gram, text hash, start, end and whether windows may recur inside, for each run of windows with one smallest gram."""
    if len(data) < WINDOW:
        return tuple(np.zeros(0, np.int64) for _ in range(4)) + (np.zeros(0, bool),)
    least = smallest(gram_hashes(data), GRAMS)
    starts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    ends = np.append(starts[1:], len(least)) + WINDOW - 1
    texts = [data[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, texts), np.uint64, len(texts))
    return least[starts].view(np.int64), hashes.view(np.int64), starts, ends, np.fromiter(map(repeats_itself, texts), bool, len(texts))


def pieces(data: bytes, spans: list[tuple[int, int]]) -> Iterator[tuple[int, int, bytes]]:
    """Key, start and text of groups of neighbouring windows in the given spans.

    Windows of one piece agree in their smallest gram and nearly in its distance, so they share most of their bytes.
    The key hashes these bytes; equal windows always get equal keys."""
    for start, end in spans:
        grams = gram_hashes(data[start:end])
        ahead = sliding_window_view(grams, GRAMS).argmin(axis=1)
        anchors = ahead + np.arange(len(ahead))
        steps = ahead // STEP
        cuts = np.flatnonzero((anchors[1:] != anchors[:-1]) | (steps[1:] != steps[:-1])) + 1
        for first, last in zip([0, *cuts.tolist()], [*cuts.tolist(), len(ahead)]):
            shared = start + int(anchors[first]) - STEP * int(steps[first])
            key = xxhash.xxh3_64_intdigest(data[shared:shared + WINDOW - STEP + 1], seed=int(steps[first]))
            yield key - (1 << 63), start + first, data[start + first:start + last + WINDOW - 1]


def common(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix of two strings of equal length."""
    different = int.from_bytes(a) ^ int.from_bytes(b)
    return len(a) - (different.bit_length() + 7) // 8


class BlindTrie:
    """Orders strings of equal length; inner nodes know only where their branches differ, not what comes before.

    A search follows the branch bytes to any leaf.  Comparing that leaf once tells where the new string parts."""

    def __init__(self, first: int, strings: list[bytes]):
        self.strings, self.root = strings, [first]

    def add(self, new: int) -> None:
        text, node = self.strings[new], self.root
        while isinstance(node, tuple):
            node = node[1].get(text[node[0]]) or next(iter(node[1].values()))
        depth = common(text, self.strings[node[0]])
        if depth == len(text):
            node.append(new)
            return
        above, node = None, self.root
        while isinstance(node, tuple) and node[0] < depth:
            above, node = node, node[1][text[node[0]]]
        if isinstance(node, tuple) and node[0] == depth:
            node[1][text[depth]] = [new]
            return
        leaf = node
        while isinstance(leaf, tuple):
            leaf = next(iter(leaf[1].values()))
        split = (depth, {self.strings[leaf[0]][depth]: node, text[depth]: [new]})
        if above:
            above[1][text[above[0]]] = split
        else:
            self.root = split

    def leaves(self) -> Iterator[list[int]]:
        """Numbers of equal strings, in the order of the strings."""
        below = [self.root]
        while below:
            node = below.pop()
            if isinstance(node, tuple):
                below += [node[1][byte] for byte in sorted(node[1], reverse=True)]
            else:
                yield node


def sorted_classes(rows: np.ndarray) -> np.ndarray:
    """A number for each suffix, equal for equal ones only; -1 where no other one is equal.

    ``rows`` holds the suffixes' bytes.  Multikey quicksort orders by eight bytes, then each set of ties by the next
    eight, and drops suffixes that are alone.  Those still tied after ``SHALLOW`` bytes differ late if at all: blind
    tries order them."""
    words = np.ascontiguousarray(rows[:, :SHALLOW]).view(">u8").astype(np.uint64)
    left, tied = np.arange(len(rows)), np.zeros(len(rows), np.int64)
    for depth in range(words.shape[1]):
        key = words[left, depth]
        order = np.lexsort((key, tied))
        left, tied, key = left[order], tied[order], key[order]
        new = np.concatenate([[True], (tied[1:] != tied[:-1]) | (key[1:] != key[:-1])])
        alone = new & np.append(new[1:], True)
        tied = np.cumsum(new)[~alone]
        left = left[~alone]
        if not len(left):
            break
    classes, rest = np.full(len(rows), -1), rows[left, SHALLOW:]
    classes[left] = tied
    first = np.flatnonzero(np.concatenate([[True], tied[1:] != tied[:-1]])) if len(left) else left
    ends = np.append(first[1:], len(left)) if len(left) else left
    differs = np.add.reduceat((rest != rest[np.repeat(first, ends - first)]).any(axis=1), first) > 0 if len(left) else left
    top = len(rows) + 1
    for start, end in zip(first[differs > 0].tolist(), ends[differs > 0].tolist()):
        strings = [text.tobytes() for text in rest[start:end]]
        trie = BlindTrie(0, strings)
        for number in range(1, len(strings)):
            trie.add(number)
        for leaf in trie.leaves():
            classes[left[start + np.array(leaf)]] = top if len(leaf) > 1 else -1
            top += 1
    return classes


def repeated_windows(doc: np.ndarray, start: np.ndarray, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, start and end of the windows of some pieces that also start earlier in one of them."""
    counts = np.array([len(text) - WINDOW + 1 for text in texts])
    data = np.frombuffer(b"".join(texts), np.uint8)
    offset = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    rows = sliding_window_view(data, WINDOW)[np.repeat(np.cumsum(counts + WINDOW - 1) - counts - WINDOW + 1, counts) + offset]
    classes = sorted_classes(rows)
    docs, starts = np.repeat(doc, counts), np.repeat(start, counts) + offset
    order = np.lexsort((starts, docs, classes))
    order = order[classes[order] >= 0]
    if not len(order):
        return docs[:0], starts[:0], starts[:0]
    own = classes[order]
    head = order[np.maximum.accumulate(np.where(np.concatenate([[True], own[1:] != own[:-1]]), np.arange(len(own)), 0))]
    later = order[(docs[head] < docs[order]) | (starts[head] < starts[order])]
    later = later[np.lexsort((starts[later], docs[later]))]
    new = np.concatenate([[True], (docs[later][1:] != docs[later][:-1]) | (starts[later][1:] > starts[later][:-1] + 1)]) if len(later) else later
    first = np.flatnonzero(new)
    return docs[later][first], starts[later][first], starts[later][np.append(first[1:], len(later)) - 1] + WINDOW if len(later) else starts[:0]


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc, spans): the byte spans of each (doc, text) that a repeated window covers, unmerged."""
    ship_package(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [runs(text.as_py().encode()) for text in batch.column(1)]
            gram, text, start, end, inside = (np.concatenate(column) for column in zip(*found))
            doc = np.repeat(batch.column(0).to_numpy(), [len(own[0]) for own in found])
            order = np.lexsort((start, doc, text, gram))
            gram, text, doc, start, end, inside = (column[order] for column in (gram, text, doc, start, end, inside))
            same = np.concatenate([[False], (gram[1:] == gram[:-1]) & (text[1:] == text[:-1])])[: len(gram)]
            head = np.maximum.accumulate(np.where(same, 0, np.arange(len(gram)))) if len(gram) else start
            later = (doc[head] < doc) | (start[head] < start)
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in (gram, text, doc, start, end, inside, later)], ["gram", "text", "doc", "start", "end", "inside", "later"])

    dealt = docs.mapInArrow(cut, "gram long, text long, doc long, start long, end long, inside boolean, later boolean")
    # A run that repeats an earlier one of its task is settled; dealing it out by document spreads common passages.
    apart = dealt.withColumn("apart", F.when(F.col("later"), F.xxhash64("doc", "start")).otherwise(F.lit(0)))
    marked = apart.selectExpr(
        "doc", "start", "end", "inside", "later", "min(text) over (partition by gram, apart) < max(text) over (partition by gram, apart) as varied",
        "first(struct(doc, start)) over (partition by gram, apart, text order by doc, start) as head")
    settled = F.col("later") | (F.col("head") < F.struct("doc", "start"))
    known = stored(marked.withColumn("settled", settled).where("settled or varied or inside").select("doc", "start", "end", "settled"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, spans in zip(*(batch.column(n) for n in range(3))):
                made = list(pieces(text.as_py().encode(), [(x["start"], x["end"]) for x in spans.as_py()]))
                key, start, piece = zip(*made)
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array([doc.as_py()] * len(key)), pa.array(start), pa.array(piece, pa.binary())], ["key", "doc", "start", "piece"])

    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0

        def done(table: pa.Table) -> pa.RecordBatch:
            key = table["key"].to_numpy()
            new = np.concatenate([[True], key[1:] != key[:-1], [True]])
            table = table.filter(pa.array(~(new[1:] & new[:-1])))
            if not table.num_rows:
                return pa.RecordBatch.from_arrays([pa.array([], pa.int64())] * 3, ["doc", "start", "end"])
            found = repeated_windows(table["doc"].to_numpy(), table["start"].to_numpy(), table["piece"].to_pylist())
            return pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in found], ["doc", "start", "end"])

        for batch in batches:
            held.append(batch)
            size += batch.num_rows * STEP
            if size > AT_ONCE:
                table = pa.Table.from_batches(held)
                key = table["key"].to_numpy()
                ended = int(np.searchsorted(key, key[-1]))
                if ended:
                    yield done(table.slice(0, ended))
                    held = table.slice(ended).to_batches()
                    size = (table.num_rows - ended) * STEP
        if held:
            yield done(pa.Table.from_batches(held))

    open_runs = known.where("not settled").groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    windows = docs.join(open_runs, "doc").select("doc", "text", "spans").mapInArrow(split, "key long, doc long, start long, piece binary")
    found = windows.repartition("key").sortWithinPartitions("key").mapInArrow(order, "doc long, start long, end long")
    covered = known.where("settled").select("doc", "start", "end").union(found)
    return covered.groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def without_repeats(docs: DataFrame, whole_characters: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte that a 100-byte string covers which also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or further ahead in the same one.  Returns ``id_col``, ``n_bytes``,
    ``removed`` (start and end of each removed run of bytes) and ``kept`` (the other bytes).  With ``whole_characters``
    a character stays whole if any of its bytes stays.  Null texts count as empty.  Rows that repeat an id must repeat
    its text, and count as one document."""
    own = docs.select(F.col(id_col).cast("long").alias("doc"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    spans = repeated_spans(own)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, found in zip(batch.column(1), batch.column(2)):
                data = text.as_py().encode()
                cuts = merged([(x["start"], x["end"]) for x in found.as_py() or ()])
                if whole_characters:
                    cuts = [cut for start, end in cuts if (cut := inner(data, start, end))[0] < cut[1]]
                at, parts = 0, []
                for start, end in cuts:
                    parts.append(data[at:start])
                    at = end
                sizes.append(len(data))
                removed.append([{"start": start, "end": end} for start, end in cuts])
                kept.append(b"".join([*parts, data[at:]]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), pa.array(removed, batch.schema.field(2).type), pa.array(kept, pa.binary())], ["doc", "n_bytes", "removed", "kept"])

    joined = own.join(spans, "doc", "left").select("doc", "text", "spans")
    return joined.mapInArrow(keep, "doc long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary").withColumnRenamed("doc", id_col)


def inner(data: bytes, start: int, end: int) -> tuple[int, int]:
    """The part of a span that holds whole UTF-8 characters."""
    while start < end and data[start] & 0xC0 == 0x80:
        start += 1
    while end > start and end < len(data) and data[end] & 0xC0 == 0x80:
        end -= 1
    return start, end
