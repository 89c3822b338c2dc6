"""Groups of similar items from shared keys: candidate pairs, their exact check, and connected components.

Nothing here builds all pairs of a group.  Each key first compares its members with the smallest one.  Only where a
key's members then still belong to several groups are members of different groups compared.

Items come with a parity sketch: some 64-bit words with a bit for each of their positions, of which each element of the
item's set flips one.  Two sketches differ in at most as many bits as their sets have different elements.  So the joins
that pair items leave out nearly all pairs that are not similar, and lose none that is."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gearwatch.llm.tables import discard, stored
from gearwatch.session import ship_package

#: So many of its smallest keys an item carries, to tell where it meets another one first.
FIRST_KEYS = 16
#: The lowest bits of a key may say of which kind it is; so many kinds are possible.
KINDS = 256


def combined(ids: pa.Array, keys: np.ndarray, rows: np.ndarray) -> pa.RecordBatch:
    """(key, id, rep) rows of one batch, where ``rows`` are positions in ``ids``.

    Of the rows that share a key, all but one name that one as ``rep``, so that only it needs to meet other batches."""
    order = np.lexsort((rows, keys))
    keys, rows = keys[order], rows[order]
    first = np.ones(len(keys), bool)
    first[1:] = keys[1:] != keys[:-1]
    leader = rows[np.maximum.accumulate(np.where(first, np.arange(len(keys)), 0))]
    same = first | (rows == leader)
    held = pa.array(leader, mask=same)
    return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), ids.take(pa.array(rows)), ids.take(held)], ["key", "id", "rep"])


def shared_keys(keys: DataFrame) -> DataFrame:
    """(key, id, rep) for the rows whose key others have too; ``rep`` is the smallest id of the key, or a batch's.

    Rows that already have a ``rep`` are dealt out by their id, which spreads the keys of large groups."""
    apart = F.when(F.col("rep").isNotNull(), F.xxhash64("id")).otherwise(F.lit(0))
    marked = keys.withColumn("apart", apart).selectExpr(
        "*", "first(id) over (partition by key, apart order by id) as least", "lead(id) over (partition by key, apart order by id) as next")
    return marked.where("rep is not null or next is not null or id > least").select(*(c for c in keys.columns if c != "rep"), F.coalesce("rep", "least").alias("rep"))


def components(links: DataFrame) -> DataFrame:
    """(id, group) for each id of the (a, b) links, where ``group`` is the smallest id that links lead to.

    Each round every id joins its smallest neighbour, and links between joined ids are merged.  Every other round
    compares new hashes instead of ids.  Stars around their smallest id so take one round, and long chains halve."""
    edges = stored(links.select("a", "b").where("a != b").distinct())
    labels = stored(edges.select(F.explode(F.array("a", "b")).alias("id")).distinct().withColumn("top", F.col("id")))
    turn = 0
    while not edges.isEmpty():
        turn += 1
        rank = lambda name: F.struct((F.lit(0) if turn % 2 else F.xxhash64(F.lit(turn), name)).alias("hash"), F.col(name).alias("id"))
        both = edges.select("a", "b").union(edges.select("b", "a"))
        to = stored(both.groupBy("a").agg(F.min(rank("b")).alias("near")).select(F.col("a").alias("top"), F.least("near", rank("a"))["id"].alias("to")))
        labels = stored(labels.join(to, "top", "left").select("id", F.coalesce("to", "top").alias("top")))
        ends = edges.join(to.toDF("a", "x"), "a").join(to.toDF("b", "y"), "b").where("x != y")
        edges = stored(ends.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
    least = labels.groupBy("top").agg(F.min("id").alias("group"))
    return labels.join(least, "top").select("id", "group")


def checked(pairs: DataFrame, texts: DataFrame, same: Callable[[str, str], bool]) -> DataFrame:
    """The (a, b) pairs whose texts are the ``same``; ``texts`` has (id, text).  Only texts of the pairs move."""
    ship_package(pairs.sparkSession)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select(["a", "b"]).filter(pa.array((same(x.as_py(), y.as_py()) for x, y in zip(batch.column(2), batch.column(3))), pa.bool_()))

    pairs = stored(pairs.select("a", "b"))
    own = stored(texts.join(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "id", "leftsemi"))
    both = pairs.join(own.toDF("b", "text_b"), "b").join(own.toDF("a", "text_a"), "a").select("a", "b", "text_a", "text_b")
    found = stored(both.mapInArrow(keep, pairs.select("a", "b").schema))
    discard(pairs, own)
    return found


def parity(elements: np.ndarray, words: int) -> np.ndarray:
    """Parity sketch of a set of hashes, as ``words`` 64-bit integers."""
    bits = np.bincount((elements % np.uint64(64 * words)).astype(np.int64), minlength=64 * words) & 1
    return np.packbits(bits.astype(np.uint8), bitorder="little").view(np.int64)


def bits_apart(words: int) -> Column:
    """In how many bits the sketches of the joined rows ``x`` and ``y`` differ."""
    return reduce(add, (F.bit_count(F.col(f"x.parity{n}").bitwiseXOR(F.col(f"y.parity{n}"))) for n in range(words)))


def may_be_similar(words: int, percent: int) -> Column:
    """Whether sizes and sketches of the joined rows ``x`` and ``y`` allow a similarity of ``percent`` %."""
    sizes = 100 * F.least("x.size", "y.size") >= percent * F.greatest("x.size", "y.size")
    return sizes & ((100 + percent) * bits_apart(words) <= (100 - percent) * (F.col("x.size") + F.col("y.size")))


def nearest(pairs: DataFrame) -> DataFrame:
    """For each id of the (a, b, apart) pairs the one whose sketches differ least."""
    ends = pairs.select(F.explode(F.array("a", "b")).alias("id"), F.struct("apart", "a", "b").alias("pair"))
    return ends.groupBy("id").agg(F.min("pair").alias("pair")).select("pair.a", "pair.b").distinct()


def between_groups(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The (a, b) pairs whose ends ``groups`` does not join; an id without a group is its own."""
    both = pairs.join(groups.toDF("a", "group_a"), "a", "left").join(groups.toDF("b", "group_b"), "b", "left")
    return both.where(F.coalesce("group_a", "a") != F.coalesce("group_b", "b")).select("a", "b")


def extended(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The groups that come of (id, group) rows and further (a, b) links."""
    return groups if links.isEmpty() else stored(components(groups.select(F.col("group").alias("a"), F.col("id").alias("b")).union(links)))


def rarest(open_keys: DataFrame, needed: DataFrame) -> DataFrame:
    """The rows of ``open_keys`` that any two similar ids of different groups still meet in.

    ``needed`` says how many keys of a kind an id shares with each similar one at least: (id, kind, need).  Of the keys
    that can join groups an id may then leave out its ``need - 1`` most common ones, and with fewer than ``need`` all.
    Every id orders its keys alike, so the rarest key that two similar ids share is among those that both keep."""
    per_id = Window.partitionBy("id", "kind")
    ranked = open_keys.withColumn("kind", F.col("key").bitwiseAND(KINDS - 1))
    ranked = ranked.select("*", F.row_number().over(per_id.orderBy("groups", "key")).alias("rank"), F.count("*").over(per_id).alias("held"))
    return ranked.join(needed, ["id", "kind"]).where("rank <= held - need + 1").select(open_keys.columns)


def distinct_keys(open_keys: DataFrame) -> DataFrame:
    """The rows of ``open_keys`` without keys that bring no new pair together.

    A text that many items share fills many keys with the same ids.  One of these keys pairs them as well as all do."""
    ids = (F.bit_xor(F.xxhash64("id")), F.bit_xor(F.xxhash64(F.lit(1), "id")), F.count("*"))
    held = open_keys.groupBy("key").agg(*(f.alias(f"ids{n}") for n, f in enumerate(ids)), F.min("group").alias("least"), F.max("group").alias("most"))
    kept = held.where("least < most").groupBy("ids0", "ids1", "ids2").agg(F.min("key").alias("key"))
    return open_keys.join(kept.select("key"), "key", "leftsemi")


def crossed_pairs(open_keys: DataFrame, sketches: DataFrame, near: Column, words: int) -> DataFrame:
    """(a, b, apart) for the ids of different groups that share a key and are ``near``.

    Similar ids share many keys.  They are paired at the smallest one only, if that is among the first keys of both."""
    first = open_keys.groupBy("id").agg(F.slice(F.array_sort(F.collect_list("key")), 1, FIRST_KEYS).alias("first"))
    sketched = open_keys.join(first.join(sketches, "id"), "id")
    met = F.array_min(F.array_intersect("x.first", "y.first"))
    once = (F.col("y.group") == F.col("y.main")) | (F.col("x.id") < F.col("y.id"))
    pairs = sketched.where("group != main").alias("x").join(
        sketched.alias("y"), (F.col("x.key") == F.col("y.key")) & (F.col("x.group") != F.col("y.group")) & once & near & F.coalesce(F.col("x.key") <= met, F.lit(True)))
    return pairs.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b"), bits_apart(words).alias("apart"))


def similar_groups(members: DataFrame, texts: DataFrame, same: Callable[[str, str], bool], sketches: DataFrame, percent: int,
                   needed: DataFrame | None = None, likely: Callable[[DataFrame], DataFrame] = lambda pairs: pairs, allowed: Column | None = None,
                   copies: DataFrame | None = None) -> DataFrame:
    """(id, group) for all ids that have a similar partner among those with a shared key.

    ``members`` are checkpointed rows of ``shared_keys``, ``texts`` is (id, text).  ``same`` decides on a pair, which
    must have ``percent`` % of both sets in common.  ``sketches`` has one row for each id: (id, size, parity0, ...).
    ``likely`` drops (a, b, apart) pairs that a finer test rules out, and ``needed`` keys as ``rarest`` says.  Only pairs
    are compared for which ``allowed`` holds, a condition on further columns of their ``sketches`` rows ``x`` and ``y``.
    ``copies`` are (a, b) pairs of items with equal sets.  They are linked as they are, and ``a`` stands for ``b`` in all
    comparisons."""
    words = sum(name.startswith("parity") for name in sketches.columns)
    near = may_be_similar(words, percent)
    near = near if allowed is None else near & allowed
    stars = members.where("id != rep").select(F.col("rep").alias("a"), F.col("id").alias("b")).distinct()
    if copies is not None:
        stars = stars.join(copies, "b", "leftanti").select("a", "b")
    stars = stars.join(sketches.alias("x"), F.col("a") == F.col("x.id")).join(sketches.alias("y"), (F.col("b") == F.col("y.id")) & near)
    links = checked(likely(stars.select("a", "b", bits_apart(words).alias("apart"))), texts, same)
    groups = stored(components(links if copies is None else links.union(copies)))

    held = members.select("key", "id").union(members.select("key", "rep")).distinct()
    placed = held.join(groups, "id", "left").select("key", "id", F.coalesce("group", "id").alias("group"))
    per_group = placed.groupBy("key", "group").count()
    several = per_group.groupBy("key").agg(F.max_by("group", "count").alias("main"), F.count("*").alias("groups")).where("groups > 1")
    open_keys = placed.join(several, "key")
    if copies is not None:
        open_keys = open_keys.join(copies.select(F.col("b").alias("id")), "id", "leftanti").select(open_keys.columns)
    every = stored(open_keys if needed is None else rarest(open_keys, needed))
    open_keys = stored(distinct_keys(every))
    crossed = crossed_pairs(open_keys, sketches, near, words).distinct()
    crossed = stored(likely(crossed))
    # The nearest pairs join most of what belongs together, so that few others are left to compare.
    closer = extended(groups, checked(nearest(crossed), texts, same))
    found = extended(closer, checked(between_groups(crossed, closer), texts, same))
    discard(links, every, open_keys, crossed)
    return found
