"""The prefix tree of conversations: which openings they share, and what sharing them saves.

Sums over subtrees are rolled up in bands of a fixed height.  Each node first adds its own values to its ancestors within
its band only.  Then, from the deepest band up, the complete sum of each band's top nodes is added to the band above."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearwatch.llm.tables import stored
from gearwatch.session import ship_package

#: Levels of a band.
BAND = 8
ROOT = bytes(16)
NODES = "conv_id long, depth long, node binary, parent binary, above array<binary>, n_bytes long, ends boolean"


def child(parent: bytes, role: str, text: str) -> bytes:
    """Identifies the node that a turn leads to from its parent."""
    role_bytes = role.encode()
    return blake2b(parent + len(role_bytes).to_bytes(8, "little") + role_bytes + text.encode(), digest_size=16).digest()


def paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """A row for each node that a conversation passes, from the root to where it ends.

    ``above`` lists the ancestors in the band of the node's parent."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            out = []
            for conversation, opens, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if last is None or last[0] != conversation:
                    if last:
                        out.append((*last, True))
                    last = (conversation, 0, ROOT, None, [], 0)
                if not opens:
                    out.append((*last, False))
                    _, depth, node, _, above, _ = last
                    above = [node] if depth % BAND == 0 else [*above, node]
                    last = (conversation, depth + 1, child(node, role, text), node, above, len(text.encode()))
            if out:
                yield rows(out)
        if last:
            yield rows([(*last, True)])

    def rows(out: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.binary()), pa.int64(), pa.bool_())
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*out), kinds)], [field.split()[0] for field in NODES.split(", ")])

    text = lambda name: F.coalesce(name, F.lit("")).alias(name)
    spoken = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(False).alias("opens"), F.col("turn").cast("long").alias("turn"), text("role"), text("text"))
    opened = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(True), F.lit(None).cast("long"), F.lit(""), F.lit(""))
    ordered = spoken.union(opened).where("conv_id is not null").repartition("conv_id").sortWithinPartitions("conv_id", F.desc("opens"), "turn", "role", "text")
    return ordered.select("conv_id", "opens", "role", "text").mapInArrow(walk, NODES)


def id_digests(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256): the digest of each node's conv_ids in ascending order, joined by commas.

    Neighbouring ids are joined first, so that the task that reads all ids of a node in order sees few rows."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, told, out = None, None, []
        for batch in batches:
            for node, ids in zip(*(column.to_pylist() for column in batch.columns)):
                if node != at:
                    if at is not None:
                        out.append((at, told.hexdigest()))
                    at, told = node, sha256(ids.encode())
                else:
                    told.update(f",{ids}".encode())
        if at is not None:
            out.append((at, told.hexdigest()))
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*out), (pa.binary(), pa.string()))], ["node", "ends_sha256"])

    near = ends.groupBy("node", F.shiftright("conv_id", 12).alias("run")).agg(F.array_join(F.sort_array(F.collect_set("conv_id")).cast("array<string>"), ",").alias("ids"))
    return near.repartition("node").sortWithinPartitions("node", "run").select("node", "ids").mapInArrow(digest, "node binary, ends_sha256 string")


def subtree_sums(nodes: DataFrame, names: list[str]) -> DataFrame:
    """(node, ``names``): each node's values summed over its subtree, itself included.

    ``nodes`` has (node, depth, above) and the values; it is read once for each band of the tree."""
    totals = lambda rows: rows.groupBy("node").agg(*(F.sum(name).alias(name) for name in names))
    inside = F.when(F.col("depth") % BAND == 0, F.array("node")).otherwise(F.concat("above", F.array("node")))
    done = [stored(totals(nodes.select(F.explode(inside).alias("node"), *names)))]
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    for band in range(deepest // BAND, 0, -1):
        tops = nodes.where(F.col("depth") == band * BAND).select("node", "above")
        complete = totals(reduce(DataFrame.union, {id(own): own for own in (done[0], done[-1])}.values()).join(tops.select("node"), "node", "leftsemi"))
        done.append(stored(totals(complete.join(tops, "node").select(F.explode("above").alias("node"), *names))))
    return totals(reduce(DataFrame.union, done))


def prefix_tree(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each distinct opening of the conversations, the empty one included.

    ``turns`` has (conv_id, turn, role, text); ``conversations`` has the conv_id of each conversation, also of those
    without a turn.  Returns (conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256):
    the smallest conversation with this opening and with its parent's, how many have it, its children, the childless
    nodes below it, the text bytes that need not be computed again if shared openings are computed once, and a digest of
    the conversations that end here.

    Turns are in order of ``turn``, nulls first, ties by role and text; a repeated row is one more turn.  Null roles and
    texts are empty, rows without a conv_id are ignored, and other columns don't matter.  Without conversations there is
    no node."""
    ship_package(turns.sparkSession)
    passed = stored(paths(turns, conversations))
    nodes = stored(passed.groupBy("node", "parent", "depth", "above", "n_bytes").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")))
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    valued = stored(nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long")))
                    .withColumn("n_leaves", (F.col("n_children") == 0).cast("long")).withColumn("saved_tokens", (F.col("n_convs") - 1) * F.col("n_bytes")))
    sums = subtree_sums(valued.select("node", "depth", "above", "n_leaves", "saved_tokens"), ["n_leaves", "saved_tokens"])
    parents = valued.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    own = valued.drop("n_leaves", "saved_tokens", "above", "n_bytes").join(sums, "node").join(parents, "parent", "left")
    return own.join(id_digests(passed.where("ends").select("node", "conv_id")), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
