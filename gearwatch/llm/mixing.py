"""Mixing sources to target weights by weighted sampling without replacement."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gearwatch.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"


def prose_weight(text: Column, size: Column) -> Column:
    """Quality weight from 0.05 to 1: texts whose mean word is much longer or shorter than prose are picked later."""
    mean = F.length(text) / F.greatest(size, F.lit(1))
    return F.greatest(F.least(mean / 6, 6 / F.greatest(mean, F.lit(1e-9))), F.lit(0.05))


def targets(sizes: dict[str | None, int], weight: Callable[[int], float], most: float) -> dict[str | None, float]:
    """Share the sum of all sizes by weight; no source gets over ``most`` times its size, and the excess is shared anew.

    Sources are numbered from 0 by code point, null last, for ``weight``."""
    order = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: weight(i) for i, source in enumerate(order)}
    out: dict[str | None, float] = {}
    while len(out) < len(sizes):
        free = [source for source in order if source not in out]
        rest, shares = sum(sizes.values()) - sum(out.values()), sum(weights[source] for source in free)
        given = {source: rest * weights[source] / shares for source in free}
        full = {source: float(most * sizes[source]) for source in free if given[source] > most * sizes[source]}
        out |= full or given
    return out


def mix(docs: DataFrame, weight: Callable[[int], float], most: int = 3, id_col: str = "doc_id", text_col: str = "text",
        source_col: str = "source", max_sources: int = 10_000) -> DataFrame:
    """How often each document is taken so that each source's words come near its target.

    Returns (``id_col``, size, source_size, target, times, taken).  A source is first taken whole as often as its
    target holds it.  The rest is sampled: each document draws an exponential key over its quality weight, and the
    documents with the smallest keys are taken up to the target.  Last comes the document that fills the gap best.
    Keys are hashes of ids, so reruns agree, and rows that repeat an id are taken alike.

    Null texts have size 0 and are never counted.  A null source is a source of its own.  More than ``max_sources``
    sources are an error, since the targets are worked out on the driver."""
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    own = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size"), F.col(text_col).alias("text"))
    chance = (F.pmod(F.xxhash64("id"), F.lit(1 << 52)) + 1) / float(1 << 52)
    sized = stored(own.select("id", "source", "size", (-F.log(chance) / F.coalesce(prose_weight(F.col("text"), F.col("size")), F.lit(1.0))).alias("key")))

    totals = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("docs")).limit(max_sources + 1).collect()
    if len(totals) > max_sources:
        raise ValueError(f"more than {max_sources} sources")
    aims = targets({row["source"]: row["size"] for row in totals}, weight, most)
    plan = []
    for row in totals:
        epochs = int(aims[row["source"]] // row["size"]) if row["size"] else 0
        plan.append((row["source"], row["size"], aims[row["source"]], epochs, aims[row["source"]] - epochs * row["size"], row["docs"] // 1000 + 1))
    spark = docs.sparkSession
    goal = spark.createDataFrame(plan, "source string, source_size long, target double, epochs int, rest double, bins long")
    with_goal = lambda rows, more: rows.join(F.broadcast(more.withColumnRenamed("source", "_source")), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")

    # The sum over smallest keys crosses the target in one bin of keys; only that bin is put in order.
    binned = with_goal(sized, goal).withColumn("bin", F.floor(F.col("key") / (F.col("key") + 1) * F.col("bins")))
    sums = binned.groupBy("source", "rest", "bin").agg(F.sum("size").alias("size"))
    so_far = sums.selectExpr("*", "sum(size) over (partition by source order by bin) as total")
    crossed = so_far.where("total > rest").groupBy("source").agg(F.min(F.struct("bin", (F.col("total") - F.col("size")).alias("before"))).alias("cross")).select("source", "cross.*").withColumnRenamed("bin", "last_bin")
    edge = with_goal(binned, crossed).where("bin = last_bin").selectExpr("*", "before + sum(size) over (partition by source order by key, id) as total")
    taken = edge.where("total <= rest").groupBy("source").agg(F.max(F.struct("key", "id")).alias("last_taken"), F.max("total").alias("total"))
    cut = crossed.join(taken.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")), "left").select("source", "last_bin", "last_taken", F.coalesce("total", "before").alias("total"))
    cuts = spark.createDataFrame(cut.collect(), cut.schema)

    chosen = (F.col("bin") < F.col("last_bin")) | (F.col("bin") == F.col("last_bin")) & F.coalesce(F.struct("key", "id") <= F.col("last_taken"), F.lit(False))
    gap = F.col("rest") - F.col("total")
    marked = with_goal(binned, cuts).withColumn("chosen", chosen)
    fill = marked.where(~F.col("chosen") & (F.abs(F.col("size") - gap) < gap)).groupBy("source").agg(F.min(F.struct(F.abs(F.col("size") - gap), "key", "id")).alias("fill")).select("source", F.col("fill.id").alias("last_id"))
    fills = spark.createDataFrame([(row["source"], *row["cut"], row["last_id"]) for row in
                                   cuts.join(fill.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")), "left").select("source", F.struct("last_bin", "last_taken").alias("cut"), "last_id").collect()],
                                  f"source string, last_bin long, last_taken struct<key:double,id:{sized.schema['id'].dataType.simpleString()}>, last_id {sized.schema['id'].dataType.simpleString()}")
    # A source without a crossing is one whose target is a whole number of epochs.
    final = binned.join(F.broadcast(fills.withColumnRenamed("source", "_source")), F.col("source").eqNullSafe(F.col("_source")), "left")
    times = F.col("epochs") + F.coalesce((chosen | F.coalesce(F.col("id") == F.col("last_id"), F.lit(False))) & (F.col("rest") > 0), F.lit(False)).cast("int")
    return final.select(F.col("id").alias(id_col), "size", "source_size", "target", times.alias("times"), (times * F.col("size")).alias("taken"))
