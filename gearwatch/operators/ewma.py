"""Exponentially weighted mean and variance per series, and the 3-sigma detector.

For each series (by default asset and metric), ordered by ``(event_ts, seq)``:
the first row sets ``m = x, v = 0``; each later row does

    d  = x - m
    m' = alpha * x + (1 - alpha) * m
    v' = (1 - beta) * v + beta * d * d

No built-in window function expresses this recurrence, so it runs in
Arrow-batched Python over sorted data, carrying the state across batches.
A series is never gathered into one task: the rows are range-partitioned on
(series, time), so a device sending a large share of all rows spans many
partitions.  The state entering each partition comes from a short chain over
per-partition summaries (one row per partition).  The recurrence forgets its
start geometrically (by ``max(1-alpha, 1-beta)`` per row), so after
``converge_rows`` rows a run's end state no longer depends on where it
started; shorter runs at partition edges carry their values so the chain can
replay them exactly.
"""

from __future__ import annotations

import math
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearwatch.session import checkpoint_root, ship_package

ALPHA = 0.05
BETA = 0.10
K_SIGMA = 3.0
MIN_STD = 0.01
EWMA_RULE = "EWMA_3SIGMA_BREACH"
EWMA_SEVERITY = "CRITICAL"
ALERT_SUFFIX = "_ewma_alert"

EWMA_SCHEMA = ("event_id string, asset_id string, metric_name string, event_ts bigint, seq bigint, value double, "
               "n bigint, prior_mean double, prior_var double, ewma_mean double, ewma_var double")

_SUMMARY_SCHEMA = ("pid int, rows bigint, first_key string, last_key string, single_run boolean, "
                   "last_count bigint, last_n bigint, last_mean double, last_var double, last_tail array<double>")


def converge_rows(alpha: float = ALPHA, beta: float = BETA) -> int:
    """Rows after which a start difference has shrunk by 1e-40."""
    decay = max(1.0 - alpha, 1.0 - beta)
    if decay <= 0.0:
        return 1
    return int(math.ceil(math.log(1e-40) / math.log(decay))) + 1


def _series_key(pdf: pd.DataFrame, keys: list[str]) -> np.ndarray:
    """One text key per row; unit separators keep composite keys unambiguous."""
    out = pdf[keys[0]].astype("string").fillna("\u0000").astype(object)
    for k in keys[1:]:
        out = out + "\u001f" + pdf[k].astype("string").fillna("\u0000").astype(object)
    return out.to_numpy()


def _run_series(values: np.ndarray, n0: int, m: float, v: float, alpha: float, beta: float, init=None):
    """Continue one series over ``values`` from state (n0, m, v); returns per-row arrays and the end state.

    ``init`` optionally marks rows that carry a saved state ``(n, m, v)``
    instead of a reading: such a row resets the state and is not a reading."""
    size = len(values)
    n_out = np.empty(size, dtype=np.int64)
    pm = np.full(size, np.nan)
    pv = np.full(size, np.nan)
    em = np.empty(size)
    ev = np.empty(size)
    a1 = 1.0 - alpha
    b1 = 1.0 - beta
    n = n0
    for i in range(size):
        if init is not None and init[0][i]:
            n, m, v = int(init[1][i]), float(init[2][i]), float(init[3][i])
            n_out[i] = -1
            em[i] = m
            ev[i] = v
            continue
        x = values[i]
        n += 1
        if n == 1:
            m, v = x, 0.0
        else:
            pm[i] = m
            pv[i] = v
            d = x - m
            m = alpha * x + a1 * m
            v = b1 * v + beta * d * d
        n_out[i] = n
        em[i] = m
        ev[i] = v
    return n_out, pm, pv, em, ev, (n, m, v)


def _init_arrays(pdf: pd.DataFrame):
    if "_init" not in pdf.columns:
        return None
    return (pdf["_init"].fillna(False).to_numpy(dtype=bool), pdf["_n0"].fillna(0).to_numpy(dtype=np.int64),
            pdf["_m0"].fillna(0.0).to_numpy(dtype=float), pdf["_v0"].fillna(0.0).to_numpy(dtype=float))


def _with_pid(ranged: DataFrame) -> DataFrame:
    return ranged.withColumn("_pid", F.spark_partition_id())


def _summaries(keys: list[str], alpha: float, beta: float, window_rows: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pid = None
        rows = 0
        first_key = last_key = None
        runs = 0
        count = 0
        seeded = False
        n = 0
        m = v = 0.0
        tail: list[float] = []
        for pdf in batches:
            if pdf.empty:
                continue
            pid = int(pdf["_pid"].iloc[0])
            skeys = _series_key(pdf, keys)
            vals = pdf["value"].to_numpy(dtype=float)
            init = _init_arrays(pdf)
            start = 0
            size = len(vals)
            while start < size:
                key = skeys[start]
                stop = start
                while stop < size and skeys[stop] == key:
                    stop += 1
                if key != last_key:
                    runs += 1
                    if first_key is None:
                        first_key = key
                    last_key = key
                    count, n, m, v, tail, seeded = 0, 0, 0.0, 0.0, [], False
                chunk = vals[start:stop]
                part = None if init is None else tuple(a[start:stop] for a in init)
                *_, (n, m, v) = _run_series(chunk, n, m, v, alpha, beta, part)
                readings = len(chunk) if part is None else int((~part[0]).sum())
                count += readings
                # A run that starts from a saved state is exact on its own and needs no replayable tail.
                seeded = seeded or (part is not None and bool(part[0].any()))
                if count <= window_rows and not seeded:
                    tail.extend(chunk.tolist())
                else:
                    tail = []
                rows += len(chunk)
                start = stop
        if pid is None:
            return
        yield pd.DataFrame({"pid": [pid], "rows": [rows], "first_key": [first_key], "last_key": [last_key],
                            "single_run": [runs == 1], "last_count": [count], "last_n": [n], "last_mean": [m],
                            "last_var": [v], "last_tail": [tail if count <= window_rows and not seeded else None]})
    return summarize


def _chain(summaries: list, alpha: float, beta: float, window_rows: int) -> dict:
    """State entering each partition's first series, from the partition summaries in order."""
    incoming: dict[int, tuple] = {}
    carry = None  # (key, n, m, v) at the end of the previous non-empty partition
    for s in sorted(summaries, key=lambda r: r["pid"]):
        enter = carry if carry is not None and carry[0] == s["first_key"] else None
        if enter is not None:
            incoming[s["pid"]] = enter[1:]
        if s["single_run"] and enter is not None:
            n_end = enter[1] + s["last_count"]
            if s["last_count"] <= window_rows and s["last_tail"] is not None:
                *_, (n_end, m_end, v_end) = _run_series(np.asarray(s["last_tail"], dtype=float), enter[1],
                                                        enter[2], enter[3], alpha, beta)
            else:
                m_end, v_end = s["last_mean"], s["last_var"]
        else:
            n_end, m_end, v_end = s["last_n"], s["last_mean"], s["last_var"]
        carry = (s["last_key"], n_end, m_end, v_end)
    return incoming


def _scanner(keys: list[str], alpha: float, beta: float, incoming: dict):
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last_key = None
        n, m, v = 0, 0.0, 0.0
        first = True
        for pdf in batches:
            if pdf.empty:
                continue
            skeys = _series_key(pdf, keys)
            vals = pdf["value"].to_numpy(dtype=float)
            init = _init_arrays(pdf)
            size = len(vals)
            parts = []
            start = 0
            while start < size:
                key = skeys[start]
                stop = start
                while stop < size and skeys[stop] == key:
                    stop += 1
                if key != last_key:
                    if first:
                        n, m, v = incoming.get(int(pdf["_pid"].iloc[0]), (0, 0.0, 0.0))
                    else:
                        n, m, v = 0, 0.0, 0.0
                    last_key = key
                first = False
                part = None if init is None else tuple(a[start:stop] for a in init)
                n_out, pm, pv, em, ev, (n, m, v) = _run_series(vals[start:stop], n, m, v, alpha, beta, part)
                parts.append((start, stop, n_out, pm, pv, em, ev))
                start = stop
            out = pd.DataFrame({
                "event_id": pdf["event_id"], "asset_id": pdf["asset_id"], "metric_name": pdf["metric_name"],
                "event_ts": pdf["event_ts"], "seq": pdf["seq"], "value": vals,
                "n": np.concatenate([p[2] for p in parts]),
                "prior_mean": np.concatenate([p[3] for p in parts]),
                "prior_var": np.concatenate([p[4] for p in parts]),
                "ewma_mean": np.concatenate([p[5] for p in parts]),
                "ewma_var": np.concatenate([p[6] for p in parts]),
            })
            yield out[out["n"] > 0]
    return scan


def ewma(enriched: DataFrame, alpha: float = ALPHA, beta: float = BETA,
         keys: tuple = ("asset_id", "metric_name"), partitions: int | None = None,
         initial: DataFrame | None = None) -> DataFrame:
    """Running EWMA mean and variance per series: one row per reading with its position ``n``,
    the state before (``prior_*``, null for the first row) and after (``ewma_*``).

    ``initial`` (columns of ``ewma_final_state``) resumes series from a saved
    state: its rows enter the sort ahead of the series' readings."""
    spark = enriched.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    keys = list(keys)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [*keys, "event_ts", "seq"]
    base = enriched.select("event_id", "asset_id", "metric_name", "event_ts", "seq", "value")
    if initial is not None:
        first_ts = F.lit(-(1 << 63)).cast("bigint")
        base = (base.select("*", F.lit(False).alias("_init"), F.lit(None).cast("bigint").alias("_n0"),
                            F.lit(None).cast("double").alias("_m0"), F.lit(None).cast("double").alias("_v0"))
                .unionByName(initial.select(
                    F.lit(None).cast("string").alias("event_id"), "asset_id", "metric_name",
                    first_ts.alias("event_ts"), F.lit(None).cast("bigint").alias("seq"),
                    F.lit(None).cast("double").alias("value"), F.lit(True).alias("_init"),
                    F.col("n").alias("_n0"), F.col("mean").alias("_m0"), F.col("var").alias("_v0"))))
    ranged = base.repartitionByRange(parts, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    window_rows = converge_rows(alpha, beta)
    tagged = _with_pid(ranged)
    summaries = [r.asDict() for r in
                 tagged.mapInPandas(_summaries(keys, alpha, beta, window_rows), _SUMMARY_SCHEMA).collect()]
    incoming = _chain(summaries, alpha, beta, window_rows)
    scored = tagged.mapInPandas(_scanner(keys, alpha, beta, incoming), EWMA_SCHEMA)
    return scored.withColumn("prior_mean", F.nanvl("prior_mean", F.lit(None).cast("double"))) \
        .withColumn("prior_var", F.nanvl("prior_var", F.lit(None).cast("double")))


def ewma_alerts(scored: DataFrame, k: float = K_SIGMA, min_std: float = MIN_STD, baseline: str = "updated") -> DataFrame:
    """3-sigma alerts over ``ewma`` rows.

    ``baseline="updated"`` compares the reading with the mean and variance after
    including it (the rule as deployed, which masks all but very large jumps);
    ``"prior"`` compares with the state before the reading."""
    if baseline == "updated":
        mean, var = F.col("ewma_mean"), F.col("ewma_var")
    elif baseline == "prior":
        mean, var = F.col("prior_mean"), F.col("prior_var")
    else:
        raise ValueError("baseline must be 'updated' or 'prior'")
    s = F.sqrt(var)
    hit = (F.col("n") >= 2) & (s > F.lit(min_std)) & (F.abs(F.col("value") - mean) > F.lit(k) * s)
    return scored.where(hit).select(
        F.concat(F.col("event_id"), F.lit(ALERT_SUFFIX)).alias("event_id"), "asset_id",
        F.lit(EWMA_RULE).alias("rule_id"), "metric_name", F.col("value").alias("triggered_value"),
        (mean + F.lit(k) * s).alias("threshold_value"), F.lit(EWMA_SEVERITY).alias("severity"),
        F.col("event_ts").alias("timestamp"), "seq")


def ewma_final_state(scored: DataFrame) -> DataFrame:
    """Detector state per series after all rows, to resume or warm-start detection."""
    last = F.max_by(F.struct("ewma_mean", "ewma_var", "event_ts", "seq"), F.struct("event_ts", "seq"))
    return (scored.groupBy("asset_id", "metric_name").agg(F.count(F.lit(1)).alias("n"), last.alias("_l"))
            .select("asset_id", "metric_name", "n", F.col("_l.ewma_mean").alias("mean"),
                    F.col("_l.ewma_var").alias("var"), F.col("_l.event_ts").alias("last_event_ts"),
                    F.col("_l.seq").alias("last_seq")))
