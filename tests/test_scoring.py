"""Held-out accuracy of the remaining-life model, trained on earlier time and judged on later time."""

import os

from pyspark.sql import functions as F

from gearwatch.operators import scoring, windows
from gearwatch.plans import analytics, readings
from gearwatch.sources import tables


def test_remaining_life_beats_median_baseline(spark, data_dir):
    tables_dir = os.path.join(data_dir, "sf0.01")
    cutoff = analytics.REMAINING_LIFE_CUTOFF_MS
    features = windows.asset_features(readings.enrich_as_of(spark, tables_dir))
    labels = scoring.remaining_life_labels(features, tables.asset_failures(spark, tables_dir))
    train = labels.where((F.col("window_end") < cutoff) & F.col("label_hours").isNotNull())
    median = train.agg(F.percentile("label_hours", 0.5)).first()[0]
    out = scoring.remaining_life(features, labels, cutoff).toPandas()
    assert len(out) == features.where(F.col("window_end") >= cutoff).count()
    assert (out["predicted_hours"] >= 0).all() and out["predicted_hours"].notna().all()
    judged = out.dropna(subset=["label_hours"])
    assert len(judged) >= 30
    rho = judged["predicted_hours"].rank().corr(judged["label_hours"].rank())
    mae = (judged["predicted_hours"] - judged["label_hours"]).abs().mean()
    baseline = (judged["label_hours"] - median).abs().mean()
    assert rho > 0.2 and mae < baseline
