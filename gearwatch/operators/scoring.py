"""Wear and failure-risk scoring, remaining-life labels and model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearwatch.functions.epoch import HOUR_MS, to_ms
from gearwatch.operators.windows import FEATURE_COLUMNS

# Wear bands on calibrated vibration, highest first: (lower bound, score).
WEAR_BANDS = ((4.2, 0.98), (3.0, 0.85))
WEAR_BASE_SCORE = 0.05

# Rule-based failure risk on an asset's last feature values.
RISK_VIBRATION_LIMIT = 4.0
RISK_TEMPERATURE_LIMIT = 85.0
HIGH_RISK = (8.5, 0.94)     # (hours to failure, risk probability)
LOW_RISK = (240.0, 0.02)
RISK_ACTION_THRESHOLD = 0.50
ACTION_MAINTAIN = "SCHEDULE_MAINTENANCE"
ACTION_NORMAL = "OPERATE_NORMAL"

LAKE_SCORE_COLUMNS = ["event_id", "asset_id", "metric_name", "value", "event_ts", "event_date"]


def wear_score_column(bands=WEAR_BANDS, base: float = WEAR_BASE_SCORE, metric: str = "vibration"):
    """Score of the first band whose bound the value exceeds strictly; bands are tried in the given order."""
    is_metric = F.col("metric_name") == metric
    expr = None
    for bound, score in bands:
        cond = is_metric & (F.col("value") > F.lit(bound))
        expr = F.when(cond, F.lit(score)) if expr is None else expr.when(cond, F.lit(score))
    return F.lit(base) if expr is None else expr.otherwise(F.lit(base))


def wear_score(lake_rows: DataFrame, bands=WEAR_BANDS, keep_all: bool = False) -> DataFrame:
    """Add ``predictive_wear_score``.  Bands default to highest first; passing only the
    3.0 band reproduces a scorer whose lower band shadows the upper one."""
    scored = lake_rows.withColumn("predictive_wear_score", wear_score_column(bands))
    return scored if keep_all else scored.select(*LAKE_SCORE_COLUMNS, "predictive_wear_score")


def failure_risk(features: DataFrame) -> DataFrame:
    """Time to failure, risk and action from the last vibration, temperature and pressure.

    Any missing input gives null outputs instead of a normal-operation verdict;
    pressure is required but does not change the result."""
    complete = F.col("vibration").isNotNull() & F.col("temperature").isNotNull() & F.col("pressure").isNotNull()
    high = (F.col("vibration") > F.lit(RISK_VIBRATION_LIMIT)) | (F.col("temperature") > F.lit(RISK_TEMPERATURE_LIMIT))
    hours = F.when(complete, F.when(high, F.lit(HIGH_RISK[0])).otherwise(F.lit(LOW_RISK[0])))
    risk = F.when(complete, F.when(high, F.lit(HIGH_RISK[1])).otherwise(F.lit(LOW_RISK[1])))
    action = F.when(complete, F.when(risk > F.lit(RISK_ACTION_THRESHOLD), F.lit(ACTION_MAINTAIN))
                    .otherwise(F.lit(ACTION_NORMAL)))
    return features.select("asset_id", "window_end", hours.alias("time_to_failure_hours"),
                           risk.alias("risk_probability"), action.alias("action"))


def remaining_life_labels(features: DataFrame, failures: DataFrame) -> DataFrame:
    """Hours from each feature row's window end to the asset's next reported failure.

    The failure table is joined on asset with ``failed_at >= window_end`` and the
    smallest such time kept per feature row; failures are few per asset, so
    the join adds at most that many rows per feature row before the
    aggregation."""
    from gearwatch.operators.registry import broadcast_if_small
    fails = broadcast_if_small(failures.where(F.col("failed_at").isNotNull()).select(
        F.col("asset_id").alias("_asset_id"), to_ms(F.col("failed_at")).alias("_failed_ms")).dropDuplicates())
    f = features.select("asset_id", "window_start", "window_end")
    cond = (f["asset_id"] == fails["_asset_id"]) & (fails["_failed_ms"] >= f["window_end"])
    nxt = (f.join(fails, cond, "left").groupBy("asset_id", "window_start", "window_end")
           .agg(F.min("_failed_ms").alias("next_failure_ms")))
    return nxt.withColumn("label_hours", (F.col("next_failure_ms") - F.col("window_end")) / F.lit(float(HOUR_MS)))


def _assembled(features: DataFrame):
    from pyspark.ml.feature import Imputer, VectorAssembler
    from pyspark.ml import Pipeline
    imputed = [f"_{c}" for c in FEATURE_COLUMNS]
    imputer = Imputer(inputCols=FEATURE_COLUMNS, outputCols=imputed, strategy="median")
    assembler = VectorAssembler(inputCols=imputed, outputCol="features", handleInvalid="keep")
    return Pipeline(stages=[imputer, assembler])


def train_remaining_life(train: DataFrame, seed: int = 7, max_iter: int = 40, max_depth: int = 4):
    """Fit a gradient-boosted tree regressor of ``label_hours`` on the nine feature columns.

    Missing features are filled with training medians; the fitted pipeline is
    a Spark ML model that can be saved and applied to new feature rows."""
    from pyspark.ml import Pipeline
    from pyspark.ml.regression import GBTRegressor
    prep = _assembled(train)
    gbt = GBTRegressor(featuresCol="features", labelCol="label_hours", predictionCol="_pred", maxIter=max_iter,
                       maxDepth=max_depth, seed=seed, lossType="absolute")
    return Pipeline(stages=prep.getStages() + [gbt]).fit(train)


def predict_remaining_life(model, features: DataFrame) -> DataFrame:
    """Apply a fitted remaining-life model; predictions are clipped at zero hours."""
    scored = model.transform(features)
    return scored.withColumn("predicted_hours", F.greatest(F.col("_pred"), F.lit(0.0)))


def remaining_life(features: DataFrame, labels: DataFrame, cutoff_ms: int, model_path: str | None = None,
                   seed: int = 7) -> DataFrame:
    """Train on feature rows ending before ``cutoff_ms`` (with a label) and predict the rest.

    Splitting by time keeps later data out of training.  When ``model_path``
    is given the fitted pipeline is saved there for scoring new features."""
    rows = features.join(labels.select("asset_id", "window_start", "next_failure_ms", "label_hours"),
                         ["asset_id", "window_start"], "left")
    train = rows.where((F.col("window_end") < F.lit(cutoff_ms)) & F.col("label_hours").isNotNull())
    model = train_remaining_life(train, seed=seed)
    if model_path:
        model.write().overwrite().save(model_path)
    test = rows.where(F.col("window_end") >= F.lit(cutoff_ms))
    return predict_remaining_life(model, test).select("asset_id", "window_end", "predicted_hours", "label_hours")
