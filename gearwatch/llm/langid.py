"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gearwatch.session import ship_package

#: N-grams of one to three characters are hashed to so many features.
FEATURES = 1 << 16
UNDETERMINED = "und"
FACTORS = np.array([2654435761, 2246822519, 3266489917], np.uint32)


@dataclass
class Model:
    """Learned languages and, for each feature and language, IDF times weight over the temperature."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray


def features(text: str) -> list[np.ndarray]:
    """Feature numbers of all n-grams of the lower-cased text, one array for each length."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")
    out, mixed = [], np.zeros(len(codes), np.uint32)
    for n in range(3):
        mixed = (mixed[: len(codes) - n] + codes[n:]) * FACTORS[n]
        out.append((mixed ^ (mixed >> 15)) >> np.uint32(16 - n) & np.uint32(FEATURES - 1))
    return out


def document_frequencies(training: DataFrame) -> tuple[np.ndarray, int]:
    """Number of training texts that hold each feature, over all of them, and the number of texts."""
    ship_package(training.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, texts = np.zeros(FEATURES + 1, np.int64), 0
        for batch in batches:
            for text in batch.column(0):
                held[np.unique(np.concatenate(features(text.as_py())))] += 1
                texts += 1
        held[FEATURES] = texts
        at = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(held[at])], ["feature", "texts"])

    rows = training.select("text").mapInArrow(count, "feature long, texts long").groupBy("feature").agg(F.sum("texts").alias("texts")).toPandas()
    held = np.zeros(FEATURES + 1, np.int64)
    held[rows["feature"].to_numpy(np.int64)] = rows["texts"].to_numpy(np.int64)
    return held[:FEATURES], int(held[FEATURES])


def balanced_sample(training: DataFrame, texts: int, max_languages: int) -> DataFrame:
    """About ``texts`` different texts, as many of each language as far as there are, picked by a hash of the text."""
    hashed = F.xxhash64("text")
    counts = training.select("lang", hashed.alias("text")).distinct().groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(max_languages).collect()
    if not counts:
        return training.limit(0)
    each = math.ceil(texts / len(counts))
    # Twice the share leaves enough texts of each language to take the first ones of.
    share = F.create_map(*(F.lit(x) for row in counts for x in (row["lang"], min(1.0, 2 * each / row["count"]))))
    place = F.pmod(hashed, F.lit(1 << 30)) / float(1 << 30)
    picked = training.where(place < share[F.col("lang")]).select("lang", "text").distinct().withColumn("place", place)
    numbered = picked.withColumn("number", F.row_number().over(Window.partitionBy("lang").orderBy("place", "text")))
    return numbered.where(F.col("number") <= each).orderBy("place", "text", "lang").select("lang", "text")


def follow_the_leader(examples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, epochs: int = 3,
                      rate: float = 1.0, smoothing: float = 1.0, l1: float = 0.02, l2: float = 0.02) -> np.ndarray:
    """Weights by follow-the-regularised-leader: each coordinate has its own rate, and the L1 penalty keeps rare ones at 0."""
    lead, squares = np.zeros((FEATURES + 1, classes)), np.zeros((FEATURES + 1, classes))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        z = lead[at]
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((smoothing + np.sqrt(squares[at])) / rate + l2)

    for _ in range(epochs):
        for (at, values), label in zip(examples, labels):
            now = weights(at)
            error = softmax(values @ now)
            error[label] -= 1
            gradient = np.outer(values, error)
            grown = squares[at] + gradient**2
            lead[at] += gradient - (np.sqrt(grown) - np.sqrt(squares[at])) / rate * now
            squares[at] = grown
    return weights(slice(None))


def softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of all scores, from 1 on, under which held-back labels are most probable.

    It never sharpens: where all held-back labels are right, no score would be sharp enough."""
    if not len(labels):
        return 1.0
    losses = {t: -np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in np.geomspace(1, 20, 61)}
    return float(min(losses, key=losses.get))


def fit(training: DataFrame, sample_texts: int = 2000, max_languages: int = 500) -> Model:
    """Learn from ``text`` and ``lang``; rows where either is null are ignored.

    Document frequencies cover all rows.  The classifier is fitted on about ``sample_texts`` rows, of which every fifth
    sets the temperature instead.  The most frequent ``max_languages`` values can be learned.  Without any labelled
    text the model knows no language."""
    known = training.select("text", "lang").where("text is not null and lang is not null")
    held, texts = document_frequencies(known)
    idf = np.log((1 + texts) / (1 + held)) + 0.1

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                at, counts = np.unique(np.concatenate(features(text.as_py())), return_counts=True)
                values = counts * idf[at] * 100 / max(1, len(text.as_py()))
                yield pa.RecordBatch.from_pydict({"lang": [lang], "at": [at.astype(np.int32)], "held": [values.astype(np.float32)]})

    rows = balanced_sample(known, sample_texts, max_languages).mapInArrow(rare, "lang string, at array<int>, held array<float>").toPandas()
    languages = sorted(set(rows["lang"]))
    if not languages:
        return Model([], np.zeros((FEATURES, 0), np.float32), np.zeros(0))
    labels = np.searchsorted(languages, rows["lang"].to_numpy(str))
    examples = [(np.append(at, np.int32(FEATURES)), np.append(values, np.float32(1))) for at, values in zip(rows["at"], rows["held"])]
    order = np.random.default_rng(0).permutation(len(labels))
    tuned, learned = order[::5] if len(order) >= 50 else order[:0], order if len(order) < 50 else np.delete(order, np.s_[::5])
    weights = follow_the_leader([examples[i] for i in learned], labels[learned], len(languages))
    scores = np.array([examples[i][1] @ weights[examples[i][0]] for i in tuned]).reshape(len(tuned), len(languages))
    heat = temperature(scores, labels[tuned])
    return Model(languages, (weights[:FEATURES] * idf[:, None] * 100 / heat).astype(np.float32), weights[FEATURES] / heat)


def predict(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the calibrated probability of the most probable language for the whole text.

    Null texts, texts without a letter, and all texts of a model without languages are ``und`` with score 0."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def guess(texts: pa.Array) -> pa.Array:
        own = shared.value
        names, scores = [], []
        for text in texts:
            text = text.as_py()
            if text is None or not own.languages or not any(map(str.isalpha, text)):
                names.append(UNDETERMINED)
                scores.append(0.0)
                continue
            total = sum(own.weights[at].sum(axis=0, dtype=np.float64) for at in features(text))
            chance = softmax(total / len(text) + own.bias)
            best = int(np.argmax(chance))
            names.append(own.languages[best])
            scores.append(float(chance[best]))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    found = docs.withColumn("_found", guess(F.col(text_col)))
    return found.withColumns({"lang_pred": F.col("_found.lang_pred"), "score": F.col("_found.score")}).drop("_found")
