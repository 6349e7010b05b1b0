"""Toxicity scores from logistic regression over hashed word n-grams and skip-grams.

The weights are learned by FTRL-proximal: every coordinate has its own learning
rate and an L1 penalty keeps most weights at zero, so the model that scoring
sends to every executor is a short list of weights whatever the corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from starmart.llm.words import ALPHANUMERIC, mix, scan_words, slices

_SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class Training:
    """Learning settings; ``sample_rows`` bounds the labelled texts that are learned from."""

    sample_rows: int = 16_000
    bits: int = 20
    passes: int = 3
    alpha: float = 3.0
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 1.0


@dataclass(frozen=True)
class Model:
    """Non-zero weights by feature number, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float
    bits: int


def text_features(texts: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of words, pairs of neighbours and pairs one word apart, with text numbers."""
    words = scan_words(texts, ALPHANUMERIC)
    h, text = words.hashes, words.text
    shift = np.uint64(64 - bits)
    features, owners = [mix(h, 21) >> shift], [text]
    for gap in (1, 2):
        same = text[gap:] == text[:-gap]
        features.append((mix(mix(h[:-gap], 21 + gap) + h[gap:], 31) >> shift)[same])
        owners.append(text[gap:][same])
    return np.concatenate(features).astype(np.int64), np.concatenate(owners)


def _distinct(features: np.ndarray, owners: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    keys = np.unique((owners.astype(np.int64) << bits) | features)
    return keys & ((1 << bits) - 1), keys >> bits


def learn(examples: list[tuple[np.ndarray, int]], settings: Training) -> Model:
    """FTRL-proximal over (feature numbers, label) examples, in a fixed random order per pass."""
    size = (1 << settings.bits) + 1  # the last coordinate is the intercept, free of L1
    z, n = np.zeros(size), np.zeros(size)
    l1 = np.full(size, settings.l1)
    l1[-1] = 0.0
    order = np.random.default_rng(5)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        pull = np.sign(z[at]) * l1[at] - z[at]
        rate = (settings.beta + np.sqrt(n[at])) / settings.alpha + settings.l2
        return np.where(np.abs(z[at]) <= l1[at], 0.0, pull / rate)

    for _ in range(settings.passes):
        for k in order.permutation(len(examples)):
            features, label = examples[k]
            at = np.append(features, size - 1)
            w = weights(at)
            error = 1.0 / (1.0 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            grown = n[at] + error * error
            z[at] += error - (np.sqrt(grown) - np.sqrt(n[at])) / settings.alpha * w
            n[at] = grown
    final = weights(slice(None))
    kept = np.flatnonzero(final[:-1])
    return Model(kept, final[kept], float(final[-1]), settings.bits)


def fit(df: DataFrame, id_column: str, text_column: str, labels: DataFrame, settings: Training = Training()) -> Model:
    """Learn from the texts of ``df`` whose ids ``labels`` (id, ``label`` 0 or 1) names.

    At most ``settings.sample_rows`` labels are used, chosen by a hash of their id, so
    the choice is the same on every run; rows without a label are ignored.  With no
    labelled text at all the model scores every text 0.5.
    """
    chosen = (
        labels.select(F.col(id_column).alias("_id"), F.col("label").cast("int").alias("_label"))
        .dropna()
        .orderBy(F.xxhash64("_id"), "_id")
        .limit(settings.sample_rows)
    )
    sample = df.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text")).join(
        F.broadcast(chosen), "_id"
    )

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in slices(batch.column(1), _SLICE_BYTES):
                part = batch.slice(begin, end - begin)
                features, owners = _distinct(*text_features(part.column(1), settings.bits), settings.bits)
                bounds = np.searchsorted(owners, np.arange(len(part) + 1))
                lists = pa.ListArray.from_arrays(bounds.astype(np.int32), features.astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(2), lists], names=["_id", "_label", "features"]
                )

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(list(batches), schema=shape).sort_by("_id")
        examples = [
            (features.values.to_numpy().astype(np.int64), label)
            for features, label in zip(
                (f for chunk in rows["features"].chunks for f in chunk), rows["_label"].to_pylist(), strict=True
            )
        ]
        model = learn(examples, settings)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.append(model.features, -1)),
                pa.array(np.append(model.weights, model.intercept)),
            ],
            names=["feature", "weight"],
        )

    shape = pa.schema([("_id", pa.int64()), ("_label", pa.int32()), ("features", pa.list_(pa.int32()))])
    examples = sample.mapInArrow(extract, "_id long, _label int, features array<int>")
    found = examples.repartition(1).mapInArrow(train, "feature long, weight double").collect()
    weights = {r["feature"]: r["weight"] for r in found}
    intercept = weights.pop(-1, 0.0)
    features = np.array(sorted(weights), np.int64)
    return Model(features, np.array([weights[f] for f in features.tolist()]), intercept, settings.bits)


def score(df: DataFrame, text_column: str, model: Model, column: str = "score") -> DataFrame:
    """``df`` with each whole text's score from 0 to 1; higher means more likely toxic.

    Null, empty and wordless texts get the score of a text without known features.
    An existing column of that name is replaced.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = np.zeros(1 << model.bits)
        slots[model.features] = model.weights
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text_column))
            sums = [np.zeros(0)]
            for begin, end in slices(texts, _SLICE_BYTES):
                features, owners = text_features(texts.slice(begin, end - begin), model.bits)
                known = slots[features] != 0
                features, owners = _distinct(features[known], owners[known], model.bits)
                sums.append(np.bincount(owners, slots[features], minlength=end - begin))
            total = np.clip(np.concatenate(sums) + model.intercept, -30, 30)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(1.0 / (1.0 + np.exp(-total)))], names=[*batch.schema.names, column]
            )

    df = df.drop(column)
    return df.mapInArrow(add, StructType([*df.schema.fields, StructField(column, DoubleType())]))
