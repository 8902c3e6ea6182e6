"""Toxicity scores from character n-grams, by a linear model on naive Bayes ratios.

Each n-gram that a text holds counts as its naive Bayes log-count ratio: how much more often toxic
texts hold it than others. A logistic regression then weighs these values, so that the ratios
steer the model and the regression corrects what they count twice. n-grams are hashed into a
fixed number of features; only those that tell the classes apart go into the regression, with ratios
too large to come from chance.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlift.llm.words import text_chunks

CHUNK_BYTES = 1 << 20
FEATURE_BITS = 20
ORDERS = (4, 5, 6)
LEAST_TEXTS = 4
LEAST_RATIO = 1.0
LEAST_ERRORS = 4.0
MULTIPLIER = np.uint32(0x9E3779B1)


def gram_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Row and feature of every character n-gram of every text, lower-cased, with repeats."""
    # A blank before and after each text marks its first and last word like any other.
    joined = [f" {t.lower()} " for t in texts]
    sizes = np.array([len(t) for t in joined])
    points = np.frombuffer("".join(joined).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    points = np.where((points >= 9) & (points <= 13), np.uint32(32), points)
    ends = np.repeat(np.cumsum(sizes), sizes)
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), sizes)
    rows, features = [], []
    hashed = points * MULTIPLIER
    for order in range(2, max(ORDERS) + 1):
        hashed = (hashed[:-1] ^ (hashed[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA6B) + points[order - 1 :] * MULTIPLIER
        if order in ORDERS:
            inside = np.arange(len(hashed)) + order <= ends[: len(hashed)]
            mixed = (hashed ^ (hashed >> np.uint32(13))) * np.uint32(0xC2B2AE35)
            rows.append(owner[: len(hashed)][inside])
            features.append((mixed >> np.uint32(32 - FEATURE_BITS)).astype(np.int32)[inside])
    return np.concatenate(rows), np.concatenate(features)


def distinct(rows: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.unique(rows.astype(np.int64) << FEATURE_BITS | features)
    return pairs >> FEATURE_BITS, (pairs & ((1 << FEATURE_BITS) - 1)).astype(np.int32)


@dataclass(frozen=True)
class ToxicityModel:
    """Weight of each hashed n-gram (ratio times regression weight) and the intercept."""

    weights: np.ndarray
    intercept: float

    def scores(self, texts: list[str]) -> np.ndarray:
        rows, features = gram_features(texts)
        told = self.weights[features] != 0
        rows, features = distinct(rows[told], features[told])
        total = np.bincount(rows, weights=self.weights[features], minlength=len(texts)) + self.intercept
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def _text_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each feature, the number of a task's texts of either class that hold it."""
    counts = np.zeros((2, 1 << FEATURE_BITS), dtype=np.int32)
    for batch in batches:
        for start, texts in text_chunks(batch.column("text"), CHUNK_BYTES):
            rows, features = distinct(*gram_features([t or "" for t in texts.to_pylist()]))
            toxic = batch.column("toxic").slice(start, len(texts)).to_numpy(zero_copy_only=False).astype(bool)[rows]
            counts[0] += np.bincount(features[~toxic], minlength=counts.shape[1]).astype(np.int32)
            counts[1] += np.bincount(features[toxic], minlength=counts.shape[1]).astype(np.int32)
    some = np.flatnonzero(counts.any(axis=0)).astype(np.int32)
    for part in np.array_split(some, len(some) // 100_000 + 1):
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(counts[0][part]), pa.array(counts[1][part])], ["feature", "others", "toxic"])


def _chosen_features(chosen: np.ndarray):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = np.full(1 << FEATURE_BITS, -1, dtype=np.int32)
        place[chosen] = np.arange(len(chosen))
        for batch in batches:
            for start, texts in text_chunks(batch.column("text"), CHUNK_BYTES):
                rows, features = gram_features([t or "" for t in texts.to_pylist()])
                held = place[features] >= 0
                rows, features = distinct(rows[held], place[features[held]])
                bounds = np.searchsorted(rows, np.arange(len(texts) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("toxic").slice(start, len(texts)), pa.ListArray.from_arrays(pa.array(bounds), pa.array(features))], ["toxic", "features"]
                )

    return run


def logistic_weights(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray, toxic: np.ndarray, penalty: float, weight: float = 1.0, steps: int = 300
) -> tuple[np.ndarray, float]:
    """Weights and intercept of a ridge logistic regression, by accelerated gradient steps."""
    width, held = len(values), values[columns]
    squares = np.bincount(rows, weights=held**2, minlength=len(toxic)) + 1
    rate = 1 / (0.25 * squares.mean() * 4 + penalty)
    share = np.where(toxic == 1, weight, 1.0)
    share /= share.sum()
    weights = ahead = np.zeros(width + 1)
    before, momentum = np.inf, 1.0
    for _ in range(steps):
        total = np.bincount(rows, weights=held * ahead[columns], minlength=len(toxic)) + ahead[-1]
        chance = 1 / (1 + np.exp(-np.clip(total, -500, 500)))
        error = share * (chance - toxic)
        slope = np.append(np.bincount(columns, weights=held * error[rows], minlength=width), error.sum())
        slope[:-1] += penalty * ahead[:-1]
        loss = (share * (np.logaddexp(0, total) - toxic * total)).sum() + penalty / 2 * (ahead[:-1] ** 2).sum()
        if loss > before:  # too long a step: start again from the last good point
            rate, ahead, momentum, before = rate / 2, weights, 1.0, np.inf
            continue
        before = loss
        new = ahead - rate * slope
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead, weights, momentum = new + (momentum - 1) / following * (new - weights), new, following
    return weights[:-1], float(weights[-1])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_labels: int = 20_000,
    toxic_weight: float = 5.0,
    penalty: float = 1e-4,
) -> ToxicityModel | None:
    """Learn from labelled texts; None if there are no texts of both classes.

    At most ``max_labels`` labelled ids take part, chosen by a hash of the id. A toxic text counts
    ``toxic_weight`` times, as such texts are few. Labels that are null
    or not 0 or 1 are left out, and so are ids labelled both ways. Texts are counted and turned into
    features on the cluster; the regression itself sees only the few features of each text.
    """
    sample = (
        labels.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{label_column}`").cast("int").alias("toxic"))
        .where("id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("id")
        .agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("most"))
        .where("toxic = most")
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_labels)
        .select("id", "toxic")
    )
    source = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").cast("string").alias("text"))
    known = source.join(F.broadcast(sample), "id").select("text", "toxic")  # max_labels rows at most
    counts = known.mapInArrow(_text_counts, "feature int, others int, toxic int")
    counts = counts.groupBy("feature").agg(F.sum("others").alias("others"), F.sum("toxic").alias("toxic"))
    counts = counts.where(F.col("others") + F.col("toxic") >= LEAST_TEXTS).toPandas()
    if not len(counts) or not counts["others"].sum() or not counts["toxic"].sum():
        return None
    counts = counts.sort_values("feature")
    share = [(counts[c] + 1) / (counts[c] + 1).sum() for c in ("toxic", "others")]
    ratios = np.log(share[0] / share[1]).to_numpy()
    error = np.sqrt(1 / (counts["toxic"] + 1) + 1 / (counts["others"] + 1)).to_numpy()
    chosen = np.abs(ratios) >= np.maximum(LEAST_RATIO, LEAST_ERRORS * error)
    features, ratios = counts["feature"].to_numpy()[chosen], ratios[chosen]

    held = known.mapInArrow(_chosen_features(features), "toxic int, features array<int>").toArrow()
    lists = held["features"].combine_chunks()
    rows = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    learned, intercept = logistic_weights(rows, lists.flatten().to_numpy(), ratios, held["toxic"].to_numpy().astype(float), penalty, toxic_weight)
    weights = np.zeros(1 << FEATURE_BITS, dtype=np.float32)
    weights[features] = learned * ratios
    return ToxicityModel(weights, intercept)


def _score(shared):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for start, texts in text_chunks(batch.column("text"), CHUNK_BYTES):
                found = model.scores([t or "" for t in texts.to_pylist()])
                yield pa.RecordBatch.from_arrays([batch.column("row").slice(start, len(texts)), pa.array(found)], ["row", "score"])

    return run


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, text_column: str = "text", into: str = "score") -> DataFrame:
    """Add each whole text's toxicity from 0 to 1.

    Null and empty texts get the score of a text without telling n-grams. Without a model every score is
    0. An input column named ``into`` is replaced, all others pass through. An empty table gives an
    empty result.
    """
    others = [c for c in docs.columns if c != into]
    if model is None:
        return docs.select(*(F.col(f"`{c}`") for c in others), F.lit(0.0).alias(into))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in others)).alias("row"), F.col(f"`{text_column}`").cast("string").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)  # as large as the hashed feature space
    found = rows.mapInArrow(_score(shared), rows.select("row").schema.add("score", "double"))
    return found.select(*(F.col(f"row.`{c}`") for c in others), F.col("score").alias(into))


def held_out(doc_id: Column) -> Column:
    """Whether an id belongs to the third of all documents that never trains a model."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))
