"""Toxicity scores from a sparse logistic regression over hashed words.

Features are the presence of single words, of pairs of neighbours and of
pairs with one word between, hashed to a fixed number of places.  The
weights are learned with FTRL-proximal: each has its own learning rate, and
an L1 penalty keeps all at exactly 0 that the labels do not clearly call for.
The few others go to the executors with the scoring function.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanelens.llm.frames import documents, labelled_sample, text_slices
from lanelens.llm.words import PLACES, hash_runs, mix, owners, runs
from lanelens.sources.tables import read_table

#: Labelled documents from which the weights are learned, at most.
SAMPLE_DOCUMENTS = 10_000
FEATURE_BITS = 20

# Letters and digits; bytes from 128 on belong to letters outside ASCII.
_WORD_BYTE = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(feature, text) of every word, pair and skip pair; A-Z count as a-z."""
    starts, ends, first = runs(_WORD_BYTE[data], offsets)
    words, text = hash_runs(data, starts, ends, lower=True), owners(first)
    found, where = [words], [text]
    for step in (1, 2):
        same = text[step:] == text[:-step]
        pairs = mix(words[:-step] * PLACES[2 * step] + words[step:] * PLACES[2 * step + 1])
        found.append(pairs[same])
        where.append(text[step:][same])
    return (np.concatenate(found) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), np.concatenate(where)


def _distinct_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, data, offsets in text_slices(batch["text"]):
            found, text = features(data, offsets)
            both = np.unique((text << FEATURE_BITS) | found)
            bounds = np.searchsorted(both, np.arange(end - first + 1) << FEATURE_BITS).astype(np.int32)
            values = pa.array((both & ((1 << FEATURE_BITS) - 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch["label"].slice(first, end - first), pa.ListArray.from_arrays(bounds, values)],
                ["label", "features"])


def fit_ftrl(examples: list[tuple[int, np.ndarray]], passes: int = 4, rate: float = 2.0,
             l1_each: float = 5e-4, seed: int = 1) -> tuple[np.ndarray, np.ndarray, float]:
    """(features, their weights, bias) from (label, distinct features) examples.  Weights of 0 are left out.

    The L1 penalty is ``l1_each`` for each example, at least 1: a word must turn up
    in several examples before it counts.  Without examples every score is 0.5.
    """
    l1 = max(1.0, l1_each * len(examples))
    z, n = np.zeros(1 << FEATURE_BITS), np.zeros(1 << FEATURE_BITS)
    bias = bias_n = 0.0

    def weights(at):
        over = np.abs(z[at]) - l1
        return np.where(over > 0, -np.sign(z[at]) * over / ((1.0 + np.sqrt(n[at])) / rate), 0.0)

    order = np.random.default_rng(seed)
    for _ in range(passes):
        for k in order.permutation(len(examples)):
            label, at = examples[k]
            w = weights(at)
            g = 1 / (1 + np.exp(-np.clip(bias + w.sum(), -30, 30))) - label
            grown = n[at] + g * g
            z[at] += g - (np.sqrt(grown) - np.sqrt(n[at])) / rate * w
            n[at] = grown
            bias_n += g * g
            bias -= 0.1 * g / (1 + np.sqrt(bias_n))
    w = weights(slice(None))
    kept = np.flatnonzero(w)
    return kept, w[kept], float(bias)


def train(sample: DataFrame) -> tuple[np.ndarray, np.ndarray, float]:
    """``fit_ftrl`` on a bounded sample of (label, text); its features are found on the executors."""
    rows = sample.mapInArrow(_distinct_features, "label int, features array<int>").toArrow()
    # Views of the collected table, so that the driver holds the features once.
    return fit_ftrl([(label.as_py(), found.values.to_numpy()) for label, found in zip(
        rows["label"], rows["features"], strict=True)])


def _scored(batches: Iterator[pa.RecordBatch], model) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """(rows, their scores) for runs of rows."""
    kept, values, bias = model
    weights = np.zeros(1 << FEATURE_BITS)
    weights[kept] = values
    for batch in batches:
        for first, end, data, offsets in text_slices(batch["text"]):
            found, text = features(data, offsets)
            used = weights[found] != 0
            both = np.unique((text[used] << FEATURE_BITS) | found[used])
            total = np.bincount(both >> FEATURE_BITS, weights[both & ((1 << FEATURE_BITS) - 1)], end - first)
            yield batch.slice(first, end - first), 1 / (1 + np.exp(-np.clip(total + bias, -30, 30)))


def score(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, float]) -> DataFrame:
    """(doc_id, score) of the whole texts, 0 to 1.  A null or empty text scores by the bias alone."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, scores in _scored(batches, model):
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(scores)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(
        rows, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def drop_toxic(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, float], reject_from: float = 0.5) -> DataFrame:
    """``docs`` without the rows that score at least ``reject_from``."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, scores in _scored(batches, model):
            yield part.filter(pa.array(scores < reject_from))

    return docs.mapInArrow(rows, docs.schema)


def held_out():
    """A fifth of the documents, by id; their labels are never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def train_on_folder(spark: SparkSession, folder: str) -> tuple[np.ndarray, np.ndarray, float]:
    return train(labelled_sample(documents(spark, folder), read_table(spark, folder, "labels"), "toxic",
                                 SAMPLE_DOCUMENTS, held_out()))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    return score(documents(spark, folder), train_on_folder(spark, folder)).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
