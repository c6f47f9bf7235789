"""Quality scores from attention over a document's passages.

Labels say whether a whole document is good, not which part of it is bad.
Each passage of 64 words is encoded from its statistics, a gated attention
(Ilse et al., "Attention-based Deep Multiple Instance Learning", ICML 2018)
weighs the passages, and the weighted sum of their codes is scored.
Everything is learned together from the documents' labels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanelens.llm.frames import documents, labelled_sample, text_slices
from lanelens.llm.quality_rules import SYMBOL, repeated_words
from lanelens.llm.words import WHITE_SPACE, hash_runs, owners, runs
from lanelens.sources.tables import read_table

#: Labelled documents from which the model is learned, at most.
SAMPLE_DOCUMENTS = 6_000
PASSAGE_WORDS = 64
CODE_SIZE = 16
#: Kinds of bytes whose share of a passage is a statistic.
_KINDS = [SYMBOL, *(np.array([f(chr(b)) and b < 128 for b in range(256)])
                    for f in (str.isupper, str.isdigit, lambda c: c in "!?", lambda c: c in ".,;:"))]
N_FEATURES = len(_KINDS) + 5


def passages(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(statistics of every passage, first passage of each text and the total).  A text without words has none."""
    starts, ends, first = runs(~WHITE_SPACE[data], offsets)
    counts = -(-np.diff(first) // PASSAGE_WORDS)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    text = np.repeat(np.arange(len(counts)), counts)
    begin = first[text] + (np.arange(len(text)) - bounds[text]) * PASSAGE_WORDS
    end = np.minimum(begin + PASSAGE_WORDS, first[text + 1])
    if not len(text):
        return np.zeros((0, N_FEATURES)), bounds
    words = hash_runs(data, starts, ends)
    length = end - begin

    def share(marked, low, high):
        sums = np.concatenate([[0], np.cumsum(marked)])
        return (sums[high] - sums[low]) / np.maximum(high - low, 1)

    same = lambda gap: np.concatenate([np.zeros(min(gap, len(words)), bool), words[gap:] == words[:-gap]])
    columns = [share(kind[data], starts[begin], ends[end - 1]) for kind in _KINDS]
    columns += [share(same(gap), begin, end) for gap in (1, 2)]
    columns += [share(repeated_words(words, owners(first)), begin, end), share(ends - starts, begin, end) / 10,
                length / PASSAGE_WORDS]
    return np.stack(columns, 1), bounds


def _attention(model: dict[str, np.ndarray], x: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """Everything on the way to ``p``, the chance of label 1 of each text; all must have a passage."""
    code = np.tanh((x - model["mean"]) / model["scale"] @ model["encode"] + model["encode_bias"])
    view, gate = np.tanh(code @ model["view"]), 1 / (1 + np.exp(-code @ model["gate"]))
    logit = (view * gate) @ model["attend"]
    text = owners(bounds)
    raised = np.exp(logit - np.maximum.reduceat(logit, bounds[:-1])[text])
    weight = raised / np.add.reduceat(raised, bounds[:-1])[text]
    pooled = np.add.reduceat(weight[:, None] * code, bounds[:-1])
    p = 1 / (1 + np.exp(-np.clip(pooled @ model["score"] + model["score_bias"], -30, 30)))
    return {"code": code, "view": view, "gate": gate, "weight": weight, "pooled": pooled, "p": p, "text": text}


def fit_attention(bags: list[np.ndarray], labels: np.ndarray, passes: int = 12, rate: float = 0.01,
                  batch: int = 64, seed: int = 1) -> dict[str, np.ndarray]:
    """The model of (passages of each document, its 0/1 label), by Adam on the log loss.

    ``prior`` is the share of label 1 (smoothed), the score of a text without words.
    """
    random = np.random.default_rng(seed)
    labels = np.asarray(labels, float)
    rows = np.concatenate([np.zeros((1, N_FEATURES)), *bags])
    model = {"mean": rows.mean(0), "scale": rows.std(0) + 0.01}
    fixed = {*model, "prior"}
    shapes = {"encode": (N_FEATURES, CODE_SIZE), "view": (CODE_SIZE, 8), "gate": (CODE_SIZE, 8), "attend": (8,),
              "score": (CODE_SIZE,)}
    model |= {k: random.normal(0, shape[0] ** -0.5, shape) for k, shape in shapes.items()}
    prior = (labels.sum() + 1) / (len(labels) + 2)
    model |= {"encode_bias": np.zeros(CODE_SIZE), "score_bias": np.log(prior / (1 - prior)), "prior": prior}
    moment = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in model.items() if k not in fixed}
    step = 0
    for _ in range(passes):
        order = random.permutation(len(bags))
        for chosen in (order[k:k + batch] for k in range(0, len(order), batch)):
            x, bounds = np.concatenate([bags[k] for k in chosen]), np.cumsum([0, *(len(bags[k]) for k in chosen)])
            s = _attention(model, x, bounds)
            error = (s["p"] - labels[chosen]) / len(chosen)
            to_pooled = (error[:, None] * model["score"])[s["text"]]
            # The softmax's derivative: how far a passage's code lies from the document's.
            to_logit = s["weight"] * ((s["code"] - s["pooled"][s["text"]]) * to_pooled).sum(1)
            both = to_logit[:, None] * model["attend"]
            to_view = both * s["gate"] * (1 - s["view"] ** 2)
            to_gate = both * s["view"] * s["gate"] * (1 - s["gate"])
            to_code = (s["weight"][:, None] * to_pooled + to_view @ model["view"].T + to_gate @ model["gate"].T) * (
                1 - s["code"] ** 2)
            slopes = {"encode": ((x - model["mean"]) / model["scale"]).T @ to_code, "encode_bias": to_code.sum(0),
                      "view": s["code"].T @ to_view, "gate": s["code"].T @ to_gate,
                      "attend": (s["view"] * s["gate"]).T @ to_logit, "score": s["pooled"].T @ error,
                      "score_bias": error.sum()}
            step += 1
            for k, slope in slopes.items():
                m, v = moment[k]
                moment[k] = m, v = [0.9 * m + 0.1 * slope, 0.999 * v + 0.001 * slope ** 2]
                model[k] = model[k] - rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return model


def train(sample: DataFrame) -> dict[str, np.ndarray]:
    """``fit_attention`` on a bounded sample of (label, text); the executors find its passages' statistics."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_slices(batch["text"]):
                x, bounds = passages(data, offsets)
                flat = pa.ListArray.from_arrays((bounds * N_FEATURES).astype(np.int32), pa.array(x.ravel()))
                yield pa.RecordBatch.from_arrays([batch["label"].slice(first, end - first), flat], ["label", "x"])

    known = sample.mapInArrow(rows, "label int, x array<double>").toPandas()
    known = known[known.x.map(len) > 0]
    return fit_attention([np.asarray(x).reshape(-1, N_FEATURES) for x in known.x], known.label.to_numpy())


def score(docs: DataFrame, model: dict[str, np.ndarray]) -> DataFrame:
    """(doc_id, score, n_passages, focus) of whole texts.

    ``focus`` is the passage, from 0, with the most attention.  A text without
    words (or null) scores the share of good documents and has no focus.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_slices(batch["text"]):
                x, bounds = passages(data, offsets)
                p, focus = np.full(end - first, model["prior"]), np.full(end - first, -1)
                filled = np.flatnonzero(np.diff(bounds))
                if len(filled):
                    packed = np.append(bounds[filled], bounds[-1])
                    found = _attention(model, x, packed)
                    p[filled] = found["p"]
                    order = np.lexsort((-found["weight"], found["text"]))
                    focus[filled] = order[packed[:-1]] - packed[:-1]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, end - first), pa.array(p), pa.array(np.diff(bounds).astype(np.int32)),
                     pa.array(focus.astype(np.int32), mask=focus < 0)], ["doc_id", "score", "n_passages", "focus"])

    return docs.select("doc_id", "text").mapInArrow(
        rows, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double, n_passages int, focus int")


def held_out():
    """A third of the documents, by id; their labels are never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    docs = documents(spark, folder)
    model = train(labelled_sample(docs, read_table(spark, folder, "labels"), "quality", SAMPLE_DOCUMENTS, held_out()))
    return score(docs, model).select("doc_id", held_out().alias("held_out"), "score",
                                     (F.col("score") >= 0.5).cast("int").alias("predicted"), "n_passages", "focus")
