"""Keep or drop documents by boosted decision trees over text statistics.

A few fixed rules drop what is hopeless (very short or mostly repeated
texts).  Trees learned from quality labels judge the rest.  Chosen statistics
are monotonic: more repetition or more symbols never makes a text better.
All trees lie in flat numpy arrays, and all texts of a batch walk down
together.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lanelens.llm.frames import documents, labelled_sample, text_slices
from lanelens.llm.words import WHITE_SPACE, hash_runs, mix, ngrams, owners, runs
from lanelens.sources.tables import read_table

#: Labelled documents from which the trees are learned, at most.
SAMPLE_DOCUMENTS = 10_000
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_is = lambda chars: np.isin(np.arange(256), [ord(c) for c in chars])
SYMBOL = _is("#*$%&|<>")
_UPPER, _DIGIT, _STOP = (_is(map(chr, r)) for r in (range(65, 91), range(48, 58), b"!?"))

#: Statistic and how the chance of good quality may change as it grows: -1 only down, 0 either way.
FEATURES = (("repeat_share", -1), ("symbol_share", -1), ("dup_line_share", -1), ("stop_share", -1),
            ("upper_share", 0), ("digit_share", 0), ("word_length", 0), ("n_words", 0), ("words_a_line", 0))
BASE = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _again(keys: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(whether the text has the key more than once, whether it has it earlier)."""
    keys = keys ^ mix(owner.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    earlier, repeated = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    earlier[order[1:]] = same
    repeated[order[1:]] = same
    repeated[order[:-1]] |= same
    return repeated, earlier


def repeated_words(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Whether each word stands in a 3-word window that its text has more than once."""
    marked = np.zeros(len(words), bool)
    if len(words) > 2:
        inside = np.flatnonzero(text[2:] == text[:-2])
        found = inside[_again(ngrams(words, 3)[inside], text[inside])[0]]
        for k in range(3):
            marked[found + k] = True
    return marked


def statistics(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """BASE and FEATURES of each text."""
    n = len(offsets) - 1
    starts, ends, first = runs(~WHITE_SPACE[data], offsets)
    text = owners(first)

    def total(marked):
        sums = np.concatenate([[0], np.cumsum(marked)])
        return np.diff(sums[offsets])

    line_starts, line_ends, line_first = runs(data != 10, offsets)
    worded = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_text = owners(line_first)[worded]
    lines = hash_runs(data, line_starts[worded], line_ends[worded])
    out = {
        "n_words": np.diff(first),
        "word_chars": total(~WHITE_SPACE[data] & ((data & 0xC0) != 0x80)),
        "n_symbols": total(SYMBOL[data]),
        "n_dup_lines": np.bincount(line_text[_again(lines, line_text)[1]], minlength=n),
        "n_repeat_words": np.bincount(text[repeated_words(hash_runs(data, starts, ends), text)], minlength=n),
    }
    words, chars = np.maximum(out["n_words"], 1), np.maximum(out["word_chars"], 1)
    n_lines = np.maximum(np.bincount(line_text, minlength=n), 1)
    return out | {
        "repeat_share": out["n_repeat_words"] / words, "symbol_share": out["n_symbols"] / chars,
        "dup_line_share": out["n_dup_lines"] / n_lines, "stop_share": total(_STOP[data]) / chars,
        "upper_share": total(_UPPER[data]) / chars, "digit_share": total(_DIGIT[data]) / chars,
        "word_length": out["word_chars"] / words, "words_a_line": out["n_words"] / n_lines,
    }


class Trees(NamedTuple):
    """Nodes of all trees: a row goes to ``left`` when its feature is at most ``limit``, else to ``left`` + 1.

    A leaf points to itself and holds a ``value``.
    """

    roots: np.ndarray
    feature: np.ndarray
    limit: np.ndarray
    left: np.ndarray
    value: np.ndarray
    depth: int
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each row of features."""
        at = np.tile(self.roots, (len(x), 1))
        rows = np.arange(len(x))[:, None]
        for _ in range(self.depth):
            inner = self.left[at] != at
            at = self.left[at] + (inner & (x[rows, self.feature[at]] > self.limit[at]))
        return 1 / (1 + np.exp(-(self.base + self.value[at].sum(1))))


def fit_trees(x: np.ndarray, y: np.ndarray, monotonic: tuple[int, ...], trees: int = 60, depth: int = 3,
              rate: float = 0.2, bins: int = 32, least: float = 5.0) -> Trees:
    """Boosted trees for 0/1 labels.  ``monotonic`` has -1, 0 or 1 for each feature.

    A split on a monotonic feature must order its two values, and everything
    below keeps to its side of their middle.  Without rows or with one label
    only, the base decides (smoothed, so never 0 or 1).
    """
    base = np.log((y.sum() + 1) / (len(y) - y.sum() + 1))
    feature, limit, left, value, roots = [], [], [], [], []
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T] if len(x) else []
    codes = np.stack([np.searchsorted(c, v) for c, v in zip(cuts, x.T, strict=True)], 1) if len(x) else None
    margin = np.full(len(y), base)

    def node():
        for column, empty in ((feature, 0), (limit, 0.0), (left, len(left)), (value, 0.0)):
            column.append(empty)
        return len(left) - 1

    def grow(at, rows, g, h, level, low, high):
        best = (1e-6, None)
        weigh = lambda a, b: np.clip(-a / (b + 1.0), low, high)
        gain = lambda w, a, b: -(a * w + 0.5 * (b + 1.0) * w * w)
        whole = gain(weigh(g[rows].sum(), h[rows].sum()), g[rows].sum(), h[rows].sum())
        for f in range(x.shape[1] if level < depth else 0):
            gl = np.cumsum(np.bincount(codes[rows, f], g[rows], len(cuts[f]) + 1))
            hl = np.cumsum(np.bincount(codes[rows, f], h[rows], len(cuts[f]) + 1))
            gr, hr = gl[-1] - gl[:-1], hl[-1] - hl[:-1]
            wl, wr = weigh(gl[:-1], hl[:-1]), weigh(gr, hr)
            allowed = (hl[:-1] >= least) & (hr >= least) & ((wr - wl) * monotonic[f] >= 0)
            gains = np.where(allowed, gain(wl, gl[:-1], hl[:-1]) + gain(wr, gr, hr) - whole, -1.0)
            if len(gains) and gains.max() > best[0]:
                k = int(gains.argmax())
                best = (gains[k], (f, k, (wl[k] + wr[k]) / 2))
        if best[1] is None:
            value[at] = rate * float(weigh(g[rows].sum(), h[rows].sum()))
            margin[rows] += value[at]
            return
        f, k, middle = best[1]
        feature[at], limit[at], left[at] = f, float(cuts[f][k]), node()
        node()
        goes_left = codes[rows, f] <= k
        sides = {-1: ((middle, high), (low, middle)), 0: ((low, high),) * 2, 1: ((low, middle), (middle, high))}
        for side, (part, bounds) in enumerate(zip((goes_left, ~goes_left), sides[monotonic[f]], strict=True)):
            grow(left[at] + side, rows[part], g, h, level + 1, *bounds)

    for _ in range(trees if len(x) else 0):
        p = 1 / (1 + np.exp(-margin))
        roots.append(node())
        grow(roots[-1], np.arange(len(y)), p - y, p * (1 - p), 0, -np.inf, np.inf)
    return Trees(np.array(roots, np.int64), np.array(feature, np.int64), np.array(limit), np.array(left, np.int64),
                 np.array(value), depth, float(base))


def _matrix(found: dict[str, np.ndarray]) -> np.ndarray:
    return np.stack([found[name].astype(float) for name, _ in FEATURES], 1)


def train(sample: DataFrame) -> Trees:
    """Trees from a bounded sample of (label, text); the executors find its statistics."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_slices(batch["text"]):
                x = _matrix(statistics(data, offsets))
                yield pa.RecordBatch.from_arrays([batch["label"].slice(first, end - first), *map(pa.array, x.T)],
                                                 ["label", *(name for name, _ in FEATURES)])

    known = sample.mapInArrow(rows, "label int, " + ", ".join(f"{name} double" for name, _ in FEATURES)).toPandas()
    return fit_trees(known.iloc[:, 1:].to_numpy(), known.label.to_numpy(), tuple(way for _, way in FEATURES))


def judge(docs: DataFrame, trees: Trees) -> DataFrame:
    """(doc_id, the BASE statistics, base_failed, score, kept) of whole texts; a null text has no words and fails."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_slices(batch["text"]):
                found = statistics(data, offsets)
                failed = (found["n_words"] < MIN_WORDS) | (
                    100 * found["n_repeat_words"] > MAX_REPEAT_PERCENT * found["n_words"])
                score = trees.score(_matrix(found))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, end - first), *(pa.array(found[c].astype(np.int64)) for c in BASE),
                     pa.array(failed), pa.array(score), pa.array(~failed & (score >= 0.5))],
                    ["doc_id", *BASE, "base_failed", "score", "kept"])

    return docs.select("doc_id", "text").mapInArrow(
        rows, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {', '.join(f'{c} long' for c in BASE)}, "
              "base_failed boolean, score double, kept boolean")


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    docs = documents(spark, folder)
    return judge(docs, train(labelled_sample(docs, read_table(spark, folder, "labels"), "quality", SAMPLE_DOCUMENTS)))
