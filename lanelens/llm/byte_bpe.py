"""Byte-level BPE: encode texts to token ids and decode ids to bytes.

Texts are first cut into slices (a word with the space before it, a number, a
run of signs, white space), then each slice is merged on its own.  The cuts
are found for many texts at once: characters become classes, each class is
a transition function of a small automaton, and the functions are composed
in blocks.  Composition is associative, so the state before every character
follows from the blocks' totals, and a table of (state, class) says where a
slice starts.

Distinct slices are merged once and kept in a bounded cache.  Merging works
on all new slices of one length together.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from lanelens.llm.frames import documents, text_slices

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: Slices kept in a task's cache; it starts anew beyond that.
CACHE_SLICES = 200_000
#: Slices of more bytes are merged one by one with a heap.
LONG_SLICE = 64

# Character classes.  SHORT and LONG are apostrophes before s, t, m, d and before re, ve, ll.
# A white-space character that ends its run before other text is told apart: LINK for a plain
# space, which joins what follows, and LONE for any other.  BREAK stands between texts.
LETTER, NUMBER, SIGN, SHORT, LONG, LINK, LONE, SPACE, BREAK = range(9)
# States, named for the slice that is open: none, letters, numbers, signs, a plain space,
# white space, and an ending like 're with two letters or one letter to come.
NONE, IN_LETTERS, IN_NUMBERS, IN_SIGNS, LINKED, IN_SPACE, TWO_LEFT, ONE_LEFT = range(8)


def _automaton() -> tuple[np.ndarray, np.ndarray]:
    """(next state, whether a slice starts), both by [class, state]."""
    step, starts = np.zeros((9, 8), np.uint8), np.ones((9, 8), bool)
    for kind, state in ((LETTER, IN_LETTERS), (NUMBER, IN_NUMBERS), (SIGN, IN_SIGNS),
                        (SHORT, IN_SIGNS), (LONG, IN_SIGNS), (SPACE, IN_SPACE)):
        step[kind] = state
        starts[kind, [state, LINKED]] = False
    starts[SPACE, LINKED] = True
    for kind, state in ((SHORT, ONE_LEFT), (LONG, TWO_LEFT)):
        step[kind] = state
        step[kind, [IN_SIGNS, LINKED]] = IN_SIGNS
    step[LETTER, TWO_LEFT], step[LETTER, ONE_LEFT] = ONE_LEFT, NONE
    starts[LETTER, [TWO_LEFT, ONE_LEFT]] = False
    step[LINK], step[LONE], step[BREAK] = LINKED, NONE, NONE
    return step, starts


@lru_cache(1)
def _monoid() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(state after each function from NONE, product of two functions, slice starts by [class, state]).

    The functions are those of the classes, under the classes' numbers, and all their compositions.
    """
    step, starts = _automaton()
    functions = [tuple(row) for row in step]
    number = {}
    for k, f in enumerate(functions):
        number.setdefault(f, k)
    product: dict[tuple[int, int], int] = {}
    done = 0
    while done < len(functions):
        for a, b in [(done, k) for k in range(len(functions))] + [(k, done) for k in range(done)]:
            both = tuple(functions[b][s] for s in functions[a])
            if both not in number:
                number[both] = len(functions)
                functions.append(both)
            product[a, b] = number[both]
        done += 1
    table = np.zeros((len(functions), len(functions)), np.uint8)
    for (a, b), c in product.items():
        table[a, b] = c
    return np.array([f[NONE] for f in functions], np.uint8), table, starts


def _prefixes(functions: np.ndarray, table: np.ndarray) -> np.ndarray:
    """For each place the composition of all functions up to and with it."""
    n, width = len(functions), 64
    if n <= width:
        out = functions.copy()
        for k in range(1, n):
            out[k] = table[out[k - 1], out[k]]
        return out
    flat = np.full(-(-n // width) * width, BREAK, np.uint8)
    flat[:n] = functions
    blocks = np.ascontiguousarray(flat.reshape(-1, width).T)
    for k in range(1, width):
        blocks[k] = table[blocks[k - 1], blocks[k]]
    before = _prefixes(blocks[-1], table)[:-1]
    blocks[:, 1:] = table[before, blocks[:, 1:]]
    return blocks.T.reshape(-1)[:n]


@lru_cache(1)
def _classes() -> np.ndarray:
    """LETTER, NUMBER, SPACE or SIGN of every code point."""
    kinds = np.full(0x110000, SIGN, np.uint8)
    for c in range(0x110000):
        kind = unicodedata.category(chr(c))[0]
        if kind == "L":
            kinds[c] = LETTER
        elif kind == "N":
            kinds[c] = NUMBER
    # Unicode's White_Space
    kinds[[*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = SPACE
    return kinds


def slice_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Bytes at which slices start, in UTF-8 texts that lie at ``offsets`` in ``data``."""
    if not len(data):
        return np.zeros(0, np.int64)
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    first_byte = np.flatnonzero((data & 0xC0) != 0x80)
    # One place more at the start of each text for BREAK, after which nothing is open.
    begins = np.searchsorted(first_byte, offsets[:-1])
    at = np.arange(len(points)) + np.searchsorted(begins, np.arange(len(points)), "right")
    n = len(points) + len(begins)
    code = np.zeros(n + 3, np.uint32)
    code[at] = points
    kind = np.full(n + 1, BREAK, np.uint8)
    kind[at] = _classes()[points]
    spaces = np.flatnonzero(kind == SPACE)
    ends_run = spaces[kind[spaces + 1] < SPACE]
    kind[ends_run] = np.where(code[ends_run] == 32, LINK, LONE)
    for quote in np.flatnonzero(code == 39).tolist():
        after = chr(code[quote + 1]), chr(code[quote + 2])
        if after[0] in "stmd" and code[quote + 1]:
            kind[quote] = SHORT
        elif "".join(after) in ("re", "ve", "ll"):
            kind[quote] = LONG
    reached, table, starts = _monoid()
    state = np.zeros(n + 1, np.uint8)
    state[1:] = reached[_prefixes(kind[:-1], table)]
    return first_byte[starts[kind[at], state[at]]]


class Vocabulary:
    """Token ids by bytes, bytes by id, and which pairs of ids merge."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.ids = ranks
        self.tokens = dict(zip(ranks.values(), ranks, strict=True))
        top = max(self.tokens) + 1
        self.lengths = np.zeros(top, np.int64)
        for rank, token in self.tokens.items():
            self.lengths[rank] = len(token)
        self.starts = np.concatenate([[0], np.cumsum(self.lengths)])
        self.data = np.frombuffer(b"".join(self.tokens.get(k, b"") for k in range(top)), np.uint8)
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {(ranks[t[:k]] << 32) | ranks[t[k:]]: rank for t, rank in ranks.items()
                 for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks}
        keys = np.fromiter(pairs, np.int64, len(pairs))
        order = np.argsort(keys)
        self._place(keys[order], np.fromiter(pairs.values(), np.int64, len(pairs))[order])
        self.cache: dict[bytes, bytes] = {}

    def _place(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Put the pairs into an open hash table of a power-of-two size."""
        self.mask = (1 << (2 * len(keys)).bit_length() + 1) - 1
        self.slots, self.merged = np.full(self.mask + 1, -1, np.int64), np.zeros(self.mask + 1, np.int64)
        left, slot = np.arange(len(keys)), self._slot(keys)
        while len(left):
            free = self.slots[slot] < 0
            self.slots[slot[free]] = keys[left[free]]
            won = self.slots[slot] == keys[left]
            self.merged[slot[won]] = values[left[won]]
            left, slot = left[~won], (slot[~won] + 1) & self.mask

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)).astype(np.int64) & self.mask

    def merge_rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Id of the merged pairs; a very large number where a pair does not merge."""
        keys = (a << 32) | b
        slot = self._slot(keys)
        found = self.slots[slot]
        out = np.where(found == keys, self.merged[slot], 1 << 40)
        left = np.flatnonzero((found != keys) & (found >= 0))
        while len(left):
            slot[left] = (slot[left] + 1) & self.mask
            found = self.slots[slot[left]]
            hit = found == keys[left]
            out[left[hit]] = self.merged[slot[left[hit]]]
            left = left[~hit & (found >= 0)]
        return out

    def _merge_long(self, piece: bytes) -> bytes:
        ids = [int(self.bytes[b]) for b in piece]
        before, after = [*range(-1, len(ids) - 1)], [*range(1, len(ids) + 1)]
        rank = lambda k: self.ids.get(self.tokens[ids[k]] + self.tokens[ids[after[k]]]) if after[k] < len(ids) else None
        heap = [(r, k) for k in range(len(ids)) if (r := rank(k)) is not None]
        heapq.heapify(heap)
        while heap:
            r, k = heapq.heappop(heap)
            if ids[k] < 0 or rank(k) != r:
                continue
            gone = after[k]
            ids[k], ids[gone], after[k] = r, -1, after[gone]
            if after[k] < len(ids):
                before[after[k]] = k
            for near in (before[k], k):
                if near >= 0 and (r := rank(near)) is not None:
                    heapq.heappush(heap, (r, near))
        return np.array([i for i in ids if i >= 0], "<i4").tobytes()

    def merge(self, pieces: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """(piece, its ids as little-endian 32-bit integers): always merges the first pair of lowest rank."""
        by_length = defaultdict(list)
        for piece in pieces:
            if piece in self.ids:
                yield piece, self.ids[piece].to_bytes(4, "little")
            elif len(piece) > LONG_SLICE:
                yield piece, self._merge_long(piece)
            else:
                by_length[len(piece)].append(piece)
        for length, same in by_length.items():
            ids = self.bytes[np.frombuffer(b"".join(same), np.uint8).reshape(-1, length)]
            ranks = self.merge_rank(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(-1, length - 1)
            rows = np.arange(len(same))
            while len(rows):
                at = ranks.argmin(1)
                best = ranks[np.arange(len(rows)), at]
                over = best >= 1 << 40
                if over.any():
                    for row, done in zip(rows[over].tolist(), ids[over].astype("<i4"), strict=True):
                        yield same[row], done.tobytes()
                    rows, ids, ranks, at, best = (x[~over] for x in (rows, ids, ranks, at, best))
                    if not len(rows):
                        break
                n, width = ids.shape
                line = np.arange(n)
                ids[line, at] = best
                keep = np.ones((n, width), bool)
                keep[line, at + 1] = False
                ids = ids[keep].reshape(n, width - 1)
                ranks = ranks[keep[:, 1:]].reshape(n, width - 2)
                if width == 2:
                    for row, done in zip(rows.tolist(), ids.astype("<i4"), strict=True):
                        yield same[row], done.tobytes()
                    break
                left, right = line[at > 0], line[at < width - 2]
                ranks[left, at[left] - 1] = self.merge_rank(ids[left, at[left] - 1], ids[left, at[left]])
                ranks[right, at[right]] = self.merge_rank(ids[right, at[right]], ids[right, at[right] + 1])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """Ids of each text, as little-endian 32-bit integers."""
        starts = slice_starts(data, offsets)
        first = np.searchsorted(starts, offsets).tolist()
        bounds, text = [*starts.tolist(), len(data)], data.tobytes()
        pieces = [text[a:b] for a, b in pairwise(bounds)]
        if len(self.cache) > CACHE_SLICES:
            self.cache = {}
        self.cache.update(self.merge([p for p in dict.fromkeys(pieces) if p not in self.cache]))
        ids = list(map(self.cache.__getitem__, pieces))
        return [b"".join(ids[a:b]) for a, b in pairwise(first)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The bytes of ``ids``, each token put at its offset."""
        lengths = self.lengths[ids]
        inside = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        out = np.zeros(len(inside), np.uint8)
        out[np.repeat(offsets, lengths) + inside] = self.data[np.repeat(self.starts[ids], lengths) + inside]
        return out


@lru_cache(2)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def vocabulary_path(name: str = DEFAULT_VOCABULARY) -> str:
    """The rank file in the folder that TOKENIZER_DIR names; every executor must have it there."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode(docs: DataFrame, path: str | None = None, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, token_ids, token_offsets) of ``docs``: ids and the byte at which each token starts.

    A null or empty text has no tokens.  Repeated rows are encoded each.
    Of other columns those in ``keep`` follow, the rest are left out.  Repeated
    rows are encoded each, texts of any length whole; an empty table stays empty.
    """
    path = path or vocabulary_path()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(path)
        for batch in batches:
            for first, end, data, offsets in text_slices(batch["text"]):
                found = words.encode(data, offsets)
                ids = np.frombuffer(b"".join(found), "<i4")
                bounds = np.concatenate([[0], np.cumsum([len(x) // 4 for x in found])]).astype(np.int32)
                ends = np.concatenate([[0], np.cumsum(words.lengths[ids])])
                places = (ends[:-1] - np.repeat(offsets[:-1], np.diff(bounds))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, end - first), pa.ListArray.from_arrays(bounds, pa.array(ids)),
                     pa.ListArray.from_arrays(bounds, pa.array(places)),
                     *[batch[c].slice(first, end - first) for c in keep]], ["doc_id", "token_ids", "token_offsets", *keep])

    kinds = {name: docs.schema[name].dataType.simpleString() for name in ("doc_id", *keep)}
    return docs.select("doc_id", "text", *keep).mapInArrow(
        rows, f"doc_id {kinds['doc_id']}, token_ids array<int>, token_offsets array<int>"
              + "".join(f", `{name}` {kinds[name]}" for name in keep))


def _decoded(words: Vocabulary, batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, list[bytes], list[bytes]]]:
    """(rows, their ids as little-endian 32-bit integers, their bytes) for a few rows of ``encode`` at a time."""
    for first in range(0, len(batch), 256):
        part = batch.slice(first, 256)
        ids, places = (part[c].flatten().to_numpy(zero_copy_only=False) for c in ("token_ids", "token_offsets"))
        bounds = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(part["token_ids"]), 0).to_numpy())])
        ends = np.concatenate([[0], np.cumsum(words.lengths[ids])])[bounds]
        text = words.decode(ids, places + np.repeat(ends[:-1], np.diff(bounds))).tobytes()
        packed = ids.astype("<i4").tobytes()
        yield (part, [packed[4 * a:4 * b] for a, b in pairwise(bounds.tolist())],
               [text[a:b] for a, b in pairwise(ends.tolist())])


def decode(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """(doc_id, text) of the rows of ``encode``; bytes that are no UTF-8 text become U+FFFD."""
    path = path or vocabulary_path()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, _, texts in _decoded(vocabulary(path), batch):
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array([t.decode(errors="replace") for t in texts], pa.string())],
                    ["doc_id", "text"])

    return encoded.mapInArrow(rows, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, text string")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: tokens, digest of its ids (little-endian 32-bit) and digest of the bytes that they decode to."""
    path = vocabulary_path()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sha256 = lambda values: pa.array([hashlib.sha256(v).hexdigest() for v in values], pa.string())
        for batch in batches:
            for part, ids, texts in _decoded(vocabulary(path), batch):
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array([len(i) // 4 for i in ids], pa.int64()), sha256(ids), sha256(texts)],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return encode(documents(spark, folder), path).mapInArrow(
        digests, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
