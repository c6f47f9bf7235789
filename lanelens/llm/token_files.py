"""Write documents as token ids in Parquet files that allow selective reads.

One row holds a document's id, its number of tokens and the ids as a list.
Files, and rows within them, are in ascending order of ``doc_id``.  Ids are
dictionary-encoded where that pays and delta-encoded elsewhere; row groups
are small, and pages hold few rows and are indexed.  A reader of some
documents, or of the counts alone, therefore touches only their pages.

Encoding is done by the ``tokenizers`` library.  White space always separates
tokens in this vocabulary, so a word is encoded when it is new and kept in a
bounded cache.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanelens.llm.frames import documents, text_slices
from lanelens.llm.words import WHITE_SPACE, hash_runs, runs, spread
from lanelens.session import run_folder

DEFAULT_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
#: The cache has places for 2 ** CACHE_BITS words, and room for about CACHE_IDS ids of theirs.
CACHE_BITS = 21
CACHE_IDS = 8_000_000
WORDS_AT_ONCE = 2_000
LAYOUT = {
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(64 << 10),
    "parquet.page.row.count.limit": "500",
    "parquet.writer.version": "PARQUET_2_0",  # delta encoding where a dictionary grows too large
    "parquet.enable.dictionary": "true",
    "compression": "zstd",
}


def _table(chars: bytes | range) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


#: ASCII letters, and the signs that the tokenizer always cuts off the letters before them.
LETTERS = _table(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")
SIGNS = _table(b".,;:!?")


class WordEncoder:
    """Ids of texts by the words between ASCII white space.

    Words are found, looked up and put together again as arrays; only new
    ones go through the tokenizer, many as one text.  A word is known by its
    64-bit hash, without regard to the case of A-Z, which the tokenizer
    ignores.  Signs after ASCII letters count as a word of their own.

    The cache has a place for each value of the hash's first bits, and a new
    word takes the place of an older one.  All are forgotten when their ids
    take up too much memory.
    """

    #: Stands between words that are encoded together; words that hold it are encoded alone.
    BETWEEN = 0

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.between, = self._encode(bytes([self.BETWEEN]))
        suffix, vocabulary = self.tokenizer.model.end_of_word_suffix, self.tokenizer.get_vocab()
        self.ends_letters = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_letters[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self._forget()

    def _forget(self) -> None:
        self.ids = np.zeros(0, np.int32)
        self.keys = np.zeros(1 << CACHE_BITS, np.uint64)
        self.at, self.n = np.zeros((2, 1 << CACHE_BITS), np.int32)

    def _encode(self, text: bytes) -> np.ndarray:
        found, = self.tokenizer.encode_batch_fast([text.decode()], add_special_tokens=False)
        return np.array(found.ids, np.int32)

    def _encode_words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                      letters: bool) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all words, number of ids of each).

        Words of ASCII letters end with a token that says so.  Others need a
        separator, which has a token of its own.
        """
        between = np.frombuffer(b" " if letters else b" \x00 ", np.uint8)
        ids, counts = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for k in range(0, len(starts), WORDS_AT_ONCE):
            first, size = starts[k:k + WORDS_AT_ONCE], (ends - starts)[k:k + WORDS_AT_ONCE]
            stops = np.cumsum(size + len(between))
            text = np.zeros(stops[-1], np.uint8)
            text[spread(stops - len(between) - size, size)] = data[spread(first, size)]
            for back, sign in enumerate(between[::-1], 1):
                text[stops - back] = sign
            found = self._encode(text.tobytes())
            last = np.flatnonzero(self.ends_letters[found] if letters else found == self.between)
            if len(last) != len(size):
                raise ValueError("the tokenizer doesn't separate words at white space")
            counts.append(np.diff(last, prepend=-1) - (not letters))
            ids.append(found if letters else found[found != self.between])
        return np.concatenate(ids), np.concatenate(counts)

    def _learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(place in ``ids``, number of ids) of each new word."""
        at, n = np.zeros((2, len(starts)), np.int64)
        count = lambda found: np.concatenate([[0], np.cumsum(found)])
        not_letters, separators = count(~LETTERS[data]), count(data == self.BETWEEN)
        letters = not_letters[starts] == not_letters[ends]
        alone = separators[starts] < separators[ends]
        order = np.concatenate([np.flatnonzero(k) for k in (letters, ~letters & ~alone, alone)])
        ids, counts = zip(self._encode_words(data, starts[letters], ends[letters], True),
                          self._encode_words(data, starts[~letters & ~alone], ends[~letters & ~alone], False), strict=True)
        whole = [self._encode(data[a:b].tobytes()) for a, b in zip(starts[alone], ends[alone], strict=True)]
        n[order] = np.concatenate([*counts, np.array([len(w) for w in whole], np.int64)])
        at[order] = len(self.ids) + np.cumsum(n[order]) - n[order]
        self.ids = np.concatenate([self.ids, *ids, *whole])
        return at, n

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts, first id of each text and the total), from UTF-8 bytes and the texts' offsets in them."""
        starts, ends, _ = runs(~WHITE_SPACE[data], offsets)
        # Cut off the signs at the end of words that have nothing but letters before them.
        places = np.arange(1, len(data) + 1)
        stems = np.maximum(starts, np.maximum.accumulate(np.where(SIGNS[data], 0, places))[ends - 1])
        not_letters = np.concatenate([[0], np.cumsum(~LETTERS[data])])
        cut = (stems > starts) & (stems < ends) & (not_letters[stems] == not_letters[starts])
        starts, ends = np.sort(np.concatenate([starts, stems[cut]])), np.sort(np.concatenate([ends, stems[cut]]))

        if len(self.ids) > CACHE_IDS:
            self._forget()
        keys = hash_runs(data, starts, ends, lower=True)
        slots = (keys >> np.uint64(64 - CACHE_BITS)).astype(np.int64)
        at, n = self.at[slots], self.n[slots]
        new = np.flatnonzero((self.keys[slots] != keys) | (n == 0))
        _, first, which = np.unique(keys[new], return_index=True, return_inverse=True)
        first = new[first]
        new_at, new_n = self._learn(data, starts[first], ends[first])
        at[new], n[new] = new_at[which], new_n[which]
        # Of two new words with one place the last one must take it with all three values.
        taken, last = np.unique(slots[first][::-1], return_index=True)
        last = len(first) - 1 - last
        self.keys[taken], self.at[taken], self.n[taken] = keys[first][last], new_at[last], new_n[last]
        bounds = np.concatenate([[0], np.cumsum(n)])
        return self.ids[spread(at, n)], bounds[np.searchsorted(starts, offsets)]


@lru_cache(2)
def word_encoder(path: str) -> WordEncoder:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(path)


def write_tokens(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = END_ID) -> None:
    """Write (doc_id, n_tokens, token_ids, part) of ``docs`` to the new folder ``path``.

    Each document ends with ``end_id``; a null or empty text has nothing else.
    ``part`` numbers the files in the order of their documents.  Null ids come first.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            for first, stop, data, offsets in text_slices(batch["text"]):
                ids, bounds = encoder.encode(data, offsets)
                ids = np.insert(ids, bounds[1:], end_id)
                bounds += np.arange(len(bounds))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, stop - first), pa.array(np.diff(bounds)),
                     pa.ListArray.from_arrays(bounds.astype(np.int32), pa.array(ids, pa.int32()))],
                    ["doc_id", "n_tokens", "token_ids"])

    (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(rows, "doc_id long, n_tokens long, token_ids array<int>")
     .withColumn("part", F.spark_partition_id()).write.options(**LAYOUT).parquet(path))


def token_starts(read: DataFrame, written: DataFrame) -> DataFrame:
    """``read`` with ``start``, the number of ids before each document.

    ``read`` has ``doc_id``, ``part`` and ``n_tokens``; the files' totals come
    from the counts in ``written`` without its ids.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = written.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ahead"))
    inside = Window.partitionBy("part").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, 0)
    return (read.withColumn("start", F.sum("n_tokens").over(inside) - F.col("n_tokens")).join(parts, "part")
            .withColumn("start", F.col("start") + F.col("ahead")).drop("ahead"))


def write_and_read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents' tokens, read them back: start, number and checksum of each document's ids."""
    path = run_folder(spark, "token-files")
    write_tokens(documents(spark, folder), path)

    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [zlib.crc32(ids.values.to_numpy().astype("<i4").tobytes()) for ids in batch["token_ids"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["part"], batch["n_tokens"], pa.array(sums, pa.int64())],
                                             ["doc_id", "part", "n_tokens", "ids_crc32"])

    written = spark.read.parquet(path)
    read = written.mapInArrow(checksums, "doc_id long, part int, n_tokens long, ids_crc32 long")
    return token_starts(read, written).select("doc_id", "start", "n_tokens", "ids_crc32")
