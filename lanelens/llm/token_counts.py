"""Count the tokens of texts, each distinct text once for every version of the tokenizer.

Counts are kept in a cache: Parquet files in one folder for each tokenizer
version, with the SHA-256 digest of the text and its number of tokens.  A run
joins the digests of its texts to the cache, encodes only one text for each
digest that is not there, and appends those counts.  The version is a digest
of the vocabulary file and the library's version, so another vocabulary never
meets old counts.

Texts are compared byte by byte, as the tokenizer tells all bytes apart; only
a null text is brought to a common form, the empty one.  Texts travel to be
encoded after copies of them are combined, and not at all while the digests
that are missing are few enough to be sent to every task.

A text has as many tokens as its words, each with the space before it, so a
word that returns is looked up instead of encoded again.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanelens.llm.frames import BATCH_BYTES, documents, text_slices
from lanelens.session import completed_parts, materialize, run_folder, setting

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
#: Characters after which a long text may be cut into pieces that are encoded one by one.
PIECE_CHARS = 1 << 18
#: The tokenizer always starts a new token at a space that follows another character.
CUT = re.compile(r"\S ")
WORD_STARTS = re.compile(r"(?<=\S)(?= )")
#: Words whose counts a Python worker keeps, and the characters of the longest that it keeps.
CACHE_WORDS = 200_000
WORD_CHARS = 32
MAX_TOKENS = 1024


def _words_stand_alone(library) -> bool:
    """Whether a word with the space before it has the same tokens alone as in a text."""
    from tokenizers.pre_tokenizers import ByteLevel

    cut = library.pre_tokenizer
    return (isinstance(cut, ByteLevel) and cut.use_regex and not cut.add_prefix_space
            and library.normalizer is None and library.truncation is None and library.padding is None
            and not any(t.lstrip or t.rstrip or re.search(r"\s", t.content)
                        for t in library.get_added_tokens_decoder().values()))


def counter(library) -> Callable[[str], int]:
    """A function that gives the number of tokens of a text."""
    def count(text: str) -> int:
        return len(library.encode(text, add_special_tokens=False))

    if not _words_stand_alone(library):
        return count
    known = lru_cache(CACHE_WORDS)(count)
    return lambda text: sum(known(w) if len(w) <= WORD_CHARS else count(w) for w in WORD_STARTS.split(text))


@lru_cache(2)
def _counter(path: str) -> Callable[[str], int]:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    return counter(Tokenizer.from_file(path))


def tokenizer_version(path: str) -> str:
    """A digest of the vocabulary file and of the library's version."""
    import tokenizers

    with open(path, "rb") as f:
        return hashlib.sha256(f.read() + tokenizers.__version__.encode()).hexdigest()[:32]


def pieces(text: str, chars: int = PIECE_CHARS) -> list[str]:
    """``text`` in pieces of at least ``chars`` characters whose tokens are those of the whole."""
    cuts = [0]
    while len(text) - cuts[-1] > chars and (found := CUT.search(text, cuts[-1] + chars - 1)):
        cuts.append(found.start() + 1)
    return [text[a:b] for a, b in pairwise([*cuts, len(text)])]


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _encode(texts: DataFrame, tokenizer: str) -> DataFrame:
    """(digest, n_tokens) for rows of (digest, text)."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(tokenizer)
        for batch in batches:
            for first, end, data, offsets in text_slices(batch["text"]):
                packed = data.tobytes()
                counts = []
                for a, b in pairwise(offsets.tolist()):
                    counts.append(sum(map(count, pieces(packed[a:b].decode()))))
                yield pa.RecordBatch.from_arrays([batch["digest"].slice(first, end - first), pa.array(counts, pa.int64())],
                                                 ["digest", "n_tokens"])

    return texts.select("digest", "text").mapInArrow(rows, "digest binary, n_tokens long")


def count_tokens(docs: DataFrame, cache: str, tokenizer: str | None = None) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for every row of ``docs``; new counts are appended to the folder ``cache``.

    Special strings inside a text count as the library takes them by default.
    A null text counts as an empty one, with no tokens.  Repeated rows and
    rows without an id are counted like others.  A text of any length is
    counted whole, in pieces.  Other columns are not looked at.  An empty
    table gives an empty result and leaves the cache as it is.  Two runs that
    append the same text at once do no harm: its counts are equal.
    """
    spark = docs.sparkSession
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    version = tokenizer_version(tokenizer)
    counted = f"{cache.rstrip('/')}/version={version}"
    work = run_folder(spark, "token-counts")
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", _digest(text).alias("digest"), F.octet_length(text).cast("long").alias("n_bytes"))
    wanted = materialize(keyed.select("digest").distinct(), f"{work}/wanted")
    missing = wanted
    if version in completed_parts(spark, cache, "version"):
        missing = materialize(wanted.join(spark.read.parquet(counted), "digest", "left_anti"), f"{work}/missing")
    if not missing.isEmpty():
        texts = docs.select(_digest(text).alias("digest"), text.alias("text")).dropDuplicates(["digest"])
        with setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES):
            _encode(texts.join(missing, "digest", "left_semi"), tokenizer).write.mode("append").parquet(counted)
    elif wanted.isEmpty():
        return keyed.select("doc_id", "n_bytes", F.lit(0).cast("long").alias("n_tokens"))
    # Written first, so that the join below reads both sides as they are and a frequent text can be split.
    counts = materialize(spark.read.parquet(counted).join(wanted, "digest", "left_semi").dropDuplicates(["digest"]),
                         f"{work}/counts")
    return keyed.join(counts, "digest").select("doc_id", "n_bytes", "n_tokens")


def count_documents(spark: SparkSession, folder: str, cache: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether they exceed ``MAX_TOKENS``.

    Without ``cache`` the counts start in a new folder, and every distinct text is encoded.
    """
    counts = count_tokens(documents(spark, folder), cache or run_folder(spark, "token-count-cache"))
    return counts.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)
