"""Digest columns of the document queries against plain versions, on a small folder of made-up texts."""

import hashlib
import os
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from lanelens.llm import byte_bpe, sharding, token_files

TEXTS = [None, "", "Plain words, twice. Plain words!", "Naïve – ünï  \n\n 12½", "হয়, y", "x" * 300, "Plain words, twice. Plain words!"]
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("documents"))
    spark.createDataFrame([(3 * i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string").repartition(3).write.parquet(
        f"{path}/documents.parquet")
    return path


def _packed(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def test_shards_carry_size_and_checksum(spark, folder):
    found = {r.doc_id: r for r in sharding.shard_documents(spark, folder).collect()}
    assert len(found) == len(TEXTS)
    slots = {}
    for i, text in enumerate(TEXTS):
        r, data = found[3 * i], (text or "").encode()
        assert (r["size"], r.text_crc32, r.law) == (len(data) + 1, zlib.crc32(data), "key")
        assert 0 <= r.shard < 16 and r.grown_shard in (r.shard, 16)
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_byte_ids_and_decoded_bytes_have_the_right_digests(spark, folder):
    library = tiktoken.Encoding("own", pat_str=PATTERN, special_tokens={},
                                mergeable_ranks=byte_bpe.vocabulary(byte_bpe.vocabulary_path()).ids)
    found = {r.doc_id: tuple(r)[1:] for r in byte_bpe.encode_documents(spark, folder).collect()}
    for i, text in enumerate(TEXTS):
        ids = library.encode_ordinary(text or "")
        assert found[3 * i] == (len(ids), hashlib.sha256(_packed(ids)).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest())


def test_written_ids_have_the_right_starts_and_checksums(spark, folder):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.DEFAULT_TOKENIZER))
    found = {r.doc_id: tuple(r)[1:] for r in token_files.write_and_read_documents(spark, folder).collect()}
    start = 0
    for i, text in enumerate(TEXTS):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert found[3 * i] == (start, len(ids), zlib.crc32(_packed(ids)))
        start += len(ids)
