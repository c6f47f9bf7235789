"""Counts against the tokenizers library, and what a second run encodes."""

import os
import shutil

import pytest
from tokenizers import Tokenizer

from lanelens.llm import token_counts

SCHEMA = "doc_id long, text string, digest string"
TEXTS = [None, "", " ", "It's twelve o'clock.  \n\n Go", "<|endoftext|> and <|endoftext|>x", "naïve   x\u0085 y\x1c z",
         "word " * 3000, "A" * 4000, "It's twelve o'clock.  \n\n Go"]


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], token_counts.DEFAULT_TOKENIZER)


def _expected(tokenizer, texts):
    library = Tokenizer.from_file(tokenizer)
    return sorted((i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False)))
                  for i, t in enumerate(texts))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_only_texts_without_a_count_are_encoded(spark, tokenizer, tmp_path):
    cache = str(tmp_path / "cache")
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], SCHEMA).repartition(3)
    assert _rows(token_counts.count_tokens(docs, cache, tokenizer)) == _expected(tokenizer, TEXTS)
    counted = f"{cache}/version={token_counts.tokenizer_version(tokenizer)}"
    distinct = len({t or "" for t in TEXTS})
    assert spark.read.parquet(counted).count() == distinct
    more = [*TEXTS, "another text", *TEXTS]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(more)], SCHEMA)
    for _ in range(2):
        assert _rows(token_counts.count_tokens(docs, cache, tokenizer)) == _expected(tokenizer, more)
        assert spark.read.parquet(counted).count() == distinct + 1


def test_another_version_starts_without_counts(spark, tokenizer, tmp_path):
    other = str(tmp_path / "other.json")
    shutil.copyfile(tokenizer, other)
    with open(other, "a") as f:
        f.write("\n")
    assert token_counts.tokenizer_version(other) != token_counts.tokenizer_version(tokenizer)
    cache = str(tmp_path / "cache")
    docs = spark.createDataFrame([(0, "one text", "")], SCHEMA)
    for path in (tokenizer, other):
        assert token_counts.count_tokens(docs, cache, path).collect()[0].n_tokens == 2
    assert spark.read.parquet(cache).count() == 2


def test_pieces_have_the_tokens_of_the_whole(tokenizer):
    library = Tokenizer.from_file(tokenizer)
    for text in [t for t in TEXTS if t] + ["a  b   c\x1c d  e's 12 ?? x " * 20]:
        for chars in (1, 7, 100):
            cut = token_counts.pieces(text, chars)
            assert "".join(cut) == text
            assert [i for p in cut for i in library.encode(p).ids] == library.encode(text).ids


def test_a_word_that_returns_is_not_encoded_again(tokenizer):
    class Library:
        def __init__(self):
            self.inner, self.encoded = Tokenizer.from_file(tokenizer), []

        def __getattr__(self, name):
            return getattr(self.inner, name)

        def encode(self, text, **options):
            self.encoded.append(text)
            return self.inner.encode(text, **options)

    library = Library()
    count = token_counts.counter(library)
    assert [count("one two one, two"), count("one two two")] == [5, 3]
    assert library.encoded == ["one", " two", " one,"]


def test_words_count_like_whole_texts_for_every_tokenizer(tokenizer):
    texts = [t or "" for t in TEXTS] + ["a  b\n c \t d\x1c e\u3000 f", " x<|endoftext|> y ", "\u6f22\u5b57" * 50, "I 'm  we 're 12 34"]
    padded = Tokenizer.from_file(tokenizer)
    padded.enable_padding(length=20)
    other = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for library in (Tokenizer.from_file(tokenizer), padded, other):
        count = token_counts.counter(library)
        assert [count(t) for t in texts] == [len(library.encode(t, add_special_tokens=False)) for t in texts]


def test_empty_table_and_rows_without_id(spark, tokenizer, tmp_path):
    cache = str(tmp_path / "cache")
    assert token_counts.count_tokens(spark.createDataFrame([], SCHEMA), cache, tokenizer).isEmpty()
    docs = spark.createDataFrame([(None, "x", ""), (None, "x", ""), (5, None, "")], SCHEMA)
    assert sorted((r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, cache, tokenizer).collect()) == [
        (0, 0), (1, 1), (1, 1)]


def test_documents_over_the_limit(spark, tmp_path):
    spark.createDataFrame([(1, "word " * 1024, ""), (2, "word" + " word" * 1023, "")], SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet")
    found = {r.doc_id: (r.n_tokens, r.over_limit) for r in token_counts.count_documents(spark, str(tmp_path)).collect()}
    assert found == {1: (1025, True), 2: (1024, False)}
