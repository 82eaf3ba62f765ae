"""Tokenizer operators against the tokenizers library itself, on odd and long texts."""

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from throttlescope.llm import bpe, token_counts
from throttlescope.llm.vocabulary import Vocabulary


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def texts():
    """Made-up texts: mixed scripts, special tokens' strings, long words, long documents."""
    rng = random.Random(5)
    letters = "abcdefghijklmnopqrstuvwxyz'éèß ÀΣσςİ!!??--<|endoftext|> \t\n\xa0\x1c漢字 1234½²'s'T́e\0"
    out = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 120))) for _ in range(300)]
    syllables = ["the", "ing", "a", "tion", "er", "s", "qu", "é"]
    out += ["".join(rng.choice(syllables) for _ in range(n)) for n in (50, 900, 5000)]
    out += [" ".join("".join(rng.choice(syllables) for _ in range(3)) for _ in range(3000))]
    return [None, "", " ", "\n\n", "a" * 3000, "漢" * 3000, "!" * 2500, "x<|endoftext|>y <|ENDOFTEXT|>", "same", "same", *out]


@pytest.fixture(scope="module")
def frame(spark):
    return spark.createDataFrame([(i, t, i * 2) for i, t in enumerate(texts())], "doc_id long, text string, ids int").repartition(3)


def test_encode_and_decode_like_the_library(frame):
    library = Tokenizer.from_file(path("word_bpe_49k.json"))
    tokens = bpe.encode(frame, path("word_bpe_49k.json"), piece_chars=700)
    assert tokens.columns == ["doc_id", "ids"]
    found = {r.doc_id: r for r in bpe.decode(tokens, path("word_bpe_49k.json")).collect()}
    assert len(found) == frame.count()
    for i, text in enumerate(texts()):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[i].ids == ids
        assert found[i].decoded == library.decode(ids, skip_special_tokens=False)


def test_words_joined_from_halves():
    content = open(path("word_bpe_49k.json"), encoding="utf-8").read()
    whole, halves = bpe.Encoder(Vocabulary(content)), bpe.Encoder(Vocabulary(content), word_letters=6)
    for text in texts():
        assert whole.text(text) == halves.text(text)


def test_counts_like_the_library(frame):
    library = Tokenizer.from_file(path("byte_bpe_50k.json"))
    counted = token_counts.count_tokens(frame, path("byte_bpe_50k.json"), chunk_chars=700)
    assert counted.columns == ["doc_id", "ids", "n_bytes", "n_tokens"]
    found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in counted.collect()}
    assert found == {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts())}


def test_empty_tables(frame):
    none = frame.where("doc_id < 0")
    assert bpe.decode(bpe.encode(none, path("word_bpe_49k.json")), path("word_bpe_49k.json")).count() == 0
    assert token_counts.count_tokens(none, path("byte_bpe_50k.json")).count() == 0


def test_queries_return_digests(spark, data_root):
    from throttlescope.llm import queries

    sample = {r.doc_id: r.text for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()}
    library = Tokenizer.from_file(path("word_bpe_49k.json"))
    for r in queries.encode_documents(spark, f"{data_root}/sf0.001").collect():
        ids = library.encode(sample[r.doc_id], add_special_tokens=False).ids
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()
