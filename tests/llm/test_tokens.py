"""Token operators against the public libraries that define their results."""

import os
import random
import zlib
from hashlib import sha256

import numpy as np
import pytest

from oddsbook.llm import sentencepiece_bpe, token_store
from oddsbook.llm.wavelet import WaveletMatrix

TOKENIZERS = os.environ["TOKENIZER_DIR"]
PIECES = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
WORDS = os.path.join(TOKENIZERS, "word_bpe_49k.json")


def texts():
    rng = random.Random(3)
    made = ["", " ", "  a  b\n\tc ", "It's  don't.", "日本語 😀x \x00", "</s><|startoftext|> x", "▁x ▁", "é é", " " * 99 + "x",
            "ab" * 3000, "aaaa" * 300, "Größe, größer. ÀÉ"]
    made += ["".join(rng.choice("aben rst▁ o.,-\nÉ'") for _ in range(rng.randint(1, 60))) for _ in range(300)]
    return made + [None, "twice", "twice"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, "x", t) for i, t in enumerate(texts())], "doc_id bigint, id string, text string")


def test_sentencepiece_equals_the_library(docs):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=PIECES)
    expected = [library.encode(t or "", add_eos=True) for t in texts()]
    ids = {r.doc_id: r.ids for r in sentencepiece_bpe.encode(docs, PIECES).collect()}
    assert [ids[i] for i in range(len(expected))] == expected
    decoded = {r.doc_id: r.text for r in sentencepiece_bpe.decode(
        sentencepiece_bpe.encode(docs, PIECES), PIECES).collect()}
    assert [decoded[i] for i in range(len(expected))] == [library.decode(e) for e in expected]
    for row in sentencepiece_bpe.round_trip(docs, PIECES).collect():
        own = expected[row.doc_id]
        assert row.n_tokens == len(own)
        assert row.ids_sha256 == sha256(" ".join(map(str, own)).encode()).hexdigest()
        assert row.decoded_sha256 == sha256(library.decode(own).encode()).hexdigest()


def test_shards_hold_the_library_ids(spark, docs, scratch):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(WORDS)
    # A last text of more than a slice of rows holds gets a shard of its own.
    long = spark.createDataFrame([(9999, "x", "ab " * 800_000)], docs.schema)
    shards = token_store.write_shards(docs.union(long), WORDS, scratch, end_id=1, shard_tokens=2000)
    start = 0
    rows = {r.id: r for r in token_store.read_documents(shards).collect()}
    sums = {r.id: r for r in token_store.document_checksums(shards).collect()}
    for i, text in enumerate(texts()):
        expected = library.encode(text or "", add_special_tokens=False).ids + [1]
        assert (rows[i].start, rows[i].ids) == (start, expected)
        assert sums[i].ids_crc32 == zlib.crc32(np.array(expected, "<u4").tobytes())
        start += len(expected)
    assert shards.count() > 1


def test_spellings_of_a_word_are_encoded_once():
    tokenizer = token_store.WordTokenizer(WORDS)
    asked, letters = [], tokenizer._letters
    tokenizer._letters = lambda word: asked.append(word) or letters(word)
    groups = [["Größe, größe.", "GRÖSSE (größe)"], ["Größe größe?! größe...", "größe's größe\u0301 <|startoftext|> <|STARTOFTEXT|>"]]
    for group in groups:
        ids, lengths = tokenizer.encode(group, 1)
        expected = [tokenizer.tokenizer.encode(text, add_special_tokens=False).ids + [1] for text in group]
        assert ids.tolist() == sum(expected, []) and lengths.tolist() == [len(e) for e in expected]
    assert sorted(asked) == ["grösse", "größe"]


def test_repeated_words_are_looked_up_once():
    tokenizer = token_store.WordTokenizer(WORDS)
    asked, lookup = [], tokenizer.table.lookup
    tokenizer.table.lookup = lambda words, *more: asked.extend(words) or lookup(words, *more)
    texts = ["über den Wolken, über allem!", "Über\nden Wolken! it's µ, ªº", ""] * 50
    ids, lengths = tokenizer.encode(texts, 1)
    expected = [tokenizer.tokenizer.encode(text, add_special_tokens=False).ids + [1] for text in texts]
    assert ids.tolist() == sum(expected, []) and lengths.tolist() == [len(e) for e in expected]
    assert sorted(asked) == sorted(["", "!", ",", "allem", "den", "it's", "wolken", "ªº", "µ", "über"])


def test_no_documents_give_no_shards(docs, scratch):
    shards = token_store.write_shards(docs.filter("false"), WORDS, scratch, end_id=1)
    assert token_store.document_checksums(shards).count() == 0


@pytest.mark.parametrize("size", [0, 1, 511, 512, 5000])
def test_wavelet_matrix(size):
    ids = np.random.default_rng(1).integers(0, 70, size)
    matrix = WaveletMatrix.from_bytes(WaveletMatrix.build(ids).to_bytes())
    assert matrix.to_array().tolist() == ids.tolist()
    places = np.arange(0, size, 7)
    assert matrix.access(places).tolist() == ids[places].tolist()
    for token in (0, 5, 69, 1000):
        assert matrix.positions(token).tolist() == np.flatnonzero(ids == token).tolist()
        assert matrix.count(token, 3, size // 2 + 3) == (ids[3:size // 2 + 3] == token).sum()
