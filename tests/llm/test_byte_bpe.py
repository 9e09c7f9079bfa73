import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from riskwire.llm import byte_bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def encoder():
    return byte_bpe.TextEncoder(byte_bpe.load_ranks(PATH))


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=byte_bpe.load_ranks(PATH), special_tokens={})


def made_up_texts(n, seed):
    rnd = random.Random(seed)
    return ["".join(rnd.choices("abe thio'sé1中😀.#\n\t ", k=rnd.randrange(70))) for _ in range(n)]


def tokens(encoder, text):
    return [t for run in encoder.encode(text) for t in run]


def test_equals_the_tokenizer_library(encoder, library):
    for text in [*made_up_texts(1500, 1), "a" * 3000, " " * 500 + "x", "the" * 900]:
        assert tokens(encoder, text) == library.encode_ordinary(text)


def test_long_texts_are_cut_without_a_trace(encoder, library, monkeypatch):
    monkeypatch.setattr(byte_bpe, "CUT_CHARS", 5)
    for text in made_up_texts(500, 2):
        assert tokens(encoder, text) == library.encode_ordinary(text)


def test_edits_and_appends_equal_a_new_encoding(encoder):
    rnd = random.Random(3)
    for text, new in zip(made_up_texts(1500, 4), made_up_texts(1500, 5), strict=True):
        start = rnd.randrange(len(text) + 1)
        end = rnd.randrange(start, len(text) + 1)
        encoded = encoder.split_encode(text)
        assert encoder.edit(encoded, start, end, new[:5]) == encoder.split_encode(text[:start] + new[:5] + text[end:])
        assert encoder.append(encoded, new[:5]) == encoder.split_encode(text + new[:5])


def test_prefix_table_extends(encoder):
    data = "unbelievable" * 30
    table = encoder.pieces.extend(data[:77].encode(), [])
    assert encoder.pieces.extend(data.encode(), table) == encoder.pieces.extend(data.encode(), [])


def test_documents_round_trip(docs, library):
    texts = ["The cat sat.", None, "", "dél\n\n  中文 😀", "x" * 5000]
    table = docs(texts).withColumn("ids", F.lit("clashing name"))
    encoded = byte_bpe.encode_documents(table, PATH)
    rows = {r.doc_id: r for r in byte_bpe.decode_documents(encoded, PATH).collect()}
    for i, text in enumerate(texts):
        assert rows[i].ids == library.encode_ordinary(text or "")
        assert bytes(rows[i].decoded) == (text or "").encode()
    assert byte_bpe.decode_documents(byte_bpe.encode_documents(docs([]), PATH), PATH).count() == 0
