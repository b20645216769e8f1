"""Texts made up here are encoded as the tokenizer's library does it, however they are cut, and decode to themselves."""

import os
import random

import pytest

from workledger.llm.byte_bpe import ByteCoder, packed_ids, with_decoded, with_token_ids

SCHEMA = "doc_id long, text string, row long, part string, doc string, token_ids string"


@pytest.fixture(scope="module")
def coder():
    return ByteCoder.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    parts = ["word", " word", "'ll", "'", " ", "  ", "\n", "\n\n", "\t", "42", " 7", "!?", "é", "漢字", "🙂", "<|endoftext|>", "\x1c"]
    mixed = ["".join(draw.choice(parts) for _ in range(draw.randrange(400))) for _ in range(60)]
    return [None, "", " ", "a", "x" * 900, " " * 500 + "x", "\n" * 333 + "end", "plain words " * 90, *mixed, mixed[0]]


@pytest.mark.parametrize("chunk, overlap", [(50, 20), (64, 64), (1 << 16, 1 << 10)])
def test_tokens_are_the_librarys_and_decode_to_the_text(spark, coder, texts, chunk, overlap):
    docs = spark.createDataFrame([(i, t, 1, "x", "y", "z") for i, t in enumerate(texts)], SCHEMA)
    encoded = with_token_ids(docs, coder, chunk_chars=chunk, overlap=overlap)
    assert sorted(encoded.columns) == sorted(docs.columns)
    rows = with_decoded(encoded, coder).withColumn("packed", packed_ids("token_ids")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        expected = coder.encoding.encode_ordinary(text)
        assert row.token_ids == expected
        assert row.decoded == text.encode()
        assert row.packed == b"".join(i.to_bytes(4, "little") for i in expected)


def test_no_texts(spark, coder):
    assert with_decoded(with_token_ids(spark.createDataFrame([], SCHEMA), coder), coder).count() == 0
