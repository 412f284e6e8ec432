"""Encoding by parts equals the tokenizers library on whole texts, and decodes exactly."""

import os
import random

import pytest
from tokenizers import Tokenizer

from gleaner.llm import byte_bpe

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.isfile(PATH), reason="needs TOKENIZER_DIR")

ALPHABETS = [
    "ab'sS tm ",
    "aaaa",
    "abcdefghijklmnopqrstuvwxyz",
    "0123456789",
    " \n\t  ",
    " \n\r a",
    "é漢字かな🙂ü ",
    "漢字仮名交文",
    "!?'\"#*'s",
    "́̀é‍🙂",
    "<|endoftext|>",
]


def made_up_texts(length: int, seed: int) -> list[str]:
    """Random strings made up for the test: one kind of sign each, and mixtures of them."""
    pick = random.Random(seed)
    plain = ["".join(pick.choices(a, k=length)) for a in ALPHABETS]
    mixed = ["".join(pick.choice(pick.choice(ALPHABETS)) for _ in range(length)) for _ in range(5)]
    chunks = ["".join("".join(pick.choices(pick.choice(ALPHABETS), k=pick.randint(1, 90))) for _ in range(length // 40)) for _ in range(5)]
    return plain + mixed + chunks + ["<|endoftext|>" * (length // 13), "a" * length, " " * length + "x", "\n" * length]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


@pytest.fixture(scope="module")
def codec():
    return byte_bpe.Codec(byte_bpe.read_description(PATH))


@pytest.mark.parametrize("seed", range(6))
def test_halves_join_to_the_encoding_of_the_whole(codec, library, monkeypatch, seed):
    monkeypatch.setattr(byte_bpe, "LEAF_CHARS", 150 + 37 * seed)
    for text in made_up_texts(1500, seed):
        ids = codec.encode(text).tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids, text[:80]
        assert codec.decode(ids) == text


def test_partial_characters_decode_as_in_the_library(codec, library):
    ids = library.encode("漢字🙂", add_special_tokens=False).ids
    for cut in range(len(ids) + 1):
        assert codec.decode(ids[:cut]) == library.decode(ids[:cut], skip_special_tokens=False)


def test_very_long_texts_are_encoded_by_many_tasks(spark, library, monkeypatch):
    monkeypatch.setattr(byte_bpe, "TASK_CHARS", 400)
    long = made_up_texts(2300, 99)
    rows = [(i, t) for i, t in enumerate([*long, *long[:2], "", None, "short one"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    description = byte_bpe.read_description(PATH)
    encoded = byte_bpe.encode(docs, description, keep=["doc_id"])
    got = {r[0]: (r[1], r[2]) for r in byte_bpe.decode(encoded, description, keep=["doc_id", "ids"]).collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        assert got[i] == (library.encode(text or "", add_special_tokens=False).ids, text or "")


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, ids string")
    assert byte_bpe.encode(docs, byte_bpe.read_description(PATH), keep=["doc_id"]).collect() == []
