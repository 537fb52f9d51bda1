"""Backtracking encoder against the sentencepiece library."""

import os
import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from carstar.llm import tokens

PARTS = ["a", "b", "th", "he", "er", " ", "  ", "\n", "\t", "é", "▁", "日", "本", "\u0301", "Ａ", "😀", "\x00", "ing", "tion", "#", "***", "1", "<s>", "    "]


@pytest.fixture(scope="module")
def model_file():
    return tokens.default_model()


def test_ids_and_text_match_the_library(model_file):
    rng = random.Random(5)
    texts = ["", " ", "▁", " ▁"] + ["".join(rng.choice(PARTS) for _ in range(rng.randrange(50))) for _ in range(3000)]
    library = SentencePieceProcessor(model_file=model_file)
    with open(model_file, "rb") as file:
        encoder = tokens.PieceEncoder(file.read())
    got = [[i for part in parts for i in part.ids] for parts in encoder.parts_of(pa.array(texts))]
    assert got == library.encode(texts)
    assert [encoder.decode(ids) for ids in got] == [library.decode(ids) for ids in got]


def test_border_check_matches_merging_again(model_file):
    with open(model_file, "rb") as file:
        encoder = tokens.PieceEncoder(file.read())
    rng = random.Random(6)
    pieces = [p for p in encoder.id_of if p.replace("▁", "a").isascii()]
    for _ in range(20_000):
        left, right = rng.choice(pieces), rng.choice(pieces)
        assert encoder.can_follow(left, right) == (encoder.merge(left + right) == [left, right])


def test_documents(spark, model_file):
    table = spark.createDataFrame([(1, "the text"), (2, None), (None, "")], "doc_id long, text string")
    rows = {r.doc_id: r for r in tokens.encode_documents(table, model_file).collect()}
    assert rows[1].decoded == "the text" and rows[2].ids == [] and rows[None].decoded == ""
    assert os.path.exists(model_file)
