"""Piece ids and decoded texts must equal those of the sentencepiece library."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from dealflow.llm.jobs import piece_round_trips
from dealflow.llm.pieces import Pieces, decoded, default_model, departures, encoded
from tests.llm.samples import documents


@pytest.fixture(scope="module")
def pieces() -> Pieces:
    return Pieces(default_model())


def test_no_text_departs_from_the_library(spark, pieces):
    rng = random.Random(7)
    # Made-up character salads: blanks, line ends, markup of the vocabulary itself, scripts without pieces.
    salads = ["".join(rng.choices("abcdethin  ▁\n.,é漢🙂<0x>AsTE12\t", k=rng.randint(1, 150))) for _ in range(3000)]
    texts = [None, "", " ", "  a  b ", "<s></s> <0x0A> <unk>", "\x00\x7f", "ab" * 40_000, "漢字" * 5_000, " " * 3_000, *salads]
    rows = spark.createDataFrame([(text,) for text in texts], "text string")
    assert rows.where(departures("text", pieces)).count() == 0


def test_no_document_departs_from_the_library(spark, odd, medium, pieces):
    for folder in (odd, medium):
        rows = spark.read.parquet(os.path.join(folder, "documents.parquet"))
        assert rows.where(departures("text", pieces)).count() == 0


def test_texts_come_back(spark, pieces):
    rows = documents(spark).select("text", encoded("text", pieces).alias("ids"))
    back = rows.select("text", "ids", decoded("ids", pieces).alias("back"))
    assert back.where(F.coalesce("text", F.lit("")) != F.col("back")).count() == 0
    assert [row.ids for row in back.where("text IS NULL OR text = ''").collect()] == [[2]] * 3


def test_job_has_a_row_for_every_document(spark, small):
    rows = piece_round_trips(spark, small)
    assert rows.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    texts = spark.read.parquet(os.path.join(small, "documents.parquet"))
    same = rows.join(texts, "doc_id").where(F.col("decoded_sha256") == F.sha2(F.coalesce("text", F.lit("")), 256))
    assert same.count() == texts.count()
