"""Scores of whole texts by a fitted classifier, computed in the tasks that read them."""

from __future__ import annotations

from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.llm.labelled import fold_of, labelled_sample
from dealflow.llm.quality import fit_quality
from dealflow.llm.toxicity import fit_toxicity
from dealflow.session import read_table


class TextModel(Protocol):
    def score(self, texts: pa.Array) -> np.ndarray: ...


def score_column(model: TextModel, text: str | Column) -> Column:
    """The model's score of a text column; a null text scores as an empty one."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts))

    return score(text)


def _scored(documents: DataFrame, model: TextModel, held_out: Column) -> DataFrame:
    return documents.select("doc_id", held_out.alias("held_out"), score_column(model, "text").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def toxicity_model(documents: DataFrame, labels: DataFrame):
    """Fit the toxicity models on a bounded sample of labelled documents, leaving out fold 0 of 5."""
    texts, toxic = labelled_sample(documents, labels.where(fold_of("doc_id", 5) != 0), "toxic")
    return fit_toxicity(texts, toxic == 1)


def quality_scores(spark, data_dir: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score (0 to 1, high is good), predicted.

    Documents of fold 1 of 3 are held out of the training sample.
    """
    documents, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = fold_of("doc_id", 3) == 1
    texts, quality = labelled_sample(documents, labels.where(~held_out), "quality")
    return _scored(documents, fit_quality(texts, quality == 1), held_out)


def toxicity_scores(spark, data_dir: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score (0 to 1, high is toxic), predicted.

    Documents of fold 0 of 5 are held out of the training sample.
    """
    documents, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    return _scored(documents, toxicity_model(documents, labels), fold_of("doc_id", 5) == 0)
