"""A bounded sample of labelled texts for fitting a classifier."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_TEXTS = 4000
SAMPLE_TEXT_CHARS = 50_000


def fold_of(doc_id: str | Column, folds: int) -> Column:
    """crc32 of the id as text, modulo ``folds``; null ids are in fold 0."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % folds, F.lit(0))


def labelled_sample(
    documents: DataFrame,
    labels: DataFrame,
    label: str,
    texts: int = SAMPLE_TEXTS,
    text_chars: int = SAMPLE_TEXT_CHARS,
) -> tuple[pa.Array, np.ndarray]:
    """Texts of up to ``texts`` labelled documents, leaving out those of over ``text_chars`` characters.

    The documents are those with the smallest hashes of their ids, so reruns
    agree.  Rows with a null label take no part.
    """
    place = F.xxhash64(F.lit(label), "doc_id")
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .select(F.col("doc_id").alias("labelled_id"), F.col(label).cast("int").alias("label"), place.alias("place"))
        .orderBy("place", "labelled_id", "label")
        .limit(texts)
    )
    rows = (
        documents.select("doc_id", "text")
        .where(F.length("text") <= text_chars)
        .join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id"))
        .select("place", "label", "text")
        .toArrow()
        .sort_by([("place", "ascending"), ("label", "ascending"), ("text", "ascending")])
    )
    return rows["text"].combine_chunks(), rows["label"].to_numpy()
