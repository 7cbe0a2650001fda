"""Training corpus pipeline: toxic documents out, site lines out, near-copies out,
benchmark passages out, and the rest mixed by source.

Each stage takes (spark, documents, folder of tables) and returns what it keeps;
all but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.llm.mixing import mixed_documents, repeating_weights
from dealflow.llm.near_copies import near_copies
from dealflow.llm.scoring import score_column, toxicity_model
from dealflow.llm.site_lines import drop_site_boilerplate
from dealflow.llm.winnowing import benchmark_overlap
from dealflow.session import materialize, read_table, run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the toxicity models score below 0.5."""
    model = toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(score_column(model, "text") < 0.5)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that over a hundredth of a source's documents share; n_chars follows the text."""
    cleaned = drop_site_boilerplate(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keyed(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents as ``row``, with a ``doc_id`` of their own for each row, also where ids are null or repeated."""
    rows = docs.select(F.monotonically_increasing_id().alias("doc_id"), F.struct("*").alias("row"))
    return materialize(rows, f"{run_dir(spark, 'keyed')}/rows").withColumn("text", F.col("row.text"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first row of each group of near-copies; equal rows with words are copies of each other."""
    rows = keyed(spark, docs)
    dropped = near_copies(rows).where("NOT kept").select("doc_id")
    return rows.join(dropped, "doc_id", "left_anti").select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that share no passage of ten words with a benchmark item."""
    rows = keyed(spark, docs)
    dropped = benchmark_overlap(rows, read_table(spark, sf_dir, "benchmark")).where("n_hit > 0").select("doc_id")
    return rows.join(dropped, "doc_id", "left_anti").select("row.*")


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mixture: taken texts as often as they are taken, sources weighing 3, 1, 2, repeating."""
    return mixed_documents(docs, repeating_weights)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate),
    ("near-copies", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("source mixture", mix_by_source),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each is written before the next reads it."""
    folder = run_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for place, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, sf_dir), f"{folder}/{place}")
    return docs
