"""Corpus jobs: each applies one operator to the tables in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.llm.bilinear import text_log_probabilities
from dealflow.llm.bit_slices import quantised, top_inner_products
from dealflow.llm.licenses import find_licenses
from dealflow.llm.mixing import mix_sources, repeating_weights
from dealflow.llm.near_copies import near_copies
from dealflow.llm.pieces import Pieces, default_model, round_trip
from dealflow.llm.site_lines import drop_site_boilerplate
from dealflow.llm.winnowing import benchmark_overlap
from dealflow.session import read_table


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped by sets of four-word runs that are 80% alike; the first of a group is kept."""
    return near_copies(read_table(spark, data_dir, "documents"), size=4, percent=80)


def site_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that over a hundredth of their source's documents share."""
    return drop_site_boilerplate(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the words and items it shares with the benchmark in passages of ten words."""
    found = benchmark_overlap(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        "n_items",
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mixture of 150% of the corpus takes of every document, sources weighing 3, 1, 2, repeating."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"), repeating_weights)
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probabilities of all documents by a neural model and by token counts, trained outside fold 2 of 7."""
    return text_log_probabilities(read_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best inner products of every fiftieth embedding with all others, in steps of 1/256."""
    vectors = read_table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), quantised("embedding").alias("values"))
    return top_inner_products(vectors, vectors.where("id % 50 = 0"), k=5)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that every document states."""
    return find_licenses(read_table(spark, data_dir, "documents"))


def piece_round_trips(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Token ids of every document by the sentencepiece vocabulary at ``model``, and the text they decode to, as digests."""
    trip = round_trip("text", Pieces(model or default_model()))
    return read_table(spark, data_dir, "documents").select("doc_id", trip.alias("trip")).select(
        "doc_id",
        F.size("trip.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("trip.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("trip.decoded", 256).alias("decoded_sha256"),
    )
