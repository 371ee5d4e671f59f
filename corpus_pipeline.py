"""From raw documents to a mixed, tokenized corpus, in stages written one after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripyard.llm import compression_rules, ngram_join, piece_lattice, quality_model, source_mix
from tripyard.session import new_shared_folder


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, fitted on the labelled ones, accepts."""
    return quality_model.keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat little and compress like prose."""
    return compression_rules.keep_well_formed(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return ngram_join.keep_one_of_each(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the weights of the sources ask for."""
    return source_mix.take_copies(docs)


def piece_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document that is left, and its next best segmentation."""
    encoded = piece_lattice.encode_texts(docs.select("doc_id", "source", "text"), piece_lattice.default_model_file())
    return encoded.select("doc_id", "source", "pieces.ids", "pieces.others")


STAGES = [
    ("quality classifier", quality_classifier),
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("source mixing", source_mixing),
    ("piece encoding", piece_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each reads what the one before it wrote."""
    folder = new_shared_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
