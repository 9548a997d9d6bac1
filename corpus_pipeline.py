"""Prepare a document corpus for training, stage by stage.

Documents of poor quality and toxic ones go, one document of each near-duplicate class stays,
personal data is replaced, and what is left is packed into token sequences.  Each stage works on
all that the one before it kept, read back from Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesdesk.llm import curve, queries, simhash, surrogates
from salesdesk.scratch import Scratch


def _labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    classifier = queries.quality_classifier(docs, _labels(spark, sf_dir))
    return docs.where(classifier.score(F.col("text")) >= queries.GOOD)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not flag."""
    classifier = queries.toxicity_classifier(docs, _labels(spark, sf_dir))
    return docs.where(classifier.score(F.col("text")) < queries.TOXIC)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate class.

    Rows without an id are classes of their own here, since nothing tells them apart.
    """
    classes = simhash.near_duplicates(docs.where("doc_id IS NOT NULL"), shingle=3)
    first = classes.where("doc_id = component_id").select("doc_id").distinct()
    copies = docs.where("doc_id IS NOT NULL").join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return copies.select(*docs.columns).union(docs.where("doc_id IS NULL"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data and secrets replaced by invented values."""
    return surrogates.replace_personal_data(docs, queries.surrogate_key())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of 1024 tokens."""
    return curve.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; returns what the last stage returns."""
    work = Scratch(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = work.table(stage(spark, docs, sf_dir), f"stage-{number}")
    return docs
