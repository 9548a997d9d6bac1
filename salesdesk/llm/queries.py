"""Queries over a folder of Parquet tables: each runs one operator over a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesdesk.llm import centroids, curve, encoding, language_model, lines, nearest, ranked, rules, simhash, surrogates, warc
from salesdesk.llm.subwords import SubwordClassifier
from salesdesk.llm.toxicity import ToxicityClassifier
from salesdesk.scratch import Scratch

#: Key of the replacements when the environment names none.
DEFAULT_KEY = "not secret: set SURROGATE_KEY"


def surrogate_key() -> str:
    return os.environ.get("SURROGATE_KEY", DEFAULT_KEY)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens along a similarity curve."""
    pieces = curve.pack(_table(spark, sf_dir, "documents"), _vocabulary("byte_bpe_50k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, as digests of both."""
    ranks = _vocabulary("byte_bpe_multi_50k.tiktoken")
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    both = encoding.decode(encoding.encode(docs, "text", ranks), "ids", ranks)
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and near-duplicate class."""
    return simhash.near_duplicates(_table(spark, sf_dir, "documents"), shingle=3)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page written to WARC archives and found in them again."""
    path = Scratch(spark, "archives").path("warc")
    warc.write_archives(warc.plan_revisits(_table(spark, sf_dir, "pages")), path)
    page = r"<urn:page:(\d+)>"
    records = warc.read_archives(spark, path).select("*", warc.field("WARC-Type").alias("record_type"))
    revisit = F.col("record_type") == "revisit"
    return records.select(
        F.regexp_extract(warc.field("WARC-Record-ID"), page, 1).try_cast("long").alias("page_id"),
        # A revisit holds no payload; its header describes the one it stands for.
        F.when(revisit, warc.field("WARC-Payload-Length").cast("long")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(revisit, F.substring_index(warc.field("WARC-Payload-Digest"), ":", -1)).otherwise(F.col("payload_sha256")).alias("payload_digest"),
        "record_type",
        F.regexp_extract(warc.field("WARC-Refers-To"), page, 1).try_cast("long").alias("refers_to"),
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality counts and verdict of every document; documents labelled good are the trusted ones."""
    trusted = _table(spark, sf_dir, "labels").where("quality = 1").select("doc_id")
    return rules.apply_rules(_table(spark, sf_dir, "documents"), trusted)


def documents_without_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents, with personal data and secrets replaced by invented values."""
    return surrogates.replace_personal_data(_table(spark, sf_dir, "documents"), surrogate_key())


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector, among all others."""
    return nearest.top_k(_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def held_out(doc_id: str = "doc_id", parts: int = 4) -> Column:
    """Whether a document's labels or text are kept from training: one part in ``parts``."""
    return F.crc32(F.col(doc_id).cast("string")) % parts == 2


#: Scores from which a document counts as good, and as toxic.
GOOD, TOXIC = 0.7, 0.3


def quality_classifier(docs: DataFrame, labels: DataFrame) -> SubwordClassifier:
    return SubwordClassifier.fit(docs, labels.where(~held_out()), "quality")


def toxicity_classifier(docs: DataFrame, labels: DataFrame) -> ToxicityClassifier:
    return ToxicityClassifier.fit(docs, labels.where(~held_out()), "toxic")


def _scored(docs: DataFrame, score: Column, limit: float) -> DataFrame:
    rows = docs.select("doc_id", held_out().alias("held_out"), score.alias("score"))
    return rows.withColumn("predicted", (F.col("score") >= limit).cast("int"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The chance that each document is toxic."""
    docs = _table(spark, sf_dir, "documents")
    return _scored(docs, toxicity_classifier(docs, _table(spark, sf_dir, "labels")).score(F.col("text")), TOXIC)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The chance that each document is of good quality."""
    docs = _table(spark, sf_dir, "documents")
    return _scored(docs, quality_classifier(docs, _table(spark, sf_dir, "labels")).score(F.col("text")), GOOD)


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log10 probability of every document; one document in seven is not learned from."""
    return language_model.score_texts(_table(spark, sf_dir, "documents"), held_out(parts=7))


def documents_without_common_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that many documents share, as a digest of what is left."""
    return lines.drop_common_lines(_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256")
    )


def vector_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every vector with its cluster of forty, and a digest of the cluster's centroid."""
    components = F.concat_ws(",", F.col("centroid").cast("array<string>"))
    return centroids.cluster(_table(spark, sf_dir, "embeddings")).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2(components, 256).alias("centroid_sha256")
    )


def documents_of_benchmark_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, which may be copies of it."""
    return ranked.rank_documents(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))
