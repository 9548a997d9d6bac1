"""Every training-data query and every stage of the corpus pipeline over small tables."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from salesdesk.llm import queries

COLUMNS = {
    queries.packed_pieces: "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint",
    queries.nearest_vectors: "query_id bigint, rank int, vec_id bigint, score bigint",
    queries.archived_pages: "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint",
    queries.toxicity_scores: "doc_id bigint, held_out boolean, score double, predicted int",
    queries.quality_scores: "doc_id bigint, held_out boolean, score double, predicted int",
    queries.token_round_trip: "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    queries.language_model_scores: (
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    ),
    queries.near_duplicate_classes: "doc_id bigint, fingerprint string, component_id bigint",
    queries.quality_verdicts: (
        "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
        "score double, base_failed boolean, kept boolean"
    ),
    queries.documents_without_personal_data: "doc_id bigint, text string, lang string, source string, n_chars bigint",
    queries.documents_without_common_lines: "doc_id bigint, n_lines bigint, n_dropped bigint, kept_sha256 string",
    queries.vector_clusters: "vec_id bigint, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid_sha256 string",
    queries.documents_of_benchmark_items: "item_id bigint, rank int, doc_id bigint, score bigint",
}
#: Queries that return one row for each row of their table.
WHOLE = {
    queries.archived_pages: "pages", queries.vector_clusters: "embeddings",
    **dict.fromkeys(set(COLUMNS) - {
        queries.packed_pieces, queries.nearest_vectors, queries.archived_pages, queries.vector_clusters, queries.documents_of_benchmark_items
    }, "documents"),
}


@pytest.fixture(autouse=True)
def _needs_tokenizers():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")


@pytest.mark.parametrize("query", COLUMNS, ids=lambda q: q.__name__)
def test_query_returns_its_columns_and_all_rows(spark, small_dir, query):
    df = query(spark, small_dir)
    assert ", ".join(f"{name} {kind}" for name, kind in df.dtypes) == COLUMNS[query]
    rows = df.count()
    assert rows > 0
    if query in WHOLE:
        assert rows == spark.read.parquet(f"{small_dir}/{WHOLE[query]}.parquet").count()


def test_each_pipeline_stage_takes_what_the_one_before_kept(spark, small_dir, tmp_path):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        out = stage(spark, docs, small_dir)
        out.write.parquet(f"{tmp_path}/{number}")
        after = spark.read.parquet(f"{tmp_path}/{number}")
        before, left = ({r.doc_id for r in df.select("doc_id").collect()} for df in (docs, after))
        assert left and left <= before, name
        if name in ("personal data", "packing"):
            assert left == before
        if name == "near duplicates":
            assert after.count() == len(left) < len(before)
        if name != "packing":
            assert after.columns == docs.columns, name
        docs = after
