"""Tests for text queries and pipeline stages on edge-case and empty tables."""

import pytest

import corpus_pipeline
from starkeep.llm import decisions, queries
from starkeep.sources.scratch import stage
from tests.llm.corpus import in_fold, make_edge_case_tables, prose, write_tables
from tests.support import row_multiset, settings

PREDICTION_SCHEMA = "doc_id:bigint,held_out:boolean,score:double,predicted:int"
PACKED_SCHEMA = (
    "doc_id:bigint,source:string,cluster_id:bigint,token_start:bigint,n_tokens:bigint,"
    "bin_id:bigint,bin_offset:bigint"
)
EXPECTED_SCHEMAS = {
    queries.token_round_trip: (
        "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string"
    ),
    queries.near_duplicates: "doc_id:bigint,fingerprint:string,component_id:bigint",
    queries.toxicity_scores: PREDICTION_SCHEMA,
    queries.nearest_vectors: "query_id:bigint,rank:int,vec_id:bigint,score:bigint",
    queries.language_model_scores: (
        "doc_id:bigint,held_out:boolean,n_tokens:bigint,n_known:bigint,train_tokens:bigint,"
        "base_score:double,score:double"
    ),
    queries.document_languages: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    queries.packed_sequences: PACKED_SCHEMA,
    queries.quality_scores: PREDICTION_SCHEMA,
    queries.quality_verdicts: (
        "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,"
        "n_repeat_words:bigint,base_failed:boolean,kept:boolean,n_removed_lines:bigint,"
        "n_removed_words:bigint"
    ),
    corpus_pipeline.run: PACKED_SCHEMA,
}


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS, ids=lambda query: query.__name__)
def test_empty_input_returns_empty_result_with_expected_schema(
    spark, empty_corpus, query
):
    result_df = query(spark, empty_corpus)
    assert result_df.schema.simpleString() == f"struct<{EXPECTED_SCHEMAS[query]}>"
    assert result_df.collect() == []


@pytest.mark.parametrize(
    "query, fold, of",
    [
        (queries.toxicity_scores, 1, 3),
        (queries.document_languages, 2, 4),
        (queries.quality_scores, 0, 5),
    ],
)
def test_classifiers_score_every_edge_case_row(spark, odd_corpus, query, fold, of):
    scored_rows = query(spark, odd_corpus).collect()
    expected = [
        (doc_id, in_fold(doc_id, fold, of))
        for doc_id, *_ in make_edge_case_tables()["documents"]
    ]
    assert row_multiset(
        (row.doc_id, row.held_out) for row in scored_rows
    ) == row_multiset(expected)
    assert all(0 <= row.score <= 1 for row in scored_rows)


def test_stages_preserve_schema_and_values_of_edge_case_rows(spark, odd_corpus):
    input_df = docs_df = spark.read.parquet(f"{odd_corpus}/documents.parquet")
    for _, transform in corpus_pipeline.STAGES[:-1]:
        docs_df = stage(transform(spark, docs_df, odd_corpus))
        assert docs_df.dtypes == input_df.dtypes
        assert not row_multiset(docs_df) - row_multiset(input_df)
    assert row_multiset(docs_df.select("doc_id")) == row_multiset(
        [n] for n in [*range(90), 1, None, 201]
    )
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, odd_corpus)
    assert row_multiset(
        packed_df.filter("token_start = 0").select("doc_id")
    ) == row_multiset(docs_df.select("doc_id"))


@pytest.mark.parametrize(
    "limit", [0, decisions.BROADCAST_BYTES], ids=["shuffled", "broadcast"]
)
def test_each_stage_removes_only_targeted_documents(
    spark, tmp_path, monkeypatch, limit
):
    monkeypatch.setattr(decisions, "BROADCAST_BYTES", limit)
    footer = prose(999, 12)
    valid_texts = [f"{prose(n)}\n{footer}" for n in range(40)]
    rejected_texts = [
        "1234 " * 80,
        prose(100, 20),
        "kalo mitu rena " * 40,
        valid_texts[3].upper(),
        prose(7),
    ]
    rows = [
        (n, text, "aa", "site") for n, text in enumerate(valid_texts + rejected_texts)
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        packed_df = corpus_pipeline.run(spark, write_tables(tmp_path, documents=rows))
    assert sorted(row.doc_id for row in packed_df.collect()) == list(range(40))
