"""Test that corpus queries preserve their schemas on edge-case and empty tables, and their results on executor loss."""

import pyarrow as pa
import pytest

from tallyline.llm import batches, queries
from tests.llm import corpora
from tests.support import assert_rows_equal, collect_rows
from tests.test_lost_executors import simulate_executor_loss

QUERY_SCHEMAS = {
    queries.packed_sequences: (
        "doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint,sequence_id:bigint,offset:bigint"
    ),
    queries.document_languages: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    queries.source_mix: (
        "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint,source:string,copies:bigint"
    ),
    queries.document_licenses: (
        "doc_id:bigint,n_words:bigint,n_base:bigint,first_word:bigint,last_word:bigint,base_labels:string,"
        "labels:string,score:double"
    ),
    queries.similar_documents: "doc_id:bigint,n_shingles:bigint,component_id:bigint,n_links:bigint",
    queries.document_toxicity: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.similar_embeddings: "vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean",
    queries.documents_with_surrogates: "doc_id:bigint,text:string,n_replaced:bigint,kinds:string",
    queries.nearest_embeddings: "query_id:bigint,rank:int,vec_id:bigint,score:double",
}
parametrize_queries = pytest.mark.parametrize(
    "query", QUERY_SCHEMAS, ids=lambda query: query.__name__
)


@parametrize_queries
def test_empty_input_returns_empty_result_with_expected_schema(spark, empty_dir, query):
    result_df = query(spark, empty_dir)
    assert (
        result_df.schema.simpleString() == f"struct<{QUERY_SCHEMAS[query]}>"
        and not collect_rows(result_df)
    )


@parametrize_queries
def test_edge_case_results_are_unchanged_by_executor_loss_after_each_checkpoint(
    spark, odd_dir, monkeypatch, query
):
    dataframe_cls = type(spark.range(0))
    expected = collect_rows(query(spark, odd_dir))
    if query not in (queries.packed_sequences, queries.nearest_embeddings):
        table_and_key = (
            ("embeddings", "vec_id")
            if query is queries.similar_embeddings
            else ("documents", "doc_id")
        )
        assert_rows_equal(
            [row[:1] for row in expected], corpora.read(odd_dir, *table_and_key)
        )

    def checkpoint_with_executor_loss(df, checkpoint=dataframe_cls.checkpoint):
        checkpointed_df = checkpoint(df)
        simulate_executor_loss(spark)
        return checkpointed_df

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_with_executor_loss)
    assert_rows_equal(query(spark, odd_dir), expected)


@pytest.mark.parametrize("own_setting, largest_batch", [(None, 21), ("8m", 84)])
def test_long_texts_use_small_arrow_batches_unless_overridden_by_session_config(
    spark, own_setting, largest_batch
):
    session = spark.newSession()
    if own_setting:
        session.conf.set(batches.BATCH_BYTES_SETTING, own_setting)
    batches.use_small_batches(session)
    texts_df = session.range(200, numPartitions=1).selectExpr(
        "repeat('x', 100000) AS text"
    )
    batch_sizes_df = texts_df.mapInArrow(
        lambda batch_iter: (
            pa.record_batch({"n": [batch.num_rows]}) for batch in batch_iter
        ),
        "n bigint",
    )
    assert max(collect_rows(batch_sizes_df)) == (largest_batch,)
