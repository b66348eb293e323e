"""End-to-end tests for the corpus pipeline and edge-case tests for its stages."""

from functools import cache

import pytest

import corpus_pipeline
from postlens.llm import queries
from tests.llm.brute_force import duplicate_classes
from tests.llm.samples import make_documents_df, edge_case_rows
from tests.support import query_duckdb, rows


@pytest.fixture(scope="module", autouse=True)
def models_trained_once():
    with pytest.MonkeyPatch.context() as patch:
        for name in ("quality_model", "toxicity_chain"):
            patch.setattr(queries, name, cache(getattr(queries, name)))
        yield


def test_pipeline_filters_deduplicates_and_packs_clean_documents(spark, small_data):
    packed_ids = {
        row.doc_id for row in corpus_pipeline.run(spark, small_data).collect()
    }
    class_ids = duplicate_classes(
        dict(query_duckdb(small_data, "SELECT doc_id, text FROM documents"))
    )
    packed_classes = {class_ids[doc_id] for doc_id in packed_ids}
    assert len(packed_classes) == len(packed_ids)

    def query_doc_ids(condition: str) -> list[int]:
        return [
            row[0]
            for row in query_duckdb(
                small_data, f"SELECT doc_id FROM labels WHERE {condition}"
            )
        ]

    clean_ids, low_quality_ids, toxic_ids = map(
        query_doc_ids, ["quality = 1 AND toxic = 0", "quality = 0", "toxic = 1"]
    )
    assert sum(
        class_ids[doc_id] in packed_classes for doc_id in clean_ids
    ) > 0.98 * len(clean_ids)
    assert len(packed_ids.intersection(low_quality_ids)) < 0.05 * len(low_quality_ids)
    assert len(packed_ids.intersection(toxic_ids)) < 0.25 * len(toxic_ids)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_filter_stage_returns_subset_of_input_rows(spark, small_data, name, stage):
    clean_docs_clause = (
        "FROM documents JOIN labels USING (doc_id) WHERE quality = 1 AND toxic = 0"
    )
    ((text,),) = query_duckdb(
        small_data, f"SELECT arg_max(text, n_chars) {clean_docs_clause}"
    )
    input_df = make_documents_df(spark, [*edge_case_rows(), (5000, text)])
    filtered_df = stage(spark, input_df, small_data)
    assert filtered_df.dtypes == input_df.dtypes
    filtered_rows = set(rows(filtered_df))
    assert filtered_rows <= set(rows(input_df)) and 5000 in {
        row[0] for row in filtered_rows
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_accepts_empty_input(spark, small_data, name, stage):
    assert rows(stage(spark, make_documents_df(spark, []), small_data)) == []
