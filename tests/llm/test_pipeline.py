"""Tests for the pipeline stages from raw documents to packed sequences. All test texts are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support.landing import collect_sorted_rows

QUESTION = "Which of the seven moons of Zorb is the coldest one in spring?"
CLEAN_DOC_IDS = list(range(60))


def land(output_dir, docs=(), labels=(), benchmark=()):
    int_type, string_type = pa.int64(), pa.string()
    tables = {
        "documents": (
            docs,
            {"doc_id": int_type, "text": string_type, "lang": string_type},
        ),
        "labels": (labels, {"doc_id": int_type, "quality": int_type}),
        "benchmark": (benchmark, {"item_id": int_type, "text": string_type}),
    }
    for name, (rows, column_types) in tables.items():
        records = [dict(zip(column_types, row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(column_types)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    """A corpus directory in which stage N (1-based) should remove the documents with ``doc_id // 100 == N``."""
    texts = {n: generate_text(150, n) for n in CLEAN_DOC_IDS} | {
        0: generate_text(3000, 0)
    }
    texts |= dict(
        enumerate([*EDGE_CASE_TEXTS, generate_text(200, "loud").upper()], 100)
    )
    texts |= {
        n: f"{generate_text(150, n)} Click here to buy now." for n in range(200, 240)
    }
    texts |= {
        300: texts[1],
        301: f"{texts[2]} The end.",
        400: f"{generate_text(150, 400)} {QUESTION}",
    }
    docs = [(doc_id, text, "en") for doc_id, text in texts.items()]
    labels = [
        (doc_id, int(doc_id < 100)) for doc_id in [*CLEAN_DOC_IDS, *range(200, 240)]
    ]
    docs += [docs[3], (None, None, None)]
    return land(tmp_path_factory.mktemp("corpus"), docs, labels, [(0, QUESTION)])


def test_each_stage_drops_expected_rows_and_preserves_columns(
    spark, corpus_dir, tmp_path
):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    docs = with_conflicting_columns(docs, "kept", "score", "n_words", "spans")
    expected_ids = {doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")} - {
        None
    }
    for stage_number, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1], 1):
        stage(spark, docs, corpus_dir).write.parquet(str(tmp_path / name))
        output_df = spark.read.parquet(str(tmp_path / name))
        expected_ids = {
            doc_id for doc_id in expected_ids if doc_id // 100 != stage_number
        }
        assert set(collect_sorted_rows(output_df, "doc_id", "kept", "score")) == {
            (i, "mine", "mine") for i in expected_ids
        }
        assert output_df.dtypes == docs.dtypes
        docs = output_df
    assert docs.count() == len(CLEAN_DOC_IDS)


def test_pipeline_packs_all_tokens_of_every_clean_document(spark, corpus_dir):
    packed_df = corpus_pipeline.run_pipeline(spark, corpus_dir)
    totals = collect_sorted_rows(
        packed_df.groupBy("doc_id", "doc_tokens").sum("length")
    )
    assert [
        doc_id
        for doc_id, doc_tokens, packed_tokens in totals
        if doc_tokens == packed_tokens
    ] == CLEAN_DOC_IDS


def test_failed_run_resumes_after_last_completed_stage(
    spark, corpus_dir, tmp_path, monkeypatch
):
    def make_filter_stage(condition):
        return lambda spark, docs, sf_dir: docs.filter(condition)

    def set_stages(first_condition, second_condition):
        stages = [
            ("first", make_filter_stage(first_condition)),
            ("second", make_filter_stage(second_condition)),
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)

    failing_condition = "assert_true(doc_id < 0, 'stopped') IS NULL"
    set_stages("doc_id < 3", failing_condition)
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.main([corpus_dir, str(tmp_path)])
    set_stages(failing_condition, "doc_id > 0")
    assert collect_sorted_rows(
        corpus_pipeline.run_pipeline(spark, corpus_dir, str(tmp_path)), "doc_id"
    ) == [(1,), (2,)]


def test_downstream_stages_handle_unfiltered_edge_case_rows(spark, corpus_dir):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, EDGE_CASE_TEXTS[3]),
        (None, None),
        (None, EDGE_CASE_TEXTS[3]),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "start", "length", "node", "ids"
    )
    stages = dict(corpus_pipeline.STAGES)
    all_ids = collect_sorted_rows(docs, "doc_id")

    def collect_output_ids(stage_name, condition="true"):
        return collect_sorted_rows(
            stages[stage_name](spark, docs, corpus_dir).filter(condition), "doc_id"
        )

    assert collect_output_ids("near_dedup") == [
        (None,),
        (None,),
        *((n,) for n in range(len(EDGE_CASE_TEXTS))),
    ]
    assert collect_output_ids("decontamination") == all_ids
    assert collect_output_ids("packing", "start = 0") == all_ids


def test_classifier_keeps_all_rows_without_labels(spark, tmp_path):
    docs = make_documents_df(
        spark, [*enumerate(EDGE_CASE_TEXTS), (3, EDGE_CASE_TEXTS[3]), (None, None)]
    )
    output_df = corpus_pipeline.pass_quality_classifier(spark, docs, land(tmp_path))
    assert collect_sorted_rows(output_df) == collect_sorted_rows(docs)


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run_pipeline(spark, land(tmp_path)).isEmpty()
