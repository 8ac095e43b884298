"""End-to-end tests of the corpus pipeline on synthetic documents. The password is a dummy value."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from hopboard.storage import materialize
from tests.expected import collect_rows
from tests.llm.corpus import (
    make_document_table,
    make_documents_df,
    replace_words,
    edge_case_rows,
    random_text,
)

BENCHMARK_ITEM = random_text("item", 20)


def write_tables(data_dir, rows):
    pq.write_table(make_document_table(rows), data_dir / "documents.parquet")
    pq.write_table(
        pa.table({"doc_id": [1], "quality": [1]}), data_dir / "labels.parquet"
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_each_stage_changes_only_its_target_rows(spark, tmp_path):
    near_duplicate = (2, replace_words(random_text(1, 200), {100}, "e"))
    contaminated = (3, f"{random_text(3, 100)} {BENCHMARK_ITEM}")
    unredacted, redacted = (
        (4, f"{random_text(4, 60)} password={value}")
        for value in ("not-a-real-one", "<redacted>")
    )
    rows = [
        (1, random_text(1, 200)),
        near_duplicate,
        contaminated,
        unredacted,
        (5, "spam and eggs " * 40),
        *edge_case_rows(),
    ]
    stage_diffs = [
        {row for row in rows if row[0] in (5, 9000, 9001, 9002, 9003, 9004, 9006)},
        {near_duplicate},
        {contaminated},
    ]
    data_dir = write_tables(tmp_path, [])
    docs = make_documents_df(spark, rows)
    expected = set(rows)

    for (_, stage), diff in zip(
        corpus_pipeline.STAGES, [*stage_diffs, {unredacted, redacted}]
    ):
        result = materialize(stage(spark, docs, data_dir))
        expected ^= diff
        assert result.dtypes == docs.dtypes
        assert set(collect_rows(result, "doc_id", "text")) == expected
        docs = result
    assert docs.count() == len(expected)
    assert (
        set()
        < set(
            collect_rows(
                corpus_pipeline.STAGES[-1][1](spark, docs, data_dir), "doc_id", "text"
            )
        )
        <= expected
    )


def test_low_quality_corpus_produces_empty_output(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_tables(tmp_path, [(1, None), (2, "too short")])
        ).collect()
        == []
    )
