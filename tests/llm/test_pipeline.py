"""Test that every corpus pipeline stage takes effect, including on edge-case and empty input."""

from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from routelint.llm.staging import stage
from tests.llm.support import documents, edge_case_rows, generate_text, table

BENCHMARK_ITEM = generate_text("item", 20)


@pytest.fixture
def folder(spark, tmp_path):
    items = table(spark, [(1, BENCHMARK_ITEM)], item_id=pa.int64(), text=pa.string())
    items.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_consumes_previous_stage_output(spark, folder):
    rows = [
        (1, generate_text(1, 100), "small"),
        (2, generate_text(1, 97), "small"),
        (3, f"{generate_text(3, 100)} {BENCHMARK_ITEM}", "small"),
        (4, "spam " * 100, "small"),
    ]
    docs = documents(spark, rows + [(*row, None) for row in edge_case_rows()], "source")
    columns, ids_by_stage = docs.columns, []
    for _, transform in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = stage(transform(spark, docs, folder))
        ids_by_stage.append(
            Counter(row.doc_id for row in docs.select("doc_id").collect())
        )
    mixed_ids = Counter([1, 1, 1, 9005, 9007])
    assert ids_by_stage[:3] == [
        Counter([1, 2, 3, 9005, 9007, 9007, 9008, None]),
        Counter([1, 3, 9005, 9007]),
        Counter([1, 9005, 9007]),
    ]
    assert (
        ids_by_stage[3] == ids_by_stage[4]
        and mixed_ids - Counter([9007]) <= ids_by_stage[3] <= mixed_ids
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("jaccard_join", [-7, *range(9001, 9008), 2**40]),
        ("benchmark_decontamination", [-7, *range(9001, 9009), 2**40]),
        ("source_mixing", [*range(9003, 9009), 2**40]),
        ("token_output", [doc_id for doc_id, _ in edge_case_rows()]),
    ],
)
def test_downstream_stages_handle_unfiltered_edge_case_rows(
    spark, folder, name, expected
):
    docs = documents(spark, [(*row, None) for row in edge_case_rows()], "source")
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, folder)
    assert Counter(row.doc_id for row in result.select("doc_id").collect()) == Counter(
        expected
    )


def test_empty_corpus_produces_empty_token_files(spark, folder):
    documents(spark, [], "source").write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()


def test_token_file_offsets_are_contiguous(spark, small_dir, tmp_path):
    rows = corpus_pipeline.run(spark, small_dir, tmp_path).orderBy("start").collect()
    assert len(rows) > 100 and (tmp_path / "code" / "_SUCCESS").exists()
    assert [row.start for row in rows] == [
        0,
        *(row.start + row.n_tokens for row in rows[:-1]),
    ]
