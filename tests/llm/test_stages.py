from pathlib import Path

import pytest

import corpus_pipeline
from cohortspark.llm.stages import DOCUMENT_COLUMNS, dedup_lines, run_stages
from cohortspark.sources.workspace import get_shared_dir, create_small_df
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    make_documents,
    make_edge_case_texts,
    prose,
)

QUESTION = prose(25, 999).rstrip(".,")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    benchmark_df = create_small_df(
        spark, [(1, QUESTION), (None, None)], BENCHMARK_SCHEMA
    )
    benchmark_df.write.parquet(str(folder / "benchmark.parquet"))
    return folder


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, folder):
    clean_texts = {n: prose(100, n) for n in range(100, 140)}
    footer = "\n".join(prose(8, n) for n in range(3))
    article = prose(120, 50)
    dirty_texts = {
        1: "too short",
        2: f"{prose(60, 10)}\n{footer}",
        3: f"{prose(60, 11)}\n{footer}",
        4: article,
        5: article.replace(" ", "  ").replace("the", "The"),
        6: f"{prose(60, 12)} {QUESTION}",
        7: QUESTION,
    }
    make_documents(spark, (clean_texts | dirty_texts).items()).write.parquet(
        str(folder / "documents.parquet")
    )
    output_rows = corpus_pipeline.run(spark, str(folder)).collect()
    expected_cleaned = {
        2: dirty_texts[2],
        3: prose(60, 11),
        4: article,
        6: f"{prose(60, 12)} ",
    }
    assert {
        row.doc_id: row.text for row in output_rows
    } == clean_texts | expected_cleaned
    assert all(row.n_chars == len(row.text) for row in output_rows)


def test_dedup_lines_removes_short_duplicates_and_repeated_paragraphs(spark, folder):
    paragraph = prose(60, 1)
    texts = [(1, paragraph), (2, paragraph), (3, f"new\n{paragraph}")]
    output_rows = dedup_lines(
        spark, make_documents(spark, texts), str(folder)
    ).collect()
    assert {row.doc_id: row.text for row in output_rows} == {1: paragraph, 3: "new"}


def test_run_stages_keeps_output_and_deletes_only_own_intermediate_tables(
    spark, tmp_path
):
    docs_df = make_documents(spark, [(1, "a\nb\nc"), (2, "a\nb\nc\nd")])
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    shared_dir = Path(get_shared_dir(spark))
    previous_df = run_stages(
        spark, str(tmp_path), [("earlier", lambda spark, df, _: df)]
    )
    paths_before = set(shared_dir.iterdir())

    result_df = run_stages(
        spark, str(tmp_path), [("first", dedup_lines), ("last", dedup_lines)]
    )
    assert [
        path.name.split("-")[0] for path in paths_before ^ set(shared_dir.iterdir())
    ] == ["last"]
    assert {row.doc_id: row.text for row in result_df.collect()} == {
        1: "a\nb\nc",
        2: "d",
    }
    assert (
        previous_df.count()
        == spark.read.parquet(str(tmp_path / "documents.parquet")).count()
        == 2
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, folder, name, stage):
    texts = [*make_edge_case_texts(), (950, prose(80, 950), None, None)]
    result_df = stage(spark, make_documents(spark, texts), str(folder))
    assert tuple(result_df.columns[:5]) == DOCUMENT_COLUMNS
    assert name == corpus_pipeline.STAGES[-1][0] or len(result_df.columns) == 5
    assert texts[-1] in [row[:4] for row in result_df.collect()]
    assert stage(spark, make_documents(spark, []), str(folder)).collect() == []
