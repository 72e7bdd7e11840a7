"""Test the corpus jobs against DuckDB reference queries and through the CLI."""

import duckdb
import pytest

from cohortspark import cli
from cohortspark.llm import queries, queries_sql
from cohortspark.sources.workspace import create_small_df
from tests.llm.corpus import BENCHMARK_SCHEMA, make_documents, make_edge_case_texts
from tests.llm.test_decontamination import BENCHMARK_ITEMS
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = enumerate(text for _, text in make_edge_case_texts())
    make_documents(spark, texts).write.parquet(f"{corpus_dir}/documents.parquet")
    create_small_df(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (queries.benchmark_contamination, queries_sql.BENCHMARK_CONTAMINATION),
        (queries.substring_dedup, queries_sql.WORDS_WITHOUT_REPEATS),
    ],
    ids=["contamination", "repeats"],
)
def test_job_matches_reference_sql(spark, folder, job, sql):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{folder}/{table}.parquet/*.parquet").create_view(
                table
            )
        expected = connection.sql(sql)
        result_df = job(spark, folder)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())


def test_cli_configures_mixture_from_recipe_file(folder, tmp_path, capsys):
    recipe_path = tmp_path / "recipe.json"
    recipe_path.write_text('{"domains": {"letters": ["src0"]}, "total_tokens": 1}')
    argv = ["source_mixture", folder, "--recipe-file", str(recipe_path)]
    assert cli.main(argv, cli.discover_jobs(queries)) == 0
    stdout = capsys.readouterr().out
    assert "letters" in stdout and "(1 rows, 8 columns)" in stdout
