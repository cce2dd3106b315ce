"""End-to-end pipeline tests on a synthetic corpus with known bad documents and edge cases."""

import zlib

import pytest
from pyspark.sql.functions import expr

import corpus_pipeline
from tests.llm.corpora import (
    make_docs_df,
    sort_rows,
    make_edge_case_docs,
    generate_text,
    collect_sorted_rows,
)
from tests.llm.test_toxicity import DOCS, LABELS, make_labels_df
from touchline.llm.token_files import read_token_files

BENCHMARK_TEXT = generate_text(5000, 30)
CLEAN_DOCS = [doc for doc in DOCS if doc[0] % 4]
DUPLICATE_DOCS = [(1000, CLEAN_DOCS[0][1]), (1001, CLEAN_DOCS[1][1].replace(" ", "\n"))]
CONTAMINATED_DOCS = [(1002, f"{generate_text(5001, 40)} {BENCHMARK_TEXT}")]


def write_input_tables(spark, data_dir, docs):
    docs_df = make_docs_df(spark, docs).withColumn("source", expr("string(doc_id % 3)"))
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    make_labels_df(spark, LABELS).write.parquet(f"{data_dir}/labels.parquet")
    benchmark_df = spark.createDataFrame(
        [(1, BENCHMARK_TEXT)], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    data_dir = write_input_tables(
        spark,
        tmp_path,
        DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS + make_edge_case_docs(),
    )
    results = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, results[-1], data_dir).write.parquet(f"{data_dir}/{name}")
        results.append(spark.read.parquet(f"{data_dir}/{name}"))
    *doc_dfs, tokens_df = results
    assert all(df.dtypes == doc_dfs[0].dtypes for df in doc_dfs)
    _, non_toxic, deduplicated, decontaminated, mixed = (
        collect_sorted_rows(df, "doc_id", "text") for df in doc_dfs
    )

    assert non_toxic == sort_rows(
        CLEAN_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS + make_edge_case_docs()
    )
    assert {*CLEAN_DOCS, *CONTAMINATED_DOCS} < set(deduplicated) and not set(
        DUPLICATE_DOCS
    ) & set(deduplicated)
    assert len(deduplicated) == len(set(deduplicated))
    assert decontaminated == sort_rows(set(deduplicated) - set(CONTAMINATED_DOCS))
    assert set(mixed) < set(decontaminated) and len(mixed) > len(set(mixed))
    assert collect_sorted_rows(tokens_df, "doc_id") == sort_rows(
        doc[:1] for doc in mixed
    )


def test_interrupted_run_resumes_from_failed_stage(spark, tmp_path, monkeypatch):
    data_dir = write_input_tables(spark, tmp_path, [(n, "text") for n in range(9)])
    output_dir = str(tmp_path / "out")
    started_stages = []

    def run_pipeline(**conditions):
        def make_filter_stage(name):
            return lambda _, docs_df, __: started_stages.append(name) or docs_df.where(
                conditions[name]
            )

        monkeypatch.setattr(
            corpus_pipeline, "STAGES", [(n, make_filter_stage(n)) for n in conditions]
        )
        return corpus_pipeline.run_stages(spark, data_dir, output_dir)

    with pytest.raises(Exception, match="stopped"):
        run_pipeline(
            first="doc_id > 2", second="IF(doc_id = 8, raise_error('stopped'), true)"
        )
    results = run_pipeline(first="doc_id > 2", second="doc_id < 5")
    assert started_stages == ["first", "second", "second"]
    assert collect_sorted_rows(results["second"], "doc_id") == [(3,), (4,)]


def test_cli_writes_token_files_to_output_dir(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    argv = [
        write_input_tables(spark, tmp_path, [(1, "a b"), (2, None)]),
        str(tmp_path / "out"),
    ]
    corpus_pipeline.main(argv)
    corpus_pipeline.main(argv)

    (token_dir,) = (tmp_path / "out").glob("tokens-*")
    assert (
        capsys.readouterr().out == f"token_ids: 2 rows\ntoken files: {token_dir}\n" * 2
    )
    assert collect_sorted_rows(
        read_token_files(spark, str(token_dir)), "doc_id", "n_tokens"
    ) == [(1, 3), (2, 1)]


@pytest.mark.parametrize(
    ("docs", "expected"),
    [([], []), ([(1, "A")], [(1, 0, 2, zlib.crc32(bytes([64, 1, 0, 0, 1, 0, 0, 0])))])],
)
def test_handles_empty_and_single_document_input(spark, tmp_path, docs, expected):
    result_df = corpus_pipeline.run(spark, write_input_tables(spark, tmp_path, docs))
    assert (
        collect_sorted_rows(result_df, "doc_id", "start", "n_tokens", "ids_crc32")
        == expected
    )
