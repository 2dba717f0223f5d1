"""Test pipeline stage outputs, JVM-only query plans and recovery from lost shuffle files."""

from collections import Counter
from threading import Event, Thread

import pytest

import corpus_pipeline
from tests.comparing import assert_same_rows
from tests.llm.brute_force import find_duplicate_positions
from tests.llm.corpora import CONFLICTING_COLUMNS, read_texts, split_words
from tests.llm.test_queries import CHECKS
from transfermart.llm import queries
from transfermart.llm.__main__ import main
from transfermart.llm.corpus import read_documents
from transfermart.storage.scratch import Scratch

STAGES = dict(corpus_pipeline.STAGES)

# Document IDs that each stage drops from the edge-case ("odd") corpus when run in isolation.
DROPPED_IDS_BY_STAGE = {
    "quality_rules": [1, 2, 3, None, *range(52, 59)],
    "exact_dedup": [2, None, None, 4, 4, 5, 11],
    "simhash_near_dedup": [2, 3, None, None, 4, 4, 5, 11, 12, 51, 53],
    "substring_dedup": [None, 11, 53],
}


@pytest.fixture(scope="module")
def results(spark, corpora, run_ahead):
    def run_case(corpus_name: str, stage: str | None = None) -> list:
        session = spark.newSession()
        data_dir = corpora[corpus_name]
        if stage is None:
            return corpus_pipeline.run(session, data_dir).collect()
        return STAGES[stage](
            session, read_documents(session, data_dir), data_dir
        ).collect()

    return run_ahead(run_case)


@pytest.mark.parametrize("case", [("odd",)])
def test_each_stage_processes_previous_stage_output(
    case, results, spark, corpora, tmp_path
):
    docs = source_df = read_documents(spark, corpora["odd"])
    outputs = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage_dir = f"{tmp_path}/{name}"
        stage(spark, docs, corpora["odd"]).write.parquet(
            f"{stage_dir}/documents.parquet"
        )
        docs, outputs[name] = read_documents(spark, stage_dir), read_texts(stage_dir)
        assert docs.dtypes == source_df.dtypes

    def get_ids(name: str) -> list:
        return sorted((doc_id for doc_id, _ in outputs[name]), key=str)

    final_ids = [-6, 4, 5, 5, 7, 10, *range(13, 43), 50, 59, 2**62, None]
    assert get_ids("quality_rules") == sorted(
        [*final_ids, 12, 51, None, 4, 4, 5, 11], key=str
    )
    assert get_ids("exact_dedup") == sorted([*final_ids, 12, 51], key=str)
    assert (
        get_ids("simhash_near_dedup")
        == get_ids("substring_dedup")
        == sorted(final_ids, key=str)
    )

    doc_duplicates = zip(
        outputs["simhash_near_dedup"],
        find_duplicate_positions(outputs["simhash_near_dedup"]),
    )
    expected_counts = [
        (n, len(split_words(text)) - len(removed))
        for (n, text), removed in doc_duplicates
    ]
    assert_same_rows(
        [(n, len(split_words(text))) for n, text in outputs["substring_dedup"]],
        expected_counts,
    )
    for row in docs.collect():
        assert (
            row.n_chars == len(row.text)
            and [row[name] for name in CONFLICTING_COLUMNS] == CONFLICTING_COLUMNS
        )
    CHECKS["packed_pieces"](results[case].result(), f"{tmp_path}/substring_dedup")


@pytest.mark.parametrize("case", [("null",), ("empty",)])
def test_null_or_empty_corpus_produces_no_packed_pieces(case, results):
    assert results[case].result() == []


@pytest.mark.parametrize(
    "case", [("odd", name) for name in DROPPED_IDS_BY_STAGE], ids="-".join
)
def test_stage_handles_edge_case_rows_in_isolation(case, results, corpora):
    output_ids = [row.doc_id for row in results[case].result()]
    input_ids = [doc_id for doc_id, _ in read_texts(corpora["odd"])]
    assert Counter(output_ids + DROPPED_IDS_BY_STAGE[case[1]]) == Counter(input_ids)


@pytest.mark.parametrize(
    "name", ["quality_verdicts", "exact_duplicate_groups", "license_findings"]
)
def test_native_query_plans_have_no_python_operators(
    spark, corpora, name, monkeypatch, capsys
):
    original_pin = Scratch.pin

    def explain_and_pin(scratch, df, *args):
        if df.sparkSession is spark:
            df.explain()
        return original_pin(scratch, df, *args)

    monkeypatch.setattr(Scratch, "pin", explain_and_pin)
    getattr(queries, name)(spark, corpora["sf0.001"]).explain()
    plans = capsys.readouterr().out
    assert "FileScan" in plans
    assert not any(
        x in plans for x in ("Python", "InArrow", "InPandas", "RDD", "NestedLoop")
    )


def test_cli_writes_query_result(spark, corpora, tmp_path):
    path_args = ["--source", corpora["odd"], "--output", f"{tmp_path}/result"]
    main(["quality_verdicts", *path_args], spark.newSession())
    CHECKS["quality_verdicts"](
        spark.read.parquet(path_args[-1]).collect(), corpora["odd"]
    )


@pytest.mark.parametrize("case", [("odd",)])
def test_pipeline_cli_output_matches_direct_run(
    case, results, spark, corpora, tmp_path, capsys
):
    path_args = ["--source", corpora["odd"], "--output", str(tmp_path)]
    corpus_pipeline.main(path_args, spark.newSession())
    names, counts, output_dirs = zip(
        *map(str.split, capsys.readouterr().out.splitlines())
    )
    pieces = spark.read.parquet(output_dirs[-1]).collect()
    expected = results[case].result()
    assert names == tuple(STAGES) and int(counts[-1]) == len(expected)
    assert_same_rows([row[:5] for row in pieces], [row[:5] for row in expected])


def test_queries_recover_from_lost_shuffle_files(spark, corpora):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    finished = Event()

    def simulate_shuffle_loss() -> None:
        for _ in range(25):
            if not finished.wait(0.6):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    fault_injector = Thread(target=simulate_shuffle_loss, daemon=True)
    fault_injector.start()
    try:
        for name in ("repeated_passages", "exact_duplicate_groups", "packed_pieces"):
            CHECKS[name](
                getattr(queries, name)(spark, corpora["odd"]).collect(), corpora["odd"]
            )
    finally:
        finished.set()
        fault_injector.join()
