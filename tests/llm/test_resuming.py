"""Test that a pipeline resumes after a failure and reuses only stage outputs that are still valid."""

import pytest
from pyspark.errors import SparkRuntimeException

from transfermart.llm.resuming import run_stages


@pytest.fixture
def run(spark, corpora, tmp_path):
    """Provide a filter stage runner that returns the executed stage names and remaining IDs."""

    def run_filters(
        corpus_name: str = "odd", **conditions: str
    ) -> tuple[list[str], list[int]]:
        executed_stages = []

        def make_stage(name: str):
            def apply_filter(spark, docs, data_dir):
                executed_stages.append(name)
                return docs.filter(conditions[name])

            return name, apply_filter

        stages = [make_stage(name) for name in conditions]
        *_, output_path = run_stages(
            spark.newSession(), stages, corpora[corpus_name], str(tmp_path)
        ).values()
        return executed_stages, sorted(
            row.doc_id for row in spark.read.parquet(output_path).collect()
        )

    return run_filters


def test_resumes_from_failed_stage(run):
    with pytest.raises(SparkRuntimeException, match="lost"):
        run(low="doc_id < 13", high="doc_id < 11 OR raise_error('lost')")
    assert run(low="doc_id < 13", high="doc_id > 10") == (["high"], [11, 12])
    assert run(low="doc_id < 13", high="doc_id > 10") == ([], [11, 12])


def test_inserting_a_stage_reruns_downstream_stages(run):
    assert run(low="doc_id < 13", high="doc_id > 10") == (["low", "high"], [11, 12])
    assert run(low="doc_id < 13", none="false", high="doc_id > 10") == (
        ["none", "high"],
        [],
    )


def test_rejects_existing_output_from_different_source(run):
    assert run("empty", everything="true") == (["everything"], [])
    with pytest.raises(ValueError, match="holds results for"):
        run("odd", everything="true")
