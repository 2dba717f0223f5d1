"""Shared corpus fixtures for the LLM tests."""

import pytest

from tests.llm.corpora import make_edge_case_rows, write_corpus


@pytest.fixture(scope="session")
def corpora(data_dirs, tmp_path_factory) -> dict[str, str]:
    """Return directories of documents and labels: generated, edge-case, one null row, and empty."""
    base_labels = [(doc_id, 1, 0) for doc_id in range(10, 40)]
    labels = [
        *base_labels,
        (52, 0, 0),
        (54, 0, None),
        (4, 1, 0),
        (4, 0, 1),
        (None, 1, 1),
        (2**62, 1, 1),
    ]
    datasets = {
        "odd": (make_edge_case_rows(), labels),
        "null": ([(None, None)], labels),
        "empty": ([], []),
    }
    temp_dirs = {
        name: write_corpus(tmp_path_factory.mktemp(name), *datasets[name])
        for name in datasets
    }
    return {
        name: data_dirs[name] for name in ("sf0.001", "sf0.01", "sf0.1")
    } | temp_dirs
