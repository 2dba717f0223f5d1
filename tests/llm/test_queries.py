"""Check each corpus query against a Python, library or SQL reference on normal and edge-case data."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.brute_force import windows
from tests.llm.corpora import lowercase_ascii, read_texts, split_words
from transfermart.catalog import get_module_queries
from transfermart.llm import queries, sql_specs
from transfermart.llm.license_notices import LICENSE_NAMES

CHECKS = {}


def check(function):
    CHECKS[function.__name__] = function
    return function


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def pack_token_ids(token_ids: list[int]) -> bytes:
    return np.array(token_ids, "<u4").tobytes()


def in_fold(doc_id: int | None, fold: int, num_folds: int) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % num_folds == fold


def run_duckdb_query(data_dir: str, query: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return connection.sql(query).fetchall()


@check
def bpe_round_trip(rows, data_dir):
    expected = []
    for doc_id, text in read_texts(data_dir):
        token_ids = brute_force.rank_encoding().encode_ordinary(text or "")
        expected.append(
            (
                doc_id,
                len(token_ids),
                sha256(pack_token_ids(token_ids)),
                sha256((text or "").encode()),
            )
        )
    assert_same_rows(rows, expected)


@check
def repeated_passages(rows, data_dir):
    assert_same_rows(rows, run_duckdb_query(data_dir, sql_specs.REPEATED_PASSAGES))


@check
def exact_duplicate_groups(rows, data_dir):
    assert_same_rows(rows, run_duckdb_query(data_dir, sql_specs.EXACT_DUPLICATE_GROUPS))


@check
def language_model_scores(rows, data_dir):
    docs = [
        (n, in_fold(n, 1, 5), [*split_words(lowercase_ascii(text)), None])
        for n, text in read_texts(data_dir)
    ]
    counts = Counter(
        token for _, held_out, tokens in docs if not held_out for token in tokens
    )
    total, expected = counts.total(), []
    for doc_id, held_out, tokens in docs:
        log_probs = (
            math.log10((counts[x] + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for x in tokens
        )
        in_vocab_count = sum(token in counts for token in tokens)
        expected.append(
            (doc_id, held_out, len(tokens), in_vocab_count, total, math.fsum(log_probs))
        )
    assert_same_rows([row[:6] for row in rows], expected)
    assert all(-math.inf < row.score < 0 < row.bits_per_byte for row in rows)


@check
def quality_verdicts(rows, data_dir):
    expected = []
    for doc_id, text in read_texts(data_dir):
        words = split_words(text)
        lines = [x for x in (text or "").split("\n") if split_words(x)]
        trigrams = windows(words, 3)
        counts = Counter(trigrams)
        repeated_count = len(
            {
                pos + n
                for pos, trigram in enumerate(trigrams)
                if counts[trigram] > 1
                for n in range(3)
            }
        )
        symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
        metrics = (
            len(words),
            len("".join(words)),
            symbol_count,
            len(lines) - len(set(lines)),
            repeated_count,
        )
        expected.append(
            (
                doc_id,
                *metrics,
                len(words) < 50 or 100 * repeated_count > 50 * len(words),
            )
        )
    assert_same_rows([row[:7] for row in rows], expected)
    assert not any(row.kept and row.base_failed for row in rows)


@check
def near_duplicate_groups(rows, data_dir):
    docs = [
        (doc_id, brute_force.simhash(text)) for doc_id, text in read_texts(data_dir)
    ]
    fingerprints = {fingerprint for _, fingerprint in docs}
    components = brute_force.find_connected_components(
        fingerprints, brute_force.close_pairs(fingerprints, 2)
    )
    docs_with_ids = sorted((doc for doc in docs if doc[0] is not None), reverse=True)
    min_doc_ids = {
        components[fingerprint]: doc_id for doc_id, fingerprint in docs_with_ids
    }
    assert_same_rows(
        rows,
        [(doc_id, f"{x:016x}", min_doc_ids.get(components[x])) for doc_id, x in docs],
    )


def assert_predictions(rows, data_dir, fold: int, num_folds: int):
    expected = [
        (doc_id, in_fold(doc_id, fold, num_folds)) for doc_id, _ in read_texts(data_dir)
    ]
    assert_same_rows([row[:2] for row in rows], expected)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )


@check
def quality_scores(rows, data_dir):
    assert_predictions(rows, data_dir, 0, 5)


@check
def toxicity_scores(rows, data_dir):
    assert_predictions(rows, data_dir, 2, 4)


@check
def packed_pieces(rows, data_dir):
    docs, expected = read_texts(data_dir), []
    for (doc_id, _), token_ids in zip(
        docs, brute_force.encode_with_training_vocab([text or "" for _, text in docs])
    ):
        token_ids = [*token_ids, 2]
        for piece, end in enumerate(range(len(token_ids), 0, -1024)[::-1]):
            start = max(end - 1024, 0)
            expected.append(
                (
                    doc_id,
                    piece,
                    start,
                    end - start,
                    zlib.crc32(pack_token_ids(token_ids[start:end])),
                )
            )
    assert_same_rows([row[:5] for row in rows], expected)

    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= 1024
    assert len(sequences) <= 1.02 * sum(row.length for row in rows) / 1024 + 3


@check
def license_findings(rows, data_dir):
    expected = []
    for doc_id, text in read_texts(data_dir):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))
        matches = [
            (pos, label)
            for name, label in LICENSE_NAMES.items()
            for pos, ngram in enumerate(windows(words, len(name.split())))
            if " ".join(ngram) == name
        ]
        positions = [pos for pos, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        bounds = min(positions, default=None), max(positions, default=None)
        expected.append((doc_id, len(words), len(matches), *bounds, labels))
    assert_same_rows([row[:6] for row in rows], expected)
    for row in rows:
        assert {*row.base_labels.split(",")} - {""} <= {*row.labels.split(",")}
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)


CASES = [
    (name, corpus_name)
    for corpus_name in ("odd", "sf0.01", "null", "empty")
    for name in CHECKS
]


@pytest.fixture(scope="module")
def results(spark, corpora, run_ahead):
    def run_case(query_name: str, corpus_name: str) -> list:
        return getattr(queries, query_name)(
            spark.newSession(), corpora[corpus_name]
        ).collect()

    return run_ahead(run_case)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_passes_its_check(case, results, corpora):
    query_name, corpus_name = case
    CHECKS[query_name](results[case].result(), corpora[corpus_name])


def test_every_query_has_a_check():
    assert set(CHECKS) == set(get_module_queries(queries))


@pytest.mark.parametrize(
    ("case", "label", "least_f1"),
    [
        (("quality_scores", "sf0.1"), "quality", 0.99),
        (("toxicity_scores", "sf0.1"), "toxic", 0.95),
    ],
)
def test_classifier_meets_f1_threshold_on_held_out_rows(
    case, label, least_f1, results, corpora
):
    labels = pq.read_table(f"{corpora[case[1]]}/labels.parquet").to_pylist()
    true_labels = {row["doc_id"]: row[label] for row in labels}
    predictions = (
        row
        for row in results[case].result()
        if row.held_out and row.doc_id in true_labels
    )
    confusion_matrix = Counter(
        (true_labels[row.doc_id], row.predicted) for row in predictions
    )
    errors = confusion_matrix[0, 1] + confusion_matrix[1, 0]
    for correct in (confusion_matrix[0, 0], confusion_matrix[1, 1]):
        assert 2 * correct / (2 * correct + errors) >= least_f1
