"""Test the FM-index and sharded substring deduplication against a brute-force window comparison."""

import random

import numpy as np
import pytest

from tests.comparing import assert_same_rows
from tests.llm.brute_force import find_duplicate_positions, windows
from tests.llm.corpora import documents, generate_text, split_words
from transfermart.llm import ragged, substring_dedup
from transfermart.llm.fm_index import FMIndex, WaveletTree
from transfermart.llm.substring_dedup import (
    remove_duplicate_spans,
    deduplicate_substrings,
)


def flatten_sequences(sequences: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    values = np.array([value for sequence in sequences for value in sequence], np.int64)
    return values, ragged.lengths_to_offsets(
        np.array([len(sequence) for sequence in sequences])
    )


def test_wavelet_tree_ranks_match_stable_sort():
    symbols = np.random.default_rng(1).integers(0, 37, 640)
    ranks = WaveletTree(symbols).sorted_rank(symbols, np.arange(len(symbols)))
    assert ranks.tolist() == np.argsort(np.argsort(symbols, kind="stable")).tolist()


@pytest.mark.parametrize("at_least", [0, 4])
@pytest.mark.parametrize("letters", [1, 2, 3, 9])
def test_matching_statistics_count_only_earlier_documents(letters, at_least):
    rng = random.Random(letters)
    passages, patterns = (
        [rng.choices(range(alphabet_size), k=rng.randrange(25)) for _ in range(40)]
        for alphabet_size in (letters, letters + 1)
    )
    doc_ids, id_limits = ([rng.randrange(-5, 15) for _ in range(40)] for _ in range(2))
    expected = []
    for pattern, id_limit in zip(patterns, id_limits):
        earlier_passages = [
            passage for passage, doc_id in zip(passages, doc_ids) if doc_id < id_limit
        ]
        seen_ngrams = {
            ngram
            for x in earlier_passages
            for size in range(1, 25)
            for ngram in windows(x, size)
        }
        for start in range(len(pattern)):
            length = sum(
                tuple(pattern[start : end + 1]) in seen_ngrams
                for end in range(start, len(pattern))
            )
            expected.append(length if length >= at_least else 0)
    index = FMIndex(*flatten_sequences(passages), np.array(doc_ids))
    lengths = index.matching_statistics(
        *flatten_sequences(patterns), np.array(id_limits), at_least
    )
    assert lengths.tolist() == expected


@pytest.mark.parametrize(
    ("window", "vocabulary", "hot"), [(13, 2, 40), (5, 6, 0), (1, 3000, 2)]
)
def test_spans_match_brute_force_across_shards(spark, window, vocabulary, hot):
    rows = [(n // 2, generate_text(n, n, vocabulary)) for n in range(90)]
    deduped_df = remove_duplicate_spans(
        documents(spark, rows), window, shard_passages=50, hot_passages=hot
    )
    actual = [
        (
            row.doc_id,
            [pos for span in row.spans for pos in range(*span)],
            split_words(row.text),
        )
        for row in deduped_df.collect()
    ]
    expected = [
        (
            doc_id,
            sorted(removed),
            [word for pos, word in enumerate(split_words(text)) if pos not in removed],
        )
        for (doc_id, text), removed in zip(rows, find_duplicate_positions(rows, window))
    ]
    assert_same_rows(actual, expected)
    assert any(removed and remaining for _, removed, remaining in expected)


def test_phrase_in_every_document_does_not_skew_shards(spark, monkeypatch):
    shard_sizes = []
    original_map_groups = substring_dedup.map_groups

    def map_groups_spy(df, keys, *args):
        shard_sizes.extend(row["count"] for row in df.groupBy(*keys).count().collect())
        return original_map_groups(df, keys, *args)

    monkeypatch.setattr(substring_dedup, "map_groups", map_groups_spy)
    rows = [
        (n, f"{generate_text(n, 8)} {generate_text(0, 12)} {generate_text(n + 900, 8)}")
        for n in range(1, 600)
    ]
    deduped_df = remove_duplicate_spans(
        documents(spark, rows), shard_passages=100, hot_passages=50
    )
    assert len(shard_sizes) > 10 and max(shard_sizes) < 200
    assert sum(row.n_removed for row in deduped_df.collect()) == sum(
        map(len, find_duplicate_positions(rows))
    )


def test_preserves_whitespace_and_nulls_and_drops_fully_duplicated_documents(spark):
    passage = generate_text(1, 13)
    rows = [
        (1, passage),
        (2, f" Title\n\n{passage}\n\tend "),
        (3, passage),
        (4, None),
        (5, ""),
    ]
    docs = documents(spark, rows)
    deduped_df = deduplicate_substrings(docs)
    assert deduped_df.dtypes == docs.dtypes
    expected = [(1, passage), (2, " Title\n\nend "), (4, None), (5, "")]
    assert_same_rows(deduped_df.select("doc_id", "text").collect(), expected)


def test_preserves_extra_columns_of_any_type(spark):
    shared_text = generate_text(1, 20)
    rows = [
        (1, shared_text),
        (2, f"own {shared_text}"),
        (3, shared_text),
        (4, None),
        (5, " \n"),
    ]
    extra_columns = [
        "INTERVAL 2 YEARS AS cut",
        "map(doc_id, array(1)) AS matches",
        "7 AS document",
    ]
    docs = documents(spark, rows).selectExpr("*", *extra_columns)
    deduped_df = deduplicate_substrings(docs)
    assert deduped_df.dtypes == docs.dtypes
    actual = deduped_df.selectExpr(
        "doc_id", "text", "int(cut)", "matches[doc_id]", "document"
    ).collect()
    assert sorted(actual) == [
        (*row, 2, [1], 7) for row in (rows[0], (2, "own "), *rows[3:])
    ]
