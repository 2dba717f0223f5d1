"""Tests for exact deduplication (batches, hash collisions) and SimHash (codewords, blocking)."""

import random
from functools import reduce
from operator import xor

import numpy as np
import pytest

from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import documents, generate_text
from transfermart.llm import exact_dedup, simhash
from transfermart.llm.corpus import select_documents_by_key, read_documents, row_key
from transfermart.llm.covering_code import find_nearest_codewords, compute_syndromes
from transfermart.llm.exact_dedup import DuplicateStore
from transfermart.storage.files import TempFolder


def verdicts(store: DuplicateStore) -> list:
    return store.verdicts().select("doc_id", "keep_id", "group_size", "kept").collect()


def test_reopened_store_restores_state_and_keeps_smallest_id(spark, tmp_path):
    DuplicateStore(spark, str(tmp_path)).add(
        documents(spark, [(5, "a b"), (6, "c"), (7, None)]), 1
    )
    store = DuplicateStore(spark, str(tmp_path))
    store.add(documents(spark, [(2, "a\n b"), (8, "c"), (9, ""), (1, "a b ")]))
    pairs = [(2, 2), (5, 2), (6, 6), (8, 6), (7, 7), (9, 7)]
    assert_same_rows(
        verdicts(store), [(1, 1, 1, True), *((a, b, 2, a == b) for a, b in pairs)]
    )
    assert list(
        tmp_path.glob("progress/state/0/*/*.changelog")
    ), "the state is kept in RocksDB"


@pytest.mark.parametrize(
    "step", [(TempFolder, "publish"), (exact_dedup, "start_stream")]
)
def test_named_batch_is_ingested_exactly_once_after_failure(
    spark, tmp_path, monkeypatch, step
):
    def inject_failure(*_):
        raise OSError("made-up failure")

    store = DuplicateStore(spark, str(tmp_path))
    docs = documents(spark, [(1, "a"), (2, "a")])
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(*step, inject_failure)
        store.add(docs, name="_crawl/10:00")
    for _ in range(2):
        store.add(docs, name="_crawl/10:00")
    store.add(documents(spark, [(3, "a")]), name="_crawl/11:00")
    assert_same_rows(verdicts(store), [(n, 1, 3, n == 1) for n in (1, 2, 3)])
    assert not list(tmp_path.glob("incoming*"))


def test_hash_collisions_do_not_merge_distinct_texts(spark, tmp_path):
    store = DuplicateStore(
        spark, str(tmp_path), digest=lambda x: x.substr(1, 1).cast("binary")
    )
    store.add(documents(spark, [(1, "ab"), (2, "ac"), (3, "ab"), (4, "ac"), (5, "ad")]))
    expected = [(1, 1, 2, True), (2, 2, 2, True), (3, 1, 2, False), (4, 2, 2, False)]
    assert_same_rows(verdicts(store), [*expected, (5, 5, 1, True)])


def test_every_fingerprint_is_within_one_bit_of_a_codeword():
    fingerprints = np.random.default_rng(1).integers(0, 2**64, 5000, np.uint64)
    assert not compute_syndromes(find_nearest_codewords(fingerprints)).any()
    assert (
        np.bitwise_count(fingerprints ^ find_nearest_codewords(fingerprints)).max() == 1
    )


@pytest.mark.parametrize(
    ("distance", "block_size"), [(0, 1000), (2, 1000), (2, 12), (3, 1000)]
)
def test_connected_components_match_brute_force(spark, scratch, distance, block_size):
    rng = random.Random(distance)
    fingerprints = [0, 2**64 - 1, 2**63, 0x0123456789ABCDEF]
    for _ in range(400):
        bit_masks = (1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        fingerprints.append(reduce(xor, bit_masks, rng.choice(fingerprints)))
    nodes = set(fingerprints)
    signed_rows = [
        (int(value),) for value in np.array(list(nodes), np.uint64).view(np.int64)
    ]
    fingerprints_df = spark.createDataFrame(signed_rows, "fingerprint long").coalesce(2)
    edges = simhash.links(fingerprints_df, distance, scratch, block_size).collect()
    actual = brute_force.find_connected_components(
        nodes, ((a % 2**64, b % 2**64) for a, b in edges)
    )
    assert actual == brute_force.find_connected_components(
        nodes, brute_force.close_pairs(nodes, distance)
    )


def test_keeps_one_row_per_near_duplicate_cluster(spark):
    base_text = generate_text(1, 20_000)
    rows = [(10 - i, f"{base_text} w{i}") for i in range(5)] + [
        (20, generate_text(2))
    ] * 2
    deduped_df = simhash.drop_near_duplicates(documents(spark, rows))
    assert sorted(row.doc_id for row in deduped_df.collect()) == [6, 20]


def test_select_documents_by_key_shuffles_texts_once(
    sliced_finely, corpora, scratch, capsys
):
    sliced_finely.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs = read_documents(sliced_finely, corpora["odd"])
    select_documents_by_key(docs, scratch.pin(docs.select(row_key()))).explain()
    assert (
        capsys.readouterr().out.count("Exchange") == 2
    ), "one of the texts and one of the keys"
