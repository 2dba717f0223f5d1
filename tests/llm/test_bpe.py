"""Tests for pre-tokenization and BPE merges against a reference regex and tokenizer libraries."""

import random
from itertools import pairwise, product

import pyarrow as pa
import pytest
import regex
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from transfermart.llm import bpe, pretokenizer
from transfermart.llm.queries import MULTILINGUAL_RANKS, TRAINING_TOKENIZER
from transfermart.llm.vocabulary import Vocabulary, tokenizer_file


@pytest.fixture(scope="module")
def by_rank() -> Vocabulary:
    return Vocabulary.from_ranks(tokenizer_file(MULTILINGUAL_RANKS))


@pytest.fixture(scope="module")
def by_merges() -> Vocabulary:
    return Vocabulary.from_json(tokenizer_file(TRAINING_TOKENIZER))


def encode_to_ids(encoder: bpe.Encoder, texts: list[str]) -> list[list[int]]:
    tokens = encoder.encode(pa.array(texts, pa.string()))
    return [tokens.ids[start:end].tolist() for start, end in pairwise(tokens.bounds)]


def test_pretokenizer_matches_regex_on_all_short_texts():
    texts = [
        "".join(chars)
        for size in range(6)
        for chars in product("'srela1! \n", repeat=size)
    ]
    pieces, bounds = pretokenizer.split(pa.array(texts))
    pieces = pieces.cast(pa.string()).to_pylist()
    pattern = regex.compile(brute_force.SPLIT_PATTERN)
    assert [pieces[a:b] for a, b in pairwise(bounds)] == [
        pattern.findall(x) for x in texts
    ]


def test_unicode_character_classes_match_tiktoken(by_rank):
    chars = [
        chr(x) for x in [*range(0x3400), *range(0x10000, 0x32400, 7), 0xFEFF, 0x10FFFF]
    ]
    texts = [f"a{char}'s 1{char}1 {char}  {char}" for char in chars]
    expected = [brute_force.rank_encoding().encode_ordinary(text) for text in texts]
    assert encode_to_ids(bpe.Encoder(by_rank), texts) == expected


@pytest.mark.parametrize("cached_pieces", [0, 20, bpe.MAX_CACHED_PIECES])
def test_merges_match_reference_for_any_length_and_cache_size(
    by_rank, by_merges, cached_pieces
):
    random_choices = random.Random(1).choices
    encoders = [
        bpe.Encoder(vocabulary, cached_pieces) for vocabulary in (by_rank, by_merges)
    ]
    for alphabet in ("ab", "ab", "= ", "etaoin é", "\n", "0"):
        texts = [
            "".join(random_choices(alphabet, k=size)) for size in (*range(70), 3000)
        ]
        ids_by_rank, ids_by_merges = (
            encode_to_ids(encoder, texts) for encoder in encoders
        )
        assert ids_by_rank == [
            brute_force.rank_encoding().encode_ordinary(text) for text in texts
        ]
        assert ids_by_merges == brute_force.encode_with_training_vocab(texts)


def test_encode_decode_round_trip(spark, by_rank):
    decoded_df = bpe.decode(
        bpe.encode(documents(spark, make_edge_case_rows()), by_rank), by_rank
    )
    assert_same_rows(
        decoded_df.collect(),
        [(n, (text or "").encode()) for n, text, *_ in make_edge_case_rows()],
    )


def test_token_slice_decodes_to_matching_byte_range(spark, by_rank):
    text = f"größer {generate_text(1, 20)}"
    encoded_df = bpe.encode(documents(spark, [(1, text)]), by_rank)
    offsets = encoded_df.first().offsets
    sliced_df = encoded_df.withColumns(
        {name: F.slice(name, 4, 5) for name in ("ids", "offsets")}
    )
    assert (
        bpe.decode(sliced_df, by_rank).first().decoded
        == text.encode()[offsets[3] : offsets[8]]
    )


def test_decode_detects_vocabulary_mismatch_from_offsets(by_rank, by_merges):
    tokens = bpe.Encoder(by_rank).encode(
        pa.array(["Quite a few ordinary English words"])
    )
    with pytest.raises(ValueError, match="right vocabulary"):
        bpe.TokenBatch(tokens.ids, tokens.offsets, tokens.bounds, by_merges).decoded()


def test_invalid_utf8_becomes_replacement_character(spark, by_rank):
    # The text is intentionally invalid UTF-8.
    docs = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS string) AS text")
    assert bpe.round_trip(docs, by_rank).first().decoded == "a�b".encode()


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        Vocabulary.from_json(tokenizer_file("word_bpe_49k.json"))
