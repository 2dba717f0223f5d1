"""Tests for sum-of-squares bin packing and sequence assembly."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when

from tests.llm.brute_force import encode_with_training_vocab
from tests.llm.corpora import documents, generate_text
from transfermart.llm import packing
from transfermart.llm.queries import TRAINING_TOKENIZER
from transfermart.llm.vocabulary import Vocabulary, tokenizer_file


@pytest.mark.parametrize("slack", [0, 2])
def test_each_placement_minimizes_sum_of_squares(slack):
    capacity = 20
    sizes = np.random.default_rng(1).integers(1, 21, 400)
    gaps: dict[int, int] = {}

    def score_placement(bin_id: int, size: int) -> int:
        updated_gaps = gaps | {bin_id: gaps.get(bin_id, capacity) - size}
        return sum(
            count**2
            for gap, count in Counter(updated_gaps.values()).items()
            if gap > slack
        )

    placements = zip(sizes, *packing.pack_sum_of_squares(sizes, capacity, slack))
    for item_id, (size, bin_id, offset) in enumerate(placements):
        candidate_bins = [
            item_id,
            *(open_bin for open_bin, gap in gaps.items() if gap >= size),
        ]
        assert bin_id in candidate_bins and offset == capacity - gaps.get(
            bin_id, capacity
        )
        assert score_placement(bin_id, size) == min(
            score_placement(x, size) for x in candidate_bins
        )
        gaps[bin_id] = capacity - offset - size


def test_sharded_packing_has_no_overlaps_and_low_padding(spark):
    length = when(col("id") % 3 == 0, 7).otherwise(pmod(F.hash("id"), 64) + 1)
    pieces_df = spark.range(6000).select(
        "id", length.alias("length"), lit("old").alias("offset")
    )
    packed_pdf = packing.pack(pieces_df, capacity=64, shard_pieces=1000).toPandas()
    assert sorted(packed_pdf["id"]) == list(range(6000))
    sorted_pdf = packed_pdf.sort_values("offset")
    end_offsets = sorted_pdf.groupby("sequence_id")["length"].cumsum()
    assert (
        end_offsets == sorted_pdf["offset"] + sorted_pdf["length"]
    ).all() and end_offsets.max() == 64
    assert packed_pdf["sequence_id"].nunique() < 1.03 * packed_pdf["length"].sum() / 64


def test_out_of_range_piece_length_fails_the_job(spark):
    with pytest.raises(Exception, match="every length must be from 1 to 8"):
        packing.pack(spark.range(10).toDF("length"), capacity=8)


def test_sequences_contain_every_document_at_its_offset(spark):
    texts = [generate_text(n, n) for n in range(15)]
    vocabulary = Vocabulary.from_json(tokenizer_file(TRAINING_TOKENIZER))
    pieces_df = packing.tokenize_and_split(
        documents(spark, list(enumerate(texts))), vocabulary, 2, 128
    )
    tokens_by_doc = {}
    for row in packing.assemble_sequences(packing.pack(pieces_df, 128)).collect():
        segments = np.split(np.frombuffer(row.tokens, "<u4"), row.offsets[1:])
        tokens_by_doc |= {
            doc_id: segment.tolist() for doc_id, segment in zip(row.doc_ids, segments)
        }
    assert tokens_by_doc == {
        doc_id: [*ids, 2]
        for doc_id, ids in enumerate(encode_with_training_vocab(texts))
    }
