"""Tests for containment join recall and license notice detection across text layouts."""

import random

import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpora import documents, generate_text
from transfermart.llm.containment_join import containment_join
from transfermart.llm.license_notices import NOTICES, Notice
from transfermart.llm.license_scan import BLOCK_WORDS, scan_licenses


@pytest.mark.parametrize("threshold", [0.3, 0.7, 1])
def test_containment_join_matches_brute_force(spark, threshold):
    rng = random.Random(1)
    tokens = [f"t{i}" for i in range(30)]
    templates = [rng.sample(tokens[:24], size) for size in (0, 1, 2, 3, 5, 10, 10, 20)]
    blocks = [
        (block_id, rng.sample(tokens, rng.randrange(31))) for block_id in range(300)
    ]
    expected = [
        (block_id, template_id, len({*block_tokens} & {*template}) / len(template))
        for block_id, block_tokens in blocks
        for template_id, template in enumerate(templates)
        if template and len({*block_tokens} & {*template}) / len(template) >= threshold
    ]
    blocks_df = spark.createDataFrame(
        [*blocks, (None, None)], "block int, tokens array<string>"
    )
    assert_same_rows(
        containment_join(blocks_df, templates, threshold).collect(), expected
    )


def test_every_notice_fully_matches_across_block_boundaries(spark):
    cases = [
        (notice, offset)
        for notice in NOTICES
        for offset in range(0, BLOCK_WORDS + 9, 7)
    ]
    texts = [
        f"{generate_text(1, offset)} {notice.text} {generate_text(2, offset % 5 * 20)}"
        for notice, offset in cases
    ]
    results = (
        scan_licenses(documents(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    for (notice, _), row in zip(cases, results, strict=True):
        assert (notice.label, 1.0) in [match[:2] for match in row.notices]


def test_detects_multi_block_notice_without_widening_other_match_windows(spark):
    terms = generate_text(3, 250)
    notices = [Notice("long", "", terms), Notice("short", "", "all rights reserved")]
    cases = {
        f"{generate_text(1, offset)} {terms} {generate_text(2, offset)}": ["long"]
        for offset in range(0, 900, 97)
    }
    cases[f"all {generate_text(4, 100)} rights {generate_text(5, 100)} reserved"] = []
    cases[f"{terms}. All rights reserved."] = ["long", "short"]
    cases[terms[: len(terms) // 2]] = []
    result_df = scan_licenses(documents(spark, list(enumerate(cases))), notices=notices)
    assert [row.labels for row in result_df.orderBy("doc_id").collect()] == list(
        cases.values()
    )


def test_detects_license_names_without_notice_templates(spark):
    (row,) = scan_licenses(
        documents(spark, [(1, "The MIT License")]), notices=()
    ).collect()
    assert (row.labels, row.notices) == (["mit"], [])


def test_matches_reworded_notice_but_not_superficially_similar_text(spark):
    cases = {
        "// REDISTRIBUTION and use in source or binary form, with or without\n"
        "// modification, are allowed provided that the following conditions are met": [
            "bsd"
        ],
        "Released under the Artistic License": [],
        "This work is licensed under the GNU General Public License, version 3.": [
            "gpl"
        ],
        generate_text(1): [],
    }
    results = (
        scan_licenses(documents(spark, list(enumerate(cases))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.labels for row in results] == list(cases.values())
    assert 0.8 <= results[0].notices[0].containment < 1
