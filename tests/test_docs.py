"""Tests that the documentation stays in sync with the code."""

import re
from pathlib import Path

from transfermart.catalog import get_all_queries


def test_docs_list_each_query_exactly_once():
    text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert sorted(re.findall(r"^\* `(\w+)`", text, re.MULTILINE)) == sorted(
        get_all_queries()
    )
