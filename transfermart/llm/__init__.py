"""Prepare a text corpus for language model training: filter, deduplicate, score and pack.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless noted otherwise:

* The output has one row per input row, including duplicates. Empty input produces empty output.
* Null text is treated as an empty string. Text is never truncated, regardless of length.
* IDs may be duplicated or null. When the smallest ID takes precedence, nulls sort last.
* Extra columns are ignored regardless of name. Functions that return documents preserve them.
"""
