"""Finding licence names and notices in documents, in built-in expressions only.

Names must stand word for word. Notices are found although reworded, rewrapped or set in comment
marks: a text is cut into blocks that overlap by half, and each block is joined with every notice of
whose distinct words it holds enough. Long notices, such as whole licences, get longer blocks.

A null or empty text has no findings, and a long one is scanned whole. Containment exactly at the
threshold counts. Null ids and repeated rows get a row each. An empty table gives no rows, and
further columns are ignored.
"""

import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from transfermart.llm.containment_join import containment_join
from transfermart.llm.corpus import ascii_lower, doc_id, pin, pin_result, text, words
from transfermart.llm.license_notices import LICENSE_NAMES, NOTICES, Notice
from transfermart.operators.parse_once import with_parsed
from transfermart.storage.scratch import Scratch

# Digits, small letters and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

CONTAINMENT_THRESHOLD = 0.8

# Any stretch of up to half as many words lies wholly in some block.
BLOCK_WORDS = 96


def scan_licenses(
    docs: DataFrame,
    names: Mapping[str, str] = LICENSE_NAMES,
    notices: Sequence[Notice] = NOTICES,
    containment: float = CONTAINMENT_THRESHOLD,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """``doc_id``, ``n_words`` and what was found, with places as word numbers from 0.

    ``mentions`` has the ``word`` and ``label`` of each place where a name stands. ``notices`` has,
    per label, the best ``containment`` and the first ``word`` of the first block that reaches it.
    ``labels`` are those of both, sorted. All three are empty for a text without findings.
    For each notice, `block_words` is doubled until the notice fits into half a block.
    """
    by_size = _group_by_block_size(notices, block_words)
    rows = with_parsed(
        docs.select(doc_id(), text()), "words", words(ascii_lower(text()), WORD)
    )
    digested = rows.select(
        monotonically_increasing_id().alias("row"),
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        _find_mentions(col("words"), names).alias("mentions"),
        *(
            _build_blocks(col("words"), by_size[size], size).alias(f"blocks_{size}")
            for size in by_size
        ),
    )
    with Scratch(docs.sparkSession) as scratch:
        digested = pin(digested, scratch)
        matches = (
            _match_notices(
                digested.select("row", inline(f"blocks_{size}")), own, containment
            )
            for size, own in by_size.items()
        )
        found = _select_best_notices(
            reduce(lambda some, more: some.union(more), matches)
        )
        scanned = digested.join(found, "row", "left").select(
            "doc_id",
            "n_words",
            "mentions",
            coalesce("notices", array()).alias("notices"),
        )
        labels = sort_array(array_union("mentions.label", "notices.label"))
        return pin_result(scanned.withColumn("labels", labels))


def _tokenize(phrase: str) -> list[str]:
    return re.findall(WORD, phrase.encode().lower().decode())


def _find_mentions(all_words: Column, names: Mapping[str, str]) -> Column:
    none = array().cast("array<struct<word: long, label: string>>")
    found = (
        _find_phrase_mentions(_tokenize(name), label, all_words)
        for name, label in names.items()
    )
    return sort_array(concat(none, *(coalesce(own, none) for own in found)))


def _find_phrase_mentions(phrase: list[str], label: str, all_words: Column) -> Column:
    """The places of one phrase. A text without its first and last word is not searched."""

    def mention(word: Column, at: Column) -> Column:
        stands = (word == phrase[0]) & (
            F.slice(all_words, at + 1, len(phrase)) == lit(phrase)
        )
        return when(
            stands, struct(at.cast("long").alias("word"), lit(label).alias("label"))
        )

    possible = array_contains(all_words, phrase[0]) & array_contains(
        all_words, phrase[-1]
    )
    return when(possible, array_compact(transform(all_words, mention)))


def _group_by_block_size(
    notices: Sequence[Notice], block_words: int
) -> dict[int, list[Notice]]:
    """A long block would let a short notice match words that stand far apart, so sizes differ."""
    if block_words < 2:
        raise ValueError("a block needs at least two words")
    by_size = {block_words: []}
    for notice in notices:
        size = block_words
        length = len(_tokenize(notice.text))
        while size // 2 < length:
            size *= 2
        by_size.setdefault(size, []).append(notice)
    return by_size


def _build_blocks(
    all_words: Column, notices: Sequence[Notice], block_words: int
) -> Column:
    """Each block's first ``word``, and as ``tokens`` those of its words that some notice has."""
    vocabulary = sorted(
        {word for x in notices for word in _tokenize(f"{x.keywords} {x.text}")}
    )
    stride = block_words // 2

    def block(start: Column) -> Column:
        known = F.filter(
            F.slice(all_words, start + 1, block_words), lambda x: x.isin(vocabulary)
        )
        return struct(
            start.cast("long").alias("word"), array_distinct(known).alias("tokens")
        )

    last_start = greatest(F.size(all_words) - stride - 1, lit(0))
    return transform(sequence(lit(0), last_start, lit(stride)), block)


def _match_notices(
    blocks: DataFrame, notices: Sequence[Notice], containment: float
) -> DataFrame:
    """``row``, ``word``, ``label`` and ``containment`` of each notice in each block."""
    blocks = blocks.select(struct("row", "word", "tokens").alias("block"), "tokens")
    joined = containment_join(
        blocks, [_tokenize(notice.text) for notice in notices], containment
    )
    template = col("template")
    keywords = lit([_tokenize(x.keywords) for x in notices]).cast(
        "array<array<string>>"
    )[template]
    label = lit([notice.label for notice in notices]).cast("array<string>")[template]
    confirmed = joined.filter(F.size(array_except(keywords, "block.tokens")) == 0)
    return confirmed.select(
        "block.row", "block.word", label.alias("label"), "containment"
    )


def _select_best_notices(matches: DataFrame) -> DataFrame:
    best = F.max(struct("containment", -col("word"), "word")).alias("best")
    by_label = matches.groupBy("row", "label").agg(best)
    finding = struct("label", "best.containment", "best.word")
    return by_label.groupBy("row").agg(
        sort_array(collect_list(finding)).alias("notices")
    )
