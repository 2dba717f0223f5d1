"""Exact set-containment join of token sets against fixed templates, using built-in expressions.

Uses the PPJoin filters (Xiao, Wang, Lin and Yu, 2008). With tokens globally ordered by ascending
frequency, two sets that meet the overlap threshold must share a token in their prefixes. Only
prefix tokens are joined, and length and positional filters prune the candidates before their
overlap is computed.
"""

import json
import math
from collections.abc import Collection, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    broadcast,
    col,
    exists,
    explode,
    from_json,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    sort_array,
    transform,
)

from transfermart.operators.parse_once import with_parsed

_POSTINGS_TYPE = (
    "array<struct<rank int, template int, ranks array<int>, needed int, remaining int>>"
)


def containment_join(
    blocks: DataFrame, templates: Sequence[Collection[str]], threshold: float
) -> DataFrame:
    """Return every (``block``, ``template``) pair whose ``containment`` is at least `threshold`.

    `blocks` must have a ``block`` column of any type and an array of distinct ``tokens``; it is
    scanned twice. ``template`` is an index into `templates`, and ``containment`` is the fraction of
    the template's tokens found in the block. Empty templates and blocks never match. Only the
    templates are broadcast, and blocks are never shuffled.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    token_ranks = _ranks(
        blocks, {token for template in templates for token in template}
    )
    postings = _build_postings(templates, token_ranks, Fraction(str(threshold)))
    global_min_overlap = min((posting["needed"] for posting in postings), default=1)
    indexed_ranks = {posting["rank"] for posting in postings}
    prefix_tokens = [
        token for token, rank in token_ranks.items() if rank in indexed_ranks
    ]

    # Blocks with no token from any template prefix cannot match, so drop them before sorting.
    candidate_blocks = blocks.filter(
        exists("tokens", lambda token: token.isin(prefix_tokens))
    )
    known_tokens = F.filter("tokens", lambda token: token.isin(list(token_ranks)))
    rank_map = from_json(lit(json.dumps(token_ranks)), "map<string, int>")
    ranked = with_parsed(
        candidate_blocks,
        "own",
        sort_array(transform(known_tokens, lambda x: rank_map[x])),
    )
    size = F.size("own")
    prefix = F.slice("own", 1, greatest(size - global_min_overlap + 1, lit(0)))
    probes = ranked.select("block", "own", posexplode(prefix).alias("place", "rank"))

    index = blocks.sparkSession.range(1, numPartitions=1)
    index = index.select(inline(from_json(lit(json.dumps(postings)), _POSTINGS_TYPE)))
    min_overlap = col("needed")
    overlap = array_intersect("own", "ranks")
    candidates = (
        probes.join(broadcast(index), "rank")
        .filter(size >= min_overlap)
        .filter(least(size - col("place"), "remaining") >= min_overlap)
    )
    # The join emits a pair once per shared prefix token. Keep only the first to deduplicate.
    matches = candidates.filter(
        (array_min(overlap) == col("rank")) & (F.size(overlap) >= min_overlap)
    )
    containment = F.size(overlap) / F.size("ranks")
    return matches.select("block", "template", containment.alias("containment"))


def _ranks(blocks: DataFrame, tokens: set[str]) -> dict[str, int]:
    """Rank template tokens by ascending block frequency. Other tokens cannot affect the overlap."""
    occurrences = blocks.select(explode("tokens").alias("token")).filter(
        col("token").isin(*tokens)
    )
    counts = dict(occurrences.groupBy("token").count().collect())
    sorted_tokens = sorted(tokens, key=lambda token: (counts.get(token, 0), token))
    return {token: rank for rank, token in enumerate(sorted_tokens)}


def _build_postings(
    templates: Sequence[Collection[str]],
    token_ranks: Mapping[str, int],
    threshold: Fraction,
) -> list[dict]:
    """Build one posting per template prefix token, with the length of the suffix starting there."""
    postings = []
    for template_idx, template in enumerate(templates):
        ranks = sorted({token_ranks[token] for token in template})
        min_overlap = math.ceil(threshold * len(ranks))
        entry = {"template": template_idx, "ranks": ranks, "needed": min_overlap}
        for pos, rank in enumerate(ranks[: len(ranks) - min_overlap + 1]):
            postings.append(entry | {"rank": rank, "remaining": len(ranks) - pos})
    return postings
