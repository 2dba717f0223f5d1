"""Rule-based filtering in which a host answers for its documents, in built-in expressions only.

Each document is held against a few rules. A host whose documents mostly break them loses the rest
as well. Since a small host's failure rate is mostly chance, rates are first shrunk towards that of
all hosts, as far as a beta prior fitted to the hosts themselves says.

A null or empty text has too few words, and a long one is judged whole. A value exactly at a limit
passes. Ids, null or not, play no part. An empty table gives no rows, and no further column gets in
the way.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    avg,
    col,
    concat_ws,
    count_if,
    flatten,
    get,
    greatest,
    length,
    lit,
    lower,
    nullif,
    regexp_count,
    regexp_extract,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    var_samp,
    when,
)

from transfermart.llm.corpus import WORD, pin, pin_result, row_key, text, words
from transfermart.operators.joins import lookup, anti_join
from transfermart.operators.parse_once import with_parsed
from transfermart.storage.scratch import Scratch

SYMBOLS = "#*$%&|<>"

# The prior weighs as much as this many documents at least, and at most.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1_000.0

# The host of a URL, or a bare name, without scheme, user, "www." and port.
_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/@]*@)?(?:www\.)?([^/:?#]*)"


@dataclass(frozen=True)
class QualityThresholds:
    """What a document, and a host, may not go beyond. Ratios are per word, or as named."""

    fewest_words: int = 50
    repeated_word_ratio: float = 0.5
    symbol_ratio: float = 0.25
    duplicate_line_share: float = 0.7
    capital_share: float = 0.5
    mean_word_length: tuple[float, float] = (2, 20)
    host_failure_rate: float = 0.5


def judge(
    docs: DataFrame, limits: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Each document's `statistics`, its ``failed_rules``, its host's figures, and ``kept``.

    It is kept if it breaks no rule and its host is not rejected. The host comes from ``source``,
    a URL or a name. Documents without a source have no host and answer only for themselves.
    Repeated rows count as often as they occur.
    """
    with Scratch(docs.sparkSession) as scratch:
        checked = pin(compute_statistics(docs), scratch).withColumn(
            "failed_rules", _failed_rules(limits)
        )
        hosts = evaluate_hosts(checked, limits, scratch).select(
            "host", "host_rate", "host_rejected"
        )
        judged = lookup(checked, hosts, ["host"], scatter_by=["key"]).fillna(False)
        kept = (size("failed_rules") == 0) & ~col("host_rejected")
        return pin_result(judged.select("key.doc_id", "*", kept.alias("kept")))


def filter_by_quality(
    docs: DataFrame, limits: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """The documents that `judge` keeps, with all their columns."""
    rejected = (
        judge(docs, limits)
        .filter("NOT kept")
        .select(struct("key", "host").alias("row"))
    )
    rows = docs.select(
        struct(row_key(), _extract_host()).alias("row"), struct("*").alias("document")
    )
    return anti_join(rows, rejected, ["row"]).select("document.*")


def compute_statistics(docs: DataFrame) -> DataFrame:
    """What the rules look at, computed within each row. An empty text has all zeros.

    ``word_chars`` counts code points in words, ``n_dup_lines`` the lines with a word that equal an
    earlier line, and ``n_repeat_words`` the words under three-word windows that recur.
    """
    content = col("text")
    rows = docs.select(row_key(), _extract_host(), text())
    rows = with_parsed(rows, "words", words(content))
    rows = with_parsed(
        rows, "lines", F.filter(split(content, "\n"), lambda x: x.rlike(WORD))
    )
    rows = with_parsed(rows, "windows", _sorted_trigrams(col("words")))
    rows = with_parsed(rows, "repeats", _repeated_word_positions(col("windows")))
    counts = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": regexp_count(content, lit(f"[{SYMBOLS}]")),
        "n_capitals": regexp_count(content, lit("[A-Z]")),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": size(array_distinct("repeats")),
    }
    return rows.select(
        "key", "host", *(x.cast("long").alias(name) for name, x in counts.items())
    )


def evaluate_hosts(
    checked: DataFrame, limits: QualityThresholds, scratch: Scratch
) -> DataFrame:
    """Per ``host``: ``documents``, ``failures``, the shrunk ``host_rate`` and ``host_rejected``."""
    totals = (
        checked.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(
            F.count("*").alias("documents"),
            count_if(size("failed_rules") > 0).alias("failures"),
        )
    )
    hosts = pin(totals, scratch)
    mean, weight = estimate_beta_prior(hosts)
    rate = (col("failures") + mean * weight) / (col("documents") + weight)
    return hosts.withColumns(
        {"host_rate": rate, "host_rejected": rate > limits.host_failure_rate}
    )


def estimate_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """The mean of the hosts' true failure rates, and the weight of that knowledge in documents.

    This is the moment estimate for a beta-binomial with groups of unequal size (Kleinman, 1973):
    whatever spread of the observed rates chance does not explain is put down to the hosts.
    """
    rate = col("failures") / col("documents")
    chance = 1 / col("documents")
    mean, spread, by_chance = hosts.agg(avg(rate), var_samp(rate), avg(chance)).first()
    if not spread or by_chance == 1:
        return mean or 0.0, _STRONGEST_PRIOR
    correlation = (spread / (mean * (1 - mean)) - by_chance) / (1 - by_chance)
    weight = 1 / correlation - 1 if correlation > 0 else _STRONGEST_PRIOR
    return mean, min(max(weight, _WEAKEST_PRIOR), _STRONGEST_PRIOR)


def _extract_host() -> Column:
    name = regexp_extract(lower(trim(col("source").cast("string"))), _HOST_PATTERN, 1)
    return nullif(name, lit("")).alias("host")


def _failed_rules(limits: QualityThresholds) -> Column:
    count = col("n_words")
    chars = col("word_chars")
    shortest, longest = limits.mean_word_length
    rules = {
        "few_words": count < limits.fewest_words,
        "repeated_words": col("n_repeat_words") > limits.repeated_word_ratio * count,
        "symbols": col("n_symbols") > limits.symbol_ratio * count,
        "duplicate_lines": col("n_dup_lines")
        > limits.duplicate_line_share * col("n_lines"),
        "capitals": col("n_capitals") > limits.capital_share * chars,
        "word_length": ~chars.between(shortest * count, longest * count),
    }
    return array_compact(array(*(when(broken, name) for name, broken in rules.items())))


def _sorted_trigrams(all_words: Column) -> Column:
    """The three-word windows with their places, equal ones side by side."""

    def window(first: Column, place: Column) -> Column:
        joined = concat_ws(" ", first, all_words[place + 1], all_words[place + 2])
        return struct(joined.alias("words"), place.alias("place"))

    firsts = F.slice(all_words, 1, greatest(size(all_words) - 2, lit(0)))
    return sort_array(transform(firsts, window))


def _repeated_word_positions(windows: Column) -> Column:
    """The places of the words under sorted `windows` that equal a neighbour, with repeats."""

    def is_repeated(window: Column, at: Column) -> Column:
        earlier, later = (get(windows, at + step)["words"] for step in (-1, 1))
        return (window["words"] == earlier) | (window["words"] == later)

    places = F.filter(windows, is_repeated)["place"]
    return flatten(transform(places, lambda place: array(place, place + 1, place + 2)))
