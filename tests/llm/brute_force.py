"""Brute-force reference implementations of the operators."""

import base64
from functools import cache
from itertools import combinations

import tiktoken
import xxhash
from tokenizers import Tokenizer

from tests.llm.corpora import lowercase_ascii, split_words
from transfermart.llm.queries import MULTILINGUAL_RANKS, TRAINING_TOKENIZER
from transfermart.llm.vocabulary import tokenizer_file

# Pre-tokenization regex shared by both vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@cache
def rank_encoding() -> tiktoken.Encoding:
    """Load the multilingual vocabulary as a tiktoken encoding."""
    lines = (
        x.split(b" ")
        for x in tokenizer_file(MULTILINGUAL_RANKS).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def encode_with_training_vocab(texts: list[str]) -> list[list[int]]:
    """Encode texts to token ids with the training vocabulary, using Hugging Face tokenizers."""
    tokenizer = Tokenizer.from_file(str(tokenizer_file(TRAINING_TOKENIZER)))
    tokenizer.encode_special_tokens = True
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


def windows(words: list, size: int) -> list[tuple]:
    """Return all n-grams of `size` consecutive words."""
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def find_duplicate_positions(rows: list[tuple], size: int = 13) -> list[set[int]]:
    """Return each row's word positions covered by an n-gram also in a row with a smaller id."""
    doc_ngrams = [
        (float("inf") if n is None else n, windows(split_words(x), size))
        for n, x, *_ in rows
    ]
    min_doc_ids: dict[tuple, float] = {}
    for doc_id, ngrams in sorted(doc_ngrams, key=lambda pair: -pair[0]):
        min_doc_ids |= dict.fromkeys(ngrams, doc_id)
    return [
        {
            i + j
            for i, ngram in enumerate(ngrams)
            if min_doc_ids[ngram] < doc_id
            for j in range(size)
        }
        for doc_id, ngrams in doc_ngrams
    ]


def simhash(text: str | None) -> int:
    """Compute the unsigned 64-bit SimHash fingerprint of a text."""
    words = split_words(lowercase_ascii(text))
    shingles = windows(words, min(3, len(words))) if words else []
    bits = [
        f"{xxhash.xxh64_intdigest(' '.join(x).encode(), 42):064b}" for x in shingles
    ]
    return int(
        "0" + "".join(str(int(2 * x.count("1") > len(bits))) for x in zip(*bits)), 2
    )


def find_connected_components(nodes: set, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def close_pairs(fingerprints: set[int], max_distance: int) -> list[tuple[int, int]]:
    """Return all pairs of unsigned fingerprints within the given Hamming distance."""
    pairs = combinations(sorted(fingerprints), 2)
    return [
        (left, right)
        for left, right in pairs
        if (left ^ right).bit_count() <= max_distance
    ]
