"""Lexicon and regex labeling functions (LFs) for toxicity, and the tokenization they use."""

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from transfermart.llm import ragged
from transfermart.llm.ragged import Words

# A term is a whole word or a stem: a prefix of one of these lengths followed by "*".
STEM_LETTERS = (4, 5, 6, 7, 9)

# Common abusive English terms, by category.
LEXICONS = {
    "insults": "idiot* moron* imbecile cretin loser losers jerk clown fool dumbass halfwit".split(),
    "contempt": "stupid* dumb pathetic worthless disgusting despicable vile brainless".split(),
    "dehumanising": "scum scumbag trash filth vermin subhuman degenerates".split(),
    "profanity": "fuck* shit* bitch* asshole* bastard* dickhead wanker bullshit".split(),
}

# RE2 patterns for hostile English phrases, matched against lowercased text.
PATTERNS = {
    "attack": r"\byou(?: are|'re)? (?:such |so |an? )+(?:idiot|moron|stupid|loser|disgrace|waste)",
    "threat": r"\b(?:i|we)(?: will|'ll| am going to) (?:kill|hurt|beat|destroy) you\b",
    "dismissal": r"\b(?:shut up|go to hell|drop dead|kill yourself|nobody likes you)\b",
    "masked_profanity": r"\b(?:f[*#@]+c?k|sh[*#@!]t\b|b[*#@!]tch)",
}

# Each lexicon has two LFs: one fires on any hit, the other on two or more hits that make up at
# least this fraction of the text's words.
DENSE_SHARE = 0.01

_MAX_TERM_BYTES = 64
_PUNCTUATION_TO_SPACE = np.frombuffer(
    bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation)),
    np.uint8,
)


class TokenizedChunk:
    """A chunk of valid UTF-8 texts, lowercased and split into words, each mapped to its terms."""

    def __init__(self, texts: pa.Array):
        self.texts = pc.utf8_lower(texts)
        data, offsets = ragged.from_binary(self.texts)
        words = Words.of(
            ragged.as_binary(_PUNCTUATION_TO_SPACE[data], offsets).view(pa.string())
        )
        self.word_counts = words.counts
        self._owners = ragged.lengths_to_segment_ids(words.counts)
        self._numbers, vocab = words.numbered()
        word_lengths = pc.utf8_length(vocab).to_numpy()
        word_ids = [
            np.flatnonzero(pc.binary_length(vocab).to_numpy() <= _MAX_TERM_BYTES)
        ]
        terms = [vocab.take(word_ids[0])]
        for stem_length in STEM_LETTERS:
            word_ids.append(np.flatnonzero(word_lengths >= stem_length))
            stems = pc.utf8_slice_codeunits(vocab.take(word_ids[-1]), 0, stem_length)
            terms.append(pc.binary_join_element_wise(stems, "", "*"))
        self._terms = pa.concat_arrays(terms)
        self._sources = np.concatenate(word_ids)
        self._distinct_words = len(vocab)

    def terms(self) -> pa.Array:
        """Return the distinct terms in the chunk."""
        return self._terms.unique()

    def term_counts(self, terms: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return document-term counts in sorted COO format: text index, index in `terms`, count."""
        positions, term_ids = self._hits(terms)
        flat_indices, counts = np.unique(
            self._owners[positions] * len(terms) + term_ids, return_counts=True
        )
        return *np.divmod(flat_indices, max(len(terms), 1)), counts

    def lexicon_counts(self, lexicons: Sequence[Sequence[str]]) -> list[np.ndarray]:
        """For each lexicon, count the words in each text that match any of its terms."""
        terms = sorted({term for lexicon in lexicons for term in lexicon})
        positions, term_ids = self._hits(pa.array(terms, pa.string()))
        lexicon_hits = (
            np.unique(positions[np.isin(terms, lexicon)[term_ids]])
            for lexicon in lexicons
        )
        return [
            np.bincount(self._owners[hits], minlength=len(self.texts))
            for hits in lexicon_hits
        ]

    def _hits(self, terms: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the word position in the chunk and the index in `terms` for every match."""
        matches = pc.index_in(self._terms, terms)
        matched_word_ids = self._sources[np.asarray(matches.is_valid())]
        term_ids = matches.drop_null().to_numpy()[
            np.argsort(matched_word_ids, kind="stable")
        ]
        match_counts = np.bincount(matched_word_ids, minlength=self._distinct_words)
        positions = np.flatnonzero(match_counts.take(self._numbers))
        word_ids = self._numbers[positions]
        indices = ragged.ranges(
            ragged.lengths_to_offsets(match_counts)[word_ids], match_counts[word_ids]
        )
        return np.repeat(positions, match_counts[word_ids]), term_ids[indices]


@dataclass(frozen=True)
class LabelingFunctions:
    """Labeling functions defined by named term lexicons and named regex patterns."""

    lexicons: Mapping[str, Sequence[str]] = field(default_factory=LEXICONS.copy)
    patterns: Mapping[str, str] = field(default_factory=PATTERNS.copy)

    @property
    def names(self) -> list[str]:
        """The LF names, in the column order of `votes`."""
        return [
            *self.lexicons,
            *self.patterns,
            *(f"dense_{name}" for name in self.lexicons),
        ]

    def hits(self, tokenized: TokenizedChunk) -> np.ndarray:
        """Count matches per text, with one column per lexicon followed by one per pattern."""
        matches = (
            pc.count_substring_regex(tokenized.texts, x) for x in self.patterns.values()
        )
        return np.column_stack(
            [*tokenized.lexicon_counts(list(self.lexicons.values())), *matches]
        )

    def votes(self, tokenized: TokenizedChunk, hits: np.ndarray) -> np.ndarray:
        """Convert `hits` to a binary vote matrix with one row per text and one column per LF."""
        dense_threshold = np.maximum(DENSE_SHARE * tokenized.word_counts, 2)[:, None]
        return np.hstack(
            [hits > 0, hits[:, : len(self.lexicons)] >= dense_threshold]
        ).astype(np.int64)
