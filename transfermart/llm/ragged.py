"""Ragged arrays stored as flat values and offsets, for vectorized processing of text chunks."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    totals = np.zeros(len(offsets) - 1, dtype)
    non_empty = offsets[:-1] < offsets[1:]
    totals[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return totals


def as_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a numeric list array, treating null lists as empty."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def as_binary(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array. `offsets` are in elements of `data`, not bytes."""
    byte_offsets = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, which must not contain nulls."""
    texts = texts.cast(pa.binary())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offset of each word, using the same word boundaries as `Words`."""
    is_space = (data == 0x20) | (data >= 0x09) & (data <= 0x0D)
    after_space = np.append(True, is_space)
    after_space[offsets] = True
    return np.flatnonzero(after_space[:-1] & ~is_space)


@dataclass(frozen=True)
class Words:
    """Ragged array of words, where text ``i`` has ``values[offsets[i]:offsets[i + 1]]``."""

    values: pa.StringArray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Split texts on ASCII whitespace, matching `corpus.words`."""
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        values = word_lists.flatten()
        offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
        is_empty = pc.binary_length(values).to_numpy() == 0
        if is_empty.any():
            values = values.filter(~is_empty)
            offsets = lengths_to_offsets(~is_empty)[offsets]
        return cls(values, offsets)

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.offsets)

    def numbered(self) -> tuple[np.ndarray, pa.StringArray]:
        """Dictionary-encode the words and return the indices and the dictionary."""
        encoded = self.values.dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def joined(self, starts: np.ndarray, lengths: np.ndarray) -> pa.StringArray:
        """Join each span of consecutive words into a space-separated string."""
        spans = as_lists(
            self.values.take(ranges(starts, lengths)), lengths_to_offsets(lengths)
        )
        return pc.binary_join(spans, " ")
