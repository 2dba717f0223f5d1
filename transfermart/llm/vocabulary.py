"""Load byte-level BPE vocabularies from tiktoken and tokenizer JSON files."""

import base64
import json
import os
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa


def tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in `directory`, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Vocabulary:
    """Tokens indexed by id, and their merge rules. Small enough to broadcast (a few megabytes).

    Each row of `merges` is (left id, right id, rank, merged id). The lowest rank merges first, and
    merges of equal rank produce the same token. With `whole_pieces`, a piece that is already a
    token skips merging. Special token strings are treated as ordinary text.
    """

    tokens: pa.BinaryArray
    merges: np.ndarray
    whole_pieces: bool

    @classmethod
    def from_ranks(cls, path: str | Path) -> Self:
        """Load a ``.tiktoken`` file. Any two tokens can merge if their concatenation is a token."""
        lines = (
            line.split(b" ") for line in Path(path).read_bytes().splitlines() if line
        )
        token_to_id = {base64.b64decode(token): int(rank) for token, rank in lines}
        merges = [
            (token_to_id[token[:split]], token_to_id[token[split:]], rank, rank)
            for token, rank in token_to_id.items()
            for split in range(1, len(token))
            if token[:split] in token_to_id and token[split:] in token_to_id
        ]
        return cls._of(token_to_id, merges, whole_pieces=True)

    @classmethod
    def from_json(cls, path: str | Path) -> Self:
        """Load a plain byte-level BPE tokenizer from a JSON file with an explicit merge list."""
        config = json.loads(Path(path).read_bytes())
        model = config["model"]
        pre_tokenizer = config.get("pre_tokenizer") or {}
        is_plain = pre_tokenizer.get("use_regex", True) and not pre_tokenizer.get(
            "add_prefix_space"
        )
        if (
            pre_tokenizer.get("type") != "ByteLevel"
            or config.get("normalizer")
            or not is_plain
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        vocab = model["vocab"]
        byte_decoder = _printable_bytes()
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [
            (vocab[left], vocab[right], rank, vocab[left + right])
            for rank, (left, right) in enumerate(pairs)
        ]
        token_to_id = {
            bytes(byte_decoder[char] for char in token): token_id
            for token, token_id in vocab.items()
        }
        return cls._of(
            token_to_id, merges, whole_pieces=model.get("ignore_merges", False)
        )

    @classmethod
    def _of(
        cls, token_to_id: dict[bytes, int], merges: list[tuple], whole_pieces: bool
    ) -> Self:
        if any(bytes([byte]) not in token_to_id for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        tokens = [b""] * (max(token_to_id.values()) + 1)
        for token, token_id in token_to_id.items():
            tokens[token_id] = token
        merge_table = np.array(merges, np.int64).reshape(-1, 4)
        return cls(pa.array(tokens, pa.binary()), merge_table, whole_pieces)


def _printable_bytes() -> dict[str, int]:
    """Return the character-to-byte mapping used by JSON vocabularies.

    Visible Latin-1 characters map to themselves; other bytes use code points starting at U+0100.
    """
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = (byte for byte in range(256) if byte not in printable)
    remapped = {
        chr(code_point): byte for code_point, byte in enumerate(non_printable, 0x100)
    }
    return {chr(byte): byte for byte in printable} | remapped
