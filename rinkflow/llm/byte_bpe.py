"""Byte-level BPE on pieces of text that can be encoded apart.

The tokenizer first splits a text by a pattern in which no match runs from a
word into the white space after it. So a text cut at word ends gives the same tokens as
the whole, if the last character before the cut isn't itself white space of
another kind, such as a no-break space.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from rinkflow.llm import spans

# The split pattern of this family of tokenizers.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_definition(path: str) -> str:
    """The tokenizer's JSON text, checked to be byte-level BPE without a normalizer."""
    with open(path, encoding="utf-8") as file:
        text = file.read()
    parts = json.loads(text)
    split = parts["pre_tokenizer"]
    if (parts["model"]["type"], split["type"], split["add_prefix_space"], parts["normalizer"]) != (
            "BPE", "ByteLevel", False, None):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return text


def default_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Codec:
    """Encodes and decodes pieces; made once in each Python worker."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        parts["truncation"] = parts["padding"] = None
        self.library = Tokenizer.from_str(json.dumps(parts))
        vocabulary = parts["model"]["vocab"]
        to_byte = _byte_of_letter()
        self.special = [token["content"].encode() for token in parts["added_tokens"]]
        added = {token["content"] for token in parts["added_tokens"]}
        ranks = {bytes(to_byte[c] for c in token): i for token, i in vocabulary.items() if token not in added}
        self.bytes_of = [b""] * (max([*ranks.values(), *(t["id"] for t in parts["added_tokens"])]) + 1)
        for token, i in ranks.items():
            self.bytes_of[i] = token
        for token in parts["added_tokens"]:
            self.bytes_of[token["id"]] = token["content"].encode()
        self.lengths = np.array([len(token) for token in self.bytes_of])
        # the same merges in a library without per-token offsets, several times as fast
        self.quick = tiktoken.Encoding("pieces", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, piece: bytes) -> list[int]:
        # letters up to U+02FF have the same classes in every Unicode version the libraries may hold
        if max(piece, default=0) < 0xCC and not any(token in piece for token in self.special):
            return self.quick.encode_ordinary(piece.decode())
        return self.library.encode(piece.decode(), add_special_tokens=False).ids

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))


@lru_cache(maxsize=2)
def codec(definition: str) -> Codec:
    return Codec(definition)


def _byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves and the rest from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def ends_in_other_space(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether the character before each position is white space outside ASCII."""
    last, second, third = data[ends - 1], data[ends - 2], data[ends - 3]
    two = (second == 0xC2) & ((last == 0x85) | (last == 0xA0))
    general = (third == 0xE2) & (second == 0x80) & (
        ((last >= 0x80) & (last <= 0x8A)) | (last == 0xA8) | (last == 0xA9) | (last == 0xAF))
    single = ((third == 0xE2) & (second == 0x81) & (last == 0x9F)) | (
        (third == 0xE1) & (second == 0x9A) & (last == 0x80)) | (
        (third == 0xE3) & (second == 0x80) & (last == 0x80))
    return two | general | single


def safe_cuts(chunk: spans.Chunk) -> np.ndarray:
    """Word ends at which a text may be cut without changing its tokens."""
    _, ends, _ = spans.words(chunk)
    if len(ends):
        ends = ends[~ends_in_other_space(chunk.data, ends)]
    return ends


def pieces(cuts: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and owners of the pieces between cuts; what follows a text's last cut is a piece too."""
    bounds = np.unique(np.r_[cuts, offsets])
    starts, ends = bounds[:-1], bounds[1:]
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1
