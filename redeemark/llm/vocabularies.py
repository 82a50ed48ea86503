"""A common interface for tokenizers whose tokens map to byte sequences."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from redeemark.llm.batches import binary_array, byte_buffer, sizes_to_offsets, pieces

# Pre-tokenization pattern that a byte-level tokenizer applies before BPE merges.
BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_BETWEEN_WORDS = re.compile(rb"(?<=[!-~]) (?=[!-~])")
_ACROSS_WORDS = re.compile(rb"[!-~] ")

# Longer input could not be split at a word boundary and would overflow the stack of tiktoken's regex engine.
_MAX_RANKED_CHARS = 1 << 18


class TokenizerFile(NamedTuple):
    """A byte-level tokenizer in the ``tokenizers`` JSON format, or a SentencePiece model that adds a prefix space."""

    content: bytes
    is_byte_level: bool
    merges_by_rank: bool

    @classmethod
    def read(cls, path: str) -> TokenizerFile:
        """Read the file on the driver, so executors don't need a local copy."""
        content = Path(path).read_bytes()
        is_json = path.endswith(".json")
        return cls(
            content, is_json, is_json and _is_tiktoken_compatible(content.decode())
        )


class Vocabulary:
    """A loaded tokenizer with each token's bytes (``spellings``), byte length and leading-space flag, indexed by id."""

    def __init__(self, file: TokenizerFile) -> None:
        token_bytes, self._encode = (
            _load_byte_level_bpe(file)
            if file.is_byte_level
            else _load_sentencepiece(file)
        )
        self.spellings = pa.array(token_bytes, pa.binary())
        self.lengths = np.array(list(map(len, token_bytes)))
        self.opens_with_space = np.array(
            [token.startswith(b" ") for token in token_bytes]
        )
        self._keeps_words_apart = not any(map(_ACROSS_WORDS.search, token_bytes))

    def ids(self, prefixed_text: bytes) -> np.ndarray:
        """Encode a full, space-prefixed text as token ids. Special token strings are treated as plain text.

        Very long texts are encoded in chunks, split at boundaries that no token in the vocabulary can span.
        """
        chunks = (
            pieces(prefixed_text, border=_BETWEEN_WORDS)
            if self._keeps_words_apart
            else [prefixed_text]
        )
        return np.concatenate(
            [
                np.asarray(self._encode(chunk.decode(errors="replace")), np.int32)
                for chunk in chunks
            ]
        )

    def spell(self, ids: Sequence[np.ndarray], texts: Sequence[bytes]) -> np.ndarray:
        """Check whether each sequence of token ids decodes to the exact bytes of its text."""
        data, offsets = byte_buffer(self.spellings.take(np.concatenate(ids)))
        decoded = binary_array(
            data, np.diff(offsets[sizes_to_offsets(list(map(len, ids)))])
        )
        return pc.equal(decoded, pa.array(texts, pa.binary())).to_numpy(
            zero_copy_only=False
        )


def _load_sentencepiece(
    file: TokenizerFile,
) -> tuple[list[bytes], Callable[[str], Sequence[int]]]:
    model = SentencePieceProcessor(model_proto=file.content)
    token_bytes = [
        (
            bytes.fromhex(piece[3:5])
            if model.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in enumerate(map(model.id_to_piece, range(len(model))))
    ]
    return token_bytes, lambda prefixed_text: model.encode(prefixed_text[1:])


def _load_byte_level_bpe(
    file: TokenizerFile,
) -> tuple[list[bytes], Callable[[str], Sequence[int]]]:
    # Vocabulary entries map printable bytes to themselves and the rest to consecutive code points from U+0100.
    unprintable = [
        value
        for value in range(256)
        if value == ord(" ") or not chr(value).isprintable()
    ]
    byte_decoder = dict(enumerate(unprintable, 256))
    config = json.loads(file.content)
    entries = config["model"]["vocab"].items()
    ranks = {
        entry.translate(byte_decoder).encode("latin-1"): token_id
        for entry, token_id in entries
    }
    bytes_by_id = {token_id: token for token, token_id in ranks.items()}
    bytes_by_id |= {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    token_bytes = [
        bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)
    ]
    tokenizer_cache = []
    tiktoken_encoding = file.merges_by_rank and tiktoken.Encoding(
        "byte level", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={}
    )

    def encode(prefixed_text: str) -> Sequence[int]:
        if tiktoken_encoding and len(prefixed_text) <= _MAX_RANKED_CHARS:
            return tiktoken_encoding.encode_to_numpy(
                prefixed_text, disallowed_special=()
            )
        if not tokenizer_cache:
            tokenizer_cache.append(_build_plain_tokenizer(file.content.decode()))
        return tokenizer_cache[0].encode(prefixed_text, add_special_tokens=False).ids

    return token_bytes, encode


def _build_plain_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _is_tiktoken_compatible(tokenizer_json: str) -> bool:
    """Check whether tiktoken, which is several times faster, produces the same ids as this tokenizer.

    This requires standard pre-tokenization, ids that increase in merge order, and entries that encode to one token.
    """
    config = json.loads(tokenizer_json)
    model = _build_plain_tokenizer(tokenizer_json).model
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    is_standard = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }.items() <= pre_tokenizer.items()
    if (
        not is_standard
        or config["normalizer"]
        or not all(token["special"] for token in added_tokens)
    ):
        return False
    vocab = config["model"]["vocab"]
    merges = config["model"]["merges"]
    merged_ids = [vocab["".join(merge).replace(" ", "")] for merge in merges]
    regular_tokens = vocab.keys() - {token["content"] for token in added_tokens}
    return merged_ids == sorted(merged_ids) and all(
        len(model.tokenize(entry)) == 1 for entry in regular_tokens
    )
