"""Tokenize documents and split the token IDs into chunks that fit a context window."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from redeemark.llm.batches import (
    binary_array,
    bytes_of,
    iter_text_chunks,
    sizes_to_offsets,
    with_arrow_columns,
)

# Token IDs are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

MAX_CACHED_WORDS = 1_500_000

_CHUNK_BYTES = 1 << 22
_WORDS_PER_CALL = 256
_PROBE_TEXT = "  It's one,\ttwo.., U.S.  été ́x\r\n\n12 3.5 ... !? of the\x0b<|a|> 中文\x0c ".encode()

_SPACE, _LETTER, _STOP = 1, 2, 3
_BYTE_KINDS = bytes(
    (
        _SPACE
        if byte.isspace()
        else _LETTER if byte.isalpha() else _STOP if byte in b".," else 0
    )
    for byte in (bytes([value]) for value in range(256))
)


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, end_id: int, window: int = 2048
) -> DataFrame:
    """Tokenize each full ``text``, append ``end_id``, and split into ``window``-sized chunks plus any remainder.

    Each chunk has ``doc_id``, ``start`` (its token offset), ``length``, ``ids`` as ``ID_TYPE`` bytes, and
    ``doc_tokens``. Null or empty text produces one chunk containing only ``end_id``. Duplicate rows and null document
    IDs are processed normally. ``tokenizer_path`` is read on the driver and must be in the ``tokenizers`` format.
    Very long texts are encoded incrementally, but all of a text's token IDs (four bytes each) pass through one row.
    """
    # A broadcast value lives as long as the worker serves this job, so the encoder's cache is reused across tasks.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )
    end_bytes = np.array([end_id], ID_TYPE).tobytes()
    window_bytes = window * ID_TYPE.itemsize

    def tokenize_batch(texts: pa.Array) -> Iterator[tuple]:
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = CachingEncoder(
                broadcast_state.value["definition"]
            )
        for ids in broadcast_state.value["encoder"].encode(texts):
            ids += end_bytes
            yield len(ids) // ID_TYPE.itemsize, [
                ids[offset : offset + window_bytes]
                for offset in range(0, len(ids), window_bytes)
            ]

    tokenized_df = with_arrow_columns(
        docs.select("doc_id", "text"),
        "doc_tokens long, pieces array<binary>",
        tokenize_batch,
        bytes_of("text"),
    )
    chunks_df = tokenized_df.select(
        "doc_id", "doc_tokens", F.posexplode("pieces").alias("piece_no", "ids")
    )
    start = F.col("piece_no").cast("long") * window
    length = F.least(F.col("doc_tokens") - start, F.lit(window))
    return chunks_df.select(
        "doc_id", start.alias("start"), length.alias("length"), "ids", "doc_tokens"
    )


class CachingEncoder:
    """A tokenizer wrapper that caches the encoding of each distinct word.

    Caching is valid for tokenizers that drop whitespace and start a new token at a period or comma after a letter.
    This is checked against probe texts; other tokenizers fall back to whole-text encoding, which is several times slower.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words = pa.array([], pa.binary())
        self.word_ids = pa.array([], pa.binary())
        added_tokens = [
            token.content.encode()
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        probes = [_PROBE_TEXT, *added_tokens]
        self.by_word = list(self._encode_by_word(probes)) == [
            self._encode_whole(probe) for probe in probes
        ]

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Encode each UTF-8 text as token IDs, without adding special tokens."""
        if not self.by_word:
            return (self._encode_whole(text.as_py()) for text in texts)
        encoded_chunks = (
            pair
            for rows, chunks in iter_text_chunks(texts, _CHUNK_BYTES)
            for pair in zip(rows, self._encode_by_word(chunks))
        )
        return (
            b"".join(ids for _, ids in group)
            for _, group in groupby(encoded_chunks, itemgetter(0))
        )

    def _encode_whole(self, text: bytes) -> bytes:
        ids = self.tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        ).ids
        return np.array(ids, ID_TYPE).tobytes()

    def _encode_by_word(self, texts: list[bytes]) -> Iterator[bytes]:
        words, word_offsets = _split_words(texts)
        dict_encoded = words.dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        joined = pc.binary_join(pa.ListArray.from_arrays(word_offsets, ids), b"")
        return (encoded_text.as_py() for encoded_text in joined)

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        """Return token IDs for distinct words. A full cache keeps its older half, which holds the frequent words."""
        if len(self.words) > MAX_CACHED_WORDS:
            self.words, self.word_ids = (
                self.words[: MAX_CACHED_WORDS // 2],
                self.word_ids[: MAX_CACHED_WORDS // 2],
            )
        word_indices = pc.index_in(self.words, distinct_words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        missing_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.words) + np.arange(
            len(missing_words)
        )
        encoded = [
            self._encode_words(missing_words[offset : offset + _WORDS_PER_CALL])
            for offset in range(0, len(missing_words), _WORDS_PER_CALL)
        ]
        self.words, self.word_ids = pa.concat_arrays(
            [self.words, missing_words]
        ), pa.concat_arrays([self.word_ids, *encoded])
        # Arrow would otherwise retain the memory used by earlier copies of the cache.
        pa.default_memory_pool().release_unused()
        return self.word_ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        decoded = [
            word.decode(errors="replace")
            for word in words.to_numpy(zero_copy_only=False)
        ]
        encoding = self.tokenizer.encode(
            decoded, is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(np.array(encoding.word_ids, np.intp), minlength=len(words))
        return binary_array(np.array(encoding.ids, ID_TYPE), counts * ID_TYPE.itemsize)


def _split_words(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, returning a flat word array and each text's offsets into it."""
    joined = b" ".join([b"", *texts])
    kinds = np.frombuffer(joined.translate(_BYTE_KINDS), np.uint8)
    previous, current = kinds[:-1], kinds[1:]
    is_non_space = current != _SPACE
    is_word_start = is_non_space & (previous == _SPACE) | (previous == _LETTER) & (
        current == _STOP
    )
    data = np.frombuffer(joined, np.uint8)[1:][is_non_space]
    words = binary_array(
        data, np.diff(np.flatnonzero(is_word_start[is_non_space]), append=len(data))
    )
    return words, np.searchsorted(
        np.flatnonzero(is_word_start),
        sizes_to_offsets([len(text) + 1 for text in texts]),
    )
